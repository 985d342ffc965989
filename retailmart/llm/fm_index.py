"""An FM-index over one shard's sequence of integer symbols. All methods are vectorized."""

import numpy as np

from retailmart.llm.arrays import run_start_mask


def build_suffix_array(symbols: np.ndarray) -> np.ndarray:
    """Sort the suffixes by prefix doubling, re-sorting only ties. ``symbols`` must end with a unique 0 sentinel."""
    n_bits = max(len(symbols), int(symbols.max())).bit_length()
    order = np.arange(len(symbols))
    tied = np.arange(len(symbols))
    rank, prefix_length = symbols.astype(np.int64), 1
    while len(tied):
        suffixes = order[tied]
        keys = rank[suffixes] << n_bits | rank.take(
            suffixes + prefix_length, mode="clip"
        )
        keys, suffixes = _sort_by_key(keys, suffixes, n_bits)
        is_run_start = run_start_mask(keys)
        order[tied] = suffixes
        rank[suffixes] = np.maximum.accumulate(tied * is_run_start)
        tied = tied.compress(~(is_run_start & np.append(is_run_start[1:], True)))
        prefix_length *= 2
    return order


def _sort_by_key(
    keys: np.ndarray, values: np.ndarray, n_bits: int
) -> tuple[np.ndarray, np.ndarray]:
    """Sort ``n_bits``-wide values by keys twice as wide. Pairs that fit in an int64 are packed for a faster sort."""
    if 3 * n_bits < 64:
        packed = np.sort(keys << n_bits | values)
        return packed >> n_bits, packed & ((1 << n_bits) - 1)
    order = np.argsort(keys)
    return keys[order], values[order]


class _RankBitVector:
    """A bit vector with constant-time rank queries (the number of set bits before a position)."""

    def __init__(self, bits: np.ndarray):
        packed = np.packbits(bits, bitorder="little")
        self._words = np.append(packed, np.zeros(8 - len(packed) % 8, np.uint8)).view(
            "<u8"
        )
        popcounts = np.bitwise_count(self._words).astype(np.int64)
        self._before = np.cumsum(popcounts) - popcounts
        self.zeros = len(bits) - int(popcounts.sum())

    def at(self, positions: np.ndarray) -> np.ndarray:
        return (
            self._words[positions >> 6] >> (positions & 63).view(np.uint64) & 1
        ).astype(bool)

    def rank(self, positions: np.ndarray) -> np.ndarray:
        low_bits_mask = (np.uint64(1) << (positions & 63).view(np.uint64)) - 1
        return self._before[positions >> 6] + np.bitwise_count(
            self._words[positions >> 6] & low_bits_mask
        )

    def descend(self, positions: np.ndarray, bits: np.ndarray) -> np.ndarray:
        """Map positions to the next wavelet tree level, where all zeros come before all ones."""
        ranks = self.rank(positions)
        return np.where(bits, self.zeros + ranks, positions - ranks)


class FmIndex:
    """The Burrows-Wheeler transform of positive symbols, stored in a wavelet tree, with a sampled suffix array.

    The tree is laid out level by level, least significant bit first. This puts its leaves in sorted suffix order, so
    one descent gives a symbol's rank plus the count of all smaller symbols.
    """

    def __init__(self, symbols: np.ndarray, sample_interval: int = 16):
        symbols = np.append(symbols, 0).astype(np.int32)
        suffixes = build_suffix_array(symbols)
        is_sampled = suffixes % sample_interval == 0
        self._size = len(symbols)
        self._sampled = _RankBitVector(is_sampled)
        self._samples = suffixes.compress(is_sampled)
        self._levels = []
        bwt = symbols[suffixes - 1]
        for level in range(int(symbols.max()).bit_length()):
            bits = bwt & (1 << level) != 0
            self._levels.append(_RankBitVector(bits))
            bwt = np.concatenate([bwt.compress(~bits), bwt.compress(bits)])

    def search(
        self, symbols: np.ndarray, ends: np.ndarray, lengths: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Run a backward search for each phrase ``symbols[end - length : end]``; return its first row and match count.

        A phrase containing a negative symbol never matches.
        """
        bounds = np.tile([[0], [self._size]], len(ends))
        active, n_matched = np.arange(len(ends)), 0
        while len(active):
            n_matched += 1
            symbol = symbols[ends[active] - n_matched]
            rows = bounds[:, active]
            for level, bits in enumerate(self._levels):
                rows = bits.descend(rows, symbol >> level & 1)
            bounds[:, active] = rows = rows * (symbol >= 0)
            active = active[(rows[0] < rows[1]) & (lengths[active] > n_matched)]
        return bounds[0], bounds[1] - bounds[0]

    def locate(self, rows: np.ndarray) -> np.ndarray:
        """Return each row's position in the sequence by following the LF mapping to a sampled row."""
        positions = np.empty(len(rows), np.int64)
        pending, steps = np.arange(len(rows)), 0
        while len(pending):
            is_sampled = self._sampled.at(rows)
            positions[pending[is_sampled]] = (
                self._samples[self._sampled.rank(rows[is_sampled])] + steps
            )
            pending = pending[~is_sampled]
            rows = rows[~is_sampled]
            steps = steps + 1
            for bits in self._levels:
                rows = bits.descend(rows, bits.at(rows))
        return positions
