"""Vectorized byte and word operations on Arrow text arrays. Null texts are treated as empty."""

from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql import functions as F

from retailmart.llm.arrays import (
    GOLDEN_RATIO_64,
    bounded_slices,
    mix64,
    offsets_of,
    concat_ranges,
)

_SPACE_BYTE = 0x20
_LOW_BYTE_MASKS = np.array([(1 << 8 * count) - 1 for count in range(9)], np.uint64)


def _build_translation_table(separators: Iterable[int]) -> bytes:
    """Build a translation table that lowercases A-Z and maps the separators to spaces."""
    separators = set(separators)
    return bytes(
        _SPACE_BYTE if byte in separators else byte
        for byte in bytes(range(256)).lower()
    )


# Split words on ASCII whitespace, or on any non-alphanumeric ASCII character.
SPLIT_AT_SPACE = _build_translation_table(b" \t\n\v\f\r")
SPLIT_AT_PUNCTUATION = _build_translation_table(
    byte for byte in range(128) if not chr(byte).isalnum()
)


def slices_by_bytes(texts: pa.Array, target_bytes: int) -> Iterator[slice]:
    """Yield slices of whole texts, about ``target_bytes`` each, to limit a task's memory usage."""
    return bounded_slices(
        pc.binary_length(texts).fill_null(0).to_numpy() + 1, target_bytes
    )


def make_text_udf(
    kernel: Callable[[pa.Array], pa.Array], return_type: str, slice_bytes: int = 1 << 19
) -> Callable[[Column | str], Column]:
    """Create an Arrow UDF that applies ``kernel`` to size-limited slices of whole texts."""

    def apply_kernel(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            for chunk in slices_by_bytes(texts, slice_bytes):
                yield kernel(texts[chunk])

    # Mark the UDF nondeterministic so that the optimizer does not copy it into filters and evaluate it twice.
    return F.arrow_udf(apply_kernel, return_type).asNondeterministic()


def pack_texts(
    texts: pa.Array, before: bytes = b"", after: bytes = b""
) -> tuple[bytes, np.ndarray]:
    """Wrap each text in ``before`` and ``after``, and return the concatenated UTF-8 bytes and their offsets."""
    wrapped = pc.binary_join_element_wise(
        before, texts.cast(pa.binary()).fill_null(b""), after, b""
    )
    offsets = offsets_of(pc.binary_length(wrapped).to_numpy())
    return (
        wrapped.buffers()[2][: offsets[-1]].to_pybytes() if offsets[-1] else b""
    ), offsets


def sliding_uint64_view(data: bytes) -> np.ndarray:
    """Return the eight-byte window starting at each offset as a little-endian uint64."""
    return np.ndarray(len(data), "<u8", data + bytes(8), strides=(1,))


class TokenizedTexts:
    """A batch of texts split into words. Text ``i`` spans the word indices ``offsets[i]:offsets[i + 1]``."""

    def __init__(self, texts: pa.Array, translation_table: bytes):
        data, self._text_starts = pack_texts(texts, after=b" ")
        self._data = data.translate(translation_table)
        self._in_word = np.frombuffer(self._data, np.uint8) != _SPACE_BYTE
        boundaries = np.flatnonzero(np.diff(self._in_word, prepend=False))
        self._starts = boundaries[::2].copy()
        self._lengths = boundaries[1::2] - self._starts
        self.offsets = np.searchsorted(self._starts, self._text_starts)
        self.counts = np.diff(self.offsets)

    def strings(self) -> pa.Array:
        """Return the words as an Arrow string array."""
        word_bytes = np.frombuffer(self._data, np.uint8)[self._in_word]
        buffers = [
            None,
            pa.py_buffer(offsets_of(self._lengths).astype(np.int32)),
            pa.py_buffer(word_bytes),
        ]
        return pa.Array.from_buffers(pa.string(), len(self._starts), buffers)

    def hashes(self) -> np.ndarray:
        """Return an unsigned 64-bit hash of each whole word."""
        windows = sliding_uint64_view(self._data)

        def hash_blocks(starts: np.ndarray, remaining: np.ndarray) -> np.ndarray:
            return mix64(
                (windows[starts] & _LOW_BYTE_MASKS.take(remaining, mode="clip"))
                + remaining.view(np.uint64) * GOLDEN_RATIO_64
            )

        hashes = hash_blocks(self._starts, self._lengths)
        long_idx = np.flatnonzero(self._lengths > 8)
        tail_blocks = (self._lengths[long_idx] - 1) // 8
        word_idx = np.repeat(long_idx, tail_blocks)
        byte_offsets = 8 * concat_ranges(np.ones_like(long_idx), tail_blocks)
        tail_hashes = hash_blocks(
            self._starts[word_idx] + byte_offsets,
            self._lengths[word_idx] - byte_offsets,
        )
        hashes[long_idx] = mix64(
            hashes[long_idx]
            + np.add.reduceat(tail_hashes, offsets_of(tail_blocks)[:-1])
        )
        return hashes

    def stems(self, length: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the indices of words with at least ``length`` bytes (``length`` <= 8), and hashes of that prefix."""
        word_idx = np.flatnonzero(self._lengths >= length)
        return word_idx, mix64(
            sliding_uint64_view(self._data)[self._starts[word_idx]]
            & _LOW_BYTE_MASKS[length]
        )

    def character_spans(
        self, text_idx: np.ndarray, first: np.ndarray, last: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the ``[start, end)`` code point offsets of words ``first`` through ``last`` within each text."""
        continuations = np.flatnonzero(np.frombuffer(self._data, np.uint8) >> 6 == 0b10)
        offsets = np.stack(
            [
                self._text_starts[text_idx],
                self._starts[first],
                self._starts[last] + self._lengths[last],
            ]
        )
        text_start, start, end = offsets - np.searchsorted(continuations, offsets)
        return start - text_start, end - text_start
