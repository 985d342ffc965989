"""Interleave sources to target weights using proportionate-fair (Pfair) scheduling (Baruah et al., 1996).

Each source is shuffled and split into blocks. Block ``j`` (0-based) of a source with weight ``w`` is released at slot
``floor(j / w)`` and is due before slot ``ceil((j + 1) / w)``. Each slot is assigned to the released block with the
earliest deadline. In any prefix of the schedule, each source deviates from its target share by less than one block.

The schedule's period is the sum of the weights scaled to integers. One period is precomputed and broadcast, and each
document's slot is derived from it, which avoids a global sort of the corpus in a single task.

Exhausted sources drop out of the schedule. The period repeats over a sequence of ticks, and a tick counts as a slot
only if its source still has a block. The remaining sources therefore share all slots by their renormalised weights,
each deviating from its share of the ticks by less than one block.
"""

import heapq
import math
from bisect import bisect_left
from collections.abc import Mapping
from fractions import Fraction

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from retailmart.llm.frames import store

Source = str | None

MAX_PERIOD = 1 << 20
_HASH_SPACE_SIZE = 1 << 62
_RANGES_PER_PARTITION = 4
_SCARCE_SHARE = Fraction(1, 10)
_MIN_SHARE = Fraction(1, 2)


def temperature_weights(
    documents: DataFrame, temperature: float = 2.0, resolution: int = 10_000
) -> dict[Source, int]:
    """Weight each source by its document count to the power ``1 / temperature``, which downweights large sources.

    The weights sum to approximately ``resolution``, and each is at least 1.
    """
    scaled_sizes = {
        source: size ** (1 / temperature)
        for source, size in _source_sizes(documents, F.lit(1)).items()
    }
    total = math.fsum(scaled_sizes.values())
    return {
        source: max(1, round(resolution * size / total))
        for source, size in scaled_sizes.items()
    }


def to_integer_weights(weights: Mapping[Source, float]) -> dict[Source, int]:
    """Scale positive ``weights`` to integers by their least common denominator, e.g. 0.75 and 0.25 to 3 and 1."""
    shares = {
        source: Fraction(float(weight)).limit_denominator(MAX_PERIOD)
        for source, weight in weights.items()
    }
    scale = math.lcm(*(share.denominator for share in shares.values()))
    if not all(shares.values()) or scale * sum(shares.values()) > MAX_PERIOD:
        raise ValueError(
            f"as whole numbers, the weights must add up to at most {MAX_PERIOD}; use fewer digits"
        )
    return {source: int(scale * share) for source, share in shares.items()}


def build_pfair_schedule(weights: list[int]) -> list[list[int]]:
    """Return each source's slots in one period, assigned earliest deadline first. Ties go to the lower source index."""
    period = sum(weights)
    slots = [[] for _ in weights]
    waiting = [(0, source) for source in range(len(weights))]
    released = []
    for slot in range(period):
        while waiting and waiting[0][0] <= slot:
            _, source = heapq.heappop(waiting)
            heapq.heappush(
                released,
                (-(-(len(slots[source]) + 1) * period // weights[source]), source),
            )
        _, source = heapq.heappop(released)
        slots[source].append(slot)
        heapq.heappush(
            waiting, (len(slots[source]) * period // weights[source], source)
        )
    return slots


class _TickSlotConverter:
    """Converts between ticks and slots, given each source's ticks in a period (``turns``) and number of ``blocks``."""

    def __init__(self, turns: list[list[int]], blocks: list[int]) -> None:
        self.period = max(1, sum(map(len, turns)))
        self.blocks = sum(blocks)
        # Per tick offset: the number of periods in which it is filled. Per source: (first empty tick, block count).
        self.lifetimes = np.zeros(self.period, np.int64)
        exhaustion_points = []
        for source_ticks, n_blocks in zip(turns, blocks, strict=True):
            periods, remainder = divmod(n_blocks, len(source_ticks))
            self.lifetimes[source_ticks] = periods + (
                np.arange(len(source_ticks)) < remainder
            )
            exhaustion_points.append(
                (periods * self.period + source_ticks[remainder], n_blocks)
            )
        self.run_outs = np.array(sorted(exhaustion_points), np.int64)
        self.ascending = np.sort(np.append(self.lifetimes, 0))
        self.spent = np.cumsum(self.ascending)

    def slots_before(self, ticks: np.ndarray) -> np.ndarray:
        periods, offsets = np.divmod(ticks, self.period)
        n_exhausted = np.searchsorted(self.ascending, periods, "right") - 1
        slots = self.spent[n_exhausted] + periods * (self.period - n_exhausted)
        active_offsets = np.arange(self.period)
        for count in np.unique(n_exhausted):
            active_offsets = active_offsets[
                self.lifetimes[active_offsets] > self.ascending[count]
            ]
            mask = n_exhausted == count
            slots[mask] += np.searchsorted(active_offsets, offsets[mask])
        return slots

    def end_after(self, n_slots: int) -> int:
        """Return the first tick preceded by ``n_slots`` slots, or by all slots if there are fewer."""
        ticks = range(int(self.ascending[-1]) * self.period)
        return bisect_left(
            ticks,
            min(n_slots, self.blocks),
            key=lambda tick: self.slots_before(np.array([tick]))[0],
        )

    def default_end(self) -> int:
        """Return the mean source exhaustion tick over the ``_SCARCE_SHARE`` of blocks whose sources run out first.

        The result is raised if necessary so that at least ``_MIN_SHARE`` of all blocks are scheduled.
        """
        n_scarce = remaining = math.ceil(_SCARCE_SHARE * self.blocks)
        tick_sum = 0
        for tick, n_blocks in self.run_outs.tolist():
            tick_sum = tick_sum + tick * min(n_blocks, remaining)
            remaining = max(0, remaining - n_blocks)
        return max(
            tick_sum // max(1, n_scarce),
            self.end_after(math.ceil(_MIN_SHARE * self.blocks)),
        )


def schedule_sources(
    documents: DataFrame,
    weights: Mapping[Source, float],
    block_size: int = 1,
    size: Column | None = None,
    budget: int | None = None,
) -> DataFrame:
    """Assign each row of ``documents`` (``doc_id``, ``source``) a slot in a mixture with the given weights.

    A block holds ``block_size`` documents or, if ``size`` measures them in tokens or characters, the documents that
    start within a span of ``block_size`` units. ``weights`` are fractions of 1 with up to six decimal places, or any
    other numbers that sum to at most ``MAX_PERIOD`` after :func:`to_integer_weights`.

    Adds or replaces the columns ``position`` (the row's offset, in units, within its shuffled source); ``block``; the
    block's ``release``, ``deadline`` and ``slot``; and ``selected``. Read the selected rows ordered by slot and
    position. Once a source is exhausted, its slots are redistributed to the others in proportion to their weights.

    ``budget`` is the mixture's length in documents or units, rounded up to whole blocks; a source's last block counts
    as full. The default scales with the input: the mixture ends at the mean source exhaustion point of the 10% of
    blocks whose sources run out first, and includes at least half of all blocks. A source therefore affects the length
    only in proportion to its size, and sources already in the target proportions lose at most their last blocks.

    A null source is treated as its own source, and a null or negative size as 0. Sources without a positive weight get
    no slots and are not selected. Weights for sources with no documents are ignored. Duplicate rows are each scheduled.
    """
    if block_size < 1:
        raise ValueError("block_size must be at least 1")
    if budget is not None and budget < 0:
        raise ValueError("budget must not be negative")
    size = F.lit(1) if size is None else F.greatest(size.cast("long"), F.lit(0))
    sizes = _source_sizes(documents, size)
    sources = sorted(
        (source for source in sizes if sizes[source] and weights.get(source, 0) > 0),
        key=repr,
    )
    weights = to_integer_weights({source: weights[source] for source in sources})
    period = sum(weights.values())
    slots = dict(
        zip(sources, build_pfair_schedule(list(weights.values())), strict=True)
    )
    block_counts = {source: -(-sizes[source] // block_size) for source in sources}
    converter = _TickSlotConverter(list(slots.values()), list(block_counts.values()))
    end_tick = (
        converter.default_end()
        if budget is None
        else converter.end_after(-(-budget // block_size))
    )

    @F.arrow_udf("long")
    def ticks_to_slots(ticks: pa.Array) -> pa.Array:
        null_mask = ticks.is_null().to_numpy(zero_copy_only=False)
        return pa.array(
            converter.slots_before(ticks.fill_null(0).to_numpy()), mask=null_mask
        )

    schedule_rows = [
        (source, turn, slot)
        for source in sources
        for turn, slot in enumerate(slots[source])
    ]
    period_schedule_df = _build_broadcast_table(
        documents, schedule_rows, "turn_source", "turn", "turn_slot"
    )
    weight_rows = [
        (source, weights[source], block_counts[source]) for source in sources
    ]
    weights_df = _build_broadcast_table(
        documents, weight_rows, "weighted", "weight", "blocks"
    )
    scheduled_df = (
        _shuffle_within_sources(documents, size)
        .join(weights_df, F.expr("source <=> weighted"), "left")
        # Trailing zero-size rows belong to the source's last block.
        .withColumn("block", F.expr(f"least(position div {block_size}, blocks - 1)"))
        .join(
            period_schedule_df,
            F.expr("source <=> turn_source AND block % weight = turn"),
            "left",
        )
        .withColumn("tick", F.expr(f"block div weight * {period} + turn_slot"))
        .withColumn("release", ticks_to_slots(F.expr(f"block * {period} div weight")))
        .withColumn(
            "deadline",
            ticks_to_slots(F.expr(f"((block + 1) * {period} + weight - 1) div weight")),
        )
        .withColumn("slot", ticks_to_slots("tick"))
        .withColumn("selected", F.expr(f"(tick < {end_tick}) IS TRUE"))
    )
    added_cols = ["position", "block", "release", "deadline", "slot", "selected"]
    passthrough_cols = (
        F.col("row")[name].alias(name)
        for name in documents.columns
        if name.lower() not in added_cols
    )
    return scheduled_df.select(*passthrough_cols, *added_cols)


def mix_sources(
    documents: DataFrame,
    weights: Mapping[Source, float],
    block_size: int = 1,
    size: Column | None = None,
    budget: int | None = None,
) -> DataFrame:
    """Return the rows selected by :func:`schedule_sources`, with all their original columns unchanged."""
    size_col = (F.lit(1) if size is None else size).alias("size")
    wrapped_df = documents.select(
        "doc_id", "source", size_col, F.struct("*").alias("row")
    )
    return (
        schedule_sources(wrapped_df, weights, block_size, F.col("size"), budget)
        .filter("selected")
        .select("row.*")
    )


def _source_sizes(documents: DataFrame, size: Column) -> dict[Source, int]:
    sizes = (
        documents.groupBy(F.col("source").cast("string"))
        .agg(F.sum(size))
        .limit(MAX_PERIOD + 1)
        .collect()
    )
    if len(sizes) > MAX_PERIOD:
        raise ValueError(f"at most {MAX_PERIOD} sources can be mixed")
    return dict(sizes)


def _build_broadcast_table(
    df: DataFrame, rows: list[tuple], source_col: str, *int_cols: str
) -> DataFrame:
    """Build a broadcast lookup table with a source column and integer columns. It has at most ``MAX_PERIOD`` rows."""
    schema = pa.struct(
        [(source_col, pa.string()), *((name, pa.int64()) for name in int_cols)]
    )
    return F.broadcast(
        df.sparkSession.createDataFrame(
            pa.Table.from_struct_array(pa.array(rows, schema))
        )
    )


def _shuffle_within_sources(documents: DataFrame, size: Column) -> DataFrame:
    """Return ``(source, position, row)``, with positions within each source ordered by a hash of ``doc_id``.

    Each source is split into enough hash ranges to distribute it across all tasks. Positions come from a two-level
    prefix sum of sizes: over rows within a range, and over ranges within a source.
    """
    n_ranges = _RANGES_PER_PARTITION * int(
        documents.sparkSession.conf.get("spark.sql.shuffle.partitions")
    )
    # Wrap the source in a struct to make the join key null-safe.
    source_key = F.struct(F.col("source").cast("string").alias("source"))
    id_hash = F.pmod(F.xxhash64(F.lit("mixing"), "doc_id"), _HASH_SPACE_SIZE)
    hashed_df = documents.select(
        source_key,
        F.floor(id_hash / _HASH_SPACE_SIZE * n_ranges),
        id_hash,
        size,
        F.struct("*"),
    )
    hashed_df = hashed_df.toDF("origin", "range", "draw", "size", "row")
    range_keys = ["origin", "range"]

    def sum_preceding_sizes(
        partition_cols: list[str], *order_cols: Column | str
    ) -> Column:
        window = (
            Window.partitionBy(*partition_cols)
            .orderBy(*order_cols)
            .rowsBetween(Window.unboundedPreceding, 0)
        )
        return F.sum("size").over(window) - F.col("size")

    range_sizes_df = hashed_df.groupBy(*range_keys).agg(F.sum("size").alias("size"))
    range_starts_df = store(
        range_sizes_df.select(
            *range_keys, sum_preceding_sizes(["origin"], "range").alias("start")
        )
    )
    offsets_df = hashed_df.withColumn(
        "offset", sum_preceding_sizes(range_keys, "draw", F.xxhash64(F.to_json("row")))
    ).join(range_starts_df, range_keys)
    return offsets_df.selectExpr("origin.source", "start + offset AS position", "row")
