"""A tall-and-skinny dense matrix with one row per SKU, and its product with the purchase matrix.

Factorizing the user-by-SKU matrix A requires repeated products ``A'A X`` with such a block X. Users are partitioned
once into groups of bounded size that are cached on the executors, and each product is the sum of the groups' partial
products. The block is distributed across the executors in tiles. As with a join, it is broadcast instead only if the
whole block fits within ``spark.sql.autoBroadcastJoinThreshold``. Both implementations are initialized from the same
SKU id hashes and produce the same factors.
"""

from collections.abc import Callable, Iterable, Iterator
from contextlib import closing
from functools import partial, reduce
from math import ceil
from typing import Protocol

import numpy as np
import pyarrow as pa
from pyspark import RDD, Broadcast, StorageLevel
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from retailmart.functions.arrays import from_matrix, to_matrix
from retailmart.functions.vectors import aggregate_elementwise
from retailmart.operators import sku_tiles
from retailmart.operators.joins import get_broadcast_threshold
from retailmart.sources.scratch import materialize, create_scratch_dir

_MIN_ENTRIES_PER_GROUP = 50_000
_MAX_ENTRIES_PER_GROUP = 8_000_000
_ENTRIES_PER_ROW = 1 << 16
# Users with more than roughly this many SKUs are heavy users and are not assigned to a group.
_LONGEST_BASKET = 100_000
_MAX_BASKET_SAMPLE_SIZE = 1000
_SKUS_PER_TILE = 1 << 13
_TILES_PER_TASK = 4
# Checkpoint interval. Bounds the number of passes that Spark recomputes after losing an executor.
_PASSES_PER_SAVE = 16
_STORAGE_LEVEL = StorageLevel.MEMORY_AND_DISK
_MERGED_AT_ONCE = 64
_COLLECT_LIMIT = 16 << 20
_VECTOR_SCHEMA = "sku_id bigint, factors array<double>"
_PACKED_DTYPES = {"users": np.int32, "skus": np.int32, "weights": np.float64}
_PACKED_SCHEMA = ", ".join(f"{name} binary" for name in _PACKED_DTYPES)


class SkuBlock(Protocol):
    """Block operations required by the factorization. Local inputs and outputs are bounded by the block's width."""

    def gram(self) -> np.ndarray:
        """Return the Gram matrix of the columns."""

    def combine(self, coefficients: np.ndarray) -> None:
        """Replace the columns with linear combinations of them."""

    def extend(self, count: int) -> None:
        """Append ``A'A`` times the last ``count`` columns, in one pass over the purchases."""

    def to_table(self) -> DataFrame:
        """Return the block as a DataFrame of ``sku_id, factors``."""

    def close(self) -> None:
        """Release cached data and other resources held between passes."""


def create_random_block(
    entries: DataFrame, width: int, max_width: int, may_round: bool = False
) -> closing[SkuBlock]:
    """A repeatable random block for ``user_id, sku_id, weight`` entries that may grow to ``widest`` columns.

    With ``may_round``, the block may round columns of about unit length before it multiplies them, so that they and
    their product travel in few bytes. It then keeps them as rounded, and their product has full precision.
    """
    random_exprs = ", ".join(
        f"xxhash64(sku_id, {column}) / pow(2, 63)" for column in range(width)
    )
    # Materialize, because every read would otherwise shuffle each SKU once per task that contains it.
    sku_counts = materialize(entries.groupBy("sku_id").count())
    initial_factors = sku_counts.selectExpr(
        "sku_id", f"array({random_exprs}) as factors", "count"
    )
    max_broadcast_skus = max(get_broadcast_threshold(entries.sparkSession), 0) // (
        8 * max_width
    )
    # Collecting one row past the limit is enough to detect a block that is too large to broadcast.
    head = initial_factors.limit(max_broadcast_skus + 1).toArrow()
    if len(head) <= max_broadcast_skus:
        return closing(BroadcastBlock(entries, head, width))
    return closing(TiledBlock(entries, initial_factors, width, may_round))


def _group_count(entries: DataFrame, size: int) -> int:
    """Return the number of user groups to partition ``size`` entries into."""
    parallelism = min(
        entries.sparkSession.sparkContext.defaultParallelism,
        ceil(size / _MIN_ENTRIES_PER_GROUP),
    )
    return max(2, parallelism, ceil(size / _MAX_ENTRIES_PER_GROUP))


def _pack_entries(entries: pa.Table, sku_ids: np.ndarray) -> pa.Table:
    """Pack a group's entries into binary chunks of indices and weights, so later passes avoid per-row conversion."""
    columns = {
        "users": np.unique(entries["user_id"].to_numpy(), return_inverse=True)[1],
        "skus": np.searchsorted(sku_ids, entries["sku_id"].to_numpy()),
        "weights": entries["weight"].to_numpy(),
    }
    offsets = range(_ENTRIES_PER_ROW, len(entries), _ENTRIES_PER_ROW)
    chunks = {
        name: np.split(values.astype(_PACKED_DTYPES[name]), offsets)
        for name, values in columns.items()
    }
    return pa.table(
        {name: [chunk.tobytes() for chunk in chunks[name]] for name in _PACKED_DTYPES}
    )


def _partial_gram_product(packed: pa.Table, vectors: np.ndarray) -> np.ndarray:
    """Compute one group's contribution to ``A'A X``. The rows of X must match the SKU order used for packing."""
    users, skus, weights = (
        np.frombuffer(b"".join(packed[name].to_pylist()), dtype)
        for name, dtype in _PACKED_DTYPES.items()
    )
    users, skus = users.astype(np.intp), skus.astype(np.intp)
    user_factors = (
        np.bincount(users, column[skus] * weights)
        for column in np.ascontiguousarray(vectors.T)
    )
    return np.stack(
        [
            np.bincount(skus, factor[users] * weights, len(vectors))
            for factor in user_factors
        ],
        axis=1,
    )


def _pack_partition(
    sku_ids: Broadcast, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    if batches := list(batches):
        yield from _pack_entries(
            pa.Table.from_batches(batches), sku_ids.value
        ).to_batches()


def _partition_gram_product(
    block: Broadcast, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    if batches := list(batches):
        partial_product = _partial_gram_product(
            pa.Table.from_batches(batches), block.value
        )
        nonzero_rows = np.flatnonzero(partial_product.any(axis=1))
        yield pa.record_batch(
            {
                "place": nonzero_rows,
                "factors": from_matrix(partial_product[nonzero_rows]),
            }
        )


class BroadcastBlock:
    """A block small enough to broadcast. Each product takes one scan of the cached groups."""

    def __init__(self, entries: DataFrame, start: pa.Table, width: int):
        self._spark = entries.sparkSession
        start = start.sort_by("sku_id")
        self._sku_ids = self._spark.sparkContext.broadcast(start["sku_id"].to_numpy())
        self._values = to_matrix(start["factors"], width)
        self._groups = _group_count(entries, start["count"].to_numpy().sum())
        partitioned = entries.repartition(self._groups, "user_id")
        self._packed = partitioned.mapInArrow(
            partial(_pack_partition, self._sku_ids), _PACKED_SCHEMA
        ).persist()

    def gram(self) -> np.ndarray:
        return self._values.T @ self._values

    def combine(self, coefficients: np.ndarray) -> None:
        self._values = self._values @ coefficients

    def extend(self, count: int) -> None:
        product = np.zeros((len(self._values), count))
        broadcast_block = self._spark.sparkContext.broadcast(
            self._values[:, -count:].copy()
        )
        partial_products = self._packed.mapInArrow(
            partial(_partition_gram_product, broadcast_block),
            "place bigint, factors array<double>",
        )
        if self._groups * product.nbytes > _COLLECT_LIMIT:
            partial_products = partial_products.groupBy("place").agg(
                aggregate_elementwise("sum", "factors", count).alias("factors")
            )
        collected = partial_products.toArrow()
        broadcast_block.destroy()
        np.add.at(
            product,
            collected["place"].to_numpy(),
            to_matrix(collected["factors"], count),
        )
        self._values = np.hstack([self._values, product])

    def to_table(self) -> DataFrame:
        factors = pa.table(
            {"sku_id": self._sku_ids.value, "factors": from_matrix(self._values)}
        )
        return self._spark.createDataFrame(factors, _VECTOR_SCHEMA)

    def close(self) -> None:
        self._packed.unpersist()
        self._sku_ids.unpersist()


def _hash_bucket(column: str, count: int) -> Column:
    return F.pmod(F.xxhash64(column), count).cast("int")


def _find_heavy_users(entries: DataFrame) -> list[int]:
    """Return the ids of users with too many SKUs to be assigned to a group.

    Counts are estimated from a sample, which only affects where entries are stored, never which ones are included.
    """
    fraction = min(_MAX_BASKET_SAMPLE_SIZE / _LONGEST_BASKET, 1.0)
    sample_counts = (
        entries.select("user_id").sample(fraction, seed=0).groupBy("user_id").count()
    )
    return sorted(
        row.user_id
        for row in sample_counts.filter(
            F.col("count") > fraction * _LONGEST_BASKET
        ).collect()
    )


class TiledBlock:
    """A block of any size, cached in tiles of bounded size that are never shuffled during multiplication.

    For each product, a group receives only the rows for its own SKUs, so even a SKU bought by every user is sent just
    once per group. Entries of heavy (wholesale) users are co-located with the tiles instead, and only their few
    aggregated vectors are collected.
    """

    def __init__(
        self, entries: DataFrame, start: DataFrame, width: int, may_round: bool
    ):
        self._spark = entries.sparkSession
        self._short = may_round
        num_skus, num_entries = start.agg(F.count("*"), F.sum("count")).first()
        num_groups = _group_count(entries, num_entries)
        parallelism = min(num_groups, self._spark.sparkContext.defaultParallelism)
        num_tiles = max(parallelism, ceil(num_skus / _SKUS_PER_TILE))
        self._wholesale = _find_heavy_users(entries)
        is_heavy_user = F.col("user_id").isin(self._wholesale)

        bucketed = entries.withColumns(
            {
                "group": _hash_bucket("user_id", num_groups),
                "tile": _hash_bucket("sku_id", num_tiles),
            }
        )
        grouped = sku_tiles.serialize_by_key(
            bucketed.filter(~is_heavy_user), "group", "tile"
        ).groupByKey(num_groups)
        self._patches = grouped.flatMapValues(
            partial(sku_tiles.cut_patches, num_tiles)
        ).persist(_STORAGE_LEVEL)
        group_skus = self._patches.map(
            lambda kv: (kv[1]["tile"], (kv[0], kv[1]["sku_ids"]))
        )
        factor_chunks = sku_tiles.serialize_by_key(
            start.select(
                "sku_id", "factors", _hash_bucket("sku_id", num_tiles).alias("tile")
            ),
            "tile",
        )
        heavy_user_chunks = sku_tiles.serialize_by_key(
            bucketed.filter(is_heavy_user), "tile"
        )
        cogrouped = sku_tiles.cogroup_by_key(
            max(parallelism, ceil(num_tiles / _TILES_PER_TASK)),
            factor_chunks,
            group_skus,
            heavy_user_chunks,
        )
        self._tiles = None
        self._saved = None
        self._passes = 0
        init_tile = partial(sku_tiles.first_tile, width, np.array(self._wholesale))
        self._keep(cogrouped.map(init_tile, preservesPartitioning=True))

    def gram(self) -> np.ndarray:
        summary = reduce(np.matmul, self._steps, self._summary)
        return summary.T @ summary

    def combine(self, coefficients: np.ndarray) -> None:
        # Linear combinations are applied lazily on read, so each product rewrites the tiles only once.
        self._steps = [*self._steps, coefficients]

    def extend(self, count: int) -> None:
        combine = partial(sku_tiles.combine, self._steps, count if self._short else 0)
        combined = self._tiles.mapValues(combine)
        heavy_user_factors = np.zeros((count, len(self._wholesale)))
        if self._wholesale:
            heavy_user_factors = _reduce_matrices(
                combined.values().map(
                    partial(sku_tiles.wholesale_tastes, heavy_user_factors.shape)
                ),
                np.add,
            )
        rows = combined.flatMap(partial(sku_tiles.send_rows, count))
        partial_products = sku_tiles.cogroup_with_cached(rows, self._patches).flatMap(
            partial(sku_tiles.send_shares, count)
        )
        tiles = sku_tiles.cogroup_with_cached(partial_products, self._tiles).mapValues(
            partial(sku_tiles.add_product, combine, heavy_user_factors)
        )
        self._passes += 1
        self._keep(tiles if self._passes % _PASSES_PER_SAVE else self._save(tiles))

    def to_table(self) -> DataFrame:
        combined = self._tiles.mapValues(partial(sku_tiles.combine, self._steps, 0))
        return sku_tiles.tiles_to_dataframe(combined, self._spark, _VECTOR_SCHEMA)

    def close(self) -> None:
        self._patches.unpersist()
        self._tiles.unpersist()
        if self._saved is not None:
            self._saved.remove()

    def _keep(self, tiles: RDD) -> None:
        """Cache the tiles and their R factor, which gives the Gram matrix of any linear combination of the columns."""
        previous_tiles, self._tiles, self._steps = (
            self._tiles,
            tiles.persist(_STORAGE_LEVEL),
            [],
        )
        self._summary = _reduce_matrices(
            self._tiles.values().map(sku_tiles.summary), sku_tiles.triangle
        )
        if previous_tiles is not None:
            previous_tiles.unpersist()

    def _save(self, tiles: RDD) -> RDD:
        """Checkpoint the tiles to scratch space and read them back to truncate their lineage."""
        previous_checkpoint, self._saved = self._saved, create_scratch_dir(
            self._spark, "tiles"
        )
        tiles.saveAsPickleFile(self._saved.location.path, batchSize=1)
        if previous_checkpoint is not None:
            previous_checkpoint.remove()
        return self._spark.sparkContext.pickleFile(
            self._saved.location.path
        ).partitionBy(tiles.getNumPartitions())


def _reduce_matrices(
    matrices: RDD, merge: Callable[[np.ndarray, np.ndarray], np.ndarray]
) -> np.ndarray:
    """Reduce an RDD of small matrices to one, merging on the executors first if there are many partitions."""
    return (
        matrices.treeReduce(merge)
        if matrices.getNumPartitions() > _MERGED_AT_ONCE
        else matrices.reduce(merge)
    )
