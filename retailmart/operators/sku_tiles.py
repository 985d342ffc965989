"""Partitioning of the purchase matrix into user groups and SKU tiles, and the task-level operations on them.

A *patch* is the sparse submatrix for one group and one tile, co-located with its group. A *tile* holds the block's rows
for its SKUs and also stays in its partition. Both are stored in RDDs keyed by group or tile id because an RDD, unlike a
DataFrame, preserves its partitioning through Python code. Only ``(sender, payload)`` messages are shuffled between them.
"""

from collections.abc import Callable, Iterable, Iterator
from functools import reduce
from itertools import islice
from math import prod
from typing import Any, NamedTuple, TypedDict

import numpy as np
import pyarrow as pa
from pyspark import RDD
from pyspark.sql import DataFrame, SparkSession

from retailmart.functions.arrays import from_matrix, to_matrix

_BATCHES_PER_CHUNK = 16
_ROWS_PER_CHUNK = 2048
# Multiples of this step are closed under addition, so quantized columns stay compressible when multiplied by a 0/1
# matrix. Quantization rotates a unit-norm column by about 0.001 radians for a million SKUs and 0.035 for a billion.
_QUANTIZATION_STEP = 2.0**-18
_MAX_QUANTIZED_VALUE = 2.0**53


class SparseSubmatrix(TypedDict):
    """Entries in coordinate (COO) format: ``users`` holds user indices and ``skus`` holds indices into ``sku_ids``.

    If all weights are equal, only one is stored.
    """

    tile: int
    sku_ids: np.ndarray
    users: np.ndarray
    skus: np.ndarray
    weights: np.ndarray


class Tile(TypedDict):
    """Rows of the block, the row indices of each group's SKUs (``places``), and heavy-user entries (``wholesale``)."""

    sku_ids: np.ndarray
    values: np.ndarray
    places: dict[int, np.ndarray]
    wholesale: SparseSubmatrix | None


class CompressedMatrix(NamedTuple):
    """A quantized matrix stored as ``width``-byte integers, split into byte planes and compressed."""

    shape: tuple[int, ...]
    width: int
    content: bytes


def serialize_by_key(df: DataFrame, *sort_columns: str) -> RDD:
    """Serialize rows into compressed chunks sorted by ``sort_columns``, split and keyed by the first sort column."""

    def serialize_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        while buffered := list(islice(batches, _BATCHES_PER_CHUNK)):
            table = pa.Table.from_batches(buffered)
            table = table.take(
                np.lexsort([table[name].to_numpy() for name in reversed(sort_columns)])
            )
            key_runs = np.unique(
                table[sort_columns[0]].to_numpy(), return_index=True, return_counts=True
            )
            chunks = [
                _serialize_table(table.slice(start, size))
                for start, size in zip(*key_runs[1:], strict=True)
            ]
            yield pa.record_batch(
                {"key": key_runs[0].astype(np.int32), "content": chunks}
            )

    return df.mapInArrow(serialize_batches, "key int, content binary").rdd.map(tuple)


def _serialize_table(table: pa.Table) -> bytes:
    sink = pa.BufferOutputStream()
    options = pa.ipc.IpcWriteOptions(compression="zstd", use_threads=False)
    with pa.ipc.new_stream(sink, table.schema, options=options) as writer:
        writer.write_table(table)
    return sink.getvalue().to_pybytes()


def _deserialize_tables(*contents: bytes) -> pa.Table:
    options = pa.ipc.IpcReadOptions(use_threads=False)
    return pa.concat_tables(
        pa.ipc.open_stream(content, options=options).read_all() for content in contents
    )


def cogroup_by_key(count: int, *sources: RDD) -> RDD:
    """Cogroup the sources into ``count`` partitions, returning one list of values per source for each key."""
    source_ids = range(len(sources))
    tagged = (
        source.mapValues(lambda value, source_id=source_id: (source_id, value))
        for source_id, source in enumerate(sources)
    )
    grouped = reduce(
        RDD.union, (source.partitionBy(count) for source in tagged)
    ).groupByKey(count)
    return grouped.mapValues(
        lambda values: [
            [value for tag, value in values if tag == source_id]
            for source_id in source_ids
        ]
    )


def cogroup_with_cached(messages: RDD, cached: RDD) -> RDD:
    """Cogroup each key's ``cached`` patches or tiles with its messages by sender, shuffling only the messages."""

    def split_by_type(values: Iterable) -> tuple[list, dict]:
        return [value for value in values if isinstance(value, dict)], dict(
            v for v in values if isinstance(v, tuple)
        )

    num_partitions = cached.getNumPartitions()
    partitioned = messages.partitionBy(num_partitions)
    # Both sides are batched pickles. Unless their deserializers match, union reserializes one side in a second Python
    # process per task.
    partitioned._jrdd_deserializer = cached._jrdd_deserializer
    return cached.union(partitioned).groupByKey(num_partitions).mapValues(split_by_type)


def _compact_weights(weights: np.ndarray) -> np.ndarray:
    return np.array(weights[:1] if np.all(weights == weights[0]) else weights)


def _build_submatrix(
    tile: int,
    sorted_user_ids: np.ndarray,
    user_ids: np.ndarray,
    sku_ids: np.ndarray,
    weights: np.ndarray,
) -> SparseSubmatrix:
    order = np.lexsort((sku_ids, user_ids))
    unique_sku_ids, sku_indices = np.unique(sku_ids[order], return_inverse=True)
    return {
        "tile": tile,
        "sku_ids": unique_sku_ids,
        "users": _find_indices(sorted_user_ids, user_ids[order]),
        "skus": sku_indices.astype(np.min_scalar_type(len(unique_sku_ids))),
        "weights": _compact_weights(weights[order]),
    }


def _find_indices(sorted_ids: np.ndarray, ids: np.ndarray) -> np.ndarray:
    return np.searchsorted(sorted_ids, ids).astype(np.min_scalar_type(len(sorted_ids)))


def cut_patches(
    tile_count: int, contents: Iterable[bytes]
) -> Iterator[SparseSubmatrix]:
    """Yield a group's patches from serialized chunks of its entries. Each chunk must be sorted by tile."""
    chunks, user_ids = [], []
    for entries in map(_deserialize_tables, contents):
        weights = np.broadcast_to(
            _compact_weights(entries["weight"].to_numpy()), len(entries)
        )
        offsets = np.searchsorted(entries["tile"].to_numpy(), np.arange(tile_count + 1))
        chunks.append(
            (
                offsets,
                [np.array(entries["user_id"]), np.array(entries["sku_id"]), weights],
            )
        )
        user_ids.append(entries["user_id"].unique())
    sorted_user_ids = np.sort(pa.chunked_array(user_ids).unique().to_numpy())
    del user_ids
    pa.default_memory_pool().release_unused()
    for tile_id in range(tile_count):
        slices = (
            [column[offsets[tile_id] : offsets[tile_id + 1]] for column in columns]
            for offsets, columns in chunks
        )
        users, skus, weights = map(np.concatenate, zip(*slices, strict=True))
        if len(users):
            yield _build_submatrix(tile_id, sorted_user_ids, users, skus, weights)


def first_tile(
    width: int, wholesale_ids: np.ndarray, gathered: tuple[int, Any]
) -> tuple[int, Tile]:
    """Initialize a tile from its serialized initial factors, each group's SKU ids and serialized heavy-user entries."""
    tile_id, (factor_chunks, group_skus, heavy_user_chunks) = gathered
    initial_factors = _deserialize_tables(*factor_chunks).sort_by("sku_id")
    sku_ids = initial_factors["sku_id"].to_numpy()
    heavy_user_patch = None
    if len(heavy_user_chunks):
        columns = (
            _deserialize_tables(*heavy_user_chunks)
            .select(["user_id", "sku_id", "weight"])
            .columns
        )
        heavy_user_patch = _build_submatrix(
            tile_id, wholesale_ids, *(column.to_numpy() for column in columns)
        )
    return tile_id, {
        "sku_ids": sku_ids,
        "values": to_matrix(initial_factors["factors"], width),
        "places": {
            group_id: _find_indices(sku_ids, ids) for group_id, ids in group_skus
        },
        "wholesale": heavy_user_patch,
    }


def _accumulate_user_factors(
    tastes: np.ndarray, patch: SparseSubmatrix, columns: np.ndarray
) -> None:
    """Add a patch's contribution to ``A X`` to ``tastes`` in place. Matrices here and in messages are transposed."""
    users = patch["users"].astype(np.intp)
    skus = patch["skus"].astype(np.intp)
    for factor, column in zip(tastes, columns, strict=True):
        np.add.at(factor, users, column[skus] * patch["weights"])


def _partial_transpose_product(
    patch: SparseSubmatrix, tastes: np.ndarray
) -> np.ndarray:
    """Compute a patch's contribution to ``A'`` times the user factors in ``tastes``."""
    users = patch["users"].astype(np.intp)
    skus = patch["skus"].astype(np.intp)
    return np.stack(
        [np.bincount(skus, factor[users] * patch["weights"]) for factor in tastes]
    )


def _compress_matrix(values: np.ndarray) -> np.ndarray | CompressedMatrix:
    """Losslessly compress a matrix if all its values lie on the quantization grid; otherwise return it unchanged."""
    scaled = values.ravel() / _QUANTIZATION_STEP
    quantized = scaled.clip(-_MAX_QUANTIZED_VALUE, _MAX_QUANTIZED_VALUE).astype(
        np.int64
    )
    if not np.array_equal(quantized, scaled):
        return values
    # Zigzag encoding moves the sign to the lowest bit, so small values of either sign have all-zero high bytes.
    zigzag = (quantized << 1) ^ (quantized >> 63)
    width = np.min_scalar_type(zigzag.max()).itemsize
    byte_planes = zigzag.astype(f"<u{width}").view(np.uint8).reshape(-1, width).T.copy()
    return CompressedMatrix(
        values.shape, width, pa.compress(byte_planes, "zstd", asbytes=True)
    )


def _decompress_matrix(payload: np.ndarray | CompressedMatrix) -> np.ndarray:
    if isinstance(payload, np.ndarray):
        return payload
    byte_planes = np.frombuffer(
        pa.decompress(payload.content, prod(payload.shape) * payload.width, "zstd"),
        np.uint8,
    )
    zigzag = np.stack(np.split(byte_planes, payload.width), axis=1).view(
        f"<u{payload.width}"
    )
    return ((zigzag >> 1) ^ -(zigzag & 1)).view(f"i{payload.width}").reshape(
        payload.shape
    ) * _QUANTIZATION_STEP


def combine(steps: list[np.ndarray], shortened: int, tile: Tile) -> Tile:
    """Multiply a tile by each matrix in ``steps`` in order, then quantize its last ``shortened`` columns."""
    values = reduce(np.matmul, steps, tile["values"])
    if shortened:
        values = np.hstack(
            [
                values[:, :-shortened],
                np.rint(values[:, -shortened:] / _QUANTIZATION_STEP)
                * _QUANTIZATION_STEP,
            ]
        )
    return {**tile, "values": values}


def send_rows(count: int, keyed: tuple[int, Tile]) -> Iterator[tuple[int, tuple]]:
    """Emit one message per group with the tile's last ``count`` columns, restricted to that group's SKUs."""
    tile_id, tile = keyed
    columns = tile["values"].T[-count:].copy()
    return (
        (group_id, (tile_id, _compress_matrix(columns.take(indices, axis=1))))
        for group_id, indices in tile["places"].items()
    )


def send_shares(
    count: int, delivered: tuple[int, tuple[list[SparseSubmatrix], dict]]
) -> Iterator[tuple[int, tuple]]:
    """Emit one message per tile with the group's contribution to ``A'A X``."""
    group_id, (patches, factors_by_tile) = delivered
    user_factors = np.zeros(
        (count, 1 + max(int(patch["users"][-1]) for patch in patches))
    )
    for patch in patches:
        _accumulate_user_factors(
            user_factors, patch, _decompress_matrix(factors_by_tile[patch["tile"]])
        )
    return (
        (
            patch["tile"],
            (
                group_id,
                _compress_matrix(_partial_transpose_product(patch, user_factors)),
            ),
        )
        for patch in patches
    )


def wholesale_tastes(shape: tuple[int, int], tile: Tile) -> np.ndarray:
    """Compute a tile's contribution to the heavy users' rows of ``A X``."""
    user_factors = np.zeros(shape)
    if patch := tile["wholesale"]:
        _accumulate_user_factors(
            user_factors,
            patch,
            tile["values"][
                _find_indices(tile["sku_ids"], patch["sku_ids"]), -len(user_factors) :
            ].T,
        )
    return user_factors


def add_product(
    combined: Callable[[Tile], Tile],
    tastes: np.ndarray,
    delivered: tuple[list[Tile], dict],
) -> Tile:
    """Sum the partial products of the groups and heavy users, and append the result to the tile as new columns.

    ``tastes`` holds the heavy users' factors.
    """
    (tile,), partial_products = delivered
    product = np.zeros((len(tile["sku_ids"]), len(tastes)))
    for group_id in sorted(partial_products):
        product[tile["places"][group_id]] += _decompress_matrix(
            partial_products[group_id]
        ).T
    if patch := tile["wholesale"]:
        product[
            _find_indices(tile["sku_ids"], patch["sku_ids"])
        ] += _partial_transpose_product(patch, tastes).T
    return {**tile, "values": np.hstack([combined(tile)["values"], product])}


def triangle(*parts: np.ndarray) -> np.ndarray:
    """Return the QR R factor of the stacked matrices. It has the same Gram matrix and no more rows than columns."""
    return np.linalg.qr(np.vstack(parts), mode="r")


def summary(tile: Tile) -> np.ndarray:
    """Compute a tile's R factor by applying :func:`triangle` chunk by chunk."""
    values = tile["values"]
    return reduce(
        triangle,
        np.split(values, range(_ROWS_PER_CHUNK, len(values), _ROWS_PER_CHUNK)),
        values[:0],
    )


def _serialize_tile(tile: Tile) -> tuple[bytes]:
    return (
        _serialize_table(
            pa.table(
                {"sku_id": tile["sku_ids"], "factors": from_matrix(tile["values"])}
            )
        ),
    )


def _deserialize_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    return (
        decoded
        for batch in batches
        for content in batch["content"]
        for decoded in _deserialize_tables(content.as_py()).to_batches()
    )


def tiles_to_dataframe(tiles: RDD, spark: SparkSession, schema: str) -> DataFrame:
    """Convert an RDD of tiles to a DataFrame of ``sku_id, factors``."""
    serialized = spark.createDataFrame(
        tiles.values().map(_serialize_tile), "content binary"
    )
    return serialized.mapInArrow(_deserialize_batches, schema)
