"""Exact nearest neighbours of binary codes, by incremental multi-index hashing (Norouzi, Punjani and Fleet, 2012).

A code is split into ``m`` segments of 16 bits, each with its own hash table. Step ``t`` of a search probes table
``t % m`` for the buckets at distance ``t // m`` from the query's segment. A code that is still unseen after step ``t``
differs from the query in more than ``t`` bits, so the search ends once its k-th verified distance is at most ``t``.

Rows are hash-partitioned into shards and queries into blocks. Each task indexes one shard and runs one query block
against it, then the per-shard results are merged. Nothing is broadcast or collected.
"""

import math
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from retailmart.llm.arrays import bounded_slices, offsets_of, owners, concat_ranges
from retailmart.llm.frames import store
from retailmart.llm.texts import pack_texts
from retailmart.operators.ranking import top_n_per_group

_SEGMENT_BITS = 16
_CANDIDATE_BATCH_SIZE = 1 << 19


def binary_quantize(vector: Column | str) -> Column:
    """Encode a vector with one bit per component, set where the component is positive. An empty vector returns null."""

    def encode_nibble(offset: Column) -> Column:
        signs = (
            F.nanvl(F.get(vector, offset + bit), F.lit(0.0)) > 0 for bit in range(4)
        )
        return F.hex(
            sum(
                F.when(positive, 8 >> bit).otherwise(0)
                for bit, positive in enumerate(signs)
            )
        )

    offsets = F.sequence(
        F.lit(0), (F.ceil(F.array_size(vector) / 8) * 8 - 1).cast("int"), F.lit(4)
    )
    return F.when(
        F.array_size(vector) > 0,
        F.unhex(F.array_join(F.transform(offsets, encode_nibble), "")),
    )


def find_nearest_neighbors(
    corpus: DataFrame,
    queries: DataFrame,
    k: int = 10,
    shard_rows: int = 1 << 20,
    block_rows: int = 1 << 17,
) -> DataFrame:
    """Return ``(query_id, rank, neighbor_id, distance)`` for each query's ``k`` nearest rows by Hamming distance.

    Both inputs have an integer ``id`` and a binary ``code``; shorter codes are right-padded with zeros. Ties are broken
    by lowest id, and a query that is also in the corpus matches itself. Each task holds about ``shard_rows`` corpus
    rows and ``block_rows`` queries.

    Rows and queries with a null id or code are dropped, and ids are deduplicated, keeping the smallest code. If the
    corpus has fewer than ``k`` rows, all of them are returned. Other columns are ignored.
    """
    corpus, queries = (
        store(
            df.groupBy(F.col("id").cast("long").alias("id"))
            .agg(F.min("code").alias("code"))
            .dropna()
        )
        for df in (corpus, queries)
    )
    (n_rows, row_bytes), (n_queries, query_bytes) = (
        df.agg(F.count("*"), F.coalesce(F.max(F.length("code")), F.lit(0))).first()
        for df in (corpus, queries)
    )
    # A square grid keeps all cores busy while minimizing replication of rows and queries.
    grid_size = math.sqrt(corpus.sparkSession.sparkContext.defaultParallelism)
    n_shards = math.ceil(max(n_rows / shard_rows, grid_size))
    n_blocks = math.ceil(max(n_queries / block_rows, grid_size))
    code = F.rpad(
        "code", 2 * math.ceil(max(row_bytes, query_bytes, 1) / 2), F.lit(b"\0")
    ).alias("code")

    def assign_bucket(n_buckets: int) -> Column:
        return F.pmod(F.xxhash64("id"), n_buckets).cast("int")

    def explode_buckets(n_buckets: int) -> Column:
        return F.explode(F.sequence(F.lit(0), F.lit(n_buckets - 1)))

    def search(shard: pa.Table, block: pa.Table) -> pa.Table:
        return _search_shard(shard, block, k)

    shards = corpus.select(
        "id",
        code,
        assign_bucket(n_shards).alias("shard"),
        explode_buckets(n_blocks).alias("block"),
    )
    blocks = queries.select(
        "id",
        code,
        explode_buckets(n_shards).alias("shard"),
        assign_bucket(n_blocks).alias("block"),
    )
    cogrouped = shards.groupBy("shard", "block").cogroup(
        blocks.groupBy("shard", "block")
    )
    candidates = cogrouped.applyInArrow(
        search, "query_id long, neighbor_id long, distance long"
    )
    top_k = top_n_per_group(
        candidates, ["query_id"], ["distance", "neighbor_id"], k, "rank"
    )
    return top_k.select(
        "query_id", "rank", "neighbor_id", F.col("distance").cast("int")
    )


def _search_shard(shard: pa.Table, block: pa.Table, k: int) -> pa.Table:
    neighbors = np.zeros((3, 0), np.int64)
    if len(shard) and len(block):
        shard = shard.sort_by("id")
        codes = _split_code_segments(shard)
        ids = shard["id"].to_numpy()
        # Among rows with the same code, only the k lowest ids can appear in any query's top k.
        code_groups = np.unique(codes, axis=0, return_inverse=True)[1]
        eligible = np.sort(
            _top_k_per_group(code_groups, np.argsort(code_groups, kind="stable"), k)
        )
        query, row, distance = _MultiIndexHash(codes[eligible]).nearest(
            _split_code_segments(block), min(k, len(eligible))
        )
        neighbors = block["id"].to_numpy()[query], ids[eligible][row], distance
    return pa.table(list(neighbors), ["query_id", "neighbor_id", "distance"])


def _split_code_segments(table: pa.Table) -> np.ndarray:
    return np.frombuffer(
        pack_texts(table["code"].combine_chunks())[0], np.uint16
    ).reshape(len(table), -1)


def _top_k_per_group(groups: np.ndarray, order: np.ndarray, k: int) -> np.ndarray:
    """Return the first ``k`` indices per group from ``order``, which must sort ``groups`` in ascending order."""
    sorted_groups = groups[order]
    return order[
        np.arange(len(order)) - np.searchsorted(sorted_groups, sorted_groups) < k
    ]


class _MultiIndexHash:
    """One hash table per segment, stored as row indices sorted by segment value plus bucket offsets."""

    def __init__(self, codes: np.ndarray):
        self._codes = codes
        bucket_sizes = map(partial(np.bincount, minlength=1 << _SEGMENT_BITS), codes.T)
        self._tables = list(
            zip(map(np.argsort, codes.T), map(offsets_of, bucket_sizes), strict=True)
        )

    def nearest(self, queries: np.ndarray, k: int) -> np.ndarray:
        """Return ``(query, row, distance)`` for each query's ``k`` nearest rows. Requires at least ``k`` rows."""
        n_segments = len(self._tables)
        popcounts = np.bitwise_count(np.arange(1 << _SEGMENT_BITS))
        top_k = np.zeros((3, 0), np.int64)
        kth_distance = np.full(len(queries), n_segments * _SEGMENT_BITS)
        active, step = np.arange(len(queries)), 0
        while len(active):
            radius, segment = divmod(step, n_segments)
            masks = np.flatnonzero(popcounts == radius)
            for active_idx, row in self._probe(
                segment, queries[active, segment], masks
            ):
                query = active[active_idx]
                segment_dists = np.bitwise_count(
                    queries[query] ^ self._codes[row]
                ).astype(np.int64)
                distance = segment_dists.sum(axis=1)
                first_seen_step = (
                    segment_dists * n_segments + np.arange(n_segments)
                ).min(axis=1)
                is_candidate = (first_seen_step == step) & (
                    distance <= kth_distance[query]
                )
                top_k = np.hstack(
                    [top_k, np.stack([query, row, distance])[:, is_candidate]]
                )
                if top_k.shape[1] > k * len(queries) + _CANDIDATE_BATCH_SIZE:
                    top_k = self._cut(top_k, k)
            top_k = self._cut(top_k, k)
            counts = np.bincount(top_k[0], minlength=len(queries))
            kth_distance[counts == k] = top_k[2, np.cumsum(counts)[counts == k] - 1]
            active = active[kth_distance[active] > step]
            step += 1
        return top_k

    @staticmethod
    def _cut(candidates: np.ndarray, k: int) -> np.ndarray:
        query, row, distance = candidates
        return candidates[
            :, _top_k_per_group(query, np.lexsort((row, distance, query)), k)
        ]

    def _probe(
        self, segment: int, values: np.ndarray, masks: np.ndarray
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield bounded batches of (value index, row) pairs where the row's segment equals some ``value ^ mask``."""
        rows, offsets = self._tables[segment]
        for value_batch in bounded_slices(
            np.full(len(values), len(masks)), _CANDIDATE_BATCH_SIZE
        ):
            buckets = (values[value_batch, None] ^ masks).ravel()
            sizes = offsets[buckets + 1] - offsets[buckets]
            for bucket_batch in bounded_slices(sizes, _CANDIDATE_BATCH_SIZE):
                value_idx = value_batch.start + (
                    bucket_batch.start + owners(sizes[bucket_batch])
                ) // len(masks)
                yield value_idx, rows[
                    concat_ranges(offsets[buckets[bucket_batch]], sizes[bucket_batch])
                ]
