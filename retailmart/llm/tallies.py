"""Count 64-bit keys extracted from texts, and sum their values per document from a lookup table of any size.

Word and byte frequencies are heavily skewed, so a limited number of the most frequent keys are broadcast and looked up
map-side. Only the remaining keys, none of which is hot, go through the join. The limit shifts work between the two
paths and never affects the result.
"""

from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from retailmart.llm.arrays import run_start_mask
from retailmart.llm.texts import slices_by_bytes

# Maps texts to their signed 64-bit keys (at least one per text) and the start offset of each text's keys.
KeyExtractor = Callable[[pa.Array], tuple[np.ndarray, np.ndarray]]

MAX_BROADCAST_KEYS = 1 << 20
_SLICE_BYTES = 2 << 20


def count_keys(
    documents: DataFrame, extract_keys: KeyExtractor, is_train: Column
) -> DataFrame:
    """Return each ``key`` with its frequency in the ``is_train`` rows (``count``) and in all rows (``uses``)."""

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for chunk in slices_by_bytes(batch["text"], _SLICE_BYTES):
                for in_train in (True, False):
                    keys = np.sort(
                        extract_keys(
                            batch["text"][chunk].filter(
                                pc.equal(batch["learn"][chunk], in_train)
                            )
                        )[0]
                    )
                    run_starts = np.flatnonzero(run_start_mask(keys))
                    counts = np.diff(run_starts, append=len(keys))
                    yield pa.record_batch(
                        {
                            "key": keys[run_starts],
                            "count": counts * in_train,
                            "uses": counts,
                        }
                    )

    flagged = documents.select(
        "text", F.coalesce(is_train, F.lit(False)).alias("learn")
    )
    return merge_counts(
        flagged.mapInArrow(count_partition, "key long, count long, uses long")
    )


def merge_counts(counts: DataFrame) -> DataFrame:
    """Sum partial counts by key."""
    return counts.groupBy("key").agg(
        F.sum("count").alias("count"), F.sum("uses").alias("uses")
    )


def sum_over_keys(
    documents: DataFrame,
    extract_keys: KeyExtractor,
    lookup: DataFrame,
    broadcast_keys: int,
) -> DataFrame:
    """Return ``doc_id``, ``text_hash``, ``n_keys`` and the summed lookup values for each distinct id and text.

    ``lookup`` must be materialized, cover every key in the documents, and have ``key``, ``uses`` and value columns of
    type double.
    """
    value_cols = [name for name in lookup.columns if name not in ("key", "uses")]
    hot_lookup = documents.sparkSession.sparkContext.broadcast(
        _select_most_frequent(lookup, broadcast_keys).drop("uses").toArrow()
    )

    def look_up_hot_keys(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        key_index = pd.Index(hot_lookup.value["key"].to_numpy())
        hot_values = {
            name: np.append(hot_lookup.value[name].to_numpy(), 0.0)
            for name in value_cols
        }
        for batch in batches:
            for chunk in slices_by_bytes(batch["text"], _SLICE_BYTES // 4):
                ids = batch[chunk].drop_columns("text")
                keys, offsets = extract_keys(batch["text"][chunk])
                positions = key_index.get_indexer(keys)
                subtotals = [
                    np.add.reduceat(hot_values[name][positions], offsets[:-1])
                    for name in value_cols
                ]
                # Use the text hash as a placeholder join key to spread the subtotals evenly across partitions.
                yield _append_columns(
                    ids, ids["text_hash"], np.diff(offsets), *subtotals
                )
                misses = np.flatnonzero(positions < 0)
                nulls = [
                    pa.nulls(len(misses), dtype)
                    for dtype in (pa.int64(), *[pa.float64()] * len(value_cols))
                ]
                yield _append_columns(
                    ids.take(np.searchsorted(offsets, misses, "right") - 1),
                    keys[misses],
                    *nulls,
                )

    def _append_columns(
        ids: pa.RecordBatch, *columns: np.ndarray | pa.Array
    ) -> pa.RecordBatch:
        return pa.record_batch(
            [*ids.columns, *columns], [*ids.column_names, "key", "n_keys", *value_cols]
        )

    schema = ", ".join(
        [
            "doc_id long, text_hash long, key long, n_keys long",
            *(f"{name} double" for name in value_cols),
        ]
    )
    hashed_docs = documents.select(
        F.col("doc_id").cast("long"), F.xxhash64("text").alias("text_hash"), "text"
    )
    joined = (
        hashed_docs.mapInArrow(look_up_hot_keys, schema)
        .alias("part")
        .join(lookup.alias("listed"), "key", "left")
    )
    num_copies = F.count("n_keys")
    totals = [
        (F.sum(F.coalesce(f"part.{name}", f"listed.{name}")) / num_copies).alias(name)
        for name in value_cols
    ]
    return joined.groupBy("doc_id", "text_hash").agg(
        F.max("n_keys").alias("n_keys"), *totals
    )


def _select_most_frequent(lookup: DataFrame, limit: int) -> DataFrame:
    """Select at most ``limit`` of the most frequent keys, taking whole log-frequency buckets to avoid a sort."""
    bucket = F.floor(4 * F.log2(F.col("uses") + 1))
    running_count = 0
    for bucket_id, count in sorted(
        lookup.groupBy(bucket).count().collect(), reverse=True
    ):
        running_count += count
        if running_count > limit:
            return lookup.where(bucket > bucket_id)
    return lookup
