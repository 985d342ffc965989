"""Deterministic, size-limited sampling of labelled rows for training small classifiers."""

from collections import Counter
from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

_MAX_CLASSES = 1000
_HASH_SPACE_SIZE = 1 << 48


def assign_fold(column: str, num_folds: int) -> Column:
    """Assign each id a deterministic, zero-based fold: the CRC-32 of its string value modulo ``num_folds``."""
    return F.crc32(F.col(column).cast("string").cast("binary")) % num_folds


def balanced_sample(df: DataFrame, max_rows: int) -> DataFrame:
    """Return a class-balanced sample of at most ``max_rows`` rows from ``df`` (``doc_id``, ``label``).

    Every non-null label gets the same quota. Sampling filters on a hash of the id, so it needs no shuffle and keeps
    or drops all rows of an id together. The added ``stands_for`` column is the sample weight: the number of rows with
    the same label that each sampled row represents.
    """
    counts = dict(
        df.dropna(subset="label")
        .groupBy("label")
        .count()
        .limit(_MAX_CLASSES + 1)
        .collect()
    )
    if len(counts) > min(_MAX_CLASSES, max_rows):
        raise ValueError(f"a sample of {max_rows} rows cannot represent so many labels")
    quota = max_rows // max(len(counts), 1)

    def map_label(mapping: Mapping[object, float]) -> Column:
        labels = F.lit(list(mapping)).cast(f"array<{dict(df.dtypes)['label']}>")
        return F.map_from_arrays(
            labels, F.lit(list(mapping.values())).cast("array<double>")
        )[F.col("label")]

    # Oversample by six standard deviations, which leaves few enough hashes to find the exact cutoffs on the driver.
    id_hash = F.pmod(F.xxhash64("doc_id"), _HASH_SPACE_SIZE) / _HASH_SPACE_SIZE
    cutoffs = {
        label: (quota + 6 * quota**0.5) / count for label, count in counts.items()
    }
    running_counts = Counter()
    for value, label, count in sorted(
        df.filter(id_hash < map_label(cutoffs))
        .groupBy(id_hash, "label")
        .count()
        .collect()
    ):
        running_counts[label] += count
        if running_counts[label] > quota:
            cutoffs[label] = min(cutoffs[label], value)
    return df.filter(id_hash < map_label(cutoffs)).withColumn(
        "stands_for", F.greatest(map_label(counts) / quota, F.lit(1.0))
    )
