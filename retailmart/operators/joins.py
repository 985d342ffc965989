"""Skew-aware joins between fact and lookup tables, where one join key may account for a large share of the fact rows."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from retailmart.sources.scratch import materialize

# Hot keys are detected by sampling, which affects only partitioning, never the join result.
_SAMPLE_FRACTION = 0.01
_HOT_KEY_MIN_ROWS = 20_000
_MAX_HOT_KEYS = 200
_MAX_SALT_BUCKETS = 2048
_MAX_FREQUENT_KEYS = 50_000
_BYTES_PER_FREQUENT_KEY = 128

# The column that holds each key's row count in a table of distinct keys.
FREQUENCY_COLUMN = "_uses"


def get_broadcast_threshold(spark: SparkSession) -> int:
    """``spark.sql.autoBroadcastJoinThreshold`` in bytes; negative if nothing may be broadcast."""
    return spark._jsparkSession.sessionState().conf().autoBroadcastJoinThreshold()


def fits_broadcast(table: DataFrame) -> bool:
    """Return whether Spark's size estimate for ``table`` is within :func:`get_broadcast_threshold`."""
    size_bytes = int(
        str(table._jdf.queryExecution().optimizedPlan().stats().sizeInBytes())
    )
    return size_bytes <= get_broadcast_threshold(table.sparkSession)


def count_frequencies(df: DataFrame) -> DataFrame:
    """Return each distinct row with its count in :data:`FREQUENCY_COLUMN`."""
    return df.groupBy(*df.columns).agg(F.count("*").alias(FREQUENCY_COLUMN))


def skew_profile(
    df: DataFrame,
    keys: Sequence[str],
    min_rows: int = _HOT_KEY_MIN_ROWS,
    *,
    counted_share: float | None = None,
) -> dict[str, list[int]]:
    """Return the hashes of each key column's most frequent values with an estimated ``min_rows`` or more, in one scan.

    To reuse existing counts, pass a key's :func:`count_frequencies` output as ``df`` and set ``counted_share`` to the
    fraction of all rows that it covers.
    """
    hashes = F.posexplode(F.array(*map(F.xxhash64, keys)))
    if counted_share is None:
        counted_share = _SAMPLE_FRACTION
        counts = count_frequencies(
            df.select(*keys).sample(_SAMPLE_FRACTION, seed=0).select(hashes)
        )
    else:
        counts = df.select(hashes, FREQUENCY_COLUMN)
    hot_counts = counts.filter(F.col(FREQUENCY_COLUMN) >= min_rows * counted_share)
    top_rows = (
        hot_counts.orderBy(F.desc(FREQUENCY_COLUMN))
        .limit(_MAX_HOT_KEYS * len(keys))
        .collect()
    )
    return {
        key: [row.col for row in top_rows if row.pos == index]
        for index, key in enumerate(keys)
    }


def hot_keys(
    df: DataFrame,
    key: str,
    min_rows: int = _HOT_KEY_MIN_ROWS,
    *,
    counted_share: float | None = None,
) -> list[int]:
    """Return the hot key hashes of a single column. See :func:`skew_profile`."""
    return skew_profile(df, [key], min_rows, counted_share=counted_share)[key]


def build_key_stats(
    df: DataFrame, group_columns: Sequence[str], sampled_column: str
) -> DataFrame:
    """Materialize a small, reusable table of key frequencies from one scan of ``df``.

    It contains every combination of ``group_columns`` in ``df``. ``sampled_column`` is retained in only a sample of
    the rows, for :func:`hot_keys_from_stats`, and is null in the others.
    """
    sampled_value = F.when(F.rand(seed=0) < _SAMPLE_FRACTION, F.col(sampled_column))
    return materialize(
        count_frequencies(
            df.select(*group_columns, sampled_value.alias(sampled_column))
        )
    )


def hot_keys_from_stats(key_stats: DataFrame, key: str) -> list[int]:
    """Return the non-null :func:`hot_keys` of the column sampled by :func:`build_key_stats`."""
    sample_counts = (
        key_stats.dropna(subset=key)
        .groupBy(key)
        .agg(F.sum(FREQUENCY_COLUMN).alias(FREQUENCY_COLUMN))
    )
    return hot_keys(sample_counts, key, counted_share=_SAMPLE_FRACTION)


def _salt_hot_keys(
    df: DataFrame, table: DataFrame, key: str, hot: list[int]
) -> tuple[DataFrame, DataFrame, list[str]]:
    """Salt hot keys in ``df`` and replicate their ``table`` rows per salt value. Return both sides and the join keys."""
    if not hot:
        return df, table, [key]
    num_buckets = min(
        int(df.sparkSession.conf.get("spark.sql.shuffle.partitions")), _MAX_SALT_BUCKETS
    )
    is_hot = F.xxhash64(key).isin(hot)
    # The salt is independent of row order, so a retried task sends each row to the same partition.
    salt = F.pmod(
        F.xxhash64(F.spark_partition_id(), *df.columns), F.lit(num_buckets)
    ).cast("int")
    salted = df.withColumn("_salt", F.when(is_hot, salt).otherwise(0))
    # Equal keys produce the same hash only if they have the same data type.
    table = table.withColumn(key, F.col(key).try_cast(dict(df.dtypes)[key])).dropna(
        subset=key
    )
    replicated = table.withColumn(
        "_salt",
        F.explode(F.sequence(F.lit(0), F.when(is_hot, num_buckets - 1).otherwise(0))),
    )
    return salted, replicated, [key, "_salt"]


def skew_join(
    df: DataFrame,
    table: DataFrame,
    key: str,
    how: str = "inner",
    *,
    where: Column | None = None,
    keys_of: DataFrame | None = None,
    hot: list[int] | None = None,
) -> DataFrame:
    """Perform an inner, left, semi or anti join on ``key`` and an optional ``where`` condition, handling skew in ``df``.

    If ``table`` is small enough, Spark broadcasts it and ``df`` is not shuffled. Otherwise any hot keys, which may
    include null, are salted. They are detected in ``df``, or in ``keys_of`` if a cheaper DataFrame has the same keys.
    For repeated joins, pass the result of :func:`hot_keys` as ``hot`` to skip detection.
    """
    if fits_broadcast(table):
        hot = []
    elif hot is None:
        hot = hot_keys(df if keys_of is None else keys_of, key)
    df, table, join_keys = _salt_hot_keys(df, table, key, hot)
    if where is None:
        return df.join(table, join_keys, how).drop("_salt")
    key_aliases = {name: f"_table_{name}" for name in join_keys}
    key_conditions = [
        F.col(name) == F.col(alias) for name, alias in key_aliases.items()
    ]
    return df.join(
        table.withColumnsRenamed(key_aliases), [*key_conditions, where], how
    ).drop("_salt", *key_aliases.values())


def partial_broadcast_join(
    df: DataFrame,
    table: DataFrame,
    key: str,
    how: str = "inner",
    *,
    where: Column | None = None,
    keys_of: DataFrame | None = None,
    summed_by: str | None = None,
) -> DataFrame:
    """Perform a :func:`skew_join` that shuffles only rows with rare keys when a few frequent keys cover most rows.

    The ``table`` rows for the frequent keys are broadcast if they fit. ``df`` is then scanned twice, once for frequent
    keys and once for rare keys. If the result will be aggregated by a column, pass it as ``summed_by`` to rebalance
    the frequent-key rows on it before the join widens them.
    """
    keys = (df if keys_of is None else keys_of).select(key)
    max_keys = min(
        get_broadcast_threshold(df.sparkSession) // _BYTES_PER_FREQUENT_KEY,
        _MAX_FREQUENT_KEYS,
    )
    if max_keys > 0 and not fits_broadcast(table):
        sample_counts = materialize(
            count_frequencies(keys.sample(_SAMPLE_FRACTION, seed=0))
        )
        repeated_keys = sample_counts.dropna().filter(F.col(FREQUENCY_COLUMN) > 1)
        top_counts = materialize(
            repeated_keys.orderBy(F.desc(FREQUENCY_COLUMN), key).limit(max_keys)
        )
        top_total, sample_total = (
            counts.agg(F.sum(FREQUENCY_COLUMN)).first()[0] or 0
            for counts in (top_counts, sample_counts)
        )
        if 2 * top_total > sample_total:
            frequent_keys = F.broadcast(top_counts.select(key))
            frequent_lookup = materialize(table.join(frequent_keys, key, "left_semi"))
            if fits_broadcast(frequent_lookup):
                frequent_df, rare_df = (
                    df.join(frequent_keys, key, join_type).select(*df.columns)
                    for join_type in ("semi", "anti")
                )
                if summed_by is not None:
                    frequent_df = frequent_df.hint("rebalance", summed_by)
                hot = hot_keys(
                    sample_counts.join(frequent_keys, key, "anti"),
                    key,
                    counted_share=_SAMPLE_FRACTION,
                )
                rare_joined = skew_join(rare_df, table, key, how, where=where, hot=hot)
                return skew_join(
                    frequent_df, frequent_lookup, key, how, where=where
                ).union(rare_joined)
        return skew_join(
            df,
            table,
            key,
            how,
            where=where,
            hot=hot_keys(sample_counts, key, counted_share=_SAMPLE_FRACTION),
        )
    return skew_join(df, table, key, how, where=where, keys_of=keys)


def skew_join_all(
    df: DataFrame, tables: Mapping[str, DataFrame], how: str = "inner"
) -> DataFrame:
    """Apply :func:`skew_join` for each join key and table, scanning ``df`` at most once to detect all hot keys.

    A table whose :data:`FREQUENCY_COLUMN` already holds its key counts in ``df`` needs no scan. That column is dropped.
    """
    shuffle_keys = [
        key
        for key, table in tables.items()
        if not fits_broadcast(table.drop(FREQUENCY_COLUMN))
    ]
    hot = {
        key: hot_keys(tables[key], key, counted_share=1)
        for key in shuffle_keys
        if FREQUENCY_COLUMN in tables[key].columns
    }
    if unprofiled_keys := [key for key in shuffle_keys if key not in hot]:
        hot |= skew_profile(df, unprofiled_keys)
    for key, table in tables.items():
        df = skew_join(df, table.drop(FREQUENCY_COLUMN), key, how, hot=hot.get(key, []))
    return df


def _find_orphan_keys(df: DataFrame, parent_keys: DataFrame, key: str) -> DataFrame:
    """Return the distinct non-null keys of ``df`` that are missing from ``parent_keys``.

    Orphan keys are usually few, even when the parent keys are far too many to broadcast. Finding them shuffles only
    distinct keys, and ``df`` can then be checked against them without a shuffle.
    """
    return materialize(
        df.select(key).dropna().distinct().join(parent_keys, key, "left_anti")
    )


def find_unknown_ids(df: DataFrame, dimension: DataFrame, key: str) -> DataFrame:
    """Return the distinct non-null values of ``key`` with no matching ``id`` in a dimension snapshot."""
    return _find_orphan_keys(df, dimension.select(F.col("id").alias(key)), key)


def filter_known_ids(
    df: DataFrame, dimension: DataFrame, key: str, unknown: DataFrame | None = None
) -> DataFrame:
    """Keep rows whose ``key`` is an ``id`` in a dimension snapshot. Passing :func:`find_unknown_ids` output saves a scan."""
    known_ids = dimension.select(F.col("id").alias(key))
    if fits_broadcast(known_ids):
        return df.join(known_ids, key, "left_semi")
    if unknown is None:
        unknown = find_unknown_ids(df, dimension, key)
    return skew_join(df.dropna(subset=key), unknown, key, "left_anti")


def flag_unknown_keys(df: DataFrame, parents: Mapping[str, DataFrame]) -> DataFrame:
    """Add a boolean column per ``parents`` entry that is true if the foreign key is null or missing from that table.

    Each parent table must be a single column of distinct keys, named after the foreign key column in ``df``.
    """
    flagged = df
    for flag, parent_keys in parents.items():
        (key,) = parent_keys.columns
        if fits_broadcast(parent_keys):
            lookup_keys = parent_keys
            is_unknown = F.col(flag).isNull()
        else:
            lookup_keys = _find_orphan_keys(df, parent_keys, key)
            is_unknown = F.col(flag).isNotNull() | F.col(key).isNull()
        flagged = skew_join(
            flagged, lookup_keys.withColumn(flag, F.lit(True)), key, "left", keys_of=df
        )
        flagged = flagged.withColumn(flag, is_unknown)
    return flagged
