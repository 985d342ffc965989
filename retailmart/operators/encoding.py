"""Encode purchases as binary feature vectors: one per purchase, or one per user as a row of the purchase matrix.

MLlib's ``StringIndexer`` and ``OneHotEncoder`` keep every label in one process and in the column metadata. This module
keeps the labels in a DataFrame, so it scales to a catalogue of any size.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from retailmart.functions.indicators import (
    concat_vectors,
    from_ml_vector,
    indicator_vector,
    format_first_entries,
    to_ml_vector,
)
from retailmart.operators.joins import skew_join, skew_join_all
from retailmart.operators.purchases import dense_index
from retailmart.sources.scratch import materialize


def index_labels(
    pairs: DataFrame,
    column: str = "sku_id",
    name: str = "sku_index",
    *,
    counted: bool = False,
) -> DataFrame:
    """Index a column's distinct values from 0, sorting numbers by value and strings by code point (``1``, ``10``, ``2``)."""
    return dense_index(pairs, column, name, counted=counted).withColumn(
        name, F.col(name).cast("int")
    )


def one_hot_encode(
    labels: DataFrame,
    index: str = "sku_index",
    name: str = "vector",
    *,
    drop_last: bool = False,
) -> DataFrame:
    """Add a one-hot vector to the output of :func:`index_labels`. ``drop_last`` encodes the last label as all zeros."""
    width = F.lit(labels.count() - int(drop_last))
    positions = F.when(F.col(index) < width, F.array(index)).otherwise(F.array())
    return labels.withColumn(name, indicator_vector(width, positions))


def attach_encoding(
    pairs: DataFrame, encoded: DataFrame, column: str = "sku_id"
) -> DataFrame:
    """Join each purchase to the encoding of its label."""
    return skew_join_all(pairs, {column: encoded})


def assemble_features(
    df: DataFrame, columns: Sequence[str], name: str = "features"
) -> DataFrame:
    """Concatenate the given vector columns into a new vector column."""
    return df.withColumn(name, concat_vectors([F.col(column) for column in columns]))


def one_hot_encode_purchases(pairs: DataFrame) -> DataFrame:
    """One-hot encode each row's raw SKU label, indexing labels lexicographically and dropping the last."""
    encoded = one_hot_encode(index_labels(pairs, "sku_label"), drop_last=True)
    purchases = attach_encoding(
        pairs.select("user_id", "sku_label"), encoded, "sku_label"
    )
    return purchases.select("user_id", "sku_label", "sku_index", "vector.*")


def build_user_baskets(
    pairs: DataFrame, column: str = "sku_index", name: str = "positions"
) -> DataFrame:
    """Collect each user's distinct values of ``column`` into an ascending array.

    Values are deduplicated before the shuffle, so a partial basket is never larger than its final output row.
    """
    return pairs.groupBy("user_id").agg(F.sort_array(F.collect_set(column)).alias(name))


def build_user_vectors(baskets: DataFrame, width: int) -> DataFrame:
    """Convert baskets to fixed-width sparse matrix rows: ``user_id, width, positions``."""
    return baskets.select(
        "user_id", F.lit(width).cast("int").alias("width"), "positions"
    )


def format_features(
    matrix: DataFrame, count: int = 5, name: str = "first_five"
) -> DataFrame:
    """Add a string column with the first ``count`` entries of each matrix row."""
    return matrix.withColumn(
        name,
        format_first_entries(
            indicator_vector(F.col("width"), F.col("positions")), count
        ),
    )


def build_purchase_matrix(pairs: DataFrame) -> DataFrame:
    """Build the binary purchase matrix, with one sparse row per user and one position per SKU, ordered by SKU id."""
    labels = index_labels(pairs, counted=True)
    baskets = build_user_baskets(
        attach_encoding(pairs.select("user_id", "sku_id"), labels)
    )
    return format_features(build_user_vectors(baskets, labels.count()))


def matrix_preview(matrix: DataFrame) -> DataFrame:
    """Return the first entries of the row with the lowest ``user_id``."""
    return matrix.select("user_id", "first_five").orderBy("user_id").limit(1)


def build_buyer_features(
    pairs: DataFrame, users: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Return a sparse MLlib ``features`` vector of each buyer's SKUs and user level, and the feature vocabulary.

    Purchased SKUs come first, ordered by id, followed by the buyers' levels from the ``users`` snapshot, ascending.
    """
    sku_index = index_labels(pairs, name="position")
    baskets = build_user_baskets(attach_encoding(pairs, sku_index), "position")
    buyers = materialize(
        baskets.join(users.selectExpr("id as user_id", "user_level"), "user_id", "left")
    )
    level_index = dense_index(buyers, "user_level", "position", start=sku_index.count())
    vocabulary = sku_index.unionByName(level_index, allowMissingColumns=True)
    positions = F.concat("positions", F.array_compact(F.array("position")))
    features = to_ml_vector(
        indicator_vector(F.lit(vocabulary.count()), positions)
    ).alias("features")
    return (
        skew_join(buyers, level_index, "user_level", "left").select(
            "user_id", features
        ),
        vocabulary,
    )


def decode_buyer_features(vectors: DataFrame, vocabulary: DataFrame) -> DataFrame:
    """Decode each vector into its ``width`` and ``positions`` and the corresponding ``sku_ids`` and ``user_level``."""
    vector = from_ml_vector(F.col("features"))
    nonzeros = vectors.select(
        "user_id",
        vector["width"].alias("width"),
        F.explode(vector["positions"]).alias("position"),
    )
    array_aggs = (
        F.sort_array(F.collect_list(column)).alias(f"{column}s")
        for column in ("position", "sku_id")
    )
    decoded = skew_join(nonzeros, vocabulary, "position").groupBy("user_id", "width")
    return decoded.agg(*array_aggs, F.max("user_level").alias("user_level"))
