"""Sparse 0/1 vectors held as ``struct<width:int, positions:array<int>>``.

``positions`` lists, ascending, where the vector is 1. The form is plain SQL data: it is built without Python, stored
in Parquet as it is, and costs nothing per zero however wide the catalogue grows.
"""

from collections.abc import Sequence
from functools import reduce

from pyspark.ml.linalg import VectorUDT
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType


def indicator_vector(width: Column, positions: Column) -> Column:
    """A vector of ``width`` entries that is 1 at ``positions``."""
    return F.struct(
        width.cast("int").alias("width"),
        positions.cast("array<int>").alias("positions"),
    )


def concat_vectors(vectors: Sequence[Column]) -> Column:
    """The vectors laid end to end."""

    def append(head: Column, tail: Column) -> Column:
        shifted = F.transform(
            tail["positions"], lambda position: position + head["width"]
        )
        return indicator_vector(
            head["width"] + tail["width"], F.concat(head["positions"], shifted)
        )

    return reduce(append, vectors)


def format_first_entries(vector: Column, count: int) -> Column:
    """The first ``count`` entries (all, if there are fewer) as text such as ``1.0,0.0,0.0``."""
    entries = F.transform(
        F.array_repeat(F.lit(0), F.least(vector["width"], F.lit(count))),
        lambda _, position: F.array_contains(vector["positions"], position)
        .cast("double")
        .cast("string"),
    )
    return F.array_join(entries, ",")


def to_ml_vector(vector: Column) -> Column:
    """The same vector in the sparse type that MLlib estimators take.

    SQL has no constructor for that type, but its JSON reader builds one from the type's fields, all on the JVM.
    """
    ones = F.array_repeat(F.lit(1.0), F.size(vector["positions"]))
    fields = {
        "type": F.lit(0),
        "size": vector["width"],
        "indices": vector["positions"],
        "values": ones,
    }
    described = F.struct(*(value.alias(name) for name, value in fields.items()))
    return F.from_json(F.to_json(F.array(described)), ArrayType(VectorUDT()))[0]


def from_ml_vector(vector: Column) -> Column:
    """The inverse of :func:`to_ml_vector`."""
    fields = F.unwrap_udt(vector)
    return indicator_vector(fields["size"], fields["indices"])
