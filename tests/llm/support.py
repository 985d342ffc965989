"""Helpers for generating synthetic text and reading the sample corpus without Spark."""

import random
from collections.abc import Iterable

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tests.compare import assert_same_rows, get_physical_plan

# Covers null, blank and short texts, irregular whitespace, non-ASCII characters and a single very long word.
EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\n\v\f\r",
    "One",
    "ONE  two\tThree",
    "a\0b \0",
    "ÉCOLE école x 数据 🙂",
    "...",
    "x" * 70_001,
]


def generate_text(seed: int, num_words: int, vocab_size: int = 5000) -> str:
    """Generate random text that is deterministic for a given seed."""
    rng = random.Random(seed)
    return " ".join(f"w{rng.randrange(vocab_size)}" for _ in range(num_words))


def lower_ascii(text: str | None) -> str:
    return (text or "").encode().lower().decode()


def table(spark: SparkSession, rows: Iterable[tuple], schema: str) -> DataFrame:
    """Create a DataFrame with three partitions from rows and a DDL schema."""
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))
    arrow_table = pa.Table.from_pylist(
        [dict(zip(arrow_schema.names, row, strict=True)) for row in rows], arrow_schema
    )
    return spark.createDataFrame(arrow_table).repartition(3)


def create_documents_df(spark: SparkSession, texts: Iterable[str | None]) -> DataFrame:
    return table(spark, enumerate(texts), "doc_id long, text string")


def with_conflicting_columns(df: DataFrame, *internal_names: str) -> DataFrame:
    """Add columns with edge-case names, plus ``internal_names`` that collide with an operator's own columns."""
    return df.withColumns(
        {
            name: F.lit(name)
            for name in ("row", "sequence", "dotted.name", *internal_names)
        }
    )


def read(folder: str, name: str) -> list[dict]:
    return pq.read_table(f"{folder}/{name}.parquet").to_pylist()


def assert_matches_corpus_sql(actual: DataFrame, sql: str, folder: str) -> None:
    connection = duckdb.connect()
    for name in ("documents", "benchmark", "embeddings", "conversations"):
        connection.execute(f"CREATE VIEW {name} AS FROM '{folder}/{name}.parquet'")
    expected = connection.sql(sql)
    assert actual.columns == expected.columns
    assert_same_rows(actual, expected.fetchall())


def assert_no_python_udfs(df: DataFrame) -> None:
    plan = get_physical_plan(df)
    assert not any(node in plan for node in ("Python", "InPandas", "InArrow"))
