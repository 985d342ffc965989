"""JDBC reads and writes for the shop's operational tables and the reporting database.

Spark's JDBC source shifts timezone-naive timestamps by the JVM's default time zone, which would make an incremental
load miss hours of changes. Timestamps are therefore read as strings and localized to the JVM time zone on write, which
preserves their wall-clock values.
"""

from collections.abc import Mapping
from dataclasses import dataclass, field, replace
from datetime import datetime
from uuid import uuid4

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from retailmart.sources.schemas import TIME, TableSpec

# Databases that quote column names with backticks; the others use the standard double quotes.
_BACKTICK_URLS = ("jdbc:clickhouse", "jdbc:mariadb", "jdbc:mysql")


@dataclass(frozen=True)
class Database:
    """JDBC connection settings.

    ``options`` holds credentials and any other Spark JDBC options. Both it and ``url`` are excluded from the repr.
    ``connections`` is the maximum number of tasks that may access the database concurrently.
    """

    url: str = field(repr=False)
    options: Mapping[str, str] = field(default_factory=dict, repr=False)
    connections: int = 8

    def quote(self, column: str) -> str:
        quote_char = "`" if self.url.startswith(_BACKTICK_URLS) else '"'
        return quote_char + column.replace(quote_char, quote_char * 2) + quote_char


def format_jdbc_timestamp(timestamp: datetime) -> Column:
    """Format a timestamp as a string literal for use in the ``where`` filter of :func:`scan_jdbc`."""
    return F.lit(timestamp.isoformat(" ", "microseconds"))


def scan_jdbc(
    spark: SparkSession,
    database: Database,
    spec: TableSpec,
    where: Column | None = None,
    split_by: str | None = "id",
) -> DataFrame:
    """Read a database table in parallel partitions, pushing the ``where`` filter down to the database.

    Each row is assigned to exactly one partition by the integer column ``split_by`` modulo the partition count.
    Equal-width range partitions would be heavily skewed because the IDs have large gaps.
    """
    predicates = None
    num_partitions = database.connections
    if split_by is not None:
        predicates = [
            f"COALESCE(ABS(MOD({database.quote(split_by)}, {num_partitions})), 0) = {i}"
            for i in range(num_partitions)
        ]
    timestamp_columns = [
        name for name, data_type in spec.columns.items() if data_type == TIME
    ]
    read_spec = replace(
        spec, columns={**spec.columns, **dict.fromkeys(timestamp_columns, "string")}
    )
    options = {
        "customSchema": read_spec.schema,
        "fetchsize": "10000",
        **database.options,
    }
    df = spark.read.jdbc(
        database.url, spec.name, predicates=predicates, properties=options
    )
    if where is not None:
        df = df.filter(where)
    return df.withColumns({name: F.col(name).cast(TIME) for name in timestamp_columns})


def write_jdbc(df: DataFrame, database: Database, table: str) -> None:
    """Create a database table, or overwrite its rows if it exists.

    A timestamp that falls in a daylight saving gap of the JVM time zone is written one hour late.
    """
    zone_id = getattr(df.sparkSession._jvm, "java.util.TimeZone").getDefault().getID()
    localized = {
        name: F.expr(f"timestamp(concat(`{name}`, ' {zone_id}'))")
        for name, data_type in df.dtypes
        if data_type == TIME
    }
    writer = df.withColumns(localized).write.options(
        truncate=True, batchsize=10_000, numPartitions=database.connections
    )
    writer.jdbc(
        database.url, table, mode="overwrite", properties=dict(database.options)
    )


def publish_jdbc(df: DataFrame, database: Database, spec: TableSpec) -> DataFrame:
    """Overwrite a database table with a materialized DataFrame and return the table as read back from the database.

    A task retried after its transaction committed would insert duplicates, so the row count is validated after the
    write and a mismatch raises an error.
    """
    write_jdbc(df, database, spec.name)
    published_df = scan_jdbc(df.sparkSession, database, spec, split_by=None)
    if (actual_count := published_df.count()) != (expected_count := df.count()):
        raise RuntimeError(
            f"{spec.name} holds {actual_count} rows instead of {expected_count}; publish it again"
        )
    return published_df


def embedded_database(spark: SparkSession) -> Database:
    """Create an in-memory Derby database for trial runs. It runs in the driver JVM, so it requires local mode."""
    if spark.sparkContext.master.partition("[")[0] != "local":
        raise RuntimeError(
            "executors cannot reach an embedded database; pass a Database that they can"
        )
    # Prevent Derby from creating a log file in the working directory.
    spark._jvm.System.setProperty(
        "derby.stream.error.method", "java.io.OutputStream.nullOutputStream"
    )
    return Database(f"jdbc:derby:memory:trial_{uuid4().hex};create=true")
