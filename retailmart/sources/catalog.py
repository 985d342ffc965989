"""Spark catalog helpers for registering tables, syncing partition metadata and querying temporary views."""

from collections.abc import Iterable
from dataclasses import dataclass
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession

from retailmart.sources.files import Location
from retailmart.sources.tables import Table


def _quote_identifier(name: str) -> str:
    return "`" + name.replace("`", "``") + "`"


def _quote_literal(value: str) -> str:
    return "'" + value.replace("\\", "\\\\").replace("'", "\\'") + "'"


@dataclass(frozen=True)
class CatalogTable:
    """A table's catalog entry. Reads by table name see only the partitions registered in the catalog."""

    table: Table
    database: str

    @property
    def spark(self) -> SparkSession:
        return self.table.spark

    @property
    def name(self) -> str:
        return f"{_quote_identifier(self.database)}.{_quote_identifier(self.table.spec.name)}"

    def read(self) -> DataFrame:
        return self.spark.table(self.name)

    def partitions(self) -> list[str]:
        """Return the partition values registered in the catalog, in ascending order."""
        partition_rows = self.spark.sql(f"SHOW PARTITIONS {self.name}").collect()
        return sorted(
            unquote(row.partition.partition("=")[2]) for row in partition_rows
        )

    def sync_partitions(self, value: str | None = None) -> None:
        """Register one externally written partition or, without ``value``, sync with all partition directories."""
        if value is None:
            stored = self.table.partition_folders().keys()
            registered = set(self.partitions())
            self._alter("ADD IF NOT EXISTS", " ", stored - registered)
            if registered - stored:
                self._require_external()
                self._alter("DROP IF EXISTS", ", ", registered - stored)
        else:
            self._alter("ADD IF NOT EXISTS", " ", [value])
        self.spark.catalog.refreshTable(self.name)

    def create(self, database_location: Location) -> None:
        """Create the database at ``database_location`` and the external table, if they do not exist."""
        spec = self.table.spec
        self.spark.sql(
            f"CREATE DATABASE IF NOT EXISTS {_quote_identifier(self.database)} LOCATION {_quote_literal(database_location.absolute())}"
        )
        clauses = [
            f"CREATE TABLE IF NOT EXISTS {self.name} ({spec.schema}) USING {_quote_identifier(spec.format)}"
        ]
        if spec.partition_by:
            clauses.append(f"PARTITIONED BY ({_quote_identifier(spec.partition_by)})")
        self.spark.sql(
            " ".join(
                [*clauses, f"LOCATION {_quote_literal(self.table.location.absolute())}"]
            )
        )

    def forget(self) -> None:
        """Drop the table from the catalog if it exists, keeping its data files."""
        if self.spark.catalog.tableExists(self.name):
            self._require_external()
            self.spark.sql(f"DROP TABLE {self.name}")

    def _require_external(self) -> None:
        if self.spark.catalog.getTable(self.name).tableType != "EXTERNAL":
            raise PermissionError(
                f"{self.name} is a managed table, so the catalog would delete its files"
            )

    def _alter(self, action: str, separator: str, values: Iterable[str]) -> None:
        column = _quote_identifier(self.table.spec.partition_by)
        if clauses := separator.join(
            f"PARTITION ({column} = {_quote_literal(value)})"
            for value in sorted(values)
        ):
            self.spark.sql(f"ALTER TABLE {self.name} {action} {clauses}")

    def path(self) -> str:
        """Return the table location recorded in the catalog."""
        metadata_rows = self.spark.sql(f"DESCRIBE TABLE EXTENDED {self.name}").collect()
        return next(
            row.data_type
            for row in reversed(metadata_rows)
            if row.col_name == "Location"
        )


def register_table(
    table: Table, database: str, database_location: Location
) -> CatalogTable:
    """Register a directory as the external table ``<database>.<name>`` with its declared schema and all partitions.

    No data is copied. Re-registering only syncs new and expired partitions, and dropping the table keeps its files.
    """
    catalog_table = CatalogTable(table, database)
    if not table.spark.catalog.tableExists(catalog_table.name):
        table.location.make_folder()
        catalog_table.create(database_location)
    elif unquote(catalog_table.path()) != unquote(table.location.absolute()):
        raise ValueError(
            f"{catalog_table.name} already stands for {catalog_table.path()}, not {table.location.path}"
        )
    if table.spec.partition_by:
        catalog_table.sync_partitions()
    else:
        table.spark.catalog.refreshTable(catalog_table.name)
    return catalog_table


def query_views(spark: SparkSession, sql: str, /, **tables: DataFrame) -> DataFrame:
    """Register each DataFrame as a temporary view under its keyword name and run ``sql``. The views are not dropped."""
    for name, df in tables.items():
        df.createOrReplaceTempView(name)
    return spark.sql(sql)
