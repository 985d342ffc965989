"""A warehouse of tables stored at ``<root>/<layer>/<name>`` and registered in a single catalog database."""

import json
from collections.abc import Iterable, Mapping
from dataclasses import asdict, dataclass, field, replace
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from retailmart.session import run_concurrently
from retailmart.sources import scratch
from retailmart.sources.catalog import CatalogTable, register_table
from retailmart.sources.files import Location
from retailmart.sources.schemas import EXPORTED_TABLES, TableSpec
from retailmart.sources.tables import Table


@dataclass(frozen=True)
class Warehouse:
    """A collection of tables sharing a root directory and a catalog database.

    ``locations`` overrides the paths of individual tables stored outside ``root``. ``layouts`` holds the persisted
    specs of registered tables. Tables listed in ``read_only`` reject all writes.
    """

    spark: SparkSession
    root: str
    database: str = "retailmart"
    locations: Mapping[str, str] = field(default_factory=dict)
    read_only: frozenset[str] = frozenset()
    layouts: Mapping[str, TableSpec] = field(default_factory=dict)

    @classmethod
    def open(
        cls,
        spark: SparkSession,
        root: str,
        database: str = "retailmart",
        locations: Mapping[str, str] | None = None,
    ) -> "Warehouse":
        """Open the warehouse at ``root`` using the table locations and specs last registered by any process."""
        entries = [
            _read_latest_entry(folder)
            for folder in cls(spark, root, database)._registry.children()
        ]
        external_locations = {
            entry["spec"]["name"]: entry["path"]
            for entry in entries
            if entry and entry["path"]
        }
        layouts = {
            entry["spec"]["name"]: TableSpec(**entry["spec"])
            for entry in entries
            if entry
        }
        return cls(
            spark,
            root,
            database,
            {**external_locations, **(locations or {})},
            layouts=layouts,
        )

    def folder(self, name: str) -> Location:
        """Return a location under the warehouse root, typically for non-table data."""
        return Location(self.spark, self.root) / name

    def table(self, spec: TableSpec) -> Table:
        """Return a handle to a table, whether or not it has been written yet."""
        path = (
            self.locations.get(spec.name)
            or self.folder(f"{spec.layer}/{spec.name}").path
        )
        resolved_spec = replace(spec, format=self.layouts.get(spec.name, spec).format)
        return Table(
            resolved_spec, Location(self.spark, path), spec.name in self.read_only
        )

    def read(self, spec: TableSpec) -> DataFrame:
        """Read all rows of a table."""
        return self.table(spec).read()

    def latest(self, spec: TableSpec) -> DataFrame:
        """Read the current snapshot of a dimension table."""
        return self.table(spec).latest()

    def register(self, spec: TableSpec) -> CatalogTable:
        """Register the table and its existing partitions in the catalog as ``<database>.<name>``.

        The registration is also persisted under the warehouse root, so it outlives a session-scoped catalog.
        """
        table = self.table(spec)
        # Dropping a database deletes its directory, so use one that contains no table data.
        catalog_table = register_table(table, self.database, self.folder("_catalog"))
        path = table.location.absolute() if spec.name in self.locations else None
        entry = json.dumps({"spec": asdict(table.spec), "path": path})
        folder = self._registry / spec.name
        if json.loads(entry) != _read_latest_entry(folder):
            (folder / f"{len(folder.children('*.json')):06}.json").write_text(entry)
        return catalog_table

    def restore_catalog(self) -> list[CatalogTable]:
        """Populate this session's catalog with every table that was in the registry when the warehouse was opened."""
        return [self.register(spec) for spec in self.layouts.values()]

    @property
    def _registry(self) -> Location:
        return self.folder(f"_tables/{self.database}")

    def import_exports(
        self, data_dir: str, specs: Iterable[TableSpec] = EXPORTED_TABLES
    ) -> None:
        """Create tables from an export directory using their declared partitioning. Fail if any already exists."""
        tables = [self.table(spec) for spec in specs]
        if existing := [table.spec.name for table in tables if table.location.exists()]:
            raise FileExistsError(f"the warehouse already has {', '.join(existing)}")

        def import_table(table: Table) -> None:
            df = get_export_table(self.spark, data_dir, table.spec).read()
            # Fact tables span thousands of daily partitions; rebalance to avoid one small file per task per partition.
            is_fact = table.spec.partition_by and not table.spec.key
            table.create(
                df.hint("rebalance", table.spec.partition_by) if is_fact else df
            )

        run_concurrently(
            self.spark, *(partial(import_table, table) for table in tables)
        )


def _read_latest_entry(folder: Location) -> dict | None:
    entries = folder.children("*.json")
    return json.loads(entries[-1].read_text()) if entries else None


def get_export_table(spark: SparkSession, data_dir: str, spec: TableSpec) -> Table:
    """Return a read-only table for the exported Parquet file or directory at ``<data_dir>/<name>.parquet``."""
    location = Location(spark, str(data_dir)) / f"{spec.name}.parquet"
    return Table(replace(spec, format="parquet"), location, read_only=True)


def create_scratch_warehouse(
    spark: SparkSession,
    data_dir: str,
    *,
    copy: Iterable[TableSpec] = (),
    omit: Iterable[TableSpec] = (),
) -> Warehouse:
    """Create a scratch warehouse for running jobs against an export directory without modifying it.

    Exports are read in place. Tables in ``copy`` are copied to make them writable; tables in ``omit`` are initially
    absent.
    """
    copy = list(copy)
    writable = {spec.name for spec in (*copy, *omit)}
    export_locations = {
        spec.name: get_export_table(spark, data_dir, spec).location.path
        for spec in EXPORTED_TABLES
        if spec.name not in writable
    }
    root = scratch.create_scratch_database_dir(spark, "trial")
    warehouse = Warehouse(
        spark, root.path, root.name, export_locations, frozenset(export_locations)
    )
    warehouse.import_exports(data_dir, copy)
    return warehouse
