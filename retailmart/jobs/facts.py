"""Load delivered order lines into a fact table partitioned by order month, and build the wide order table."""

import json
from dataclasses import asdict, dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from retailmart.jobs.reports import read_geography
from retailmart.operators import buyers
from retailmart.operators.consumption import add_year_month
from retailmart.sources import schemas
from retailmart.sources.files import Location
from retailmart.sources.warehouse import Warehouse

_PARTITION_COLUMNS = ("year", "month", "load_run")


@dataclass(frozen=True)
class LoadRun:
    """Metadata for one load run: its 1-based number, its cutoff, and the delivery dates assigned to it."""

    number: int
    cutoff: str | None
    days: list[str]


@dataclass(frozen=True)
class MonthlyOrderLines:
    """Order line fact table, partitioned by order year, order month and load run.

    Lines have no key, so they cannot be deduplicated against stored rows. Instead, each run records its delivery
    dates, writes to its own partitions, and then commits with a marker file. An interrupted run is invisible to
    :meth:`read`, and a retry overwrites its partial output. A delivery date must be complete by the time it is loaded.
    """

    warehouse: Warehouse

    def read(self) -> DataFrame:
        """Return the order lines from all completed runs."""
        return self.warehouse.read(schemas.MONTHLY_LINES).filter(
            F.col("load_run") <= self._finished_runs()
        )

    def load(self, cutoff: str | None = None) -> None:
        """Retry any interrupted run, then load pending deliveries up to ``cutoff`` (all of them if None)."""
        while run := self.next_run(cutoff):
            self.write(run, self.warehouse.table(schemas.ORDER_LINES).read(run.days))
            (self._log / f"{run.number}.done").touch()

    def next_run(self, cutoff: str | None) -> LoadRun | None:
        """Return the interrupted run if there is one, otherwise record and return a new run.

        Returns None if the previous run used the same cutoff and no deliveries are pending.
        """
        run_count = len(self._log.children("*.json"))
        runs = [
            LoadRun(**json.loads((self._log / f"{i + 1}.json").read_text()))
            for i in range(run_count)
        ]
        if run_count > self._finished_runs():
            return runs[-1]
        loaded = {day for run in runs for day in run.days}
        delivered = self.warehouse.table(schemas.ORDER_LINES).partitions()
        run = LoadRun(
            run_count + 1,
            cutoff,
            [day for day in delivered if day not in loaded and day <= (cutoff or day)],
        )
        if runs and runs[-1].cutoff == cutoff and not run.days:
            return None
        (self._log / f"{run.number}.json").write_text(json.dumps(asdict(run)))
        return run

    def write(self, run: LoadRun, lines: DataFrame) -> None:
        """Write a run's lines, overwriting only that run's partitions for the affected order months."""
        output = (
            add_year_month(lines)
            .withColumn("load_run", F.lit(run.number))
            .hint("rebalance", *_PARTITION_COLUMNS)
        )
        writer = output.write.partitionBy(*_PARTITION_COLUMNS).option(
            "partitionOverwriteMode", "dynamic"
        )
        table = self.warehouse.table(schemas.MONTHLY_LINES)
        writer.save(table.location.path, table.spec.format, "overwrite")

    @property
    def _log(self) -> Location:
        return self.warehouse.table(schemas.MONTHLY_LINES).location / "_runs"

    def _finished_runs(self) -> int:
        return len(self._log.children("*.done"))


def enrich_order_lines(warehouse: Warehouse) -> DataFrame:
    """Rebuild the wide order table, joining each line to its buyer, geography and point-in-time record versions."""
    specs = (
        schemas.ORDER_LINES,
        schemas.ORDER_HEADERS,
        schemas.RAW_USERS,
        schemas.RAW_SKUS,
    )
    enriched = buyers.enrich_order_lines(
        *map(warehouse.read, specs), *read_geography(warehouse)
    )
    return warehouse.table(schemas.WIDE_LINES).overwrite(enriched)
