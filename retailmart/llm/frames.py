"""DataFrame and column helpers shared by the text operators."""

from collections.abc import Callable, Iterator
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from retailmart.session import setting
from retailmart.sources import scratch
from retailmart.sources.files import Location, ManagedFolder

_SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the table stored at ``<data_dir>/<name>.parquet``."""
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def write_table(df: DataFrame, data_dir: str, name: str) -> None:
    """Write a new table for :func:`read_table` and clean up the query's shuffle files."""
    with setting(df.sparkSession, _SHUFFLE_CLEANUP_CONF, "true"):
        df.write.parquet(f"{data_dir}/{name}.parquet")


@contextmanager
def publishing(parent: Location, name: str) -> Iterator[str]:
    """Yield a staging path that is renamed to ``parent / name`` on success. The block's scratch tables are removed."""
    staging_dir = ManagedFolder(parent, f"_{name}")
    try:
        with scratch.scope():
            yield staging_dir.location.path
        staging_dir.location.rename(parent / name)
    finally:
        staging_dir.remove()


def store(df: DataFrame, folder: ManagedFolder | None = None) -> DataFrame:
    """Materialize ``df`` as a shared scratch table and clean up the query's shuffle files."""
    with setting(df.sparkSession, _SHUFFLE_CLEANUP_CONF, "true"):
        return scratch.materialize(df, folder)


def materialize_and_clean_up(
    spark: SparkSession, compute: Callable[[], DataFrame]
) -> DataFrame:
    """Materialize the result of ``compute`` and remove its intermediate scratch tables."""
    folder = scratch.create_scratch_dir(spark, "result")
    with scratch.scope():
        return store(compute(), folder)


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` once. Spark would otherwise recompute it per element in a lambda."""
    return F.transform(F.array(value), lambda bound: body(bound))[0]
