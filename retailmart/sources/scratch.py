"""Intermediate results, kept in the shared folder that ``spark.checkpoint.dir`` names.

A written table cuts lineage, survives the loss of any executor, and tells Spark its true size, so that later joins
are planned on a measurement and not on an estimate.
"""

import tempfile
from collections.abc import Callable, Iterator
from contextlib import ExitStack, contextmanager
from contextvars import ContextVar, copy_context
from functools import cache
from threading import Lock

from pyspark.sql import DataFrame, SparkSession

from retailmart.sources.files import Location, ManagedFolder

_current_scope: ContextVar[ExitStack | None] = ContextVar("scratch_scope", default=None)


def get_checkpoint_root(spark: SparkSession) -> Location:
    """Return the configured checkpoint directory, falling back to a temporary directory in local mode only."""
    sc = spark.sparkContext
    root = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if root is None:
        if not sc.master.startswith("local"):
            raise RuntimeError(
                "set spark.checkpoint.dir to a folder that every executor can reach"
            )
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="retailmart-"))
        root = sc.getCheckpointDir()
    return Location(spark, root)


@contextmanager
def scope() -> Iterator[None]:
    """On exit, delete the scratch data created inside the block. Write or collect results before exiting."""
    with ExitStack() as exit_stack:
        exit_stack.callback(_current_scope.reset, _current_scope.set(exit_stack))
        yield


def create_scratch_dir(spark: SparkSession, prefix: str) -> ManagedFolder:
    """Allocate a scratch directory, deleted when the enclosing :func:`scope` exits. Without a scope it is kept."""
    folder = ManagedFolder(get_checkpoint_root(spark), prefix)
    if exit_stack := _current_scope.get():
        exit_stack.callback(folder.remove)
    return folder


def create_scratch_database_dir(spark: SparkSession, prefix: str) -> Location:
    """Allocate a scratch directory whose name can also be used for a catalog database, dropped on scope exit."""
    location = create_scratch_dir(spark, prefix).location
    if exit_stack := _current_scope.get():
        exit_stack.callback(
            spark.sql, f"DROP DATABASE IF EXISTS {location.name} CASCADE"
        )
    return location


def materialize(rows: DataFrame, folder: ManagedFolder | None = None) -> DataFrame:
    """Write ``rows`` to a scratch Parquet table and read it back, so it is computed only once."""
    location = (folder or create_scratch_dir(rows.sparkSession, "table")).location
    rows.write.parquet(location.path)
    return location.spark.read.schema(rows.schema).parquet(location.path)


def lazy_materialize(compute: Callable[[], DataFrame]) -> Callable[[], DataFrame]:
    """Return a thread-safe getter that runs ``compute`` on first use and caches the result for other steps.

    The result remains valid until the :func:`scope` in which the getter was created exits.
    """
    context = copy_context()
    lock = Lock()
    cached_compute = cache(compute)

    def get_or_compute() -> DataFrame:
        with lock:
            return context.run(cached_compute)

    return get_or_compute


class IterationCheckpointer:
    """Checkpoints the state of an iterative computation, retaining only the latest checkpoint."""

    def __init__(self) -> None:
        self._newest: ManagedFolder | None = None

    def store(self, rows: DataFrame) -> DataFrame:
        folder = create_scratch_dir(rows.sparkSession, "iterate")
        checkpoint_df = materialize(rows, folder)
        self.discard()
        self._newest = folder
        return checkpoint_df

    def discard(self) -> None:
        if self._newest is not None:
            self._newest.remove()
