from collections.abc import Callable, Iterator
from contextlib import ExitStack

import pytest
from pyspark.sql import SparkSession

from retailmart.session import local_session, setting
from retailmart.sources import scratch
from retailmart.sources.warehouse import Warehouse
from tests.compare import get_sample_data_dir
from tests.shop import generate_edge_case_tables, write_exports


@pytest.fixture(scope="session")
def spark_session(tmp_path_factory: pytest.TempPathFactory) -> SparkSession:
    settings = {
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("catalog")),
        # Use a zone with daylight saving time to verify that results do not depend on the session time zone.
        "spark.sql.session.timeZone": "America/Los_Angeles",
        "spark.log.level": "OFF",
    }
    return local_session(settings=settings)


@pytest.fixture
def spark(spark_session: SparkSession) -> Iterator[SparkSession]:
    with scratch.scope():
        yield spark_session


@pytest.fixture
def configure(spark: SparkSession) -> Iterator[Callable[[str, str], None]]:
    """Yield a function that overrides Spark session settings for the duration of one test."""
    with ExitStack() as stack:
        yield lambda key, value: stack.enter_context(setting(spark, key, value))


@pytest.fixture
def no_broadcasts(configure: Callable[[str, str], None]) -> None:
    """Disable automatic broadcast joins, so that joins are planned as if all tables were large."""
    configure("spark.sql.autoBroadcastJoinThreshold", "-1")


@pytest.fixture
def warehouse(spark: SparkSession) -> Warehouse:
    root = scratch.create_scratch_dir(spark, "warehouse").location
    return Warehouse(spark, root.path, root.name)


@pytest.fixture(scope="session")
def generated_exports() -> str:
    return get_sample_data_dir("sf0.001")


@pytest.fixture(scope="session")
def odd_exports(tmp_path_factory: pytest.TempPathFactory) -> str:
    return write_exports(tmp_path_factory.mktemp("odd"), generate_edge_case_tables())


@pytest.fixture(scope="session")
def empty_exports(tmp_path_factory: pytest.TempPathFactory) -> str:
    return write_exports(tmp_path_factory.mktemp("empty"), {})
