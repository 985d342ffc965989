"""CLI tests that share one warehouse, loaded from the edge-case dataset and processed by the nightly job."""

import shlex
from collections.abc import Callable
from functools import partial
from pathlib import Path

import pytest

from retailmart import cli
from retailmart.plans import products_sql
from retailmart.session import run_concurrently
from retailmart.sources import schemas
from retailmart.sources.jdbc import embedded_database
from retailmart.sources.warehouse import Warehouse
from tests.compare import assert_matches_sql
from tests.shop import generate_edge_case_tables, write_rows


@pytest.fixture(scope="module")
def root(tmp_path_factory) -> Path:
    return tmp_path_factory.mktemp("cli")


@pytest.fixture(scope="module")
def run(spark_session, odd_exports, root) -> Callable[[str], None]:
    for spec in (
        schemas.USER_INFO,
        schemas.RAW_SKUS,
        schemas.ORDER_LINES,
        schemas.ORDER_HEADERS,
    ):
        (root / spec.name).mkdir()
        write_rows(
            root / spec.name / "0.parquet", spec, generate_edge_case_tables()[spec.name]
        )
    (root / "pairs").mkdir()
    (root / "pairs" / "0.csv").write_text("user_id,sku_id\n1,5\n2,3\n2;3\n")

    def run_command(command: str) -> None:
        cli.main(
            shlex.split(
                f"--warehouse {root}/warehouse --database {root.name} {command.format(root=root)}"
            )
        )

    run_command(f"import-exports --data-dir {odd_exports}")
    run_command("nightly --run-date 2024-12-10 --now 2024-12-10T01:00")
    run_command("train --rank 3")
    return run_command


@pytest.mark.parametrize(
    ("line", "shown"),
    [
        ("ingest --entity skus --run-date 2024-12-10", "20241209"),
        ("ingest-edits --entity skus --run-date 2024-12-10", "change_type"),
        ("reload --entity users --since 2024-12-08", "20241208"),
        ("reconcile --entity users", "missed_insert"),
        ("merge --entity users --etl-date 20241209 --keep-insert-time", "20241209"),
        ("catch-up --entity users", "etl_date"),
        ("rebuild --entity users", "20241202"),
        ("snapshot-diff --entity skus", "added"),
        ("sku-range --low 30 --high 31", "|31 |"),
        ("compact --entity skus", "version_count"),
        ("user-history", "valid_to"),
        ("price-history", "is_current"),
        ("expire --entity skus --keep 1", "dim_sku_info/etl_date=20241208"),
        ("migrate --entity skus --target {root}/orc", "dim_sku_info"),
        ("tables", "|dim_sku_info |20241209|"),
        ("load-order-lines --through 20231231", "load_run"),
        ("enrich-order-lines", "sku_version_time"),
        ("buyer-retention", "returned_buyers"),
        ("buyer-features", "[1.0,1.0"),
        ("register", "fact_order_detail"),
        ("count --etl-date 20241208", "latest"),
        ("sql --statement 'SELECT max(etl_date) FROM dim_user_info'", "20241209"),
        ("validate", "unknown_sku"),
        ("run-reports --run-date 2024-12-10", ""),
        ("province-consumption", "total_count"),
        (
            "append-consumption --first-month 2020-01-01 --last-month 2020-12-01 --batch 7",
            "|7    |",
        ),
        ("refresh-consumption --etl-date 20240601", "202406"),
        ("median-report --year 2021", "regionmedian"),
        ("daily-consumption", "month_to_date"),
        ("consumption-rollup", "order_count"),
        ("consumption-growth", "year_growth"),
        ("consumption-by-level-and-category", "buyer_count"),
        ("distinct-buyers", "approx_buyers"),
        ("top-products-by-year --n 1", "|2024|"),
        ("top-products-by-province --year 2021", "national_sequence"),
        ("order-medians", "median_order_amount"),
        ("quartiles", "upper_quartile"),
        ("user-sku-mapping", "|0:"),
        ("extend-dictionaries", "|user|true "),
        ("malformed-lines --folder {root}/pairs", "2;3"),
        ("purchase-matrix --folder {root}/pairs", "|0.0,1.0 "),
        (
            "recommend-top --folder {root}/pairs --n 1",
            "商品id：3，平均相似度：0.500000",
        ),
        ("orders-to-recommendations --rank 2", "sku_name"),
        ("fold-in", "vector_length"),
        ("recommend-per-user --n 1", "|301 "),
        ("recommend-to-group", "open_users"),
        ("similar-skus", "other_sku_id"),
        ("user-segments", "squared_distance"),
        ("learn", "score"),
        ("evaluate --cutoff 2024-01-01", "popular"),
        ("bought-together", "shared_orders"),
        ("apply-deletions --etl-date 20241209", "deleted_on"),
    ],
    ids=lambda text: text.split(" --")[0],
)
def test_command_runs(run, capsys, line, shown):
    capsys.readouterr()
    run(line)
    assert shown in capsys.readouterr().out


def test_stream_commands_populate_target_tables(spark, run, root):
    inbox_option = "--inbox {root}/fact_order_detail"
    target_by_command = {
        "stream-ingest --entity users --inbox {root}/user_info --run-date 2024-12-11": schemas.RAW_USERS,
        "stream-merge-skus --inbox {root}/ods_sku_info": schemas.CURRENT_SKUS,
        "stream-baskets --inbox {root}/pairs": schemas.LIVE_BASKETS,
        f"stream-consumption {inbox_option}": schemas.LIVE_CONSUMPTION,
        f"stream-top-products {inbox_option}": schemas.LIVE_TOP_PRODUCTS,
        f"stream-purchases {inbox_option} --header-inbox {root}/fact_order_info": schemas.LIVE_PURCHASES,
        f"stream-recommendations {inbox_option}": schemas.LIVE_RECOMMENDATIONS,
    }

    def assert_populates_table(command, spec):
        table_path = f"{root}/streamed/{spec.name}"
        run(f"--table {spec.name}={table_path} --database streamed {command}")
        assert (
            not Warehouse(spark, str(root), locations={spec.name: table_path})
            .read(spec)
            .isEmpty()
        )

    run_concurrently(
        spark,
        *(
            partial(assert_populates_table, command, spec)
            for command, spec in target_by_command.items()
        ),
    )


def test_report_is_written_to_jdbc_and_parquet(spark, run, odd_exports, tmp_path):
    url = embedded_database(spark).url
    (tmp_path / "reporting.toml").write_text(
        f'url = "{url}"\nconnections = 2\n[options]\nbatchsize = "5"\n'
    )
    run(
        f"--output {tmp_path}/result top-products --reporting {tmp_path}/reporting.toml"
    )
    assert_matches_sql(
        spark.read.jdbc(url, "topten"), products_sql.TOP_PRODUCTS, odd_exports
    )
    assert_matches_sql(
        spark.read.parquet(f"{tmp_path}/result"), products_sql.TOP_PRODUCTS, odd_exports
    )


@pytest.mark.parametrize(
    "line",
    ["merge --entity shops --etl-date 20241208", "count --etl-date 20241399", "ingest"],
)
def test_invalid_options_are_rejected_before_spark_starts(line):
    with pytest.raises(SystemExit):
        cli.build_parser().parse_args(["--warehouse", "anywhere", *line.split()])
