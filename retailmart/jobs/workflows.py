"""Resumable multi-job workflows. Scheduling is left to an external scheduler."""

import logging
from collections.abc import Callable, Collection
from datetime import date, datetime
from functools import partial

from retailmart.jobs import dimensions, features, recommendations, reports
from retailmart.jobs.entities import SKUS, USERS
from retailmart.jobs.ingest import ingest
from retailmart.jobs.run_log import RunLog
from retailmart.operators.consumption import REPORT_YEAR
from retailmart.session import run_concurrently
from retailmart.sources import schemas, scratch
from retailmart.sources.jdbc import Database
from retailmart.sources.warehouse import Warehouse

REPORTS = ("province_consumption", "top_products", "median_report")

NIGHTLY_UPDATED_TABLES = (
    schemas.RAW_USERS,
    schemas.RAW_SKUS,
    schemas.DIM_USERS,
    schemas.DIM_SKUS,
)
NIGHTLY_OUTPUTS = (
    *NIGHTLY_UPDATED_TABLES,
    schemas.PROVINCE_CONSUMPTION,
    schemas.TOP_TEN,
    schemas.NATION_MEDIAN,
    schemas.USER_SKU_MAPPING,
    schemas.PURCHASE_MATRIX,
    schemas.TOP_RECOMMENDATIONS,
)

_logger = logging.getLogger(__name__)


def _build_report_steps(
    warehouse: Warehouse, year: int, database: Database | None
) -> dict[str, Callable[[], object]]:
    get_lines = scratch.lazy_materialize(
        partial(reports.stored_lines_of_year, warehouse, year)
    )
    return {
        "province_consumption": partial(reports.province_consumption, warehouse),
        "top_products": lambda: reports.top_products(
            warehouse, year, database=database, lines=get_lines()
        ),
        "median_report": lambda: reports.median_report(
            warehouse, year, database=database, lines=get_lines()
        ),
    }


def run_reports(
    warehouse: Warehouse,
    run_date: date,
    year: int = REPORT_YEAR,
    *,
    only: Collection[str] = REPORTS,
    reporting: Database | None = None,
) -> RunLog:
    """Run a start step, the three sales reports and, once all three have succeeded, an end step.

    Rerunning for the same ``run_date`` skips completed steps, and fails if the run parameters have changed.
    ``only`` limits an attempt to a subset of the reports.
    """
    log = RunLog.open(
        warehouse.folder(f"_runs/reports_{run_date}"),
        year=year,
        published=reporting is not None,
    )
    log.run(start=partial(_logger.info, "reports for %s started", year))
    with scratch.scope():
        steps = _build_report_steps(warehouse, year, reporting)
        log.run(**{name: steps[name] for name in only})
    if log.finished() >= steps.keys():
        log.run(end=partial(_logger.info, "reports for %s are complete", year))
    return log


def run_nightly(
    warehouse: Warehouse,
    run_date: date,
    now: datetime,
    year: int = REPORT_YEAR,
    *,
    days: Collection[str] | None = None,
    loads_only: bool = False,
    shop: Database | None = None,
    reporting: Database | None = None,
) -> RunLog:
    """Run all ten nightly jobs, from ingestion to recommendations. Jobs exchange data only through the warehouse.

    Rerunning for the same ``run_date`` skips completed steps, and fails if the run parameters have changed. ``days``
    selects the daily partitions to merge and defaults to all pending ones. Without a ``shop`` database, ingestion
    reads the extracts in the warehouse's source layer.
    """
    parameters = {
        "year": year,
        "days": None if days is None else sorted(days),
        "published": reporting is not None,
    }
    log = RunLog.open(warehouse.folder(f"_runs/nightly_{run_date}"), **parameters)

    def merge_users_and_report() -> None:
        merge_users = partial(dimensions.catch_up, warehouse, USERS, now, days)
        with scratch.scope():
            log.run(
                merge_user_dim=merge_users,
                **_build_report_steps(warehouse, year, reporting),
            )

    def merge_skus_and_recommend() -> None:
        log.run(merge_sku_dim=partial(dimensions.catch_up, warehouse, SKUS, now, days))
        log.run(user_sku_mapping=partial(features.user_sku_mapping, warehouse))
        with scratch.scope():
            get_pairs = scratch.lazy_materialize(
                partial(features.exported_purchases, warehouse)
            )
            log.run(
                purchase_matrix=lambda: features.rebuild_purchase_matrix(
                    warehouse, pairs=get_pairs()
                ),
                recommend_top=lambda: recommendations.recommend_top(
                    warehouse, pairs=get_pairs()
                ),
            )

    log.run(
        ingest_users=partial(ingest, warehouse, USERS, run_date, shop),
        ingest_skus=partial(ingest, warehouse, SKUS, run_date, shop),
    )
    if not loads_only:
        run_concurrently(
            warehouse.spark, merge_skus_and_recommend, merge_users_and_report
        )
    return log
