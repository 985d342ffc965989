"""Tests for reports and encodings on small inputs with hand-computed expected results."""

from datetime import date, datetime
from decimal import Decimal

import pytest
from pyspark.ml.linalg import SparseVector
from pyspark.sql import functions as F

from retailmart.functions.indicators import to_ml_vector
from retailmart.operators import consumption, encoding
from retailmart.sources.schemas import ORDER_LINES
from tests.compare import assert_same_rows
from tests.shop import create_df

# Order ID, SKU ID, province ID, region ID, timestamp and amount. Province 9 is missing from the dimension table.
SALES = [
    (1, 1, 1, 1, "2020-01-05", "10.00"),
    (1, 2, 1, 1, "2020-01-05", "20.50"),
    (2, 1, 2, 1, "2020-01-20", "30.50"),
    (3, 10, 3, 2, "2020-01-31", "99.99"),
    (4, 2, 1, 1, "2020-12-31 23:59:59", "5.00"),
    (5, 1, 3, 2, "2021-01-01", "7.00"),
    (None, 10, 3, 2, "2020-01-10", "1.00"),
    (6, 1, 2, 1, "2020-02-01", None),
    (7, 2, 9, 1, "2020-01-15", "50.00"),
]


@pytest.fixture
def lines(spark):
    rows = [
        (
            order_id,
            sku_id,
            None,
            province_id,
            region_id,
            datetime.fromisoformat(timestamp),
            amount and Decimal(amount),
            "20210102",
        )
        for order_id, sku_id, province_id, region_id, timestamp, amount in SALES
    ]
    return create_df(spark, ORDER_LINES.schema, rows)


@pytest.fixture
def places(spark):
    return (
        create_df(
            spark,
            "id bigint, province_name string",
            [(1, "same"), (2, "same"), (3, None)],
        ),
        create_df(spark, "id bigint, region_name string", [(1, "north"), (2, "south")]),
    )


def test_monthly_summary_counts_lines_with_order_id_and_breaks_ties_by_province_id(
    lines, places
):
    summary = consumption.province_consumption(lines, *places)
    assert_same_rows(
        summary.select(
            "year", "month", "sequence", "province_id", "total_amount", "total_count"
        ),
        [
            (2020, 1, 1, 3, Decimal("100.99"), 1),
            (2020, 1, 2, 1, Decimal("30.50"), 2),
            (2020, 1, 3, 2, Decimal("30.50"), 1),
            (2020, 2, 1, 2, None, 1),
            (2020, 12, 1, 1, Decimal("5.00"), 1),
            (2021, 1, 1, 3, Decimal("7.00"), 1),
        ],
    )
    assert [
        row.total_amount
        for row in consumption.top_consumption_by_line_count(summary).collect()
    ] == [30, 100, 30, 7, 5]


def test_month_filter_spans_year_boundary(lines):
    months = [
        (2020, 2),
        *consumption.months_between(date(2020, 12, 31), date(2021, 1, 1)),
    ]
    assert_same_rows(
        consumption.filter_months(lines, months).select("order_id"), [(4,), (5,), (6,)]
    )


def test_matrix_has_one_row_per_user_in_numeric_sku_order(spark):
    pairs = create_df(
        spark,
        "user_id bigint, sku_id bigint",
        [(100, 1), (100, 2), (100, 2), (300, 10), (300, 1)],
    )
    matrix = encoding.build_purchase_matrix(pairs)
    assert_same_rows(
        matrix, [(100, 3, [0, 1], "1.0,1.0,0.0"), (300, 3, [0, 2], "1.0,0.0,1.0")]
    )
    vectors = matrix.orderBy("user_id").select(
        to_ml_vector(F.struct("width", "positions"))
    )
    assert [row[0] for row in vectors.collect()] == [
        SparseVector(3, {0: 1, 1: 1}),
        SparseVector(3, {0: 1, 2: 1}),
    ]


def test_one_hot_encoding_sorts_labels_lexicographically_and_drops_last_category(spark):
    pairs = create_df(
        spark,
        "user_id bigint, sku_label string",
        [(5, "2"), (5, "2"), (5, "10"), (6, "1"), (6, "01")],
    )
    assert_same_rows(
        encoding.one_hot_encode_purchases(pairs),
        [
            (6, "01", 0, 3, [0]),
            (6, "1", 1, 3, [1]),
            (5, "10", 2, 3, [2]),
            (5, "2", 3, 3, []),
            (5, "2", 3, 3, []),
        ],
    )
