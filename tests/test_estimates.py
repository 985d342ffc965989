"""Tests that approximate reports stay within their documented error bounds."""

import re

import numpy as np
import pytest
from retailmart.plans import sales, sales_sql
from tests.compare import sort_rows, get_sample_data_dir, fetch_sql_rows


@pytest.fixture(params=["sf0.1", "odd_exports", "empty_exports"])
def data_dir(request) -> str:
    return (
        get_sample_data_dir(request.param)
        if request.param.startswith("sf")
        else request.getfixturevalue(request.param)
    )


def test_approx_distinct_counts_are_within_tolerance(spark, data_dir):
    expected = sort_rows(fetch_sql_rows(data_dir, sales_sql.DISTINCT_BUYERS))
    actual = sort_rows(sales.approx_distinct_buyers(spark, data_dir))
    assert [row[:4] for row in actual] == [row[:4] for row in expected]
    for actual_row, expected_row in zip(actual, expected, strict=True):
        assert actual_row[4:] == pytest.approx(expected_row[4:], rel=0.05, abs=1)
