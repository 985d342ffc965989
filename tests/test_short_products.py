"""Tests for compact, lossless encoding of the columns and matrix products shuffled between tiles and groups."""

import numpy as np
import pytest

from retailmart.operators import sku_blocks, sku_tiles
from tests.compare import sort_rows
from tests.traffic import measure_io_bytes


@pytest.mark.parametrize("greatest", [0, 127, 128, 2**15, 2**31, 2**53, 2.0**70, 0.3])
def test_matrix_compression_round_trip_is_lossless(greatest):
    steps = np.array([[greatest, -greatest, 0], [1, -1, -greatest - 1]])
    for matrix in (
        steps * sku_tiles._QUANTIZATION_STEP,
        steps.T * sku_tiles._QUANTIZATION_STEP,
    ):
        np.testing.assert_array_equal(
            sku_tiles._decompress_matrix(sku_tiles._compress_matrix(matrix)),
            matrix,
            strict=True,
        )


def test_matrix_product_is_exact_with_under_five_bytes_per_value_round_trip(
    spark, no_broadcasts
):
    num_skus, width, num_groups = 10_000, 8, 2
    entries = spark.range(9 * num_skus).selectExpr(
        "pmod(hash(id), 9000) as user_id", f"id % {num_skus} as sku_id", "1D weight"
    )
    with sku_blocks.create_random_block(
        entries, width, 2 * width, may_round=True
    ) as block:
        block.combine(np.diag(np.diag(block.gram()) ** -0.5))
        assert (
            measure_io_bytes(spark, lambda: block.extend(width))
            < 5 * num_skus * width * num_groups
        )
        columns, product = np.hsplit(
            np.array([factors for _, factors in sort_rows(block.to_table())]), 2
        )
    user_ids, sku_ids, _ = (column.to_numpy() for column in entries.toArrow().columns)
    expected = [
        np.bincount(sku_ids, np.bincount(user_ids, column[sku_ids])[user_ids])
        for column in columns.T
    ]
    np.testing.assert_array_equal(product.T, expected)
