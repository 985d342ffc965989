"""Tests for tiled block multiplication: I/O volume and correctness after checkpointing or cache loss."""

import tracemalloc

import numpy as np
import pyarrow as pa
import pytest

from retailmart.operators import sku_blocks, sku_tiles
from tests.compare import sort_rows
from tests.shop import create_df
from tests.traffic import measure_io_bytes


def test_extend_does_not_shuffle_unused_columns(spark, no_broadcasts):
    entries = spark.range(20_000).selectExpr(
        "id % 999 as user_id", "id % 5000 as sku_id", "1D as weight"
    )
    with sku_blocks.create_random_block(entries, 40, 80) as block:
        assert measure_io_bytes(spark, lambda: block.extend(2)) < 5000 * 40 * 8 / 4


@pytest.mark.parametrize("may_round", [False, True])
def test_matrix_products_are_correct_after_checkpointing_and_cache_loss(
    spark, no_broadcasts, monkeypatch, may_round
):
    limits = {
        "_SKUS_PER_TILE": 2,
        "_LONGEST_BASKET": 12,
        "_PASSES_PER_SAVE": 2,
        "_MERGED_AT_ONCE": 2,
    }
    for name, value in limits.items():
        monkeypatch.setattr(sku_blocks, name, value)
    rng = np.random.default_rng(0)
    matrix = rng.random((30, 25)) * (rng.random((30, 25)) < 0.3)
    matrix[7] = 1
    rows = [(*index, weight) for index, weight in np.ndenumerate(matrix) if weight]
    entries = create_df(spark, "user_id bigint, sku_id bigint, weight double", rows)
    with sku_blocks.create_random_block(entries, 2, 18, may_round) as block:
        for width in range(2, 18, 4):
            block.combine(np.hstack([np.eye(width), np.eye(width)[:, -2:]]))
            block.extend(2)
            for cached_rdd in spark.sparkContext._jsc.getPersistentRDDs().values():
                cached_rdd.unpersist()
        values = np.array([factors for _, factors in sort_rows(block.to_table())])
        np.testing.assert_allclose(block.gram(), values.T @ values, rtol=1e-10)
    _, *columns = np.hsplit(values, 9)
    np.testing.assert_allclose(
        columns[1::2], matrix.T @ matrix @ columns[::2], rtol=1e-11
    )
    np.testing.assert_allclose(
        columns[2::2], columns[1:-1:2], rtol=2**-8 if may_round else 0
    )


def test_cut_patches_avoids_full_copies_of_entries():
    num_entries, num_tiles = 1_000_000, 40
    tile_ids, offsets = np.divmod(np.arange(num_entries), num_entries // num_tiles)
    entries = pa.table(
        {
            "user_id": offsets,
            "sku_id": offsets % 500 * num_tiles + tile_ids,
            "weight": np.ones(num_entries),
            "tile": tile_ids,
        }
    )
    serialized_chunks = [
        sku_tiles._serialize_table(entries.slice(start, 50_000))
        for start in range(0, num_entries, 50_000)
    ]
    tracemalloc.start()
    try:
        patches = list(sku_tiles.cut_patches(num_tiles, serialized_chunks))
        retained_bytes, peak_bytes = tracemalloc.get_traced_memory()
    finally:
        tracemalloc.stop()
    assert sum(len(patch["users"]) for patch in patches) == num_entries
    assert retained_bytes < 8 * num_entries and peak_bytes < 28 * num_entries


def test_finds_heavy_users_without_shuffling_a_row_per_user(spark):
    entries = spark.range(600_000).selectExpr(
        "if(id % 4 = 0, 3, xxhash64(id)) as user_id", "id as sku_id"
    )
    assert sku_blocks._find_heavy_users(entries) == [3]
    assert (
        measure_io_bytes(spark, lambda: sku_blocks._find_heavy_users(entries)) < 450_000
    )
