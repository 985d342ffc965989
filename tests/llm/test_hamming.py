import random

import pytest

from retailmart.llm import queries, queries_sql
from retailmart.llm.hamming import find_nearest_neighbors, binary_quantize
from tests.compare import assert_same_rows
from tests.llm import support
from tests.llm.support import table

CODES_SCHEMA = "id long, code binary"


def brute_force_nearest_neighbors(
    rows: list[tuple], query_rows: list[tuple], k: int
) -> list[tuple]:
    def hamming_distance(left: bytes, right: bytes) -> int:
        return (
            int.from_bytes(left, "little") ^ int.from_bytes(right, "little")
        ).bit_count()

    return [
        (query_id, rank, row_id, distance)
        for query_id, query_code in query_rows
        for rank, (distance, row_id) in enumerate(
            sorted((hamming_distance(query_code, code), i) for i, code in rows)[:k], 1
        )
    ]


@pytest.mark.parametrize(
    "width, limits", [(8, {}), (1, {}), (13, {"shard_rows": 100, "block_rows": 7})]
)
def test_matches_brute_force_with_many_duplicate_codes(spark, width, limits):
    rng = random.Random(width)
    rows = [(i, rng.randbytes(width) if i % 3 else b"\x5a" * width) for i in range(600)]
    query_rows = [*rows[::25], (-1, b"\xff" * width), (-2, b"\x01")]
    result_df = find_nearest_neighbors(
        table(spark, rows, CODES_SCHEMA),
        table(spark, query_rows, CODES_SCHEMA),
        7,
        **limits
    )
    assert_same_rows(result_df, brute_force_nearest_neighbors(rows, query_rows, 7))


def test_handles_nulls_duplicates_conflicting_columns_and_fewer_than_k_rows(spark):
    rows = [
        (1, b"\x00"),
        (1, b"\x00"),
        (1, b"\x07"),
        (2, b"\xff\xff"),
        (3, None),
        (None, b"\x00"),
        (4, b""),
    ]
    codes_df = support.with_conflicting_columns(
        table(spark, rows, CODES_SCHEMA), "distance", "shard"
    )
    valid_rows = [rows[0], rows[3], rows[6]]
    assert_same_rows(
        find_nearest_neighbors(codes_df, codes_df),
        brute_force_nearest_neighbors(valid_rows, valid_rows, 10),
    )
    assert (
        find_nearest_neighbors(codes_df.limit(0), codes_df).collect()
        == find_nearest_neighbors(codes_df, codes_df.limit(0)).collect()
        == []
    )


def test_binary_quantize_sets_bits_for_positive_values(spark):
    vectors = [
        [1.0, -1.0, 0.0, 2.0, None, float("nan"), -3.0, 0.5, 1.0],
        [-1.0],
        [],
        None,
    ]
    quantized_df = table(
        spark, enumerate(vectors), "id long, vector array<float>"
    ).select("id", binary_quantize("vector"))
    assert_same_rows(quantized_df, enumerate([b"\x91\x80", b"\x00", None, None]))


def test_nearest_neighbors_match_reference_sql(spark, corpus):
    support.assert_matches_corpus_sql(
        queries.hamming_neighbours(spark, corpus),
        queries_sql.HAMMING_NEIGHBOURS,
        corpus,
    )
