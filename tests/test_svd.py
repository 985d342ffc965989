"""Tests for truncated SVD on edge-case matrices, with both broadcast and table-backed SKU blocks."""

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from retailmart.operators import scoring, sku_blocks, sku_tiles, svd
from tests.brute_force import DenseModel
from tests.compare import assert_same_rows, sort_rows
from tests.shop import create_df

PAIRS_SCHEMA = "user_id bigint, sku_id bigint"
BROADCAST_THRESHOLD_KEY = "spark.sql.autoBroadcastJoinThreshold"


@pytest.fixture(
    params=[pytest.param("10m", id="broadcast"), pytest.param("-1", id="table")]
)
def either_block(request, configure, monkeypatch) -> None:
    """Run a test with each block implementation, lowering limits so the user who bought everything is a heavy user."""
    configure(BROADCAST_THRESHOLD_KEY, request.param)
    monkeypatch.setattr(sku_blocks, "_LONGEST_BASKET", 30)
    monkeypatch.setattr(sku_blocks, "_ENTRIES_PER_ROW", 50)


def generate_clustered_purchases() -> set[tuple[int, int]]:
    """Generate five user clusters, a SKU they all bought, a user who bought all their SKUs, and one isolated pair."""
    rng = np.random.default_rng(0)
    pairs = {
        (u, s)
        for u in range(150)
        for s in range(60)
        if rng.random() < (0.8 if u % 5 == s % 5 else 0.01)
    }
    return (
        pairs
        | {(u, 0) for u in range(150)}
        | {(0, s) for s in range(60)}
        | {(2**50, -7)}
    )


class DenseBlock:
    """An in-memory block backed by a dense matrix, fast enough to run the eigensolver hundreds of times."""

    def __init__(self, matrix: np.ndarray, width: int):
        self.matrix = matrix
        self.values = np.random.default_rng(0).standard_normal((matrix.shape[1], width))

    def gram(self):
        return self.values.T @ self.values

    def combine(self, coefficients):
        self.values = self.values @ coefficients

    def extend(self, num_columns):
        self.values = np.hstack(
            [self.values, self.matrix.T @ (self.matrix @ self.values[:, -num_columns:])]
        )


@pytest.mark.parametrize(
    "pairs",
    [
        pytest.param(generate_clustered_purchases(), id="tastes"),
        pytest.param({(1, 1)}, id="one purchase"),
        pytest.param(
            {(u, s) for u in range(12) for s in range(40) if s % 3 <= u % 3},
            id="rank three",
        ),
        pytest.param({(i, i) for i in range(5)}, id="equal singular values"),
    ],
)
def test_factors_span_the_leading_subspace(spark, pairs, either_block):
    expected = DenseModel(pairs)
    model = svd.truncated_svd(create_df(spark, PAIRS_SCHEMA, sorted(pairs)))
    skus, factors = zip(*sort_rows(model.sku_factors), strict=True)
    assert list(skus) == expected.skus
    np.testing.assert_allclose(
        model.singular_values, expected.singular_values, rtol=1e-10
    )
    np.testing.assert_allclose(
        np.inner(factors, factors),
        expected.sku_factors @ expected.sku_factors.T,
        atol=1e-9,
    )


def test_broadcast_and_table_blocks_match_at_loose_tolerance(spark, configure):
    pairs = create_df(spark, PAIRS_SCHEMA, sorted(generate_clustered_purchases()))
    broadcast_factors = [
        factors
        for _, factors in sort_rows(
            svd.truncated_svd(pairs, 4, svd.LOOSE_TOLERANCE).sku_factors
        )
    ]
    configure(BROADCAST_THRESHOLD_KEY, "-1")
    table_factors = [
        factors
        for _, factors in sort_rows(
            svd.truncated_svd(pairs, 4, svd.LOOSE_TOLERANCE).sku_factors
        )
    ]
    np.testing.assert_allclose(
        np.inner(table_factors, table_factors),
        np.inner(broadcast_factors, broadcast_factors),
        atol=1e-10,
    )


def test_partial_results_are_aggregated_before_collect(spark, monkeypatch):
    monkeypatch.setattr(sku_blocks, "_COLLECT_LIMIT", 0)
    model = svd.truncated_svd(
        create_df(spark, PAIRS_SCHEMA, sorted(generate_clustered_purchases()))
    )
    np.testing.assert_allclose(
        model.singular_values,
        DenseModel(generate_clustered_purchases()).singular_values,
        rtol=1e-10,
    )


def test_cache_loss_between_iterations_does_not_change_result(
    spark, monkeypatch, either_block
):
    original_restart = svd._restart

    def clear_cache_and_restart(*args):
        spark.catalog.clearCache()
        return original_restart(*args)

    monkeypatch.setattr(svd, "_restart", clear_cache_and_restart)
    pairs = {(user, sku) for user, sku in generate_clustered_purchases() if sku < 20}
    model = svd.truncated_svd(create_df(spark, PAIRS_SCHEMA, sorted(pairs)))
    np.testing.assert_allclose(
        model.singular_values, DenseModel(pairs).singular_values, rtol=1e-10
    )


def test_supports_weighted_entries(spark, either_block):
    weights = np.random.default_rng(1).random((6, 4))
    entries = create_df(
        spark,
        f"{PAIRS_SCHEMA}, weight double",
        [(*index, weight) for index, weight in np.ndenumerate(weights)],
    )
    model = svd.truncated_svd(entries, 3)
    np.testing.assert_allclose(
        model.singular_values, np.linalg.svd(weights).S[:3], rtol=1e-10
    )


def test_svd_and_recommendations_match_known_values(spark):
    pairs = create_df(
        spark,
        PAIRS_SCHEMA,
        [(100, 1), (100, 2), (200, 1), (300, 1), (300, 10), (400, 2)],
    )
    model = svd.truncated_svd(pairs, rank=2)
    assert model.singular_values == pytest.approx([1.969616, 1.285575], abs=1e-6)
    assert_same_rows(
        scoring.recommend_top(pairs, model),
        [(1, 1, 0.716243), (2, 2, 0.460774), (3, 10, 0.349648)],
        1e-6,
    )


def test_raises_on_convergence_failure(monkeypatch):
    monkeypatch.setattr(svd, "_MOST_PASSES", 2)
    with pytest.raises(ArithmeticError):
        svd.compute_leading_eigenvalues(
            DenseBlock(DenseModel(generate_clustered_purchases()).matrix, 8),
            5,
            8,
            svd.STRICT_TOLERANCE,
        )


@settings(max_examples=300, deadline=None, derandomize=True, database=None)
@given(
    users=st.integers(1, 80),
    skus=st.integers(1, 80),
    density=st.sampled_from([0.01, 0.05, 0.3, 0.97, 1.0]),
    copies=st.integers(1, 7),
    seed=st.integers(0, 1000),
)
def test_finds_leading_eigenvectors_of_random_matrices(
    users, skus, density, copies, seed
):
    matrix = np.random.default_rng(seed).random((users, skus)) < density
    matrix[0, 0] = True
    block = DenseBlock(np.kron(np.eye(copies), matrix), 8)
    eigenvalues = svd.compute_leading_eigenvalues(block, 5, 8, svd.STRICT_TOLERANCE)
    expected = np.repeat(np.linalg.svd(matrix.astype(float)).S, copies)[:5]
    np.testing.assert_allclose(
        np.sqrt(eigenvalues), expected[expected > 1e-9], rtol=1e-9
    )
    np.testing.assert_allclose(block.gram(), np.eye(len(eigenvalues)), atol=1e-10)
    np.testing.assert_allclose(
        block.matrix.T @ block.matrix @ block.values / eigenvalues,
        block.values,
        atol=1e-8,
    )


class RoundingBlock(DenseBlock):
    """A dense block that quantizes columns before multiplying them, as the tiled block does."""

    def extend(self, num_columns):
        self.values = sku_tiles.combine([], num_columns, {"values": self.values})[
            "values"
        ]
        super().extend(num_columns)


@settings(max_examples=300, deadline=None, derandomize=True, database=None)
@given(
    users=st.integers(1, 80),
    skus=st.integers(1, 80),
    density=st.sampled_from([0.01, 0.05, 0.3, 0.97, 1.0]),
    copies=st.integers(1, 7),
    seed=st.integers(0, 1000),
)
def test_quantized_search_directions_preserve_eigenvector_accuracy(
    users, skus, density, copies, seed
):
    matrix = np.random.default_rng(seed).random((users, skus)) < density
    matrix[0, 0] = True
    block = RoundingBlock(np.kron(np.eye(copies), matrix), 8)
    eigenvalues = svd.compute_leading_eigenvalues(block, 5, 8, svd.STRICT_TOLERANCE)
    expected = np.repeat(np.linalg.svd(matrix.astype(float)).S, copies)[:5]
    np.testing.assert_allclose(
        np.sqrt(eigenvalues), expected[expected > 1e-9], rtol=1e-9
    )
    np.testing.assert_allclose(block.gram(), np.eye(len(eigenvalues)), atol=1e-10)
    np.testing.assert_allclose(
        block.matrix.T @ block.matrix @ block.values / eigenvalues,
        block.values,
        atol=1e-8,
    )


class CountingBlock(RoundingBlock):
    """A block that records the number of columns multiplied in each iteration."""

    def __init__(self, matrix: np.ndarray, width: int):
        super().__init__(matrix, width)
        self.counts = []

    def extend(self, num_columns):
        self.counts.append(num_columns)
        super().extend(num_columns)


def test_frugal_mode_skips_converged_and_well_separated_oversampling_vectors():
    spectrum = np.append([270, 116, 90, 65, 24], np.geomspace(14, 0.01, 400))
    block = CountingBlock(np.diag(np.sqrt(spectrum)), 8)
    eigenvalues = svd.compute_leading_eigenvalues(
        block, 5, 8, svd.STRICT_TOLERANCE, frugal=True
    )
    np.testing.assert_allclose(eigenvalues, spectrum[:5], rtol=1e-12)
    np.testing.assert_allclose(
        np.abs(block.values), np.eye(len(spectrum), 5), atol=1e-9
    )
    assert block.counts[-1] == 1 and sum(block.counts) < 90


@pytest.mark.parametrize("gap", [1e-1, 1e-3, 1e-5])
def test_last_requested_eigenvector_converges_with_small_spectral_gap(gap):
    spectrum = np.hstack(
        [
            [270, 116, 90, 65],
            24 * (1 - gap) ** np.arange(4),
            np.geomspace(14, 0.01, 400),
        ]
    )
    block = CountingBlock(np.diag(np.sqrt(spectrum)), 8)
    eigenvalues = svd.compute_leading_eigenvalues(
        block, 5, 8, svd.STRICT_TOLERANCE, frugal=True
    )
    np.testing.assert_allclose(eigenvalues, spectrum[:5], rtol=1e-12)
    np.testing.assert_allclose(
        np.abs(block.values), np.eye(len(spectrum), 5), atol=1e-8
    )
    assert len(block.counts) < 25


@settings(max_examples=300, deadline=None, derandomize=True, database=None)
@given(
    users=st.integers(1, 80),
    skus=st.integers(1, 80),
    density=st.sampled_from([0.01, 0.05, 0.3, 0.97, 1.0]),
    copies=st.integers(1, 7),
    seed=st.integers(0, 1000),
)
def test_frugal_mode_preserves_eigenvector_accuracy(users, skus, density, copies, seed):
    matrix = np.random.default_rng(seed).random((users, skus)) < density
    matrix[0, 0] = True
    block = RoundingBlock(np.kron(np.eye(copies), matrix), 8)
    eigenvalues = svd.compute_leading_eigenvalues(
        block, 5, 8, svd.STRICT_TOLERANCE, frugal=True
    )
    expected = np.repeat(np.linalg.svd(matrix.astype(float)).S, copies)[:5]
    np.testing.assert_allclose(
        np.sqrt(eigenvalues), expected[expected > 1e-9], rtol=1e-9
    )
    np.testing.assert_allclose(block.gram(), np.eye(len(eigenvalues)), atol=1e-10)
    np.testing.assert_allclose(
        block.matrix.T @ block.matrix @ block.values / eigenvalues,
        block.values,
        atol=1e-8,
    )
