"""Tests that compare the recommendation plans with a dense NumPy reference implementation."""

from functools import partial

import numpy as np
import pytest
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from retailmart.operators.segments import segment_users
from retailmart.operators.svd import Factorization
from retailmart.plans import recommendations as plans
from retailmart.plans.common_sql import latest
from retailmart.session import run_concurrently
from tests.brute_force import (
    DenseModel,
    baskets,
    best,
    read_file_pairs,
    hit_rate,
    read_order_pairs,
    normalize_vectors,
)
from tests.compare import (
    assert_same_rows,
    sort_rows,
    get_sample_data_dir,
    fetch_sql_rows,
)

TOLERANCE = 1e-8
TRAINING_DATE_FILTER = "< TIMESTAMP '2024-01-01'"
HOLDOUT_DATE_FILTER = ">= TIMESTAMP '2024-01-01'"


def on_both_shops(check):
    """Wrap `check` in a test that runs it concurrently on the generated and edge-case datasets."""

    def test(spark, generated_exports, odd_exports):
        run_concurrently(
            spark,
            partial(check, spark, generated_exports),
            partial(check, spark, odd_exports),
        )

    return test


def get_audience_baskets(data_dir: str, model: DenseModel) -> dict[int, set[int]]:
    target_users = {
        user for (user,) in fetch_sql_rows(data_dir, "SELECT user_id FROM target_users")
    }
    return {
        user: basket for user, basket in model.baskets.items() if user in target_users
    }


def assert_close_up_to_sign(actual: np.ndarray, expected: np.ndarray) -> None:
    np.testing.assert_allclose(
        actual * np.sign((actual * expected).sum(axis=0)), expected, atol=TOLERANCE
    )


def assert_top_scores_match(actual: DataFrame, expected: list[tuple]) -> None:
    rows = sort_rows(actual)
    assert_same_rows(rows, expected, 1e-6)
    assert rows == sorted(rows, key=lambda row: (row[0], -row[3]))


@on_both_shops
def test_singular_values_and_cumulative_energy_ratios(spark, data_dir):
    model = DenseModel(read_file_pairs(data_dir))
    energy_ratios = np.cumsum(model.singular_values**2) / model.matrix.sum()
    expected = zip(range(1, 6), model.singular_values, energy_ratios, strict=True)
    assert_same_rows(plans.truncated_svd(spark, data_dir), expected, TOLERANCE)


@on_both_shops
def test_user_and_sku_factors_match_reference(spark, data_dir):
    model = DenseModel(read_file_pairs(data_dir))
    actual = sort_rows(plans.svd_factors(spark, data_dir))
    expected = np.vstack([model.sku_factors, model.matrix @ model.sku_factors])
    norms = np.linalg.norm(expected, axis=1)
    assert [row[:2] for row in actual] == [("sku", i) for i in model.skus] + [
        ("user", i) for i in model.users
    ]
    assert_close_up_to_sign(np.array([row[2] for row in actual]), expected)
    np.testing.assert_allclose(
        [row[3] for row in actual], np.where(norms < 1e-9, 0, norms), rtol=1e-6
    )


@on_both_shops
def test_approx_factors_are_orthonormal_and_nearly_optimal(spark, data_dir):
    model = DenseModel(read_file_pairs(data_dir))
    actual = sort_rows(plans.approx_svd(spark, data_dir))
    factors = np.array([row[2] for row in actual])
    assert [row[:2] for row in actual] == list(
        zip(model.skus, model.matrix.sum(axis=0), strict=True)
    )
    np.testing.assert_allclose(factors.T @ factors, np.eye(5), atol=1e-9)
    np.testing.assert_allclose(
        np.linalg.norm(model.matrix @ factors, axis=0),
        model.singular_values,
        rtol=0.005,
    )


@on_both_shops
def test_cosine_similarity_per_purchase(spark, data_dir):
    model = DenseModel(read_file_pairs(data_dir))
    expected = [
        (model.users[u], model.skus[s], model.cosines[u, s])
        for u, s in np.argwhere(model.matrix)
    ]
    assert_same_rows(plans.cosine_scores(spark, data_dir), expected, TOLERANCE)


@on_both_shops
def test_mean_similarity_equals_the_mean_over_all_pairs(spark, data_dir):
    model = DenseModel(read_file_pairs(data_dir))
    expected = zip(model.skus, model.cosines.mean(axis=0), strict=True)
    assert_same_rows(plans.mean_similarity(spark, data_dir), expected, TOLERANCE)


@on_both_shops
def test_top_skus_are_formatted_as_messages(spark, data_dir):
    top_skus = DenseModel(read_file_pairs(data_dir)).top()
    messages = [
        (rank, f"相似度Top{rank}(商品id：{sku}，平均相似度：{score:.6f})")
        for rank, sku, score in top_skus
    ]
    assert_same_rows(plans.format_recommendations(spark, data_dir), messages)


@on_both_shops
def test_candidates_are_each_users_most_similar_skus(spark, data_dir):
    model = DenseModel(read_file_pairs(data_dir))
    user_scores = zip(model.users, model.cosines, strict=True)
    expected = [
        (user, *candidate)
        for user, cosines in user_scores
        for candidate in best(model.skus, cosines)
    ]
    assert_same_rows(plans.pair_candidates(spark, data_dir), expected, TOLERANCE)
    assert_same_rows(
        plans.exclude_purchased(spark, data_dir), model.offers(model.baskets), TOLERANCE
    )


@on_both_shops
def test_orders_pipeline_returns_original_sku_ids_and_names(spark, data_dir):
    sku_names = dict(
        fetch_sql_rows(data_dir, f"SELECT id, sku_name FROM {latest('dim_sku_info')}")
    )
    expected = [
        (rank, sku, sku_names[sku], score)
        for rank, sku, score in DenseModel(read_order_pairs(data_dir)).top()
    ]
    assert_same_rows(
        plans.orders_to_recommendations(spark, data_dir), expected, TOLERANCE
    )


@on_both_shops
def test_group_recommendation_counts_only_non_purchasers(spark, data_dir):
    model = DenseModel(read_order_pairs(data_dir))
    member_indices = [
        model.users.index(user) for user in get_audience_baskets(data_dir, model)
    ]
    unpurchased_mask = 1 - model.matrix[member_indices]
    non_purchaser_counts = dict(
        zip(model.skus, unpurchased_mask.sum(axis=0).astype(int), strict=True)
    )
    top_skus = best(
        model.skus,
        (model.cosines[member_indices] * unpurchased_mask).mean(axis=0),
        {s for s, n in non_purchaser_counts.items() if not n},
    )
    assert_same_rows(
        plans.recommend_unpurchased(spark, data_dir),
        [(*row, non_purchaser_counts[row[1]]) for row in top_skus],
        TOLERANCE,
    )


@on_both_shops
def test_recommends_unpurchased_skus_per_target_user(spark, data_dir):
    model = DenseModel(read_order_pairs(data_dir))
    assert_same_rows(
        plans.recommend_per_user(spark, data_dir),
        model.offers(get_audience_baskets(data_dir, model)),
        TOLERANCE,
    )


@on_both_shops
def test_new_users_are_folded_in_without_retraining(spark, data_dir):
    model = DenseModel(read_order_pairs(data_dir, TRAINING_DATE_FILTER))
    all_baskets = baskets(read_order_pairs(data_dir))
    new_users = sorted(all_baskets.keys() - model.baskets.keys())
    purchase_matrix = np.array([model.row(all_baskets[user]) for user in new_users])
    actual = sort_rows(plans.fold_in_users(spark, data_dir))
    expected_counts = [
        (user, n, len(all_baskets[user]) - n)
        for user, n in zip(new_users, purchase_matrix.sum(axis=1), strict=True)
    ]
    assert [row[:3] for row in actual] == expected_counts
    assert_close_up_to_sign(
        np.array([row[3] for row in actual]), purchase_matrix @ model.sku_factors
    )
    np.testing.assert_allclose(
        [row[4] for row in actual],
        np.linalg.norm(purchase_matrix @ model.sku_factors, axis=1),
        atol=TOLERANCE,
    )


@on_both_shops
def test_cosine_and_popularity_hit_rates(spark, data_dir):
    train_pairs = read_order_pairs(data_dir, TRAINING_DATE_FILTER)
    holdout_pairs = read_order_pairs(data_dir, HOLDOUT_DATE_FILTER)
    model = DenseModel(train_pairs)
    num_test_users = len(baskets(train_pairs).keys() & baskets(holdout_pairs).keys())
    expected = [
        (
            "cosine",
            num_test_users,
            hit_rate(model.offers(model.baskets), train_pairs, holdout_pairs),
        ),
        (
            "popular",
            num_test_users,
            hit_rate(model.bestsellers(), train_pairs, holdout_pairs),
        ),
    ]
    assert_same_rows(plans.evaluate_recommender(spark, data_dir), expected)


@on_both_shops
def test_learned_recommendations_are_unpurchased_training_skus_in_score_order(
    spark, data_dir
):
    model = DenseModel(read_order_pairs(data_dir, TRAINING_DATE_FILTER))
    actual = sort_rows(plans.learned_recommendations(spark, data_dir))
    assert [row[:2] for row in actual] == sorted(row[:2] for row in model.bestsellers())
    assert all(
        sku in model.skus and sku not in model.baskets[user]
        for user, _, sku, _ in actual
    )
    assert len({(user, sku) for user, _, sku, _ in actual}) == len(actual)
    assert actual == sorted(actual, key=lambda row: (row[0], -row[3]))


def test_learned_recommendations_outperform_popularity_baseline_on_holdout(spark):
    data_dir = get_sample_data_dir("sf0.01")
    train_pairs = read_order_pairs(data_dir, TRAINING_DATE_FILTER)
    holdout_pairs = read_order_pairs(data_dir, HOLDOUT_DATE_FILTER)
    learned_hit_rate = hit_rate(
        plans.learned_recommendations(spark, data_dir).collect(),
        train_pairs,
        holdout_pairs,
    )
    assert learned_hit_rate >= 1.5 * hit_rate(
        DenseModel(train_pairs).bestsellers(), train_pairs, holdout_pairs
    )


@on_both_shops
def test_approx_recommendations_match_exact_top_unpurchased_skus(spark, data_dir):
    model = DenseModel(read_file_pairs(data_dir))
    assert_top_scores_match(
        plans.approx_recommend_all_users(spark, data_dir), model.offers(model.baskets)
    )


@on_both_shops
def test_approx_similar_skus_match_exact_nearest_neighbors(spark, data_dir):
    model = DenseModel(read_file_pairs(data_dir))
    cosines = dict(
        zip(
            model.skus,
            normalize_vectors(model.sku_factors)
            @ normalize_vectors(model.sku_factors).T,
            strict=True,
        )
    )
    expected = [
        (sku, *neighbor)
        for sku in model.skus
        for neighbor in best(model.skus, cosines[sku], {sku})
    ]
    assert_top_scores_match(plans.approx_similar_skus(spark, data_dir), expected)


def test_outliers_from_large_dense_cluster_form_singleton_segments(spark):
    cluster_size, cluster_width = 200_000, 0.004
    jitter_expr = ", ".join(
        f"{cluster_width} * xxhash64(id, {axis}) / pow(2, 64)" for axis in range(4)
    )
    outlier_expr = ", ".join(f"double(id = {cluster_size + axis})" for axis in range(4))
    vector_expr = f"if(id < {cluster_size}, array(1D, {jitter_expr}), array(0D, {outlier_expr})) as factors"
    model = Factorization(
        (1.0,) * 5,
        spark.range(cluster_size + 4).selectExpr("id as sku_id", vector_expr),
    )
    actual = segment_users(
        spark.range(cluster_size + 4).selectExpr("id as user_id", "id as sku_id"), model
    )
    _, sizes, costs = zip(
        *actual.groupBy("segment")
        .agg(F.count("*"), F.sum("squared_distance"))
        .collect(),
        strict=True,
    )
    assert sorted(sizes) == [1, 1, 1, 1, cluster_size]
    assert sum(costs) == pytest.approx(
        cluster_size * 4 * cluster_width**2 / 12, rel=0.02
    )


@on_both_shops
def test_segmentation_cost_is_close_to_best_kmeans_restart(spark, data_dir):
    model = DenseModel(read_file_pairs(data_dir))
    actual = sort_rows(plans.user_segments(spark, data_dir))
    points = normalize_vectors(model.matrix @ model.sku_factors)
    rng = np.random.default_rng(0)

    def compute_squared_distances(segments: np.ndarray) -> np.ndarray:
        centroids = {
            segment: points[segments == segment].mean(axis=0)
            for segment in set(segments)
        }
        return np.square(points - [centroids[segment] for segment in segments]).sum(
            axis=1
        )

    def compute_kmeans_cost() -> float:
        centroids = rng.choice(points, 5, replace=False)
        for _ in range(20):
            segments = np.square(points[:, None] - centroids).sum(axis=2).argmin(axis=1)
            centroids = np.array(
                [points[segments == segment].mean(axis=0) for segment in set(segments)]
            )
        return compute_squared_distances(segments).sum()

    assert [row[:2] for row in actual] == [
        (user, len(model.baskets[user])) for user in model.users
    ]
    assert {row[2] for row in actual} == set(range(5))
    np.testing.assert_allclose(
        [row[3] for row in actual],
        compute_squared_distances(np.array([row[2] for row in actual])),
        atol=TOLERANCE,
    )
    assert sum(row[3] for row in actual) <= 1.05 * min(
        compute_kmeans_cost() for _ in range(200)
    )


@pytest.mark.parametrize(
    "plan",
    [
        plans.orders_to_recommendations,
        plans.recommend_unpurchased,
        plans.recommend_per_user,
        plans.fold_in_users,
        plans.learned_recommendations,
        plans.truncated_svd,
        plans.svd_factors,
        plans.approx_svd,
        plans.approx_recommend_all_users,
        plans.approx_similar_skus,
        plans.user_segments,
        plans.cosine_scores,
    ],
)
def test_empty_input_returns_no_rows(spark, empty_exports, plan):
    assert plan(spark, empty_exports).collect() == []


def test_hit_rate_is_null_without_test_users(spark, empty_exports):
    assert_same_rows(
        plans.evaluate_recommender(spark, empty_exports),
        [("cosine", 0, None), ("popular", 0, None)],
    )
