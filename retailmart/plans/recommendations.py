"""Plans for matrix factorization and recommendations, based on warehouse orders or the archived pair files."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from retailmart.jobs import recommendations
from retailmart.jobs.features import materialize_dated_purchases, materialize_purchases
from retailmart.operators import (
    cooccurrence,
    evaluation,
    purchases,
    scoring,
    segments,
    svd,
)
from retailmart.operators.neighbours import rounded
from retailmart.operators.svd import Factorization
from retailmart.plans.dates import HISTORY_END
from retailmart.plans.features import archived_pairs
from retailmart.sources.schemas import DIM_SKUS, ORDER_LINES, TARGET_USERS, USER_FACTORS
from retailmart.sources.scratch import materialize
from retailmart.sources.warehouse import create_scratch_warehouse


def _factorize_archived_pairs(
    spark: SparkSession, data_dir: str, rank: int
) -> tuple[DataFrame, Factorization]:
    pairs = archived_pairs(spark, data_dir)
    return pairs, svd.truncated_svd(pairs, rank)


def _get_target_pairs_and_model(
    spark: SparkSession, data_dir: str, rank: int
) -> tuple[DataFrame, Factorization]:
    """Return the target users' purchases and a model trained on all users' purchases."""
    warehouse = create_scratch_warehouse(spark, data_dir)
    pairs = materialize_purchases(warehouse)
    target_pairs = materialize(
        purchases.filter_purchases_by_users(pairs, warehouse.read(TARGET_USERS))
    )
    return target_pairs, svd.truncated_svd(pairs, rank)


def orders_to_recommendations(
    spark: SparkSession, data_dir: str, rank: int = 5, n: int = 5
) -> DataFrame:
    """Build index pair files from orders, then return the ids and names of the SKUs most similar to all buyers."""
    return recommendations.orders_to_recommendations(
        create_scratch_warehouse(spark, data_dir), rank, n
    )


def recommend_unpurchased(
    spark: SparkSession, data_dir: str, rank: int = 5, n: int = 5
) -> DataFrame:
    """Recommend SKUs to the target users as a group, scoring each SKU only against users who have not bought it."""
    return scoring.recommend_to_group(
        *_get_target_pairs_and_model(spark, data_dir, rank), n
    )


def recommend_per_user(
    spark: SparkSession, data_dir: str, rank: int = 5, n: int = 5
) -> DataFrame:
    """Return the ``n`` most similar unpurchased SKUs for each target user."""
    return scoring.recommend_per_user(
        *_get_target_pairs_and_model(spark, data_dir, rank), n
    )


def fold_in_users(
    spark: SparkSession, data_dir: str, cutoff: date = HISTORY_END, rank: int = 5
) -> DataFrame:
    """Train and save a model on purchases before ``cutoff``, then project new buyers into its factor space."""
    warehouse = create_scratch_warehouse(spark, data_dir)
    dated_purchases = materialize_dated_purchases(warehouse)
    training_pairs, _ = evaluation.split_by_date(dated_purchases, cutoff)
    recommendations.train_model(warehouse, training_pairs, rank)
    return recommendations.fold_in_users(warehouse, dated_purchases)


def evaluate_recommender(
    spark: SparkSession, data_dir: str, cutoff: date = HISTORY_END, rank: int = 5
) -> DataFrame:
    """Compare the hit rates of cosine recommendations and a bestseller baseline on purchases after ``cutoff``."""
    return evaluation.evaluate_recommender(
        materialize_dated_purchases(create_scratch_warehouse(spark, data_dir)),
        cutoff,
        rank,
    )


def learned_recommendations(
    spark: SparkSession, data_dir: str, cutoff: date = HISTORY_END, n: int = 5
) -> DataFrame:
    """Train on purchases before ``cutoff`` and recommend SKUs that each buyer had not purchased by then."""
    warehouse = create_scratch_warehouse(spark, data_dir)
    training_pairs, _ = evaluation.split_by_date(
        materialize_dated_purchases(warehouse), cutoff
    )
    return recommendations.learn_and_recommend(warehouse, training_pairs, n=n)


def recommend_bestsellers(spark: SparkSession, data_dir: str, n: int = 5) -> DataFrame:
    """Return each buyer's top ``n`` unpurchased SKUs, ranked by buyer count."""
    pairs = materialize_purchases(create_scratch_warehouse(spark, data_dir))
    return evaluation.recommend_bestsellers(pairs, pairs, n)


def bought_together(spark: SparkSession, data_dir: str, n: int = 5) -> DataFrame:
    """For each SKU, return the ``n`` SKUs that most often co-occur with it in an order."""
    warehouse = create_scratch_warehouse(spark, data_dir)
    return cooccurrence.bought_together(
        warehouse.read(ORDER_LINES), warehouse.latest(DIM_SKUS), n
    )


def truncated_svd(spark: SparkSession, data_dir: str, rank: int = 5) -> DataFrame:
    """Return the top singular values of the archived purchase matrix and the share explained at each rank."""
    pairs, model = _factorize_archived_pairs(spark, data_dir, rank)
    return svd.compute_explained_shares(model, pairs)


def svd_factors(spark: SparkSession, data_dir: str, rank: int = 5) -> DataFrame:
    """Save and return the factor vectors of all users and SKUs in the pair files."""
    warehouse = create_scratch_warehouse(spark, data_dir)
    model = recommendations.train_model(
        warehouse, archived_pairs(spark, data_dir), rank
    )
    user_factors = warehouse.read(USER_FACTORS).selectExpr(
        "'user' as kind", "user_id as id", "factors"
    )
    return scoring.add_vector_length(
        user_factors.union(model.sku_factors.selectExpr("'sku'", "sku_id", "factors")),
        model,
    )


def approx_svd(spark: SparkSession, data_dir: str, rank: int = 5) -> DataFrame:
    """Factorize the pair files with a loose convergence tolerance and return each SKU's factors and buyer count."""
    pairs = archived_pairs(spark, data_dir)
    buyer_counts = (
        pairs.groupBy("sku_id").count().withColumnRenamed("count", "buyer_count")
    )
    return buyer_counts.join(
        svd.truncated_svd(pairs, rank, svd.LOOSE_TOLERANCE).sku_factors, "sku_id"
    )


def approx_recommend_all_users(
    spark: SparkSession, data_dir: str, rank: int = 5, n: int = 5
) -> DataFrame:
    """Return the top unpurchased SKUs per user in the pair files, with cosine similarity rounded to six decimals."""
    return exclude_purchased(spark, data_dir, rank, n).withColumn(
        "similarity", rounded("similarity")
    )


def approx_similar_skus(
    spark: SparkSession, data_dir: str, rank: int = 5, n: int = 5
) -> DataFrame:
    """Return the nearest neighbours of each SKU in the pair files, by cosine similarity rounded to six decimals."""
    _, model = _factorize_archived_pairs(spark, data_dir, rank)
    return scoring.similar_skus(model, n)


def user_segments(
    spark: SparkSession, data_dir: str, rank: int = 5, count: int = 5
) -> DataFrame:
    """Cluster the users in the pair files by the direction of their factor vectors."""
    return segments.segment_users(
        *_factorize_archived_pairs(spark, data_dir, rank), count
    )


def pair_candidates(
    spark: SparkSession, data_dir: str, rank: int = 5, n: int = 5
) -> DataFrame:
    """Return the exact top ``n`` SKUs by similarity for each user in the pair files, including purchased SKUs."""
    pairs, model = _factorize_archived_pairs(spark, data_dir, rank)
    return scoring.pair_candidates(scoring.project_users(pairs, model), model, n)


def exclude_purchased(
    spark: SparkSession, data_dir: str, rank: int = 5, n: int = 5
) -> DataFrame:
    """Return the ``n`` most similar unpurchased SKUs for each user."""
    return scoring.recommend_per_user(
        *_factorize_archived_pairs(spark, data_dir, rank), n
    )


def cosine_scores(spark: SparkSession, data_dir: str, rank: int = 5) -> DataFrame:
    """Compute the user-SKU cosine similarity for each purchase in the pair files."""
    pairs, model = _factorize_archived_pairs(spark, data_dir, rank)
    return scoring.cosine_scores(
        pairs, materialize(scoring.project_users(pairs, model)), model
    )


def mean_similarity(spark: SparkSession, data_dir: str, rank: int = 5) -> DataFrame:
    """Compute each SKU's mean cosine similarity to all users in the pair files."""
    pairs, model = _factorize_archived_pairs(spark, data_dir, rank)
    return scoring.mean_similarity(scoring.project_users(pairs, model), model)


def top_similar(
    spark: SparkSession, data_dir: str, rank: int = 5, n: int = 5
) -> DataFrame:
    """Return the top ``n`` SKUs in the pair files by mean cosine similarity."""
    return scoring.top_similar(mean_similarity(spark, data_dir, rank), n)


def format_recommendations(
    spark: SparkSession, data_dir: str, rank: int = 5, n: int = 5
) -> DataFrame:
    """Format the SKUs from :func:`top_similar` as display messages."""
    return scoring.format_recommendations(top_similar(spark, data_dir, rank, n)).select(
        "rank", "message"
    )
