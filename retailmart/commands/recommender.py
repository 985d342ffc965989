"""Commands for purchase features, matrix factorization models and recommendations."""

from datetime import date

from pyspark.sql import DataFrame

from retailmart.jobs import features, recommendations
from retailmart.operators import (
    cooccurrence,
    encoding,
    evaluation,
    purchases,
    scoring,
    segments,
)
from retailmart.sources import pair_files, schemas
from retailmart.sources.warehouse import Warehouse


def user_sku_mapping(warehouse: Warehouse) -> DataFrame:
    """Index and export all purchases, and preview the user-SKU pairs."""
    return purchases.mapping_preview(features.user_sku_mapping(warehouse)).select(
        "pair_text"
    )


def extend_dictionaries(warehouse: Warehouse) -> DataFrame:
    """Add new buyers and SKUs to the persistent index dictionaries, preserving existing indices."""
    return (
        features.extend_dictionaries(
            warehouse, features.materialize_purchased_ids(warehouse)
        )
        .groupBy("kind", "is_new")
        .count()
    )


def malformed_lines(warehouse: Warehouse, folder: str) -> DataFrame:
    """List the malformed lines in pair files, which other commands skip."""
    return (
        pair_files.scan_csv(warehouse.spark, folder)
        .select("file_name", "bad_line")
        .dropna()
    )


def purchase_matrix(warehouse: Warehouse, folder: str | None = None) -> DataFrame:
    """Build, save and preview the purchase matrix from pair files (default: the exported files)."""
    return encoding.matrix_preview(features.rebuild_purchase_matrix(warehouse, folder))


def buyer_features(warehouse: Warehouse) -> DataFrame:
    """Save each buyer's purchases and level as a sparse MLlib vector, along with the feature index dictionary."""
    vectors, _ = features.rebuild_buyer_features(warehouse)
    return vectors


def recommend_top(
    warehouse: Warehouse, folder: str | None = None, rank: int = 5, n: int = 5
) -> DataFrame:
    """Save the top SKUs by similarity to all users in the pair files (default: the exported files)."""
    return recommendations.recommend_top(warehouse, folder, rank, n).orderBy("rank")


def orders_to_recommendations(
    warehouse: Warehouse, rank: int = 5, n: int = 5
) -> DataFrame:
    """Run the pipeline from orders to the top SKUs by similarity to all buyers, reported with their original ids."""
    return recommendations.orders_to_recommendations(warehouse, rank, n).orderBy("rank")


def train(warehouse: Warehouse, rank: int = 5) -> DataFrame:
    """Train a matrix factorization model on all purchases and save it."""
    return recommendations.train_model(
        warehouse, features.materialize_purchases(warehouse), rank
    ).spectrum()


def fold_in(warehouse: Warehouse) -> DataFrame:
    """Project buyers added since training into the saved model's latent space."""
    return recommendations.fold_in_users(
        warehouse, features.materialize_purchases(warehouse)
    )


def recommend_per_user(warehouse: Warehouse, n: int = 5) -> DataFrame:
    """Recommend unpurchased SKUs to each target user using the saved model."""
    return scoring.recommend_per_user(
        features.materialize_target_purchases(warehouse),
        recommendations.load_model(warehouse),
        n,
    )


def recommend_to_group(warehouse: Warehouse, n: int = 5) -> DataFrame:
    """Recommend SKUs to the target users as a group using the saved model."""
    return scoring.recommend_to_group(
        features.materialize_target_purchases(warehouse),
        recommendations.load_model(warehouse),
        n,
    )


def similar_skus(warehouse: Warehouse, n: int = 5) -> DataFrame:
    """Find the nearest neighbours of every SKU in the saved model."""
    return scoring.similar_skus(recommendations.load_model(warehouse), n)


def user_segments(warehouse: Warehouse) -> DataFrame:
    """Cluster all buyers into five preference segments using the saved model."""
    return segments.segment_users(
        features.materialize_purchases(warehouse), recommendations.load_model(warehouse)
    )


def learn(warehouse: Warehouse, rank: int = 8, n: int = 5) -> DataFrame:
    """Train a preference model on all purchases, save it, and recommend unpurchased SKUs to every buyer."""
    return recommendations.learn_and_recommend(
        warehouse, features.materialize_purchases(warehouse), rank, n
    )


def evaluate(
    warehouse: Warehouse, cutoff: date, rank: int = 5, n: int = 5
) -> DataFrame:
    """Evaluate cosine similarity recommendations against a bestseller baseline on purchases after the cutoff."""
    return evaluation.evaluate_recommender(
        features.materialize_dated_purchases(warehouse), cutoff, rank, n
    )


def bought_together(warehouse: Warehouse, n: int = 5) -> DataFrame:
    """For each SKU, find the SKUs most frequently bought in the same order."""
    return cooccurrence.bought_together(
        warehouse.read(schemas.ORDER_LINES), warehouse.latest(schemas.DIM_SKUS), n
    )
