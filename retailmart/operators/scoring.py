"""SKU recommendations based on cosine similarity between users and SKUs in a latent factor space.

A SKU's vector is its row of V. A user's vector is their row of AV, i.e. the sum of the vectors of the SKUs they bought.
Cosine similarity is 0 if either vector has zero norm. ``pairs`` always holds deduplicated purchases.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from retailmart.functions.vectors import (
    cosine,
    l2_normalize,
    dot,
    aggregate_elementwise,
    length,
)
from retailmart.operators.joins import fits_broadcast, skew_join, partial_broadcast_join
from retailmart.operators.neighbours import ItemSearch, rounded
from retailmart.operators.purchases import PAIR_COLUMNS
from retailmart.operators.ranking import global_top_n
from retailmart.operators.svd import Factorization
from retailmart.sources.scratch import materialize

# Display format for a recommendation: rank, SKU id and mean similarity.
RECOMMENDATION_TEMPLATE = "相似度Top%d(商品id：%d，平均相似度：%.6f)"


def project_users(pairs: DataFrame, model: Factorization) -> DataFrame:
    """Compute each user's ``factors`` and count their SKUs that are known and unknown to the model.

    Users do not have to be in the training matrix, so this also folds new users into a stored model.
    """
    sku_factors = model.sku_factors
    if fits_broadcast(pairs) and not fits_broadcast(sku_factors):
        # Pre-filter: a left join cannot broadcast its left side, so even a few purchases would shuffle the whole model.
        sku_factors = materialize(sku_factors.join(pairs, "sku_id", "left_semi"))
    joined = partial_broadcast_join(
        pairs.select(*PAIR_COLUMNS), sku_factors, "sku_id", "left", summed_by="user_id"
    )
    zero_vector = F.array_repeat(F.lit(0.0), model.rank)
    return joined.groupBy("user_id").agg(
        F.count("factors").alias("known_skus"),
        F.count_if(F.col("factors").isNull()).alias("new_skus"),
        F.when(
            F.count("factors") > 0, aggregate_elementwise("sum", "factors", model.rank)
        )
        .otherwise(zero_vector)
        .alias("factors"),
    )


def add_vector_length(vectors: DataFrame, model: Factorization) -> DataFrame:
    """Add a ``vector_length`` column with the L2 norm of ``factors``."""
    return vectors.withColumn("vector_length", length("factors", model.rank))


def _normalize_vectors(vectors: DataFrame, key: str, rank: int) -> DataFrame:
    return vectors.select(key, l2_normalize("factors", rank).alias("direction"))


def cosine_scores(
    candidates: DataFrame, users: DataFrame, model: Factorization
) -> DataFrame:
    """The ``similarity`` of each given ``user_id, sku_id``."""
    with_user_factors = skew_join(
        candidates, users.selectExpr("user_id", "factors as taste"), "user_id"
    )
    joined = partial_broadcast_join(
        with_user_factors, model.sku_factors, "sku_id", keys_of=candidates
    )
    return joined.select(
        *PAIR_COLUMNS, cosine("taste", "factors", model.rank).alias("similarity")
    )


def mean_similarity(users: DataFrame, model: Factorization) -> DataFrame:
    """Compute each SKU's ``score``: its mean cosine similarity to the given users.

    This equals the dot product of the SKU's unit vector with the mean of the users' unit vectors, which avoids a cross
    join of users and SKUs.
    """
    (mean_vector,) = (
        _normalize_vectors(users, "user_id", model.rank)
        .agg(aggregate_elementwise("avg", "direction", model.rank))
        .first()
    )
    score = dot("direction", [value or 0.0 for value in mean_vector], model.rank)
    return _normalize_vectors(model.sku_factors, "sku_id", model.rank).select(
        "sku_id", score.alias("score")
    )


def top_similar(scores: DataFrame, n: int = 5) -> DataFrame:
    """Return the top ``n`` SKUs by ``score``, ranked from 1. Ties at six decimals are broken by lowest SKU id."""
    return global_top_n(scores, [rounded("score").desc(), "sku_id"], n, "rank").select(
        "rank", *scores.columns
    )


def format_recommendations(recommendations: DataFrame) -> DataFrame:
    """Add a ``message`` column with the display text of each recommendation."""
    return recommendations.withColumn(
        "message", F.format_string(RECOMMENDATION_TEMPLATE, "rank", "sku_id", "score")
    )


def recommend_top(pairs: DataFrame, model: Factorization, n: int = 5) -> DataFrame:
    """Return the top ``n`` SKUs by mean cosine similarity over all users, including those who already bought them."""
    return top_similar(mean_similarity(project_users(pairs, model), model), n)


def recommend_to_group(pairs: DataFrame, model: Factorization, n: int = 5) -> DataFrame:
    """Return the top ``n`` SKUs for the users in ``pairs`` as a group. A SKU's existing buyers contribute 0 to it.

    ``open_users`` counts the users who have not bought the SKU. Their score is the group's score minus the buyers'
    contribution, so the cost scales with the number of purchases rather than users times SKUs.
    """
    users = materialize(project_users(pairs, model))
    user_count = users.count()
    buyer_scores = cosine_scores(pairs, users, model).groupBy("sku_id")
    buyer_scores = buyer_scores.agg(
        F.sum("similarity").alias("owned"), F.count("*").alias("owners")
    )
    scores = (
        mean_similarity(users, model)
        .join(buyer_scores, "sku_id", "left")
        .fillna({"owned": 0.0, "owners": 0})
    )
    non_buyer_exprs = [
        f"score - try_divide(owned, {user_count}) as score",
        f"{user_count} - owners as open_users",
    ]
    return top_similar(
        scores.selectExpr("sku_id", *non_buyer_exprs).filter("open_users > 0"), n
    )


def build_sku_search_index(model: Factorization) -> ItemSearch:
    """Index the model's SKUs for nearest-neighbour search by cosine similarity."""
    return ItemSearch(
        _normalize_vectors(model.sku_factors, "sku_id", model.rank), model.rank
    )


def pair_candidates(
    users: DataFrame,
    model: Factorization,
    n: int = 5,
    excluded: DataFrame | None = None,
    index: ItemSearch | None = None,
) -> DataFrame:
    """Return each user's ``n`` most similar SKUs, ranked from 1, skipping the user-SKU pairs in ``excluded``.

    For repeated calls, pass an ``index`` from :func:`build_sku_search_index` to avoid rebuilding it.
    """
    if excluded is None:
        excluded = users.selectExpr("user_id", "user_id as sku_id").limit(0)
    neighbours = (index or build_sku_search_index(model)).best(
        _normalize_vectors(users, "user_id", model.rank),
        excluded.select(*PAIR_COLUMNS),
        n,
    )
    return neighbours.toDF("user_id", "rank", "sku_id", "similarity")


def recommend_per_user(
    pairs: DataFrame, model: Factorization, n: int = 5, index: ItemSearch | None = None
) -> DataFrame:
    """Return the exact top ``n`` unpurchased SKUs for each user in ``pairs`` who bought a SKU known to the model."""
    return pair_candidates(
        project_users(pairs, model).filter("known_skus > 0"), model, n, pairs, index
    )


def similar_skus(model: Factorization, n: int = 5) -> DataFrame:
    """Return each SKU's ``n`` nearest neighbours, excluding itself, with ``similarity`` rounded to six decimals."""
    skus = _normalize_vectors(model.sku_factors, "sku_id", model.rank)
    neighbours = build_sku_search_index(model).best(
        skus, skus.selectExpr("sku_id", "sku_id as itself"), n
    )
    return neighbours.withColumn("score", rounded("score")).toDF(
        "sku_id", "rank", "other_sku_id", "similarity"
    )
