"""Content-based predictions and recommendations from item embeddings (``id``, ``vec``). No co-ratings are required."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    coalesce,
    col,
    count,
    expr,
    lit,
    size,
    try_divide,
)

from nearkin import limits
from nearkin.functions.numeric import round_for_comparison
from nearkin.functions.vectors import dot, vector_sum
from nearkin.operators.cap_search import CapSearch
from nearkin.operators.groups import GroupSizes
from nearkin.operators.joins import skew_aware_join, deterministic_salt
from nearkin.operators.pairs import PAIR_COLUMNS
from nearkin.operators.ranking import top_k
from nearkin.operators.ratings import (
    MAX_RATING,
    KEY_COLUMNS,
    get_distinct_keys,
    has_key,
    compute_mean_ratings,
)
from nearkin.operators.ridge import fit_per_key
from nearkin.operators.tiles import build_bucket_tiling
from nearkin.operators.vector_join import match_order, shortlists
from nearkin.recommend.item_based import (
    N_NEIGHBOURS,
    USER_NEIGHBOUR_COLUMNS,
    neighbour_order,
    get_candidate_ratings,
)
from nearkin.workspace import materialize_in_rounds, materialize

MIN_LIKED_RATING = 4.0

# Most users have too few ratings to justify their own tile, so users are bucketed into tiles of about this size.
RATINGS_PER_CHUNK = 500


def _with_vectors(df: DataFrame, vectors: DataFrame) -> DataFrame:
    return skew_aware_join(
        df, vectors.select("id", "vec").toDF("item_id", "vec"), "item_id"
    )


def predict_from_similar_vectors(
    training: DataFrame,
    requests: DataFrame,
    vectors: DataFrame,
    k: int = N_NEIGHBOURS,
    threshold: float = 0.5,
) -> DataFrame:
    """Predict a rating for each requested key of a known user from their ``k`` ratings of the most similar items.

    Ratings are weighted by cosine similarity, which must be at least ``threshold``. ``n_used`` is the number
    of ratings used. If none qualify, ``prediction`` falls back to the user's mean rating.
    """
    keys = materialize(
        skew_aware_join(
            get_distinct_keys(requests),
            compute_mean_ratings(training, "user_id"),
            "user_id",
        )
    )
    user_ratings = materialize(
        skew_aware_join(
            get_candidate_ratings(training, k),
            keys.select("user_id").distinct(),
            "user_id",
            "left_semi",
        )
    )
    user_bucket = deterministic_salt(
        user_ratings.count() // RATINGS_PER_CHUNK + 1, "user_id"
    )
    requested_vectors, rated_vectors = (
        _with_vectors(user_items, vectors)
        .withColumnRenamed("item_id", "id")
        .withColumn("pack", user_bucket)
        for user_items in (
            keys.select(*KEY_COLUMNS),
            user_ratings.select(*USER_NEIGHBOUR_COLUMNS).toDF(*KEY_COLUMNS).distinct(),
        )
    )
    similar_items = shortlists(
        build_bucket_tiling(requested_vectors, rated_vectors, ["pack"]),
        k,
        threshold,
        within="user_id",
    )
    weights = similar_items.select(
        "user_id", *PAIR_COLUMNS, round_for_comparison(col("similarity"))
    ).toDF(*KEY_COLUMNS, "neighbour_item", "weight")
    top_neighbours = top_k(
        skew_aware_join(weights, user_ratings, USER_NEIGHBOUR_COLUMNS),
        KEY_COLUMNS,
        neighbour_order(),
        k,
    )
    predictions = top_neighbours.groupBy(*KEY_COLUMNS).agg(
        try_divide(F.sum(col("weight") * col("rating")), F.sum("weight")).alias(
            "prediction"
        ),
        count("*").cast("int").alias("n_used"),
    )
    return keys.join(predictions, KEY_COLUMNS, "left").select(
        *KEY_COLUMNS,
        coalesce("prediction", "mean_rating").alias("prediction"),
        coalesce("n_used", lit(0)).alias("n_used"),
    )


def predict_from_user_regression(
    training: DataFrame, requests: DataFrame, vectors: DataFrame, penalty: float = 0.8
) -> DataFrame:
    """Predict ratings with a per-user ridge regression of mean-centred ratings on the fixed item vectors.

    Only requested keys whose user is known and whose item has a vector are returned.
    """
    keys = materialize(
        skew_aware_join(
            get_distinct_keys(requests),
            compute_mean_ratings(training, "user_id"),
            "user_id",
        )
    )
    ratings_with_mean = skew_aware_join(
        training, keys.select("user_id", "mean_rating").distinct(), "user_id"
    )
    targets = ratings_with_mean.groupBy(*KEY_COLUMNS).agg(
        count("*").alias("n_rows"), expr("avg(rating - mean_rating) AS target")
    )
    coefficients = fit_per_key(
        _with_vectors(materialize(targets), vectors), "user_id", penalty
    ).toDF("user_id", "taste")
    scoring_inputs = skew_aware_join(
        _with_vectors(keys, vectors), coefficients, "user_id", "left"
    )
    return scoring_inputs.select(
        *KEY_COLUMNS,
        (col("mean_rating") + coalesce(dot("taste", "vec"), lit(0.0))).alias(
            "prediction"
        ),
    )


def recommend_from_profiles(
    ratings: DataFrame, vectors: DataFrame, search: CapSearch, k: int = 10
) -> DataFrame:
    """Recommend to each user ``id_a`` the ``k`` unrated items ``id_b`` nearest to the mean vector of their liked items."""
    is_liked = bool_or(col("rating").between(MIN_LIKED_RATING, MAX_RATING)).alias(
        "liked"
    )
    user_items = materialize(
        ratings.filter(has_key()).groupBy(*KEY_COLUMNS).agg(is_liked)
    )
    likes = user_items.filter("liked").select(*KEY_COLUMNS)
    like_counts = GroupSizes.count(likes, "user_id")
    (dimension,) = vectors.select(size("vec")).first() or (0,)

    def sum_liked_vectors(round_index: int, n_rounds: int) -> DataFrame:
        # Cosine similarity is scale-invariant, so the sum of the vectors can be used in place of their mean.
        batch = _with_vectors(
            likes.filter(deterministic_salt(n_rounds, "user_id") == round_index),
            vectors,
        )
        sums = like_counts.fold(
            batch, col("vec"), limits.GROUP_VECTORS.of(likes), vector_sum, F.sum
        )
        return sums.select("user_id", col("result").alias("vec"))

    profiles = build_overfetch_queries(
        materialize_in_rounds(likes, likes.count() * 16 * dimension, sum_liked_vectors),
        user_items,
        k,
    )
    return get_top_k_unrated(
        search.shortlists(profiles, vectors, "wanted"), user_items, k
    )


def build_overfetch_queries(
    user_vectors: DataFrame, rated_keys: DataFrame, k: int
) -> DataFrame:
    """Materialize queries (``id``, ``vec``, ``wanted``), where ``wanted`` is ``k`` plus the user's ``rated_keys`` count."""
    users_with_counts = user_vectors.join(
        rated_keys.groupBy("user_id").count(), "user_id", "left"
    )
    return materialize(
        users_with_counts.select("user_id", "vec", coalesce("count", lit(0)) + k).toDF(
            "id", "vec", "wanted"
        )
    )


def get_top_k_unrated(matches: DataFrame, rated_keys: DataFrame, k: int) -> DataFrame:
    """Return each user's top ``k`` ``matches``, excluding ``rated_keys``, using a single shuffle."""
    combined = (
        matches.select(*PAIR_COLUMNS, "similarity")
        .union(rated_keys.select(*KEY_COLUMNS, lit(None)))
        .repartition("id_a")
    )
    pairs = combined.groupBy(*PAIR_COLUMNS).agg(
        F.max("similarity").alias("similarity"),
        expr("any(similarity IS NULL) AS rated"),
    )
    return top_k(pairs.filter("NOT rated").drop("rated"), "id_a", match_order(), k)
