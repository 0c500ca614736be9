"""Cleaning, splitting and summarising of rating tables (``user_id``, ``item_id``, ``rating``)."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    coalesce,
    col,
    count,
    inline,
    isnull,
    lit,
    struct,
    when,
)

from nearkin.functions.numeric import sum_or_zero
from nearkin.operators.joins import skew_aware_join
from nearkin.operators.sampling import is_sampled

KEY_COLUMNS = ["user_id", "item_id"]
RATING_COLUMNS = [*KEY_COLUMNS, "rating"]
MIN_RATING = 1.0
MAX_RATING = 5.0


def has_key() -> Column:
    """Return a predicate that is true when both ids are non-null."""
    return col("user_id").isNotNull() & col("item_id").isNotNull()


def is_valid() -> Column:
    """Return a predicate that is true for rows with both ids and an in-range rating. It is never null."""
    return (
        has_key()
        & col("rating").isNotNull()
        & col("rating").between(MIN_RATING, MAX_RATING)
    )


def get_distinct_keys(ratings: DataFrame) -> DataFrame:
    """Return the distinct non-null (user, item) keys."""
    return ratings.filter(has_key()).select(*KEY_COLUMNS).distinct()


def exclude_keys(df: DataFrame, excluded: DataFrame) -> DataFrame:
    """Return the rows whose (user, item) key is not in ``excluded``, preserving duplicates."""
    return skew_aware_join(df, get_distinct_keys(excluded), KEY_COLUMNS, "left_anti")


def random_split(
    ratings: DataFrame, test_fraction: float, seed: int
) -> tuple[DataFrame, DataFrame]:
    """Split ratings into training and test sets. Rows with the same (user, item) key go to the same split."""
    is_test = is_sampled(test_fraction, seed, *KEY_COLUMNS)
    return ratings.filter(~is_test), ratings.filter(is_test)


def deduplicate_ratings(ratings: DataFrame) -> DataFrame:
    """Deduplicate (user, item, rating) rows, counting occurrences in ``n_rows``.

    ``conflicting`` flags keys that have more than one distinct rating.
    """
    deduplicated = ratings.groupBy(*RATING_COLUMNS).agg(count("*").alias("n_rows"))
    conflicts = (
        deduplicated.groupBy(*KEY_COLUMNS)
        .agg((count("*") > 1).alias("conflicting"))
        .filter("conflicting")
    )
    return skew_aware_join(deduplicated, conflicts, KEY_COLUMNS, "left").fillna(
        {"conflicting": False}
    )


def get_latest_ratings(ratings: DataFrame) -> DataFrame:
    """Return the latest rating for each key. Null timestamps sort as oldest; ties go to the higher rating."""
    latest = ratings.groupBy(*KEY_COLUMNS).agg(
        F.max(struct("rated_at", "rating")).alias("newest")
    )
    return latest.select(*KEY_COLUMNS, "newest.rating", "newest.rated_at")


def compute_mean_ratings(
    ratings: DataFrame, group_col: str, *extra_aggs: Column
) -> DataFrame:
    """Compute ``n_ratings``, ``mean_rating`` and any ``extra_aggs``, grouped by ``group_col``."""
    return ratings.groupBy(group_col).agg(
        count("*").alias("n_ratings"), *extra_aggs, avg("rating").alias("mean_rating")
    )


def unpivot_entities(ratings: DataFrame) -> DataFrame:
    """Unpivot each row into two, with ``side`` set to 'user' or 'item' and the matching id in ``entity_id``."""
    entities = [
        struct(lit(side).alias("side"), col(f"{side}_id").alias("entity_id"))
        for side in ("user", "item")
    ]
    return ratings.select(
        inline(array(*entities)),
        *[name for name in ratings.columns if name not in KEY_COLUMNS],
    )


def find_cold_starts(training: DataFrame, requests: DataFrame) -> DataFrame:
    """Find requested keys whose user, item or both are ``unseen`` in the training data.

    ``fallback`` is the mean rating of the known user or item, or null if neither is known.
    """
    keys = get_distinct_keys(requests)
    for side in ("user", "item"):
        means = training.groupBy(f"{side}_id").agg(avg("rating").alias(f"{side}_mean"))
        keys = skew_aware_join(keys, means, f"{side}_id", "left")
    is_new_user = isnull("user_mean")
    is_new_item = isnull("item_mean")
    return keys.filter(is_new_user | is_new_item).select(
        *KEY_COLUMNS,
        when(is_new_user & is_new_item, "both")
        .when(is_new_user, "user")
        .otherwise("item")
        .alias("unseen"),
        coalesce("user_mean", "item_mean").alias("fallback"),
    )


def profile_rating_matrix(ratings: DataFrame) -> DataFrame:
    """Return one row of size statistics for the user-item matrix and the self-joins it would produce."""
    degrees = (
        unpivot_entities(get_distinct_keys(ratings))
        .groupBy("side", "entity_id")
        .agg(count("*").alias("degree"))
    )
    is_user = col("side") == "user"
    user_degree = when(is_user, col("degree"))
    item_degree = when(~is_user, col("degree"))
    profile = degrees.agg(
        sum_or_zero(user_degree).alias("n_cells"),
        count(user_degree).alias("n_users"),
        count(item_degree).alias("n_items"),
        F.max(when(is_user, col("entity_id"))).alias("max_user_id"),
        F.max(item_degree).alias("max_item_degree"),
        F.max(user_degree).alias("max_user_degree"),
        sum_or_zero(item_degree * (item_degree - 1)).alias("user_pair_rows"),
        sum_or_zero(user_degree * (user_degree - 1)).alias("item_pair_rows"),
    )
    return profile.select(ratings.agg(count("*")).scalar().alias("n_rows"), "*")
