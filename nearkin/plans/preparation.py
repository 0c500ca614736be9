"""Queries that clean, split, index and summarise the ratings."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count, count_distinct

from nearkin.jobs.maintain import LatestRatings
from nearkin.operators import ratings
from nearkin.operators.joins import skew_aware_join
from nearkin.operators.pairs import symmetrize_pairs, with_names
from nearkin.operators.ranking import build_dense_id_lookup
from nearkin.operators.ratings import KEY_COLUMNS
from nearkin.plans.common import SEED, resolve_output_path
from nearkin.sources.shop import ShopDataset
from nearkin.sources.sorted_text import read_sorted, write_sorted
from nearkin.sources.versions import new_version, publish_table, write_table
from nearkin.streaming.landing import split_into_batches
from nearkin.workspace import materialize

TEST_FRACTION = 1 / 6
CHUNK_LENGTH = 1_000


def train_split(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Publish the training set, which excludes ratings with held-out keys."""
    return publish_table(
        ShopDataset(spark, data_dir).training(), resolve_output_path(spark, output)
    )


def sample_holdout(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write a seeded train/test split that holds out a sixth of the keys, and return row counts per test key."""
    valid_df = ShopDataset(spark, data_dir).table("ratings").filter(ratings.is_valid())
    train_df, test_df = ratings.random_split(valid_df, TEST_FRACTION, SEED)
    with new_version(spark, resolve_output_path(spark, output)) as path:
        write_table(train_df, f"{path}/training")
        return (
            write_table(test_df, f"{path}/test")
            .groupBy(*KEY_COLUMNS)
            .agg(count("*").alias("n_rows"))
        )


def distinct_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate (user, item, rating) triples and flag keys with conflicting ratings."""
    return ratings.deduplicate_ratings(ShopDataset(spark, data_dir).valid_ratings())


def rating_matrix_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the user-item matrix, including the sizes of the user-pair and item-pair self-joins."""
    return ratings.profile_rating_matrix(ShopDataset(spark, data_dir).table("ratings"))


def dense_index(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write contiguous user and item indexes, and use them to encode the interactions."""
    interactions_df = materialize(
        ratings.get_distinct_keys(ShopDataset(spark, data_dir).table("ratings"))
    )
    with new_version(spark, resolve_output_path(spark, output)) as path:
        user_index_df = write_table(
            build_dense_id_lookup(interactions_df, "user_id", "user_index"),
            f"{path}/users",
        )
        item_index_df = write_table(
            build_dense_id_lookup(interactions_df, "item_id", "item_index"),
            f"{path}/items",
        )
    return skew_aware_join(
        skew_aware_join(interactions_df, user_index_df, "user_id"),
        item_index_df,
        "item_id",
    ).select(*KEY_COLUMNS, "user_index", "item_index")


def item_user_sets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each item's sorted user IDs in chunks of up to 1,000."""
    return (
        ShopDataset(spark, data_dir)
        .audiences()
        .chunks(CHUNK_LENGTH)
        .toDF("item_id", "chunk_no", "user_ids", "n_users")
    )


def user_mean(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each user's mean training rating."""
    return ratings.compute_mean_ratings(
        ShopDataset(spark, data_dir).training(), "user_id"
    )


def item_mean(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each item's mean training rating."""
    n_users = count_distinct("user_id").alias("n_users")
    return ratings.compute_mean_ratings(
        ShopDataset(spark, data_dir).training(), "item_id", n_users
    )


def cold_start_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return held-out keys whose user or item is missing from the training set, with any fallback mean rating."""
    shop = ShopDataset(spark, data_dir)
    return ratings.find_cold_starts(shop.training(), shop.heldout())


def symmetric_named_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the editor-curated pairs as a deduplicated, symmetric lookup table with titles."""
    shop = ShopDataset(spark, data_dir)
    titles_df = shop.table("item_vectors").select("item_id", "title").toDF("id", "name")
    named_pairs_df = with_names(shop.listed_pairs(), titles_df).select(
        "id_a", "id_b", "n_listed", "name_a", "name_b"
    )
    return symmetrize_pairs(named_pairs_df).toDF(
        "item_id", "other_id", "n_listed", "title", "other_title"
    )


def write_sorted_triples(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Export the ratings as globally sorted text files, and read them back with their line numbers."""
    ratings_df = ShopDataset(spark, data_dir).valid_ratings()
    with new_version(spark, resolve_output_path(spark, output)) as path:
        write_sorted(ratings_df, path)
    return read_sorted(spark, path, ratings_df.schema)


def upsert_latest_ratings(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Upsert the ratings in batches, keeping the latest rating per user and item."""
    latest_ratings = LatestRatings(spark, resolve_output_path(spark, output))
    for batch_id, batch_df in enumerate(
        split_into_batches(ShopDataset(spark, data_dir).table("ratings"))
    ):
        latest_ratings.merge(batch_df, batch_id)
    return latest_ratings.table.read()
