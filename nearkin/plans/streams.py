"""Backfills that run each streaming job from scratch by replaying a full table.

``output``, if given, is a new directory where the job writes its tables and checkpoint.
"""

from pyspark.sql import DataFrame, SparkSession

from nearkin.plans.common import resolve_output_path
from nearkin.recommend.item_based import ItemModel
from nearkin.sources.shop import ShopDataset
from nearkin.streaming.landing import replay_as_stream
from nearkin.streaming.ratings import (
    MinHashSignatures,
    RatingIngest,
    RatingMeans,
    SimilarProductFeed,
    TrainingFeed,
)
from nearkin.streaming.serving import DailyError, ItemScoring, QuerySearch


def stream_ingest_ratings(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Ingest rating lines into a typed table, quarantine invalid lines, and count both per file."""
    job = RatingIngest(spark, resolve_output_path(spark, output))
    return job.catch_up(
        replay_as_stream(ShopDataset(spark, data_dir).table("rating_lines"))
    )


def stream_training_ratings(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Stream ratings into a training table, dropping duplicate triples and held-out keys."""
    shop = ShopDataset(spark, data_dir)
    return TrainingFeed(
        spark, resolve_output_path(spark, output), shop.heldout()
    ).catch_up(replay_as_stream(shop.table("ratings")))


def stream_rating_means(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Incrementally update the mean rating of every user and item."""
    return RatingMeans(spark, resolve_output_path(spark, output)).catch_up(
        replay_as_stream(ShopDataset(spark, data_dir).table("ratings"))
    )


def stream_minhash_signatures(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Incrementally update every product's MinHash signature."""
    shop = ShopDataset(spark, data_dir)
    job = MinHashSignatures(
        spark, resolve_output_path(spark, output), shop.hash_family()
    )
    return job.catch_up(replay_as_stream(shop.table("ratings")))


def stream_similar_products(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Update the table of Jaccard-similar products as ratings arrive."""
    job = SimilarProductFeed(spark, resolve_output_path(spark, output))
    return job.catch_up(replay_as_stream(ShopDataset(spark, data_dir).table("ratings")))


def stream_query_search(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Retrieve catalog candidates for each query vector by Hamming distance, then rerank by exact cosine similarity."""
    shop = ShopDataset(spark, data_dir)
    job = QuerySearch(
        spark, resolve_output_path(spark, output), shop.catalog(), shop.hyperplanes()
    )
    return job.catch_up(replay_as_stream(shop.table("query_vectors")))


def stream_item_cf_scoring(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Fit and save an item-based model, then use it to score a stream of prediction requests."""
    shop = ShopDataset(spark, data_dir)
    output_dir = resolve_output_path(spark, output)
    ItemModel.fit(shop.valid_ratings()).save(f"{output_dir}/model")
    job = ItemScoring(spark, output_dir, ItemModel.load(spark, f"{output_dir}/model"))
    return job.catch_up(replay_as_stream(shop.table("heldout_ratings")))


def stream_daily_error(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Monitor each recommender's daily RMSE as its scores are served."""
    shop = ShopDataset(spark, data_dir)
    return DailyError(
        spark, resolve_output_path(spark, output), shop.heldout()
    ).catch_up(replay_as_stream(shop.table("score_log")))
