"""Queries that run the file-based jobs on the shop's archives of raw rating and word embedding lines."""

import logging

from pyspark.sql import DataFrame, SparkSession

from nearkin.jobs import load_files
from nearkin.jobs.number_users import number_users
from nearkin.jobs.predict_ratings import Experiment, predict_ratings
from nearkin.jobs.similar_products import find_similar_products
from nearkin.jobs.similar_words import find_similar_words
from nearkin.plans.common import SEED, resolve_output_path
from nearkin.sources.shop import DIMENSION, ShopDataset

logger = logging.getLogger(__name__)


def read_ratings(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Load the full and held-out rating files into a typed table."""
    archive_path = ShopDataset(spark, data_dir).path("rating_lines")
    return load_files.load_ratings(
        spark, archive_path, archive_path, resolve_output_path(spark, output)
    ).result


def rejected_rating_lines(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Quarantine each invalid rating line with its rejection reason."""
    archive_path = ShopDataset(spark, data_dir).path("rating_lines")
    return load_files.validate_ratings(
        spark, archive_path, archive_path, resolve_output_path(spark, output)
    ).rejected


def read_truth_pairs(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Load and deduplicate the similar pairs from the ground-truth files."""
    archive_path = ShopDataset(spark, data_dir).path("rating_lines")
    return load_files.load_truth_pairs(
        spark, archive_path, resolve_output_path(spark, output)
    ).result


def read_embeddings(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Load the word embeddings into an indexed vector table."""
    archive_path = ShopDataset(spark, data_dir).path("word_lines")
    return load_files.load_embeddings(
        spark, archive_path, resolve_output_path(spark, output), DIMENSION
    ).result


def validate_embedding_file(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Infer the embedding file's vector dimension and return a validation result for each line."""
    archive_path = ShopDataset(spark, data_dir).path("word_lines")
    return load_files.validate_embeddings(
        spark, archive_path, resolve_output_path(spark, output)
    ).result


def number_text_users(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Rewrite the rating files, replacing string user ids with consecutive integer ids."""
    archive_path = ShopDataset(spark, data_dir).path("rating_lines")
    return number_users(
        spark, archive_path, resolve_output_path(spark, output), archive_path
    ).result


def similar_products_jaccard(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write product pairs with audience Jaccard similarity of at least 0.5."""
    archive_path = ShopDataset(spark, data_dir).path("rating_lines")
    return find_similar_products(
        spark, archive_path, resolve_output_path(spark, output), "jaccard"
    ).result


def similar_products_cosine(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write product pairs with audience cosine similarity of at least 0.5 and evaluate them against ground truth."""
    archive_path = ShopDataset(spark, data_dir).path("rating_lines")
    return find_similar_products(
        spark,
        archive_path,
        resolve_output_path(spark, output),
        "cosine",
        truth_path=archive_path,
    ).result


def similar_words(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """For each word, return the ten most similar words that appear later in the file."""
    archive_path = ShopDataset(spark, data_dir).path("word_lines")
    job_result = find_similar_words(
        spark, archive_path, resolve_output_path(spark, output), DIMENSION, seed=SEED
    )
    logger.info("First lists:\n%s", "\n".join(job_result.report["preview"]))
    return job_result.result


def user_cf(spark: SparkSession, data_dir: str, output: str | None = None) -> DataFrame:
    """Predict the held-out ratings with user-based collaborative filtering."""
    return _predict(spark, data_dir, output, "user_cf")


def item_cf(spark: SparkSession, data_dir: str, output: str | None = None) -> DataFrame:
    """Predict each held-out rating from the five most similar items the user has rated."""
    return _predict(spark, data_dir, output, "item_cf")


def item_cf_user_scope(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Predict from five neighbours per user rather than per held-out item, matching legacy outputs."""
    return _predict(spark, data_dir, output, "item_cf_user_scope")


def als_cf(spark: SparkSession, data_dir: str, output: str | None = None) -> DataFrame:
    """Predict the held-out ratings with an ALS model, rescaling predictions to the rating range."""
    return _predict(spark, data_dir, output, "als_cf")


def user_cf_error_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report coverage, RMSE and the error histogram for user-based predictions."""
    return _build_error_report(spark, data_dir, "user_cf")


def item_cf_error_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report coverage, RMSE and the error histogram for item-based predictions."""
    return _build_error_report(spark, data_dir, "item_cf")


def als_error_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report coverage, RMSE and the error histogram for ALS, plus the RMSE of a mean-rating baseline."""
    return _build_error_report(spark, data_dir, "als_cf")


def compare_recommenders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the three predictors and their ensemble average on the user-item pairs covered by all three."""
    return _load_experiment(spark, data_dir).compare(["user_cf", "item_cf", "als_cf"])


def _predict(
    spark: SparkSession, data_dir: str, output: str | None, method: str
) -> DataFrame:
    archive_path = ShopDataset(spark, data_dir).path("rating_lines")
    return predict_ratings(
        spark, archive_path, archive_path, resolve_output_path(spark, output), method
    ).result


def _load_experiment(spark: SparkSession, data_dir: str) -> Experiment:
    archive_path = ShopDataset(spark, data_dir).path("rating_lines")
    return Experiment.from_files(spark, archive_path, archive_path)


def _build_error_report(spark: SparkSession, data_dir: str, method: str) -> DataFrame:
    experiment = _load_experiment(spark, data_dir)
    return experiment.score(method, experiment.predict(method))
