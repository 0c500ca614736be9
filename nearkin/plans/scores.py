"""Queries that evaluate and post-process the scores served by external recommenders."""

from pyspark.sql import DataFrame, SparkSession

from nearkin.evaluation import score_log
from nearkin.evaluation.predictions import rescaled
from nearkin.sources.shop import ShopDataset


def rmse_by_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each recommender's coverage and RMSE on the held-out ratings."""
    shop = ShopDataset(spark, data_dir)
    return score_log.compute_accuracy(shop.table("score_log"), shop.heldout())


def error_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a five-bin histogram of each recommender's absolute errors."""
    shop = ShopDataset(spark, data_dir)
    return score_log.compute_error_histogram(shop.table("score_log"), shop.heldout())


def error_by_user_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each recommender's RMSE, bucketed by the user's number of training ratings."""
    shop = ShopDataset(spark, data_dir)
    return score_log.compute_error_by_activity(
        shop.table("score_log"), shop.heldout(), shop.training()
    )


def rescale_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Min-max scale each recommender's predictions to the rating range."""
    return rescaled(
        score_log.get_latest_predictions(
            ShopDataset(spark, data_dir).table("score_log")
        ),
        per=score_log.MODEL,
    )


def calibrate_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a linear regression that maps each recommender's scores to actual ratings."""
    shop = ShopDataset(spark, data_dir)
    return score_log.fit_calibration(shop.table("score_log"), shop.heldout())


def fill_missing_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Impute each recommender's missing predictions for held-out keys with the user's mean training rating."""
    shop = ShopDataset(spark, data_dir)
    return score_log.fill_missing(
        shop.table("score_log"), shop.heldout(), shop.training()
    )
