"""Evaluate recommender models from their logged scores."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_max,
    avg,
    coalesce,
    col,
    count,
    count_distinct,
    covar_pop,
    greatest,
    lit,
    sqrt,
    struct,
    var_pop,
    when,
)

from nearkin.evaluation.predictions import BAND_NAMES, error, error_band
from nearkin.functions.numeric import is_finite, ratio_or_zero, root_mean_square
from nearkin.operators.joins import replicate_rows, skew_aware_join, deterministic_salt
from nearkin.operators.ratings import (
    KEY_COLUMNS,
    get_distinct_keys,
    has_key,
    compute_mean_ratings,
)
from nearkin.workspace import get_shuffle_partition_count

MODEL = "model_name"
ACTIVITY_LEVELS = (0, 1, 3, 6, 20)


def filter_valid_scores(log_df: DataFrame) -> DataFrame:
    """Keep log rows that have both ids, a model name and a finite ``score``."""
    return log_df.filter(has_key() & col(MODEL).isNotNull() & is_finite(col("score")))


def get_latest_predictions(log_df: DataFrame) -> DataFrame:
    """Return the latest score per model and key as ``prediction``.

    Null timestamps sort as oldest, and ties go to the higher score.
    """
    latest_score = F.max(struct("scored_at", "score"))["score"]
    return (
        filter_valid_scores(log_df)
        .groupBy(MODEL, *KEY_COLUMNS)
        .agg(latest_score.alias("prediction"))
    )


def _get_distinct_models(log_df: DataFrame) -> DataFrame:
    return filter_valid_scores(log_df).select(MODEL).distinct()


def _join_predictions(log_df: DataFrame, test_df: DataFrame) -> DataFrame:
    return skew_aware_join(test_df, get_latest_predictions(log_df), KEY_COLUMNS)


def compute_accuracy(log_df: DataFrame, test_df: DataFrame) -> DataFrame:
    """Compute ``n_scored``, ``n_missed``, ``mse`` and ``rmse`` for each model."""
    errors_df = (
        _join_predictions(log_df, test_df)
        .groupBy(MODEL)
        .agg(count("*").alias("n"), avg(error() * error()).alias("mse"))
    )
    n_scored = coalesce("n", lit(0))
    n_missed = test_df.agg(count("*")).scalar() - n_scored
    report_df = (
        _get_distinct_models(log_df)
        .join(errors_df, MODEL, "left")
        .select(MODEL, n_scored, n_missed, "mse", sqrt("mse"))
    )
    return report_df.toDF(MODEL, "n_scored", "n_missed", "mse", "rmse")


def compute_error_histogram(log_df: DataFrame, test_df: DataFrame) -> DataFrame:
    """Compute ``n_rows`` per model and error ``band``, including empty bands."""
    counts_df = (
        _join_predictions(log_df, test_df)
        .groupBy(MODEL, error_band().alias("band"))
        .agg(count("*").alias("n_rows"))
    )
    bands_df = replicate_rows(_get_distinct_models(log_df), "band", len(BAND_NAMES))
    return bands_df.join(counts_df, [MODEL, "band"], "left").fillna({"n_rows": 0})


def compute_error_by_activity(
    log_df: DataFrame,
    test_df: DataFrame,
    train_df: DataFrame,
    levels: Sequence[int] = ACTIVITY_LEVELS,
) -> DataFrame:
    """Compute RMSE per model and ``activity``, the highest of ``levels`` that the user's training row count reaches."""
    scored_df = skew_aware_join(
        _join_predictions(log_df, test_df),
        train_df.groupBy("user_id").count(),
        "user_id",
        "left",
    )
    activity = array_max(
        F.filter(lit(list(levels)), lambda level: level <= coalesce("count", lit(0)))
    )
    return scored_df.groupBy(MODEL, activity.alias("activity")).agg(
        count("*").alias("n_scored"),
        count_distinct("user_id").alias("n_users"),
        root_mean_square(error()).alias("rmse"),
    )


def fit_calibration(log_df: DataFrame, test_df: DataFrame) -> DataFrame:
    """Fit a least-squares regression of ratings on predictions per model, with RMSE before and after calibration."""
    covariance = covar_pop("prediction", "rating")
    slope = ratio_or_zero(
        covariance,
        when(F.min("prediction") < F.max("prediction"), var_pop("prediction")),
    )
    agg_exprs = [
        count("*").alias("n_scored"),
        slope.alias("slope"),
        (avg("rating") - slope * avg("prediction")).alias("intercept"),
        root_mean_square(error()).alias("rmse_before"),
        sqrt(greatest(var_pop("rating") - slope * covariance, lit(0.0))).alias(
            "rmse_after"
        ),
    ]
    return _join_predictions(log_df, test_df).groupBy(MODEL).agg(*agg_exprs)


def fill_missing(
    log_df: DataFrame, requests_df: DataFrame, train_df: DataFrame
) -> DataFrame:
    """Return a ``prediction`` per model and requested key, falling back to the user's mean rating.

    The ``origin`` column records which source was used.
    """
    keys_df = skew_aware_join(
        get_distinct_keys(requests_df),
        compute_mean_ratings(train_df, "user_id"),
        "user_id",
        "left",
    )
    # Salt the keys and replicate the models per salt, so the join makes no assumption about the number of models.
    n_salts = get_shuffle_partition_count(keys_df)
    models_df = replicate_rows(_get_distinct_models(log_df), "stripe", n_salts)
    model_keys_df = keys_df.withColumn(
        "stripe", deterministic_salt(n_salts, *KEY_COLUMNS)
    ).join(models_df, "stripe")
    filled_df = model_keys_df.join(
        get_latest_predictions(log_df), [MODEL, *KEY_COLUMNS], "left"
    ).select(
        MODEL,
        *KEY_COLUMNS,
        coalesce("prediction", "mean_rating").alias("prediction"),
        when(col("prediction").isNotNull(), "model")
        .otherwise("user_mean")
        .alias("origin"),
    )
    return filled_df.filter(col("prediction").isNotNull())
