"""Read full and held-out rating files, and write a sorted predictions file and an error report."""

from collections.abc import Callable
from dataclasses import dataclass
from functools import cached_property, partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import avg, col

from nearkin.evaluation.predictions import compare_methods, error_report, rescaled
from nearkin.jobs.load_files import parse_rating_files
from nearkin.jobs.output import JobOutput, job_output
from nearkin.operators.ratings import (
    KEY_COLUMNS,
    RATING_COLUMNS,
    get_distinct_keys,
    exclude_keys,
)
from nearkin.recommend.factors import FactorTrainer
from nearkin.recommend.item_based import ItemModel
from nearkin.recommend.user_based import UserModel
from nearkin.sources.sorted_text import write_sorted
from nearkin.workspace import run_concurrently, materialize


@dataclass(frozen=True)
class Experiment:
    """The ``full`` ratings, their ``heldout``/``training`` split, and the ``rejected`` input lines."""

    full: DataFrame
    heldout: DataFrame
    training: DataFrame
    rejected: DataFrame

    @classmethod
    def from_files(
        cls, spark: SparkSession, full_path: str, heldout_path: str
    ) -> "Experiment":
        parsed = parse_rating_files(spark, full_path, heldout_path)
        full, heldout = (
            parsed.rows.filter(col("file_kind") == kind).select(*RATING_COLUMNS)
            for kind in ("full", "heldout")
        )
        return cls(full, heldout, exclude_keys(full, heldout), parsed.rejected)

    @cached_property
    def trainer(self) -> FactorTrainer:
        """Shared trainer, so the factor model and its baseline reuse the same deduplicated training triples."""
        return FactorTrainer(self.training)

    def predict(self, method: str) -> DataFrame:
        """Return materialized predictions from one of the ``METHODS`` for the held-out keys it covers."""
        if method not in METHODS:
            raise ValueError(
                f"The method must be one of {sorted(METHODS)}, not {method!r}."
            )
        return materialize(METHODS[method](self).select(*KEY_COLUMNS, "prediction"))

    def score(self, method: str, predictions: DataFrame) -> DataFrame:
        """Return the error report. ALS is scored on distinct triples, as in training, against a global mean baseline."""
        if method != "als_cf":
            return error_report(self.heldout, predictions)
        global_mean = self.trainer.triples.agg(avg("rating")).scalar()
        return error_report(self.heldout.distinct(), predictions, global_mean)

    def compare(self, methods: list[str]) -> DataFrame:
        """Compare the coverage and error of several methods, and of their mean, on the keys they all cover."""
        predictions = run_concurrently(
            *[partial(self.predict, method) for method in methods]
        )
        return compare_methods(
            self.heldout, dict(zip(methods, predictions, strict=True))
        )


def _predict_user_based(experiment: Experiment) -> DataFrame:
    return UserModel(experiment.training).predict(experiment.heldout)


def _build_item_model(experiment: Experiment) -> ItemModel:
    """Fit the item model. Its candidate filter uses the full files' user-item keys, never held-out rating values."""
    return ItemModel.fit(experiment.training, experiment.full)


def _predict_item_based(experiment: Experiment) -> DataFrame:
    return _build_item_model(experiment).predict(experiment.heldout)


def _predict_item_based_pooled(experiment: Experiment) -> DataFrame:
    return _build_item_model(experiment).predict_pooled(experiment.heldout)


def _predict_factor_based(experiment: Experiment) -> DataFrame:
    scores = materialize(
        experiment.trainer.fit().score(get_distinct_keys(experiment.heldout))
    )
    return rescaled(scores).select(*KEY_COLUMNS, col("rescaled").alias("prediction"))


METHODS: dict[str, Callable[[Experiment], DataFrame]] = {
    "user_cf": _predict_user_based,
    "item_cf": _predict_item_based,
    "item_cf_user_scope": _predict_item_based_pooled,
    "als_cf": _predict_factor_based,
}


def predict_ratings(
    spark: SparkSession,
    full_path: str,
    heldout_path: str,
    output_folder: str,
    method: str = "user_cf",
) -> JobOutput:
    """Predict held-out ratings from the rest of the full ratings, and score the predictions.

    Writes ``user,item,prediction`` to ``predictions``. ``method`` is one of the ``METHODS``. The
    report contains the RMSE and the counts in five absolute error buckets.
    """
    experiment = Experiment.from_files(spark, full_path, heldout_path)
    with job_output(spark, output_folder) as output:
        predictions, _ = run_concurrently(
            lambda: experiment.predict(method),
            lambda: output.quarantine(experiment.rejected),
        )
        output.result, metrics = run_concurrently(
            lambda: write_sorted(predictions, f"{output.path}/predictions"),
            lambda: experiment.score(method, predictions).first(),
        )
        output.report.update(metrics.asDict())
    return output
