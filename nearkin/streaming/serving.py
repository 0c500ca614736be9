"""Streaming jobs that serve search and scoring requests and monitor prediction quality."""

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    avg,
    col,
    count,
    date_from_unix_date,
    floor,
    unix_micros,
    var_pop,
)

from nearkin.evaluation.score_log import MODEL, filter_valid_scores
from nearkin.functions.vectors import is_valid_vector
from nearkin.operators.joins import skew_aware_join, semi_join_batch
from nearkin.operators.ratings import KEY_COLUMNS, get_distinct_keys
from nearkin.operators.signatures import VectorSignatureIndex
from nearkin.recommend.item_based import ItemModel
from nearkin.sources.stored_tables import AppendTable, KeyedTable
from nearkin.streaming.job import StreamJob
from nearkin.workspace import materialize

MICROSECONDS_PER_DAY = 86_400_000_000


class QuerySearch(StreamJob):
    """Finds nearest neighbors once per query (``query_id``, ``vec``) in a static catalog indexed at startup."""

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        catalog: DataFrame,
        hyperplanes: np.ndarray,
        k: int = 10,
        threshold: float = 0.5,
        n_candidates: int = 50,
    ):
        super().__init__(spark, folder)
        self.catalog = VectorSignatureIndex(catalog, hyperplanes)
        self.k = k
        self.threshold = threshold
        self.shortlist = n_candidates
        result_schema = "query_id bigint, place int, item_id bigint, similarity double"
        self.answers = AppendTable(spark, f"{folder}/answers", result_schema)
        self.unusable = AppendTable(
            spark, f"{folder}/unusable", "query_id bigint, vec array<double>"
        )

    def transform(self, stream_df: DataFrame) -> DataFrame:
        return stream_df.select("query_id", "vec").dropDuplicates(["query_id"])

    def store(self, batch_df: DataFrame, batch_id: int) -> None:
        has_valid_vector = is_valid_vector(col("vec"), self.catalog.planes.shape[1])
        self.unusable.append(batch_df.filter(~has_valid_vector), batch_id)
        queries_df = batch_df.filter(has_valid_vector).toDF("id", "vec")
        neighbors_df = self.catalog.nearest_reranked(
            queries_df, self.k, self.threshold, self.shortlist
        )
        self.answers.append(
            neighbors_df.withColumnsRenamed({"id_a": "query_id", "id_b": "item_id"}),
            batch_id,
        )

    def result(self) -> DataFrame:
        return self.answers.read()


class ItemScoring(StreamJob):
    """Scores each distinct (``user_id``, ``item_id``) request with an item-based model."""

    def __init__(self, spark: SparkSession, folder: str, model: ItemModel):
        super().__init__(spark, folder)
        self.model = model
        self.table = AppendTable(
            spark,
            f"{folder}/predictions",
            "user_id bigint, item_id bigint, prediction double",
        )

    def transform(self, stream_df: DataFrame) -> DataFrame:
        return get_distinct_keys(stream_df)

    def store(self, batch_df: DataFrame, batch_id: int) -> None:
        self.table.append(self.model.predict(batch_df), batch_id)

    def result(self) -> DataFrame:
        return self.table.read()


class DailyError(StreamJob):
    """Maintains RMSE per model and UTC day, over all pairs of a served score and a static test rating with the same key.

    The streaming query is stateless. Each micro-batch goes through a skew-aware join and is added to the stored totals.
    """

    def __init__(self, spark: SparkSession, folder: str, test_df: DataFrame):
        super().__init__(spark, folder)
        # Pre-aggregate count, mean and variance per key so each score needs one lookup, even for keys with many ratings.
        moments_df = test_df.groupBy(*KEY_COLUMNS).agg(
            count("*"), avg("rating"), var_pop("rating")
        )
        self.truth = materialize(moments_df.toDF(*KEY_COLUMNS, "n", "mean", "variance"))
        schema = f"{MODEL} string, score_date date, n_scored bigint, squares double"
        self.table = KeyedTable(
            spark, f"{folder}/daily_error", schema, [MODEL, "score_date"]
        )

    def transform(self, stream_df: DataFrame) -> DataFrame:
        utc_date = date_from_unix_date(
            floor(unix_micros("scored_at") / MICROSECONDS_PER_DAY).cast("int")
        )
        valid_df = filter_valid_scores(stream_df).filter(col("scored_at").isNotNull())
        return valid_df.select(
            *KEY_COLUMNS, MODEL, "score", utc_date.alias("score_date")
        )

    def store(self, batch_df: DataFrame, batch_id: int) -> None:
        joined_df = skew_aware_join(
            batch_df, semi_join_batch(self.truth, batch_df, KEY_COLUMNS), KEY_COLUMNS
        )
        squared_errors_df = joined_df.selectExpr(
            *self.table.keys, "n", "n * ((score - mean) * (score - mean) + variance)"
        )
        totals_df = (
            self.table.read(keys_of=batch_df)
            .union(squared_errors_df)
            .groupBy(*self.table.keys)
            .sum("n_scored", "squares")
        )
        self.table.merge(totals_df.toDF(*self.table.columns), batch_id)

    def result(self) -> DataFrame:
        return self.table.read().selectExpr(
            *self.table.keys, "n_scored", "sqrt(squares / n_scored) AS rmse"
        )
