"""Streaming jobs that process raw rating lines and parsed ratings."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count

from nearkin.functions.numeric import sum_or_zero
from nearkin.jobs.maintain import SimilarProducts
from nearkin.operators import minhash
from nearkin.operators.joins import anti_join_batch
from nearkin.operators.ratings import (
    KEY_COLUMNS,
    RATING_COLUMNS,
    unpivot_entities,
    get_distinct_keys,
    is_valid,
)
from nearkin.operators.sets import audiences
from nearkin.sources.rating_files import RATINGS
from nearkin.sources.stored_tables import AppendTable, KeyedTable
from nearkin.streaming.job import StreamJob
from nearkin.workspace import materialize

FILE_KEY_COLUMNS = ["file_kind", "file_name"]
FILE_SCHEMA = "file_kind string, file_name string"
TRIPLE_SCHEMA = "user_id bigint, item_id bigint, rating double"


class RatingIngest(StreamJob):
    """Loads rating lines (``file_kind``, ``file_name``, ``line_text``) into ``ratings`` or ``quarantine``."""

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(spark, folder)
        self.ratings = AppendTable(
            spark, f"{folder}/ratings", f"{FILE_SCHEMA}, {TRIPLE_SCHEMA}"
        )
        self.quarantine = AppendTable(
            spark,
            f"{folder}/quarantine",
            f"{FILE_SCHEMA}, reason string, line_text string",
        )

    def transform(self, stream_df: DataFrame) -> DataFrame:
        return stream_df.filter(col("file_kind").isin("full", "heldout"))

    def store(self, batch_df: DataFrame, batch_id: int) -> None:
        line_text = col("line_text")
        valid_df = batch_df.filter(RATINGS.accepts(line_text)).withColumn(
            "fields", RATINGS.values(line_text)
        )
        self.ratings.append(valid_df.select(*FILE_KEY_COLUMNS, "fields.*"), batch_id)
        self.quarantine.append(
            batch_df.filter(~RATINGS.accepts(line_text)).withColumn(
                "reason", RATINGS.fault(line_text)
            ),
            batch_id,
        )

    def result(self) -> DataFrame:
        """Return ``n_loaded``, ``n_rejected`` and ``rating_sum`` per file, for reconciliation with the source."""
        ingested_df = self.ratings.read().unionByName(
            self.quarantine.read(), allowMissingColumns=True
        )
        return ingested_df.groupBy(*FILE_KEY_COLUMNS).agg(
            count("rating").alias("n_loaded"),
            count("reason").alias("n_rejected"),
            sum_or_zero("rating").alias("rating_sum"),
        )


class TrainingFeed(StreamJob):
    """Appends valid, deduplicated rating triples, excluding keys in the static ``heldout`` set."""

    def __init__(self, spark: SparkSession, folder: str, heldout: DataFrame):
        super().__init__(spark, folder)
        self.heldout_keys = materialize(get_distinct_keys(heldout))
        self.table = AppendTable(spark, f"{folder}/training", TRIPLE_SCHEMA)

    def transform(self, stream_df: DataFrame) -> DataFrame:
        return stream_df.filter(is_valid()).select(*RATING_COLUMNS).distinct()

    def store(self, batch_df: DataFrame, batch_id: int) -> None:
        self.table.append(
            anti_join_batch(batch_df, self.heldout_keys, KEY_COLUMNS), batch_id
        )

    def result(self) -> DataFrame:
        return self.table.read()


class RatingMeans(StreamJob):
    """Maintains the rating count, mean and latest timestamp for each user and item."""

    output_mode = "update"

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(spark, folder)
        schema = "side string, entity_id bigint, n_ratings bigint, mean_rating double, last_rated_at timestamp"
        self.table = KeyedTable(spark, f"{folder}/means", schema, ["side", "entity_id"])

    def transform(self, stream_df: DataFrame) -> DataFrame:
        grouped_by_entity = unpivot_entities(stream_df.filter(is_valid())).groupBy(
            *self.table.keys
        )
        return grouped_by_entity.agg(count("*"), avg("rating"), F.max("rated_at")).toDF(
            *self.table.columns
        )

    def store(self, batch_df: DataFrame, batch_id: int) -> None:
        self.table.merge(batch_df, batch_id)

    def result(self) -> DataFrame:
        return self.table.read()


class MinHashSignatures(StreamJob):
    """Maintains an encoded MinHash signature for each item. A batch can only decrease the stored hash values."""

    def __init__(self, spark: SparkSession, folder: str, family: minhash.HashFamily):
        super().__init__(spark, folder)
        self.family = family
        schema = f"item_id bigint, signature {minhash.ENCODED_SIGNATURE_TYPE}"
        self.table = KeyedTable(spark, f"{folder}/signatures", schema, ["item_id"])

    def transform(self, stream_df: DataFrame) -> DataFrame:
        return stream_df.select(*KEY_COLUMNS)

    def store(self, batch_df: DataFrame, batch_id: int) -> None:
        existing_df = self.table.read(keys_of=batch_df).toDF("id", "signature")
        updates_df = minhash.compute_signature_updates(
            audiences(batch_df), existing_df, self.family
        )
        self.table.merge(updates_df.toDF(*self.table.columns), batch_id)

    def result(self) -> DataFrame:
        return self.table.read().withColumn(
            "signature", self.family.decoded(col("signature"))
        )


class SimilarProductFeed(StreamJob):
    """Maintains the table of Jaccard-similar products, deleting pairs that fall below the threshold."""

    def __init__(self, spark: SparkSession, folder: str, threshold: float = 0.5):
        super().__init__(spark, folder)
        self.products = SimilarProducts(spark, folder, threshold)

    def transform(self, stream_df: DataFrame) -> DataFrame:
        return stream_df.select(*KEY_COLUMNS)

    def store(self, batch_df: DataFrame, batch_id: int) -> None:
        self.products.refresh(batch_df, batch_id)

    def result(self) -> DataFrame:
        return self.products.pairs.read()
