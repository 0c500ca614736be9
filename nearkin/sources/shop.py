"""Access to a shop's data directory, which contains one Parquet dataset per table."""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from nearkin.functions.arrays import to_matrix
from nearkin.functions.vectors import is_valid_vector
from nearkin.operators.minhash import HashFamily
from nearkin.operators.pairs import PAIR_COLUMNS, clean_pairs
from nearkin.operators.ratings import RATING_COLUMNS, is_valid, exclude_keys
from nearkin.operators.sets import Sets, audiences
from nearkin.workspace import materialize

DIMENSION = 100

# Only the hash parameter tables are collected to the driver; they are rejected above this row count.
MAX_PARAMETER_ROWS = 10_000

RATING_SCHEMA = "user_id bigint, item_id bigint, rating double, rated_at timestamp"
SCHEMAS = {
    "ratings": RATING_SCHEMA,
    "heldout_ratings": RATING_SCHEMA,
    "related_pairs": "item_a bigint, item_b bigint",
    "score_log": "user_id bigint, item_id bigint, model_name string, score double, scored_at timestamp",
    "item_vectors": "item_id bigint, title string, vec array<double>",
    "query_vectors": "query_id bigint, vec array<double>, asked_at timestamp",
    "rating_lines": "line_id bigint, file_kind string, file_name string, line_text string",
    "word_lines": "line_id bigint, line_text string",
    "hyperplanes": "plane_no bigint, weights array<double>",
    "bit_permutations": "perm_no bigint, targets array<int>",
    "minhash_coeffs": "hash_no bigint, coef_a bigint, coef_b bigint",
}


@dataclass(frozen=True)
class ShopDataset:
    """Reads the tables under ``folder``, either raw or prepared as operator input."""

    spark: SparkSession
    folder: str

    def path(self, name: str) -> str:
        return f"{self.folder}/{name}.parquet"

    def table(self, name: str) -> DataFrame:
        return self.spark.read.schema(SCHEMAS[name]).parquet(self.path(name))

    def valid_ratings(self) -> DataFrame:
        """Return the ratings with non-null IDs and an in-range value, including duplicates."""
        return self.table("ratings").filter(is_valid()).select(*RATING_COLUMNS)

    def heldout(self) -> DataFrame:
        """Return the valid held-out ratings, including duplicates."""
        return self.table("heldout_ratings").filter(is_valid()).select(*RATING_COLUMNS)

    def training(self) -> DataFrame:
        """Return the valid ratings whose key is not in the held-out set."""
        return exclude_keys(self.valid_ratings(), self.heldout())

    def audiences(self) -> Sets:
        """Return the set of users who rated each item, regardless of rating value."""
        return audiences(self.table("ratings"))

    def listed_pairs(self) -> DataFrame:
        """Return the distinct item pairs that editors labeled as related."""
        return clean_pairs(self.table("related_pairs").toDF(*PAIR_COLUMNS))

    def catalog(self) -> DataFrame:
        """Return ``id`` and ``vec`` for items with a valid vector."""
        return self._usable("item_vectors", "item_id")

    def queries(self) -> DataFrame:
        """Return ``id`` and ``vec`` for search queries with a valid vector, deduplicated by ID."""
        return materialize(
            self._usable("query_vectors", "query_id").dropDuplicates(["id"])
        )

    def unusable_items(self) -> DataFrame:
        return self.table("item_vectors").filter(
            ~is_valid_vector(col("vec"), DIMENSION)
        )

    def hyperplanes(self) -> np.ndarray:
        return to_matrix(self._parameters("hyperplanes")["weights"])

    def bit_permutations(self) -> np.ndarray:
        return to_matrix(self._parameters("bit_permutations")["targets"])

    def hash_family(self) -> HashFamily:
        coefficients = self._parameters("minhash_coeffs")
        return HashFamily(
            coefficients["coef_a"].to_numpy(), coefficients["coef_b"].to_numpy()
        )

    def _usable(self, name: str, id_column: str) -> DataFrame:
        return (
            self.table(name)
            .filter(is_valid_vector(col("vec"), DIMENSION))
            .select(col(id_column).alias("id"), "vec")
        )

    def _parameters(self, name: str) -> pa.Table:
        arrow_table = self.table(name).limit(MAX_PARAMETER_ROWS + 1).toArrow()
        if len(arrow_table) > MAX_PARAMETER_ROWS:
            raise ValueError(f"{name} has more than {MAX_PARAMETER_ROWS} rows.")
        return arrow_table.sort_by(arrow_table.column_names[0])
