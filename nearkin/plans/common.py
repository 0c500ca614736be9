"""Settings and helpers shared by the predefined queries."""

from pyspark.sql import SparkSession

from nearkin.workspace import new_scratch_path

SIMILARITY_THRESHOLD = 0.5
TOP_K = 10
SEED = 4

ITEM_PAIR_RENAMES = {"id_a": "item_a", "id_b": "item_b"}
QUERY_MATCH_RENAMES = {"id_a": "query_id", "id_b": "item_id"}


def resolve_output_path(spark: SparkSession, output: str | None) -> str:
    return output or new_scratch_path(spark, "output")
