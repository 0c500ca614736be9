"""Read and write the job output format: headerless CSV, globally sorted across the files of a directory."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import spark_partition_id
from pyspark.sql.types import StructType

from nearkin.sources.lines import number_in_file_order
from nearkin.workspace import get_shuffle_partition_count

# Part file numbers are padded to five digits, so more files than this would not sort correctly by name.
MAX_FILES = 100_000


def write_sorted(df: DataFrame, path: str) -> DataFrame:
    """Write a materialized DataFrame, sorted ascending by all columns in file name order, and read it back."""
    # Use the source partition ID as a tiebreaker so that heavily duplicated rows can span several files.
    tagged_df = df.withColumn("_source", spark_partition_id())
    partitioned_df = tagged_df.repartitionByRange(
        min(get_shuffle_partition_count(df), MAX_FILES), *tagged_df.columns
    )
    partitioned_df.drop("_source").sortWithinPartitions(*df.columns).write.csv(path)
    return _scan(df.sparkSession, path, df.schema)


def read_sorted(spark: SparkSession, path: str, schema: StructType | str) -> DataFrame:
    """Read a sorted CSV directory, adding a zero-based ``line_no`` that runs across all files."""
    return number_in_file_order(_scan(spark, path, schema), "line_no")


def _scan(spark: SparkSession, path: str, schema: StructType | str) -> DataFrame:
    return spark.read.csv(path, schema=schema, mode="FAILFAST")
