"""Streaming readers for landing directories, and helpers to replay a table through one for a backfill."""

import math

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit
from pyspark.sql.streaming import DataStreamReader
from pyspark.sql.types import StructType

from nearkin.workspace import new_scratch_path, get_shuffle_partition_count

# By default, Spark ignores files that are more than a week older than the latest file.
MAX_FILE_AGE = "36500d"


def read_table_stream(
    spark: SparkSession,
    folder: str,
    schema: StructType | str,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Read the Parquet files arriving in ``folder`` as a stream."""
    return (
        _build_stream_reader(spark, max_files_per_trigger)
        .schema(schema)
        .parquet(folder)
    )


def read_line_stream(
    spark: SparkSession,
    folder: str,
    file_kind: str,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Stream the text files arriving in ``folder`` as ``file_kind``, ``file_name`` and ``line_text``."""
    lines_df = _build_stream_reader(spark, max_files_per_trigger).text(folder)
    return lines_df.select(lit(file_kind), "_metadata.file_path", "value").toDF(
        "file_kind", "file_name", "line_text"
    )


def replay_as_stream(df: DataFrame, n_batches: int = 3) -> DataFrame:
    """Replay all rows of ``df``, unchanged, as a stream of approximately ``n_batches`` micro-batches."""
    folder, files = _write_landing_files(df, n_batches)
    return read_table_stream(
        df.sparkSession, folder, df.schema, max(math.ceil(len(files) / n_batches), 1)
    )


def split_into_batches(df: DataFrame, n_batches: int = 3) -> list[DataFrame]:
    """Split all rows of ``df``, unchanged, into ``n_batches`` materialized batches."""
    _, files = _write_landing_files(df, n_batches)
    reader = df.sparkSession.read.schema(df.schema)
    return [
        reader.parquet(*files[i::n_batches]) if i < len(files) else df.limit(0)
        for i in range(n_batches)
    ]


def _write_landing_files(df: DataFrame, n_batches: int) -> tuple[str, list[str]]:
    folder = new_scratch_path(df.sparkSession, "landing")
    df.repartition(
        n_batches * math.ceil(get_shuffle_partition_count(df) / n_batches)
    ).write.parquet(folder)
    return folder, sorted(
        df.sparkSession.read.schema(df.schema).parquet(folder).inputFiles()
    )


def _build_stream_reader(
    spark: SparkSession, max_files_per_trigger: int | None
) -> DataStreamReader:
    reader = spark.readStream.option("maxFileAge", MAX_FILE_AGE)
    return (
        reader.option("maxFilesPerTrigger", max_files_per_trigger)
        if max_files_per_trigger
        else reader
    )
