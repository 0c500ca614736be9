"""Read text files or a Parquet archive into a DataFrame of lines (``line_id``, ``file_name``, ``line_text``)."""

from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, monotonically_increasing_id

from nearkin.workspace import materialize

LINE_COLUMNS = ["line_id", "file_name", "line_text"]
REJECTED_LINE_COLUMNS = ["line_id", "file_name", "reason", "line_text"]
ARCHIVE_SCHEMA = "line_id bigint, file_kind string, file_name string, line_text string"


@dataclass(frozen=True)
class ParsedLines:
    """Parse result: typed ``rows`` from the valid lines, and the ``rejected`` lines with their ``reason``."""

    rows: DataFrame
    rejected: DataFrame


def read_lines(
    spark: SparkSession,
    path: str,
    file_kind: str | None = None,
    numbered: str | None = None,
) -> DataFrame:
    """Read the lines of the text files under ``path``. ``line_id`` increases monotonically within a file.

    At the cost of an extra pass, ``numbered`` sets ``line_id`` to the 1-based line number within each file
    ('per_file') or the 0-based position across all files in name order ('overall').

    A path ending in ``.parquet`` is read as an archive of text files, with one row per line and existing
    line ids. If it contains several file types, use ``file_kind`` to filter to one.
    """
    if path.rstrip("/").endswith(".parquet"):
        archive = (
            spark.read.schema(ARCHIVE_SCHEMA).parquet(path).fillna({"file_name": path})
        )
        return (
            archive
            if file_kind is None
            else archive.filter(col("file_kind") == file_kind)
        ).select(*LINE_COLUMNS)
    lines = spark.read.text(path).withColumns(
        {"line_text": col("value"), "file_name": col("_metadata.file_path")}
    )
    if numbered == "per_file":
        return _number_lines_per_file(lines).select(*LINE_COLUMNS)
    if numbered == "overall":
        return number_in_file_order(lines.drop("value"), "line_id").select(
            *LINE_COLUMNS
        )
    return lines.withColumn("line_id", monotonically_increasing_id()).select(
        *LINE_COLUMNS
    )


def _number_lines_per_file(lines: DataFrame) -> DataFrame:
    """Number lines locally within each input split, then offset them by the line count of the file's earlier splits."""
    offset = col("_metadata.file_block_start")
    monotonic_id = monotonically_increasing_id()
    lines_with_ids = materialize(
        lines.select(
            "file_name", "line_text", offset.alias("offset"), monotonic_id.alias("tick")
        )
    )
    splits = lines_with_ids.groupBy("file_name", "offset").agg(
        F.max("tick").alias("last_tick"), F.count("*").alias("n_lines")
    )
    splits = splits.withColumn(
        "last_line",
        F.sum("n_lines").over(Window.partitionBy("file_name").orderBy("offset")),
    )
    return lines_with_ids.join(splits, ["file_name", "offset"]).withColumn(
        "line_id", expr("last_line - last_tick + tick")
    )


def number_in_file_order(scan: DataFrame, output_column: str) -> DataFrame:
    """Number the rows of a file scan from 0, ordered by file name and then by position in the file.

    Rows are numbered locally within each input split. One row per split is collected to the driver to compute offsets.
    """
    split_columns = {
        "_file": col("_metadata.file_path"),
        "_offset": col("_metadata.file_block_start"),
    }
    rows_with_ids = materialize(
        scan.withColumns({**split_columns, "_tick": monotonically_increasing_id()})
    )
    id_offsets, position = [], 0
    for file_path, block_start, first_id, count in sorted(
        rows_with_ids.groupBy(*split_columns)
        .agg(F.min("_tick"), F.count("*"))
        .collect()
    ):
        id_offsets.append(
            {"_file": file_path, "_offset": block_start, "_shift": position - first_id}
        )
        position += count
    schema = pa.schema(
        {"_file": pa.string(), "_offset": pa.int64(), "_shift": pa.int64()}
    )
    rows_with_offsets = rows_with_ids.join(
        scan.sparkSession.createDataFrame(pa.Table.from_pylist(id_offsets, schema)),
        list(split_columns),
    )
    return rows_with_offsets.select(
        (col("_tick") + col("_shift")).alias(output_column), *scan.columns
    )
