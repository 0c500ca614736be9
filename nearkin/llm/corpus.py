"""Corpus table access, document keys, and scratch tables for multi-pass operators."""

import os
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, lit, xxhash64

from nearkin.workspace import new_scratch_path, scratch_scope

# Composite key that identifies and orders documents, even when ids are null or duplicated.
DOC_KEY = ["rank_id", "variant"]
DOC_KEY_SCHEMA = "rank_id bigint, variant bigint"

SHUFFLE_CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


@dataclass(frozen=True)
class Corpus:
    """A folder of named Parquet tables.

    - ``documents``: doc_id, text, lang, source, n_chars
    - ``labels``: doc_id, quality (0 or 1)
    - ``benchmark``: item_id, text
    - ``pages``: page_id, url
    - ``embeddings``: vec_id, embedding
    - ``conversations``: conv_id, turn, role, text
    """

    spark: SparkSession
    folder: str

    def table(self, name: str) -> DataFrame:
        return self.spark.read.parquet(f"{self.folder}/{name}.parquet")


def doc_key_columns() -> list[Column]:
    """Return the ``DOC_KEY`` columns. Rows with the same id and text share a key; null ids sort last."""
    doc_id = col("doc_id").cast("bigint")
    return [
        coalesce(doc_id, lit(2**63 - 1)).alias("rank_id"),
        xxhash64(doc_id.isNull(), doc_id, col("text").cast("string")).alias("variant"),
    ]


def text_bytes(text: Column | str = "text") -> Column:
    """Cast a text column to UTF-8 bytes, treating null as empty."""
    column = col(text) if isinstance(text, str) else text
    return coalesce(column.cast("string"), lit("")).cast("binary")


def store(df: DataFrame) -> DataFrame:
    """Materialise ``df`` as a scratch table on shared storage and read it back.

    Shuffle files from a completed pass are never reused, so Spark is configured to delete them immediately.
    An operator's peak disk usage is then that of its largest pass rather than the sum of all passes.
    """
    return _write(df, new_scratch_path(df.sparkSession, "table"))


def store_and_clean_up(
    spark: SparkSession, build_df: Callable[[], DataFrame]
) -> DataFrame:
    """Materialise the result of ``build_df`` as ``store`` does, then delete its intermediate scratch tables."""
    path = new_scratch_path(spark, "table")
    with scratch_scope(spark):
        return _write(build_df(), path)


def _write(df: DataFrame, path: str) -> DataFrame:
    spark = df.sparkSession
    previous_setting = spark.conf.get(SHUFFLE_CLEANUP)
    spark.conf.set(SHUFFLE_CLEANUP, True)
    try:
        df.select("*").write.parquet(path, compression="zstd")
    finally:
        spark.conf.set(SHUFFLE_CLEANUP, previous_setting)
    return spark.read.schema(df.schema).parquet(path)


def resolve_tokenizer_path(name: str, folder: str | None = None) -> str:
    """Return the path of a vocabulary file in ``folder``, which defaults to the TOKENIZER_DIR environment variable."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)
