"""Versioned outputs that are replaced atomically on each run.

Each run writes a new subdirectory such as ``v0000000002-full-1a2b3c4d`` and adds a commit marker as
its final step. Readers see only committed versions, so partial output is never visible and the previous
version stays readable. Nothing is renamed or deleted, which also makes this safe on object stores.
Concurrent writers to the same directory are not supported.
"""

import json
import uuid
from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession

from nearkin.workspace import resolve_hadoop_path

COMMIT_MARKER = "_COMMITTED"


class Version(NamedTuple):
    """A full snapshot (``tier`` is None), or a table layer that supersedes earlier layers of lower tiers."""

    number: int
    tier: int | None
    path: str


def list_committed_versions(
    spark: SparkSession, folder: str, number: int | None = None
) -> list[Version]:
    """List the committed versions in ``folder``, oldest first, optionally filtered to version ``number``."""
    prefix = "v*" if number is None else f"v{number:010d}"
    fs, pattern = resolve_hadoop_path(spark, f"{folder}/{prefix}-*-*/{COMMIT_MARKER}")
    versions_by_number = {}
    for status in fs.globStatus(pattern) or []:
        path = status.getPath().getParent().toString()
        digits, kind, _ = path.rsplit("/v", 1)[1].split("-")
        versions_by_number.setdefault(
            int(digits),
            Version(
                int(digits),
                None if kind == "full" else int(kind.removeprefix("tier")),
                path,
            ),
        )
    return sorted(versions_by_number.values())


def get_current_version_path(spark: SparkSession, folder: str) -> str:
    """Return the path of the latest committed version."""
    versions = list_committed_versions(spark, folder)
    if not versions:
        raise FileNotFoundError(f"{folder} holds no committed output.")
    return versions[-1].path


def list_live_versions(spark: SparkSession, folder: str) -> list[Version]:
    """List the versions that have not been superseded. Data files of superseded versions can be deleted."""
    live_versions = []
    for version in list_committed_versions(spark, folder):
        live_versions = [
            *(
                earlier
                for earlier in live_versions
                if version.tier is not None and earlier.tier >= version.tier
            ),
            version,
        ]
    return live_versions


def get_next_version_number(spark: SparkSession, folder: str) -> int:
    return (
        max(
            (version.number for version in list_committed_versions(spark, folder)),
            default=-1,
        )
        + 1
    )


@contextmanager
def new_version(
    spark: SparkSession, folder: str, number: int | None = None, tier: int | None = None
) -> Iterator[str]:
    """Yield a unique output path and commit it if the block exits without an error."""
    number = get_next_version_number(spark, folder) if number is None else number
    kind = "full" if tier is None else f"tier{tier}"
    path = f"{folder}/v{number:010d}-{kind}-{uuid.uuid4().hex[:8]}"
    yield path
    _write_small_file(spark, f"{path}/{COMMIT_MARKER}", "")


def publish_table(
    df: DataFrame, folder: str, partition_by: Sequence[str] = ()
) -> DataFrame:
    """Commit ``df`` as the current version of the table in ``folder`` and read it back."""
    with new_version(df.sparkSession, folder) as path:
        return write_table(df, path, partition_by)


def write_table(
    df: DataFrame, path: str, partition_by: Sequence[str] = ()
) -> DataFrame:
    """Write ``df`` as Parquet and read it back. ``path`` must not already exist."""
    df.write.parquet(path, partitionBy=list(partition_by))
    return df.sparkSession.read.schema(df.schema).parquet(path).select(*df.columns)


def write_report(spark: SparkSession, path: str, report: dict) -> None:
    """Write a job's metrics to ``report.json`` under ``path``."""
    _write_small_file(
        spark,
        f"{path}/report.json",
        json.dumps(report, indent=2, ensure_ascii=False) + "\n",
    )


def _write_small_file(spark: SparkSession, path: str, text: str) -> None:
    fs, hadoop_path = resolve_hadoop_path(spark, path)
    stream = fs.create(hadoop_path, False)
    try:
        stream.write(text.encode())
    finally:
        stream.close()
