"""Scratch space on shared storage for intermediate results that must survive executor loss."""

import math
import tempfile
import threading
import uuid
from collections.abc import Callable, Iterator
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from contextvars import ContextVar, copy_context
from functools import partial, reduce

from pyspark import inheritable_thread_target
from pyspark.sql import Column, DataFrame, SparkSession

from nearkin import limits

# Scratch tables are read only by the run that wrote them, so they need no _SUCCESS marker.
SUCCESS_MARKER_KEY = "mapreduce.fileoutputcommitter.marksuccessfuljobs"

# Without this setting, shuffle files stay on disk until the JVM garbage-collects their query plan.
SHUFFLE_CLEANUP_KEY = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"

_cleanups: dict[SparkSession, list[str]] = {}
_run_folders: dict[tuple[str, str], str] = {}
_lock = threading.Lock()
_scope_folder: ContextVar[str | None] = ContextVar("scope_folder", default=None)


def resolve_hadoop_path(spark: SparkSession, path: str):
    """Return the Hadoop ``FileSystem`` and ``Path`` for ``path``."""
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def _is_local(spark: SparkSession) -> bool:
    """Return whether Spark is in local mode, where any directory can serve as shared storage."""
    return spark.sparkContext.master.partition("[")[0] == "local"


def get_shared_folder(spark: SparkSession) -> str:
    """The folder named by ``spark.checkpoint.dir``. A local session without it uses Spark's own scratch folder."""
    folder = (
        spark.conf.get("spark.checkpoint.dir", None)
        or spark.sparkContext.getCheckpointDir()
    )
    if folder:
        return folder
    if _is_local(spark):
        return spark.conf.get("spark.local.dir", tempfile.gettempdir()).split(",")[0]
    raise RuntimeError(
        "Set spark.checkpoint.dir to a folder that every executor can reach."
    )


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path in this application's scratch directory, which is deleted on exit."""
    root = get_shared_folder(spark)
    run_key = (spark.sparkContext.applicationId, root)
    with _lock:
        if run_key not in _run_folders:
            fs, folder = resolve_hadoop_path(
                spark, f"{root}/nearkin-{uuid.uuid4().hex}"
            )
            fs.mkdirs(folder)
            fs.deleteOnExit(folder)
            _run_folders[run_key] = folder.toString()
    return f"{_scope_folder.get() or _run_folders[run_key]}/{prefix}-{uuid.uuid4().hex[:12]}"


@contextmanager
def scratch_scope(spark: SparkSession) -> Iterator[None]:
    """Delete the scratch tables created in the block on exit, to limit disk usage in long-running applications.

    DataFrames built inside the block must not be used after it exits.
    """
    fs, folder = resolve_hadoop_path(spark, new_scratch_path(spark, "scope"))
    fs.mkdirs(folder)
    token = _scope_folder.set(folder.toString())
    try:
        yield
    finally:
        _scope_folder.reset(token)
        fs.delete(folder, True)


@contextmanager
def _shuffle_cleanup_enabled(spark: SparkSession) -> Iterator[None]:
    """Enable shuffle file cleanup on query completion. The last thread to exit restores the original setting."""
    with _lock:
        _cleanups.setdefault(spark, []).append(spark.conf.get(SHUFFLE_CLEANUP_KEY))
        spark.conf.set(SHUFFLE_CLEANUP_KEY, True)
    try:
        yield
    finally:
        with _lock:
            spark.conf.set(SHUFFLE_CLEANUP_KEY, _cleanups[spark].pop())
            if not _cleanups[spark]:
                del _cleanups[spark]


def materialize(frame: DataFrame, spark: SparkSession | None = None) -> DataFrame:
    """Write ``frame`` to a scratch table and read it back, using the ``spark`` session if given.

    This truncates the lineage, survives executor loss and gives Spark accurate size statistics,
    so that it broadcasts only results that are known to be small. Upstream shuffle files are
    cleaned up immediately to free disk space.
    """
    spark = spark or frame.sparkSession
    return _materialize_to_parquet(frame, spark, new_scratch_path(spark, "table"))


def only_result(spark: SparkSession, step: Callable[[], DataFrame]) -> DataFrame:
    """Materialize the result of ``step`` and delete its intermediate scratch tables."""
    path = new_scratch_path(spark, "table")
    with scratch_scope(spark):
        return _materialize_to_parquet(step(), spark, path)


def _materialize_to_parquet(
    frame: DataFrame, spark: SparkSession, path: str
) -> DataFrame:
    with _shuffle_cleanup_enabled(frame.sparkSession):
        frame.write.option(SUCCESS_MARKER_KEY, False).parquet(path)
    return spark.read.schema(frame.schema).parquet(path)


def get_shuffle_partition_count(frame: DataFrame) -> int:
    """Return the shuffle partition count, at least the default parallelism. If unset in local mode, use the core count."""
    spark = frame.sparkSession
    config_key = "spark.sql.shuffle.partitions"
    n_partitions = (
        spark.conf.get(config_key, "1")
        if _is_local(spark)
        else spark.conf.get(config_key)
    )
    return max(int(n_partitions), spark.sparkContext.defaultParallelism)


def repartition_for_compute(frame: DataFrame, *keys: str | Column) -> DataFrame:
    """Repartition by ``keys`` at full parallelism before a step that is compute-heavy relative to its input size.

    Adaptive query execution sizes partitions by bytes and would otherwise coalesce them.
    """
    return frame.repartition(get_shuffle_partition_count(frame), *keys)


def run_concurrently(*steps: Callable, limit: int | None = None) -> list:
    """Run independent steps concurrently, at most ``limit`` at a time, so that their Spark jobs use idle cores."""
    inherit_thread_properties = inheritable_thread_target(SparkSession.active())
    with ThreadPoolExecutor(limit or len(steps)) as pool:
        futures = [
            pool.submit(copy_context().run, inherit_thread_properties(step))
            for step in steps
        ]
        return [future.result() for future in futures]


def materialize_all(*frames: DataFrame) -> list[DataFrame]:
    """Materialize independent DataFrames concurrently."""
    return run_concurrently(*[partial(materialize, frame) for frame in frames])


def materialize_in_rounds(
    frame: DataFrame, shuffle_bytes: float, build_chunk: Callable[[int, int], DataFrame]
) -> DataFrame:
    """Union ``build_chunk(i, n_rounds)`` over all rounds, for work on ``frame`` that shuffles ``shuffle_bytes``.

    Each chunk is materialized before the next starts, so only one round's shuffle files are on disk at a time.
    """
    bytes_per_round = (
        limits.ROUND_BYTES.of(frame)
        * frame.sparkSession.sparkContext.defaultParallelism
    )
    n_rounds = math.ceil(shuffle_bytes / bytes_per_round)
    if n_rounds <= 1:
        return build_chunk(0, 1)
    return reduce(
        DataFrame.union,
        [materialize(build_chunk(i, n_rounds)) for i in range(n_rounds)],
    )
