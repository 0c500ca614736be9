"""Tests that materializing work in steps preserves the result and cleans up shuffle and intermediate files."""

import time
from pathlib import Path
from urllib.parse import urlparse

import numpy as np
from nearkin.workspace import SHUFFLE_CLEANUP_KEY, materialize, only_result
from tests.compare import collect_rows


def list_shuffle_files(spark) -> set[Path]:
    local_dirs = (
        spark.sparkContext._jsc.sc()
        .env()
        .blockManager()
        .diskBlockManager()
        .localDirsString()
    )
    return {
        path
        for local_dir in local_dirs
        for path in Path(local_dir).glob("*/shuffle_*.data")
    }


def test_materialize_removes_shuffle_files_and_restores_config(spark):
    existing_files = list_shuffle_files(spark)
    materialized_df = materialize(spark.range(1000).repartition(3, "id"))
    deadline = time.monotonic() + 5
    while list_shuffle_files(spark) - existing_files and time.monotonic() < deadline:
        time.sleep(0.05)
    assert not list_shuffle_files(spark) - existing_files
    assert (
        materialized_df.count() == 1000
        and spark.conf.get(SHUFFLE_CLEANUP_KEY) == "false"
    )


def test_only_result_removes_intermediate_files(spark):
    intermediate_files = []

    def run_step():
        intermediate_df = materialize(spark.range(10))
        intermediate_files.extend(
            Path(urlparse(uri).path) for uri in intermediate_df.inputFiles()
        )
        assert intermediate_files and all(path.exists() for path in intermediate_files)
        return intermediate_df.filter("id < 2")

    assert sorted(collect_rows(only_result(spark, run_step))) == [(0,), (1,)]
    assert not any(path.exists() for path in intermediate_files)
