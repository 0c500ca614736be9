"""Tests for versioned outputs, stored tables, text files and scratch space."""

from pathlib import Path
from types import SimpleNamespace
from urllib.parse import urlparse

import pytest

from nearkin import workspace
from nearkin.sources import versions
from nearkin.sources.lines import read_lines
from nearkin.sources.sorted_text import read_sorted, write_sorted
from nearkin.sources.stored_tables import AppendTable, KeyedTable
from tests.compare import create_dataframe, collect_rows

ENTRY_SCHEMA = "key int, value string"


@pytest.fixture
def small_splits(spark):
    session = spark.newSession()
    session.conf.set("spark.sql.files.maxPartitionBytes", 1000)
    session.conf.set("spark.sql.files.openCostInBytes", 1)
    return session


def test_rerun_replaces_output_and_failed_run_preserves_it(spark, tmp_path):
    output_dir = str(tmp_path)
    (tmp_path / "notes.txt").write_text("kept")
    with pytest.raises(FileNotFoundError):
        versions.get_current_version_path(spark, output_dir)
    versions.publish_table(spark.range(5), output_dir)
    with pytest.raises(InterruptedError), versions.new_version(
        spark, output_dir
    ) as path:
        spark.range(1).write.parquet(path)
        raise InterruptedError
    assert (
        spark.read.parquet(versions.get_current_version_path(spark, output_dir)).count()
        == 5
    )
    versions.publish_table(spark.range(2), output_dir)
    assert (
        spark.read.parquet(versions.get_current_version_path(spark, output_dir)).count()
        == 2
    )
    assert (tmp_path / "notes.txt").read_text() == "kept"


def test_append_table_skips_replayed_batches_and_compacts_infrequently(spark, tmp_path):
    table = AppendTable(spark, str(tmp_path), ENTRY_SCHEMA, fan_in=3)
    assert collect_rows(table.read()) == []
    for batch_no in (0, 1, 1, *range(2, 14), 2):
        table.append(create_dataframe(spark, ENTRY_SCHEMA, [(batch_no, "x")]), batch_no)
    assert sorted(collect_rows(table.read())) == [
        (batch_no, "x") for batch_no in range(14)
    ]
    assert collect_rows(table.read_batch(4)) == [(4, "x")]
    assert [
        version[:2] for version in versions.list_live_versions(spark, str(tmp_path))
    ] == [(8, 2), (11, 1), (12, 0), (13, 0)]


def test_key_lookup_is_pushed_down_to_scan(spark, tmp_path):
    table = KeyedTable(spark, str(tmp_path), ENTRY_SCHEMA, ["key"])
    table.merge(
        create_dataframe(spark, ENTRY_SCHEMA, [(key, "x") for key in range(1000)])
    )
    result_df = table.read(
        keys_of=create_dataframe(spark, "key bigint", [(7,), (7,), (5000,)])
    )
    assert collect_rows(result_df) == [(7, "x")]
    assert "In(_part" in result_df._jdf.queryExecution().executedPlan().toString()


def test_keyed_table_preserves_upserts_and_deletes_across_compactions(spark, tmp_path):
    table, expected = (
        KeyedTable(spark, str(tmp_path), ENTRY_SCHEMA, ["key"], fan_in=2),
        {},
    )
    for step in range(8):
        changes = [
            (key, None if key == 2 else f"v{step}", (key + step) % 3 == 0)
            for key in range(step % 4, step + 2)
        ]
        table.merge(
            create_dataframe(spark, f"{ENTRY_SCHEMA}, is_deleted boolean", changes),
            step,
        )
        table.merge(create_dataframe(spark, ENTRY_SCHEMA, [(0, "replayed")]), step)
        expected = {
            **expected,
            **{key: (value, is_deleted) for key, value, is_deleted in changes},
        }
        active_rows = [
            (key, value)
            for key, (value, is_deleted) in expected.items()
            if not is_deleted
        ]
        assert sorted(collect_rows(table.read())) == sorted(active_rows)
        assert len(versions.list_live_versions(spark, str(tmp_path))) <= 3


def test_sorted_output_is_ordered_by_file_name_and_round_trips(small_splits, tmp_path):
    rows = [(i * 7919 % 1000 - 500, i % 11, i / 7 * 1e-4) for i in range(1000)] + [
        (3, 3, 3.0)
    ] * 1000
    source_df = workspace.materialize(
        create_dataframe(
            small_splits, "a bigint, b bigint, value double", rows
        ).repartition(8)
    )
    write_sorted(source_df, str(tmp_path / "out"))
    lines_per_file = [
        path.read_text().splitlines()
        for path in sorted((tmp_path / "out").glob("part-*"))
    ]
    assert [
        tuple(map(float, line.split(","))) for lines in lines_per_file for line in lines
    ] == sorted(rows)
    assert max(map(len, lines_per_file)) < 1000
    reloaded_df = read_sorted(small_splits, str(tmp_path / "out"), source_df.schema)
    assert sorted(collect_rows(reloaded_df)) == [
        (i, *row) for i, row in enumerate(sorted(rows))
    ]


def test_line_ids_preserve_file_order_across_splits(small_splits, tmp_path):
    content = {
        "a.txt": [f"a{n}" for n in range(40)],
        "b.txt": ["", *(f"b{n}" for n in range(900))],
        "c.txt": ["c"],
    }
    for name, lines in content.items():
        (tmp_path / name).write_bytes("\r\n".join(lines).encode())
    global_id_rows = collect_rows(
        read_lines(small_splits, str(tmp_path), numbered="overall"),
        "line_id",
        "line_text",
    )
    expected_lines = [line for lines in content.values() for line in lines]
    assert sorted(global_id_rows) == list(enumerate(expected_lines))
    monotonic_id_rows = collect_rows(
        read_lines(small_splits, str(tmp_path)), "file_name", "line_id", "line_text"
    )
    assert [text for _, _, text in sorted(monotonic_id_rows)] == expected_lines
    per_file_id_rows = collect_rows(
        read_lines(small_splits, str(tmp_path), numbered="per_file"),
        "file_name",
        "line_id",
        "line_text",
    )
    assert [row[1:] for row in sorted(per_file_id_rows)] == [
        row for lines in content.values() for row in enumerate(lines, 1)
    ]


def test_scratch_tables_use_checkpoint_dir_and_are_deleted_on_scope_exit(spark):
    def get_first_file(df) -> Path:
        return Path(urlparse(df.inputFiles()[0]).path)

    unscoped_file = get_first_file(workspace.materialize(spark.range(3)))
    with workspace.scratch_scope(spark):
        scoped_files = [
            get_first_file(df)
            for df in workspace.materialize_all(spark.range(1), spark.range(2))
        ]
        assert all(path.exists() for path in scoped_files)
    assert not any(path.exists() for path in scoped_files)
    assert unscoped_file.exists() and unscoped_file.is_relative_to(
        spark.conf.get("spark.checkpoint.dir")
    )


def test_cluster_session_requires_checkpoint_dir():
    cluster_session = SimpleNamespace(
        conf={},
        sparkContext=SimpleNamespace(master="yarn", getCheckpointDir=lambda: None),
    )
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        workspace.get_shared_folder(cluster_session)
