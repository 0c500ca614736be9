"""End-to-end CLI tests that run commands on text files and check their output files and reports."""

import json
from collections import defaultdict
from pathlib import Path

import pytest

from nearkin.cli import QUERY_REGISTRY, main
from nearkin.plans import files_sql
from nearkin.plans.common import SEED
from nearkin.sources.shop import RATING_SCHEMA
from tests.compare import create_dataframe, collect_rows, run_sql
from tests.statements import REFERENCE_QUERIES


@pytest.fixture(scope="module")
def inputs(small_shop, tmp_path_factory) -> Path:
    """Write the sample dataset's raw line tables to text files and return their directory."""
    input_dir = tmp_path_factory.mktemp("files")
    lines_by_file = defaultdict(list)
    for name, line in collect_rows(
        run_sql(
            "SELECT file_name, line_text FROM rating_lines ORDER BY line_id", small_shop
        )
    ):
        lines_by_file[name].append(line)
    lines_by_file["words.txt"] = run_sql(
        "SELECT line_text FROM word_lines ORDER BY line_id", small_shop
    )[0].to_pylist()
    for name, lines in lines_by_file.items():
        (input_dir / name).parent.mkdir(exist_ok=True)
        (input_dir / name).write_text("\n".join(lines) + "\n", encoding="utf-8")
    return input_dir


@pytest.fixture
def run(spark, capsys):
    def run_command(*arguments) -> dict:
        main([str(argument) for argument in arguments])
        return json.loads(capsys.readouterr().out)

    return run_command


def read_text_values(directory: Path) -> list[float]:
    lines = [
        line
        for path in sorted(directory.glob("part-*"))
        for line in path.read_text().splitlines()
    ]
    return [float(field) for line in lines for field in line.split(",")]


def query_sorted_values(statement: str, data_dir: str) -> list[float]:
    return [
        value
        for row in sorted(collect_rows(run_sql(statement, data_dir)))
        for value in row
    ]


@pytest.mark.parametrize(
    ("options", "statement"),
    [
        (["--hashed"], files_sql.JACCARD_PRODUCT_PAIRS),
        (["--measure", "cosine"], files_sql.COSINE_PRODUCT_PAIRS),
        (
            ["--measure", "cosine", "--blocks", "80,5000,1"],
            files_sql.COSINE_PRODUCT_PAIRS,
        ),
    ],
    ids=["hashed_jaccard", "exact_cosine", "cosine_in_one_block"],
)
def test_similar_products(run, inputs, small_shop, tmp_path, options, statement):
    report = run(
        "similar-products",
        inputs / "full",
        tmp_path,
        "--truth",
        inputs / "truth",
        *options,
    )
    output_dir = Path(report.pop("output"))
    assert read_text_values(output_dir / "pairs") == query_sorted_values(
        statement, small_shop
    )
    predicted = set(collect_rows(run_sql(statement, small_shop), "item_a", "item_b"))
    ground_truth = set(
        collect_rows(
            run_sql(files_sql.GROUND_TRUTH_PAIRS, small_shop), "item_a", "item_b"
        )
    )
    assert (report["n_found"], report["tp"], report["fn"]) == (
        len(predicted),
        len(predicted & ground_truth),
        len(ground_truth - predicted),
    )
    assert report["pair_recall"] == len(predicted & ground_truth) / len(ground_truth)
    assert json.loads((output_dir / "report.json").read_text()) == report


def test_predict_ratings(run, inputs, small_shop, tmp_path):
    report = run(
        "predict-ratings",
        inputs / "full",
        inputs / "heldout",
        tmp_path,
        "--method",
        "user_cf",
    )
    expected = query_sorted_values(files_sql.USER_BASED_PREDICTIONS, small_shop)
    assert read_text_values(
        Path(report.pop("output")) / "predictions"
    ) == pytest.approx(expected, rel=0, abs=1e-9)
    rejection_counts = run_sql(
        f"SELECT reason, count(*) FROM ({files_sql.REJECTED_LINES}) GROUP BY ALL",
        small_shop,
    )
    assert report.pop("rejected_lines") == dict(collect_rows(rejection_counts))
    assert report == pytest.approx(
        run_sql(files_sql.USER_BASED_ERRORS, small_shop).to_pylist()[0]
    )


def test_similar_words_previews_first_rows(run, spark, inputs, small_shop, tmp_path):
    expected_rows = sorted(
        collect_rows(QUERY_REGISTRY["similar_words"](spark, small_shop))
    )[:20]
    report = run("similar-words", inputs / "words.txt", tmp_path, "--seed", SEED)
    assert report["preview"] == [
        f"{word} --> {similar}" for _, word, _, similar in expected_rows
    ]


def test_similar_words_with_single_block_returns_exact_neighbours(
    run, inputs, small_shop, tmp_path
):
    expected_rows = sorted(
        collect_rows(run_sql(files_sql.EXACT_LATER_WORDS, small_shop))
    )[:20]
    report = run(
        "similar-words", inputs / "words.txt", tmp_path, "--blocks", "100,5000,1"
    )
    assert report["preview"] == [
        f"{word} --> {similar}" for _, word, _, similar in expected_rows
    ]


def test_embedding_dimension_is_inferred_from_file(run, tmp_path):
    # Synthetic data mixing valid and deliberately malformed lines.
    lines = [
        "sun" + " 1" * 50,
        "short 1 2",
        "bare",
        "moon" + " -1" * 50,
        "star" + " 2" * 50,
        "bad" + " x" * 50,
    ]
    (tmp_path / "words.txt").write_text("\n".join(lines))
    assert run("similar-words", tmp_path / "words.txt", tmp_path / "out")[
        "preview"
    ] == ["sun --> star"]
    report = run("validate-embeddings", tmp_path / "words.txt", tmp_path / "out")
    assert (report["vector_length"], report["rejected_lines"]) == (
        50,
        {"bad_number": 1, "no_values": 1, "wrong_length": 1},
    )


def test_string_user_ids_work_directly_and_after_indexing(run, spark, tmp_path):
    # Synthetic user names.
    lines = [
        "7,1,5",
        "007,1,4",
        "007,2",
        '"Zoë ,1,3,"a, b"',
        '"Zoë ,2,x',
        "NULL,2,1",
        ",1,1",
        "Zoë,x,1",
    ]
    (tmp_path / "named.csv").write_text(
        "\n".join(["who,what,stars", *lines]), encoding="utf-8"
    )
    report = run("number-users", tmp_path / "named.csv", tmp_path / "numbered")
    assert report["rejected_lines"] == {"bad_item": 1, "bad_user": 1, "header": 1}
    user_index = dict(collect_rows(spark.read.parquet(f"{report['output']}/users")))
    assert user_index == {'"Zoë ': 0, "007": 1, "7": 2, "NULL": 3}
    part_files = [
        path.read_text().splitlines()
        for path in Path(report["output"]).glob("full/part-*")
    ]
    assert {file[0] for file in part_files} == {"user,item,rating"} and any(
        '0,1,3,"a, b"' in file for file in part_files
    )
    for source_args in (
        [tmp_path / "named.csv", "--text-users", "--hashed"],
        [f"{report['output']}/full"],
    ):
        pairs_dir = (
            Path(
                run(
                    "similar-products",
                    source_args[0],
                    tmp_path / "pairs",
                    *source_args[1:],
                )["output"]
            )
            / "pairs"
        )
        assert read_text_values(pairs_dir) == [1, 2, 0.5]


def test_loaded_and_rejected_counts_reconcile_with_input(run, spark, inputs, tmp_path):
    def count_input_lines(*patterns: str) -> int:
        return sum(
            path.read_bytes().count(b"\n")
            for pattern in patterns
            for path in inputs.glob(pattern)
        )

    def count_processed_lines(report: dict, table: str, weight_expr: str = "1") -> int:
        n_loaded = (
            spark.read.parquet(f"{report['output']}/{table}")
            .selectExpr(f"sum({weight_expr})")
            .first()[0]
        )
        return n_loaded + sum(report["rejected_lines"].values())

    rating_dirs = inputs / "full", inputs / "heldout"
    assert count_processed_lines(
        run("load-ratings", *rating_dirs, tmp_path), "ratings"
    ) == count_input_lines("full/*", "heldout/*")
    assert count_processed_lines(
        run("load-truth", inputs / "truth", tmp_path), "pairs", "n_lines"
    ) == count_input_lines("truth/*")
    assert count_processed_lines(
        run("load-embeddings", inputs / "words.txt", tmp_path), "vectors"
    ) == count_input_lines("words.txt")
    assert (
        count_processed_lines(
            run("validate-ratings", *rating_dirs, tmp_path), "counts", "-n_lines"
        )
        == 0
    )


def test_ingest_processes_only_new_files(run, tmp_path):
    directories = [tmp_path / name for name in ("full", "heldout", "tables")]
    for directory in directories:
        directory.mkdir()
    (tmp_path / "full/monday.csv").write_text("user,item,rating\n1,2,3\n1,3,4\n")
    assert run("ingest-ratings", *directories)["n_loaded"] == 2
    (tmp_path / "heldout/tuesday.csv").write_text("user,item,rating\n1,2,3\n")
    report = run("ingest-ratings", *directories)
    assert (report["n_loaded"], report["n_rejected"]) == (3, 2)


def test_query_writes_result_and_side_outputs(run, spark, small_shop, tmp_path):
    assert set(REFERENCE_QUERIES) <= set(QUERY_REGISTRY.values())
    report = run("query", "dense_index", small_shop, tmp_path)
    assert (
        spark.read.parquet(f"{report['output']}/result").count() == report["n_rows"] > 0
    )
    assert list(Path(report["output"]).glob("stored/*/users/*.parquet"))


def test_follow_ratings_updates_table_incrementally(run, spark, tmp_path):
    def append_and_refresh(user: int) -> int:
        create_dataframe(spark, RATING_SCHEMA, [(user, 9, 4.0, None)]).write.parquet(
            str(tmp_path / "landing"), mode="append"
        )
        return run(
            "follow-ratings",
            tmp_path / "landing",
            tmp_path / "means",
            "--table",
            "means",
        )["n_rows"]

    assert [append_and_refresh(1), append_and_refresh(2), append_and_refresh(2)] == [
        2,
        3,
        3,
    ]
