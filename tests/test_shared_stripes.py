"""Tests that large vector joins write each stripe once and share it across tiles without changing the result."""

import numpy as np
import pytest

from nearkin import limits
from nearkin.functions.vectors import unit_rows
from nearkin.operators.tiles import min_passing_score
from nearkin.operators.vector_join import query_join, self_join
from nearkin.plans import vectors
from tests.compare import create_dataframe, collect_rows

VECTOR_SCHEMA = "id bigint, vec array<double>"


def create_session(spark, max_replicated_rows: int):
    session = spark.newSession()
    session.conf.set(limits.VECTOR_TILE_ROWS.setting, 60)
    session.conf.set("spark.nearkin.copiedRows", max_replicated_rows)
    return session


def count_shuffled_rows(plan) -> int:
    metric = plan.metrics().get("shuffleRecordsWritten")
    children = plan.children()
    n_child_rows = sum(
        count_shuffled_rows(children.apply(i)) for i in range(children.size())
    )
    return n_child_rows + (metric.get().value() if metric.isDefined() else 0)


@pytest.mark.parametrize("with_itself", [False, True])
def test_rows_are_not_shuffled_once_per_tile(spark, monkeypatch, with_itself):
    monkeypatch.setattr("nearkin.operators.tiles.BUNDLE_ROWS", 16)
    session = create_session(spark, 0)
    session.conf.set("spark.sql.adaptive.enabled", False)
    matrix = np.random.default_rng(0).standard_normal((300, 20))
    matrix[:30], matrix[-3:] = matrix[30], 0
    df = create_dataframe(session, VECTOR_SCHEMA, enumerate(matrix.tolist()))
    matches = self_join(df, 0.5) if with_itself else query_join(df, df, 0.5)
    match_mask = unit_rows(matrix) @ unit_rows(matrix).T >= min_passing_score(0.5)
    expected = list(
        zip(*np.nonzero(np.triu(match_mask, 1) if with_itself else match_mask))
    )
    assert sorted(row[:2] for row in matches.collect()) == expected
    n_rows = len(matrix) * (1 if with_itself else 2)
    assert (
        0
        < count_shuffled_rows(matches._jdf.queryExecution().executedPlan())
        < 2.5 * n_rows
    )


def test_query_join_with_empty_side_returns_no_rows(spark):
    df = create_dataframe(
        create_session(spark, 0), VECTOR_SCHEMA, [(1, [1.0, 0.0]), (2, [1.0, 0.1])]
    )
    assert query_join(df, df.filter("id < 0"), 0.5).collect() == []
    assert query_join(df.filter("id < 0"), df, 0.5).collect() == []


@pytest.mark.parametrize(
    "query",
    [
        vectors.exact_query_catalog,
        vectors.exact_similar_words,
        vectors.dot_product_search,
        vectors.hamming_query_catalog,
        vectors.lsh_block_recall,
        vectors.lsh_query_recall,
    ],
)
def test_shared_and_replicated_tiles_return_same_rows(spark, odd_shop, pool, query):
    def run_query(max_replicated_rows: int) -> list[tuple]:
        result_df = query(create_session(spark, max_replicated_rows), odd_shop)
        return sorted(collect_rows(result_df, *result_df.columns))

    shared, replicated = pool.map(run_query, [0, limits.COPIED_ROWS.default])
    assert replicated and shared == [
        pytest.approx(row, abs=1e-12) for row in replicated
    ]
