"""Tests for a query-catalog join large enough to trigger cone prefiltering."""

import math
from dataclasses import replace

import numpy as np

from nearkin.functions.vectors import COSINE, unit_rows
from nearkin.operators.tiles import MIN_CONE_ROWS, min_passing_score
from nearkin.operators.vector_join import query_join
from tests.compare import create_dataframe, collect_rows
from tests.test_cones import N_ROWS, generate_pairs_with_cosines


def test_query_join_finds_all_matches_with_only_cone_prefilter(spark, monkeypatch):
    monkeypatch.setattr("nearkin.operators.tiles._tile_side", lambda *_: N_ROWS)
    queries, catalog = generate_pairs_with_cosines(0.5)
    queries[:40], catalog[-5:] = queries[40], 0
    input_dfs = [
        create_dataframe(
            spark, "id bigint, vec array<double>", enumerate(matrix.tolist())
        )
        for matrix in (queries, catalog)
    ]
    # This screen rejects every pair, so any match not handled by the cone prefilter would be lost.
    measure = replace(
        COSINE, screen=lambda left, right, threshold: (left, right, math.inf)
    )
    expected = list(
        zip(
            *np.nonzero(
                unit_rows(queries) @ unit_rows(catalog).T >= min_passing_score(0.5)
            )
        )
    )
    assert len(expected) > MIN_CONE_ROWS
    assert (
        sorted(collect_rows(query_join(*input_dfs, 0.5, measure), "id_a", "id_b"))
        == expected
    )
