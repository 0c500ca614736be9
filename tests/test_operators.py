"""Tests for the distributed operators on small inputs, checked against brute-force results."""

import itertools
import math
import re
from collections import Counter
from fractions import Fraction
from random import Random

import numpy as np
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from nearkin.functions import bits
from nearkin.functions.overlap import BINARY_COSINE, JACCARD
from nearkin.functions.vectors import EUCLIDEAN_SIMILARITY, VectorMeasure, unit_rows
from nearkin.operators import vector_join
from nearkin.operators.components import connected_components
from nearkin.operators.joins import (
    find_skewed_keys,
    skew_aware_join,
    salt_skewed_keys,
    tiled_join,
)
from nearkin.operators.pairs import PAIR_COLUMNS, canonicalize_pairs, symmetrize_pairs
from nearkin.operators.ranking import add_group_row_index, add_row_index, top_k
from nearkin.operators.set_join import (
    find_top_k_similar_sets,
    count_similar_pairs,
    similar_sets,
)
from nearkin.operators.sets import Sets
from nearkin.operators.tiles import build_grid_tiling
from tests.compare import create_dataframe, collect_rows

VECTOR_SCHEMA = "id bigint, vec array<double>"


def get_final_plan(df) -> str:
    df.collect()
    return (
        df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .split("== Initial Plan ==")[0]
    )


def test_skew_aware_join_enables_aqe_skew_handling_between_aggregations(spark):
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", -1)
    session.conf.set(
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes", "20k"
    )
    session.conf.set("spark.sql.adaptive.advisoryPartitionSizeInBytes", "10k")
    session.conf.set("spark.sql.shuffle.partitions", 40)
    facts = session.range(0, 90_000, numPartitions=6).selectExpr(
        "if(id % 3 = 0, 0, id) AS key", "xxhash64(id) AS load"
    )
    key_counts = facts.groupBy("key").count()
    assert "skew=true" not in get_final_plan(
        facts.join(key_counts, "key").groupBy("key").max("load", "count")
    )
    assert "skew=true" in get_final_plan(
        skew_aware_join(facts, key_counts, "key").groupBy("key").max("load", "count")
    )


def test_skew_aware_join_matches_int_and_bigint_keys(spark):
    facts = create_dataframe(spark, "key int", [(1,), (None,)])
    names = create_dataframe(spark, "key bigint, name string", [(1, "a")])
    assert collect_rows(skew_aware_join(facts, names, "key")) == [(1, "a")]


def test_tiled_join_matches_inner_join_and_bounds_tile_size(tight_spark):
    left = tight_spark.range(300).selectExpr(
        "if(id % 3 = 0, 0, id % 40) AS key", "id % 250 AS a"
    )
    right = tight_spark.range(200).selectExpr(
        "if(id % 2 = 0, 0, nullif(id % 50, 7)) AS key", "id AS b"
    )
    assert Counter(collect_rows(tiled_join(left, right, "key"))) == Counter(
        collect_rows(left.join(right, "key"))
    )
    *salted_dfs, tile_keys = salt_skewed_keys(
        left, right, ["key"], find_skewed_keys(left, right, ["key"])
    )
    assert all(
        df.groupBy(*tile_keys).count().agg(F.max("count")).first()[0] <= 20
        for df in salted_dfs
    )


def test_row_indexes_are_contiguous_with_ties_and_large_groups(spark):
    df = (
        spark.range(2000)
        .selectExpr("if(id < 1500, 1, id % 7) AS team", "id * 37 % 401 AS value")
        .repartition(5)
    )
    indexed_rows = sorted(
        collect_rows(add_row_index(df, ["value"], "at"), "at", "value")
    )
    assert indexed_rows == list(
        enumerate(sorted(value for _, value in collect_rows(df)))
    )
    teams = itertools.groupby(sorted(collect_rows(df)), key=lambda row: row[0])
    expected = [
        (team, value, i)
        for team, members in teams
        for i, (_, value) in enumerate(members)
    ]
    assert (
        sorted(collect_rows(add_group_row_index(df, "team", ["value"], "at")))
        == expected
    )


def test_top_k_limits_groups_before_shuffle(spark):
    plan = get_final_plan(
        top_k(spark.range(100).selectExpr("id % 2 AS team", "id"), "team", ["id"], 3)
    )
    assert re.search(r"Exchange.*WindowGroupLimit .*Partial", plan, re.DOTALL)


def test_swapping_pair_ids_swaps_suffixed_columns(spark):
    pairs = create_dataframe(
        spark,
        "id_a int, id_b int, size_a int, size_b int, score int",
        [(2, 1, 20, 10, 5)],
    )
    assert collect_rows(canonicalize_pairs(pairs)) == [(1, 2, 10, 20, 5)]
    assert sorted(collect_rows(symmetrize_pairs(pairs))) == [
        (1, 2, 10, 20, 5),
        (2, 1, 20, 10, 5),
    ]


def test_connected_components_handles_long_chains_stars_and_duplicate_edges(spark):
    chain = Random(1).sample(range(-100, 200), 300)
    edges = [
        *itertools.pairwise(chain),
        *((999, leaf) for leaf in range(500, 540)),
        (700, 701),
        (701, 700),
        (800, 800),
    ]
    nodes = create_dataframe(
        spark, "id bigint", [(node,) for node in {*itertools.chain(*edges), 900}]
    )
    components = collect_rows(
        connected_components(
            nodes, create_dataframe(spark, "id_a bigint, id_b bigint", edges)
        ),
        "group_id",
        "group_size",
    )
    assert Counter(components) == {
        (-100, 300): 300,
        (500, 41): 41,
        (700, 2): 2,
        (800, 1): 1,
        (900, 1): 1,
    }


@pytest.fixture(scope="module")
def word_sets(spark):
    rng = Random(2)
    letters = "abcdefghijklmnopqrstuvwxyzäöüß"
    weights = [1 / rank for rank in range(1, 31)]
    words = {
        doc_id: set(rng.choices(letters, weights, k=rng.randint(1, 25)))
        for doc_id in range(150)
    }
    rows = [
        (doc_id, word) for doc_id, members in words.items() for word in [*members, None]
    ]
    return words, Sets.of(
        create_dataframe(spark, "document bigint, word string", rows * 2),
        "document",
        "word",
    )


@pytest.mark.parametrize(
    "measure", [JACCARD, BINARY_COSINE], ids=lambda measure: measure.name
)
@pytest.mark.parametrize(
    ("threshold", "min_common"),
    [(Fraction(1, 3), 1), (Fraction(7, 10), 3), (Fraction(1), 1)],
)
def test_prefix_join_matches_brute_force_across_thresholds(
    word_sets, measure, threshold, min_common
):
    def is_similar(left: set, right: set) -> bool:
        n_common = len(left & right)
        if measure is JACCARD:
            return n_common >= max(threshold * len(left | right), min_common)
        return n_common >= min_common and n_common**2 >= threshold**2 * len(
            left
        ) * len(right)

    words, sets = word_sets
    expected = [
        (a, b)
        for a, b in itertools.combinations(words, 2)
        if is_similar(words[a], words[b])
    ]
    assert expected
    assert (
        sorted(
            collect_rows(
                similar_sets(sets, measure, float(threshold), min_common), *PAIR_COLUMNS
            )
        )
        == expected
    )


@pytest.mark.parametrize(
    "session, measure, threshold",
    [
        ("spark", BINARY_COSINE, Fraction(3, 10)),
        ("tight_spark", JACCARD, Fraction(1, 5)),
    ],
)
def test_count_similar_pairs_matches_brute_force(request, session, measure, threshold):
    rng = Random(8)
    member_sets = [
        set(rng.sample(range(25), rng.choice([1, 1, 2, 3, 5, 12]))) for _ in range(80)
    ]
    member_sets += member_sets[:30]
    expected = Counter()
    for smaller, larger in itertools.combinations(sorted(member_sets, key=len), 2):
        c = len(smaller & larger)
        a = len(smaller)
        b = len(larger)
        if (
            c >= threshold * (a + b - c)
            if measure is JACCARD
            else c * c >= threshold**2 * a * b
        ):
            expected[c, a, b] += 1
    rows = [
        (set_id, member)
        for set_id, members in enumerate(member_sets)
        for member in members
    ]
    sets = Sets.of(
        create_dataframe(
            request.getfixturevalue(session), "id bigint, member bigint", rows
        ),
        "id",
        "member",
    )
    actual = collect_rows(count_similar_pairs(sets, measure, float(threshold)))
    assert sorted(actual) == sorted(
        (*overlap, n_pairs) for overlap, n_pairs in expected.items()
    )


def test_pairs_similar_on_one_shared_member_are_counted_without_enumeration(spark):
    n_sets = 200_000
    sets = Sets.of(
        spark.range(n_sets).selectExpr("id", "explode(array(-1, id)) AS member"),
        "id",
        "member",
    )
    assert collect_rows(count_similar_pairs(sets, BINARY_COSINE, 0.3)) == [
        (1, 2, 2, math.comb(n_sets, 2))
    ]


def test_member_shared_by_all_sets_does_not_cause_quadratic_joins(spark):
    """A naive self-join on the shared member would produce five billion pairs."""
    member_expr = "explode(array(-1, id div 2, 1000000 + id div 2)) AS member"
    sets = Sets.of(
        spark.range(100_000).selectExpr("id AS owner", member_expr), "owner", "member"
    )
    assert similar_sets(sets, JACCARD, 0.5).count() == 50_000
    top_matches = find_top_k_similar_sets(sets, 3).filter("id_a = 77777")
    assert sorted(collect_rows(top_matches, "place", "id_b", "similarity")) == [
        (1, 77776, 1.0),
        (2, 0, 0.2),
        (3, 1, 0.2),
    ]


@pytest.mark.parametrize("threshold", [0, -1, 1.5])
def test_similar_sets_rejects_out_of_range_threshold(word_sets, threshold):
    with pytest.raises(ValueError, match="threshold"):
        similar_sets(word_sets[1], JACCARD, threshold)


def test_cosine_is_scale_invariant_and_threshold_is_inclusive(spark):
    rows = [
        (1, [1e200, 0.0]),
        (2, [1e-200, math.sqrt(3) * 1e-200]),
        (3, [0.0, 0.0]),
        (4, [-1.0, -0.1]),
    ]
    assert collect_rows(
        vector_join.self_join(create_dataframe(spark, VECTOR_SCHEMA, rows), 0.5)
    ) == [(1, 2, pytest.approx(0.5))]


def test_self_join_accepts_int_ids_and_float_vectors(spark):
    vectors = create_dataframe(
        spark, "id int, vec array<float>", [(1, [1.0, 0.0]), (2, [2.0, 0.0])]
    )
    assert collect_rows(vector_join.self_join(vectors, 0.9)) == [(1, 2, 1.0)]


def test_identical_vectors_have_euclidean_similarity_of_exactly_one(spark):
    vector = (np.random.default_rng(0).standard_normal(100) * 1e4).tolist()
    duplicates = create_dataframe(spark, VECTOR_SCHEMA, [(1, vector), (2, vector)])
    assert collect_rows(vector_join.self_join(duplicates, 1, EUCLIDEAN_SIMILARITY)) == [
        (1, 2, 1)
    ]


def test_self_join_supports_custom_measure(tight_spark):
    matrix = np.random.default_rng(1).integers(0, 4, (150, 3)).astype(float)
    manhattan = VectorMeasure(
        lambda left, right: -np.abs(left[:, None] - right).sum(axis=2)
    )
    matches = vector_join.self_join(
        create_dataframe(tight_spark, VECTOR_SCHEMA, enumerate(matrix.tolist())),
        -1,
        manhattan,
    )
    expected = [
        (a, b)
        for a, b in itertools.combinations(range(150), 2)
        if np.abs(matrix[a] - matrix[b]).sum() <= 1
    ]
    assert sorted(collect_rows(matches, *PAIR_COLUMNS)) == expected


def test_nearest_breaks_ties_by_id_without_emitting_all_duplicates(spark):
    matrix = np.random.default_rng(2).standard_normal((900, 8))
    matrix[::3] = matrix[0]
    vectors = create_dataframe(
        spark, VECTOR_SCHEMA, reversed(list(enumerate(matrix.tolist())))
    )
    assert (
        vector_join.shortlists(build_grid_tiling(vectors, vectors), 4, -1).count()
        <= 900 * 2 * 4
    )
    normalized = matrix / np.linalg.norm(matrix, axis=1, keepdims=True)
    neighbor_ids = np.argsort(-(normalized @ normalized.T).round(9), kind="stable")[
        :, :4
    ]
    expected = [
        (row, rank + 1, neighbor_ids[row, rank])
        for row in range(900)
        for rank in range(4)
    ]
    assert (
        sorted(
            collect_rows(
                vector_join.nearest(vectors, vectors, 4), "id_a", "place", "id_b"
            )
        )
        == expected
    )


def test_bit_functions_match_hand_computed_values(spark):
    signatures = spark.range(1).select(
        bits.sign_bits(lit([1.0, 0.0, -2.0, 3.0, 0.5, 0.0]), 4).alias("signature")
    )
    word = col("signature")[0]
    row = signatures.select(
        "signature",
        bits.to_hex("signature", 4),
        bits.set_bit_positions(word, 4),
        bits.permute_word(word, np.array([[0, 1, 2, 3], [1, 2, 3, 0]])),
        bits.hamming_distance(
            col("signature"), lit([0b1000, 0b0100]), n_bits=5, word_bits=4
        ),
    ).first()
    assert tuple(row) == ([0b1001, 0b1000], "98", [0, 3], [0b1001, 0b1100], 2)
    assert [
        bits.max_hamming_distance(0.5, 500),
        bits.max_hamming_distance(0.5, 300),
        bits.max_hamming_distance(-1, 64),
    ] == [166, 100, 64]


@pytest.mark.parametrize("scale", [1e-30, 1, 1e30])
def test_prefilter_keeps_pairs_exactly_at_threshold(spark, scale):
    rng = np.random.default_rng(4)
    base, noise = (unit_rows(rng.standard_normal((600, 100))) for _ in range(2))
    orthogonal = unit_rows(noise - base * (base * noise).sum(axis=1, keepdims=True))
    queries, catalog = (
        create_dataframe(spark, VECTOR_SCHEMA, enumerate((scale * matrix).tolist()))
        for matrix in (base, 0.8 * base + 0.6 * orthogonal)
    )
    expected = {(i, i) for i in range(600)}
    assert (
        set(collect_rows(vector_join.query_join(queries, catalog, 0.8), *PAIR_COLUMNS))
        == expected
    )
    euclidean_threshold = 1 / (1 + scale * math.sqrt(0.4))
    assert (
        set(
            collect_rows(
                vector_join.query_join(
                    queries, catalog, euclidean_threshold, EUCLIDEAN_SIMILARITY
                ),
                *PAIR_COLUMNS,
            )
        )
        >= expected
    )
