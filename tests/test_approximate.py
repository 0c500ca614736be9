"""Validate sampled and approximate queries against exact results."""

import itertools
import math
from collections import defaultdict

import numpy as np
import pytest
from nearkin.plans import (
    audiences,
    audiences_sql,
    common_sql,
    files,
    files_sql,
    preparation,
    preparation_sql,
    recommenders,
    recommenders_sql,
    vectors,
    vectors_sql,
)
from nearkin.sources.versions import get_current_version_path
from tests.compare import assert_same_rows, collect_rows, run_sql
from tests.shops import HOT_ITEM_IDS

WORD_MATCHES_SQL = f"WITH {common_sql.WORD_VECTORS}, {common_sql.build_cosine_matches_cte('words', 'words')} SELECT * FROM matches"

# Search query -> (exact reference SQL, minimum overall recall, minimum recall for pairs with cosine >= 0.9).
SEARCHES = {
    vectors.approximate_query_search: (vectors_sql.EXACT_NEAREST_ITEMS, 0.9, 0.98),
    recommenders.taste_profile_search: (
        recommenders_sql.EXACT_PROFILE_MATCHES,
        0.9,
        0.98,
    ),
    files.similar_words: (files_sql.EXACT_LATER_WORDS, 0.9, 0.98),
}


def get_scores_by_pair(table) -> dict[tuple, float]:
    return {row[:2]: row[-1] for row in collect_rows(table)}


def get_ranked_lists(table, data_dir: str) -> dict[int, list[tuple]]:
    """Return the (neighbour ID, cosine) pairs for each query ID, ordered by rank."""
    if "neighbour_ids" in table.column_names:
        cosines = get_scores_by_pair(run_sql(WORD_MATCHES_SQL, data_dir))
        return {
            line_id: [
                (neighbour_id, cosines[line_id, neighbour_id])
                for neighbour_id in neighbour_ids
            ]
            for line_id, _, neighbour_ids, _ in collect_rows(table)
        }
    ranked_lists = defaultdict(list)
    for query_id, neighbour_id, rank, cosine in collect_rows(table.sort_by("place")):
        ranked_lists[query_id].append((neighbour_id, cosine))
        assert rank == len(ranked_lists[query_id])
    return ranked_lists


@pytest.mark.parametrize("shop", ["odd_shop", "medium_shop"])
@pytest.mark.parametrize("query", SEARCHES, ids=lambda query: query.__name__)
def test_search_meets_recall_targets_and_ranks_by_exact_cosine(
    request, spark, tight_spark, pool, shop, query
):
    data_dir, (reference_sql, min_recall, min_high_similarity_recall) = (
        request.getfixturevalue(shop),
        SEARCHES[query],
    )
    sessions = [spark, tight_spark] if shop == "odd_shop" else [spark]
    results = list(
        pool.map(lambda session: query(session, data_dir).toArrow(), sessions)
    )
    assert_same_rows(results[0], results[-1])

    actual_lists = get_ranked_lists(results[0], data_dir)
    exact_lists = get_ranked_lists(run_sql(reference_sql, data_dir), data_dir)
    for neighbours in actual_lists.values():
        assert (
            neighbours
            == sorted(
                set(neighbours),
                key=lambda neighbour: (-round(neighbour[1], 9), neighbour[0]),
            )[:10]
        )
        assert round(neighbours[-1][1], 9) >= 0.5
    actual, exact = (
        {
            (query_id, neighbour_id): cosine
            for query_id in rankings
            for neighbour_id, cosine in rankings[query_id]
        }
        for rankings in (actual_lists, exact_lists)
    )
    assert all(
        actual[pair] == pytest.approx(exact[pair], abs=1e-9)
        for pair in actual.keys() & exact.keys()
    )
    assert np.mean([pair in actual for pair in exact]) >= min_recall
    assert (
        np.mean([pair in actual for pair, cosine in exact.items() if cosine >= 0.9])
        >= min_high_similarity_recall
    )


def test_sampled_self_join_returns_all_pairs_for_sampled_items(
    spark, tight_spark, medium_shop, odd_shop
):
    exact = get_scores_by_pair(run_sql(vectors_sql.COSINE_PAIRS, medium_shop))
    actual = get_scores_by_pair(vectors.sampled_cosine_join(spark, medium_shop))
    sampled_ids = {a for a, _ in actual}
    n_eligible = len({a for a, _ in exact})
    assert actual == pytest.approx(
        {pair: score for pair, score in exact.items() if pair[0] in sampled_ids}
    )
    assert abs(len(sampled_ids) - n_eligible / 10) <= 1.5 * math.sqrt(n_eligible) + 1
    assert_same_rows(
        vectors.sampled_cosine_join(spark, odd_shop),
        vectors.sampled_cosine_join(tight_spark, odd_shop),
    )


def test_sampled_query_join_returns_all_pairs_within_sample(
    spark, tight_spark, medium_shop, odd_shop
):
    exact = get_scores_by_pair(run_sql(vectors_sql.QUERY_MATCHES, medium_shop))
    actual = get_scores_by_pair(vectors.sampled_query_catalog(spark, medium_shop))
    queries, items = map(set, zip(*actual, strict=True))
    assert actual == pytest.approx(
        {
            (q, i): score
            for (q, i), score in exact.items()
            if q in queries and i in items
        }
    )
    assert 0.1 <= len(actual) / len(exact) <= 0.45
    assert_same_rows(
        *(
            vectors.sampled_query_catalog(session, odd_shop)
            for session in (spark, tight_spark)
        )
    )


def test_holdout_deterministically_samples_one_sixth_of_keys(
    spark, tight_spark, odd_shop, tmp_path
):
    key_counts_sql = f"SELECT user_id, item_id, sum(n_rows)::BIGINT FROM ({preparation_sql.DISTINCT_TRIPLES}) GROUP BY ALL"
    key_counts = run_sql(key_counts_sql, odd_shop)
    holdout = preparation.sample_holdout(spark, odd_shop, str(tmp_path)).toArrow()
    assert abs(len(holdout) - len(key_counts) / 6) <= 2 * math.sqrt(len(key_counts)) + 3
    n_sampled, n_keys = (
        table["item_id"].to_pylist().count(HOT_ITEM_IDS[0])
        for table in (holdout, key_counts)
    )
    assert 0 < n_sampled and abs(n_sampled - n_keys / 6) <= 2 * math.sqrt(n_keys) + 3
    assert_same_rows(holdout, preparation.sample_holdout(tight_spark, odd_shop))
    training_df = spark.read.parquet(
        f"{get_current_version_path(spark, str(tmp_path))}/training"
    )
    assert sorted(
        collect_rows(holdout)
        + collect_rows(training_df.groupBy("user_id", "item_id").count())
    ) == sorted(collect_rows(key_counts))


def test_sparse_item_signatures_estimate_angular_distance(spark, medium_shop):
    signatures = dict(
        collect_rows(
            audiences.sparse_item_signatures(spark, medium_shop), "item_id", "signature"
        )
    )
    assert all(
        len(signature) == 64 and signature == signature.lower()
        for signature in signatures.values()
    )
    pairs = collect_rows(
        run_sql(audiences_sql.ALL_OVERLAPS, medium_shop), "item_a", "item_b", "cosine"
    )
    hamming_fractions = np.array(
        [
            (int(signatures[a], 16) ^ int(signatures[b], 16)).bit_count() / 256
            for a, b, _ in pairs
        ]
    )
    cosines = np.array([cosine for _, _, cosine in pairs])
    errors = np.abs(hamming_fractions - np.arccos(cosines) / math.pi)
    assert errors.mean() < 0.03 and errors[cosines >= 0.5].mean() < 0.03
    assert errors[cosines == 1].max() == 0


def test_sparse_item_signatures_are_independent_of_set_chunking(
    spark, tight_spark, odd_shop
):
    assert_same_rows(
        *(
            audiences.sparse_item_signatures(session, odd_shop)
            for session in (spark, tight_spark)
        )
    )


@pytest.mark.parametrize(
    ("session", "shop"), [("spark", "medium_shop"), ("tight_spark", "odd_shop")]
)
def test_signature_cosine_join_has_high_recall_and_no_false_positives(
    request, session, shop
):
    data_dir = request.getfixturevalue(shop)
    exact = get_scores_by_pair(run_sql(audiences_sql.COSINE_PAIRS, data_dir))
    actual = get_scores_by_pair(
        audiences.signature_cosine_join(request.getfixturevalue(session), data_dir)
    )
    assert actual.items() <= exact.items()
    assert len(actual) >= 0.95 * len(exact)
    high_similarity_pairs = {pair for pair, cosine in exact.items() if cosine >= 0.9}
    assert high_similarity_pairs and len(
        high_similarity_pairs & actual.keys()
    ) >= 0.95 * len(high_similarity_pairs)


@pytest.mark.parametrize(
    "query",
    [
        *SEARCHES,
        vectors.sampled_cosine_join,
        vectors.sampled_query_catalog,
        preparation.sample_holdout,
        audiences.sparse_item_signatures,
        audiences.signature_cosine_join,
    ],
    ids=lambda query: query.__name__,
)
def test_empty_input_returns_no_rows(spark, empty_shop, query):
    assert query(spark, empty_shop).count() == 0
