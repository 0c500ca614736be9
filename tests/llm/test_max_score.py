import random
from collections import Counter
from math import floor, inf, nan

import numpy as np
from pyspark.sql.functions import col

from nearkin.llm.max_score import InvertedIndex, quantise, search
from tests.compare import create_dataframe, collect_rows
from tests.llm.prose import with_conflicting_columns


def score(query, row):
    return min(
        sum(weight * row.get(term, 0) for term, weight in query.items()), 2**63 - 1
    )


def brute_force_top_k(queries, corpus, k, skip_own_id):
    results = Counter()
    for query_id, query in queries:
        candidates = [
            (row_id, row)
            for row_id, row in corpus
            if not (skip_own_id and row_id == query_id)
        ]
        ranked = sorted((-score(query, row), row_id) for row_id, row in candidates)
        results.update(
            (query_id, rank, row_id, -neg_score)
            for rank, (neg_score, row_id) in enumerate(ranked[:k], 1)
        )
    return results


def create_embeddings_df(spark, rows):
    df = create_dataframe(spark, "id bigint, embedding array<float>", rows)
    return with_conflicting_columns(
        df.withColumn("weights", quantise("embedding", 1024))
    )


def test_dense_vectors_with_duplicates_and_edge_cases(tight_spark):
    vectors = (
        np.random.default_rng(1).normal(size=(400, 12)).astype(np.float32).tolist()
    )
    rows = [
        *enumerate(vectors + [vectors[0]] * 200),
        (600, []),
        (601, [0.0] * 12),
        (602, [-1.5]),
        (7, vectors[7]),
    ]
    rows += [
        (700, [2.0**40, 1.0]),
        (701, [2.0**40, 2.0]),
        (702, [2.0**41]),
        (703, [-(2.0**30)]),
    ]
    invalid_rows = [
        (620, None),
        (640, [nan]),
        (660, [1.0, None]),
        (680, [-inf]),
        (None, vectors[1]),
    ]
    embeddings_df = create_embeddings_df(tight_spark, rows + invalid_rows)
    result_df = search(
        embeddings_df.filter(col("id") % 20 == 0),
        embeddings_df,
        10,
        skip_own_id=True,
        shard_postings=300,
    )
    valid_rows = [
        (row_id, {term: floor(1024 * x) for term, x in enumerate(vector)})
        for row_id, vector in rows
    ]
    assert Counter(collect_rows(result_df)) == brute_force_top_k(
        [row for row in valid_rows if row[0] % 20 == 0], valid_rows, 10, True
    )


def test_sparse_vectors_with_ties_and_negative_weights(spark):
    rng = random.Random(12)

    def generate_sparse_vectors(count):
        return [
            (
                row_id,
                {
                    int(rng.paretovariate(0.5)) % 2**40: rng.randint(-2, 4)
                    for _ in range(rng.randint(0, 7))
                },
            )
            for row_id in range(count)
        ]

    queries = [*generate_sparse_vectors(60), (0, {1: -3})]
    corpus = generate_sparse_vectors(500)
    input_dfs = [
        spark.createDataFrame(rows, "id bigint, weights map<bigint, int>")
        for rows in (queries * 2, corpus)
    ]
    assert Counter(
        collect_rows(search(*input_dfs, 5, shard_postings=700))
    ) == brute_force_top_k(queries, corpus, 5, False)


def test_frequent_low_weight_term_is_probed_without_full_scan():
    rows = [{0: 1} | ({1: 50 + row} if row % 500 == 0 else {}) for row in range(10_000)]
    terms, weights = np.array([entry for row in rows for entry in row.items()]).T
    index = InvertedIndex(terms, weights, np.cumsum([0, *map(len, rows)]))
    top_rows, scores = index.best(
        np.array([0, 1]), np.array([1, 1]), 2, np.arange(len(rows))
    )
    assert (top_rows.tolist(), scores.tolist()) == ([9500, 9000], [9551, 9051])
    assert index.postings_read < 50


def test_query_over_full_and_partial_posting_lists():
    rng = np.random.default_rng(5)
    present = rng.random((300, 12)) < np.tile([1, 0.99, 0.3], 4)
    matrix = rng.integers(-9, 10, present.shape) * present
    index = InvertedIndex(
        np.nonzero(present)[1], matrix[present], np.cumsum([0, *present.sum(axis=1)])
    )
    assert 0 < index.is_full.sum() < 12
    for query in rng.integers(-9, 10, (100, 12)) ** 3:
        top_rows, scores = index.best(np.arange(12), query, 5, np.arange(len(matrix)))
        assert (
            top_rows.tolist()
            == np.argsort(-(matrix @ query), kind="stable")[:5].tolist()
        )
        assert scores.tolist() == (matrix[top_rows] @ query).tolist()


def test_empty_and_single_row_tables(spark):
    single_row_df = create_embeddings_df(spark, [(1, [0.5])])
    empty_df = create_embeddings_df(spark, [])
    assert (
        search(single_row_df, empty_df, 3).isEmpty()
        and search(empty_df, single_row_df, 3).isEmpty()
    )
    assert collect_rows(
        search(single_row_df, create_embeddings_df(spark, [(2, [])]), 3)
    ) == [(1, 1, 2, 0)]
