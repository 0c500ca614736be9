"""Exact top-k inner product search over sharded inverted indexes, with MaxScore pruning.

See Turtle and Flood, "Query evaluation: strategies and optimizations" (1995). Each query block is scored
against each shard in a task of bounded size, and a shard returns at most k rows per query. Weights are
signed integers, so scores are exact and do not depend on the order of summation.
"""

from itertools import accumulate, pairwise
from math import ceil, inf

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    desc,
    floor,
    forall,
    lit,
    map_keys,
    map_values,
    monotonically_increasing_id,
    size,
    transform,
    when,
    xxhash64,
)
from pyspark.sql.types import MapType

from nearkin.functions.arrays import expand_ranges, get_list_offsets
from nearkin.llm.corpus import store
from nearkin.operators.joins import replicate_rows, deterministic_salt
from nearkin.operators.ranking import top_k
from nearkin.workspace import repartition_for_compute

# Target number of postings per shard, and of terms per query block.
SHARD_POSTINGS = 1 << 20

# Queries whose scores could reach this limit use Python's arbitrary-precision integers to avoid overflow.
WORD_LIMIT = 2.0**61
MAX_SCORE = 2**63 - 1

MATCH_SCHEMA = "query_id bigint, query_key bigint, id bigint, score bigint"


def quantise(vector: Column | str, scale: int) -> Column:
    """Quantise each component x to floor(``scale`` * x). Non-finite components become null."""
    return transform(
        vector, lambda x: when(F.abs(x) < inf, floor(x.cast("double") * scale))
    )


def search(
    queries: DataFrame,
    corpus: DataFrame,
    k: int,
    skip_own_id: bool = False,
    shard_postings: int = SHARD_POSTINGS,
) -> DataFrame:
    """Return the top ``k`` corpus rows per query as (``query_id``, 1-based ``rank``, ``id``, ``score``).

    Both inputs have an ``id`` and integer ``weights``: an array, or a map keyed by integer term. Missing
    terms have weight 0, so rows that share no term with a query are still ranked, with score 0. Ties go to
    the smaller id. ``skip_own_id`` excludes rows with the same id as the query. ``shard_postings`` does not
    affect the result.

    Rows with a null id, null weights or any null weight are dropped. Scores are clamped to the bigint
    range. Duplicate corpus rows are ranked separately. Identical queries are deduplicated, and different
    queries that share an id each get their own results. Other columns are ignored, and either input may
    be empty.
    """
    query_rows = (
        _usable(queries)
        .distinct()
        .withColumn("key", xxhash64("id", "terms", "weights"))
    )
    query_rows, n_blocks = _assign_stripes(query_rows, "block", shard_postings)
    corpus_rows, n_shards = _assign_stripes(_usable(corpus), "shard", shard_postings)

    def search_tile(block: pa.Table, shard: pa.Table) -> pa.Table:
        return _top_k_in_shard(block, shard.sort_by("id"), k, skip_own_id)

    blocks = repartition_for_compute(
        replicate_rows(query_rows, "shard", n_shards), "block", "shard"
    ).groupBy("block", "shard")
    shards = repartition_for_compute(
        replicate_rows(corpus_rows, "block", n_blocks), "block", "shard"
    ).groupBy("block", "shard")
    matches = blocks.cogroup(shards).applyInArrow(search_tile, MATCH_SCHEMA)
    top_matches = top_k(matches, ["query_id", "query_key"], [desc("score"), "id"], k)
    return top_matches.select("query_id", col("place").alias("rank"), "id", "score")


def _usable(df: DataFrame) -> DataFrame:
    """Return (``id``, ``terms``, ``weights``), dropping rows with a null id or weight. Dense rows have null terms."""
    is_sparse = isinstance(df.schema["weights"].dataType, MapType)
    terms, weights = (
        (map_keys("weights"), map_values("weights"))
        if is_sparse
        else (lit(None), col("weights"))
    )
    vectors = df.select(
        col("id").cast("bigint"),
        terms.cast("array<bigint>").alias("terms"),
        weights.cast("array<bigint>").alias("weights"),
    )
    return vectors.filter(
        col("id").isNotNull() & forall("weights", lambda weight: weight.isNotNull())
    )


def _assign_stripes(
    df: DataFrame, stripe_col: str, target_postings: int
) -> tuple[DataFrame, int]:
    """Assign rows to stripes of about ``target_postings`` postings and return them with the stripe count.

    Salting on materialized row ids distributes rows evenly, including duplicates.
    """
    numbered = store(
        df.select(
            "*",
            monotonically_increasing_id().alias("number"),
            size("weights").alias("size"),
        )
    )
    n_stripes = ceil(
        (numbered.agg(F.sum(col("size") + 1)).first()[0] or 1) / target_postings
    )
    return (
        numbered.select(
            *df.columns,
            deterministic_salt(n_stripes, "number").cast("int").alias(stripe_col)
        ),
        n_stripes,
    )


def _extract_postings(table: pa.Table) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the flattened terms and weights of all rows, and the row offsets into them."""
    terms = table["terms"].combine_chunks()
    weights = table["weights"].combine_chunks()
    offsets = get_list_offsets(weights)
    flat_terms = (
        expand_ranges(0, np.diff(offsets))
        if terms.null_count
        else terms.flatten().to_numpy()
    )
    return flat_terms, weights.flatten().to_numpy(), offsets


class InvertedIndex:
    """An index with one posting list per term, sorted by row, and each list's minimum and maximum weight.

    A *full* list contains every row, so a row's index is also its offset in the list and no search is needed.
    """

    def __init__(self, terms: np.ndarray, weights: np.ndarray, offsets: np.ndarray):
        self.n_rows = len(offsets) - 1
        order = np.argsort(terms, kind="stable")
        self.terms, starts, lengths = np.unique(
            terms[order], return_index=True, return_counts=True
        )
        self.bounds = np.append(starts, len(terms))
        self.is_full = lengths == self.n_rows
        self.rows = np.repeat(np.arange(self.n_rows), np.diff(offsets))[order]
        self.weights = weights[order]
        self.keys = np.repeat(np.arange(len(starts)) * self.n_rows, lengths) + self.rows
        self.lowest, self.highest = np.minimum.reduceat(
            self.weights, starts
        ), np.maximum.reduceat(self.weights, starts)
        self.magnitudes = np.maximum(self.highest, -self.lowest.astype(float))
        self.postings_read = 0

    def best(
        self, terms: np.ndarray, weights: np.ndarray, k: int, eligible: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the top ``k`` of the ``eligible`` rows and their scores.

        Posting lists are traversed in descending order of score upper bound. After 1, 2, 4, ... lists, the
        current top rows are fully scored to update the pruning threshold. Once the combined upper bound of
        the remaining lists is below it, they are non-essential and are only probed for rows that can still
        reach the threshold.
        """
        list_ids, query_weights, remaining_bounds = self._by_bound(terms, weights)
        partial_scores = np.zeros(self.n_rows, query_weights.dtype)
        threshold = -inf
        n_essential = 0
        while (
            n_essential < len(list_ids) and remaining_bounds[n_essential] >= threshold
        ):
            postings = slice(
                *self.bounds[list_ids[n_essential] : list_ids[n_essential] + 2]
            )
            posting_rows = (
                slice(None)
                if self.is_full[list_ids[n_essential]]
                else self.rows[postings]
            )
            partial_scores[posting_rows] += (
                self.weights[postings] * query_weights[[n_essential]]
            )
            self.postings_read += postings.stop - postings.start
            n_essential += 1
            if n_essential.bit_count() == 1 and len(eligible) >= k:
                top_rows = eligible[np.argpartition(partial_scores[eligible], -k)[-k:]]
                scores = partial_scores[top_rows] + self._probe(
                    list_ids[n_essential:], query_weights[n_essential:], top_rows
                )
                threshold = max(threshold, min(int(scores.min()), MAX_SCORE))

        rows, scores = eligible, partial_scores[eligible]
        for i in range(n_essential, len(list_ids) + 1):
            candidates = np.flatnonzero(scores >= threshold - remaining_bounds[i])
            rows = rows[candidates]
            scores = scores[candidates] + self._probe(
                list_ids[i : i + 1], query_weights[i : i + 1], rows
            )
        scores = scores.clip(-MAX_SCORE, MAX_SCORE).astype(np.int64)
        ranking = np.argsort(-scores, kind="stable")[:k]
        return rows[ranking], scores[ranking]

    def _by_bound(
        self, terms: np.ndarray, weights: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray, list[int]]:
        """Return a query's posting list ids and weights by descending upper bound, and the bounds' suffix sums."""
        list_ids = np.searchsorted(self.terms, terms)
        is_indexed = np.searchsorted(self.terms, terms, "right") > list_ids
        list_ids = list_ids[is_indexed]
        query_weights = weights[is_indexed]
        if (
            np.abs(query_weights.astype(float)) @ self.magnitudes[list_ids]
            >= WORD_LIMIT
        ):
            query_weights = query_weights.astype(object)
        upper_bounds = np.maximum(
            np.maximum(
                query_weights * self.lowest[list_ids],
                query_weights * self.highest[list_ids],
            ),
            0,
        )
        ascending = np.argsort(upper_bounds)
        cumulative_bounds = list(
            accumulate(upper_bounds[ascending].tolist(), initial=0)
        )
        return (
            list_ids[ascending[::-1]],
            query_weights[ascending[::-1]],
            cumulative_bounds[::-1],
        )

    def _probe(
        self, list_ids: np.ndarray, query_weights: np.ndarray, rows: np.ndarray
    ) -> np.ndarray:
        """Return the given posting lists' score contribution for each row, using direct offsets or binary search."""
        self.postings_read += len(list_ids) * len(rows)
        if self.is_full[list_ids].all():
            return query_weights @ self.weights[self.bounds[list_ids, None] + rows]
        lookup_keys = list_ids[:, None] * self.n_rows + rows
        positions = np.searchsorted(self.keys[:-1], lookup_keys)
        return query_weights @ (
            self.weights[positions] * (self.keys[positions] == lookup_keys)
        )


def _top_k_in_shard(
    block: pa.Table, shard: pa.Table, k: int, skip_own_id: bool
) -> pa.Table:
    matches = [np.empty((4, 0), np.int64)]
    if len(block) and len(shard):
        index = InvertedIndex(*_extract_postings(shard))
        ids = shard["id"].to_numpy()
        terms, weights, offsets = _extract_postings(block)
        for query_id, query_key, (start, end) in zip(
            block["id"].to_numpy(), block["key"].to_numpy(), pairwise(offsets)
        ):
            eligible = (
                np.flatnonzero(ids != query_id) if skip_own_id else np.arange(len(ids))
            )
            rows, scores = index.best(terms[start:end], weights[start:end], k, eligible)
            matches.append(
                np.stack(np.broadcast_arrays(query_id, query_key, ids[rows], scores))
            )
    return pa.table(
        list(np.concatenate(matches, axis=1)),
        names=["query_id", "query_key", "id", "score"],
    )
