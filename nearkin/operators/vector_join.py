"""Exact similarity joins and searches over DataFrames of valid vectors (``id``, ``vec``), for any measure.

Scores are compared at nine decimal places; ties are broken by the lower id.
"""

import sys

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from nearkin.functions.numeric import DECIMALS, EPSILON, round_for_comparison
from nearkin.functions.vectors import COSINE, VectorMeasure, cosine, is_nonzero
from nearkin.operators.components import connected_components
from nearkin.operators.joins import skew_aware_join, add_column_suffix
from nearkin.operators.pairs import (
    PAIR_COLUMNS,
    canonicalize_pairs,
    map_to_representatives,
    keep_representatives,
)
from nearkin.operators.ranking import top_k
from nearkin.operators.sampling import is_sampled
from nearkin.operators.tiles import (
    IdPredicate,
    Tile,
    Tiling,
    build_grid_tiling,
    min_passing_score,
    build_triangular_tiling,
)
from nearkin.workspace import materialize

SCORED_PAIR_SCHEMA = "id_a bigint, id_b bigint, similarity double"
NO_THRESHOLD = -sys.float_info.max


def matches(
    tiling: Tiling, threshold: float, measure: VectorMeasure = COSINE
) -> DataFrame:
    """Return the pairs in each tile that score at least ``threshold``, as ``id_a``, ``id_b``, ``similarity``."""

    def kernel(tile: Tile):
        for rows, columns, scores in tile.matches(measure, threshold):
            yield tile.left_ids[rows], tile.right_ids[columns], scores

    return tiling.run(kernel, SCORED_PAIR_SCHEMA)


def shortlists(
    tiling: Tiling,
    k: int | str,
    threshold: float,
    measure: VectorMeasure = COSINE,
    id_predicate: IdPredicate | None = None,
    within: str | None = None,
    threshold_col: str | None = None,
) -> DataFrame:
    """Return the top ``k`` matches for each left row in each tile, possibly with a few extra candidates.

    ``k`` is an integer or the name of a left-side column. ``within`` names an id column that must be equal
    for two rows to match; it is included in the output. ``threshold_col`` names a left-side column holding
    an additional per-row threshold.
    """

    def kernel(tile: Tile):
        # Rows with a low threshold pass any prefilter and would disable prefiltering, so process them last.
        tile = tile.by_falling(threshold_col) if threshold_col else tile
        k_per_row = (
            tile.column(k)[0].astype(np.int64)
            if isinstance(k, str)
            else np.full(len(tile.left_ids), k)
        )
        left_groups, right_groups = tile.column(within) if within else (None, None)
        row_thresholds = (
            np.fmax(tile.column(threshold_col)[0], threshold)
            if threshold_col
            else np.full(len(tile.left_ids), threshold)
        )
        for batch in tile.slabs(measure, threshold):
            scores = batch.scores
            right_ids = tile.right_ids[batch.columns]
            if id_predicate:
                scores = np.where(
                    id_predicate(tile.left_ids[batch.rows, None], right_ids),
                    scores,
                    -np.inf,
                )
            if within:
                scores = np.where(
                    left_groups[batch.rows, None] == right_groups[batch.columns],
                    scores,
                    -np.inf,
                )
            rows, columns, top_scores = batch.cells(
                _top_k_mask(
                    scores, k_per_row[batch.rows], row_thresholds[batch.rows], right_ids
                )
            )
            pairs = [tile.left_ids[rows], tile.right_ids[columns], top_scores]
            yield [*pairs, right_groups[columns]] if within else pairs

    return tiling.run(
        kernel,
        f"{SCORED_PAIR_SCHEMA}, {within} bigint" if within else SCORED_PAIR_SCHEMA,
    )


def _top_k_mask(
    scores: np.ndarray,
    k_per_row: np.ndarray,
    threshold: float | np.ndarray,
    ids: np.ndarray,
) -> np.ndarray:
    """Return a mask selecting each row's top k scores that meet ``threshold``, plus at most k extra scores."""
    n_rows, n_cols = scores.shape
    cutoffs = np.full(n_rows, min_passing_score(threshold))
    n_groups = 16 * int(k_per_row.min())
    if n_cols >= 2 * n_groups:
        # The k-th highest group maximum is a cheap, tight lower bound on the k-th highest score.
        group_maxima = np.sort(
            scores[:, : n_cols - n_cols % n_groups]
            .reshape(n_rows, -1, n_groups)
            .max(axis=1)
        )
        bounded_rows = np.flatnonzero(k_per_row <= n_groups)
        cutoffs[bounded_rows] = np.fmax(
            cutoffs[bounded_rows],
            group_maxima[bounded_rows, -k_per_row[bounded_rows]] - EPSILON,
        )
    mask = scores >= cutoffs[:, None]
    for row in np.flatnonzero(np.count_nonzero(mask, axis=1) > 2 * k_per_row):
        candidates = np.flatnonzero(mask[row])
        order = np.lexsort((ids[candidates], -scores[row, candidates].round(DECIMALS)))
        mask[row, candidates[order[k_per_row[row] :]]] = False
    return mask


def match_order() -> list[Column]:
    """Return the sort keys for ranking matches: rounded similarity descending, then ``id_b``."""
    return [round_for_comparison(col("similarity")).desc(), col("id_b")]


def self_join(
    vectors: DataFrame,
    threshold: float,
    measure: VectorMeasure = COSINE,
    fraction: float = 1.0,
    seed: int = 0,
) -> DataFrame:
    """Return all pairs with ``id_a < id_b`` that score at least ``threshold`` under a symmetric measure.

    If ``fraction`` is below 1, the ``id_a`` side is randomly sampled; each sampled row keeps all its pairs.
    """
    if fraction == 1:
        return canonicalize_pairs(
            matches(build_triangular_tiling(vectors), threshold, measure)
        )
    sampled = vectors.filter(is_sampled(fraction, seed, "id"))
    return matches(build_grid_tiling(sampled, vectors), threshold, measure).filter(
        col("id_a") < col("id_b")
    )


def query_join(
    queries: DataFrame,
    catalog: DataFrame,
    threshold: float,
    measure: VectorMeasure = COSINE,
    query_fraction: float = 1.0,
    catalog_fraction: float = 1.0,
    seed: int = 0,
) -> DataFrame:
    """Join queries (``id_a``) to catalog rows (``id_b``) that meet ``threshold``, sampling each side independently."""
    queries = queries.filter(is_sampled(query_fraction, 2 * seed, "id"))
    catalog = catalog.filter(is_sampled(catalog_fraction, 2 * seed + 1, "id"))
    return matches(build_grid_tiling(queries, catalog), threshold, measure)


def nearest(
    queries: DataFrame,
    catalog: DataFrame,
    k: int,
    threshold: float = NO_THRESHOLD,
    measure: VectorMeasure = COSINE,
    id_predicate: IdPredicate | None = None,
) -> DataFrame:
    """Return the top ``k`` catalog rows (``id_b``) per query (``id_a``), with ``similarity`` and rank (``place``).

    ``id_predicate`` filters pairs by their ids; pass ``np.not_equal`` to exclude self-matches.
    """
    return top_k(
        shortlists(
            build_grid_tiling(queries, catalog), k, threshold, measure, id_predicate
        ),
        "id_a",
        match_order(),
        k,
    )


class _TopKAccumulator:
    """Running top-k matches and total match counts for one side of a tile. Candidates must arrive in ascending id order."""

    def __init__(self, ids: np.ndarray, k: int):
        self.ids = ids
        self.counts = np.zeros(len(ids), np.int64)
        self.scores = np.full((len(ids), k), -np.inf)
        self.others = np.zeros((len(ids), k), np.int64)

    def offer(
        self, rows: np.ndarray, candidate_ids: np.ndarray, scores: np.ndarray
    ) -> None:
        """Update the top-k matches and counts from a ``scores`` matrix in which non-matching pairs are ``-inf``."""
        self.counts[rows] += np.count_nonzero(scores > -np.inf, axis=1)
        above_cutoff = scores > self.scores[rows, -1:]
        row_mask = above_cutoff.any(axis=1)
        column_mask = above_cutoff.any(axis=0)
        rows, scores = rows[row_mask], scores[np.ix_(row_mask, column_mask)]
        neighbour_ids = np.hstack(
            [
                self.others[rows],
                np.broadcast_to(candidate_ids[column_mask], scores.shape),
            ]
        )
        scores = np.hstack([self.scores[rows], scores])
        order = np.argsort(-scores.round(DECIMALS), kind="stable")[
            :, : self.scores.shape[1]
        ]
        self.scores[rows], self.others[rows] = (
            np.take_along_axis(values, order, 1) for values in (scores, neighbour_ids)
        )

    def report(self) -> list[np.ndarray]:
        """Return the matches as scored pairs, with each row's match count on its first pair and 0 on the rest."""
        rows, ranks = np.nonzero(self.scores > -np.inf)
        return [
            self.ids[rows],
            self.others[rows, ranks],
            self.scores[rows, ranks],
            self.counts[rows] * (ranks == 0),
        ]


def compute_neighbourhoods(
    vectors: DataFrame, k: int, threshold: float, measure: VectorMeasure = COSINE
) -> tuple[DataFrame, DataFrame]:
    """Return each row's ``k`` nearest other rows, in ``nearest`` format, and the total ``n_neighbours`` per ``id``.

    The measure must be symmetric: each score is reused for both rows of a pair and for both outputs.
    """

    def kernel(tile: Tile):
        tile = tile.by_id()
        left_acc = _TopKAccumulator(tile.left_ids, k)
        right_acc = _TopKAccumulator(tile.right_ids, k)
        for batch in tile.slabs(measure, threshold):
            left_ids = tile.left_ids[batch.rows]
            right_ids = tile.right_ids[batch.columns]
            is_match = (batch.scores >= min_passing_score(threshold)) & (
                left_ids[:, None] != right_ids
            )
            scores = np.where(is_match, batch.scores, -np.inf)
            left_acc.offer(batch.rows, right_ids, scores)
            if not tile.diagonal:
                right_acc.offer(batch.columns, left_ids, scores.T)
        return left_acc.report(), right_acc.report()

    candidates = materialize(
        build_triangular_tiling(vectors).run(
            kernel, f"{SCORED_PAIR_SCHEMA}, n_neighbours bigint"
        )
    )
    counts = candidates.groupBy(col("id_a").alias("id")).agg(
        F.sum("n_neighbours").alias("n_neighbours")
    )
    return top_k(candidates.drop("n_neighbours"), "id_a", match_order(), k), counts


def cluster_similar_vectors(vectors: DataFrame, threshold: float) -> DataFrame:
    """Cluster vectors into connected components, linking pairs with cosine similarity of at least ``threshold``.

    Returns ``id``, ``group_id`` (the lowest id in the component) and ``group_size``.

    Exact duplicates are linked to their representative without being scored. Each tile emits only a spanning
    forest of its pairs, so a large cluster of near-duplicates produces about one edge per row per tile.
    """
    if not 0 < threshold <= 1:
        raise ValueError(
            f"The threshold must be above 0 and at most 1, not {threshold}."
        )

    def kernel(tile: Tile):
        ids = np.concatenate([tile.left_ids, tile.right_ids])
        roots = np.arange(len(ids))
        for rows, columns, _ in tile.matches(COSINE, threshold):
            roots = _merge_components(
                roots, rows, columns if tile.diagonal else columns + len(tile.left_ids)
            )
        non_roots = np.flatnonzero(roots != np.arange(len(ids)))
        yield ids[non_roots], ids[roots[non_roots]]

    representative_map = map_to_representatives(
        vectors.filter(is_nonzero(col("vec"))), ["vec"]
    )
    edges = build_triangular_tiling(
        keep_representatives(vectors, representative_map).select("id", "vec")
    ).run(kernel, "id_a bigint, id_b bigint")
    return connected_components(
        vectors.select("id"),
        edges.union(representative_map.select("id", "leader").toDF(*PAIR_COLUMNS)),
    )


def _merge_components(
    roots: np.ndarray, src: np.ndarray, dst: np.ndarray
) -> np.ndarray:
    """Apply union-find to the edges ``(src[i], dst[i])`` and return the lowest index in each node's component."""
    while (is_unmerged := roots[src] != roots[dst]).any():
        src = roots[src[is_unmerged]]
        dst = roots[dst[is_unmerged]]
        np.minimum.at(roots, np.maximum(src, dst), np.minimum(src, dst))
        while not np.array_equal(compressed_roots := roots[roots], roots):
            roots = compressed_roots
    return roots


def with_cosine(pairs: DataFrame, left: DataFrame, right: DataFrame) -> DataFrame:
    """Add a cosine ``similarity`` column to the pairs whose ``id_a`` is in ``left`` and ``id_b`` is in ``right``."""
    joined = pairs
    for vectors, suffix in ((left, "_a"), (right, "_b")):
        joined = skew_aware_join(
            joined,
            add_column_suffix(vectors.select("id", "vec"), suffix),
            "id" + suffix,
        )
    return joined.select(*pairs.columns, cosine("vec_a", "vec_b").alias("similarity"))
