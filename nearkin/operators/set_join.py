"""Exact set similarity joins.

The threshold join uses the prefix and position filters of Xiao, Wang, Lin and Yu, "Efficient
Similarity Joins for Near Duplicate Detection" (WWW 2008).
"""

from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, desc, expr

from nearkin import limits
from nearkin.functions.overlap import JACCARD, SetMeasure
from nearkin.operators.components import connected_components
from nearkin.operators.joins import (
    skew_aware_join,
    join_pair_attributes,
    add_column_suffix,
    tiled_join,
    tiled_self_join,
)
from nearkin.operators.pairs import (
    PAIR_COLUMNS,
    expand_self_join_duplicates,
    swap_where,
    symmetrize_pairs,
)
from nearkin.operators.ranking import top_k
from nearkin.operators.sets import (
    FINGERPRINT_COLUMNS,
    OVERLAP_UPPER_BOUND,
    SIZED_PAIR_COLUMNS,
    Sets,
    fingerprint_aggs,
)
from nearkin.workspace import materialize

OVERLAP_COLUMNS = [*PAIR_COLUMNS, "n_common", "size_a", "size_b"]


def similar_sets(
    sets: Sets,
    measure: SetMeasure = JACCARD,
    threshold: float = 0.5,
    min_common: int = 1,
) -> DataFrame:
    """Return every pair ``id_a < id_b`` that meets ``threshold`` and shares at least ``min_common`` members.

    Columns: ``id_a``, ``id_b``, ``n_common``, ``size_a``, ``size_b``, ``similarity``.
    """
    join_fn = partial(
        _prefix_join, measure=measure, threshold=threshold, min_common=min_common
    )
    return self_join_with_adaptive_dedup(sets, join_fn, min_common).withColumn(
        "similarity", measure.value()
    )


def self_join_with_adaptive_dedup(
    sets: Sets, join_fn: Callable[[Sets], DataFrame], min_size: int = 1
) -> DataFrame:
    """Run a self-join, using ``self_join_with_dedup`` when there are many duplicate sets.

    ``join_fn`` must evaluate each pair independently of the others.
    """
    return (
        self_join_with_dedup(sets, join_fn, min_size)
        if sets.has_many_copies
        else join_fn(sets)
    )


def self_join_with_dedup(
    sets: Sets, join_fn: Callable[[Sets], DataFrame], min_size: int = 1
) -> DataFrame:
    """Run a self-join on the deduplicated sets, then expand the resulting pairs to all duplicates.

    ``join_fn`` must return ``OVERLAP_COLUMNS``. Identical sets with at least ``min_size`` members
    are paired without being compared.
    """
    duplicated = sets.copy_counts().filter(f"n_copies > 1 AND size >= {min_size}")
    self_pairs = duplicated.select("id", "id", "size", "size", "size").toDF(
        *OVERLAP_COLUMNS
    )
    return expand_self_join_duplicates(join_fn(sets.leaders()), self_pairs, sets.copies)


def prefixes(
    sets: Sets, measure: SetMeasure, threshold: float, min_common: int = 1
) -> DataFrame:
    """Build a materialized prefix index in which any two similar sets share a member.

    Columns: ``member``, ``id``, ``size``, ``rest``.

    With members sorted by ascending frequency, the overlap of two sets cannot exceed either set's
    suffix length (``rest``) at their first shared member. Very frequent members sort last, so they
    are indexed only where sharing them alone makes a pair similar.
    """
    if not 0 < threshold <= 1:
        raise ValueError(
            f"The threshold must be above 0 and at most 1, not {threshold}."
        )
    members = sets.members.select("id", "member")
    frequencies = members.groupBy("member").agg(count("*").alias("frequency"))
    ordered = sets.sizes.positions(
        skew_aware_join(members, frequencies, "member"), ["frequency", "member"]
    )
    return materialize(
        ordered.filter(col("frequency") > 1)
        .select("member", "id", "size", (col("size") - col("position")).alias("rest"))
        .filter(
            (col("rest") >= min_common)
            & measure.reaches(threshold, "rest", "size", "rest")
        )
    )


def find_prefix_candidates(
    left: DataFrame, right: DataFrame, measure: SetMeasure, threshold: float
) -> DataFrame:
    """Join two subsets of the ``prefixes`` index into candidate pairs (``id_a``, ``id_b``), including duplicates."""
    joined = tiled_join(
        add_column_suffix(right, "_b", "member"),
        add_column_suffix(left, "_a", "member"),
        "member",
    )
    return joined.filter(measure.reaches(threshold, "least(rest_a, rest_b)"))


def _prefix_join(
    sets: Sets, measure: SetMeasure, threshold: float, min_common: int
) -> DataFrame:
    """Join the sets on their rarest members only, then count the overlap of the candidates."""
    long_prefixes = prefixes(sets, measure, threshold, min_common)
    short_prefixes = long_prefixes.filter(
        measure.reaches(threshold, "rest", "size", "size")
    )
    candidates = find_prefix_candidates(
        short_prefixes, long_prefixes, measure, threshold
    )
    candidates = candidates.filter(
        "size_a < size_b OR (size_a = size_b AND id_a < id_b)"
    )
    return verify_pairs(sets, candidates, measure, threshold).filter(
        col("n_common") >= min_common
    )


def count_similar_pairs(sets: Sets, measure: SetMeasure, threshold: float) -> DataFrame:
    """Count the pairs of ``similar_sets`` as ``n_pairs``, grouped by ``n_common`` and ``size_a <= size_b``.

    Pairs with one common member are never enumerated, since a single member may make most small sets
    similar. Their count is the co-occurrence count of those sets minus the co-occurrences of pairs
    that share more than one member.
    """
    overlaps = swap_where(
        _compute_weighted_overlaps(sets, measure, threshold, 2), "size_a > size_b"
    )
    counts = overlaps.selectExpr(
        "size_a", "size_b", "stack(2, n_common, n_pairs, 1L, -n_common * n_pairs)"
    )
    counts = (
        _count_small_set_pairs(sets, measure, threshold)
        .union(counts)
        .filter(measure.reaches(threshold))
    )
    return (
        counts.groupBy("n_common", "size_a", "size_b")
        .agg(F.sum("n_pairs").alias("n_pairs"))
        .filter("n_pairs > 0")
    )


def _compute_weighted_overlaps(
    sets: Sets, measure: SetMeasure, threshold: float, min_common: int
) -> DataFrame:
    """Compute overlaps of similar sets weighted by ``n_pairs``, deduplicating first if there are many duplicates."""
    if not sets.has_many_copies:
        return (
            _prefix_join(sets, measure, threshold, min_common)
            .drop(*PAIR_COLUMNS)
            .withColumn("n_pairs", expr("1L"))
        )
    counts = sets.copy_counts().filter(col("size") >= min_common)
    overlaps = join_pair_attributes(
        _prefix_join(sets.leaders(), measure, threshold, min_common),
        counts.drop("size"),
    )
    overlaps = overlaps.select(
        "n_common", "size_a", "size_b", expr("n_copies_a * n_copies_b AS n_pairs")
    )
    return overlaps.union(
        counts.select("size", "size", "size", expr("n_copies * (n_copies - 1) div 2"))
    )


def _count_small_set_pairs(
    sets: Sets, measure: SetMeasure, threshold: float
) -> DataFrame:
    """Count, per member and pair of sizes, the pairs of sets small enough to match on that member alone.

    The threshold bounds those sizes, and therefore the number of rows per join key.
    """
    small_sets = sets.sizes.table.filter(measure.reaches(threshold, "1", "size", "1"))
    counts = (
        skew_aware_join(sets.members.select("id", "member"), small_sets, "id")
        .groupBy("member", "size")
        .count()
    )
    joined = (
        add_column_suffix(counts, "_a", "member")
        .join(add_column_suffix(counts, "_b", "member"), "member")
        .filter("size_a <= size_b")
    )
    n_pairs_expr = "if(size_a = size_b, count_a * (count_a - 1) div 2, count_a * count_b) AS n_pairs"
    return joined.selectExpr("size_a", "size_b", "1L AS n_common", n_pairs_expr)


def verify_pairs(
    sets: Sets, candidates: DataFrame, measure: SetMeasure, threshold: float
) -> DataFrame:
    """Return ``OVERLAP_COLUMNS`` for the distinct ``candidates`` whose exact similarity meets ``threshold``."""
    overlaps = sets.count_shared(
        candidates, worthwhile=measure.reaches(threshold, OVERLAP_UPPER_BOUND)
    )
    return overlaps.filter(measure.reaches(threshold)).select(*OVERLAP_COLUMNS)


def find_top_k_similar_sets(
    sets: Sets, k: int, measure: SetMeasure = JACCARD
) -> DataFrame:
    """Find the ``k`` most similar overlapping sets ``id_b`` for each ``id_a``, with ``place`` and ``similarity``."""
    members = sets.sizes.attach(sets.members.select("id", "member"))
    frequencies = sets.members.groupBy("member").count()
    hot_keys = materialize(
        frequencies.filter(col("count") > limits.HUB_DEGREE.of(members)).select(
            "member"
        )
    )
    if hot_keys.isEmpty():
        overlaps = symmetrize_pairs(_count_co_occurrences(members))
    else:
        partial_overlaps = _count_co_occurrences(
            skew_aware_join(members, hot_keys, "member", "left_anti")
        )
        overlaps = _add_frequent_member_overlaps(
            partial_overlaps,
            materialize(skew_aware_join(members, hot_keys, "member", "left_semi")),
            k,
        )
    scored = overlaps.select(*PAIR_COLUMNS, measure.value().alias("similarity"))
    return top_k(scored, "id_a", [desc("similarity"), "id_b"], k)


def _count_co_occurrences(members: DataFrame) -> DataFrame:
    """Count shared members per pair of sets. ``members`` must exclude hot keys so the join fan-out is bounded."""
    co_occurrences = tiled_self_join(
        members, "member", "id", largest_key=limits.HUB_DEGREE.of(members)
    )
    return co_occurrences.groupBy(*SIZED_PAIR_COLUMNS).agg(count("*").alias("n_common"))


def _add_frequent_member_overlaps(
    partial_overlaps: DataFrame, frequent_members: DataFrame, k: int
) -> DataFrame:
    """Extend ``partial_overlaps`` with the members that are too frequent for a full self-join.

    Sets with the same frequent members overlap any given set equally on those members, so the smallest
    ``k + 1`` outrank the rest. The rest matter only where they also share an infrequent member.
    """
    partial_overlaps = materialize(partial_overlaps)
    frequent_counts = (
        Sets(frequent_members.drop("size"))
        .count_shared(partial_overlaps)
        .selectExpr(*PAIR_COLUMNS, "n_common AS n_hubs")
    )
    full_overlaps = partial_overlaps.join(frequent_counts, PAIR_COLUMNS, "left")
    full_overlaps = full_overlaps.selectExpr(
        *SIZED_PAIR_COLUMNS, "n_common + coalesce(n_hubs, 0) AS n_common"
    )

    fingerprints = frequent_members.groupBy("id", "size").agg(
        *fingerprint_aggs("member")
    )
    smallest_set_ids = top_k(
        fingerprints, FINGERPRINT_COLUMNS, ["size", "id"], k + 1
    ).select("id")
    candidate_members = materialize(
        skew_aware_join(frequent_members, smallest_set_ids, "id")
    )
    frequent_overlaps = (
        tiled_join(
            add_column_suffix(frequent_members, "_a", "member"),
            add_column_suffix(candidate_members, "_b", "member"),
            "member",
        )
        .filter(col("id_a") != col("id_b"))
        .groupBy(*SIZED_PAIR_COLUMNS)
        .agg(count("*").alias("n_common"))
    )
    return (
        symmetrize_pairs(full_overlaps)
        .unionByName(frequent_overlaps)
        .groupBy(*SIZED_PAIR_COLUMNS)
        .agg(F.max("n_common").alias("n_common"))
    )


def cluster_similar_sets(
    sets: Sets, measure: SetMeasure = JACCARD, threshold: float = 0.5
) -> DataFrame:
    """Cluster sets into the connected components of their similarity graph.

    Columns: ``id``, ``group_id`` (the lowest id in the cluster), ``group_size``.
    Identical sets are linked to their representative instead of to each other.
    """
    representative_edges = sets.copies.select("id", "leader").toDF(*PAIR_COLUMNS)
    edges = (
        _prefix_join(sets.leaders(), measure, threshold, 1)
        .select(*PAIR_COLUMNS)
        .union(representative_edges)
    )
    return connected_components(sets.sizes.table.select("id"), edges)
