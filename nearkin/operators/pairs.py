"""Transformations for DataFrames of pairs, identified by the columns ``id_a`` and ``id_b``."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count

from nearkin import limits
from nearkin.operators.joins import (
    replicate_rows,
    skew_aware_join,
    join_pair_attributes,
    add_column_suffix,
    tiled_join,
)
from nearkin.workspace import materialize

PAIR_COLUMNS = ["id_a", "id_b"]


def _swap_suffix(name: str) -> str:
    new_suffix = {"_a": "_b", "_b": "_a"}.get(name[-2:])
    return name[:-2] + new_suffix if new_suffix else name


def swap_where(pairs: DataFrame, condition: str) -> DataFrame:
    """Swap every ``_a`` column with its ``_b`` column in the rows that meet ``condition``."""
    return pairs.selectExpr(
        *[
            f"if({condition}, {_swap_suffix(name)}, {name}) AS {name}"
            for name in pairs.columns
        ]
    )


def canonicalize_pairs(pairs: DataFrame) -> DataFrame:
    """Order each pair so that ``id_a`` is the smaller id."""
    return swap_where(pairs, "id_a > id_b")


def symmetrize_pairs(pairs: DataFrame) -> DataFrame:
    """Return every pair in both directions, using a single pass over the input."""
    return swap_where(replicate_rows(pairs, "_turn", 2), "_turn = 1").drop("_turn")


def clean_pairs(pairs: DataFrame) -> DataFrame:
    """Drop self-pairs and null ids, then deduplicate unordered pairs, counting occurrences in ``n_listed``."""
    valid_pairs = pairs.select(*PAIR_COLUMNS).filter(col("id_a") != col("id_b"))
    return (
        canonicalize_pairs(valid_pairs)
        .groupBy(*PAIR_COLUMNS)
        .agg(count("*").alias("n_listed"))
    )


def deduplicate_pairs(pairs: DataFrame) -> DataFrame:
    """Deduplicate pairs found by multiple hash tables, keeping the highest ``similarity``."""
    return pairs.groupBy(*PAIR_COLUMNS).agg(F.max("similarity").alias("similarity"))


def with_names(pairs: DataFrame, names: DataFrame) -> DataFrame:
    """Add ``name_a`` and ``name_b`` from a lookup table of ``id`` and ``name``. Unmatched ids get null."""
    return join_pair_attributes(pairs, names.select("id", "name"), "left")


def has_many_copies(df: DataFrame, dedup_keys: Sequence[str | Column]) -> bool:
    """Return whether any ``dedup_keys`` value repeats often enough to justify deduplicating before comparison."""
    return (
        not df.groupBy(*dedup_keys)
        .count()
        .filter(col("count") > limits.COPIES.of(df))
        .isEmpty()
    )


def map_to_representatives(df: DataFrame, dedup_keys: Sequence[str]) -> DataFrame:
    """Map each ``id`` to the minimum id with equal ``dedup_keys`` (``leader``) and the group size (``n_copies``)."""
    representatives = df.groupBy(*dedup_keys).agg(
        F.min("id").alias("leader"), count("*").alias("n_copies")
    )
    return materialize(
        skew_aware_join(df, representatives, dedup_keys).select(
            "id", "leader", "n_copies"
        )
    )


def keep_representatives(df: DataFrame, duplicate_map: DataFrame) -> DataFrame:
    """Keep the rows whose ``id`` is the representative of its duplicate group, adding ``n_copies``."""
    return skew_aware_join(
        df, duplicate_map.filter(col("id") == col("leader")).drop("leader"), "id"
    )


def expand_duplicates(
    pairs: DataFrame, duplicate_map_a: DataFrame, duplicate_map_b: DataFrame
) -> DataFrame:
    """Expand pairs of representatives into pairs of all the ids in their duplicate groups."""
    expanded = pairs.withColumnsRenamed({"id_a": "leader_a", "id_b": "leader_b"})
    for duplicate_map, suffix in ((duplicate_map_a, "_a"), (duplicate_map_b, "_b")):
        expanded = tiled_join(
            materialize(expanded),
            add_column_suffix(duplicate_map.select("leader", "id"), suffix),
            "leader" + suffix,
        )
    return expanded.select(*pairs.columns)


def expand_self_join_duplicates(
    pairs: DataFrame, self_pairs: DataFrame, duplicate_map: DataFrame
) -> DataFrame:
    """Apply ``expand_duplicates`` to a self-join. ``self_pairs`` pairs each duplicated representative with itself."""
    expanded = expand_duplicates(
        symmetrize_pairs(pairs).unionByName(self_pairs), duplicate_map, duplicate_map
    )
    return expanded.filter(col("id_a") < col("id_b"))
