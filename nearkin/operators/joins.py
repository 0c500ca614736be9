"""Joins that keep tasks balanced when join keys are skewed."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    bit_or,
    broadcast,
    explode,
    expr,
    lit,
    pmod,
    sequence,
    xxhash64,
)
from pyspark.sql.types import IntegralType

from nearkin import limits
from nearkin.operators.sampling import is_sampled
from nearkin.workspace import materialize, repartition_for_compute

# Expected number of sampled rows for a key that exactly fills one tile.
SAMPLES_PER_TILE = 50

# Number of 64-bit words in the ``bloom_prefilter`` filter, regardless of the number of keys.
BLOOM_FILTER_WORDS = 2**19

SALT_COLUMNS = ["_left_stripe", "_right_stripe"]


def to_column_names(columns: str | Sequence[str]) -> list[str]:
    return [columns] if isinstance(columns, str) else list(columns)


def add_column_suffix(
    df: DataFrame, suffix: str, exclude: str | Sequence[str] = ()
) -> DataFrame:
    """Append ``suffix`` to every column name except those in ``exclude``."""
    exclude = to_column_names(exclude)
    return df.toDF(*[name if name in exclude else name + suffix for name in df.columns])


def _with_key_hash(df: DataFrame, on: Sequence[str]) -> DataFrame:
    """Add ``_key_hash``. As the leading join key, it also resolves most sort-merge comparisons in one 64-bit word."""
    key_exprs = [
        f"bigint({key})" if isinstance(df.schema[key].dataType, IntegralType) else key
        for key in on
    ]
    return df.selectExpr("*", f"xxhash64({', '.join(key_exprs)}) AS _key_hash")


def skew_aware_join(
    left: DataFrame, right: DataFrame, on: str | Sequence[str], how: str = "inner"
) -> DataFrame:
    """Equi-join so that adaptive query execution (AQE) can split a hot key across tasks.

    Spark splits a skewed partition only if the join has its own shuffle on both sides, which is not
    the case when it shares its partitioning with an upstream or downstream aggregation. Adding the
    key's hash to the join keys prevents that. A side that turns out to be small is still broadcast.
    """
    on = to_column_names(on)
    return (
        _with_key_hash(left, on)
        .join(_with_key_hash(right, on), ["_key_hash", *on], how)
        .drop("_key_hash")
    )


def join_pair_attributes(
    pairs: DataFrame, attributes: DataFrame, how: str = "inner"
) -> DataFrame:
    """Join ``attributes``, keyed by ``id``, on both ``id_a`` and ``id_b``, suffixing its columns ``_a`` and ``_b``."""
    return skew_aware_join(
        skew_aware_join(pairs, add_column_suffix(attributes, "_a"), "id_a", how),
        add_column_suffix(attributes, "_b"),
        "id_b",
        how,
    )


def semi_join_batch(table: DataFrame, batch: DataFrame, on: Sequence[str]) -> DataFrame:
    """Return rows of ``table`` whose key is in ``batch``. A small, materialized batch avoids shuffling the table."""
    return skew_aware_join(table, batch.select(*on).distinct(), on, "left_semi").select(
        *table.columns
    )


def bloom_prefilter(
    table: DataFrame, keys: DataFrame, on: str | Sequence[str]
) -> DataFrame:
    """Prefilter ``table`` ahead of a join to rows whose key is in ``keys``, with possible false positives.

    Uses a broadcast Bloom filter of bounded size, so the table is not shuffled.
    """

    def with_bit_position(df: DataFrame) -> DataFrame:
        bit_exprs = (
            f"pmod(shiftright(_key_hash, 6), {BLOOM_FILTER_WORDS}) AS _word",
            "shiftleft(1L, int(_key_hash & 63)) AS _bit",
        )
        return _with_key_hash(df, to_column_names(on)).selectExpr("*", *bit_exprs)

    bloom_filter = (
        with_bit_position(keys).groupBy("_word").agg(bit_or("_bit").alias("_bits"))
    )
    return (
        with_bit_position(table)
        .join(broadcast(bloom_filter), "_word")
        .filter("(_bits & _bit) <> 0")
        .select(*table.columns)
    )


def anti_join_batch(batch: DataFrame, table: DataFrame, on: Sequence[str]) -> DataFrame:
    """Return rows of ``batch`` whose key is not in ``table``. A plain anti-join would shuffle the whole table."""
    return skew_aware_join(
        batch, semi_join_batch(table.select(*on), batch, on), on, "left_anti"
    )


def find_oversized_keys(
    left: DataFrame,
    right: DataFrame,
    on: Sequence[str],
    tile_rows: int,
    condition: str,
    sample_by: Sequence[str] = (),
) -> DataFrame | None:
    """Return the keys that meet ``condition`` on ``_left_fill`` and ``_right_fill``, or None if there are none.

    Each fill column is the key's row count on that side divided by ``tile_rows``. It is estimated from a sample
    and affects only partitioning, never results. ``sample_by`` optionally names one column per side that is
    unique within a key. Rows are then sampled by its hash, a predicate that Spark can push down below joins.
    """
    fraction = min(SAMPLES_PER_TILE / tile_rows, 1.0)
    sides = [left, right]
    if sample_by:
        sides = [
            side.filter(is_sampled(fraction, 0, name))
            for side, name in zip(sides, sample_by, strict=True)
        ]
    sampled_keys = (
        sides[0]
        .selectExpr(*on, "true AS _left")
        .union(sides[1].selectExpr(*on, "false"))
    )
    sampled_keys = sampled_keys if sample_by else sampled_keys.sample(fraction, seed=0)
    size_estimates = sampled_keys.groupBy(*on).agg(
        expr(f"greatest(count_if(_left), 1) / {fraction * tile_rows}d AS _left_fill"),
        expr(
            f"greatest(count_if(NOT _left), 1) / {fraction * tile_rows}d AS _right_fill"
        ),
    )
    oversized_keys = size_estimates.filter(condition)
    return None if oversized_keys.isEmpty() else materialize(oversized_keys)


def find_skewed_keys(
    left: DataFrame, right: DataFrame, on: Sequence[str], sample_by: Sequence[str] = ()
) -> DataFrame | None:
    """Return the keys whose estimated join output exceeds one tile. See ``find_oversized_keys``."""
    return find_oversized_keys(
        left,
        right,
        on,
        limits.JOIN_TILE_ROWS.of(left),
        "_left_fill * _right_fill > 1",
        sample_by,
    )


def salt_skewed_keys(
    left: DataFrame, right: DataFrame, on: Sequence[str], skewed_keys: DataFrame | None
) -> tuple[DataFrame, DataFrame, list[str]]:
    """Salt each skewed key into a grid of tiles. Return both sides and the join keys that identify a tile.

    Each row gets one salt value for its own side and is replicated for every salt value of the other,
    so each pair of matching rows is joined in exactly one tile.
    """

    def add_salt_columns(df: DataFrame, prefix: str, other_prefix: str) -> DataFrame:
        n_salts, n_other_salts = (
            expr(f"coalesce(ceil({name}_fill), 1)") for name in (prefix, other_prefix)
        )
        return (
            skew_aware_join(df, skewed_keys, on, "left")
            .withColumn(f"{prefix}_stripe", pmod(xxhash64(*df.columns), n_salts))
            .withColumn(
                f"{other_prefix}_stripe", explode(sequence(lit(0), n_other_salts - 1))
            )
            .drop("_left_fill", "_right_fill")
        )

    if skewed_keys is not None:
        left, right, on = (
            add_salt_columns(left, "_left", "_right"),
            add_salt_columns(right, "_right", "_left"),
            [*on, *SALT_COLUMNS],
        )
    if len(on) == 1:
        return left, right, list(on)
    return _with_key_hash(left, on), _with_key_hash(right, on), ["_key_hash", *on]


def salted_join(
    left: DataFrame, right: DataFrame, on: Sequence[str], skewed_keys: DataFrame | None
) -> DataFrame:
    """Join like ``tiled_join``, using a precomputed result of ``find_skewed_keys``."""
    left, right, join_keys = salt_skewed_keys(left, right, on, skewed_keys)
    return (
        repartition_for_compute(left, *join_keys)
        .join(right, join_keys)
        .drop("_key_hash", *SALT_COLUMNS)
    )


def tiled_join(
    left: DataFrame,
    right: DataFrame,
    on: str | Sequence[str],
    largest_key: int | None = None,
) -> DataFrame:
    """Run a many-to-many inner equi-join in which each task processes at most one tile of any key.

    AQE cannot balance such a join because it only considers input bytes, and a key that is small on
    both sides may still produce most of the output. Estimating key sizes costs an extra scan of the
    inputs, which is skipped if ``largest_key``, the maximum row count per key, fits in one tile.
    """
    on = to_column_names(on)
    all_keys_fit = largest_key is not None and largest_key <= limits.JOIN_TILE_ROWS.of(
        left
    )
    return salted_join(
        left, right, on, None if all_keys_fit else find_skewed_keys(left, right, on)
    )


def tiled_self_join(
    df: DataFrame,
    on: str | Sequence[str],
    order_by: str,
    largest_key: int | None = None,
) -> DataFrame:
    """Self-join on ``on``, returning each pair once, with suffixes ``_a`` and ``_b`` in ascending ``order_by`` order."""
    joined = tiled_join(
        add_column_suffix(df, "_a", on),
        add_column_suffix(df, "_b", on),
        on,
        largest_key,
    )
    return joined.filter(f"{order_by}_a < {order_by}_b")


def replicate_rows(df: DataFrame, index_column: str, n_replicas: int) -> DataFrame:
    """Repeat every row ``n_replicas`` times, with a zero-based replica index in ``index_column``."""
    return df.selectExpr(
        "*", f"explode(sequence(0, {n_replicas - 1})) AS {index_column}"
    )


def deterministic_salt(n_salts: int, *columns: str | Column) -> Column:
    """Return a salt in ``[0, n_salts)`` that depends only on ``columns``, so it is stable across task retries."""
    return pmod(xxhash64(*columns), lit(n_salts))
