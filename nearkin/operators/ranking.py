"""Top-k selection and consecutive row indexing without sorting a whole table or group in one task."""

from collections.abc import Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    expr,
    monotonically_increasing_id,
    row_number,
    shiftright,
    sort_array,
    struct,
)

from nearkin.operators.joins import to_column_names, skew_aware_join
from nearkin.workspace import materialize, get_shuffle_partition_count

Ordering = Sequence[Column | str]

# monotonically_increasing_id stores the row number in this many low bits and the partition id in the upper bits.
ROW_BITS = 33


def top_k(
    df: DataFrame, group_cols: str | Sequence[str], order_by: Ordering, k: int
) -> DataFrame:
    """Return the first ``k`` rows of each group, with their 1-based rank in ``place``.

    Spark also applies the limit before the shuffle, so each task emits at most ``k`` rows per group.
    This holds for ``k`` up to ``spark.sql.optimizer.windowGroupLimitThreshold`` (1,000 by default).
    """
    rank = row_number().over(
        Window.partitionBy(*to_column_names(group_cols)).orderBy(*order_by)
    )
    return df.withColumn("place", rank).filter(col("place") <= k)


def collect_by_rank(value_col: str) -> Column:
    """Aggregate ``value_col`` of a ``top_k`` group into an array ordered by rank."""
    return sort_array(collect_list(struct("place", value_col)))[value_col]


def add_row_index(df: DataFrame, order_by: Ordering, index_col: str) -> DataFrame:
    """Add a consecutive 0-based row index in ``order_by`` order.

    Range partitions are sorted in parallel; only their row counts are collected to the driver.
    """
    n_partitions = get_shuffle_partition_count(df)
    sorted_df = materialize(
        df.repartitionByRange(n_partitions, *order_by)
        .sortWithinPartitions(*order_by)
        .withColumn("_tick", monotonically_increasing_id())
    )
    partition_id = shiftright("_tick", ROW_BITS).cast("int")
    partition_sizes = dict(sorted_df.groupBy(partition_id).count().collect())
    offsets = accumulate(
        (partition_sizes.get(i, 0) for i in range(n_partitions)), initial=0
    )
    partition_offset = expr(f"array({','.join(f'{offset}L' for offset in offsets)})")[
        partition_id
    ]
    return sorted_df.withColumn(
        index_col, partition_offset + col("_tick").bitwiseAND(2**ROW_BITS - 1)
    ).drop("_tick")


def add_group_row_index(
    df: DataFrame, group_col: str, order_by: Ordering, index_col: str
) -> DataFrame:
    """Add a 0-based row index per group in ``order_by`` order, for groups too large for a window function."""
    indexed = add_row_index(df, [group_col, *order_by], index_col)
    offsets = indexed.groupBy(group_col).agg(F.min(index_col).alias("_start"))
    return (
        skew_aware_join(indexed, offsets, group_col)
        .withColumn(index_col, col(index_col) - col("_start"))
        .drop("_start")
    )


def build_dense_id_lookup(
    df: DataFrame, key_cols: str | Sequence[str], id_col: str
) -> DataFrame:
    """Build a lookup table that assigns consecutive 0-based ids to the distinct keys in ascending order."""
    key_cols = to_column_names(key_cols)
    return add_row_index(df.select(*key_cols).distinct(), key_cols, id_col)
