"""Skew-aware ranking and aggregation by key. Only groups with hot keys are split across partitions."""

from collections.abc import Callable
from functools import cached_property

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    collect_list,
    desc,
    pmod,
    posexplode,
    row_number,
    sort_array,
    struct,
    xxhash64,
)

from nearkin import limits
from nearkin.operators.joins import skew_aware_join
from nearkin.operators.ranking import Ordering, add_group_row_index
from nearkin.workspace import materialize, repartition_for_compute

ColumnFunction = Callable[[Column], Column]


class GroupSizes:
    """Row counts per key, held in a materialized ``table`` with the ``key`` column and ``size``."""

    def __init__(self, table: DataFrame, key: str):
        self.table = table
        self.key = key

    @classmethod
    def count(cls, df: DataFrame, key: str) -> "GroupSizes":
        return cls(materialize(df.groupBy(key).agg(F.count("*").alias("size"))), key)

    @cached_property
    def largest(self) -> int:
        (size,) = self.table.select("size").orderBy(desc("size")).first() or (0,)
        return size

    def attach(self, df: DataFrame) -> DataFrame:
        """Add the group ``size`` to each row."""
        return skew_aware_join(df, self.table, self.key)

    def _split(
        self, df: DataFrame, max_group_size: int
    ) -> tuple[DataFrame, DataFrame | None]:
        """Add ``size`` and split into groups within the limit, partitioned by key, and larger groups (or None)."""
        skewed_df = None
        if self.largest > max_group_size:
            skewed_keys = materialize(self.table.filter(col("size") > max_group_size))
            df, skewed_df = skew_aware_join(
                df, skewed_keys, self.key, "left_anti"
            ), skew_aware_join(df, skewed_keys, self.key)
        return (
            repartition_for_compute(df, self.key).join(self.table, self.key),
            skewed_df,
        )

    def positions(self, df: DataFrame, order_by: Ordering) -> DataFrame:
        """Add each row's group ``size`` and its zero-based ``position`` within the group."""
        regular_df, skewed_df = self._split(df, limits.GROUP_ROWS.of(df))
        position = (
            row_number()
            .over(Window.partitionBy(self.key).orderBy(*order_by))
            .cast("bigint")
            - 1
        )
        ranked_df = regular_df.withColumn("position", position)
        return (
            ranked_df
            if skewed_df is None
            else ranked_df.unionByName(
                add_group_row_index(skewed_df, self.key, order_by, "position")
            )
        )

    def fold(
        self,
        df: DataFrame,
        value: Column,
        max_group_size: int,
        summarise: ColumnFunction,
        combine: ColumnFunction,
        finish: ColumnFunction = lambda summary: summary,
        shortcut: ColumnFunction | None = None,
    ) -> DataFrame:
        """Aggregate each group to its key, ``size`` and ``result``, collecting up to about ``max_group_size`` values at once.

        ``summarise`` reduces a list of values to a fixed-length array. Skewed groups are salted into several
        lists whose partial results are merged element-wise with the aggregate ``combine``. ``finish`` converts
        the array to the result. ``shortcut`` optionally replaces both steps for groups that fit in one list.
        """
        regular_df, skewed_df = self._split(df, max_group_size)
        values_agg = collect_list(value).alias("_values")
        values_col = col("_values")
        result_col = shortcut(values_col) if shortcut else finish(summarise(values_col))
        regular_results = (
            regular_df.groupBy(self.key, "size")
            .agg(values_agg)
            .select(self.key, "size", result_col.alias("result"))
        )
        if skewed_df is None:
            return regular_results

        salt = pmod(xxhash64(*df.columns), ceil(col("size") / max_group_size))
        salted_df = repartition_for_compute(
            skewed_df.withColumn("_salt", salt), self.key, "_salt"
        )
        merged_df = (
            salted_df.groupBy(self.key, "size", "_salt")
            .agg(values_agg)
            .select(
                self.key,
                "size",
                posexplode(summarise(values_col)).alias("slot", "entry"),
            )
            .groupBy(self.key, "size", "slot")
            .agg(combine(col("entry")).alias("entry"))
            .groupBy(self.key, "size")
            .agg(
                sort_array(collect_list(struct("slot", "entry")))["entry"].alias(
                    "result"
                )
            )
        )
        return regular_results.unionByName(
            merged_df.withColumn("result", finish(col("result")))
        )
