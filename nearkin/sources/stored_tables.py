"""Incrementally written Parquet tables. Writes are idempotent per batch number.

Each batch is written as a layer. Once a tier reaches ``fan_in`` layers, they are compacted into one
layer of the next tier. This keeps both write amplification and the number of live layers logarithmic.

Rows are sorted by a hash bucket of their lookup keys. Lookups push a filter on those buckets down to
the scan, so that Parquet can skip pages with no matching bucket.
"""

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, lit, pmod, xxhash64
from pyspark.sql.types import StructType

from nearkin.operators.joins import semi_join_batch
from nearkin.sources.versions import (
    Version,
    list_committed_versions,
    list_live_versions,
    new_version,
    get_next_version_number,
)

IS_DELETED = "is_deleted"

N_PARTS = 4096
COMPACTION_FAN_IN = 8


class _StoredTable:
    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        schema: str,
        keys: Sequence[str] = (),
        fan_in: int = COMPACTION_FAN_IN,
    ):
        self.spark = spark
        self.folder = folder
        self.keys = list(keys)
        self.fan_in = fan_in
        self.columns = StructType.fromDDL(schema).names
        self._layout = StructType.fromDDL(
            f"{schema}, {IS_DELETED} boolean, _batch bigint, _part int"
        )

    def exists(self) -> bool:
        return bool(list_committed_versions(self.spark, self.folder))

    def has_batch(self, batch_id: int) -> bool:
        return bool(list_committed_versions(self.spark, self.folder, batch_id))

    def _combine(self, layers: list[DataFrame]) -> DataFrame:
        """Union the layers, given oldest first, into one DataFrame."""
        return reduce(DataFrame.unionByName, layers)

    def _part(self) -> Column:
        key_columns = [
            col(name).cast(self._layout[name].dataType) for name in self.keys
        ]
        return pmod(xxhash64(lit(0), *key_columns), lit(N_PARTS)).cast("int")

    def _load(self, version: Version) -> DataFrame:
        return self.spark.read.schema(self._layout).parquet(version.path)

    def _current(self, keys_of: DataFrame | None) -> DataFrame:
        layers = [
            self._load(version)
            for version in list_live_versions(self.spark, self.folder)
        ]
        if not layers:
            return self.spark.createDataFrame([], self._layout).limit(0)
        if keys_of is not None:
            buckets = [
                str(bucket)
                for (bucket,) in keys_of.select(self._part()).distinct().collect()
            ]
            bucket_filter = (
                f"_part IN ({', '.join(buckets) or 'NULL'})"
                if 2 * len(buckets) < N_PARTS
                else "true"
            )
            layers = [
                semi_join_batch(layer.filter(bucket_filter), keys_of, self.keys)
                for layer in layers
            ]
        return self._combine(layers).filter(~col(IS_DELETED))

    def _add(self, df: DataFrame, batch_id: int) -> None:
        if self.has_batch(batch_id):
            return
        is_deleted = col(IS_DELETED) if IS_DELETED in df.columns else lit(False)
        layers = [
            df.select(
                *self.columns, is_deleted, lit(batch_id).cast("bigint"), self._part()
            ).toDF(*self._layout.names)
        ]
        live_versions, tier = list_live_versions(self.spark, self.folder), 0
        if any(version.number > batch_id and version.tier for version in live_versions):
            raise ValueError(
                f"Batch {batch_id} comes after later batches have been compacted."
            )
        is_latest = not live_versions or live_versions[-1].number < batch_id
        while (
            is_latest
            and len(
                tier_versions := [
                    version for version in live_versions if version.tier == tier
                ]
            )
            >= self.fan_in - 1
        ):
            layers, tier = [*map(self._load, tier_versions), *layers], tier + 1
        layer = self._combine(layers)
        if len(layers) > len(live_versions):
            layer = layer.filter(~col(IS_DELETED))
        with new_version(self.spark, self.folder, batch_id, tier) as path:
            (layer.sortWithinPartitions("_part") if self.keys else layer).write.parquet(
                path
            )


class AppendTable(_StoredTable):
    """An append-only table that supports lookups by ``keys``. Batch numbers must be increasing."""

    def append(self, df: DataFrame, batch_id: int) -> None:
        self._add(df.select(*self.columns), batch_id)

    def read(self, keys_of: DataFrame | None = None) -> DataFrame:
        """Return all rows, optionally filtered to the keys in ``keys_of``."""
        return self._current(keys_of).select(*self.columns)

    def read_batch(self, batch_id: int) -> DataFrame:
        return (
            self._current(None).filter(col("_batch") == batch_id).select(*self.columns)
        )


class KeyedTable(_StoredTable):
    """An upsert table with ``keys`` as its primary key. Batch numbers, if given, must be increasing."""

    def read(self, keys_of: DataFrame | None = None) -> DataFrame:
        """Return the current rows, optionally filtered to the keys in ``keys_of``."""
        return self._current(keys_of).select(*self.columns)

    def merge(self, changes_df: DataFrame, batch_id: int | None = None) -> None:
        """Upsert one row per key, or delete the key where the optional ``is_deleted`` column is true."""
        self._add(
            changes_df,
            (
                get_next_version_number(self.spark, self.folder)
                if batch_id is None
                else batch_id
            ),
        )

    def _combine(self, layers: list[DataFrame]) -> DataFrame:
        """Return the latest row per key. Layers are only filtered, by an anti join on the keys of later layers."""
        *older_layers, latest_layer = layers
        if not older_layers:
            return latest_layer
        older_df = super()._combine(older_layers).alias("row")
        max_batch_df = (
            super()
            ._combine(layers[1:])
            .groupBy(*self.keys)
            .agg(F.max("_batch").alias("_batch"))
            .alias("latest")
        )
        key_conditions = [
            col(f"row.{key}") == col(f"latest.{key}") for key in self.keys
        ]
        return older_df.join(
            max_batch_df,
            [*key_conditions, expr("row._batch < latest._batch")],
            "left_anti",
        ).unionByName(latest_layer)
