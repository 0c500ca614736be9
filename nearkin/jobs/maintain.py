"""Stored tables that are incrementally maintained from batches of new ratings.

Batch numbers must be ascending. After an interruption, resubmit the unfinished batch with the same number.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    bool_or,
    coalesce,
    col,
    count,
    explode,
    expr,
    isnull,
    struct,
    when,
    zip_with,
)

from nearkin import limits
from nearkin.functions.overlap import JACCARD
from nearkin.operators.joins import (
    skew_aware_join,
    join_pair_attributes,
    anti_join_batch,
)
from nearkin.operators.pairs import PAIR_COLUMNS
from nearkin.operators.ratings import (
    KEY_COLUMNS,
    get_distinct_keys,
    is_valid,
    get_latest_ratings,
)
from nearkin.operators.set_join import similar_sets
from nearkin.operators.sets import OVERLAP_UPPER_BOUND, Sets, bitmap_agg
from nearkin.sources.shop import RATING_SCHEMA
from nearkin.sources.stored_tables import IS_DELETED, AppendTable, KeyedTable
from nearkin.workspace import run_concurrently, materialize

ITEM_PAIR = ["item_a", "item_b"]

# Rebuild fully when a batch exceeds this fraction of all interactions: it affects most items,
# so filtering out the rest would cost more than it saves.
REBUILD_FRACTION = 0.1


class LatestRatings:
    """Maintains the latest rating per user and item in ``table``; invalid rows go to ``rejected``."""

    def __init__(self, spark: SparkSession, folder: str):
        self.table = KeyedTable(spark, f"{folder}/ratings", RATING_SCHEMA, KEY_COLUMNS)
        self.rejected = AppendTable(spark, f"{folder}/rejected", RATING_SCHEMA)

    def merge(self, batch: DataFrame, batch_no: int) -> None:
        """Upsert a batch of ratings, ignoring late-arriving rows that are older than the stored rating."""
        self.rejected.append(batch.filter(~is_valid()), batch_no)
        recency = struct("rated_at", "rating")
        existing = self.table.read(keys_of=batch).select(
            *KEY_COLUMNS, recency.alias("stored")
        )
        incoming = get_latest_ratings(batch.filter(is_valid())).join(
            existing, KEY_COLUMNS, "left"
        )
        self.table.merge(incoming.filter(isnull("stored") | (recency > col("stored"))))


class SimilarProducts:
    """Maintains the item ``pairs`` whose audiences meet a Jaccard similarity threshold.

    The underlying user-item interactions are stored twice, for lookup by user (``histories``) and by item
    (``audiences``). An ``index`` of each audience's size and bitmap prunes most items from a refresh.
    """

    def __init__(self, spark: SparkSession, folder: str, threshold: float = 0.5):
        self.threshold = threshold
        self.histories = AppendTable(
            spark, f"{folder}/histories", "member bigint, id bigint", ["member"]
        )
        self.audiences = AppendTable(
            spark, f"{folder}/audiences", "id bigint, member bigint", ["id"]
        )
        self.index = KeyedTable(
            spark,
            f"{folder}/index",
            "id bigint, size bigint, bitmap array<bigint>",
            ["id"],
        )
        pair_schema = "item_a bigint, item_b bigint, n_common bigint, similarity double"
        self.pairs = KeyedTable(spark, f"{folder}/pairs", pair_schema, ITEM_PAIR)

    def refresh(self, batch: DataFrame, batch_no: int) -> DataFrame:
        """Update the pairs to match a full rebuild, and return those whose similarity changed.

        Columns: ``item_a``, ``item_b``, ``change_kind``, ``old_similarity``, ``new_similarity``.
        """
        incoming = materialize(get_distinct_keys(batch).toDF("member", "id"))
        self.histories.append(
            anti_join_batch(
                incoming, self.histories.read(keys_of=incoming), incoming.columns
            ),
            batch_no,
        )
        new_interactions = self.histories.read_batch(batch_no)
        run_concurrently(
            lambda: self.audiences.append(new_interactions, batch_no),
            lambda: self._reindex(new_interactions, batch_no),
        )
        interactions = self.audiences.read()
        if (
            self.pairs.exists()
            and new_interactions.count() <= REBUILD_FRACTION * interactions.count()
        ):
            existing, recomputed = self._revised(new_interactions)
        else:
            existing = self.pairs.read()
            recomputed = self._join(interactions)

        old_pairs = existing.toDF(*ITEM_PAIR, "old_common", "old_similarity")
        old = col("old_similarity")
        new = col("similarity")
        is_changed = ~old.eqNullSafe(new) | (col("old_common") != col("n_common"))
        changes = materialize(
            old_pairs.join(recomputed, ITEM_PAIR, "full").filter(is_changed)
        )
        self.pairs.merge(changes.withColumn(IS_DELETED, new.isNull()), batch_no)

        change_kind = (
            when(old.isNull(), "added")
            .when(new.isNull(), "removed")
            .otherwise("changed")
        )
        similarity_changes = changes.filter(~old.eqNullSafe(new))
        return similarity_changes.select(
            *ITEM_PAIR,
            change_kind.alias("change_kind"),
            old,
            new.alias("new_similarity"),
        )

    def _reindex(self, new_interactions: DataFrame, batch_no: int) -> None:
        deltas = new_interactions.groupBy("id").agg(
            count("*").alias("size"), bitmap_agg()
        )
        joined = deltas.join(
            self.index.read(keys_of=new_interactions).toDF(
                "id", "old_size", "old_bitmap"
            ),
            "id",
            "left",
        )
        merged_bitmap = coalesce(
            zip_with("bitmap", "old_bitmap", lambda new, old: new.bitwiseOR(old)),
            "bitmap",
        )
        self.index.merge(
            joined.select(
                "id",
                expr("size + coalesce(old_size, 0) AS size"),
                merged_bitmap.alias("bitmap"),
            ),
            batch_no,
        )

    def _join(self, interactions: DataFrame) -> DataFrame:
        similar_pairs = similar_sets(Sets(interactions), JACCARD, self.threshold)
        return similar_pairs.select(*PAIR_COLUMNS, "n_common", "similarity").toDF(
            *self.pairs.columns
        )

    def _revised(self, new_interactions: DataFrame) -> tuple[DataFrame, DataFrame]:
        """Return the stored pairs that may have changed, and their replacements.

        The similarity join is rerun only for ``_rising_items``. The similarity of any other pair can only
        decrease as an audience grows, so it is recomputed from the sizes in the index.
        """
        candidate_items = self._rising_items(new_interactions)
        existing = self.pairs.read()
        flags = candidate_items.selectExpr("id", "true AS rises").union(
            new_interactions.selectExpr("id", "false")
        )
        flags = flags.groupBy("id").agg(bool_or("rises").alias("rises"))
        flagged = join_pair_attributes(
            existing.toDF(*PAIR_COLUMNS, "n_common", "similarity"), flags, "left"
        )
        affected = materialize(
            flagged.filter("rises_a IS NOT NULL OR rises_b IS NOT NULL")
        )

        to_rescore = affected.filter("(rises_a AND rises_b) IS NOT TRUE")
        sizes = self.index.read(
            keys_of=to_rescore.select(explode(array(*PAIR_COLUMNS)).alias("id"))
        ).drop("bitmap")
        to_rescore = join_pair_attributes(to_rescore, sizes).filter(
            JACCARD.reaches(self.threshold)
        )
        rejoined = self._join(materialize(self.audiences.read(keys_of=candidate_items)))
        recomputed = rejoined.union(
            to_rescore.select(*PAIR_COLUMNS, "n_common", JACCARD.value())
        )
        return affected.select(*PAIR_COLUMNS, "n_common", "similarity"), recomputed

    def _rising_items(self, new_interactions: DataFrame) -> DataFrame:
        """Return candidate items covering both sides of every similar pair that gained a common user.

        Candidate pairs come from users with a new interaction and are pruned by the index's overlap upper
        bound. For hub users, who have too many items to enumerate pairs, all items are included.
        """
        histories = materialize(self.histories.read(keys_of=new_interactions))
        hub_users = (
            histories.groupBy("member")
            .count()
            .filter(col("count") > limits.HUB_DEGREE.of(histories))
        )
        non_hub_histories = skew_aware_join(histories, hub_users, "member", "left_anti")
        new_cooccurrences = skew_aware_join(
            new_interactions.toDF("member", "id_a"),
            non_hub_histories.toDF("member", "id_b"),
            "member",
        ).filter("id_a != id_b")
        candidate_pairs = join_pair_attributes(
            new_cooccurrences.select(*PAIR_COLUMNS),
            materialize(self.index.read(keys_of=histories)),
        )
        candidate_pairs = candidate_pairs.filter(
            JACCARD.reaches(self.threshold, OVERLAP_UPPER_BOUND)
        ).select(*PAIR_COLUMNS)
        item_ids = candidate_pairs.select(explode(array(*PAIR_COLUMNS)).alias("id"))
        return materialize(
            item_ids.union(
                skew_aware_join(histories, hub_users, "member", "left_semi").select(
                    "id"
                )
            ).distinct()
        )
