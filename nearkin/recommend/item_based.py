"""Item-based collaborative filtering: a weighted mean of the user's own ratings of similar items.

The weight of a co-rated item pair is the Pearson correlation of their ratings if their rater sets meet
a Jaccard threshold (``gate``), and 0 otherwise. The full weight matrix is not stored: non-zero weights
are looked up through an index, for the requested items only. Zero weights do not contribute to the mean
but rank ahead of negative weights, so they are looked up only where they can affect the result.

Items with identical raters and ratings, such as items in a bundle, are *duplicates*: they have the same
weight to any other item. Ties are broken by lowest id, so only the first few duplicates can be neighbours.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    desc,
    expr,
    lit,
    max_by,
    try_divide,
    var_pop,
    when,
)

from nearkin import limits
from nearkin.functions.numeric import (
    EPSILON,
    zero_if_negligible,
    ratio_or_zero,
    round_for_comparison,
)
from nearkin.functions.overlap import JACCARD
from nearkin.operators.groups import GroupSizes
from nearkin.operators.joins import (
    skew_aware_join,
    join_pair_attributes,
    bloom_prefilter,
    tiled_join,
    tiled_self_join,
)
from nearkin.operators.meetings import meetings_of
from nearkin.operators.pairs import PAIR_COLUMNS, symmetrize_pairs
from nearkin.operators.ranking import top_k
from nearkin.operators.ratings import (
    KEY_COLUMNS,
    RATING_COLUMNS,
    get_distinct_keys,
    has_key,
)
from nearkin.operators.set_join import find_prefix_candidates, prefixes, similar_sets
from nearkin.operators.sets import (
    FINGERPRINT_COLUMNS,
    OVERLAP_UPPER_BOUND,
    SIZED_PAIR_COLUMNS,
    Sets,
    audiences,
    bitmap_agg,
    fingerprint_aggs,
)
from nearkin.sources.versions import get_current_version_path, new_version
from nearkin.workspace import run_concurrently, materialize, repartition_for_compute

JACCARD_THRESHOLD = 0.5
N_NEIGHBOURS = 5
FALLBACK_RATING = 4.0

# A weighted mean yields no prediction if its numerator or denominator is smaller than this in magnitude.
SUM_EPSILON = 1e-6

# Above this ratio of requested keys to rated keys, pairing all of each user's items is cheaper than per-candidate lookups.
LARGE_KEY_FRACTION = 0.1

ITEM_PAIR_COLUMNS = ["item_id", "neighbour_item"]
USER_NEIGHBOUR_COLUMNS = ["user_id", "neighbour_item"]


def build_rater_sets(
    training: DataFrame, gate_ratings: DataFrame | None = None
) -> Sets:
    """Build each item's rater set, with the count ``n``, ``mean`` and ``variance`` of training ratings per item and rater.

    Raters who appear only in ``gate_ratings`` are included as members with no ratings.
    """
    ratings = training.select(*RATING_COLUMNS)
    if gate_ratings is not None:
        ratings = ratings.union(
            gate_ratings.filter(has_key()).select(*KEY_COLUMNS, lit(None))
        )
    rating_stats = ratings.groupBy(
        col("item_id").alias("id"), col("user_id").alias("member")
    ).agg(
        count("rating").alias("n"),
        when(F.min("rating") == F.max("rating"), F.min("rating"))
        .otherwise(avg("rating"))
        .alias("mean"),
        var_pop("rating").alias("variance"),
    )
    return _build_sets_with_stats(materialize(rating_stats))


def _build_sets_with_stats(rating_stats: DataFrame) -> Sets:
    """Build sets whose summaries include a nullable ``mean_rating`` and a fingerprint shared by duplicate items."""
    mean_rating = expr("try_divide(sum(n * mean), sum(n)) AS mean_rating")
    summaries = rating_stats.groupBy("id").agg(
        count("*").alias("size"),
        bitmap_agg(),
        *fingerprint_aggs("member", "n", "mean", "variance"),
        mean_rating,
    )
    return Sets(rating_stats, materialize(summaries))


def _compute_pair_moments(
    common_raters: DataFrame, pair_columns: list[str], n_raters_expr: str = "1"
) -> DataFrame:
    """Aggregate rating statistics over each item pair's common raters, counting every combination of repeated ratings."""
    weight = f"{n_raters_expr} * n_a * n_b"
    agg_exprs = [
        f"coalesce(sum({n_raters_expr}), 0) AS n_common",
        f"sum({weight}) AS n",
    ]
    agg_exprs.append(f"sum({weight} * mean_a * mean_b) AS products")
    for side in "ab":
        mean, variance = (
            f"if(n_a * n_b > 0, {name}_{side}, NULL)" for name in ("mean", "variance")
        )
        agg_exprs += [
            f"sum({weight} * mean_{side}) AS sum_{side}",
            f"sum({weight} * (mean_{side} * mean_{side} + variance_{side})) AS squares_{side}",
            f"min({mean}) < max({mean}) OR max({variance}) > 0 AS varies_{side}",
        ]
    squared_denominator = "greatest(n * squares_a - sum_a * sum_a, 0) * greatest(n * squares_b - sum_b * sum_b, 0)"
    pearson = ratio_or_zero(
        expr("n * products - sum_a * sum_b"),
        expr(f"if(varies_a AND varies_b, sqrt({squared_denominator}), 0)"),
    )
    moments = (
        common_raters.groupBy(*pair_columns)
        .agg(*map(expr, agg_exprs))
        .filter("n > 0")
        .withColumn("pearson", zero_if_negligible(pearson))
    )
    return moments.selectExpr(
        *pair_columns,
        "n_common",
        "n AS n_observations",
        "sum_a / n AS mean_a",
        "sum_b / n AS mean_b",
        "pearson",
    )


def compute_corated_pairs(raters: Sets) -> DataFrame:
    """Compute ``n_users``, ``n_observations``, ``mean_a``, ``mean_b`` and ``pearson`` for all co-rated ``id_a < id_b``.

    The output size is quadratic in the most active user's item count. Predictions do not require it.
    """
    return _compute_pair_moments(
        tiled_self_join(raters.members, "member", "id"), PAIR_COLUMNS
    ).withColumnRenamed("n_common", "n_users")


def correlations(
    raters: Sets, pairs: DataFrame, worthwhile: Column | str = "true"
) -> DataFrame:
    """Return ``pearson``, ``n_common`` and both set sizes for co-rated ``pairs``, in both directions, keyed by ``ITEM_PAIR_COLUMNS``."""
    return _symmetrize_moments(
        _compute_pair_moments(
            raters.shared_members(pairs, worthwhile), SIZED_PAIR_COLUMNS
        )
    )


def bulk_correlations(raters: Sets, pairs: DataFrame) -> DataFrame:
    """Compute ``correlations`` when ``pairs`` covers a large fraction of all co-rated pairs and has no self-pairs."""
    moments = _compute_pair_moments(
        meetings_of(raters, pairs), PAIR_COLUMNS, "n_members"
    )
    return _symmetrize_moments(join_pair_attributes(moments, raters.sizes.table))


def _symmetrize_moments(moments: DataFrame) -> DataFrame:
    pairs = symmetrize_pairs(moments.select(*SIZED_PAIR_COLUMNS, "n_common", "pearson"))
    return pairs.withColumnsRenamed(
        dict(zip(PAIR_COLUMNS, ITEM_PAIR_COLUMNS, strict=True))
    )


def thresholded_weight(gate: float) -> Column:
    """Return the weight of a ``correlations`` row: ``pearson`` if its Jaccard similarity meets ``gate``, otherwise 0."""
    return when(JACCARD.reaches(gate), col("pearson")).otherwise(0.0).alias("weight")


def limit_duplicate_items(raters: Sets, max_per_group: int) -> DataFrame:
    """Return the lowest ``max_per_group`` ids from each group of items with the same fingerprint."""
    return top_k(raters.summaries, FINGERPRINT_COLUMNS, ["id"], max_per_group).select(
        "id"
    )


def compute_item_weights(
    training: DataFrame, gate_ratings: DataFrame, gate: float = JACCARD_THRESHOLD
) -> DataFrame:
    """Compute ``pearson``, ``is_similar`` and ``weight`` for all co-rated item pairs, in both directions."""
    corated_pairs, similar_pairs = run_concurrently(
        lambda: compute_corated_pairs(build_rater_sets(training)),
        lambda: materialize(
            similar_sets(audiences(gate_ratings), JACCARD, gate).select(
                *PAIR_COLUMNS, "similarity"
            )
        ),
    )
    flagged_pairs = corated_pairs.join(similar_pairs, PAIR_COLUMNS, "left").selectExpr(
        *PAIR_COLUMNS, "pearson", "similarity IS NOT NULL AS is_similar"
    )
    return symmetrize_pairs(
        flagged_pairs.selectExpr("*", "if(is_similar, pearson, 0) AS weight")
    )


def neighbour_order() -> list[Column]:
    """Return the sort order used to select neighbours from a user's ratings."""
    return [
        round_for_comparison(col("weight")).desc(),
        col("item_id"),
        col("neighbour_item"),
        desc("rating"),
    ]


def weighted_mean(condition: Column | None = None) -> Column:
    """Aggregate the weighted mean rating, optionally filtered by ``condition``; null if either sum is null or near zero."""
    weight = col("weight") if condition is None else when(condition, col("weight"))
    numerator = F.sum(weight * col("rating"))
    denominator = F.sum(F.abs(weight))
    return when(
        (F.abs(numerator) >= SUM_EPSILON) & (denominator >= SUM_EPSILON),
        try_divide(numerator, denominator),
    )


def get_candidate_ratings(training: DataFrame, k: int) -> DataFrame:
    """Return the ``k`` highest ratings per user and ``neighbour_item``; only these can be among the top ``k`` neighbours."""
    top_ratings = top_k(
        training.select(*RATING_COLUMNS), KEY_COLUMNS, [desc("rating")], k
    )
    return top_ratings.select(*RATING_COLUMNS).withColumnRenamed(
        "item_id", "neighbour_item"
    )


class CoRatings:
    """Training ratings organised for neighbour lookups.

    ``raters`` is the result of ``build_rater_sets``. ``own`` is the result of ``get_candidate_ratings`` for
    ``k`` neighbours, excluding duplicate items that rank too low to be selected.
    """

    def __init__(self, raters: Sets, candidate_ratings: DataFrame, k: int):
        self.raters = raters
        self.own = candidate_ratings
        self.k = k
        self.activity = GroupSizes.count(candidate_ratings, "user_id")
        self.rated = (
            raters.members.filter("n > 0").select("member", "id").toDF(*KEY_COLUMNS)
        )

    @classmethod
    def of(cls, training: DataFrame, raters: Sets, k: int) -> "CoRatings":
        # Keep k + 1 duplicates because one of them may be the requested item itself.
        eligible_ratings = skew_aware_join(
            training,
            limit_duplicate_items(raters, k + 1).toDF("item_id"),
            "item_id",
            "left_semi",
        )
        return cls(raters, materialize(get_candidate_ratings(eligible_ratings, k)), k)

    def own_items(self, keys: DataFrame) -> DataFrame:
        """Return, for each key, the user's candidate ratings of other items co-rated with the key's item.

        ``keys`` must be materialized and distinct. Columns: ``user_id``, ``rating`` and those of ``correlations``.
        """
        candidates = self._candidates(keys).filter("item_id <> neighbour_item")
        correlate = (
            bulk_correlations
            if keys.count() > LARGE_KEY_FRACTION * self.raters.members.count()
            else correlations
        )
        return skew_aware_join(
            candidates,
            correlate(
                self.raters, candidates.select(*ITEM_PAIR_COLUMNS).toDF(*PAIR_COLUMNS)
            ),
            ITEM_PAIR_COLUMNS,
        )

    def _candidates(self, keys: DataFrame) -> DataFrame:
        """Join each key to its candidate ratings via its user or its item, whichever has the lower fan-out.

        Joining via the user yields all of their items. For very active users it can be cheaper to join via
        the item: find its raters' other items, then keep those the user has rated.
        """
        hub_threshold = limits.HUB_DEGREE.of(keys)
        user_ratings = bloom_prefilter(self.own, keys, "user_id")
        if self.activity.largest <= hub_threshold:
            return skew_aware_join(
                repartition_for_compute(keys, *KEY_COLUMNS), user_ratings, "user_id"
            )

        hub_users = materialize(self.activity.table.filter(col("size") > hub_threshold))
        hub_keys = materialize(skew_aware_join(keys, hub_users, "user_id"))
        item_raters = bloom_prefilter(self.rated, hub_keys, "item_id")
        item_fanout = (
            self.activity.attach(item_raters)
            .groupBy("item_id")
            .agg(F.sum("size").alias("reach"))
        )
        keys_via_item = materialize(
            skew_aware_join(hub_keys, item_fanout, "item_id")
            .filter("reach < size")
            .select(*KEY_COLUMNS)
        )

        def join_via_user() -> DataFrame:
            known_items = self.raters.summaries.filter(
                "mean_rating IS NOT NULL"
            ).selectExpr("id AS item_id")
            keys_via_user = skew_aware_join(
                keys.join(keys_via_item, KEY_COLUMNS, "left_anti"),
                known_items,
                "item_id",
            )
            return tiled_join(
                materialize(keys_via_user.select(*KEY_COLUMNS)), user_ratings, "user_id"
            )

        def join_via_item() -> DataFrame:
            co_raters = materialize(
                tiled_join(
                    keys_via_item, item_raters.toDF("rater", "item_id"), "item_id"
                )
            )
            co_rater_items = bloom_prefilter(
                self.own.selectExpr("user_id AS rater", "neighbour_item"),
                co_raters,
                "rater",
            )
            candidate_items = (
                tiled_join(co_raters, co_rater_items, "rater").drop("rater").distinct()
            )
            return skew_aware_join(
                candidate_items,
                bloom_prefilter(self.own, keys_via_item, "user_id"),
                USER_NEIGHBOUR_COLUMNS,
            )

        candidates_via_user, candidates_via_item = run_concurrently(
            join_via_user, join_via_item
        )
        return materialize(candidates_via_user.unionByName(candidates_via_item))


def _build_prefix_index(raters: Sets, gate: float) -> DataFrame:
    # A non-zero weight requires at least two common raters.
    return prefixes(raters, JACCARD, gate, 2)


@dataclass(frozen=True)
class ItemModel:
    """Training ``ratings`` and a prefix ``index`` of rater sets for finding pairs that meet the Jaccard threshold ``gate``."""

    ratings: CoRatings
    index: DataFrame | None
    gate: float

    @classmethod
    def fit(
        cls,
        training: DataFrame,
        gate_ratings: DataFrame | None = None,
        gate: float = JACCARD_THRESHOLD,
        k: int = N_NEIGHBOURS,
        indexed: bool = True,
    ) -> "ItemModel":
        """Fit a model with ``k`` neighbours. Jaccard similarity uses ``training``, or its superset ``gate_ratings`` if given.

        If ``indexed`` is false, the index is rebuilt on each call that needs it. ``neighbours`` does not need it.
        """
        training = materialize(training.select(*RATING_COLUMNS))
        raters = build_rater_sets(training, gate_ratings)
        ratings, index = run_concurrently(
            lambda: CoRatings.of(training, raters, k),
            lambda: _build_prefix_index(raters, gate) if indexed else None,
        )
        return cls(ratings, index, gate)

    def save(self, model_dir: str) -> None:
        """Save the model as the new current version in ``model_dir``."""
        with new_version(self.ratings.own.sparkSession, model_dir) as path:
            self.ratings.raters.members.write.parquet(f"{path}/raters")
            settings = {"k": self.ratings.k, "gate": self.gate}
            self.ratings.own.withMetadata("rating", settings).write.parquet(
                f"{path}/own"
            )
            self._index().write.parquet(f"{path}/index")

    @classmethod
    def load(cls, spark: SparkSession, model_dir: str) -> "ItemModel":
        path = get_current_version_path(spark, model_dir)
        raters, candidate_ratings, index = (
            spark.read.parquet(f"{path}/{name}") for name in ("raters", "own", "index")
        )
        settings = candidate_ratings.schema["rating"].metadata
        return cls(
            CoRatings(_build_sets_with_stats(raters), candidate_ratings, settings["k"]),
            index,
            settings["gate"],
        )

    def neighbours(self, requests: DataFrame) -> DataFrame:
        """Return the top ``k`` neighbour ratings for each requested key, including those with zero weight.

        Columns: ``user_id``, ``item_id``, ``place``, ``neighbour_item``, ``rating``, ``weight``.
        """
        return self._neighbours(
            materialize(get_distinct_keys(requests)), per=KEY_COLUMNS
        )

    def predict(
        self, requests: DataFrame, fallback: float | None = FALLBACK_RATING
    ) -> DataFrame:
        """Compute an unclipped ``prediction`` from the neighbours of each requested key with a known item.

        Keys with no prediction are flagged ``is_fallback`` and get ``fallback``, or the item's mean if that is None.
        """
        keys = materialize(get_distinct_keys(requests))
        weighted_ratings = materialize(self._weighted(keys))
        top_neighbours = top_k(
            weighted_ratings, KEY_COLUMNS, neighbour_order(), self.ratings.k
        )
        zero_counts = self._count_zeros(
            materialize(
                top_neighbours.filter("weight < 0").select(*KEY_COLUMNS).distinct()
            ),
            weighted_ratings,
        )
        # Zero weights rank ahead of negative ones and can push them out of the top k.
        selected_neighbours = top_neighbours.join(
            zero_counts, KEY_COLUMNS, "left"
        ).filter(f"weight > 0 OR place + n_zeros <= {self.ratings.k}")
        return self._with_fallback(
            keys,
            selected_neighbours.groupBy(*KEY_COLUMNS).agg(
                weighted_mean().alias("prediction")
            ),
            fallback,
        )

    def predict_pooled(
        self, requests: DataFrame, fallback: float | None = FALLBACK_RATING
    ) -> DataFrame:
        """Like ``predict``, but with one neighbourhood per user, pooled across all their requested items.

        The single prediction is assigned to the requested item of the lowest-ranked selected neighbour. Use
        this only to reproduce outputs generated that way; otherwise use ``predict``.
        """
        keys = materialize(get_distinct_keys(requests))
        users_with_weights = self._weighted(keys).select("user_id").distinct()
        pooled_predictions = (
            self._neighbours(
                materialize(skew_aware_join(keys, users_with_weights, "user_id")),
                per=["user_id"],
            )
            .groupBy("user_id")
            .agg(
                max_by("item_id", "place").alias("item_id"),
                weighted_mean().alias("prediction"),
            )
        )
        return self._with_fallback(keys, pooled_predictions, fallback)

    def recommend(self, k: int = 10) -> DataFrame:
        """Return each user's top ``k`` unrated items by ``prediction``, using positive weights only."""
        # Duplicate items get equal predictions, so only the k lowest ids in each group can be recommended.
        weights = self._weights(limit_duplicate_items(self.ratings.raters, k)).filter(
            col("weight") > EPSILON
        )
        candidates = tiled_join(self.ratings.own, weights, "neighbour_item")
        unrated = skew_aware_join(
            candidates, self.ratings.rated, KEY_COLUMNS, "left_anti"
        )
        top_neighbours = top_k(unrated, KEY_COLUMNS, neighbour_order(), self.ratings.k)
        predictions = top_neighbours.groupBy(*KEY_COLUMNS).agg(
            expr("sum(weight * rating) / sum(weight) AS prediction")
        )
        recommendations = top_k(
            predictions,
            "user_id",
            [round_for_comparison(col("prediction"), 6).desc(), "item_id"],
            k,
        )
        return recommendations.select("user_id", "place", "item_id", "prediction")

    def _index(self) -> DataFrame:
        return (
            _build_prefix_index(self.ratings.raters, self.gate)
            if self.index is None
            else self.index
        )

    def _with_fallback(
        self, keys: DataFrame, predictions: DataFrame, fallback: float | None
    ) -> DataFrame:
        """Join the ``keys`` of known items to their predictions, filling missing ones with the fallback rating."""
        known_items = self.ratings.raters.summaries.filter("mean_rating IS NOT NULL")
        fallback_ratings = known_items.select(
            "id", "mean_rating" if fallback is None else lit(fallback)
        )
        known_keys = skew_aware_join(
            keys, fallback_ratings.toDF("item_id", "substitute"), "item_id"
        )
        return known_keys.join(predictions, KEY_COLUMNS, "left").selectExpr(
            *KEY_COLUMNS,
            "coalesce(prediction, substitute) AS prediction",
            "prediction IS NULL AS is_fallback",
        )

    def _neighbours(self, keys: DataFrame, per: list[str]) -> DataFrame:
        weighted_ratings = self.ratings.own_items(keys).select(
            "*", thresholded_weight(self.gate)
        )
        top_neighbours = top_k(weighted_ratings, per, neighbour_order(), self.ratings.k)
        return top_neighbours.select(
            *KEY_COLUMNS, "place", "neighbour_item", "rating", "weight"
        )

    def _weights(self, items: DataFrame) -> DataFrame:
        """Materialize all non-zero weights between ``items`` and candidate neighbours. May include extra pairs."""
        item_roles = items.selectExpr("id", "true AS is_asked").union(
            self.ratings.own.selectExpr("neighbour_item", "false")
        )
        index_entries = materialize(
            skew_aware_join(self._index(), item_roles.distinct(), "id")
        )
        join_sides = index_entries.filter("is_asked"), index_entries.filter(
            "NOT is_asked"
        )
        candidate_pairs = find_prefix_candidates(
            *join_sides, JACCARD, self.gate
        ).filter("id_a <> id_b")
        pair_correlations = correlations(
            self.ratings.raters,
            candidate_pairs,
            JACCARD.reaches(self.gate, OVERLAP_UPPER_BOUND),
        )
        return materialize(
            pair_correlations.select(
                *ITEM_PAIR_COLUMNS, thresholded_weight(self.gate)
            ).filter("weight <> 0")
        )

    def _weighted(self, keys: DataFrame) -> DataFrame:
        """Join the materialized ``keys`` to their user's candidate ratings that have a non-zero weight to the key's item."""
        weights = self._weights(keys.selectExpr("item_id AS id"))
        user_ratings = bloom_prefilter(self.ratings.own, keys, "user_id")
        return skew_aware_join(
            tiled_join(keys, weights, "item_id"), user_ratings, USER_NEIGHBOUR_COLUMNS
        )

    def _count_zeros(self, keys: DataFrame, weighted_ratings: DataFrame) -> DataFrame:
        """Count zero weights per key (``n_zeros``): the user's candidate ratings of co-rated items minus ``weighted_ratings``."""
        ratings = self.ratings
        rated_keys = bloom_prefilter(ratings.rated, keys, KEY_COLUMNS).withColumn(
            "is_rated", lit(True)
        )
        user_ratings = bloom_prefilter(
            ratings.own.toDF(*RATING_COLUMNS), keys, KEY_COLUMNS
        )
        keys = materialize(keys.join(rated_keys, KEY_COLUMNS, "left"))
        # If the user has rated the requested item, it is co-rated with all of their other items.
        rated_key_counts = ratings.activity.attach(keys.filter("is_rated")).selectExpr(
            *KEY_COLUMNS, "size AS n"
        )
        self_pair_adjustments = keys.join(user_ratings, KEY_COLUMNS).selectExpr(
            *KEY_COLUMNS, "-1"
        )
        unrated_key_counts = ratings.own_items(
            keys.filter("is_rated IS NULL").select(*KEY_COLUMNS)
        ).selectExpr(*KEY_COLUMNS, "1")
        counts = (
            rated_key_counts.union(self_pair_adjustments)
            .union(unrated_key_counts)
            .union(weighted_ratings.selectExpr(*KEY_COLUMNS, "-1"))
        )
        return counts.groupBy(*KEY_COLUMNS).agg(F.sum("n").alias("n_zeros"))
