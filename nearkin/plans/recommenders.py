"""Queries that build, explain, tune and apply the rating predictors."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from nearkin import limits
from nearkin.evaluation.lists import judge_lists
from nearkin.evaluation.tuning import factor_model_grid, item_model_grid
from nearkin.operators.cap_search import CapSearch
from nearkin.plans.common import (
    ITEM_PAIR_RENAMES,
    TOP_K,
    SEED,
    SIMILARITY_THRESHOLD,
    resolve_output_path,
)
from nearkin.recommend import content_based, item_based
from nearkin.recommend.factors import (
    RANKING_REGULARISATION,
    FactorTrainer,
    recommend_by_factors,
)
from nearkin.recommend.item_based import ItemModel
from nearkin.recommend.popular import recommend_popular
from nearkin.recommend.user_based import UserModel
from nearkin.sources.shop import ShopDataset
from nearkin.sources.versions import publish_table
from nearkin.workspace import run_concurrently, materialize, only_result


def corated_item_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the common raters of every item pair and compute each item's mean rating among them."""
    pairs_df = item_based.compute_corated_pairs(
        item_based.build_rater_sets(ShopDataset(spark, data_dir).training())
    )
    return pairs_df.drop("pearson").withColumnsRenamed(ITEM_PAIR_RENAMES)


def item_pearson_weights(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Publish the Pearson correlations of all co-rated items, before and after applying the Jaccard threshold."""
    shop = ShopDataset(spark, data_dir)
    weights_df = item_based.compute_item_weights(shop.training(), shop.valid_ratings())
    weights_df = weights_df.withColumnsRenamed({"id_a": "item_id", "id_b": "other_id"})
    return publish_table(weights_df, resolve_output_path(spark, output))


def item_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Explain item-based predictions by listing the user's five highest-weighted ratings for each held-out key."""
    shop = ShopDataset(spark, data_dir)
    return ItemModel.fit(
        shop.training(), shop.valid_ratings(), indexed=False
    ).neighbours(shop.heldout())


def item_cf_leak_free(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict held-out ratings using item similarities from training data only, falling back to the item mean."""
    shop = ShopDataset(spark, data_dir)
    return ItemModel.fit(shop.training()).predict(shop.heldout(), fallback=None)


def item_cf_tuning(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the item-based model's RMSE over a grid of Jaccard thresholds and neighbour counts."""
    shop = ShopDataset(spark, data_dir)
    return item_model_grid(
        shop.training(), shop.heldout(), shop.valid_ratings(), (0, 25, 50), (1, 5, 20)
    )


def item_cf_recommendations(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Publish the top 10 unrated items per user, ranked by item-based predicted rating."""
    recommendations_df = ItemModel.fit(
        ShopDataset(spark, data_dir).valid_ratings()
    ).recommend(TOP_K)
    return publish_table(recommendations_df, resolve_output_path(spark, output))


def user_pearson_weights(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Publish the Pearson correlations of all user pairs with at least two co-rated items."""
    weights_df = UserModel(ShopDataset(spark, data_dir).training()).weights()
    return publish_table(
        weights_df.toDF("user_a", "user_b", "n_items", "weight"),
        resolve_output_path(spark, output),
    )


def user_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Explain user-based predictions by listing each held-out key's neighbours, weights and rating deviations."""
    shop = ShopDataset(spark, data_dir)
    return UserModel(shop.training()).neighbours(shop.heldout())


def user_cf_recommendations(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Publish the top 10 unrated items per user, ranked by ratings predicted from the 20 most similar users."""
    recommendations_df = UserModel(
        ShopDataset(spark, data_dir).valid_ratings()
    ).recommend(TOP_K)
    return publish_table(recommendations_df, resolve_output_path(spark, output))


def vector_item_cf(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict held-out ratings from the user's ratings of items with similar embeddings."""
    shop = ShopDataset(spark, data_dir)
    return content_based.predict_from_similar_vectors(
        shop.training(), shop.heldout(), shop.catalog()
    )


def fold_in_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a per-user regression on the fixed item embeddings and use it to predict held-out ratings."""
    shop = ShopDataset(spark, data_dir)
    return content_based.predict_from_user_regression(
        shop.training(), shop.heldout(), shop.catalog()
    )


def taste_profile_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recommend up to 10 unrated items per user by approximate search on the mean embedding of their liked items."""
    shop = ShopDataset(spark, data_dir)
    search = CapSearch(SIMILARITY_THRESHOLD, recall=0.85, seed=SEED)
    recommendations_df = content_based.recommend_from_profiles(
        shop.table("ratings"), shop.catalog(), search, TOP_K
    )
    return recommendations_df.selectExpr(
        "id_a AS user_id", "id_b AS item_id", "place", "similarity"
    )


def als_factors(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Fit the ALS model and save its factors, keyed by the original IDs."""
    return (
        FactorTrainer(ShopDataset(spark, data_dir).training())
        .fit()
        .save(resolve_output_path(spark, output))
    )


def als_tuning(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Grid-search the ALS rank and regularisation, and save the model with the lowest held-out error."""
    shop = ShopDataset(spark, data_dir)
    metrics_df, best_model = factor_model_grid(
        shop.training(), shop.heldout(), (2, 5, 10), (0.1, 0.3, 0.8)
    )
    best_model.save(resolve_output_path(spark, output))
    return metrics_df


def als_recommendations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 10 unrated items per user by ALS score, with shrinkage for items that have few ratings."""
    shop = ShopDataset(spark, data_dir)
    return recommend_by_factors(shop.valid_ratings(), shop.table("ratings"), TOP_K)


def als_similar_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each item's 10 nearest neighbours by cosine similarity of their ALS factors."""
    model = FactorTrainer(ShopDataset(spark, data_dir).valid_ratings()).fit(
        regularisation=RANKING_REGULARISATION
    )
    return model.similar_items(TOP_K, SIMILARITY_THRESHOLD)


def evaluate_top_ten_lists(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the three recommenders with a popularity baseline on held-out ranking metrics and coverage."""
    shop = ShopDataset(spark, data_dir)
    train_df = materialize(shop.training())
    recommenders = {
        "user_cf": lambda: UserModel(train_df).recommend(TOP_K),
        "item_cf": lambda: ItemModel.fit(train_df).recommend(TOP_K),
        "als": lambda: recommend_by_factors(train_df, train_df, TOP_K),
        "popular": lambda: recommend_popular(train_df, TOP_K),
    }
    # On large inputs one recommender saturates the cores, so concurrency would only increase disk usage.
    max_concurrency = (
        1 if train_df.count() > limits.BLOCK_RATINGS.of(train_df) else None
    )
    tasks = [
        partial(only_result, spark, recommender)
        for recommender in recommenders.values()
    ]
    recommendations = dict(
        zip(recommenders, run_concurrently(*tasks, limit=max_concurrency), strict=True)
    )
    metrics_df = judge_lists(recommendations, train_df, shop.heldout(), TOP_K)
    return metrics_df.withColumnsRenamed(
        {metric: f"{metric}_at_{TOP_K}" for metric in ("precision", "recall", "ndcg")}
    )
