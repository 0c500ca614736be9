"""Test neighbourhood-based prediction on worked examples and check that it scales with hot keys."""

import pytest
from pyspark.sql.functions import expr

from nearkin.recommend.item_based import ItemModel
from tests.compare import create_dataframe, collect_rows

RATING_SCHEMA = "user_id bigint, item_id bigint, rating double"
KEY_SCHEMA = "user_id bigint, item_id bigint"


def create_ratings_df(spark, ratings_by_user: dict[int, dict[int, float]]):
    return create_dataframe(
        spark,
        RATING_SCHEMA,
        [
            (user, item, rating)
            for user, row in ratings_by_user.items()
            for item, rating in row.items()
        ],
    )


def collect_predictions(predictions_df) -> dict[tuple, float]:
    return {
        (user, item): value
        for user, item, value in collect_rows(
            predictions_df, "user_id", "item_id", "prediction"
        )
    }


@pytest.fixture(scope="module")
def item_model(spark):
    """Fit a model where items 1 and 2 correlate positively with each other and negatively with item 3.

    Item 4 is co-rated with all three but falls below the similarity threshold (`gate`).
    """
    ratings_by_user = {
        user: {1: rating, 2: rating, 3: 6 - rating}
        for user, rating in enumerate([1, 2, 3, 4, 5, 5])
    }
    ratings_by_user[0][4] = 1
    ratings_by_user |= {10: {3: 2}, 11: {3: 2, 4: 5}, 12: {2: 3}}
    return ItemModel.fit(create_ratings_df(spark, ratings_by_user), k=1)


def test_zero_weight_neighbours_outrank_negative_weight_neighbours(spark, item_model):
    requests_df = create_dataframe(
        spark, KEY_SCHEMA, [(10, 1), (11, 1), (12, 1), (99, 1), (12, 99)]
    )
    predictions = collect_predictions(item_model.predict(requests_df))
    assert predictions == pytest.approx(
        {(10, 1): -2, (11, 1): 4, (12, 1): 3, (99, 1): 4}
    )
    assert collect_predictions(item_model.predict(requests_df, fallback=None))[
        11, 1
    ] == pytest.approx(20 / 6)


def test_pooled_prediction_personalises_one_item_per_user(spark, item_model):
    requests_df = create_dataframe(spark, KEY_SCHEMA, [(12, 1), (12, 3)])
    assert collect_predictions(item_model.predict_pooled(requests_df)) == pytest.approx(
        {(12, 1): 3, (12, 3): 4}
    )


def test_item_model_save_and_load_preserves_neighbourhood_size(
    spark, item_model, tmp_path
):
    item_model.save(str(tmp_path))
    loaded_model = ItemModel.load(spark, str(tmp_path))
    assert collect_rows(
        loaded_model.neighbours(create_dataframe(spark, KEY_SCHEMA, [(11, 1)]))
    ) == [(11, 1, 1, 4, 5.0, 0.0)]


def test_item_neighbours_avoid_quadratic_cost_with_hot_user(spark):
    """One user requests predictions for 60,000 items and has rated 120,000 others, half with no other raters."""
    other_ratings_df = spark.range(120_000).selectExpr(
        "id div 2 AS user_id", "id AS item_id", "3d AS rating"
    )
    hot_user_ratings_df = spark.range(120_000).selectExpr("-1L", "2 * id", "5d")
    requests_df = spark.range(60_000).selectExpr(
        "-1L AS user_id", "2 * id + 1 AS item_id"
    )
    neighbours_df = ItemModel.fit(
        other_ratings_df.union(hot_user_ratings_df)
    ).neighbours(requests_df)
    assert collect_rows(
        neighbours_df.groupBy(expr("item_id - neighbour_item")).count()
    ) == [(1, 60_000)]


@pytest.mark.parametrize("with_own_raters", [False, True])
def test_item_prediction_avoids_quadratic_cost_when_two_users_rate_all_items(
    spark, with_own_raters
):
    """All pairs of the 100,000 items meet the `gate` threshold, and each item has correlation 1 with half the items."""
    raters_expr = (
        "stack(3, -1L, 3d, -2L, 2d + 2 * (id % 2), id, 3d) AS (user_id, rating)"
    )
    ratings_df = (
        spark.range(100_000)
        .selectExpr("id AS item_id", raters_expr)
        .filter(f"user_id < 0 OR {with_own_raters}")
    )
    training_df = ratings_df.unionByName(
        create_ratings_df(spark, {-3: {77_776: 5, 77_777: 1}})
    )
    predictions_df = ItemModel.fit(training_df, gate=0.4).predict(
        create_dataframe(spark, KEY_SCHEMA, [(-3, 10), (-3, 99_999), (-2, 50_000)])
    )
    assert collect_predictions(predictions_df) == pytest.approx(
        {(-3, 10): 2, (-3, 99_999): -2, (-2, 50_000): 2}
    )


def test_items_with_identical_ratings_are_ranked_individually(spark):
    ratings_by_user = {
        user: {item: rating for item in range(100, 130)}
        for user, rating in enumerate([1, 3, 5])
    }
    ratings_by_user = {
        user: row | {7: 6 - row[100], 8: row[100]}
        for user, row in ratings_by_user.items()
    }
    ratings_by_user |= {3: {item: 2 for item in range(100, 130)}, 4: {8: 4}}
    model = ItemModel.fit(create_ratings_df(spark, ratings_by_user), k=3)
    requests_df = create_dataframe(spark, KEY_SCHEMA, [(3, 7), (3, 101), (3, 129)])
    neighbours = sorted(
        collect_rows(model.neighbours(requests_df), "item_id", "neighbour_item")
    )
    assert [item for _, item in neighbours] == [
        100,
        101,
        102,
        100,
        102,
        103,
        100,
        101,
        102,
    ]
    assert collect_predictions(model.predict(requests_df)) == pytest.approx(
        {(3, 7): -2, (3, 101): 2, (3, 129): 2}
    )
    assert sorted(collect_rows(model.recommend(2), "user_id", "item_id")) == [
        (3, 8),
        (4, 100),
        (4, 101),
    ]
