"""Validate the ALS model and per-user ridge regression against NumPy and held-out ratings."""

from collections import defaultdict

import numpy as np
import pytest
from nearkin.plans import common_sql, files, files_sql, preparation_sql, recommenders
from tests.compare import assert_same_rows, create_dataframe, collect_rows, run_sql

SESSION_FIXTURES = ["spark", "tight_spark"]


def solve_ridge(features: list, targets: list, reg_param: float) -> np.ndarray:
    matrix = np.array(features)
    return np.linalg.solve(
        matrix.T @ matrix + reg_param * len(matrix) * np.eye(matrix.shape[1]),
        matrix.T @ targets,
    )


def rmse(errors) -> float:
    return float(np.sqrt(np.mean(np.square(errors))))


def group_by_user(triples: list[tuple]) -> dict[int, list[tuple]]:
    grouped = defaultdict(list)
    for user, item, rating in triples:
        grouped[user].append((item, rating))
    return dict(grouped)


def test_rescaled_predictions_cover_known_keys_and_outperform_item_means(
    spark, medium_shop
):
    predictions = {
        (user, item): value
        for user, item, value in collect_rows(files.als_cf(spark, medium_shop))
    }
    test_rows = collect_rows(run_sql(files_sql.FACTOR_MODEL_TEST_ROWS, medium_shop))
    assert set(predictions) == {row[:2] for row in test_rows}
    assert (min(predictions.values()), max(predictions.values())) == (1, 5)
    observations = [
        (rating, predictions[user, item], mean)
        for user, item, rating, mean in test_rows
    ]
    correlations = np.corrcoef(observations, rowvar=False)
    assert correlations[0, 1] > correlations[0, 2]

    report = files.als_error_report(spark, medium_shop).first()
    errors = [
        rating - predictions[user, item] for user, item, rating, _ in set(test_rows)
    ]
    assert report.n_scored == len(errors) == sum(report[3:8])
    assert report.rmse == pytest.approx(rmse(errors), rel=1e-4)
    assert report.rmse <= 1.4 * report.baseline_rmse


def test_comparison_scores_every_method_on_common_keys(spark, odd_shop):
    report = {
        row.method: row for row in files.compare_recommenders(spark, odd_shop).collect()
    }
    common_rows = collect_rows(run_sql(files_sql.FACTOR_MODEL_TEST_ROWS, odd_shop))
    sql_by_method = {
        "user_cf": files_sql.USER_BASED_PREDICTIONS,
        "item_cf": files_sql.ITEM_BASED_PREDICTIONS,
    }
    for method, reference_sql in sql_by_method.items():
        predictions = {
            (user, item): value
            for user, item, value in collect_rows(run_sql(reference_sql, odd_shop))
        }
        expected_rmse = rmse(
            [rating - predictions[user, item] for user, item, rating, _ in common_rows]
        )
        assert report[method][1:] == pytest.approx(
            (len(predictions), len(common_rows), expected_rmse)
        )
    assert (
        report["blend"].n_predicted
        == report["als_cf"].n_predicted
        == len({row[:2] for row in common_rows})
    )
    assert report["als_cf"].rmse <= 1.4 * np.std(
        [rating for _, _, rating, _ in common_rows]
    )
    assert report.pop("blend").rmse <= np.mean([row.rmse for row in report.values()])


def test_all_recommenders_are_evaluated_on_same_users(spark, odd_shop):
    report = {
        row.method: row
        for row in recommenders.evaluate_top_ten_lists(spark, odd_shop).collect()
    }
    assert len({row.n_judged for row in report.values()}) == 1
    assert (
        report["als"].n_served
        == report["popular"].n_served
        >= report["user_cf"].n_served
        > 0
    )
    assert all(
        row.precision_at_10 == pytest.approx(row.n_hits / 10 / row.n_judged)
        for row in report.values()
    )
    assert report["item_cf"].n_hits > 0 and 0 < report["popular"].ndcg_at_10 < 1


def test_als_queries_return_ranked_lists_on_edge_case_data(spark, odd_shop):
    rated_pairs = set(
        collect_rows(
            run_sql(f"WITH {common_sql.INTERACTIONS} SELECT * FROM cells", odd_shop)
        )
    )
    recommendations = recommenders.als_recommendations(spark, odd_shop).toArrow()
    assert not rated_pairs & set(collect_rows(recommendations, "user_id", "item_id"))
    for table in (
        recommendations,
        recommenders.als_similar_items(spark, odd_shop).toArrow(),
    ):
        ranked_lists = group_by_user(
            [
                (query_id, rank, score)
                for query_id, rank, _, score in sorted(collect_rows(table))
            ]
        )
        assert len(ranked_lists) > 50
        for entries in ranked_lists.values():
            ranks, scores = zip(*entries, strict=True)
            assert list(ranks) == list(range(1, len(ranks) + 1)) and len(ranks) <= 10
            assert np.all(np.diff(scores) <= 1e-9)


@pytest.mark.parametrize("session", SESSION_FIXTURES)
def test_fold_in_users_matches_numpy_ridge_regression(request, session, odd_shop):
    spark = request.getfixturevalue(session)
    item_vectors = dict(
        collect_rows(
            run_sql(f"WITH {common_sql.ITEM_VECTORS} SELECT * FROM items", odd_shop)
        )
    )
    training_by_user = group_by_user(
        collect_rows(run_sql(preparation_sql.TRAINING_ROWS, odd_shop))
    )
    expected = []
    for user, item in collect_rows(
        run_sql(f"WITH {common_sql.TRAIN_TEST_SPLIT} SELECT * FROM requests", odd_shop)
    ):
        if user in training_by_user and item in item_vectors:
            mean = np.mean([rating for _, rating in training_by_user[user]])
            samples = [
                (item_vectors[rated_item], rating - mean)
                for rated_item, rating in training_by_user[user]
                if rated_item in item_vectors
            ]
            expected.append(
                (
                    user,
                    item,
                    mean
                    + (
                        solve_ridge(*zip(*samples), 0.8) @ item_vectors[item]
                        if samples
                        else 0
                    ),
                )
            )
    schema = "user_id bigint, item_id bigint, prediction double"
    assert_same_rows(
        recommenders.fold_in_users(spark, odd_shop),
        create_dataframe(spark, schema, expected),
    )


@pytest.mark.parametrize(
    ("query", "n_rows"),
    [
        (files.als_cf, 0),
        (files.als_error_report, 1),
        (files.compare_recommenders, 4),
        (recommenders.als_factors, 0),
        (recommenders.als_tuning, 9),
        (recommenders.als_recommendations, 0),
        (recommenders.als_similar_items, 0),
        (recommenders.fold_in_users, 0),
        (recommenders.evaluate_top_ten_lists, 4),
    ],
)
def test_empty_ratings_produce_empty_models(spark, empty_shop, query, n_rows):
    assert len(query(spark, empty_shop).collect()) == n_rows
