"""Tests with hand-computed results for queries that are otherwise only checked against reference SQL."""

from math import sqrt

import numpy as np
import pytest

from nearkin.operators import minhash
from nearkin.operators.sets import Sets
from nearkin.plans import files, scores
from tests.compare import create_dataframe, collect_rows
from tests.shops import write_shop


def test_rmse_rescaling_and_calibration_of_logged_scores(spark, tmp_path):
    heldout = [
        (1, 1, 5.0, None),
        (1, 2, 1.0, None),
        (2, 1, 3.0, None),
        (3, 3, 3.0, None),
    ]
    score_log = [
        (1, 1, "m", 4.0, None),
        (1, 2, "m", -4.0, None),
        (2, 1, "m", 0.0, None),
        (3, 3, "m", float("nan"), None),
    ]
    data_dir = write_shop(tmp_path, heldout_ratings=heldout, score_log=score_log)
    metrics = scores.rmse_by_model(spark, data_dir).first()
    assert (metrics.n_scored, metrics.rmse) == (
        3,
        pytest.approx(sqrt((1 + 25 + 9) / 3)),
    )
    assert sorted(
        collect_rows(
            scores.rescale_predictions(spark, data_dir),
            "user_id",
            "item_id",
            "rescaled",
        )
    ) == [
        (1, 1, 5.0),
        (1, 2, 1.0),
        (2, 1, 3.0),
    ]
    calibration = scores.calibrate_predictions(spark, data_dir).first()
    assert (calibration.slope, calibration.intercept) == pytest.approx((0.5, 3))


def test_rejected_rating_lines_report_rejection_reason(spark, tmp_path):
    # Synthetic, deliberately malformed lines with their expected rejection reasons (None if accepted).
    cases = [
        ("u,i,r", "header"),
        ("1,2,4.5,more", None),
        ("  ", "blank"),
        ("x,2", "too_few_fields"),
        ("-1,x,9", "bad_user"),
        ("1, 2,9", "bad_item"),
        ("1,2,5.5", "bad_rating"),
        ("u,i,r", "header"),
    ]
    data_dir = write_shop(
        tmp_path,
        rating_lines=[(i, "full", "a.csv", line) for i, (line, _) in enumerate(cases)],
    )
    rejected = sorted(
        collect_rows(
            files.rejected_rating_lines(spark, data_dir),
            "line_id",
            "line_text",
            "reason",
        )
    )
    assert [row[1:] for row in rejected] == [row for row in cases if row[1]]


def test_minhash_values_wrap_modulo_prime(spark):
    hash_family = minhash.HashFamily(
        np.array([2, minhash.PRIME - 1]), np.array([5, 10])
    )
    sets = Sets.of(
        create_dataframe(
            spark, "item bigint, user bigint", [(1, 3), (1, 7), (2, -1), (2, 11)]
        ),
        "item",
        "user",
    )
    # The hash functions are 2u + 5 and 10 - u (mod PRIME); the second wraps around for user 11.
    assert sorted(
        collect_rows(minhash.signatures(sets, hash_family), "id", "signature")
    ) == [(1, [11, 3]), (2, [3, 11])]
