"""Validate bulk correlations from item co-occurrences against per-pair correlations from rater sets."""

import numpy as np

from nearkin import limits
from nearkin.recommend.item_based import (
    bulk_correlations,
    correlations,
    build_rater_sets,
)
from tests.compare import assert_same_rows, create_dataframe


def test_bulk_correlations_match_pairwise_with_hubs_and_duplicate_keys(spark):
    session = spark.newSession()
    rng = np.random.default_rng(0)
    session.conf.set(limits.HUB_DEGREE.setting, 10)
    session.conf.set(limits.SHARD_COOCCURRENCES.setting, 400)
    keys = [
        (user, int(item)) for user in range(80) for item in (0, 1, *rng.choice(30, 4))
    ]
    keys += [(user, item) for user in (-1, 2**40) for item in range(5, 25)]
    triples = [(*key, rng.integers(2, 11) / 2) for key in keys]
    ratings_df = create_dataframe(
        session, "user_id bigint, item_id bigint, rating double", triples
    )
    rater_sets = build_rater_sets(
        ratings_df.filter("(user_id + item_id) % 7 <> 0"), ratings_df
    )
    requested_pairs = [
        (id_a, id_b) for id_a in range(32) for id_b in range(0, 32, 3) if id_a != id_b
    ]
    pairs_df = create_dataframe(session, "id_a bigint, id_b bigint", requested_pairs)
    assert_same_rows(
        bulk_correlations(rater_sets, pairs_df), correlations(rater_sets, pairs_df)
    )
