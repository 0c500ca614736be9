"""Tests for excluding already rated items from each user's recommendations."""

from nearkin.recommend.content_based import get_top_k_unrated
from tests.compare import create_dataframe, collect_rows


def test_excludes_rated_items_with_single_shuffle(tight_spark, capsys):
    scored_rows = [
        (1, 10, 0.9),
        (1, 12, 0.5),
        (1, 11, 0.5),
        (1, 13, 0.1),
        (2, 10, -1.0),
        (3, 10, 1.0),
    ]
    matches = create_dataframe(
        tight_spark, "id_a bigint, id_b bigint, similarity double", scored_rows
    )
    top_matches = get_top_k_unrated(
        matches,
        create_dataframe(
            tight_spark, "user_id bigint, item_id bigint", [(1, 10), (2, 11), (3, 10)]
        ),
        2,
    )
    top_matches.explain()
    assert capsys.readouterr().out.count("Exchange") == 1
    assert sorted(collect_rows(top_matches, "id_a", "place", "id_b")) == [
        (1, 1, 11),
        (1, 2, 12),
        (2, 1, 10),
    ]
