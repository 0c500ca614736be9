"""Test refreshing similar products when a batch contains a large fraction of all ratings."""

import pytest

from nearkin.jobs.maintain import SimilarProducts
from tests.compare import create_dataframe, collect_rows


def test_large_batch_refresh_skips_item_prefilter(spark, tmp_path, monkeypatch):
    products = SimilarProducts(spark, str(tmp_path))
    schema = "user_id bigint, item_id bigint"
    products.refresh(
        create_dataframe(spark, schema, [(1, 10), (1, 11), (2, 20), (2, 21)]), 0
    )
    monkeypatch.setattr(
        products,
        "_rising_items",
        lambda interactions_df: pytest.fail("Every new cell was paired up."),
    )
    changes_df = products.refresh(
        create_dataframe(spark, schema, [(3, 10), (4, 10), (3, 12), (4, 12)]), 1
    )
    assert sorted(collect_rows(changes_df)) == [
        (10, 11, "removed", 1, None),
        (10, 12, "added", None, 2 / 3),
    ]
    assert sorted(collect_rows(products.pairs.read())) == [
        (10, 12, 2, 2 / 3),
        (20, 21, 1, 1),
    ]
