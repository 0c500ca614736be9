"""Tests that the Python examples in the README run as written."""

import re
from pathlib import Path

from nearkin.sources.shop import ShopDataset


def test_readme_examples(spark, small_shop, tmp_path):
    shop = ShopDataset(spark, small_shop)
    namespace = {
        "spark": spark,
        "ratings": shop.table("ratings"),
        "catalog": shop.catalog(),
        "queries": shop.queries(),
    }
    namespace |= {
        "landing_folder": str(tmp_path / "landing"),
        "state_folder": str(tmp_path / "state"),
    }
    namespace["ratings"].write.parquet(namespace["landing_folder"])
    readme = (Path(__file__).parents[1] / "README.md").read_text(encoding="utf-8")
    for example in re.findall(r"```python\n(.*?)```", readme, re.DOTALL):
        exec(example, namespace)
    assert all(
        namespace[name].count() > 0 for name in ("near_copies", "top_ten", "errors")
    )
    assert (
        namespace["current_pairs"].count() == namespace["similar_products"].count() > 0
    )
