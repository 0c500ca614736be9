"""Tests for tiling in top-k searches with a large k, which split the catalog into few stripes."""

import numpy as np

from nearkin import limits
from nearkin.operators.tiles import RIGHT, build_grid_tiling
from tests.compare import collect_rows


def test_wide_tiles_have_bounded_size_and_cover_each_pair_once(tight_spark):
    left = tight_spark.range(200)
    right = tight_spark.range(1000)
    tile_counts = collect_rows(
        build_grid_tiling(left, right, 2, left_cost=1000)
        .rows.groupBy("_tile", "_side")
        .count()
    )
    left_counts, right_counts = (
        {tile: n for tile, side, n in tile_counts if (side == RIGHT) == is_right}
        for is_right in (False, True)
    )
    assert (
        sum(left_counts[tile] * right_counts[tile] for tile in left_counts)
        == 200 * 1000
    )
    assert max(right_counts.values()) < 1.3 * 2 * limits.VECTOR_TILE_ROWS.of(left)
