"""Validate LSH collisions for multiple band layouts against a brute-force signature comparison."""

from itertools import combinations

import numpy as np

from nearkin import limits
from nearkin.operators import minhash
from nearkin.operators.sets import Sets
from tests.compare import create_dataframe, collect_rows


def test_collisions_are_exact_across_shards_and_tiles(spark, monkeypatch):
    monkeypatch.setattr(minhash, "SHARD_SETS", 10)
    session = spark.newSession()
    rng = np.random.default_rng(1)
    session.conf.set(limits.JOIN_TILE_ROWS.setting, 3)
    members = rng.integers(0, 7, (40, 2))
    family = minhash.HashFamily.seeded(12, 0)
    band_sizes = (2, 3, 6)
    members_df = create_dataframe(
        session,
        "id bigint, member bigint",
        [(set_id, member) for set_id, row in enumerate(members) for member in row],
    )
    signatures = (
        (members[:, :, None] * family.multipliers + family.offsets) % minhash.PRIME
    ).min(axis=1)
    expected = []
    for a, b in combinations(range(40), 2):
        collision_flags = [
            (signatures[a] == signatures[b]).reshape(-1, band_size).all(axis=1).any()
            for band_size in band_sizes
        ]
        if any(collision_flags):
            expected.append((a, b, np.dot(collision_flags, [1, 2, 4])))
    assert (
        sorted(
            collect_rows(
                minhash.find_collisions_by_layout(
                    Sets.of(members_df, "id", "member"), family, band_sizes
                )
            )
        )
        == expected
    )
