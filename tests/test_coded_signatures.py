"""Test incremental updates of encoded MinHash signatures."""

import numpy as np

from nearkin import limits
from nearkin.operators.minhash import PRIME, HashFamily
from nearkin.streaming.ratings import MinHashSignatures
from tests.compare import create_dataframe, collect_rows


def test_stored_signatures_are_exact_and_use_under_two_bytes_per_hash(spark, tmp_path):
    session = spark.newSession()
    rng = np.random.default_rng(0)
    family = HashFamily.seeded(300, 0)
    session.conf.set(limits.GROUP_ROWS.setting, 500)
    job = MinHashSignatures(session, str(tmp_path), family)
    users_by_item = {}
    for batch_id in range(3):
        items = [*range(100 * batch_id, 100 * batch_id + 300)] * 3 + [-1] * 2000
        interactions = list(
            zip(rng.integers(-(2**62), 2**62, len(items)).tolist(), items)
        )
        job.store(
            create_dataframe(session, "user_id bigint, item_id bigint", interactions),
            batch_id,
        )
        for user, item in interactions:
            users_by_item.setdefault(item, []).append(user % PRIME)
    hashes = {
        item: (np.outer(users, family.multipliers) + family.offsets) % PRIME
        for item, users in users_by_item.items()
    }
    assert sorted(collect_rows(job.result())) == sorted(
        (item, rows.min(axis=0).tolist()) for item, rows in hashes.items()
    )
    assert sum(
        path.stat().st_size for path in tmp_path.rglob("*.parquet")
    ) < 2 * 3 * 300 * len(family)
