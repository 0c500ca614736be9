"""Generate small test datasets. All rows, including the corrupted ones, are synthetic."""

from datetime import UTC, datetime, timedelta
from pathlib import Path
from random import Random

import numpy as np
import pyarrow.parquet as pq

from nearkin.functions.bits import random_hyperplanes, random_permutations
from nearkin.operators.minhash import HashFamily
from nearkin.sources.shop import DIMENSION, SCHEMAS
from tests.compare import create_arrow_table

NAN, INFINITY = float("nan"), float("inf")

HOT_USER_ID = 7
HOT_ITEM_IDS = (201, 202)
USER_IDS = [-5, 0, 2**31 - 1, 2**63 - 1, -(2**63), *range(1000, 1075)]
ITEM_IDS = [-3, 2**62, *range(1, 59)]
RATING_VALUES = [1.0, 2.0, 2.5, 3.0, 3.7, 4.0, 4.0, 5.0, 5.0]


def write_shop(data_dir: Path, **tables: list[tuple]) -> str:
    """Write the given tables and seeded hash parameters as Parquet; all other tables are written empty."""
    hash_family = HashFamily.seeded(300, seed=1)
    tables = {
        "hyperplanes": list(
            enumerate(random_hyperplanes(500, DIMENSION, seed=1).tolist())
        )[::-1],
        "bit_permutations": list(
            enumerate(random_permutations(20, 20, seed=1).tolist())
        ),
        "minhash_coeffs": list(
            zip(
                range(300),
                hash_family.multipliers.tolist(),
                hash_family.offsets.tolist(),
                strict=True,
            )
        ),
        **tables,
    }
    for name, schema in SCHEMAS.items():
        pq.write_table(
            create_arrow_table(schema, tables.get(name, [])),
            data_dir / f"{name}.parquet",
        )
    return str(data_dir)


def write_empty_shop(data_dir: Path) -> str:
    return write_shop(data_dir)


def write_edge_case_shop(data_dir: Path, seed: int = 0) -> str:
    """Write a shop dataset with key skew (one hot user, two hot items), many duplicates and assorted invalid records."""
    rng = Random(seed)
    ratings = _generate_ratings(rng)
    heldout = [
        row
        for row in ratings
        if rng.random() < (0.3 if row[1] in HOT_ITEM_IDS else 0.15)
    ]
    heldout += [
        *heldout[:5],
        (9999, 1, 3.0, None),
        (1000, 9999, 3.0, None),
        (9998, 9998, 2.0, None),
    ]
    vectors = _generate_vectors(rng, 260)
    catalog_ids = [*ITEM_IDS[3:], *HOT_ITEM_IDS, *range(300, 471)]
    titles = [None, "", " padded ", 'a, "b"', "Übersee"]
    queries = [
        (i - 3, vec, _random_timestamp(rng)) for i, vec in enumerate(vectors[-45:])
    ]
    pairs = [
        (
            rng.choice([*ITEM_IDS[:20], 201, 9999, None]),
            rng.choice([*ITEM_IDS[:20], 202]),
        )
        for _ in range(150)
    ]
    return write_shop(
        data_dir,
        ratings=ratings,
        heldout_ratings=heldout,
        related_pairs=pairs,
        score_log=_generate_scores(rng, heldout),
        item_vectors=[
            (item, rng.choice(titles), vec)
            for item, vec in zip(catalog_ids, vectors, strict=False)
        ],
        query_vectors=queries + queries[:10],
        rating_lines=_generate_rating_lines(ratings, heldout, pairs),
        word_lines=_generate_word_vector_lines(rng, vectors),
    )


def _random_timestamp(rng: Random) -> datetime | None:
    return rng.choice(
        [
            None,
            *[
                datetime(2024, 12, 1, tzinfo=UTC) + timedelta(hours=12 * n)
                for n in range(-8, 3)
            ],
        ]
    )


def _generate_ratings(rng: Random) -> list[tuple]:
    item_groups = [ITEM_IDS[start : start + 4] for start in range(0, 48, 4)]
    keys = [(HOT_USER_ID, item) for item in [*ITEM_IDS, *range(300, 420)]]
    for user in USER_IDS:
        sampled_items = [
            item
            for items in rng.sample(item_groups, rng.choice([0, 1, 1, 2]))
            for item in items
        ]
        keys += [
            (user, item)
            for item in [*sampled_items, *HOT_ITEM_IDS, rng.choice(ITEM_IDS)]
            if rng.random() < 0.8
        ]
    keys += (
        [(1001, item) for item in ITEM_IDS[::2]]
        + rng.sample(keys, 60)
        + [(1002, 5)] * 12
    )
    rows = [
        (
            user,
            item,
            3.7 if user == 1003 else rng.choice(RATING_VALUES),
            _random_timestamp(rng),
        )
        for user, item in keys
    ]
    rows += rng.sample(rows, 30)
    rows += [
        (1004, 50 + i, rating, None)
        for i, rating in enumerate([None, NAN, INFINITY, -1.0, 0.0, 5.01])
    ]
    rows += [(None, 1, 3.0, None), (1005, None, 3.0, None), (None, None, None, None)]
    rng.shuffle(rows)
    return rows


def _generate_scores(rng: Random, heldout: list[tuple]) -> list[tuple]:
    scores = [NAN, INFINITY, None, -2.0, 0.5, 1.0, 2.9, 3.0, 4.25, 9.0]
    rows = [
        (
            user,
            item,
            rng.choice(["amber", "Amber", "birch", None]),
            rng.choice(scores),
            _random_timestamp(rng),
        )
        for user, item, _, _ in heldout * 3
    ]
    rows += [(user, item, "constant", 3.3, None) for user, item, _, _ in heldout[:9]]
    return [
        *rows,
        *rows[:10],
        (123456, 1, "unscored", 2.0, None),
        (1000, 1, "broken", NAN, None),
    ]


def _generate_vectors(rng: Random, count: int) -> list[list | None]:
    np_rng = np.random.default_rng(rng.getrandbits(32))
    centroids = np_rng.standard_normal((12, DIMENSION)) / 10
    noise = np_rng.standard_normal((count, DIMENSION)) * np_rng.uniform(
        0.01, 0.12, (count, 1)
    )
    vectors = (centroids[np_rng.integers(12, size=count)] + noise).round(4).tolist()
    valid_vec = vectors[0]
    edge_cases = [
        None,
        [],
        valid_vec[:99],
        [*valid_vec, 1.0],
        [None, *valid_vec[1:]],
        [NAN, *valid_vec[1:]],
        [-INFINITY, *valid_vec[1:]],
    ]
    edge_cases += [
        [0.0] * DIMENSION,
        [-0.0] * DIMENSION,
        [2 * value for value in valid_vec],
    ]
    return [
        (
            valid_vec
            if i % 3 == 0
            else edge_cases[i // 4 % len(edge_cases)] if i % 4 == 1 else vec
        )
        for i, vec in enumerate(vectors)
    ]


def _generate_rating_lines(
    ratings: list[tuple], heldout: list[tuple], pairs: list[tuple]
) -> list[tuple]:
    header = "user,item,rating"
    # Synthetic lines, deliberately corrupted.
    corrupted = [
        "",
        "   ",
        "\t",
        header,
        "1,2",
        "1,2,",
        ",,",
        "1;2;3",
        " 1,2,3",
        "1, 2,3",
        '"1","2","3"',
        "１,2,3",
    ]
    corrupted += [
        "1,2,3e0",
        "1,2,5.01",
        "1,2,3.",
        "1,2,3\r",
        "1,2,3 ",
        "1" * 19 + ",2,3",
        "1,+2,3",
    ]
    edge_cases = [
        "001000,0005,4.50",
        '1001,6,5.000,"open quote, and more',
        "9" * 18 + ",201,1",
    ]

    def to_csv_lines(rows: list[tuple]) -> list[str]:
        return [",".join(map(str, row[:3])) for row in rows]

    files = [
        (
            "full",
            "full/a.csv",
            [header, *to_csv_lines(ratings[::2]), *corrupted, *edge_cases],
        ),
        ("full", "full/b.csv", ["1000,1,2.0", *to_csv_lines(ratings[1::2]), header]),
        ("heldout", "heldout/a.csv", ["u,i,r", *to_csv_lines(heldout), *corrupted]),
        ("truth", "truth/a.csv", ["item1,item2", *to_csv_lines(pairs), *corrupted]),
        ("notes", "notes/a.csv", ["1,2,3"]),
    ]
    lines = [(kind, name, line) for kind, name, content in files for line in content]
    return [(3 * i - 10, *line) for i, line in enumerate(lines)][::-1]


def _generate_word_vector_lines(rng: Random, vectors: list[list | None]) -> list[tuple]:
    words = ["fern", "Fern", "a,b", "no\u00a0break", "tab\tbed", "雪", "1.5"]
    lines = [
        " ".join([rng.choice(words) + str(i % 50), *map(str, vec or [])])
        for i, vec in enumerate(vectors)
    ]
    valid_line = lines[0]
    prefix = valid_line.rsplit(" ", 1)[0]
    # Synthetic lines, deliberately corrupted.
    lines += [
        "",
        " ",
        valid_line + "  ",
        valid_line + "\t",
        " " + valid_line,
        "two " + valid_line,
        valid_line.replace(" ", "  ", 1),
    ]
    lines += [
        f"{prefix} {number}"
        for number in ("1e999", "1E-3", ".5", "1.", "+1", "1d", "0x1p3", "1\n")
    ]
    return [(5 * i + 2, line) for i, line in enumerate(lines)][::-1]
