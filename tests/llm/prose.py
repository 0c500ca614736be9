"""Synthetic documents for tests."""

import random

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from tests.compare import create_dataframe

SYLLABLES = ["ka", "lo", "mi", "ren", "tu", "ës", "ña", "sch", "or", "Be", "qu", "ix"]

# Null and empty texts, a null ID, a duplicate row, and a duplicate ID with different texts.
EDGE_CASE_ROWS = [
    (9001, None),
    (9002, ""),
    (9003, " \t\n"),
    (None, "a text without any id"),
    (9004, "a row that comes twice"),
    (9004, "a row that comes twice"),
    (9005, "one of two texts"),
    (9005, "the other of two texts"),
    (-7, "nul \x00 byte, İ K ẞ, ΟΔΟΣ, é, 中文 and 🙂"),
]

# Column names that the operators use internally.
CONFLICTING_COLUMN_NAMES = [
    "id",
    "row",
    "rank_id",
    "variant",
    "bytes",
    "spans",
    "score",
    "key",
    "host",
    "rule",
    "words",
    "a.b",
]


def words(rng: random.Random, n_words: int) -> list[str]:
    return [
        "".join(rng.choices(SYLLABLES, k=rng.randint(1, 4))) for _ in range(n_words)
    ]


def generate_text(rng: random.Random, n_words: int) -> str:
    return " ".join(words(rng, n_words))


def apply_random_edits(rng: random.Random, text: str, n_edits: int) -> str:
    """Return ``text`` with random word substitutions, deletions and insertions."""
    tokens = text.split(" ")
    for _ in range(n_edits):
        position = rng.randrange(len(tokens) + 1)
        tokens[position : position + rng.randint(0, 1)] = words(rng, rng.randint(0, 2))
    return " ".join(tokens)


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    return df.select(
        "*",
        *[
            lit("extra").alias(name)
            for name in CONFLICTING_COLUMN_NAMES
            if name not in df.columns
        ]
    )


def create_documents_df(spark: SparkSession, rows: list[tuple]) -> DataFrame:
    return with_conflicting_columns(
        create_dataframe(spark, "doc_id bigint, text string", rows).repartition(3)
    )
