"""An interpretable quality classifier: every prediction can be explained from its lookup tables.

Each text is reduced to a few surface features. An additive model is trained on the features of a
bounded sample of labelled documents, and then scores any number of texts without a shuffle.
"""

import string
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    avg,
    broadcast,
    col,
    crc32,
    lit,
    pmod,
    xxhash64,
)

from nearkin.functions.arrays import to_list_array
from nearkin.llm import texts
from nearkin.llm.additive_model import AdditiveModel, CyclicBooster
from nearkin.llm.corpus import text_bytes

MAX_TRAINING_ROWS = 30_000

# Documents that score below this are rejected. It favours recall, since retained documents can still be dropped later.
MIN_QUALITY_SCORE = 0.3

N_FOLDS = 5

BYTE_CLASSES = {
    "lower_case": string.ascii_lowercase.encode(),
    "upper_case": string.ascii_uppercase.encode(),
    "non_ascii": bytes(range(0x80, 0x100)),
    "digits": string.digits.encode(),
    "line_breaks": b"\n",
    "stops_and_commas": b".,;:",
    "exclamations": b"!?",
    "separators": b"|/\\_-=",
    "symbols": b"#$%&*+<>@[]^`{}~",
}
CLASS_OF_BYTE = bytes(
    next(
        (
            class_id
            for class_id, class_bytes in enumerate(BYTE_CLASSES.values())
            if byte in class_bytes
        ),
        len(BYTE_CLASSES),
    )
    for byte in range(256)
)

FEATURES = [
    *BYTE_CLASSES,
    "log_words",
    "mean_word_bytes",
    "short_words",
    "very_long_words",
    "distinct_words",
    "doubled_words",
    "distinct_trigrams",
]


def is_held_out(id_column: str = "doc_id") -> Column:
    """Return whether a document is in the 20% holdout set. Null ids are never held out and cannot have a label."""
    return (crc32(col(id_column).cast("string").cast("binary")) % N_FOLDS).eqNullSafe(0)


def fit_quality_model(
    docs_df: DataFrame,
    labels_df: DataFrame,
    max_rows: int = MAX_TRAINING_ROWS,
    booster: CyclicBooster = CyclicBooster(),
) -> AdditiveModel:
    """Train a model on ``docs_df`` (``doc_id``, ``text``) and ``labels_df`` (``doc_id``, ``quality``).

    At most ``max_rows`` labelled ids are sampled by hash. Only the sample is broadcast and only its features
    are collected. Labels that are not 0 or 1 or have a null id are ignored, and multiple labels for one id are
    averaged. An id with multiple rows in ``docs_df`` counts once. Without valid labels every score is 0.5.
    """
    valid_labels_df = labels_df.filter(
        col("doc_id").isNotNull() & col("quality").isin(0, 1)
    )
    targets_df = valid_labels_df.groupBy("doc_id").agg(avg("quality").alias("label"))
    hash_bucket = pmod(xxhash64("doc_id"), lit(max(targets_df.count(), 1)))
    sample_df = (
        targets_df.filter(hash_bucket < 2 * max_rows)
        .orderBy(hash_bucket, "doc_id")
        .limit(max_rows)
    )

    @arrow_udf("array<double>")
    def extract_features(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        return (to_list_array(extract_text_features(batch)) for batch in batches)

    labelled_df = docs_df.select("doc_id", "text").join(broadcast(sample_df), "doc_id")
    features_df = labelled_df.select(
        "doc_id", "label", extract_features(text_bytes()).alias("features")
    )
    training_table = (
        features_df.groupBy("doc_id", "label")
        .agg(F.min("features").alias("features"))
        .toArrow()
        .sort_by("doc_id")
    )
    feature_matrix = (
        training_table["features"]
        .combine_chunks()
        .flatten()
        .to_numpy()
        .reshape(-1, len(FEATURES))
    )
    return booster.fit(feature_matrix, training_table["label"].to_numpy())


def quality_score(text: Column | str, model: AdditiveModel) -> Column:
    """Return the probability that a whole text is of good quality, based on the text alone. Null scores as empty."""

    @arrow_udf("double")
    @texts.frees_memory
    def score(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        return (
            pa.array(model.probability(extract_text_features(batch)))
            for batch in batches
        )

    return score(text_bytes(text))


def extract_text_features(contents: pa.Array) -> np.ndarray:
    """Return one row of ``FEATURES`` for each UTF-8 text in a non-empty batch."""
    return np.concatenate(
        [
            _extract_slice_features(contents[row_slice])
            for row_slice in texts.iter_text_slices(contents)
        ]
    )


def _extract_slice_features(contents: pa.Array) -> np.ndarray:
    data, offsets = texts.get_bytes_and_offsets(contents)
    n_bytes = np.diff(offsets)
    n_classes = len(BYTE_CLASSES) + 1
    bin_indices = np.repeat(np.arange(len(contents)) * n_classes, n_bytes)
    bin_indices += np.frombuffer(data.tobytes().translate(CLASS_OF_BYTE), np.uint8)
    class_counts = np.bincount(
        bin_indices, minlength=len(contents) * n_classes
    ).reshape(-1, n_classes)[:, :-1]

    words = texts.Words.of(contents, texts.NON_SPACE)
    hashes = words.hashes()
    lengths = words.ends - words.starts
    repeats_previous = ~texts.run_start_mask(hashes)
    repeats_previous[words.bounds[words.bounds < len(hashes)]] = False
    word_stats = [
        texts.segment_sum(lengths, words.bounds),
        texts.segment_sum(lengths <= 3, words.bounds),
        texts.segment_sum(lengths >= 25, words.bounds),
        np.diff(texts.segment_distinct(hashes, words.bounds)[1]),
        texts.segment_sum(repeats_previous, words.bounds),
    ]
    return np.column_stack(
        [
            class_counts / np.maximum(n_bytes, 1)[:, None],
            np.log1p(words.counts),
            np.column_stack(word_stats) / np.maximum(words.counts, 1)[:, None],
            np.diff(texts.build_shingle_sets(hashes, words.bounds, 3)[1])
            / np.maximum(words.counts - 2, 1),
        ]
    )
