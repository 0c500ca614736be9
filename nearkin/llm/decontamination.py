"""Find documents that quote a benchmark's questions and answers.

The word n-grams of all benchmark items go into one Aho-Corasick automaton, and each document is scanned once,
without a shuffle. Each normalised word is represented by one symbol, a byte of its hash. This makes the
automaton six times smaller and faster than a character-level one; each match is then verified against the words.

The automaton's size is bounded by ``max_automaton_words``. A larger benchmark is sharded across several
automata that run sequentially and produce the same result.
"""

from collections import defaultdict
from collections.abc import Iterator
from math import ceil

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, col, lit, regexp_count, struct

from nearkin.llm import texts
from nearkin.llm.corpus import DOC_KEY, doc_key_columns, store, text_bytes
from nearkin.operators.joins import skew_aware_join, deterministic_salt

WINDOW_WORDS = 13

# A document is contaminated if matches cover at least this percentage of its words.
CONTAMINATED_PERCENT = 5

# Each word uses about a kilobyte of memory per Python worker.
MAX_AUTOMATON_WORDS = 200_000

WORD_PATTERN = r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"
SEPARATORS_TO_SPACES = bytes(
    byte if is_word_byte else ord(" ")
    for byte, is_word_byte in enumerate(texts.ALPHANUMERIC)
)

SPAN_FIELDS = ["first_word", "end_word", "start", "end"]
HITS_TYPE = (
    "struct<n_words: bigint, n_hit: bigint, item_ids: array<string>,"
    " spans: array<struct<first_word: bigint, end_word: bigint, start: bigint, end: bigint>>>"
)


def find_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    window: int = WINDOW_WORDS,
    threshold_percent: int = CONTAMINATED_PERCENT,
    max_automaton_words: int = MAX_AUTOMATON_WORDS,
) -> DataFrame:
    """Scan ``docs`` (``doc_id``, ``text``) for n-grams from ``benchmark`` (``item_id``, ``text``).

    Words are runs of ASCII letters, digits and non-ASCII characters, with A-Z lower-cased. An n-gram is
    ``window`` consecutive words of an item, or all words of a shorter item. Each output row has ``doc_id``,
    ``n_words``, ``n_hit`` (words covered by any match), the sorted ``item_ids`` as strings, the matched
    ``spans`` (half-open, in words and in characters of the original text) and ``contaminated``.

    A null text has no words. An item with a null id still matches but is not listed, and duplicate item
    ids are listed once. Rows are independent, so null or duplicate document ids pass through. Other columns
    are ignored; an empty benchmark matches nothing, and empty ``docs`` returns an empty result.
    """
    scanned_df = _with_hits(
        docs.select("doc_id", "text"), benchmark, window, max_automaton_words
    )
    return scanned_df.select(
        "row.doc_id",
        "hits.*",
        _is_contaminated(threshold_percent).alias("contaminated"),
    )


def drop_contaminated(
    docs: DataFrame,
    benchmark: DataFrame,
    window: int = WINDOW_WORDS,
    threshold_percent: int = CONTAMINATED_PERCENT,
    max_automaton_words: int = MAX_AUTOMATON_WORDS,
) -> DataFrame:
    """Drop the rows that ``find_contamination`` flags as contaminated, preserving all columns."""
    return (
        _with_hits(docs, benchmark, window, max_automaton_words)
        .filter(~_is_contaminated(threshold_percent))
        .select("row.*")
    )


def _is_contaminated(threshold_percent: int) -> Column:
    return (col("hits.n_hit") > 0) & (
        100 * col("hits.n_hit") >= threshold_percent * col("hits.n_words")
    )


def _with_hits(
    docs: DataFrame, benchmark: DataFrame, window: int, max_automaton_words: int
) -> DataFrame:
    """Return each document as a ``row`` struct with its ``hits``. Only accumulated hits are materialised between shards."""
    items = benchmark.select(col("item_id").cast("string"), col("text").cast("string"))
    items = items.filter(col("text").rlike(WORD_PATTERN)).distinct()
    n_words = items.agg(F.sum(regexp_count("text", lit(WORD_PATTERN)))).first()[0] or 1
    n_shards = ceil(n_words / max_automaton_words)
    *earlier_shards, last_shard = (
        items.filter(deterministic_salt(n_shards, "item_id", "text") == i)
        for i in range(n_shards)
    )

    keyed_df = docs.select(struct("*").alias("row"), *doc_key_columns())
    scanned_df = keyed_df.withColumn("hits", lit(None).cast(HITS_TYPE))
    for shard in earlier_shards:
        hits = scanned_df.select(
            *DOC_KEY, _scan_for_hits(shard, window).alias("hits")
        ).filter("hits.n_hit > 0")
        scanned_df = skew_aware_join(keyed_df, store(hits.distinct()), DOC_KEY, "left")
    return scanned_df.select("row", _scan_for_hits(last_shard, window).alias("hits"))


def _scan_for_hits(items: DataFrame, window: int) -> Column:
    """Return a column that scans each ``row`` for ``items`` and merges the matches into its existing ``hits``."""
    table = items.select("item_id", text_bytes().alias("bytes")).toArrow()
    automaton = build_automaton(
        table["item_id"].to_pylist(), table["bytes"].combine_chunks(), window
    )
    broadcast_automaton = items.sparkSession.sparkContext.broadcast(automaton)

    @arrow_udf(HITS_TYPE)
    @texts.frees_memory
    def scan(batches: Iterator[tuple[pa.Array, pa.Array]]) -> Iterator[pa.Array]:
        for contents, hits in batches:
            slices = texts.iter_text_slices(contents)
            yield pa.concat_arrays(
                [
                    _extend_hits(broadcast_automaton.value, contents[rows], hits[rows])
                    for rows in slices
                ]
            )

    # Mark the UDF nondeterministic, or Spark would evaluate it once for a filter on the hits and again for the projection.
    return scan.asNondeterministic()(text_bytes("row.text"), "hits")


def _words_to_symbols(words: texts.Words) -> str:
    return words.hashes().astype(np.uint8).tobytes().decode("latin-1")


def _normalise_window(words: texts.Words, start: int, end: int) -> bytes:
    window_bytes = words.data[words.starts[start] : words.ends[end - 1]]
    return b" ".join(window_bytes.tobytes().translate(SEPARATORS_TO_SPACES).split())


def build_automaton(
    item_ids: list[str | None], contents: pa.Array, window: int
) -> ahocorasick.Automaton:
    """Build an automaton that maps each n-gram's symbols to (word count, {normalised n-gram: item ids})."""
    words = texts.Words.of(contents, texts.ALPHANUMERIC)
    symbols = _words_to_symbols(words)
    ngram_index = defaultdict(dict)
    for item_id, item_start, n_words in zip(
        item_ids, words.bounds.tolist(), words.counts.tolist()
    ):
        size = min(window, n_words)
        for start in range(item_start, item_start + n_words - size + bool(n_words)):
            ngram_item_ids = ngram_index[symbols[start : start + size]].setdefault(
                _normalise_window(words, start, start + size), []
            )
            if item_id is not None and ngram_item_ids[-1:] != [item_id]:
                ngram_item_ids.append(item_id)
    automaton = ahocorasick.Automaton()
    for key, ids_by_ngram in ngram_index.items():
        automaton.add_word(key, (len(key), ids_by_ngram))
    automaton.make_automaton()
    return automaton


def _find_occurrences(
    automaton: ahocorasick.Automaton, words: texts.Words
) -> Iterator[tuple[int, int, int, list[str]]]:
    """Yield (text index, start word, exclusive end word, item ids) for each verified n-gram match."""
    for last, (size, ids_by_ngram) in (
        automaton.iter(_words_to_symbols(words)) if len(automaton) else ()
    ):
        start = last + 1 - size
        text_idx = int(words.bounds.searchsorted(last, "right")) - 1
        if (
            start >= words.bounds[text_idx]
            and (
                item_ids := ids_by_ngram.get(_normalise_window(words, start, last + 1))
            )
            is not None
        ):
            yield text_idx, start, last + 1, item_ids


def _extend_hits(
    automaton: ahocorasick.Automaton, contents: pa.Array, previous_hits: pa.StructArray
) -> pa.StructArray:
    words = texts.Words.of(contents, texts.ALPHANUMERIC)
    ranges = []
    item_ids = [set() for _ in range(len(contents))]
    for text_idx, start, end, matched_ids in _find_occurrences(automaton, words):
        ranges.append((start, end))
        item_ids[text_idx].update(matched_ids)
    for text_item_ids, word_offset, hits in zip(
        item_ids, words.bounds, previous_hits.to_pylist()
    ):
        if hits:
            ranges += [
                (word_offset + span["first_word"], word_offset + span["end_word"])
                for span in hits["spans"]
            ]
            text_item_ids.update(hits["item_ids"])

    start, end = np.array(ranges, np.int64).reshape(-1, 2).T
    # Temporarily shift word positions by the text index, so spans from adjacent texts are never merged.
    text_indices = np.searchsorted(words.bounds, start, "right") - 1
    start, end = texts.merge_ranges(start + text_indices, end + text_indices)
    span_offsets = np.searchsorted(start, words.bounds + np.arange(len(words.bounds)))
    text_indices = np.repeat(np.arange(len(contents)), np.diff(span_offsets))
    start = start - text_indices
    end = end - text_indices

    continuation_positions = np.flatnonzero(words.data >> 6 == 0b10)
    byte_offsets = np.stack(
        [words.text_bounds[text_indices], words.starts[start], words.ends[end - 1]]
    )
    char_offsets = byte_offsets - np.searchsorted(continuation_positions, byte_offsets)
    fields = [
        start - words.bounds[text_indices],
        end - words.bounds[text_indices],
        *(char_offsets[1:] - char_offsets[0]),
    ]
    columns = {
        "n_words": words.counts,
        "n_hit": texts.segment_sum(end - start, span_offsets),
        "item_ids": pa.array(map(sorted, item_ids), pa.list_(pa.string())),
        "spans": texts.lists_from_offsets(
            pa.StructArray.from_arrays(fields, SPAN_FIELDS), span_offsets
        ),
    }
    return pa.record_batch(columns).to_struct_array()
