"""Exact substring deduplication: remove every passage that occurs earlier anywhere in the corpus.

A *window* is a substring of ``min_length`` bytes within one document. The corpus is too large for a single
suffix array, so windows are partitioned such that identical windows always land in the same shard:

1. Each window selects a *core*, a substring determined only by its bytes (a minimizer). Adjacent
   windows usually share a core and are shuffled together as a *piece*.
2. A window whose core occurs once in the corpus cannot be a duplicate. Only hashes are shuffled to prune
   those; all other windows are *candidates* (the ``suspects`` column).
3. Candidate pieces are sorted by core and grouped into shards. The pieces of a skewed core are first
   deduplicated and split further, around longer cores, until no core is skewed.
4. In each shard, interval expansion on the Burrows-Wheeler transform groups identical windows and finds
   the first occurrence in each group (the ``cleared`` column). All other candidates are removed.

Hashes are used only to route windows. Equality is checked on the actual bytes.
"""

from collections.abc import Iterator
from dataclasses import dataclass, replace
from functools import partial, reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrow_udf,
    coalesce,
    col,
    collect_set,
    count,
    struct,
    when,
)

from nearkin.functions.arrays import lengths_to_offsets, expand_ranges, get_list_offsets
from nearkin.llm import burrows_wheeler, texts
from nearkin.llm.corpus import (
    DOC_KEY,
    DOC_KEY_SCHEMA,
    doc_key_columns,
    store,
    store_and_clean_up,
    text_bytes,
)
from nearkin.llm.sparse_join import split_by_bloom_filter
from nearkin.operators.joins import skew_aware_join
from nearkin.workspace import repartition_for_compute

MIN_LENGTH = 100
SHARD_BYTES = 1 << 18

# Maximum number of windows processed at a time during core selection, regardless of text length.
SECTION_WINDOWS = 1 << 15

# Approximate number of bytes of candidate text split into pieces at a time.
PASSAGE_BYTES = 1 << 20

POSITION = [*DOC_KEY, "start"]
RANGE_SCHEMA = f"{DOC_KEY_SCHEMA}, start bigint, end bigint"
PIECE_SCHEMA = f"{DOC_KEY_SCHEMA}, start bigint, bytes binary, core bigint"
SPANS_TYPE = "array<struct<start: bigint, end: bigint>>"

Batches = Iterator[pa.RecordBatch]


def find_repeats(
    docs_df: DataFrame, min_length: int = MIN_LENGTH, shard_bytes: int = SHARD_BYTES
) -> DataFrame:
    """Return ``doc_id``, ``n_bytes``, the removed ``spans`` and the ``kept`` bytes for each (``doc_id``, ``text``) row.

    A byte is removed if it lies in a window that also occurs earlier in the input: in a document with a
    smaller id, or at a lower offset in the same one. Spans are maximal, half-open UTF-8 byte ranges.
    ``shard_bytes`` sets the input size of each Burrows-Wheeler transform and does not affect the result.

    Null text is treated as empty, and texts shorter than a window are unchanged. Rows with the same id and
    text count as one document and get the same result. Different texts with the same id are ordered by
    hash, and null ids sort last. Other columns are ignored, and empty input gives an empty result.
    """
    keyed_df = docs_df.select("doc_id", *doc_key_columns(), text_bytes().alias("bytes"))
    joined_df = skew_aware_join(
        keyed_df,
        _compute_removed_spans(keyed_df, min_length, shard_bytes),
        DOC_KEY,
        "left",
    )
    return joined_df.select(
        "doc_id",
        F.length("bytes").cast("bigint").alias("n_bytes"),
        coalesce("spans", array().cast(SPANS_TYPE)).alias("spans"),
        arrow_udf(_remove_byte_spans, "binary")("bytes", "spans").alias("kept"),
    )


def remove_repeats(
    docs_df: DataFrame, min_length: int = MIN_LENGTH, shard_bytes: int = SHARD_BYTES
) -> DataFrame:
    """Remove the spans reported by ``find_repeats`` from ``text``, leaving all other columns unchanged.

    A character is removed only if all of its bytes are. Rows whose entire text is removed are dropped;
    rows with null or empty input text are retained.
    """
    keyed_df = docs_df.select(struct("*").alias("row"), *doc_key_columns())
    content = text_bytes("row.text")
    spans_df = _compute_removed_spans(
        keyed_df.select(*DOC_KEY, content.alias("bytes")), min_length, shard_bytes
    )
    possible_matches_df, unmatched_df = split_by_bloom_filter(
        keyed_df, spans_df, DOC_KEY
    )
    has_spans = col("spans").isNotNull()
    is_fully_removed = has_spans & (
        col("spans")[0]["end"] - col("spans")[0]["start"] == F.length(content)
    )
    deduplicated_text = arrow_udf(_remove_character_spans, "binary")(
        when(has_spans, content), "spans"
    ).cast("string")
    updated_row = col("row").withField("text", coalesce(deduplicated_text, "row.text"))
    retained_df = skew_aware_join(
        possible_matches_df, spans_df, DOC_KEY, "left"
    ).filter(~is_fully_removed)
    return (
        unmatched_df.select("row")
        .union(retained_df.select(updated_row))
        .select("row.*")
    )


@dataclass(frozen=True)
class Cutter:
    """Splits texts into pieces of up to ``width`` windows, all of which contain the piece's core."""

    length: int
    width: int

    @classmethod
    def coarsest(cls, length: int) -> "Cutter":
        return cls(length, cls(length, 1).choices)

    @property
    def choices(self) -> int:
        """Number of possible minimizer positions: a power of two leaving at least a third of the window for the core."""
        return min(1 << (2 * self.length // 3).bit_length() - 1, 256)

    def finer(self) -> "Cutter":
        return replace(self, width=max(self.width // 4, 1))

    def pieces(
        self, data: np.ndarray, offsets: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return each piece's half-open range of window starts and core hash, for the texts delimited by ``offsets``."""
        window_stops = np.maximum(offsets[1:] - self.length + 1, offsets[:-1])
        split_points = np.sort(np.concatenate([offsets, window_stops]))
        section_results = [(np.empty(0, np.int64),) * 3]
        for section_start in range(0, len(data) - self.length + 1, SECTION_WINDOWS):
            section = data[
                section_start : section_start + SECTION_WINDOWS + self.length - 1
            ]
            core_starts = self._core_starts(section)
            is_piece_start = texts.run_start_mask(core_starts)
            is_piece_start[
                split_points[
                    slice(
                        *np.searchsorted(
                            split_points,
                            [section_start, section_start + len(core_starts)],
                        )
                    )
                ]
                - section_start
            ] = True
            piece_offsets = (
                np.append(np.flatnonzero(is_piece_start), len(core_starts))
                + section_start
            )
            starts = piece_offsets[:-1]
            ends = piece_offsets[1:]
            is_within_text = (
                starts < window_stops[np.searchsorted(offsets, starts, "right") - 1]
            )
            starts = starts[is_within_text]
            ends = ends[is_within_text]
            core_lengths = np.full(len(starts), self.length - self.width + 1)
            section_results.append(
                (
                    starts,
                    ends,
                    texts.hash_ranges(
                        section, core_starts[starts - section_start], core_lengths
                    ).view(np.int64),
                )
            )
        return tuple(map(np.concatenate, zip(*section_results)))

    def _core_starts(self, section: np.ndarray) -> np.ndarray:
        """Return each window's core start. Its offset in the window is that of the 8-byte minimizer, modulo ``width``."""
        positions = np.arange(len(section) - self.length + self.choices)
        minimizers = (
            texts.eight_byte_words(section)[: len(positions)] * texts.GOLDEN_GAMMA
        ).view(np.int64)
        minimizers &= -1 << 32
        minimizers |= positions
        for power in range(self.choices.bit_length() - 1):
            minimizers = np.minimum(
                minimizers[: -(1 << power)], minimizers[1 << power :]
            )
        window_starts = positions[: len(minimizers)]
        minimizers -= window_starts
        minimizers &= self.width - 1
        return minimizers + window_starts


def _compute_removed_spans(
    docs_df: DataFrame, length: int, shard_bytes: int
) -> DataFrame:
    """Return a materialized table of the ``spans`` to remove, with one row per affected document."""
    if length < 20 or not 2 * length <= shard_bytes <= burrows_wheeler.MAX_BYTES // 3:
        raise ValueError(
            "min_length must be at least 20, and shard_bytes between two windows and 690,000."
        )
    return store_and_clean_up(
        docs_df.sparkSession,
        lambda: _find_duplicate_spans(
            docs_df.select(*DOC_KEY, "bytes"), length, shard_bytes
        ),
    )


def _find_duplicate_spans(
    docs_df: DataFrame, length: int, shard_bytes: int
) -> DataFrame:
    cutter = Cutter.coarsest(length)
    ranges_agg = collect_set(struct("start", "end"))

    # The output depends on how rows are batched, so sort to give a retried task the same batches.
    sorted_df = docs_df.sortWithinPartitions(*DOC_KEY)
    cores_df = sorted_df.mapInArrow(
        partial(_emit_distinct_cores, cutter),
        f"{RANGE_SCHEMA}, core bigint, repeated boolean",
    )
    is_repeated = col("repeated") | (count("*").over(Window.partitionBy("core")) > 1)
    repeated_df = cores_df.withColumn("repeated", is_repeated).filter("repeated")
    candidates_df = store(
        repeated_df.groupBy(*DOC_KEY).agg(ranges_agg.alias("suspects"))
    )

    pieces_df = skew_aware_join(docs_df, candidates_df, DOC_KEY).mapInArrow(
        partial(_split_candidate_passages, cutter), PIECE_SCHEMA
    )
    partitioned_df = repartition_for_compute(
        _split_skewed_cores(store(pieces_df), cutter, shard_bytes), "core"
    ).sortWithinPartitions("core")
    first_occurrences_df = partitioned_df.mapInArrow(
        partial(_find_first_occurrence_ranges, length, shard_bytes), RANGE_SCHEMA
    )

    joined_df = candidates_df.join(
        first_occurrences_df.groupBy(*DOC_KEY).agg(ranges_agg.alias("cleared")),
        DOC_KEY,
        "left",
    )
    return joined_df.mapInArrow(
        partial(_compute_covered_spans, length), f"{DOC_KEY_SCHEMA}, spans {SPANS_TYPE}"
    )


def _split_skewed_cores(
    pieces: DataFrame, cutter: Cutter, shard_bytes: int
) -> DataFrame:
    """Re-split the pieces of skewed cores until each core fits in one shard, preserving first occurrences.

    In the worst case the loop ends at single-window pieces, which deduplicate to one per core.
    """
    unskewed_dfs = []
    while cutter.width > 1:
        max_pieces = shard_bytes // (cutter.length + cutter.width)
        skewed_cores_df = store(
            pieces.groupBy("core")
            .count()
            .filter(col("count") > max_pieces)
            .select("core")
        )
        if skewed_cores_df.isEmpty():
            break
        unskewed_dfs.append(
            skew_aware_join(pieces, skewed_cores_df, "core", "left_anti")
        )
        cutter = cutter.finer()
        resplit_df = skew_aware_join(
            pieces, skewed_cores_df, "core", "left_semi"
        ).mapInArrow(partial(_resplit_passages, cutter), PIECE_SCHEMA)
        deduplicated_df = resplit_df.groupBy("core", "bytes").agg(
            F.min(struct(*POSITION)).alias("position")
        )
        pieces = store(deduplicated_df.select("position.*", "bytes", "core"))
    return reduce(DataFrame.unionByName, unskewed_dfs, pieces)


def _to_document_ranges(
    batch: pa.RecordBatch, offsets: np.ndarray, starts: np.ndarray, ends: np.ndarray
) -> dict:
    """Convert ranges in the concatenated ``bytes`` of ``batch`` to document-relative ranges."""
    row_indices = np.searchsorted(offsets, starts, "right") - 1
    shift = (
        batch["start"].to_numpy()[row_indices] if "start" in batch.schema.names else 0
    ) - offsets[row_indices]
    return {name: batch[name].take(row_indices) for name in DOC_KEY} | {
        "start": starts + shift,
        "end": ends + shift,
    }


def _merge_row_ranges(
    range_lists: pa.ListArray, base_offsets: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Shift each row's ranges by its base offset and return the union across all rows."""
    ranges = range_lists.flatten()
    shift = np.repeat(base_offsets, np.diff(get_list_offsets(range_lists)))
    return texts.merge_ranges(
        ranges.field("start").to_numpy() + shift, ranges.field("end").to_numpy() + shift
    )


@texts.frees_memory
def _emit_distinct_cores(cutter: Cutter, batches: Batches) -> Batches:
    """Emit one row per distinct core in each batch, so that frequent cores do not skew the shuffle.

    Windows whose core repeats within the batch are known candidates. Their ranges are emitted under arbitrary keys.
    """
    for batch in batches:
        data, offsets = texts.get_bytes_and_offsets(batch["bytes"])
        starts, ends, cores = cutter.pieces(data, offsets)
        encoded_cores = pc.dictionary_encode(pa.array(cores))
        dict_indices = encoded_cores.indices.to_numpy()
        is_first = texts.run_start_mask(np.maximum.accumulate(dict_indices))
        first_ranges = _to_document_ranges(
            batch, offsets, starts[is_first], ends[is_first]
        )
        yield pa.record_batch(
            first_ranges
            | {"core": cores[is_first], "repeated": np.zeros(is_first.sum(), bool)}
        )

        is_repeated = np.bincount(dict_indices)[dict_indices] > 1
        candidate_ranges = _to_document_ranges(
            batch, offsets, *texts.merge_ranges(starts[is_repeated], ends[is_repeated])
        )
        shuffle_keys = (
            candidate_ranges["variant"].to_numpy() + candidate_ranges["start"]
        )
        yield pa.record_batch(
            candidate_ranges
            | {"core": shuffle_keys, "repeated": np.ones(len(shuffle_keys), bool)}
        )


def _deduplicate_pieces(pieces: pa.RecordBatch) -> pa.RecordBatch:
    """Sort pieces in corpus order and drop later duplicates, which cannot contain a first occurrence."""
    pieces = pieces.sort_by([(name, "ascending") for name in POSITION])
    dict_indices = pc.dictionary_encode(pieces["bytes"]).indices.to_numpy()
    return pieces.filter(texts.run_start_mask(np.maximum.accumulate(dict_indices)))


def _resplit_passages(cutter: Cutter, batches: Batches) -> Batches:
    """Split passages into pieces. Each passage's ``start`` is its offset in its document."""
    for batch in batches:
        for row_slice in texts.iter_text_slices(batch["bytes"], PASSAGE_BYTES):
            passages = batch[row_slice]
            data, offsets = texts.get_bytes_and_offsets(passages["bytes"])
            starts, ends, cores = cutter.pieces(data, offsets)
            content_columns = {
                "bytes": texts.substrings(data, starts, ends + cutter.length - 1),
                "core": cores,
            }
            pieces = pa.record_batch(
                _to_document_ranges(passages, offsets, starts, ends) | content_columns
            )
            yield _deduplicate_pieces(pieces.drop_columns("end"))


@texts.frees_memory
def _split_candidate_passages(cutter: Cutter, batches: Batches) -> Batches:
    """Split each document's candidate passages into pieces. Long passages are processed in overlapping sections."""
    for batch in batches:
        data, offsets = texts.get_bytes_and_offsets(batch["bytes"])
        starts, ends = _merge_row_ranges(batch["suspects"], offsets[:-1])
        n_sections = (ends - starts - 1) // SECTION_WINDOWS + 1
        starts = np.repeat(starts, n_sections) + SECTION_WINDOWS * expand_ranges(
            0, n_sections
        )
        ends = np.minimum(np.repeat(ends, n_sections), starts + SECTION_WINDOWS)
        content_columns = {
            "bytes": texts.substrings(data, starts, ends + cutter.length - 1)
        }
        yield from _resplit_passages(
            cutter,
            [
                pa.record_batch(
                    _to_document_ranges(batch, offsets, starts, ends) | content_columns
                )
            ],
        )


def _group_into_shards(batches: Batches, shard_bytes: int) -> Batches:
    """Regroup pieces sorted by core into shards of about ``shard_bytes``, keeping each core in a single shard."""
    pending = None
    for batch in filter(len, batches):
        pieces = batch if pending is None else pa.concat_batches([pending, batch])
        core_offsets = np.append(
            np.flatnonzero(texts.run_start_mask(pieces["core"].to_numpy())), len(pieces)
        )
        bytes_per_core = texts.segment_sum(
            pc.binary_length(pieces["bytes"]).to_numpy(), core_offsets
        )
        *full_shards, pending = (
            pieces[core_offsets[start] : core_offsets[end]]
            for start, end in texts.slice_bounds(bytes_per_core, shard_bytes)
        )
        yield from full_shards
    if pending is not None:
        yield pending


@texts.frees_memory
def _find_first_occurrence_ranges(
    length: int, shard_bytes: int, batches: Batches
) -> Batches:
    """Yield the ranges of windows that are the first occurrence of their byte sequence."""
    for shard in map(_deduplicate_pieces, _group_into_shards(batches, shard_bytes)):
        data, offsets = texts.get_bytes_and_offsets(shard["bytes"])
        is_within_piece = np.arange(len(data)) + length <= np.repeat(
            offsets[1:], np.diff(offsets)
        )
        first_occurrences = burrows_wheeler.find_first_occurrences(
            data, is_within_piece, length
        )
        is_range_start = texts.run_start_mask(
            first_occurrences - np.arange(len(first_occurrences))
        )
        yield pa.record_batch(
            _to_document_ranges(
                shard,
                offsets,
                first_occurrences[is_range_start],
                first_occurrences[np.roll(is_range_start, -1)] + 1,
            )
        )


def _compute_covered_spans(length: int, batches: Batches) -> Batches:
    """Yield the spans covered by candidate windows that are not first occurrences, omitting documents with none."""
    for batch in batches:
        base_offsets = np.arange(len(batch) + 1) << 32
        candidate_starts, candidate_ends = _merge_row_ranges(
            batch["suspects"], base_offsets[:-1]
        )
        retained_starts, retained_ends = _merge_row_ranges(
            batch["cleared"], base_offsets[:-1]
        )
        starts = np.sort(np.concatenate([candidate_starts, retained_ends]))
        ends = np.sort(np.concatenate([candidate_ends, retained_starts]))
        starts, ends = texts.merge_ranges(
            starts[starts < ends], ends[starts < ends] + length - 1
        )
        spans = pa.StructArray.from_arrays(
            [starts & 0xFFFFFFFF, ends & 0xFFFFFFFF], ["start", "end"]
        )
        span_offsets = np.searchsorted(starts, base_offsets)
        yield batch.select(DOC_KEY).append_column(
            "spans", texts.lists_from_offsets(spans, span_offsets)
        ).filter(np.diff(span_offsets) > 0)


def _remove_spans(
    contents: pa.Array, spans: pa.ListArray, whole_characters: bool
) -> pa.Array:
    data, offsets = texts.get_bytes_and_offsets(contents.fill_null(b""))
    span_offsets = get_list_offsets(spans)
    flat_spans = spans.flatten()
    shift = np.repeat(offsets[:-1], np.diff(span_offsets))
    starts = flat_spans.field("start").to_numpy() + shift
    ends = flat_spans.field("end").to_numpy() + shift
    for _ in range(3 * whole_characters):
        starts += data[starts] >> 6 == 0b10
        ends -= (ends < len(data)) & (data.take(ends, mode="clip") >> 6 == 0b10)
    segments = texts.to_binary_array(
        data,
        np.concatenate([[0], np.column_stack([starts, ends]).ravel(), [len(data)]]),
    )
    retained_bytes, _ = texts.get_bytes_and_offsets(
        segments.take(np.arange(0, len(segments), 2))
    )
    result = texts.to_binary_array(
        retained_bytes, offsets - lengths_to_offsets(ends - starts)[span_offsets]
    ).cast(contents.type)
    return (
        pc.if_else(contents.is_valid(), result, contents)
        if contents.null_count
        else result
    )


def _remove_byte_spans(contents: pa.Array, spans: pa.Array) -> pa.Array:
    return _remove_spans(contents, spans, whole_characters=False)


def _remove_character_spans(contents: pa.Array, spans: pa.Array) -> pa.Array:
    return _remove_spans(contents, spans, whole_characters=True)
