"""Format chat turns as training text with a loss mask, and compute digests of the parsed output."""

import hashlib
from collections.abc import Collection, Iterable, Iterator
from functools import partial
from itertools import groupby
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, floor, lit
from pyspark.sql.pandas.types import from_arrow_schema

from nearkin.llm.chat_grammar import Turn, parse, render, unescape
from nearkin.llm.corpus import store
from nearkin.llm.sparse_join import split_by_bloom_filter

# Conversations are partitioned across tasks in sections of this many turn numbers.
SECTION_TURNS = 1024

# An output row ends after the turn that brings it to this many characters.
PART_CHARS = 1 << 20

# Estimated template overhead per turn, also used as the fixed overhead per row.
OVERHEAD_CHARS = 32

SPAN_TYPE = pa.struct([("start", pa.int64()), ("end", pa.int64())])
PART_SCHEMA = pa.schema(
    [
        *(
            (name, pa.int64())
            for name in ("conv_id", "section", "part", "n_turns", "n_escaped")
        ),
        ("formatted", pa.string()),
        ("loss_spans", pa.list_(SPAN_TYPE)),
    ]
)
DIGEST_SCHEMA = pa.schema(
    [
        ("conv_id", pa.int64()),
        ("n_turns", pa.int64()),
        ("turns_sha256", pa.string()),
        ("loss_chars", pa.int64()),
        ("loss_sha256", pa.string()),
        ("formatted_chars", pa.int64()),
    ]
)

Batches = Iterator[pa.RecordBatch]


def format_conversations(
    turns: DataFrame,
    loss_roles: Collection[str] = ("assistant",),
    section_turns: int = SECTION_TURNS,
    part_chars: int = PART_CHARS,
) -> DataFrame:
    """Render (``conv_id``, ``turn``, ``role``, ``text``) rows with ``chat_grammar``, so content cannot inject a turn.

    A typical conversation produces one row: ``conv_id``, ``n_turns``, ``n_escaped``, the ``formatted`` text
    and its ``loss_spans``, the half-open character ranges of the texts of ``loss_roles``. A very long one
    is split across tasks and produces several rows, to be concatenated in (``section``, ``part``) order.

    A null role or text is treated as empty. Turns are sorted by number (nulls last), then role and text;
    duplicate rows are kept. Rows with a null ``conv_id`` form one conversation. Other columns are
    ignored, and empty input returns an empty result.
    """
    sectioned_df = _assign_sections(turns, section_turns)
    sorted_df = (
        sectioned_df.repartition("conv_id", "section")
        .sortWithinPartitions(*sectioned_df.columns)
        .drop("turn")
    )
    return sorted_df.mapInArrow(
        partial(_format_batches, frozenset(loss_roles), part_chars),
        from_arrow_schema(PART_SCHEMA),
    )


def digest_conversations(formatted_df: DataFrame) -> DataFrame:
    """Parse the output of ``format_conversations`` and return counts and SHA-256 digests per conversation.

    ``turns_sha256`` covers the role and text of each parsed turn, each followed by a newline. ``loss_sha256``
    and ``loss_chars`` cover the unescaped text in the loss spans. Hashing is sequential, so all parts of
    a conversation stream through one task, which holds one batch in memory at a time.
    """
    return _digest_sorted_parts(
        formatted_df.repartition("conv_id").sortWithinPartitions(
            "conv_id", "section", "part"
        )
    )


def format_and_digest(
    turns: DataFrame, section_turns: int = SECTION_TURNS, **format_options
) -> DataFrame:
    """Combine ``format_conversations`` (with ``format_options``) and ``digest_conversations``, shuffling less data.

    A single-section conversation is digested in the task that formats it. Only the few longer ones,
    identified from their ids and turn numbers, need a second shuffle.
    """
    format_turns = partial(
        format_conversations, section_turns=section_turns, **format_options
    )
    sectioned_df = _assign_sections(turns, section_turns)
    length_flags = sectioned_df.groupBy("conv_id").agg(
        (F.min("section") < F.max("section")).alias("is_long")
    )
    long_ids = store(length_flags.where("is_long").select("conv_id"))
    if long_ids.isEmpty():
        return _digest_sorted_parts(format_turns(sectioned_df))
    maybe_long_df, short_df = split_by_bloom_filter(sectioned_df, long_ids, ["conv_id"])
    return _digest_sorted_parts(format_turns(short_df)).union(
        digest_conversations(format_turns(maybe_long_df))
    )


def _assign_sections(turns: DataFrame, section_turns: int) -> DataFrame:
    turn_number = coalesce(col("turn").cast("bigint"), lit(2**63 - 1))
    return turns.select(
        col("conv_id").cast("bigint"),
        floor(turn_number / section_turns).alias("section"),
        turn_number.alias("turn"),
        *[
            coalesce(col(name).cast("string"), lit("")).alias(name)
            for name in Turn._fields
        ],
    )


def _digest_sorted_parts(parts: DataFrame) -> DataFrame:
    """Compute digests, assuming each conversation's ``parts`` are contiguous and sorted within one partition."""
    return parts.select("conv_id", "formatted", "loss_spans").mapInArrow(
        _digest_batches, from_arrow_schema(DIGEST_SCHEMA)
    )


def _iter_rows(batches: Batches) -> Iterator[tuple]:
    for batch in batches:
        yield from zip(*(column.to_pylist() for column in batch.columns))


def _chunk_rows(rows: Iterable[tuple], target_chars: int) -> Iterator[list[tuple]]:
    """Group consecutive rows into chunks of about ``target_chars`` characters."""
    chunk, size = [], 0
    for row in rows:
        chunk.append(row)
        size += OVERHEAD_CHARS + sum(
            len(value) for value in row if isinstance(value, str)
        )
        if size >= target_chars:
            yield chunk
            chunk, size = [], 0
    if chunk:
        yield chunk


def _to_record_batches(rows: Iterable[tuple], schema: pa.Schema) -> Batches:
    return (
        pa.record_batch(list(zip(*chunk)), schema=schema)
        for chunk in _chunk_rows(rows, PART_CHARS)
    )


def _format_batches(
    loss_roles: frozenset[str], part_chars: int, batches: Batches
) -> Batches:
    def iter_parts() -> Iterator[tuple]:
        for section_key, rows in groupby(_iter_rows(batches), itemgetter(0, 1)):
            for part_idx, turns in enumerate(
                _chunk_rows((Turn(*row[2:]) for row in rows), part_chars)
            ):
                rendered, parsed_turns, n_escaped = render(turns)
                loss_spans = [
                    (parsed.start, parsed.end)
                    for parsed in parsed_turns
                    if parsed.turn.role in loss_roles
                ]
                yield *section_key, part_idx, len(
                    parsed_turns
                ), n_escaped, rendered, loss_spans

    return _to_record_batches(iter_parts(), PART_SCHEMA)


def _digest_batches(batches: Batches) -> Batches:
    conversations = groupby(_iter_rows(batches), itemgetter(0))
    return _to_record_batches(
        ((conv_id, *_digest_parts(parts)) for conv_id, parts in conversations),
        DIGEST_SCHEMA,
    )


def _digest_parts(parts: Iterable[tuple]) -> tuple[int, str, int, str, int]:
    turns_hash = hashlib.sha256()
    loss_hash = hashlib.sha256()
    n_turns = loss_chars = formatted_chars = 0
    for _, rendered, loss_spans in parts:
        formatted_chars += len(rendered)
        for (role, text), _, _ in parse(rendered):
            turns_hash.update(f"{role}\n{text}\n".encode())
            n_turns += 1
        for span in loss_spans:
            text = unescape(rendered[span["start"] : span["end"]])
            loss_hash.update(text.encode())
            loss_chars += len(text)
    return (
        n_turns,
        turns_hash.hexdigest(),
        loss_chars,
        loss_hash.hexdigest(),
        formatted_chars,
    )
