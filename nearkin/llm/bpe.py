"""Encode texts to BPE token ids and decode them, with the same results as the ``tokenizers`` library.

Each batch of texts is split into segments at whitespace. Each distinct segment is split into words once,
and each distinct word is encoded once by ``backtracking``. Only the library's normaliser and pre-tokeniser
are used, for segments outside the Latin script, where Unicode versions differ. Decoding looks up bytes in
an offset table. There is no shuffle; the tables are broadcast and scale with the vocabulary size.

Token ids are stored as in a training shard: a binary value of little-endian unsigned 32-bit integers.
"""

import json
import re
from collections.abc import Callable, Iterator
from functools import partial
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, lit
from tokenizers import Tokenizer

from nearkin.functions.arrays import lengths_to_offsets, get_list_offsets
from nearkin.llm import texts
from nearkin.llm.backtracking import WORD_END, BacktrackingEncoder, build_merge_tables
from nearkin.llm.corpus import text_bytes

ID_BYTES = 4

# Segments and words are deduplicated within batches of this many bytes of text.
DEDUP_BATCH_BYTES = 1 << 25

# Supported pre-tokenisers: the standard byte-level split, and a split that drops whitespace after these normalisers.
BYTE_LEVEL_PATTERN = (
    r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
)
WORD_PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"
WORD_NORMALISERS = [
    {"type": "NFC"},
    {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "},
    {"type": "Lowercase"},
]

# Code points below the combining marks are already NFC, with the same case and category in all Unicode versions.
NON_LATIN_PATTERN = r"[^\x00-\u02ff]"

# Marks special tokens in a list of words. No regular word can start with this prefix.
SPECIAL_PREFIX = "0 "

# Byte-level vocabularies map printable bytes to themselves, and the rest to consecutive code points from U+0100.
PRINTABLE_BYTES = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
NON_PRINTABLE_BYTE_MAP = dict(
    enumerate(sorted(set(range(256)) - set(PRINTABLE_BYTES)), 0x100)
)

Batches = Iterator[pa.RecordBatch]


def encode(
    docs: DataFrame, tokenizer_path: str, with_decoded: bool = False
) -> DataFrame:
    """Encode each (``doc_id``, ``text``) row to ``doc_id``, ``n_tokens``, ``token_ids`` and optionally ``decoded``.

    Special tokens are not added, but any that appear literally in a text map to their ids. There is no
    truncation or padding. A null text is treated as empty and has no tokens. Rows are independent, so null
    or duplicate ids pass through. Other columns are ignored, and empty input returns an empty result.
    """
    input_df = docs.select(col("doc_id").cast("bigint"), text_bytes().alias("bytes"))
    schema = (
        "doc_id bigint, n_tokens bigint, token_ids binary"
        + ", decoded string" * with_decoded
    )
    return input_df.mapInArrow(
        partial(_encode_batches, _broadcast_tables(docs, tokenizer_path), with_decoded),
        schema,
    )


def decode(encoded: DataFrame, tokenizer_path: str) -> DataFrame:
    """Decode each (``doc_id``, ``token_ids``) row to ``doc_id`` and ``decoded`` text, including special tokens.

    Null is treated as empty, and out-of-vocabulary ids are skipped. If the tokenizer has no decoder,
    the token strings are joined with spaces.
    """
    input_df = encoded.select(
        col("doc_id").cast("bigint"), coalesce("token_ids", lit(b"")).alias("token_ids")
    )
    return input_df.mapInArrow(
        partial(_decode_batches, _broadcast_tables(encoded, tokenizer_path)),
        "doc_id bigint, decoded string",
    )


def load_tables(tokenizer_path: str) -> dict:
    """Load the lookup tables for ``Encoder`` and ``Decoder`` from a ``tokenizer.json`` file, as plain data."""
    config = json.loads(Path(tokenizer_path).read_text(encoding="utf-8"))
    model = config["model"]
    added_tokens = config["added_tokens"]
    unsupported_options = (
        "dropout",
        "continuing_subword_prefix",
        "byte_fallback",
        "ignore_merges",
    )
    unsupported_flags = ("single_word", "lstrip", "rstrip", "normalized")
    decoder_type = config["decoder"] and config["decoder"]["type"]
    if (
        model["type"] != "BPE"
        or any(map(model.get, unsupported_options))
        or decoder_type not in (None, "ByteLevel")
    ):
        raise ValueError(
            f"Only byte-level BPE without any of {unsupported_options} is supported."
        )
    if any(
        any(map(token.get, unsupported_flags)) or re.search(r"\s", token["content"])
        for token in added_tokens
    ):
        raise ValueError(
            f"Added tokens with white space or any of {unsupported_flags} are not supported."
        )

    special_tokens = {token["content"]: token["id"] for token in added_tokens}
    if decoder_type:
        bytes_by_id = {
            token_id: _token_to_bytes(token)
            for token, token_id in model["vocab"].items()
        }
        bytes_by_id |= {
            token_id: token.encode() for token, token_id in special_tokens.items()
        }
    else:
        bytes_by_id = {
            token_id: f" {token}".encode()
            for token, token_id in (model["vocab"] | special_tokens).items()
        }
    alphabet = {
        char: ord(char.translate(NON_PRINTABLE_BYTE_MAP))
        for char in map(chr, [*PRINTABLE_BYTES, *NON_PRINTABLE_BYTE_MAP])
    }
    if suffix := model["end_of_word_suffix"]:
        alphabet |= {char + suffix: byte + WORD_END for char, byte in alphabet.items()}
    merges = [
        merge.split(" ") if isinstance(merge, str) else merge
        for merge in model["merges"]
    ]
    return {
        "merges": build_merge_tables(alphabet, merges, model["vocab"]),
        "front_end": json.dumps(
            config | {"model": model | {"vocab": {}, "merges": []}, "added_tokens": []}
        ),
        "drops_spaces": _drops_spaces(config),
        "special": special_tokens,
        "surfaces": [
            bytes_by_id.get(token_id, b"") for token_id in range(max(bytes_by_id) + 2)
        ],
        "separator_bytes": 0 if decoder_type else 1,
    }


def _drops_spaces(config: dict) -> bool:
    """Return whether the pre-tokeniser drops whitespace, or raise ``ValueError`` if it is unsupported."""
    first_step, *_ = config["pre_tokenizer"].get("pretokenizers") or [
        config["pre_tokenizer"]
    ]
    normaliser = config["normalizer"]
    if (
        first_step.get("pattern") == {"Regex": WORD_PATTERN}
        and (normaliser or {}).get("normalizers") == WORD_NORMALISERS
    ):
        return True
    if (
        first_step["type"] == "ByteLevel"
        and first_step["use_regex"]
        and not first_step["add_prefix_space"]
        and not normaliser
    ):
        return False
    raise ValueError("This normaliser and pre-tokeniser are not supported.")


class PreTokenizer:
    """Splits texts into segments that can be encoded independently, and segments into words."""

    def __init__(self, tables: dict):
        self.library = Tokenizer.from_str(tables["front_end"])
        self.drops_spaces = tables["drops_spaces"]
        self.split = regex.compile(
            WORD_PATTERN if self.drops_spaces else BYTE_LEVEL_PATTERN
        ).findall
        special_pattern = (
            "|".join(map(re.escape, sorted(tables["special"], key=len, reverse=True)))
            or "(?!)"
        )
        self.around_special = re.compile(f"({special_pattern})").split
        self.is_unusual = re.compile(f"{NON_LATIN_PATTERN}|{special_pattern}").search

    def stretches(self, contents: pa.Array) -> tuple[pa.Array, np.ndarray]:
        """Split texts before whitespace that no word spans. Return the segments and each text's offsets into them."""
        data, text_offsets = texts.get_bytes_and_offsets(contents)
        is_start = np.append((data == ord(" ")) | (data == ord("\n")), True)
        if not self.drops_spaces:
            is_start[1:] &= (data > ord(" ")) & (data < 0x80)
        is_start[text_offsets] = True
        segment_offsets = np.flatnonzero(is_start)
        return texts.to_binary_array(data, segment_offsets), np.searchsorted(
            segment_offsets, text_offsets
        )

    def words(self, segment: bytes) -> list[str]:
        text = segment.decode(errors="replace")
        if not self.is_unusual(text):
            return self.split(text.lower() if self.drops_spaces else text)
        words = []
        for i, part in enumerate(self.around_special(text)):
            if i % 2:
                words.append(SPECIAL_PREFIX + part)
                continue
            normalised = (
                self.library.normalizer.normalize_str(part)
                if self.drops_spaces
                else part
            )
            words += [
                _token_to_bytes(token).decode()
                for token, _ in self.library.pre_tokenizer.pre_tokenize_str(normalised)
            ]
        return words


class Encoder:
    def __init__(self, tables: dict):
        self.front_end = PreTokenizer(tables)
        self.merges = BacktrackingEncoder(tables["merges"])
        self.special_words = pa.array(
            [SPECIAL_PREFIX + token for token in tables["special"]], pa.string()
        )
        packed_ids = [
            token_id.to_bytes(ID_BYTES, "little")
            for token_id in tables["special"].values()
        ]
        self.special_ids = pa.array(packed_ids, pa.large_binary())

    def encode(self, contents: pa.Array) -> Iterator[tuple[slice, pa.Array]]:
        """Encode one or more UTF-8 texts, returning an iterator of (row slice, packed token ids)."""
        slices = list(texts.iter_text_slices(contents))
        groups = [self.front_end.stretches(contents[rows]) for rows in slices]
        return zip(
            slices, _encode_deduplicated(groups, self._encode_stretches), strict=True
        )

    def _encode_stretches(self, segments: pa.Array) -> pa.Array:
        groups = []
        for rows in texts.iter_text_slices(segments):
            words = pa.array(
                map(self.front_end.words, segments[rows].to_pylist()),
                pa.list_(pa.string()),
            )
            groups.append((words.flatten(), get_list_offsets(words)))
        return _concat_arrays(_encode_deduplicated(groups, self._encode_words))

    def _encode_words(self, words: pa.Array) -> pa.Array:
        encoded = (
            self.merges.encode(*texts.get_bytes_and_offsets(words[rows]))
            for rows in texts.iter_text_slices(words)
        )
        regular_ids = _concat_arrays(
            texts.to_binary_array(ids.view(np.uint8), ID_BYTES * offsets)
            for ids, offsets in encoded
        )
        return pc.coalesce(
            self.special_ids.take(pc.index_in(words, self.special_words)), regular_ids
        )


def _encode_deduplicated(
    groups: list[tuple[pa.Array, np.ndarray]], encode_parts: Callable
) -> Iterator[pa.Array]:
    """Encode each distinct part once across all (parts, offsets) groups and yield each group's ids, concatenated per row."""
    # Arrow encodes all chunks against a shared dictionary and omits empty chunks.
    chunks = pc.dictionary_encode(
        pa.chunked_array([parts for parts, _ in groups])
    ).chunks
    encoded = encode_parts(chunks[-1].dictionary) if chunks else None
    chunk_iter = iter(chunks)
    for parts, offsets in groups:
        data, part_offsets = texts.get_bytes_and_offsets(
            encoded.take(next(chunk_iter).indices) if len(parts) else parts
        )
        yield texts.to_binary_array(data, part_offsets[offsets])


def _concat_arrays(arrays: Iterator[pa.Array]) -> pa.Array:
    return pa.chunked_array(list(arrays), pa.large_binary()).combine_chunks()


def _token_to_bytes(token: str) -> bytes:
    return token.translate(NON_PRINTABLE_BYTE_MAP).encode("latin-1")


class Decoder:
    """Looks up token bytes in a single buffer through an offset table. Unknown ids map to the last, empty entry."""

    def __init__(self, tables: dict):
        offsets = lengths_to_offsets(np.array(list(map(len, tables["surfaces"]))))
        self.table = texts.to_binary_array(
            np.frombuffer(b"".join(tables["surfaces"]), np.uint8), offsets
        )
        self.separator_bytes = tables["separator_bytes"]

    def decode(self, token_ids: pa.Array) -> pa.Array:
        packed_ids, offsets = texts.get_bytes_and_offsets(token_ids)
        data, token_offsets = texts.get_bytes_and_offsets(
            self.table.take(np.minimum(packed_ids.view("<u4"), len(self.table) - 1))
        )
        contents = texts.to_binary_array(
            data, token_offsets[offsets // ID_BYTES]
        ).to_pylist()
        return pa.array(
            [
                content[self.separator_bytes :].decode(errors="replace")
                for content in contents
            ],
            pa.string(),
        )


def _broadcast_tables(df: DataFrame, tokenizer_path: str) -> Broadcast:
    return df.sparkSession.sparkContext.broadcast(load_tables(tokenizer_path))


@texts.frees_memory
def _encode_batches(tables: Broadcast, with_decoded: bool, batches: Batches) -> Batches:
    encoder = Encoder(tables.value)
    decoder = Decoder(tables.value)
    for batch in (
        full_batch[rows]
        for full_batch in batches
        for rows in texts.iter_text_slices(full_batch["bytes"], DEDUP_BATCH_BYTES)
    ):
        for rows, token_ids in encoder.encode(batch["bytes"]):
            n_tokens = pc.binary_length(token_ids).to_numpy() // ID_BYTES
            columns = {
                "doc_id": batch["doc_id"][rows],
                "n_tokens": n_tokens,
                "token_ids": token_ids.cast(pa.binary()),
            }
            yield pa.record_batch(
                columns
                | ({"decoded": decoder.decode(token_ids)} if with_decoded else {})
            )


def _decode_batches(tables: Broadcast, batches: Batches) -> Batches:
    decoder = Decoder(tables.value)
    for batch in batches:
        for rows in texts.iter_text_slices(batch["token_ids"]):
            yield batch[rows].select(["doc_id"]).append_column(
                "decoded", decoder.decode(batch["token_ids"][rows])
            )
