import random
import struct
from collections import Counter
from functools import cache

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import example, given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from nearkin.llm import backtracking, bpe
from nearkin.llm.corpus import resolve_tokenizer_path
from tests.compare import collect_rows
from tests.llm.prose import EDGE_CASE_ROWS, create_documents_df, generate_text

TOKENIZER_FILES = ["word_bpe_49k.json", "byte_bpe_50k.json"]
EDGE_CASE_FRAGMENTS = [
    "<|endoftext|>",
    "<|ENDOFTEXT|>",
    "<|startoftext|>",
    "</w>",
    "'s",
    "'LL",
    " ",
    "  ",
    "\n",
    "\x1c",
    "\xa0",
    "\u0301",
]
TEXT_STRATEGY = st.lists(
    st.sampled_from(EDGE_CASE_FRAGMENTS)
    | st.text(max_size=6)
    | st.text("abeinrstΣ!1", max_size=30)
).map("".join)


@cache
def codecs(name):
    tables = bpe.load_tables(resolve_tokenizer_path(name))
    return (
        Tokenizer.from_file(resolve_tokenizer_path(name)),
        bpe.Encoder(tables),
        bpe.Decoder(tables),
    )


def pack_token_ids(ids):
    return struct.pack(f"<{len(ids)}I", *ids)


@pytest.mark.parametrize("name", TOKENIZER_FILES)
@settings(deadline=None, max_examples=300)
@given(text=TEXT_STRATEGY)
@example(text="a" * 20_001 + " " + "!" * 3001 + " " + "ha" * 999)
@example(
    text=" ".join(f"a{char}{char} 1{char}!{char}" for char in map(chr, range(0x400)))
)
def test_encode_and_decode_match_reference_tokenizer(name, text):
    reference, encoder, decoder = codecs(name)
    ids = reference.encode(text, add_special_tokens=False).ids
    [(_, actual)] = encoder.encode(pa.array([text.encode()]))
    assert actual.to_pylist() == [pack_token_ids(ids)]
    assert decoder.decode(pa.array([pack_token_ids(ids)]))[
        0
    ].as_py() == reference.decode(ids, skip_special_tokens=False)


def test_whitespace_only_slices_preserve_row_alignment():
    reference, encoder, _ = codecs(TOKENIZER_FILES[0])
    texts = [
        "\t" * 300_000,
        "\r" * 300_000,
        "one " * 70_000,
        "\x0b" * 600_000,
        "two",
        "\x0c" * 300_000,
        "",
    ]
    actual = [
        ids
        for _, chunk in encoder.encode(pa.array(map(str.encode, texts)))
        for ids in chunk.to_pylist()
    ]
    assert actual == [
        pack_token_ids(reference.encode(text, add_special_tokens=False).ids)
        for text in texts
    ]


def build_toy_merge_tables(*merges):
    tokens = ["a", "b", "c", *map("".join, merges)]
    return backtracking.build_merge_tables(
        {char: ord(char) for char in "abc"},
        merges,
        {token: token_id for token_id, token in enumerate(tokens)},
    )


@pytest.mark.parametrize("n_words", [1, 100])
def test_encoder_backtracks_from_longest_match(n_words):
    encoder = backtracking.BacktrackingEncoder(
        build_toy_merge_tables(("b", "c"), ("a", "b"))
    )
    ids, offsets = encoder.encode(
        np.frombuffer(b"abcab" * n_words, np.uint8), 5 * np.arange(n_words + 1)
    )
    assert (ids.tolist(), offsets[1]) == ([0, 3, 4] * n_words, 3)


def test_rejects_out_of_order_merges():
    with pytest.raises(ValueError, match="ranked ahead"):
        build_toy_merge_tables(("ab", "b"), ("a", "b"))


def test_unknown_ids_are_skipped():
    reference, _, decoder = codecs(TOKENIZER_FILES[0])
    ids = [10**9, 512, 49407, 49408]
    assert decoder.decode(pa.array([pack_token_ids(ids)]))[
        0
    ].as_py() == reference.decode(ids, skip_special_tokens=False)


def test_encode_handles_edge_case_rows_and_empty_dataframe(spark):
    reference = codecs(TOKENIZER_FILES[0])[0]
    rows = [*EDGE_CASE_ROWS, (1, generate_text(random.Random(5), 60_000))]
    ids_per_row = [
        reference.encode(text or "", add_special_tokens=False).ids for _, text in rows
    ]
    expected = [
        (row[0], len(ids), pack_token_ids(ids), reference.decode(ids, False))
        for row, ids in zip(rows, ids_per_row)
    ]
    encoded_df = bpe.encode(
        create_documents_df(spark, rows),
        resolve_tokenizer_path(TOKENIZER_FILES[0]),
        with_decoded=True,
    )
    assert Counter(collect_rows(encoded_df)) == Counter(expected)
    assert bpe.encode(
        create_documents_df(spark, []), resolve_tokenizer_path(TOKENIZER_FILES[0])
    ).isEmpty()


def test_byte_level_round_trip_is_lossless(spark):
    path = resolve_tokenizer_path(TOKENIZER_FILES[1])
    decoded_df = bpe.decode(
        bpe.encode(create_documents_df(spark, EDGE_CASE_ROWS), path), path
    )
    assert Counter(collect_rows(decoded_df)) == Counter(
        (doc_id, text or "") for doc_id, text in EDGE_CASE_ROWS
    )
