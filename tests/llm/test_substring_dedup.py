import os
import random
from collections import Counter
from itertools import groupby

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from nearkin.llm import burrows_wheeler
from nearkin.llm.substring_dedup import find_repeats, remove_repeats
from tests.compare import collect_rows
from tests.llm.prose import (
    EDGE_CASE_ROWS,
    create_documents_df,
    apply_random_edits,
    generate_text,
)


@settings(deadline=None)
@given(
    st.lists(st.sampled_from([0, 0, 1, 97, 255]), min_size=1, max_size=40),
    st.integers(1, 4),
    st.integers(1, 30),
)
def test_suffix_and_lcp_arrays_match_brute_force(symbols, repeats, max_lcp):
    text = bytes(symbols * repeats)
    expected_order = sorted(range(len(text) + 1), key=lambda start: text[start:])
    expected_lcp = [
        min(len(os.path.commonprefix([text[a:], text[b:]])), max_lcp)
        for a, b in zip(expected_order, expected_order[1:])
    ]
    data = np.frombuffer(text, np.uint8)
    suffix_array = burrows_wheeler.build_suffix_array(data)
    assert suffix_array.tolist() == expected_order
    assert burrows_wheeler.build_lcp_array(
        burrows_wheeler.transform(data, suffix_array), max_lcp
    ).tolist() == [0, *expected_lcp]


def brute_force_substring_dedup(rows, min_length):
    seen, results = set(), {}
    for doc_id, text in sorted(set(rows), key=lambda row: (row[0] is None, row[0])):
        data = (text or "").encode()
        removed_mask = np.zeros(len(data), bool)
        for start in range(len(data) - min_length + 1):
            if data[start : start + min_length] in seen:
                removed_mask[start : start + min_length] = True
            seen.add(data[start : start + min_length])
        runs = [
            list(run)
            for is_removed, run in groupby(range(len(data)), removed_mask.__getitem__)
            if is_removed
        ]
        spans = tuple((run[0], run[-1] + 1) for run in runs)
        results[doc_id, text] = (
            doc_id,
            len(data),
            spans,
            np.frombuffer(data, np.uint8)[~removed_mask].tobytes(),
        )
    return Counter(results[row] for row in rows)


def generate_corpus():
    rng = random.Random(1)
    original = generate_text(rng, 150)
    passage = generate_text(rng, 30)
    line = generate_text(rng, 30)[:90]
    texts = [original] * 25 + [apply_random_edits(rng, original, 3) for _ in range(40)]
    texts += [
        f"{generate_text(rng, rng.randint(0, 30))}{shared}{generate_text(rng, 20)}"
        for shared in [passage, line] * 40
    ]
    texts += [
        "a" * 5000,
        "\x00" * 300,
        "ab " * 700,
        "x" * 99,
        "x" * 99,
        "y" * 100,
        "y" * 100,
        "z" * 101,
    ]
    texts += [generate_text(rng, 9000) * 2, original[:60], original[60:120]]
    rng.shuffle(texts)
    return [
        *enumerate(texts),
        *EDGE_CASE_ROWS,
        (None, original),
        *[(-1, generate_text(rng, 50))] * 2,
    ]


@pytest.mark.parametrize(
    "length, shard_bytes", [(100, 1 << 18), (100, 2000), (23, 30_000)]
)
def test_matches_brute_force(tight_spark, length, shard_bytes):
    results = collect_rows(
        find_repeats(
            create_documents_df(tight_spark, generate_corpus()), length, shard_bytes
        )
    )
    actual = [
        (doc_id, n_bytes, tuple((s["start"], s["end"]) for s in spans), retained_bytes)
        for doc_id, n_bytes, spans, retained_bytes in results
    ]
    assert Counter(actual) == brute_force_substring_dedup(generate_corpus(), length)


def test_remove_repeats_preserves_multibyte_characters_and_schema(spark):
    passage = generate_text(random.Random(2), 40)
    # In UTF-8, "é" ends with the same byte as "ĩ" and starts with the same byte as "è".
    rows = [
        (1, f"é{passage}é"),
        (2, f"before ĩ{passage}è after"),
        (3, passage),
        (4, None),
        (5, ""),
    ]
    docs_df = create_documents_df(spark, rows)
    deduplicated_df = remove_repeats(docs_df)
    assert deduplicated_df.dtypes == docs_df.dtypes
    assert dict(collect_rows(deduplicated_df, "doc_id", "text")) == {
        1: f"é{passage}é",
        2: "before ĩè after",
        4: None,
        5: "",
    }


def test_empty_table(spark):
    assert find_repeats(create_documents_df(spark, [])).isEmpty()
    assert remove_repeats(create_documents_df(spark, [])).isEmpty()
