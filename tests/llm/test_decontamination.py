import random
import re
from collections import Counter

import pytest

from nearkin.llm.decontamination import drop_contaminated, find_contamination
from tests.compare import create_dataframe, collect_rows
from tests.llm.prose import (
    EDGE_CASE_ROWS,
    create_documents_df,
    apply_random_edits,
    generate_text,
    with_conflicting_columns,
)

COLUMNS = ("doc_id", "n_words", "n_hit", "item_ids", "contaminated")


def create_benchmark_df(spark, items):
    return with_conflicting_columns(
        create_dataframe(spark, "item_id bigint, text string", items)
    )


def tokenize_words(text):
    return tuple(re.findall(rb"[0-9a-z\x80-\xff]+", (text or "").encode().lower()))


def brute_force_contamination(doc_id, text, items):
    words = tokenize_words(text)
    hit_positions = set()
    matched_item_ids = set()
    for item_id, item_words in (
        (item_id, tokenize_words(item))
        for item_id, item in items
        if tokenize_words(item)
    ):
        ngram_size = min(13, len(item_words))
        ngrams = {
            item_words[start : start + ngram_size]
            for start in range(len(item_words) - ngram_size + 1)
        }
        for start in (
            start
            for start in range(len(words))
            if words[start : start + ngram_size] in ngrams
        ):
            hit_positions.update(range(start, start + ngram_size))
            matched_item_ids.add(item_id)
    return (
        doc_id,
        len(words),
        len(hit_positions),
        tuple(sorted(map(str, matched_item_ids - {None}))),
        bool(hit_positions) and 20 * len(hit_positions) >= len(words),
    )


@pytest.mark.parametrize("max_automaton_words", [100_000, 120])
def test_matches_brute_force(spark, max_automaton_words):
    rng = random.Random(10)
    items = [
        (item_id, generate_text(rng, rng.randint(10, 40))) for item_id in range(12)
    ]
    items += [
        (12, "Ka!"),
        (13, "lo, MI"),
        (14, None),
        (15, "?!"),
        (None, generate_text(rng, 14)),
        (3, generate_text(rng, 15)),
        (16, items[0][1]),
    ]
    quotes = [
        apply_random_edits(rng, text, n_edits)
        for _, text in items
        if text
        for n_edits in (0, 1, 2)
    ]
    texts = [
        f"{generate_text(rng, rng.randint(0, 500))} {quote} {rng.choice(['', *quotes])}"
        for quote in quotes
    ]
    texts += [
        items[1][1].replace(" ", " -\n").replace("k", "K"),
        "ends in lo",
        "mi starts",
        generate_text(rng, 45_000),
    ]
    rows = [*enumerate(texts), *EDGE_CASE_ROWS]
    result_df = find_contamination(
        create_documents_df(spark, rows),
        create_benchmark_df(spark, items * 2),
        max_automaton_words=max_automaton_words,
    )
    actual = Counter(
        (*row[:3], tuple(row[3]), row[4]) for row in collect_rows(result_df, *COLUMNS)
    )
    assert actual == Counter(brute_force_contamination(*row, items) for row in rows)


def test_span_offsets_refer_to_original_text(spark):
    text = "Größe 🙂: WHAT is,\n two+two?! four… what is two two"
    [(spans,)] = collect_rows(
        find_contamination(
            create_documents_df(spark, [(1, text)]),
            create_benchmark_df(spark, [(1, "What is two + two")]),
        ),
        "spans",
    )
    assert [text[span["start"] : span["end"]] for span in spans] == [
        "WHAT is,\n two+two",
        "what is two two",
    ]
    assert [(span["first_word"], span["end_word"]) for span in spans] == [
        (2, 6),
        (7, 11),
    ]


def test_contamination_threshold_is_five_percent_of_words(spark):
    docs_df = create_documents_df(
        spark, [(1, "answer" + " x" * 19), (2, "answer" + " x" * 20), (3, None)]
    )
    decontaminated_df = drop_contaminated(
        docs_df, create_benchmark_df(spark, [(1, "Answer.")])
    )
    assert decontaminated_df.dtypes == docs_df.dtypes
    assert sorted(collect_rows(decontaminated_df, "doc_id")) == [(2,), (3,)]


def test_empty_tables(spark):
    assert drop_contaminated(
        create_documents_df(spark, EDGE_CASE_ROWS), create_benchmark_df(spark, [])
    ).count() == len(EDGE_CASE_ROWS)
    assert (
        find_contamination(
            create_documents_df(spark, []), create_benchmark_df(spark, [(1, "a b")])
        ).collect()
        == []
    )
