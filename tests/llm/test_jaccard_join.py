import random
from collections import Counter
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from nearkin.llm.jaccard_join import (
    _explode_salted_keys,
    drop_near_duplicates,
    near_duplicate_groups,
)
from nearkin.llm.parity_sketch import (
    N_BANDS,
    Threshold,
    compute_block_keys,
    build_folded_sketches,
    hamming_distances,
)
from tests.compare import collect_rows
from tests.llm.prose import (
    EDGE_CASE_ROWS,
    create_documents_df,
    apply_random_edits,
    generate_text,
    words,
)


@settings(deadline=None)
@given(
    st.integers(1, 600),
    st.floats(0, 1),
    st.sampled_from([0.3, 0.5, 0.8, 0.9, 1.0]),
    st.integers(0, 99),
)
def test_shared_keys_exceed_spare_blocks_at_threshold(
    n_common, split_ratio, similarity, seed
):
    threshold = Threshold.of(similarity)
    n_differing = threshold.difference_from_any(n_common)
    values = np.random.default_rng(seed).integers(
        0, 2**64, n_common + n_differing, np.uint64
    )
    n_left_only = round(split_ratio * n_differing)
    left = np.sort(values[: n_left_only + n_common])
    right = np.sort(values[n_left_only:])
    members = np.concatenate([left, right])
    offsets = np.cumsum([0, len(left), len(right)])
    assert threshold.is_met(left, right)

    keys, key_offsets = compute_block_keys(members, offsets, threshold)
    band = max(len(left), len(right)).bit_length() - 1
    shared_keys = np.intersect1d(keys[: key_offsets[1]], keys[key_offsets[1] :])
    assert (
        np.count_nonzero(shared_keys % N_BANDS == band) > threshold.spare_blocks()[band]
    )
    sketches = build_folded_sketches(members, offsets)
    assert hamming_distances(sketches[0], sketches[1:])[0] <= n_differing


def test_hot_key_salting_is_independent_of_row_order():
    def get_salted_rows(ids):
        keys = pa.array([[7, 1000 + node] for node in ids], pa.list_(pa.int64()))
        [batch] = _explode_salted_keys(
            [pa.record_batch({"id": pa.array(ids, pa.int64()), "keys": keys})]
        )
        return sorted(zip(*batch.to_pydict().values()))

    rows = get_salted_rows(range(300))
    assert rows == get_salted_rows(random.Random(1).sample(range(300), 300))
    assert (
        len({salt for key, salt, repeated, _ in rows if key == 7 and repeated}) == 300
    )
    assert {key for key, salt, _, _ in rows if salt == 0} == {key for key, *_ in rows}
    assert get_salted_rows([]) == []


def brute_force_jaccard_join(rows, threshold_percent, shingle_size):
    shingle_sets = []
    for _, text in rows:
        tokens = (text or "").encode().lower().split()
        shingle_sets.append(
            {
                tuple(tokens[i : i + shingle_size])
                for i in range(max(len(tokens) - shingle_size + 1, bool(tokens)))
            }
        )
    components = list(range(len(rows)))
    for a, b in combinations(range(len(rows)), 2):
        if (
            shingle_sets[a]
            and components[a] != components[b]
            and 100 * len(shingle_sets[a] & shingle_sets[b])
            >= threshold_percent * len(shingle_sets[a] | shingle_sets[b])
        ):
            components = [
                components[a] if label == components[b] else label
                for label in components
            ]
    component_doc_ids = [
        [
            row[0]
            for row, other in zip(rows, components)
            if other == label and row[0] is not None
        ]
        for label in components
    ]
    return Counter(
        (row[0], len(shingles), min(doc_ids, default=None))
        for row, shingles, doc_ids in zip(rows, shingle_sets, component_doc_ids)
    )


def generate_corpus():
    rng = random.Random(3)
    duplicated_text = generate_text(rng, 130)
    passage = generate_text(rng, 40)
    chain_words = words(rng, 300)
    long_text = generate_text(rng, 4000)
    texts = [duplicated_text] * 20 + [
        apply_random_edits(rng, duplicated_text, rng.randint(1, 6)) for _ in range(90)
    ]
    texts += [f"{passage} {generate_text(rng, rng.randint(1, 25))}" for _ in range(50)]
    texts += [" ".join(chain_words[start : start + 68]) for start in range(0, 200, 6)]
    texts += [" ".join(chain_words[-count:]) for count in range(1, 14)]
    texts += [
        long_text,
        apply_random_edits(rng, long_text, 60),
        "Two  WORDS",
        "two\twords\n",
        "É",
        "é",
        "so " * 9,
        "so " * 5,
    ]
    rng.shuffle(texts)
    return [*enumerate(texts), *EDGE_CASE_ROWS, (None, duplicated_text)]


@pytest.mark.parametrize(
    "percent, width, tile_shingles", [(80, 5, 250_000), (80, 5, 1500), (60, 3, 4000)]
)
def test_matches_brute_force(tight_spark, percent, width, tile_shingles):
    groups_df = near_duplicate_groups(
        create_documents_df(tight_spark, generate_corpus()),
        percent / 100,
        width,
        tile_shingles,
    )
    assert Counter(collect_rows(groups_df)) == brute_force_jaccard_join(
        generate_corpus(), percent, width
    )


def test_drop_near_duplicates_keeps_one_row_per_group(spark):
    text = generate_text(random.Random(4), 200)
    docs_df = create_documents_df(
        spark,
        [
            (3, text),
            (2, f"{text} more"),
            (2, f"{text} more"),
            (None, text),
            *EDGE_CASE_ROWS,
        ],
    )
    deduplicated_df = drop_near_duplicates(docs_df)
    assert deduplicated_df.dtypes == docs_df.dtypes
    assert Counter(collect_rows(deduplicated_df, "doc_id", "text")) == Counter(
        {(2, f"{text} more"), *EDGE_CASE_ROWS}
    )


def test_empty_table(spark):
    assert near_duplicate_groups(create_documents_df(spark, [])).isEmpty()
