import random
import re
from collections import Counter
from functools import cache
from pathlib import Path

import pyarrow as pa
import pytest
import sentencepiece
from hypothesis import given, settings
from hypothesis import strategies as st

from nearkin.llm.corpus import resolve_tokenizer_path
from nearkin.llm.token_counts import UnigramModel, piece_scores, token_count
from tests.compare import collect_rows
from tests.llm.prose import EDGE_CASE_ROWS, create_documents_df, generate_text

VOCABULARY_FILE = "piece_bpe_32k.model"


@cache
def scores_and_model():
    scores = piece_scores(resolve_tokenizer_path(VOCABULARY_FILE))
    return scores, min(scores.values()) - 10, UnigramModel(scores)


def viterbi_count(text):
    scores, unknown_score, _ = scores_and_model()
    n_tokens = 0
    for word in (
        re.split("(?<=[^▁])(?=▁)|(?=\n)", "▁" + text.replace(" ", "▁")) if text else ()
    ):
        best_paths = [(0.0, 0)]
        for end in range(1, len(word) + 1):
            starts = [
                start
                for start in range(max(end - 16, 0), end)
                if word[start:end] in scores
            ]
            candidates = [
                (
                    best_paths[start][0] + scores[word[start:end]],
                    best_paths[start][1] + 1,
                )
                for start in starts
            ]
            if word[end - 1] not in scores:
                candidates.append(
                    (
                        best_paths[-1][0] + unknown_score,
                        best_paths[-1][1] + len(word[end - 1].encode()),
                    )
                )
            best_paths.append(max(candidates, key=lambda candidate: candidate[0]))
        n_tokens += best_paths[-1][1]
    return n_tokens


def counts(model, texts):
    return model.count_texts(
        pa.array([text.encode() for text in texts], pa.binary())
    ).tolist()


@settings(deadline=None)
@given(
    st.lists(st.text(max_size=20) | st.text("the ing\n▁é", max_size=60), max_size=12)
)
def test_counts_with_shared_prefixes_match_per_text_viterbi(texts):
    assert counts(scores_and_model()[2], texts) == list(map(viterbi_count, texts))


def test_pre_tokens_with_long_common_prefix():
    prefix = generate_text(random.Random(16), 60).replace(" ", "\U00010348")
    texts = [prefix[:size] + "ing" for size in range(50, 200)]
    assert counts(scores_and_model()[2], texts) == list(map(viterbi_count, texts))


def test_counts_match_sentencepiece_in_unigram_mode():
    # These bytes override the model type in the file's trainer settings with "unigram".
    reference_tokenizer = sentencepiece.SentencePieceProcessor(
        model_proto=Path(resolve_tokenizer_path(VOCABULARY_FILE)).read_bytes()
        + b"\x12\x02\x18\x01"
    )
    model = UnigramModel(
        {
            piece: reference_tokenizer.get_score(reference_tokenizer.piece_to_id(piece))
            for piece in scores_and_model()[0]
        }
    )
    rng = random.Random(6)
    texts = [generate_text(rng, 1) for _ in range(500)] + [
        "Internationalisation",
        "🙂\U00010348中",
        "a\nb",
    ]
    assert counts(model, texts) == [
        len(reference_tokenizer.encode(text)) for text in texts
    ]


def test_counts_approximate_bpe_token_counts():
    reference_tokenizer = sentencepiece.SentencePieceProcessor(
        model_file=resolve_tokenizer_path(VOCABULARY_FILE)
    )
    text = generate_text(random.Random(7), 5000)
    assert counts(scores_and_model()[2], [text])[0] == pytest.approx(
        len(reference_tokenizer.encode(text)), rel=0.06
    )


def test_rejects_pieces_spanning_word_boundaries():
    with pytest.raises(ValueError, match="across"):
        UnigramModel({"of▁the": -1.0})


def test_edge_case_rows_and_empty_table(spark):
    rows = [
        *EDGE_CASE_ROWS,
        (1, generate_text(random.Random(8), 20_000)),
        (2, "ab" * 2000),
    ]
    count_col = token_count("text", scores_and_model()[2]).alias("n_tokens")
    expected = Counter((doc_id, viterbi_count(text)) for doc_id, text in rows)
    assert (
        Counter(
            collect_rows(create_documents_df(spark, rows).select("doc_id", count_col))
        )
        == expected
    )
    assert create_documents_df(spark, []).select(count_col).collect() == []
