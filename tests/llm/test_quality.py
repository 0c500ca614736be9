import random
import zlib

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql.functions import expr

from nearkin.llm.additive_model import CyclicBooster
from nearkin.llm.corpus import Corpus
from nearkin.llm.plans import quality_scores
from nearkin.llm.quality import (
    FEATURES,
    fit_quality_model,
    quality_score,
    extract_text_features,
)
from tests.compare import assert_same_rows, create_dataframe, collect_rows
from tests.llm.prose import (
    EDGE_CASE_ROWS,
    create_documents_df,
    generate_text,
    with_conflicting_columns,
)

LABEL_SCHEMA = "doc_id bigint, quality int"


def test_pairwise_term_learns_feature_interaction():
    features = np.random.default_rng(0).uniform(-1, 1, (6000, 4))
    labels = (features[:, 1] * features[:, 3] > 0).astype(float)

    def compute_accuracy(model):
        return np.mean((model.probability(features[4000:]) > 0.5) == labels[4000:])

    pairwise_model = CyclicBooster(n_pairs=1).fit(features[:4000], labels[:4000])
    assert pairwise_model.terms[-1].features == (1, 3)
    assert compute_accuracy(pairwise_model) > 0.95
    assert (
        compute_accuracy(CyclicBooster(n_pairs=0).fit(features[:4000], labels[:4000]))
        < 0.6
    )


def test_text_features_match_hand_computed_values():
    features = dict(
        zip(
            FEATURES,
            extract_text_features(pa.array([b"go", b"Go go GO!\nnow", b""]))[1],
            strict=True,
        )
    )
    expected = {
        "upper_case": 3 / 13,
        "exclamations": 1 / 13,
        "line_breaks": 1 / 13,
        "mean_word_bytes": 2.5,
    }
    expected |= {"distinct_words": 0.75, "doubled_words": 0.25, "distinct_trigrams": 1}
    assert {name: features[name] for name in expected} == pytest.approx(expected)


def test_held_out_accuracy_without_label_leakage(spark, medium_shop, tmp_path):
    corpus = Corpus(spark, medium_shop)
    scores = quality_scores(spark, medium_shop).toArrow()
    true_labels = dict(collect_rows(corpus.table("labels"), "doc_id", "quality"))
    assert all(
        held_out == (zlib.crc32(str(doc_id).encode()) % 5 == 0)
        for doc_id, held_out, _, _ in collect_rows(scores)
    )
    is_correct = [
        predicted == true_labels[doc_id]
        for doc_id, held_out, _, predicted in collect_rows(scores)
        if held_out and doc_id in true_labels
    ]
    assert np.mean(is_correct) >= 0.95

    corpus.table("documents").repartition(5).write.parquet(
        f"{tmp_path}/documents.parquet"
    )
    flipped_label = expr("if(crc32(string(doc_id)) % 5 = 0, 1 - quality, quality)")
    corpus.table("labels").withColumn("quality", flipped_label).write.parquet(
        f"{tmp_path}/labels.parquet"
    )
    assert_same_rows(quality_scores(spark, str(tmp_path)), scores)


def test_edge_case_rows_with_bounded_training_sample(spark):
    class CountingBooster(CyclicBooster):
        def fit(self, rows, labels):
            assert 140 <= len(rows) <= 150
            return super().fit(rows, labels)

    rng = random.Random(9)
    rows = [
        (doc_id, generate_text(rng, 80).replace(" ", " " if doc_id % 2 else "$$$ "))
        for doc_id in range(400)
    ]
    labels = [(doc_id, doc_id % 2) for doc_id in range(400)] + [
        (None, 1),
        (5, None),
        (7, 9),
        (9004, 0),
        (9004, 1),
    ]
    docs_df = create_documents_df(
        spark, [*rows, *EDGE_CASE_ROWS, (401, generate_text(rng, 100_000))]
    )
    model = fit_quality_model(
        docs_df,
        with_conflicting_columns(create_dataframe(spark, LABEL_SCHEMA, labels)),
        150,
        CountingBooster(),
    )
    scores = dict(
        collect_rows(
            docs_df.select("doc_id", quality_score("text", model).alias("score"))
        )
    )
    assert all(0 <= score <= 1 for score in scores.values())
    assert all((scores[doc_id] > 0.5) == doc_id % 2 for doc_id in range(400))
    assert scores[9001] == scores[9002]


def test_scores_default_to_one_half_without_labels(spark):
    score_col = quality_score(
        "text",
        fit_quality_model(
            create_documents_df(spark, []), create_dataframe(spark, LABEL_SCHEMA, [])
        ),
    )
    assert set(
        collect_rows(
            create_documents_df(spark, EDGE_CASE_ROWS).select(score_col.alias("score"))
        )
    ) == {(0.5,)}
    assert create_documents_df(spark, []).select(score_col).collect() == []
