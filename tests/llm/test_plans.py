"""Compare the built-in reports with reference SQL or reference implementations on a sample corpus."""

from collections import Counter
from hashlib import sha256

import duckdb
import pytest

from nearkin.llm import plans, plans_sql
from nearkin.llm.corpus import Corpus
from tests.compare import assert_same_rows, collect_rows
from tests.llm import test_bpe, test_licenses, test_substring_dedup, test_token_counts

REFERENCE_QUERIES = {
    plans.url_verdicts: plans_sql.URL_VERDICTS,
    plans.nearest_embeddings: plans_sql.NEAREST_EMBEDDINGS,
    plans.near_duplicate_components: plans_sql.NEAR_DUPLICATE_COMPONENTS,
    plans.benchmark_overlap: plans_sql.BENCHMARK_OVERLAP,
}


@pytest.fixture(scope="module")
def texts(spark, small_shop) -> dict[int, str]:
    return dict(
        collect_rows(Corpus(spark, small_shop).table("documents"), "doc_id", "text")
    )


@pytest.mark.parametrize(
    "report", REFERENCE_QUERIES, ids=lambda report: report.__name__
)
def test_report_matches_reference_sql(spark, small_shop, report):
    with duckdb.connect() as connection:
        for name in ("documents", "pages", "embeddings", "benchmark"):
            connection.execute(
                f"CREATE VIEW {name} AS SELECT * FROM '{small_shop}/{name}.parquet'"
            )
        assert_same_rows(
            report(spark, small_shop),
            connection.sql(REFERENCE_QUERIES[report]).to_arrow_table(),
        )


def test_unigram_token_counts(spark, small_shop, texts):
    expected = {
        doc_id: test_token_counts.viterbi_count(text) for doc_id, text in texts.items()
    }
    assert dict(collect_rows(plans.unigram_token_counts(spark, small_shop))) == expected


def test_license_findings(spark, small_shop, texts):
    findings = collect_rows(plans.license_findings(spark, small_shop))
    assert len(findings) == len(texts) and any(row[2] for row in findings)
    for doc_id, *values, score in findings:
        n_words, detections, base_matches = test_licenses.brute_force_license_scan(
            texts[doc_id]
        )
        starts = [start for start, _, _ in base_matches] or [None]
        labels = [
            ",".join(sorted({label for _, _, label in matches}))
            for matches in (base_matches, base_matches + detections)
        ]
        assert values == [n_words, len(base_matches), starts[0], starts[-1], *labels]
        assert (0 < score <= 1) == bool(detections)


def test_bpe_round_trip(spark, small_shop, texts):
    reference_tokenizer = test_bpe.codecs(plans.BPE_TOKENIZER)[0]
    expected = set()
    for doc_id, text in texts.items():
        token_ids = reference_tokenizer.encode(text, add_special_tokens=False).ids
        outputs = (
            test_bpe.pack_token_ids(token_ids),
            reference_tokenizer.decode(token_ids, skip_special_tokens=False).encode(),
        )
        expected.add(
            (
                doc_id,
                len(token_ids),
                *(sha256(output).hexdigest() for output in outputs),
            )
        )
    assert set(collect_rows(plans.bpe_round_trip(spark, small_shop))) == expected


def test_repeated_passages(spark, small_shop, texts):
    expected = Counter(
        (
            doc_id,
            n_bytes,
            n_bytes - len(retained_bytes),
            len(spans),
            sha256(retained_bytes).hexdigest(),
        )
        for doc_id, n_bytes, spans, retained_bytes in test_substring_dedup.brute_force_substring_dedup(
            list(texts.items()), 100
        )
    )
    assert Counter(collect_rows(plans.repeated_passages(spark, small_shop))) == expected
