import random

import pyarrow.parquet as pq

import corpus_pipeline
from nearkin.llm.corpus import store
from nearkin.llm.plans import BPE_TOKENIZER
from tests.compare import create_arrow_table, collect_rows
from tests.llm.prose import (
    EDGE_CASE_ROWS,
    apply_random_edits,
    generate_text,
    with_conflicting_columns,
)
from tests.llm.test_bpe import codecs, pack_token_ids

SCHEMAS = {
    "documents": "doc_id bigint, text string, lang string, n_chars bigint",
    "labels": "doc_id bigint, quality int",
    "benchmark": "item_id bigint, text string",
}


def write_corpus(data_dir, **tables) -> str:
    for name, schema in SCHEMAS.items():
        pq.write_table(
            create_arrow_table(schema, tables.get(name, [])),
            data_dir / f"{name}.parquet",
        )
    return str(data_dir)


def test_each_stage_removes_only_expected_documents(spark, tmp_path):
    rng = random.Random(15)
    clean_docs = {doc_id: generate_text(rng, 200) for doc_id in range(60)}
    question = generate_text(rng, 20)
    unique_text = generate_text(rng, 150)
    # Synthetic text, deliberately corrupted.
    low_quality_docs = {
        doc_id: generate_text(rng, 200).replace(" ", "$$$ ")
        for doc_id in range(100, 160)
    }
    injected_docs = {
        200: clean_docs[0],
        201: apply_random_edits(rng, clean_docs[1], 2),
        202: f"{unique_text}|{clean_docs[2][:500]}",
        203: clean_docs[3][:300],
    }
    injected_docs |= {
        204: f"{generate_text(rng, 100)} {question}",
        205: generate_text(rng, 30_000),
    }
    rows = [
        *clean_docs.items(),
        *low_quality_docs.items(),
        *injected_docs.items(),
        *EDGE_CASE_ROWS,
    ]
    data_dir = write_corpus(
        tmp_path,
        documents=[
            (doc_id, text, None, None if text is None else len(text))
            for doc_id, text in rows
        ],
        labels=[(doc_id, int(doc_id not in low_quality_docs)) for doc_id, _ in rows],
        benchmark=[(1, question)],
    )

    docs_df, dropped_ids_by_stage = (
        with_conflicting_columns(spark.read.parquet(f"{data_dir}/documents.parquet")),
        [],
    )
    for _, stage in corpus_pipeline.STAGES[:-1]:
        output_df = store(stage(spark, docs_df, data_dir))
        assert output_df.dtypes == docs_df.dtypes
        dropped_ids_by_stage.append(
            {
                doc_id
                for (doc_id,) in set(collect_rows(docs_df, "doc_id"))
                - set(collect_rows(output_df, "doc_id"))
            }
        )
        docs_df = output_df
    assert dropped_ids_by_stage == [set(low_quality_docs), {200, 201}, {203}, {204}]

    remaining = collect_rows(docs_df, "doc_id", "text", "n_chars")
    assert len(remaining) == len(set(remaining))
    assert {row[:2] for row in remaining} == {
        *clean_docs.items(),
        (202, f"{unique_text}|"),
        (205, injected_docs[205]),
        *EDGE_CASE_ROWS,
    }
    assert all(
        n_chars == len(text) for _, text, n_chars in remaining if text is not None
    )
    reference_tokenizer, (_, tokenize_stage) = (
        codecs(BPE_TOKENIZER)[0],
        corpus_pipeline.STAGES[-1],
    )
    expected = {
        (doc_id, pack_token_ids(reference_tokenizer.encode(text or "").ids))
        for doc_id, text, _ in remaining
    }
    assert (
        set(
            collect_rows(
                tokenize_stage(spark, docs_df, data_dir), "doc_id", "token_ids"
            )
        )
        == expected
    )


def test_empty_corpus_returns_no_rows(spark, tmp_path):
    assert corpus_pipeline.run(spark, write_corpus(tmp_path)).isEmpty()
