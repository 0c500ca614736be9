"""Convert raw documents to token ids: quality filtering, deduplication, decontamination and BPE.

Each stage is a function of (spark, docs, sf_dir), where ``sf_dir`` is the corpus folder containing the
``labels`` and ``benchmark`` tables. Every stage except the last preserves its input columns,
regardless of their names, and every stage returns an empty result for empty input.

    spark-submit --conf spark.checkpoint.dir=SCRATCH corpus_pipeline.py CORPUS_FOLDER OUTPUT_FOLDER
"""

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, length, sha2

from nearkin.llm import bpe
from nearkin.llm.corpus import Corpus, store, resolve_tokenizer_path
from nearkin.llm.decontamination import drop_contaminated
from nearkin.llm.jaccard_join import drop_near_duplicates
from nearkin.llm.plans import BPE_TOKENIZER
from nearkin.llm.quality import (
    MIN_QUALITY_SCORE,
    fit_quality_model,
    is_held_out,
    quality_score,
)
from nearkin.llm.substring_dedup import remove_repeats
from nearkin.session import build_session


def keep_good_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Filter documents with a quality classifier trained on the corpus labels. Null text is scored as empty."""
    model = fit_quality_model(
        docs, Corpus(spark, sf_dir).table("labels").filter(~is_held_out())
    )
    return docs.filter(quality_score("text", model) >= MIN_QUALITY_SCORE)


def keep_one_per_group(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop near-duplicates, keeping the smallest id in each group. Documents with no words are never grouped."""
    return drop_near_duplicates(docs)


def cut_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove duplicate substrings, drop rows left empty and recompute ``n_chars``. Rows with null text are kept."""
    deduped_df = remove_repeats(docs)
    if "n_chars" not in docs.columns:
        return deduped_df
    return deduped_df.withColumn(
        "n_chars",
        coalesce(length("text").cast(docs.schema["n_chars"].dataType), "n_chars"),
    )


def keep_uncontaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents where at least 5% of the words overlap the benchmark. Documents with no words are kept."""
    return drop_contaminated(docs, Corpus(spark, sf_dir).table("benchmark"))


def tokenise(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Encode documents as packed ``token_ids``, with hashes of the ids and decoded text. Null text has no tokens."""
    return bpe.encode(
        docs, resolve_tokenizer_path(BPE_TOKENIZER), with_decoded=True
    ).select(
        "doc_id",
        "n_tokens",
        sha2("token_ids", 256).alias("ids_sha256"),
        sha2("decoded", 256).alias("decoded_sha256"),
        "token_ids",
    )


STAGES = [
    ("quality_classifier", keep_good_quality),
    ("ngram_jaccard_join", keep_one_per_group),
    ("suffix_array_dedup", cut_repeated_passages),
    ("benchmark_decontamination", keep_uncontaminated),
    ("bpe_encoding", tokenise),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to ``documents``, materializing each result as Parquet in shared scratch storage."""
    docs = Corpus(spark, sf_dir).table("documents")
    for _, stage in STAGES:
        docs = store(stage(spark, docs, sf_dir))
    return docs


def main() -> None:
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument("corpus_folder")
    parser.add_argument("output_folder", help="must not exist yet")
    args = parser.parse_args()
    run(build_session("corpus-pipeline"), args.corpus_folder).write.parquet(
        args.output_folder
    )


if __name__ == "__main__":
    main()
