"""Predefined reports over a corpus directory, each a function of (spark, data_dir) that returns a DataFrame.

Large outputs such as texts and token ids are reported as SHA-256 digests, so that two runs are cheap to compare.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_join,
    array_max,
    array_min,
    col,
    inline,
    length,
    sha2,
    size,
    sort_array,
)

from nearkin.llm import bpe, max_score
from nearkin.llm.corpus import Corpus, resolve_tokenizer_path
from nearkin.llm.decontamination import find_contamination
from nearkin.llm.jaccard_join import near_duplicate_groups
from nearkin.llm.licenses import scan_licenses
from nearkin.llm.quality import (
    MIN_QUALITY_SCORE,
    fit_quality_model,
    is_held_out,
    quality_score,
)
from nearkin.llm.substring_dedup import find_repeats
from nearkin.llm.token_counts import UnigramModel, token_count
from nearkin.llm.url_filter import apply_url_rules, create_rule_table

BPE_TOKENIZER = "word_bpe_49k.json"
PIECE_VOCABULARY = "piece_bpe_32k.model"

# Crawl policy: maps host and path patterns to allow/block verdicts.
URL_RULES = {
    "com/": "allow",
    "example.com/en/": "block",
    "www.example.com/en/": "allow",
    "net/es/": "block",
    "net/fr/": "block",
}

EMBEDDING_SCALE = 1024
QUERY_STRIDE = 100
N_NEIGHBOURS = 10


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each page's host, path, longest matching rule and verdict. Unmatched pages are allowed."""
    rules_df = create_rule_table(spark, URL_RULES)
    return apply_url_rules(
        Corpus(spark, data_dir).table("pages").select("page_id", "url"), rules_df
    ).drop("url")


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 10 neighbours of every 100th embedding by integer inner product, excluding self-matches."""
    weights = max_score.quantise("embedding", EMBEDDING_SCALE)
    vectors_df = (
        Corpus(spark, data_dir)
        .table("embeddings")
        .select("vec_id", weights)
        .toDF("id", "weights")
    )
    neighbours_df = max_score.search(
        vectors_df.filter(col("id") % QUERY_STRIDE == 0),
        vectors_df,
        N_NEIGHBOURS,
        skip_own_id=True,
    )
    return neighbours_df.withColumnRenamed("id", "vec_id")


def unigram_token_counts(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Count each document's tokens using a unigram model with a 32,000-piece vocabulary."""
    model = UnigramModel.load(resolve_tokenizer_path(PIECE_VOCABULARY, tokenizer_dir))
    return (
        Corpus(spark, data_dir)
        .table("documents")
        .select("doc_id", token_count("text", model).alias("n_tokens"))
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's quality score and predicted label, from a model trained without the 20% holdout."""
    corpus = Corpus(spark, data_dir)
    docs_df = corpus.table("documents")
    model = fit_quality_model(docs_df, corpus.table("labels").filter(~is_held_out()))
    scored_df = docs_df.select(
        "doc_id",
        is_held_out().alias("held_out"),
        quality_score("text", model).alias("score"),
    )
    return scored_df.withColumn(
        "predicted", (col("score") >= MIN_QUALITY_SCORE).cast("int")
    )


def license_findings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the licenses named in each document, and where it mentions the MIT, Apache or General Public License."""
    scanned_df = (
        Corpus(spark, data_dir)
        .table("documents")
        .select("doc_id", inline(array(scan_licenses("text"))))
    )
    return scanned_df.select(
        "doc_id",
        "n_words",
        _array_size("base").alias("n_base"),
        array_min("base.start").alias("first_word"),
        array_max("base.start").alias("last_word"),
        array_join(sort_array(array_distinct("base.label")), ",").alias("base_labels"),
        array_join("labels", ",").alias("labels"),
        "score",
    )


def near_duplicate_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's near-duplicate component, using Jaccard similarity >= 0.8 on five-word shingles."""
    return near_duplicate_groups(Corpus(spark, data_dir).table("documents"))


def benchmark_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure each document's word 13-gram overlap with benchmark items and flag contaminated documents."""
    corpus = Corpus(spark, data_dir)
    return find_contamination(
        corpus.table("documents"), corpus.table("benchmark")
    ).select(
        "doc_id",
        "n_words",
        "n_hit",
        _array_size("item_ids").alias("n_items"),
        sha2(array_join("item_ids", ","), 256).alias("items_sha256"),
        "contaminated",
    )


def bpe_round_trip(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return each document's BPE token count, with digests of the token ids and the decoded text."""
    docs_df = Corpus(spark, data_dir).table("documents")
    return bpe.encode(
        docs_df, resolve_tokenizer_path(BPE_TOKENIZER, tokenizer_dir), with_decoded=True
    ).select(
        "doc_id",
        "n_tokens",
        sha2("token_ids", 256).alias("ids_sha256"),
        sha2("decoded", 256).alias("decoded_sha256"),
    )


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return per-document statistics on the removal of duplicate substrings of 100 bytes or more."""
    return find_repeats(Corpus(spark, data_dir).table("documents")).select(
        "doc_id",
        "n_bytes",
        (col("n_bytes") - length("kept")).alias("n_removed"),
        _array_size("spans").alias("n_spans"),
        sha2("kept", 256).alias("kept_sha256"),
    )


def _array_size(column_name: str) -> Column:
    return size(column_name).cast("bigint")
