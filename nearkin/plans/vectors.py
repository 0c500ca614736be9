"""Queries on dense vectors: exact similarity joins and searches, signatures, LSH joins and recall evaluation."""

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from nearkin.evaluation import hashing
from nearkin.functions.bits import estimate_cosine
from nearkin.functions.numeric import zero_if_negligible, round_for_comparison
from nearkin.functions.vectors import EUCLIDEAN_SIMILARITY, DOT_PRODUCT, VectorMeasure
from nearkin.jobs.output import JobOutput, job_output
from nearkin.jobs.similar_words import collect_similar_words, to_word_vectors
from nearkin.operators import signatures, vector_join
from nearkin.operators.block_join import block_join, block_nearest, vector_blocks
from nearkin.operators.bucket_join import bucket_join
from nearkin.operators.cap_search import CapSearch
from nearkin.operators.dot_search import largest_dot_products
from nearkin.operators.pairs import PAIR_COLUMNS
from nearkin.operators.signatures import VectorSignatureIndex
from nearkin.plans.common import (
    ITEM_PAIR_RENAMES,
    QUERY_MATCH_RENAMES,
    TOP_K,
    SEED,
    SIMILARITY_THRESHOLD,
    resolve_output_path,
)
from nearkin.sources.embedding_files import parse_embeddings
from nearkin.sources.lines import read_lines
from nearkin.sources.shop import DIMENSION, ShopDataset
from nearkin.sources.versions import write_table

KEY_BITS = 20
N_PERMUTATIONS = 10


def exact_cosine_join(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write all catalog pairs with cosine similarity >= 0.5, and quarantine invalid vectors."""
    shop = ShopDataset(spark, data_dir)
    pairs_df = vector_join.self_join(
        shop.catalog(), SIMILARITY_THRESHOLD
    ).withColumnsRenamed(ITEM_PAIR_RENAMES)
    with job_output(spark, resolve_output_path(spark, output)) as job:
        _quarantine_invalid_vectors(shop, job)
        return write_table(pairs_df, f"{job.path}/pairs")


def sampled_cosine_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all pairs with cosine similarity >= 0.5 whose lower ID is in a 10% random sample of the catalog."""
    pairs_df = vector_join.self_join(
        ShopDataset(spark, data_dir).catalog(),
        SIMILARITY_THRESHOLD,
        fraction=0.1,
        seed=SEED,
    )
    return pairs_df.withColumnsRenamed(ITEM_PAIR_RENAMES)


def exact_query_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all query-item pairs with cosine similarity >= 0.5."""
    shop = ShopDataset(spark, data_dir)
    return vector_join.query_join(
        shop.queries(), shop.catalog(), SIMILARITY_THRESHOLD
    ).withColumnsRenamed(QUERY_MATCH_RENAMES)


def sampled_query_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the matches between 50% random samples of the queries and the catalog."""
    shop = ShopDataset(spark, data_dir)
    sampling_options = {"query_fraction": 0.5, "catalog_fraction": 0.5, "seed": SEED}
    matches_df = vector_join.query_join(
        shop.queries(), shop.catalog(), SIMILARITY_THRESHOLD, **sampling_options
    )
    return matches_df.withColumnsRenamed(QUERY_MATCH_RENAMES)


def custom_similarity_join(
    spark: SparkSession,
    data_dir: str,
    measure: VectorMeasure = EUCLIDEAN_SIMILARITY,
    threshold: float = 0.7,
) -> DataFrame:
    """Run an exact similarity self-join on the catalog using ``measure``, by default 1 / (1 + Euclidean distance)."""
    return vector_join.self_join(
        ShopDataset(spark, data_dir).catalog(), threshold, measure
    ).withColumnsRenamed(ITEM_PAIR_RENAMES)


def dot_product_search(
    spark: SparkSession, data_dir: str, measure: VectorMeasure = DOT_PRODUCT
) -> DataFrame:
    """Return each query's top 10 catalog items ranked by ``measure``, by default the dot product."""
    shop = ShopDataset(spark, data_dir)
    if measure is DOT_PRODUCT:
        top_k_df = largest_dot_products(shop.queries(), shop.catalog(), TOP_K)
    else:
        top_k_df = vector_join.nearest(
            shop.queries(), shop.catalog(), TOP_K, measure=measure
        )
    similarity = round_for_comparison(col("similarity")).alias("similarity")
    return top_k_df.select("id_a", "place", "id_b", similarity).withColumnsRenamed(
        QUERY_MATCH_RENAMES
    )


def approximate_query_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """Search for each query's 10 nearest catalog items, finding each with a probability of at least 90%."""
    shop = ShopDataset(spark, data_dir)
    top_k_df = CapSearch(SIMILARITY_THRESHOLD, recall=0.9, seed=SEED).nearest(
        shop.queries(), shop.catalog(), TOP_K
    )
    return top_k_df.select(*PAIR_COLUMNS, "place", "similarity").withColumnsRenamed(
        QUERY_MATCH_RENAMES
    )


def exact_similar_words(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each word's 10 most similar words, regardless of line order, and its total neighbour count."""
    embeddings_df = _load_word_embeddings(spark, data_dir)
    top_k_df, counts_df = vector_join.compute_neighbourhoods(
        to_word_vectors(embeddings_df), TOP_K, SIMILARITY_THRESHOLD
    )
    similar_words_df = collect_similar_words(embeddings_df, top_k_df).join(
        counts_df.withColumnRenamed("id", "line_id"), "line_id"
    )
    return similar_words_df.select(
        "line_id", "word", "n_neighbours", "similar_words", "best_similarity"
    )


def block_similar_words(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each word's 10 most similar words among those on later lines that share a signature block with it."""
    embeddings_df = _load_word_embeddings(spark, data_dir)
    vectors_df = to_word_vectors(embeddings_df)
    top_k_df = block_nearest(
        vectors_df,
        _build_blocks(ShopDataset(spark, data_dir), vectors_df),
        TOP_K,
        SIMILARITY_THRESHOLD,
        np.less,
    )
    return collect_similar_words(embeddings_df, top_k_df).drop("best_similarity")


def tune_block_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report block join cost and match count on word vectors by signature length, block size and permutation count."""
    shop = ShopDataset(spark, data_dir)
    vectors_df = to_word_vectors(_load_word_embeddings(spark, data_dir))
    grid_params = {
        "bit_counts": (20, 100, 500),
        "block_sizes": (50, 200, 800),
        "counts": (10, 20),
        "threshold": SIMILARITY_THRESHOLD,
    }
    return hashing.block_grid(
        vectors_df, shop.hyperplanes(), shop.bit_permutations(), **grid_params
    )


def word_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster words into connected components, linking embeddings with cosine similarity >= 0.7."""
    embeddings_df = _load_word_embeddings(spark, data_dir)
    clusters_df = vector_join.cluster_similar_vectors(
        to_word_vectors(embeddings_df), 0.7
    )
    return embeddings_df.select("line_id", "word").join(
        clusters_df.toDF("line_id", "cluster_id", "cluster_size"), "line_id"
    )


def hyperplane_signatures(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write each catalog vector's sign-bit signature using the saved hyperplanes, and quarantine invalid vectors."""
    shop = ShopDataset(spark, data_dir)
    signatures_df = signatures.compute_vector_signatures(
        shop.catalog(), shop.hyperplanes(), word_bits=50
    )
    with job_output(spark, resolve_output_path(spark, output)) as job:
        _quarantine_invalid_vectors(shop, job)
        return write_table(
            signatures_df.withColumnRenamed("id", "item_id"), f"{job.path}/signatures"
        )


def signature_buckets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group the catalog by 20-bit signature to find skewed buckets and likely duplicates."""
    shop = ShopDataset(spark, data_dir)
    buckets_df = signatures.summarise_signature_buckets(
        shop.catalog(), shop.hyperplanes()[:KEY_BITS]
    )
    return buckets_df.toDF("bucket_key", "n_items", "first_item")


def signature_rank_blocks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sort the catalog by each of 10 permuted signatures and split it into blocks of candidate neighbours."""
    shop = ShopDataset(spark, data_dir)
    return _build_blocks(shop, shop.catalog()).withColumnRenamed("id", "item_id")


def lsh_block_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return catalog pairs that share a block of sorted signatures and have cosine similarity >= 0.5."""
    shop = ShopDataset(spark, data_dir)
    catalog_df = shop.catalog()
    return block_join(
        catalog_df, _build_blocks(shop, catalog_df), SIMILARITY_THRESHOLD
    ).withColumnsRenamed(ITEM_PAIR_RENAMES)


def lsh_query_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return query-item pairs that share a 20-bit signature in any hash table and have cosine similarity >= 0.5."""
    shop = ShopDataset(spark, data_dir)
    matches_df = bucket_join(
        shop.queries(),
        shop.catalog(),
        shop.hyperplanes(),
        KEY_BITS,
        SIMILARITY_THRESHOLD,
    )
    return matches_df.toDF("query_id", "item_id", "similarity", "n_rounds")


def hamming_query_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each query's top 10 items by cosine similarity estimated from Hamming distance."""
    shop = ShopDataset(spark, data_dir)
    top_k_df = VectorSignatureIndex(
        shop.catalog(), shop.hyperplanes()
    ).nearest_by_hamming(shop.queries(), TOP_K, SIMILARITY_THRESHOLD)
    return top_k_df.withColumnsRenamed(QUERY_MATCH_RENAMES)


def hamming_catalog_queries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each item's top 10 queries by cosine similarity estimated from Hamming distance."""
    shop = ShopDataset(spark, data_dir)
    top_k_df = VectorSignatureIndex(
        shop.queries(), shop.hyperplanes()
    ).nearest_by_hamming(shop.catalog(), TOP_K, SIMILARITY_THRESHOLD)
    return top_k_df.withColumnsRenamed({"id_a": "item_id", "id_b": "query_id"})


def listed_pair_cosines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score the editor-curated pairs by exact cosine similarity and its signature-based estimate."""
    shop = ShopDataset(spark, data_dir)
    index = VectorSignatureIndex(shop.catalog(), shop.hyperplanes())
    distance = signatures.pair_hamming_distance(index.n_bits)
    score_cols = (
        zero_if_negligible(col("similarity")),
        distance,
        zero_if_negligible(estimate_cosine(distance, index.n_bits)),
    )
    scored_df = index.score_pairs(shop.listed_pairs()).select(
        *PAIR_COLUMNS, *score_cols
    )
    return scored_df.toDF("item_a", "item_b", "cosine", "hamming", "estimate")


def lsh_block_recall(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the block join's cost and recall by number of permutations."""
    shop = ShopDataset(spark, data_dir)
    return hashing.block_recall(
        shop.catalog(),
        shop.hyperplanes(),
        shop.bit_permutations(),
        (1, 5, 10, 20),
        SIMILARITY_THRESHOLD,
    )


def lsh_query_recall(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the bucket join's cost and recall by signature length and number of hash tables."""
    shop = ShopDataset(spark, data_dir)
    grid_params = {
        "bit_counts": (12, 16, KEY_BITS),
        "table_counts": (1, 5, 25),
        "threshold": SIMILARITY_THRESHOLD,
    }
    metrics_df = hashing.bucket_recall(
        shop.queries(), shop.catalog(), shop.hyperplanes(), **grid_params
    )
    return metrics_df.withColumnRenamed("n_tables", "n_rounds")


def hamming_error_by_bits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure the cosine estimation error on the editor-curated pairs for four signature lengths."""
    shop = ShopDataset(spark, data_dir)
    index = VectorSignatureIndex(shop.catalog(), shop.hyperplanes())
    return hashing.estimate_errors(index, shop.listed_pairs(), (20, 64, 256, 500))


def _load_word_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    return parse_embeddings(
        read_lines(spark, ShopDataset(spark, data_dir).path("word_lines")), DIMENSION
    ).rows


def _build_blocks(shop: ShopDataset, vectors_df: DataFrame) -> DataFrame:
    return vector_blocks(
        vectors_df, shop.hyperplanes(), shop.bit_permutations()[:N_PERMUTATIONS]
    )


def _quarantine_invalid_vectors(shop: ShopDataset, job: JobOutput) -> None:
    job.report["unusable_vectors"] = write_table(
        shop.unusable_items(), f"{job.path}/unusable"
    ).count()
