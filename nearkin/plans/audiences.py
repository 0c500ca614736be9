"""Exact and approximate similarity queries over audiences (the set of users who rated each product)."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, lit

from nearkin.evaluation.hashing import band_layouts
from nearkin.evaluation.pairs import outcomes, threshold_sweep
from nearkin.functions.bits import to_hex
from nearkin.functions.overlap import BINARY_COSINE, JACCARD, SetMeasure
from nearkin.jobs.maintain import SimilarProducts
from nearkin.operators import minhash
from nearkin.operators.block_join import set_block_join
from nearkin.operators.pairs import PAIR_COLUMNS
from nearkin.operators.set_join import (
    OVERLAP_COLUMNS,
    find_top_k_similar_sets,
    cluster_similar_sets,
    similar_sets,
)
from nearkin.operators.sets import Sets
from nearkin.operators.signatures import compute_set_signatures
from nearkin.plans.common import (
    ITEM_PAIR_RENAMES,
    TOP_K,
    SEED,
    SIMILARITY_THRESHOLD,
    resolve_output_path,
)
from nearkin.sources.shop import ShopDataset
from nearkin.sources.versions import new_version, publish_table

BAND_ROWS = 3
LAST_REFRESH = "2024-12-01T00:00:00Z"


def jaccard_pairs(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write all product pairs with Jaccard similarity of at least 0.5 to a ground-truth file."""
    return _write_ground_truth(spark, data_dir, output, JACCARD)


def binary_cosine_pairs(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write all product pairs with binary cosine similarity of at least 0.5 to a ground-truth file."""
    return _write_ground_truth(spark, data_dir, output, BINARY_COSINE)


def verify_listed_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the exact audience overlap and similarity of the editor-curated pairs."""
    shop = ShopDataset(spark, data_dir)
    overlaps = shop.audiences().overlaps(shop.listed_pairs())
    scored_pairs = overlaps.select(
        *OVERLAP_COLUMNS,
        JACCARD.value().alias("jaccard"),
        BINARY_COSINE.value().alias("cosine")
    )
    return scored_pairs.withColumnsRenamed(ITEM_PAIR_RENAMES)


def top_similar_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each product's top ten neighbours by audience similarity, with no similarity threshold."""
    neighbours = find_top_k_similar_sets(
        ShopDataset(spark, data_dir).audiences(), TOP_K
    )
    return neighbours.selectExpr(
        "id_a AS item_id", "place", "id_b AS neighbour_id", "similarity"
    )


def similar_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return user pairs with at least two co-rated items and Jaccard similarity of at least 0.5."""
    items_by_user = Sets.of(
        ShopDataset(spark, data_dir).table("ratings"), "user_id", "item_id"
    )
    pairs = similar_sets(items_by_user, JACCARD, SIMILARITY_THRESHOLD, min_common=2)
    return pairs.selectExpr(
        "id_a AS user_a", "id_b AS user_b", "n_common", "similarity"
    )


def similar_product_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster products into the connected components of the Jaccard similarity graph."""
    return cluster_similar_sets(
        ShopDataset(spark, data_dir).audiences(), JACCARD, SIMILARITY_THRESHOLD
    ).withColumnRenamed("id", "item_id")


def refresh_jaccard_pairs(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    since: str = LAST_REFRESH,
) -> DataFrame:
    """Write the similar products for ratings before ``since``, merge in the newer ratings and return the changes."""
    ratings = ShopDataset(spark, data_dir).table("ratings")
    is_new = coalesce(col("rated_at") >= lit(since).cast("timestamp_ltz"), lit(False))
    products = SimilarProducts(
        spark, resolve_output_path(spark, output), SIMILARITY_THRESHOLD
    )
    products.refresh(ratings.filter(~is_new), batch_no=0)
    return products.refresh(ratings.filter(is_new), batch_no=1)


def minhash_signatures(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Compute and write each product's MinHash signature using the saved hash functions."""
    shop = ShopDataset(spark, data_dir)
    signatures = minhash.signatures(shop.audiences(), shop.hash_family())
    return publish_table(
        signatures.toDF("item_id", "n_users", "signature"),
        resolve_output_path(spark, output),
    )


def minhash_bucket_sizes(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write the banded MinHash index and return a histogram of its bucket sizes."""
    shop = ShopDataset(spark, data_dir)
    hash_family = shop.hash_family()
    index = minhash.build_band_index(
        minhash.signatures(shop.audiences(), hash_family), len(hash_family), BAND_ROWS
    )
    published_index = publish_table(
        index.withColumnRenamed("id", "item_id"), resolve_output_path(spark, output)
    )
    return minhash.compute_bucket_size_histogram(published_index)


def minhash_candidates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return product pairs that share a MinHash bucket, with their estimated similarity."""
    shop = ShopDataset(spark, data_dir)
    return minhash.find_candidate_pairs(
        shop.audiences(), shop.hash_family(), BAND_ROWS
    ).withColumnsRenamed(ITEM_PAIR_RENAMES)


def minhash_jaccard_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return product pairs that share a MinHash bucket and have exact Jaccard similarity of at least 0.5."""
    shop = ShopDataset(spark, data_dir)
    pairs = minhash.minhash_join(
        shop.audiences(), shop.hash_family(), BAND_ROWS, SIMILARITY_THRESHOLD
    )
    return pairs.select(*PAIR_COLUMNS, "similarity").withColumnsRenamed(
        ITEM_PAIR_RENAMES
    )


def minhash_band_tuning(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare MinHash rows-per-band settings by candidate count, precision and recall."""
    shop = ShopDataset(spark, data_dir)
    return band_layouts(
        shop.audiences(), shop.hash_family(), (2, 3, 5, 10), SIMILARITY_THRESHOLD
    )


def sparse_item_signatures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a 256-bit signature per product for approximating audience cosine similarity."""
    signatures = compute_set_signatures(
        ShopDataset(spark, data_dir).audiences(), 256, SEED, word_bits=32
    )
    return signatures.select("id", "size", to_hex("signature", 32)).toDF(
        "item_id", "n_users", "signature"
    )


def signature_cosine_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return product pairs in the same block of sorted audience signatures with cosine similarity of at least 0.5.

    Products with identical audiences share a single position in the sort order.
    """
    pairs = set_block_join(
        ShopDataset(spark, data_dir).audiences(), SIMILARITY_THRESHOLD, SEED
    )
    return pairs.select(*PAIR_COLUMNS, "similarity").withColumnsRenamed(
        ITEM_PAIR_RENAMES
    )


def pair_set_ops(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare cosine pairs with the curated pairs, labelling true positives, false positives and false negatives."""
    shop = ShopDataset(spark, data_dir)
    predicted_pairs = similar_sets(
        shop.audiences(), BINARY_COSINE, SIMILARITY_THRESHOLD
    )
    return outcomes(predicted_pairs, shop.listed_pairs()).withColumnsRenamed(
        ITEM_PAIR_RENAMES
    )


def pair_precision_recall(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute precision and recall of Jaccard and cosine pairs against the curated pairs at four thresholds."""
    shop = ShopDataset(spark, data_dir)
    return threshold_sweep(
        shop.audiences(),
        shop.listed_pairs(),
        (JACCARD, BINARY_COSINE),
        (30, 50, 70, 90),
    )


def _write_ground_truth(
    spark: SparkSession, data_dir: str, output: str | None, measure: SetMeasure
) -> DataFrame:
    pairs = similar_sets(
        ShopDataset(spark, data_dir).audiences(), measure, SIMILARITY_THRESHOLD
    ).withColumnsRenamed(ITEM_PAIR_RENAMES)
    with new_version(spark, resolve_output_path(spark, output)) as path:
        pairs.write.csv(path, header=True)
    return spark.read.csv(path, schema=pairs.schema, header=True, mode="FAILFAST")
