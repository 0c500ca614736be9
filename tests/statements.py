"""Map each deterministic query to its reference SQL."""

from nearkin.plans import (
    audiences,
    audiences_sql,
    files,
    files_sql,
    preparation,
    preparation_sql,
    recommenders,
    recommenders_sql,
    scores,
    scores_sql,
    streams,
    streams_sql,
    vectors,
    vectors_sql,
)

REFERENCE_QUERIES = {
    files.read_ratings: files_sql.TYPED_RATINGS,
    files.rejected_rating_lines: files_sql.REJECTED_LINES,
    files.read_truth_pairs: files_sql.GROUND_TRUTH_PAIRS,
    files.read_embeddings: files_sql.INDEXED_EMBEDDINGS,
    files.validate_embedding_file: files_sql.EMBEDDING_VALIDATION_RESULTS,
    files.number_text_users: files_sql.NUMBERED_LINES,
    files.similar_products_jaccard: files_sql.JACCARD_PRODUCT_PAIRS,
    files.similar_products_cosine: files_sql.COSINE_PRODUCT_PAIRS,
    files.user_cf: files_sql.USER_BASED_PREDICTIONS,
    files.item_cf: files_sql.ITEM_BASED_PREDICTIONS,
    files.item_cf_user_scope: files_sql.POOLED_ITEM_PREDICTIONS,
    files.user_cf_error_report: files_sql.USER_BASED_ERRORS,
    files.item_cf_error_report: files_sql.ITEM_BASED_ERRORS,
    preparation.train_split: preparation_sql.TRAINING_ROWS,
    preparation.distinct_ratings: preparation_sql.DISTINCT_TRIPLES,
    preparation.rating_matrix_profile: preparation_sql.MATRIX_PROFILE,
    preparation.dense_index: preparation_sql.INDEXED_INTERACTIONS,
    preparation.item_user_sets: preparation_sql.AUDIENCE_CHUNKS,
    preparation.user_mean: preparation_sql.USER_MEANS,
    preparation.item_mean: preparation_sql.ITEM_MEANS,
    preparation.cold_start_rows: preparation_sql.COLD_STARTS,
    preparation.symmetric_named_pairs: preparation_sql.NAMED_PAIRS,
    preparation.write_sorted_triples: preparation_sql.SORTED_TRIPLES,
    preparation.upsert_latest_ratings: preparation_sql.LATEST_RATINGS,
    audiences.jaccard_pairs: audiences_sql.JACCARD_PAIRS,
    audiences.binary_cosine_pairs: audiences_sql.COSINE_PAIRS,
    audiences.verify_listed_pairs: audiences_sql.LISTED_OVERLAPS,
    audiences.top_similar_items: audiences_sql.MOST_SIMILAR_ITEMS,
    audiences.similar_users: audiences_sql.SIMILAR_USERS,
    audiences.similar_product_groups: audiences_sql.PRODUCT_GROUPS,
    audiences.refresh_jaccard_pairs: audiences_sql.PAIR_CHANGES,
    audiences.minhash_signatures: audiences_sql.MINHASH_SIGNATURES,
    audiences.minhash_bucket_sizes: audiences_sql.BUCKET_SIZES,
    audiences.minhash_candidates: audiences_sql.BAND_CANDIDATES,
    audiences.minhash_jaccard_join: audiences_sql.VERIFIED_CANDIDATES,
    audiences.minhash_band_tuning: audiences_sql.BAND_LAYOUTS,
    audiences.pair_set_ops: audiences_sql.PAIR_OUTCOMES,
    audiences.pair_precision_recall: audiences_sql.PRECISION_AND_RECALL,
    vectors.exact_cosine_join: vectors_sql.COSINE_PAIRS,
    vectors.exact_query_catalog: vectors_sql.QUERY_MATCHES,
    vectors.custom_similarity_join: vectors_sql.CLOSE_PAIRS,
    vectors.dot_product_search: vectors_sql.LARGEST_DOT_PRODUCTS,
    vectors.exact_similar_words: vectors_sql.WORD_NEIGHBOURS,
    vectors.block_similar_words: vectors_sql.BLOCK_WORD_NEIGHBOURS,
    vectors.tune_block_join: vectors_sql.BLOCK_SETTINGS,
    vectors.word_clusters: vectors_sql.WORD_CLUSTERS,
    vectors.hyperplane_signatures: vectors_sql.PACKED_SIGNATURES,
    vectors.signature_buckets: vectors_sql.SIGNATURE_BUCKETS,
    vectors.signature_rank_blocks: vectors_sql.RANK_BLOCKS,
    vectors.lsh_block_join: vectors_sql.BLOCK_PAIRS,
    vectors.lsh_query_catalog: vectors_sql.BUCKET_MATCHES,
    vectors.hamming_query_catalog: vectors_sql.NEAREST_ITEMS_BY_HAMMING,
    vectors.hamming_catalog_queries: vectors_sql.NEAREST_QUERIES_BY_HAMMING,
    vectors.listed_pair_cosines: vectors_sql.LISTED_COSINES,
    vectors.lsh_block_recall: vectors_sql.BLOCK_RECALL,
    vectors.lsh_query_recall: vectors_sql.BUCKET_RECALL,
    vectors.hamming_error_by_bits: vectors_sql.ESTIMATE_ERRORS,
    recommenders.corated_item_pairs: recommenders_sql.CORATED_PAIRS,
    recommenders.item_pearson_weights: recommenders_sql.ITEM_WEIGHTS,
    recommenders.item_neighbours: recommenders_sql.ITEM_NEIGHBOURS,
    recommenders.item_cf_leak_free: recommenders_sql.LEAK_FREE_PREDICTIONS,
    recommenders.item_cf_tuning: recommenders_sql.ITEM_MODEL_ERRORS,
    recommenders.item_cf_recommendations: recommenders_sql.ITEM_BASED_RECOMMENDATIONS,
    recommenders.user_pearson_weights: recommenders_sql.USER_WEIGHTS,
    recommenders.user_neighbours: recommenders_sql.USER_NEIGHBOURS,
    recommenders.user_cf_recommendations: recommenders_sql.USER_BASED_RECOMMENDATIONS,
    recommenders.vector_item_cf: recommenders_sql.VECTOR_BASED_PREDICTIONS,
    scores.rmse_by_model: scores_sql.MODEL_ACCURACY,
    scores.error_histogram: scores_sql.ERROR_BANDS,
    scores.error_by_user_activity: scores_sql.ERRORS_BY_ACTIVITY,
    scores.rescale_predictions: scores_sql.RESCALED_PREDICTIONS,
    scores.calibrate_predictions: scores_sql.CALIBRATION_LINES,
    scores.fill_missing_predictions: scores_sql.COMPLETED_PREDICTIONS,
    streams.stream_ingest_ratings: streams_sql.INGEST_COUNTS,
    streams.stream_training_ratings: streams_sql.TRAINING_TRIPLES,
    streams.stream_rating_means: streams_sql.RATING_MEANS,
    streams.stream_minhash_signatures: streams_sql.MINHASH_SIGNATURES,
    streams.stream_similar_products: streams_sql.JACCARD_PAIRS,
    streams.stream_query_search: streams_sql.RERANKED_MATCHES,
    streams.stream_item_cf_scoring: streams_sql.REQUESTED_PREDICTIONS,
    streams.stream_daily_error: streams_sql.DAILY_ERRORS,
}
