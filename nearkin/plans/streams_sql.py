"""DuckDB reference SQL for the final results of the queries in ``streams``."""

from nearkin.plans import common_sql as common

INGEST_COUNTS = f"""
WITH lines AS (SELECT *, {common.IS_RATING_LINE} AS loads FROM rating_lines WHERE file_kind IN ('full', 'heldout'))
SELECT file_kind, file_name, count(*) FILTER (loads) AS n_loaded, count(*) FILTER (NOT loads) AS n_rejected,
       sum(if(loads, try_cast(split_part(line_text, ',', 3) AS DOUBLE), 0)) AS rating_sum
FROM lines GROUP BY ALL"""

TRAINING_TRIPLES = f"WITH {common.TRAIN_TEST_SPLIT} SELECT DISTINCT * FROM training"

RATING_MEANS = f"""
WITH sides AS (
    SELECT unnest(['user', 'item']) AS side, unnest([user_id, item_id]) AS entity_id, rating, rated_at
    FROM ratings WHERE {common.IS_VALID})
SELECT side, entity_id, count(*) AS n_ratings, avg(rating) AS mean_rating, max(rated_at) AS last_rated_at
FROM sides GROUP BY ALL"""

MINHASH_SIGNATURES = (
    f"WITH {common.INTERACTIONS}, {common.MIN_HASHES} SELECT * FROM sketches"
)

JACCARD_PAIRS = f"""
WITH {common.INTERACTIONS}, {common.AUDIENCE_OVERLAPS}
SELECT item_a, item_b, n_common, jaccard AS similarity FROM overlap WHERE jaccard >= 0.5"""

RERANKED_MATCHES = f"""
WITH {common.ITEM_AND_QUERY_SIGNATURES},
shortlists AS (
    SELECT a.id AS query_id, b.id AS item_id FROM queries_bits a, items_bits b
    QUALIFY row_number() OVER (PARTITION BY a.id ORDER BY {common.HAMMING}, b.id) <= 50),
scored AS (
    SELECT query_id, item_id, {common.COSINE} AS similarity
    FROM shortlists JOIN queries a ON a.id = query_id JOIN items b ON b.id = item_id)
SELECT query_id, row_number() OVER (PARTITION BY query_id ORDER BY round(similarity, 9) DESC, item_id)::INT AS place,
       item_id, similarity
FROM scored WHERE round(similarity, 9) >= 0.5 QUALIFY place <= 10"""

REQUESTED_PREDICTIONS = f"""
WITH {common.VALID_RATINGS}, training AS (SELECT * FROM valid), {common.VALID_INTERACTIONS}, {common.ITEM_WEIGHTS},
requests AS (SELECT DISTINCT user_id, item_id FROM heldout_ratings WHERE user_id IS NOT NULL AND item_id IS NOT NULL),
{common.RAW_ITEM_PREDICTIONS}, {common.PREDICTIONS_WITH_FALLBACK}
SELECT * FROM predictions"""

DAILY_ERRORS = f"""
WITH {common.TEST_RATINGS}
SELECT model_name, make_timestamp(epoch_us(scored_at))::DATE AS score_date, count(*) AS n_scored,
       sqrt(avg((score - rating) ^ 2)) AS rmse
FROM score_log JOIN test USING (user_id, item_id)
WHERE model_name IS NOT NULL AND scored_at IS NOT NULL AND isfinite(score) GROUP BY ALL"""
