"""DuckDB reference SQL for the queries in ``audiences``."""

from nearkin.plans import common_sql as common

_OVERLAPS = f"{common.INTERACTIONS}, {common.AUDIENCE_OVERLAPS}"

ALL_OVERLAPS = f"WITH {_OVERLAPS} SELECT * FROM overlap"

JACCARD_PAIRS = f"""
WITH {_OVERLAPS}
SELECT item_a, item_b, n_common, size_a, size_b, jaccard AS similarity FROM overlap WHERE jaccard >= 0.5"""

COSINE_PAIRS = f"""
WITH {_OVERLAPS}
SELECT item_a, item_b, n_common, size_a, size_b, cosine AS similarity FROM overlap WHERE cosine >= 0.5"""

LISTED_OVERLAPS = f"""
WITH {_OVERLAPS}, {common.LISTED_PAIRS}
SELECT item_a, item_b, coalesce(n_common, 0) AS n_common, coalesce(a.size, 0) AS size_a, coalesce(b.size, 0) AS size_b,
       coalesce(jaccard, 0) AS jaccard, coalesce(cosine, 0) AS cosine
FROM listed LEFT JOIN overlap USING (item_a, item_b)
LEFT JOIN sizes a ON a.item_id = item_a LEFT JOIN sizes b ON b.item_id = item_b"""

MOST_SIMILAR_ITEMS = f"""
WITH {_OVERLAPS},
two_way AS (SELECT item_a, item_b, jaccard FROM overlap UNION ALL SELECT item_b, item_a, jaccard FROM overlap)
SELECT item_a AS item_id, row_number() OVER (PARTITION BY item_a ORDER BY jaccard DESC, item_b)::INT AS place,
       item_b AS neighbour_id, jaccard AS similarity
FROM two_way QUALIFY place <= 10"""

SIMILAR_USERS = f"""
WITH {common.INTERACTIONS}, sized AS (SELECT *, count(*) OVER (PARTITION BY user_id) AS size FROM cells)
SELECT a.user_id AS user_a, b.user_id AS user_b, count(*) AS n_common,
       count(*) / (a.size + b.size - count(*)) AS similarity
FROM sized a JOIN sized b ON a.item_id = b.item_id AND a.user_id < b.user_id
GROUP BY a.user_id, b.user_id, a.size, b.size HAVING n_common >= 2 AND similarity >= 0.5"""

PRODUCT_GROUPS = f"""
WITH RECURSIVE {_OVERLAPS},
nodes AS (SELECT item_id AS id FROM sizes),
links AS (
    SELECT item_a AS id_a, item_b AS id_b FROM overlap WHERE jaccard >= 0.5
    UNION ALL SELECT item_b, item_a FROM overlap WHERE jaccard >= 0.5),
{common.CONNECTED_COMPONENTS}
SELECT id AS item_id, group_id, group_size FROM grouped"""

PAIR_CHANGES = f"""
WITH earlier AS (
    WITH cells AS (
        SELECT DISTINCT user_id, item_id FROM ratings WHERE user_id IS NOT NULL AND item_id IS NOT NULL
        AND (rated_at IS NULL OR epoch_us(rated_at) < epoch_us(TIMESTAMP '2024-12-01'))),
    {common.AUDIENCE_OVERLAPS}
    SELECT item_a, item_b, jaccard AS old_similarity FROM overlap WHERE jaccard >= 0.5),
later AS (SELECT item_a, item_b, similarity AS new_similarity FROM ({JACCARD_PAIRS}))
SELECT item_a, item_b,
       CASE WHEN old_similarity IS NULL THEN 'added' WHEN new_similarity IS NULL THEN 'removed'
            ELSE 'changed' END AS change_kind,
       old_similarity, new_similarity
FROM earlier FULL JOIN later USING (item_a, item_b) WHERE old_similarity IS DISTINCT FROM new_similarity"""

_HASHES = f"{_OVERLAPS}, {common.MIN_HASHES}"

_BANDS = """
bands AS (SELECT item_id, hash_no // 3 AS band, list(hash ORDER BY hash_no) AS bucket FROM hashes GROUP BY ALL)"""

_COLLISIONS = """
collisions AS (
    SELECT a.item_id AS item_a, b.item_id AS item_b, count(*)::INT AS n_bands
    FROM bands a JOIN bands b ON a.band = b.band AND a.bucket = b.bucket AND a.item_id < b.item_id GROUP BY ALL)"""

MINHASH_SIGNATURES = f"""
WITH {_HASHES} SELECT item_id, size AS n_users, signature FROM sketches JOIN sizes USING (item_id)"""

BUCKET_SIZES = f"""
WITH {_HASHES}, {_BANDS}, buckets AS (SELECT band, count(*) AS bucket_size FROM bands GROUP BY band, bucket)
SELECT band::INT AS band, bucket_size, count(*) AS n_buckets FROM buckets GROUP BY ALL"""

BAND_CANDIDATES = f"""
WITH {_HASHES}, {_BANDS}, {_COLLISIONS}
SELECT item_a, item_b, n_bands,
       len(list_filter(list_zip(a.signature, b.signature), lambda two: two[1] = two[2])) / 300 AS estimate
FROM collisions JOIN sketches a ON a.item_id = item_a JOIN sketches b ON b.item_id = item_b"""

VERIFIED_CANDIDATES = f"""
WITH {_HASHES}, {_BANDS}, {_COLLISIONS}
SELECT item_a, item_b, jaccard AS similarity FROM collisions JOIN overlap USING (item_a, item_b) WHERE jaccard >= 0.5"""

BAND_LAYOUTS = f"""
WITH {_HASHES},
layouts AS (SELECT unnest([2, 3, 5, 10]) AS band_rows),
bands AS (
    SELECT band_rows, item_id, hash_no // band_rows AS band, list(hash ORDER BY hash_no) AS bucket
    FROM hashes, layouts GROUP BY ALL),
candidates AS (
    SELECT DISTINCT band_rows, a.item_id AS item_a, b.item_id AS item_b
    FROM bands a JOIN bands b USING (band_rows, band, bucket) WHERE a.item_id < b.item_id),
counts AS (
    SELECT band_rows, count(item_a) AS n_candidates, (SELECT count(*) FROM overlap WHERE jaccard >= 0.5) AS n_true,
           count(*) FILTER (jaccard >= 0.5) AS n_hits
    FROM layouts LEFT JOIN candidates USING (band_rows) LEFT JOIN overlap USING (item_a, item_b) GROUP BY band_rows)
SELECT *, n_hits / nullif(n_candidates, 0) AS pair_precision, n_hits / nullif(n_true, 0) AS pair_recall FROM counts"""

PAIR_OUTCOMES = f"""
WITH {_OVERLAPS}, {common.LISTED_PAIRS}, found AS (SELECT * FROM overlap WHERE cosine >= 0.5)
SELECT item_a, item_b, CASE WHEN n_listed IS NULL THEN 'fp' WHEN cosine IS NULL THEN 'fn' ELSE 'tp' END AS outcome
FROM found FULL JOIN listed USING (item_a, item_b)"""

PRECISION_AND_RECALL = f"""
WITH {_OVERLAPS}, {common.LISTED_PAIRS},
settings AS (SELECT * FROM unnest(['jaccard', 'cosine']) m(measure), unnest([30, 50, 70, 90]) t(threshold_percent)),
found AS (
    SELECT measure, threshold_percent, item_a, n_listed FROM settings, overlap LEFT JOIN listed USING (item_a, item_b)
    WHERE if(measure = 'jaccard', 100 * n_common >= threshold_percent * (size_a + size_b - n_common),
             10000 * n_common * n_common >= threshold_percent * threshold_percent * size_a * size_b)),
counts AS (
    SELECT measure, threshold_percent, count(n_listed) AS tp, count(item_a) - count(n_listed) AS fp,
           (SELECT count(*) FROM listed) - count(n_listed) AS fn
    FROM settings LEFT JOIN found USING (measure, threshold_percent) GROUP BY measure, threshold_percent)
SELECT *, tp / nullif(tp + fp, 0) AS pair_precision, tp / nullif(tp + fn, 0) AS pair_recall FROM counts"""
