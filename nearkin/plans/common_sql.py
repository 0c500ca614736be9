"""Common table expressions (CTEs) shared by the reference SQL queries.

The queries favour clarity over performance; they exist to test the Spark plans on small datasets.
"""

# Check NaN explicitly: Parquet statistics ignore it, and DuckDB skips range filters that the statistics appear to satisfy.
IS_VALID = "user_id IS NOT NULL AND item_id IS NOT NULL AND rating BETWEEN 1 AND 5 AND NOT isnan(rating)"

VALID_RATINGS = (
    f"valid AS (SELECT user_id, item_id, rating FROM ratings WHERE {IS_VALID})"
)

TEST_RATINGS = (
    f"test AS (SELECT user_id, item_id, rating FROM heldout_ratings WHERE {IS_VALID})"
)

# Requires CTEs: valid, test.
TRAINING_AND_REQUESTS = """
requests AS (SELECT DISTINCT user_id, item_id FROM test),
training AS (SELECT * FROM valid ANTI JOIN requests USING (user_id, item_id))"""

TRAIN_TEST_SPLIT = f"{VALID_RATINGS}, {TEST_RATINGS}, {TRAINING_AND_REQUESTS}"

INTERACTIONS = "cells AS (SELECT DISTINCT user_id, item_id FROM ratings WHERE user_id IS NOT NULL AND item_id IS NOT NULL)"

# Requires CTE: cells.
AUDIENCE_OVERLAPS = """
sizes AS (SELECT item_id, count(*) AS size FROM cells GROUP BY ALL),
shared AS (
    SELECT a.item_id AS item_a, b.item_id AS item_b, count(*) AS n_common
    FROM cells a JOIN cells b ON a.user_id = b.user_id AND a.item_id < b.item_id GROUP BY ALL),
overlap AS (
    SELECT shared.*, a.size AS size_a, b.size AS size_b,
           n_common / (a.size + b.size - n_common) AS jaccard, n_common / sqrt(a.size * b.size) AS cosine
    FROM shared JOIN sizes a ON a.item_id = item_a JOIN sizes b ON b.item_id = item_b)"""

LISTED_PAIRS = """
listed AS (
    SELECT least(r.item_a, r.item_b) AS item_a, greatest(r.item_a, r.item_b) AS item_b, count(*) AS n_listed
    FROM related_pairs r WHERE r.item_a <> r.item_b GROUP BY 1, 2)"""

# Requires CTE: cells.
MIN_HASHES = """
hashes AS (
    SELECT item_id, hash_no,
           min((coef_a * ((user_id % 2147483647 + 2147483647) % 2147483647) + coef_b) % 2147483647) AS hash
    FROM cells, minhash_coeffs GROUP BY ALL),
sketches AS (SELECT item_id, list(hash ORDER BY hash_no) AS signature FROM hashes GROUP BY ALL)"""

# Requires CTE: training.
USER_DEVIATIONS = """
means AS (SELECT user_id, avg(rating) AS mean FROM training GROUP BY ALL),
deviations AS (
    SELECT user_id, item_id, if(abs(rating - mean) < 1e-12, 0, rating - mean) AS d
    FROM training JOIN means USING (user_id))"""

# Requires CTE: training.
USER_WEIGHTS = f"""{USER_DEVIATIONS},
raw_weights AS (
    SELECT a.user_id, b.user_id AS neighbour_id, count(DISTINCT a.item_id) AS n_items,
           coalesce(sum(a.d * b.d) / nullif(sqrt(sum(a.d * a.d) * sum(b.d * b.d)), 0), 0) AS w
    FROM deviations a JOIN deviations b ON a.item_id = b.item_id AND a.user_id <> b.user_id GROUP BY ALL),
user_weights AS (SELECT user_id, neighbour_id, n_items, if(abs(w) < 1e-9, 0, w) AS weight FROM raw_weights)"""

# Requires CTEs: training, cells (for the Jaccard threshold).
ITEM_WEIGHTS = f"""{AUDIENCE_OVERLAPS},
correlations AS (
    SELECT a.item_id, b.item_id AS other_id,
           if(min(a.rating) = max(a.rating) OR min(b.rating) = max(b.rating), 0, corr(a.rating, b.rating)) AS r
    FROM training a JOIN training b ON a.user_id = b.user_id AND a.item_id <> b.item_id GROUP BY ALL),
item_weights AS (
    SELECT item_id, other_id, jaccard, if(abs(r) < 1e-9, 0, r) AS pearson, if(jaccard >= 0.5, pearson, 0) AS weight
    FROM correlations JOIN overlap ON item_a = least(item_id, other_id) AND item_b = greatest(item_id, other_id))"""

# Requires CTEs: requests, training, item_weights.
ITEM_NEIGHBOURS = """
own AS (
    SELECT r.user_id, r.item_id, t.item_id AS neighbour_item, t.rating, w.weight, w.pearson, w.jaccard
    FROM requests r JOIN training t ON t.user_id = r.user_id
    JOIN item_weights w ON w.item_id = r.item_id AND w.other_id = t.item_id),
neighbours AS (
    SELECT *, row_number() OVER (
        PARTITION BY user_id, item_id ORDER BY round(weight, 9) DESC, neighbour_item, rating DESC)::INT AS place
    FROM own QUALIFY place <= 5)"""

WEIGHTED_MEAN = """
    CASE WHEN abs(sum(weight * rating)) >= 1e-6 AND sum(abs(weight)) >= 1e-6
         THEN sum(weight * rating) / sum(abs(weight)) END"""

# Requires CTEs: requests, training, item_weights.
RAW_ITEM_PREDICTIONS = f"""{ITEM_NEIGHBOURS},
guesses AS (SELECT user_id, item_id, {WEIGHTED_MEAN} AS guess FROM neighbours GROUP BY ALL)"""

# Requires CTEs: requests, training, guesses.
PREDICTIONS_WITH_FALLBACK = """
predictions AS (
    SELECT user_id, item_id, coalesce(guess, 4.0) AS prediction
    FROM requests LEFT JOIN guesses USING (user_id, item_id) WHERE item_id IN (SELECT item_id FROM training))"""

VALID_INTERACTIONS = "cells AS (SELECT DISTINCT user_id, item_id FROM valid)"

IS_RATING_LINE = r"regexp_matches(line_text, '^[0-9]{1,18},[0-9]{1,18},([1-4](\.[0-9]+)?|5(\.0+)?)(,|$)')"

IS_VALID_VECTOR = (
    "len(vec) = 100 AND len(list_filter(vec, lambda x: isfinite(x))) = 100"
)

# DuckDB's vector functions fail on nulls in filtered-out rows unless the lists are rebuilt.
_VECTOR_COPY = "list_transform(v.vec, lambda x: x) AS vec"

ITEM_VECTORS = f"items AS MATERIALIZED (SELECT item_id AS id, {_VECTOR_COPY} FROM item_vectors v WHERE {IS_VALID_VECTOR})"

QUERY_VECTORS = f"""
queries AS MATERIALIZED (SELECT DISTINCT query_id AS id, {_VECTOR_COPY} FROM query_vectors v WHERE {IS_VALID_VECTOR})"""

WORD_VECTORS = rf"""
word_fields AS MATERIALIZED (
    SELECT line_id, string_split(line_text, ' ') AS fields FROM word_lines
    WHERE regexp_full_match(line_text, '[^ ]+( -?[0-9]+(\.[0-9]+)?([eE][-+]?[0-9]+)?){{100}} *')),
words AS MATERIALIZED (
    SELECT line_id AS id, fields[1] AS word, list_transform(fields[2:101], lambda x: try_cast(x AS DOUBLE)) AS vec
    FROM word_fields WHERE {IS_VALID_VECTOR})"""

COSINE = """coalesce(list_dot_product(a.vec, b.vec)
    / nullif(sqrt(list_dot_product(a.vec, a.vec)) * sqrt(list_dot_product(b.vec, b.vec)), 0), 0)"""


def build_cosine_matches_cte(
    left_table: str, right_table: str, threshold: float = 0.5
) -> str:
    """Build the ``matches`` CTE: left (``id_a``) and right (``id_b``) pairs whose ``similarity`` meets ``threshold``."""
    return f"""
matches AS (
    SELECT a.id AS id_a, b.id AS id_b, {COSINE} AS similarity
    FROM {left_table} a, {right_table} b WHERE round(similarity, 9) >= {threshold})"""


def build_signature_cte(vector_table: str) -> str:
    """Build the ``<vector_table>_bits`` CTE: each ``id`` with its signature as a bit string (``bits``)."""
    return f"""
{vector_table}_bits AS (
    SELECT id, string_agg(if(list_dot_product(vec, weights) > 0, '1', '0'), '' ORDER BY plane_no) AS bits
    FROM {vector_table}, hyperplanes GROUP BY ALL)"""


HAMMING = "hamming(a.bits, b.bits)::INT"

ITEM_AND_QUERY_SIGNATURES = f"{ITEM_VECTORS}, {QUERY_VECTORS}, {build_signature_cte('items')}, {build_signature_cte('queries')}"

# Requires WITH RECURSIVE and CTEs: nodes (id), links (id_a, id_b) with each edge in both directions.
CONNECTED_COMPONENTS = """
reachable(id, other) AS (
    SELECT id, id FROM nodes UNION SELECT id, id_b FROM reachable JOIN links ON id_a = other),
roots AS (SELECT id, min(other) AS group_id FROM reachable GROUP BY ALL),
grouped AS (SELECT id, group_id, count(*) OVER (PARTITION BY group_id) AS group_size FROM roots)"""
