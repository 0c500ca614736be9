"""DuckDB SQL equivalents of the queries in ``vectors``."""

from nearkin.plans import common_sql as common

_ITEM_MATCHES = common.build_cosine_matches_cte("items", "items")
_QUERY_MATCHES = common.build_cosine_matches_cte("queries", "items")
_ITEM_SIGNATURES = f"{common.ITEM_VECTORS}, {common.build_signature_cte('items')}"

COSINE_PAIRS = f"""
WITH {common.ITEM_VECTORS}, {_ITEM_MATCHES}
SELECT id_a AS item_a, id_b AS item_b, similarity FROM matches WHERE id_a < id_b"""

QUERY_MATCHES = f"""
WITH {common.ITEM_VECTORS}, {common.QUERY_VECTORS}, {_QUERY_MATCHES}
SELECT id_a AS query_id, id_b AS item_id, similarity FROM matches"""

EXACT_NEAREST_ITEMS = f"""
SELECT query_id, item_id,
       row_number() OVER (PARTITION BY query_id ORDER BY round(similarity, 9) DESC, item_id)::INT AS place, similarity
FROM ({QUERY_MATCHES}) QUALIFY place <= 10"""

CLOSE_PAIRS = f"""
WITH {common.ITEM_VECTORS}
SELECT a.id AS item_a, b.id AS item_b, 1 / (1 + list_distance(a.vec, b.vec)) AS similarity
FROM items a JOIN items b ON a.id < b.id WHERE round(similarity, 9) >= 0.7"""

LARGEST_DOT_PRODUCTS = f"""
WITH {common.ITEM_VECTORS}, {common.QUERY_VECTORS},
products AS (
    SELECT a.id AS query_id, b.id AS item_id, round(list_dot_product(a.vec, b.vec), 9) + 0 AS similarity
    FROM queries a, items b)
SELECT query_id, row_number() OVER (PARTITION BY query_id ORDER BY similarity DESC, item_id)::INT AS place,
       item_id, similarity
FROM products QUALIFY place <= 10"""

_MATCH_ORDER = "ORDER BY round(similarity, 9) DESC, b.id"
_NAMED_MATCHES = "matches JOIN words a ON a.id = id_a JOIN words b ON b.id = id_b"

WORD_NEIGHBOURS = f"""
WITH {common.WORD_VECTORS}, {common.build_cosine_matches_cte('words', 'words')}
SELECT a.id AS line_id, a.word, count(*) AS n_neighbours,
       array_to_string(list(b.word {_MATCH_ORDER})[:10], ',') AS similar_words, max(similarity) AS best_similarity
FROM {_NAMED_MATCHES} WHERE id_a <> id_b GROUP BY ALL"""

WORD_CLUSTERS = f"""
WITH RECURSIVE {common.WORD_VECTORS}, {common.build_cosine_matches_cte('words', 'words', 0.7)},
nodes AS (SELECT id FROM words), links AS MATERIALIZED (SELECT id_a, id_b FROM matches), {common.CONNECTED_COMPONENTS}
SELECT id AS line_id, word, group_id AS cluster_id, group_size AS cluster_size FROM words JOIN grouped USING (id)"""

PACKED_SIGNATURES = f"""
WITH {_ITEM_SIGNATURES}
SELECT id AS item_id, list_transform(range(10), lambda j: ('0b' || substr(bits, 50 * j + 1, 50))::BIGINT) AS signature
FROM items_bits"""

SIGNATURE_BUCKETS = f"""
WITH {_ITEM_SIGNATURES}
SELECT coalesce(array_to_string(list_filter(range(20), lambda k: bits[k + 1] = '1'), ','), '') AS bucket_key,
       count(*) AS n_items, min(id) AS first_item
FROM items_bits GROUP BY ALL"""


def _build_blocks_cte(signature_table: str, n_permutations: int) -> str:
    return f"""
moved AS (
    SELECT perm_no, id, sum(if(bits[k + 1] = '1', 1 << (19 - targets[k + 1]), 0))::BIGINT AS permuted
    FROM {signature_table}, bit_permutations, range(20) positions(k) WHERE perm_no < {n_permutations} GROUP BY ALL),
blocks AS (
    SELECT *, row_number() OVER (PARTITION BY perm_no ORDER BY permuted, id) - 1 AS sort_index,
           sort_index // 200 AS block_no
    FROM moved),
mates AS (
    SELECT a.id AS id_a, b.id AS id_b, min(perm_no) AS first_perm
    FROM blocks a JOIN blocks b USING (perm_no, block_no) WHERE a.id < b.id GROUP BY ALL)"""


RANK_BLOCKS = f"""
WITH {_ITEM_SIGNATURES}, {_build_blocks_cte('items_bits', 10)}
SELECT perm_no, id AS item_id, permuted, sort_index, block_no FROM blocks"""

BLOCK_PAIRS = f"""
WITH {_ITEM_SIGNATURES}, {_build_blocks_cte('items_bits', 10)}, {_ITEM_MATCHES}
SELECT id_a AS item_a, id_b AS item_b, similarity FROM mates JOIN matches USING (id_a, id_b)"""

BLOCK_WORD_NEIGHBOURS = f"""
WITH {common.WORD_VECTORS}, {common.build_signature_cte('words')}, {_build_blocks_cte('words_bits', 10)},
{common.build_cosine_matches_cte('words', 'words')}
SELECT a.id AS line_id, a.word, list(b.id {_MATCH_ORDER})[:10] AS neighbour_ids,
       array_to_string(list(b.word {_MATCH_ORDER})[:10], ',') AS similar_words
FROM {_NAMED_MATCHES} JOIN mates USING (id_a, id_b) GROUP BY ALL"""

BLOCK_RECALL = f"""
WITH {_ITEM_SIGNATURES}, {_build_blocks_cte('items_bits', 20)}, {_ITEM_MATCHES},
counts AS (
    SELECT n_permutations, count(first_perm) AS n_candidates,
           (SELECT count(*) FROM matches m WHERE m.id_a < m.id_b) AS n_true, count(similarity) AS n_hits
    FROM unnest([1, 5, 10, 20]) settings(n_permutations)
    LEFT JOIN (SELECT * FROM mates LEFT JOIN matches USING (id_a, id_b)) ON first_perm < n_permutations
    GROUP BY n_permutations)
SELECT *, n_hits / nullif(n_true, 0) AS pair_recall FROM counts"""

BLOCK_SETTINGS = f"""
WITH {common.WORD_VECTORS}, {common.build_signature_cte('words')}, {common.build_cosine_matches_cte('words', 'words')},
settings AS (
    SELECT * FROM unnest([20, 100, 500]) a(n_bits), unnest([50, 200, 800]) b(block_size),
                  unnest([10, 20]) c(n_permutations)),
ranked AS (
    SELECT n_bits, perm_no, id, row_number() OVER (PARTITION BY n_bits, perm_no ORDER BY list_transform(
        range(20), lambda p: substr(bits, (list_position(targets, p) - 1) * (n_bits // 20) + 1, n_bits // 20)), id
    ) - 1 AS place
    FROM words_bits, bit_permutations, unnest([20, 100, 500]) lengths(n_bits)),
blocks AS (
    SELECT settings.*, perm_no, id, place // block_size AS block_no
    FROM settings JOIN ranked USING (n_bits) WHERE perm_no < n_permutations),
work AS (
    SELECT n_bits, block_size, n_permutations, sum(n * (n - 1) // 2) AS n_comparisons
    FROM (SELECT * EXCLUDE (id), count(*) AS n FROM blocks GROUP BY ALL) GROUP BY ALL),
ranked_pairs AS MATERIALIZED (
    SELECT a.n_bits, a.perm_no, id_a, id_b, a.place AS place_a, b.place AS place_b
    FROM matches JOIN ranked a ON a.id = id_a
    JOIN ranked b ON b.id = id_b AND b.n_bits = a.n_bits AND b.perm_no = a.perm_no WHERE id_a < id_b),
found AS (
    SELECT settings.*, count(DISTINCT (id_a, id_b)) AS n_found FROM settings JOIN ranked_pairs USING (n_bits)
    WHERE perm_no < n_permutations AND place_a // block_size = place_b // block_size GROUP BY ALL)
SELECT n_bits, block_size, n_permutations, (SELECT count(DISTINCT bits[:n_bits]) FROM words_bits) AS n_signatures,
       coalesce(n_comparisons, 0)::BIGINT AS n_comparisons, coalesce(n_found, 0) AS n_found
FROM settings NATURAL LEFT JOIN work NATURAL LEFT JOIN found"""

_COLLISIONS = """
slices AS (SELECT * FROM unnest([12, 16, 20]) lengths(n_bits), range(25) numbers(table_no)),
query_keys AS (SELECT id AS id_a, slices.*, substr(bits, 20 * table_no + 1, n_bits) AS word FROM queries_bits, slices),
item_keys AS (SELECT id AS id_b, slices.*, substr(bits, 20 * table_no + 1, n_bits) AS word FROM items_bits, slices),
collisions AS (
    SELECT n_bits, id_a, id_b, min(table_no) AS first_table, count(*)::INT AS n_tables
    FROM query_keys JOIN item_keys USING (n_bits, table_no, word) GROUP BY ALL)"""

BUCKET_MATCHES = f"""
WITH {common.ITEM_AND_QUERY_SIGNATURES}, {_QUERY_MATCHES}, {_COLLISIONS}
SELECT id_a AS query_id, id_b AS item_id, similarity, n_tables AS n_rounds
FROM collisions JOIN matches USING (id_a, id_b) WHERE n_bits = 20"""

BUCKET_RECALL = f"""
WITH {common.ITEM_AND_QUERY_SIGNATURES}, {_QUERY_MATCHES}, {_COLLISIONS},
settings AS (SELECT * FROM unnest([12, 16, 20]) lengths(n_bits), unnest([1, 5, 25]) numbers(n_rounds)),
counts AS (
    SELECT s.n_bits, n_rounds, count(first_table) AS n_candidates, (SELECT count(*) FROM matches) AS n_true,
           count(similarity) AS n_hits
    FROM settings s LEFT JOIN (SELECT * FROM collisions LEFT JOIN matches USING (id_a, id_b)) c
    ON c.n_bits = s.n_bits AND first_table < n_rounds GROUP BY s.n_bits, n_rounds)
SELECT *, n_hits / nullif(n_true, 0) AS pair_recall FROM counts"""

_HAMMING_MATCHES = f"""{common.ITEM_AND_QUERY_SIGNATURES},
near AS (
    SELECT a.id AS query_id, b.id AS item_id, {common.HAMMING} AS distance, cos(pi() * distance / 500) AS estimate
    FROM queries_bits a, items_bits b WHERE distance <= 166)"""

NEAREST_ITEMS_BY_HAMMING = f"""
WITH {_HAMMING_MATCHES}
SELECT query_id, row_number() OVER (PARTITION BY query_id ORDER BY distance, item_id)::INT AS place,
       item_id, distance AS hamming, estimate
FROM near QUALIFY place <= 10"""

NEAREST_QUERIES_BY_HAMMING = f"""
WITH {_HAMMING_MATCHES}
SELECT item_id, row_number() OVER (PARTITION BY item_id ORDER BY distance, query_id)::INT AS place,
       query_id, distance AS hamming, estimate
FROM near QUALIFY place <= 10"""

_LISTED_SCORES = f"""{_ITEM_SIGNATURES}, {common.LISTED_PAIRS},
signed AS (SELECT * FROM items JOIN items_bits USING (id)),
scored AS (
    SELECT item_a, item_b, {common.COSINE} AS truth, {common.HAMMING} AS distance, a.bits AS bits_a, b.bits AS bits_b
    FROM listed JOIN signed a ON a.id = item_a JOIN signed b ON b.id = item_b)"""

LISTED_COSINES = f"""
WITH {_LISTED_SCORES}
SELECT item_a, item_b, if(abs(truth) < 1e-9, 0, truth) AS cosine, distance AS hamming,
       if(distance = 250, 0, cos(pi() * distance / 500)) AS estimate
FROM scored"""

ESTIMATE_ERRORS = f"""
WITH {_LISTED_SCORES},
errors AS (
    SELECT n_bits, abs(cos(pi() * hamming(bits_a[:n_bits], bits_b[:n_bits]) / n_bits) - truth) AS miss
    FROM unnest([20, 64, 256, 500]) lengths(n_bits) LEFT JOIN scored ON true)
SELECT n_bits, count(miss) AS n_pairs, avg(miss) AS mean_error, max(miss) AS max_error FROM errors GROUP BY ALL"""
