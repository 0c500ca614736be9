"""DuckDB reference SQL for the queries in ``preparation``."""

from nearkin.plans import common_sql as common

TRAINING_ROWS = f"WITH {common.TRAIN_TEST_SPLIT} SELECT * FROM training"

DISTINCT_TRIPLES = f"""
WITH {common.VALID_RATINGS}
SELECT user_id, item_id, rating, count(*) AS n_rows, count(*) OVER (PARTITION BY user_id, item_id) > 1 AS conflicting
FROM valid GROUP BY user_id, item_id, rating"""

MATRIX_PROFILE = f"""
WITH {common.INTERACTIONS},
users AS (SELECT user_id, count(*) AS n FROM cells GROUP BY ALL),
items AS (SELECT item_id, count(*) AS n FROM cells GROUP BY ALL)
SELECT (SELECT count(*) FROM ratings) AS n_rows, (SELECT count(*) FROM cells) AS n_cells,
       (SELECT count(*) FROM users) AS n_users, (SELECT count(*) FROM items) AS n_items,
       (SELECT max(user_id) FROM users) AS max_user_id,
       (SELECT max(n) FROM items) AS max_item_degree, (SELECT max(n) FROM users) AS max_user_degree,
       (SELECT coalesce(sum(n * (n - 1)), 0)::BIGINT FROM items) AS user_pair_rows,
       (SELECT coalesce(sum(n * (n - 1)), 0)::BIGINT FROM users) AS item_pair_rows"""

INDEXED_INTERACTIONS = f"""
WITH {common.INTERACTIONS}
SELECT user_id, item_id, dense_rank() OVER (ORDER BY user_id) - 1 AS user_index,
       dense_rank() OVER (ORDER BY item_id) - 1 AS item_index
FROM cells"""

AUDIENCE_CHUNKS = f"""
WITH {common.INTERACTIONS},
placed AS (
    SELECT *, (row_number() OVER (PARTITION BY item_id ORDER BY user_id) - 1) // 1000 AS chunk_no,
           count(*) OVER (PARTITION BY item_id) AS n_users
    FROM cells)
SELECT item_id, chunk_no, list(user_id ORDER BY user_id) AS user_ids, n_users FROM placed GROUP BY ALL"""

USER_MEANS = f"""
WITH {common.TRAIN_TEST_SPLIT} SELECT user_id, count(*) AS n_ratings, avg(rating) AS mean_rating FROM training GROUP BY ALL"""

ITEM_MEANS = f"""
WITH {common.TRAIN_TEST_SPLIT}
SELECT item_id, count(*) AS n_ratings, count(DISTINCT user_id) AS n_users, avg(rating) AS mean_rating
FROM training GROUP BY ALL"""

COLD_STARTS = f"""
WITH {common.TRAIN_TEST_SPLIT},
users AS (SELECT user_id, avg(rating) AS user_mean FROM training GROUP BY ALL),
items AS (SELECT item_id, avg(rating) AS item_mean FROM training GROUP BY ALL)
SELECT user_id, item_id,
       CASE WHEN user_mean IS NOT NULL THEN 'item' WHEN item_mean IS NOT NULL THEN 'user' ELSE 'both' END AS unseen,
       coalesce(user_mean, item_mean) AS fallback
FROM requests LEFT JOIN users USING (user_id) LEFT JOIN items USING (item_id)
WHERE user_mean IS NULL OR item_mean IS NULL"""

NAMED_PAIRS = f"""
WITH {common.LISTED_PAIRS},
two_way AS (SELECT * FROM listed UNION ALL SELECT item_b, item_a, n_listed FROM listed)
SELECT item_a AS item_id, item_b AS other_id, n_listed, a.title, b.title AS other_title
FROM two_way LEFT JOIN item_vectors a ON a.item_id = item_a LEFT JOIN item_vectors b ON b.item_id = item_b"""

SORTED_TRIPLES = f"""
WITH {common.VALID_RATINGS}
SELECT row_number() OVER (ORDER BY user_id, item_id, rating) - 1 AS line_no, * FROM valid"""

LATEST_RATINGS = f"""
SELECT user_id, item_id, rating, rated_at FROM ratings WHERE {common.IS_VALID}
QUALIFY row_number() OVER (PARTITION BY user_id, item_id ORDER BY rated_at DESC NULLS LAST, rating DESC) = 1"""
