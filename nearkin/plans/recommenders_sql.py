"""DuckDB reference SQL for the queries in ``recommenders``."""

from nearkin.plans import common_sql as common

_ITEM_MODEL = (
    f"{common.TRAIN_TEST_SPLIT}, {common.VALID_INTERACTIONS}, {common.ITEM_WEIGHTS}"
)
_ALL_TRAINING = f"{common.VALID_RATINGS}, training AS (SELECT * FROM valid)"

CORATED_PAIRS = f"""
WITH {common.TRAIN_TEST_SPLIT}
SELECT a.item_id AS item_a, b.item_id AS item_b, count(DISTINCT a.user_id) AS n_users, count(*) AS n_observations,
       avg(a.rating) AS mean_a, avg(b.rating) AS mean_b
FROM training a JOIN training b ON a.user_id = b.user_id AND a.item_id < b.item_id GROUP BY ALL"""

ITEM_WEIGHTS = f"""
WITH {_ITEM_MODEL} SELECT item_id, other_id, pearson, jaccard >= 0.5 AS is_similar, weight FROM item_weights"""

ITEM_NEIGHBOURS = f"""
WITH {_ITEM_MODEL}, {common.ITEM_NEIGHBOURS}
SELECT user_id, item_id, place, neighbour_item, rating, weight FROM neighbours"""

LEAK_FREE_PREDICTIONS = f"""
WITH {common.TRAIN_TEST_SPLIT}, cells AS (SELECT DISTINCT user_id, item_id FROM training),
{common.ITEM_WEIGHTS}, {common.RAW_ITEM_PREDICTIONS},
item_means AS (SELECT item_id, avg(rating) AS mean FROM training GROUP BY ALL)
SELECT user_id, item_id, coalesce(guess, mean) AS prediction, guess IS NULL AS is_fallback
FROM requests JOIN item_means USING (item_id) LEFT JOIN guesses USING (user_id, item_id)"""

ITEM_MODEL_ERRORS = f"""
WITH {_ITEM_MODEL}, {common.ITEM_NEIGHBOURS},
settings AS (SELECT * FROM unnest([0, 25, 50]) gates(gate_percent), unnest([1, 5, 20]) counts(n_neighbours)),
gated AS (
    SELECT settings.*, user_id, item_id, neighbour_item, rating, if(jaccard >= gate_percent / 100, pearson, 0) AS weight
    FROM own, settings),
taken AS (
    SELECT * FROM gated QUALIFY n_neighbours >= row_number() OVER (
        PARTITION BY gate_percent, n_neighbours, user_id, item_id
        ORDER BY round(weight, 9) DESC, neighbour_item, rating DESC)),
guesses AS (
    SELECT gate_percent, n_neighbours, user_id, item_id, {common.WEIGHTED_MEAN} AS guess FROM taken GROUP BY ALL),
scored AS (SELECT * FROM test WHERE item_id IN (SELECT item_id FROM training))
SELECT gate_percent, n_neighbours, count(rating) AS n_scored, sqrt(avg((rating - coalesce(guess, 4.0)) ^ 2)) AS rmse
FROM settings LEFT JOIN scored ON true LEFT JOIN guesses USING (gate_percent, n_neighbours, user_id, item_id)
GROUP BY ALL"""

ITEM_BASED_RECOMMENDATIONS = f"""
WITH {_ALL_TRAINING}, {common.VALID_INTERACTIONS}, {common.ITEM_WEIGHTS},
taken AS (
    SELECT user_id, w.item_id, weight, rating FROM training t JOIN item_weights w ON other_id = t.item_id
    WHERE weight > 1e-9
    QUALIFY row_number() OVER (
        PARTITION BY user_id, w.item_id ORDER BY round(weight, 9) DESC, other_id, rating DESC) <= 5),
predictions AS (
    SELECT user_id, item_id, sum(weight * rating) / sum(weight) AS prediction
    FROM taken ANTI JOIN cells USING (user_id, item_id) GROUP BY ALL)
SELECT user_id, row_number() OVER (PARTITION BY user_id ORDER BY round(prediction, 6) DESC, item_id)::INT AS place,
       item_id, prediction
FROM predictions QUALIFY place <= 10"""

USER_WEIGHTS = f"""
WITH {common.TRAIN_TEST_SPLIT}, {common.USER_WEIGHTS}
SELECT user_id AS user_a, neighbour_id AS user_b, n_items, weight
FROM user_weights WHERE user_id < neighbour_id AND n_items >= 2"""

USER_NEIGHBOURS = f"""
WITH {common.TRAIN_TEST_SPLIT}, {common.USER_WEIGHTS}
SELECT r.user_id, r.item_id, neighbour_id, weight, count(*) AS n_ratings, if(abs(avg(d)) < 1e-9, 0, avg(d)) AS deviation
FROM requests r JOIN deviations o ON o.item_id = r.item_id
JOIN user_weights w ON w.user_id = r.user_id AND w.neighbour_id = o.user_id GROUP BY ALL"""

USER_BASED_RECOMMENDATIONS = f"""
WITH {_ALL_TRAINING}, {common.USER_WEIGHTS},
closest AS (
    SELECT * FROM user_weights WHERE n_items >= 2 AND weight > 0
    QUALIFY row_number() OVER (PARTITION BY user_id ORDER BY round(weight, 9) DESC, neighbour_id) <= 20),
guesses AS (
    SELECT c.user_id, item_id, any_value(mean) + sum(weight * d) / sum(weight) AS guess
    FROM closest c JOIN means USING (user_id) JOIN deviations o ON o.user_id = neighbour_id GROUP BY ALL)
SELECT user_id, row_number() OVER (PARTITION BY user_id ORDER BY round(guess, 9) DESC, item_id)::INT AS place,
       item_id, if(abs(guess) < 1e-9, 0, guess) AS prediction
FROM guesses ANTI JOIN training USING (user_id, item_id) QUALIFY place <= 10"""

VECTOR_BASED_PREDICTIONS = f"""
WITH {common.TRAIN_TEST_SPLIT}, {common.USER_DEVIATIONS}, {common.ITEM_VECTORS},
taken AS (
    SELECT r.user_id, r.item_id, rating, round({common.COSINE}, 9) AS weight
    FROM requests r JOIN training t USING (user_id) JOIN items a ON a.id = r.item_id JOIN items b ON b.id = t.item_id
    WHERE weight >= 0.5
    QUALIFY row_number() OVER (PARTITION BY r.user_id, r.item_id ORDER BY weight DESC, t.item_id, rating DESC) <= 5)
SELECT user_id, item_id, coalesce(sum(weight * rating) / sum(weight), any_value(mean)) AS prediction,
       count(weight)::INT AS n_used
FROM requests JOIN means USING (user_id) LEFT JOIN taken USING (user_id, item_id) GROUP BY ALL"""

EXACT_PROFILE_MATCHES = f"""
WITH {common.ITEM_VECTORS}, {common.INTERACTIONS},
likes AS (SELECT DISTINCT user_id, item_id AS id FROM ratings WHERE user_id IS NOT NULL AND rating BETWEEN 4 AND 5),
entries AS (SELECT user_id, unnest(range(100)) AS slot, unnest(vec) AS entry FROM likes JOIN items USING (id)),
means AS (SELECT user_id, slot, avg(entry) AS mean FROM entries GROUP BY ALL),
profiles AS (SELECT user_id AS id, list(mean ORDER BY slot) AS vec FROM means GROUP BY ALL),
{common.build_cosine_matches_cte('profiles', 'items')}
SELECT id_a AS user_id, id_b AS item_id,
       row_number() OVER (PARTITION BY id_a ORDER BY round(similarity, 9) DESC, id_b)::INT AS place, similarity
FROM matches ANTI JOIN cells c ON c.user_id = id_a AND c.item_id = id_b QUALIFY place <= 10"""
