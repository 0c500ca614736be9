"""DuckDB reference SQL for the queries in ``files``."""

from nearkin.plans import common_sql as common

_IS_PAIR_LINE = "regexp_matches(line_text, '^[0-9]{1,18},[0-9]{1,18}(,|$)')"
_FIRST, _SECOND = (
    f"try_cast(split_part(line_text, ',', {field}) AS BIGINT)" for field in (1, 2)
)

TYPED_RATINGS = f"""
SELECT line_id, file_kind, {_FIRST} AS user_id, {_SECOND} AS item_id,
       try_cast(split_part(line_text, ',', 3) AS DOUBLE) AS rating
FROM rating_lines WHERE file_kind IN ('full', 'heldout') AND {common.IS_RATING_LINE}"""

REJECTED_LINES = f"""
WITH headers AS (SELECT file_name, arg_min(line_text, line_id) AS header FROM rating_lines GROUP BY ALL)
SELECT line_id, file_name,
       CASE WHEN line_text = header THEN 'header'
            WHEN regexp_full_match(line_text, ' *') THEN 'blank'
            WHEN len(string_split(line_text, ',')) < 3 THEN 'too_few_fields'
            WHEN NOT regexp_full_match(split_part(line_text, ',', 1), '[0-9]{{1,18}}') THEN 'bad_user'
            WHEN NOT regexp_full_match(split_part(line_text, ',', 2), '[0-9]{{1,18}}') THEN 'bad_item'
            ELSE 'bad_rating' END AS reason,
       line_text
FROM rating_lines JOIN headers USING (file_name)
WHERE file_kind IN ('full', 'heldout') AND NOT {common.IS_RATING_LINE}"""

GROUND_TRUTH_PAIRS = f"""
SELECT {_FIRST} AS item_a, {_SECOND} AS item_b, count(*) AS n_lines, item_a < item_b AS is_ordered
FROM rating_lines WHERE file_kind = 'truth' AND {_IS_PAIR_LINE} GROUP BY 1, 2"""

INDEXED_EMBEDDINGS = f"""
WITH {common.WORD_VECTORS}
SELECT id AS line_id, row_number() OVER (ORDER BY id) - 1 AS word_index, word, vec FROM words"""

EMBEDDING_VALIDATION_RESULTS = r"""
WITH split AS (SELECT line_id, string_split(rtrim(line_text, ' '), ' ') AS fields FROM word_lines),
checked AS (
    SELECT line_id, fields[1] AS word, (len(fields) - 1)::INT AS n_values,
           len(list_filter(fields[2:], lambda x:
               regexp_full_match(x, '-?[0-9]+(\.[0-9]+)?([eE][-+]?[0-9]+)?') AND isfinite(try_cast(x AS DOUBLE)))) AS n,
           CASE WHEN fields = [''] THEN 'blank' WHEN word = '' THEN 'no_word' WHEN n_values = 0 THEN 'no_values'
                WHEN n < n_values THEN 'bad_number' END AS fault
    FROM split),
usual AS (SELECT n_values FROM checked WHERE fault IS NULL GROUP BY ALL ORDER BY count(*) DESC, n_values DESC LIMIT 1),
measured AS (SELECT *, (SELECT * FROM usual) AS vector_length FROM checked)
SELECT line_id, word, n_values, vector_length,
       coalesce(fault, if(n_values = vector_length, 'ok', 'wrong_length')) AS verdict
FROM measured"""

NUMBERED_LINES = """
WITH named AS (
    SELECT *, split_part(line_text, ',', 1) AS user_name FROM rating_lines
    WHERE file_kind IN ('full', 'heldout') AND regexp_matches(line_text, '^[^,]+,[0-9]{1,18}(,|$)'))
SELECT line_id, file_kind, user_name, dense_rank() OVER (ORDER BY user_name) - 1 AS user_id,
       try_cast(split_part(line_text, ',', 2) AS BIGINT) AS item_id,
       user_id || substr(line_text, length(user_name) + 1) AS numbered_line
FROM named"""

_FILE_OVERLAPS = f"""
cells AS (
    SELECT DISTINCT {_FIRST} AS user_id, {_SECOND} AS item_id
    FROM rating_lines WHERE file_kind = 'full' AND {_IS_PAIR_LINE}),
{common.AUDIENCE_OVERLAPS}"""

JACCARD_PRODUCT_PAIRS = f"""
WITH {_FILE_OVERLAPS} SELECT item_a, item_b, jaccard AS similarity FROM overlap WHERE jaccard >= 0.5"""

COSINE_PRODUCT_PAIRS = f"""
WITH {_FILE_OVERLAPS} SELECT item_a, item_b, cosine AS similarity FROM overlap WHERE cosine >= 0.5"""

EXACT_LATER_WORDS = f"""
WITH {common.WORD_VECTORS}, {common.build_cosine_matches_cte('words', 'words')}
SELECT a.id AS line_id, a.word,
       list(b.id ORDER BY round(similarity, 9) DESC, b.id)[:10] AS neighbour_ids,
       array_to_string(list(b.word ORDER BY round(similarity, 9) DESC, b.id)[:10], ',') AS similar_words
FROM matches JOIN words a ON a.id = id_a JOIN words b ON b.id = id_b WHERE id_a < id_b GROUP BY ALL"""

_FILE_SPLIT = f"""
typed AS ({TYPED_RATINGS}),
valid AS (SELECT user_id, item_id, rating FROM typed WHERE file_kind = 'full'),
test AS (SELECT user_id, item_id, rating FROM typed WHERE file_kind = 'heldout'),
{common.TRAINING_AND_REQUESTS}"""

_USER_PREDICTIONS = f"""{_FILE_SPLIT}, {common.USER_WEIGHTS},
shifts AS (
    SELECT r.user_id, r.item_id, sum(weight * d) / nullif(sum(abs(weight)), 0) AS shift
    FROM requests r JOIN deviations o ON o.item_id = r.item_id
    JOIN user_weights w ON w.user_id = r.user_id AND w.neighbour_id = o.user_id GROUP BY ALL),
guesses AS (
    SELECT user_id, item_id, mean + coalesce(shift, 0) AS guess
    FROM requests JOIN means USING (user_id) LEFT JOIN shifts USING (user_id, item_id)),
predictions AS (SELECT user_id, item_id, if(abs(guess) < 1e-9, 0, guess) AS prediction FROM guesses)"""

_ITEM_MODEL = f"{_FILE_SPLIT}, {common.VALID_INTERACTIONS}, {common.ITEM_WEIGHTS}"
_ITEM_PREDICTIONS = (
    f"{_ITEM_MODEL}, {common.RAW_ITEM_PREDICTIONS}, {common.PREDICTIONS_WITH_FALLBACK}"
)

USER_BASED_PREDICTIONS = f"WITH {_USER_PREDICTIONS} SELECT * FROM predictions"

ITEM_BASED_PREDICTIONS = f"WITH {_ITEM_PREDICTIONS} SELECT * FROM predictions"

POOLED_ITEM_PREDICTIONS = f"""
WITH {_ITEM_MODEL}, {common.ITEM_NEIGHBOURS},
pooled AS (
    SELECT *, row_number() OVER (
        PARTITION BY user_id ORDER BY round(weight, 9) DESC, item_id, neighbour_item, rating DESC) AS place
    FROM own QUALIFY place <= 5),
guesses AS (
    SELECT user_id, arg_max(item_id, place) AS item_id, {common.WEIGHTED_MEAN} AS guess FROM pooled GROUP BY user_id),
{common.PREDICTIONS_WITH_FALLBACK}
SELECT * FROM predictions"""

_ERROR_REPORT = """
errors AS (
    SELECT rating - prediction AS miss, floor(round(abs(miss), 9)) AS band
    FROM test LEFT JOIN predictions USING (user_id, item_id))
SELECT count(*) AS n_heldout, count(miss) AS n_scored, sqrt(avg(miss * miss)) AS rmse,
       count(*) FILTER (band = 0) AS err_0_1, count(*) FILTER (band = 1) AS err_1_2,
       count(*) FILTER (band = 2) AS err_2_3, count(*) FILTER (band = 3) AS err_3_4,
       count(*) FILTER (band >= 4) AS err_4_up
FROM errors"""

USER_BASED_ERRORS = f"WITH {_USER_PREDICTIONS}, {_ERROR_REPORT}"

ITEM_BASED_ERRORS = f"WITH {_ITEM_PREDICTIONS}, {_ERROR_REPORT}"

FACTOR_MODEL_TEST_ROWS = f"""
WITH {_FILE_SPLIT},
item_means AS (SELECT item_id, avg(rating) AS item_mean FROM (SELECT DISTINCT * FROM training) GROUP BY ALL)
SELECT test.*, item_mean FROM test JOIN item_means USING (item_id) WHERE user_id IN (SELECT user_id FROM training)"""
