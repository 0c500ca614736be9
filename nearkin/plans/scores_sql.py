"""DuckDB reference SQL for the queries in ``scores``."""

from nearkin.plans import common_sql as common

_SCORED = f"""{common.TRAIN_TEST_SPLIT},
predictions AS (
    SELECT model_name, user_id, item_id, score AS prediction FROM score_log
    WHERE user_id IS NOT NULL AND item_id IS NOT NULL AND model_name IS NOT NULL AND isfinite(score)
    QUALIFY row_number() OVER (
        PARTITION BY model_name, user_id, item_id ORDER BY scored_at DESC NULLS LAST, score DESC) = 1),
models AS (SELECT DISTINCT model_name FROM predictions),
scored AS (SELECT *, rating - prediction AS miss FROM test JOIN predictions USING (user_id, item_id))"""

MODEL_ACCURACY = f"""
WITH {_SCORED}
SELECT model_name, count(miss) AS n_scored, (SELECT count(*) FROM test) - count(miss) AS n_missed,
       avg(miss * miss) AS mse, sqrt(avg(miss * miss)) AS rmse
FROM models LEFT JOIN scored USING (model_name) GROUP BY model_name"""

ERROR_BANDS = f"""
WITH {_SCORED},
bands AS (SELECT model_name, unnest([0, 1, 2, 3, 4]) AS band FROM models),
errors AS (SELECT model_name, miss, least(floor(round(abs(miss), 9)), 4)::INT AS band FROM scored)
SELECT model_name, band, count(miss) AS n_rows FROM bands LEFT JOIN errors USING (model_name, band) GROUP BY ALL"""

ERRORS_BY_ACTIVITY = f"""
WITH {_SCORED}, counts AS (SELECT user_id, count(*) AS n FROM training GROUP BY ALL)
SELECT model_name,
       CASE WHEN n >= 20 THEN 20 WHEN n >= 6 THEN 6 WHEN n >= 3 THEN 3 WHEN n >= 1 THEN 1 ELSE 0 END AS activity,
       count(*) AS n_scored, count(DISTINCT user_id) AS n_users, sqrt(avg(miss * miss)) AS rmse
FROM scored LEFT JOIN counts USING (user_id) GROUP BY ALL"""

RESCALED_PREDICTIONS = f"""
WITH {_SCORED},
extremes AS (SELECT model_name, min(prediction) AS low, max(prediction) AS high FROM predictions GROUP BY ALL)
SELECT predictions.*, 4 * (prediction - low) / nullif(high - low, 0) + 1 AS rescaled
FROM predictions JOIN extremes USING (model_name)"""

CALIBRATION_LINES = f"""
WITH {_SCORED},
lines AS (
    SELECT model_name, if(min(prediction) = max(prediction), 0, regr_slope(rating, prediction)) AS slope,
           avg(rating) - slope * avg(prediction) AS intercept
    FROM scored GROUP BY model_name)
SELECT model_name, count(*) AS n_scored, slope, intercept, sqrt(avg(miss * miss)) AS rmse_before,
       sqrt(avg((rating - slope * prediction - intercept) ^ 2)) AS rmse_after
FROM scored JOIN lines USING (model_name) GROUP BY ALL"""

COMPLETED_PREDICTIONS = f"""
WITH {_SCORED}, {common.USER_DEVIATIONS}, slots AS (SELECT * FROM models, requests)
SELECT model_name, user_id, item_id, coalesce(p.prediction, mean) AS prediction,
       if(p.prediction IS NULL, 'user_mean', 'model') AS origin
FROM slots LEFT JOIN predictions p USING (model_name, user_id, item_id) LEFT JOIN means USING (user_id)
WHERE coalesce(p.prediction, mean) IS NOT NULL"""
