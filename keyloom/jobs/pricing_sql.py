"""DuckDB reference queries for the ``pricing`` jobs that do not require a multi-feature regression."""

from keyloom.jobs.preparation_sql import MODEL_INPUT
from keyloom.jobs.reviews_sql import declared_keys_sql

BUCKETED_MODEL_INPUT = f"""
SELECT *, (('0x' || substr(md5('42:' || review_id), 1, 8))::BIGINT % 100)::INTEGER AS bucket FROM ({MODEL_INPUT})
"""

SPLIT_ASSIGNMENTS = f"""
SELECT review_id, bucket, if(bucket < 20, 'test', 'train') AS side, price FROM ({BUCKETED_MODEL_INPUT})
"""

MARKET_REGRESSIONS = f"""
WITH points AS (
    SELECT market AS partition_key, passenger_capacity::DOUBLE AS x, price::DOUBLE AS y, bucket
    FROM ({BUCKETED_MODEL_INPUT})),
lines AS (
    SELECT partition_key, count(*) AS train_rows,
           if(count(DISTINCT x) > 1, regr_slope(y, x), NULL) AS slope,
           if(count(DISTINCT x) > 1, regr_intercept(y, x), NULL) AS intercept
    FROM points WHERE bucket >= 20 GROUP BY 1),
scores AS (
    SELECT partition_key, count(*) AS test_rows, avg(pow(y - intercept - slope * x, 2)) AS mse,
           if(count(DISTINCT y) > 1, var_pop(y), NULL) AS variance
    FROM points LEFT JOIN lines USING (partition_key) WHERE bucket < 20 GROUP BY 1)
SELECT partition_key, coalesce(train_rows, 0) AS train_rows, coalesce(test_rows, 0) AS test_rows, slope, intercept,
       sqrt(mse) AS rmse, 1 - mse / variance AS r2
FROM {declared_keys_sql("shuttles_by_market")} LEFT JOIN lines USING (partition_key) LEFT JOIN scores USING (partition_key)
"""
