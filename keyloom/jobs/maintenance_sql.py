"""DuckDB reference queries for the ``maintenance`` jobs."""

from keyloom.jobs.reviews_sql import (
    CURRENT_REVIEWS,
    FARE_TOTAL,
    HAS_INVALID_RATING,
    REVIEWS_BY_DAY,
    REVIEWS_BY_MARKET,
    declared_keys_sql,
    targets,
)

SINGLE_KEY_LAUNCHES = f"""
WITH launches AS (
    SELECT partition_key,
           partition_key IN {declared_keys_sql("reviews_by_market")} AND partition_key IN {declared_keys_sql("checked_reviews")} AS known
    FROM (VALUES ('low_orbit'), ('01'), ('cold_dock'), ('sandbox')) chosen(partition_key))
SELECT partition_key,
       CASE WHEN NOT known THEN 'unknown_key' WHEN count(review_id) = 0 THEN 'missing' ELSE 'written' END AS status,
       count(review_id) AS rows_loaded, count(*) FILTER (rating BETWEEN 0 AND 100) AS rows_written
FROM launches LEFT JOIN reviews ON known AND market = partition_key
GROUP BY partition_key, known
"""

DAYS_BEFORE_AFTER_BACKFILL = f"""
WITH days AS (SELECT * FROM declared_keys WHERE dataset_name = 'reviews_by_day'),
ranged AS (
    SELECT partition_key, coalesce(key_no BETWEEN (SELECT key_no FROM days WHERE partition_key = '2024-02-24')
                                   AND (SELECT key_no FROM days WHERE partition_key = '2024-03-05'), false) AS in_range
    FROM days)
SELECT partition_key, in_range, count(review_id) FILTER (early) AS rows_before,
       count(review_id) FILTER (early OR in_range) AS rows_after,
       coalesce(sum(fare_cents) FILTER (early OR in_range), 0)::BIGINT AS fare_total
FROM ranged
LEFT JOIN (SELECT *, landed_at < TIMESTAMP '2024-03-01' AS early FROM {REVIEWS_BY_DAY}) USING (partition_key)
GROUP BY 1, 2
"""

MARKETS_AFTER_RESUMING = f"""
SELECT partition_key, if(bad * 10 > n, 2, 1) AS finished_in, if(bad * 10 > n, 0, n) AS rows_after_first,
       if(bad * 10 > n, n - bad, n) AS rows_after_second
FROM (
    SELECT partition_key, count(review_id) AS n, count(review_id) FILTER ({HAS_INVALID_RATING}) AS bad
    FROM {declared_keys_sql("reviews_by_market")} LEFT JOIN {REVIEWS_BY_MARKET} USING (partition_key) GROUP BY 1)
"""

REFRESHED_DAY_SUMMARIES = f"""
SELECT partition_key, count(*) AS row_count, count(DISTINCT reviewer_id) AS reviewers, avg(rating) AS mean_rating,
       max(tick) AS last_tick, count(DISTINCT tick)::INTEGER AS times_written
FROM (
    SELECT *, CASE WHEN landed_at < TIMESTAMP '2024-04-01 02:30:00' THEN 1
                   WHEN landed_at < TIMESTAMP '2024-04-02 02:30:00' THEN 2 ELSE 3 END AS tick
    FROM {REVIEWS_BY_DAY})
GROUP BY 1
"""

CURRENT_REVIEWS_BY_MONTH = f"""
SELECT review_id, strftime(reviewed_at, '%Y-%m') AS partition_key, revision, rating, fare_cents
FROM {CURRENT_REVIEWS} WHERE strftime(reviewed_at, '%Y-%m') IN {declared_keys_sql("reviews_by_month")}
"""

FEBRUARY_SHUTTLE_TOTALS = f"""
SELECT shuttle_id, count(*) AS row_count, count(DISTINCT partition_key) AS source_keys, {FARE_TOTAL}
FROM {REVIEWS_BY_DAY} JOIN {targets("reviews_by_day", "reviews_by_month")} ON upstream_key = partition_key
WHERE target = '2024-02'
GROUP BY 1
"""
