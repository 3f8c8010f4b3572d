"""DuckDB reference queries for the ``routing`` jobs."""

from keyloom.jobs.reviews_sql import (
    FARE_TOTAL,
    REVIEWS_BY_DAY,
    REVIEWS_BY_MARKET,
    first_target_sql,
    targets,
)

FIRST_DESKS = f"""
SELECT upstream_key, desks[1] AS downstream_key, desks[2:] AS passed_over, count(*) AS row_count, {FARE_TOTAL}
FROM {REVIEWS_BY_MARKET} JOIN (
    SELECT upstream_key, list(target ORDER BY place) AS desks
    FROM {targets("reviews_by_market", "reviews_by_desk")} GROUP BY 1
) ON upstream_key = market
GROUP BY 1, 2, 3
"""

REVIEWS_AT_ALL_DESKS = f"""
SELECT upstream_key, target AS downstream_key, review_id, revision, rating
FROM {REVIEWS_BY_MARKET} JOIN {targets("reviews_by_market", "reviews_by_desk")} ON upstream_key = market
"""

MERGED_ZONES = f"""
WITH routed AS (
    SELECT * FROM {REVIEWS_BY_MARKET} JOIN {first_target_sql("reviews_by_market", "reviews_by_zone")}
    ON upstream_key = market),
sources AS (
    SELECT target, list(partition_key ORDER BY key_no) AS upstream_keys
    FROM (SELECT DISTINCT target, partition_key FROM routed) JOIN declared_keys USING (partition_key)
    WHERE dataset_name = 'reviews_by_market' GROUP BY 1)
SELECT target AS downstream_key, upstream_keys, count(*) AS row_count, count(DISTINCT shuttle_id) AS shuttle_count,
       {FARE_TOTAL}
FROM routed JOIN sources USING (target) GROUP BY 1, 2
"""

LEVEL_SUMMARIES = f"""
SELECT dataset_name, partition_key, count(*) AS row_count, {FARE_TOTAL}, avg(rating) AS mean_rating
FROM (
    SELECT unnest(['reviews_by_day', 'reviews_by_month', 'reviews_by_quarter']) AS dataset_name,
           unnest([r.partition_key, m.target, q.target]) AS partition_key, fare_cents, rating
    FROM {REVIEWS_BY_DAY} r
    LEFT JOIN {first_target_sql("reviews_by_day", "reviews_by_month")} m ON m.upstream_key = r.partition_key
    LEFT JOIN {first_target_sql("reviews_by_month", "reviews_by_quarter")} q ON q.upstream_key = m.target)
WHERE partition_key IS NOT NULL GROUP BY 1, 2
"""

WEEK_AND_MONTH_CONTENTS = f"""
SELECT dataset_name, target AS partition_key, count(DISTINCT upstream_key) AS source_keys, count(*) AS row_count,
       count(DISTINCT review_id) AS review_count
FROM {REVIEWS_BY_DAY} r JOIN (
    SELECT 'reviews_by_week' AS dataset_name, * FROM {first_target_sql("reviews_by_day", "reviews_by_week")}
    UNION ALL SELECT 'reviews_by_month', * FROM {first_target_sql("reviews_by_day", "reviews_by_month")}
) ON upstream_key = r.partition_key
GROUP BY 1, 2
"""

# The exact distinct counts that the HLL sketches estimate.
EXACT_PASSENGERS_PER_PERIOD = f"""
SELECT dataset_name, target AS partition_key, count(*) AS row_count, count(DISTINCT reviewer_id) AS reviewers
FROM {REVIEWS_BY_DAY} r JOIN (
    SELECT 'reviews_by_week' AS dataset_name, * FROM {targets("reviews_by_day", "reviews_by_week")}
    UNION ALL SELECT 'reviews_by_month', * FROM {targets("reviews_by_day", "reviews_by_month")}
) ON upstream_key = r.partition_key
GROUP BY 1, 2
"""
