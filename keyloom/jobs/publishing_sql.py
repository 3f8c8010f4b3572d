"""DuckDB SQL equivalents of the ``publishing`` jobs."""

from keyloom.jobs.reviews_sql import (
    FARE_TOTAL,
    REVIEWS_BY_MARKET,
    REVIEWS_BY_MONTH,
    first_target_sql,
    declared_keys_sql,
)

FLEET_BY_MARKET = f"""
SELECT market AS partition_key, export_seq, shuttle_id, price FROM shuttles
WHERE market IN {declared_keys_sql("shuttles_by_market")} AND market IN {declared_keys_sql("market_fleet")}
"""

REVIEWS_BY_CODE = f"""
SELECT target AS partition_key, market, review_id, revision, rating
FROM {REVIEWS_BY_MARKET} JOIN {first_target_sql("reviews_by_market", "reviews_by_code")} ON upstream_key = market
"""

MONTH_CONTENTS = f"""
SELECT partition_key, coalesce(partition_key IN {declared_keys_sql("reviews_by_month")}, false) AS is_declared,
       count(*) AS row_count, {FARE_TOTAL}, min(reviewed_at) AS first_at, max(reviewed_at) AS last_at
FROM (SELECT *, strftime(reviewed_at, '%Y-%m') AS partition_key FROM reviews)
GROUP BY 1, 2
"""

MONTHS_AFTER_TWO_SAVES = f"""
WITH first_save AS (SELECT *, 1 AS from_save FROM {REVIEWS_BY_MONTH} WHERE landed_at < TIMESTAMP '2024-03-15'),
second_save AS (SELECT *, 2 AS from_save FROM {REVIEWS_BY_MONTH} WHERE reviewed_at >= TIMESTAMP '2024-03-01')
SELECT overwrite_all, partition_key, from_save, count(*) AS row_count, {FARE_TOTAL}
FROM (
    SELECT *, unnest([false, true]) AS overwrite_all FROM second_save
    UNION ALL SELECT *, false FROM first_save WHERE partition_key NOT IN (SELECT partition_key FROM second_save)
    UNION ALL SELECT *, true FROM first_save WHERE NOT EXISTS (FROM second_save))
GROUP BY 1, 2, 3
"""

FLAT_REVIEWS = """
SELECT review_id, revision, shuttle_id, reviewer_id, market, reviewed_at, landed_at, rating, scores.comfort,
       scores.service, scores.punctuality, fare_cents, remark
FROM reviews
"""

DECLARED_MARKET_ROWS = """
SELECT partition_key, key_position, review_id, revision, fare_cents
FROM reviews JOIN (
    SELECT partition_key, row_number() OVER (ORDER BY key_no)::INTEGER AS key_position
    FROM declared_keys WHERE dataset_name = 'reviews_by_market'
) ON partition_key = market
WHERE market <> ''
"""

# Materialization log records, excluding the timestamps, which a query cannot reproduce.
LOGGED_PARTITIONS = f"""
WITH seen AS (
    SELECT 1 AS run_no, market FROM {REVIEWS_BY_MARKET} WHERE landed_at < TIMESTAMP '2024-03-01'
    UNION ALL SELECT 2, market FROM {REVIEWS_BY_MARKET}),
outputs AS (
    SELECT 'checked_reviews' AS name, partition_key AS market, partition_key AS target FROM {declared_keys_sql("checked_reviews")}
    UNION ALL SELECT 'reviews_by_code', * FROM {first_target_sql("reviews_by_market", "reviews_by_code")})
SELECT run_no, 'prod/guest/' || name AS asset_key, market AS logged_key, target AS written_key, count(*) AS row_count
FROM seen JOIN outputs USING (market)
GROUP BY ALL
"""
