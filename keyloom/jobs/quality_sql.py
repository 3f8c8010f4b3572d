"""DuckDB SQL equivalents of the ``quality`` jobs that return exact results."""

from keyloom.jobs.reviews_sql import (
    HAS_INVALID_RATING,
    REVIEWS_BY_MARKET,
    declared_keys_sql,
)

_EVERY_MARKET = f"{declared_keys_sql('reviews_by_market')} LEFT JOIN {REVIEWS_BY_MARKET} USING (partition_key)"

RULE_VIOLATIONS = f"""
SELECT partition_key, rule_name, count(review_id) AS rows_checked,
       count(review_id) FILTER (holds IS NOT true) AS violations, violations = 0 AS passed
FROM (
    SELECT partition_key, review_id,
           unnest(['shuttle_present', 'rating_in_range', 'fare_positive', 'time_plausible']) AS rule_name,
           unnest([shuttle_id IS NOT NULL, rating BETWEEN 0 AND 100, fare_cents > 0, reviewed_at <= landed_at]) AS holds
    FROM {_EVERY_MARKET})
GROUP BY 1, 2
"""

QUARANTINED_REVISIONS = f"""
SELECT review_id, revision, market, [fault FOR fault IN faults IF fault IS NOT NULL] AS reasons, count(*) AS copies
FROM (
    SELECT *, [if(market IN {declared_keys_sql("reviews_by_market")}, NULL, 'undeclared_key'),
               if(shuttle_id IN (SELECT shuttle_id FROM shuttles), NULL, 'unknown_shuttle'),
               if({HAS_INVALID_RATING}, 'bad_rating', NULL)] AS faults
    FROM reviews)
WHERE list_count(faults) > 0 GROUP BY review_id, revision, market, faults
"""

PUBLISH_CHECK_RESULTS = f"""
SELECT partition_key, count(review_id) AS candidate_rows, count(review_id) FILTER ({HAS_INVALID_RATING}) AS bad_rows,
       candidate_rows > 0 AND bad_rows * 10 <= candidate_rows AS published,
       if(published, candidate_rows, count(*) FILTER (landed_at < TIMESTAMP '2024-03-01')) AS stored_rows
FROM {declared_keys_sql("checked_reviews")} LEFT JOIN reviews ON market = partition_key GROUP BY 1
"""

COLUMN_PROFILES = f"""
SELECT partition_key, column_name, count(review_id) AS row_count, count(review_id) - count(cell) AS null_count,
       count(DISTINCT cell) AS distinct_count, min(cell) AS min_value, max(cell) AS max_value
FROM (
    SELECT partition_key, review_id,
           unnest(['shuttle_id', 'reviewer_id', 'rating', 'fare_cents', 'scores.comfort']) AS column_name,
           unnest([shuttle_id, reviewer_id, rating, fare_cents, scores.comfort]) AS cell
    FROM {_EVERY_MARKET})
GROUP BY 1, 2
"""
