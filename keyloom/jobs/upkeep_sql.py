"""DuckDB reference queries for the output of the ``upkeep`` jobs, excluding file counts."""

from keyloom.jobs.preparation_sql import CLEAN_SHUTTLES
from keyloom.jobs.reviews_sql import (
    CURRENT_REVIEWS,
    FARE_TOTAL,
    IS_LATEST_REVISION,
    REVIEWS_BY_MARKET,
    first_target_sql,
    declared_keys_sql,
)

MARKETS_BEFORE_AFTER_COMPACTION = f"""
WITH arrivals AS (
    SELECT review_id, max(revision) AS revision, arg_max_null(market, revision) AS partition_key,
           least(greatest(landed_at::DATE, DATE '2024-04-23'), DATE '2024-05-01') AS batch
    FROM reviews GROUP BY review_id, batch),
winners AS (
    SELECT DISTINCT review_id, revision, partition_key FROM arrivals
    QUALIFY revision = max(revision) OVER (PARTITION BY review_id ORDER BY batch))
SELECT partition_key, (SELECT count(*) FROM winners w WHERE w.partition_key = k.partition_key) AS rows_added,
       count(review_id) AS rows_before, count(review_id) AS rows_after, {FARE_TOTAL}
FROM {declared_keys_sql("reviews_by_market")} k LEFT JOIN {CURRENT_REVIEWS} ON market = partition_key GROUP BY 1
"""

CURRENT_ZONE_TOTALS = f"""
SELECT target AS partition_key, reviewed_at::DATE AS review_day, count(*) AS row_count, {FARE_TOTAL},
       count(*) FILTER (rating BETWEEN 0 AND 100) AS rated_rows,
       coalesce(sum(rating) FILTER (rating BETWEEN 0 AND 100), 0)::BIGINT AS rating_total
FROM {CURRENT_REVIEWS} JOIN {first_target_sql("reviews_by_market", "reviews_by_zone")} ON market = upstream_key
WHERE market IN {declared_keys_sql("reviews_by_market")} GROUP BY 1, 2
"""

PAID_REVIEW_MOVES = f"""
WITH newest AS (
    SELECT *, 0 AS is_now FROM reviews WHERE landed_at < '2024-04-01' QUALIFY {IS_LATEST_REVISION}
    UNION ALL SELECT *, 1 FROM {CURRENT_REVIEWS}),
paid AS (
    SELECT market AS partition_key, review_id, revision, fare_cents, min(is_now) = 0 AS was, max(is_now) = 1 AS stays
    FROM newest WHERE coalesce(fare_cents > 0, true) GROUP BY 1, 2, 3, 4)
SELECT partition_key, count(*) FILTER (NOT was) AS rows_gained, count(*) FILTER (NOT stays) AS rows_lost,
       count(*) FILTER (stays) AS row_count, coalesce(sum(fare_cents) FILTER (stays), 0)::BIGINT AS fare_total
FROM {declared_keys_sql("reviews_by_market")} LEFT JOIN paid USING (partition_key) GROUP BY 1
"""

MARKETS_AFTER_ERASURE = f"""
WITH request AS (
    SELECT reviewer_id, true AS erased FROM {REVIEWS_BY_MARKET} WHERE reviewer_id IS NOT NULL
    GROUP BY 1 ORDER BY max(landed_at) DESC, 1 LIMIT 5)
SELECT partition_key, count(erased) AS rows_erased, count(review_id) - count(erased) AS rows_left,
       coalesce(sum(fare_cents) FILTER (erased IS NULL), 0)::BIGINT AS fare_total
FROM {declared_keys_sql("reviews_by_market")} LEFT JOIN {REVIEWS_BY_MARKET} USING (partition_key)
LEFT JOIN request USING (reviewer_id) GROUP BY 1
"""

EARNINGS_PER_LAUNCH = f"""
WITH stored AS (SELECT *, unnest(if(landed_at < '2024-04-01', [1, 2], [2])) AS launch_no FROM reviews)
SELECT launch_no, shuttle_id, count(review_id) AS row_count, {FARE_TOTAL},
       count(*) FILTER (fare_cents::HUGEINT * passenger_capacity >= (price::DECIMAL(30, 2) * 100)::HUGEINT)
           AS covering_rows
FROM (SELECT *, unnest([1, 2]) AS launch_no FROM ({CLEAN_SHUTTLES})) LEFT JOIN stored USING (launch_no, shuttle_id)
GROUP BY 1, 2
"""

SHUTTLE_EARNINGS = (
    f"SELECT * EXCLUDE (launch_no) FROM ({EARNINGS_PER_LAUNCH}) WHERE launch_no = 2"
)
