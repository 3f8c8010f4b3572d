"""DuckDB reference queries for the ``markets`` jobs."""

from keyloom.jobs.preparation_sql import latest_exports_sql
from keyloom.jobs.reviews_sql import (
    FARE_TOTAL,
    IS_LATEST_REVISION,
    REVIEWS_BY_MARKET,
    first_target_sql,
    declared_keys_sql,
)

BEST_EARNING_SHUTTLES = f"""
SELECT partition_key,
       row_number() OVER (PARTITION BY partition_key ORDER BY sum(fare_cents) DESC, shuttle_id)::INTEGER AS place,
       shuttle_id, {FARE_TOTAL}, count(*) AS review_count
FROM (
    SELECT * FROM {REVIEWS_BY_MARKET}
    QUALIFY row_number() OVER (PARTITION BY partition_key, review_id ORDER BY revision DESC) = 1)
WHERE shuttle_id IS NOT NULL AND fare_cents IS NOT NULL
GROUP BY partition_key, shuttle_id QUALIFY place <= 10
"""

SCORED_FARES = f"""
WITH centred AS (
    SELECT *, median(fare) OVER (PARTITION BY partition_key) AS m
    FROM (SELECT DISTINCT review_id, revision, partition_key, fare_cents::DOUBLE AS fare FROM {REVIEWS_BY_MARKET}))
SELECT review_id, revision, partition_key, coalesce(fare, m) AS fare_filled,
       (fare - m) / nullif(median(abs(fare - m)) OVER (PARTITION BY partition_key), 0) AS deviation
FROM centred
"""

SHUTTLE_TOTALS = f"""
WITH per_market AS (
    SELECT shuttle_id, partition_key, count(*) AS n, {FARE_TOTAL}
    FROM (SELECT * FROM {REVIEWS_BY_MARKET} QUALIFY {IS_LATEST_REVISION}) WHERE shuttle_id IS NOT NULL GROUP BY 1, 2)
SELECT shuttle_id, sum(n)::BIGINT AS review_count, count(*) AS market_count, sum(fare_total)::BIGINT AS fare_total,
       first(partition_key ORDER BY n DESC, key_no) AS main_market
FROM per_market JOIN declared_keys USING (partition_key) WHERE dataset_name = 'reviews_by_market' GROUP BY 1
"""

SEATS_BY_MARKET_AND_TYPE = f"""
SELECT partition_key, shuttle_type, count(*) AS row_count,
       count(*) FILTER (s.market IS DISTINCT FROM partition_key) AS visiting_rows,
       coalesce(sum(passenger_capacity), 0)::BIGINT AS seat_total
FROM {REVIEWS_BY_MARKET} JOIN {latest_exports_sql("shuttles", "shuttle_id")} s USING (shuttle_id) GROUP BY 1, 2
"""

FLEET_MATCHED_WITH_REVIEWS = f"""
SELECT partition_key, shuttle_id,
       CASE WHEN n IS NULL THEN 'shuttles_only' WHEN export_seq IS NULL THEN 'reviews_only' ELSE 'both' END AS presence,
       passenger_capacity, coalesce(n, 0) AS review_count
FROM (
    SELECT *, market AS partition_key FROM {latest_exports_sql("shuttles", "shuttle_id", within="market")}
    WHERE market IN {declared_keys_sql("shuttles_by_market")})
FULL JOIN (
    SELECT partition_key, shuttle_id, count(DISTINCT review_id) AS n FROM {REVIEWS_BY_MARKET}
    WHERE shuttle_id IS NOT NULL GROUP BY 1, 2
) USING (partition_key, shuttle_id)
"""

REVIEW_CALENDARS = f"""
WITH kept AS (
    SELECT market, reviewed_at FROM {REVIEWS_BY_MARKET}
    QUALIFY row_number() OVER (PARTITION BY market, review_id ORDER BY revision DESC) = 1),
days AS (
    SELECT market AS upstream_key, reviewed_at::DATE AS review_day, count(*) AS review_count
    FROM kept WHERE reviewed_at IS NOT NULL GROUP BY 1, 2)
SELECT upstream_key, review_day, target AS partition_key, review_count,
       sum(review_count) OVER (PARTITION BY upstream_key ORDER BY review_day)::BIGINT AS running_count,
       review_count / sum(review_count) OVER (PARTITION BY upstream_key) AS share
FROM days JOIN {first_target_sql("reviews_by_market", "reviews_by_zone")} USING (upstream_key)
"""
