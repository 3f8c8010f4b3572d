"""DuckDB reference query for the report in ``cascades``."""

from keyloom.jobs.audits_sql import FANOUT_KEY_PAIRS
from keyloom.jobs.maintenance_sql import DAYS_BEFORE_AFTER_BACKFILL
from keyloom.jobs.reviews_sql import REVIEWS_BY_DAY

PARTITIONS_BEFORE_AFTER_BACKFILL = f"""
WITH RECURSIVE links AS (
    SELECT DISTINCT upstream_dataset, upstream_key, downstream_dataset, downstream_key
    FROM ({FANOUT_KEY_PAIRS}) WHERE downstream_key IS NOT NULL),
chains(day, in_range, dataset_name, partition_key, hops) AS (
    SELECT partition_key, in_range, 'reviews_by_day', partition_key, 0 FROM ({DAYS_BEFORE_AFTER_BACKFILL})
    UNION ALL
    SELECT day, in_range, downstream_dataset, downstream_key, hops + 1
    FROM chains JOIN links ON upstream_dataset = dataset_name AND upstream_key = partition_key),
days AS (SELECT * RENAME (partition_key AS day), landed_at < TIMESTAMP '2024-03-01' AS early FROM {REVIEWS_BY_DAY})
SELECT dataset_name, partition_key, bool_or(in_range) AS rebuilt, count(review_id) FILTER (early) AS rows_before,
       count(review_id) FILTER (early OR in_range) AS rows_after,
       count(DISTINCT [shuttle_id]) FILTER (review_id IS NOT NULL AND (early OR in_range)) AS shuttle_count,
       coalesce(sum(fare_cents) FILTER (early OR in_range), 0)::BIGINT AS fare_total
FROM chains LEFT JOIN days USING (day) WHERE hops > 0
GROUP BY 1, 2
"""
