"""DuckDB SQL equivalents of the ``releases`` jobs, excluding the content version columns."""

from keyloom.jobs.reviews_sql import (
    FARE_TOTAL,
    REVIEWS_BY_MARKET,
    REVIEWS_BY_MONTH,
    first_target_sql,
    declared_keys_sql,
)

LOADED_VERSIONS = f"""
WITH versions AS (
    SELECT 'run1' AS version_name, * FROM {REVIEWS_BY_MARKET} WHERE landed_at < '2024-03-01'
    UNION ALL SELECT 'run2', * FROM {REVIEWS_BY_MARKET} WHERE landed_at < '2024-04-01' AND market <> 'halo'
    UNION ALL SELECT 'run3', * FROM {REVIEWS_BY_MARKET}),
loads AS (
    SELECT 'after_stop' AS load_name, max(version_name) AS version_name FROM versions WHERE version_name < 'run3'
    UNION ALL VALUES ('after_retry', 'run3'), ('pinned', 'run1'))
SELECT load_name, partition_key, version_name, count(*) AS row_count, {FARE_TOTAL}
FROM loads JOIN versions USING (version_name) GROUP BY 1, 2, 3
"""

MARKETS_AFTER_ROLLBACK = f"""
WITH outcomes AS (
    SELECT partition_key, CASE WHEN count(*) FILTER (landed_at >= '2024-03-15') = 0 THEN 'untouched'
                               WHEN partition_key = 'halo' THEN 'superseded' ELSE 'restored' END AS outcome
    FROM {declared_keys_sql("reviews_by_market")} LEFT JOIN {REVIEWS_BY_MARKET} USING (partition_key) GROUP BY 1),
judged AS (
    SELECT *, landed_at < '2024-04-01' OR market = 'halo' AS stays
    FROM outcomes LEFT JOIN {REVIEWS_BY_MARKET} USING (partition_key))
SELECT partition_key, outcome,
       count(*) FILTER (outcome = 'restored' AND landed_at < '2024-03-15') AS rows_regained,
       count(*) FILTER (NOT stays) AS rows_withdrawn, count(*) FILTER (stays) AS row_count,
       coalesce(sum(fare_cents) FILTER (stays), 0)::BIGINT AS fare_total
FROM judged GROUP BY 1, 2
"""

GATHERED_MONTHS = f"""
SELECT partition_key, CASE WHEN partition_key < '2024-02' THEN 1 WHEN partition_key = '2024-02' THEN 2 ELSE 3 END
           AS from_save,
       review_id, revision, if(from_save < 3, rating, NULL) AS rating, fare_cents::BIGINT AS fare_cents,
       if(from_save > 1, market, NULL) AS market, scores.comfort, if(from_save > 1, scores.service, NULL) AS service
FROM {REVIEWS_BY_MONTH}
"""

_TO_MONTHS = first_target_sql("reviews_by_day", "reviews_by_month")
_TO_QUARTERS = first_target_sql("reviews_by_month", "reviews_by_quarter")

RELOAD_EFFECTS = f"""
WITH days AS (
    SELECT * FROM (
        SELECT *, strftime(reviewed_at, '%Y-%m-%d') AS partition_key
        FROM (SELECT *, unnest(if(landed_at < '2024-04-20', [1, 2], [2])) AS launch FROM reviews)
        QUALIFY row_number() OVER (PARTITION BY launch, review_id ORDER BY revision DESC) = 1)
    WHERE partition_key IN {declared_keys_sql("reviews_by_day")}),
months AS (
    SELECT launch, target AS partition_key, market, max(fare_cents) AS fare_cents
    FROM days JOIN {_TO_MONTHS} ON upstream_key = days.partition_key GROUP BY 1, 2, 3),
quarters AS (
    SELECT launch, target AS partition_key, market, max(fare_cents) AS fare_cents
    FROM months JOIN {_TO_QUARTERS} ON upstream_key = months.partition_key GROUP BY 1, 2, 3),
held AS (
    SELECT 'reviews_by_day' AS dataset_name, partition_key, min(launch) AS first_launch, max(launch) AS last_launch
    FROM days GROUP BY partition_key, review_id, revision
    UNION ALL SELECT 'reviews_by_month', partition_key, min(launch), max(launch)
    FROM months GROUP BY partition_key, market, fare_cents
    UNION ALL SELECT 'reviews_by_quarter', partition_key, min(launch), max(launch)
    FROM quarters GROUP BY partition_key, market, fare_cents),
feeds AS (
    SELECT 'reviews_by_day' AS dataset_name, upstream_key AS partition_key, 'reviews_by_month' AS fed, target
    FROM {_TO_MONTHS}
    UNION ALL SELECT 'reviews_by_month', upstream_key, 'reviews_by_quarter', target FROM {_TO_QUARTERS})
SELECT dataset_name, partition_key,
       dataset_name = 'reviews_by_day' OR EXISTS (
           FROM held JOIN feeds USING (dataset_name, partition_key)
           WHERE first_launch = last_launch AND fed = k.dataset_name AND target = k.partition_key) AS recomputed,
       count(*) FILTER (first_launch = 2) AS rows_added, count(*) FILTER (last_launch = 1) AS rows_removed,
       count(*) FILTER (last_launch = 2) AS row_count
FROM declared_keys k LEFT JOIN held USING (dataset_name, partition_key)
WHERE dataset_name IN ('reviews_by_day', 'reviews_by_month', 'reviews_by_quarter') GROUP BY 1, 2
"""

DRIFT_CHECK_RESULTS = f"""
WITH sides AS (SELECT market AS partition_key, landed_at >= '2024-03-01' AS is_new, rating, fare_cents FROM reviews),
shares AS (
    SELECT *, count(*) FILTER (is_new) OVER up_to / nullif(count(*) FILTER (is_new) OVER whole, 0)
              - count(*) FILTER (NOT is_new) OVER up_to / nullif(count(*) FILTER (NOT is_new) OVER whole, 0) AS gap
    FROM (UNPIVOT sides ON rating, fare_cents INTO NAME column_name VALUE cell)
    WINDOW whole AS (PARTITION BY partition_key, column_name), up_to AS (whole ORDER BY cell)),
judged AS (
    SELECT partition_key, column_name, count(*) FILTER (NOT is_new) AS old_values,
           count(*) FILTER (is_new) AS new_values, max(abs(gap)) AS distance,
           coalesce(distance > 1.36 * sqrt(1 / old_values + 1 / new_values), false) AS drifted
    FROM (SELECT *, unnest(['rating', 'fare_cents']) AS column_name FROM {declared_keys_sql("checked_reviews")})
    LEFT JOIN shares USING (partition_key, column_name) GROUP BY 1, 2),
sizes AS (
    SELECT partition_key, count(*) FILTER (is_new) AS new_rows, count(*) FILTER (NOT is_new) AS old_rows
    FROM {declared_keys_sql("checked_reviews")} LEFT JOIN sides USING (partition_key) GROUP BY 1)
SELECT judged.*, new_rows > 0 AND NOT bool_or(drifted) OVER (PARTITION BY partition_key) AS published,
       if(published, new_rows, old_rows) AS stored_rows
FROM judged JOIN sizes USING (partition_key)
"""
