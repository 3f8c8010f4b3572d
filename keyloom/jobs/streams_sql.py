"""DuckDB reference queries for the output of the ``streams`` jobs after replaying a full input table."""

from keyloom.jobs.flight_files_sql import FILE_RECORDS, RESOLVED_FILES
from keyloom.jobs.preparation_sql import latest_exports_sql
from keyloom.jobs.reviews_sql import (
    FARE_TOTAL,
    REVIEWS_BY_MARKET,
    first_target_sql,
    declared_keys_sql,
)
from keyloom.jobs.run_reports_sql import FIRST_SIGNALS, GATE_KEYS

INGESTED_MARKETS = f"""
SELECT partition_key, count(*) AS row_count, count(DISTINCT review_id) AS review_count, {FARE_TOTAL}
FROM reviews LEFT JOIN {declared_keys_sql("reviews_by_market")} ON partition_key = market GROUP BY 1
"""

CURRENT_FLEET = f"""
SELECT shuttle_id, market AS partition_key, export_seq, company_id, price
FROM {latest_exports_sql("shuttles", "shuttle_id")} WHERE market IN {declared_keys_sql("shuttles_by_market")}
"""

CURRENT_FILES = f"""
SELECT site_id, dataset_name, partition_key, file_id, count(line_no) AS row_count,
       coalesce(sum(passengers), 0)::BIGINT AS passenger_total
FROM ({RESOLVED_FILES}) LEFT JOIN {FILE_RECORDS} USING (file_id) GROUP BY 1, 2, 3, 4
"""

DAILY_ZONE_TOTALS = f"""
SELECT target AS downstream_key, reviewed_at::DATE AS review_day, count(*) AS revisions,
       count(*) FILTER (revision > 1) AS edits, {FARE_TOTAL}
FROM (SELECT DISTINCT * FROM {REVIEWS_BY_MARKET} WHERE reviewed_at IS NOT NULL)
JOIN {first_target_sql("reviews_by_market", "reviews_by_zone")} ON upstream_key = market
GROUP BY 1, 2
"""

FAILURE_ALERTS = """
SELECT run_id, r.site_id, env, job_name, event_at AS failed_at,
       coalesce(failure.error_class, 'None') || ': ' || coalesce(failure.message, 'None') AS alert_text
FROM run_events JOIN job_runs r USING (run_id) WHERE event_type = 'run_failure'
QUALIFY row_number() OVER (PARTITION BY run_id ORDER BY event_at, event_id) = 1
"""

GATE_RELEASES = f"""
SELECT run_id, gate_name, count(*) AS key_count, min(signal_at) AS first_signal_at, max(signal_at) AS opened_at
FROM {FIRST_SIGNALS}
JOIN (SELECT *, count(*) OVER (PARTITION BY gate_name) AS due FROM {GATE_KEYS}) USING (gate_name, partition_key)
GROUP BY 1, 2 HAVING count(*) = max(due)
"""

OVERDUE_GATES = f"""
WITH waits AS (
    SELECT run_id, gate_name, min(logged_at) AS waiting_since, waiting_since + INTERVAL 1 HOUR AS deadline
    FROM run_events JOIN (SELECT step_name, unnest(outputs) AS gate_name FROM flow_steps) USING (step_name)
    GROUP BY 1, 2),
signals AS (
    SELECT run_id, dataset_name AS gate_name, downstream_key AS partition_key, min(logged_at) AS signal_at
    FROM run_events WHERE event_type = 'materialized' GROUP BY ALL)
SELECT run_id, gate_name, waiting_since, count(*) FILTER (signal_at <= deadline) AS received,
       list(partition_key ORDER BY partition_key) FILTER (signal_at IS NULL OR signal_at > deadline) AS silent_keys
FROM waits JOIN {GATE_KEYS} USING (gate_name) LEFT JOIN signals USING (run_id, gate_name, partition_key)
WHERE deadline < (SELECT max(logged_at) FROM run_events)
GROUP BY 1, 2, 3 HAVING received < count(*)
"""
