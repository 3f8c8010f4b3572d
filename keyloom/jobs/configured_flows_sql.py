"""DuckDB reference query for the materializations of the zone report run in ``configured_flows``."""

from keyloom.jobs.reviews_sql import REVIEWS_BY_MARKET, declared_keys_sql, targets

ZONE_REPORT_LOG = f"""
WITH markets AS (SELECT market, count(*) AS size FROM {REVIEWS_BY_MARKET} GROUP BY 1),
merged AS (FROM markets JOIN {targets("reviews_by_market", "reviews_by_zone")} ON upstream_key = market),
summarised AS (SELECT DISTINCT target FROM merged WHERE target IN {declared_keys_sql("zone_summary")})
SELECT 'scatter_markets' AS step_name, 'reviews_by_market' AS dataset_name, NULL AS upstream_key,
       market AS downstream_key, size AS row_count
FROM markets
UNION ALL SELECT 'merge_zones', 'reviews_by_zone', market, target, size FROM merged
UNION ALL SELECT 'summarise_zone', 'zone_summary', target, target, 1 FROM summarised
UNION ALL SELECT 'summarise_zone', 'zones_ready', z.partition_key, s.partition_key, NULL
          FROM {declared_keys_sql("reviews_by_zone")} z LEFT JOIN {declared_keys_sql("zone_summary")} s ON s.partition_key = z.partition_key
UNION ALL SELECT 'report_zones', 'zone_report', NULL, NULL, count(*) FROM summarised
UNION ALL SELECT 'send_report', 'report_sent', NULL, NULL, NULL
"""
