"""DuckDB reference queries for the ``company_files`` jobs."""

from keyloom.jobs.preparation_sql import APPROVED, COMPANY_RATING, latest_exports_sql
from keyloom.jobs.reviews_sql import first_target_sql, declared_keys_sql

COLLECTED_COMPANIES = f"""
SELECT upstream_key, company_id, target AS partition_key, {COMPANY_RATING} AS company_rating, fleet_size,
       {APPROVED} AS approved
FROM {latest_exports_sql("companies", "company_id", within="source_file")}
JOIN {first_target_sql("companies", "preprocessed_companies")} ON upstream_key = source_file
WHERE source_file IN {declared_keys_sql("companies")}
"""

REGION_SUMMARIES = f"""
SELECT partition_key, count(*) AS company_rows, count(*) FILTER ({APPROVED}) AS approved_rows,
       coalesce(sum(fleet_size), 0)::BIGINT AS fleet_total, avg({COMPANY_RATING}) AS mean_rating
FROM (
    SELECT *, 'region_' || region_code || '.csv' AS partition_key
    FROM {latest_exports_sql("companies", "company_id", within="region_code")})
WHERE partition_key IN {declared_keys_sql("companies_by_region")} AND partition_key IN {declared_keys_sql("processed_companies")}
GROUP BY 1
"""
