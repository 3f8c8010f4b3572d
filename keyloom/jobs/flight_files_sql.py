"""DuckDB reference queries for the ``flight_files`` jobs."""

from keyloom.jobs.reviews_sql import first_target_sql, declared_keys_sql

RESOLVED_FILES = """
SELECT site_id, dataset_name, partition_key, file_id, file_path, file_path <> bare || suffix AS used_fallback
FROM landed_files JOIN (
    SELECT dataset_name, partition_key, base_path || '/' || partition_key AS bare,
           coalesce(filename_suffix, '') AS suffix
    FROM declared_keys JOIN catalog_entries USING (dataset_name)
) USING (dataset_name)
WHERE file_path IN (bare, bare || suffix)
QUALIFY row_number() OVER (PARTITION BY site_id, dataset_name, partition_key ORDER BY used_fallback, file_id DESC) = 1
"""

PATH_PARTITION_KEYS = """
WITH named AS (
    SELECT file_id, dataset_name, coalesce(filename_suffix, '') AS suffix,
           coalesce(starts_with(file_path, base_path || '/'), false) AS under_base,
           if(under_base, file_path[length(base_path) + 2:], string_split(file_path, '/')[-1]) AS name
    FROM landed_files LEFT JOIN catalog_entries USING (dataset_name))
SELECT file_id, partition_key, under_base, key_no IS NOT NULL AS is_declared
FROM (
    SELECT *, if(ends_with(name, suffix), left(name, length(name) - length(suffix)), name) AS partition_key FROM named)
LEFT JOIN declared_keys USING (dataset_name, partition_key)
"""

SKIPPED_FILES = f"""
SELECT file_id, site_id, dataset_name, file_path,
       CASE WHEN dataset_kind IS NULL THEN 'unknown_dataset' WHEN NOT under_base THEN 'outside_folder'
            WHEN NOT is_declared THEN 'undeclared_key' ELSE 'superseded' END AS reason,
       strlen(body) AS size
FROM landed_files JOIN ({PATH_PARTITION_KEYS}) USING (file_id) LEFT JOIN catalog_entries USING (dataset_name)
WHERE file_id NOT IN (SELECT file_id FROM ({RESOLVED_FILES}))
"""

_KEYS_AT_SITES = f"""(
    SELECT site_id, dataset_name, partition_key, key_no, file_id IS NOT NULL AS available
    FROM (
        SELECT site_id, unnest((SELECT list(DISTINCT dataset_name) FROM landed_files)) AS dataset_name
        FROM (SELECT DISTINCT site_id FROM landed_files))
    LEFT JOIN declared_keys USING (dataset_name)
    LEFT JOIN ({RESOLVED_FILES}) USING (site_id, dataset_name, partition_key))"""

AVAILABLE_KEYS = f"""
SELECT site_id, dataset_name, count(key_no) AS declared_count,
       coalesce(list(partition_key ORDER BY key_no) FILTER (available), []) AS available_keys,
       bool_or(available) AS is_present
FROM {_KEYS_AT_SITES} GROUP BY 1, 2
"""

MISSING_RANGES = f"""
SELECT site_id, dataset_name, arg_min(partition_key, key_no) AS first_key, arg_max(partition_key, key_no) AS last_key,
       count(*) AS key_count
FROM (
    SELECT *, count(*) FILTER (available) OVER (PARTITION BY site_id, dataset_name ORDER BY key_no) AS stretch
    FROM {_KEYS_AT_SITES} WHERE key_no IS NOT NULL)
WHERE NOT available GROUP BY site_id, dataset_name, stretch
"""

_FILE_LINES = r"""(
    SELECT file_id, text, lines, string_split(lines[1], ',') AS header
    FROM (
        SELECT file_id, regexp_replace(body, '^\x{FEFF}', '') AS text, regexp_split_to_array(text, '\r?\n') AS lines
        FROM landed_files))"""


def _field(name: str) -> str:
    return f"nullif(fields[list_position(header, '{name}')], '')"


def _count(name: str) -> str:
    return f"try_cast(regexp_extract({_field(name)}, '^[0-9]{{1,9}}$') AS INTEGER)"


FILE_RECORDS = f"""(
    SELECT file_id, line_no::INTEGER AS line_no, {_field("flight_code")} AS flight_code,
           {_field("flown_on")} AS flown_on, {_count("passengers")} AS passengers, {_count("minutes")} AS minutes
    FROM (
        SELECT *, string_split(line, ',') AS fields
        FROM (
            SELECT file_id, header, unnest(lines) AS line, generate_subscripts(lines, 1) AS line_no FROM {_FILE_LINES}))
    WHERE line_no > 1 AND line <> '' AND len(fields) = len(header))"""

FLIGHT_RECORDS = f"""
SELECT site_id, dataset_name, partition_key, line_no, flight_code, flown_on, passengers, minutes
FROM ({RESOLVED_FILES}) JOIN {FILE_RECORDS} USING (file_id)
"""

HEADER_CHECKS = f"""
SELECT file_id,
       CASE WHEN text = '' THEN 'empty' WHEN len(lacking) > 0 THEN 'missing_columns'
            WHEN len(header) > 4 THEN 'extra_columns' WHEN header <> expected THEN 'reordered' ELSE 'ok' END AS status,
       lacking AS missing_columns,
       len([line FOR line IN lines[2:] IF line <> '' AND len(string_split(line, ',')) = len(header)]) AS good_lines,
       len([line FOR line IN lines[2:] IF line <> '' AND len(string_split(line, ',')) <> len(header)]) AS bad_lines
FROM (
    SELECT *, [name FOR name IN expected IF NOT list_contains(header, name)] AS lacking
    FROM (SELECT *, ['flight_code', 'flown_on', 'passengers', 'minutes'] AS expected FROM {_FILE_LINES}))
"""

VALIDATED_WRITES = f"""
WITH writes AS (
    SELECT site_id, partition_key, file_id, count(line_no) AS records,
           bool_and(flown_on IS NOT DISTINCT FROM partition_key) AS good
    FROM landed_files JOIN ({PATH_PARTITION_KEYS}) USING (file_id) LEFT JOIN {FILE_RECORDS} USING (file_id)
    WHERE dataset_name = 'daily_flights' AND under_base AND is_declared GROUP BY 1, 2, 3)
SELECT site_id, partition_key, count(*) FILTER (good) AS accepted, count(*) FILTER (NOT good) AS refused,
       max(file_id) FILTER (good) AS stored_file_id, coalesce(arg_max(records, file_id) FILTER (good), 0) AS row_count
FROM writes GROUP BY 1, 2
"""

WEEKLY_FLIGHTS = f"""
WITH weeks AS (
    SELECT upstream_key AS partition_key, target AS week_key, count(*) OVER (PARTITION BY target) AS days_due
    FROM {first_target_sql("clean_flights", "weekly_flights")} WHERE upstream_key IN {declared_keys_sql("daily_flights")})
SELECT site_id, week_key, count(*) AS flights, coalesce(sum(passengers), 0)::BIGINT AS passenger_total,
       coalesce(sum(minutes), 0)::BIGINT AS minute_total, count(DISTINCT partition_key) AS days_present,
       count(DISTINCT partition_key) = max(days_due) AS is_complete
FROM ({FLIGHT_RECORDS}) JOIN weeks USING (partition_key)
WHERE dataset_name = 'daily_flights' GROUP BY 1, 2
"""
