"""DuckDB reference queries for the reports in ``audits``."""

import string


def _normalize_key(key: str) -> str:
    return f"translate(trim({key}, ' '), '{string.ascii_uppercase}', '{string.ascii_lowercase}')"


UNDECLARED_KEYS = f"""
SELECT dataset_name, partition_key, row_count,
       (SELECT arg_min(d.partition_key, key_no) FROM declared_keys d
        WHERE d.dataset_name = v.dataset_name AND {_normalize_key("d.partition_key")} = {_normalize_key("v.partition_key")}
       ) AS likely_key
FROM (
    SELECT 'companies' AS dataset_name, source_file AS partition_key, count(*) AS row_count FROM companies GROUP BY 2
    UNION ALL SELECT 'shuttles_by_market', market, count(*) FROM shuttles GROUP BY 2
    UNION ALL SELECT 'reviews_by_market', market, count(*) FROM reviews GROUP BY 2
) v ANTI JOIN declared_keys USING (dataset_name, partition_key)
"""

UNMAPPED_MARKETS = """
WITH expected AS (
    SELECT DISTINCT upstream_dataset, downstream_dataset, partition_key AS upstream_key
    FROM key_mappings JOIN declared_keys ON dataset_name = upstream_dataset WHERE dataset_name = 'reviews_by_market')
SELECT downstream_dataset, upstream_key,
       CASE WHEN downstream_keys IS NULL THEN 'no_entry' WHEN len(downstream_keys) = 0 THEN 'empty_list'
            ELSE 'undeclared_target' END AS reason,
       (SELECT count(*) FROM reviews WHERE market = upstream_key) AS stranded_rows
FROM expected LEFT JOIN key_mappings USING (upstream_dataset, downstream_dataset, upstream_key)
WHERE NOT EXISTS (
    FROM declared_keys WHERE dataset_name = downstream_dataset AND list_contains(downstream_keys, partition_key))
"""

SAFE_KEY_COLLISIONS = """
SELECT raw_key, safe_key, count(safe_key) OVER (PARTITION BY safe_key) AS shared_by,
       CASE WHEN safe_key IS NULL THEN 'invalid' WHEN shared_by > 1 THEN 'collides' ELSE 'ok' END AS status, row_count
FROM (
    SELECT market AS raw_key, nullif(trim(regexp_replace(market, '[^A-Za-z0-9_]', '_', 'g'), '_'), '') AS safe_key,
           count(*) AS row_count
    FROM reviews WHERE market IS NOT NULL GROUP BY 1)
"""

FANOUT_KEY_PAIRS = """
WITH keyed AS (SELECT dataset_name, list(partition_key ORDER BY key_no) AS keys FROM declared_keys GROUP BY 1),
runs AS (
    SELECT step_name, i.dataset_name AS upstream_dataset, o.dataset_name AS downstream_dataset,
           unnest(i.keys) AS upstream_key, generate_subscripts(i.keys, 1)::INTEGER AS key_position, o.keys AS allowed,
           EXISTS (FROM key_mappings m WHERE m.upstream_dataset = i.dataset_name
                                         AND m.downstream_dataset = o.dataset_name) AS is_static
    FROM flow_steps JOIN keyed i ON list_contains(inputs, i.dataset_name)
    JOIN keyed o ON list_contains(outputs, o.dataset_name))
SELECT step_name, upstream_dataset, downstream_dataset, upstream_key, key_position,
       if(is_static, 'static', 'identity') AS mapping_kind,
       [k FOR k IN if(is_static, downstream_keys, [upstream_key]) IF list_contains(allowed, k)][1] AS downstream_key
FROM runs LEFT JOIN key_mappings USING (upstream_dataset, downstream_dataset, upstream_key)
"""

STEP_SHAPES = """
WITH uses AS (
    SELECT DISTINCT step_name, side, dataset_name, coalesce(dataset_kind, 'file') AS kind
    FROM (
        SELECT step_name, 'in' AS side, unnest(inputs) AS dataset_name FROM flow_steps
        UNION ALL SELECT step_name, 'out', unnest(outputs) FROM flow_steps)
    LEFT JOIN catalog_entries USING (dataset_name) WHERE dataset_name IS NOT NULL),
counts AS (
    SELECT step_name, count(*) FILTER (side = 'in' AND kind = 'partitioned') AS keyed_inputs,
           count(*) FILTER (side = 'out' AND kind = 'partitioned')::INTEGER AS partitioned_outputs,
           count(*) FILTER (side = 'out' AND kind NOT IN ('partitioned', 'nothing'))::INTEGER AS plain_outputs
    FROM flow_steps LEFT JOIN uses USING (step_name) GROUP BY 1)
SELECT step_name, partitioned_outputs, plain_outputs,
       CASE WHEN partitioned_outputs > 0 AND plain_outputs > 0 THEN 'mixed'
            WHEN partitioned_outputs + plain_outputs = 0 THEN 'sink'
            WHEN partitioned_outputs > 0 THEN if(keyed_inputs > 0, 'map', 'scatter')
            ELSE if(keyed_inputs > 0, 'gather', 'plain') END AS shape,
       shape <> 'mixed' AS is_valid
FROM counts
"""
