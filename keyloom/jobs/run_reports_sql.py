"""DuckDB reference queries for the ``run_reports`` jobs that have exact results."""

from keyloom.jobs.reviews_sql import REVIEWS_BY_DAY

EVENTS = "(SELECT DISTINCT * FROM run_events)"
_MATERIALIZED = (
    f"(FROM {EVENTS} WHERE event_type = 'materialized' AND dataset_name IS NOT NULL)"
)
_SUCCESSFUL_RUNS = "(SELECT run_id FROM run_events WHERE event_type = 'run_success')"

LATEST_VERSIONS = f"""
SELECT site_id, dataset_name, downstream_key, run_id, upstream_key, event_at, row_count,
       lag(row_count) OVER history AS previous_row_count, row_number() OVER history AS versions
FROM {_MATERIALIZED}
WINDOW history AS (PARTITION BY site_id, dataset_name, downstream_key ORDER BY event_at, run_id, event_id)
QUALIFY lead(event_id) OVER history IS NULL
"""

UNMATERIALIZED_RANGES = f"""
WITH built AS (
    SELECT DISTINCT site_id, dataset_name, key_no, true AS present
    FROM {_MATERIALIZED} JOIN declared_keys USING (dataset_name) WHERE downstream_key = partition_key)
SELECT site_id, dataset_name, arg_min(partition_key, key_no) AS first_key, arg_max(partition_key, key_no) AS last_key,
       count(*) AS key_count
FROM (
    SELECT *, count(present) OVER (PARTITION BY site_id, dataset_name ORDER BY key_no) AS stretch
    FROM (SELECT DISTINCT site_id, dataset_name FROM built) JOIN declared_keys USING (dataset_name)
    LEFT JOIN built USING (site_id, dataset_name, key_no))
WHERE present IS NULL GROUP BY site_id, dataset_name, stretch
"""

SHARED_WRITES = f"""
SELECT run_id, dataset_name, downstream_key, count(*) AS writers,
       last(upstream_key ORDER BY event_at, event_id) AS last_writer,
       coalesce(list_sum(list(row_count ORDER BY event_at DESC, event_id DESC)[2:]), 0)::BIGINT AS rows_at_risk
FROM (
    SELECT * FROM {_MATERIALIZED} WHERE upstream_key IS NOT NULL AND downstream_key IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY run_id, dataset_name, downstream_key, upstream_key ORDER BY event_at DESC, event_id DESC) = 1)
GROUP BY 1, 2, 3 HAVING writers > 1
"""

GROUP_ACTIVITY = rf"""
WITH inferred AS (
    SELECT dataset_name,
           arg_min(replace(regexp_extract(step_name, '(?s)^.*\.'), '.', '__') || flow_name, step_name) AS step_group
    FROM (SELECT *, unnest(outputs) AS dataset_name FROM flow_steps) GROUP BY 1)
SELECT env, coalesce(c.group_name, step_group, 'external') AS group_name, event_at::DATE AS event_day,
       count(*) AS materializations, count(DISTINCT dataset_name) AS dataset_count,
       count(DISTINCT e.site_id) AS site_count, coalesce(sum(row_count), 0)::BIGINT AS rows_written
FROM {_MATERIALIZED} e JOIN job_runs USING (run_id)
LEFT JOIN catalog_entries c USING (dataset_name) LEFT JOIN inferred USING (dataset_name)
GROUP BY 1, 2, 3
"""

FAILING_TASKS = f"""
WITH outcomes AS (
    SELECT *, count(*) FILTER (event_type = 'step_success') OVER (task ORDER BY event_at DESC, event_id DESC) AS mended,
           max(event_at) FILTER (event_type = 'step_success') OVER task AS succeeded_at
    FROM {EVENTS} WHERE event_type IN ('step_success', 'step_failure') AND step_name IS NOT NULL
    WINDOW task AS (PARTITION BY site_id, step_name, upstream_key))
SELECT site_id, step_name, upstream_key, count(*) AS failures, min(event_at) AS failing_since,
       max(succeeded_at) AS last_success_at, last(run_id ORDER BY event_at, event_id) AS last_run_id,
       last(failure.error_class ORDER BY event_at, event_id) AS error_class
FROM outcomes WHERE mended = 0 GROUP BY 1, 2, 3
"""

STEP_FAILURES = f"""
WITH failed AS (
    SELECT *, EXISTS (
        FROM run_events s
        WHERE s.event_type = 'step_success' AND s.run_id = f.run_id AND s.step_name = f.step_name
          AND s.upstream_key IS NOT DISTINCT FROM f.upstream_key AND s.attempt > f.attempt) AS overcome
    FROM {EVENTS} f WHERE event_type = 'step_failure' AND step_name IS NOT NULL)
SELECT job_name, step_name, failure.error_class, count(*) AS failures, count(DISTINCT run_id) AS run_count,
       count(*) FILTER (overcome) AS recovered, last(failure.message ORDER BY event_at, event_id) AS last_message
FROM failed JOIN job_runs USING (run_id) GROUP BY 1, 2, 3
"""

# The raw attempt durations that the duration report computes quantiles over.
ATTEMPT_DURATIONS = """
SELECT step_name, epoch_us(min(event_at) FILTER (event_type = 'step_success'))
                  - epoch_us(min(event_at) FILTER (event_type = 'step_start')) AS duration
FROM run_events WHERE step_name IS NOT NULL GROUP BY run_id, step_name, upstream_key, attempt HAVING duration >= 0
"""

RUN_OUTCOMES = """
WITH ends AS (
    SELECT run_id, event_type[5:] AS ending, event_at AS ended_at FROM run_events
    WHERE event_type IN ('run_success', 'run_failure')
    QUALIFY row_number() OVER (PARTITION BY run_id ORDER BY event_at DESC, event_id DESC) = 1),
starts AS (
    SELECT run_id, 'unfinished' AS begun, min(event_at) FILTER (event_type = 'run_start') AS started_at
    FROM run_events GROUP BY 1),
tasks AS (
    SELECT run_id, max(CASE event_type WHEN 'step_success' THEN 2 WHEN 'step_failure' THEN 1 ELSE 0 END) AS best
    FROM run_events WHERE step_name IS NOT NULL GROUP BY run_id, step_name, upstream_key)
SELECT run_id, coalesce(ending, begun, 'queued') AS status, started_at,
       epoch_us(ended_at) - epoch_us(started_at) AS duration_us, count(*) FILTER (best = 2) AS tasks_succeeded,
       count(*) FILTER (best = 1) AS tasks_failed, count(*) FILTER (best = 0) AS tasks_open
FROM job_runs LEFT JOIN ends USING (run_id) LEFT JOIN starts USING (run_id) LEFT JOIN tasks USING (run_id)
GROUP BY 1, 2, 3, 4
"""

MISSED_DAYS = f"""
WITH scheduled AS (
    SELECT site_id, job_name, run_id, scheduled_for::DATE AS day, run_id IN {_SUCCESSFUL_RUNS} AS succeeded
    FROM job_runs WHERE scheduled_for IS NOT NULL),
calendar AS (
    SELECT site_id, job_name, unnest(generate_series(min(day), max(day), INTERVAL 1 DAY))::DATE AS day
    FROM scheduled GROUP BY 1, 2),
missed AS (
    SELECT site_id, job_name, day, count(run_id) AS launched,
           day - row_number() OVER (PARTITION BY site_id, job_name ORDER BY day)::INTEGER AS stretch
    FROM calendar LEFT JOIN scheduled USING (site_id, job_name, day)
    GROUP BY 1, 2, 3 HAVING bool_or(succeeded) IS NOT true)
SELECT site_id, job_name, min(day) AS first_day, max(day) AS last_day, count(*) AS day_count,
       sum(launched)::BIGINT AS runs_launched
FROM missed GROUP BY site_id, job_name, stretch
"""

RERUN_FAMILIES = f"""
WITH RECURSIVE traced AS (
    SELECT run_id, run_id AS root_run_id, 0 AS depth FROM job_runs
    WHERE parent_run_id IS NULL OR parent_run_id NOT IN (SELECT run_id FROM job_runs)
    UNION ALL
    SELECT r.run_id, root_run_id, depth + 1 FROM job_runs r JOIN traced t ON r.parent_run_id = t.run_id)
SELECT run_id, root_run_id, depth, family_runs, family_succeeded
FROM job_runs LEFT JOIN (
    SELECT *, count(*) OVER kin AS family_runs, bool_or(run_id IN {_SUCCESSFUL_RUNS}) OVER kin AS family_succeeded
    FROM traced WINDOW kin AS (PARTITION BY root_run_id)
) USING (run_id)
"""

EFFECTIVE_PARAMETERS = """
WITH configs AS (
    SELECT run_id, CASE WHEN run_config IS NULL THEN '{}' WHEN json_valid(run_config) THEN run_config END AS config
    FROM job_runs),
members AS (
    SELECT run_id, json_type(config) AS config_type, json_type(config, '$.model_options') AS options_type,
           json_type(config, '$.model_options.test_size') AS size_type,
           json_type(config, '$.model_options.random_state') AS state_type,
           try_cast(config ->> '$.model_options.test_size' AS DOUBLE) AS size,
           try_cast(config ->> '$.model_options.random_state' AS BIGINT) AS state
    FROM configs)
SELECT run_id,
       config_type IS NOT DISTINCT FROM 'OBJECT' AND coalesce(options_type = 'OBJECT', true)
       AND coalesce(size_type IN ('DOUBLE', 'BIGINT', 'UBIGINT'), true)
       AND (state_type IS NULL OR state_type IN ('BIGINT', 'UBIGINT') AND state IS NOT NULL) AS is_valid,
       if(is_valid, coalesce(size, 0.2), NULL) AS test_size, if(is_valid, coalesce(state, 42), NULL) AS random_state
FROM members
"""

PARAMETER_CHANGES = f"""
SELECT run_id, lag(run_id) OVER job AS previous_run_id,
       lag(test_size) OVER job AS old_test_size, test_size AS new_test_size,
       lag(random_state) OVER job AS old_random_state, random_state AS new_random_state
FROM job_runs JOIN ({EFFECTIVE_PARAMETERS}) USING (run_id) WHERE is_valid
WINDOW job AS (PARTITION BY site_id, env, job_name ORDER BY created_at, run_id)
QUALIFY old_test_size <> new_test_size OR old_random_state <> new_random_state
"""

GATE_KEYS = """(
    SELECT DISTINCT g.dataset_name AS gate_name, partition_key
    FROM catalog_entries g JOIN flow_steps ON list_contains(outputs, g.dataset_name)
    JOIN declared_keys k ON list_contains(outputs, k.dataset_name) WHERE dataset_kind = 'nothing')"""

FIRST_SIGNALS = f"""(
    SELECT run_id, dataset_name AS gate_name, downstream_key AS partition_key, min(event_at) AS signal_at
    FROM {_MATERIALIZED} GROUP BY ALL)"""

GATE_STATES = f"""
WITH begun AS (
    SELECT DISTINCT run_id, gate_name
    FROM run_events JOIN (SELECT step_name, unnest(outputs) AS gate_name FROM flow_steps) USING (step_name))
SELECT run_id, gate_name, count(signal_at) AS received,
       coalesce(list(partition_key ORDER BY partition_key) FILTER (signal_at IS NULL), []) AS missing_keys,
       count(signal_at) = count(*) AS is_open, if(is_open, max(signal_at), NULL) AS opened_at
FROM begun JOIN {GATE_KEYS} USING (gate_name) LEFT JOIN {FIRST_SIGNALS} USING (run_id, gate_name, partition_key)
GROUP BY 1, 2
"""

_DATASETS = "[n FOR n IN {} IF n <> 'parameters' AND NOT starts_with(n, 'params:')]"
_LINEAGE_EDGES = f"""(
    SELECT step_name, source, unnest({_DATASETS.format("outputs")}) AS target
    FROM (SELECT *, unnest({_DATASETS.format("inputs")}) AS source FROM flow_steps))"""

# Each graph traversal below keeps one row per node and adds only unvisited nodes, so it terminates even on cycles.
DATASET_LINEAGE = f"""
WITH RECURSIVE links AS (
    SELECT DISTINCT site_id, source, target FROM run_events JOIN {_LINEAGE_EDGES} USING (step_name)
    WHERE event_type = 'step_success'),
chains(site_id, upstream_dataset, downstream_dataset, hops)
USING KEY (site_id, upstream_dataset, downstream_dataset) AS (
    SELECT site_id, source, target, 1 FROM links
    UNION ALL
    SELECT DISTINCT c.site_id, c.upstream_dataset, l.target, c.hops + 1
    FROM chains c JOIN links l ON l.site_id = c.site_id AND l.source = c.downstream_dataset
    ANTI JOIN recurring.chains met
      ON (met.site_id, met.upstream_dataset, met.downstream_dataset) = (c.site_id, c.upstream_dataset, l.target))
SELECT * FROM chains WHERE upstream_dataset <> downstream_dataset
"""


def _partition_edges_sql(keys_table: str) -> str:
    return f"""(
        SELECT DISTINCT source, source_key, target, unnest(if(is_static, downstream_keys, [source_key])) AS target_key
        FROM (
            SELECT source, target, partition_key AS source_key, EXISTS (
                FROM key_mappings WHERE upstream_dataset = source AND downstream_dataset = target) AS is_static
            FROM {_LINEAGE_EDGES} JOIN (SELECT DISTINCT dataset_name, partition_key FROM {keys_table}) ON dataset_name = source)
        LEFT JOIN key_mappings
          ON upstream_dataset = source AND downstream_dataset = target AND upstream_key = source_key)"""


LATE_DATA_IMPACT = f"""
WITH RECURSIVE origins AS (
    SELECT partition_key AS origin, count(*) AS late FROM {REVIEWS_BY_DAY}
    WHERE landed_at > reviewed_at + INTERVAL 168 HOURS GROUP BY 1),
links AS (
    FROM {_partition_edges_sql("declared_keys")}
    SEMI JOIN declared_keys ON dataset_name = target AND partition_key = target_key),
chains(origin, dataset_name, partition_key, hops) USING KEY (origin, dataset_name, partition_key) AS (
    SELECT origin, 'reviews_by_day', origin, 0 FROM origins
    UNION ALL
    SELECT DISTINCT c.origin, target, target_key, c.hops + 1
    FROM chains c JOIN links ON source = c.dataset_name AND source_key = c.partition_key
    ANTI JOIN recurring.chains met
      ON (met.origin, met.dataset_name, met.partition_key) = (c.origin, target, target_key))
SELECT dataset_name, partition_key, min(hops) AS hops, count(*) AS origin_count, sum(late)::BIGINT AS late_rows
FROM chains JOIN origins USING (origin) GROUP BY 1, 2
"""

STALE_PARTITIONS = f"""
WITH RECURSIVE built AS MATERIALIZED (
    SELECT site_id, dataset_name, downstream_key AS partition_key, max(event_at) AS built_at, min(event_id) AS node
    FROM {_MATERIALIZED} WHERE downstream_key IS NOT NULL GROUP BY 1, 2, 3),
feeds AS (
    SELECT a.node AS feeder, b.node AS fed, a.built_at > b.built_at AS outdates
    FROM built a JOIN {_partition_edges_sql("built")} ON source = a.dataset_name AND source_key = a.partition_key
    JOIN built b ON b.site_id = a.site_id AND b.dataset_name = target AND b.partition_key = target_key),
stale(node, hops) USING KEY (node) AS (
    SELECT DISTINCT fed, 0 FROM feeds WHERE outdates
    UNION ALL
    SELECT DISTINCT fed, s.hops + 1 FROM stale s JOIN feeds ON feeder = s.node
    ANTI JOIN recurring.stale met ON met.node = fed)
SELECT site_id, dataset_name, partition_key, built_at, hops FROM built JOIN stale USING (node)
"""

PREMATURE_STARTS = f"""
WITH starts AS (
    SELECT run_id, step_name, inputs, outputs, min(event_at) AS started_at
    FROM run_events JOIN flow_steps USING (step_name) WHERE event_type = 'step_start' GROUP BY ALL),
needs AS (SELECT DISTINCT run_id, step_name, unnest(inputs) AS dataset_name, started_at FROM starts)
SELECT *, (SELECT min(event_at) FROM {_MATERIALIZED} m WHERE m.run_id = n.run_id AND m.dataset_name = n.dataset_name)
          AS ready_at
FROM needs n
WHERE coalesce(ready_at > started_at, true) AND EXISTS (
    FROM starts s WHERE s.run_id = n.run_id AND s.step_name <> n.step_name AND list_contains(outputs, dataset_name))
"""

CURRENT_MODELS = f"""
SELECT r.site_id, env, dataset_name AS model_name, count(DISTINCT run_id) OVER model AS versions,
       event_at AS trained_at, run_id, test_size, random_state, run_id IN {_SUCCESSFUL_RUNS} AS succeeded
FROM {_MATERIALIZED} JOIN job_runs r USING (run_id) JOIN ({EFFECTIVE_PARAMETERS}) USING (run_id)
WHERE string_split(dataset_name, '.')[-1] = 'regressor'
WINDOW model AS (PARTITION BY r.site_id, env, dataset_name)
QUALIFY row_number() OVER (model ORDER BY event_at DESC, run_id DESC) = 1
"""

RUN_PARALLELISM = """
WITH RECURSIVE attempts AS (
    SELECT run_id, step_name, upstream_key,
           min(epoch_us(event_at)) FILTER (event_type = 'step_start') AS began,
           min(epoch_us(event_at)) FILTER (event_type IN ('step_success', 'step_failure')) AS ended
    FROM run_events WHERE step_name IS NOT NULL
    GROUP BY run_id, step_name, upstream_key, attempt HAVING ended >= began),
instants AS (
    SELECT run_id, instant, lead(instant) OVER (PARTITION BY run_id ORDER BY instant) - instant AS lasts,
           (SELECT count(*) FROM attempts a
            WHERE a.run_id = i.run_id AND began <= instant AND instant < ended) AS running
    FROM (SELECT DISTINCT run_id, unnest([began, ended]) AS instant FROM attempts) i),
weights AS (
    SELECT run_id, step_name, sum(length) AS work, max(length) AS weight, count(*) OVER (PARTITION BY run_id) AS steps
    FROM (SELECT run_id, step_name, sum(ended - began) AS length FROM attempts GROUP BY 1, 2, upstream_key)
    GROUP BY 1, 2),
precedes AS (
    SELECT a.step_name AS earlier, b.step_name FROM flow_steps a
    JOIN flow_steps b ON a.step_name <> b.step_name AND list_has_any(a.outputs, b.inputs)),
chains AS (
    SELECT run_id, step_name AS earlier, weight AS length, 1 AS links, false AS repeats FROM weights
    UNION
    SELECT run_id, step_name, length + weight, links + 1, links = steps
    FROM chains JOIN precedes USING (earlier) JOIN weights USING (run_id, step_name) WHERE NOT repeats)
SELECT run_id, work_us, busy_us, peak_attempts, critical_us
FROM (SELECT run_id, sum(work)::BIGINT AS work_us FROM weights GROUP BY 1)
JOIN (SELECT run_id, coalesce(sum(lasts) FILTER (running > 0), 0)::BIGINT AS busy_us, max(running) AS peak_attempts
      FROM instants GROUP BY 1) USING (run_id)
JOIN (SELECT run_id, if(bool_or(repeats), NULL, max(length))::BIGINT AS critical_us FROM chains GROUP BY 1)
USING (run_id)
"""
