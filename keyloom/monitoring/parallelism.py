"""Measure each run's concurrency and critical path (its minimum duration with unlimited workers)."""

from collections.abc import Iterable, Mapping
from functools import lru_cache
from graphlib import CycleError, TopologicalSorter

import pyarrow as pa
from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, col, collect_list, expr, least, struct

from keyloom.functions.measures import epoch_micros
from keyloom.monitoring.events import first_event_time, filter_step_events
from keyloom.operators.sequences import with_running_totals
from keyloom.shipping import ship_library
from keyloom.sources.lookups import create_lookup_table
from keyloom.sources.scratch import materialize


def find_predecessors(steps: Iterable[Row]) -> dict[str, set[str]]:
    """Map each configured step to the other steps that produce its inputs."""
    steps, producers = list(steps), {}
    for step in steps:
        for name in set(step.outputs) - {None}:
            producers.setdefault(name, set()).add(step.step_name)
    return {
        step.step_name: {
            producer for name in step.inputs for producer in producers.get(name, ())
        }
        - {step.step_name}
        for step in steps
    }


def attempts(events: DataFrame) -> DataFrame:
    """Return the earliest ``start`` and ``end`` of each step attempt, in epoch microseconds.

    Attempts that lack either timestamp or end before they start are dropped.
    """
    end = least(first_event_time("step_success"), first_event_time("step_failure"))
    return (
        filter_step_events(events, "step_start", "step_success", "step_failure")
        .groupBy("run_id", "step_name", "upstream_key", "attempt")
        .agg(
            epoch_micros(first_event_time("step_start")).alias("start"),
            epoch_micros(end).alias("end"),
        )
        .filter("end >= start")
    )


def compute_concurrency(intervals: DataFrame) -> DataFrame:
    """Compute each run's time with any attempt running (``busy_us``) and peak concurrency (``peak_attempts``)."""
    boundaries = intervals.select(
        "run_id", expr("stack(2, start, 1, end, -1) AS (time, change)")
    )
    deltas = boundaries.groupBy("run_id", "time").agg(F.sum("change").alias("change"))
    active_count = col("change_so_far")
    # Add each busy period's end time and subtract its start time, which avoids a lag or lead over adjacent rows.
    sign = (active_count - col("change") > 0).cast("int") - (active_count > 0).cast(
        "int"
    )
    return (
        with_running_totals(deltas, ["run_id"], ["time"], ["change"])
        .groupBy("run_id")
        .agg(
            F.sum((col("time") * sign).cast("decimal(28)"))
            .cast("bigint")
            .alias("busy_us"),
            F.max(active_count).alias("peak_attempts"),
        )
    )


def compute_critical_paths(
    intervals: DataFrame, dependencies: Mapping[str, set[str]]
) -> DataFrame:
    """Compute each run's total ``work_us`` and critical path length ``critical_us`` (null if its steps form a cycle).

    A step's weight is the duration of its slowest key, summed over all attempts. Unconfigured steps are treated as
    independent, so only the slowest is kept and the size of a run's weight list is bounded by the configuration.
    """
    spark = intervals.sparkSession
    ship_library(spark)

    @arrow_udf("bigint")
    def critical_path_udf(runs: pa.Array) -> pa.Array:
        cached_sort = lru_cache(maxsize=1024)(
            lambda steps: _topological_sort(steps, dependencies)
        )
        weights_per_run = (
            {step["name"]: step["weight"] for step in steps}
            for steps in runs.to_pylist()
        )
        return pa.array(
            [
                _longest_path_weight(weights, cached_sort(frozenset(weights)))
                for weights in weights_per_run
            ],
            pa.int64(),
        )

    configured_steps = create_lookup_table(
        spark, ((name, name) for name in dependencies), "step_name string, name string"
    )
    return (
        intervals.groupBy("run_id", "step_name", "upstream_key")
        .agg(F.sum(col("end") - col("start")).alias("length"))
        .join(configured_steps, "step_name", "left")
        .groupBy("run_id", "name")
        .agg(F.sum("length").alias("work"), F.max("length").alias("weight"))
        .groupBy("run_id")
        .agg(
            F.sum("work").alias("work_us"),
            collect_list(struct("name", "weight")).alias("steps"),
        )
        .select("run_id", "work_us", critical_path_udf("steps").alias("critical_us"))
    )


def _topological_sort(
    steps: frozenset, dependencies: Mapping[str, set[str]]
) -> list[tuple[str | None, frozenset]] | None:
    """Return ``(step, predecessors)`` pairs in topological order, or ``None`` if there is a cycle."""
    predecessors = {
        step: steps.intersection(dependencies.get(step, ())) for step in steps
    }
    try:
        return [
            (step, predecessors[step])
            for step in TopologicalSorter(predecessors).static_order()
        ]
    except CycleError:
        return None


def _longest_path_weight(
    weights: Mapping[str | None, int],
    sorted_steps: list[tuple[str | None, frozenset]] | None,
) -> int | None:
    path_weights = {}
    for step, predecessors in sorted_steps or ():
        path_weights[step] = weights[step] + max(
            (path_weights[predecessor] for predecessor in predecessors), default=0
        )
    return max(path_weights.values(), default=None)


def summarise_parallelism(events: DataFrame, steps: Iterable[Row]) -> DataFrame:
    """Return each run's total work, busy time, peak concurrency and critical path length.

    A run whose busy time exceeds its critical path would benefit from more workers.
    """
    intervals = materialize(attempts(events).drop("attempt"))
    metrics = compute_critical_paths(intervals, find_predecessors(steps)).join(
        compute_concurrency(intervals), "run_id"
    )
    return metrics.select(
        "run_id", "work_us", "busy_us", "peak_attempts", "critical_us"
    )
