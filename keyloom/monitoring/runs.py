"""Run outcomes, schedule gaps and rerun lineage."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    coalesce,
    col,
    count,
    count_if,
    date_add,
    date_sub,
    datediff,
    struct,
    to_date,
    when,
)

from keyloom.functions.measures import micros_between, total
from keyloom.monitoring.events import first_event_time, is_event_type, with_success
from keyloom.operators.graphs import find_roots
from keyloom.operators.joins import skew_aware_join


def summarise_run_outcomes(runs: DataFrame, events: DataFrame) -> DataFrame:
    """Return each run's status, start time, duration and counts of succeeded, failed and open tasks.

    A task is a step executed for one key. It counts as failed only if no attempt succeeded.
    """
    tasks = events.groupBy("run_id", "step_name", "upstream_key").agg(
        first_event_time("run_start").alias("started_at"),
        bool_or(is_event_type("step_success")).alias("succeeded"),
        bool_or(is_event_type("step_failure")).alias("failed"),
    )
    is_task = col("step_name").isNotNull()
    succeeded = col("succeeded")
    failed = col("failed")
    progress = tasks.groupBy("run_id").agg(
        F.min("started_at").alias("started_at"),
        count_if(is_task & succeeded).alias("tasks_succeeded"),
        count_if(is_task & ~succeeded & failed).alias("tasks_failed"),
        count_if(is_task & ~succeeded & ~failed).alias("tasks_open"),
    )
    terminal_events = (
        events.filter(is_event_type("run_success", "run_failure"))
        .groupBy("run_id")
        .agg(F.max(struct("event_at", "event_id", "event_type")).alias("end"))
    )
    status = (
        when(col("end.event_type") == "run_success", "success")
        .when(col("end.event_type") == "run_failure", "failure")
        .when(col("tasks_open").isNotNull(), "unfinished")
        .otherwise("queued")
    )
    count_columns = ["tasks_succeeded", "tasks_failed", "tasks_open"]
    duration = micros_between(col("started_at"), col("end.event_at"))
    return (
        runs.join(progress, "run_id", "left")
        .join(terminal_events, "run_id", "left")
        .select(
            "run_id",
            status.alias("status"),
            "started_at",
            duration.alias("duration_us"),
            *count_columns
        )
        .fillna(0, count_columns)
    )


def find_schedule_gaps(runs: DataFrame, events: DataFrame) -> DataFrame:
    """Return the date ranges with no successful run between a job's first and last scheduled day at each site.

    Runs are first aggregated to one row per day, which bounds each window partition by the number of calendar days.
    Gaps are derived from the successful days around them, so days with no runs need no rows of their own.
    """
    job_keys = ["site_id", "job_name"]
    daily_runs = (
        with_success(runs.filter(col("scheduled_for").isNotNull()), events)
        .groupBy(*job_keys, to_date("scheduled_for").alias("day"))
        .agg(bool_or("succeeded").alias("served"), count("*").alias("runs"))
    )
    success_day = when(col("served"), col("day"))
    preceding_window = (
        Window.partitionBy(job_keys)
        .orderBy("day")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    gaps = (
        daily_runs.withColumn(
            "served_before", F.max(success_day).over(preceding_window)
        )
        .groupBy(*job_keys, "served_before")
        .agg(
            coalesce(date_add("served_before", 1), F.min("day")).alias("first_day"),
            coalesce(date_sub(F.max(success_day), 1), F.max("day")).alias("last_day"),
            total(when(~col("served"), col("runs"))).alias("runs_launched"),
        )
    )
    day_count = (
        (datediff("last_day", "first_day") + 1).cast("bigint").alias("day_count")
    )
    return gaps.select(
        *job_keys, "first_day", "last_day", day_count, "runs_launched"
    ).filter("day_count > 0")


def resolve_rerun_lineage(runs: DataFrame, events: DataFrame) -> DataFrame:
    """Return each run's root run, its depth, the number of runs sharing that root and whether any of them succeeded.

    All four are null for a run whose parent chain leads into a cycle.
    """
    roots = find_roots(
        runs.select(col("run_id").alias("node"), col("parent_run_id").alias("parent"))
    )
    lineage = roots.toDF("run_id", "root_run_id", "depth")
    family_stats = (
        with_success(lineage, events)
        .groupBy("root_run_id")
        .agg(
            count("*").alias("family_runs"),
            bool_or("succeeded").alias("family_succeeded"),
        )
    )
    return runs.select("run_id").join(
        skew_aware_join(lineage, family_stats, ["root_run_id"]), "run_id", "left"
    )
