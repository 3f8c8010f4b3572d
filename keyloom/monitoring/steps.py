"""Step failure history, currently failing tasks and duration metrics."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    col,
    collect_set,
    count,
    explode,
    max_by,
    struct,
    when,
)

from keyloom.functions.measures import approx_quantiles, micros_between, total
from keyloom.monitoring.events import (
    first_event_time,
    materializations,
    filter_step_events,
)
from keyloom.operators.joins import skew_aware_join


def find_failing_tasks(events: DataFrame) -> DataFrame:
    """Return the tasks (site, step and key) that have failed since their last success, and when the failures began."""
    task_keys = ["site_id", "step_name", "upstream_key"]
    event_order = struct("event_at", "event_id")
    last_successes = (
        filter_step_events(events, "step_success")
        .groupBy(task_keys)
        .agg(F.max(event_order).alias("success"))
    )
    failures = (
        filter_step_events(events, "step_failure")
        .select(*task_keys, "event_at", "event_id", "run_id", "failure.error_class")
        .distinct()
    )
    return (
        skew_aware_join(failures, last_successes, task_keys, "left")
        .filter(col("success").isNull() | (event_order > col("success")))
        .groupBy(task_keys)
        .agg(
            count("*").alias("failures"),
            F.min("event_at").alias("failing_since"),
            F.max("success.event_at").alias("last_success_at"),
            max_by("run_id", event_order).alias("last_run_id"),
            max_by("error_class", event_order).alias("error_class"),
        )
    )


def build_failure_report(runs: DataFrame, events: DataFrame) -> DataFrame:
    """Aggregate failures by job, step and error class, with the count ``recovered`` on retry and the latest message."""
    task_keys = ["run_id", "step_name", "upstream_key"]
    last_successes = (
        filter_step_events(events, "step_success")
        .groupBy(task_keys)
        .agg(F.max("attempt").alias("good_attempt"))
    )
    failures = (
        filter_step_events(events, "step_failure")
        .select(
            *task_keys,
            "attempt",
            "event_at",
            "event_id",
            "failure.error_class",
            "failure.message"
        )
        .distinct()
        .groupBy(*task_keys, "attempt", "error_class")
        .agg(
            count("*").alias("failures"),
            F.max(struct("event_at", "event_id", "message")).alias("last"),
        )
    )
    failures_per_run = (
        skew_aware_join(failures, last_successes, task_keys, "left")
        .groupBy("run_id", "step_name", "error_class")
        .agg(
            F.sum("failures").alias("failures"),
            total(when(col("good_attempt") > col("attempt"), col("failures"))).alias(
                "recovered"
            ),
            F.max("last").alias("last"),
        )
    )
    return (
        failures_per_run.join(runs, "run_id")
        .groupBy("job_name", "step_name", "error_class")
        .agg(
            F.sum("failures").alias("failures"),
            count("*").alias("run_count"),
            F.sum("recovered").alias("recovered"),
            F.max("last")["message"].alias("last_message"),
        )
    )


def compute_duration_quantiles(events: DataFrame) -> DataFrame:
    """Compute the count and the median, 95th percentile and maximum duration of each step's successful attempts."""
    durations = (
        filter_step_events(events, "step_start", "step_success")
        .groupBy("run_id", "step_name", "upstream_key", "attempt")
        .agg(
            micros_between(
                first_event_time("step_start"), first_event_time("step_success")
            ).alias("duration")
        )
        .filter("duration >= 0")
    )
    quantiles = approx_quantiles("duration", [0.5, 0.95])
    return durations.groupBy("step_name").agg(
        count("*").alias("attempts"),
        quantiles[0].alias("p50_us"),
        quantiles[1].alias("p95_us"),
        F.max("duration").alias("max_us"),
    )


def find_premature_starts(events: DataFrame, flow_steps: DataFrame) -> DataFrame:
    """Return the steps that started before an input produced by another step in the same run was ready.

    These steps read stale data from an earlier run. ``ready_at`` is null if the run never wrote or signalled the input.
    """
    step_starts = (
        filter_step_events(events, "step_start")
        .groupBy("run_id", "step_name")
        .agg(F.min("event_at").alias("started_at"))
    )
    ready_times = (
        materializations(events)
        .groupBy("run_id", "dataset_name")
        .agg(F.min("event_at").alias("ready_at"))
    )

    def join_step_datasets(io_column: str) -> DataFrame:
        step_datasets = flow_steps.select(
            "step_name", explode(array_distinct(io_column)).alias("dataset_name")
        )
        return step_starts.join(step_datasets, "step_name")

    producers = (
        join_step_datasets("outputs")
        .groupBy("run_id", "dataset_name")
        .agg(collect_set("step_name").alias("makers"))
    )
    return (
        join_step_datasets("inputs")
        .join(producers, ["run_id", "dataset_name"])
        .filter(col("makers") != array("step_name"))
        .join(ready_times, ["run_id", "dataset_name"], "left")
        .filter(col("ready_at").isNull() | (col("ready_at") > col("started_at")))
        .select("run_id", "step_name", "dataset_name", "started_at", "ready_at")
    )
