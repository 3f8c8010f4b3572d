"""Monitoring reports on job runs across all sites."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, make_dt_interval, substring_index

from keyloom.jobs import reviews
from keyloom.jobs.training import MODEL_OPTIONS
from keyloom.monitoring import (
    assets,
    gates,
    lineage,
    parallelism,
    run_configs,
    runs,
    steps,
)
from keyloom.monitoring.events import with_success
from keyloom.operators.per_key import count_per_key
from keyloom.workspace import InputTables

LATE_THRESHOLD_HOURS = 168


def latest_materialization(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest version of each partition per site, with the previous version's row count."""
    return assets.get_latest_versions(InputTables(spark, data_dir).table("run_events"))


def unbuilt_key_ranges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find ranges of declared keys that a site has never materialized, in datasets it has partly materialized."""
    inputs = InputTables(spark, data_dir)
    return assets.find_unmaterialized_ranges(
        inputs.table("run_events"), inputs.declarations
    )


def shared_partition_writes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find partitions written by multiple upstream keys in one run, and count the rows that overwrites would lose."""
    return assets.find_write_conflicts(InputTables(spark, data_dir).table("run_events"))


def asset_group_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise daily materializations by environment and asset group."""
    inputs = InputTables(spark, data_dir)
    return assets.summarise_group_activity(
        inputs.table("job_runs"), inputs.table("run_events"), inputs.declarations
    )


def failing_partitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the tasks to rerun: (step, key) pairs whose latest outcome at a site is a failure."""
    return steps.find_failing_tasks(InputTables(spark, data_dir).table("run_events"))


def step_failure_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count step failures by job, step and error class, and how many recovered on retry."""
    inputs = InputTables(spark, data_dir)
    return steps.build_failure_report(
        inputs.table("job_runs"), inputs.table("run_events")
    )


def step_duration_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute duration quantiles for each step."""
    return steps.compute_duration_quantiles(
        InputTables(spark, data_dir).table("run_events")
    )


def run_parallelism(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each run's step concurrency and critical path duration, to show where more workers would help."""
    inputs = InputTables(spark, data_dir)
    return parallelism.summarise_parallelism(
        inputs.table("run_events"), inputs.declarations.steps
    )


def run_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the status, duration and task outcomes of every run, including unfinished and queued runs."""
    inputs = InputTables(spark, data_dir)
    return runs.summarise_run_outcomes(
        inputs.table("job_runs"), inputs.table("run_events")
    )


def missed_schedule_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the date ranges in which a daily job had no successful scheduled run at a site."""
    inputs = InputTables(spark, data_dir)
    return runs.find_schedule_gaps(inputs.table("job_runs"), inputs.table("run_events"))


def rerun_chains(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trace each run to its root run, and report whether the root or any of its reruns succeeded."""
    inputs = InputTables(spark, data_dir)
    return runs.resolve_rerun_lineage(
        inputs.table("job_runs"), inputs.table("run_events")
    )


def run_parameter_resolution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve each run's effective model options, and flag runs with invalid overrides."""
    job_runs_df = InputTables(spark, data_dir).table("job_runs")
    resolved_df = run_configs.resolve_parameters(
        job_runs_df, "model_options", MODEL_OPTIONS
    )
    return resolved_df.select("run_id", "is_valid", *MODEL_OPTIONS)


def parameter_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find changes in model options between consecutive runs of a job."""
    return run_configs.changes(
        InputTables(spark, data_dir).table("job_runs"), "model_options", MODEL_OPTIONS
    )


def model_provenance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each regressor's version count per site, with the run and options that produced its latest version."""
    inputs = InputTables(spark, data_dir)
    events_df = inputs.table("run_events")
    runs_df = run_configs.resolve_parameters(
        inputs.table("job_runs"), "model_options", MODEL_OPTIONS
    )
    models_df = events_df.filter(
        substring_index("dataset_name", ".", -1) == "regressor"
    )
    latest_df = assets.summarise_producing_runs(
        with_success(runs_df, events_df), models_df, [*MODEL_OPTIONS, "succeeded"]
    )
    return latest_df.withColumnsRenamed(
        {"dataset_name": "model_name", "written_at": "trained_at"}
    )


def premature_steps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find steps that violated dependency order by starting before their run had materialized one of their inputs."""
    inputs = InputTables(spark, data_dir)
    return steps.find_premature_starts(
        inputs.table("run_events"), inputs.table("flow_steps")
    )


def gate_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report whether each run's gates have received a signal from every key, and which keys are missing."""
    inputs = InputTables(spark, data_dir)
    return gates.status(inputs.table("run_events"), inputs.declarations.gates())


def asset_lineage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each dataset's transitive downstream lineage per site, using only steps that succeeded at that site."""
    inputs = InputTables(spark, data_dir)
    return lineage.build_dataset_lineage(
        inputs.table("run_events"), inputs.declarations
    )


def stale_partitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find partitions that are older than one of their inputs, and all partitions downstream of them."""
    inputs = InputTables(spark, data_dir)
    return lineage.stale(inputs.table("run_events"), inputs.declarations)


def late_data_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the partitions that need a backfill because reviews arrived more than a week late."""
    inputs = InputTables(spark, data_dir)
    delay = col("landed_at") - col("reviewed_at")
    late_df = reviews.by_day(inputs).filter(
        delay > make_dt_interval(hours=lit(LATE_THRESHOLD_HOURS))
    )
    impacted_df = lineage.find_impacted_partitions(
        count_per_key(late_df), "reviews_by_day", inputs.declarations
    )
    return impacted_df.withColumnRenamed("row_count", "late_rows")
