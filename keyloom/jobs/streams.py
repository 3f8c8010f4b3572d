"""Scheduled incremental jobs that process only the files that have landed since the last run.

Each entry point reads Parquet files from ``landing_dir``. Each report replays a full input table through its job.
"""

from collections.abc import Callable
from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, count_distinct, count_if, to_date

from keyloom.deliveries.bodies import is_record
from keyloom.deliveries.paths import SITE_PARTITION_COLUMNS
from keyloom.functions.keys import KEY
from keyloom.functions.measures import total
from keyloom.jobs import reviews
from keyloom.jobs.flight_files import FLIGHT_COLUMNS, parse_flight_lines
from keyloom.layouts.changes import ChangeDataset, ChangeTable
from keyloom.operators.per_key import keyed
from keyloom.operators.routing import route
from keyloom.sources.tables import SCHEMAS
from keyloom.streaming import sensors, tables
from keyloom.streaming.deadlines import GateTimeoutMonitor
from keyloom.streaming.landing import LandingZone, Result, replay
from keyloom.streaming.totals import RunningTotals
from keyloom.workspace import Workspace, entry_point


def _create_landing_source(
    workspace: Workspace, landing_dir: str, table: str, output_path: str
) -> LandingZone:
    # Store the checkpoint with the output so that neither can be lost or restored without the other.
    return LandingZone(
        workspace.spark,
        landing_dir,
        SCHEMAS[table],
        progress_dir=f"{output_path}/_progress",
    )


def _replay_job(
    spark: SparkSession,
    data_dir: str,
    table: str,
    job: Callable[[Workspace, str], Result],
    **options: str,
) -> Result:
    workspace = Workspace.scratch(spark, data_dir)
    landing_dir = workspace.path(f"landing.{table}")
    return replay(
        workspace.table(table),
        landing_dir,
        lambda: job(workspace, landing_dir),
        **options,
    )


@entry_point
def ingest_reviews(workspace: Workspace, landing_dir: str) -> ChangeDataset:
    """Append new reviews to their market partitions, quarantining those without a declared market."""
    dataset = workspace.changing(
        "ingested_reviews", ["review_id"], keys_of="reviews_by_market"
    )
    source = _create_landing_source(workspace, landing_dir, "reviews", dataset.path)
    tables.ingest(source, keyed(source.stream(), "market"), dataset)
    return dataset


def incremental_partitioned_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest all reviews over several runs and return totals per market. Quarantined rows have a null key."""
    dataset = _replay_job(spark, data_dir, "reviews", ingest_reviews)
    row_count, fare_total = reviews.count_and_fare_aggregates()
    by_partition = dataset.read().groupBy(dataset.home().alias(KEY))
    return by_partition.agg(
        row_count, count_distinct("review_id").alias("review_count"), fare_total
    )


@entry_point
def update_fleet(workspace: Workspace, landing_dir: str) -> ChangeDataset:
    """Upsert new shuttle exports into the fleet table, partitioned by market."""
    fleet = workspace.changing(
        "current_fleet", ["shuttle_id"], "export_seq", keys_of="shuttles_by_market"
    )
    source = _create_landing_source(workspace, landing_dir, "shuttles", fleet.path)
    exports_df = keyed(source.stream().filter(col("shuttle_id").isNotNull()), "market")
    tables.upsert_stream(source, exports_df, fleet)
    return fleet


def stream_shuttle_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay all shuttle exports out of order and return the resulting fleet table."""
    fleet = _replay_job(spark, data_dir, "shuttles", update_fleet)
    return fleet.load().select("shuttle_id", KEY, "export_seq", "company_id", "price")


@entry_point
def load_arrivals(workspace: Workspace, landing_dir: str) -> ChangeTable:
    """Load newly delivered flight files, replacing the files they supersede."""

    def parse_files(files_df: DataFrame) -> DataFrame:
        columns = [
            *SITE_PARTITION_COLUMNS,
            "file_id",
            "used_fallback",
            "line_no",
            "line_kind",
            *FLIGHT_COLUMNS,
        ]
        return parse_flight_lines(files_df).select(columns)

    path = workspace.path("delivered_flights")
    source = _create_landing_source(workspace, landing_dir, "landed_files", path)
    return tables.upsert_delivered_files(
        source, path, workspace.declarations, parse_files
    )


def stream_file_arrivals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay all deliveries and return each key's current file, with its record count and passenger total."""
    lines_df = _replay_job(spark, data_dir, "landed_files", load_arrivals).read()
    by_file = lines_df.groupBy(
        "site_id", "dataset_name", col("file_key").alias(KEY), "file_id"
    )
    return by_file.agg(
        count_if(is_record()).alias("row_count"),
        total("passengers").alias("passenger_total"),
    )


@entry_point
def update_zone_totals(workspace: Workspace, landing_dir: str) -> RunningTotals:
    """Route new reviews to their zones and update the daily totals, counting each revision once."""
    measures = {
        "revisions": count("*"),
        "edits": count_if(col("revision") > 1),
        "fare_total": total("fare_cents"),
    }
    id_columns = ["review_id", "revision"]
    group_columns = ["downstream_key", "review_day"]
    totals = RunningTotals(
        workspace.spark,
        workspace.path("zone_totals"),
        id_columns,
        group_columns,
        measures,
    )
    source = _create_landing_source(workspace, landing_dir, "reviews", totals.path)
    zone_mapping = workspace.declarations.mapping(
        "reviews_by_market", "reviews_by_zone"
    ).first_only()
    dated_df = keyed(source.stream(), "market").filter(col("reviewed_at").isNotNull())
    revisions_df = route(dated_df, zone_mapping, on_unmapped="drop").select(
        *id_columns,
        col(KEY).alias("downstream_key"),
        to_date("reviewed_at").alias("review_day"),
        "fare_cents",
    )
    source.catch_up(revisions_df, totals.add)
    return totals


def stream_routed_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay all reviews and return revision, edit and fare totals per zone and day."""
    return _replay_job(spark, data_dir, "reviews", update_zone_totals).load()


@entry_point
def watch_failures(workspace: Workspace, landing_dir: str) -> ChangeTable:
    """Process new run events and raise an alert for each failed run."""
    path = workspace.path("failure_alerts")
    source = _create_landing_source(workspace, landing_dir, "run_events", path)
    return sensors.raise_failure_alerts(source, workspace.table("job_runs"), path)


def stream_failure_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the full event log and return the failure alerts."""
    alerts_df = _replay_job(spark, data_dir, "run_events", watch_failures).read()
    return alerts_df.select(
        "run_id", "site_id", "env", "job_name", "failed_at", "alert_text"
    )


@entry_point
def watch_gates(workspace: Workspace, landing_dir: str) -> ChangeTable:
    """Process new run events and release each gate whose last required signal has arrived."""
    path = workspace.path("gate_releases")
    source = _create_landing_source(workspace, landing_dir, "run_events", path)
    return sensors.release_gates(source, workspace.declarations.gates(), path)


def stream_gate_release(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the full event log and return the gate releases."""
    return _replay_job(spark, data_dir, "run_events", watch_gates).read().drop(KEY)


@entry_point
def watch_deadlines(
    workspace: Workspace, landing_dir: str, wait_minutes: float = 60
) -> GateTimeoutMonitor:
    """Process new run events and report each gate that is still closed after ``wait_minutes``."""
    gates = workspace.declarations.gates()
    timeout = timedelta(minutes=wait_minutes)
    monitor = GateTimeoutMonitor(
        workspace.spark, workspace.path("overdue_gates"), gates, timeout
    )
    monitor.watch(
        _create_landing_source(workspace, landing_dir, "run_events", monitor.path)
    )
    return monitor


def stream_overdue_gates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the event log in order and return the gates still closed after an hour, with their missing keys."""
    return _replay_job(
        spark, data_dir, "run_events", watch_deadlines, in_order_of="logged_at"
    ).load()
