"""Resolve, validate, ingest and aggregate the flight CSV files landed at each site."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, when

from keyloom.deliveries import bodies, paths
from keyloom.deliveries.bodies import is_record
from keyloom.deliveries.paths import SITE_PARTITION_COLUMNS
from keyloom.functions.cells import parse_count
from keyloom.functions.keys import KEY, UPSTREAM_KEY
from keyloom.functions.measures import total
from keyloom.layouts.changes import ChangeDataset
from keyloom.operators.routing import KeyMapping, route
from keyloom.sources.keyed_table import KeyedTable
from keyloom.sources.lookups import create_lookup_table
from keyloom.workspace import InputTables, Workspace, entry_point

FLIGHT_COLUMNS = ["flight_code", "flown_on", "passengers", "minutes"]


def parse_flight_lines(files: DataFrame) -> DataFrame:
    """Parse flight files into one row per line, converting ``passengers`` and ``minutes`` to integers."""
    lines = bodies.parse_csv_lines(files, FLIGHT_COLUMNS)
    return lines.withColumns(
        {name: parse_count(col(name)) for name in ("passengers", "minutes")}
    )


def partition_file_resolution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve each site's declared partition keys to files, flagging fallbacks to a path without the suffix."""
    inputs = InputTables(spark, data_dir)
    resolved_files = paths.resolve_files(
        inputs.table("landed_files").drop("landed_at", "body"), inputs.declarations
    )
    return resolved_files.select(
        *SITE_PARTITION_COLUMNS, "file_id", "file_path", "used_fallback"
    )


def path_to_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the partition key from each landed file's path and flag whether it is declared."""
    inputs = InputTables(spark, data_dir)
    files = paths.with_partition_keys(inputs.table("landed_files"), inputs.declarations)
    return files.select("file_id", KEY, "under_base", "is_declared")


def dataset_exists(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report whether each landed dataset exists at each site and which of its partitions are available."""
    inputs = InputTables(spark, data_dir)
    return paths.get_key_availability(inputs.table("landed_files"), inputs.declarations)


def missing_key_ranges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ranges of declared partition keys missing at each site, for use in backfill requests."""
    inputs = InputTables(spark, data_dir)
    return paths.find_missing_key_ranges(
        inputs.table("landed_files"), inputs.declarations
    )


def unread_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the landed files that all jobs skip, with the reason, so they can be fixed by the sender or deleted."""
    inputs = InputTables(spark, data_dir)
    return paths.find_skipped_files(inputs.table("landed_files"), inputs.declarations)


def file_schema_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate each landed file's header against the flight schema and count its well-formed and malformed lines."""
    return bodies.check_headers(
        InputTables(spark, data_dir).table("landed_files"), FLIGHT_COLUMNS
    )


def parse_or_quarantine_lines(files: DataFrame) -> DataFrame:
    """Parse the data lines of keyed files. Malformed lines are quarantined with their raw text and a null key."""
    lines = parse_flight_lines(files).filter(col("line_no") > 1)
    quarantine_columns = {
        KEY: when(is_record(), col(KEY)),
        "line": when(~is_record(), col("line")),
    }
    return lines.withColumns(quarantine_columns).drop("line_kind")


def _read_resolved_lines(workspace: Workspace, files: DataFrame) -> DataFrame:
    resolved_files = paths.resolve_files_with_bodies(files, workspace.declarations)
    return parse_or_quarantine_lines(
        resolved_files.select(*SITE_PARTITION_COLUMNS, "file_id", "body")
    )


@entry_point
def load_flights(workspace: Workspace) -> KeyedTable:
    """Ingest typed records from each available partition's file, quarantining lines with the wrong field count."""
    flights = workspace.open_keyed("flight_records")
    flights.overwrite(_read_resolved_lines(workspace, workspace.table("landed_files")))
    return flights


def flat_file_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every flight record with its site, dataset, partition key and line number."""
    flights = load_flights(Workspace.scratch(spark, data_dir)).read()
    return flights.filter(col(KEY).isNotNull()).select(
        *SITE_PARTITION_COLUMNS, "line_no", *FLIGHT_COLUMNS
    )


def _load_daily_files(workspace: Workspace) -> DataFrame:
    return workspace.table("landed_files").filter(
        col("dataset_name") == "daily_flights"
    )


def validate_partition_writes(files: DataFrame) -> DataFrame:
    """Return each keyed file's rejection reason in ``refusal``.

    The reason is null if the file has records and all of their flight dates match its partition key.
    """
    counts = (
        parse_flight_lines(files)
        .groupBy("site_id", KEY, "file_id")
        .agg(
            count_if(is_record()).alias("records"),
            count("flown_on").alias("labelled"),
            count_if(col("flown_on") == col(KEY)).alias("own"),
        )
    )
    rejection_reason = (
        when(col("records") == 0, "no_records")
        .when(col("labelled") < col("records"), "unlabelled_record")
        .when(col("own") < col("records"), "record_of_another_day")
    )
    return counts.select("site_id", KEY, "file_id", rejection_reason.alias("refusal"))


@entry_point
def write_daily_flights(workspace: Workspace) -> ChangeDataset:
    """Upsert daily files by site and day, rejecting any file that contains records for other days.

    All files are validated, and the results saved to ``daily_flight_writes``, before any records are written. An
    accepted file replaces the previous one, so only the latest for each site and day is written. Data is partitioned
    by day with site as a regular column, since partitioning by a growing number of sites would create small files.
    A write adds only its own rows and opens only the files that may contain its site and day.
    """
    files = paths.with_partition_keys(
        _load_daily_files(workspace), workspace.declarations
    )
    writes = files.filter("under_base AND is_declared").select(
        "site_id", KEY, "file_id", "body"
    )
    validation_results = workspace.file("daily_flight_writes")
    validation_results.save(validate_partition_writes(writes))

    accepted = validation_results.load().filter(col("refusal").isNull())
    latest = accepted.groupBy("site_id", KEY).agg(F.max("file_id").alias("file_id"))
    records = (
        parse_flight_lines(writes.join(latest, "file_id", "left_semi"))
        .filter(is_record())
        .drop("line", "line_kind")
    )
    flights = workspace.changing("daily_flights", ["site_id", KEY], "file_id")
    flights.merge(records)
    return flights


def guarded_partition_write(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the accepted and rejected write counts per site and day, with the final file ID and row count."""
    workspace = Workspace.scratch(spark, data_dir)
    partition_stats = (
        write_daily_flights(workspace)
        .read()
        .groupBy("site_id", KEY)
        .agg(F.max("file_id").alias("stored_file_id"), count("*").alias("row_count"))
    )
    return (
        workspace.file("daily_flight_writes")
        .load()
        .groupBy("site_id", KEY)
        .agg(
            count_if(col("refusal").isNull()).alias("accepted"),
            count("refusal").alias("refused"),
        )
        .join(partition_stats, ["site_id", KEY], "left")
        .fillna(0, "row_count")
    )


def compute_weekly_totals(flights: DataFrame, to_weeks: KeyMapping) -> DataFrame:
    """Aggregate flights by site and week. A week is complete if every day mapped to it has at least one record."""
    daily_totals = flights.groupBy("site_id", KEY).agg(
        count("*").alias("flights"),
        total("passengers").alias("passengers"),
        total("minutes").alias("minutes"),
    )
    expected_days = (
        (week, len(to_weeks.into([week]).mapped))
        for week in to_weeks.reached_from(to_weeks.mapped)
    )
    return (
        route(daily_totals, to_weeks, on_unmapped="drop")
        .groupBy("site_id", KEY)
        .agg(
            F.sum("flights").alias("flights"),
            F.sum("passengers").alias("passenger_total"),
            F.sum("minutes").alias("minute_total"),
            count(UPSTREAM_KEY).alias("days_present"),
        )
        .join(
            create_lookup_table(
                flights.sparkSession, expected_days, f"{KEY} string, days_due int"
            ),
            KEY,
        )
        .withColumn("is_complete", col("days_present") == col("days_due"))
        .drop("days_due")
    )


@entry_point
def roll_up_flights(workspace: Workspace) -> DataFrame:
    """Write daily flight records partitioned by day, quarantining malformed lines, then write their weekly totals."""
    daily = workspace.partitioned("clean_flights", keys_of="daily_flights")
    daily.replace(
        _read_resolved_lines(workspace, _load_daily_files(workspace)),
        [*daily.keys, None],
    )
    weekly = workspace.partitioned("weekly_flights")
    entries = workspace.declarations.entries_between("clean_flights", "weekly_flights")
    weekly.rebuild(
        compute_weekly_totals(
            daily.load(),
            KeyMapping.between(daily.keys, weekly.keys, entries).first_only(),
        )
    )
    return weekly.load()


def landed_files_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return weekly flight totals for each site, flagging weeks with missing days."""
    weekly_totals = roll_up_flights(Workspace.scratch(spark, data_dir))
    measures = [
        "flights",
        "passenger_total",
        "minute_total",
        "days_present",
        "is_complete",
    ]
    return weekly_totals.select("site_id", col(KEY).alias("week_key"), *measures)
