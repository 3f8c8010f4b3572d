"""Run log query helpers shared by the monitoring reports."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, when


def is_event_type(*event_types: str) -> Column:
    """Return whether an event has one of the given types."""
    return col("event_type").isin(*event_types)


def first_event_time(event_type: str) -> Column:
    """Return an aggregate for the earliest timestamp of the given event type."""
    return F.min(when(is_event_type(event_type), col("event_at")))


def filter_step_events(events: DataFrame, *event_types: str) -> DataFrame:
    """Return events of the given types with a non-null ``step_name``."""
    return events.filter(is_event_type(*event_types) & col("step_name").isNotNull())


def materializations(events: DataFrame) -> DataFrame:
    """Return ``materialized`` events with a non-null ``dataset_name``."""
    return events.filter(
        is_event_type("materialized") & col("dataset_name").isNotNull()
    )


def with_success(runs: DataFrame, events: DataFrame) -> DataFrame:
    """Add a ``succeeded`` flag indicating whether each run has a ``run_success`` event."""
    successes = (
        events.filter(is_event_type("run_success"))
        .select("run_id")
        .distinct()
        .withColumn("succeeded", lit(True))
    )
    return runs.join(successes, "run_id", "left").fillna({"succeeded": False})
