"""Streaming sensors that monitor the run log and maintain tables of failure alerts and gate releases."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import bitwise_not, coalesce, col, concat_ws, lit, struct

from keyloom.functions.keys import KEY, month_key
from keyloom.functions.measures import earliest_first_order
from keyloom.layouts.changes import ChangeTable
from keyloom.monitoring import gates as gating
from keyloom.monitoring.events import is_event_type
from keyloom.operators.per_key import keyed
from keyloom.operators.versions import keep_latest
from keyloom.plans.declarations import Gate
from keyloom.plans.threads import run_concurrently
from keyloom.sources.scratch import ScratchFolder
from keyloom.streaming.landing import LandingZone


def raise_failure_alerts(log: LandingZone, runs: DataFrame, path: str) -> ChangeTable:
    """Upsert one alert per failed run in ``runs``, partitioned by launch month.

    If an earlier failure of the same run arrives late, the existing alert is updated rather than duplicated.
    """
    precedence = struct(
        earliest_first_order("failed_at").alias("time"),
        bitwise_not("event_id").alias("event"),
    )
    alert_text = concat_ws(
        ": ",
        *(
            coalesce(f"failure.{field}", lit("None"))
            for field in ("error_class", "message")
        ),
    )
    alerts = ChangeTable(log.spark, path, ["run_id", KEY], precedence)

    def upsert_batch(failures: DataFrame, _: int) -> None:
        run_details = runs.select(
            "run_id", "site_id", "env", "job_name", month_key("created_at").alias(KEY)
        )
        alerts.merge(
            keep_latest(failures, ["run_id"], precedence).join(run_details, "run_id")
        )

    failure_stream = log.stream().filter(is_event_type("run_failure"))
    columns = [
        "run_id",
        "event_id",
        col("event_at").alias("failed_at"),
        alert_text.alias("alert_text"),
    ]
    log.catch_up(failure_stream.select(columns), upsert_batch)
    return alerts


def release_gates(log: LandingZone, gates: Sequence[Gate], path: str) -> ChangeTable:
    """Upsert one release per run and gate once all keys have signalled, partitioned by the month the gate opened.

    The first signal per key is also persisted, so partially signalled gates survive restarts. Each batch recomputes
    the counts for the runs and gates it contains; a late signal can only move a release's timestamps earlier.
    """
    precedence = struct(
        earliest_first_order("opened_at").alias("opened"),
        earliest_first_order("first_signal_at").alias("first"),
    )
    releases = ChangeTable(log.spark, path, gating.RUN_GATE_KEYS, precedence)
    signal_table = ChangeTable(
        log.spark, f"{path}/signals", gating.RUN_GATE_KEYS, "batch_id"
    )

    def upsert_batch(signals: DataFrame, batch_id: int) -> None:
        with ScratchFolder(log.spark, "signals") as scratch:
            first_signals, _ = scratch.keep(gating.get_first_signals(signals))
            if signal_table.is_stored():
                first_signals, _ = scratch.keep(
                    gating.get_first_signals(
                        first_signals.union(
                            signal_table.versions_of(first_signals).select(
                                first_signals.columns
                            )
                        )
                    )
                )
            open_gates = gating.summarise_gate_signals(first_signals, gates).filter(
                "is_open"
            )
            columns = [
                *gating.RUN_GATE_KEYS,
                col("received").alias("key_count"),
                "first_signal_at",
                "opened_at",
            ]
            merge_tasks = [
                lambda: signal_table.merge(
                    keyed(first_signals, "gate_name").withColumn(
                        "batch_id", lit(batch_id).cast("long")
                    )
                ),
                lambda: releases.merge(
                    keyed(open_gates.select(columns), month_key("opened_at"))
                ),
            ]
            run_concurrently(log.spark, merge_tasks)

    log.catch_up(gating.signals(log.stream(), gates), upsert_batch)
    return releases
