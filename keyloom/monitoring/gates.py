"""Monitor gates: barriers that open once every key of a fanned-out step has signalled."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array_except, col, collect_list, size, when

from keyloom.monitoring.events import materializations
from keyloom.plans.declarations import Gate
from keyloom.sources.lookups import create_lookup_table

RUN_GATE_KEYS = ["run_id", "gate_name"]


def signals(events: DataFrame, gates: Sequence[Gate]) -> DataFrame:
    """Return the signal events for each gate's expected keys. ``events`` may be a streaming DataFrame."""
    expected_keys = ((gate.name, key) for gate in gates for key in gate.keys)
    join_keys = ["dataset_name", "downstream_key"]
    return (
        materializations(events)
        .join(
            create_lookup_table(
                events.sparkSession,
                expected_keys,
                "dataset_name string, downstream_key string",
            ),
            join_keys,
        )
        .select(
            "run_id",
            col("dataset_name").alias("gate_name"),
            "downstream_key",
            "event_at",
        )
    )


def get_signalling_step_events(events: DataFrame, gates: Sequence[Gate]) -> DataFrame:
    """Return the events of each gate's producer steps."""
    producers = ((step, gate.name) for gate in gates for step in gate.producers)
    producer_lookup = create_lookup_table(
        events.sparkSession, producers, "step_name string, gate_name string"
    )
    return events.join(producer_lookup, "step_name").select(*RUN_GATE_KEYS, "event_at")


def get_first_signals(signal_events: DataFrame) -> DataFrame:
    """Return the earliest signal per run, gate and key."""
    return signal_events.groupBy(*RUN_GATE_KEYS, "downstream_key").agg(
        F.min("event_at").alias("event_at")
    )


def summarise_gate_signals(
    first_signals: DataFrame, gates: Sequence[Gate]
) -> DataFrame:
    """Return the received key count, missing keys and opening time per run and gate.

    The input has one row per key, so the collected list is bounded by the gate's declared keys.
    """
    gate_keys = ((gate.name, gate.keys) for gate in gates)
    expected = create_lookup_table(
        first_signals.sparkSession,
        gate_keys,
        "gate_name string, expected array<string>",
    )
    received = first_signals.groupBy(RUN_GATE_KEYS).agg(
        collect_list("downstream_key").alias("keys"),
        F.min("event_at").alias("first_signal_at"),
        F.max("event_at").alias("last_signal_at"),
    )
    is_open = size("keys") == size("expected")
    return received.join(expected, "gate_name").select(
        *RUN_GATE_KEYS,
        size("keys").cast("bigint").alias("received"),
        array_except("expected", "keys").alias("missing_keys"),
        is_open.alias("is_open"),
        "first_signal_at",
        when(is_open, col("last_signal_at")).alias("opened_at"),
    )


def status(events: DataFrame, gates: Sequence[Gate]) -> DataFrame:
    """Return each gate's status for every run in which one of its producer steps has started."""
    started_gates = (
        get_signalling_step_events(events, gates).select(RUN_GATE_KEYS).distinct()
    )
    return summarise_gate_signals(
        started_gates.join(
            get_first_signals(signals(events, gates)), RUN_GATE_KEYS, "left"
        ),
        gates,
    ).drop("first_signal_at")
