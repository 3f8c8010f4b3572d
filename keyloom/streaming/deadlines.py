"""Report gates that are still closed at their deadline, even if they never receive another event.

Timeouts are driven by the latest arrival time in the log. Spark's watermark is not used because it only has
millisecond precision, drops late rows, and would send all events of a run to a single task. Instead, each task
pre-aggregates its events to the earliest one per key.
"""

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_except,
    coalesce,
    col,
    collect_list,
    lit,
    size,
    when,
)

from keyloom.errors import ParameterError
from keyloom.functions.keys import KEY
from keyloom.functions.measures import epoch_micros
from keyloom.monitoring import gates as gating
from keyloom.monitoring.gates import RUN_GATE_KEYS
from keyloom.operators.per_key import keyed
from keyloom.plans.declarations import Gate
from keyloom.sources.lookups import create_lookup_table
from keyloom.sources.scratch import ScratchFolder
from keyloom.streaming.landing import LandingZone
from keyloom.streaming.memory import StreamStateStore

_INPUT_COLUMNS = ["run_id", "event_type", "step_name", "dataset_name", "downstream_key"]


class GateTimeoutMonitor:
    """Report each run and gate that is still missing a signal ``timeout`` after a producing step's first event.

    All timestamps are log arrival times. The state holds one marker row per pending gate and one per key that has
    signalled it. Once the latest arrival time passes a gate's deadline, the gate is finalised as overdue or on time,
    and later events do not change the outcome.
    """

    def __init__(
        self, spark: SparkSession, path: str, gates: Sequence[Gate], timeout: timedelta
    ):
        if timeout < timedelta():
            raise ParameterError(f"a gate cannot wait for {timeout}")
        self.spark = spark
        self.path = path
        self.gates = gates
        self._wait = timeout // timedelta(microseconds=1)
        self._memory = StreamStateStore(spark, path, RUN_GATE_KEYS)

    def load(self) -> DataFrame:
        """Return overdue gates with ``waiting_since``, the on-time ``received`` count and sorted ``silent_keys``."""
        return self._memory.ledger.read(["overdue"]).drop(KEY)

    def watch(self, log: LandingZone) -> None:
        """Process newly landed log events."""
        log.catch_up(
            log.stream().select(*_INPUT_COLUMNS, col("logged_at").alias("event_at")),
            self._add,
        )

    def _add(self, events: DataFrame, batch_id: int) -> None:
        if self._memory.has_had(batch_id):
            return
        with ScratchFolder(self.spark, "gates") as scratch:
            arrival_times = (
                self._memory.last().get("clock"),
                events.agg(epoch_micros(F.max("event_at"))).first()[0],
            )
            latest_arrival = max(
                (ts for ts in arrival_times if ts is not None), default=None
            )
            new_markers = self._memory.unsettled(
                scratch.keep(self._marks(events))[0], scratch
            )
            start_time = when(col("downstream_key").isNull(), col("event_at"))
            waiting_since = F.min(start_time).over(Window.partitionBy(RUN_GATE_KEYS))
            markers, _ = scratch.keep(
                gating.get_first_signals(
                    self._memory.with_state(new_markers)
                ).withColumn("waiting_since", waiting_since)
            )

            deadline = epoch_micros(col("waiting_since")) + self._wait
            is_expired = coalesce(deadline < lit(latest_arrival), lit(False))
            on_time_markers = markers.filter(
                is_expired & (epoch_micros(col("event_at")) <= deadline)
            )
            pending_markers = markers.filter(~is_expired).drop("waiting_since")
            self._memory.advance(
                batch_id,
                self._outcomes(on_time_markers),
                pending_markers,
                clock=latest_arrival,
            )

    def _marks(self, events: DataFrame) -> DataFrame:
        """Return the first signal per gate and key, plus a null-key row for each gate's first producer event."""
        start_events = gating.get_signalling_step_events(events, self.gates).withColumn(
            "downstream_key", lit(None).cast("string")
        )
        return gating.get_first_signals(
            gating.signals(events, self.gates).unionByName(start_events)
        )

    def _outcomes(self, markers: DataFrame) -> DataFrame:
        gate_keys = ((gate.name, gate.keys) for gate in self.gates)
        expected = create_lookup_table(
            self.spark, gate_keys, "gate_name string, expected array<string>"
        )
        received = markers.groupBy(*RUN_GATE_KEYS, "waiting_since").agg(
            collect_list("downstream_key").alias("keys")
        )
        outcomes = received.join(expected, "gate_name").select(
            *RUN_GATE_KEYS,
            "waiting_since",
            size("keys").cast("bigint").alias("received"),
            array_except("expected", "keys").alias("silent_keys"),
        )
        return keyed(
            outcomes, when(size("silent_keys") > 0, "overdue").otherwise("on_time")
        )
