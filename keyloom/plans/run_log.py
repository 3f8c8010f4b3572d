"""An append-only log of launches, step outcomes and materializations.

Its two tables match the schemas that ``keyloom.monitoring`` reads, so all monitoring reports also work on this log.
"""

import json
import secrets
import threading
from collections import Counter
from collections.abc import Iterable, Mapping, Sequence
from datetime import UTC, datetime, timedelta
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from keyloom.errors import FlowError
from keyloom.sources import storage
from keyloom.sources.tables import LOG_TABLES

EVENT_COLUMNS = (
    LOG_TABLES["run_events"] + ", asset_key string, metadata map<string, string>"
)


def asset_key(env: str, dataset_name: str) -> str:
    """Return the environment-qualified name of a dataset, such as ``prod/guest/checked_reviews``."""
    return "/".join([env, *dataset_name.split(".")])


def serialize_error(error: BaseException, message: str | None = None) -> dict[str, str]:
    """Serialize an exception for an event's ``failure`` field."""
    return {
        "error_class": type(error).__name__,
        "message": str(error) if message is None else message,
    }


def _utc_now() -> datetime:
    return datetime.now(UTC).replace(tzinfo=None)


class RunLog:
    """The run log for one environment, stored as JSON files in a directory. Writes do not trigger Spark jobs."""

    def __init__(
        self, spark: SparkSession, folder: str, env: str = "local", site_id: int = 0
    ):
        self.spark = spark
        self.folder = folder
        self.env = env
        self.site_id = site_id

    def open(
        self,
        job_name: str,
        parameters: Mapping[str, Any] | None = None,
        run_id: int | None = None,
        *,
        scheduled_for: datetime | None = None,
        parent_run_id: int | None = None,
    ) -> "Run":
        """Start a new run, or resume the existing run with ``run_id``.

        Resuming requires the original job name and parameters, since the run's outputs depend on them. Pass the
        schedule tick as ``scheduled_for`` or the original run as ``parent_run_id`` for missed-day and rerun reports.
        """
        run_id = secrets.randbits(63) if run_id is None else run_id
        launch_config = {
            "job_name": job_name,
            "run_config": json.dumps(parameters or {}, sort_keys=True, default=str),
        }
        if run_json := storage.read_text(
            self.spark, f"{self.folder}/runs/{run_id}.json"
        ):
            original_config = {
                name: json.loads(run_json)[name] for name in launch_config
            }
            if original_config != launch_config:
                raise FlowError(
                    f"run {run_id} began as {original_config} and cannot go on as {launch_config}"
                )
        else:
            identifiers = {"run_id": run_id, "site_id": self.site_id, "env": self.env}
            trigger = {
                "launched_by": (
                    "rerun"
                    if parent_run_id is not None
                    else "schedule" if scheduled_for else "manual"
                ),
                "parent_run_id": parent_run_id,
                "scheduled_for": scheduled_for and scheduled_for.isoformat(),
                "created_at": _utc_now().isoformat(),
            }
            storage.append_records(
                self.spark,
                f"{self.folder}/runs",
                str(run_id),
                [identifiers | launch_config | trigger],
            )
        return Run(self, run_id, parameters or {})

    def runs(self) -> DataFrame:
        """Return one row per run."""
        return self._table("runs", LOG_TABLES["job_runs"])

    def events(self) -> DataFrame:
        """Return one row per event across all runs."""
        return self._table("events", EVENT_COLUMNS)

    def materializations(self) -> DataFrame:
        """Return one materialization event per output, partition key and run, including signals."""
        return self.events().filter(col("event_type") == "materialized")

    def _table(self, name: str, schema: str) -> DataFrame:
        path = f"{self.folder}/{name}"
        paths = [path] if storage.exists(self.spark, path) else []
        return (
            self.spark.read.schema(schema)
            .option("recursiveFileLookup", True)
            .json(paths)
        )


class Run:
    """A run that may span multiple launches. Its ``gates`` and completed steps are restored by replaying the log."""

    def __init__(self, log: RunLog, run_id: int, parameters: Mapping[str, Any]):
        self.log = log
        self.run_id = run_id
        self.parameters = parameters
        self.gates: dict[str, tuple[str, Sequence[str | None]]] = {}
        self._folder = f"{log.folder}/events/{run_id}"
        self._lock = threading.Lock()
        self._clock = datetime.min
        self._finished: set[tuple[str, str | None]] = set()
        self._attempts: Counter[tuple[str, str | None]] = Counter()
        for event in storage.read_records(log.spark, self._folder):
            self._note(event)
            self._clock = datetime.fromisoformat(event["event_at"])

    def has_finished(self, step_name: str, key: str | None = None) -> bool:
        """Return whether a step has succeeded for ``key``, or as a whole if ``key`` is ``None``."""
        return (step_name, key) in self._finished

    def record(self, events: Iterable[Mapping[str, Any]]) -> None:
        """Atomically append events, each a mapping with ``event_type`` and any other columns."""
        with self._lock:
            if records := [self._completed(event) for event in events]:
                storage.append_records(
                    self.log.spark,
                    self._folder,
                    f"{self._clock:%Y%m%dT%H%M%S%f}",
                    records,
                )
            for record in records:
                self._note(record)

    def _note(self, event: Mapping[str, Any]) -> None:
        task = event.get("step_name"), event.get("upstream_key")
        self.gates.update(event.get("gates", {}))
        if event["event_type"] == "step_start":
            self._attempts[task] += 1
        elif event["event_type"] == "step_success":
            self._finished.add(task)
        elif event["event_type"] == "step_reset":
            self._finished.discard(task)

    def _completed(self, event: Mapping[str, Any]) -> dict[str, Any]:
        # Keep timestamps strictly increasing within a run so that they fully determine event order.
        self._clock = max(_utc_now(), self._clock + timedelta(microseconds=1))
        timestamp = self._clock.isoformat()
        record = {
            "event_id": secrets.randbits(63),
            "run_id": self.run_id,
            "site_id": self.log.site_id,
        }
        record |= {"event_at": timestamp, "logged_at": timestamp, **event}
        if "step_name" in event:
            attempts = self._attempts[event["step_name"], event.get("upstream_key")]
            record["attempt"] = attempts + (event["event_type"] == "step_start")
        if "dataset_name" in event:
            record["asset_key"] = asset_key(self.log.env, event["dataset_name"])
        return record
