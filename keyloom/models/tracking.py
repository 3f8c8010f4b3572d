"""File-based experiment tracking that needs no server. Runs are stored as JSON files and read as a DataFrame."""

import uuid
from collections import defaultdict
from collections.abc import Mapping
from typing import Any

from pyspark.sql import DataFrame, SparkSession

from keyloom.models.regression import Regressor, Score
from keyloom.models.store import RegressorDataset
from keyloom.plans.flow import Step
from keyloom.plans.hooks import Hooks
from keyloom.sources import storage

TRACKED_RUN_SCHEMA = """
    tracked_run_id string, parent_run_id string, run_name string, status string, parameters map<string, string>,
    metrics map<string, double>, model_version int"""


class Tracker:
    """Stores the tracked runs and registered models of one experiment."""

    def __init__(self, spark: SparkSession, folder: str, experiment: str):
        self.spark = spark
        self.experiment = experiment
        self.folder = f"{folder}/{experiment}"

    def runs(self) -> DataFrame:
        """Return one row per tracked run that has ended."""
        return self.spark.read.schema(TRACKED_RUN_SCHEMA).json(f"{self.folder}/runs")

    def model(self, name: str) -> RegressorDataset:
        """Return the dataset holding a model's registered versions."""
        return RegressorDataset(self.spark, f"{self.folder}/models/{name}")

    def link(self, tracked_run_id: str) -> dict[str, str]:
        """Return the metadata that links a run log entry to a tracked run."""
        path = f"{self.folder}/runs/{tracked_run_id}.json"
        return {
            "experiment": self.experiment,
            "tracked_run_id": tracked_run_id,
            "tracked_run_path": path,
        }

    def add_run(self, record: dict[str, Any]) -> None:
        """Store a tracked run."""
        storage.append_records(
            self.spark, f"{self.folder}/runs", record["tracked_run_id"], [record]
        )


class Tracking(Hooks):
    """Tracks one launch as a parent run, with a nested run for each step namespace.

    Saved regressors are registered under their namespace, saved scores keyed by namespace are logged as
    metrics, and each materialization is linked to its step's tracked run.
    """

    def __init__(self, tracker: Tracker, parameters: Mapping[str, Any]):
        self._tracker = tracker
        self._parameters = {name: str(value) for name, value in parameters.items()}
        self._launch = uuid.uuid4()
        self._facts: dict[str, dict[str, Any]] = defaultdict(dict, {"": {}})

    def before_step(self, step: Step, inputs: Mapping[str, Any]) -> None:
        self._facts.setdefault(step.namespace, {})

    def after_save(self, step: Step, name: str, value: Any) -> None:
        if isinstance(value, Regressor):
            model = self._tracker.model(step.namespace or name)
            model.save(value)
            self._facts[step.namespace]["model_version"] = model.versions()
        elif isinstance(value, Mapping) and all(
            isinstance(score, Score) for score in value.values()
        ):
            for namespace, score in value.items():
                self._facts[namespace]["metrics"] = score._asdict()

    def annotate(self, step: Step) -> Mapping[str, str]:
        return self._tracker.link(self._run_id(step.namespace))

    def after_run(self, run_id: int) -> None:
        self._end("finished")

    def on_run_error(self, run_id: int, error: Exception) -> None:
        self._end("failed")

    def _run_id(self, namespace: str) -> str:
        return uuid.uuid5(self._launch, namespace).hex

    def _end(self, status: str) -> None:
        while self._facts:
            namespace, run_data = self._facts.popitem()
            ids = {
                "tracked_run_id": self._run_id(namespace),
                "parent_run_id": self._run_id("") if namespace else None,
            }
            run_info = {
                "run_name": namespace,
                "status": status,
                "parameters": self._parameters,
            }
            self._tracker.add_run(ids | run_info | run_data)
