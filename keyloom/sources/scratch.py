"""Working space in the shared folder that the cluster names in ``spark.checkpoint.dir``."""

import tempfile
import uuid
from typing import Any, Self

from pyspark.sql import Column, DataFrame, Observation, SparkSession

from keyloom.errors import DeclarationError
from keyloom.sources import storage


def _get_scratch_root(spark: SparkSession) -> str:
    sc = spark.sparkContext
    root = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if root:
        return root.rstrip("/")
    if sc.master != "local" and not sc.master.startswith("local["):
        raise DeclarationError(
            "set spark.checkpoint.dir to a folder that all executors share"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="keyloom-"))
    return sc.getCheckpointDir()


class ScratchFolder:
    """A temporary folder shared by all executors, under the checkpoint folder or hidden ``within`` a dataset folder.

    It is deleted when the ``with`` block exits successfully, or otherwise when the application ends.
    """

    def __init__(self, spark: SparkSession, label: str, within: str | None = None):
        name = f"keyloom-{label}-{uuid.uuid4().hex}"
        self.path = (
            f"{_get_scratch_root(spark)}/{name}"
            if within is None
            else f"{within}/_{name}"
        )
        self._file_system, self._location = storage.locate(spark, self.path)
        self._file_system.mkdirs(self._location)
        self._file_system.deleteOnExit(self._location)

    def __enter__(self) -> Self:
        return self

    def __exit__(self, exc_type: type | None, *_: object) -> None:
        if exc_type is None:
            self._file_system.delete(self._location, True)

    def outlast_a_failure(self) -> None:
        """Cancel delete-on-exit so that the next run can use the folder for recovery if the ``with`` block fails."""
        self._file_system.cancelDeleteOnExit(self._location)

    def keep(
        self, rows: DataFrame, **metrics: Column
    ) -> tuple[DataFrame, dict[str, Any]]:
        """Checkpoint ``rows`` to Parquet and return the reloaded DataFrame and the ``metrics`` observed while writing.

        This truncates the lineage in a way that survives executor loss, and gives Spark accurate size statistics.
        """
        path = f"{self.path}/{uuid.uuid4().hex}"
        observation = Observation()
        metric_cols = [metric.alias(name) for name, metric in metrics.items()]
        (
            rows.observe(observation, *metric_cols) if metric_cols else rows
        ).write.parquet(path)
        return rows.sparkSession.read.schema(rows.schema).parquet(path), (
            observation.get if metric_cols else {}
        )


def materialize(rows: DataFrame) -> DataFrame:
    """Materialize ``rows`` to temporary storage for reuse until the application ends."""
    return ScratchFolder(rows.sparkSession, "table").keep(rows)[0]
