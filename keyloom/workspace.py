"""Access to a job's input tables and output datasets."""

from collections.abc import Callable, Mapping, Sequence
from typing import Any, Self, TypeVar

from pyspark.sql import Column, DataFrame, SparkSession

from keyloom.layouts.changes import ChangeDataset, Upkeep
from keyloom.layouts.versions import VersionedDataset
from keyloom.operators.per_key import keyed
from keyloom.plans.catalog import Catalog
from keyloom.plans.declarations import ConfigTables
from keyloom.plans.flow import Flow
from keyloom.plans.run_log import RunLog
from keyloom.plans.runner import run_flow
from keyloom.sources.datasets import DocumentDataset, FileDataset
from keyloom.sources.keyed_table import KeyedTable
from keyloom.sources.partitioned import PartitionedDataset
from keyloom.sources.scratch import ScratchFolder
from keyloom.sources.tables import SCHEMAS

Job = TypeVar("Job", bound=Callable)


def entry_point(job: Job) -> Job:
    """Mark a function that takes a workspace and additional options as a CLI entry point."""
    job.is_entry_point = True
    return job


class InputTables:
    """Reader for the input tables, each stored at ``<data_dir>/<name>.parquet``."""

    def __init__(self, spark: SparkSession, data_dir: str):
        self.spark = spark
        self.data_dir = data_dir
        self.declarations = ConfigTables(spark, data_dir)
        self._sources: dict[str, FileDataset] = {}

    def source(self, name: str) -> FileDataset:
        """Return an input table as a dataset with its declared schema."""
        if name not in self._sources:
            self._sources[name] = FileDataset(
                self.spark, f"{self.data_dir}/{name}.parquet", SCHEMAS[name]
            )
        return self._sources[name]

    def table(self, name: str) -> DataFrame:
        """Load an input table as a DataFrame."""
        return self.source(name).load()

    def keyed_table(self, name: str, key: Column | str, dataset: str) -> DataFrame:
        """Load an input table with ``key`` as its partition key, filtered to the keys declared for ``dataset``."""
        return keyed(self.table(name), key, self.declarations.keys(dataset))


class Workspace(InputTables):
    """The input tables, plus one environment's outputs and run log under ``<output_dir>/<env>``."""

    def __init__(
        self, spark: SparkSession, data_dir: str, output_dir: str, env: str = "local"
    ):
        super().__init__(spark, data_dir)
        self.output_dir = output_dir
        self.env = env
        self.root = f"{output_dir}/{env}"
        self.log = RunLog(spark, self.path("run_log"), env)
        self._changing: dict[tuple, ChangeDataset] = {}

    @classmethod
    def scratch(cls, spark: SparkSession, data_dir: str, env: str = "local") -> Self:
        """Create a workspace that writes to a new shared scratch folder, kept for the application's lifetime."""
        return cls(spark, data_dir, ScratchFolder(spark, "workspace").path, env)

    def path(self, name: str) -> str:
        """Return an output's folder path, mapping dot-separated namespaces to subfolders."""
        return "/".join([self.root, *name.split(".")])

    def file(self, name: str, **options: Any) -> FileDataset:
        """Return the dataset for an output table."""
        return FileDataset(self.spark, self.path(name), **options)

    def document(self, name: str) -> DocumentDataset:
        """Return the dataset for an output document."""
        return DocumentDataset(self.spark, self.path(name))

    def partitioned(
        self, name: str, keys_of: str | None = None, **options: Any
    ) -> PartitionedDataset:
        """Return an output dataset partitioned by its declared keys, or by those of the ``keys_of`` dataset."""
        return PartitionedDataset(
            self.spark,
            self.path(name),
            self.declarations.keys(keys_of or name),
            **options,
        )

    def versioned(
        self, name: str, keys_of: str | None = None, **options: Any
    ) -> VersionedDataset:
        """Like ``partitioned``, but each save is published atomically as a new version."""
        return VersionedDataset(
            self.spark,
            self.path(name),
            self.declarations.keys(keys_of or name),
            **options,
        )

    def changing(
        self,
        name: str,
        ids: Sequence[str],
        version: str | None = None,
        keys_of: str | None = None,
        upkeep: Upkeep = Upkeep(),
    ) -> ChangeDataset:
        """Like ``partitioned``, but for small-batch upserts that keep the highest ``version`` per id."""
        if (
            cache_key := (name, tuple(ids), version, keys_of, upkeep)
        ) not in self._changing:
            keys = self.declarations.keys(keys_of or name)
            self._changing[cache_key] = ChangeDataset(
                self.spark, self.path(name), keys, ids, version, upkeep
            )
        return self._changing[cache_key]

    def open_keyed(self, name: str, **options: Any) -> KeyedTable:
        """Return an output table that is dynamically partitioned by the keys in its rows."""
        return KeyedTable(self.spark, self.path(name), **options)

    def launch(
        self,
        job_name: str,
        flow: Flow,
        catalog: Catalog,
        parameters: Mapping[str, Any] | None = None,
        run_id: int | None = None,
        **options: Any,
    ) -> Catalog:
        """Run a flow and record it in the run log. Pass the ``run_id`` of an interrupted run to resume it."""
        return run_flow(
            flow, catalog, self.log.open(job_name, parameters, run_id), **options
        )
