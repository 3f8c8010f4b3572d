"""Unpartitioned datasets: tables, JSON documents, in-memory values and signals."""

import json
from bisect import bisect_left
from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from functools import cached_property
from itertools import count
from typing import Any, Protocol

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from keyloom.errors import ConcurrentWriteError, MissingDatasetError, SchemaError
from keyloom.sources import storage
from keyloom.sources.formats import PARQUET, FileFormat
from keyloom.sources.lookups import create_small_table
from keyloom.sources.scratch import ScratchFolder


class Dataset(Protocol):
    """The dataset interface a flow requires. Any object with these methods can be registered in a catalog."""

    def load(self) -> Any:
        """Return the most recently saved value."""

    def save(self, value: Any) -> Any:
        """Overwrite the stored value."""

    def exists(self) -> bool:
        """Return whether there is a value to load."""


def column_types(schema: StructType) -> dict[str, str]:
    """Map column names to types, for comparing schemas regardless of column order and nullability."""
    return {field.name: field.dataType.simpleString() for field in schema}


class StoredTable:
    """A directory of data files whose schema is either declared or recorded by the last save."""

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: StructType | str | None = None,
        file_format: FileFormat = PARQUET,
    ):
        self.spark = spark
        self.path = path.rstrip("/")
        self.file_format = file_format
        self._declared_schema = (
            StructType.fromDDL(schema) if isinstance(schema, str) else schema
        )

    def _recorded_schema(self) -> StructType | None:
        schema_json = storage.read_text(self.spark, f"{self.path}/_schema.json")
        return StructType.fromJson(json.loads(schema_json)) if schema_json else None

    def _record_schema(self, schema: StructType) -> None:
        storage.write_text(self.spark, f"{self.path}/_schema.json", schema.json())

    def _conform(self, df: DataFrame) -> DataFrame:
        if not isinstance(df, DataFrame):
            raise TypeError(f"{self.path} takes a DataFrame, not {type(df).__name__}")
        if self._declared_schema is None:
            return df
        if missing_cols := column_types(self._declared_schema).items() - set(df.dtypes):
            raise SchemaError(
                f"rows for {self.path} lack the declared columns {sorted(map(':'.join, missing_cols))}"
            )
        return df.select(self._declared_schema.names)

    @contextmanager
    def _computed_first(self, df: DataFrame) -> Iterator[DataFrame]:
        """Yield a DataFrame for overwriting the whole table, staging it first if the table already has data.

        Spark clears the target before computing the new rows. Staging them in a scratch directory keeps the table
        intact if the computation fails, and lets ``df`` read from the table it overwrites.
        """
        if not storage.has_data(self.spark, self.path):
            yield df
            return
        with ScratchFolder(self.spark, "save") as scratch:
            self.file_format.writer(df).save(f"{scratch.path}/rows")
            yield self.file_format.reader(self.spark, df.schema).load(
                f"{scratch.path}/rows"
            )


class FileDataset(StoredTable):
    """An unpartitioned table that is always read and overwritten in full."""

    def exists(self) -> bool:
        """Return whether the table has any data files."""
        return storage.has_data(self.spark, self.path)

    def load(self) -> DataFrame:
        """Load the table. Raise if the files lack a declared column, which Spark would otherwise fill with nulls."""
        if not self.exists():
            raise MissingDatasetError(f"no table is stored at {self.path}")
        recorded_schema = (
            None if storage.is_file(self.spark, self.path) else self._recorded_schema()
        )
        actual_schema = recorded_schema or self._schema_of_files
        schema = self._declared_schema or actual_schema
        if missing_cols := [
            name for name in schema.names if name not in actual_schema.names
        ]:
            raise SchemaError(f"{self.path} lacks the declared columns {missing_cols}")
        return self.file_format.reader(self.spark, schema).load(self.path)

    @cached_property
    def _schema_of_files(self) -> StructType:
        return self.file_format.reader(self.spark, None).load(self.path).schema

    def save(self, df: DataFrame) -> int:
        """Overwrite the table once ``df`` is fully computed, and return the row count."""
        df, observation = self._conform(df), Observation()
        with self._computed_first(df) as staged_df:
            observed_df = staged_df.observe(observation, F.count("*").alias("rows"))
            self.file_format.writer(observed_df).mode("overwrite").save(self.path)
        self._record_schema(df.schema)
        return observation.get["rows"]


class ObservedDataset:
    """A ``table`` whose ``measures`` are computed during the write, so that reports do not have to rescan it.

    Measures are named aggregates with JSON-serializable values. They are stored in a sidecar file, which is removed
    when the table is overwritten.
    """

    def __init__(self, table: FileDataset, measures: Sequence[Column]):
        self.table, self.measures = table, measures
        self._record = f"{table.path}/_measures.json"

    def exists(self) -> bool:
        """Return whether the table has any data files."""
        return self.table.exists()

    def load(self) -> DataFrame:
        """Load the underlying table."""
        return self.table.load()

    def save(self, df: DataFrame) -> int:
        """Overwrite the table and its measures, and return the row count."""
        observation = Observation()
        schema = df.agg(*self.measures).schema
        row_count = self.table.save(df.observe(observation, *self.measures))
        record = {
            "columns": schema.toDDL(),
            "values": [observation.get[name] for name in schema.names],
        }
        storage.write_text(self.table.spark, self._record, json.dumps(record))
        return row_count

    def measured(self) -> DataFrame:
        """Return the stored measures as a single-row DataFrame, without reading any data files."""
        if not (measures_json := storage.read_text(self.table.spark, self._record)):
            raise MissingDatasetError(f"no measures are stored at {self.table.path}")
        record = json.loads(measures_json)
        return create_small_table(
            self.table.spark, [record["values"]], record["columns"]
        )


class DocumentDataset:
    """A small JSON value, such as model coefficients. Every save adds a version; loads default to the latest."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path

    def versions(self) -> int:
        """Return the number of saved versions, using binary search to avoid a directory listing."""

        def is_missing(version: int) -> bool:
            return not storage.exists(self.spark, f"{self.path}/{version:06d}.json")

        upper_bound = next(
            1 << exponent for exponent in count() if is_missing(1 << exponent)
        )
        return (
            bisect_left(range(upper_bound), True, upper_bound // 2 + 1, key=is_missing)
            - 1
        )

    def exists(self) -> bool:
        """Return whether any version has been saved."""
        return self.versions() > 0

    def load(self, version: int | None = None) -> Any:
        """Load the given 1-based version, or the latest by default."""
        text = storage.read_text(
            self.spark, f"{self.path}/{version or self.versions():06d}.json"
        )
        if not text:
            raise MissingDatasetError(f"no such document is stored at {self.path}")
        return json.loads(text)

    def save(self, value: Any, *, after: int | None = None) -> None:
        """Atomically add a version. Raise ``ConcurrentWriteError`` if ``after`` is given and no longer the latest."""
        version = 1 + (self.versions() if after is None else after)
        try:
            storage.append_records(self.spark, self.path, f"{version:06d}", [value])
        except FileExistsError:
            raise ConcurrentWriteError(
                f"another writer has saved version {version} of {self.path}"
            ) from None


class MemoryDataset:
    """An in-memory value passed between steps without being written to storage."""

    def __init__(self, value: Any = None):
        self._value = value

    def exists(self) -> bool:
        """Return whether a value has been set."""
        return self._value is not None

    def load(self) -> Any:
        """Return the value, or raise ``MissingDatasetError`` if none has been set."""
        if self._value is None:
            raise MissingDatasetError("no step has made this in-memory dataset")
        return self._value

    def save(self, value: Any) -> None:
        """Store ``value`` in memory."""
        self._value = value


class Signal:
    """An ordering dependency with no data. A step with it as an input waits for the step with it as an output."""

    def exists(self) -> bool:
        """Always return ``True``, so that the downstream step can also run on its own."""
        return True

    def load(self) -> None:
        """Return ``None``; a signal has no data."""

    def save(self, value: Any) -> None:
        """Do nothing; a signal has no data."""
