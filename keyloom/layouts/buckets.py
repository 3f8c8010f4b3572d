"""Tables bucketed by their join key at write time, so that later joins need no shuffle.

Rows are hashed into buckets, and a join reads the same bucket of both tables in one task. A hot key (one with a large
share of the rows) would skew its bucket and make that task dominate the job. Hot-key rows are therefore stored
separately, unbucketed, and joined in place to the other table's few matching rows.
"""

import json
import uuid
from collections.abc import Callable, Collection, Iterator
from contextlib import contextmanager
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, lit
from pyspark.sql.types import DateType, IntegralType, StringType, StructType

from keyloom.errors import DeclarationError, ParameterError, SchemaError
from keyloom.layouts.folders import scan
from keyloom.operators.joins import find_hot_keys
from keyloom.sources import storage
from keyloom.sources.datasets import DocumentDataset, column_types
from keyloom.sources.keyed_table import folder_name
from keyloom.sources.scratch import ScratchFolder, materialize

HOT_KEY_ROW_THRESHOLD = 5_000_000

_APART = "_apart"
_NOTE = "_batch.json"
_FIRST = "~first"


class _BucketedData(NamedTuple):
    """A table's bucket spec, bucketed rows (``arranged``), hot-key rows (``apart``) and hot keys as strings."""

    on: str
    buckets: int
    arranged: DataFrame
    apart: DataFrame
    hot: set[str | None]


def _is_in(df: DataFrame, column: str, values: Collection[str | None]) -> Column:
    """Build an IN predicate on ``column`` that is false for nulls and allows bucket pruning when used as a filter."""
    typed_literals = [
        lit(value).cast(df.schema[column].dataType)
        for value in values
        if value is not None
    ]
    return col(column).isNotNull() & col(column).isin(typed_literals)


@contextmanager
def _temporary_table_name(spark: SparkSession) -> Iterator[str]:
    """Yield a unique table name and drop the table on exit.

    Spark only supports bucketing through its catalog. Dropping an external table leaves its files in place.
    """
    name = f"keyloom_{uuid.uuid4().hex}"
    try:
        yield name
    finally:
        spark.sql(f"DROP TABLE IF EXISTS {name}")


class BucketedTable:
    """A table bucketed for joins. All metadata is stored in its directory, so any later session can read it.

    A key becomes hot once its share of a batch, extrapolated to the whole table, reaches ``hot_rows`` rows.
    """

    def __init__(
        self, spark: SparkSession, path: str, hot_rows: int = HOT_KEY_ROW_THRESHOLD
    ):
        self.spark = spark
        self.path = storage.qualify_path(spark, path)
        self.hot_rows = hot_rows
        self._layout = DocumentDataset(spark, f"{self.path}/layout")

    def exists(self) -> bool:
        """Return whether the table has been saved."""
        return self._layout.exists()

    def load(self) -> DataFrame:
        """Return all rows, including hot-key rows."""
        data = self._stored()
        return data.arranged.union(data.apart) if data.hot else data.arranged

    def save(self, df: DataFrame, on: str, buckets: int) -> None:
        """Overwrite the table with ``df``, bucketed by ``on``. Tables to be joined need the same bucket count."""
        if on not in df.columns or not isinstance(
            df.schema[on].dataType, IntegralType | StringType | DateType
        ):
            raise SchemaError(
                f"rows for {self.path} need a column {on} of integers, text or dates"
            )
        layout = {
            "on": on,
            "buckets": buckets,
            "schema": df.schema.jsonValue(),
            "folder": uuid.uuid4().hex,
        }
        self._add_batch(layout, df, _FIRST)
        self._layout.save(layout)

    def append(self, df: DataFrame, batch_name: str) -> None:
        """Atomically append a batch using the table's bucket spec. Repeating a ``batch_name`` is a no-op."""
        layout = self._layout.load()
        if dict(df.dtypes) != (
            expected_types := column_types(StructType.fromJson(layout["schema"]))
        ):
            raise SchemaError(
                f"the rows of {self.path} have the columns {expected_types}"
            )
        self._add_batch(layout, df, f"batch-{folder_name(batch_name)}")

    def rearrange(self, buckets: int | None = None) -> None:
        """Compact all batches into one sorted file per bucket, optionally changing the bucket count.

        Hot keys are recomputed over the whole table: all rows of a hot key are stored separately, and keys that are
        no longer hot return to their buckets. Readers switch to the new layout atomically, and re-appending a
        compacted batch is still a no-op. Does nothing if the table is already compacted with this bucket count.
        """
        if buckets is not None and buckets < 1:
            raise ParameterError(f"a table cannot have {buckets} buckets")
        version = self._layout.versions()
        current = self._layout.load(version)
        appended = sorted(self._batches(current).keys() - {_FIRST})
        if appended or buckets not in (None, current["buckets"]):
            compacted = [*current.get("packed", ()), *appended]
            layout = current | {
                "buckets": buckets or current["buckets"],
                "folder": uuid.uuid4().hex,
                "packed": compacted,
            }
            # Read as plain Parquet: with a bucketed table, Spark would optimize away the shuffle, then scan by file.
            parquet_df = scan(
                self.spark,
                self._root(current),
                [_FIRST, *appended],
                StructType.fromJson(current["schema"]),
            )
            self._add_batch(layout, parquet_df.union(self._stored().apart), _FIRST)
            self._layout.save(layout, after=version)

    def unused_folders(self) -> list[str]:
        """List directories from old layouts and aborted writes. Delete them only when the table is not in use."""
        folders = (
            f"{self.path}/rows/{name}"
            for name in storage.list_names(self.spark, f"{self.path}/rows")
        )
        return sorted(set(folders) - {self._root(self._layout.load())})

    def _root(self, layout: dict) -> str:
        return f"{self.path}/rows/{layout['folder']}"

    def _batches(self, layout: dict) -> dict[str, dict]:
        root = self._root(layout)
        batch_names = storage.list_names(self.spark, root)
        return {
            name: json.loads(storage.read_text(self.spark, f"{root}/{name}/{_NOTE}"))
            for name in batch_names
        }

    def _add_batch(self, layout: dict, df: DataFrame, batch_name: str) -> None:
        on = layout["on"]
        buckets = layout["buckets"]
        batches = self._batches(layout)
        if batch_name in batches or batch_name in layout.get("packed", ()):
            return
        batch_rows = df.count()
        hot_keys = {key for batch in batches.values() for key in batch["hot"]}
        if (
            total_rows := batch_rows + sum(batch["rows"] for batch in batches.values())
        ) > self.hot_rows:
            hot_keys |= find_hot_keys(
                df.select(col(on).cast("string")),
                on,
                self.hot_rows * batch_rows / total_rows,
            ).keys()
        is_hot = _is_in(df, on, hot_keys) | (col(on).isNull() & lit(None in hot_keys))

        with ScratchFolder(
            self.spark, "batch", within=self.path
        ) as scratch, _temporary_table_name(self.spark) as table:
            staging_dir = f"{scratch.path}/batch"
            # repartition uses the same hash as bucketBy, so each bucket gets one task and one file.
            bucketed_df = df.filter(~is_hot).repartition(buckets, on)
            bucketed_df.write.format("parquet").bucketBy(buckets, on).sortBy(
                on
            ).saveAsTable(table, path=staging_dir)
            if hot_keys:
                df.filter(is_hot).write.parquet(f"{staging_dir}/{_APART}/rows")
            storage.write_text(
                self.spark,
                f"{staging_dir}/{_NOTE}",
                json.dumps({"rows": batch_rows, "hot": list(hot_keys)}),
            )
            storage.move(self.spark, staging_dir, f"{self._root(layout)}/{batch_name}")

    def _stored(self) -> _BucketedData:
        layout = self._layout.load()
        on = layout["on"]
        buckets = layout["buckets"]
        schema = StructType.fromJson(layout["schema"]).toNullable()
        location = self._root(layout).replace("\\", "\\\\").replace("'", "\\'")
        with _temporary_table_name(self.spark) as table:
            self.spark.sql(
                f"""
                CREATE TABLE {table} ({schema.toDDL()}) USING parquet OPTIONS (recursiveFileLookup true)
                CLUSTERED BY (`{on}`) SORTED BY (`{on}`) INTO {buckets} BUCKETS LOCATION '{location}'"""
            )
            bucketed_df = self.spark.table(table)
        batch_hot_keys = {
            name: batch["hot"]
            for name, batch in self._batches(layout).items()
            if batch["hot"]
        }
        hot_df = scan(
            self.spark,
            self._root(layout),
            (f"{name}/{_APART}/rows" for name in batch_hot_keys),
            schema,
        )
        return _BucketedData(
            on,
            buckets,
            bucketed_df,
            hot_df,
            {key for keys in batch_hot_keys.values() for key in keys},
        )

    def match(
        self,
        other: "BucketedTable",
        transform: Callable[[DataFrame], DataFrame] = lambda df: df,
    ) -> DataFrame:
        """Left join this table to ``other``, the many side of the join, without shuffling either table.

        ``transform`` can aggregate the result by the join key, which also needs no shuffle. It is applied to hot-key
        rows separately, so it must process each key independently.
        """
        left, right = self._stored(), other._stored()
        bucket_specs = [
            (side.on, side.buckets, side.arranged.schema[side.on].dataType)
            for side in (left, right)
        ]
        if bucket_specs[0] != bucket_specs[1]:
            raise DeclarationError(
                f"{self.path} and {other.path} are arranged differently: {bucket_specs}"
            )
        on, hot_keys = left.on, left.hot | right.hot
        is_hot = _is_in(left.arranged, on, hot_keys)
        # Force a sort-merge join. Otherwise Spark would broadcast a currently small table and lose the bucketing.
        non_hot_df = transform(
            left.arranged.filter(~is_hot)
            .hint("merge")
            .join(right.arranged.filter(~is_hot), on, "left")
        )
        if not hot_keys:
            return non_hot_df
        left_hot_df, right_hot_df = (
            side.arranged.filter(is_hot).union(side.apart) for side in (left, right)
        )
        # Keys that are hot in ``other`` always have matches, so an inner join is safe if this table has no hot keys.
        # Materializing ``left_hot_df`` lets Spark measure its size and broadcast it if it is small.
        return non_hot_df.unionByName(
            transform(
                materialize(left_hot_df).join(
                    right_hot_df, on, "left" if left.hot else "inner"
                )
            )
        )
