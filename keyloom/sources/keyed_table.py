"""A table stored as one folder per partition key.

Keys are arbitrary strings, but folder names are restricted: file systems limit their length, may be case-insensitive
and may not support Unicode, and Spark reads an empty partition value back as null. The key is therefore stored as a
data column, and keys that are unsafe as folder names are encoded as a readable stem plus a hash digest.
"""

import hashlib
import math
import re
from collections.abc import Iterable
from functools import partial

from pyspark.sql import Column, DataFrame, DataFrameWriter, Observation
from pyspark.sql.functions import (
    col,
    collect_set,
    concat,
    count_if,
    lit,
    regexp_replace,
    sha2,
    substring,
    when,
)

from keyloom.errors import MissingDatasetError, SchemaError
from keyloom.functions.keys import KEY, UNSAFE_CHARACTERS
from keyloom.plans.threads import run_concurrently
from keyloom.sources import storage
from keyloom.sources.datasets import StoredTable, column_types

KEY_FOLDER_COLUMN = "key_folder"
BATCH_FOLDER_COLUMN = "batch_folder"
QUARANTINE_FOLDER = "~set_aside"
MAX_KEYS_WITHOUT_SHUFFLE = 8

_SAFE_KEY_PATTERN = "[a-z0-9][a-z0-9._-]{0,63}"
_STEM_LENGTH = 32
_DIGEST_LENGTH = 20


def folder_name(key: str | None) -> str:
    """Return the partition folder name for a key. ``None`` maps to the quarantine folder."""
    if key is None:
        return QUARANTINE_FOLDER
    if re.fullmatch(_SAFE_KEY_PATTERN, key):
        return key
    stem = re.sub(UNSAFE_CHARACTERS, "_", key[:_STEM_LENGTH])
    return f"{stem}~{hashlib.sha256(key.encode()).hexdigest()[:_DIGEST_LENGTH]}"


def folder_name_expr(key: Column) -> Column:
    """Return the column expression equivalent of ``folder_name``."""
    stem = regexp_replace(substring(key, 1, _STEM_LENGTH), UNSAFE_CHARACTERS, "_")
    digest = substring(sha2(key, 256), 1, _DIGEST_LENGTH)
    return (
        when(key.isNull(), QUARANTINE_FOLDER)
        .when(key.rlike(rf"\A{_SAFE_KEY_PATTERN}\z"), key)
        .otherwise(concat(stem, lit("~"), digest))
    )


def repartition_for_write(rows: DataFrame, key: str, key_count: float) -> DataFrame:
    """Rebalance rows, if needed, for a partitioned write with ``key_count`` keys.

    Each task writes one file per key it processes. With few keys the files are large enough, so the shuffle is skipped.
    With more, rebalancing coalesces small partitions and splits skewed ones across tasks.
    """
    return (
        rows if key_count <= MAX_KEYS_WITHOUT_SHUFFLE else rows.hint("rebalance", key)
    )


class KeyedTable(StoredTable):
    """A table with arbitrary keys and per-partition reads and overwrites. Rows with a null key are quarantined."""

    key_count: float = math.inf

    def home(self) -> Column:
        """Return an expression for each row's target partition key, which is null for quarantined rows."""
        return col(KEY)

    def folder(self, key: str | None) -> str:
        """Return the partition path for a key."""
        return f"{self.path}/{KEY_FOLDER_COLUMN}={folder_name(key)}"

    def stored_folders(self) -> set[str]:
        """Return the paths of all existing partitions, including empty ones."""
        names = storage.list_names(self.spark, self.path)
        return {
            f"{self.path}/{name}"
            for name in names
            if name.startswith(f"{KEY_FOLDER_COLUMN}=")
        }

    def read(self, keys: Iterable[str | None] | None = None) -> DataFrame:
        """Read the partitions for ``keys`` (default: all), skipping missing ones. Other partitions are not listed."""
        schema = self._declared_schema or self._recorded_schema()
        if schema is None:
            raise MissingDatasetError(f"no dataset is stored at {self.path}")
        folders = self.stored_folders()
        if keys is not None:
            folders &= {self.folder(key) for key in keys}
        return (
            self.file_format.reader(self.spark, schema)
            .option("recursiveFileLookup", True)
            .load(sorted(folders))
        )

    def replace(
        self,
        rows: DataFrame,
        keys: Iterable[str | None] = (),
        *,
        rebalance: bool = True,
    ) -> set[str | None]:
        """Overwrite the partitions present in ``rows``, truncate the rest of ``keys``, and return the keys written.

        Nothing is committed until every task has succeeded. Pass ``rebalance=False`` to skip the shuffle if the
        rows are already clustered by key, such as after a narrow transformation of another partitioned table.
        """
        keys = list(keys)
        written_keys = self._write(
            self._fitting(rows, replacing=keys), rebalance=rebalance
        )
        if stale_folders := {
            self.folder(key) for key in keys if key not in written_keys
        }:
            empty_df = rows.limit(0).withColumn(KEY_FOLDER_COLUMN, lit(""))

            def truncate(folder: str) -> None:
                if storage.has_data(self.spark, folder):
                    self._writer(empty_df, [KEY_FOLDER_COLUMN], whole=True).save(folder)

            run_concurrently(
                self.spark,
                (
                    partial(truncate, folder)
                    for folder in stale_folders & self.stored_folders()
                ),
            )
        return written_keys

    def overwrite(self, rows: DataFrame) -> None:
        """Overwrite the entire table once ``rows`` is fully computed. Supports any number of keys."""
        rows = self._conform(rows)
        with self._computed_first(rows) as computed_df:
            output_df = repartition_for_write(
                computed_df.withColumn(KEY_FOLDER_COLUMN, self.home()),
                KEY_FOLDER_COLUMN,
                self.key_count,
            )
            self._writer(
                output_df.withColumn(
                    KEY_FOLDER_COLUMN, self._folder_of(col(KEY_FOLDER_COLUMN))
                ),
                [KEY_FOLDER_COLUMN],
                whole=True,
            ).save(self.path)
        self._record_schema(rows.schema)

    def append(
        self, rows: DataFrame, batch_id: int | str, *, rebalance: bool = True
    ) -> set[str | None]:
        """Append a batch of rows to their partitions. Replaying the same batch overwrites its previous output."""
        return self._write(self._fitting(rows), rebalance=rebalance, batch_id=batch_id)

    def _folder_of(self, partition_key: Column) -> Column:
        return folder_name_expr(partition_key)

    def _conform(self, rows: DataFrame) -> DataFrame:
        rows = super()._conform(rows)
        if dict(rows.dtypes).get(KEY) != "string":
            raise SchemaError(f"rows for {self.path} need a text column {KEY}")
        return rows

    def _fitting(
        self, rows: DataFrame, replacing: Iterable[str | None] = ()
    ) -> DataFrame:
        """Conform ``rows`` and validate their schema against the partitions that are not being replaced."""
        rows = self._conform(rows)
        stored_schema = self._recorded_schema()
        if stored_schema is None:
            self._record_schema(rows.schema)
        elif column_types(stored_schema) != dict(
            rows.dtypes
        ) and self.stored_folders() - set(map(self.folder, replacing)):
            raise SchemaError(
                f"the other partitions of {self.path} have the columns {column_types(stored_schema)}"
            )
        return rows

    def _write(
        self, rows: DataFrame, *, rebalance: bool, batch_id: int | str | None = None
    ) -> set[str | None]:
        output_df = rows.withColumn(KEY_FOLDER_COLUMN, self.home())
        if rebalance:
            output_df = repartition_for_write(
                output_df, KEY_FOLDER_COLUMN, self.key_count
            )
        observation = Observation()
        output_df = output_df.observe(
            observation,
            collect_set(KEY_FOLDER_COLUMN).alias("keys"),
            count_if(col(KEY_FOLDER_COLUMN).isNull()).alias("set_aside"),
        )
        partition_cols = {
            KEY_FOLDER_COLUMN: self._folder_of(col(KEY_FOLDER_COLUMN))
        } | ({} if batch_id is None else {BATCH_FOLDER_COLUMN: lit(batch_id)})
        self._writer(
            output_df.withColumns(partition_cols), list(partition_cols), whole=False
        ).save(self.path)

        self._record_schema(rows.schema)
        metrics = observation.get
        return set(metrics["keys"]) | ({None} if metrics["set_aside"] else set())

    def _writer(
        self, rows: DataFrame, partition_cols: list[str], *, whole: bool
    ) -> DataFrameWriter:
        writer = (
            self.file_format.writer(rows).partitionBy(partition_cols).mode("overwrite")
        )
        return writer.option("partitionOverwriteMode", "static" if whole else "dynamic")
