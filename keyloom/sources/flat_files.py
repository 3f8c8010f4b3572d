"""A flat-file dataset with one file or folder per key, named after the key for compatibility with external systems."""

import logging
from collections.abc import Iterable, Mapping, Sequence
from dataclasses import replace
from functools import cached_property, partial
from itertools import zip_longest
from typing import Any

from pyspark.sql import DataFrame, DataFrameWriter, Observation, SparkSession
from pyspark.sql.functions import col, concat, count_if, lit
from pyspark.sql.types import StringType, StructField, StructType

from keyloom.functions.keys import KEY, lacks_key
from keyloom.plans.threads import run_concurrently
from keyloom.sources import named_files, storage
from keyloom.sources.csv_files import CsvReader, check_load_options
from keyloom.sources.formats import CSV, FileFormat
from keyloom.sources.lookups import (
    collect_bounded,
    create_key_table,
    create_small_table,
)
from keyloom.sources.partitioned import DeclaredKeyDataset, PartitionedDataset
from keyloom.sources.scratch import ScratchFolder
from keyloom.sources.stores import StorageConfig

LOGGER = logging.getLogger(__name__)

ENTRY_PATH_COLUMN = "entry_path"


class _StagedEntries(PartitionedDataset):
    """Staging dataset for new flat-file entries. Files are written without the key column."""

    def _writer(
        self, rows: DataFrame, partition_cols: list[str], *, whole: bool
    ) -> DataFrameWriter:
        return super()._writer(rows.drop(KEY), partition_cols, whole=whole)


class FlatFileDataset(DeclaredKeyDataset):
    """A dataset with one entry per partition at ``<path>/<key><suffix>``: a file or a folder of ``part-`` files.

    With ``bare_names``, reads fall back to ``<path>/<key>`` if that entry is missing. Keys are not escaped, so a slash
    creates a subfolder. Each CSV file is parsed using its own header: missing columns are null, and columns not in
    ``schema`` are ignored. Without a schema, the union of all header columns is read as strings.

    ``load_options`` are passed to the format's reader. ``fs_options`` and ``credentials`` are Hadoop settings for the
    folder's file system, such as ``fs.s3a.endpoint`` and ``fs.s3a.access.key``. They override the session's settings.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        keys: Sequence[str],
        schema: StructType | str | None = None,
        file_format: FileFormat = CSV,
        *,
        suffix: str = "",
        bare_names: bool = True,
        load_options: Mapping[str, Any] | None = None,
        fs_options: Mapping[str, str] | None = None,
        credentials: Mapping[str, str] | None = None,
    ):
        super().__init__(keys)
        if file_format.name == "csv":
            check_load_options(load_options or {})
        hadoop_conf = {**(fs_options or {}), **(credentials or {})}
        self.spark = spark
        self.path = storage.qualify_path(spark, path, hadoop_conf)
        self.store = StorageConfig.at(spark, self.path, hadoop_conf)
        self.schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
        self.file_format = replace(
            file_format,
            read_options={
                **file_format.read_options,
                **(load_options or {}),
                **hadoop_conf,
            },
            write_options={**file_format.write_options, **hadoop_conf},
        )
        self.suffix = suffix
        self.bare_names = bare_names

    def __repr__(self) -> str:
        return f"FlatFileDataset({self.path!r}, {len(self.keys)} keys, {self.file_format.name})"

    @cached_property
    def writable_keys(self) -> tuple[str, ...]:
        """The keys whose entry path is a valid relative path and is not a parent of another key's entry."""
        entries_df = create_key_table(self.spark, self.keys).withColumn(
            ENTRY_PATH_COLUMN, concat(KEY, lit(self.suffix))
        )
        valid_entries = entries_df.filter(
            named_files.is_nameable(col(ENTRY_PATH_COLUMN))
        )
        valid_entries = collect_bounded(
            valid_entries.withColumn(
                "folders", named_files.parent_paths(col(ENTRY_PATH_COLUMN))
            )
        )
        parent_folders = {folder for row in valid_entries for folder in row.folders}
        return self.choose(
            row[KEY]
            for row in valid_entries
            if row[ENTRY_PATH_COLUMN] not in parent_folders
        )

    def files(self, keys: Iterable[str] | None = None) -> DataFrame:
        """Return the key, ``entry``, ``path`` and ``size`` of the selected keys' files. No other paths are checked."""
        suffixes = dict.fromkeys(
            [self.suffix, ""] if self.bare_names else [self.suffix]
        )
        candidates = (
            (key, self.path, [key + suffix for suffix in suffixes])
            for key in self.choose(keys)
        )
        candidates_df = create_small_table(
            self.spark, candidates, f"{KEY} string, folder string, names array<string>"
        )
        return named_files.find_files(candidates_df, self.store, in_parts=True)

    def available_keys(self) -> list[str]:
        """Return the declared keys that have a file, even an empty one."""
        return list(
            self.choose(
                row[KEY] for row in collect_bounded(self.files().select(KEY).distinct())
            )
        )

    def load(self, keys: Iterable[str] | None = None) -> DataFrame:
        """Load the selected keys' entries in a single scan, adding the partition key column."""
        return self.load_with_entries(keys).drop(ENTRY_PATH_COLUMN)

    def load_with_entries(self, keys: Iterable[str] | None = None) -> DataFrame:
        """Like ``load``, but include each row's source ``entry_path``, relative to the dataset folder."""
        files_df = self.files(keys).withColumnRenamed("entry", ENTRY_PATH_COLUMN)
        if self.file_format.name == "csv":
            return CsvReader.of(self.file_format, self.store).read(
                files_df, self.schema
            )
        return named_files.scan_with_metadata(
            self.file_format.reader(self.spark, self.schema), files_df.drop("size")
        )

    def save(self, rows: DataFrame) -> list[str]:
        """Overwrite the entries for the keys present in ``rows`` and return the keys written.

        Rows with an undeclared or unwritable key are dropped, and their count is logged as a warning. Raises
        ``EmptySaveError`` if no rows remain.
        """
        with ScratchFolder(self.spark, "entries", within=self.path) as scratch:
            staged = self._staged(scratch, on_undeclared="drop")
            observation = Observation()
            written_keys = staged.save(
                rows.observe(
                    observation, count_if(lacks_key(staged.keys)).alias("left_out")
                )
            )
            if dropped_count := observation.get["left_out"]:
                LOGGER.warning(
                    "%d rows have no key with an entry in %s, and are left out",
                    dropped_count,
                    self.path,
                )
            self._publish(staged, written_keys)
        return written_keys

    def rebuild(
        self,
        rows: DataFrame,
        keys: Iterable[str] | None = None,
        *,
        rebalance: bool = True,
    ) -> list[str]:
        """Replace all data for ``keys`` and return those that received rows. Rows with other keys raise an error."""
        target_keys = [key for key in self.choose(keys) if key in self.writable_keys]
        with ScratchFolder(self.spark, "entries", within=self.path) as scratch:
            staged = self._staged(scratch)
            written_keys = staged.rebuild(rows, target_keys, rebalance=rebalance)
            # Keys read from an unsuffixed path are cleared too, by writing an empty entry that shadows it.
            stale_keys = collect_bounded(
                self.files(set(target_keys) - set(written_keys)).select(KEY).distinct()
            )
            self._publish(staged, [*written_keys, *(key for (key,) in stale_keys)])
        return written_keys

    def _at(self, key: str) -> str:
        return f"{self.path}/{key}{self.suffix}"

    def _staged(self, scratch: ScratchFolder, **options: str) -> _StagedEntries:
        schema = self.schema and StructType(
            [*self.schema, StructField(KEY, StringType())]
        )
        return _StagedEntries(
            self.spark,
            f"{scratch.path}/new",
            self.writable_keys,
            schema,
            self.file_format,
            **options,
        )

    def _publish(self, staged: _StagedEntries, keys: Sequence[str]) -> None:
        """Publish fully staged entries, moving new ones into place and overwriting existing ones."""
        schema = staged.read([]).drop(KEY).schema

        def write_entry(source_paths: list[str], target_path: str) -> None:
            df = self.file_format.reader(self.spark, schema).load(source_paths)
            self.file_format.writer(df).mode("overwrite").save(target_path)

        def publish_entry(key: str) -> None:
            source, target = staged.folder(key), self._at(key)
            if not storage.exists(self.spark, source):
                write_entry([], source)
            if not storage.exists(self.spark, target):
                storage.move(self.spark, source, target)
            elif ":" not in target.rpartition("/")[2]:
                write_entry([source], target)
            else:
                # Spark cannot overwrite a folder with a colon in its name. Overwrite its part files individually,
                # replacing any surplus ones with a zero-row file.
                write_entry([], empty_path := f"{source}.blank")
                new_parts, old_parts, empty_parts = map(
                    self._parts, (source, target, empty_path)
                )
                target_parts = old_parts + [
                    target + part.removeprefix(source)
                    for part in new_parts[len(old_parts) :]
                ]
                copies = zip_longest(new_parts, target_parts, fillvalue=empty_parts[0])
                named_files.copy_files(
                    create_small_table(
                        self.spark, copies, "source string, path string"
                    ),
                    self.store,
                )

        run_concurrently(self.spark, (partial(publish_entry, key) for key in keys))

    def _parts(self, folder: str) -> list[str]:
        return [
            f"{folder}/{name}"
            for name in storage.list_names(self.spark, folder)
            if name.startswith("part-")
        ]
