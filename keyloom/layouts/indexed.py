"""A dataset that supports point lookups and deletes by id without a full scan.

Each data file has its own folder, so it can be overwritten independently, and is indexed on each id column. Index
entries are sharded in groups of 64 files, and a shard is rewritten along with its files. A delete first writes all new
files and shards to a journal and commits a manifest listing them; only then does it overwrite the originals. Until that
completes, readers get those files from the journal, and the next writer replays it. Assumes a single writer.
"""

from collections import Counter
from collections.abc import Collection, Iterable, Sequence
from math import ceil
from typing import Any

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, concat, floor, lit, substring_index
from pyspark.sql.types import StructType

from keyloom.errors import DeclarationError, SchemaError
from keyloom.functions.keys import KEY, has_key
from keyloom.layouts import file_index
from keyloom.layouts.folders import (
    FOLDER_PATH_COLUMN,
    source_file_path,
    scan,
    write_to_folders,
)
from keyloom.layouts.pieces import SPLIT_COLUMN, SplitSpec, repartition_into_splits
from keyloom.operators.per_key import count_per_key
from keyloom.sources import storage
from keyloom.sources.datasets import DocumentDataset, column_types
from keyloom.sources.keyed_table import KEY_FOLDER_COLUMN, folder_name
from keyloom.sources.lookups import (
    collect_bounded,
    create_lookup_table,
    create_small_table,
)
from keyloom.sources.partitioned import DeclaredKeyDataset

ROWS_PER_FILE = 2_000_000

_FILE_LEVELS = ["load_folder", KEY_FOLDER_COLUMN, "piece_folder"]
_SHARD_LEVELS = ["load_folder", "shelf_folder"]
_FILES_PER_SHARD = 64
_JOURNAL = "_journal"


def _source_folder() -> Column:
    """Return the source file's folder, which identifies the file. Unlike its name, it is stable across rewrites."""
    return substring_index(source_file_path(len(_FILE_LEVELS)), "/", len(_FILE_LEVELS))


def _shard_path() -> Column:
    shard_id = floor(substring_index("file", "=", -1).cast("int") / _FILES_PER_SHARD)
    return concat(
        substring_index("file", "/", 1), lit("/shelf_folder="), shard_id.cast("string")
    )


def _count_by_key_folder(files: Iterable[str]) -> Counter[str]:
    return Counter(
        file.rpartition(f"/{KEY_FOLDER_COLUMN}=")[2].partition("/")[0] for file in files
    )


class IndexedDataset(DeclaredKeyDataset):
    """An appendable dataset partitioned by declared keys, with a data-skipping index on the ``indexed`` columns.

    Within each batch, a key's rows are sorted by the first indexed column and split into files of about
    ``rows_per_file`` rows. ``indexed`` can be omitted when opening an existing dataset.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        keys: Sequence[str],
        indexed: Sequence[str] = (),
        rows_per_file: int = ROWS_PER_FILE,
    ):
        super().__init__(keys)
        self.spark = spark
        self.path = path.rstrip("/")
        self.rows_per_file = rows_per_file
        self._commits = DocumentDataset(spark, f"{self.path}/commits")
        self.indexed = (
            self._commits.load()["indexed"] if self._commits.exists() else list(indexed)
        )
        if indexed and list(indexed) != self.indexed:
            raise DeclarationError(f"{self.path} is indexed by {self.indexed}")

    def __repr__(self) -> str:
        return f"IndexedDataset({self.path!r}, {len(self.keys)} keys, {self.indexed})"

    def available_keys(self) -> list[str]:
        """Return the declared keys that have data files, in declaration order."""
        return (
            [key for key, num_files in self.file_counts().items() if num_files]
            if self._commits.exists()
            else []
        )

    def file_counts(self) -> dict[str, int]:
        """Return the number of data files per declared key, without opening them."""
        counts = _count_by_key_folder(self.load().inputFiles())
        return {key: counts[folder_name(key)] for key in self.keys}

    def load(self, keys: Iterable[str] | None = None) -> DataFrame:
        """Load the rows for the given declared keys (all keys by default)."""
        manifest = self._commits.load()
        keys = self.choose(keys)
        return (
            self._rows_under(manifest, keys)
            .filter(has_key(keys))
            .drop(FOLDER_PATH_COLUMN)
        )

    def append(self, df: DataFrame, name: str) -> None:
        """Atomically append a batch of rows and its index entries. Idempotent for a given ``name``."""
        initial_manifest = {
            "schema": df.schema.jsonValue(),
            "indexed": self.indexed,
            "loads": [],
            "unfinished": [],
        }
        manifest = self._finished() if self._commits.exists() else initial_manifest
        if not self.indexed:
            raise DeclarationError(f"name the columns to index {self.path} by")
        if dict(df.dtypes) != (
            expected_types := column_types(StructType.fromJson(manifest["schema"]))
        ):
            raise SchemaError(
                f"the rows of {self.path} have the columns {expected_types}"
            )
        if any(load["name"] == name for load in manifest["loads"]):
            return
        row_counts = dict(collect_bounded(count_per_key(df)))
        split_specs = {
            key: SplitSpec(row_counts[key], ceil(row_counts[key] / self.rows_per_file))
            for key in self.choose(row_counts)
        }
        num_blocks = file_index.compute_block_count(
            max((spec.rows / spec.pieces for spec in split_specs.values()), default=0)
        )
        self._write_load(
            df, f"load_folder={len(manifest['loads'])}", split_specs, num_blocks
        )
        self._commits.save(
            manifest
            | {
                "loads": [
                    *manifest["loads"],
                    {"name": name, "keys": list(split_specs), "blocks": num_blocks},
                ]
            }
        )

    def find(self, column: str, ids: DataFrame | Iterable[Any]) -> DataFrame:
        """Return the rows whose ``column`` is in ``ids``, scanning only the files that may contain them."""
        manifest = self._commits.load()
        ids_df = self._wanted(manifest, column, ids)
        matched_df = self._candidates(manifest, column, ids_df).join(
            ids_df, column, "left_semi"
        )
        return matched_df.filter(has_key(self.keys)).select(
            StructType.fromJson(manifest["schema"]).names
        )

    def erase(self, column: str, ids: DataFrame | Iterable[Any]) -> DataFrame:
        """Physically delete the rows whose ``column`` is in ``ids``, across all keys.

        Only files with matching rows are rewritten, and nulls never match. Returns ``rows_erased``, ``files_before``,
        ``files_opened`` and ``files_rewritten`` for each declared key.
        """
        manifest = self._finished()
        ids_df = self._wanted(manifest, column, ids)
        files_before = self.file_counts()
        candidates_df = self._candidates(manifest, column, ids_df)
        files_opened = _count_by_key_folder(candidates_df.inputFiles())
        match_counts = (
            candidates_df.join(ids_df, column, "left_semi")
            .groupBy(FOLDER_PATH_COLUMN, KEY)
            .count()
            .collect()
        )
        if files := sorted(file for file, _, _ in match_counts):
            self._write_journal(
                manifest,
                files,
                self._read(manifest, files).join(ids_df, column, "left_anti"),
            )
            self._commits.save(manifest | {"unfinished": files})
            self._finished()

        rows_erased = Counter()
        files_rewritten = Counter(key for _, key, _ in match_counts)
        for _, key, num_rows in match_counts:
            rows_erased[key] += num_rows
        metrics = (
            (
                key,
                rows_erased[key],
                files_before[key],
                files_opened[folder_name(key)],
                files_rewritten[key],
            )
            for key in self.keys
        )
        metrics_schema = "rows_erased bigint, files_before bigint, files_opened bigint, files_rewritten bigint"
        return create_small_table(
            self.spark, metrics, f"{KEY} string, {metrics_schema}"
        )

    def _read(
        self, manifest: dict, folders: Iterable[str], root: str = "rows"
    ) -> DataFrame:
        df = scan(
            self.spark,
            f"{self.path}/{root}",
            folders,
            StructType.fromJson(manifest["schema"]),
        )
        return df.withColumn(FOLDER_PATH_COLUMN, _source_folder())

    def _rows_under(self, manifest: dict, keys: Collection[str] | None) -> DataFrame:
        keys = None if keys is None else set(keys)
        partitions = (
            (load_id, key)
            for load_id, load in enumerate(manifest["loads"])
            for key in load["keys"]
        )
        folders = (
            f"load_folder={n}/{KEY_FOLDER_COLUMN}={folder_name(key)}"
            for n, key in partitions
            if keys is None or key in keys
        )
        df = self._read(manifest, folders)
        if not manifest["unfinished"]:
            return df
        return df.filter(~has_key(manifest["unfinished"], FOLDER_PATH_COLUMN)).union(
            self._read(manifest, ["rows"], _JOURNAL)
        )

    def _wanted(
        self, manifest: dict, column: str, ids: DataFrame | Iterable[Any]
    ) -> DataFrame:
        """Return the ids as a DataFrame with the stored column type, since their hashes depend on the type."""
        if not (
            stored_type := column_types(StructType.fromJson(manifest["schema"])).get(
                column
            )
        ):
            raise SchemaError(f"{self.path} has no column {column}")
        if isinstance(ids, DataFrame):
            return ids.select(col(column).try_cast(stored_type).alias(column))
        return create_small_table(
            self.spark, ((value,) for value in ids), f"`{column}` {stored_type}"
        )

    def _candidates(self, manifest: dict, column: str, ids_df: DataFrame) -> DataFrame:
        if column not in self.indexed or manifest["unfinished"]:
            return self._rows_under(manifest, None)
        load_folders = [
            f"load_folder={load_id}" for load_id in range(len(manifest["loads"]))
        ]
        block_counts = [load["blocks"] for load in manifest["loads"]]
        index_df = self._summaries(manifest, column, load_folders)
        return self._read(
            manifest,
            file_index.find_candidate_files(index_df, ids_df, [column], block_counts),
        )

    def _shelves_of(self, column: str) -> str:
        return f"summaries/{folder_name(column)}"

    def _summaries(
        self, manifest: dict, column: str, folders: Iterable[str], within: str = "."
    ) -> DataFrame:
        schema = file_index.summarise(
            self._read(manifest, []), col(FOLDER_PATH_COLUMN), [column], 1
        ).schema
        return scan(
            self.spark,
            f"{self.path}/{within}/{self._shelves_of(column)}",
            folders,
            schema,
        )

    def _write_shelves(
        self, index_df: DataFrame, root: str, levels: Sequence[str], *, whole: bool
    ) -> None:
        sharded_df = index_df.withColumn(FOLDER_PATH_COLUMN, _shard_path()).repartition(
            FOLDER_PATH_COLUMN
        )
        write_to_folders(
            sharded_df, f"{self.path}/{root}", levels, [file_index.BLOCK], whole=whole
        )

    def _write_load(
        self,
        df: DataFrame,
        load_folder: str,
        split_specs: dict[str, SplitSpec],
        num_blocks: int,
    ) -> None:
        """Write and index a batch, overwriting any failed attempt so orphaned rows cannot survive a later delete."""
        folder_prefixes = (
            (key, f"{KEY_FOLDER_COLUMN}={folder_name(key)}/piece_folder=")
            for key in split_specs
        )
        prefixed_df = df.join(
            create_lookup_table(
                self.spark,
                folder_prefixes,
                f"{KEY} string, {FOLDER_PATH_COLUMN} string",
            ),
            KEY,
        )
        split_df = repartition_into_splits(
            prefixed_df, KEY, self.indexed[:1], split_specs
        )
        output_df = split_df.withColumn(
            FOLDER_PATH_COLUMN,
            concat(FOLDER_PATH_COLUMN, col(SPLIT_COLUMN).cast("string")),
        ).drop(SPLIT_COLUMN)
        write_to_folders(
            output_df,
            f"{self.path}/rows/{load_folder}",
            _FILE_LEVELS[1:],
            self.indexed[:1],
            whole=True,
        )
        written_df = scan(self.spark, f"{self.path}/rows", [load_folder], df.schema)
        for column in self.indexed:
            index_df = file_index.summarise(
                written_df, _source_folder(), [column], num_blocks
            )
            self._write_shelves(
                index_df,
                f"{self._shelves_of(column)}/{load_folder}",
                _SHARD_LEVELS[1:],
                whole=True,
            )

    def _write_files(
        self, df: DataFrame, root: str, num_files: int, *, whole: bool
    ) -> None:
        write_to_folders(
            df.repartition(num_files, FOLDER_PATH_COLUMN),
            f"{self.path}/{root}",
            _FILE_LEVELS,
            self.indexed[:1],
            whole=whole,
        )

    def _shelves_with(self, files: Sequence[str]) -> list[str]:
        files_df = create_small_table(
            self.spark, ((file,) for file in files), "file string"
        )
        return sorted({shard for (shard,) in files_df.select(_shard_path()).collect()})

    def _write_journal(
        self, manifest: dict, files: Sequence[str], retained_df: DataFrame
    ) -> None:
        self._write_files(retained_df, f"{_JOURNAL}/rows", len(files), whole=True)
        retained_df = self._read(manifest, ["rows"], _JOURNAL)
        num_blocks = max(load["blocks"] for load in manifest["loads"])
        for column in self.indexed:
            unchanged_df = self._summaries(
                manifest, column, self._shelves_with(files)
            ).filter(~has_key(files, "file"))
            index_df = unchanged_df.union(
                file_index.summarise(
                    retained_df, col(FOLDER_PATH_COLUMN), [column], num_blocks
                )
            )
            self._write_shelves(
                index_df,
                f"{_JOURNAL}/{self._shelves_of(column)}",
                _SHARD_LEVELS,
                whole=True,
            )

    def _finished(self) -> dict:
        """Replay the journal of any pending delete and return the latest manifest."""
        manifest = self._commits.load()
        if files := manifest["unfinished"]:
            self._write_files(
                self._read(manifest, ["rows"], _JOURNAL),
                "rows",
                len(files),
                whole=False,
            )
            self._empty_unless_journalled("rows", files)
            for column in self.indexed:
                index_df = self._summaries(manifest, column, ["."], _JOURNAL)
                self._write_shelves(
                    index_df, self._shelves_of(column), _SHARD_LEVELS, whole=False
                )
                self._empty_unless_journalled(
                    self._shelves_of(column), self._shelves_with(files)
                )
            self._commits.save(manifest := manifest | {"unfinished": []})
        return manifest

    def _empty_unless_journalled(self, root: str, folders: Iterable[str]) -> None:
        """Truncate folders with no remaining rows, since a dynamic overwrite only replaces those that receive rows."""
        empty_df = create_small_table(
            self.spark, [], f"{KEY} string, {FOLDER_PATH_COLUMN} string"
        )
        for folder in folders:
            if not storage.exists(
                self.spark, f"{self.path}/{_JOURNAL}/{root}/{folder}"
            ):
                write_to_folders(
                    empty_df,
                    f"{self.path}/{root}/{folder}",
                    [KEY_FOLDER_COLUMN],
                    whole=True,
                )
