"""Storage for the file groups of a change table and their data-skipping indexes."""

from collections.abc import Iterable, Sequence
from dataclasses import dataclass, replace
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, substring_index
from pyspark.sql.types import StructType

from keyloom.layouts import file_index
from keyloom.layouts.folders import (
    FOLDER_PATH_COLUMN,
    source_file_path,
    scan,
    write_to_folders,
)
from keyloom.sources import storage
from keyloom.sources.keyed_table import KEY_FOLDER_COLUMN
from keyloom.sources.lookups import collect_bounded

CHANGES = "~changes"
# Partition for tombstones, which mask older versions of deleted ids.
DELETED = "~deleted"
# Metadata columns stored with every row: its partition, the partition of the version it supersedes (if any), and
# the number of the commit that wrote it.
HOME = "_home"
LEAVES = "_leaves"
COMMIT = "_commit"

_FOLDER_LEVELS = [KEY_FOLDER_COLUMN, "turn_folder"]


def part_folder(name: str, slot: int) -> str:
    """Return a file group's folder. Groups of the same name rotate through a few slots so files do not accumulate."""
    return "/".join(
        f"{level}={value}"
        for level, value in zip(_FOLDER_LEVELS, (name, slot), strict=True)
    )


@dataclass(frozen=True)
class FileGroup:
    """Files written together: either the changes from one or more batches, or one compacted partition.

    ``blocks`` is the number of index blocks per file, or 0 if unindexed. Change groups track the ``commit`` that wrote
    them, the number of rows that supersede older versions, and the size of those rows' ids in bytes. Compacted
    partitions track the cumulative number of rows ``received`` and their target file size.
    """

    name: str
    turn: int = 0
    rows: int = 0
    files: int = 0
    size: int = 0
    blocks: int = 0
    replacing_size: int = 0
    received: int = 0
    packed_for: int = 0
    replacing_rows: int = 0
    commit: int | None = None

    @property
    def folder(self) -> str:
        """The group's folder, relative to both the data root and the index root."""
        return part_folder(self.name, self.turn)


@dataclass(frozen=True)
class FileGroupStore:
    """Reads and writes the file groups of the table at ``path``. ``schema`` excludes the metadata columns."""

    spark: SparkSession
    path: str
    schema: StructType
    ids: Sequence[str]

    def read(self, groups: Iterable[FileGroup], paths: Iterable[str] = ()) -> DataFrame:
        """Read the given file groups and any additional files or folders, including the metadata columns."""
        stored_schema = (
            StructType(list(self.schema))
            .add(HOME, "string")
            .add(LEAVES, "string")
            .add(COMMIT, "integer")
        )
        return scan(
            self.spark,
            f"{self.path}/rows",
            [*(group.folder for group in groups if group.rows), *paths],
            stored_schema,
        )

    def search(
        self, groups: Sequence[FileGroup], ids_df: DataFrame, count: int | None = None
    ) -> DataFrame:
        """Read only the files that may contain an id in ``ids_df``."""
        candidate_files = []
        if indexed_groups := [group for group in groups if group.blocks]:
            schema = file_index.summary_schema(self.schema[self.ids[0]].dataType)
            index_df = scan(
                self.spark,
                f"{self.path}/summaries",
                (group.folder for group in indexed_groups),
                schema,
            )
            candidate_files = file_index.find_candidate_files(
                index_df,
                ids_df,
                self.ids,
                [group.blocks for group in indexed_groups],
                count,
            )
        return self.read(
            (group for group in groups if not group.blocks), candidate_files
        )

    def write(self, df: DataFrame) -> None:
        """Write each row to its ``_folder``, which must not belong to an active file group."""
        write_to_folders(df, f"{self.path}/rows", _FOLDER_LEVELS, [HOME, *self.ids])

    def counted(
        self, compacted_groups: Sequence[FileGroup], commit: int
    ) -> list[FileGroup]:
        """Return the groups with the row counts written by ``commit``. Folders that got no rows may hold stale data."""
        folders = (
            group.folder
            for group in compacted_groups
            if storage.exists(self.spark, f"{self.path}/rows/{group.folder}")
        )
        counts = dict(
            collect_bounded(
                self.read([], folders)
                .filter(col(COMMIT) == commit)
                .groupBy(HOME)
                .count()
            )
        )
        return [
            replace(group, rows=counts.get(group.name, 0)) for group in compacted_groups
        ]

    def describe(
        self, new_groups: Iterable[FileGroup], min_bytes_to_index: float
    ) -> list[FileGroup]:
        """Collect file stats and index groups of at least ``min_bytes_to_index``. Smaller ones are cheap to scan."""
        groups = []
        for group in new_groups:
            num_files, size_bytes = (
                storage.get_folder_stats(self.spark, f"{self.path}/rows/{group.folder}")
                if group.rows
                else (0, 0)
            )
            num_blocks = (
                file_index.compute_block_count(group.rows / num_files)
                if size_bytes >= min_bytes_to_index
                else 0
            )
            groups.append(
                replace(group, files=num_files, size=size_bytes, blocks=num_blocks)
            )
        if not (
            block_counts := sorted({group.blocks for group in groups if group.blocks})
        ):
            return groups
        index_df = reduce(
            DataFrame.union,
            (self._summarise(groups, num_blocks) for num_blocks in block_counts),
        )
        output_df = index_df.withColumn(
            FOLDER_PATH_COLUMN, substring_index("file", "/", len(_FOLDER_LEVELS))
        ).hint("rebalance", FOLDER_PATH_COLUMN)
        write_to_folders(
            output_df, f"{self.path}/summaries", _FOLDER_LEVELS, [file_index.BLOCK]
        )
        return groups

    def _summarise(self, groups: Sequence[FileGroup], num_blocks: int) -> DataFrame:
        """Build index entries for the ``groups`` that use ``num_blocks`` blocks per file."""
        df = self.read(group for group in groups if group.blocks == num_blocks)
        return file_index.summarise(
            df, source_file_path(len(_FOLDER_LEVELS)), self.ids, num_blocks
        )
