"""A partitioned merge-on-read table, updated incrementally by small batches that store only their changes.

Each batch appends change files containing its upserted rows for all keys and leaves existing files untouched. Readers
filter out rows superseded by a later change. Compaction merges the changes into their partitions as base files of a
target size, sorted and indexed by id, so later batches open only the files that may contain their ids.

Deletes are ordinary changes: they move the id to a tombstone partition that is hidden from readers.

Writes are atomic: each becomes visible through a single commit record, written last, so an interrupted write leaves
the table in either its old or its new state. Assumes a single writer at a time.
"""

from collections.abc import Collection, Iterable, Mapping, Sequence
from dataclasses import asdict, dataclass, field, replace
from itertools import accumulate, count, takewhile
from math import ceil
from typing import Any, NamedTuple

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    coalesce,
    col,
    count_distinct,
    count_if,
    lit,
    max_by,
    octet_length,
    posexplode,
    spark_partition_id,
    struct,
    when,
)
from pyspark.sql.types import StructType

from keyloom.errors import (
    CheckFailedError,
    MissingDatasetError,
    ParameterError,
    SchemaError,
)
from keyloom.functions.keys import KEY, has_key
from keyloom.functions.measures import total
from keyloom.layouts.folders import FOLDER_PATH_COLUMN
from keyloom.layouts.parts import (
    CHANGES,
    COMMIT,
    DELETED,
    HOME,
    LEAVES,
    FileGroup,
    FileGroupStore,
    part_folder,
)
from keyloom.layouts.pieces import SPLIT_COLUMN, SplitSpec, repartition_into_splits
from keyloom.sources import storage
from keyloom.sources.datasets import DocumentDataset, column_types
from keyloom.sources.keyed_table import folder_name_expr, folder_name
from keyloom.sources.lookups import (
    MAX_BROADCAST_BYTES,
    collect_bounded,
    create_lookup_table,
    create_small_table,
)
from keyloom.sources.partitioned import DeclaredKeyDataset
from keyloom.sources.scratch import ScratchFolder, materialize

TARGET_FILE_BYTES = 128 << 20
SIGN = "_sign"

_BYTES_PER_CELL = 16


@dataclass(frozen=True)
class Upkeep:
    """Settings for the automatic table maintenance that runs after a batch.

    When there are more than ``most_changes`` change folders, the smallest are merged. The table is compacted once the
    changes exceed both one file and ``change_share`` of the base data size. This bounds the number of files a reader
    opens by the table size, and keeps write amplification logarithmic in that size.

    A batch that fills a whole file, with no small change pending before it, is treated as a bulk load. Its inserted
    rows supersede nothing and are already indexed, so they count as base data until there are more than
    ``most_changes`` folders. This keeps a series of large batches from rewriting the table each time.

    ``keep_history`` disables automatic compaction, so the change feed never restates a partition unexpectedly.
    """

    file_bytes: int = TARGET_FILE_BYTES
    most_changes: int = 16
    change_share: float = 0.25
    keep_history: bool = False


@dataclass(frozen=True)
class _TableState:
    commit: int
    files: FileGroupStore
    parts: Sequence[FileGroup] = ()
    notes: Mapping[str, Any] = field(default_factory=dict)

    @property
    def changes(self) -> list[FileGroup]:
        return [group for group in self.parts if group.name == CHANGES]

    @property
    def packed(self) -> dict[str, FileGroup]:
        return {group.name: group for group in self.parts if group.name != CHANGES}

    def holding(self, partitions: Collection[str] | None) -> list[FileGroup]:
        return [
            group
            for group in self.parts
            if partitions is None or group.name == CHANGES or group.name in partitions
        ]


class _PartitionStats(NamedTuple):
    """A partition's base file group, with counts of later additions, removals and the files holding the additions."""

    packed: FileGroup
    entered: int = 0
    left: int = 0
    change_files: int = 0


class ChangeFeed(NamedTuple):
    """The changes that bring a consumer from an earlier commit up to ``commit``.

    In ``rows``, ``_home`` is the partition name and ``_sign`` is 1 for an added row or -1 for a removed one. The
    ``restated`` partitions were compacted in between, which discards their history. Consumers must drop their state
    for those partitions, whose current rows are all emitted again.
    """

    commit: int
    rows: DataFrame
    restated: frozenset[str]


class ChangeTable:
    """A table that keeps the highest ``version`` of each id across keys. Rows that share an id are replaced together.

    Without a ``version``, the first rows written for an id are kept. Rows with a null key are quarantined.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        ids: Sequence[str],
        version: Column | str | None = None,
        upkeep: Upkeep = Upkeep(),
    ):
        self.spark = spark
        self.path = path.rstrip("/")
        self.ids = list(ids)
        self.upkeep = upkeep
        self.version = (
            col(version)
            if isinstance(version, str)
            else lit(0) if version is None else version
        )
        self._commits = DocumentDataset(spark, f"{self.path}/commits")
        self._last_usage: tuple[Sequence[FileGroup], dict[str, _PartitionStats]] = (
            [],
            {},
        )

    def home(self) -> Column:
        """Return the partition key expression, which is null for quarantined rows."""
        return col(KEY)

    def is_stored(self) -> bool:
        """Return whether any batch, even an empty one, has been committed."""
        return self._commits.exists()

    def notes(self) -> Mapping[str, Any]:
        """Return the most recent metadata committed with a batch."""
        return self._commits.load()["notes"] if self.is_stored() else {}

    def last_commit(self) -> int:
        """Return the latest commit number, or 0 if there are no commits."""
        return self._commits.versions()

    def read(self, keys: Iterable[str | None] | None = None) -> DataFrame:
        """Return the current rows for ``keys`` (default: all). Avoids a shuffle when few ids are superseded."""
        state = self._state()
        return self._current(
            state, None if keys is None else set(map(folder_name, keys))
        ).drop(HOME, LEAVES, COMMIT)

    def versions_of(self, ids_df: DataFrame) -> DataFrame:
        """Look up all stored rows for ``ids_df`` via the file index, including superseded rows and tombstones."""
        return self._rivals(self._state(), ids_df).drop(HOME, LEAVES, COMMIT)

    def changes_since(self, commit: int) -> ChangeFeed:
        """Return the net changes since ``commit``, or the whole table if ``commit`` is 0.

        Rows both added and removed in between are omitted. Removed rows are looked up by id, so unless a partition
        is restated, only the files that may contain them are opened.
        """
        state = self._state()
        if not 0 <= commit <= state.commit:
            raise ParameterError(f"{self.path} has no commit {commit}")
        old_groups = (
            {FileGroup(**group) for group in self._commits.load(commit)["parts"]}
            if commit
            else set()
        )
        # A rewritten group differs: additions raise its received count, and removals alone lower its row count.
        restated = frozenset(
            name for name, group in state.packed.items() if group not in old_groups
        )
        is_later = col(COMMIT) > commit
        is_restated = has_key(restated, HOME)

        new_groups = [
            group
            for group in state.holding(restated)
            if group.commit is None or group.commit > commit
        ]
        incremental_state = replace(state, parts=new_groups)
        feed_df = (
            self._current(incremental_state, None)
            .filter(is_later | is_restated)
            .withColumn(SIGN, lit(1))
        )
        if commit and (
            update_groups := [group for group in state.changes if group.replacing_size]
        ):
            updates_by_id = (
                state.files.read(update_groups)
                .filter(col(LEAVES).isNotNull())
                .groupBy(self.ids)
            )
            bounds_df = updates_by_id.agg(
                F.max(when(is_later, 0).otherwise(col(COMMIT))), F.max(is_later)
            )
            replaced_df = materialize(
                bounds_df.toDF(*self.ids, "_current_from", "_went")
                .filter("_went")
                .drop("_went")
            )
            prior_df = (
                self._rivals(state, replaced_df)
                .filter(~is_later & ~is_restated)
                .join(replaced_df, self.ids)
            )
            removed_df = prior_df.filter(
                (col(COMMIT) >= col("_current_from")) & (col(HOME) != DELETED)
            )
            feed_df = feed_df.unionByName(
                removed_df.drop("_current_from").withColumn(SIGN, lit(-1))
            )
        return ChangeFeed(
            state.commit, feed_df.drop(LEAVES, COMMIT), restated - {DELETED}
        )

    def merge(
        self,
        batch_df: DataFrame,
        metadata: Mapping[str, Any] | None = None,
        *,
        deletions: DataFrame | None = None,
        rebalance: bool = True,
    ) -> int:
        """Upsert the rows of ``batch_df`` that have a new id or a higher version, and return the number written.

        ``batch_df`` is evaluated once and must contain one version per id. An id whose key changes moves out of its
        old partition, and a quarantined id still blocks older versions. Replaying a batch writes nothing. ``metadata``
        is committed with the rows, as are ``deletions`` of other ids, which are specified and counted as in ``delete``.

        The initial load is rebalanced by id. Disable ``rebalance`` if the input is already shuffled by id.
        """
        state = self._state(batch_df)
        batch_df = self._with_homes(batch_df)
        if deletions is not None:
            batch_df = batch_df.unionByName(self._tombstones(state, deletions))
        if not state.parts:
            return self._add_new(state, batch_df, metadata, rebalance)
        with ScratchFolder(self.spark, "batch") as scratch:
            batch_df, metrics = scratch.keep(batch_df, count=F.count("*"))
            _, size = storage.get_folder_stats(self.spark, scratch.path)
            existing_df = self._rivals(state, batch_df, metrics["count"])
            latest_aggs = F.max(self.version).alias("_version"), max_by(
                HOME, COMMIT
            ).alias(LEAVES)
            joined_df = batch_df.join(
                existing_df.groupBy(self.ids).agg(*latest_aggs), self.ids, "left"
            )
            upserts_df = joined_df.filter(self._beats(col("_version"))).drop("_version")
            return self._add_changes(state, self._in_files(upserts_df, size), metadata)

    def delete(
        self, deletions: DataFrame, metadata: Mapping[str, Any] | None = None
    ) -> int:
        """Delete each id up to a given version, and return the number of tombstones written.

        ``deletions`` needs only the id and version columns; other tombstone columns are null unless supplied. That
        version and all lower ones are deleted, even if they arrive late, so deletes and upserts may come in any order.
        A higher version is kept, or restores the id. Deleted rows are removed from their partition's current files
        by the next compaction; to purge them from disk immediately, use an ``IndexedDataset``.
        """
        return self.merge(self.read([]).limit(0), metadata, deletions=deletions)

    def insert(self, df: DataFrame, metadata: Mapping[str, Any] | None = None) -> int:
        """Insert new rows without checking for existing ids, and return the count. Also commits ``metadata``."""
        return self._add_new(self._state(df), self._with_homes(df), metadata)

    def append(self, df: DataFrame, batch_id: int) -> int:
        """Insert a streaming micro-batch, skipping batches that are replayed after a restart."""
        return (
            self.insert(df, {"batch_id": batch_id})
            if batch_id > self.notes().get("batch_id", -1)
            else 0
        )

    def compact(self, file_bytes: int | None = None) -> None:
        """Merge the changes into their partitions as files of about ``file_bytes``, dropping superseded rows.

        A partition is rewritten only if it has changed or a larger target size would reduce its file count. It never
        ends up with more files than currently contain its rows.
        """
        file_bytes = self.upkeep.file_bytes if file_bytes is None else file_bytes
        if file_bytes <= 0:
            raise ParameterError(f"files cannot have a size of {file_bytes} bytes")
        state = self._state()
        stats = self._usage(state)
        if not (plan := _plan_compaction(stats, state.changes, file_bytes)):
            return
        old_groups = [stats[name].packed for name in plan]
        new_groups = [
            FileGroup(
                group.name,
                1 - group.turn,
                received=group.received + stats[group.name].entered,
                packed_for=file_bytes,
            )
            for group in old_groups
        ]
        folders_df = create_lookup_table(
            self.spark,
            ((group.name, group.folder) for group in new_groups),
            f"{HOME} string, {FOLDER_PATH_COLUMN} string",
        )
        splits_df = repartition_into_splits(
            self._current(state, plan).join(folders_df, HOME), HOME, self.ids, plan
        )
        state.files.write(
            splits_df.drop(SPLIT_COLUMN, LEAVES).withColumn(
                COMMIT, lit(state.commit + 1)
            )
        )
        self._commit(
            state,
            state.files.counted(new_groups, state.commit + 1),
            [*state.changes, *old_groups],
        )

    def inventory(self, keys: Iterable[str]) -> DataFrame:
        """Return per-key stats: all-time ``rows_received``, ``rows_stored`` (including superseded) and ``files``."""
        stats, rows = self._usage(self._state()), []
        for key in keys:
            base, added, _, change_files = stats.get(
                folder_name(key), _PartitionStats(FileGroup(key))
            )
            rows.append(
                (
                    key,
                    base.received + added,
                    base.rows + added,
                    base.files + change_files,
                )
            )
        return create_small_table(
            self.spark,
            rows,
            f"{KEY} string, rows_received bigint, rows_stored bigint, files bigint",
        )

    def _state(self, incoming_df: DataFrame | None = None) -> _TableState:
        """Load the latest committed state and validate the schema of ``incoming_df``, if given."""
        if commit := self._commits.versions():
            record = self._commits.load(commit)
            store = FileGroupStore(
                self.spark, self.path, StructType.fromJson(record["schema"]), self.ids
            )
            if record["ids"] != self.ids:
                raise SchemaError(
                    f"the rows of {self.path} are identified by {record['ids']}"
                )
            if incoming_df is not None and dict(incoming_df.dtypes) != column_types(
                store.schema
            ):
                raise SchemaError(
                    f"the rows of {self.path} have the columns {column_types(store.schema)}"
                )
            return _TableState(
                commit,
                store,
                [FileGroup(**group) for group in record["parts"]],
                record["notes"],
            )
        if incoming_df is None:
            raise MissingDatasetError(f"no table is stored at {self.path}")
        return _TableState(
            0, FileGroupStore(self.spark, self.path, incoming_df.schema, self.ids)
        )

    def _commit(
        self,
        state: _TableState,
        added: Iterable[FileGroup],
        removed: Collection[FileGroup] = (),
    ) -> _TableState:
        min_index_bytes, removed = (
            self.upkeep.file_bytes / self.upkeep.most_changes,
            set(removed),
        )
        groups = [
            group for group in state.parts if group not in removed
        ] + state.files.describe(added, min_index_bytes)
        record = {
            "schema": state.files.schema.jsonValue(),
            "ids": self.ids,
            "notes": state.notes,
        }
        self._commits.save(
            record | {"parts": list(map(asdict, groups))}, after=state.commit
        )
        return replace(state, commit=state.commit + 1, parts=groups)

    def _current(
        self, state: _TableState, partitions: Collection[str] | None
    ) -> DataFrame:
        def partition_filter(column: str) -> Column:
            return (
                col(column) != DELETED
                if partitions is None
                else has_key(partitions, column)
            )

        df = state.files.read(state.holding(partitions)).filter(partition_filter(HOME))
        if not (
            update_groups := [group for group in state.changes if group.replacing_size]
        ):
            return df
        updates = (
            state.files.read(update_groups)
            .filter(partition_filter(LEAVES))
            .groupBy(struct(*self.ids).alias("_replaced"))
        )
        updates = updates.agg(F.max(COMMIT).alias("_replaced_at"))
        if sum(group.replacing_size for group in update_groups) <= MAX_BROADCAST_BYTES:
            updates = broadcast(updates)
        is_replaced = (struct(*self.ids) == col("_replaced")) & (
            col(COMMIT) < col("_replaced_at")
        )
        return df.join(updates, is_replaced, "left_anti")

    def _rivals(
        self, state: _TableState, ids_df: DataFrame, row_count: int | None = None
    ) -> DataFrame:
        partitions = None
        if KEY in self.ids and state.packed:
            partition_rows = collect_bounded(
                ids_df.select(folder_name_expr(self.home())).distinct()
            )
            partitions = {DELETED, *(name for (name,) in partition_rows)}
        ids_df = ids_df.select(
            [col(name).cast(state.files.schema[name].dataType) for name in self.ids]
        )
        return state.files.search(state.holding(partitions), ids_df, row_count).join(
            ids_df, self.ids, "left_semi"
        )

    def _with_homes(self, df: DataFrame) -> DataFrame:
        return df.withColumn(HOME, folder_name_expr(self.home()))

    def _tombstones(self, state: _TableState, deletions: DataFrame) -> DataFrame:
        try:
            deletions.select(*self.ids, self.version)
        except AnalysisException:
            raise SchemaError(
                f"deletions from {self.path} need {self.ids} and the version"
            ) from None
        column_exprs = (
            (col(column.name) if column.name in deletions.columns else lit(None)).cast(
                column.dataType
            )
            for column in state.files.schema.toNullable()
        )
        return deletions.select(*column_exprs, lit(DELETED)).toDF(
            *state.files.schema.names, HOME
        )

    def _beats(self, stored_version: Column) -> Column:
        """Return whether an incoming row supersedes the stored one. Null versions rank lowest; tombstones win ties."""
        is_newer = coalesce(self.version > stored_version, self.version.isNotNull())
        deletes_current = (
            (col(HOME) == DELETED)
            & (col(LEAVES) != DELETED)
            & self.version.eqNullSafe(stored_version)
        )
        return col(LEAVES).isNull() | is_newer | deletes_current

    def _in_files(self, df: DataFrame, size: int) -> DataFrame:
        """Range-partition ``df``, estimated at ``size`` bytes, into one task per output file."""
        num_files = max(ceil(size / self.upkeep.file_bytes), 1)
        partitioned_df = df.withColumn(
            "_task", spark_partition_id()
        ).repartitionByRange(num_files, *self.ids, "_task")
        return partitioned_df.drop("_task")

    def _write_changes(self, state: _TableState, df: DataFrame) -> FileGroup:
        """Write to the next free folder in a ring, so a removed file group's folder is not reused immediately."""
        used_slots = {group.turn for group in state.changes}
        ring_size = 2 * self.upkeep.most_changes
        slot = next(
            slot for slot in count(state.commit % ring_size) if slot not in used_slots
        )
        id_size = sum(
            octet_length(col(name).cast("string")) + _BYTES_PER_CELL
            for name in self.ids
        )
        metric_exprs = {
            "rows": F.count("*"),
            "identified": F.count(id_size),
            "replacing_rows": F.count(LEAVES),
            "replacing_size": total(when(col(LEAVES).isNotNull(), id_size)),
        }
        observation = Observation()
        observed_df = df.observe(
            observation, *(expr.alias(name) for name, expr in metric_exprs.items())
        )
        state.files.write(
            observed_df.withColumn(FOLDER_PATH_COLUMN, lit(part_folder(CHANGES, slot)))
        )
        metrics = dict(observation.get)
        if null_id_count := metrics["rows"] - metrics.pop("identified"):
            raise CheckFailedError(
                f"{null_id_count} rows for {self.path} have a null in {self.ids}"
            )
        return FileGroup(CHANGES, slot, commit=state.commit + 1, **metrics)

    def _add_new(
        self,
        state: _TableState,
        df: DataFrame,
        metadata: Mapping[str, Any] | None,
        rebalance: bool = True,
    ) -> int:
        inserts_df = df.withColumn(LEAVES, lit(None).cast("string"))
        return self._add_changes(
            state,
            inserts_df.hint("rebalance", *self.ids) if rebalance else inserts_df,
            metadata,
        )

    def _add_changes(
        self,
        state: _TableState,
        changes_df: DataFrame,
        metadata: Mapping[str, Any] | None,
    ) -> int:
        group = self._write_changes(
            state, changes_df.withColumn(COMMIT, lit(state.commit + 1))
        )
        if group.rows or metadata or not state.commit:
            self._tidy(
                self._commit(
                    replace(state, notes=metadata or state.notes),
                    [group] if group.rows else [],
                )
            )
        return group.rows

    def _tidy(self, state: _TableState) -> None:
        changes = sorted(state.changes, key=lambda group: group.size)
        cumulative_bytes = list(
            accumulate((group.size for group in changes), initial=0)
        )
        base_bytes = sum(group.size for group in state.packed.values())
        too_many_groups = len(changes) > self.upkeep.most_changes
        bulk_loads = (
            []
            if too_many_groups
            else takewhile(
                lambda group: group.size >= self.upkeep.file_bytes, state.changes
            )
        )
        bulk_bytes = sum(
            group.size * (1 - group.replacing_rows / group.rows) for group in bulk_loads
        )
        max_change_bytes = max(
            self.upkeep.file_bytes, self.upkeep.change_share * (base_bytes + bulk_bytes)
        )
        if (
            cumulative_bytes[-1] - bulk_bytes > max_change_bytes
            and not self.upkeep.keep_history
        ):
            self.compact()
        elif too_many_groups:
            # Only rewrite a file group if merging grows it by at least 50%.
            oversized_indices = (
                i
                for i in range(2, len(changes))
                if changes[i].size > 2 * cumulative_bytes[i]
            )
            smallest_groups = changes[: next(oversized_indices, None)]
            merged_df = self._in_files(
                state.files.read(smallest_groups),
                cumulative_bytes[len(smallest_groups)],
            )
            self._commit(
                state, [self._write_changes(state, merged_df)], smallest_groups
            )

    def _usage(self, state: _TableState) -> dict[str, _PartitionStats]:
        """Return per-partition stats. File groups are immutable, so inventory and compaction share one cached scan."""
        cached_groups, stats = self._last_usage
        if cached_groups == state.parts:
            return stats
        stats = {name: _PartitionStats(group) for name, group in state.packed.items()}
        if not state.changes:
            return stats
        events_df = state.files.read(state.changes).select(
            posexplode(array(HOME, LEAVES)), "_metadata.file_path"
        )
        is_added = col("pos") == 0
        aggs = (
            count_if(is_added),
            count_if(~is_added),
            count_distinct(when(is_added, col("file_path"))),
        )
        for name, *counts in collect_bounded(
            events_df.dropna().groupBy("col").agg(*aggs)
        ):
            stats[name] = _PartitionStats(
                stats[name].packed if name in stats else FileGroup(name), *counts
            )
        self._last_usage = state.parts, stats
        return stats


def _plan_compaction(
    stats: Mapping[str, _PartitionStats], changes: Sequence[FileGroup], file_bytes: int
) -> dict[str, SplitSpec]:
    """Select the partitions to rewrite and estimate the row and file count of each."""
    avg_row_bytes = sum(group.size for group in changes) / max(
        sum(group.rows for group in changes), 1
    )
    plan = {}
    for name, (base, added, removed, change_files) in stats.items():
        num_rows = max(base.rows + added - removed, 1)
        num_files = ceil(
            num_rows
            * (base.size / base.rows if base.rows > added else avg_row_bytes)
            / file_bytes
        )
        if (
            added
            or removed
            or (file_bytes > base.packed_for and num_files < base.files)
        ):
            plan[name] = SplitSpec(num_rows, min(num_files, base.files + change_files))
    return plan


class ChangeDataset(ChangeTable, DeclaredKeyDataset):
    """A ``ChangeTable`` with declared keys. Rows with any other key are quarantined."""

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        keys: Sequence[str],
        ids: Sequence[str],
        version: Column | str | None = None,
        upkeep: Upkeep = Upkeep(),
    ):
        ChangeTable.__init__(self, spark, path, ids, version, upkeep)
        DeclaredKeyDataset.__init__(self, keys)

    def __repr__(self) -> str:
        return f"ChangeDataset({self.path!r}, {len(self.keys)} keys)"

    def home(self) -> Column:
        """Return the partition key expression, which is null for undeclared keys."""
        return when(has_key(self.keys), col(KEY))

    def load(self, keys: Iterable[str] | None = None) -> DataFrame:
        """Load the current rows for the given declared keys (default: all)."""
        return self.read(self.choose(keys))

    def available_keys(self) -> list[str]:
        """Return the declared keys that have current rows, in declaration order."""
        if not self.is_stored():
            return []
        return list(
            self.choose(
                row[KEY] for row in collect_bounded(self.load().select(KEY).distinct())
            )
        )
