"""Versioned tables with atomic commits and time travel.

Each save writes its rows once, to a new folder that is invisible to readers, then commits a manifest that maps each
partition to its folder. Readers rely only on manifests, so after a failure at any point they see either the complete
old version or the complete new one, and later saves do not affect reads in progress. Files are never modified or
deleted.
"""

import uuid
from collections import defaultdict
from collections.abc import Iterable, Mapping, Sequence
from dataclasses import asdict, dataclass, field, replace
from functools import reduce
from typing import Any, Literal, NamedTuple, Self

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit
from pyspark.sql.types import StructType

from keyloom.errors import DeclarationError, MissingDatasetError, SchemaError
from keyloom.layouts.folders import scan
from keyloom.layouts.schemas import conform_to_schema, widen
from keyloom.operators.per_key import union_all
from keyloom.sources import storage
from keyloom.sources.datasets import DocumentDataset, FileDataset, column_types
from keyloom.sources.keyed_table import KEY_FOLDER_COLUMN, folder_name
from keyloom.sources.partitioned import DeclaredKeyDataset, PartitionedDataset


@dataclass(frozen=True)
class SaveEntry:
    """A manifest entry: a data folder, its schema (``columns``) and the keys that are read from it."""

    folder: str
    columns: Mapping[str, Any]
    keys: Sequence[str] = ()

    @property
    def schema(self) -> StructType:
        """The columns as a nullable Spark schema."""
        return StructType.fromJson(self.columns).toNullable()


@dataclass(frozen=True)
class StagedWrite:
    """Written but unpublished data, and the keys whose partitions it will overwrite or truncate."""

    save: SaveEntry
    replacing: Sequence[str]

    def only(self, keys: Iterable[str]) -> Self:
        """Return a copy restricted to ``keys``. Other partitions keep their published data."""
        keys = set(keys)
        entry = replace(self.save, keys=[key for key in self.save.keys if key in keys])
        return type(self)(entry, [key for key in self.replacing if key in keys])


@dataclass(frozen=True)
class Version:
    """A published snapshot: its save entries, all version names up to and including its own, and any ``notes``."""

    names: Sequence[str] = ()
    saves: Sequence[SaveEntry] = ()
    notes: Mapping[str, Any] = field(default_factory=dict)

    @property
    def name(self) -> str:
        """The name this version was published under."""
        return self.names[-1]

    @property
    def folders(self) -> dict[str, str]:
        """The data folder for each key that has rows."""
        return {key: entry.folder for entry in self.saves for key in entry.keys}


class RollbackResult(NamedTuple):
    """The keys changed by a reverted version: those restored, and those superseded by a later version."""

    restored: list[str]
    superseded: list[str]


class _VersionHistory:
    def __init__(self, spark: SparkSession, path: str):
        self.spark, self.path = spark, path.rstrip("/")
        self._records = DocumentDataset(spark, f"{self.path}/versions")

    def names(self) -> list[str]:
        """Return the names of all published versions, oldest first."""
        return list(self._newest().names)

    def version(self, name: str | None = None) -> Version:
        """Return the named version (the latest by default)."""
        latest = self._newest()
        if not latest.names or name not in (None, *latest.names):
            raise MissingDatasetError(
                f"no version {name or 'at all'} is published at {self.path}"
            )
        return latest if name is None else self._read(latest.names.index(name) + 1)

    def restore(self, source_version: str, name: str | None = None) -> None:
        """Republish an earlier version as the latest, without copying data."""
        self._publish(self._newest(), name, self.version(source_version))

    def unused_folders(self, keeping: int) -> list[str]:
        """Return the folders not referenced by the last ``keeping`` versions, including those of aborted saves.

        As long as no save is in progress, they can be archived or deleted without affecting those versions.
        """
        num_versions = self._records.versions()
        retained_versions = (
            self._read(number)
            for number in range(max(num_versions - keeping, 0) + 1, num_versions + 1)
        )
        referenced_folders = {
            entry.folder for version in retained_versions for entry in version.saves
        }
        return [
            self._at(name)
            for name in storage.list_names(self.spark, f"{self.path}/saves")
            if name not in referenced_folders
        ]

    def _at(self, folder: str) -> str:
        return f"{self.path}/saves/{folder}"

    def _newest(self) -> Version:
        return (
            self._read(version_number)
            if (version_number := self._records.versions())
            else Version()
        )

    def _read(self, version_number: int) -> Version:
        manifest = self._records.load(version_number)
        return Version(
            manifest["names"],
            [SaveEntry(**entry) for entry in manifest["saves"]],
            manifest["notes"],
        )

    def _publish(self, latest: Version, name: str | None, snapshot: Version) -> None:
        """Commit ``snapshot`` unless ``name`` is already published, so that reruns are idempotent."""
        if name not in latest.names:
            names = [*latest.names, uuid.uuid4().hex[:12] if name is None else name]
            self._records.save(
                asdict(replace(snapshot, names=names)), after=len(latest.names)
            )


class VersionedTable(_VersionHistory):
    """An unpartitioned table where each save creates a full new snapshot."""

    def exists(self) -> bool:
        """Return whether any version has been published."""
        return self._records.exists()

    def load(self, *, version: str | None = None) -> DataFrame:
        """Load the named version (the latest by default)."""
        [entry] = self.version(version).saves
        return scan(self.spark, f"{self.path}/saves", [entry.folder], entry.schema)

    def save(self, df: DataFrame, name: str | None = None) -> int:
        """Publish ``df`` and return its row count. ``df`` may safely read from this table."""
        if name in self.names():
            return self.load(version=name).count()
        folder = uuid.uuid4().hex
        row_count = FileDataset(self.spark, self._at(folder)).save(df)
        self._publish(
            self._newest(),
            name,
            Version(saves=[SaveEntry(folder, df.schema.jsonValue())]),
        )
        return row_count


class VersionedDataset(_VersionHistory, DeclaredKeyDataset):
    """A versioned dataset partitioned by declared keys. Versions share the files of unchanged partitions.

    With ``overwrite_all``, each save replaces the entire dataset; otherwise keys missing from it are carried over.
    ``evolving`` enables schema evolution: a save may add, omit or widen columns and fields. Existing partitions are not
    rewritten; each is read with its stored schema and cast to the merged schema.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        keys: Sequence[str],
        *,
        on_undeclared: Literal["error", "drop"] = "error",
        overwrite_all: bool = False,
        evolving: bool = False,
    ):
        _VersionHistory.__init__(self, spark, path)
        DeclaredKeyDataset.__init__(self, keys)
        if on_undeclared not in ("error", "drop"):
            raise DeclarationError(
                f"on_undeclared must be 'error' or 'drop', not {on_undeclared!r}"
            )
        self.on_undeclared = on_undeclared
        self.overwrite_all = overwrite_all
        self.evolving = evolving

    def __repr__(self) -> str:
        return f"{type(self).__name__}({self.path!r}, {len(self.keys)} keys)"

    def available_keys(self) -> list[str]:
        """Return the declared keys that have rows in the latest version."""
        stored_keys = {key for entry in self._newest().saves for key in entry.keys}
        return [key for key in self.keys if key in stored_keys]

    def load(
        self, keys: Iterable[str] | None = None, *, version: str | None = None
    ) -> DataFrame:
        """Load the given keys (all by default) from the named version (the latest by default)."""
        return self._gather(self.version(version).saves, keys)

    def load_draft(self, staged: StagedWrite) -> DataFrame:
        """Load a staged write so it can be validated before publishing."""
        return self._gather([staged.save], None)

    def save(self, df: DataFrame, name: str | None = None) -> list[str]:
        """Publish ``df`` as version ``name`` and return the keys written, or an empty list if that version exists.

        A save with no rows for any declared key is rejected and creates no version.
        """
        return [] if name in self.names() else self.publish(self.stage(df), name)

    def rebuild(
        self,
        df: DataFrame,
        keys: Iterable[str] | None = None,
        *,
        rebalance: bool = True,
    ) -> list[str]:
        """Overwrite the given keys (all by default) with ``df`` and return the keys that received rows."""
        return self.publish(self.stage(df, self.choose(keys), rebalance=rebalance))

    def stage(
        self,
        df: DataFrame,
        keys: Sequence[str] | None = None,
        *,
        rebalance: bool = True,
    ) -> StagedWrite:
        """Write the data for a save, or for a rebuild of ``keys``, without making it visible to readers.

        An incompatible schema is rejected before anything is written.
        """
        latest = self._newest()
        entry = SaveEntry(uuid.uuid4().hex, df.schema.jsonValue())
        cleared_keys = (
            [key for existing in latest.saves for key in existing.keys]
            if self.overwrite_all
            else []
        )
        replaced_keys = cleared_keys if keys is None else list(keys)
        self._saves_with(latest, StagedWrite(entry, replaced_keys))
        dataset = PartitionedDataset(
            self.spark,
            self._at(entry.folder),
            self.keys,
            on_undeclared=self.on_undeclared,
        )
        written_keys = (
            dataset.save(df)
            if keys is None
            else dataset.rebuild(df, keys, rebalance=rebalance)
        )
        return StagedWrite(
            replace(entry, keys=written_keys), [*replaced_keys, *written_keys]
        )

    def publish(
        self,
        staged: StagedWrite,
        name: str | None = None,
        notes: Mapping[str, Any] | None = None,
    ) -> list[str]:
        """Commit a staged write as a new version and return the keys written. ``notes`` must be JSON-serializable."""
        latest = self._newest()
        self._publish(
            latest,
            name,
            Version(saves=self._saves_with(latest, staged), notes=notes or {}),
        )
        return [] if name in latest.names else list(staged.save.keys)

    def changed_keys(
        self, old_version: str, new_version: str | None = None
    ) -> list[str]:
        """Return the keys whose files differ between a version and another (default: latest), using only metadata."""
        return self._unshared(self.version(old_version), self.version(new_version))

    def differences(
        self,
        old_version: str,
        new_version: str | None = None,
        count_name: str = "copies",
    ) -> DataFrame:
        """Return each row whose count differs between two versions, with the change in count (negative if removed).

        Shared partitions are skipped. Rows are compared using the merged schema, and are partially aggregated in each
        task before the shuffle.
        """
        versions = self.version(old_version), self.version(new_version)
        old_df, new_df = (
            self._gather(version.saves, self._unshared(*versions))
            for version in versions
        )
        if count_name in (schema := widen(old_df.schema, new_df.schema)).names:
            raise SchemaError(
                f"{self!r} has a column {count_name}; give the count another name"
            )
        signed_df = union_all(
            conform_to_schema(df, schema).withColumn(count_name, lit(sign))
            for df, sign in ((old_df, -1), (new_df, 1))
        )
        return (
            signed_df.groupBy(schema.names)
            .agg(F.sum(count_name).alias(count_name))
            .filter(col(count_name) != 0)
        )

    def roll_back(
        self, source_version: str, keys: Iterable[str], name: str | None = None
    ) -> None:
        """Publish a version that restores only ``keys`` from an earlier version, without copying data."""
        self._take_from(
            self.version(source_version), self.choose(keys), self._newest(), name
        )

    def undo(self, version_to_revert: str, name: str) -> RollbackResult:
        """Revert one version while preserving later changes, and publish the result as ``name``.

        No data is copied. If ``name`` is already published, this is a no-op that returns the original result.
        """
        reverted = self.version(version_to_revert)
        latest = self._newest()
        parent = self._preceding(reverted)
        changed_since = set(
            self._unshared(
                reverted,
                self._preceding(self.version(name)) if name in latest.names else latest,
            )
        )
        changed_keys = self._unshared(parent, reverted)
        result = RollbackResult(
            [key for key in changed_keys if key not in changed_since],
            [key for key in changed_keys if key in changed_since],
        )
        if name not in latest.names:
            self._take_from(parent, result.restored, latest, name)
        return result

    def _preceding(self, version: Version) -> Version:
        return (
            self._read(len(version.names) - 1) if len(version.names) > 1 else Version()
        )

    def _unshared(self, left: Version, right: Version) -> list[str]:
        left_folders = left.folders
        right_folders = right.folders
        return [
            key for key in self.keys if left_folders.get(key) != right_folders.get(key)
        ]

    def _take_from(
        self, source: Version, keys: Sequence[str], latest: Version, name: str | None
    ) -> None:
        entries = self._saves_with(
            latest, StagedWrite(replace(latest.saves[-1], keys=()), keys)
        )
        for staged in (StagedWrite(entry, ()).only(keys) for entry in source.saves):
            if staged.save.keys:
                entries = self._saves_with(Version(saves=entries), staged)
        self._publish(latest, name, Version(saves=entries))

    def _saves_with(self, version: Version, staged: StagedWrite) -> list[SaveEntry]:
        """Check schema compatibility and return the entries that result from applying ``staged`` to ``version``."""
        replaced_keys = set(staged.replacing)
        pruned_entries = (
            replace(entry, keys=[key for key in entry.keys if key not in replaced_keys])
            for entry in version.saves
        )
        entries = [entry for entry in pruned_entries if entry.keys]
        if self.evolving:
            reduce(widen, (entry.schema for entry in (*entries, staged.save)))
        elif entries and column_types(entries[-1].schema) != column_types(
            staged.save.schema
        ):
            raise SchemaError(
                f"the other partitions of {self.path} have the columns {column_types(entries[-1].schema)}"
            )
        return [*entries, staged.save] if staged.save.keys or not entries else entries

    def _gather(
        self, entries: Sequence[SaveEntry], keys: Iterable[str] | None
    ) -> DataFrame:
        """Read the given keys with one scan per distinct schema, regardless of the number of entries and keys."""
        selected_keys = set(self.choose(keys))
        folders_by_schema = defaultdict(list)
        for entry in entries:
            folders_by_schema[entry.schema] += [
                f"{entry.folder}/{KEY_FOLDER_COLUMN}={folder_name(key)}"
                for key in entry.keys
                if key in selected_keys
            ]
        dfs = [
            scan(self.spark, f"{self.path}/saves", paths, schema)
            for schema, paths in folders_by_schema.items()
        ]
        return (
            dfs[0]
            if len(dfs) == 1
            else union_all(
                conform_to_schema(df, reduce(widen, folders_by_schema)) for df in dfs
            )
        )
