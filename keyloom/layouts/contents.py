"""Content-based partition versioning, so the cost of a reload depends only on what changed.

Each partition has a hash tree. Rows are bucketed by their hash, a bucket's checksum is the sum of its row hashes, and
the content version is a hash of the sum over all buckets. Sums are order-independent, so each task aggregates its own
rows. Matching versions show that a partition is unchanged without reading its rows. When they differ, only the rows
in mismatched buckets are compared. Hashes are 128 bits and do not protect against deliberate tampering.
"""

import hashlib
import json
from collections.abc import Callable, Iterable, Mapping, Sequence
from dataclasses import replace
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat,
    lit,
    pmod,
    struct,
    to_json,
    when,
    xxhash64,
)
from pyspark.sql.types import StructType

from keyloom.errors import PartitionKeyMismatchError
from keyloom.functions.keys import KEY, has_key
from keyloom.functions.measures import total
from keyloom.layouts.folders import scan
from keyloom.layouts.versions import StagedWrite, SaveEntry, VersionedDataset
from keyloom.operators.routing import KeyMapping, route
from keyloom.plans.threads import run_concurrently
from keyloom.sources import storage
from keyloom.sources.lookups import collect_bounded
from keyloom.sources.partitioned import DeclaredKeyDataset
from keyloom.sources.scratch import ScratchFolder

BUCKETS = 4096

_LEAF_KEY_COLUMNS = [KEY, "_bucket"]
_CHECKSUM_COLUMNS = ["rows", "first", "second"]
_LOSSLESS_JSON_OPTIONS = {
    "ignoreNullFields": "false",
    "timeZone": "UTC",
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
    "timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS",
}


def _hash_values(values: object) -> str:
    return hashlib.sha256(json.dumps(values).encode()).hexdigest()[:32]


EMPTY_CONTENT_HASH = _hash_values([0] * len(_CHECKSUM_COLUMNS))


class RefreshOutcome(NamedTuple):
    """The result of refreshing one partition. An updated row counts as one removed and one added."""

    old_version: str
    new_version: str
    rows_added: int = 0
    rows_removed: int = 0


class _StagedRefresh(NamedTuple):
    """An unpublished refresh: the staged write, plus each key's new version and added/removed row counts."""

    draft: StagedWrite
    versions: Mapping[str, str]
    counts: Mapping[str, Sequence[int]]


def _create_empty_write(df: DataFrame) -> StagedWrite:
    return StagedWrite(SaveEntry("", df.schema.jsonValue()), ())


def _mark_as_added(df: DataFrame) -> DataFrame:
    return df.withColumn("copies", lit(1).cast("bigint"))


def _with_digests(df: DataFrame) -> DataFrame:
    # Hash the row as JSON, because hashing the columns directly cannot distinguish (null, 1) from (1, null).
    values = (
        struct("*")[name].alias(name) for name in sorted(df.columns) if name != KEY
    )
    json_df = df.withColumn("_text", to_json(struct(*values), _LOSSLESS_JSON_OPTIONS))
    hashed_df = json_df.withColumns(
        {"_first": xxhash64(lit(1), "_text"), "_second": xxhash64(lit(2), "_text")}
    )
    return hashed_df.withColumn(
        "_bucket", pmod("_first", lit(BUCKETS)).cast("int")
    ).drop("_text")


def _leaves(hashed_df: DataFrame) -> DataFrame:
    sums = (
        F.sum(col(f"_{name}").cast("decimal(28)")).alias(name)
        for name in _CHECKSUM_COLUMNS[1:]
    )
    return hashed_df.groupBy(_LEAF_KEY_COLUMNS).agg(F.count("*").alias("rows"), *sums)


def _compute_partition_versions(
    checksums_df: DataFrame,
) -> tuple[dict[str, str], dict[str, int]]:
    """Return the content version and row count of each non-empty partition."""
    roots = collect_bounded(checksums_df.groupBy(KEY).sum(*_CHECKSUM_COLUMNS))
    return {key: _hash_values(list(map(int, sums))) for key, *sums in roots}, {
        key: count for key, count, *_ in roots
    }


class TrackedDataset(DeclaredKeyDataset):
    """A dataset that tracks each partition's content version and keeps a row-level changelog.

    Rows, versions and changes are published atomically as a version of ``stored``.
    """

    def __init__(self, spark: SparkSession, path: str, keys: Sequence[str]):
        super().__init__(keys)
        self.spark = spark
        self.stored = VersionedDataset(spark, path, keys)
        self._records = f"{self.stored.path}/contents"

    def __repr__(self) -> str:
        return f"TrackedDataset({self.stored.path!r}, {len(self.keys)} keys)"

    def load(self, keys: Iterable[str] | None = None) -> DataFrame:
        """Load the rows for the given declared keys (default: all)."""
        return self.stored.load(keys)

    def available_keys(self) -> list[str]:
        """Return the declared keys that have rows, in declaration order."""
        return self.stored.available_keys()

    def content_versions(self) -> dict[str, str]:
        """Return each declared key's content version. Identical rows give the same version, whatever the order or key."""
        versions = self._notes()["versions"]
        return {key: versions.get(key, EMPTY_CONTENT_HASH) for key in self.keys}

    def changes(self, since: int = 0) -> DataFrame:
        """Return the changelog rows with a ``refresh`` number above ``since``. No-op refreshes are not numbered.

        ``copies`` is the number of times a row was added, and is negative for removals.
        """
        schema = (
            StructType(list(self.load([]).schema))
            .add("copies", "long")
            .add("refresh", "integer")
        )
        return scan(
            self.spark,
            self._records,
            (f"{save}/changes" for save in self._notes()["saves"][since:]),
            schema,
        )

    def refresh(
        self,
        df: DataFrame,
        keys: Iterable[str] | None = None,
        input_hashes: Mapping[str, str] | None = None,
    ) -> dict[str, RefreshOutcome]:
        """Overwrite the given keys (default: all) with ``df``, writing only the partitions that changed.

        ``df`` is evaluated once. ``input_hashes`` maps each key to a fingerprint of the inputs it was computed from.
        """
        target_keys = self.choose(keys)
        metadata = self._notes()
        old_versions = self.content_versions()
        # The changelog reserves these column names, so it cannot serve as an exact copy of input that uses them.
        no_reserved_columns = {"copies", "refresh"}.isdisjoint(
            map(str.lower, df.columns)
        )
        if no_reserved_columns and all(
            old_versions[key] == EMPTY_CONTENT_HASH for key in target_keys
        ):
            staged, versions, counts = self._stage_all(df, target_keys)
        else:
            staged, versions, counts = self._stage_changed(
                df, target_keys, old_versions
            )

        new_versions = {
            key: versions.get(key, EMPTY_CONTENT_HASH) for key in target_keys
        }
        changed_keys = [
            key for key in target_keys if new_versions[key] != old_versions[key]
        ]
        new_metadata = {
            "versions": metadata["versions"] | new_versions,
            "made_from": metadata["made_from"]
            | dict.fromkeys(changed_keys)
            | dict(input_hashes or {}),
            "saves": metadata["saves"] + ([staged.save.folder] if changed_keys else []),
        }
        if new_metadata != metadata or not self.stored.names():
            self.stored.publish(staged, notes=new_metadata)
        return {
            key: RefreshOutcome(
                old_versions[key], new_versions[key], *counts.get(key, ())
            )
            for key in target_keys
        }

    def refresh_from(
        self,
        upstream: "TrackedDataset",
        mapping: KeyMapping,
        transform: Callable[[DataFrame], DataFrame],
        recipe: str = "",
    ) -> dict[str, RefreshOutcome]:
        """Recompute the keys whose upstream content changed since they were last computed, and return their outcomes.

        ``transform`` receives the upstream rows mapped to their target keys. Change ``recipe`` whenever its code
        changes. No state is passed between refreshes, so an interrupted pipeline can be resumed by rerunning it.
        """
        versions = upstream.content_versions()
        inputs_by_key = {key: {} for key in self.keys}
        for key, target in mapping.pairs:
            inputs_by_key[target][key] = versions[key]
        input_hashes = {
            key: _hash_values([recipe, inputs]) for key, inputs in inputs_by_key.items()
        }
        stored_hashes = self._notes()["made_from"]
        stale = {
            key: input_hash
            for key, input_hash in input_hashes.items()
            if stored_hashes.get(key) != input_hash
        }
        if not stale and self.stored.names():
            return {}
        stale_mapping = mapping.into(stale)
        return self.refresh(
            transform(
                route(
                    upstream.load(stale_mapping.mapped),
                    stale_mapping,
                    on_unmapped="drop",
                )
            ),
            stale,
            stale,
        )

    def _notes(self) -> Mapping:
        return (
            self.stored.version().notes
            if self.stored.names()
            else {"versions": {}, "made_from": {}, "saves": []}
        )

    def _stage_all(self, df: DataFrame, keys: Sequence[str]) -> _StagedRefresh:
        """Stage a load into empty partitions. Every row is an insert, so the changelog doubles as the working copy."""
        with ScratchFolder(self.spark, "contents", within=self._records) as scratch:
            new_df = self._write_changes(scratch.path, _mark_as_added(df)).select(
                df.columns
            )
            staged = self.stored.stage(new_df, keys)
            if not staged.save.keys:
                return _StagedRefresh(_create_empty_write(df), {}, {})
            versions, counts = _compute_partition_versions(
                self._write_leaves(staged, _leaves(_with_digests(new_df)))
            )
            storage.move(
                self.spark,
                f"{scratch.path}/changes",
                f"{self._records}/{staged.save.folder}/changes",
            )
        return _StagedRefresh(
            staged.only(versions),
            versions,
            {key: (count, 0) for key, count in counts.items()},
        )

    def _stage_changed(
        self, df: DataFrame, keys: Sequence[str], old_versions: Mapping[str, str]
    ) -> _StagedRefresh:
        """Materialize ``df`` to compute its versions, then stage only the keys that differ from ``old_versions``."""
        with ScratchFolder(self.spark, "contents") as scratch:
            new_df, _ = scratch.keep(_with_digests(df))
            checksums_df, _ = scratch.keep(_leaves(new_df))
            versions, _ = _compute_partition_versions(checksums_df)
            if unexpected_keys := versions.keys() - set(keys):
                raise PartitionKeyMismatchError(
                    f"{self!r} may not be given rows of {sorted(unexpected_keys, key=str)}"
                )
            if not (
                changed_keys := [
                    key
                    for key in keys
                    if versions.get(key, EMPTY_CONTENT_HASH) != old_versions[key]
                ]
            ):
                return _StagedRefresh(_create_empty_write(df), versions, {})
            new_df, checksums_df = (
                table.filter(has_key(changed_keys)) for table in (new_df, checksums_df)
            )
            staged = self.stored.stage(new_df.select(df.columns), changed_keys)
            changes_df = self._differences(new_df, checksums_df, changed_keys, scratch)
            return _StagedRefresh(
                staged, versions, self._record(staged, checksums_df, changes_df)
            )

    def _differences(
        self,
        new_df: DataFrame,
        checksums_df: DataFrame,
        keys: list[str],
        scratch: ScratchFolder,
    ) -> DataFrame:
        """Return the changed rows for ``keys`` with their net ``copies``. Rows in matching buckets are not shuffled."""
        hash_columns = ["_first", "_second", "_bucket"]
        key_set = set(keys)
        saves = self.stored.version().saves if self.stored.names() else []
        saves = [
            replace(save, keys=matched_keys)
            for save in saves
            if (matched_keys := key_set.intersection(save.keys))
        ]
        if not saves:
            return _mark_as_added(new_df.drop(*hash_columns))

        old_checksums_df = scan(
            self.spark, self._records, (f"{save.folder}/leaves" for save in saves)
        )
        owners = (f"{save.folder}/{key}" for save in saves for key in save.keys)
        old_checksums_df = old_checksums_df.filter(has_key(owners, "owner")).drop(
            "owner"
        )
        unmatched_df = (
            checksums_df.unionByName(old_checksums_df)
            .groupBy(*_LEAF_KEY_COLUMNS, *_CHECKSUM_COLUMNS)
            .count()
            .filter("count = 1")
        )
        changed_buckets_df, _ = scratch.keep(unmatched_df.select(_LEAF_KEY_COLUMNS))

        # Spark joins each side of the union separately. Identical filters let them share one scan of the buckets.
        old_df = _with_digests(self.load(keys).filter(has_key(keys))).withColumn(
            "copies", lit(-1)
        )
        candidates_df = (
            new_df.withColumn("copies", lit(1))
            .unionByName(old_df)
            .join(changed_buckets_df, _LEAF_KEY_COLUMNS, "left_semi")
        )
        columns = new_df.drop(*hash_columns).columns
        return (
            candidates_df.groupBy(columns)
            .agg(F.sum("copies").alias("copies"))
            .filter("copies <> 0")
        )

    def _record(
        self, staged: StagedWrite, checksums_df: DataFrame, changes_df: DataFrame
    ) -> dict[str, list[int]]:
        """Persist a staged write's bucket checksums and changelog, and return added/removed row counts per key."""
        folder = f"{self._records}/{staged.save.folder}"
        copies = col("copies")
        writes = [
            lambda: self._write_leaves(staged, checksums_df),
            lambda: self._write_changes(folder, changes_df),
        ]
        _, written_df = run_concurrently(self.spark, writes)
        counts_df = written_df.groupBy(KEY).agg(
            total(when(copies > 0, copies)), total(when(copies < 0, -copies))
        )
        return {key: counts for key, *counts in collect_bounded(counts_df)}

    def _write_leaves(self, staged: StagedWrite, checksums_df: DataFrame) -> DataFrame:
        folder = f"{self._records}/{staged.save.folder}"
        checksums_df.withColumn(
            "owner", concat(lit(f"{staged.save.folder}/"), KEY)
        ).write.parquet(f"{folder}/leaves")
        return scan(self.spark, folder, ["leaves"], checksums_df.schema)

    def _write_changes(self, folder: str, changes_df: DataFrame) -> DataFrame:
        changes_df.withColumn(
            "refresh", lit(len(self._notes()["saves"]) + 1)
        ).write.parquet(f"{folder}/changes")
        return scan(self.spark, folder, ["changes"], changes_df.schema)
