"""Upsert newer row versions into a partitioned table."""

import json
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, collect_set, max_by

from keyloom.functions.keys import KEY
from keyloom.operators.per_key import union_all
from keyloom.sources import storage
from keyloom.sources.keyed_table import MAX_KEYS_WITHOUT_SHUFFLE, KeyedTable
from keyloom.sources.scratch import ScratchFolder

_PENDING_MERGE_FILE = "_unfinished_merge.json"


def upsert(
    table: KeyedTable, batch_df: DataFrame, ids: Sequence[str], version: Column | str
) -> set[str | None]:
    """Merge ``batch_df`` into ``table``, inserting new ids and replacing rows that have an older ``version``.

    ``batch_df`` is evaluated once; it must have one version per id and no null ids. An id whose partition key changes
    is removed from its old partition. Quarantined rows still take precedence over late-arriving older versions. Only
    changed partitions are rewritten, and their keys are returned, so replaying a batch is a no-op.

    Only ids and versions are read from the other partitions, and they are not shuffled as long as the batch is small
    enough to broadcast. Each changed partition is written once.

    Spark commits partitions one at a time, so a crash could duplicate or lose a row that moves between partitions.
    The updates are therefore first staged in a hidden directory inside the table, and the next merge replays them if
    this one is interrupted. Assumes a single writer.
    """
    _recover_interrupted_merge(table)
    if not table.stored_folders():
        return table.replace(batch_df)

    spark = table.spark
    with ScratchFolder(spark, "batch") as scratch, ScratchFolder(
        spark, "merge", within=table.path
    ) as journal:
        batch_df, metrics = scratch.keep(batch_df, homes=_homes(table.home()))
        # If the partition key is part of the id, rows cannot move, so only the batch's partitions need scanning.
        existing_df = table.read(
            [key for (key,) in metrics["homes"]] if KEY in ids else None
        )
        updates_path = f"{journal.path}/winners"
        if keys := _stage_updates(
            table,
            find_newer_rows(table, existing_df, batch_df, ids, version),
            updates_path,
        ):
            manifest = {
                "winners": updates_path.removeprefix(table.path),
                "ids": list(ids),
                "keys": list(keys),
            }
            journal.outlast_a_failure()
            storage.write_text(
                spark,
                f"{table.path}/{_PENDING_MERGE_FILE}",
                json.dumps(manifest | {"stale": _list_staging_dirs(table)}),
            )
            _apply_updates(table, table.read(keys), **manifest)
    return keys


def find_newer_rows(
    table: KeyedTable,
    existing_df: DataFrame,
    batch_df: DataFrame,
    ids: Sequence[str],
    version: Column | str,
) -> DataFrame:
    """Return batch rows with a new id or newer version, with any previous partition key in the ``_leaves`` array."""
    version = col(version) if isinstance(version, str) else version
    existing_by_id = existing_df.join(
        batch_df.select(*ids), list(ids), "left_semi"
    ).groupBy(*ids)
    latest_df = existing_by_id.agg(
        F.max(version).alias("_version"),
        max_by(array(table.home()), version).alias("_leaves"),
    )
    joined_df = batch_df.join(latest_df, list(ids), "left")
    return joined_df.filter(
        col("_version").isNull() | (version > col("_version"))
    ).select(*batch_df.columns, "_leaves")


def _homes(key: Column) -> Column:
    # Wrap keys in arrays because ``collect_set`` would drop the null key of quarantined rows.
    return collect_set(array(key))


def _stage_updates(table: KeyedTable, winners: DataFrame, path: str) -> set[str | None]:
    """Write the updates to ``path`` and return their old and new partition keys."""
    observation = Observation()
    observed_df = winners.observe(
        observation,
        _homes(table.home()).alias("entered"),
        collect_set("_leaves").alias("left"),
    )
    observed_df.drop("_leaves").write.parquet(path)
    return {key for (key,) in observation.get["entered"] + observation.get["left"]}


def _apply_updates(
    table: KeyedTable,
    existing_df: DataFrame,
    winners: str,
    ids: list[str],
    keys: list[str | None],
) -> None:
    """Rewrite the partitions for ``keys``. Idempotent: ``existing_df`` may already include the staged updates."""
    updates_df = table.spark.read.parquet(table.path + winners)
    merged_df = updates_df.unionByName(
        existing_df.join(updates_df.select(ids), ids, "left_anti")
    )
    table.replace(merged_df, keys, rebalance=len(keys) > MAX_KEYS_WITHOUT_SHUFFLE)
    storage.write_text(table.spark, f"{table.path}/{_PENDING_MERGE_FILE}", "")


def _list_staging_dirs(table: KeyedTable) -> list[str]:
    """List fully written staging directories left behind when Spark was killed before committing their partitions."""
    names = (
        name
        for name in storage.iter_names(table.spark, table.path)
        if name.startswith(".spark-staging-")
    )
    return [
        name
        for name in names
        if storage.exists(table.spark, f"{table.path}/{name}/_SUCCESS")
    ]


def _recover_interrupted_merge(table: KeyedTable) -> None:
    if not (
        manifest_json := storage.read_text(
            table.spark, f"{table.path}/{_PENDING_MERGE_FILE}"
        )
    ):
        return
    manifest = json.loads(manifest_json)
    # The partition being committed may be missing from the table, so a staged copy takes precedence.
    keys, staged_dfs, schema = set(manifest["keys"]), [], table.read([]).schema
    for staging_dir in set(_list_staging_dirs(table)).difference(manifest.pop("stale")):
        staged_table = KeyedTable(
            table.spark, f"{table.path}/{staging_dir}", schema, table.file_format
        )
        staged_dfs.append(staged_table.read(keys))
        partition_dirs = staged_table.stored_folders()
        keys = {key for key in keys if staged_table.folder(key) not in partition_dirs}
    _apply_updates(table, union_all([table.read(keys), *staged_dfs]), **manifest)
