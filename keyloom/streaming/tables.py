"""Streaming appends and upserts into partitioned tables.

No watermark is set, so late rows are never dropped and a row with a bad timestamp cannot affect other rows.
"""

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql.functions import concat_ws, monotonically_increasing_id

from keyloom.deliveries import paths
from keyloom.functions.keys import KEY
from keyloom.layouts.changes import ChangeTable
from keyloom.operators.versions import keep_latest
from keyloom.plans.declarations import ConfigTables
from keyloom.sources.keyed_table import KeyedTable
from keyloom.streaming.landing import LandingZone


def ingest(
    landing: LandingZone, stream_df: DataFrame, table: ChangeTable | KeyedTable
) -> None:
    """Append newly landed keyed rows to ``table`` exactly once. Only a ``ChangeTable`` compacts its small files."""
    landing.catch_up(stream_df, table.append)


def upsert_stream(
    landing: LandingZone, stream_df: DataFrame, table: ChangeTable
) -> None:
    """Upsert keyed rows into ``table``, keeping the highest version per id regardless of arrival order."""
    landing.catch_up(
        stream_df,
        lambda batch_df, _: table.merge(
            keep_latest(batch_df, table.ids, table.version), rebalance=False
        ),
    )


def upsert_delivered_files(
    landing: LandingZone,
    path: str,
    declarations: ConfigTables,
    parse_files: Callable[[DataFrame], DataFrame],
) -> ChangeTable:
    """Upsert the lines of the highest-precedence file per site, dataset and key, as produced by ``parse_files``.

    The declared key is renamed to ``file_key``, and the table is partitioned by a composite of dataset and key.
    Header lines are also stored, so that an empty file still replaces the previous one.
    """
    table = ChangeTable(
        landing.spark, path, paths.SITE_PARTITION_COLUMNS, paths.file_precedence()
    )

    def upsert_batch(files: DataFrame, _: int) -> None:
        # A file may land twice in one batch. Read order is deterministic, so row ids reliably distinguish duplicates.
        indexed_files = files.withColumn("copy", monotonically_increasing_id())
        lines = parse_files(
            paths.resolve_files_with_bodies(indexed_files, declarations, "copy")
        ).withColumnRenamed(KEY, "file_key")
        table.merge(lines.withColumn(KEY, concat_ws(".", "dataset_name", "file_key")))

    landing.catch_up(landing.stream(), upsert_batch)
    return table
