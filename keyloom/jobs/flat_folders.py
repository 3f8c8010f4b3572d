"""Exchange data with external tools through filesystem folders that hold one CSV entry per partition key."""

from collections.abc import Mapping, Sequence
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from keyloom.deliveries import folders
from keyloom.deliveries.paths import SITE_PARTITION_COLUMNS
from keyloom.functions.keys import KEY
from keyloom.jobs.flight_files import FLIGHT_COLUMNS, parse_or_quarantine_lines
from keyloom.layouts.versions import VersionedDataset
from keyloom.operators.per_key import keyed
from keyloom.sources.flat_files import ENTRY_PATH_COLUMN, FlatFileDataset
from keyloom.sources.formats import SPLITTABLE_CSV
from keyloom.sources.keyed_table import KeyedTable
from keyloom.workspace import Workspace, entry_point

PUBLISHED_REVIEWS_SCHEMA = """
    review_id bigint, revision int, shuttle_id bigint, reviewed_at timestamp_ntz, rating int, fare_cents int"""


@entry_point
def publish_market_folder(
    workspace: Workspace, folder: str, suffix: str = ""
) -> FlatFileDataset:
    """Write each declared market's reviews as CSV to ``<folder>/<market><suffix>``, overwriting existing data."""
    markets = workspace.declarations.keys("reviews_by_market")
    published = FlatFileDataset(
        workspace.spark,
        folder,
        markets,
        PUBLISHED_REVIEWS_SCHEMA,
        SPLITTABLE_CSV,
        suffix=suffix,
        bare_names=False,
    )
    published.save(keyed(workspace.table("reviews"), "market"))
    return published


def flat_folder_publish_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the reviews to a folder and read them back with each row's entry path."""
    workspace = Workspace.scratch(spark, data_dir)
    published = publish_market_folder(
        workspace, workspace.path("published_markets"), ".csv"
    )
    return published.load_with_entries().select(
        KEY, ENTRY_PATH_COLUMN, *published.schema.names
    )


@entry_point
def import_csv_folder(
    workspace: Workspace,
    folder: str,
    keys: Sequence[str],
    columns: str,
    suffix: str = "",
    dataset: str = "imported",
    load_options: Mapping[str, Any] | None = None,
    fs_options: Mapping[str, str] | None = None,
    credentials: Mapping[str, str] | None = None,
) -> VersionedDataset:
    """Import an external folder with one CSV file per partition key, using ``columns`` as the DDL schema.

    Line endings, byte-order marks and column order may differ between files. An unreadable file fails the import
    and leaves the dataset at its previous version.
    """
    options = {
        "load_options": load_options,
        "fs_options": fs_options,
        "credentials": credentials,
    }
    source = FlatFileDataset(
        workspace.spark, folder, keys, columns, suffix=suffix, **options
    )
    target = VersionedDataset(workspace.spark, workspace.path(dataset), keys)
    # A large file is parsed by a single task, so rebalance the rows before writing.
    target.rebuild(source.load().hint("rebalance", KEY), rebalance=False)
    return target


@entry_point
def lay_out_deliveries(workspace: Workspace, root: str) -> None:
    """Write the landed files under ``root`` and record invalid or conflicting paths in ``unusable_paths``."""
    workspace.file("unusable_paths").save(
        folders.write_latest_files(workspace.table("landed_files"), root)
    )


def _store_flights(table: KeyedTable, files: DataFrame) -> KeyedTable:
    table.overwrite(parse_or_quarantine_lines(files).drop("line_no"))
    return table


@entry_point
def load_flight_folder(
    workspace: Workspace, folder: str, keys: Sequence[str], suffix: str = ""
) -> KeyedTable:
    """Ingest a folder with one flight file per partition key, quarantining lines with the wrong field count."""
    files = folders.read_folder_files(workspace.spark, folder, keys, suffix)
    return _store_flights(workspace.open_keyed("folder_flights"), files)


@entry_point
def load_site_folders(workspace: Workspace, root: str) -> KeyedTable:
    """Ingest all site folders under ``root``, quarantining lines with the wrong field count."""
    files = folders.read_site_files(workspace.spark, root, workspace.declarations)
    return _store_flights(workspace.open_keyed("site_flights"), files)


def flat_folder_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the landed files to site folders, then read back every flight record with its source file path."""
    workspace = Workspace.scratch(spark, data_dir)
    lay_out_deliveries(workspace, workspace.path("sites"))
    flights = load_site_folders(workspace, workspace.path("sites")).read()
    return flights.filter(col(KEY).isNotNull()).select(
        *SITE_PARTITION_COLUMNS, "file_path", *FLIGHT_COLUMNS
    )
