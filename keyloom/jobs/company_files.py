"""Clean company CSV files by partition."""

import logging
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import avg, concat, count, count_if, lit

from keyloom.functions.keys import KEY, UPSTREAM_KEY
from keyloom.functions.measures import total
from keyloom.jobs.preparation import COMPANY_COLUMNS, typed_companies
from keyloom.plans.catalog import Catalog
from keyloom.plans.flow import Flow, Step, pass_on
from keyloom.sources.datasets import Signal
from keyloom.sources.formats import CSV
from keyloom.sources.partitioned import PartitionedDataset
from keyloom.sources.tables import SCHEMAS
from keyloom.workspace import Workspace, entry_point

LOGGER = logging.getLogger(__name__)


def _get_raw_dataset(workspace: Workspace, name: str) -> PartitionedDataset:
    return workspace.partitioned(
        name, schema=f"{SCHEMAS['companies']}, {KEY} string", file_format=CSV
    )


def _write_raw_partitions(workspace: Workspace, name: str, key: Column | str) -> None:
    _get_raw_dataset(workspace, name).rebuild(
        workspace.keyed_table("companies", key, name)
    )


def _clean_each_partition(raw: DataFrame) -> DataFrame:
    return typed_companies(raw, within=[KEY]).select(KEY, *COMPANY_COLUMNS)


def _build_cleaning_step(name: str, source: str, outputs: list[str]) -> Step:
    return Step(name, _clean_each_partition, [source], outputs, on_unmapped="drop")


def region_key() -> Column:
    """Return a company's regional partition key, ``region_<region_code>.csv``."""
    return concat(lit("region_"), "region_code", lit(".csv"))


@entry_point
def lay_out_company_files(workspace: Workspace) -> None:
    """Write the company exports as one CSV partition per declared source file."""
    _write_raw_partitions(workspace, "companies", "source_file")


@entry_point
def lay_out_regional_files(workspace: Workspace) -> None:
    """Write the company exports as one CSV partition per declared region."""
    _write_raw_partitions(workspace, "companies_by_region", region_key())


@entry_point
def preprocess_company_files(
    workspace: Workspace, namespace: str = "price_predictor"
) -> DataFrame:
    """Clean each company file into its mapped partition, then combine the partitions once all signal completion."""
    mapping = workspace.declarations.mapping(
        "companies", "preprocessed_companies"
    ).first_only()
    if mapping.unmapped:
        LOGGER.warning(
            "company files %s have no target and are left out", mapping.unmapped
        )
    cleaned_name = f"{namespace}.company_files"
    combined_name = f"{namespace}.all_companies"
    ready_signal = f"{namespace}.companies_ready"
    flow = Flow(
        [
            _build_cleaning_step(
                f"{namespace}.preprocess_companies",
                "companies",
                [cleaned_name, ready_signal],
            ),
            Step(
                f"{namespace}.collect_companies",
                pass_on,
                [cleaned_name, ready_signal],
                [combined_name],
            ),
        ]
    )
    datasets = {
        "companies": _get_raw_dataset(workspace, "companies"),
        cleaned_name: workspace.partitioned(
            cleaned_name, keys_of="preprocessed_companies", file_format=CSV
        ),
        ready_signal: Signal(),
        combined_name: workspace.file(combined_name),
    }
    catalog = Catalog(datasets, {("companies", cleaned_name): mapping})
    return workspace.launch("partitioned_companies", flow, catalog).load(combined_name)


@entry_point
def process_regions(
    workspace: Workspace, keys: Sequence[str] | None = None
) -> DataFrame:
    """Clean the given regional files (all by default), writing each to an output file of the same name."""
    flow = Flow(
        [
            _build_cleaning_step(
                "process_region", "companies_by_region", ["processed_companies"]
            )
        ]
    )
    datasets = {
        "companies_by_region": _get_raw_dataset(workspace, "companies_by_region"),
        "processed_companies": workspace.partitioned(
            "processed_companies", file_format=CSV
        ),
    }
    selected_keys = None if keys is None else {"companies_by_region": keys}
    return workspace.launch(
        "regional", flow, Catalog(datasets), keys=selected_keys
    ).load("processed_companies")


def partitioned_companies_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the cleaned companies from all files, with their source and target partition keys."""
    workspace = Workspace.scratch(spark, data_dir)
    lay_out_company_files(workspace)
    companies = preprocess_company_files(workspace)
    return companies.select(
        UPSTREAM_KEY, "company_id", KEY, "company_rating", "fleet_size", "approved"
    )


def regional_companies_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a summary of each region's cleaned companies."""
    workspace = Workspace.scratch(spark, data_dir)
    lay_out_regional_files(workspace)
    return summarise_regions(process_regions(workspace))


def summarise_regions(companies: DataFrame) -> DataFrame:
    """Compute the row count, approved count, total fleet size and mean rating per partition."""
    return companies.groupBy(KEY).agg(
        count("*").alias("company_rows"),
        count_if("approved").alias("approved_rows"),
        total("fleet_size").alias("fleet_total"),
        avg("company_rating").alias("mean_rating"),
    )
