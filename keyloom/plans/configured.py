"""Build a flow and its catalog from the configuration tables, given a function for each step."""

from collections.abc import Callable, Collection, Mapping
from typing import Any, Literal

from pyspark.sql import SparkSession

from keyloom.errors import DeclarationError
from keyloom.plans.catalog import Catalog
from keyloom.plans.declarations import ConfigTables
from keyloom.plans.flow import Flow, Step
from keyloom.sources.datasets import Dataset, FileDataset, MemoryDataset, Signal
from keyloom.sources.flat_files import FlatFileDataset
from keyloom.sources.partitioned import PartitionedDataset


def build_flow(
    config: ConfigTables,
    functions: Mapping[str, Callable[..., Any]],
    flows: Collection[str] | None = None,
    on_unmapped: Literal["error", "drop"] = "error",
    **selection: Collection[str] | None,
) -> Flow:
    """Build a flow from the steps of ``flows``, bound to ``functions`` by name and filtered with ``Flow.select``."""
    steps = (
        Step(
            row.step_name,
            functions.get(row.step_name),
            *(
                [name for name in names if name is not None]
                for names in (row.inputs, row.outputs, row.tags)
            ),
            flow_name=row.flow_name,
            on_unmapped=on_unmapped,
        )
        for row in config.steps
        if flows is None or row.flow_name in flows
    )
    flow = Flow(steps).select(flows=flows, **selection)
    if unbound_steps := [step.name for step in flow if step.function is None]:
        raise DeclarationError(f"no function is given for the steps {unbound_steps}")
    return flow


def build_catalog(
    spark: SparkSession,
    config: ConfigTables,
    flow: Flow,
    root: str,
    overrides: Mapping[str, Dataset] | None = None,
    *,
    all_targets: bool = True,
) -> Catalog:
    """Build a flow's catalog with datasets stored under ``root``; ``overrides`` replace the configured entries.

    A partitioned dataset with a filename suffix or no producing step is a directory of CSV entries named by key.
    Other partitioned datasets quarantine rows with undeclared keys. A key mapped to multiple targets is routed to all
    of them, or only to the first if ``all_targets`` is false.
    """

    def has_producer(name: str) -> bool:
        return any(name in step.outputs for step in config.steps)

    def create_dataset(
        name: str, kind: str, base_path: str | None, suffix: str | None
    ) -> Dataset:
        path_parts = (base_path or name).strip("/").split("/")
        if {"", ".", ".."}.intersection(path_parts):
            raise DeclarationError(
                f"{name} needs a folder of its own below the root, not {base_path!r}"
            )
        path = "/".join([root, *path_parts])
        match kind:
            case "file":
                return FileDataset(spark, path)
            case "partitioned" if suffix or not has_producer(name):
                return FlatFileDataset(
                    spark, path, config.keys(name), suffix=suffix or ""
                )
            case "partitioned":
                return PartitionedDataset(
                    spark, path, config.keys(name), on_undeclared="set_aside"
                )
            case "memory":
                return MemoryDataset()
            case "nothing":
                return Signal()
        raise DeclarationError(f"{name} is of the unknown kind {kind!r}")

    entries = (config.entries[name] for name in flow.datasets if name in config.entries)
    datasets = {
        name: create_dataset(name, kind, base_path, suffix)
        for name, kind, base_path, suffix, _ in entries
    }
    pairs = (
        (source, target)
        for step in flow
        for source in step.dataset_inputs
        for target in step.outputs
    )
    mappings = {
        pair: config.mapping(*pair) for pair in pairs if config.entries_between(*pair)
    }
    if not all_targets:
        mappings = {pair: mapping.first_only() for pair, mapping in mappings.items()}
    return Catalog({**datasets, **(overrides or {})}, mappings)
