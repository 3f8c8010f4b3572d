"""PySpark data flows over datasets partitioned by declared keys."""

from keyloom.functions.keys import KEY, UPSTREAM_KEY
from keyloom.layouts.buckets import BucketedTable
from keyloom.layouts.changes import ChangeDataset, ChangeTable, Upkeep
from keyloom.layouts.contents import TrackedDataset
from keyloom.layouts.followers import FollowingTotals
from keyloom.layouts.indexed import IndexedDataset
from keyloom.layouts.versions import VersionedDataset, VersionedTable
from keyloom.operators.checks import Rule
from keyloom.operators.drift import save_unless_drifted
from keyloom.operators.in_memory import CombiningStep, FittedStep, PiecewiseStep
from keyloom.operators.per_key import keyed
from keyloom.operators.routing import KeyMapping, route
from keyloom.plans.catalog import Catalog
from keyloom.plans.flow import Flow, Step
from keyloom.plans.hooks import DataChecks, Hooks
from keyloom.plans.run_log import RunLog
from keyloom.plans.runner import run_flow
from keyloom.session import build_session
from keyloom.sources.datasets import DocumentDataset, FileDataset, MemoryDataset, Signal
from keyloom.sources.flat_files import FlatFileDataset
from keyloom.sources.formats import CSV, PARQUET, SPLITTABLE_CSV, FileFormat
from keyloom.sources.partitioned import KeyedView, PartitionedDataset
from keyloom.workspace import Workspace

__all__ = [
    "CSV",
    "KEY",
    "PARQUET",
    "SPLITTABLE_CSV",
    "UPSTREAM_KEY",
    "BucketedTable",
    "Catalog",
    "ChangeDataset",
    "ChangeTable",
    "CombiningStep",
    "DataChecks",
    "DocumentDataset",
    "FileDataset",
    "FileFormat",
    "FittedStep",
    "FlatFileDataset",
    "Flow",
    "FollowingTotals",
    "Hooks",
    "IndexedDataset",
    "KeyMapping",
    "KeyedView",
    "MemoryDataset",
    "PartitionedDataset",
    "PiecewiseStep",
    "Rule",
    "RunLog",
    "Signal",
    "Step",
    "TrackedDataset",
    "Upkeep",
    "VersionedDataset",
    "VersionedTable",
    "Workspace",
    "build_session",
    "keyed",
    "route",
    "run_flow",
    "save_unless_drifted",
]
