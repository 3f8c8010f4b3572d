"""Tests for backfills that cascade to all downstream datasets."""

from pathlib import Path

import pytest

from keyloom import KeyMapping, PartitionedDataset, Workspace
from keyloom.errors import FlowError
from keyloom.jobs import cascades, maintenance
from keyloom.jobs.cascades_sql import PARTITIONS_BEFORE_AFTER_BACKFILL
from keyloom.operators.cascade import DownstreamPartitions
from tests.awkward_tables import STEPS, write_table, write_tables
from tests.helpers import assert_same_rows, connect, get_data_file_mtimes, collect_rows


def write_acyclic_tables(data_dir: Path, empty: bool = False) -> str:
    write_tables(data_dir, empty=empty)
    write_table(
        data_dir,
        "flow_steps",
        [step for step in STEPS if step[0] not in ("loop_back", "mirror")],
    )
    return str(data_dir)


def test_partition_is_scheduled_after_its_longest_dependency_chain():
    edges = {
        ("days", "weeks"): {"1": ("w",), "2": ("v",)},
        ("weeks", "all"): {"w": ("x",)},
        ("days", "all"): {"2": ("x",)},
    }
    edges["other", "all"] = {"o": ("x",)}
    cascade = DownstreamPartitions(
        "days",
        ["1", "2"],
        {edge: KeyMapping(targets) for edge, targets in edges.items()},
    )
    assert cascade.waves() == [{"weeks": ["v", "w"]}, {"all": ["x"]}]
    assert cascade.reached_from(["1"]) == {"all": ["x"], "weeks": ["w"]}
    assert {
        name: mapping.pairs for name, mapping in cascade.feeders("all", ["x"]).items()
    } == {
        "days": [("2", "x")],
        "weeks": [("w", "x")],
    }


@pytest.mark.parametrize("tables", ["small", "awkward", "empty"])
def test_report_matches_reference_sql(spark, folders, tmp_path, tables):
    data_dir = (
        folders[tables]
        if tables == "small"
        else write_acyclic_tables(tmp_path, empty=tables == "empty")
    )
    expected = connect(data_dir).sql(PARTITIONS_BEFORE_AFTER_BACKFILL).to_arrow_table()
    assert_same_rows(
        cascades.cascading_rebuild_job(spark, data_dir).toArrow(), expected
    )


def test_rejects_cycle_before_writing(workspace):
    with pytest.raises(FlowError, match="circle"):
        cascades.backfill_through(workspace, "2024-02-24", "2024-03-05")
    assert get_data_file_mtimes(workspace.output_dir) == {}


def test_backfill_rewrites_only_affected_partitions_and_is_retryable(
    spark, tmp_path, monkeypatch
):
    workspace = Workspace(
        spark, write_acyclic_tables(tmp_path / "data"), str(tmp_path / "output")
    )
    daily_dataset = maintenance.store_days(workspace, until="2024-03-01")
    cascades.build_derived(workspace)
    initial_files = get_data_file_mtimes(workspace.root)
    monthly_dataset = cascades.get_derived_totals_dataset(workspace, "reviews_by_month")
    original_rebuild = PartitionedDataset.rebuild

    def fail_on_monthly_rebuild(dataset, *args):
        if dataset.path == monthly_dataset.path:
            raise OSError("a stop that is made up for the test")
        return original_rebuild(dataset, *args)

    with monkeypatch.context() as patch, pytest.raises(OSError):
        patch.setattr(PartitionedDataset, "rebuild", fail_on_monthly_rebuild)
        cascades.backfill_through(workspace, "2024-02-29", "2024-02-29")
    rebuilt_keys = cascades.backfill_through(workspace, "2024-02-29", "2024-02-29")

    downstream_dirs = {
        cascades.get_derived_totals_dataset(workspace, name).folder(key)
        for name, keys in rebuilt_keys.items()
        for key in keys
    }
    changed_dirs = {
        str(Path(path).parent)
        for path, _ in initial_files.items()
        ^ get_data_file_mtimes(workspace.root).items()
    }
    assert changed_dirs == downstream_dirs | {daily_dataset.folder("2024-02-29")}
    upstream_keys = workspace.declarations.mapping(
        "reviews_by_day", "reviews_by_month"
    ).mapped
    assert (
        sum(count for (count,) in collect_rows(monthly_dataset.load(), "row_count"))
        == daily_dataset.load(upstream_keys).count()
    )
