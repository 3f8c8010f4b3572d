"""Tests for upserting versioned rows into a table and incrementally refreshing summary tables."""

from datetime import datetime
from pathlib import Path

import pytest

from keyloom import KEY, DocumentDataset, PartitionedDataset
from keyloom.operators.per_key import count_per_key
from keyloom.operators.refresh import IncrementalSummaryTable
from keyloom.operators.upsert import find_newer_rows, upsert
from keyloom.sources.keyed_table import KeyedTable
from keyloom.sources.lookups import create_small_table
from tests.helpers import get_data_file_mtimes, get_final_plan, collect_rows


def merge(table, *rows):
    return upsert(
        table,
        create_small_table(table.spark, rows, f"id int, version int, {KEY} string"),
        ["id"],
        "version",
    )


@pytest.fixture
def table(spark, tmp_path):
    table = PartitionedDataset(spark, str(tmp_path), ["a", "b", "c"])
    merge(table, (1, 5, "a"), (2, 5, "b"), (3, 5, "c"), (4, 5, "c"))
    return table


def test_upsert_moves_row_and_rewrites_only_affected_partitions(table):
    unaffected_mtimes = get_data_file_mtimes(table.folder("c"))
    assert merge(table, (1, 6, "b"), (3, 4, "a")) == {"a", "b"}
    assert collect_rows(table.load()) == [
        (1, 6, "b"),
        (2, 5, "b"),
        (3, 5, "c"),
        (4, 5, "c"),
    ]
    assert get_data_file_mtimes(table.folder("c")) == unaffected_mtimes

    all_mtimes = get_data_file_mtimes(table.path)
    assert merge(table, (1, 6, "b"), (3, 4, "a")) == set()
    assert get_data_file_mtimes(table.path) == all_mtimes


def test_quarantined_row_still_supersedes_older_versions(table):
    merge(table, (1, 9, None), (2, 9, "undeclared"))
    merge(table, (1, 7, "a"), (2, 10, "a"))
    assert collect_rows(table.load(["a", "b"])) == [(2, 10, "a")]
    assert collect_rows(table.load_set_aside()) == [(1, 9, None)]


def test_declaring_partition_key_later_creates_no_duplicates(table):
    merge(table, (1, 6, "z"))
    extended_table = PartitionedDataset(table.spark, table.path, [*table.keys, "z"])
    merge(extended_table, (1, 7, "a"))
    merge(extended_table, (1, 8, "b"))
    assert collect_rows(extended_table.load().filter("id = 1")) == [(1, 8, "b")]


@pytest.mark.parametrize("swapped", ["a", "c"])
def test_upsert_retry_after_partial_commit_loses_no_rows(table, monkeypatch, swapped):
    original_replace = table.replace

    def fail_after_partial_commit(df, keys, **options):
        original_replace(df.filter(df[KEY] == swapped), [swapped])
        raise OSError("a stop that is made up for the test")

    monkeypatch.setattr(table, "replace", fail_after_partial_commit)
    with pytest.raises(OSError):
        merge(table, (3, 6, "a"))
    assert table.load().filter("id = 3").count() == {"a": 2, "c": 0}[swapped]

    reopened_table = PartitionedDataset(table.spark, table.path, table.keys)
    merge(reopened_table, (3, 6, "a"))
    assert collect_rows(reopened_table.load()) == [
        (1, 5, "a"),
        (2, 5, "b"),
        (3, 6, "a"),
        (4, 5, "c"),
    ]


def test_upsert_recovers_from_crash_during_swap_without_replaying_batch(
    table, monkeypatch
):
    original_replace = table.replace

    def crash_during_swap(df, keys, **options):
        # Simulate a crash after staging completes: partition "c" is deleted, but its replacement is not yet in place.
        staging_dir = Path(table.path, ".spark-staging-killed")
        KeyedTable(table.spark, str(staging_dir)).replace(df)
        (staging_dir / "_SUCCESS").touch()
        original_replace(df.limit(0), ["c"])
        raise OSError

    monkeypatch.setattr(table, "replace", crash_during_swap)
    with pytest.raises(OSError):
        merge(table, (3, 6, "a"))
    assert table.missing_keys() == ["c"]

    reopened_table = PartitionedDataset(table.spark, table.path, table.keys)
    merge(reopened_table, (2, 6, "b"))
    assert collect_rows(reopened_table.load()) == [
        (1, 5, "a"),
        (2, 6, "b"),
        (3, 6, "a"),
        (4, 5, "c"),
    ]


def test_small_batch_filters_existing_rows_by_id_before_shuffle(table):
    batch_df = create_small_table(
        table.spark, [(1, 6, "b")], f"id int, version int, {KEY} string"
    )
    plan = get_final_plan(
        find_newer_rows(table, table.read(), batch_df, ["id"], "version")
    )
    plan_above_scan = plan[: plan.index("FileScan")]
    assert plan_above_scan.rindex("LeftSemi") > plan_above_scan.rindex("Exchange")


def test_duplicates_arriving_between_refreshes_are_counted(spark, tmp_path):
    def run_refresh(day, keys):
        df = create_small_table(
            spark,
            [(key, datetime(2024, 1, 1)) for key in keys],
            f"{KEY} string, at timestamp_ntz",
        )
        return summaries.refresh(
            df,
            "at",
            datetime(2024, 1, day),
            lambda input_df, _: count_per_key(input_df),
        )

    summaries = IncrementalSummaryTable(spark, str(tmp_path))
    run_refresh(2, "ab")
    assert run_refresh(3, "aba") == ["a"]
    assert collect_rows(summaries.load()) == [("a", 2, 2, 2), ("b", 1, 1, 1)]


def test_refresh_rewrites_only_changed_partitions_and_is_idempotent(
    spark, tmp_path, monkeypatch
):
    rows = [
        ("a", datetime(2024, 1, 1)),
        ("b", datetime(2024, 1, 1)),
        ("a", datetime(2024, 1, 2)),
    ]
    df = create_small_table(spark, rows, f"{KEY} string, landed_at timestamp_ntz")

    def run_refresh(day):
        summaries = IncrementalSummaryTable(spark, str(tmp_path))
        return sorted(
            summaries.refresh(
                df,
                "landed_at",
                datetime(2024, 1, day),
                lambda input_df, _: count_per_key(input_df),
            )
        )

    def fail_save(*_):
        raise OSError("a stop that is made up for the test")

    assert (run_refresh(2), run_refresh(2)) == (["a", "b"], [])
    with monkeypatch.context() as patch, pytest.raises(OSError):
        patch.setattr(DocumentDataset, "save", fail_save)
        run_refresh(3)
    assert collect_rows(IncrementalSummaryTable(spark, str(tmp_path)).load()) == [
        ("a", 1, 1, 1),
        ("b", 1, 1, 1),
    ]

    assert (run_refresh(3), run_refresh(2), run_refresh(4)) == (["a"], [], [])
    assert collect_rows(IncrementalSummaryTable(spark, str(tmp_path)).load()) == [
        ("a", 2, 2, 2),
        ("b", 1, 1, 1),
    ]
