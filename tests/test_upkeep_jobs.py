"""Tests for change table maintenance jobs: write behaviour, and correctness once a table spans multiple files."""

from dataclasses import replace
from datetime import datetime

import pytest

from keyloom import Workspace
from keyloom.jobs import upkeep
from tests.awkward_tables import write_table
from tests.helpers import jobs_of, collect_rows, get_shuffle_row_counts, writes_of


@pytest.fixture
def revised(spark, tmp_path):
    """Return a workspace with 1,000 March reviews; April revisions refund 100 and move 800 to another market."""
    original = {
        "revision": 1,
        "market": "a",
        "landed_at": datetime(2024, 3, 1),
        "fare_cents": 10,
    }
    update = {"revision": 2, "market": "b", "landed_at": datetime(2024, 4, 2)}
    rows = [original | {"review_id": review_id} for review_id in range(1000)]
    rows += [
        update | {"review_id": review_id, "fare_cents": 0 if review_id < 100 else 20}
        for review_id in range(900)
    ]
    write_table(tmp_path, "reviews", rows)
    write_table(
        tmp_path,
        "declared_keys",
        [(1, "reviews_by_market", "a"), (2, "reviews_by_market", "b")],
    )
    return Workspace(spark, str(tmp_path), str(tmp_path / "output"))


def test_added_and_removed_counts_are_correct_when_changes_exceed_target_file_size(
    revised, monkeypatch
):
    original_changing = Workspace.changing

    def get_table_with_small_files(*args, **kwargs):
        table = original_changing(*args, **kwargs)
        table.upkeep = replace(table.upkeep, file_bytes=5000)
        return table

    monkeypatch.setattr(Workspace, "changing", get_table_with_small_files)
    result_df = upkeep.withdrawn_reviews_job(revised.spark, revised.data_dir)
    assert collect_rows(result_df) == [
        ("a", 0, 900, 100, 1000),
        ("b", 800, 0, 800, 16_000),
    ]


def test_initial_load_of_paid_reviews_shuffles_and_writes_once(revised):
    with writes_of("remark") as writes:
        table = upkeep.merge_paid_reviews(revised)
    assert len(writes) == 1 and get_shuffle_row_counts(writes[0], "remark") == [1000]
    assert table.load().count() == 900


def test_initial_load_of_current_reviews_shuffles_and_writes_once(revised):
    with writes_of("remark") as writes:
        table = upkeep.merge_review_changes(revised)
    assert len(writes) == 1 and get_shuffle_row_counts(writes[0], "remark") == [1000]
    assert table.load().count() == 1000


def test_compaction_planning_reuses_prior_inventory(revised):
    baseline_workspace = Workspace(
        revised.spark, revised.data_dir, revised.output_dir, "unlisted"
    )
    upkeep.merge_review_changes(baseline_workspace)
    upkeep.merge_review_changes(revised).inventory(["a", "b"])
    with jobs_of(revised.spark) as jobs_without_inventory:
        expected = collect_rows(upkeep.compact_reviews(baseline_workspace))
    with jobs_of(revised.spark) as jobs_with_inventory:
        actual = collect_rows(upkeep.compact_reviews(revised))
    assert actual == expected == [("a", 100, 100, 1), ("b", 900, 900, 1)]
    assert len(jobs_with_inventory) < len(jobs_without_inventory)
