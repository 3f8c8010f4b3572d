"""Tests for the change feed and the totals maintained incrementally from it."""

import random
from collections import Counter
from decimal import Decimal

import pytest
from pyspark.sql.functions import col

from keyloom import KEY, ChangeTable, FollowingTotals, Upkeep
from keyloom.errors import (
    ConcurrentWriteError,
    DeclarationError,
    ParameterError,
    SchemaError,
)
from keyloom.layouts.changes import SIGN
from keyloom.sources.lookups import create_small_table
from tests.helpers import collect_rows, crash_before_each_write

COLUMNS = f"id bigint, version int, {KEY} string, kind string, fare int"


def fare_totals(table, base_dir, *group_cols):
    return FollowingTotals(
        table, str(base_dir / "totals"), group_cols, {"fare_total": col("fare")}
    )


def merge(table, *rows):
    table.merge(create_small_table(table.spark, rows, COLUMNS))


def read_change_feed(table, commit):
    feed = table.changes_since(commit)
    return collect_rows(feed.rows, "id", "version", SIGN), feed.restated


@pytest.fixture
def table(spark, tmp_path):
    table = ChangeTable(spark, str(tmp_path / "rows"), ["id"], "version")
    merge(
        table,
        (1, 1, "a", "x", 10),
        (2, 1, "a", None, 20),
        (3, 1, "b", "x", None),
        (4, 1, "c", "y", 40),
    )
    return table


def test_change_feed_returns_net_changes_and_restates_compacted_partitions(table):
    table.compact()
    merge(table, (1, 2, "b", "x", 11))
    start_commit = table.last_commit()
    merge(table, (1, 3, "a", "x", 12), (5, 1, "b", "x", 50))
    merge(table, (1, 4, "a", "x", 13), (4, 0, "a", "y", 0))
    assert read_change_feed(table, start_commit) == (
        [(1, 2, -1), (1, 4, 1), (5, 1, 1)],
        set(),
    )
    assert read_change_feed(table, table.last_commit()) == ([], set())
    table.compact()
    assert read_change_feed(table, start_commit) == (
        [(1, 4, 1), (2, 1, 1), (3, 1, 1), (5, 1, 1)],
        {"a", "b"},
    )
    with pytest.raises(ParameterError):
        table.changes_since(table.last_commit() + 1)


def test_change_feed_reads_one_base_file_for_single_row_update(
    spark, tmp_path, configure
):
    configure({"spark.sql.adaptive.advisoryPartitionSizeInBytes": "20k"})
    configure({"spark.sql.adaptive.coalescePartitions.minPartitionSize": "1k"})
    table = ChangeTable(
        spark, str(tmp_path), ["id"], "version", Upkeep(file_bytes=20_000)
    )
    columns = ["id", "1 AS version", f"'a' AS {KEY}", "'x' AS kind", "hash(id) AS fare"]
    table.merge(spark.range(40_000).selectExpr(*columns))
    base_files = set(table.read().inputFiles())
    start_commit = table.last_commit()
    merge(table, (777, 2, "b", "x", 1))
    assert read_change_feed(table, start_commit) == ([(777, 1, -1), (777, 2, 1)], set())
    assert (
        len(base_files) > 8
        and len(base_files & set(table.changes_since(start_commit).rows.inputFiles()))
        == 1
    )


def test_refresh_atomically_retracts_updated_row_from_previous_group(table, tmp_path):
    amounts = {"dollars": (col("fare") / 100).cast("decimal(9,2)")}
    totals = FollowingTotals(table, str(tmp_path / "totals"), ["kind"], amounts)
    assert (totals.refresh(), totals.refresh()) == (4, 0)
    totals_before = [
        ("x", 2, Decimal("0.1")),
        ("y", 1, Decimal("0.4")),
        (None, 1, Decimal("0.2")),
    ]
    merge(table, (4, 2, None, None, 45))
    for _ in crash_before_each_write(totals.refresh):
        assert collect_rows(totals.load()) == totals_before
    assert collect_rows(totals.load()) == [totals_before[0], (None, 2, Decimal("0.65"))]

    merge(table, (1, 2, "a", "x", 10))
    table.compact()
    assert totals.refresh() == 0 and totals.followed() == table.last_commit()


def test_incremental_totals_match_full_recompute_after_random_upserts(spark, tmp_path):
    table = ChangeTable(
        spark, str(tmp_path / "rows"), ["id"], "version", Upkeep(most_changes=2)
    )
    totals, rng, latest_by_id = (
        fare_totals(table, tmp_path, KEY, "kind"),
        random.Random(3),
        {},
    )
    for (
        operation
    ) in "merge refresh merge merge refresh merge compact merge refresh merge refresh".split():
        if operation == "merge":
            column_choices = [
                range(20),
                ["a", "B/", "", None],
                ["x", None],
                [None, -5, 7, 2**31 - 1],
            ]
            batch = [
                (row_id, *map(rng.choice, column_choices))
                for row_id in rng.sample(range(12), 8)
            ]
            latest_by_id |= {
                row[0]: row
                for row in batch
                if row[0] not in latest_by_id or row[1] > latest_by_id[row[0]][1]
            }
            merge(table, *batch)
        elif operation == "compact":
            table.compact()
        else:
            totals.refresh()
            counts = Counter(row[2:4] for row in latest_by_id.values())
            fares = {
                group: sum(
                    row[4] or 0 for row in latest_by_id.values() if row[2:4] == group
                )
                for group in counts
            }
            assert Counter(collect_rows(totals.load())) == Counter(
                (*group, counts[group], fares[group]) for group in counts
            )


def test_totals_reject_float_amounts_name_collisions_and_replaced_source(
    spark, table, tmp_path
):
    path = str(tmp_path / "totals")
    with pytest.raises(DeclarationError):
        FollowingTotals(table, path, ["kind"], {"kind": col("fare")})
    with pytest.raises(SchemaError, match="share"):
        FollowingTotals(table, path, ["kind"], {"share": col("fare") / 3}).refresh()
    fare_totals(table, tmp_path, "kind").refresh()
    with pytest.raises(ConcurrentWriteError):
        fare_totals(
            ChangeTable(spark, str(tmp_path / "other"), ["id"]), tmp_path, "kind"
        ).refresh()
