"""Tests for ChangeTable deletes, checked against a dict-based reference model."""

import random
from collections import Counter

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count

from keyloom import KEY, ChangeTable, FollowingTotals, Upkeep
from keyloom.errors import CheckFailedError, SchemaError
from keyloom.layouts.changes import SIGN
from keyloom.sources.lookups import create_small_table
from tests.helpers import get_data_file_mtimes, collect_rows, crash_before_each_write


def sales(spark, *rows):
    return create_small_table(
        spark, rows, f"id bigint, revision int, {KEY} string, fare int"
    )


def up_to(spark, *rows):
    return create_small_table(spark, rows, "id int, revision int")


@pytest.fixture
def table(spark, tmp_path):
    table = ChangeTable(
        spark, str(tmp_path / "sales"), ["id"], "revision", Upkeep(most_changes=2)
    )
    table.merge(sales(spark, (1, 2, "a", 10), (2, 2, "b", 20)))
    return table


def test_delete_is_atomic_idempotent_and_writes_only_a_tombstone(
    spark, tmp_path, table
):
    table.compact()
    mtimes_before = get_data_file_mtimes(tmp_path)
    for _ in crash_before_each_write(
        lambda: table.delete(up_to(spark, (1, 2), (2, 1)))
    ):
        assert table.read().count() == 2
    assert (
        collect_rows(table.read()) == [(2, 2, "b", 20)]
        and table.read(["a", None]).count() == 0
    )

    ((added_file, _),) = get_data_file_mtimes(tmp_path).items() ^ mtimes_before.items()
    tombstones = pq.ParquetFile(added_file).read(["id", "revision", KEY, "fare"])
    assert [tuple(row.values()) for row in tombstones.to_pylist()] == [
        (1, 2, None, None)
    ]
    assert (
        table.delete(up_to(spark, (1, 2)))
        == table.merge(sales(spark, (1, 2, "a", 10)))
        == 0
    )


def test_delete_requires_id_and_version_and_treats_null_version_as_lowest(spark, table):
    with pytest.raises(SchemaError):
        table.delete(spark.range(3))
    with pytest.raises(CheckFailedError):
        table.delete(up_to(spark, (None, 1), (1, 9)))
    assert (
        table.delete(up_to(spark, (1, None), (3, None)))
        == table.merge(sales(spark, (3, 0, "a", 30)))
        == 1
    )
    assert collect_rows(table.read(), "id") == [(1,), (2,), (3,)]


def test_unversioned_delete_blocks_reinsert_in_same_partition(spark, tmp_path):
    table = ChangeTable(
        spark, str(tmp_path), [KEY, "id"], upkeep=Upkeep(file_bytes=8000)
    )
    sales_df = sales(spark, (1, 1, "a", 10), (1, 1, "b", 20))
    table.merge(sales_df)
    table.delete(sales_df.filter(col(KEY) == "a").select(KEY, "id"))
    table.compact()
    assert table.merge(sales_df) == 0 and collect_rows(table.read()) == [
        (1, 1, "b", 20)
    ]


def test_out_of_order_upserts_and_deletes_keep_table_feed_and_totals_consistent(
    spark, tmp_path, table
):
    rng = random.Random(3)
    latest_by_id = {row[0]: (row[1], False, row) for row in collect_rows(table.read())}
    totals = FollowingTotals(
        table, str(tmp_path / "totals"), [KEY], {"fares": col("fare")}
    )

    def get_live_rows():
        return Counter(
            row for _, is_deleted, row in latest_by_id.values() if not is_deleted
        )

    for batch_id in range(7):
        rows_before, commit, upserts, deletions = (
            get_live_rows(),
            table.last_commit(),
            [],
            [],
        )
        for sale_id in rng.sample(range(30), 20):
            row = (
                sale_id,
                batch_id // 2 + rng.randrange(3),
                rng.choice(["a", "b", None]),
                rng.randrange(99),
            )
            if is_deleted := rng.random() < 0.4:
                deletions.append(row[:2])
            else:
                upserts.append(row)
            if (row[1], is_deleted) > latest_by_id.get(sale_id, ())[:2]:
                latest_by_id[sale_id] = row[1], is_deleted, row
        table.merge(sales(spark, *upserts), deletions=up_to(spark, *deletions))

        expected = [(*row, 1) for row in get_live_rows() - rows_before] + [
            (*row, -1) for row in rows_before - get_live_rows()
        ]
        changes_df = table.changes_since(commit).rows
        assert Counter(
            collect_rows(changes_df, "id", "revision", KEY, "fare", SIGN)
        ) == Counter(expected)
        if batch_id in (2, 4):
            table.compact()
        if batch_id in (0, 1, 6):
            totals.refresh()
            assert collect_rows(totals.load()) == collect_rows(
                table.read().groupBy(KEY).agg(count("*"), F.sum("fare"))
            )
        assert Counter(collect_rows(table.read())) == get_live_rows()
