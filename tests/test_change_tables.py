"""Tests for change tables: merges, compaction, crash recovery and the cost of small batches."""

import random
from pathlib import Path

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit, spark_partition_id

from keyloom import KEY, ChangeDataset, ChangeTable, Upkeep
from keyloom.errors import CheckFailedError, SchemaError
from keyloom.layouts import file_index
from keyloom.layouts.pieces import SPLIT_COLUMN, SplitSpec, repartition_into_splits
from keyloom.sources.datasets import column_types
from keyloom.sources.formats import FileFormat
from keyloom.sources.lookups import create_small_table
from tests.helpers import (
    get_data_file_mtimes,
    get_final_plan,
    jobs_of,
    collect_rows,
    crash_before_each_write,
)

COLUMNS = f"id bigint, version int, {KEY} string"


def merge(table, *rows):
    return table.merge(create_small_table(table.spark, rows, COLUMNS))


@pytest.fixture
def table(spark, tmp_path):
    table = ChangeDataset(spark, str(tmp_path), ["a", "B/", "c"], ["id"], "version")
    merge(table, (1, 5, "a"), (2, 5, "B/"), (3, 5, "c"), (4, 5, "c"))
    return table


def test_merge_writes_only_newer_versions_and_is_idempotent(table):
    initial_files = get_data_file_mtimes(table.path)
    assert merge(table, (1, 6, "B/"), (3, 4, "a"), (4, 5, "a")) == 1
    assert collect_rows(table.load()) == [
        (1, 6, "B/"),
        (2, 5, "B/"),
        (3, 5, "c"),
        (4, 5, "c"),
    ]
    assert table.load(["a"]).count() == 0 and table.available_keys() == ["B/", "c"]
    files = get_data_file_mtimes(table.path)
    assert (
        initial_files.items() < files.items() and len(files) == len(initial_files) + 1
    )
    assert (
        merge(table, (1, 6, "B/"), (3, 4, "a")) == 0
        and get_data_file_mtimes(table.path) == files
    )

    plan = get_final_plan(table.load())
    assert "Exchange" not in plan[: plan.index("FileScan")]


def test_version_with_invalid_partition_key_supersedes_older_versions_after_compaction(
    table,
):
    merge(table, (1, 9, None), (2, 9, "undeclared"))
    table.compact()
    merge(table, (1, 7, "a"), (2, 10, "a"))
    assert collect_rows(table.load(["a", "B/"])) == [(2, 10, "a")] and collect_rows(
        table.read([None])
    ) == [(1, 9, None)]


def test_merge_replaces_all_rows_with_same_id(table):
    merge(table, (1, 6, "a"), (1, 6, "a"), (1, 6, "a"))
    merge(table, (1, 7, "a"), (1, 7, "a"))
    assert collect_rows(table.load(["a"])) == [(1, 7, "a")] * 2


def test_compaction_drops_superseded_rows_and_rewrites_only_changed_partitions(table):
    table.compact()
    unchanged_files = table.load(["B/"]).inputFiles()
    merge(table, (1, 6, "c"), (3, 6, "c"))
    assert collect_rows(table.inventory(table.keys)) == [
        ("B/", 1, 1, 1),
        ("a", 1, 1, 1),
        ("c", 4, 4, 2),
    ]
    current_rows = collect_rows(table.load())
    table.compact()
    assert collect_rows(table.inventory(table.keys)) == [
        ("B/", 1, 1, 1),
        ("a", 1, 0, 0),
        ("c", 4, 3, 1),
    ]
    assert (
        collect_rows(table.load()) == current_rows
        and table.load(["B/"]).inputFiles() == unchanged_files
    )

    files = get_data_file_mtimes(table.path)
    table.compact()
    assert get_data_file_mtimes(table.path) == files


def test_stale_rows_do_not_reappear_in_emptied_partition(table):
    for version, key in enumerate(["a", "a", "c"], 6):
        merge(table, (1, version, key))
        table.compact()
    assert collect_rows(table.read().filter("id = 1")) == [(1, 8, "c")]


def test_crash_at_any_write_causes_no_data_loss_or_duplicates(table):
    before = collect_rows(table.load())
    for _ in crash_before_each_write(lambda: merge(table, (3, 6, "a"))):
        assert collect_rows(table.load()) == before
    after = [(1, 5, "a"), (2, 5, "B/"), (3, 6, "a"), (4, 5, "c")]
    for _ in crash_before_each_write(table.compact):
        assert collect_rows(table.load()) == after
    assert collect_rows(table.load()) == after


def test_rejects_null_ids_and_schema_mismatch(spark, table):
    with pytest.raises(CheckFailedError):
        merge(table, (None, 9, "a"), (1, 9, "a"))
    with pytest.raises(SchemaError):
        table.merge(
            create_small_table(
                spark, [(1, "9", "a")], f"id bigint, version string, {KEY} string"
            )
        )
    assert collect_rows(table.load(["a"])) == [(1, 5, "a")]


@pytest.mark.parametrize(
    "upkeep",
    [Upkeep(most_changes=2), Upkeep(file_bytes=5000)],
    ids=["joining", "packing"],
)
def test_auto_compacted_table_matches_reference_merge(spark, tmp_path, upkeep):
    table, rng, latest_by_id = (
        ChangeTable(spark, str(tmp_path), ["id"], "version", upkeep),
        random.Random(3),
        {},
    )
    for _ in range(8):
        batch = [
            (id_, rng.randrange(99), rng.choice(["a", "b", None]))
            for id_ in rng.sample(range(20), 8)
        ]
        merge(table, *batch)
        latest_by_id |= {
            row[0]: row
            for row in batch
            if row[0] not in latest_by_id or row[1] > latest_by_id[row[0]][1]
        }
        assert collect_rows(table.read(["a"])) == sorted(
            row for row in latest_by_id.values() if row[2] == "a"
        )
    assert (
        collect_rows(table.read()) == sorted(latest_by_id.values())
        and len(table.read().inputFiles()) <= 5
    )


def test_file_count_stays_bounded_after_many_batches(spark, tmp_path):
    table = ChangeTable(spark, str(tmp_path), ["id"], "version", Upkeep(most_changes=8))
    for i in range(100):
        table.insert(create_small_table(spark, [(i, 1, f"day {i}")], COLUMNS))
    assert collect_rows(table.read(), "id") == [(i,) for i in range(100)]
    assert (
        len(table.read().inputFiles()) <= 8
        and len(get_data_file_mtimes(tmp_path)) <= 3 * 8
    )


def create_range_df(spark, start, end, version=1):
    return spark.range(start, end).selectExpr(
        "id", f"{version} AS version", f"string(id % 2) AS {KEY}"
    )


def test_large_appends_are_not_rewritten_until_directory_limit_is_exceeded(
    spark, tmp_path
):
    table = ChangeTable(
        spark, str(tmp_path), ["id"], upkeep=Upkeep(file_bytes=20_000, most_changes=3)
    )
    previous_files = {}
    for batch_id in range(3):
        table.append(
            create_range_df(spark, batch_id * 10_000, (batch_id + 1) * 10_000), batch_id
        )
        files = get_data_file_mtimes(tmp_path / "rows")
        assert previous_files.items() < files.items() and len(
            table.read().inputFiles()
        ) == len(files)
        previous_files = files
    assert table.last_commit() == 3 and table.read(["1"]).count() == 15_000

    table.append(create_range_df(spark, 30_000, 40_000), 3)
    assert set(table.read(["0"]).inputFiles()).isdisjoint(
        table.read(["1"]).inputFiles()
    )
    assert collect_rows(table.read(), "id") == [(i,) for i in range(40_000)]


def test_large_upsert_triggers_immediate_compaction(spark, tmp_path):
    table = ChangeTable(
        spark, str(tmp_path), ["id"], "version", Upkeep(file_bytes=20_000)
    )
    for version in (1, 2):
        table.merge(create_range_df(spark, 0, 10_000, version))
    assert (
        collect_rows(table.inventory(["0", "1"]), "rows_received", "rows_stored")
        == [(10_000, 5000)] * 2
    )


def test_file_index_is_sized_per_partition(spark, tmp_path):
    table = ChangeTable(
        spark,
        str(tmp_path),
        ["id"],
        "version",
        Upkeep(file_bytes=1 << 20, most_changes=1000),
    )
    table.merge(
        spark.range(31_000).selectExpr(
            "id", "1 AS version", f"if(id < 1000, 'few', 'many') AS {KEY}"
        )
    )
    table.compact()
    index_df = spark.read.parquet(str(tmp_path / "summaries"))
    assert [
        index_df.filter(col("key_folder") == key).count() for key in ("few", "many")
    ] == [32, 1024]
    versions_df = table.versions_of(
        create_small_table(spark, [(7,), (7000,)], "id bigint")
    )
    assert collect_rows(versions_df) == [(7, 1, "few"), (7000, 1, "many")]


def test_small_batch_scans_few_files_and_writes_few_bytes(spark, tmp_path, monkeypatch):
    table = ChangeTable(
        spark, str(tmp_path), ["id"], "version", Upkeep(file_bytes=30_000)
    )
    merge(table, (-1, 1, "0"))
    table.merge(
        spark.range(0, 300_000, 2).selectExpr(
            "id", "1 AS version", f"string(id % 3) AS {KEY}"
        )
    )
    compacted_files = get_data_file_mtimes(tmp_path / "rows")
    assert len(table.read().inputFiles()) >= 15

    def count_scanned_files(*ids):
        versions_df = table.versions_of(
            create_small_table(spark, [(id_,) for id_ in ids], "id int")
        )
        assert collect_rows(versions_df) == collect_rows(
            table.read().filter(col("id").isin(*ids))
        )
        return len(versions_df.inputFiles())

    assert (
        count_scanned_files(10, 11, 250_000),
        count_scanned_files(100_001),
        count_scanned_files(10**9),
    ) == (2, 0, 0)
    with monkeypatch.context() as patch:
        patch.setattr(file_index, "MOST_PROBES", 1)
        assert count_scanned_files(10, 11, 12) <= 3

    assert merge(table, (10, 2, "0"), (11, 1, "1"), (250_000, 1, "2")) == 2
    [new_file] = (
        get_data_file_mtimes(tmp_path / "rows").items() - compacted_files.items()
    )
    assert Path(new_file[0]).stat().st_size < 3000 and table.read().count() == 150_002


def test_merge_runs_no_count_or_schema_inference_jobs(spark, tmp_path, monkeypatch):
    table = ChangeTable(
        spark,
        str(tmp_path),
        ["id"],
        "version",
        Upkeep(file_bytes=1 << 20, most_changes=1000),
    )
    merge(table, *((i, 1, "a") for i in range(500)))
    assert get_data_file_mtimes(tmp_path / "summaries")
    original_reader = FileFormat.reader

    def require_explicit_schema(file_format, session, schema):
        assert schema is not None
        return original_reader(file_format, session, schema)

    monkeypatch.setattr(FileFormat, "reader", require_explicit_schema)
    monkeypatch.setattr(
        type(table.read()),
        "count",
        lambda df: pytest.fail("rows are read only to be counted"),
    )
    assert (
        merge(
            table,
            (1, 2, "b"),
            (1, 2, "b"),
            (2, None, "b"),
            (3, 2, None),
            (900, None, "b"),
        )
        == 4
    )
    assert merge(table) == 0
    assert collect_rows(table.read(["b", None])) == [
        (1, 2, "b"),
        (1, 2, "b"),
        (3, 2, None),
        (900, None, "b"),
    ]


@pytest.mark.parametrize(
    "kind", ["int", "bigint", "string", "decimal(12,2)", "timestamp"]
)
def test_file_index_schema_matches_read_schema(spark, kind):
    df = spark.range(1).select(col("id").cast(kind))
    index_df = file_index.summarise(df, lit("file"), ["id"], 4)
    assert column_types(index_df.schema) == column_types(
        file_index.summary_schema(df.schema["id"].dataType)
    )


def test_inventory_is_cached_and_reflects_other_writers(spark, table):
    initial_inventory = collect_rows(table.inventory(table.keys))
    with jobs_of(spark) as jobs:
        cached_inventory = table.inventory(table.keys)
    assert not jobs and collect_rows(cached_inventory) == initial_inventory

    writer = ChangeDataset(spark, table.path, table.keys, ["id"], "version")
    merge(writer, (1, 6, "c"), (1, 6, "c"), (2, 6, None))
    assert collect_rows(table.inventory(table.keys)) == [
        ("B/", 1, 1, 1),
        ("a", 1, 1, 1),
        ("c", 4, 4, 2),
    ]
    writer.compact()
    with jobs_of(spark) as jobs:
        compacted_inventory = table.inventory(table.keys)
    assert not jobs and collect_rows(compacted_inventory) == [
        ("B/", 1, 0, 0),
        ("a", 1, 0, 0),
        ("c", 4, 4, 1),
    ]


def test_splits_are_balanced_ranges_even_for_identical_rows(spark):
    group_expr = "CASE WHEN id < 10 THEN 'small' WHEN id % 3 = 0 THEN 'alike' ELSE 'large' END AS name"
    df = spark.range(0, 9000, 1, 8).selectExpr(
        group_expr, "if(name = 'alike', 7, id) AS value"
    )
    split_specs = {
        "small": SplitSpec(10, 1),
        "large": SplitSpec(6000, 5),
        "alike": SplitSpec(3000, 2),
    }
    split_df = repartition_into_splits(df, "name", ["value"], split_specs).withColumn(
        "task", spark_partition_id()
    )
    split_stats = collect_rows(
        split_df.groupBy(SPLIT_COLUMN, "task", "name").agg(
            count("*"), F.min("value"), F.max("value")
        )
    )
    names = ["small", *["large"] * 5, *["alike"] * 2]
    assert [row[:3] for row in split_stats] == [
        (i, i, name) for i, name in enumerate(names)
    ]
    assert all(700 < row[3] < 2000 for row in split_stats[1:])
    bounds = [bound for row in split_stats[1:6] for bound in row[4:]]
    assert bounds == sorted(bounds)
