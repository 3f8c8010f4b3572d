"""Tests for atomic publishing, schema evolution and content-based versioning."""

from datetime import datetime
from decimal import Decimal
from pathlib import Path

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, when
from pyspark.sql.types import StructType

from keyloom import (
    KEY,
    Catalog,
    DocumentDataset,
    Flow,
    KeyMapping,
    MemoryDataset,
    RunLog,
    Step,
    TrackedDataset,
    VersionedDataset,
    VersionedTable,
    run_flow,
)
from keyloom.errors import (
    ConcurrentWriteError,
    EmptySaveError,
    MissingDatasetError,
    SchemaError,
    PartitionKeyMismatchError,
)
from keyloom.layouts.contents import EMPTY_CONTENT_HASH
from keyloom.layouts.schemas import widen
from keyloom.plans.flow import pass_on
from keyloom.sources.lookups import create_small_table
from tests.helpers import (
    get_data_file_mtimes,
    get_final_plan,
    create_keyed_df,
    collect_rows,
    crash_before_each_write,
    writes_of,
)

KEYS = ["a", "B/", "c"]


@pytest.mark.parametrize("overwrite_all", [False, True])
def test_crash_during_save_leaves_previous_version_intact(
    spark, tmp_path, overwrite_all
):
    def open_dataset():
        return VersionedDataset(spark, str(tmp_path), KEYS, overwrite_all=overwrite_all)

    old_rows = [("B/", 2), ("a", 1)]
    new_rows = [("a", 3), ("c", 4)]
    open_dataset().save(create_keyed_df(spark, *old_rows), "first")
    mtimes_before = get_data_file_mtimes(tmp_path)
    snapshot_df = open_dataset().load()
    for _ in crash_before_each_write(
        lambda: open_dataset().save(create_keyed_df(spark, *new_rows), "second")
    ):
        assert collect_rows(
            open_dataset().load()
        ) == old_rows and open_dataset().names() == ["first"]
    assert collect_rows(open_dataset().load()) == (
        new_rows if overwrite_all else [old_rows[0], *new_rows]
    )
    assert (
        collect_rows(open_dataset().load(version="first"))
        == collect_rows(snapshot_df)
        == old_rows
    )
    assert mtimes_before.items() < get_data_file_mtimes(tmp_path).items()
    assert (
        len(open_dataset().unused_folders(keeping=1))
        == len(open_dataset().unused_folders(keeping=2)) + overwrite_all
    )


def test_save_is_idempotent_per_version_name_and_restore_copies_no_data(
    spark, tmp_path
):
    dataset = VersionedDataset(spark, str(tmp_path), KEYS)
    with pytest.raises(EmptySaveError):
        dataset.save(create_keyed_df(spark), "empty")
    with pytest.raises(MissingDatasetError):
        dataset.load()
    saves = [("first", 1), ("second", 2), ("first", 3)]
    assert [
        dataset.save(create_keyed_df(spark, ("a", value)), name)
        for name, value in saves
    ] == [["a"], ["a"], []]
    assert collect_rows(dataset.load()) == [("a", 2)]
    dataset.restore("first", "back")
    assert collect_rows(dataset.load()) == [("a", 1)] and dataset.names() == [
        "first",
        "second",
        "back",
    ]
    assert len(get_data_file_mtimes(tmp_path)) == 2
    with pytest.raises(MissingDatasetError):
        dataset.load(version="empty")


def test_rebuild_clears_target_partitions_and_rejects_other_keys(spark, tmp_path):
    dataset = VersionedDataset(spark, str(tmp_path), KEYS)
    dataset.save(create_keyed_df(spark, ("a", 1), ("c", 2)))
    with pytest.raises(PartitionKeyMismatchError):
        dataset.rebuild(create_keyed_df(spark, ("c", 3)), ["a"])
    assert dataset.rebuild(
        create_keyed_df(spark), ["a"]
    ) == [] and dataset.available_keys() == ["c"]
    assert dataset.rebuild(create_keyed_df(spark)) == [] and dataset.load().count() == 0


def test_unpartitioned_table_self_overwrite_is_atomic(spark, tmp_path):
    table = VersionedTable(spark, str(tmp_path))
    assert table.save(spark.range(3), "first") == 3
    for _ in crash_before_each_write(
        lambda: table.save(table.load().selectExpr("string(id + 1) AS text"))
    ):
        assert collect_rows(table.load()) == [(0,), (1,), (2,)]
    assert collect_rows(table.load()) == [("1",), ("2",), ("3",)] and table.load(
        version="first"
    ).columns == ["id"]


def test_versioned_datasets_work_as_flow_inputs_and_outputs(spark, tmp_path):
    datasets = {
        name: VersionedDataset(spark, str(tmp_path / name), KEYS)
        for name in ("first", "second")
    }
    datasets |= {
        "raw": MemoryDataset(create_keyed_df(spark, ("a", 1))),
        "all": VersionedTable(spark, str(tmp_path / "all")),
    }
    edges = [("raw", "first"), ("first", "second"), ("second", "all")]
    flow = Flow(Step(target, pass_on, [source], [target]) for source, target in edges)
    catalog = run_flow(
        flow, Catalog(datasets), RunLog(spark, str(tmp_path / "log")).open("copies")
    )
    assert collect_rows(catalog.load("all"), KEY, "value") == [("a", 1)]


def test_document_dataset_finds_latest_version_and_rejects_concurrent_write(
    spark, tmp_path
):
    documents = DocumentDataset(spark, str(tmp_path))
    for version in range(10):
        assert documents.versions() == version
        documents.save(version, after=version)
    with pytest.raises(ConcurrentWriteError):
        documents.save("late", after=9)


@pytest.mark.parametrize(
    ("old", "new", "wide"),
    [
        ("int", "bigint", "bigint"),
        ("int", "float", "double"),
        ("smallint", "float", "float"),
        ("decimal(5,4)", "int", "decimal(14,4)"),
        ("date", "timestamp_ntz", "timestamp_ntz"),
        (
            "map<int,array<float>>",
            "map<bigint,array<double>>",
            "map<bigint,array<double>>",
        ),
        ("bigint", "double", None),
        ("decimal(38,0)", "decimal(3,1)", None),
        ("int", "string", None),
        ("timestamp", "timestamp_ntz", None),
        ("array<int>", "int", None),
    ],
)
def test_type_widening_must_be_lossless(spark, old, new, wide):
    schemas = [
        StructType.fromDDL(f"outer struct<inner: {type_name}>")
        for type_name in (old, new)
    ]
    for first, second in (schemas, schemas[::-1]):
        if wide:
            assert (
                widen(first, second).simpleString()
                == f"struct<outer:struct<inner:{wide}>>"
            )
        else:
            with pytest.raises(SchemaError, match=r"outer\.inner"):
                widen(first, second)


def test_partitions_with_different_schemas_are_unioned_by_name(spark, tmp_path):
    def save_partition(key, schema_ddl, *rows, evolving=True):
        dataset = VersionedDataset(spark, str(tmp_path), KEYS, evolving=evolving)
        dataset.save(
            create_small_table(
                spark, [(key, *row) for row in rows], f"{KEY} string, {schema_ddl}"
            )
        )

    original_ddl = "`n.n` int, gone string, s struct<x: int>, l array<struct<p: int>>"
    save_partition(
        "a", original_ddl, (1, "old", {"x": 2}, [{"p": 3}, None]), (2, None, None, None)
    )
    save_partition("c", original_ddl, (3, None, {"x": None}, []))
    mtimes_before = get_data_file_mtimes(tmp_path)
    with pytest.raises(SchemaError, match=r"s\.x holds int"):
        save_partition("B/", "s struct<x: string>", ({"x": "1"},))
    with pytest.raises(SchemaError, match="Gone"):
        save_partition("B/", "Gone string", ("",))
    with pytest.raises(SchemaError):
        save_partition("B/", "added int", (1,), evolving=False)
    assert get_data_file_mtimes(tmp_path) == mtimes_before

    evolved_ddl = "l array<struct<q: string, p: bigint>>, s struct<y: int, x: int>, `n.n` decimal(3,1)"
    save_partition(
        "B/",
        evolved_ddl,
        ([{"q": "new", "p": 2**40}], {"y": 7, "x": 8}, Decimal("0.5")),
    )
    unioned_df = VersionedDataset(spark, str(tmp_path), KEYS).load()
    assert collect_rows(unioned_df) == [
        ("B/", Decimal("0.5"), None, (8, 7), [(2**40, "new")]),
        ("a", 1, "old", (2, None), [(3, None), None]),
        ("a", 2, None, None, None),
        ("c", 3, None, (None, None), []),
    ]
    assert (
        mtimes_before.items() < get_data_file_mtimes(tmp_path).items()
        and get_final_plan(unioned_df).count("FileScan") == 2
    )


def test_content_hashes_ignore_only_row_order(spark, tmp_path):
    timestamp = datetime(2024, 3, 10, 2, 30)
    later_timestamp = datetime(2024, 3, 10, 2, 30, 0, 1)
    first, second = (1, None, timestamp), (2, 2, None)
    partitions = [
        [first, second],
        [second, first],
        [first, first, first, second],
        [first],
        [(None, 1, timestamp)],
    ]
    partitions += [[(1, None, later_timestamp)], [(None, None, None)], []]
    dataset = TrackedDataset(
        spark, str(tmp_path), list(map(str, range(len(partitions))))
    )
    rows = [
        (key, *row)
        for key, partition in zip(dataset.keys, partitions, strict=True)
        for row in partition
    ]
    dataset.refresh(
        create_small_table(spark, rows, f"{KEY} string, x int, y int, at timestamp_ntz")
    )
    hashes = list(dataset.content_versions().values())
    assert (
        hashes[0] == hashes[1]
        and len(set(hashes)) == len(hashes) - 1
        and hashes[-1] == EMPTY_CONTENT_HASH
    )


def test_refresh_records_changes_and_skips_unchanged_partitions(spark, tmp_path):
    def refresh(*rows):
        return {
            key: outcome[2:]
            for key, outcome in dataset.refresh(create_keyed_df(spark, *rows)).items()
        }

    dataset = TrackedDataset(spark, str(tmp_path), KEYS)
    assert refresh(("a", 1), ("a", 1), ("a", 2), ("B/", 3), ("c", 4)) == {
        "a": (3, 0),
        "B/": (1, 0),
        "c": (1, 0),
    }
    [unchanged_file] = tmp_path.glob("saves/*/key_folder=c/part-*")
    Path(unchanged_file).write_text(
        "damage that is made up for the test, and would fail any read"
    )

    rows = [("a", 1), ("a", 2), ("a", None), ("c", 4)]
    for _ in crash_before_each_write(lambda: refresh(*rows)):
        assert dataset.changes(since=1).count() == 0
    assert collect_rows(dataset.changes(since=1)) == [
        ("B/", 3, -1, 2),
        ("a", 1, -1, 2),
        ("a", None, 1, 2),
    ]
    mtimes_before = get_data_file_mtimes(tmp_path)
    versions_before = dataset.stored.names()
    assert set(refresh(*reversed(rows)).values()) == {(0, 0)}
    assert (get_data_file_mtimes(tmp_path), dataset.stored.names()) == (
        mtimes_before,
        versions_before,
    )
    assert refresh(("a", 1), *rows, ("B/", 3)) == {
        "a": (1, 0),
        "B/": (1, 0),
        "c": (0, 0),
    }


def test_initial_load_avoids_extra_writes_and_matches_incremental_refresh(
    spark, tmp_path
):
    rows = [("a", 1), ("a", 1), ("a", None), ("B/", None)]
    initial, incremental = (
        TrackedDataset(spark, str(tmp_path / name), KEYS)
        for name in ("filled", "refreshed")
    )
    with writes_of("value") as data_writes, writes_of("_bucket") as digest_writes:
        outcomes = initial.refresh(create_keyed_df(spark, *rows))
    assert (len(data_writes), len(digest_writes)) == (2, 1)
    assert {key: outcome[2:] for key, outcome in outcomes.items()} == {
        "a": (3, 0),
        "B/": (1, 0),
        "c": (0, 0),
    }
    assert collect_rows(initial.changes()) == [
        ("B/", None, 1, 1),
        ("a", 1, 1, 1),
        ("a", 1, 1, 1),
        ("a", None, 1, 1),
    ]

    incremental.refresh(create_keyed_df(spark, ("c", 7)))
    incremental.refresh(create_keyed_df(spark, *rows))
    assert initial.content_versions() == incremental.content_versions()
    assert (
        collect_rows(initial.load())
        == collect_rows(incremental.load())
        == collect_rows(create_keyed_df(spark, *rows))
    )
    initial.refresh(create_keyed_df(spark, ("c", 7)), ["c"])
    assert (
        collect_rows(initial.changes(since=1)) == [("c", 7, 1, 2)]
        and initial.available_keys() == KEYS
    )


def test_initial_load_publishes_nothing_when_rejected_empty_or_interrupted(
    spark, tmp_path
):
    dataset = TrackedDataset(spark, str(tmp_path), KEYS)
    assert set(dataset.refresh(create_keyed_df(spark)).values()) == {
        (EMPTY_CONTENT_HASH, EMPTY_CONTENT_HASH, 0, 0)
    } and not get_data_file_mtimes(tmp_path)
    for unexpected_key in (None, "undeclared", "c"):
        with pytest.raises(PartitionKeyMismatchError):
            dataset.refresh(
                create_keyed_df(spark, ("a", 1), (unexpected_key, 2)), ["a"]
            )
    for _ in crash_before_each_write(
        lambda: dataset.refresh(create_keyed_df(spark, ("a", 1)))
    ):
        assert collect_rows(dataset.load()) == collect_rows(dataset.changes()) == []
    assert collect_rows(dataset.changes()) == [("a", 1, 1, 1)]


@pytest.mark.parametrize("name", ["copies", "Refresh"])
def test_refresh_preserves_column_that_collides_with_change_log_column(
    spark, tmp_path, name
):
    dataset = TrackedDataset(spark, str(tmp_path), KEYS)
    dataset.refresh(create_keyed_df(spark, ("a", 40)).withColumnRenamed("value", name))
    assert collect_rows(dataset.load()) == [("a", 40)]


def test_cascading_refresh_stops_at_unchanged_partition(spark, tmp_path):
    keys_by_dataset = {"days": ["1", "2", "3"], "months": ["x", "y"], "years": ["all"]}
    days, months, years = (
        TrackedDataset(spark, str(tmp_path / name), keys)
        for name, keys in keys_by_dataset.items()
    )
    to_months = KeyMapping.between(
        days.keys, months.keys, {"1": "x", "2": "x", "3": "y"}
    )
    to_years = KeyMapping.between(months.keys, years.keys, {"x": "all", "y": "all"})

    def aggregate_max(df):
        return df.groupBy(KEY).agg(F.max("value").alias("value"))

    def refresh_all(*values):
        days.refresh(create_keyed_df(spark, *zip(days.keys, values, strict=True)))
        rollups = [(months, days, to_months), (years, months, to_years)]
        return [
            list(target.refresh_from(source, mapping, aggregate_max))
            for target, source, mapping in rollups
        ]

    assert refresh_all(1, 5, 3) == [["x", "y"], ["all"]]
    assert refresh_all(2, 5, 3) == [["x"], []]
    days.refresh(create_keyed_df(spark, ("3", 9)), ["3"])
    assert refresh_all(2, 5, 9) == [["y"], ["all"]] and collect_rows(years.load()) == [
        ("all", 9)
    ]
    assert list(
        years.refresh_from(months, to_years, aggregate_max, recipe="rewritten")
    ) == ["all"]
    with pytest.raises(PartitionKeyMismatchError):
        days.refresh(create_keyed_df(spark, ("2", 9)), ["3"])


def test_undo_preserves_later_changes_and_copies_no_data(spark, tmp_path):
    dataset = VersionedDataset(spark, str(tmp_path), [*KEYS, "d"])
    dataset.save(create_keyed_df(spark, ("a", 1), ("B/", 2), ("d", 3)), "sound")
    dataset.publish(
        dataset.stage(create_keyed_df(spark, ("B/", -2), ("c", -3)), KEYS), "faulty"
    )
    dataset.save(create_keyed_df(spark, ("B/", 20)), "mended")
    mtimes_before = get_data_file_mtimes(tmp_path)
    for _ in crash_before_each_write(lambda: dataset.undo("faulty", "undone")):
        assert collect_rows(dataset.load()) == [("B/", 20), ("c", -3), ("d", 3)]
    assert collect_rows(dataset.load()) == [("B/", 20), ("a", 1), ("d", 3)]
    assert (
        dataset.undo("faulty", "undone") == (["a", "c"], ["B/"])
        and len(dataset.names()) == 4
    )

    dataset.roll_back("sound", ["B/"])
    assert (
        dataset.changed_keys("sound") == []
        and get_data_file_mtimes(tmp_path) == mtimes_before
    )
    assert (
        dataset.undo("sound", "nothing left").restored == ["a", "B/", "d"]
        and collect_rows(dataset.load()) == []
    )


def test_partial_rollback_rejects_schema_mismatch_between_partitions(spark, tmp_path):
    dataset = VersionedDataset(spark, str(tmp_path), KEYS, overwrite_all=True)
    dataset.save(create_keyed_df(spark, ("a", 1), ("c", 2)), "narrow")
    dataset.save(
        create_keyed_df(spark, ("a", 1), ("c", 2)).withColumn("tip", lit(5)), "wide"
    )
    with pytest.raises(SchemaError):
        dataset.roll_back("narrow", ["a"])
    dataset.roll_back("narrow", ["a", "c"])
    assert collect_rows(dataset.load()) == [("a", 1), ("c", 2)]


def test_version_diff_counts_duplicates_across_schemas_and_skips_shared_partitions(
    spark, tmp_path
):
    dataset = VersionedDataset(spark, str(tmp_path), KEYS, evolving=True)
    dataset.save(
        create_keyed_df(spark, *[("a", 1)] * 3, ("a", None), ("a", 2), ("c", 9)), "old"
    )
    evolved_df = create_keyed_df(spark, ("a", 1), ("a", None), ("a", 2)).withColumn(
        "tip", when(col("value") == 2, 5)
    )
    dataset.save(evolved_df, "new")
    diff_df = dataset.differences("old", "new")
    assert collect_rows(diff_df) == [
        ("a", 1, None, -2),
        ("a", 2, 5, 1),
        ("a", 2, None, -1),
    ]
    assert not set(diff_df.inputFiles()) & set(dataset.load(["c"]).inputFiles())
    assert dataset.differences("new").count() == 0
    with pytest.raises(SchemaError):
        dataset.differences("old", count_name="tip")
