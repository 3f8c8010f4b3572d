"""Tests for reads, writes and validation of datasets with declared partition keys."""

from pathlib import Path

import pytest
from hypothesis import example, given
from hypothesis import strategies as st
from pyspark import TaskContext
from pyspark.errors import PySparkException
from pyspark.sql.functions import lit

from keyloom import CSV, KEY, FileDataset, KeyedView, PartitionedDataset
from keyloom.errors import (
    DeclarationError,
    EmptySaveError,
    MissingDatasetError,
    SchemaError,
    UndeclaredKeyError,
    PartitionKeyMismatchError,
)
from keyloom.sources.keyed_table import KeyedTable
from tests.helpers import get_data_file_mtimes, create_keyed_df, collect_rows

KEYS = ["p2", "p1", "p3"]


@pytest.fixture
def dataset(spark, tmp_path):
    dataset = PartitionedDataset(spark, str(tmp_path / "dataset"), KEYS)
    dataset.save(create_keyed_df(spark, ("p1", 1), ("p2", 2), ("p2", 2)))
    return dataset


@given(st.lists(st.text(max_size=80), min_size=5, max_size=12, unique=True))
@example(
    ["", "01", "1", "1.0", "a", "A", "a\n", "a/b", "a=b", "%2F", "|", ".", "..", "*"]
)
@example(
    [
        "é",
        "e\u0301",
        "😀" * 200,
        "😀" * 201,
        "~set_aside",
        "null",
        "__HIVE_DEFAULT_PARTITION__",
    ]
)
def test_arbitrary_string_keys_map_to_distinct_partitions(
    spark, tmp_path_factory, keys
):
    dataset = PartitionedDataset(spark, str(tmp_path_factory.mktemp("keys")), keys)
    rows = [(key, index) for index, key in enumerate(keys)]
    assert (
        dataset.save(create_keyed_df(spark, *rows)) == dataset.available_keys() == keys
    )
    assert collect_rows(dataset.load()) == sorted(rows)
    assert collect_rows(dataset.load(keys[:1])) == rows[:1]
    assert len(
        {folder.lower() for folder in dataset.stored_folders() if folder.isascii()}
    ) == len(keys)


@pytest.mark.parametrize(
    "keys", ["p1", ["a", "a"], ["a", None], [1], iter(["a"]), {"start": "2024-01-01"}]
)
def test_keys_must_be_a_static_list_of_unique_strings(spark, keys):
    with pytest.raises(DeclarationError):
        PartitionedDataset(spark, "unused", keys)


def test_keys_are_listed_in_declared_order(dataset):
    assert (dataset.available_keys(), dataset.missing_keys(), dataset.exists()) == (
        ["p2", "p1"],
        ["p3"],
        True,
    )
    assert dataset.key_range("p1", "p3") == ("p1", "p3")
    assert dataset.key_range("p1", "p2") == dataset.key_range("p1", "p9") == ()


def test_loading_missing_dataset_requires_schema(spark, tmp_path):
    path = str(tmp_path / "never")
    assert not PartitionedDataset(spark, path, KEYS).exists()
    assert PartitionedDataset(spark, path, KEYS, f"{KEY} string").load().count() == 0
    with pytest.raises(MissingDatasetError):
        PartitionedDataset(spark, path, KEYS).load()


def test_load_reads_only_requested_partitions(dataset):
    assert all(
        dataset.path_of("p1") in path for path in dataset.load(["p1"]).inputFiles()
    )
    assert collect_rows(dataset.load(["p1"])) == [("p1", 1)]
    assert collect_rows(dataset.load(["p3"])) == []
    with pytest.raises(UndeclaredKeyError):
        dataset.load(["P1"])
    with pytest.raises(UndeclaredKeyError):
        dataset.path_of("P1")


def test_undeclared_partitions_are_never_read(spark, dataset):
    KeyedTable(spark, dataset.path).replace(create_keyed_df(spark, ("stray", 9)))
    for path in get_data_file_mtimes(dataset.folder("stray")):
        # Deliberately corrupt the file so that any attempt to read it fails.
        Path(path).write_text("not parquet")
    assert collect_rows(dataset.load()) == [("p1", 1), ("p2", 2), ("p2", 2)]
    assert not PartitionedDataset(spark, dataset.path, ["p3"]).exists()


def test_save_overwrites_only_partitions_in_input(spark, dataset):
    mtimes_before = get_data_file_mtimes(dataset.folder("p1"))
    dataset.save(create_keyed_df(spark, ("p2", 5), ("p3", 6)))
    assert collect_rows(dataset.load()) == [("p1", 1), ("p2", 5), ("p3", 6)]
    assert get_data_file_mtimes(dataset.folder("p1")) == mtimes_before


def test_overwrite_all_clears_other_partitions(spark, dataset):
    PartitionedDataset(spark, dataset.path, KEYS, overwrite_all=True).save(
        create_keyed_df(spark, ("p3", 6))
    )
    assert collect_rows(dataset.load()) == [("p3", 6)]


@pytest.mark.parametrize("overwrite_all", [False, True])
def test_failed_save_preserves_existing_data(spark, dataset, overwrite_all):
    mtimes_before = get_data_file_mtimes(dataset.path)
    failing_df = spark.range(3).selectExpr(f"'p3' AS {KEY}", "int(1 / id) AS value")
    with pytest.raises(PySparkException, match="DIVIDE_BY_ZERO"):
        PartitionedDataset(spark, dataset.path, KEYS, overwrite_all=overwrite_all).save(
            failing_df
        )
    assert get_data_file_mtimes(dataset.path) == mtimes_before


@pytest.mark.parametrize("overwrite_all", [False, True])
@pytest.mark.parametrize(
    ("on_undeclared", "rows", "error"),
    [
        ("error", [("p1", 7), ("stray", 8)], UndeclaredKeyError),
        ("error", [("p1", 7), (None, 8)], UndeclaredKeyError),
        ("error", [], EmptySaveError),
        ("drop", [("stray", 8)], EmptySaveError),
        ("set_aside", [("stray", 8)], EmptySaveError),
    ],
)
def test_rejected_save_preserves_existing_data(
    spark, dataset, overwrite_all, on_undeclared, rows, error
):
    mtimes_before = get_data_file_mtimes(dataset.path)
    target = PartitionedDataset(
        spark,
        dataset.path,
        KEYS,
        on_undeclared=on_undeclared,
        overwrite_all=overwrite_all,
    )
    with pytest.raises(error):
        target.save(create_keyed_df(spark, *rows).repartition(2))
    assert get_data_file_mtimes(dataset.path) == mtimes_before


def test_rows_with_undeclared_keys_can_be_quarantined(spark, tmp_path):
    dataset = PartitionedDataset(
        spark, str(tmp_path), KEYS, file_format=CSV, on_undeclared="set_aside"
    )
    assert dataset.save(create_keyed_df(spark, ("p1", 1), ("", 2), (None, 3))) == ["p1"]
    assert collect_rows(dataset.load()) == [("p1", 1)]
    assert collect_rows(dataset.load_set_aside()) == [("", 2), (None, 3)]


def test_save_requires_dataframe_with_string_key_column(spark, dataset):
    with pytest.raises(TypeError):
        dataset.save({"p1": spark.range(1)})
    with pytest.raises(SchemaError):
        dataset.save(spark.range(1).withColumn(KEY, lit(1)))


def test_partitions_must_share_one_schema(spark, dataset):
    retyped_df = create_keyed_df(spark, ("p1", 7)).withColumn("value", lit("seven"))
    with pytest.raises(SchemaError):
        dataset.save(retyped_df)
    dataset.rebuild(retyped_df)
    assert collect_rows(dataset.load()) == [("p1", "seven")]


def test_rebuild_rejects_mismatched_or_undeclared_keys(spark, dataset):
    mtimes_before = get_data_file_mtimes(dataset.path)
    with pytest.raises(PartitionKeyMismatchError, match="p2"):
        dataset.rebuild(
            create_keyed_df(spark, ("p1", 7), ("p2", 8)).repartition(2), ["p1"]
        )
    with pytest.raises(UndeclaredKeyError):
        dataset.rebuild(create_keyed_df(spark, ("p9", 7)), ["p9"])
    assert get_data_file_mtimes(dataset.path) == mtimes_before


@pytest.mark.parametrize("session_mode", ["static", "dynamic"])
def test_rebuild_clears_partition_with_no_input_rows(
    spark, dataset, configure, session_mode
):
    configure({"spark.sql.sources.partitionOverwriteMode": session_mode})
    assert dataset.rebuild(create_keyed_df(spark, ("p3", 3)), ["p2", "p3"]) == ["p3"]
    assert collect_rows(dataset.load()) == [("p1", 1), ("p3", 3)]
    assert dataset.missing_keys() == ["p2"]


def test_append_is_idempotent_per_batch(spark, tmp_path):
    dataset = PartitionedDataset(spark, str(tmp_path), KEYS)
    for batch_id, value in [(0, 1), (1, 2), (1, 2)]:
        dataset.append(
            create_keyed_df(spark, ("p1", value), ("stray", value)), batch_id
        )
    assert collect_rows(dataset.load()) == [("p1", 1), ("p1", 2)]
    assert collect_rows(dataset.load_set_aside()) == [("stray", 1), ("stray", 2)]


def test_task_retries_do_not_drop_or_duplicate_rows(spark, tmp_path):
    def fail_first_attempt(batches):
        yield from batches
        if TaskContext.get().attemptNumber() == 0:
            raise OSError("a loss that is made up for the test")

    df = create_keyed_df(
        spark, *((key, value) for key in KEYS for value in range(20))
    ).repartition(3)
    flaky_df = df.mapInArrow(fail_first_attempt, df.schema)
    dataset = PartitionedDataset(spark, str(tmp_path / "keyed"), KEYS)
    table = FileDataset(spark, str(tmp_path / "plain"))
    assert (dataset.save(flaky_df), table.save(flaky_df)) == (KEYS, 60)
    assert (
        collect_rows(dataset.load()) == collect_rows(table.load()) == collect_rows(df)
    )


def test_saved_dataset_is_readable_as_plain_parquet(spark, dataset):
    assert collect_rows(spark.read.parquet(dataset.path), KEY, "value") == collect_rows(
        dataset.load()
    )


def test_view_exposes_only_declared_keys(spark):
    view = KeyedView(
        lambda: create_keyed_df(spark, ("p1", 1), ("p2", 2), ("stray", 3), (None, 4)),
        KEYS,
    )
    assert (view.available_keys(), collect_rows(view.load(["p1", "p3"]))) == (
        ["p2", "p1"],
        [("p1", 1)],
    )
