"""Tests for unpartitioned datasets, file formats, scratch directories and lookup tables."""

from datetime import datetime
from decimal import Decimal
from pathlib import Path
from types import SimpleNamespace

import pytest
from hypothesis import given
from hypothesis import strategies as st
from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import functions as F
from pyspark.sql.functions import count

from keyloom import (
    CSV,
    PARQUET,
    DocumentDataset,
    FileDataset,
    FileFormat,
    MemoryDataset,
    Signal,
)
from keyloom.errors import DeclarationError, MissingDatasetError, SchemaError
from keyloom.sources import lookups
from keyloom.sources.datasets import ObservedDataset
from keyloom.sources.lookups import (
    collect_bounded,
    create_lookup_table,
    create_small_table,
)
from keyloom.sources.scratch import ScratchFolder
from tests.helpers import get_final_plan, collect_rows

# Strings generated from characters that CSV writers and readers often mishandle.
EDGE_CASE_TEXT = st.none() | st.text(
    "a ,\"'\\\r\n\t#\x00\x1a\x85\u2028\ufeffé😀", max_size=5
)

parametrize_formats = pytest.mark.parametrize(
    "file_format", [PARQUET, CSV, FileFormat("orc")], ids=lambda fmt: fmt.name
)


@parametrize_formats
def test_round_trip_preserves_schema_and_rows(spark, tmp_path, file_format):
    rows = [
        (1, "NA", 0.1, True, Decimal("1.50"), datetime(2024, 3, 10, 2, 30, 0, 1)),
        (2, "", *[None] * 4),
    ]
    schema = "id bigint, text string, share double, flag boolean, price decimal(11,2), at timestamp_ntz"
    df = create_small_table(spark, rows, schema)
    assert (
        FileDataset(spark, str(tmp_path / "t"), file_format=file_format).save(df) == 2
    )

    loaded_df = FileDataset(spark, str(tmp_path / "t"), file_format=file_format).load()
    assert loaded_df.dtypes == df.dtypes
    assert collect_rows(loaded_df) == rows


@given(st.lists(st.tuples(EDGE_CASE_TEXT, EDGE_CASE_TEXT), min_size=150))
def test_csv_round_trip_preserves_special_characters(spark, tmp_path, rows):
    dataset = FileDataset(spark, str(tmp_path), file_format=CSV)
    df = create_small_table(spark, rows, "a string, b string")
    dataset.save(df)
    assert collect_rows(dataset.load()) == collect_rows(df)


def test_csv_has_a_header_and_no_index(spark, tmp_path):
    df = create_small_table(
        spark, [(1, 'say "a,b"'), (2, ""), (3, None)], "id int, text string"
    )
    FileDataset(spark, str(tmp_path), file_format=CSV).save(df.coalesce(1))
    assert (
        next(tmp_path.glob("part-*")).read_text()
        == 'id,text\n1,"say ""a,b"""\n2,""\n3,\n'
    )


def test_csv_raises_instead_of_losing_data(spark, tmp_path):
    single_column_df = create_small_table(
        spark, [("a",), (None,)], "text string"
    ).repartition(2)
    with pytest.raises(PySparkException, match="single column"):
        FileDataset(spark, str(tmp_path / "t"), file_format=CSV).save(single_column_df)
    (tmp_path / "unreadable.csv").write_text("id\n1\nmany\n")
    with pytest.raises(Py4JJavaError, match="MALFORMED"):
        FileDataset(
            spark, str(tmp_path / "unreadable.csv"), "id int", CSV
        ).load().collect()


def test_loads_single_external_csv_file(spark, tmp_path):
    (tmp_path / "one.csv").write_bytes(b"id,text\r\n1,a\r\n2,\r\n")
    assert collect_rows(
        FileDataset(spark, str(tmp_path / "one.csv"), "id int, text string", CSV).load()
    ) == [
        (1, "a"),
        (2, None),
    ]


@parametrize_formats
def test_saving_empty_dataframe_overwrites_table(spark, tmp_path, file_format):
    dataset = FileDataset(spark, str(tmp_path / "t"), file_format=file_format)
    assert not dataset.exists()
    dataset.save(spark.range(3))
    assert dataset.save(spark.range(0)) == 0
    assert dataset.exists()
    assert dataset.load().count() == 0


def test_save_preserves_data_on_failure_and_can_overwrite_its_source(spark, tmp_path):
    dataset = FileDataset(spark, str(tmp_path / "t"))
    dataset.save(spark.range(3))
    with pytest.raises(PySparkException, match="DIVIDE_BY_ZERO"):
        dataset.save(spark.range(3).selectExpr("bigint(1 / id) AS id"))
    assert dataset.save(dataset.load().filter("id > 0")) == 2
    assert collect_rows(dataset.load()) == [(1,), (2,)]


def test_missing_table_or_schema_mismatch_raises(spark, tmp_path):
    path = str(tmp_path / "t")
    with pytest.raises(MissingDatasetError):
        FileDataset(spark, path).load()
    spark.range(3).write.parquet(path)
    with pytest.raises(SchemaError, match="price"):
        FileDataset(spark, path, "id bigint, price double").load()
    with pytest.raises(SchemaError, match="id:int"):
        FileDataset(spark, path, "id int").save(spark.range(3))


def test_document_dataset_retains_previous_versions(spark, tmp_path):
    document = DocumentDataset(spark, str(tmp_path / "d"))
    with pytest.raises(MissingDatasetError):
        document.load()
    document.save({"weight": 0.1})
    document.save({"weight": None, "note": "å\n"})
    assert (document.load(1), document.load()) == (
        {"weight": 0.1},
        {"weight": None, "note": "å\n"},
    )


def test_memory_dataset_stores_value_and_signal_discards_it():
    memory, signal = MemoryDataset(), Signal()
    with pytest.raises(MissingDatasetError):
        memory.load()
    memory.save(0)
    signal.save("ignored")
    assert (memory.exists(), memory.load(), signal.exists(), signal.load()) == (
        True,
        0,
        True,
        None,
    )


def test_scratch_folder_uses_checkpoint_dir_and_deletes_only_its_own_path(spark):
    other_scratch = ScratchFolder(spark, "test")
    with ScratchFolder(spark, "test") as scratch:
        materialized_df, metrics = scratch.keep(spark.range(4), total=F.sum("id"))
        assert (materialized_df.count(), metrics) == (4, {"total": 6})
    assert scratch.path.startswith(
        spark.conf.get("spark.checkpoint.dir", None) or "file:"
    )
    assert not Path(scratch.path.removeprefix("file:")).exists()
    assert Path(other_scratch.path.removeprefix("file:")).exists()


def test_scratch_folder_requires_checkpoint_dir_on_cluster():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(DeclarationError, match="spark.checkpoint.dir"):
        ScratchFolder(SimpleNamespace(sparkContext=context, conf={}), "test")


def test_lookup_is_broadcast_only_within_size_limit(spark, configure, monkeypatch):
    configure({"spark.sql.autoBroadcastJoinThreshold": "-1"})

    def get_join_plan():
        return get_final_plan(
            spark.range(10).join(
                create_lookup_table(spark, [(1,), (2,)], "id bigint"), "id"
            )
        )

    assert "BroadcastHashJoin" in get_join_plan()
    monkeypatch.setattr(lookups, "MAX_BROADCAST_BYTES", 8)
    assert "Broadcast" not in get_join_plan()


def test_collect_bounded_enforces_row_limit(spark, monkeypatch):
    monkeypatch.setattr(lookups, "MAX_DECLARED_ROWS", 3)
    assert len(collect_bounded(spark.range(3))) == 3
    with pytest.raises(DeclarationError):
        collect_bounded(spark.range(4))


@pytest.mark.parametrize("file_format", [PARQUET, CSV], ids=["parquet", "csv"])
def test_observed_metrics_match_saved_rows_and_are_invalidated_on_overwrite(
    spark, tmp_path, file_format
):
    metrics = [count("*").alias("rows"), F.sum("fare").alias("fares")]
    dataset = ObservedDataset(
        FileDataset(spark, str(tmp_path / "sales"), file_format=file_format), metrics
    )
    for rows, expected in [
        ([(1, 5), (1, 5), (None, None)], (3, 10)),
        ([], (0, None)),
        ([(2, 7)], (1, 7)),
    ]:
        assert dataset.save(create_small_table(spark, rows, "id int, fare int")) == len(
            rows
        )
        assert (
            collect_rows(dataset.measured())
            == collect_rows(dataset.load().agg(*metrics))
            == [expected]
        )
    dataset.table.save(dataset.load().limit(0))
    with pytest.raises(MissingDatasetError):
        dataset.measured()
