"""Tests for directories with one entry per partition key: reading, publishing and writing deliveries to disk."""

from pathlib import Path

import pytest

from keyloom import CSV, KEY, PARQUET, SPLITTABLE_CSV, FlatFileDataset, Workspace
from keyloom.deliveries.folders import read_folder_files
from keyloom.errors import EmptySaveError, PartitionKeyMismatchError
from keyloom.jobs import flat_folders
from tests.awkward_tables import write_table, write_tables
from tests.helpers import get_data_file_mtimes, create_keyed_df, collect_rows


@pytest.fixture(params=[CSV, SPLITTABLE_CSV], ids=["whole", "split"])
def flat(spark, tmp_path, request):
    names = [
        "p1.csv",
        "p1",
        "p2",
        "stray.csv",
        "a b/[50%]+é*.csv",
        "a b/5+éx.csv",
        "_x:y.csv",
    ]
    for value, name in enumerate(names, 1):
        (tmp_path / name).parent.mkdir(exist_ok=True)
        (tmp_path / name).write_text(f"value\n{value}\n")
    (tmp_path / "void.csv").touch()
    (tmp_path / "bare header.csv").write_text("value")
    keys = [
        "p2",
        "absent",
        "p1",
        "p1.csv",
        "a b/[50%]+é*",
        "a b",
        "void",
        "bare header",
        "_x:y",
        "a b/../stray",
    ]
    return FlatFileDataset(
        spark, str(tmp_path), keys, "value int", request.param, suffix=".csv"
    )


def test_flat_files_prefer_the_suffixed_name(flat):
    assert flat.missing_keys() == ["absent", "a b", "a b/../stray"]
    assert collect_rows(flat.load(), KEY, "value") == [
        ("_x:y", 7),
        ("a b/[50%]+é*", 5),
        ("p1", 1),
        ("p1.csv", 1),
        ("p2", 3),
    ]
    assert collect_rows(flat.load(["p2"]), KEY, "value") == [("p2", 3)]
    assert flat.load(["absent"]).count() == 0


def test_each_file_is_parsed_with_its_own_header(spark, tmp_path):
    file_contents = {
        "1": 'a,b\n1,"x,\ny"\n',
        "2": '\N{BOM}b,extra,a\r\n"",?,2',
        "3": "a\n3\n",
    }
    for key, content in file_contents.items():
        (tmp_path / key).write_bytes(content.encode())
    typed_dataset = FlatFileDataset(
        spark, str(tmp_path), list(file_contents), "a int, b string"
    )
    assert collect_rows(typed_dataset.load()) == [
        (1, "x,\ny", "1"),
        (2, "", "2"),
        (3, None, "3"),
    ]
    assert FlatFileDataset(
        spark, str(tmp_path), list(file_contents)
    ).load().columns == ["a", "b", "extra", KEY]


@pytest.mark.parametrize(
    ("file_format", "note"), [(SPLITTABLE_CSV, '5"'), (CSV, '"say\n""1,2""\n"')]
)
def test_large_csv_is_split_across_tasks_unless_multiline(
    spark, tmp_path, configure, file_format, note
):
    configure({"spark.sql.files.maxPartitionBytes": "300"})
    (tmp_path / "p1").write_text(
        "\n".join(["value,note", *(f"{value},{note}" for value in range(1000))])
    )
    df = FlatFileDataset(spark, str(tmp_path), ["p1"], "value int", file_format).load()
    assert collect_rows(df, KEY, "value") == [("p1", value) for value in range(1000)]
    assert (df.selectExpr("spark_partition_id()").distinct().count() > 2) == (
        file_format is SPLITTABLE_CSV
    )


@pytest.mark.parametrize("split_bytes", [2, 5, 11, 1000])
def test_each_line_is_read_once_regardless_of_split_size(
    spark, tmp_path, configure, split_bytes
):
    configure({"spark.sql.files.maxPartitionBytes": str(split_bytes)})
    lines = ["é,1\r", "head", "longer line", "last"]
    for name in ("file", "_hidden"):
        (tmp_path / name).write_bytes("\n".join(["head", "", *lines]).encode())
    splits = collect_rows(
        read_folder_files(spark, str(tmp_path), ["file", "_hidden"], ""), KEY, "body"
    )
    assert all(body.startswith("head\n") for _, body in splits) and (
        len(splits) > 2
    ) == (split_bytes < 1000)
    actual = sorted(
        (key, line) for key, body in splits for line in body.split("\n")[1:] if line
    )
    assert actual == sorted(
        (key, line) for key in ("file", "_hidden") for line in lines
    )


def test_skips_flat_file_with_unresolvable_path(spark, tmp_path):
    (tmp_path / "p1").write_text("value\n2\n")
    (tmp_path / "p1.csv").symlink_to("x" * 300)
    assert collect_rows(
        FlatFileDataset(spark, str(tmp_path), ["p1"], "value int", suffix=".csv").load()
    ) == [(2, "p1")]


@pytest.mark.parametrize("file_format", [CSV, PARQUET], ids=["csv", "parquet"])
def test_save_names_paths_by_key_and_overwrites_only_incoming_partitions(
    spark, tmp_path, caplog, file_format
):
    valid_keys = ["a/b", "A", "_50% é:x=", "c.csv/d"]
    invalid_keys = ["../up", "/root", "c", "x" * 300]
    dataset = FlatFileDataset(
        spark,
        str(tmp_path / "base"),
        valid_keys + invalid_keys,
        "value int",
        file_format,
        suffix=".csv",
    )
    rows = [
        (key, value)
        for value, key in enumerate([*valid_keys, *invalid_keys, "stray", None])
    ]
    assert (
        dataset.save(create_keyed_df(spark, *rows)) == valid_keys
        and "6 rows have no key" in caplog.text
    )
    assert {Path(path).parent for path in get_data_file_mtimes(tmp_path)} == {
        tmp_path / f"base/{key}.csv" for key in valid_keys
    }

    mtimes_before = get_data_file_mtimes(tmp_path / "base/A.csv")
    for _ in range(2):
        dataset.save(create_keyed_df(spark, ("a/b", 7), ("_50% é:x=", 8)))
    assert collect_rows(dataset.load(), KEY, "value") == [
        ("A", 1),
        ("_50% é:x=", 8),
        ("a/b", 7),
        ("c.csv/d", 3),
    ]
    assert get_data_file_mtimes(tmp_path / "base/A.csv") == mtimes_before


def test_flat_dataset_rejects_empty_saves_and_mismatched_partition_keys(
    spark, tmp_path
):
    dataset = FlatFileDataset(spark, str(tmp_path), ["a", "b"], "value int")
    dataset.save(create_keyed_df(spark, ("a", 1), ("b", 2)))
    assert [path.read_text() for path in tmp_path.glob("a/part-*")] == ["value\n1\n"]
    for rows in ([], [("stray", 1)]):
        with pytest.raises(EmptySaveError):
            dataset.save(create_keyed_df(spark, *rows))
    with pytest.raises(PartitionKeyMismatchError):
        dataset.rebuild(create_keyed_df(spark, ("b", 3)), ["a"])
    assert dataset.rebuild(create_keyed_df(spark), ["a"]) == []
    assert collect_rows(dataset.load()) == [(2, "b")]


def test_deliveries_are_written_to_disk_and_load_without_source_table(spark, tmp_path):
    data_dir = Path(write_tables(tmp_path / "data"))
    root = tmp_path / "sites"
    file_contents = {
        "raw/daily/d1.csv": "minutes,flight_code\r\n5,F1\r\nshort",
        "raw/daily/d1": "flight_code\ndisplaced",
        "raw/daily/d2.csv": "flight_code\na folder",
        "raw/daily/d2.csv/stray": "\N{BOM}é",
        "raw/daily/d2": "flight_code\nF2",
        "raw/daily/d3.csv": "",
        "raw/daily/d3": "flight_code\ndisplaced",
        "../outside": "x",
    }
    files = [
        (0, "raw/daily/d2", "flight_code\nolder"),
        *((1 + n, *file) for n, file in enumerate(file_contents.items())),
    ]
    write_table(
        data_dir,
        "landed_files",
        [(n, 7, "daily_flights", path, None, body) for n, path, body in files],
    )
    write_table(
        data_dir, "declared_keys", [(n, "daily_flights", f"d{n}") for n in (1, 2, 3)]
    )
    workspace = Workspace(spark, str(data_dir), str(tmp_path / "output"))
    flat_folders.lay_out_deliveries(workspace, str(root))
    assert collect_rows(workspace.file("unusable_paths").load(), "file_path") == [
        ("../outside",),
        ("raw/daily/d2.csv",),
    ]
    assert (
        root / "7/daily_flights/raw/daily/d2.csv/stray"
    ).read_bytes() == "\N{BOM}é".encode()

    write_table(data_dir, "landed_files", [])
    for table in (
        flat_folders.load_site_folders(workspace, str(root)),
        flat_folders.load_flight_folder(
            workspace, f"{root}/7/daily_flights/raw/daily", ["d1", "d2", "d3"], ".csv"
        ),
    ):
        actual = collect_rows(table.read(), KEY, "flight_code", "minutes", "line")
        assert actual == [
            ("d1", "F1", 5, None),
            ("d2", "F2", None, None),
            (None, None, None, "short"),
        ]
        assert table.read([None]).first().file_path.endswith("d1.csv")
