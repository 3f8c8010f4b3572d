"""Tests for external CSV files with varied line endings, quoting and sizes. All files and credentials are fake."""

import gzip
import random

import pytest
from pyspark.errors import PySparkException

from keyloom import CSV, KEY, SPLITTABLE_CSV, FlatFileDataset
from keyloom.errors import DeclarationError
from keyloom.jobs.flat_folders import import_csv_folder
from keyloom.sources.csv_files import CsvReader
from keyloom.sources.stores import StorageConfig
from tests.helpers import get_final_plan, create_keyed_df, collect_rows

LINE_ENDINGS = {"lf": "\n", "crlf": "\r\n", "cr": "\r"}
ONE_LINE_NOTES = [
    None,
    '5" pipe',
    '"hi"',
    'a""b',
    "a,b",
    "NA",
    "null",
    " pad ",
    "\\",
    'a\\"',
    "#",
    "é😀",
]
NOTES = [*ONE_LINE_NOTES, "\r", "\n", "a\r\nb\r\n", '\r\r\n"', "\n\n1,2\n"]


def build_csv(notes, line_ending, with_bom=False):
    """Return CSV bytes with one record per note, using minimal quoting."""

    def quote_field(text):
        needs_quotes = text.startswith('"') or any(
            character in text for character in ",\r\n"
        )
        return '"' + text.replace('"', '""') + '"' if needs_quotes else text

    content = line_ending.join(
        [
            "value,note",
            *(f"{value},{quote_field(note or '')}" for value, note in enumerate(notes)),
        ]
    )
    return (f"\N{BOM}{content}" if with_bom else content + line_ending).encode()


@pytest.mark.parametrize("marked", [False, True])
@pytest.mark.parametrize("ending", LINE_ENDINGS.values(), ids=LINE_ENDINGS)
def test_parsing_is_independent_of_block_boundaries(tmp_path, ending, marked):
    notes = [*random.Random(1).choices(NOTES, k=60), "long\r\n" * 300, *NOTES]
    (tmp_path / "file").write_bytes(build_csv(notes, ending, marked))
    for block_bytes in [*range(24, 60), 1 << 20]:
        batches = CsvReader().cells(
            f"file:{tmp_path}/file", ["note", "value"], block_bytes
        )
        records = [
            tuple(row.values()) for batch in batches for row in batch.to_pylist()
        ]
        assert records == [(note, str(value)) for value, note in enumerate(notes)]


def test_unescaped_quote_does_not_misalign_fields_in_large_file(
    spark, tmp_path, configure
):
    configure({"spark.sql.files.maxPartitionBytes": "100000"})
    notes = [
        '5" pipe',
        *(f"{i}\r\n{'x' * 3000}\n7,8" for i in range(2500)),
        "y\n" * 1_500_000,
    ]
    (tmp_path / "big").write_bytes(build_csv(notes, "\r\n"))
    loaded_df = FlatFileDataset(
        spark, str(tmp_path), ["big"], "value int, note string"
    ).load()
    assert collect_rows(loaded_df, "value", "note") == list(enumerate(notes))


@pytest.mark.parametrize("split_bytes", ["200", "128m"])
def test_both_parsers_agree_across_split_sizes(spark, tmp_path, configure, split_bytes):
    configure({"spark.sql.files.maxPartitionBytes": split_bytes})
    notes = ONE_LINE_NOTES * 6
    keys = [prefix + name for prefix in ("", "_") for name in LINE_ENDINGS]
    for i, key in enumerate(keys):
        (tmp_path / key).write_bytes(
            build_csv(notes, LINE_ENDINGS[key.lstrip("_")], i % 2)
        )
    expected = [(key, *record) for key in sorted(keys) for record in enumerate(notes)]
    for file_format, expected_scans in ((CSV, 0), (SPLITTABLE_CSV, 1)):
        loaded_df = FlatFileDataset(
            spark, str(tmp_path), keys, "value int, note string", file_format
        ).load()
        assert collect_rows(loaded_df, KEY, "value", "note") == expected
        assert get_final_plan(loaded_df).count("FileScan csv") == expected_scans


@pytest.mark.parametrize("spans_lines", [False, True])
def test_respects_load_options_and_compression(spark, tmp_path, spans_lines):
    (tmp_path / "a.gz").write_bytes(
        gzip.compress("note;value\n'é;''';1\n?;2\n".encode("latin-1"))
    )
    (tmp_path / "b").write_bytes("value;más;note\n3;;ü\n".encode("latin-1"))
    options = {
        "sep": ";",
        "quote": "'",
        "escape": "'",
        "encoding": "iso-8859-1",
        "nullValue": "?",
    }
    options["multiLine"] = spans_lines
    dataset = FlatFileDataset(
        spark,
        str(tmp_path),
        ["a", "b"],
        "value int, note string",
        suffix=".gz",
        load_options=options,
    )
    assert collect_rows(dataset.load()) == [
        (1, "é;'", "a"),
        (2, None, "a"),
        (3, "ü", "b"),
    ]
    with pytest.raises(DeclarationError, match="comment"):
        FlatFileDataset(spark, str(tmp_path), ["a"], load_options={"comment": "#"})


def test_rebuild_clears_partition_stored_without_suffix(spark, tmp_path):
    (tmp_path / "a").write_text("value\n1\n")
    dataset = FlatFileDataset(
        spark, str(tmp_path), ["a", "b", "c"], "value int", suffix=".csv"
    )
    assert dataset.rebuild(create_keyed_df(spark, ("b", 2))) == ["b"]
    assert (
        collect_rows(dataset.load()) == [(2, "b")] and not (tmp_path / "c.csv").exists()
    )


def test_storage_settings_propagate_to_spark_and_tasks_without_leaking_credentials(
    spark, tmp_path, configure
):
    configure(
        {
            "fs.s3a.endpoint": "session.invalid",
            "fs.s3a.bucket.ours.endpoint.region": "moon-1",
        }
    )
    credentials = {
        "fs.s3a.access.key": "made-up-name",
        "fs.s3a.secret.key": "made-up-secret",
    }
    file_system, location = StorageConfig.at(
        spark, "s3a://ours/a b", credentials
    ).locate("s3a://ours/a b/c.csv")
    expected = {
        "access_key": "made-up-name",
        "endpoint_override": "session.invalid",
        "region": "moon-1",
    }
    assert (
        expected.items() <= file_system.__reduce__()[1][0].items()
        and location == "ours/a b/c.csv"
    )

    buffer_options = {"io.file.buffer.size": "8192"}
    dataset = FlatFileDataset(
        spark, str(tmp_path), ["a"], fs_options=buffer_options, credentials=credentials
    )
    for settings in (
        dataset.store.settings,
        dataset.file_format.read_options,
        dataset.file_format.write_options,
    ):
        assert (credentials | buffer_options).items() <= settings.items()
    assert "made-up" not in repr(vars(dataset))


def test_malformed_file_leaves_previous_import_intact(workspace, tmp_path):
    def run_import(content):
        (tmp_path / "a.csv").write_bytes(content)
        return import_csv_folder(
            workspace, str(tmp_path), ["a", "absent"], "value int", ".csv"
        )

    dataset = run_import(b"note,value\rx,1\ry,2\r")
    with pytest.raises(PySparkException, match="a.csv is no valid CSV file"):
        run_import(b"note,value\nx,3\nshort\n")
    assert collect_rows(dataset.load()) == [(1, "a"), (2, "a")]
