"""Tests for looking up and erasing rows by ID using per-file index summaries."""

from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from keyloom import KEY, IndexedDataset
from keyloom.errors import UndeclaredKeyError
from keyloom.layouts import file_index
from keyloom.sources.lookups import create_small_table
from tests.helpers import get_data_file_mtimes, collect_rows, crash_before_each_write

KEYS = ["a", "B/", "lone", "none"]
COLUMNS = f"{KEY} string, person bigint, tag string"
ROWS = [
    (key, person, f"tag {person % 7}")
    for key in KEYS[:2]
    for person in range(0, 240, 2)
]
ROWS += [("lone", 100, "alone"), ("a", None, "nobody")]


def exclude_persons(rows, *person_ids):
    return sorted((row for row in rows if row[1] not in person_ids), key=str)


def stored(dataset):
    return sorted(collect_rows(dataset.load()), key=str)


def find_files_with_person(root, person_id):
    files = (path for path in get_data_file_mtimes(root) if "/summaries/" not in path)
    return {
        path
        for path in files
        if person_id in pq.ParquetFile(path).read()["person"].to_pylist()
    }


@pytest.fixture
def dataset(spark, tmp_path):
    dataset = IndexedDataset(
        spark, str(tmp_path), KEYS, ["person", "tag"], rows_per_file=50
    )
    dataset.append(create_small_table(spark, ROWS, COLUMNS), "first")
    return IndexedDataset(spark, str(tmp_path), KEYS)


def test_erase_rewrites_only_matching_files_and_leaves_no_copy(dataset, tmp_path):
    mtimes_before = get_data_file_mtimes(tmp_path / "rows")
    matching_files = find_files_with_person(tmp_path, 100)
    report = dataset.erase("person", [100, 101, None])
    assert collect_rows(report) == [
        ("B/", 1, 3, 1, 1),
        ("a", 1, 3, 1, 1),
        ("lone", 1, 1, 1, 1),
        ("none", 0, 0, 0, 0),
    ]
    assert stored(dataset) == exclude_persons(ROWS, 100) and not find_files_with_person(
        tmp_path, 100
    )
    assert {
        path
        for path, _ in mtimes_before.items()
        - get_data_file_mtimes(tmp_path / "rows").items()
    } == matching_files
    assert dataset.available_keys() == ["a", "B/"]

    assert (
        collect_rows(dataset.erase("person", [100]), "rows_erased", "files_opened")
        == [(0, 0)] * 4
    )
    assert not dataset.find("tag", ["alone"]).inputFiles()
    assert collect_rows(dataset.find("person", [102])) == [
        ("B/", 102, "tag 4"),
        ("a", 102, "tag 4"),
    ]


def test_files_pruned_by_index_are_not_opened(spark, dataset, tmp_path):
    for path in get_data_file_mtimes(tmp_path / "rows").keys() - find_files_with_person(
        tmp_path, 238
    ):
        Path(path).write_text(
            "damage that is made up for the test, and would fail any read"
        )
    ids_df = spark.range(237, 239).selectExpr("int(id) AS person")
    assert dataset.erase("person", ids_df).agg(F.sum("rows_erased")).first()[0] == 2


def test_erase_is_atomic_and_retryable_after_crash_at_any_write(spark, tmp_path):
    dataset = IndexedDataset(spark, str(tmp_path), KEYS, ["person"])
    person_ids = iter(range(100, 240, 2))
    for _ in crash_before_each_write(
        lambda: dataset.append(create_small_table(spark, ROWS, COLUMNS), "first")
    ):
        assert not dataset.exists()
    remaining, person_id = exclude_persons(ROWS), next(person_ids)
    for _ in crash_before_each_write(lambda: dataset.erase("person", [person_id])):
        assert stored(dataset) in (remaining, exclude_persons(remaining, person_id))
        dataset.erase("person", [person_id])
        assert stored(dataset) == exclude_persons(
            remaining, person_id
        ) and not find_files_with_person(tmp_path, person_id)
        remaining, person_id = exclude_persons(remaining, person_id), next(person_ids)


def test_append_is_idempotent_and_erase_supports_unindexed_columns(spark, tmp_path):
    dataset = IndexedDataset(spark, str(tmp_path), KEYS, ["tag"])
    for load_name, rows in [
        ("none", []),
        ("first", ROWS[:3]),
        ("second", ROWS[1:4]),
        ("first", ROWS[:3]),
    ]:
        dataset.append(create_small_table(spark, rows, COLUMNS), load_name)
    with pytest.raises(UndeclaredKeyError):
        dataset.append(create_small_table(spark, [("stray", 1, "")], COLUMNS), "third")
    assert collect_rows(dataset.erase("person", [2]).filter("files_before > 0")) == [
        ("a", 2, 2, 2, 2)
    ]
    assert collect_rows(dataset.load(), "person") == [(0,), (4,), (4,), (6,)]


def test_index_has_no_false_negatives_and_few_false_positives(spark):
    df = spark.range(200 * 1000).selectExpr(
        "string(id % 200) AS name", "2 * id AS number"
    )
    block_count = file_index.compute_block_count(1000)
    summaries = file_index.summarise(df, col("name"), ["number"], block_count)

    def find_candidates(numbers):
        lookup_df = create_small_table(
            spark, [(number,) for number in numbers], "number bigint"
        )
        return set(
            file_index.find_candidate_files(
                summaries, lookup_df, ["number"], [block_count]
            )
        )

    assert find_candidates(range(100_000, 100_200, 2)) >= set(map(str, range(100)))
    assert len(find_candidates(range(100_001, 100_101, 2))) < 200 * 50 * 0.002
    assert summaries.count() * 64 <= 4 * df.count()
