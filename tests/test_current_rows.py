"""Tests for deduplicating to the latest version without shuffling rows that have a unique key."""

import csv
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from keyloom import FileDataset, Workspace
from keyloom.jobs import step_shapes
from keyloom.operators import versions
from tests.awkward_tables import write_table
from tests.helpers import (
    get_final_plan,
    collect_rows,
    get_shuffle_row_counts,
    writes_of,
)


@pytest.mark.parametrize("blocks", [1 << 18, 1], ids=["sparse filter", "full filter"])
def test_bloom_filter_deduplication_matches_full_shuffle(spark, monkeypatch, blocks):
    monkeypatch.setattr(versions, "_FILTER_BLOCKS", blocks)
    sale_expr = "CASE WHEN id < 5 THEN NULL WHEN id < 1000 THEN 7 WHEN id < 3000 THEN id % 800 ELSE id END AS sale"
    df = spark.range(5000).selectExpr(
        sale_expr,
        "if(id % 9 = 0, NULL, id % 7) AS version",
        "hash(sale, version) AS fare",
    )
    expected = collect_rows(versions.keep_latest(df, ["sale"], "version"))
    assert (
        collect_rows(versions.keep_latest_with_bloom_filter(df, ["sale"], "version"))
        == expected
    )


def test_publish_shuffles_only_revised_reviews_and_leaves_csv_uncompressed(
    spark, tmp_path
):
    revisions = [(i, 1) for i in range(1000)] + [(i, 2) for i in range(30)]
    write_table(
        tmp_path,
        "reviews",
        [
            {"review_id": id_, "revision": rev, "remark": f"take {rev}"}
            for id_, rev in revisions
        ],
    )
    workspace = Workspace(spark, str(tmp_path), str(tmp_path / "output"))
    with writes_of("remark") as written_dfs:
        outputs = step_shapes.publish_current_reviews(workspace, ["tag0", "tag1"])
    assert get_shuffle_row_counts(written_dfs[0].select("*"), "remark") == [30]
    expected = [(i, "take 2" if i < 30 else "take 1") for i in range(1000)]
    assert [collect_rows(df, "review_id", "remark") for df in outputs.values()] == [
        expected
    ] * 2

    csv_path, parquet_path = (
        next(Path(workspace.path(f"current_reviews.{name}")).glob("part-*"))
        for name in outputs
    )
    assert (
        next(csv.reader(csv_path.read_text().splitlines()))
        == outputs["output2"].columns
    )
    assert (
        pq.ParquetFile(parquet_path).metadata.row_group(0).column(0).compression
        == "ZSTD"
    )


@pytest.mark.parametrize(
    ("rows", "expected"),
    [
        (
            [
                (1, 1, 5),
                (1, 2, 7),
                (1, 2, 7),
                (2, 1, None),
                (3, None, 100),
                (None, 1, 30),
            ],
            (4, 37),
        ),
        ([(1, 1, None)], (1, 0)),
        ([], (0, 0)),
    ],
    ids=["repeats and nulls", "no fares", "empty"],
)
def test_report_does_not_scan_published_outputs(spark, tmp_path, rows, expected):
    columns = ["review_id", "revision", "fare_cents"]
    write_table(
        tmp_path, "reviews", [dict(zip(columns, row, strict=True)) for row in rows]
    )
    report = step_shapes.transient_branch_job(spark, str(tmp_path))
    assert collect_rows(report, "row_count", "fare_total") == [expected] * 6
    assert "FileScan" not in get_final_plan(report)


def test_only_one_branch_starts_before_intermediate_is_cached(
    spark, tmp_path, monkeypatch
):
    original_save = FileDataset.save
    saved_row_counts = []
    cold_starts = []

    def spy_save(dataset, df):
        cold_starts.append(not saved_row_counts)
        saved_row_counts.append(original_save(dataset, df))
        assert "InMemoryTableScan" in get_final_plan(df.select("review_id"))
        return saved_row_counts[-1]

    monkeypatch.setattr(FileDataset, "save", spy_save)
    write_table(
        tmp_path,
        "reviews",
        [{"review_id": id_, "revision": 1} for id_ in (1, 1, 2, None)],
    )
    step_shapes.publish_current_reviews(
        Workspace(spark, str(tmp_path), str(tmp_path / "output"))
    )
    assert cold_starts == [True, False, False, False] and saved_row_counts == [3] * 4
