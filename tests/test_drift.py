"""Tests for per-key Kolmogorov-Smirnov distances and for rejecting drifted partitions on save."""

import random

import pytest

from keyloom import KEY, VersionedDataset, save_unless_drifted
from keyloom.operators import drift
from keyloom.operators.sequences import with_running_totals
from keyloom.sources.lookups import create_small_table
from tests.helpers import get_final_plan, create_keyed_df, collect_rows

NO_COALESCE_SETTINGS = {"spark.sql.adaptive.coalescePartitions.enabled": "false"}


def reference_ks_distance(old, new):
    old, new = (
        [value for value in sample if value is not None] for sample in (old, new)
    )
    ecdf_pairs = (
        [sum(value <= x for value in sample) / len(sample) for sample in (old, new)]
        for x in old + new
    )
    return (
        len(old),
        len(new),
        pytest.approx(max(abs(a - b) for a, b in ecdf_pairs)) if old and new else None,
    )


def test_ks_distances_match_reference_across_range_partitions(spark, configure):
    configure(NO_COALESCE_SETTINGS)
    rng = random.Random(2)

    def generate_sample(keys, size):
        numbers = [None, *range(2**62, 2**62 + size)]
        return [
            (rng.choice(keys), rng.choice(numbers), rng.choice([None, *"abc"]))
            for _ in range(size)
        ]

    samples = generate_sample(["hot"] * 9 + ["cold", "gone"], 400), generate_sample(
        ["hot"] * 9 + ["cold", "new"], 300
    )
    dfs = (
        create_small_table(spark, rows, f"{KEY} string, number bigint, word string")
        for rows in samples
    )
    assert collect_rows(drift.compute_ks_distances(*dfs, ["number", "word"])) == [
        (
            key,
            column,
            *reference_ks_distance(
                *([row[index] for row in rows if row[0] == key] for rows in samples)
            ),
        )
        for key in ("cold", "gone", "hot", "new")
        for index, column in enumerate(["number", "word"], 1)
    ]


def test_running_totals_distribute_group_sort_across_tasks(spark, configure):
    configure(NO_COALESCE_SETTINGS)
    totals_df = with_running_totals(
        spark.range(500).selectExpr("'a' AS name", "id"), ["name"], ["id"], ["id"]
    )
    assert collect_rows(totals_df, "id", "id_so_far", "id_total") == [
        (n, n * (n + 1) // 2, 124_750) for n in range(500)
    ]
    [sort_node] = (
        line
        for line in get_final_plan(totals_df).splitlines()
        if "Sort [" in line and " id#" in line
    )
    assert "band#" in sort_node and len(totals_df.inputFiles()) == 8


def test_save_skips_drifted_partition_without_blocking_others(spark, tmp_path):
    dataset = VersionedDataset(spark, str(tmp_path), ["calm", "idle", "moved", "new"])
    dataset.save(
        create_keyed_df(
            spark,
            *((key, value) for key in ("calm", "idle", "moved") for value in range(20)),
        )
    )
    files_before = dataset.load(["idle", "moved"]).inputFiles()
    shifts = {"calm": 2, "moved": 10, "new": 0}
    candidate_df = create_keyed_df(
        spark,
        *((key, value + shift) for key, shift in shifts.items() for value in range(20)),
    )

    drift_results = collect_rows(
        save_unless_drifted(dataset, candidate_df, ["value"], name="checked")
    )
    assert drift_results == [
        ("calm", "value", 20, 20, pytest.approx(0.1), False, True),
        ("idle", "value", 20, 0, None, False, False),
        ("moved", "value", 20, 20, pytest.approx(0.5), True, False),
        ("new", "value", 0, 20, None, False, True),
    ]
    assert collect_rows(dataset.load().groupBy(KEY).min()) == [
        ("calm", 2),
        ("idle", 0),
        ("moved", 0),
        ("new", 0),
    ]
    assert dataset.load(["idle", "moved"]).inputFiles() == files_before

    save_unless_drifted(dataset, candidate_df, ["value"], factor=2)
    assert collect_rows(dataset.load(["moved"]).groupBy().min()) == [(10,)]
    assert collect_rows(drift.load_drift_results(dataset, "checked")) == drift_results
