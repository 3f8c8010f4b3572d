"""Tests for pandas steps on partitions that are split into many chunks."""

import operator
from collections import Counter
from dataclasses import replace

import numpy as np
import pandas as pd
import pytest
from pyspark import TaskContext
from pyspark.errors import PythonException

from keyloom import KEY, CombiningStep, FittedStep, PiecewiseStep
from keyloom.jobs import markets, reviews
from keyloom.jobs.correlations import CORRELATE_MEASURES
from keyloom.jobs.maintenance import store_markets
from keyloom.sources.lookups import create_small_table
from tests.helpers import get_final_plan, create_keyed_df, collect_rows

CHUNK_SIZES_STEP = CombiningStep(
    lambda pdf: [len(pdf)],
    operator.add,
    lambda sizes: pd.DataFrame({"rows": [sum(sizes)], "pieces": [len(sizes)]}),
    "rows bigint, pieces int",
)


def test_many_keys_use_one_scan_and_hot_key_spans_multiple_tasks(spark):
    df = spark.range(0, 30_000, 1, 6).selectExpr(
        f"if(id % 3 = 0, 'hot', string(id % 1100)) AS {KEY}", "id"
    )
    result = CHUNK_SIZES_STEP(df)
    sizes = {key: (count, num_chunks) for count, num_chunks, key in result.collect()}
    assert {key: count for key, (count, _) in sizes.items()} == dict(
        df.groupBy(KEY).count().collect()
    )
    assert sizes["hot"] == (10_000, 6) and get_final_plan(result).count("Range (") == 1


def test_step_function_receives_exact_values_without_key_column(spark):
    rows = [
        ("a", 2**63 - 1, None, {"x": 1}),
        ("a", None, True, None),
        (None, 5, False, {"x": None}),
    ]
    df = create_small_table(
        spark, rows, f"{KEY} string, id bigint, flag boolean, nested struct<x: int>"
    )

    def describe_input(pdf):
        return pdf.assign(x=pdf.nested.struct.field("x"), seen=" ".join(pdf.columns))

    result = PiecewiseStep(
        describe_input, "id bigint, flag boolean, x int, seen string"
    )(df)
    expected = [
        (5, False, None, None),
        (2**63 - 1, None, 1, "a"),
        (None, True, None, "a"),
    ]
    assert collect_rows(result.drop("seen")) == expected and set(
        collect_rows(result, "seen")
    ) == {("id flag nested",)}
    assert CHUNK_SIZES_STEP(df.limit(0)).count() == 0
    with pytest.raises(PythonException, match="absent"):
        PiecewiseStep(describe_input, "absent int")(df).collect()


def test_grouped_rows_stay_in_one_chunk_regardless_of_chunk_size(spark, configure):
    configure({"spark.sql.execution.arrow.maxRecordsPerBatch": "7"})
    rows = [(key, i % 23 * i % 5) for key in "ab" for i in range(300)]
    df = create_keyed_df(spark, *rows)
    count_step = PiecewiseStep(
        lambda pdf: pdf.value_counts().reset_index(),
        "value int, count bigint",
        piece_bytes=1,
    )
    expected = sorted(
        (value, count, key) for (key, value), count in Counter(rows).items()
    )
    assert len(collect_rows(count_step(df))) > len(expected)
    for group_columns in (["value"], []):
        assert collect_rows(replace(count_step, together=group_columns)(df)) == expected
    with pytest.raises(PythonException, match="TooLargeError"):
        replace(count_step, together=[], most_bytes=1000)(df).collect()


def test_correlations_match_pandas_regardless_of_chunk_size(spark, configure):
    configure({"spark.sql.execution.arrow.maxRecordsPerBatch": "50"})
    rng = np.random.default_rng(0)
    pdf = pd.DataFrame(rng.integers(0, 4, (900, 2)), columns=["x", "y"]).mask(
        rng.random((900, 2)) < 0.2
    )
    pdf = pdf.assign(y=pdf.x + pdf.y, constant=1)
    # Shift the values to the int32 limits, where floating-point sums of squares would lose precision.
    df = spark.createDataFrame(pdf).selectExpr(
        f"'a' AS {KEY}",
        "try_cast(x AS int) + 2147483644 AS x",
        "try_cast(y AS int) - 2147483647 AS y",
        "constant",
    )
    unchunked, chunked = (
        collect_rows(replace(CORRELATE_MEASURES, reads=None, piece_bytes=size)(df))
        for size in (1 << 20, 1)
    )
    assert unchunked == chunked and [row[3] for row in unchunked] == [
        None,
        pytest.approx(pdf.x.corr(pdf.y)),
        None,
    ]


@pytest.mark.parametrize("broadcast_bytes", [0, 1 << 20])
def test_every_row_gets_its_partition_summary_and_hot_keys_span_multiple_tasks(
    spark, configure, broadcast_bytes
):
    configure({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
    key_expr = f"CASE id % 3 WHEN 0 THEN 'hot' WHEN 1 THEN NULL ELSE string(id % 40) END AS {KEY}"
    df = spark.range(0, 36_000, 1, 6).selectExpr(key_expr, "id")
    step = FittedStep(
        lambda pdf: pdf.id.sum(),
        operator.add,
        lambda pdf, total: pdf.assign(
            total=total, task=TaskContext.get().partitionId()
        ),
        "id bigint, total bigint, task int",
        broadcast_bytes=broadcast_bytes,
    )
    result = step(df)
    totals = dict(df.groupBy(KEY).sum("id").collect())
    assert ("Exchange hashpartitioning" in get_final_plan(result)) == (
        not broadcast_bytes
    )
    actual = collect_rows(result, "id", KEY, "total", "task")
    assert [row[:3] for row in actual] == [
        (*row, totals[row[1]]) for row in collect_rows(df, "id", KEY)
    ]
    assert all(
        len({task for _, key, _, task in actual if key == hot_key}) >= 3
        for hot_key in ("hot", None)
    )
    assert step(df.limit(0)).count() == 0


@pytest.mark.parametrize("broadcast_bytes", [0, 1 << 20])
def test_fitted_step_keeps_groups_together_and_copies_summary_per_chunk(
    spark, configure, broadcast_bytes
):
    configure({"spark.sql.execution.arrow.maxRecordsPerBatch": "7"})
    sizes = {"a": 90, "b": 90, "": 1}
    rows = [(key, i % 23 * i % 5) for key, size in sizes.items() for i in range(size)]
    share_step = FittedStep(
        lambda pdf: Counter(rows=len(pdf)),
        operator.add,
        lambda pdf, summary: (pdf.value_counts() / summary.pop("rows")).reset_index(
            name="share"
        ),
        "value int, share double",
        together=["value"],
        piece_bytes=1,
        broadcast_bytes=broadcast_bytes,
    )
    expected = sorted(
        (value, count / sizes[key], key)
        for (key, value), count in Counter(rows).items()
    )
    assert collect_rows(share_step(create_keyed_df(spark, *rows))) == expected


def test_step_in_flow_runs_for_all_markets_at_once(workspace):
    store_markets(workspace)
    stored_df = markets.run_on_each_market(workspace, CHUNK_SIZES_STEP)
    mapped_keys = workspace.declarations.mapping(
        "reviews_by_market", "reviews_by_zone"
    ).mapped
    market_counts = collect_rows(reviews.by_market(workspace).groupBy(KEY).count())
    assert collect_rows(stored_df, "upstream_key", "rows") == [
        row for row in market_counts if row[0] in mapped_keys
    ]
