"""Tests for the query plan properties that let jobs scale to large, skewed tables."""

import re

import pytest
from pyspark.sql.functions import col, expr, spark_partition_id, when

from keyloom import KEY, KeyMapping, PartitionedDataset, route
from keyloom.functions.keys import within_days
from keyloom.jobs import (
    flight_files,
    markets,
    preparation,
    quality,
    routing,
    run_reports,
)
from keyloom.operators.graphs import find_roots
from keyloom.operators.joins import skew_aware_join, find_hot_keys, salted_join
from keyloom.operators.versions import keep_latest
from keyloom.streaming.landing import LandingZone
from keyloom.streaming.tables import ingest
from tests.helpers import get_data_file_mtimes, get_final_plan, collect_rows

# Scale the thresholds down so that a few thousand rows are planned the way terabytes would be.
LARGE_DATA_SETTINGS = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.shuffle.partitions": "32",
    "spark.sql.files.minPartitionNum": "12",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "16k",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "16k",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "false",
}


@pytest.fixture
def skewed(spark, configure):
    """Return a DataFrame in which a third of the rows share one key."""
    configure(LARGE_DATA_SETTINGS)
    return spark.range(0, 60_000, 1, 12).withColumn(
        KEY, expr("string(if(id % 3 = 0, 0, id % 997))")
    )


def test_skew_aware_join_splits_hot_key_when_joining_an_aggregate(skewed):
    counts_df = skewed.groupBy(KEY).count()
    assert "skew=true" not in get_final_plan(skewed.join(counts_df, KEY))
    assert "skew=true" in get_final_plan(
        skew_aware_join(skewed, counts_df, [KEY], "left")
    )


def largest_task_share(df):
    partition_sizes = [
        row["count"] for row in df.groupBy(spark_partition_id()).count().collect()
    ]
    return max(partition_sizes) / sum(partition_sizes)


def test_model_input_handles_shuttle_skew_without_aqe(skewed, configure):
    configure({"spark.sql.adaptive.enabled": "false"})
    features = [
        f"1 AS {name}"
        for name in (*preparation.FEATURES, "market", "price", "company_id")
    ]
    shuttles_df = skewed.sparkSession.range(997).selectExpr(
        "id AS shuttle_id", *features
    )
    reviews_df = skewed.selectExpr(
        "id AS review_id",
        "1 AS revision",
        f"bigint({KEY}) AS shuttle_id",
        "50 AS rating",
    )
    result_df = preparation.model_input(
        shuttles_df.select("company_id").distinct(), shuttles_df, reviews_df
    )
    assert result_df.count() == 60_000 and largest_task_share(result_df) < 0.08


def executed_plans(spark, after_id: int) -> list[str]:
    """Return the final physical plans of SQL executions with an ID greater than ``after_id``."""
    spark.sparkContext._jsc.sc().listenerBus().waitUntilEmpty()
    store = spark._jsparkSession.sharedState().statusStore()
    executions = (
        store.execution(execution_id)
        for execution_id in range(after_id + 1, last_execution_id(spark) + 1)
    )
    return [
        execution.get().physicalPlanDescription()
        for execution in executions
        if execution.isDefined()
    ]


def last_execution_id(spark) -> int:
    spark.range(1).collect()
    spark.sparkContext._jsc.sc().listenerBus().waitUntilEmpty()
    return (
        spark._jsparkSession.sharedState()
        .statusStore()
        .executionsList()
        .last()
        .executionId()
    )


def test_model_input_uses_skew_join_on_company_id(spark, skewed):
    features = [f"id AS {name}" for name in (*preparation.FEATURES, "market", "price")]
    shuttles_df = skewed.selectExpr(
        "id AS shuttle_id", f"bigint({KEY}) AS company_id", *features
    )
    reviews_df = spark.range(60_000).selectExpr(
        "id AS review_id", "1 AS revision", "id AS shuttle_id", "50 AS rating"
    )
    plan = get_final_plan(
        preparation.model_input(
            spark.range(997).toDF("company_id"), shuttles_df, reviews_df
        )
    )
    assert re.search(r"Join\(skew=true\) \[company_id", plan)


def test_find_roots_uses_skew_join_for_high_fanout_ancestor(spark, skewed):
    nodes_df = skewed.selectExpr(
        "id AS node",
        "CASE WHEN id = 2 THEN 1 WHEN id % 3 = 0 THEN bigint(2) END AS parent",
    )
    baseline_id = last_execution_id(spark)
    assert find_roots(nodes_df).where("root = 1").count() == 20_002
    assert {
        "skew=true" in plan
        for plan in executed_plans(spark, baseline_id)
        if "Join" in plan
    } == {True}


@pytest.mark.parametrize(
    "report", [flight_files.flat_file_scan, flight_files.landed_files_rollup]
)
def test_aggregates_exclude_file_bodies(spark, folders, report):
    baseline_id = last_execution_id(spark)
    report(spark, folders["small"])
    aggregates = re.findall(
        r"Functions \[.*", "".join(executed_plans(spark, baseline_id))
    )
    assert aggregates and not any("body" in functions for functions in aggregates)


def test_lineage_udf_runs_once_per_distinct_step_set(spark, folders):
    plan = get_final_plan(run_reports.asset_lineage(spark, folders["small"]))
    assert re.match(
        r".*\n.*HashAggregate\(keys=\[steps", plan[plan.index("ArrowEvalPython") :]
    )


@pytest.mark.parametrize("how", ["inner", "left"])
def test_salted_join_matches_plain_join(skewed, how):
    df = skewed.withColumn(KEY, when(col("id") % 5 > 0, col(KEY)))
    counts_df = df.where(f"{KEY} <> '7' OR {KEY} IS NULL").groupBy(KEY).count()
    hot_keys = find_hot_keys(df, KEY)
    assert hot_keys == pytest.approx({"0": 4 / 15, None: 1 / 5}, abs=0.01)
    assert collect_rows(salted_join(df, counts_df, KEY, hot_keys, how)) == collect_rows(
        df.join(counts_df, KEY, how)
    )


def test_save_splits_only_hot_keys_across_tasks(spark, skewed, tmp_path):
    dataset = PartitionedDataset(
        spark, str(tmp_path), [str(key) for key in range(20)], on_undeclared="drop"
    )
    dataset.save(skewed)
    assert len(get_data_file_mtimes(dataset.folder("0"))) > 2
    assert len(get_data_file_mtimes(dataset.folder("1"))) == 1


def test_streaming_ingest_splits_only_hot_keys_across_tasks(spark, skewed, tmp_path):
    skewed.write.parquet(str(tmp_path / "landing"))
    landing = LandingZone(
        spark, str(tmp_path / "landing"), skewed.schema, str(tmp_path / "progress")
    )
    dataset = PartitionedDataset(
        spark, str(tmp_path / "dataset"), [str(key) for key in range(20)]
    )
    ingest(landing, landing.stream(), dataset)
    assert len(get_data_file_mtimes(dataset.folder("0"))) > 1
    assert len(get_data_file_mtimes(dataset.folder("1"))) == 1


def test_save_with_few_keys_preserves_input_partitioning(spark, skewed, tmp_path):
    dataset = PartitionedDataset(spark, str(tmp_path), ["0", "1"], on_undeclared="drop")
    dataset.save(skewed)
    assert (
        len(get_data_file_mtimes(dataset.folder("1"))) == skewed.rdd.getNumPartitions()
    )


def test_routing_never_shuffles(skewed):
    mapping = KeyMapping.between(["0", "1"], ["a", "b"], {"0": ["a", "b"], "1": "a"})
    assert "ShuffleQueryStage" not in get_final_plan(
        route(skewed, mapping, on_unmapped="drop")
    )


def test_deduplication_partially_aggregates_before_shuffle(skewed):
    plan = get_final_plan(keep_latest(skewed, [KEY], "id"))
    assert plan.index("partial_max_by") > plan.index("Exchange")


@pytest.mark.parametrize(
    "report", [markets.per_partition_ranking, run_reports.latest_materialization]
)
def test_rankings_use_partial_window_group_limit(spark, folders, report):
    assert re.search(
        r"WindowGroupLimit .*Partial", get_final_plan(report(spark, folders["small"]))
    )


def test_scans_use_predicate_pushdown_and_column_pruning(
    spark, folders, workspace, configure
):
    configure({"spark.sql.maxMetadataStringLength": "2000"})
    routing_plan = get_final_plan(routing.route_all_targets(spark, folders["small"]))
    assert "In(market" in routing_plan and "remark" not in routing_plan
    assert "body" not in get_final_plan(
        flight_files.partition_file_resolution(spark, folders["small"])
    )
    date_plan = get_final_plan(
        workspace.table("reviews").where(
            within_days("reviewed_at", ["2024-02-29", "2024-02-24"])
        )
    )
    assert (
        "GreaterThanOrEqual(reviewed_at,2024-02-24T00:00), LessThan(reviewed_at,2024-03-01T00:00)"
        in date_plan
    )


@pytest.mark.parametrize(
    "report",
    [
        flight_files.dataset_exists,
        flight_files.missing_key_ranges,
        markets.per_partition_function,
        markets.whole_side_input,
        quality.load_checks,
        quality.partition_profile,
        run_reports.gate_status,
        run_reports.parameter_changes,
    ],
)
def test_reports_avoid_python_udfs_cross_joins_and_single_partition_stages(
    spark, folders, configure, report
):
    configure(LARGE_DATA_SETTINGS)
    plan = get_final_plan(report(spark, folders["small"]))
    assert not re.search("Python|Pandas|Cartesian|NestedLoop|SinglePartition", plan)


def test_each_config_is_parsed_once(spark, folders):
    for report in (run_reports.run_parameter_resolution, run_reports.parameter_changes):
        assert get_final_plan(report(spark, folders["small"])).count("from_json") == 1
