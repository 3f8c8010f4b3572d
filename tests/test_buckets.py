"""Tests for bucketed tables and bucketed joins."""

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import count, lit, spark_partition_id

from keyloom import BucketedTable
from keyloom.errors import DeclarationError, ParameterError, SchemaError
from keyloom.jobs import upkeep
from tests.helpers import (
    get_data_file_mtimes,
    get_final_plan,
    collect_rows,
    crash_before_each_write,
)


def totals(matched):
    return matched.groupBy("ship").agg(count("fare"), F.sum("fare"))


@pytest.fixture
def ships(spark, tmp_path):
    ships = BucketedTable(spark, str(tmp_path / "it's ships"))
    ships.save(spark.range(40).selectExpr("nullif(id, 39) AS ship"), "ship", 4)
    return ships


def test_append_preserves_bucketing_and_new_session_joins_without_shuffle(
    spark, tmp_path, ships
):
    fares_df = spark.range(600).selectExpr("id % 30 + 20 AS ship", "id AS fare")
    trips_path = str(tmp_path / "trips")
    BucketedTable(spark, trips_path).save(fares_df.filter("fare < 400"), "ship", 4)
    initial_files = get_data_file_mtimes(trips_path)
    for _ in crash_before_each_write(
        lambda: BucketedTable(spark, trips_path).append(
            fares_df.filter("fare >= 400"), "rest"
        )
    ):
        assert BucketedTable(spark, trips_path).load().count() == 400
    BucketedTable(spark, trips_path).append(fares_df, "rest")
    assert (
        initial_files.items() < get_data_file_mtimes(trips_path).items()
        and len(get_data_file_mtimes(f"{trips_path}/rows")) == 2 * 4
    )

    new_session = spark.newSession()
    joined_df = BucketedTable(new_session, ships.path).match(
        BucketedTable(new_session, trips_path), totals
    )
    assert "Exchange" not in get_final_plan(joined_df)
    assert collect_rows(joined_df) == collect_rows(
        totals(ships.load().join(fares_df, "ship", "left"))
    )
    assert not new_session.catalog.listTables()


def test_skewed_keys_join_without_shuffle(spark, tmp_path, ships):
    trips = BucketedTable(spark, str(tmp_path / "trips"), hot_rows=500)
    uniform_df = spark.range(100).selectExpr("id % 50 AS ship", "id AS fare")
    skewed_key_expr = "CASE id % 4 WHEN 0 THEN 7 WHEN 1 THEN NULL WHEN 2 THEN 99 ELSE id % 30 END AS ship"
    skewed_df = spark.range(0, 6000, 1, 6).selectExpr(skewed_key_expr, "id AS fare")
    trips.save(uniform_df, "ship", 4)
    trips.append(skewed_df, "skewed")
    assert trips.load().count() == 6100
    assert collect_rows(ships.match(trips, totals)) == collect_rows(
        totals(ships.load().join(uniform_df.union(skewed_df), "ship", "left"))
    )

    joined_df = ships.match(trips)
    assert "Exchange hashpartitioning" not in get_final_plan(joined_df)
    assert (
        len(
            set(
                collect_rows(
                    joined_df.select("ship", spark_partition_id()).filter("ship = 7")
                )
            )
        )
        >= 4
    )
    assert collect_rows(trips.match(ships)) == collect_rows(uniform_df.union(skewed_df))


def test_rebucketing_compacts_atomically_and_keeps_appends_idempotent(
    spark, tmp_path, ships
):
    fares_df = spark.range(300).selectExpr("id % 50 AS ship", "id AS fare")
    trips = BucketedTable(spark, f"{tmp_path}/t")
    trips.save(fares_df.filter("fare < 100"), "ship", 2)
    trips.append(fares_df.filter("fare BETWEEN 100 AND 199"), "second")
    snapshot_df = trips.load()
    for _ in crash_before_each_write(lambda: trips.rearrange(4)):
        assert sorted(trips.load().inputFiles()) == sorted(snapshot_df.inputFiles())
    trips.append(fares_df.filter("fare >= 200"), "third")
    assert len(trips.load().inputFiles()) == 8

    trips.rearrange()
    compacted_files = get_data_file_mtimes(tmp_path)
    trips.rearrange(4)
    for batch_name in ("second", "third"):
        trips.append(fares_df, batch_name)
    assert (
        get_data_file_mtimes(tmp_path) == compacted_files
        and len(trips.load().inputFiles()) == 4
        and snapshot_df.count() == 200
    )
    unused_dirs = {folder.rpartition("/")[2] for folder in trips.unused_folders()}
    assert [
        df.inputFiles()[0].split("/")[-3] in unused_dirs
        for df in (snapshot_df, trips.load())
    ] == [True, False]

    joined_df = ships.match(trips, totals)
    assert "Exchange" not in get_final_plan(joined_df)
    assert collect_rows(joined_df) == collect_rows(
        totals(ships.load().join(fares_df, "ship", "left"))
    )
    with pytest.raises(ParameterError):
        trips.rearrange(0)


def test_rebucketing_detects_skewed_keys_across_whole_table(spark, tmp_path):
    trips = BucketedTable(spark, str(tmp_path), hot_rows=500)
    batches = [
        spark.range(size).select(lit(ship).alias("ship"))
        for ship, size in [(1, 400), (1, 400), (2, 10)]
    ]
    trips.save(batches[0], "ship", 2)
    for batch_id, batch in enumerate(batches[1:]):
        trips.append(batch, str(batch_id))

    def count_unbucketed_rows():
        files = (file for file in trips.load().inputFiles() if "/_apart/" in file)
        return collect_rows(spark.read.parquet(*files).groupBy("ship").count())

    assert count_unbucketed_rows() == [(1, 400), (2, 10)]
    trips.rearrange()
    assert count_unbucketed_rows() == [(1, 800)] and trips.load().count() == 810


def test_rejects_mismatched_bucket_spec_or_schema(spark, tmp_path, ships):
    other = BucketedTable(spark, str(tmp_path / "other"))
    for key_expr, num_buckets in (("id", 3), ("int(id)", 4)):
        other.save(
            spark.range(2).selectExpr(f"{key_expr} AS ship"), "ship", num_buckets
        )
        with pytest.raises(DeclarationError):
            ships.match(other)
    with pytest.raises(SchemaError):
        ships.append(other.load(), "narrow")


def test_fleet_joins_reviews_without_shuffle(spark, folders):
    assert "Exchange" not in get_final_plan(
        upkeep.stored_join_job(spark, folders["awkward"])
    )
