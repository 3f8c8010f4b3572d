"""Data quality jobs that validate and profile reviews on load and save."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, hll_sketch_estimate, lit, size, when

from keyloom.functions.keys import KEY, has_key
from keyloom.functions.measures import approx_quantiles, distinct_sketch
from keyloom.jobs import reviews
from keyloom.operators.checks import (
    Rule,
    count_violations,
    validate_partitions,
    reasons,
)
from keyloom.operators.joins import find_hot_keys, salted_join
from keyloom.operators.per_key import count_per_key, join_key_summaries, keyed
from keyloom.operators.profiles import profile_columns
from keyloom.sources.lookups import collect_bounded
from keyloom.sources.partitioned import PartitionedDataset
from keyloom.workspace import InputTables, Workspace, entry_point

LOAD_RULES = (
    Rule("shuttle_present", "shuttle_id IS NOT NULL"),
    reviews.RATING_IN_RANGE,
    Rule("fare_positive", "fare_cents > 0"),
    Rule("time_plausible", "reviewed_at <= landed_at"),
)
# Each rule's name is the failure reason recorded for rows that violate it.
SAVE_RULES = (
    Rule("undeclared_key", "is_declared"),
    Rule("unknown_shuttle", "is_known"),
    Rule("bad_rating", reviews.RATING_IN_RANGE.condition),
)
PROFILED_COLUMNS = (
    "shuttle_id",
    "reviewer_id",
    "rating",
    "fare_cents",
    "scores.comfort",
)


def load_checks(
    spark: SparkSession, data_dir: str, rules: Sequence[Rule] = LOAD_RULES
) -> DataFrame:
    """Count the violations of each rule per declared market."""
    inputs = InputTables(spark, data_dir)
    return count_violations(
        reviews.by_market(inputs), inputs.declarations.keys("reviews_by_market"), rules
    )


@entry_point
def screen_reviews(workspace: Workspace) -> PartitionedDataset:
    """Write valid reviews partitioned by market, and quarantine invalid ones with their failure ``reasons``.

    Both happen in a single write, so every row goes to either its market partition or quarantine, never both.
    """
    dataset = workspace.partitioned("screened_reviews", keys_of="reviews_by_market")
    shuttle_ids_df = (
        workspace.table("shuttles")
        .select("shuttle_id")
        .dropna()
        .distinct()
        .withColumn("is_known", lit(True))
    )
    reviews_df = keyed(workspace.table("reviews"), "market")
    checked_df = (
        salted_join(
            reviews_df,
            shuttle_ids_df,
            "shuttle_id",
            find_hot_keys(reviews_df, "shuttle_id"),
            "left",
        )
        .withColumn("is_declared", has_key(dataset.keys))
        .withColumn("reasons", reasons(SAVE_RULES))
        .drop("is_declared", "is_known")
    )
    dataset.replace(
        keyed(checked_df, when(size("reasons") == 0, col(KEY))), [*dataset.keys, None]
    )
    return dataset


def quarantine_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the revisions quarantined for an undeclared market, an unknown shuttle or an invalid rating."""
    quarantine_df = screen_reviews(Workspace.scratch(spark, data_dir)).load_set_aside()
    return quarantine_df.groupBy("review_id", "revision", "market", "reasons").agg(
        count("*").alias("copies")
    )


@entry_point
def publish_checked(workspace: Workspace) -> DataFrame:
    """Overwrite each market's published reviews, unless its new data is empty or has too many invalid ratings.

    Return the validation results, which are saved to ``publish_verdicts`` before anything is published.
    """
    published_dataset = workspace.partitioned("checked_reviews")
    candidates_df = workspace.keyed_table("reviews", "market", "checked_reviews")
    checks_df = validate_partitions(
        candidates_df, [reviews.RATING_IN_RANGE], reviews.MAX_INVALID_FRACTION
    )
    results_dataset = workspace.file("publish_verdicts")
    results_dataset.save(
        join_key_summaries(published_dataset.keys, checks_df).fillna(
            {"row_count": 0, "bad_rows": 0, "passed": False}
        )
    )

    results_df = results_dataset.load()
    passed_keys = [row[KEY] for row in collect_bounded(results_df.filter("passed"))]
    published_dataset.rebuild(candidates_df.filter(has_key(passed_keys)), passed_keys)
    return results_df.withColumnsRenamed(
        {"row_count": "candidate_rows", "passed": "published"}
    )


def checked_publish(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish an unvalidated pre-March baseline, then validate all reviews and report which markets were updated."""
    workspace = Workspace.scratch(spark, data_dir)
    published_dataset = workspace.partitioned("checked_reviews")
    reviews_df = workspace.keyed_table("reviews", "market", "checked_reviews")
    published_dataset.rebuild(reviews_df.filter(reviews.landed_before("2024-03-01")))
    results_df = publish_checked(workspace)
    return results_df.join(
        count_per_key(published_dataset.load(), "stored_rows"), KEY, "left"
    ).fillna(0)


def partition_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute exact row, null and distinct counts and min/max values for ``PROFILED_COLUMNS`` per declared market."""
    inputs = InputTables(spark, data_dir)
    return profile_columns(
        reviews.by_market(inputs),
        inputs.declarations.keys("reviews_by_market"),
        PROFILED_COLUMNS,
    )


def approx_partition_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct reviewers, distinct shuttles and fare quantiles per market. Only sketches are shuffled."""
    fare_quantiles = approx_quantiles("fare_cents", [0.5, 0.95])
    return (
        reviews.by_market(InputTables(spark, data_dir))
        .groupBy(KEY)
        .agg(
            count("*").alias("row_count"),
            hll_sketch_estimate(distinct_sketch("reviewer_id")).alias("reviewers"),
            hll_sketch_estimate(distinct_sketch("shuttle_id")).alias("shuttle_count"),
            fare_quantiles[0].alias("fare_p50"),
            fare_quantiles[1].alias("fare_p95"),
        )
    )
