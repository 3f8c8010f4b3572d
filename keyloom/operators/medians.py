"""Compute exact medians for partitions of any size without sorting a partition in a single task."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, floor, lit

from keyloom.functions.keys import KEY
from keyloom.sources.scratch import ScratchFolder, materialize

# Multiples of 0.5 in the 32-bit range span at most 2**17 buckets of this width, each with up to 2**17 distinct values.
_BUCKET_WIDTH = 2**16


def _with_cumulative_weight(
    weights: DataFrame, within: list[str], order_col: str, offset: Column
) -> DataFrame:
    window = (
        Window.partitionBy(*within)
        .orderBy(order_col)
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    return weights.withColumn(
        "below", offset + F.sum("weight").over(window) - col("weight")
    )


def _compute_medians(histogram: DataFrame, output_col: str) -> DataFrame:
    """Find each key's median bucket, then the median within it, and materialize one row per key for joining."""
    contains_median = col("size").between(
        2 * col("below"), 2 * (col("below") + col("weight"))
    )
    bucketed = histogram.withColumn("band", floor(col("value") / _BUCKET_WIDTH))
    bucket_weights = (
        bucketed.groupBy(KEY, "band")
        .agg(F.sum("weight").alias("weight"))
        .withColumn("size", F.sum("weight").over(Window.partitionBy(KEY)))
    )
    median_buckets = (
        _with_cumulative_weight(bucket_weights, [KEY], "band", lit(0))
        .filter(contains_median)
        .drop("weight")
    )
    candidates = _with_cumulative_weight(
        bucketed.join(median_buckets, [KEY, "band"]),
        [KEY, "band"],
        "value",
        col("below"),
    )
    median = (F.min("value") + F.max("value")) / 2
    return materialize(
        candidates.filter(contains_median).groupBy(KEY).agg(median.alias(output_col))
    )


def with_median_and_mad(df: DataFrame, column: str) -> DataFrame:
    """Add the exact per-partition ``median`` and median absolute deviation (``spread``) of an integer column.

    Both are null for a partition with no non-null values. They are computed from a single histogram of value counts,
    so the input rows are never sorted.
    """
    values = df.filter(col(column).isNotNull()).select(
        KEY, col(column).cast("double").alias("value")
    )
    with ScratchFolder(df.sparkSession, "medians") as scratch:
        histogram, _ = scratch.keep(
            values.groupBy(KEY, "value").agg(count("*").alias("weight"))
        )
        medians = _compute_medians(histogram, "median")
        deviations = histogram.join(medians, KEY).withColumn(
            "value", F.abs(col("value") - col("median"))
        )
        mads = _compute_medians(deviations, "spread")
    return df.join(medians, KEY, "left").join(mads, KEY, "left")
