"""Limit the disk usage of a job with many materialized passes to that of its largest pass."""

import gc

from pyspark.sql import SparkSession


def release_shuffles(spark: SparkSession) -> None:
    """Trigger GC so Spark cleans up the shuffle files of completed queries without waiting for its periodic GC."""
    gc.collect()
    spark._jvm.System.gc()
