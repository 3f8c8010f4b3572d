"""Build a SparkSession with the library's recommended settings.

Results never depend on these settings, so any other session works too.
"""

import sys
from collections.abc import Mapping

from pyspark.sql import SparkSession

SETTINGS = {
    "spark.sql.session.timeZone": "UTC",
    # Adaptive query execution splits skewed partitions in joins and partitioned writes.
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Let AQE adapt a cached DataFrame's partition count, and hence its output file count, to the data size.
    "spark.sql.optimizer.canChangeCachedPlanOutputPartitioning": "true",
    # Use hash aggregation for per-day sketches; by default Spark falls back to sort-based aggregation at 128 groups.
    "spark.sql.objectHashAggregate.sortBased.fallbackThreshold": "4096",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}

# Reduce the fixed overhead that dominates runtime for small tables in local mode.
LOCAL_SETTINGS = {
    "spark.sql.shuffle.partitions": "8",
    "spark.buffer.pageSize": "2m",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.sql.artifact.isolation.enabled": "false",
    "spark.sql.codegen.cache.maxEntries": "5000",
    "spark.sql.sources.parallelPartitionDiscovery.threshold": "1000",
    # Without Hadoop's native library, the default manager spawns several processes for every rename.
    "spark.sql.streaming.checkpointFileManagerClass": (
        "org.apache.spark.sql.execution.streaming.checkpointing.FileSystemBasedCheckpointFileManager"
    ),
}
if sys.platform == "linux":
    # Hadoop also spawns a process for each new local file. Using vfork bypasses the JDK's spawn helper.
    LOCAL_SETTINGS["spark.driver.defaultJavaOptions"] = (
        "-Djdk.lang.Process.launchMechanism=vfork"
    )


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create the SparkSession. ``master`` defaults to the one passed to ``spark-submit``."""
    local_settings = LOCAL_SETTINGS if master and master.startswith("local") else {}
    builder = SparkSession.builder.appName("keyloom").config(
        map={**SETTINGS, **local_settings, **(settings or {})}
    )
    return (builder.master(master) if master else builder).getOrCreate()
