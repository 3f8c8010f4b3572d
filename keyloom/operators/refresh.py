"""Incrementally refresh per-key summaries on scheduled ticks."""

from collections.abc import Callable
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, max_by

from keyloom.functions.keys import KEY, has_key
from keyloom.operators.per_key import count_per_key
from keyloom.sources.datasets import DocumentDataset
from keyloom.sources.lookups import collect_bounded


class IncrementalSummaryTable:
    """A table with one summary row per declared key, updated only when a tick finds new rows for that key.

    Each tick writes only the changed summaries, then commits by saving a checkpoint. Only committed ticks are visible,
    so an interrupted tick can be safely retried and readers never see partial results.
    """

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self._folder = f"{path}/summaries"
        self._progress = DocumentDataset(spark, f"{path}/progress")

    def refresh(
        self,
        df: DataFrame,
        arrival_col: str,
        tick: datetime,
        summarise: Callable[[DataFrame, list[str]], DataFrame],
    ) -> list[str]:
        """Recompute summaries for keys whose count of rows arriving before ``tick`` has changed, and return those keys.

        Changes are detected by row count because a duplicate keeps its original arrival time, so a new row can have
        an old timestamp. ``summarise`` receives all rows so far for the changed keys, along with those keys. A tick
        at or before the last committed tick is a no-op.
        """
        checkpoint = (
            self._progress.load()
            if self._progress.exists()
            else {"tick_no": 0, "time": None, "sizes": {}}
        )
        if checkpoint["time"] and tick <= datetime.fromisoformat(checkpoint["time"]):
            return []
        snapshot = df.filter(col(arrival_col) < lit(str(tick)).cast("timestamp_ntz"))
        row_counts = dict(collect_bounded(count_per_key(snapshot)))
        changed_keys = [
            key
            for key, count in row_counts.items()
            if count != checkpoint["sizes"].get(key)
        ]

        summaries = summarise(snapshot.filter(has_key(changed_keys)), changed_keys)
        tick_no = checkpoint["tick_no"] + 1
        summaries.write.mode("overwrite").parquet(f"{self._folder}/tick_no={tick_no}")
        schema_ddl = summaries.schema.toDDL()
        self._progress.save(
            {
                "tick_no": tick_no,
                "time": str(tick),
                "columns": schema_ddl,
                "sizes": row_counts,
            }
        )
        return changed_keys

    def load(self) -> DataFrame:
        """Return the latest committed summary for each key, with its ``last_tick`` and ``times_written``."""
        checkpoint = self._progress.load()
        history = self.spark.read.schema(
            f"{checkpoint['columns']}, tick_no int"
        ).parquet(self._folder)
        latest_values = (
            max_by(name, "tick_no").alias(name)
            for name in history.columns
            if name not in (KEY, "tick_no")
        )
        return (
            history.filter(col("tick_no") <= checkpoint["tick_no"])
            .groupBy(KEY)
            .agg(
                *latest_values,
                F.max("tick_no").alias("last_tick"),
                F.count("*").cast("int").alias("times_written"),
            )
        )
