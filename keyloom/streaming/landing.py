"""Stream files from a landing folder using queries that stop once all available files are processed."""

import uuid
from collections.abc import Callable
from dataclasses import dataclass
from typing import TypeVar

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, floor, lit, rand
from pyspark.sql.types import StructType

from keyloom.functions.measures import approx_quantiles, epoch_micros
from keyloom.sources import storage
from keyloom.sources.formats import PARQUET, FileFormat

Result = TypeVar("Result")


@dataclass(frozen=True)
class LandingZone:
    """A streaming file source over ``folder`` for a single consumer, checkpointed in ``progress_dir``.

    A backlog is processed in micro-batches of about ``batch_size`` bytes, so an interruption loses at most one
    batch of work.
    """

    spark: SparkSession
    folder: str
    schema: StructType | str
    progress_dir: str
    file_format: FileFormat = PARQUET
    batch_size: int = 256 * 1024**3

    def stream(self) -> DataFrame:
        """Read the landed files as a streaming DataFrame."""
        reader = self.spark.readStream.format(self.file_format.name).options(
            **self.file_format.read_options
        )
        # Override maxFileAge: by default, Spark skips files more than a week older than the newest one it has seen.
        reader = reader.options(
            recursiveFileLookup=True,
            maxBytesPerTrigger=self.batch_size,
            maxFileAge="36500d",
        )
        return reader.schema(self.schema).load(self.folder)

    def catch_up(
        self, rows: DataFrame, process_batch: Callable[[DataFrame, int], object]
    ) -> None:
        """Call ``process_batch`` on each micro-batch of ``rows`` (derived from ``stream``) until no new files remain.

        After a restart, the last batch may be replayed with the same batch id, so ``process_batch`` must be idempotent.
        """
        writer = rows.writeStream.foreachBatch(process_batch).trigger(availableNow=True)
        query = writer.option("checkpointLocation", self.progress_dir).start()
        try:
            query.awaitTermination()
        finally:
            query.stop()


def _delivery_index_by_time(
    rows: DataFrame, timestamp_col: str, num_deliveries: int
) -> Column:
    micros = epoch_micros(col(timestamp_col))
    quantiles = [i / num_deliveries for i in range(1, num_deliveries + 1)]
    upper_bounds = rows.agg(approx_quantiles(micros, quantiles)).first()[0] or []
    return sum(((micros > bound).cast("int") for bound in upper_bounds[:-1]), lit(0))


def replay(
    rows: DataFrame,
    folder: str,
    run_consumer: Callable[[], Result],
    num_deliveries: int = 3,
    in_order_of: str | None = None,
) -> Result:
    """Replay a stored table through a landing folder, for example to backfill a new consumer.

    Rows land unchanged, split across deliveries at random, or chronologically if ``in_order_of`` names a timestamp
    column. The consumer runs after each delivery, and its last result is returned. Each delivery is published by a
    rename, so the consumer never sees a partial write.
    """
    spark = rows.sparkSession
    replay_id = uuid.uuid4().hex
    staging_dir = f"{folder}-waiting-{replay_id}"
    delivery_index = (
        _delivery_index_by_time(rows, in_order_of, num_deliveries)
        if in_order_of
        else floor(rand(0) * num_deliveries)
    )
    rows.withColumn("delivery", delivery_index).write.partitionBy("delivery").parquet(
        staging_dir
    )
    for i in range(num_deliveries):
        delivery_dir = f"{staging_dir}/delivery={i}"
        if not storage.exists(spark, delivery_dir):
            rows.limit(0).write.parquet(delivery_dir)
        storage.move(spark, delivery_dir, f"{folder}/{replay_id}-{i}")
        result = run_consumer()
    return result
