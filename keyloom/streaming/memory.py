"""Streaming state that persists across micro-batches and restarts."""

from collections.abc import Mapping, Sequence
from typing import Any

from pyspark.sql import DataFrame, SparkSession

from keyloom.errors import MissingDatasetError
from keyloom.layouts.changes import ChangeTable, Upkeep
from keyloom.sources.scratch import ScratchFolder


class StreamStateStore:
    """A ``ledger`` of finalised ids, plus a state table that is replaced on every batch.

    No watermark can bound how long an id must be retained, so the ledger is not held on the executors. It is a
    self-compacting table from which a batch reads only the files that may contain its ids. The state is
    double-buffered across two folders. A single commit appends to the ledger and records the current folder, so
    neither readers nor replayed batches ever see a partially applied batch.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        ids: Sequence[str],
        upkeep: Upkeep = Upkeep(),
    ):
        self.spark, self.path = spark, path
        self.ledger = ChangeTable(spark, f"{path}/ledger", ids, upkeep=upkeep)

    def last(self) -> Mapping[str, Any]:
        """Return the last committed batch's metadata, including ``batch_id``. Empty before the first commit."""
        return self.ledger.notes()

    def has_had(self, batch_id: int) -> bool:
        """Return whether a batch was already committed and is being replayed after a restart."""
        return batch_id <= self.last().get("batch_id", -1)

    def state(self) -> DataFrame:
        """Read the state as of the last committed batch."""
        if not (metadata := self.last()):
            raise MissingDatasetError(f"no batch has reached {self.path}")
        return self.spark.read.schema(metadata["columns"]).parquet(
            f"{self.path}/state/{metadata['turn']}"
        )

    def with_state(self, df: DataFrame) -> DataFrame:
        """Union ``df`` with the current state, if any."""
        return df.unionByName(self.state()) if self.last() else df

    def unsettled(self, df: DataFrame, scratch: ScratchFolder) -> DataFrame:
        """Return the rows of a materialised ``df`` whose ids are not in the ledger.

        The ledger is not shuffled as long as the ids in ``df`` can be broadcast.
        """
        if not self.last():
            return df
        finalised_ids, _ = scratch.keep(
            self.ledger.versions_of(df).select(self.ledger.ids)
        )
        return df.join(finalised_ids, self.ledger.ids, "left_anti")

    def advance(
        self,
        batch_id: int,
        finalised_df: DataFrame,
        state_df: DataFrame,
        **metadata: Any,
    ) -> None:
        """Commit a batch: insert keyed rows with new ids into the ledger and replace the state."""
        next_slot = 1 - self.last().get("turn", 1)
        state_df.write.mode("overwrite").parquet(f"{self.path}/state/{next_slot}")
        self.ledger.insert(
            finalised_df,
            metadata
            | {
                "batch_id": batch_id,
                "turn": next_slot,
                "columns": state_df.schema.toDDL(),
            },
        )
