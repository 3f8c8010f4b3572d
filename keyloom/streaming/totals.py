"""Running totals over a stream in which duplicates may arrive arbitrarily late."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import lit

from keyloom.operators.per_key import keyed
from keyloom.sources.scratch import ScratchFolder
from keyloom.streaming.memory import StreamStateStore


class RunningTotals:
    """Aggregate additive ``measures`` by ``group_cols``, ignoring duplicate rows with the same ``ids``.

    Each batch adds its increments to the previous totals and records its new ids in a ledger.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        ids: Sequence[str],
        group_cols: Sequence[str],
        measures: Mapping[str, Column],
    ):
        self.spark = spark
        self.path = path
        self._ids = list(ids)
        self._by = list(group_cols)
        self._measures = measures
        self._memory = StreamStateStore(spark, path, ids)

    def load(self) -> DataFrame:
        """Return the current totals."""
        return self._memory.state()

    def add(self, batch_df: DataFrame, batch_id: int) -> None:
        """Add a batch's previously unseen rows to the totals. Replaying the last batch is a no-op."""
        if self._memory.has_had(batch_id):
            return
        with ScratchFolder(self.spark, "totals") as scratch:
            new_rows = self._memory.unsettled(
                scratch.keep(batch_df.distinct())[0], scratch
            )
            increments = new_rows.groupBy(self._by).agg(
                *(measure.alias(name) for name, measure in self._measures.items())
            )
            sum_exprs = (F.sum(name).alias(name) for name in self._measures)
            totals = (
                self._memory.with_state(increments).groupBy(self._by).agg(*sum_exprs)
            )
            self._memory.advance(
                batch_id, keyed(new_rows.select(self._ids), lit("counted")), totals
            )
