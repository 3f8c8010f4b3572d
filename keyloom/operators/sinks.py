"""Send rows to external systems."""

from collections.abc import Callable

import pyarrow as pa
from pyspark.sql import DataFrame

from keyloom.sources.datasets import FileDataset


def deliver(
    rows: DataFrame,
    receipts: FileDataset,
    send: Callable[[pa.RecordBatch], None] | None = None,
) -> int:
    """Call ``send`` on batches of ``rows`` on the executors, write the rows to ``receipts`` and return the row count.

    Each row is recorded in ``receipts`` exactly once. Task retries call ``send`` again, so it should be idempotent.
    """

    def send_batches(batches):
        for batch in batches:
            send(batch)
            yield batch

    return receipts.save(
        rows if send is None else rows.mapInArrow(send_batches, rows.schema)
    )
