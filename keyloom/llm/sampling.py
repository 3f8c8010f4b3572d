"""Bounded-size sampling for model training."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import shiftrightunsigned, xxhash64


def sample_by_hash(df: DataFrame, size: int) -> DataFrame:
    """Return up to ``size`` rows with the lowest hashes. The sample is deterministic across clusters.

    A pre-filter keeps about twice that many rows, so the final task does not have to fetch rows from every other task.
    """
    row_hash = shiftrightunsigned(xxhash64(*df.columns), 1)
    fraction = (2 * size + 100) / max(df.count(), 1)
    return (
        df.filter(row_hash <= min(int(fraction * 2**63), 2**63 - 1))
        .orderBy(row_hash)
        .limit(size)
    )
