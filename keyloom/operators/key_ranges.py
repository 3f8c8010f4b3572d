"""Find contiguous ranges of missing declared keys for use in backfill requests."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array_append,
    array_prepend,
    arrays_zip,
    col,
    element_at,
    inline,
    size,
)


def gaps(coverage: DataFrame) -> DataFrame:
    """Return one row per contiguous range of missing keys, with ``first_key``, ``last_key`` and ``key_count``.

    Each row of ``coverage`` has the declared ``keys`` in order and the sorted, 1-based ``positions`` of those present.
    Other columns are passed through. Gaps are derived from adjacent positions, so missing keys need no input rows.
    """
    passthrough_cols = [
        name for name in coverage.columns if name not in ("keys", "positions")
    ]
    gap_bounds = arrays_zip(
        array_prepend("positions", 0).alias("after"),
        array_append("positions", size("keys") + 1).alias("before"),
    )
    key_count = col("before") - col("after") - 1
    return (
        coverage.select(*passthrough_cols, "keys", inline(gap_bounds))
        .filter(key_count > 0)
        .select(
            *passthrough_cols,
            element_at("keys", col("after") + 1).alias("first_key"),
            element_at("keys", col("before") - 1).alias("last_key"),
            key_count.cast("bigint").alias("key_count"),
        )
    )
