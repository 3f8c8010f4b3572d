"""Aggregate and timestamp expressions shared across reports."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    expr,
    hll_sketch_agg,
    lit,
    percentile_approx,
)


def total(column: Column | str) -> Column:
    """Sum a group, returning 0 instead of null when it has no non-null values."""
    return coalesce(F.sum(column), lit(0))


def micros_between(start: Column, end: Column) -> Column:
    """Return microseconds from ``start`` to ``end``. Unlike ``timestampdiff``, this ignores the session time zone."""
    return ((end - start).cast("decimal(19,6)") * 1_000_000).cast("bigint")


def epoch_micros(timestamp: Column) -> Column:
    """Convert a timestamp without time zone to microseconds since the Unix epoch."""
    return micros_between(expr("timestamp_ntz '1970-01-01 00:00:00'"), timestamp)


def earliest_first_order(timestamp_col: str) -> Column:
    """Return a sort key that is larger for earlier timestamps, for deduplicating to the earliest version."""
    return expr("timestamp_ntz '1970-01-01 00:00:00'") - col(timestamp_col)


def distinct_sketch(column: Column | str) -> Column:
    """Build a mergeable HyperLogLog sketch of a group's distinct values (at most 16 KiB, 0.8% standard error)."""
    return hll_sketch_agg(column, 14)


def approx_quantiles(column: Column | str, quantiles: list[float]) -> Column:
    """Compute a group's approximate quantiles, with a rank error of at most 0.1%."""
    return percentile_approx(column, quantiles, 1000)
