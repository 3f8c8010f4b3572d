"""Compute lags and running totals over groups too large for a single task."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    lag,
    last,
    spark_partition_id,
    struct,
    when,
)

from keyloom.sources.scratch import materialize


@dataclass(frozen=True)
class BucketedWindow:
    """A window partitioned by ``group`` and sorted by ``order``, which must have no ties.

    A regular ``lag`` would send a whole group to one task. Instead, groups are split into range buckets that are
    sorted independently. Only the first row of each bucket, carrying the values of that bucket's last row, is then
    windowed with the others to resolve the lag across bucket boundaries.
    """

    group: Sequence[str]
    order: Sequence[str]

    def banded(self, df: DataFrame) -> DataFrame:
        """Range partition rows into similarly sized buckets, numbered in ``band``. The result is safe to filter."""
        return df.repartitionByRange(*self.group, *self.order).withColumn(
            "band", spark_partition_id()
        )

    def with_previous(self, bucketed: DataFrame, lag_cols: Sequence[str]) -> DataFrame:
        """Add the preceding row's ``lag_cols`` as a ``previous`` struct, which is null for a group's first row."""
        values = struct(*lag_cols)
        bucket_window = Window.partitionBy(*self.group, "band").orderBy(*self.order)
        unbounded_window = bucket_window.rowsBetween(
            Window.unboundedPreceding, Window.unboundedFollowing
        )
        lagged = bucketed.withColumns(
            {
                "previous": lag(values).over(bucket_window),
                "_last": last(values).over(unbounded_window),
            }
        )

        non_first_row_key = when(col("previous").isNotNull(), struct(*self.order))
        prev_bucket_last = lag("_last").over(
            Window.partitionBy(*self.group, non_first_row_key).orderBy("band")
        )
        return lagged.withColumn(
            "previous", coalesce("previous", prev_bucket_last)
        ).drop("band", "_last")


def with_running_totals(
    df: DataFrame,
    group_cols: Sequence[str],
    order_cols: Sequence[str],
    sum_cols: Sequence[str],
) -> DataFrame:
    """Add an inclusive running total ``<column>_so_far`` and a group total ``<column>_total`` for each of ``sum_cols``.

    ``group_cols`` must have no nulls, and ``order_cols`` no ties. Each bucket of a group is summed independently and
    offset by the totals of earlier buckets. Buckets are materialized first so both passes see the same boundaries.
    """
    bucketed = materialize(BucketedWindow(group_cols, order_cols).banded(df))
    bucket_cols = [*group_cols, "band"]
    group_window = Window.partitionBy(*group_cols)
    cumulative_frame = (Window.unboundedPreceding, Window.currentRow)
    cross_bucket_window = group_window.orderBy("band").rowsBetween(*cumulative_frame)
    bucket_window = (
        Window.partitionBy(bucket_cols)
        .orderBy(*order_cols)
        .rowsBetween(*cumulative_frame)
    )
    offsets = (
        bucketed.groupBy(bucket_cols)
        .agg(*(F.sum(name).alias(name) for name in sum_cols))
        .select(
            *bucket_cols,
            *(
                (F.sum(name).over(cross_bucket_window) - col(name)).alias(
                    f"{name}_so_far"
                )
                for name in sum_cols
            ),
            *(
                F.sum(name).over(group_window).alias(f"{name}_total")
                for name in sum_cols
            ),
        )
    )
    running_totals = {
        f"{name}_so_far": col(f"{name}_so_far") + F.sum(name).over(bucket_window)
        for name in sum_cols
    }
    return bucketed.join(offsets, bucket_cols).withColumns(running_totals).drop("band")
