"""Divide each partition into a fixed number of ordered splits, one per output file."""

from collections.abc import Mapping, Sequence
from itertools import accumulate
from typing import NamedTuple

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    collect_list,
    cume_dist,
    get,
    lit,
    sort_array,
    spark_partition_id,
    struct,
    when,
)

from keyloom.sources.lookups import create_lookup_table
from keyloom.sources.scratch import materialize

SPLIT_COLUMN = "_piece"

_SAMPLES_PER_SPLIT = 64


class SplitSpec(NamedTuple):
    """A group's approximate row count and maximum number of splits."""

    rows: int
    pieces: int


def repartition_into_splits(
    df: DataFrame,
    group_col: str,
    sort_cols: Sequence[str],
    split_specs: Mapping[str, SplitSpec],
) -> DataFrame:
    """Assign each row a split id in ``_piece`` and repartition to one task per split.

    Each split covers a range of ``sort_cols`` within one group, so large groups are spread across tasks. Unlike range
    partitioning, this never exceeds a group's split limit. Ties on ``sort_cols`` are broken by input partition id, so
    equal rows can be split too. ``split_specs`` must cover every group.
    """
    *offsets, total_splits = accumulate(
        (spec.pieces for spec in split_specs.values()), initial=0
    )
    plan = (
        (
            name,
            offset,
            spec.pieces,
            _SAMPLES_PER_SPLIT * spec.pieces / max(spec.rows, 1),
        )
        for (name, spec), offset in zip(split_specs.items(), offsets, strict=True)
    )
    plan_schema = (
        f"{group_col} string, {SPLIT_COLUMN} int, _pieces int, _sampled double"
    )
    planned_df = df.join(
        create_lookup_table(df.sparkSession, plan, plan_schema), group_col
    )
    if total_splits > len(split_specs):
        planned_df = planned_df.withColumn(
            "_place", struct(*sort_cols, spark_partition_id().alias("_task"))
        )
        planned_df = planned_df.join(_bounds(planned_df, group_col), group_col, "left")
        planned_df = _binary_search_bounds(
            planned_df, max(spec.pieces for spec in split_specs.values())
        )
        planned_df = planned_df.withColumn(
            SPLIT_COLUMN, col(SPLIT_COLUMN) + col("_passed")
        )
    temp_cols = ["_pieces", "_sampled", "_place", "_bounds", "_passed"]
    return planned_df.drop(*temp_cols).repartitionById(
        max(total_splits, 1), SPLIT_COLUMN
    )


def _bounds(planned_df: DataFrame, group_col: str) -> DataFrame:
    """Estimate the boundaries between each group's splits from a sample, materialized so their size is known."""
    window = Window.partitionBy(group_col).orderBy("_place")
    sample_df = planned_df.select(group_col, "_pieces", "_sampled", "_place").filter(
        "_pieces > 1 AND rand(0) < _sampled"
    )
    bucketed_df = sample_df.withColumn(
        "tile", ceil(cume_dist().over(window) * col("_pieces"))
    )
    lower_bounds_df = (
        bucketed_df.filter("tile > 1")
        .groupBy(group_col, "tile")
        .agg(F.min("_place").alias("start"))
    )
    return materialize(
        lower_bounds_df.groupBy(group_col).agg(
            sort_array(collect_list("start")).alias("_bounds")
        )
    )


def _binary_search_bounds(df: DataFrame, max_splits: int) -> DataFrame:
    """Count the ``_bounds`` at or below each row's ``_place``, using binary search as there may be thousands."""
    df = df.withColumn("_passed", lit(0))
    for bit in reversed(range((max_splits - 1).bit_length())):
        candidate = col("_passed") + (1 << bit)
        is_at_or_above_bound = get("_bounds", candidate - 1) <= col("_place")
        df = df.withColumn(
            "_passed", when(is_at_or_above_bound, candidate).otherwise(col("_passed"))
        )
    return df
