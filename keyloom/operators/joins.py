"""Joins between the inputs of a step."""

from collections import Counter
from collections.abc import Mapping, Sequence
from math import ceil
from typing import Any, Literal

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    explode,
    expr,
    lit,
    pmod,
    sequence,
    spark_partition_id,
    struct,
    when,
)

from keyloom.functions.keys import KEY

# A key is hot if it accounts for more than 1/500 of the rows and has enough rows to be worth salting.
_MAX_HOT_KEYS = 500
_MIN_HOT_KEY_ROWS = 10_000
_MAX_ITEMS_TRACKED = 4096
_SKETCH_GROUPS = 256
_SALTS_PER_TASK = 4


def find_hot_keys(
    df: DataFrame, column: str, min_rows: float = _MIN_HOT_KEY_ROWS
) -> dict[Any, float]:
    """Return the hot keys in ``column`` with their approximate row fractions. The threshold allows at most 500.

    Reads only that column and shuffles one sketch per task. Sketches are merged in a fixed number of groups, since a
    very large job would overload a single reducer, and each group reports its own heavy hitters.
    """
    sketches = df.groupBy(spark_partition_id() % _SKETCH_GROUPS).agg(
        F.count("*").alias("size"),
        expr(f"approx_top_k(`{column}`, {_MAX_HOT_KEYS}, {_MAX_ITEMS_TRACKED})").alias(
            "counts"
        ),
    )
    heavy_hitters = F.filter(
        "counts", lambda entry: entry["count"] * _MAX_HOT_KEYS > col("size")
    )
    num_rows, counts = 0, Counter()
    for group_size, group_counts in sketches.select("size", heavy_hitters).collect():
        num_rows += group_size
        counts.update(dict(group_counts))
    return {
        key: count / num_rows
        for key, count in counts.items()
        if count > max(num_rows / _MAX_HOT_KEYS, min_rows)
    }


def salted_join(
    left: DataFrame,
    right: DataFrame,
    on: str,
    hot: Mapping[Any, float],
    how: Literal["inner", "left"] = "inner",
) -> DataFrame:
    """Join to ``right``, which has one row per join key, salting the ``hot`` keys to spread them across tasks.

    Only the hot-key rows of ``right`` are replicated. The result matches a regular join regardless of ``hot``.
    """
    if not hot:
        return left.join(right, on, how)
    num_partitions = int(left.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    is_hot = coalesce(
        col(on).isin([key for key in hot if key is not None]), lit(None in hot)
    )
    num_salts = when(
        is_hot, ceil(max(hot.values()) * num_partitions * _SALTS_PER_TASK)
    ).otherwise(1)
    # Salting by Spark partition ID spreads even identical rows and is deterministic across task retries.
    salted = left.withColumn("_salt", pmod(spark_partition_id(), num_salts))
    replicated = right.withColumn("_salt", explode(sequence(lit(0), num_salts - 1)))
    return salted.join(replicated, [on, "_salt"], how).drop("_salt")


def skew_aware_join(
    left: DataFrame,
    right: DataFrame,
    on: Sequence[str],
    how: Literal["inner", "left"] = "inner",
) -> DataFrame:
    """Perform a null-safe join that tolerates skewed join keys in ``left``.

    ``right`` can be any size: adaptive query execution broadcasts it only if runtime statistics show it is small, and
    otherwise splits the skewed partitions of ``left`` across tasks. Splitting requires both inputs to come directly
    from a shuffle, which is not the case if ``right`` was just grouped by ``on``. Packing the join columns into a
    struct forces a separate shuffle.
    """
    join_key = struct(*on).alias("_match")
    return (
        left.select("*", join_key)
        .join(right.select("*", join_key).drop(*on), "_match", how)
        .drop("_match")
    )


def blocked_cross_join(left: DataFrame, right: DataFrame) -> DataFrame:
    """Cross join in blocks, for cases that need the full Cartesian product.

    ``left`` is hashed into as many blocks as there are shuffle partitions, and ``right`` is replicated for each block.
    This distributes the output evenly, and neither input has to fit in memory.
    """
    num_blocks = int(left.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    blocked = left.withColumn("_block", pmod(F.hash(*left.columns), lit(num_blocks)))
    replicated = right.withColumn(
        "_block", explode(sequence(lit(0), lit(num_blocks - 1)))
    )
    return blocked.join(replicated, "_block").drop("_block")


def align(
    left: DataFrame, right: DataFrame, on: Sequence[str], labels: tuple[str, str]
) -> DataFrame:
    """Full outer join two keyed DataFrames on the partition key and ``on``.

    Both inputs must be unique on those columns. ``presence`` is ``both``, or the label of the only input with the row.
    """
    joined = left.withColumn("_left", lit(True)).join(
        right.withColumn("_right", lit(True)), [KEY, *on], "full"
    )
    presence = (
        when(col("_right").isNull(), labels[0])
        .when(col("_left").isNull(), labels[1])
        .otherwise("both")
    )
    return joined.withColumn("presence", presence).drop("_left", "_right")
