"""Process each partition independently, using one Spark job for all keys."""

from collections.abc import Callable, Iterable, Mapping, Sequence
from functools import partial, reduce
from typing import Literal

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit, to_date, trunc

from keyloom.functions.keys import KEY, UPSTREAM_KEY, day_key, has_key, month_key
from keyloom.plans.threads import run_concurrently
from keyloom.sources.lookups import create_key_table, create_lookup_table
from keyloom.sources.partitioned import DeclaredKeyDataset
from keyloom.sources.scratch import materialize

KEYS_PER_PLAN = 4


def keyed(
    rows: DataFrame, key: Column | str, keys: Iterable[str] | None = None
) -> DataFrame:
    """Add the ``partition_key`` column and, if ``keys`` is given, filter to those keys."""
    keyed_df = rows.withColumn(KEY, col(key) if isinstance(key, str) else key)
    return keyed_df if keys is None else keyed_df.filter(has_key(keys))


def with_period_key(
    rows: DataFrame, time: str, period: Literal["day", "month"], keys: Iterable[str]
) -> DataFrame:
    """Add a day or month partition key, keeping only rows whose key is in ``keys``.

    Joining to a date lookup table is much cheaper than formatting the date for every row and every downstream filter.
    """
    format_key, suffix = (day_key, "") if period == "day" else (month_key, "-01")
    periods = create_lookup_table(
        rows.sparkSession,
        ((key, key + suffix) for key in keys),
        f"{KEY} string, _start string",
    )
    lookup = periods.withColumn("_start", col("_start").try_cast("date")).filter(
        format_key("_start") == col(KEY)
    )
    period_start = to_date(time) if period == "day" else trunc(to_date(time), "month")
    return rows.withColumn("_start", period_start).join(lookup, "_start").drop("_start")


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name. All inputs must have the same columns."""
    return reduce(DataFrame.unionByName, dfs)


def count_per_key(rows: DataFrame, name: str = "row_count") -> DataFrame:
    """Count the rows for each key present in the data."""
    return rows.groupBy(KEY).agg(count("*").alias(name))


def join_key_summaries(
    keys: Iterable[str], first: DataFrame, *others: DataFrame
) -> DataFrame:
    """Left join per-key summaries onto ``keys``, leaving nulls where a summary has no row for a key."""
    all_keys = create_key_table(first.sparkSession, keys)
    return reduce(
        lambda acc, summary: acc.join(summary, KEY, "left"), (first, *others), all_keys
    )


def top_n_per_key(rows: DataFrame, order: Sequence[Column], size: int) -> DataFrame:
    """Return the top ``size`` rows per key, with their rank in ``place``. Each task shuffles only its local top rows."""
    row_number = F.row_number().over(Window.partitionBy(KEY).orderBy(*order))
    return rows.withColumn("place", row_number).filter(col("place") <= size)


def drop_partition_key(partition: DataFrame) -> DataFrame:
    """Drop the key columns so a partition can be passed to a function that is not partition-aware."""
    return partition.drop(KEY, UPSTREAM_KEY)


def union_partitions(results: Mapping[str | None, DataFrame]) -> DataFrame:
    """Union per-partition results into one keyed DataFrame. The ``None`` entry contributes only its schema.

    The query plan has one branch per key. To keep it small when there are many keys, results are materialized
    concurrently in small groups. The steps in ``in_memory`` avoid per-key branches entirely.
    """
    keyed_dfs = [
        df.withColumn(KEY, lit(key).cast("string")) for key, df in results.items()
    ]
    groups = [
        union_all(keyed_dfs[start : start + KEYS_PER_PLAN])
        for start in range(0, len(keyed_dfs), KEYS_PER_PLAN)
    ]
    if len(groups) > 1:
        groups = run_concurrently(
            groups[0].sparkSession, (partial(materialize, group) for group in groups)
        )
    return union_all(groups).filter(col(KEY).isNotNull())


def transform_each_partition(
    dataset: DeclaredKeyDataset, transform: Callable[[DataFrame], DataFrame]
) -> DataFrame:
    """Apply ``transform`` to each available partition without its key columns, then union the keyed results.

    Partitions stay distributed, so they can be any size. If the dataset is stored by key, each is read only once.
    """
    partitions = {key: dataset.load([key]) for key in dataset.available_keys()} or {
        None: dataset.load([])
    }
    return union_partitions(
        {key: transform(drop_partition_key(df)) for key, df in partitions.items()}
    )
