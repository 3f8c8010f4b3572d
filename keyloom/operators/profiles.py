"""Compute column statistics for each partition."""

from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, count, lit, posexplode, when

from keyloom.functions.keys import KEY
from keyloom.sources.lookups import create_key_table


def profile_columns(
    df: DataFrame, keys: Iterable[str], columns: Sequence[str]
) -> DataFrame:
    """Compute exact row, null and distinct counts, plus min and max values, for each key and column.

    ``columns`` must share a common type and may include nested fields such as ``scores.comfort``. Values are first
    counted by key, column and value, so a whole partition is never shuffled to a single task.
    """
    unpivoted = df.select(KEY, posexplode(array(*columns)).alias("column_no", "value"))
    stats = (
        unpivoted.groupBy(KEY, "column_no", "value")
        .agg(count("*").alias("copies"))
        .groupBy(KEY, "column_no")
        .agg(
            F.sum("copies").alias("row_count"),
            F.sum(when(col("value").isNull(), col("copies"))).alias("null_count"),
            count("value").alias("distinct_count"),
            F.min("value").alias("min_value"),
            F.max("value").alias("max_value"),
        )
    )
    column_names = posexplode(lit(list(columns))).alias("column_no", "column_name")
    return (
        create_key_table(df.sparkSession, keys)
        .select(KEY, column_names)
        .join(stats, [KEY, "column_no"], "left")
        .drop("column_no")
        .fillna(0, ["row_count", "null_count", "distinct_count"])
    )
