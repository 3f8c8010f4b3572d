"""Find partition keys that are undeclared, are unmapped, or collide after sanitisation."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count, explode, min_by, size, when

from keyloom.functions.keys import KEY, loose_key, safe_key
from keyloom.operators.joins import skew_aware_join
from keyloom.operators.per_key import count_per_key


def undeclared(observed_keys: DataFrame, declared_keys: DataFrame) -> DataFrame:
    """Count rows per undeclared key and suggest a declared ``likely_key`` that differs only in case or padding.

    ``observed_keys`` contains the ``dataset_name`` and ``partition_key`` of every data row.
    """
    counts = observed_keys.groupBy("dataset_name", KEY).agg(
        count("*").alias("row_count")
    )
    undeclared_keys = counts.join(declared_keys, ["dataset_name", KEY], "left").filter(
        col("key_no").isNull()
    )
    suggestions = declared_keys.groupBy(
        "dataset_name", loose_key(KEY).alias("loose")
    ).agg(min_by(KEY, "key_no").alias("likely_key"))
    joined = undeclared_keys.withColumn("loose", loose_key(KEY)).join(
        suggestions, ["dataset_name", "loose"], "left"
    )
    return joined.select("dataset_name", KEY, "row_count", "likely_key")


def unmapped(
    df: DataFrame, dataset: str, declared_keys: DataFrame, key_mappings: DataFrame
) -> DataFrame:
    """Report unmapped declared keys for each mapping from ``dataset``, with a reason and ``stranded_rows`` count."""
    entries = key_mappings.filter(col("upstream_dataset") == dataset)
    join_cols = ["downstream_dataset", "upstream_key"]
    upstream = declared_keys.select(
        col("dataset_name").alias("upstream_dataset"), col(KEY).alias("upstream_key")
    )
    downstream = declared_keys.select(
        col("dataset_name").alias("downstream_dataset"), col(KEY).alias("target")
    )

    expected = (
        entries.select("upstream_dataset", "downstream_dataset")
        .distinct()
        .join(upstream, "upstream_dataset")
    )
    targets = entries.select(*join_cols, explode("downstream_keys").alias("target"))
    mapped = targets.join(downstream, ["downstream_dataset", "target"])
    reason = (
        when(col("downstream_keys").isNull(), "no_entry")
        .when(size("downstream_keys") == 0, "empty_list")
        .otherwise("undeclared_target")
    )
    counts = count_per_key(df, "stranded_rows").withColumnRenamed(KEY, "upstream_key")
    return (
        expected.join(mapped, join_cols, "left_anti")
        .join(entries.select(*join_cols, "downstream_keys"), join_cols, "left")
        .join(counts, "upstream_key", "left")
        .select(*join_cols, reason.alias("reason"), "stranded_rows")
        .fillna(0)
    )


def audit_key_collisions(df: DataFrame, column: str) -> DataFrame:
    """Return each distinct key in ``column`` with its sanitised name and status: ``ok``, ``collides`` or ``invalid``."""
    keys = (
        df.filter(col(column).isNotNull())
        .groupBy(col(column).alias("raw_key"))
        .agg(count("*").alias("row_count"))
        .withColumn("safe_key", safe_key("raw_key"))
    )
    safe_key_counts = keys.groupBy("safe_key").agg(count("safe_key").alias("shared_by"))
    status = (
        when(col("shared_by") == 0, "invalid")
        .when(col("shared_by") > 1, "collides")
        .otherwise("ok")
    )
    return skew_aware_join(keys, safe_key_counts, ["safe_key"]).select(
        "raw_key", "safe_key", "shared_by", status.alias("status"), "row_count"
    )
