"""Measure distribution drift per partition and block drifted partitions from being published."""

import logging
from collections.abc import Sequence
from itertools import product

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count_if,
    explode,
    lit,
    sqrt,
    try_divide,
    when,
)

from keyloom.functions.keys import KEY
from keyloom.layouts.versions import VersionedDataset
from keyloom.operators.sequences import with_running_totals
from keyloom.sources.lookups import collect_bounded, create_small_table

LOGGER = logging.getLogger(__name__)

# With this coefficient, two samples from the same continuous distribution exceed the critical value 5% of the time.
KS_COEFFICIENT_5_PERCENT = 1.36

_COMPARISON_KEYS = [KEY, "column_name"]
_DRIFT_RESULTS_SCHEMA = f"""
    {KEY} string, column_name string, old_values bigint, new_values bigint, distance double, drifted boolean,
    published boolean"""


def _value_counts(
    old_df: DataFrame, new_df: DataFrame, columns: Sequence[str]
) -> DataFrame:
    """Count each value's occurrences in both inputs. Each column gets its own value column to preserve its type."""

    def unpivot(df: DataFrame, is_new: bool) -> DataFrame:
        exploded = df.withColumn("_column", explode(lit(list(columns))))
        value_columns = [
            when(col("_column") == name, col(name)).alias(f"value{i}")
            for i, name in enumerate(columns)
        ]
        unpivoted = exploded.select(
            KEY, col("_column").alias("column_name"), *value_columns
        )
        return unpivoted.dropna("all", subset=unpivoted.columns[2:]).withColumn(
            "is_new", lit(is_new)
        )

    combined = unpivot(old_df, False).union(unpivot(new_df, True))
    count_exprs = count_if(~col("is_new")).alias("old"), count_if("is_new").alias("new")
    return combined.groupBy(combined.columns[:-1]).agg(*count_exprs)


def compute_ks_distances(
    old_df: DataFrame, new_df: DataFrame, columns: Sequence[str]
) -> DataFrame:
    """Compute the exact two-sample Kolmogorov-Smirnov ``distance`` for each key and ``column_name`` that has values.

    The distance is the maximum difference between the two empirical CDFs, or null if either sample is empty.
    ``old_values`` and ``new_values`` are the sample sizes. Nulls are ignored, and columns may have any orderable type.
    Each input is read once, and only its distinct values are sorted, in buckets that spread a large key across tasks.
    """
    counts = _value_counts(old_df, new_df, list(dict.fromkeys(columns)))
    cumulative_counts = with_running_totals(
        counts, _COMPARISON_KEYS, counts.columns[2:-2], ["old", "new"]
    )
    cdf_diff = F.abs(
        try_divide("old_so_far", "old_total") - try_divide("new_so_far", "new_total")
    )
    sample_sizes = (
        F.sum(sample).alias(f"{sample}_values") for sample in ("old", "new")
    )
    return cumulative_counts.groupBy(_COMPARISON_KEYS).agg(
        *sample_sizes, F.max(cdf_diff).alias("distance")
    )


def has_drifted(factor: float) -> Column:
    """Flag ``compute_ks_distances`` rows that exceed the critical value for their sample sizes; never null."""
    sample_size_scale = sqrt(
        try_divide(lit(1), "old_values") + try_divide(lit(1), "new_values")
    )
    return coalesce(col("distance") > factor * sample_size_scale, lit(False))


def save_unless_drifted(
    dataset: VersionedDataset,
    df: DataFrame,
    columns: Sequence[str],
    factor: float = KS_COEFFICIENT_5_PERCENT,
    name: str | None = None,
) -> DataFrame:
    """Overwrite the partitions present in ``df``, except those with a drifted column, and return the drift results.

    Follows write-audit-publish: the rows are staged once as a draft and read back for comparison. Passing keys are
    then published in one commit with all drift results. Rejected rows stay in the draft directory, where they are not
    visible to readers of the dataset.
    """
    if name not in dataset.names():
        draft = dataset.stage(df, dataset.keys)
        staged_df = dataset.load_draft(draft)
        distances = compute_ks_distances(
            dataset.load() if dataset.names() else staged_df.limit(0),
            staged_df,
            columns,
        )
        key_column_pairs = create_small_table(
            dataset.spark,
            product(dataset.keys, columns),
            f"{KEY} string, column_name string",
        )
        distances = key_column_pairs.join(distances, _COMPARISON_KEYS, "left").fillna(
            0, ["old_values", "new_values"]
        )
        drift_results = collect_bounded(distances.select("*", has_drifted(factor)))

        if drifted_keys := {key for key, *_, drifted in drift_results if drifted}:
            LOGGER.warning(
                "the keys %s of %r have drifted, and keep their rows",
                sorted(drifted_keys),
                dataset,
            )
        passed_keys = set(draft.save.keys) - drifted_keys
        dataset.publish(
            draft.only(passed_keys),
            name,
            {"drift": [[*row, row[KEY] in passed_keys] for row in drift_results]},
        )
    return load_drift_results(dataset, name)


def load_drift_results(dataset: VersionedDataset, name: str | None = None) -> DataFrame:
    """Load a version's drift results for every declared key and column, including whether the key was published."""
    return create_small_table(
        dataset.spark,
        dataset.version(name).notes.get("drift", ()),
        _DRIFT_RESULTS_SCHEMA,
    )
