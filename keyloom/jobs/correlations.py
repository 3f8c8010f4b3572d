"""Run custom pandas analyses per market. The default computes correlations between ratings, fares and scores."""

import math
import operator
from itertools import combinations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession

from keyloom.functions.keys import KEY
from keyloom.jobs import reviews
from keyloom.operators.in_memory import CombiningStep, FittedStep, InMemoryStep
from keyloom.workspace import Workspace, entry_point

_RATINGS = pd.RangeIndex(101)


def _exact_dot(left: np.ndarray, right: np.ndarray) -> int:
    """Return the exact dot product of 32-bit integer arrays, splitting values into 16-bit halves to avoid overflow."""
    halves = [((values >> 16, 16), (values & 0xFFFF, 0)) for values in (left, right)]
    return sum(
        int(a @ b) << (a_shift + b_shift)
        for a, a_shift in halves[0]
        for b, b_shift in halves[1]
    )


def pair_sums(frame: pd.DataFrame) -> pd.DataFrame:
    """Compute exact sums for each column pair over rows where both are non-null. Sums are additive across batches."""
    not_null = {name: column.notna().to_numpy() for name, column in frame.items()}
    values = {
        name: column.to_numpy("int64", na_value=0) for name, column in frame.items()
    }
    sums = {}
    for pair in combinations(frame.columns, 2):
        x, y = (values[name][not_null[pair[0]] & not_null[pair[1]]] for name in pair)
        sums[pair] = [
            len(x),
            int(x.sum()),
            int(y.sum()),
            _exact_dot(x, x),
            _exact_dot(y, y),
            _exact_dot(x, y),
        ]
    return pd.DataFrame.from_dict(
        sums, "index", dtype=object, columns=["n", "x", "y", "xx", "yy", "xy"]
    )


def pair_correlations(sums: pd.DataFrame) -> pd.DataFrame:
    """Compute the Pearson correlation for each pair from ``pair_sums``, or null if either column has zero variance."""
    results = []
    for pair, n, x, y, xx, yy, xy in sums.itertuples():
        denominator_sq = (n * xx - x * x) * (n * yy - y * y)
        results.append(
            (
                *pair,
                n,
                (
                    (n * xy - x * y) / math.sqrt(denominator_sq)
                    if denominator_sq
                    else None
                ),
            )
        )
    return pd.DataFrame(
        results, columns=["first_column", "second_column", "pair_rows", "correlation"]
    )


CORRELATE_MEASURES = CombiningStep(
    pair_sums,
    operator.add,
    pair_correlations,
    "first_column string, second_column string, pair_rows bigint, correlation double",
    reads=["rating", "fare_cents", "scores.*"],
)


def rating_counts(frame: pd.DataFrame) -> pd.Series:
    """Count the occurrences of each rating from 0 to 100. Counts are additive across batches."""
    return frame.rating.value_counts().reindex(_RATINGS, fill_value=0).astype("int64")


def with_percentiles(frame: pd.DataFrame, counts: pd.Series) -> pd.DataFrame:
    """Add the fraction of counted ratings at or below each row's rating. Null or out-of-range ratings get null."""
    return frame.assign(
        percentile=frame.rating.fillna(-1).map(counts.cumsum() / counts.sum())
    )


RANK_RATINGS = FittedStep(
    rating_counts,
    operator.add,
    with_percentiles,
    "review_id bigint, revision int, rating int, percentile double",
    reads=["review_id", "revision", "rating"],
)


@entry_point
def analyse_markets(
    workspace: Workspace, step: InMemoryStep = CORRELATE_MEASURES
) -> DataFrame:
    """Run a pandas step on each market's reviews in a single scan and write the results partitioned by market."""
    results = workspace.versioned("market_analyses", keys_of="reviews_by_market")
    results.rebuild(step(reviews.by_market(workspace).drop("market")))
    return results.load()


def in_memory_step_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the pairwise correlations of rating, fare and the three scores for each market."""
    correlations = analyse_markets(Workspace.scratch(spark, data_dir))
    return correlations.select(
        KEY, "first_column", "second_column", "pair_rows", "correlation"
    )


def rating_percentiles_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each raw rating's percentile within its market, so that ratings are comparable across markets."""
    percentiles = analyse_markets(Workspace.scratch(spark, data_dir), RANK_RATINGS)
    return percentiles.select(KEY, "review_id", "revision", "rating", "percentile")
