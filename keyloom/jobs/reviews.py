"""Views and validation rules for the reviews table, shared across jobs."""

from collections.abc import Sequence
from fractions import Fraction

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, count, lit

from keyloom.errors import DeclarationError
from keyloom.functions.keys import KEY, has_key, within_days
from keyloom.functions.measures import total
from keyloom.operators.checks import Rule
from keyloom.operators.per_key import with_period_key
from keyloom.operators.versions import keep_latest, keep_latest_with_bloom_filter
from keyloom.sources.tables import SCHEMAS
from keyloom.workspace import InputTables

KEYED_SCHEMA = f"{SCHEMAS['reviews']}, {KEY} string"
RATING_IN_RANGE = Rule("rating_in_range", "rating BETWEEN 0 AND 100")
MAX_INVALID_FRACTION = Fraction(1, 10)


def get_latest_revisions(reviews_df: DataFrame) -> DataFrame:
    """Return the latest revision of each review."""
    return keep_latest(reviews_df, ["review_id"], "revision")


def get_latest_stored_revisions(stored_df: DataFrame) -> DataFrame:
    """Return the same rows as ``get_latest_revisions``, using a Bloom filter.

    Intended for full review rows read from files, when the result does not need to be partitioned by ID.
    """
    return keep_latest_with_bloom_filter(stored_df, ["review_id"], "revision")


def flatten_scores(reviews_df: DataFrame) -> DataFrame:
    """Flatten the ``scores`` struct into three top-level columns, since CSV does not support nested types."""
    return reviews_df.select(
        ["scores.*" if name == "scores" else name for name in reviews_df.columns]
    )


def by_market(inputs: InputTables) -> DataFrame:
    """Return the reviews in declared markets, keyed by market."""
    return inputs.keyed_table("reviews", "market", "reviews_by_market")


def by_day(inputs: InputTables) -> DataFrame:
    """Return the reviews written on declared days, keyed by day."""
    return with_period_key(
        inputs.table("reviews"),
        "reviewed_at",
        "day",
        inputs.declarations.keys("reviews_by_day"),
    )


def by_month(inputs: InputTables) -> DataFrame:
    """Return the reviews written in declared months, keyed by month."""
    month_keys = inputs.declarations.keys("reviews_by_month")
    return with_period_key(inputs.table("reviews"), "reviewed_at", "month", month_keys)


def load_partitions(
    inputs: InputTables, dataset_name: str, keys: Sequence[str]
) -> DataFrame:
    """Load the reviews for the given partition keys of the day, month or market dataset."""
    views = {
        "reviews_by_day": by_day,
        "reviews_by_month": by_month,
        "reviews_by_market": by_market,
    }
    if dataset_name not in views:
        raise DeclarationError(
            f"only {list(views)} can be filled from the reviews, not {dataset_name!r}"
        )
    reviews_df = views[dataset_name](inputs).filter(has_key(keys))
    return (
        reviews_df.filter(within_days("reviewed_at", keys))
        if dataset_name == "reviews_by_day"
        else reviews_df
    )


def moment(timestamp: str) -> Column:
    """Convert a string such as ``2024-03-01 02:30`` to a ``timestamp_ntz`` literal, the type the tables use."""
    return lit(timestamp).cast("timestamp_ntz")


def landed_before(cutoff: str) -> Column:
    """Return a predicate matching rows that landed before ``cutoff``."""
    return col("landed_at") < moment(cutoff)


def landed_between(since: str | None, until: str | None) -> Column:
    """Return a predicate matching rows that landed in ``[since, until)``. ``None`` leaves that end unbounded."""
    return (~landed_before(since) if since else lit(True)) & (
        landed_before(until) if until else lit(True)
    )


def count_and_fare_aggregates() -> list[Column]:
    """Return the ``row_count`` and ``fare_total`` aggregate expressions."""
    return [count("*").alias("row_count"), total("fare_cents").alias("fare_total")]
