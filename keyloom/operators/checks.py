"""Data quality rules: count violations, quarantine invalid rows or reject whole partitions."""

from collections.abc import Iterable, Sequence
from dataclasses import dataclass
from fractions import Fraction

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    coalesce,
    col,
    count_if,
    expr,
    get,
    lit,
    posexplode,
    when,
)

from keyloom.errors import CheckFailedError, PartitionFailureError
from keyloom.functions.keys import KEY
from keyloom.operators.per_key import join_key_summaries
from keyloom.sources.lookups import collect_bounded


@dataclass(frozen=True)
class Rule:
    """A SQL condition that every row should satisfy. A null result counts as a violation."""

    name: str
    condition: str

    def holds(self) -> Column:
        """Return the condition as a filter predicate."""
        return expr(self.condition)

    def violated(self) -> Column:
        """Return a non-null boolean column that is true for rows violating the rule."""
        return ~coalesce(self.holds(), lit(False))


def violates_any(rules: Sequence[Rule]) -> Column:
    """Return a boolean column that is true for rows violating at least one rule."""
    has_violation = lit(False)
    for rule in rules:
        has_violation |= rule.violated()
    return has_violation


def reasons(rules: Sequence[Rule]) -> Column:
    """Return an array column with the names of the rules each row violates, in rule order."""
    return array_compact(array(*(when(rule.violated(), rule.name) for rule in rules)))


def count_violations(
    df: DataFrame, keys: Iterable[str], rules: Sequence[Rule]
) -> DataFrame:
    """Compute ``rows_checked``, ``violations`` and ``passed`` per key and rule in a single pass."""
    counts = df.groupBy(KEY).agg(
        F.count("*").alias("rows_checked"),
        array(*(count_if(rule.violated()) for rule in rules))
        .cast("array<bigint>")
        .alias("counts"),
    )
    rule_names = lit([rule.name for rule in rules]).cast("array<string>")
    return (
        join_key_summaries(keys, counts)
        .select("*", posexplode(rule_names).alias("rule_no", "rule_name"))
        .select(
            KEY,
            "rule_name",
            "rows_checked",
            get("counts", col("rule_no")).alias("violations"),
        )
        .fillna(0)
        .withColumn("passed", col("violations") == 0)
    )


def split_by_rules(df: DataFrame, rules: Sequence[Rule]) -> tuple[DataFrame, DataFrame]:
    """Split ``df`` into valid and invalid rows, adding a ``reasons`` column to the invalid ones."""
    return df.filter(~violates_any(rules)), df.filter(violates_any(rules)).withColumn(
        "reasons", reasons(rules)
    )


def validate_partitions(
    df: DataFrame, rules: Sequence[Rule], tolerance: Fraction
) -> DataFrame:
    """Return each non-empty partition's ``row_count``, ``bad_rows`` and whether its error rate is within tolerance."""
    counts = df.groupBy(KEY).agg(
        F.count("*").alias("row_count"), count_if(violates_any(rules)).alias("bad_rows")
    )
    within_tolerance = (
        col("bad_rows") * tolerance.denominator
        <= col("row_count") * tolerance.numerator
    )
    return counts.withColumn("passed", within_tolerance)


def enforce_rules(df: DataFrame, rules: Sequence[Rule]) -> None:
    """Raise ``CheckFailedError`` if any row violates a rule."""
    counts = df.agg(array(*(count_if(rule.violated()) for rule in rules))).first()[0]
    error_messages = [
        f"{count} rows violate {rule.name}"
        for rule, count in zip(rules, counts, strict=True)
        if count
    ]
    if error_messages:
        raise CheckFailedError(", ".join(error_messages))


def enforce_rules_per_key(
    df: DataFrame, rules: Sequence[Rule], tolerance: Fraction = Fraction(0)
) -> None:
    """Raise ``PartitionFailureError`` for the keys whose error rate exceeds ``tolerance``.

    When raised inside a step, processing continues for the remaining keys.
    """
    failed_partitions = collect_bounded(
        validate_partitions(df, rules, tolerance).filter(~col("passed"))
    )
    if failed_partitions:
        raise PartitionFailureError(
            {
                row[KEY]: f"{row.bad_rows} of {row.row_count} rows are bad"
                for row in failed_partitions
            }
        )
