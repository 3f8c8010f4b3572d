"""Expressions that derive, filter and normalize partition keys."""

import string
from collections.abc import Collection, Iterable

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_max,
    array_min,
    btrim,
    coalesce,
    col,
    concat,
    date_add,
    date_format,
    expr,
    left,
    length,
    lit,
    nullif,
    regexp_replace,
    substr,
    substring_index,
    to_date,
    translate,
    trim,
    when,
)

KEY = "partition_key"
UPSTREAM_KEY = "upstream_key"

# Characters that are not allowed in a sanitized key.
UNSAFE_CHARACTERS = "[^A-Za-z0-9_]"


def has_key(keys: Iterable[str], column: str = KEY) -> Column:
    """Return whether a row's key is in ``keys``, or null for a null key. Supports predicate pushdown."""
    # ``isin`` makes several JVM calls per key. Hex literals avoid having to escape the keys in SQL.
    literals = ", ".join(f"string(X'{key.encode().hex()}')" for key in keys)
    return expr(f"{column} IN ({literals})") if literals else lit(False)


def lacks_key(keys: Iterable[str]) -> Column:
    """Return whether a row's key is null or not in ``keys``."""
    return col(KEY).isNull() | ~has_key(keys)


def day_key(time: Column | str) -> Column:
    """Format a timestamp as a ``yyyy-MM-dd`` day key."""
    return to_date(time).cast("string")


def month_key(time: Column | str) -> Column:
    """Format a timestamp as a ``yyyy-MM`` month key."""
    return date_format(to_date(time), "yyyy-MM")


def within_days(time: str, day_keys: Collection[str]) -> Column:
    """Return whether a timestamp falls between the earliest and latest of ``day_keys``, inclusive.

    Unlike a filter on a derived key, this predicate can be pushed down, letting Parquet skip data outside the range.
    """
    days = lit(list(day_keys)).cast("array<string>").try_cast("array<date>")
    start = array_min(days).cast("timestamp_ntz")
    end = date_add(array_max(days), 1).cast("timestamp_ntz")
    return (col(time) >= start) & (col(time) < end)


def safe_key(key: Column | str) -> Column:
    """Sanitize a key into an identifier, or null if the result is empty. Different keys may collide."""
    return nullif(btrim(regexp_replace(key, UNSAFE_CHARACTERS, "_"), lit("_")), lit(""))


def loose_key(key: Column | str) -> Column:
    """Trim a key and lowercase its ASCII letters, so keys that differ only in padding or case match."""
    return translate(trim(key), string.ascii_uppercase, string.ascii_lowercase)


def is_under_folder(path: Column, folder: Column) -> Column:
    """Return whether ``path`` is under ``folder`` at any depth, or false if ``folder`` is null."""
    return coalesce(path.startswith(concat(folder, lit("/"))), lit(False))


def extract_key_from_path(path: Column, folder: Column, suffix: Column) -> Column:
    """Extract a file's key: its path relative to ``folder`` (or its name if outside), with ``suffix`` removed once."""
    name = when(
        is_under_folder(path, folder), substr(path, length(folder) + 2)
    ).otherwise(substring_index(path, "/", -1))
    return when(
        name.endswith(suffix), left(name, length(name) - length(suffix))
    ).otherwise(name)
