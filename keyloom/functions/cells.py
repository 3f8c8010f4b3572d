"""Parsers for string cells in exported data. Invalid values become null instead of failing the job."""

from pyspark.sql import Column
from pyspark.sql.functions import substring_index, translate, trim, when


def _full_match(text: Column, pattern: str) -> Column:
    # ``$`` would also match before a trailing newline.
    return text.rlike(rf"\A(?:{pattern})\z")


def parse_flag(cell: Column | str) -> Column:
    """Parse ``t`` or ``f`` as a boolean, ignoring case and surrounding spaces."""
    text = trim(cell)
    return when(text.isin("t", "T"), True).when(text.isin("f", "F"), False)


def parse_percentage(cell: Column | str) -> Column:
    """Parse an integer percentage from 0 to 100, such as ``93%``, as a fraction."""
    text = trim(cell)
    percent = substring_index(text, "%", 1).try_cast("int")
    return when(_full_match(text, "[0-9]{1,3}%") & (percent <= 100), percent / 100)


def parse_money(cell: Column | str) -> Column:
    """Parse an unsigned dollar amount, such as ``$6,093.50``, as an exact decimal."""
    amount = translate(cell, "$, ", "")
    return when(
        _full_match(amount, r"[0-9]{1,9}(\.[0-9]{1,2})?"),
        amount.try_cast("decimal(11,2)"),
    )


def parse_count(cell: Column) -> Column:
    """Parse one to nine digits, with no sign or whitespace, as an integer."""
    return when(_full_match(cell, "[0-9]{1,9}"), cell.try_cast("int"))
