"""Parse and validate the CSV contents of delivered files."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_except,
    array_position,
    array_remove,
    col,
    get,
    lit,
    posexplode_outer,
    replace,
    size,
    split,
    substr,
    transform,
    when,
)


def _text() -> Column:
    body = col("body")
    return when(body.startswith("\N{BYTE ORDER MARK}"), substr(body, lit(2))).otherwise(
        body
    )


def _split_body_lines(files_df: DataFrame) -> DataFrame:
    lines = split(replace(_text(), lit("\r\n"), lit("\n")), "\n")
    return (
        files_df.withColumn("lines", lines)
        .drop("body")
        .withColumn("header", split(col("lines")[0], ","))
    )


def parse_csv_lines(files_df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Parse each unquoted CSV ``body`` into rows with ``line_no``, ``line``, ``line_kind`` and ``columns``.

    Each file is parsed using its own header, so columns may be in any order; missing columns and empty cells are null.
    ``line_kind`` is ``header`` for line 1 (present even in an empty file), ``record`` if the field count matches the
    header, and ``malformed`` otherwise. Blank lines are skipped, and ``columns`` are populated only for records.
    """
    passthrough_cols = [name for name in files_df.columns if name != "body"]
    indexed_df = _split_body_lines(files_df).select(
        *passthrough_cols,
        "lines",
        size("header").alias("width"),
        array(
            *(array_position("header", name).cast("int") - 1 for name in columns)
        ).alias("places"),
    )
    line_kind = when(col("index") == 0, "header").when(
        size("fields") == col("width"), "record"
    )
    # The array is never empty. Using ``outer`` stops Spark from adding a non-empty filter that would re-split each body.
    lines_df = (
        indexed_df.select(
            *passthrough_cols,
            "width",
            "places",
            posexplode_outer("lines").alias("index", "line"),
        )
        .filter((col("index") == 0) | (col("line") != ""))
        .withColumn("fields", split("line", ","))
        .withColumn("line_kind", line_kind.otherwise("malformed"))
    )
    cells = (get("fields", col("places")[i]) for i in range(len(columns)))
    values = (
        when(is_record() & (cell != ""), cell).alias(name)
        for name, cell in zip(columns, cells, strict=True)
    )
    return lines_df.select(
        *passthrough_cols,
        (col("index") + 1).alias("line_no"),
        "line",
        "line_kind",
        *values,
    )


def is_record() -> Column:
    """Return whether a row from ``parse_csv_lines`` is a data record."""
    return col("line_kind") == "record"


def check_headers(files_df: DataFrame, expected_columns: Sequence[str]) -> DataFrame:
    """Validate each header against ``expected_columns`` and count lines that do and don't match its field count."""
    expected_header = lit(list(expected_columns))
    non_blank_lines = F.filter("lines", lambda line, index: (index == 0) | (line != ""))
    bad_line_count = size(array_remove("widths", col("widths")[0]))
    status = (
        when(col("lines") == array(lit("")), "empty")
        .when(size("missing_columns") > 0, "missing_columns")
        .when(size("header") > len(expected_columns), "extra_columns")
        .when(col("header") != expected_header, "reordered")
        .otherwise("ok")
    )
    return (
        _split_body_lines(files_df)
        .withColumn(
            "widths", transform(non_blank_lines, lambda line: size(split(line, ",")))
        )
        .withColumn("missing_columns", array_except(expected_header, "header"))
        .select(
            "file_id",
            status.alias("status"),
            "missing_columns",
            (size("widths") - 1 - bad_line_count).cast("bigint").alias("good_lines"),
            bad_line_count.cast("bigint").alias("bad_lines"),
        )
    )
