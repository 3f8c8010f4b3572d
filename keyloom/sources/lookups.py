"""Conversions between driver-side Python values and DataFrames, with size limits on broadcasts and collects."""

from collections.abc import Iterable, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql.functions import broadcast
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from keyloom.errors import DeclarationError
from keyloom.functions.keys import KEY

MAX_BROADCAST_BYTES = 16 * 1024 * 1024
MAX_DECLARED_ROWS = 1_000_000


def _create_dataframe_with_size(
    spark: SparkSession, rows: Iterable[Sequence], columns: str
) -> tuple[DataFrame, int]:
    # Converting via Arrow gives Spark a table of known size and avoids starting Python workers.
    schema = StructType.fromDDL(columns)
    records = [dict(zip(schema.names, row, strict=True)) for row in rows]
    arrow_table = pa.Table.from_pylist(records, to_arrow_schema(schema))
    return spark.createDataFrame(arrow_table, schema), arrow_table.nbytes


def create_small_table(
    spark: SparkSession, rows: Iterable[Sequence], columns: str
) -> DataFrame:
    """Create a DataFrame from declared values, such as keys or mappings, using the DDL schema ``columns``."""
    return _create_dataframe_with_size(spark, rows, columns)[0]


def create_lookup_table(
    spark: SparkSession, rows: Iterable[Sequence], columns: str
) -> DataFrame:
    """Create a lookup DataFrame for joins, with a broadcast hint if it fits within ``MAX_BROADCAST_BYTES``."""
    lookup_df, size_bytes = _create_dataframe_with_size(spark, rows, columns)
    return broadcast(lookup_df) if size_bytes <= MAX_BROADCAST_BYTES else lookup_df


def create_key_table(spark: SparkSession, keys: Iterable[str]) -> DataFrame:
    """Create a DataFrame with one row per key."""
    return create_small_table(spark, ((key,) for key in keys), f"{KEY} string")


def collect_bounded(rows: DataFrame) -> list[Row]:
    """Collect rows to the driver, raising ``DeclarationError`` if there are more than ``MAX_DECLARED_ROWS``.

    Intended for results whose row count depends on configuration rather than data volume.
    """
    collected_rows = rows.limit(MAX_DECLARED_ROWS + 1).collect()
    if len(collected_rows) > MAX_DECLARED_ROWS:
        raise DeclarationError(
            f"more than {MAX_DECLARED_ROWS} rows of {rows.columns} are too many for configuration"
        )
    return collected_rows


def snapshot(summary_df: DataFrame) -> DataFrame:
    """Materialize a per-key summary on the driver so that later changes to its source files do not affect it."""
    return create_small_table(
        summary_df.sparkSession, collect_bounded(summary_df), summary_df.schema.toDDL()
    )
