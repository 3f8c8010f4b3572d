"""File formats with read and write options for lossless round trips."""

import uuid
from collections.abc import Mapping
from dataclasses import dataclass, field, replace

from pyspark.sql import DataFrame, DataFrameReader, DataFrameWriter, SparkSession
from pyspark.sql.functions import coalesce, raise_error
from pyspark.sql.types import StructType


@dataclass(frozen=True)
class FileFormat:
    """A Spark data source and its read and write options, which may contain credentials."""

    name: str
    read_options: Mapping[str, object] = field(default_factory=dict, repr=False)
    write_options: Mapping[str, object] = field(default_factory=dict, repr=False)

    def reader(self, spark: SparkSession, schema: StructType | None) -> DataFrameReader:
        """Return a reader for this format. If ``schema`` is ``None``, it is inferred from the files."""
        reader = spark.read.format(self.name).options(**self.read_options)
        return reader if schema is None else reader.schema(schema)

    def writer(self, rows: DataFrame) -> DataFrameWriter:
        """Return a writer for ``rows`` in this format."""
        return rows.write.format(self.name).options(**self.write_options)


class _CsvFormat(FileFormat):
    def writer(self, rows: DataFrame) -> DataFrameWriter:
        if len(rows.columns) == 1:
            # A null in a single-column table would become a blank line, which Spark silently drops.
            null_error = raise_error(
                "a CSV table with a single column cannot hold a null"
            )
            rows = rows.select(coalesce(rows[0], null_error).alias(rows.columns[0]))
        return super().writer(rows)


_CSV_DIALECT = {
    "header": True,
    "escape": '"',
    "charToEscapeQuoteEscaping": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}

PARQUET = FileFormat("parquet")

# For tables stored in multiple copies. Zstandard produces smaller files than Spark's default, Snappy.
ZSTD_PARQUET = replace(PARQUET, write_options={"compression": "zstd"})

# Standard CSV with doubled quotes. Null is an empty field, and an empty string is "". The reader can only distinguish
# them if nullValue is a sentinel that never occurs in the data. Fields may span lines, so files are not splittable.
CSV = _CsvFormat(
    "csv",
    read_options={
        **_CSV_DIALECT,
        "nullValue": uuid.uuid4().hex,
        "multiLine": True,
        "enforceSchema": False,
        "mode": "FAILFAST",
    },
    write_options={
        **_CSV_DIALECT,
        "lineSep": "\n",
        "timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS",
        "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
        "maxRecordsPerFile": 1_000_000,
    },
)

# For files without multiline fields. Lets Spark split a large file across tasks.
SPLITTABLE_CSV = replace(CSV, read_options={**CSV.read_options, "multiLine": False})
