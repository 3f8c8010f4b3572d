"""Read externally produced CSV files, resolving columns from each file's own header.

Files without multiline fields use Spark's reader, with one scan per distinct header, so a large file can be split
across tasks. Multiline files are not splittable, because record boundaries can only be found by parsing from the
start. Each is streamed through Arrow's parser by a single task, in bounded memory. Arrow accepts LF, CRLF and CR and,
unlike Spark, preserves line breaks inside fields. It also reads the few files that Spark would skip because of their
names.
"""

import codecs
import csv
import io
from collections import defaultdict
from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass
from functools import partial, reduce
from typing import Self

import pyarrow as pa
import pyarrow.csv
from pyspark.sql import DataFrame, Row
from pyspark.sql.functions import col, lit
from pyspark.sql.types import ArrayType, StringType, StructField, StructType

from keyloom.errors import DeclarationError
from keyloom.sources import named_files
from keyloom.sources.formats import CSV, FileFormat
from keyloom.sources.lookups import collect_bounded, create_small_table
from keyloom.sources.stores import StorageConfig

_BLOCK_BYTES = 1 << 20
_MAX_RECORD_BYTES = 1 << 30
_HEADER = StructField("header", ArrayType(StringType()))
# Spark reader options supported by both parsers, mapped to CsvReader fields.
_OPTION_NAMES = {
    "sep": "separator",
    "delimiter": "separator",
    "quote": "quote",
    "escape": "escape",
    "encoding": "encoding",
    "nullvalue": "null",
    "multiline": "spans_lines",
}


def check_load_options(options: Iterable[str]) -> None:
    """Reject Spark reader options that are not supported by both parsers."""
    if unsupported := [name for name in options if name.lower() not in _OPTION_NAMES]:
        raise DeclarationError(
            f"files with their own headers take the options {list(_OPTION_NAMES)}, not {unsupported}"
        )


class _CrlfSafeStream(io.RawIOBase):
    """A stream that never splits a CRLF across blocks, which would make Arrow drop the LF even inside a field."""

    def __init__(self, file: pa.NativeFile):
        self._file, self._held = file, b""

    def readable(self) -> bool:
        return True

    def read(self, size: int) -> bytes:
        block = self._held + self._file.read(size - len(self._held))
        self._held = b"\r" if len(block) > 1 and block.endswith(b"\r") else b""
        return block.removesuffix(self._held)


@dataclass(frozen=True)
class CsvReader:
    """A CSV reader for a given dialect and storage config. Empty fields are null, or empty strings if quoted."""

    store: StorageConfig = StorageConfig()
    file_format: FileFormat = CSV
    separator: str = ","
    quote: str = '"'
    escape: str = '"'
    encoding: str = "utf-8"
    null: str = ""
    spans_lines: bool = True

    @classmethod
    def of(cls, file_format: FileFormat, store: StorageConfig) -> Self:
        """Create a reader from a file format's read options."""
        read_options = file_format.read_options.items()
        options = {
            _OPTION_NAMES[name.lower()]: value
            for name, value in read_options
            if name.lower() in _OPTION_NAMES
        }
        return cls(
            store,
            file_format,
            **options
            | {"spans_lines": str(options.get("spans_lines")).lower() == "true"},
        )

    def header(self, path: str) -> list[str]:
        """Return the column names from a file's first record, or an empty list if the file is empty."""
        with io.TextIOWrapper(
            self._open(path), "utf-8-sig", "replace", newline=""
        ) as file:
            quoting = (
                {"quotechar": self.quote} if self.quote else {"quoting": csv.QUOTE_NONE}
            )
            return next(
                filter(None, csv.reader(file, delimiter=self.separator, **quoting)), []
            )

    def cells(
        self, path: str, columns: Sequence[str], block_bytes: int = _BLOCK_BYTES
    ) -> Iterator[pa.RecordBatch]:
        """Yield a file's ``columns`` as record batches of strings. Raise if a record has the wrong field count."""
        header, resume_offset = self.header(path), 1
        while header:
            try:
                records_read = 0
                for batch in self._records(path, header, columns, block_bytes):
                    yield batch[max(resume_offset - records_read, 0) :]
                    records_read += len(batch)
                    resume_offset = max(resume_offset, records_read)
                return
            except pa.ArrowInvalid as error:
                # A record must fit in a block. If not, retry with larger blocks and skip the records already yielded.
                if "straddl" not in str(error) or block_bytes >= _MAX_RECORD_BYTES:
                    raise ValueError(f"{path} is no valid CSV file: {error}") from None
                block_bytes = min(block_bytes * 4, _MAX_RECORD_BYTES)

    def read(self, files_df: DataFrame, schema: StructType | None) -> DataFrame:
        """Read the file at each ``path`` in ``files_df``, appending the other ``files_df`` columns except ``size``.

        Columns missing from a file are null, and columns not in ``schema`` are ignored. Without a schema, the union of
        all header columns is read as strings.
        """
        spark = files_df.sparkSession
        files_df = files_df.drop("size")
        metadata_cols = files_df.drop("path").columns
        files_by_header = defaultdict(list)
        if schema is None or not self.spans_lines:
            headers_df = files_df.mapInArrow(
                self._add_headers, StructType(list(files_df.schema)).add(_HEADER)
            )
            for *file, header in collect_bounded(headers_df):
                files_by_header[tuple(header)].append(Row(*files_df.columns)(*file))
        if schema is None:
            positions = sorted(
                (index, name)
                for header in files_by_header
                for index, name in enumerate(header)
            )
            schema = _string_schema(
                [
                    name
                    for name in dict.fromkeys(name for _, name in positions)
                    if name not in metadata_cols
                ]
            )

        scans = []
        if not self.spans_lines:
            for header, files in files_by_header.items():
                if header and (
                    spark_files := [
                        file for file in files if named_files.spark_can_open(file.path)
                    ]
                ):
                    scans.append(
                        self._split_by_spark(
                            create_small_table(
                                spark, spark_files, files_df.schema.toDDL()
                            ),
                            header,
                            schema,
                        )
                    )
            arrow_files = [
                file
                for files in files_by_header.values()
                for file in files
                if not named_files.spark_can_open(file.path)
            ]
            files_df = (
                create_small_table(spark, arrow_files, files_df.schema.toDDL())
                if arrow_files or not scans
                else None
            )
        if files_df is not None:
            scan_schema = StructType(
                [
                    *_string_schema(_positional_column_names(schema)),
                    *files_df.drop("path").schema,
                ]
            )
            scans.append(
                named_files.spread(files_df, "path").mapInArrow(
                    partial(self._stream, schema.names), scan_schema
                )
            )
        raw_df = reduce(DataFrame.union, scans)
        typed_cols = (
            raw_df[index].cast(field.dataType).alias(field.name)
            for index, field in enumerate(schema)
        )
        return raw_df.select(*typed_cols, *metadata_cols)

    def _open(self, path: str) -> pa.NativeFile:
        file_system, location = self.store.locate(path)
        encoding = codecs.lookup(self.encoding).name
        return pa.transcoding_input_stream(
            file_system.open_input_stream(location), encoding, "utf-8"
        )

    def _records(
        self, path: str, header: list[str], columns: Sequence[str], block_bytes: int
    ) -> Iterator[pa.RecordBatch]:
        positional_cols = _positional_column_names(header)
        selected_cols = [
            positional_cols[header.index(name)] if name in header else f"absent {name}"
            for name in columns
        ]
        options = (
            pyarrow.csv.ReadOptions(
                use_threads=False, block_size=block_bytes, column_names=positional_cols
            ),
            pyarrow.csv.ParseOptions(
                delimiter=self.separator,
                quote_char=self.quote or False,
                escape_char=self.escape not in ("", '"', self.quote) and self.escape,
                newlines_in_values=True,
            ),
            pyarrow.csv.ConvertOptions(
                column_types=dict.fromkeys(selected_cols, pa.string()),
                include_columns=selected_cols,
                include_missing_columns=True,
                null_values=["", self.null],
                strings_can_be_null=True,
                quoted_strings_can_be_null=False,
            ),
        )
        with self._open(path) as file:
            yield from pyarrow.csv.open_csv(_CrlfSafeStream(file), *options)

    def _add_headers(
        self, batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            headers = map(self.header, batch["path"].to_pylist())
            yield batch.append_column(
                "header", pa.array(headers, pa.list_(pa.string()))
            )

    def _stream(
        self, columns: Sequence[str], batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            metadata = batch.drop_columns("path")
            for file_index, path in enumerate(batch["path"].to_pylist()):
                for records in filter(len, self.cells(path, columns)):
                    metadata_arrays = (
                        pa.repeat(column[file_index], len(records))
                        for column in metadata.columns
                    )
                    yield pa.record_batch(
                        [*records.columns, *metadata_arrays],
                        [*_positional_column_names(columns), *metadata.column_names],
                    )

    def _split_by_spark(
        self, files_df: DataFrame, header: Sequence[str], schema: StructType
    ) -> DataFrame:
        positional_cols = _positional_column_names(header)
        reader = self.file_format.reader(
            files_df.sparkSession, _string_schema(positional_cols)
        ).option("enforceSchema", True)
        null_col = lit(None).cast("string")
        data_cols = (
            col(positional_cols[header.index(name)]) if name in header else null_col
            for name in schema.names
        )
        return named_files.scan_with_metadata(reader, files_df).select(
            *data_cols, *files_df.drop("path").columns
        )


def _positional_column_names(columns: Sequence) -> list[str]:
    return [f"cell{index}" for index in range(len(columns))]


def _string_schema(names: Sequence[str]) -> StructType:
    return StructType([StructField(name, StringType()) for name in names])
