"""Shared assertions and test data builders."""

import contextlib
import itertools
import math
import uuid
from collections.abc import Callable, Iterator
from pathlib import Path

import duckdb
import pyarrow as pa
import pytest
from pyspark.sql import DataFrame, DataFrameWriter, SparkSession

from keyloom import KEY
from keyloom.sources import storage
from keyloom.sources.lookups import create_small_table
from keyloom.sources.tables import SCHEMAS


def connect(data_dir: str) -> duckdb.DuckDBPyConnection:
    """Open an in-process DuckDB connection with a view for each input table."""
    connection = duckdb.connect()
    for name in SCHEMAS:
        connection.read_parquet(f"{data_dir}/{name}.parquet").create_view(name)
    return connection


def _sorted_rows(table: pa.Table) -> list[tuple]:
    rows = zip(*(column.to_pylist() for column in table.columns), strict=True)
    return sorted(
        rows,
        key=lambda row: [repr(cell) for cell in row if not isinstance(cell, float)],
    )


def _cells_equal(actual, expected) -> bool:
    if isinstance(actual, float) and isinstance(expected, float):
        return math.isclose(actual, expected, rel_tol=1e-9, abs_tol=1e-7)
    return actual == expected and type(actual) is type(expected)


def assert_same_rows(actual: pa.Table, expected: pa.Table) -> None:
    """Assert that both tables have the same columns and rows, ignoring row order and small floating-point errors."""
    assert actual.column_names == expected.column_names
    assert (
        actual.num_rows == expected.num_rows
    ), f"{actual.num_rows} rows instead of {expected.num_rows}"
    for actual_row, expected_row in zip(
        _sorted_rows(actual), _sorted_rows(expected), strict=True
    ):
        assert all(
            map(_cells_equal, actual_row, expected_row)
        ), f"{actual_row} instead of {expected_row}"


def collect_rows(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect a small DataFrame, or the given columns of it, as tuples sorted with nulls last."""
    rows = map(tuple, (df.select(*columns) if columns else df).collect())
    return sorted(
        rows,
        key=lambda row: [(cell is None, 0 if cell is None else cell) for cell in row],
    )


def get_data_file_mtimes(directory: str | Path) -> dict[str, int]:
    """Return the modification time of each data file under a directory, keyed by path."""
    return {
        str(path): path.stat().st_mtime_ns for path in Path(directory).rglob("part-*")
    }


def get_final_plan(df: DataFrame) -> str:
    """Execute the DataFrame and return its final physical plan."""
    df.collect()
    return (
        df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .split("== Initial Plan ==")[0]
    )


def get_shuffle_row_counts(df: DataFrame, column: str) -> list[int]:
    """Execute the DataFrame and return the row count of each shuffle that includes ``column``."""

    def walk_plan(node) -> Iterator[int]:
        if node.nodeName() == "Exchange" and column in node.schema().catalogString():
            yield node.metrics().apply("shuffleRecordsWritten").value()
        if node.nodeName().endswith("QueryStage"):
            yield from walk_plan(node.plan())
        for i in range(node.children().size()):
            yield from walk_plan(node.children().apply(i))

    df.collect()
    return list(walk_plan(df._jdf.queryExecution().executedPlan().executedPlan()))


@contextlib.contextmanager
def writes_of(column: str) -> Iterator[list[DataFrame]]:
    """Capture the DataFrames containing ``column`` that are written within the block."""
    written_dfs = []
    original_init = DataFrameWriter.__init__

    def recording_init(writer: DataFrameWriter, df: DataFrame) -> None:
        if column in df.columns:
            written_dfs.append(df)
        original_init(writer, df)

    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(DataFrameWriter, "__init__", recording_init)
        yield written_dfs


@contextlib.contextmanager
def jobs_of(spark: SparkSession) -> Iterator[list[int]]:
    """Capture the IDs of the Spark jobs run within the block. The list is populated only after the block exits."""
    sc = spark.sparkContext
    job_group = uuid.uuid4().hex
    job_ids = []
    sc.setLocalProperty("spark.jobGroup.id", job_group)
    try:
        yield job_ids
    finally:
        sc.setLocalProperty("spark.jobGroup.id", None)
    sc._jsc.sc().listenerBus().waitUntilEmpty()
    job_ids += sc.statusTracker().getJobIdsForGroup(job_group)


def create_keyed_df(
    spark: SparkSession, *rows: tuple[str | None, int | None]
) -> DataFrame:
    """Create a DataFrame from (key, value) rows."""
    return create_small_table(spark, rows, f"{KEY} string, value int")


class SimulatedCrash(Exception):
    """A failure injected by a test."""


def crash_before_each_write(action: Callable[[], object]) -> Iterator[int]:
    """Rerun ``action`` until it completes, injecting a crash before its first write, then its second, and so on.

    Both Spark writes and commit renames count as writes. Yields the index of the blocked write after each crash.
    """
    patch_targets = [
        (DataFrameWriter, name) for name in ("save", "parquet", "saveAsTable")
    ] + [(storage, "move")]

    def inject_crash(write: Callable, write_permits: Iterator[bool]) -> Callable:
        def write_or_crash(*args, **kwargs):
            if not next(write_permits, False):
                raise SimulatedCrash
            return write(*args, **kwargs)

        return write_or_crash

    for write_index in itertools.count():
        with pytest.MonkeyPatch.context() as patch, contextlib.suppress(SimulatedCrash):
            write_permits = itertools.repeat(True, write_index)
            for target, name in patch_targets:
                patch.setattr(
                    target, name, inject_crash(getattr(target, name), write_permits)
                )
            action()
            assert write_index, "the action wrote nothing"
            return
        yield write_index
