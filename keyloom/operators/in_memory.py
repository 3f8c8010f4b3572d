"""Run pandas transformations on every partition in a single scan, regardless of the number of keys.

Each step maps a keyed DataFrame to a keyed DataFrame, so it can be used directly in a flow. The wrapped function
receives rows for one key at a time, without the key column. Integers and booleans use pandas nullable dtypes, so nulls
never coerce IDs to floats. Nested columns use Arrow dtypes, which provide the ``.struct`` and ``.list`` accessors.
"""

import pickle
from abc import ABC, abstractmethod
from collections.abc import Callable, Iterable, Iterator, Sequence
from dataclasses import KW_ONLY, dataclass, field
from functools import partial, reduce
from itertools import groupby, pairwise
from math import ceil
from operator import itemgetter
from typing import Any

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import Broadcast, cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    explode,
    isnull,
    lit,
    octet_length,
    pmod,
    sequence,
    spark_partition_id,
    xxhash64,
    zeroifnull,
)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from keyloom.errors import SchemaError, TooLargeError
from keyloom.functions.keys import KEY, UPSTREAM_KEY
from keyloom.functions.measures import total
from keyloom.operators.joins import find_hot_keys
from keyloom.shipping import ship_library
from keyloom.sources.lookups import MAX_BROADCAST_BYTES, create_lookup_table
from keyloom.sources.scratch import ScratchFolder

Batches = Iterator[pa.RecordBatch]
# Tuples of (partition key, chunk, pickled aggregation state for that key).
_PairedPieces = Iterator[tuple[str | None, pd.DataFrame, bytes]]

_GROUP, _STATE = "_group", "_state"
_STATE_SCHEMA = f"{KEY} string, state binary"
_REDUCERS_PER_KEY = 256
_MAX_BUFFERED_STATES = 1024
_BYTES_PER_STATE = 128
_BUCKETS_PER_TASK = 4


def _pandas_type(arrow_type: pa.DataType) -> Any:
    if pa.types.is_integer(arrow_type):
        return pd.api.types.pandas_dtype(f"Int{arrow_type.bit_width}")
    if pa.types.is_boolean(arrow_type):
        return pd.BooleanDtype()
    return pd.ArrowDtype(arrow_type) if pa.types.is_nested(arrow_type) else None


def _split_by_key(table: pa.Table) -> Iterator[tuple[str | None, pd.DataFrame]]:
    keys = table[KEY].combine_chunks().dictionary_encode(null_encoding="encode")
    key_indices = keys.indices.to_numpy()
    sorted_table = table.drop_columns(KEY).take(np.argsort(key_indices, kind="stable"))
    bounds = pairwise(np.append(0, np.cumsum(np.bincount(key_indices))))
    for key, (start, end) in zip(keys.dictionary.to_pylist(), bounds, strict=True):
        yield key, sorted_table[start:end].to_pandas(
            types_mapper=_pandas_type, use_threads=False
        )


def _to_keyed_batches(
    results: Iterable[tuple[str | None, pd.DataFrame]], schema: pa.Schema
) -> Batches:
    for key, pdf in results:
        if not len(pdf):
            continue
        if missing := [name for name in schema.names if name not in pdf.columns]:
            raise SchemaError(f"the step has returned no {missing} for the key {key!r}")
        table = pa.Table.from_pandas(pdf, schema, preserve_index=False, nthreads=1)
        yield from table.append_column(
            KEY, pa.repeat(pa.scalar(key, pa.string()), len(table))
        ).to_batches()


def _serialise_states(states: Iterable[tuple[str | None, Any]]) -> Batches:
    for key, state in states:
        yield pa.record_batch(
            {KEY: pa.array([key], pa.string()), "state": [cloudpickle.dumps(state)]}
        )


@dataclass(frozen=True)
class InMemoryStep(ABC):
    """Base class for steps that process each partition in chunks of about ``piece_bytes``.

    ``reads`` selects the input columns and defaults to all of them. By default, chunk boundaries are arbitrary and no
    shuffle is needed. Rows with equal values in the ``together`` columns are placed in the same chunk, so
    ``together=[]`` loads the whole partition at once. If this makes a chunk exceed ``most_bytes``, the step raises
    ``TooLargeError`` rather than running the executor out of memory.
    """

    _: KW_ONLY
    reads: Sequence[str] | None = None
    together: Sequence[str] | None = None
    piece_bytes: int = 32 << 20
    most_bytes: int = 512 << 20

    @abstractmethod
    def __call__(self, rows: DataFrame) -> DataFrame:
        """Run the step for every key in ``rows`` and return the results with their partition keys."""

    def _chosen(self, rows: DataFrame) -> DataFrame:
        ship_library(rows.sparkSession)
        rows = (
            rows.drop(UPSTREAM_KEY)
            if self.reads is None
            else rows.select(KEY, *self.reads)
        )
        return (
            rows
            if self.together is None
            else rows.withColumn(_GROUP, xxhash64(KEY, *self.together))
        )

    def _arranged(self, rows: DataFrame) -> DataFrame:
        rows = self._chosen(rows)
        return (
            rows
            if self.together is None
            else rows.repartition(_GROUP).sortWithinPartitions(KEY, _GROUP)
        )

    def _frames(self, batches: Batches) -> Iterator[tuple[str | None, pd.DataFrame]]:
        for chunk in self._pieces(batch for batch in batches if len(batch)):
            yield from _split_by_key(
                pa.Table.from_batches(chunk).drop_columns(
                    [] if self.together is None else _GROUP
                )
            )

    def _pieces(self, batches: Batches) -> Iterator[list[pa.RecordBatch]]:
        buffer, size = [], 0
        for batch in batches:
            if size >= self.piece_bytes and (
                split_index := self._continuing(buffer[-1], batch)
            ) < len(batch):
                yield [*buffer, batch[:split_index]]
                buffer, size, batch = [], 0, batch[split_index:]
            buffer.append(batch)
            if (
                size := size + batch.nbytes
            ) > self.most_bytes and self.together is not None:
                raise TooLargeError(
                    f"over {self.most_bytes} bytes of the key {batch[KEY][0]} belong in one piece"
                )
        if buffer:
            yield buffer

    def _continuing(self, prev: pa.RecordBatch, batch: pa.RecordBatch) -> int:
        """Count the rows in ``batch`` that belong to the previous batch's last group."""
        return (
            0
            if self.together is None
            else np.count_nonzero(batch[_GROUP].to_numpy() == prev[_GROUP][-1].as_py())
        )


@dataclass(frozen=True)
class PiecewiseStep(InMemoryStep):
    """Apply a pandas-to-pandas ``function`` to each chunk. ``columns`` is the output schema as a DDL string."""

    function: Callable[[pd.DataFrame], pd.DataFrame]
    columns: str

    def __call__(self, rows: DataFrame) -> DataFrame:
        """Transform each chunk and return the results with their partition keys."""
        schema = StructType.fromDDL(self.columns)
        compute = partial(self._compute, schema=to_arrow_schema(schema))
        return self._arranged(rows).mapInArrow(compute, schema.add(KEY, "string"))

    def _compute(self, batches: Batches, schema: pa.Schema) -> Batches:
        return _to_keyed_batches(
            ((key, self.function(pdf)) for key, pdf in self._frames(batches)), schema
        )


@dataclass(frozen=True)
class _SummarisingStep(InMemoryStep):
    """Pre-aggregate in each task, then merge in two stages so a key spanning many tasks cannot overload a reducer."""

    summarise: Callable[[pd.DataFrame], Any]
    merge: Callable[[Any, Any], Any]

    def _combined(
        self,
        rows: DataFrame,
        emit: Callable[[Iterator], Batches],
        schema: StructType | str,
    ) -> DataFrame:
        """Aggregate to one state per key and convert the (key, state) pairs to output batches with ``emit``."""
        states = self._arranged(rows).mapInArrow(
            lambda batches: _serialise_states(self._summaries(batches)), _STATE_SCHEMA
        )
        salted = states.withColumn(
            "merger", spark_partition_id() % _REDUCERS_PER_KEY
        ).repartition(KEY, "merger")
        merged = salted.sortWithinPartitions(KEY).mapInArrow(
            lambda batches: _serialise_states(self._merged(batches)), _STATE_SCHEMA
        )
        by_key = merged.repartition(KEY).sortWithinPartitions(KEY)
        return by_key.mapInArrow(lambda batches: emit(self._merged(batches)), schema)

    def _summaries(self, batches: Batches) -> Iterator[tuple[str | None, Any]]:
        states = {}
        for key, pdf in self._frames(batches):
            state = self.summarise(pdf)
            states[key] = self.merge(states[key], state) if key in states else state
            if len(states) > _MAX_BUFFERED_STATES:
                yield from states.items()
                states = {}
        yield from states.items()

    def _merged(self, batches: Batches) -> Iterator[tuple[str | None, Any]]:
        for key, rows in groupby(
            (row for batch in batches for row in batch.to_pylist()), itemgetter(KEY)
        ):
            yield key, reduce(self.merge, (pickle.loads(row["state"]) for row in rows))


@dataclass(frozen=True)
class CombiningStep(_SummarisingStep):
    """Aggregate each partition by merging partial results, without loading the whole partition into memory.

    ``summarise`` reduces a chunk to any picklable state. ``merge`` combines two states and must be order-independent.
    ``finish`` converts the final state to a pandas DataFrame with the DDL schema ``columns``. Only states are shuffled.
    """

    finish: Callable[[Any], pd.DataFrame]
    columns: str

    def __call__(self, rows: DataFrame) -> DataFrame:
        """Return the final aggregate for each key that has rows."""
        schema = StructType.fromDDL(self.columns)
        arrow_schema = to_arrow_schema(schema)

        def finalise_states(states: Iterator[tuple[str | None, Any]]) -> Batches:
            return _to_keyed_batches(
                ((key, self.finish(state)) for key, state in states), arrow_schema
            )

        return self._combined(rows, finalise_states, schema.add(KEY, "string"))


@dataclass(frozen=True)
class FittedStep(_SummarisingStep):
    """A fit/transform step for row results that depend on the whole partition, such as ranking, scaling or imputation.

    The first pass fits a state per key using ``summarise`` and ``merge``, as in ``CombiningStep``. The second calls
    ``apply`` with each chunk and a fresh copy of its key's state to produce a pandas DataFrame with the DDL schema
    ``columns``. The input rows must be identical in both passes.

    The states are broadcast if their total size is at most ``broadcast_bytes``. Otherwise, rows and states are both
    shuffled, hot keys are salted across tasks, and each task holds one state at a time. The result is the same.
    """

    apply: Callable[[pd.DataFrame, Any], pd.DataFrame]
    columns: str
    broadcast_bytes: int = field(default=MAX_BROADCAST_BYTES, kw_only=True)

    def __call__(self, rows: DataFrame) -> DataFrame:
        """Transform each chunk and return the results with their partition keys. The fit pass runs eagerly."""
        state_bytes = total(
            octet_length("state") + zeroifnull(octet_length(KEY)) + _BYTES_PER_STATE
        )
        scratch = ScratchFolder(rows.sparkSession, "summaries")
        states, metrics = scratch.keep(
            self._combined(rows, _serialise_states, _STATE_SCHEMA), size=state_bytes
        )
        if metrics["size"] <= self.broadcast_bytes:
            broadcast_states = rows.sparkSession.sparkContext.broadcast(
                dict(states.collect())
            )
            prepared, attach_states = self._arranged(rows), partial(
                self._paired_by_lookup, broadcast_states
            )
        else:
            prepared, attach_states = (
                self._behind_states(rows, states),
                self._paired_by_order,
            )
        schema = StructType.fromDDL(self.columns)
        arrow_schema = to_arrow_schema(schema)

        def transform_batches(batches: Batches) -> Batches:
            results = (
                (key, self.apply(pdf, pickle.loads(state)))
                for key, pdf, state in attach_states(batches)
            )
            return _to_keyed_batches(results, arrow_schema)

        return prepared.mapInArrow(transform_batches, schema.add(KEY, "string"))

    def _behind_states(self, rows: DataFrame, states: DataFrame) -> DataFrame:
        """Salt each key into buckets in proportion to its row count, sorting a copy of its state before the rows."""
        spark = rows.sparkSession
        total_buckets = (
            int(spark.conf.get("spark.sql.shuffle.partitions")) * _BUCKETS_PER_TASK
        )
        bucket_counts = (
            (key, ceil(fraction * total_buckets))
            for key, fraction in find_hot_keys(rows, KEY).items()
        )
        hot_keys = create_lookup_table(spark, bucket_counts, "_hot string, _lanes int")
        num_buckets = coalesce("_lanes", lit(1))

        def assign_buckets(df: DataFrame, bucket: Column) -> DataFrame:
            joined = df.join(hot_keys, col(KEY).eqNullSafe(col("_hot")), "left")
            return joined.withColumn("_lane", bucket).drop(*hot_keys.columns)

        group_cols = [] if self.together is None else [_GROUP]
        salted = assign_buckets(
            self._chosen(rows),
            pmod(col(_GROUP) if group_cols else spark_partition_id(), num_buckets),
        )
        replicated_states = assign_buckets(
            states.toDF(KEY, _STATE), explode(sequence(lit(0), num_buckets - 1))
        )
        combined = salted.unionByName(
            replicated_states, allowMissingColumns=True
        ).repartition(KEY, "_lane")
        return combined.sortWithinPartitions(KEY, isnull(_STATE), *group_cols).drop(
            "_lane"
        )

    def _paired_by_lookup(
        self, broadcast_states: Broadcast, batches: Batches
    ) -> _PairedPieces:
        return (
            (key, pdf, broadcast_states.value[key])
            for key, pdf in self._frames(batches)
        )

    def _paired_by_order(self, batches: Batches) -> _PairedPieces:
        for state, group in groupby(_split_at_state_rows(batches), itemgetter(0)):
            yield from (
                (key, pdf, state)
                for key, pdf in self._frames(batch for _, batch in group)
            )


def _split_at_state_rows(batches: Batches) -> Iterator[tuple[bytes, pa.RecordBatch]]:
    """Split batches at state rows, yielding each slice of data rows with the most recent preceding state."""
    state = b""
    for batch in batches:
        for state_index, end in pairwise(
            [-1, *np.flatnonzero(batch[_STATE].is_valid()).tolist(), len(batch)]
        ):
            if state_index >= 0:
                state = batch[_STATE][state_index].as_py()
            yield state, batch[state_index + 1 : end].drop_columns(_STATE)
