"""Apply vectorized functions to a text column in size-bounded batches."""

from collections.abc import Callable, Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf
from pyspark.sql.pandas.types import to_arrow_schema, to_arrow_type
from pyspark.sql.types import DataType, StructType

from keyloom.shipping import ship_library

_BYTES_PER_ROW = 32


def iter_batch_slices(texts: pa.Array, size: int = 1 << 19) -> Iterator[slice]:
    """Split non-null texts into slices of about ``size`` bytes. An oversized text gets its own slice."""
    offsets = np.append(
        0,
        np.cumsum(pc.binary_length(texts).to_numpy() + _BYTES_PER_ROW, dtype=np.int64),
    )
    start = 0
    while start < len(texts):
        stop = max(
            int(np.searchsorted(offsets, offsets[start] + size, "right")) - 1, start + 1
        )
        yield slice(start, stop)
        start = stop


def concat_text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes of non-null texts, and their start offsets followed by the final end offset."""
    texts = texts.cast(pa.large_binary())
    _, offset_buffer, data_buffer = texts.buffers()
    offsets = np.frombuffer(offset_buffer, np.int64)[
        texts.offset : texts.offset + len(texts) + 1
    ]
    return (
        np.frombuffer(data_buffer or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def map_text_batches(
    spark: SparkSession,
    texts: Column,
    func: Callable[[list], Sequence],
    return_type: str,
) -> Column:
    """Apply ``func`` to batches of ``texts``. It takes a list and returns one ``return_type`` (DDL) value per text."""
    ship_library(spark)
    arrow_type = to_arrow_type(DataType.fromDDL(return_type))

    @arrow_udf(return_type)
    def apply_in_batches(values: pa.Array) -> pa.Array:
        results = [
            pa.array(func(values[part].to_pylist()), arrow_type)
            for part in iter_batch_slices(values)
        ]
        return pa.chunked_array(results, arrow_type).combine_chunks()

    # Marked nondeterministic only to stop the optimizer from re-evaluating the UDF in a filter on its result.
    return apply_in_batches.asNondeterministic()(texts)


def map_partition_batches(
    df: DataFrame,
    func: Callable[[Iterator[pa.RecordBatch]], Iterator[Sequence]],
    schema: str,
) -> DataFrame:
    """Apply ``func`` to each partition's Arrow batches. It must yield lists of columns matching the DDL ``schema``."""
    ship_library(df.sparkSession)
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for columns in func(batches):
            yield pa.RecordBatch.from_arrays(list(columns), schema=arrow_schema)

    return df.mapInArrow(process_partition, schema)
