"""A persistent inverted index of all terms, for a growing corpus that is searched repeatedly.

``search`` scans every text for each query block, whereas the index reads a text once, when its batch is added. Each
posting list of each segment is stored as a row, and files are sorted by term so Parquet can skip the lists that a small
query set does not need. A search groups the required lists by segment and ranks documents the same way as ``search``.

Posting lists store term frequencies rather than scores. Corpus statistics are aggregated at query time, so adding or
dropping a batch never rewrites another, and rankings always reflect the documents of all current batches.
"""

import uuid
from collections.abc import Iterator
from functools import partial
from itertools import count

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    any_value,
    col,
    collect_list,
    lit,
    octet_length,
    struct,
    transform,
    when,
)
from pyspark.sql.types import StructType

from keyloom.errors import SchemaError
from keyloom.functions.keys import has_key
from keyloom.layouts.folders import scan
from keyloom.llm.batches import map_partition_batches, iter_batch_slices
from keyloom.llm.columns import text_of
from keyloom.llm.postings import (
    PACKED_DTYPE,
    SEGMENT_SCHEMA,
    build_segments,
    extract_terms,
)
from keyloom.llm.search import LexicalSearch
from keyloom.sources.datasets import DocumentDataset
from keyloom.sources.lookups import create_lookup_table

# The empty term never occurs in a text, so it marks the header row holding a segment's document ids and lengths.
_HEADER_TERM = ""
_INDEX_SCHEMA = "segment bigint, term string, ids array<{id_type}>, lengths array<int>, documents binary, occurrences binary"
_TEXT_BYTES_PER_POSTING = 8
_MAX_PUSHDOWN_TERMS = 1000


def _group_batches(
    batches: Iterator[pa.RecordBatch], size: int
) -> Iterator[list[pa.RecordBatch]]:
    """Split document batches into small slices and yield them in groups of about ``size`` bytes."""
    group, remaining_bytes = [], size
    for docs in (
        batch[row_slice]
        for batch in batches
        for row_slice in iter_batch_slices(batch["text"])
    ):
        group.append(docs)
        if (remaining_bytes := remaining_bytes - docs.nbytes) <= 0:
            yield group
            group, remaining_bytes = [], size
    if group:
        yield group


def _build_index_rows(size: int, batches: Iterator[pa.RecordBatch]) -> Iterator[list]:
    segment_ids = count(TaskContext.get().partitionId() << 32)
    for group in _group_batches(batches, size * _TEXT_BYTES_PER_POSTING):
        vocabulary = pa.chunked_array(
            [extract_terms(docs["text"])[0].unique() for docs in group]
        ).unique()
        for ids, lengths, terms, sizes, *packed in build_segments(
            iter(group), vocabulary, size
        ):
            segment_id, num_terms = next(segment_ids), len(terms.values)
            yield [[segment_id], [_HEADER_TERM], ids, lengths, [None], [None]]
            offsets = pa.py_buffer(
                np.append(0, np.cumsum(sizes.values.to_numpy(), dtype=np.int64))
                * PACKED_DTYPE.itemsize
            )
            column_buffers = ([None, offsets, pa.py_buffer(data)] for [data] in packed)
            yield [
                np.full(num_terms, segment_id),
                vocabulary.take(terms.values),
                *(
                    pa.nulls(num_terms, header_column.type)
                    for header_column in (ids, lengths)
                ),
                *(
                    pa.Array.from_buffers(pa.large_binary(), num_terms, buffers)
                    for buffers in column_buffers
                ),
            ]


def _as_segments(batches: Iterator[pa.RecordBatch]) -> Iterator[list]:
    for segment in (
        batch[row : row + 1] for batch in batches for row in range(len(batch))
    ):
        *metadata, documents, occurrences = segment.columns
        yield [
            *metadata,
            *([b"".join(column[0].as_py())] for column in (documents, occurrences)),
        ]


class SearchIndex:
    """An inverted index at ``path``. Segments hold about ``segment_size`` postings, which does not affect results."""

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        segment_size: int = LexicalSearch.segment_size,
    ):
        self.spark = spark
        self.path = path.rstrip("/")
        self.segment_size = segment_size
        self._commits = DocumentDataset(spark, f"{self.path}/commits")

    def batches(self) -> list[str]:
        """Return the names of the searchable batches, oldest first."""
        return list(self._commits.load()["folders"]) if self._commits.exists() else []

    def add(
        self,
        docs: DataFrame,
        name: str,
        *,
        id_column: str = "doc_id",
        text_column: str = "text",
    ) -> None:
        """Index a batch of documents without a shuffle and commit it atomically. An existing ``name`` is skipped.

        As in ``search``, each row is a separate document, texts are not truncated, and null or empty texts are ignored.
        """
        texts = docs.select(
            col(id_column).alias("id"), text_of(text_column).alias("text")
        )
        id_type = texts.schema["id"].dataType.simpleString()
        version = self._commits.versions()
        manifest = (
            self._commits.load(version)
            if version
            else {"id_type": id_type, "folders": {}}
        )
        if id_type != manifest["id_type"]:
            raise SchemaError(
                f"the documents of {self.path} have ids of the type {manifest['id_type']}"
            )
        if name not in manifest["folders"]:
            rows = map_partition_batches(
                texts,
                partial(_build_index_rows, self.segment_size),
                _INDEX_SCHEMA.format(id_type=id_type),
            )
            folder = manifest["folders"][name] = uuid.uuid4().hex
            sorted_rows = rows.sortWithinPartitions("term").withColumn(
                "batch", lit(version)
            )
            sorted_rows.write.parquet(f"{self.path}/lists/{folder}")
            self._commits.save(manifest, after=version)

    def drop(self, name: str) -> None:
        """Exclude the batch ``name``, if it exists, from future rankings and statistics. Its files are not deleted."""
        version = self._commits.versions()
        manifest = self._commits.load(version)
        if manifest["folders"].pop(name, None):
            self._commits.save(manifest, after=version)

    def search(
        self,
        queries: DataFrame,
        method: LexicalSearch = LexicalSearch(),
        *,
        id_column: str = "doc_id",
        query_id_column: str = "item_id",
        query_column: str = "text",
    ) -> DataFrame:
        """Return the same rankings as the ``search`` function would for the documents of all batches."""
        query_texts = queries.select(query_id_column, text_of(query_column))
        return method.answer(
            partial(self._segments, self._commits.load()), query_texts, id_column
        )

    def _segments(self, manifest: dict, vocabulary: pa.Array) -> DataFrame:
        """Load segments, shuffling only the required postings. Grouping by segment avoids skew from frequent terms."""
        schema = StructType.fromDDL(
            _INDEX_SCHEMA.format(id_type=manifest["id_type"])
        ).add("batch", "integer")
        rows = scan(
            self.spark, f"{self.path}/lists", manifest["folders"].values(), schema
        )
        if len(terms := [_HEADER_TERM, *vocabulary.to_pylist()]) <= _MAX_PUSHDOWN_TERMS:
            rows = rows.filter(has_key(terms, "term"))
        matched = rows.join(
            create_lookup_table(
                self.spark, enumerate(terms, -1), "number int, term string"
            ),
            "term",
        )
        posting_list = when(
            col("term") != _HEADER_TERM, struct("number", "documents", "occurrences")
        )
        header_aggs = (any_value(name, True).alias(name) for name in ("ids", "lengths"))
        segments = matched.groupBy("batch", "segment").agg(
            *header_aggs, collect_list(posting_list).alias("lists")
        )
        sizes = transform(
            "lists",
            lambda x: (octet_length(x.documents) / PACKED_DTYPE.itemsize).cast("int"),
        )
        flattened = segments.select(
            "ids",
            "lengths",
            "lists.number",
            sizes.alias("sizes"),
            "lists.documents",
            "lists.occurrences",
        )
        return map_partition_batches(
            flattened, _as_segments, SEGMENT_SCHEMA.format(id_type=manifest["id_type"])
        )
