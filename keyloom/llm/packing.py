"""Pack documents into full training sequences with balanced compute cost.

Documents are split into chunks. Attention does not cross chunk boundaries, so a chunk's cost is its length plus a
quadratic attention term. Chunks are assigned greedily, longest first, to the lowest-cost sequence with enough space.

Each task packs its own partition in pools with a bounded token count. Pools larger than about a thousand sequences do
not improve the packing, so no shuffle is needed.
"""

import heapq
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import partial
from typing import NamedTuple

import pyarrow as pa
from pyspark import Broadcast, TaskContext
from pyspark.sql import DataFrame
from pyspark.sql.functions import array_join, col, collect_list, sort_array, struct

from keyloom.llm.batches import map_partition_batches, iter_batch_slices
from keyloom.llm.columns import text_of
from keyloom.llm.token_ids import Vocabulary

_SEQUENCES_PER_TASK = 1 << 32
_TOKENIZE_BATCH_BYTES = 8 << 20


class Placement(NamedTuple):
    """A chunk of ``length`` tokens, taken from ``start`` in ``document`` and placed at ``offset`` in ``sequence``."""

    document: int
    start: int
    length: int
    sequence: int
    offset: int


@dataclass(frozen=True)
class SequencePacker:
    """Packs documents into cost-balanced sequences of up to ``capacity`` tokens.

    A chunk of n tokens costs ``n + attention_weight * n * n``. For a transformer with hidden size d, the weight is
    about ``1 / (12 * d)``. A pool is flushed once it reaches ``pool_tokens`` tokens.
    """

    capacity: int = 4096
    attention_weight: float = 1 / (12 * 1024)
    pool_tokens: int = 1 << 22

    def __post_init__(self) -> None:
        if self.capacity < 1 or self.attention_weight < 0:
            raise ValueError(f"not usable settings: {self}")

    def cost(self, length: int) -> float:
        """Estimate a chunk's compute cost, relative to the cost of one token without attention."""
        return length + self.attention_weight * length * length

    def place(self, lengths: Sequence[int]) -> list[Placement]:
        """Assign documents of the given lengths to the minimum number of sequences, breaking ties by lowest index.

        Documents are split every ``capacity`` tokens. A chunk is split further only if it does not fit in any sequence.
        These overflow chunks, always among the shortest, are split last to fill the largest gaps.
        """
        chunks = [
            (document, start, min(self.capacity, length - start))
            for document, length in enumerate(lengths)
            for start in range(0, length, self.capacity)
        ]
        seq_lengths = [0] * -(-sum(lengths) // self.capacity)
        cost_heap = [(0.0, sequence) for sequence in range(len(seq_lengths))]
        length_heap = []
        placements, overflow_chunks = [], []
        for document, start, length in sorted(chunks, key=lambda chunk: -chunk[2]):
            # Requeue sequences that were too full for longer chunks but can fit this one.
            while length_heap and length_heap[0][0] + length <= self.capacity:
                heapq.heappush(cost_heap, heapq.heappop(length_heap)[1:])
            while cost_heap and seq_lengths[cost_heap[0][1]] + length > self.capacity:
                heapq.heappush(
                    length_heap,
                    (seq_lengths[cost_heap[0][1]], *heapq.heappop(cost_heap)),
                )
            if not cost_heap:
                overflow_chunks.append((document, start, length))
                continue
            cost, sequence = cost_heap[0]
            heapq.heapreplace(cost_heap, (cost + self.cost(length), sequence))
            placements.append(
                Placement(document, start, length, sequence, seq_lengths[sequence])
            )
            seq_lengths[sequence] += length
        return placements + list(self._fill_gaps(overflow_chunks, seq_lengths))

    def _fill_gaps(
        self, chunks: list[tuple[int, int, int]], seq_lengths: list[int]
    ) -> Iterator[Placement]:
        length_heap = sorted(
            (offset, sequence) for sequence, offset in enumerate(seq_lengths)
        )
        for document, start, length in chunks:
            end = start + length
            while start < end:
                offset, sequence = length_heap[0]
                split_length = min(end - start, self.capacity - offset)
                heapq.heapreplace(length_heap, (offset + split_length, sequence))
                yield Placement(document, start, split_length, sequence, offset)
                start += split_length


def _iter_token_pools(
    batches: Iterator[pa.RecordBatch], vocabulary: Vocabulary, pool_tokens: int
) -> Iterator[list[tuple]]:
    """Tokenize documents and yield pools of ``(doc_id, token_ids)``, flushing each once it reaches ``pool_tokens``."""
    pool, token_count = [], 0
    for batch in batches:
        for row_slice in iter_batch_slices(batch["text"], _TOKENIZE_BATCH_BYTES):
            for doc_id, token_ids in zip(
                batch["id"][row_slice].to_pylist(),
                vocabulary.ids(batch["text"][row_slice]),
                strict=True,
            ):
                if token_count >= pool_tokens:
                    yield pool
                    pool, token_count = [], 0
                pool.append((doc_id, token_ids))
                token_count += len(token_ids)
    if pool:
        yield pool


def _pack_task(
    batches: Iterator[pa.RecordBatch], vocabulary: Broadcast, packer: SequencePacker
) -> Iterator[list]:
    base_sequence_id = TaskContext.get().partitionId() * _SEQUENCES_PER_TASK
    for pool in _iter_token_pools(batches, vocabulary.value, packer.pool_tokens):
        lengths = [len(token_ids) for _, token_ids in pool]
        rows = []
        placements = sorted(
            packer.place(lengths),
            key=lambda placement: (placement.sequence, placement.offset),
        )
        for document, start, length, sequence, offset in placements:
            doc_id, token_ids = pool[document]
            token_bytes = token_ids[start : start + length].tobytes()
            rows.append(
                (
                    doc_id,
                    start,
                    length,
                    lengths[document],
                    base_sequence_id + sequence,
                    offset,
                    token_bytes,
                )
            )
        yield list(zip(*rows, strict=True))
        base_sequence_id += placements[-1].sequence + 1


def pack_documents(
    docs: DataFrame,
    vocabulary: Vocabulary,
    packer: SequencePacker = SequencePacker(),
    *,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Tokenize documents and pack them into sequences, returning one row per chunk.

    The output has the document id column, ``start``, ``length``, ``doc_tokens``, ``sequence_id``, ``offset`` and
    ``ids`` (token ids as bytes).

    Every token belongs to exactly one chunk, and chunks are contiguous within a sequence. Null or empty text produces
    only the end-of-text token. Duplicate rows and rows with a null id are packed normally. Sequence ids are unique but
    not consecutive. Rows are sorted within each partition first, so that task retries are deterministic.
    """
    texts = docs.select(col(id_column).alias("id"), text_of(text_column).alias("text"))
    output_schema = f"""
        id {texts.schema["id"].dataType.simpleString()}, start bigint, length bigint, doc_tokens bigint,
        sequence_id bigint, offset bigint, ids binary"""
    pack = partial(
        _pack_task,
        vocabulary=docs.sparkSession.sparkContext.broadcast(vocabulary),
        packer=packer,
    )
    return map_partition_batches(
        texts.sortWithinPartitions("id", "text"), pack, output_schema
    ).withColumnRenamed("id", id_column)


def assemble_sequences(chunks: DataFrame) -> DataFrame:
    """Concatenate chunks into one row per ``sequence_id``.

    ``ids`` holds the unpadded token ids as bytes, and ``offsets`` holds the chunk starts, where attention resets.
    """
    sorted_chunks = sort_array(collect_list(struct("offset", "ids")))
    concatenated_ids = array_join(sorted_chunks["ids"].cast("array<string>"), "").cast(
        "binary"
    )
    return chunks.groupBy("sequence_id").agg(
        concatenated_ids.alias("ids"), sorted_chunks["offset"].alias("offsets")
    )
