"""Validate conversation turns and repair each conversation with a minimum-cost edit sequence.

Rows in a conversation are ordered by turn (nulls first), then by role and text. Each row gets the first fault that
applies: *blank* if its text is only ASCII whitespace, *duplicate* if an earlier row has the same role and text, and
*truncated* if its text does not end in ``.``, ``!`` or ``?``. Blank and duplicate rows are deleted.

Rows are shuffled once, and a task holds one conversation in memory at a time. Oversized conversations are split into
chunks, identified by ``stretch``. Any task can compute a chunk's minimum cost between each pair of states. These small
summaries determine each chunk's entry and exit states, after which the chunks are repaired independently.
"""

import hashlib
from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass
from itertools import groupby, pairwise
from math import ceil
from operator import attrgetter, itemgetter
from typing import Any, NamedTuple

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    coalesce,
    col,
    concat_ws,
    lit,
    monotonically_increasing_id,
    octet_length,
    posexplode,
    sha2,
    spark_partition_id,
    transform,
    unhex,
    zeroifnull,
)

from keyloom.llm.batches import map_partition_batches
from keyloom.llm.columns import text_of
from keyloom.llm.trails import Transition
from keyloom.llm.turn_edits import (
    BLANK,
    DUPLICATE,
    FAULTS,
    START,
    TRUNCATED,
    EditCosts,
    TurnShape,
    apply_audit,
)
from keyloom.operators.joins import skew_aware_join
from keyloom.sources.scratch import ScratchFolder, materialize

COUNT_COLUMNS = ["gaps", *FAULTS, "illegal", "cost"]

_WHITE_SPACE = " \t\n\v\f\r"
_VALID_ROLE_TRANSITIONS = {("s", "u"), ("u", "a"), ("a", "u")}
_INT64_MAX = 2**63 - 1
_BYTES_PER_ROW = 256
_CHUNKS_PER_TASK = 16
_ROWS_PER_BATCH = 1024
_COUNTS_SCHEMA = ", ".join(f"{name} bigint" for name in COUNT_COLUMNS)
_CHUNK_SCHEMA = f"stretch bigint, {_COUNTS_SCHEMA}, audit string, turns array<struct<turn: bigint, role: string, text: string>>"


class _TurnRow(NamedTuple):
    """A turn. In a chunked conversation it also carries its chunk's preceding row and entry and exit states."""

    id: Any
    stretch: int
    turn: int | None
    role: str
    text: str
    last_turn: int | None = None
    last_role: str | None = None
    is_repeated: bool = False
    entry: int = START
    leaving: int | None = None


def _map_partitions(
    df: DataFrame, func: Callable[[Iterator[tuple]], Iterator[tuple]], schema: str
) -> DataFrame:
    """Apply ``func`` to each partition's rows in order. It must yield tuples of ``id`` and the DDL ``schema`` columns."""

    def process_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[Iterable]:
        should_flush, results = False, []

        def iter_rows() -> Iterator[tuple]:
            nonlocal should_flush
            for batch in batches:
                for start in range(0, len(batch), _ROWS_PER_BATCH):
                    yield from zip(
                        *batch[start : start + _ROWS_PER_BATCH].to_pydict().values(),
                        strict=True,
                    )
                    should_flush = True

        for result in func(iter_rows()):
            results.append(result)
            # Flush whenever more input is read, so buffered results use no more memory than the input rows.
            if should_flush:
                yield zip(*results, strict=True)
                should_flush, results = False, []
        if results:
            yield zip(*results, strict=True)

    return map_partition_batches(
        df, process_partition, f"id {df.schema['id'].dataType.simpleString()}, {schema}"
    )


def _shapes(rows: Iterable[_TurnRow]) -> Iterator[TurnShape]:
    seen = set()
    for row in rows:
        if not (stripped := row.text.rstrip(_WHITE_SPACE)):
            yield row.role, BLANK
        elif row.is_repeated or (row.role, row.text) in seen:
            yield row.role, DUPLICATE
        else:
            seen.add((row.role, row.text))
            yield row.role, None if stripped[-1] in ".!?" else TRUNCATED


def _iter_chunks(rows: Iterator[tuple]) -> Iterator[list[_TurnRow]]:
    return (
        list(group)
        for _, group in groupby(
            (_TurnRow(*row) for row in rows), attrgetter("id", "stretch")
        )
    )


def _estimate_row_bytes() -> Column:
    return octet_length("text").cast("bigint") + octet_length("role") + _BYTES_PER_ROW


@dataclass(frozen=True)
class ConversationRepair:
    """Repairs conversations using the edit ``costs``. Those over ``stretch_bytes`` are chunked, with the same results."""

    costs: EditCosts = EditCosts()
    stretch_bytes: int = 4 << 20

    def stretches(self, df: DataFrame) -> DataFrame:
        """Return the repaired chunks for a DataFrame of ``id``, ``turn``, ``role`` and ``text``."""
        scratch = ScratchFolder(df.sparkSession, "conversations")
        sizes = df.groupBy(col("id").alias("long_id")).agg(
            F.sum(_estimate_row_bytes()).alias("weight")
        )
        long_ids, metrics = scratch.keep(
            sizes.filter(col("weight") > self.stretch_bytes), weight=F.sum("weight")
        )
        is_long = col("id").eqNullSafe(col("long_id"))

        short_df = df.join(long_ids, is_long, "left_anti") if metrics["weight"] else df
        ordered = short_df.repartition("id").sortWithinPartitions(df.columns)
        unchunked = ordered.select(
            "id", lit(0).alias("stretch"), "turn", "role", "text"
        )
        repaired = _map_partitions(unchunked, self._repair, _CHUNK_SCHEMA).withColumn(
            "is_whole", lit(True)
        )
        if not metrics["weight"]:
            return repaired
        chunked = self._placed(
            df.join(long_ids, is_long, "left_semi"), metrics["weight"], scratch
        )
        with_states = _repartition_by_chunk(
            skew_aware_join(chunked, self._routes(chunked), ["id", "stretch"])
        )
        return repaired.union(
            _map_partitions(with_states, self._repair, _CHUNK_SCHEMA).withColumn(
                "is_whole", lit(False)
            )
        )

    def _repair(self, rows: Iterator[tuple]) -> Iterator[tuple]:
        for chunk in _iter_chunks(rows):
            first, shapes = chunk[0], list(_shapes(chunk))
            cost, audit = self.costs.cheapest(shapes, first.entry, first.leaving)
            repaired = list(
                apply_audit(
                    audit,
                    ((row.turn, row.role, row.text) for row in chunk),
                    first.entry,
                )
            )

            turns = {first.last_turn, *(row.turn for row in chunk)} - {None}
            gaps = (
                min(max(turns) - min(turns) + 1 - len(turns), _INT64_MAX)
                if turns
                else 0
            )
            roles, faults = zip(*shapes, strict=True)
            initials = (
                role[:1] for role in (first.last_role, *roles) if role is not None
            )
            illegal = sum(
                pair not in _VALID_ROLE_TRANSITIONS for pair in pairwise(initials)
            )
            yield first.id, first.stretch, gaps, *map(
                faults.count, FAULTS
            ), illegal, cost, audit.decode(), repaired

    def _placed(
        self, df: DataFrame, total_bytes: int, scratch: ScratchFolder
    ) -> DataFrame:
        """Range-partition and sort long conversations, assign row and chunk ids, and flag duplicate rows."""

        def assign_chunks(sorted_rows: Iterator[tuple]) -> Iterator[tuple]:
            for _, group in groupby(sorted_rows, itemgetter(0)):
                remaining_bytes = 0
                for *row, row_id, size in group:
                    if remaining_bytes <= 0:
                        chunk_id = row_id
                        remaining_bytes = self.stretch_bytes
                    remaining_bytes -= size
                    yield *row, row_id, chunk_id

        num_partitions = ceil(total_bytes / self.stretch_bytes / _CHUNKS_PER_TASK)
        partitioned = df.withColumn("task", spark_partition_id()).repartitionByRange(
            num_partitions, *df.columns, "task"
        )
        ordered = partitioned.sortWithinPartitions(df.columns).select(
            *df.columns,
            monotonically_increasing_id().alias("place"),
            _estimate_row_bytes().alias("size"),
        )
        chunked = _map_partitions(
            ordered,
            assign_chunks,
            "turn bigint, role string, text string, place bigint, stretch bigint",
        )
        chunked, _ = scratch.keep(
            chunked.withColumn("digest", unhex(sha2("text", 256)))
        )
        dedup_keys = ["id", "role", "digest"]
        first_occurrences = chunked.groupBy(dedup_keys).agg(
            F.min("place").alias("first"), F.count("*").alias("copies")
        )
        first_occurrences, _ = scratch.keep(first_occurrences.filter("copies > 1"))
        is_repeated = coalesce(col("place") > col("first"), lit(False))
        return skew_aware_join(
            chunked, first_occurrences, dedup_keys, "left"
        ).withColumn("is_repeated", is_repeated)

    def _routes(self, chunked: DataFrame) -> DataFrame:
        """Return each chunk's preceding row and its entry and exit states on the minimum-cost edit path."""

        def compute_transitions(rows: Iterator[tuple]) -> Iterator[tuple]:
            for chunk in _iter_chunks(rows):
                yield *chunk[-1][:4], [
                    list(transition)
                    for transition in self.costs.crossings(list(_shapes(chunk)))
                ]

        def resolve_states(stretches: Iterator[tuple]) -> Iterator[tuple]:
            for _, group in groupby(stretches, itemgetter(0)):
                ids, chunk_ids, turns, roles, transition_lists = zip(
                    *group, strict=True
                )
                states = self.costs.route(
                    map(Transition._make, transitions)
                    for transitions in transition_lists
                )[:-1]
                previous = [None, *turns[:-1]], [None, *roles[:-1]]
                yield from zip(
                    ids,
                    chunk_ids,
                    *previous,
                    [START, *states],
                    [*states, None],
                    strict=True,
                )

        schema = "stretch bigint, last_turn bigint, last_role string"
        with_placeholders = chunked.withColumns(
            dict.fromkeys(["last_turn", "last_role", "entry", "leaving"], lit(0))
        )
        summaries = _map_partitions(
            _repartition_by_chunk(with_placeholders),
            compute_transitions,
            f"{schema}, crossings array<array<bigint>>",
        )
        ordered = summaries.repartition("id").sortWithinPartitions("id", "stretch")
        return _map_partitions(
            ordered, resolve_states, f"{schema}, entry int, leaving int"
        )


def _repartition_by_chunk(chunked: DataFrame) -> DataFrame:
    return (
        chunked.repartition("stretch")
        .sortWithinPartitions("place")
        .select(*_TurnRow._fields)
    )


def repair_conversations(
    df: DataFrame,
    method: ConversationRepair = ConversationRepair(),
    *,
    id_column: str = "conv_id",
    turn_column: str = "turn",
    role_column: str = "role",
    text_column: str = "text",
) -> DataFrame:
    """Repair conversations, returning one row each (``is_whole``), or several ordered by ``stretch`` if oversized.

    ``turns`` holds the repaired ``turn``, ``role`` and ``text``. ``audit`` holds the first letter of each edit (keep,
    rerole, delete, insert), and ``cost`` is their total cost. The other counts describe the input: ``blank``,
    ``duplicate`` and ``truncated`` count faults, ``illegal`` counts invalid role transitions, and ``gaps`` counts
    missing turn numbers, capped at the int64 maximum. Chunk counts sum to the conversation's totals.

    Null roles and texts are treated as empty, and rows with a null id form one conversation. Repeated rows count as
    duplicates. Texts and conversations may be any length. Empty input returns no rows, and other columns are ignored.
    """
    turns = df.select(
        id_column,
        col(turn_column).cast("bigint"),
        text_of(role_column),
        text_of(text_column),
    )
    return method.stretches(turns.toDF("id", "turn", "role", "text")).withColumnRenamed(
        "id", id_column
    )


def explode_repaired_turns(repaired: DataFrame) -> DataFrame:
    """Explode ``repair_conversations`` output to one row per turn, with the conversation id, ``role`` and ``text``.

    ``turn`` is renumbered consecutively from 0, and ``original_turn`` is the input turn number. Turns flagged
    ``is_inserted`` have a null ``original_turn`` and empty text for a model or annotator to fill in. Conversations with
    no remaining turns produce no rows. For a long conversation, only chunk sizes go to a single task, not the turns.
    """
    id_column = repaired.columns[0]
    chunks = materialize(
        repaired.withColumnRenamed(id_column, "id").select(
            "id", "stretch", "is_whole", "turns"
        )
    )
    preceding_window = (
        Window.partitionBy("id")
        .orderBy("stretch")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    chunked = chunks.filter("NOT is_whole")
    sizes = chunked.select("id", "stretch", F.size("turns").alias("size"))
    offsets = sizes.select(
        "id", "stretch", F.sum("size").over(preceding_window).alias("first")
    )
    with_offsets = chunks.filter("is_whole").unionByName(
        skew_aware_join(chunked, offsets, ["id", "stretch"]), allowMissingColumns=True
    )
    return with_offsets.select(
        "id", "first", posexplode("turns").alias("place", "said")
    ).select(
        col("id").alias(id_column),
        (zeroifnull("first") + col("place")).alias("turn"),
        "said.role",
        "said.text",
        col("said.turn").alias("original_turn"),
        (col("said.text") == "").alias("is_inserted"),
    )


def _merge_chunks(stretches: Iterator[tuple]) -> Iterator[tuple]:
    for conversation_id, group in groupby(stretches, itemgetter(0)):
        totals, audits, digest, separator = (
            [0] * len(COUNT_COLUMNS),
            [],
            hashlib.sha256(),
            "",
        )
        for _, *counts, audit, transcript in group:
            totals = [
                min(total + count, _INT64_MAX)
                for total, count in zip(totals, counts, strict=True)
            ]
            audits.append(audit)
            if transcript:
                digest.update((separator + transcript).encode())
                separator = "\n"
        yield conversation_id, *totals, "".join(audits), digest.hexdigest()


def audit_conversations(repaired: DataFrame) -> DataFrame:
    """Aggregate ``repair_conversations`` output to one row per conversation: counts, ``audit`` and ``repaired_sha256``.

    The digest covers the repaired turns, formatted as one ``role:text`` line each. Hashing is sequential, so the chunks
    of a long conversation are streamed through a single task, one at a time.
    """
    id_column = repaired.columns[0]
    transcript = array_join(
        transform("turns", lambda turn: concat_ws(":", turn.role, turn.text)), "\n"
    )
    transcripts = (
        repaired.withColumnRenamed(id_column, "id")
        .withColumn("transcript", transcript)
        .drop("turns")
    )
    unchunked = transcripts.filter("is_whole").select(
        "id", *COUNT_COLUMNS, "audit", sha2("transcript", 256).alias("repaired_sha256")
    )
    chunked = (
        transcripts.filter("NOT is_whole")
        .repartition("id")
        .sortWithinPartitions("id", "stretch")
    )
    schema = f"{_COUNTS_SCHEMA}, audit string, repaired_sha256 string"
    merged = _map_partitions(
        chunked.select("id", *COUNT_COLUMNS, "audit", "transcript"),
        _merge_chunks,
        schema,
    )
    return unchunked.union(merged).withColumnRenamed("id", id_column)
