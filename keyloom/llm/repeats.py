"""Exact substring deduplication: find and remove long repeated byte runs in a corpus, using sharded suffix arrays.

The corpus does not fit in one shard, so its windows are partitioned by content, which co-locates identical ones:

1. Texts are split into segments whose windows share an anchor. Only their locations and digests are shuffled at first,
   and a segment whose anchor occurs once in the corpus is dropped.
2. Identical segments are counted and deduplicated, so even a passage found in a third of all texts causes no skew.
3. Segments are sharded by anchor. Each shard's suffixes are sorted on disk, and their common prefixes identify the
   repeated windows. An anchor whose segments all have duplicates is already resolved, so it skips the sort.
4. A hot anchor, one with very many distinct segments, would overload its shard. Its segments are processed recursively
   with a longer anchor, up to the full window.

Anchors only determine partitioning, so a collision costs time but does not affect the result. Digests have 128 bits.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from itertools import groupby
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_list,
    count,
    count_if,
    explode,
    inline_outer,
    lit,
    sort_array,
    struct,
    substring,
    transform,
    when,
    xxhash64,
)
from xxhash import xxh3_128_digest

from keyloom.llm.anchors import split_into_segments
from keyloom.llm.batches import (
    concat_text_bytes,
    map_partition_batches,
    iter_batch_slices,
)
from keyloom.llm.columns import (
    utf8_bytes,
    replace_byte_ranges,
    document_join_key,
    let,
    merge_spans,
    unused_name,
)
from keyloom.llm.disk_space import release_shuffles
from keyloom.llm.spill import SpillWriter, memmap_zeros
from keyloom.llm.suffix_sort import MAX_DEPTH, rank_prefixes, sort_suffixes
from keyloom.llm.words import concat_aranges
from keyloom.operators.joins import skew_aware_join
from keyloom.sources.scratch import ScratchFolder

_DIGEST_BYTES = 16
_SPLIT_BYTES = 1 << 23
_MAX_RESOLVED = 1 << 17


@dataclass(frozen=True)
class RepeatSearch:
    """A search for repeats of at least ``window`` bytes. The other settings only affect how the work is distributed.

    An anchor with more than ``hot_pieces`` distinct segments is split. A task sorts its segments in shards of about
    ``shard_bytes``, and needs 25 times that on disk. It holds only a few ``block``s in memory, whatever the shard size.
    """

    window: int = 200
    hot_pieces: int = 500
    shard_bytes: int = 2 << 20
    block: int = 1 << 18

    def __post_init__(self) -> None:
        if not 2 <= self.window <= MAX_DEPTH:
            raise ValueError(f"window must be from 2 to {MAX_DEPTH} bytes")

    def spans(self, texts: DataFrame) -> DataFrame:
        """Return ``owner``, ``start`` and ``end`` of repeats in rows of ``owner`` and ``content``. They may overlap."""
        anchor_sizes = sorted(
            {max(self.window // 3, 1), self.window - self.window // 12, self.window}
        )
        return self._spans(
            texts, anchor_sizes, ScratchFolder(texts.sparkSession, "repeats")
        )

    def _spans(
        self, texts: DataFrame, anchor_sizes: list[int], scratch: ScratchFolder
    ) -> DataFrame:
        locations, _ = scratch.keep(self._shared_pieces(texts, anchor_sizes[0]))
        segments, _ = scratch.keep(
            locations.groupBy("anchor", "digest", "length").agg(
                count("*").alias("copies"),
                F.max("periodic").alias("periodic"),
                F.min(struct("owner", "start")).alias("first"),
            )
        )
        stats = segments.groupBy("anchor").agg(
            count("*").alias("count"), F.min("copies").alias("fewest_copies")
        )
        candidates = skew_aware_join(
            segments, stats.filter("fewest_copies = 1"), ["anchor"]
        ).filter("count > 1 OR periodic")
        is_hot = (col("count") > self.hot_pieces) & lit(len(anchor_sizes) > 1)
        release_shuffles(texts.sparkSession)
        candidates, counts = scratch.keep(
            _with_content(candidates.withColumn("hot", is_hot), texts),
            hot=count_if("hot"),
        )
        release_shuffles(texts.sparkSession)

        partitioned = (
            candidates.filter("NOT hot")
            .drop("hot")
            .repartition("anchor")
            .sortWithinPartitions("anchor")
        )
        spans, _ = scratch.keep(
            map_partition_batches(
                partitioned, self._search_shards, "owner binary, start int, end int"
            )
        )
        spans = spans.union(
            segments.filter("copies > 1").select("digest", lit(0), "length")
        )
        if counts["hot"]:
            spans = spans.union(
                self._spans(
                    candidates.filter("hot").select("owner", "content"),
                    anchor_sizes[1:],
                    scratch,
                )
            )
        # Merge each segment's spans into one row before joining to its locations, whose number is unbounded.
        runs = (
            spans.groupBy("owner")
            .agg(merge_spans(collect_list(struct("start", "end"))))
            .toDF("digest", "runs")
        )
        joined = skew_aware_join(
            locations.select("digest", "owner", "start"), runs, ["digest"]
        )
        joined = joined.withColumn("run", explode("runs"))
        return joined.select(
            "owner",
            *(
                (col("start") + col("run")[name]).alias(name)
                for name in ("start", "end")
            ),
        )

    def _shared_pieces(self, texts: DataFrame, anchor: int) -> DataFrame:
        """Return the location and digest of every segment whose anchor occurs more than once."""
        schema = f"""
            owner {texts.schema["owner"].dataType.simpleString()}, anchor bigint, start int, length int, digest binary,
            periodic boolean, spare boolean"""
        segments = map_partition_batches(
            texts, partial(self._cut, anchor=anchor), schema
        )
        window_spec = Window.partitionBy(
            "anchor", when(col("spare"), xxhash64("owner", "start"))
        )
        counted = segments.withColumn("seen", count("*").over(window_spec))
        return counted.filter("seen > 1 OR periodic OR spare").drop("seen", "spare")

    def _cut(self, batches: Iterator[pa.RecordBatch], anchor: int) -> Iterator[list]:
        """Split texts into segments and compute their digests.

        Two occurrences prove that an anchor repeats, so a task flags any others as ``spare``. These need not be
        co-located, and can be salted to avoid skew.
        """
        resolved = np.empty(0, np.uint64)
        for batch in batches:
            for part in iter_batch_slices(
                batch["content"],
                _SPLIT_BYTES * (self.window - anchor + 1) // self.window,
            ):
                content, bounds = concat_text_bytes(batch["content"][part])
                text_indices, starts, lengths, anchors, periodic = split_into_segments(
                    content, bounds, self.window, anchor
                )
                distinct, counts = np.unique(anchors, return_counts=True)
                is_resolved = np.isin(distinct, resolved, assume_unique=True)
                is_spare = np.empty(len(anchors), bool)
                is_spare[np.argsort(anchors)] = (
                    concat_aranges(counts) >= 2
                ) | is_resolved.repeat(counts)
                resolved = np.append(resolved, distinct[(counts > 2) & ~is_resolved])[
                    :_MAX_RESOLVED
                ]
                view, offsets = memoryview(content), bounds[text_indices] + starts
                byte_ranges = zip(
                    offsets.tolist(), (offsets + lengths).tolist(), strict=True
                )
                digests = [
                    xxh3_128_digest(view[start:end]) for start, end in byte_ranges
                ]
                owners = batch["owner"][part].take(text_indices)
                yield [
                    owners,
                    anchors.view(np.int64),
                    starts,
                    lengths,
                    digests,
                    periodic,
                    is_spare,
                ]

    def _search_shards(self, batches: Iterator[pa.RecordBatch]) -> Iterator[list]:
        for _, shard in groupby(self._number_shards(batches), key=itemgetter(0)):
            yield from self._search_shard(segments for _, segments in shard)

    def _number_shards(
        self, batches: Iterator[pa.RecordBatch]
    ) -> Iterator[tuple[int, pa.RecordBatch]]:
        """Assign shard ids to small batches of segments sorted by anchor. A full shard ends at an anchor boundary."""
        shard_id, size, last_anchor = 0, 0, None
        for segments in (
            batch[part]
            for batch in batches
            for part in iter_batch_slices(batch["content"], self.block)
        ):
            anchors = segments["anchor"].to_numpy()
            if size >= self.shard_bytes and anchors[-1] != last_anchor:
                split_index = np.count_nonzero(anchors == last_anchor)
                yield shard_id, segments[:split_index]
                shard_id = shard_id + 1
                size = 0
                segments = segments[split_index:]
            yield shard_id, segments
            size = size + segments["content"].nbytes
            last_anchor = anchors[-1]

    def _search_shard(self, batches: Iterator[pa.RecordBatch]) -> Iterator[list]:
        """Yield the repeated byte ranges in each segment of a shard, which may be far larger than memory."""
        writers = (
            SpillWriter(np.uint8),
            SpillWriter(bool),
            SpillWriter(np.int32),
            SpillWriter(np.uint8),
        )
        for batch in batches:
            content, bounds = concat_text_bytes(batch["content"])
            lengths = np.diff(bounds)
            window_fits = concat_aranges(lengths) <= np.repeat(
                lengths - self.window, lengths
            )
            for writer, block in zip(
                writers,
                (content, window_fits, lengths, concat_text_bytes(batch["owner"])[0]),
                strict=True,
            ):
                writer.append(block)
        text, is_window_start, lengths, digests = (
            writer.finish() for writer in writers
        )
        repeated = self._repeated_windows(text, is_window_start)
        offset = 0
        batch_size = max(self.block // self.window, 1)
        for batch_start in range(0, len(lengths), batch_size):
            bounds = np.append(
                0, np.cumsum(lengths[batch_start : batch_start + batch_size])
            )
            # No window starts in the last bytes of a segment, so a run cannot cross into the next segment.
            edges = np.flatnonzero(
                np.diff(repeated[offset : offset + bounds[-1]], prepend=False)
            )
            starts, ends = edges.reshape(-1, 2).T
            segment_indices = np.searchsorted(bounds, starts, "right") - 1
            owners = digests.view(f"V{_DIGEST_BYTES}")[
                batch_start + segment_indices
            ].tolist()
            yield [
                owners,
                starts - bounds[segment_indices],
                ends - bounds[segment_indices] + self.window - 1,
            ]
            offset += bounds[-1]

    def _repeated_windows(
        self, text: np.ndarray, is_window_start: np.ndarray
    ) -> np.ndarray:
        """Flag windows that share a prefix rank in the suffix array, ignoring non-window suffixes between them."""
        repeated = memmap_zeros(len(text), bool)
        last_position = 0
        last_rank = 0
        for positions, ranks in rank_prefixes(
            sort_suffixes(text, self.window, self.block), self.window
        ):
            is_window = is_window_start[positions]
            positions = np.append(last_position, positions[is_window])
            ranks = np.append(last_rank, ranks[is_window])
            same_rank = ranks[1:] == ranks[:-1]
            repeated[positions[1:][same_rank]] = repeated[positions[:-1][same_rank]] = (
                True
            )
            last_position = positions[-1]
            last_rank = ranks[-1]
        return repeated


def _with_content(segments: DataFrame, texts: DataFrame) -> DataFrame:
    """Fetch the bytes of each distinct segment from its ``first`` location. Its digest becomes its ``owner``."""
    segment = struct(
        "first.start", "length", "anchor", "hot", col("digest").alias("owner")
    )
    segments_by_owner = segments.groupBy("first.owner").agg(
        sort_array(collect_list(segment)).alias("cuts")
    )

    def attach_content(content: Column) -> Column:
        return transform(
            "cuts",
            lambda seg: seg.withField(
                "content", substring(content, seg.start + 1, seg.length)
            ),
        )

    # Deduplicate by owner, or a duplicate input row would emit its segments twice.
    deduplicated = texts.join(segments_by_owner, "owner").dropDuplicates(["owner"])
    return deduplicated.select(inline_outer(let(col("content"), attach_content))).drop(
        "start", "length"
    )


def remove_repeats(
    docs: DataFrame,
    search: RepeatSearch = RepeatSearch(),
    *,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Add ``repeats``, the ``start`` and ``end`` byte offsets of each maximal repeat, and ``kept``, the other bytes.

    A byte is repeated if a window covering it also occurs elsewhere, in the same text or another. Every occurrence is
    removed, so a duplicate row loses its whole text if that is at least one window long. Null and empty texts keep no
    bytes and have no repeats. Repeats may end mid-character, so use ``make_valid_utf8`` to convert ``kept`` to text.
    """
    join_key = document_join_key(docs, id_column, text_column)
    owner = unused_name("owner")
    repeats = unused_name("repeats")
    spans = search.spans(
        docs.select(join_key.alias("owner"), utf8_bytes(text_column).alias("content"))
    )
    runs = (
        spans.groupBy("owner")
        .agg(merge_spans(collect_list(struct("start", "end"))))
        .toDF(owner, repeats)
    )
    annotated = docs.join(runs, join_key == col(owner), "left").withColumn(
        repeats, coalesce(repeats, array())
    )
    output_columns = {
        "repeats": col(repeats),
        "kept": replace_byte_ranges(utf8_bytes(text_column), col(repeats)),
    }
    return annotated.withColumns(output_columns).drop(owner, repeats)
