"""Detect benchmark items in training texts, allowing for word substitutions, insertions and deletions.

Rare word n-grams from the items serve as seeds. Seeds may be skip-grams whose gaps differ between the item and the
text, so some still match when every second word is edited. They are broadcast and matched map-side, so the corpus is
scanned twice and never shuffled. The passage around each hit is then aligned with the item using Smith-Waterman.

An n-gram is rare if the corpus frequencies of its words make it unlikely to occur by chance. Using the n-gram's own
frequency would leave the most frequently leaked item without a seed.
"""

import math
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import partial, reduce

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat,
    lit,
    octet_length,
    pmod,
    size,
    sort_array,
    xxhash64,
)

from keyloom.llm.alignment import MATCH, find_alignments
from keyloom.llm.batches import (
    map_partition_batches,
    map_text_batches,
    iter_batch_slices,
)
from keyloom.llm.columns import text_of, unused_name
from keyloom.llm.words import HashIndex, Words, concat_aranges
from keyloom.sources.scratch import materialize

_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


@dataclass(frozen=True)
class LeakRules:
    """Thresholds for seed selection and leak detection. Matching ignores case and punctuation.

    A seed consists of the words at the offsets in one of ``seed_shapes``, and matches the same words in any shape. Its
    probability of starting at a given corpus position, times its number of occurrences in the items, must not exceed
    ``max_seed_chance``. The rarer half of an item's n-grams are always seeds. An item too short for every shape is its
    own seed if it has at least ``min_item_words`` words and a probability of at most ``max_phrase_chance``, which keeps
    common phrases from being flagged.

    An alignment scores +2 per matching word and -1 per substitution, insertion or deletion. It is a leak if it reaches
    the score of an exact match of ``min_share`` of the item, or of ``ample_words`` words. It must also reach the score
    of ``min_words`` words, or of the whole item if that is shorter.
    """

    seed_shapes: Sequence[Sequence[int]] = ((0, 1, 2), (0, 1, 3), (0, 2, 4))
    max_seed_chance: float = 1e-8
    min_item_words: int = 2
    max_phrase_chance: float = 1e-4
    min_share: float = 0.5
    min_words: int = 8
    ample_words: int = 13

    def needed_score(self, item_length: int) -> float:
        """Return the minimum alignment score that counts as a leak for an item of ``item_length`` words."""
        return MATCH * min(
            max(self.min_share * item_length, min(self.min_words, item_length)),
            self.ample_words,
        )


def _hash_skipgrams(words: Words, shape: Sequence[int]) -> np.ndarray:
    """Hash the skip-gram with offsets ``shape`` at each word position. The hash does not depend on the gaps."""
    count = max(len(words.hashes) - shape[-1], 0)
    return reduce(
        lambda acc, hashes: acc * _HASH_MULTIPLIER + hashes,
        (words.hashes[offset : offset + count] for offset in shape),
    )


def _is_within_one_text(
    words: Words, starts: np.ndarray, shape: Sequence[int]
) -> np.ndarray:
    return words.text_of[starts] == words.text_of[starts + shape[-1]]


class _SeedIndex:
    """A block of benchmark items with an inverted index from each seed to the items that contain it."""

    def __init__(
        self, item_ids: list, items: Words, word_log_probs: np.ndarray, rules: LeakRules
    ):
        self.item_ids, self.rules = item_ids, rules
        self.words = items.hashes
        self.bounds = items.first_words
        lengths = np.diff(self.bounds)
        min_shape_width = min(shape[-1] for shape in rules.seed_shapes) + 1
        phrase_shapes = [
            range(length)
            for length in range(max(rules.min_item_words, 1), min_shape_width)
            if length in lengths
        ]
        self.shapes = [*rules.seed_shapes, *phrase_shapes]
        candidates = []
        for shape in self.shapes:
            hashes = _hash_skipgrams(items, shape)
            starts = np.flatnonzero(
                _is_within_one_text(items, np.arange(len(hashes)), shape)
            )
            log_probs = sum(word_log_probs[starts + offset] for offset in shape)
            is_phrase = (lengths[items.text_of[starts]] == len(shape)) & (
                log_probs <= math.log(rules.max_phrase_chance)
            )
            is_eligible = is_phrase | (shape not in phrase_shapes)
            candidates.append(
                (
                    hashes[starts[is_eligible]],
                    items.text_of[starts[is_eligible]],
                    log_probs[is_eligible],
                )
            )
        hashes, item_indices, log_probs = map(
            np.concatenate, zip(*candidates, strict=True)
        )

        _, inverse, occurrences = np.unique(
            hashes, return_inverse=True, return_counts=True
        )
        log_probs = log_probs + np.log(occurrences[inverse])
        counts = np.bincount(item_indices)
        ranks = np.empty(len(item_indices), np.int64)
        ranks[np.lexsort((log_probs, item_indices))] = concat_aranges(counts)
        is_rare = (log_probs <= math.log(rules.max_seed_chance)) | (
            2 * ranks < counts[item_indices]
        )
        order = np.argsort(hashes[is_rare])
        self.seeds = HashIndex(hashes[is_rare])
        self.holders = item_indices[is_rare][order]
        self.first_holders = np.append(
            np.searchsorted(hashes[is_rare][order], self.seeds.hashes), len(order)
        )

    def leaks(self, texts: Sequence[str]) -> list[list[tuple]]:
        """Return each text's leaks as (start, end, item id, score, similarity) tuples."""
        words, matches = Words(texts), [[] for _ in texts]
        for text_index, item_index, passage_start, passage_end in self._passages(words):
            query = self.words[self.bounds[item_index] : self.bounds[item_index + 1]]
            for score, start, end in find_alignments(
                query,
                words.hashes[passage_start:passage_end],
                self.rules.needed_score(len(query)),
            ):
                span = (
                    np.array(
                        [
                            words.starts[passage_start + start],
                            words.ends[passage_start + end - 1],
                        ]
                    )
                    - words.text_starts[text_index]
                )
                matches[text_index].append(
                    (
                        *span.tolist(),
                        self.item_ids[item_index],
                        score,
                        score / (MATCH * len(query)),
                    )
                )
        return matches

    def _hits(
        self, words: Words, shape: Sequence[int]
    ) -> tuple[np.ndarray, np.ndarray]:
        starts, seeds = self.seeds.find(_hash_skipgrams(words, shape))
        is_within_text = _is_within_one_text(words, starts, shape)
        return starts[is_within_text], seeds[is_within_text]

    def _passages(self, words: Words) -> Iterator[tuple[int, int, int, int]]:
        """Return (text, item, start, end) word ranges around seed hits, merging overlapping ranges for each item."""
        hits, seeds = map(
            np.concatenate,
            zip(*(self._hits(words, shape) for shape in self.shapes), strict=True),
        )
        if not len(hits):
            return iter(())
        counts = self.first_holders[seeds + 1] - self.first_holders[seeds]
        items = self.holders[
            np.repeat(self.first_holders[seeds], counts) + concat_aranges(counts)
        ]
        positions = np.repeat(hits, counts)
        order = np.lexsort((positions, items))
        items, positions = items[order], positions[order]
        texts = words.text_of[positions]
        # At three times the item's length, an alignment's gap penalties outweigh any possible match score.
        radius = 3 * (self.bounds[items + 1] - self.bounds[items])
        starts = np.maximum(positions - radius, words.first_words[texts])
        ends = np.minimum(positions + radius, words.first_words[texts + 1])
        is_boundary = (items[1:] != items[:-1]) | (starts[1:] >= ends[:-1])
        is_first = np.append(True, is_boundary)
        is_last = np.append(is_boundary, True)
        return zip(
            texts[is_first],
            items[is_first],
            starts[is_first],
            ends[is_last],
            strict=True,
        )


def _count_words(
    batches: Iterator[pa.RecordBatch], vocabulary: Broadcast
) -> Iterator[list]:
    """Count occurrences of each vocabulary word. Index ``len(vocabulary.value)`` holds the total word count."""
    counts = np.zeros(len(vocabulary.value) + 1, np.int64)
    for batch in batches:
        for part in iter_batch_slices(batch["text"]):
            hashes = Words(batch["text"][part].to_pylist()).hashes
            np.add.at(counts, vocabulary.value.find(hashes)[1], 1)
            counts[-1] += len(hashes)
    yield [np.flatnonzero(counts), counts[counts > 0]]


def _build_seed_index(
    texts: DataFrame, items: pa.Table, rules: LeakRules
) -> _SeedIndex:
    words = Words(items["text"].to_pylist())
    vocabulary = HashIndex(words.hashes)
    count_words = partial(
        _count_words, vocabulary=texts.sparkSession.sparkContext.broadcast(vocabulary)
    )
    totals = (
        map_partition_batches(texts, count_words, "word bigint, uses bigint")
        .groupBy("word")
        .sum("uses")
        .toArrow()
    )
    counts = np.ones(len(vocabulary) + 1)
    counts[totals[0].to_numpy()] += totals[1].to_numpy()
    word_log_probs = np.log(counts / counts[-1])[vocabulary.find(words.hashes)[1]]
    return _SeedIndex(items["id"].to_pylist(), words, word_log_probs, rules)


@dataclass(frozen=True)
class Benchmark:
    """A DataFrame of benchmark items and the ``rules`` for detecting their leaks.

    Items are broadcast in blocks of about ``block_bytes`` of text. A benchmark up to that size fits in one block, and
    each additional block adds a pass over the corpus. Items are deduplicated. Items with a null id are matched as
    usual; items with null or empty text never match.
    """

    items: DataFrame
    rules: LeakRules = LeakRules()
    block_bytes: int = 16 << 20
    id_column: str = "item_id"
    text_column: str = "text"

    def leak_columns(self, docs: DataFrame, text_column: str) -> Iterator[Column]:
        """Yield one array column per block of items, holding that block's leaks in each row of ``docs``."""
        items = self.items.select(
            col(self.id_column).alias("id"), text_of(self.text_column).alias("text")
        ).distinct()
        total_bytes = items.agg(F.sum(octet_length("text") + 32)).first()[0] or 1
        num_blocks = math.ceil(total_bytes / self.block_bytes)
        texts = docs.select(text_of(text_column).alias("text"))
        id_type = items.schema["id"].dataType.simpleString()
        return_type = f"array<struct<start: int, end: int, item_id: {id_type}, score: int, similarity: double>>"
        for block in range(num_blocks):
            block_items = items.filter(
                pmod(xxhash64("id", "text"), lit(num_blocks)) == block
            ).toArrow()
            index = docs.sparkSession.sparkContext.broadcast(
                _build_seed_index(texts, block_items, self.rules)
            )
            yield map_text_batches(
                docs.sparkSession,
                text_of(text_column),
                partial(_find_batch_leaks, index),
                return_type,
            )


def _find_batch_leaks(index: Broadcast, texts: Sequence[str]) -> list[list[tuple]]:
    return index.value.leaks(texts)


def _with_leaks(
    docs: DataFrame, benchmark: Benchmark, text_column: str, output_column: str
) -> DataFrame:
    columns = benchmark.leak_columns(docs, text_column)
    annotated = docs.withColumn(output_column, next(columns))
    for column in columns:
        # Materialize each pass so executors need only one broadcast block at a time.
        annotated = materialize(annotated).withColumn(
            output_column, concat(output_column, column)
        )
    return annotated


def find_leaks(
    docs: DataFrame, benchmark: Benchmark, *, text_column: str = "text"
) -> DataFrame:
    """Add a sorted ``leaks`` array with each leak's ``start``, ``end``, ``item_id``, ``score`` and ``similarity``.

    ``similarity`` is the score divided by that of an exact match. Every occurrence of an item is reported, regardless
    of spacing or text length. The array is empty for uncontaminated, empty or null text.
    """
    return _with_leaks(docs, benchmark, text_column, "leaks").withColumn(
        "leaks", sort_array("leaks")
    )


def drop_contaminated(
    docs: DataFrame, benchmark: Benchmark, *, text_column: str = "text"
) -> DataFrame:
    """Drop rows whose text contains a benchmark leak, leaving all columns unchanged."""
    leaks_column = unused_name("leaks")
    return (
        _with_leaks(docs, benchmark, text_column, leaks_column)
        .filter(size(leaks_column) == 0)
        .drop(leaks_column)
    )
