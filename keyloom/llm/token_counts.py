"""Compute exact token counts per text, with few tokenizer calls and no shuffle.

A text's token count is the sum of its pre-tokens' counts, which each task looks up in a two-tier cache. The first tier
is a broadcast table of the corpus's frequent pre-tokens. The second is local to a Python worker and persists across
tasks. Only pre-tokens that miss both tiers are encoded. Both tiers store the pre-tokens themselves rather than their
hashes, so caching never changes a count.
"""

import hashlib
import os
from collections.abc import Callable, Iterable, Iterator, Sequence
from contextlib import suppress
from dataclasses import dataclass
from functools import cached_property, partial
from pathlib import Path
from typing import Self

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from keyloom.layouts.folders import scan
from keyloom.llm.batches import map_partition_batches, iter_batch_slices
from keyloom.llm.columns import text_of
from keyloom.llm.length_table import ABSENT, KEY_BYTES, LengthTable, encode_keys
from keyloom.llm.pre_tokens import PreTokenizer, select_pre_tokenizer
from keyloom.shipping import ship_library
from keyloom.sources import storage
from keyloom.sources.scratch import ScratchFolder

MAX_FREQUENT_PRE_TOKENS = 1 << 21

_TEXT_BATCH_BYTES = 1 << 20
_BYTES_PER_CALL = 1 << 13
_SUMMARY_SCHEMA = "pre_token string, weight bigint"
_SUMMARIES_PER_MERGE = 256


def _summarise(count_tables: Iterable[pa.Table], capacity: int) -> Iterator[list]:
    """Build a Misra-Gries summary of at most ``capacity`` pre-tokens.

    It includes every pre-token with a relative frequency above ``1 / capacity``. Merging summaries preserves this
    guarantee, so they can be merged in any grouping.
    """

    def merge_and_prune(tables: list[pa.Table]) -> pa.Table:
        sums = (
            pa.concat_tables(tables)
            .group_by("pre_token", use_threads=False)
            .aggregate([("weight", "sum")])
        )
        weights = sums["weight_sum"].to_numpy()
        residuals = weights - (
            np.partition(weights, -capacity - 1)[-capacity - 1]
            if len(weights) > capacity
            else 0
        )
        return pa.table({"pre_token": sums["pre_token"], "weight": residuals}).filter(
            residuals > 0
        )

    buffer = []
    for table in count_tables:
        buffer.append(table)
        if sum(map(len, buffer)) > 2 * capacity:
            buffer = [merge_and_prune(buffer)]
            pa.default_memory_pool().release_unused()
    if buffer:
        yield from (batch.columns for batch in merge_and_prune(buffer).to_batches())
    pa.default_memory_pool().release_unused()


def _summarise_texts(
    cut: PreTokenizer, capacity: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[list]:
    def count_pre_tokens(texts: pa.Array) -> pa.Table:
        pre_tokenized = cut(texts)
        table = pa.table(
            {
                "pre_token": pre_tokenized.pre_tokens,
                "weight": pre_tokenized.occurrences(),
            }
        )
        return table.filter(
            pc.less_equal(pc.binary_length(pre_tokenized.pre_tokens), KEY_BYTES)
        )

    texts = (
        batch["text"][rows]
        for batch in batches
        for rows in iter_batch_slices(batch["text"], _TEXT_BATCH_BYTES)
    )
    return _summarise(map(count_pre_tokens, texts), capacity)


def _build_count_function(
    definition: str | bytes,
) -> Callable[[list[str]], Sequence[int]]:
    """Build a function that returns the token count of each text, using the tokenizer's own library."""
    if isinstance(definition, bytes):
        model = SentencePieceProcessor(model_proto=definition)
        return lambda texts: list(map(len, model.encode(texts, num_threads=1)))
    tokenizer = Tokenizer.from_str(definition)
    tokenizer.no_truncation()
    tokenizer.no_padding()

    def get_token_counts(texts: list[str]) -> np.ndarray:
        word_ids = tokenizer.encode(
            texts, is_pretokenized=True, add_special_tokens=False
        ).word_ids
        return np.bincount(np.array(word_ids, np.int64), minlength=len(texts))

    return get_token_counts


class _TokenCountCache:
    """A two-tier token count cache. As a broadcast value, it persists for the lifetime of the Python worker."""

    def __init__(
        self, definition: str | bytes, frequent_table: LengthTable, cached: int
    ):
        self._definition = definition
        self._frequent = frequent_table
        self._cached = cached

    @cached_property
    def _cache(self) -> LengthTable:
        return LengthTable(self._cached)

    @cached_property
    def _encode(self) -> Callable[[list[str]], Sequence[int]]:
        return _build_count_function(self._definition)

    def lengths(self, pre_tokens: pa.Array) -> np.ndarray:
        """Return the token count of each of the distinct ``pre_tokens``, encoding only cache misses."""
        lengths = np.zeros(len(pre_tokens), np.int64)
        cacheable = pc.binary_length(pre_tokens).to_numpy() <= KEY_BYTES
        missing = np.flatnonzero(cacheable)
        keys = encode_keys(pre_tokens.filter(cacheable))
        for tier in (self._frequent, self._cache):
            lengths[missing] = cached_lengths = tier.get(keys)
            missing = missing[cached_lengths == ABSENT]
            keys = keys[cached_lengths == ABSENT]
        for rows in (missing, np.flatnonzero(~cacheable)):
            lengths[rows] = self.encoded_lengths(pre_tokens.take(rows))
        self._cache.put(keys, lengths[missing])
        return lengths

    def encoded_lengths(self, pre_tokens: pa.Array) -> np.ndarray:
        """Compute token counts without the cache, in batched calls that encode each pre-token independently."""
        lengths = np.zeros(len(pre_tokens), np.int64)
        for rows in iter_batch_slices(pre_tokens, _BYTES_PER_CALL):
            lengths[rows] = self._encode(pre_tokens[rows].to_pylist())
        return lengths


@dataclass(frozen=True)
class TokenCounter:
    """A tokenizer definition (JSON or SentencePiece model bytes) and each cache tier's size, in 50-byte entries."""

    definition: str | bytes
    frequent: int = 1 << 18
    cached: int = 1 << 20

    def __post_init__(self) -> None:
        if not 0 < self.frequent <= MAX_FREQUENT_PRE_TOKENS or self.cached <= 0:
            raise ValueError(
                f"both tiers need a size, and that of the broadcast one is at most {MAX_FREQUENT_PRE_TOKENS}"
            )

    @classmethod
    def load(cls, file_name: str, folder: str | None = None, **sizes: int) -> Self:
        """Load a ``.json`` or ``.model`` file from ``folder`` (default: TOKENIZER_DIR). Only the driver needs it."""
        path = Path(folder or os.environ["TOKENIZER_DIR"], file_name)
        return cls(
            path.read_bytes() if path.suffix == ".model" else path.read_text("utf-8"),
            **sizes,
        )

    def frequent_lengths(
        self, docs: DataFrame, text_column: str = "text"
    ) -> LengthTable:
        """Build the frequent pre-token table in one pass. It can be reused for any corpus with a similar vocabulary.

        Each task writes a bounded-size summary, and the summary files are tree-merged without a shuffle.
        """
        capacity = self.frequent

        def merge(batches: Iterator[pa.RecordBatch]) -> Iterator[list]:
            return _summarise(map(pa.table, batches), capacity)

        texts = docs.select(text_of(text_column).alias("text"))
        with ScratchFolder(docs.sparkSession, "pre-tokens") as scratch:
            summarise = partial(
                _summarise_texts, select_pre_tokenizer(self.definition), capacity
            )
            summaries, _ = scratch.keep(
                map_partition_batches(texts, summarise, _SUMMARY_SCHEMA)
            )
            num_tasks = len(summaries.inputFiles())
            while num_tasks > 1:
                num_tasks = -(-num_tasks // _SUMMARIES_PER_MERGE)
                summaries, _ = scratch.keep(
                    map_partition_batches(
                        summaries.coalesce(num_tasks), merge, _SUMMARY_SCHEMA
                    )
                )
            pre_tokens = summaries.toArrow()["pre_token"].combine_chunks()
        table = LengthTable(len(pre_tokens))
        table.put(
            encode_keys(pre_tokens),
            _TokenCountCache(self.definition, table, 1).encoded_lengths(pre_tokens),
        )
        return table

    def stored_lengths(
        self, docs: DataFrame, folder: str, text_column: str = "text"
    ) -> LengthTable:
        """Load the frequent pre-token table from ``folder``, or build it from ``docs`` and save it if it is missing.

        This lets a daily incremental job scan its new documents only once. Tables are keyed by tokenizer digest and
        size, so several tokenizers can share the folder and a modified tokenizer never gets stale counts.
        """
        spark = docs.sparkSession
        definition = (
            self.definition
            if isinstance(self.definition, bytes)
            else self.definition.encode()
        )
        name = f"{hashlib.sha256(definition).hexdigest()}-{self.frequent}"
        if storage.exists(spark, f"{folder}/{name}"):
            *key_columns, lengths = (
                column.to_numpy()
                for column in scan(spark, folder, [name]).toArrow().columns
            )
            table = LengthTable(len(lengths))
            table.put(np.column_stack(key_columns).view(np.uint64), lengths)
            return table
        table = self.frequent_lengths(docs, text_column)
        if table.size:
            keys, lengths = table.entries()
            key_columns = {
                f"word{i}": column for i, column in enumerate(keys.view(np.int64).T)
            }
            entries = spark.createDataFrame(
                pa.table(key_columns | {"length": lengths.astype(np.int32)})
            )
            # If a concurrent job wrote its table first, keep that one; it is equally valid.
            with ScratchFolder(spark, "lengths", within=folder) as scratch, suppress(
                FileExistsError
            ):
                entries.write.parquet(f"{scratch.path}/{name}")
                storage.move(spark, f"{scratch.path}/{name}", f"{folder}/{name}")
        return table


def count_tokens(
    docs: DataFrame,
    counter: TokenCounter,
    frequent_table: LengthTable | None = None,
    *,
    text_column: str = "text",
) -> DataFrame:
    """Add an ``n_tokens`` column with each text's token count, without added special tokens, truncation or padding.

    A special token's literal string counts as that token. Null and empty texts count as 0, and there is no length
    limit. Every row gets a count, including duplicates, and other columns pass through. Pass a ``frequent_table`` that
    the counter built from an earlier corpus to skip the scan that builds one.
    """
    spark = docs.sparkSession
    pre_tokenizer = select_pre_tokenizer(counter.definition)
    ship_library(spark)
    frequent_table = frequent_table or counter.frequent_lengths(docs, text_column)
    broadcast_cache = spark.sparkContext.broadcast(
        _TokenCountCache(counter.definition, frequent_table, counter.cached)
    )

    @arrow_udf("bigint")
    def count_tokens_udf(texts: pa.Array) -> pa.Array:
        totals = np.zeros(len(texts), np.int64)
        for rows in iter_batch_slices(texts, _TEXT_BATCH_BYTES):
            pre_tokenized = pre_tokenizer(texts[rows])
            totals[rows] = pre_tokenized.totals(
                broadcast_cache.value.lengths(pre_tokenized.pre_tokens)
            )
        pa.default_memory_pool().release_unused()
        return pa.array(totals)

    # Marked nondeterministic only to stop the optimizer from evaluating the UDF again for a filter on the count.
    return docs.withColumn(
        "n_tokens", count_tokens_udf.asNondeterministic()(text_of(text_column))
    )
