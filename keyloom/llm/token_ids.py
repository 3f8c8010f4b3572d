"""Encode texts with a pretrained tokenizer, producing little-endian uint32 token IDs."""

import os
from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache
from itertools import pairwise
from pathlib import Path
from typing import Self

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

from keyloom.llm.batches import iter_batch_slices

ID_TYPE = np.dtype("<u4")
_BYTES_PER_CALL = 1 << 12
_CACHE_BYTES = 48 << 20
_PROBE_TEXT = "It's  42 o'clock,\nsay the\tBells . 42 say"


class _CachingEncoder:
    """A tokenizer with a bounded cache of per-word token IDs."""

    def __init__(self, definition: str):
        self._tokenizer = Tokenizer.from_str(definition)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._seen = self._encode_new(pa.array([], pa.large_string()))

    def whole(self, texts: pa.Array) -> Iterator[np.ndarray]:
        return (
            np.array(
                self._tokenizer.encode(text.as_py(), add_special_tokens=False).ids,
                ID_TYPE,
            )
            for text in texts
        )

    def by_word(self, texts: pa.Array) -> Iterator[np.ndarray]:
        words = pc.ascii_split_whitespace(texts)
        offsets, words = words.offsets.to_pylist(), words.values.dictionary_encode()
        ids = self._look_up(words.dictionary.cast(pa.large_string()))
        pa.default_memory_pool().release_unused()
        return (
            ids.take(words.indices[start:end]).values.to_numpy()
            for start, end in pairwise(offsets)
        )

    def _look_up(self, words: pa.Array) -> pa.Array:
        """Return token IDs for distinct words. The cache never evicts, since frequent words tend to appear early."""
        cache = self._seen
        rows = np.full(len(words) + 1, -1)
        rows[pc.index_in(cache["word"], words).fill_null(len(words)).to_numpy()] = (
            np.arange(len(cache))
        )
        missing = np.flatnonzero(rows[:-1] < 0)
        rows[missing] = len(cache) + np.arange(len(missing))
        cache = pa.concat_batches([cache, self._encode_new(words.take(missing))])
        if cache.nbytes <= _CACHE_BYTES:
            self._seen = cache
        return cache["ids"].take(rows[:-1])

    def _encode_new(self, words: pa.Array) -> pa.RecordBatch:
        """Encode words in batches, mapping each token back to a word by its start offset."""
        ids, counts = [np.empty(0, ID_TYPE)], [[0]]
        for batch in (
            words[rows].to_pylist()
            for rows in iter_batch_slices(words, _BYTES_PER_CALL)
        ):
            encoding = self._tokenizer.encode(" ".join(batch), add_special_tokens=False)
            word_ends = np.cumsum([len(word) + 1 for word in batch]) - 1
            word_ids = word_ends.searchsorted(
                [start for start, _ in encoding.offsets], "right"
            )
            counts.append(np.bincount(word_ids, minlength=len(batch)))
            ids.append(np.array(encoding.ids, ID_TYPE))
        ids_per_word = pa.LargeListArray.from_arrays(
            np.cumsum(np.concatenate(counts)), np.concatenate(ids)
        )
        return pa.record_batch({"word": words, "ids": ids_per_word})


_get_encoder = lru_cache(maxsize=1)(_CachingEncoder)


@dataclass(frozen=True)
class Vocabulary:
    """A tokenizer's JSON ``definition`` and the end-of-document token ID.

    Enable ``by_word`` only for tokenizers that discard whitespace and never merge across it. Each worker then encodes
    most words only once, which produces the same IDs several times faster.
    """

    definition: str
    end_id: int
    by_word: bool = False

    def __post_init__(self) -> None:
        encoder = _get_encoder(self.definition)
        probe = pa.array([_PROBE_TEXT])
        if self.by_word and not np.array_equal(
            next(encoder.by_word(probe)), next(encoder.whole(probe))
        ):
            raise ValueError(
                "this tokenizer depends on white space, so it cannot be applied word by word"
            )

    @classmethod
    def load(
        cls,
        file_name: str,
        end_id: int,
        by_word: bool = False,
        folder: str | None = None,
    ) -> Self:
        """Load a ``tokenizers`` file from ``folder`` (default: TOKENIZER_DIR). Only the driver needs it."""
        return cls(
            Path(folder or os.environ["TOKENIZER_DIR"], file_name).read_text("utf-8"),
            end_id,
            by_word,
        )

    def ids(self, texts: pa.Array) -> Iterator[np.ndarray]:
        """Yield each text's token IDs followed by ``end_id``. No other special tokens are added."""
        encoder = _get_encoder(self.definition)
        end = np.array([self.end_id], ID_TYPE)
        return (
            np.concatenate([ids, end])
            for ids in (encoder.by_word if self.by_word else encoder.whole)(texts)
        )
