"""Vectorized pre-tokenization: split texts at boundaries that a tokenizer never merges across.

The pieces match the tokenizer's own pre-tokens wherever the boundaries are unambiguous. Anything else, such as a
contraction, a special token or a letter with a combining mark, stays attached to its neighbours for the tokenizer to
handle. Tokenizing the pieces therefore always gives the same tokens as tokenizing the whole text.
"""

import json
from collections.abc import Callable
from itertools import product
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from sentencepiece import SentencePieceProcessor

from keyloom.llm.batches import concat_text_bytes

# The config of a tokenizer that lowercases, drops whitespace, and splits letters from digits and punctuation.
_LOWERCASE_NORMALIZERS = [
    {"type": "NFC"},
    {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "},
    {"type": "Lowercase"},
]
_WORD_SPLIT = {
    "type": "Split",
    "pattern": {"Regex": r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"},
    "behavior": "Removed",
    "invert": True,
}
_PUNCTUATION = '.,!?;:)"'
_PLAIN_WORD = f"^[A-Za-zÀ-ÖØ-öø-ÿ]+[{_PUNCTUATION}]*$"
# The marker that SentencePiece substitutes for spaces and prepends to every text.
_WORD_START = "▁"


class PreTokenizedBatch(NamedTuple):
    """A batch of texts as dictionary-encoded words, with each distinct word split into pre-tokens.

    ``bounds`` holds each text's offset into ``words``, which holds word ids. ``parts`` has a row for each pre-token
    position in a word, and holds indices into the distinct ``pre_tokens``. These may include the empty string.
    """

    bounds: np.ndarray
    words: np.ndarray
    parts: np.ndarray
    pre_tokens: pa.Array

    def occurrences(self) -> np.ndarray:
        """Count the occurrences of each pre-token across all texts."""
        word_counts = np.tile(
            np.bincount(self.words, minlength=self.parts.shape[1]), len(self.parts)
        )
        return np.bincount(
            self.parts.ravel(), word_counts, len(self.pre_tokens)
        ).astype(np.int64)

    def totals(self, lengths: np.ndarray) -> np.ndarray:
        """Sum the ``lengths`` of each text's pre-tokens."""
        return np.diff(
            np.append(0, np.cumsum(lengths[self.parts].sum(axis=0)[self.words]))[
                self.bounds
            ]
        )


PreTokenizer = Callable[[pa.Array], PreTokenizedBatch]


def cut_words(texts: pa.Array) -> PreTokenizedBatch:
    """Split on ASCII whitespace and drop it. Lowercase Latin-letter words and split off their trailing punctuation."""
    words = pc.ascii_split_whitespace(texts.cast(pa.large_string()))
    encoded = words.values.dictionary_encode()
    distinct = encoded.dictionary
    empty = pa.scalar("", pa.large_string())
    is_plain = pc.match_substring_regex(distinct, _PLAIN_WORD)
    letters = pc.if_else(
        is_plain, pc.utf8_lower(pc.ascii_rtrim(distinct, _PUNCTUATION)), distinct
    )
    punctuation = pc.if_else(
        is_plain,
        pc.utf8_ltrim(distinct, "".join(map(chr, range(ord("A"), 256)))),
        empty,
    )
    parts = pa.concat_arrays([letters, punctuation]).dictionary_encode()
    offsets_and_ids = (array.to_numpy() for array in (words.offsets, encoded.indices))
    return PreTokenizedBatch(
        *offsets_and_ids, parts.indices.to_numpy().reshape(2, -1), parts.dictionary
    )


def _is_visible_ascii(content: np.ndarray) -> np.ndarray:
    return (content > ord(" ")) & (content < 127)


def _split_at(
    content: np.ndarray, bounds: np.ndarray, is_split: np.ndarray
) -> PreTokenizedBatch:
    is_split[bounds] = True
    splits = np.flatnonzero(is_split)
    words = pa.Array.from_buffers(
        pa.large_string(),
        len(splits) - 1,
        [None, pa.py_buffer(splits), pa.py_buffer(content)],
    )
    words = words.dictionary_encode()
    parts = np.arange(len(words.dictionary))[None, :]
    return PreTokenizedBatch(
        np.searchsorted(splits, bounds),
        words.indices.to_numpy(),
        parts,
        words.dictionary,
    )


def cut_before_spaces(texts: pa.Array) -> PreTokenizedBatch:
    """Split before every space or newline that follows a visible ASCII character, preserving all bytes."""
    content, bounds = concat_text_bytes(texts)
    is_split = np.zeros(len(content) + 1, bool)
    is_split[1:-1] = np.isin(content[1:], list(b" \n")) & _is_visible_ascii(
        content[:-1]
    )
    return _split_at(content, bounds, is_split)


def cut_at_lone_spaces(texts: pa.Array) -> PreTokenizedBatch:
    """Split on every space between two visible ASCII characters and drop it, for tokenizers that add a prefix space."""
    content, bounds = concat_text_bytes(texts)
    is_dropped = np.zeros(len(content) + 1, bool)
    is_visible = _is_visible_ascii(content)
    is_dropped[1:-2] = (content[1:-1] == ord(" ")) & is_visible[:-2] & is_visible[2:]
    # Keep leading and trailing spaces, since one of their neighbours belongs to another text.
    is_dropped[bounds] = is_dropped[bounds - 1] = False
    shifted_bounds = bounds - np.searchsorted(np.flatnonzero(is_dropped), bounds)
    return _split_at(
        content[~is_dropped[:-1]], shifted_bounds, np.roll(is_dropped, 1)[~is_dropped]
    )


def keep_whole(texts: pa.Array) -> PreTokenizedBatch:
    """Treat each text as a single pre-token."""
    indices = np.arange(len(texts) + 1)
    return PreTokenizedBatch(
        indices, indices[:-1], indices[None, :-1], texts.cast(pa.large_string())
    )


def _supports_word_splitting(model: SentencePieceProcessor) -> bool:
    """Return whether a model uses BPE merges within words only, has byte fallback, and prepends a word-start marker."""
    piece_ids = range(model.vocab_size())
    visible_chars = list(map(chr, range(ord(" ") + 1, 127)))
    spans_words = any(
        _WORD_START in model.id_to_piece(piece_id).lstrip(_WORD_START)
        for piece_id in piece_ids
    )
    probe_text = " ".join(map(" ".join, product(visible_chars, visible_chars)))
    marks_word_starts = model.normalize(probe_text) == f" {probe_text}".replace(
        " ", _WORD_START
    )
    try:
        # Only unigram models support n-best. They sum rounded scores over the whole text, so splitting is unsafe.
        model.nbest_encode("a", nbest_size=2)
    except RuntimeError:
        return (
            marks_word_starts and not spans_words and any(map(model.is_byte, piece_ids))
        )
    return False


def select_pre_tokenizer(definition: str | bytes) -> PreTokenizer:
    """Return the finest-grained pre-tokenizer known to be safe for a tokenizer's JSON or a SentencePiece model."""
    if isinstance(definition, bytes):
        return (
            cut_at_lone_spaces
            if _supports_word_splitting(SentencePieceProcessor(model_proto=definition))
            else keep_whole
        )
    config = json.loads(definition)
    normalizer, pre_tokenizer = (
        config[name] or {} for name in ("normalizer", "pre_tokenizer")
    )
    for token in config["added_tokens"]:
        is_bracketed = token["content"].startswith(("<", "[")) and token[
            "content"
        ].split() == [token["content"]]
        if not is_bracketed or token["lstrip"] or token["rstrip"]:
            return keep_whole
    first, *rest = pre_tokenizer.get("pretokenizers") or [pre_tokenizer]
    if any(step["type"] != "ByteLevel" for step in rest):
        return keep_whole
    if normalizer.get("normalizers") == _LOWERCASE_NORMALIZERS and first == _WORD_SPLIT:
        return cut_words
    is_byte_level = (
        first.get("type") == "ByteLevel"
        and first.get("use_regex", True)
        and not first["add_prefix_space"]
    )
    return cut_before_spaces if is_byte_level and not normalizer else keep_whole
