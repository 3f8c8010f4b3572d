"""Vectorised tokenisation of text batches into arrays of word offsets and 64-bit hashes."""

from collections.abc import Sequence
from functools import cache, cached_property

import numpy as np
import regex

SPACE, SYMBOL, IDEOGRAPH, DIGIT, UPPER, LOWER = range(6)

# Later patterns take precedence. Scripts written without spaces produce one word per character.
_KIND_PATTERNS = {
    SPACE: r"\s+",
    LOWER: r"[\p{L}\p{M}]+",
    UPPER: r"[\p{Lu}\p{Lt}]+",
    DIGIT: r"\p{N}+",
    IDEOGRAPH: r"[\p{Han}\p{Hiragana}\p{Katakana}\p{Thai}\p{Lao}\p{Khmer}\p{Myanmar}]+",
}
_HASH_BASE = 0x9E3779B97F4A7C15


@cache
def _character_tables() -> tuple[np.ndarray, np.ndarray]:
    """Build lookup tables for the character class and lowercase form of every code point."""
    lowercase = np.arange(0x110000, dtype="<u4")
    characters = lowercase.tobytes().decode("utf-32-le", "surrogatepass")
    kinds = np.full(len(lowercase), SYMBOL, np.uint8)
    for kind, pattern in _KIND_PATTERNS.items():
        for match in regex.finditer(pattern, characters):
            kinds[match.start() : match.end()] = kind
    for code_point in np.flatnonzero(kinds == UPPER):
        lowercase[code_point] = ord(characters[code_point].lower()[0])
    return kinds, lowercase


def mix64(values: np.ndarray) -> np.ndarray:
    """Mix the bits of unsigned 64-bit values with the SplitMix64 finaliser."""
    values = (values ^ (values >> 30)) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> 27)) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> 31)


def distinct(values: np.ndarray) -> np.ndarray:
    """Return the distinct values in ascending order. For hashes, this is several times faster than ``numpy.unique``."""
    ordered = np.sort(values)
    return np.append(ordered[:1], ordered[1:][ordered[1:] != ordered[:-1]])


def concat_aranges(counts: np.ndarray) -> np.ndarray:
    """Concatenate ``arange(count)`` for each count in ``counts``."""
    return np.arange(counts.sum()) - np.repeat(np.cumsum(counts) - counts, counts)


def _hash_ranges(
    values: np.ndarray, starts: np.ndarray, *ends: np.ndarray
) -> list[np.ndarray]:
    """Hash each ``values[start:end]``, returning one array per array of ends. Hashes are position-independent."""
    size = len(values)
    powers = np.cumprod(np.full(size + 1, _HASH_BASE, np.uint64))
    prefix_sums = np.zeros(size + 1, np.uint64)
    np.cumsum(values * powers[:-1], out=prefix_sums[1:])
    shift_factors = powers[size - starts] * np.uint64(pow(_HASH_BASE, -size, 1 << 64))
    return [
        mix64((prefix_sums[end] - prefix_sums[starts]) * shift_factors) for end in ends
    ]


class HashIndex:
    """A sorted set of 64-bit hashes, indexed by rank. A prefilter on the leading bits rejects most non-members."""

    def __init__(self, hashes: np.ndarray):
        self.hashes = distinct(hashes)
        bits = min(max(len(self.hashes).bit_length() + 4, 16), 26)
        self._shift = np.uint64(64 - bits)
        self._occupied = np.zeros(1 << bits, bool)
        self._occupied[self.hashes >> self._shift] = True

    def __len__(self) -> int:
        return len(self.hashes)

    def find(self, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Look up ``hashes`` and return each match's position in the input and index in the set."""
        positions = np.flatnonzero(
            self._occupied.take((hashes >> self._shift).view(np.int64))
        )
        candidates = hashes[positions]
        indices = np.searchsorted(self.hashes, candidates)
        found = self.hashes.take(indices, mode="clip") == candidates
        return positions[found], indices[found]


class Words:
    """Tokenises ``texts`` into alphanumeric runs. With ``symbols``, each remaining visible character is also a word.

    The texts are concatenated into one buffer, each followed by a newline. ``starts`` and ``ends`` are word offsets in
    that buffer, ``text_starts`` holds each text's offset, and ``first_words`` holds the index of its first word.
    """

    def __init__(self, texts: Sequence[str], symbols: bool = False):
        self.points = np.frombuffer(
            "\n".join([*texts, ""]).encode("utf-32-le", "surrogatepass"), "<u4"
        )
        self.kinds = _character_tables()[0].take(self.points)
        is_alnum = self.kinds >= DIGIT
        is_continuation = np.zeros(len(self.points) + 1, bool)
        is_continuation[1:-1] = is_alnum[1:] & is_alnum[:-1]
        in_word = self.kinds >= (SYMBOL if symbols else IDEOGRAPH)
        self.starts = np.flatnonzero(in_word & ~is_continuation[:-1])
        self.ends = np.flatnonzero(in_word & ~is_continuation[1:]) + 1
        self.text_starts = np.cumsum([0, *(len(text) + 1 for text in texts)])
        self.first_words = np.searchsorted(self.starts, self.text_starts)

    @cached_property
    def text_of(self) -> np.ndarray:
        """The index of the text containing each word."""
        return np.repeat(
            np.arange(len(self.first_words) - 1), np.diff(self.first_words)
        )

    @cached_property
    def hashes(self) -> np.ndarray:
        """The case-insensitive hash of each word."""
        return self._hashes_up_to(self.ends)[0]

    def stems(self, lengths: Sequence[int]) -> list[np.ndarray]:
        """Return the hashes of all words truncated to each of ``lengths``."""
        return self._hashes_up_to(
            *(np.minimum(self.ends, self.starts + length) for length in lengths)
        )

    def grams(self, offsets: Sequence[int]) -> tuple[np.ndarray, np.ndarray]:
        """Return the first word index and hash of each n-gram within a text, given ascending word ``offsets``.

        For example, ``(0, 1, 2)`` gives trigrams and ``(0, 2)`` gives bigrams that skip one word.
        """
        count = max(len(self.starts) - offsets[-1], 0)
        gram_hashes = np.zeros(count, np.uint64)
        for offset in offsets:
            gram_hashes += self.hashes[offset : offset + count] * np.uint64(
                pow(_HASH_BASE, offset, 1 << 64)
            )
        start_indices = np.flatnonzero(
            self.text_of[:count] == self.text_of[offsets[-1] :]
        )
        return start_indices, gram_hashes[start_indices]

    def _hashes_up_to(self, *ends: np.ndarray) -> list[np.ndarray]:
        return _hash_ranges(
            _character_tables()[1].take(self.points), self.starts, *ends
        )
