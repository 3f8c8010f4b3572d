"""Persistent symbol sequences that share prefixes and can be compared without being materialized.

A trail stores its last symbol and a parent pointer, so appending copies nothing. It also stores pointers to its
ancestors 2, 4, 8, ... steps back (binary lifting) and a rolling hash of its symbols. Comparison binary-searches those
pointers for the first mismatch and then verifies it, so hash collisions affect performance but not ordering.
"""

from collections.abc import Iterable, Mapping
from typing import NamedTuple

_HASH_BASE = 0x1F3D5B79A2C4E687
MODULUS = (1 << 61) - 1


class Trail:
    """An immutable sequence of small integers. ``Trail()`` is the empty sequence."""

    __slots__ = ("ancestors", "digest", "length", "symbol")

    def __init__(self, before: "Trail | None" = None, symbol: int = 0):
        self.symbol = symbol
        self.length = 0
        self.digest = 0
        self.ancestors = []
        if before is not None:
            self.length = before.length + 1
            self.digest = (before.digest * _HASH_BASE + symbol + 1) % MODULUS
            self.ancestors.append(before)
            for level in range(self.length.bit_length() - 1):
                self.ancestors.append(self.ancestors[level].ancestors[level])

    def beginning(self, length: int) -> "Trail":
        """Return the prefix containing the first ``length`` symbols."""
        trail = self
        while excess := trail.length - length:
            trail = trail.ancestors[excess.bit_length() - 1]
        return trail

    def symbols(self) -> list[int]:
        """Return all symbols in order."""
        symbols, trail = [], self
        while trail.length:
            symbols.append(trail.symbol)
            trail = trail.ancestors[0]
        return symbols[::-1]

    def __lt__(self, other: "Trail") -> bool:
        """Return whether this trail sorts lexicographically before ``other``."""
        length = min(self.length, other.length)
        left = self.beginning(length)
        right = other.beginning(length)
        if left is right or not length:
            return self.length < other.length
        for level in reversed(range(len(left.ancestors))):
            if (
                level < len(left.ancestors)
                and left.ancestors[level].digest != right.ancestors[level].digest
            ):
                left = left.ancestors[level]
                right = right.ancestors[level]
        # Matching hashes may be a collision. Only a shared parent object guarantees that the prefixes are equal.
        if left.ancestors[0] is right.ancestors[0] and left.symbol != right.symbol:
            return left.symbol < right.symbol
        return self.symbols() < other.symbols()


class Transition(NamedTuple):
    """A weighted state transition that appends a symbol to the trail."""

    source: int
    target: int
    cost: int
    symbol: int


def advance(
    best: Mapping[int, tuple[int, Trail]],
    transitions: Iterable[Transition],
    out: dict[int, tuple[int, Trail]],
) -> dict:
    """Apply ``transitions`` to ``best``, updating ``out`` in place with the minimum (cost, trail) for each state.

    No trail may be a prefix of another that reaches the same state at the same cost. Their order is then preserved
    under any suffix, so keeping one trail per state is sufficient.
    """
    for source, target, cost, symbol in transitions:
        if source in best:
            source_cost, trail = best[source]
            current = out.get(target)
            if current is None or source_cost + cost <= current[0]:
                candidate = (source_cost + cost, Trail(trail, symbol))
                out[target] = candidate if current is None else min(current, candidate)
    return out
