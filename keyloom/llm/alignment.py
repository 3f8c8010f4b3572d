"""Smith-Waterman local alignment of two sequences of word hashes."""

from collections.abc import Iterator

import numpy as np

MATCH, MISMATCH, GAP = 2, -1, -1
_START_BITS = 32


def align(query: np.ndarray, passage: np.ndarray) -> tuple[int, int, int]:
    """Return the best local alignment score for ``query``, with the alignment's start and end offsets in ``passage``.

    The score matrix is computed one row at a time. Each cell packs its alignment's start offset into the low bits, so
    taking a maximum propagates the offset and no traceback is needed. Ties are broken by picking the middle candidate.
    """
    zero_score_row = np.arange(len(passage) + 1)
    gap_costs = zero_score_row * (-GAP << _START_BITS)
    row = zero_score_row
    best_row = zero_score_row
    best_score = 0
    for word in query:
        diagonal = row[:-1] + np.where(
            passage == word, MATCH << _START_BITS, MISMATCH << _START_BITS
        )
        row = np.maximum(row + (GAP << _START_BITS), zero_score_row)
        np.maximum(row[1:], diagonal, out=row[1:])
        row = np.maximum.accumulate(row + gap_costs) - gap_costs
        if row.max() >> _START_BITS > best_score:
            best_score = int(row.max() >> _START_BITS)
            best_row = row
    ends = np.flatnonzero(best_row >> _START_BITS == best_score)
    end = int(ends[len(ends) // 2])
    return best_score, int(best_row[end]) & ((1 << _START_BITS) - 1), end


def find_alignments(
    query: np.ndarray, passage: np.ndarray, min_score: float
) -> Iterator[tuple[int, int, int]]:
    """Yield the best alignment, then recursively the best on either side, while they score at least ``min_score``."""
    pending_ranges = [(0, len(passage))]
    while pending_ranges:
        range_start, range_end = pending_ranges.pop()
        if MATCH * np.isin(passage[range_start:range_end], query).sum() >= min_score:
            score, start, end = align(query, passage[range_start:range_end])
            if score >= max(min_score, MATCH):
                yield score, range_start + start, range_start + end
                pending_ranges += [
                    (range_start, range_start + start),
                    (range_start + end, range_end),
                ]
