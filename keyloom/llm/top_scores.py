"""Top-k retrieval for one query and segment: term-at-a-time for short posting lists, document-at-a-time for long ones.

Short lists are first summed into accumulators, which form one additional list. Its upper bound is the true maximum
score, far tighter than the sum of the individual bounds. All lists are then traversed with MaxScore: once the lists
with the lowest bounds cannot jointly exceed the threshold, they become non-essential and are only probed for candidates
from the other lists.
"""

import heapq
from bisect import bisect_left, bisect_right
from collections.abc import Sequence
from functools import cached_property
from itertools import accumulate

import numpy as np

_END_SENTINEL = np.iinfo(np.int32).max


class ScoreList:
    """A non-empty posting list of ascending document IDs and their scores."""

    def __init__(self, doc_ids: np.ndarray, scores: np.ndarray):
        self.documents = doc_ids
        self.scores = scores
        self.bound = int(scores.max())

    @cached_property
    def walkable(self) -> tuple[memoryview, memoryview]:
        """Memory views of the document IDs and scores for scalar access, with a sentinel after the last ID."""
        return memoryview(
            np.append(self.documents.astype(np.int32), np.int32(_END_SENTINEL))
        ), memoryview(self.scores)


def accumulate_lists(lists: Sequence[ScoreList]) -> ScoreList:
    """Merge posting lists, summing the scores for each document."""
    doc_ids = np.concatenate([postings.documents for postings in lists])
    order = np.argsort(doc_ids, kind="stable")
    unique_ids, starts = np.unique(doc_ids[order], return_index=True)
    return ScoreList(
        unique_ids,
        np.add.reduceat(
            np.concatenate([postings.scores for postings in lists])[order], starts
        ),
    )


def select_top_documents(
    lists: Sequence[ScoreList], count: int, short: int, above: int = 0
) -> list[tuple[int, int]]:
    """Return ``(score, doc_id)`` for the top ``count`` documents scoring more than ``above``. Ties go to the lowest ID.

    Lists of up to ``short`` documents are accumulated first. This affects performance, but never the result.
    """
    to_traverse = [postings for postings in lists if len(postings.documents) > short]
    if short_lists := [
        postings for postings in lists if len(postings.documents) <= short
    ]:
        to_traverse.append(accumulators := accumulate_lists(short_lists))
        if len(accumulators.scores) >= count:
            # Raise the threshold: at least `count` documents reach this score before any long list is read.
            above = max(
                above, int(np.partition(accumulators.scores, -count)[-count]) - 1
            )
    return _max_score(
        sorted(to_traverse, key=lambda postings: postings.bound), count, above
    )


def _max_score(
    lists: Sequence[ScoreList], count: int, threshold: int
) -> list[tuple[int, int]]:
    cumulative_bounds = list(accumulate(postings.bound for postings in lists))
    first_essential = bisect_right(cumulative_bounds, threshold)
    if first_essential == len(lists):
        return []
    doc_ids, scores = zip(*(postings.walkable for postings in lists), strict=True)
    cursors = [0] * len(lists)
    current_ids = [ids[0] for ids in doc_ids]
    heap = []
    while (
        doc_id := min(current_ids[first_essential:], default=_END_SENTINEL)
    ) != _END_SENTINEL:
        score = 0
        for i in range(first_essential, len(lists)):
            if current_ids[i] == doc_id:
                score += scores[i][cursors[i]]
                cursors[i] += 1
                current_ids[i] = doc_ids[i][cursors[i]]
        for i in reversed(range(first_essential)):
            if score + cumulative_bounds[i] <= threshold:
                break
            cursor = cursors[i] = bisect_left(doc_ids[i], doc_id, cursors[i])
            if doc_ids[i][cursor] == doc_id:
                score += scores[i][cursor]
        if score > threshold:
            (heapq.heappush if len(heap) < count else heapq.heapreplace)(
                heap, (score, -doc_id)
            )
            if len(heap) == count:
                threshold = heap[0][0]
                first_essential = bisect_right(cumulative_bounds, threshold)
    return [(score, -negated_id) for score, negated_id in sorted(heap, reverse=True)]
