"""Build a shard's suffix array and longest common prefix (LCP) array by external-memory induced sorting.

This follows Bingmann, Fischer and Osipov, "Inducing suffix and LCP arrays in external memory". A suffix is *S-type* if
it sorts before the next suffix in the text, and *L-type* otherwise. An S-type suffix preceded by an L-type one is a
leftmost S-type (*LMS*) suffix; their positions are stored in ``valleys``. Once the LMS suffixes are sorted, one pass
over a priority queue induces the order of the L-type suffixes, and a second pass that of the S-type suffixes. The LMS
suffixes are sorted by assigning each LMS substring a lexicographic name and recursing on the reduced string of names.

Each suffix is packed into a 64-bit tuple of its position and its LCP with the preceding suffix in sort order.
The queues and every array that grows with the text are on disk, and at most a few blocks are in memory at a time.
"""

from collections.abc import Iterable, Iterator
from itertools import chain

import numpy as np

from keyloom.llm.spill import DiskQueue, iter_blocks, spill_blocks, memmap_zeros

_PREFIX_BITS = 16
# Runs of a repeated symbol are expanded in one step, up to this multiple of their mean length.
_COPIES_TRIED = 8
MAX_DEPTH = (1 << _PREFIX_BITS) - 2


def sort_suffixes(
    text: np.ndarray, depth: int, block: int = 1 << 19
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield the suffix array and LCP array of the byte array ``text``, ``block`` entries at a time.

    Only the first ``depth`` bytes are compared: LCP values are capped at ``depth``, and the order of suffixes that tie
    at that depth is unspecified.
    """
    if not 0 < depth <= MAX_DEPTH:
        raise ValueError(f"depth must be from 1 to {MAX_DEPTH}")
    return map(
        _unpack, _RecursionLevel(text, 256, depth, block).sort() if len(text) else ()
    )


def rank_prefixes(
    suffixes: Iterable[tuple[np.ndarray, np.ndarray]], depth: int
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Replace each sorted suffix's LCP with the 1-based dense rank of its first ``depth`` symbols."""
    last_rank = 0
    for positions, lcps in suffixes:
        ranks = last_rank + np.cumsum(lcps < depth)
        yield positions, ranks
        last_rank = ranks[-1]


def _pack(positions: np.ndarray, lcps: np.ndarray | int) -> np.ndarray:
    return positions << _PREFIX_BITS | lcps


def _unpack(tuples: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    return tuples >> _PREFIX_BITS, tuples.astype(np.uint16)


def _lag(fill_value: int, values: np.ndarray) -> np.ndarray:
    """Shift ``values`` right by one, using ``fill_value`` as the first entry."""
    shifted = np.empty_like(values)
    shifted[:1], shifted[1:] = fill_value, values[:-1]
    return shifted


class _EnqueueBatch:
    """A batch of suffixes to enqueue. ``order`` stably sorts them by bucket in the direction of the pass.

    ``heads`` and ``tails`` hold the first and last index of each ``distinct`` bucket in that order.
    """

    def __init__(self, buckets: np.ndarray, falling: bool):
        sort_keys = ~buckets if falling else buckets
        count = len(buckets)
        if sort_keys.itemsize <= 2:
            self.order = sort_keys.argsort(kind="stable")
        else:
            # Stable sort is only fast for narrow integers. Wider keys get their index in the low bits as a tiebreaker.
            bits = count.bit_length()
            self.order = np.sort(
                sort_keys.astype(np.int64) << bits | np.arange(count)
            ) & ((1 << bits) - 1)
        buckets = buckets.take(self.order)
        boundaries = np.ones(count + 1, bool)
        np.not_equal(buckets[1:], buckets[:-1], out=boundaries[1:-1])
        (boundaries,) = boundaries.nonzero()
        self.heads = boundaries[:-1]
        self.tails = boundaries[1:] - 1
        self.distinct = buckets.take(self.heads).astype(np.int64)

    def claim(self, next_priorities: np.ndarray) -> np.ndarray:
        """Allocate each suffix the next free priority in its bucket, updating ``next_priorities`` in place."""
        starts = next_priorities.take(self.distinct)
        counts = self.tails - self.heads + 1
        next_priorities[self.distinct] = starts + counts
        return (starts - self.heads).repeat(counts) + np.arange(len(self.order))

    def follow(self, values: np.ndarray, last_values: np.ndarray) -> np.ndarray:
        """Lag ``values`` by one within each bucket. ``last_values`` carries each bucket's last value across calls."""
        lagged = _lag(0, values)
        lagged[self.heads] = last_values.take(self.distinct)
        last_values[self.distinct] = values.take(self.tails)
        return lagged


class _TieTracker:
    """Tracks only whether adjacent suffixes in a bucket tie, which they do if the parents that induced them tied."""

    def __init__(self, bucket_count: int, depth: int):
        self._depth = depth
        self._runs = 0
        self._last_runs = memmap_zeros(bucket_count, np.int64)

    def induce(
        self, lcps: np.ndarray, parents: np.ndarray, batch: _EnqueueBatch
    ) -> np.ndarray:
        """Consume the popped ``lcps`` and return ``depth`` for each tied suffix induced by ``parents``, otherwise 0."""
        run_ids = (lcps < self._depth).cumsum()
        parent_run_ids = run_ids.take(parents) + self._runs
        self._runs += int(run_ids[-1])
        return (
            parent_run_ids == batch.follow(parent_run_ids, self._last_runs)
        ) * np.uint16(self._depth)


class _LcpTracker:
    """Computes the LCP of adjacent suffixes in a bucket as one plus the minimum LCP between their parents.

    Earlier batches are reduced to a monotonic stack of the values lower than all later ones, at most one per length.
    """

    def __init__(self, bucket_count: int, depth: int):
        self._depth = depth
        self._popped = 1
        self._last_ranks = memmap_zeros(bucket_count, np.int64)
        self._low_ranks = np.empty(0, np.int64)
        self._low_values = np.empty(0, np.uint16)

    def induce(
        self, lcps: np.ndarray, parents: np.ndarray, batch: _EnqueueBatch
    ) -> np.ndarray:
        """Consume the popped ``lcps`` and return the LCPs of the ``batch`` induced by ``parents``."""
        stack_size = len(self._low_values)
        values = np.concatenate([self._low_values, lcps])
        prev_ranks = batch.follow(parents + self._popped, self._last_ranks)
        starts = prev_ranks + (stack_size - self._popped + 1)
        starts[batch.heads] = self._low_ranks.searchsorted(
            prev_ranks.take(batch.heads), "right"
        )
        induced_lcps = np.minimum(
            _range_minima(values, starts, parents + (stack_size + 1)) + 1, self._depth
        )

        keep = np.ones(len(values), bool)
        np.less(values[:-1], np.minimum.accumulate(values[:0:-1])[::-1], out=keep[:-1])
        self._low_ranks = np.concatenate(
            [
                self._low_ranks[keep[:stack_size]],
                keep[stack_size:].nonzero()[0] + self._popped,
            ]
        )
        self._low_values = values[keep]
        self._popped += len(lcps)
        return induced_lcps


def _range_minima(
    values: np.ndarray, starts: np.ndarray, ends: np.ndarray
) -> np.ndarray:
    """Return the minimum of each ``values[start:end]``, using a sparse table of power-of-two ranges."""
    table = np.empty((len(values).bit_length(), len(values)), values.dtype)
    table[0] = values
    for level in range(1, len(table)):
        half = 1 << (level - 1)
        np.minimum(
            table[level - 1, :-half], table[level - 1, half:], out=table[level, :-half]
        )
    # Extract the float64 exponent to get floor(log2(length)).
    levels = ((ends - starts).astype(np.float64).view(np.int64) >> 52) - 1023
    row_offsets = levels * len(values)
    return np.minimum(
        table.take(row_offsets + starts), table.take(row_offsets + ends - (1 << levels))
    )


class _RecursionLevel:
    """One level of the recursion. A suffix's *bucket* is twice its first symbol, plus one if the suffix is S-type."""

    def __init__(self, text: np.ndarray, alphabet_size: int, depth: int, block: int):
        self.text = text
        self.depth = depth
        self.block = block
        self.bucket_count = 2 * alphabet_size
        self.buckets = self._classify()
        self.valleys = spill_blocks(self._find_valleys(), np.int64)
        self.bucket_sizes = self._count(iter_blocks(self.buckets, block))
        self.valley_counts = self._count(
            self.buckets[lms] for lms in iter_blocks(self.valleys, block)
        )

    def sort(self) -> Iterator[np.ndarray]:
        """Yield all suffixes in ascending order, as blocks of packed tuples."""
        return self._induce(self._sorted_valleys(), exact=True)

    def _classify(self) -> np.ndarray:
        buckets = memmap_zeros(len(self.text), np.min_scalar_type(self.bucket_count))
        next_symbol, next_is_s_type = -1, False
        for end in range(len(self.text), 0, -self.block):
            block_slice = slice(max(end - self.block, 0), end)
            reversed_text = self.text[block_slice][::-1].astype(np.int64)
            next_symbols = _lag(next_symbol, reversed_text)
            # In a run of a repeated symbol, every suffix has the same type as the last one.
            changes = reversed_text != next_symbols
            is_s_type = np.append(
                next_is_s_type, (reversed_text < next_symbols)[changes]
            )[np.cumsum(changes)]
            buckets[block_slice] = (2 * reversed_text + is_s_type)[::-1]
            next_symbol = reversed_text[-1]
            next_is_s_type = is_s_type[-1]
        return buckets

    def _find_valleys(self) -> Iterator[np.ndarray]:
        for start in range(0, len(self.text), self.block):
            is_s_type = self.buckets[start : start + self.block + 1] & 1
            yield np.flatnonzero(is_s_type[1:] > is_s_type[:-1]) + (start + 1)

    def _count(self, blocks: Iterable[np.ndarray]) -> np.ndarray:
        counts = memmap_zeros(self.bucket_count, np.int64)
        for buckets in blocks:
            np.add.at(counts, buckets, 1)
        return counts

    def _name_valleys(self) -> tuple[np.ndarray, int]:
        """Name each LMS substring by its rank. Return the reduced string and the number of distinct names."""
        # Seed the LMS suffixes of each bucket as ties, so they remain tied only if their LMS substrings are equal.
        seeds = (
            _pack(lms, self.depth) for lms in iter_blocks(self.valleys, self.block)
        )
        # LMS positions are never adjacent, so position // 2 is a unique index.
        names = memmap_zeros(
            len(self.text) // 2 + 1, np.min_scalar_type(len(self.valleys))
        )
        num_names = last_run_id = 0
        sorted_blocks = map(_unpack, self._induce(seeds, exact=False))
        for positions, run_ids in rank_prefixes(sorted_blocks, self.depth):
            is_lms = (
                self.buckets.take(positions) & 1 > self.buckets.take(positions - 1) & 1
            ) & (positions > 0)
            if len(run_ids := run_ids.compress(is_lms)):
                ranks = num_names + np.cumsum(run_ids != _lag(last_run_id, run_ids))
                names[positions.compress(is_lms) >> 1] = ranks - 1
                num_names = int(ranks[-1])
                last_run_id = run_ids[-1]
        return (
            spill_blocks(
                (names[lms >> 1] for lms in iter_blocks(self.valleys, self.block)),
                names.dtype,
            ),
            num_names,
        )

    def _sorted_valleys(self) -> Iterator[np.ndarray]:
        names, num_names = self._name_valleys()
        if num_names < len(names):
            # Each name covers at least two symbols, so half the comparison depth is enough.
            return self._expand(
                _RecursionLevel(
                    names, num_names, (self.depth + 1) // 2, self.block
                ).sort()
            )
        order = memmap_zeros(num_names, np.int64)
        for start in range(0, num_names, self.block):
            ranks = names[start : start + self.block]
            order[ranks] = _pack(np.arange(start, start + len(ranks)), 0)
        return self._expand(iter_blocks(order, self.block))

    def _expand(self, reduced_suffixes: Iterable[np.ndarray]) -> Iterator[np.ndarray]:
        """Map the reduced string's sorted suffixes and LCPs back to LMS positions and LCPs in this level's text."""
        last_position = len(self.text)
        for lms_indices, reduced_lcps in map(_unpack, reduced_suffixes):
            positions = self.valleys[lms_indices]
            min_lcps = (
                self.valleys.take(lms_indices + reduced_lcps, mode="clip") - positions
            )
            yield _pack(
                positions,
                self._compare(_lag(last_position, positions), positions, min_lcps),
            )
            last_position = positions[-1]

    def _compare(
        self, left: np.ndarray, right: np.ndarray, min_lcps: np.ndarray | int
    ) -> np.ndarray:
        """Compute the LCP of each pair of suffixes, starting from the known lower bounds ``min_lcps``."""
        limits = np.minimum(len(self.text) - np.maximum(left, right), self.depth)
        lcps = np.minimum(min_lcps, limits)
        active = np.flatnonzero(lcps < limits)
        while len(active):
            offsets = lcps[active]
            active = active[
                self.text[left[active] + offsets] == self.text[right[active] + offsets]
            ]
            lcps[active] += 1
            active = active[lcps[active] < limits[active]]
        return lcps

    def _induce(
        self, lms_blocks: Iterable[np.ndarray], exact: bool
    ) -> Iterator[np.ndarray]:
        l_pass = self._sweep(lms_blocks, falling=False, exact=exact)
        l_type = self._turn(
            spill_blocks(
                (tuples.compress(buckets & 1 == 0) for tuples, buckets in l_pass),
                np.int64,
            )
        )
        s_pass = self._sweep(l_type, falling=True, exact=exact)
        return self._turn(spill_blocks((tuples for tuples, _ in s_pass), np.int64))

    def _turn(self, tuples: np.ndarray) -> Iterator[np.ndarray]:
        """Yield the tuples in reverse order, realigning each LCP to refer to the suffix's new predecessor."""
        last_lcp = 0
        for positions, lcps in map(_unpack, iter_blocks(tuples[::-1], self.block)):
            yield _pack(positions, _lag(last_lcp, lcps))
            last_lcp = lcps[-1]

    def _first_priorities(self, falling: bool) -> tuple[np.ndarray, int]:
        """Return a pass's bucket start offsets and total size. An ascending pass excludes non-LMS S-type suffixes."""
        offsets = memmap_zeros(self.bucket_count, np.int64)
        total = 0
        step = -1 if falling else 1
        for start in range(0, self.bucket_count, 2 * self.block)[::step]:
            block_slice = slice(start, start + 2 * self.block)
            sizes = self.bucket_sizes[block_slice].copy()
            if not falling:
                sizes[1::2] = self.valley_counts[block_slice][1::2]
            offsets[block_slice] = total + np.cumsum(sizes[::step])[::step] - sizes
            total += int(sizes.sum())
        return offsets, total

    def _sweep(
        self, seeds: Iterable[np.ndarray], falling: bool, exact: bool
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Run one induction pass: pop suffixes in order, pushing the one at ``position - 1`` if it comes later.

        Yields the packed tuples and their buckets. Unless ``exact``, the first suffix of each bucket gets an LCP of 0.
        """
        next_priorities, size = self._first_priorities(falling)
        queue = DiskQueue(size, self.block)
        tracker = (_LcpTracker if exact else _TieTracker)(self.bucket_count, self.depth)
        # Seed the last suffix explicitly, since there is no shorter suffix to induce it.
        for tuples in chain(
            seeds, [] if falling else [_pack(np.array([len(self.text) - 1]), 0)]
        ):
            batch = _EnqueueBatch(self.buckets.take(tuples >> _PREFIX_BITS), falling)
            queue.push(batch.claim(next_priorities), tuples.take(batch.order))

        last_position = len(self.text)
        last_bucket = self.bucket_count
        for positions, lcps in map(_unpack, queue.drain()):
            buckets = self.buckets.take(positions)
            pred_buckets = self.buckets.take(positions - 1)
            num_popped = len(positions)
            bucket_diff = buckets ^ _lag(last_bucket, buckets)
            lcps *= bucket_diff == 0
            # Suffixes at a symbol's L/S boundary share a run of that symbol, so their LCP must be computed directly.
            if exact and len(boundaries := (bucket_diff == 1).nonzero()[0]):
                lcps[boundaries] = self._compare(
                    _lag(last_position, positions)[boundaries], positions[boundaries], 1
                )

            (run_parents,) = ((pred_buckets == buckets[-1]) & (positions > 0)).nonzero()
            if (
                len(run_parents)
                and buckets[-1] & 1 == falling
                and len(bucket_starts := bucket_diff.nonzero()[0])
            ):
                positions, lcps = self._round_off(
                    positions, lcps, run_parents, bucket_starts[-1], queue.room
                )
            if size_delta := len(positions) - num_popped:
                queue.shift(size_delta)
                buckets = self.buckets.take(positions)
                pred_buckets = self.buckets.take(positions - 1)
            last_position = positions[-1]
            last_bucket = buckets[-1]
            yield _pack(positions, lcps), buckets

            (parents,) = ((pred_buckets & 1 == falling) & (positions > 0)).nonzero()
            batch = _EnqueueBatch(pred_buckets.take(parents), falling)
            parents = parents.take(batch.order)
            tuples = _pack(
                positions.take(parents) - 1, tracker.induce(lcps, parents, batch)
            )
            # If the popped batch was extended, it already includes the first induced suffixes, so skip those.
            queue.push(
                batch.claim(next_priorities)[max(size_delta, 0) :],
                tuples[max(size_delta, 0) :],
            )

    def _round_off(
        self,
        positions: np.ndarray,
        lcps: np.ndarray,
        parents: np.ndarray,
        bucket_start: int,
        capacity: int,
    ) -> tuple[np.ndarray, np.ndarray]:
        """Complete or defer the batch's last bucket, starting at ``bucket_start``, if it induces suffixes into itself.

        Suffixes that only prepend repeats of a symbol to others in its bucket sort by repeat count, then by the order
        of those others. They are added in one step here, since the queue would need one batch per repeat count.
        """
        remaining = int(self.bucket_sizes[self.buckets[positions[-1]]]) - (
            len(positions) - bucket_start
        )
        if parents[-1] < bucket_start or remaining > capacity:
            return positions, lcps
        if parents[0] < bucket_start:
            return positions[:bucket_start], lcps[:bucket_start]
        repeats = np.arange(
            1,
            min(remaining - len(parents), _COPIES_TRIED * remaining // len(parents))
            + 2,
        )
        candidates = positions[parents] - repeats[:, None]
        symbol = self.text[positions[-1]]
        in_run = np.logical_and.accumulate(
            (candidates >= 0) & (self.text.take(candidates, mode="clip") == symbol)
        )
        rows, columns = in_run.nonzero()
        sources = parents[columns]
        new_lcps = repeats[rows]
        same_row = rows == _lag(-1, rows)
        new_lcps[same_row] += _range_minima(
            lcps, _lag(0, sources)[same_row] + 1, sources[same_row] + 1
        )
        new_lcps = np.minimum(new_lcps, self.depth).astype(np.uint16)
        return np.append(positions, candidates[in_run]), np.append(lcps, new_lcps)
