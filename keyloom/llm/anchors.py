"""Split texts into overlapping segments so that identical byte windows fall in segments with the same anchor.

A window's anchor is its minimizer: the minimum hash of its fixed-length substrings. It depends only on the window's
content, and adjacent windows usually share it. A segment is a run of consecutive windows with the same anchor.
"""

from typing import NamedTuple

import numpy as np

from keyloom.llm.words import concat_aranges, mix64

_BYTE_HASHES = mix64(np.arange(1, 257, dtype=np.uint64))
_WINDOWS_PER_BATCH = 1 << 15


class TextSegments(NamedTuple):
    """Arrays with one entry per segment. Only ``periodic`` segments, whose anchor recurs, can have internal repeats."""

    texts: np.ndarray
    starts: np.ndarray
    lengths: np.ndarray
    anchors: np.ndarray
    periodic: np.ndarray


def _doubling_offsets(length: int) -> list[int]:
    """Return the offsets for merging overlapping spans by doubling, from one element up to ``length`` elements."""
    return [
        min(1 << level, length - (1 << level))
        for level in range((length - 1).bit_length())
    ]


def _compute_anchors(
    content: np.ndarray, window_size: int, anchor: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return each window's anchor and whether it occurs at the start of the window."""
    hashes = _BYTE_HASHES.take(content)
    for factor, step in zip(
        _BYTE_HASHES | np.uint64(1), _doubling_offsets(anchor), strict=False
    ):
        hashes = hashes[:-step] * factor + (hashes[step:] ^ (hashes[step:] >> 32))
    minimizers = hashes
    for step in _doubling_offsets(window_size - anchor + 1):
        minimizers = np.minimum(minimizers[:-step], minimizers[step:])
    return minimizers, minimizers == hashes[: len(minimizers)]


def split_into_segments(
    content: np.ndarray, offsets: np.ndarray, window_size: int, anchor: int
) -> TextSegments:
    """Split each text ``content[offsets[i]:offsets[i + 1]]`` so that every window belongs to exactly one segment."""
    last_window_starts = offsets[1:] - window_size
    has_full_window = last_window_starts >= offsets[:-1]
    boundaries = np.sort(
        np.concatenate(
            [offsets[:-1][has_full_window], last_window_starts[has_full_window] + 1]
        )
    )
    starts = [boundaries[:0]]
    anchors = [np.empty(0, np.uint64)]
    repeat_positions = [boundaries[:0]]
    window_count = len(content) - window_size + 1
    for batch_start in range(0, window_count, _WINDOWS_PER_BATCH):
        # Start each batch one window early to detect an anchor change at the batch boundary.
        read_start = max(batch_start - 1, 0)
        batch_end = min(batch_start + _WINDOWS_PER_BATCH, window_count)
        minimizers, starts_with_anchor = _compute_anchors(
            content[read_start : batch_end + window_size - 1], window_size, anchor
        )
        is_run_start = np.append(False, minimizers[1:] != minimizers[:-1])
        is_run_start[
            boundaries[slice(*np.searchsorted(boundaries, [batch_start, batch_end]))]
            - read_start
        ] = True
        starts.append(np.flatnonzero(is_run_start) + read_start)
        anchors.append(minimizers[starts[-1] - read_start])
        repeat_positions.append(
            np.flatnonzero(starts_with_anchor[:-1] & ~is_run_start[1:]) + read_start
        )
    starts, anchors, repeat_positions = map(
        np.concatenate, (starts, anchors, repeat_positions)
    )
    ends = np.append(starts[1:], window_count)[: len(starts)]
    text_indices = np.searchsorted(offsets, starts, "right") - 1
    is_periodic = np.searchsorted(repeat_positions, ends) > np.searchsorted(
        repeat_positions, starts
    )

    # Drop windows that cross a text boundary, and split runs longer than the window size into multiple segments.
    segment_counts = np.where(
        starts <= last_window_starts[text_indices], -((starts - ends) // window_size), 0
    )
    run_indices = np.repeat(np.arange(len(starts)), segment_counts)
    starts = starts[run_indices] + concat_aranges(segment_counts) * window_size
    lengths = np.minimum(ends[run_indices] - starts, window_size) + window_size - 1
    return TextSegments(
        text_indices[run_indices],
        starts - offsets[text_indices[run_indices]],
        lengths,
        anchors[run_indices],
        is_periodic[run_indices],
    )
