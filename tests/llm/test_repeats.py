"""Tests for substring deduplication: the disk queue, suffix sort and end-to-end search, checked against brute force."""

import hashlib
import os
import random
import re
import tracemalloc
from collections import Counter
from itertools import pairwise

import numpy as np
import pytest

from keyloom.llm.anchors import split_into_segments
from keyloom.llm.repeats import RepeatSearch, remove_repeats
from keyloom.llm.reports import repeated_bytes
from keyloom.llm.spill import DiskQueue, spill_blocks
from keyloom.llm.suffix_sort import sort_suffixes
from tests.helpers import collect_rows
from tests.llm.helpers import (
    documents,
    edge_case_rows,
    random_text,
    sample_dir,
    read_sample_rows,
    with_extra_columns,
)


def brute_force(texts, window):
    """Yield each text's repeated byte spans and the bytes that remain after removing them."""
    contents = [(text or "").encode() for text in texts]
    windows = [
        [content[start : start + window] for start in range(len(content) - window + 1)]
        for content in contents
    ]
    counts = Counter(value for values in windows for value in values)
    for content, values in zip(contents, windows, strict=True):
        repeat_mask = bytearray(len(content))
        for start, value in enumerate(values):
            if counts[value] > 1:
                repeat_mask[start : start + window] = b"\1" * window
        kept = bytes(
            byte
            for byte, is_repeated in zip(content, repeat_mask, strict=True)
            if not is_repeated
        )
        yield tuple(match.span() for match in re.finditer(b"\1+", repeat_mask)), kept


def assert_equals_brute_force(docs_df, search):
    actual = remove_repeats(docs_df, search).select("text", "repeats", "kept").collect()
    assert len(actual) == docs_df.count()
    expected = brute_force([row.text for row in actual], search.window)
    assert [
        (tuple(map(tuple, row.repeats)), bytes(row.kept)) for row in actual
    ] == list(expected)


def test_disk_queue_drains_spilled_values_in_priority_order():
    queue = DiskQueue(1000, page_size=32)
    for priorities in np.split(np.random.default_rng(1).permutation(1000), 50):
        queue.push(np.sort(priorities), 7 * np.sort(priorities))
    assert np.concatenate(list(queue.drain())).tolist() == list(range(0, 7000, 7))
    assert queue.spilled_values > 900
    with pytest.raises(LookupError):
        list(DiskQueue(1, 32).drain())


def edge_case_texts():
    rng, fibonacci = random.Random(2), [b"a", b"ab"]
    while len(fibonacci[-1]) < 200:
        fibonacci.append(fibonacci[-1] + fibonacci[-2])
    yield from (
        b"\0",
        b"a" * 70,
        b"ab" * 40,
        bytes(range(256)),
        bytes(range(255, -1, -1)),
        b"mississippi",
        fibonacci[-1],
    )
    for _ in range(25):
        text = b"".join(
            rng.choice((b"\0", b"b", b"\xff")) * rng.randint(1, 3)
            for _ in range(rng.randint(1, 40))
        )
        yield text + text[: rng.randrange(60)] + text


@pytest.mark.parametrize(
    ("depth", "block"), [(1000, 1000), (1000, 7), (5, 16), (1, 64)]
)
def test_suffix_and_lcp_arrays_match_naive_sort(depth, block):
    assert not list(sort_suffixes(np.empty(0, np.uint8), depth, block))
    for text in edge_case_texts():
        positions, lcp = map(
            np.concatenate,
            zip(
                *sort_suffixes(np.frombuffer(text, np.uint8), depth, block), strict=True
            ),
        )
        keys = [text[position : position + depth] for position in positions]
        assert sorted(positions) == list(range(len(text))) and keys == sorted(keys)
        assert lcp.tolist() == [
            0,
            *(len(os.path.commonprefix(pair)) for pair in pairwise(keys)),
        ]


def test_shard_sort_peak_memory_is_under_half_of_suffix_array_size():
    text = spill_blocks(
        [np.random.default_rng(3).integers(0, 4, 100_000)] * 4, np.uint8
    )
    tracemalloc.start()
    repeat_count = sum(
        int((lcp == 50).sum()) for _, lcp in sort_suffixes(text, 50, block=2048)
    )
    peak_bytes = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert repeat_count == 300_000 - 49 and peak_bytes < 8 * len(text) / 2


@pytest.mark.parametrize("anchor", [1, 5, 20])
def test_each_window_belongs_to_one_segment_with_content_defined_anchor(anchor):
    rng = random.Random(4)
    texts = [
        b"",
        b"short",
        random_text(rng, 9000).encode(),
        b"a" * 1500,
        b"x" * 20,
        b"abc" * 400,
        random_text(rng, 40).encode(),
    ]
    bounds = np.cumsum([0, *map(len, texts)])
    segments = split_into_segments(
        np.frombuffer(b"".join(texts), np.uint8), bounds, 20, anchor
    )
    windows, anchors = [], {}
    for text_index, start, length, anchor_value, is_periodic in zip(
        *segments, strict=True
    ):
        segment_windows = [
            texts[text_index][offset : offset + 20]
            for offset in range(start, start + length - 19)
        ]
        assert all(
            anchors.setdefault(window, anchor_value) == anchor_value
            for window in segment_windows
        )
        assert is_periodic or len(set(segment_windows)) == len(segment_windows)
        windows += [
            (text_index, offset) for offset in range(start, start + length - 19)
        ]
    assert windows == [
        (text_index, offset)
        for text_index, text in enumerate(texts)
        for offset in range(len(text) - 19)
    ]


def test_repeat_detection_boundary_cases(spark):
    rng = random.Random(5)
    a, b, c, d = ("".join(rng.choices("abcdefgh", k=200)) for _ in range(4))
    texts = [
        f"1{a}2",
        f"3{a}",
        b[:199] + "4",
        b[:199] + "5",
        c[:100],
        c[100:],
        c,
        f"{d}6{d}",
        "z" * 200,
        "y" * 201,
        "é" * 150,
    ]
    actual = collect_rows(
        remove_repeats(documents(spark, enumerate(texts))), "doc_id", "repeats"
    )
    spans = [[tuple(span) for span in repeats] for _, repeats in actual]
    assert spans == [
        [(1, 201)],
        [(1, 201)],
        [],
        [],
        [],
        [],
        [],
        [(0, 200), (201, 401)],
        [],
        [(0, 201)],
        [(0, 300)],
    ]


def test_splitting_skewed_passage_by_longer_anchors_preserves_repeats(spark):
    rng = random.Random(6)
    search = RepeatSearch(window=24, hot_pieces=3, shard_bytes=2000, block=512)
    passage = random_text(rng, 15)
    short_passage = "".join(rng.choices("abcdefgh", k=23))
    texts = [
        f"{random_text(rng, 6)}{rng.choice((passage, short_passage, 'ab' * 15))}{random_text(rng, 6)}"
        for _ in range(300)
    ]
    assert_equals_brute_force(documents(spark, enumerate(texts)), search)


def test_span_count_scales_linearly_with_near_duplicates(spark):
    rng = random.Random(7)
    search = RepeatSearch(window=60, hot_pieces=10)
    words = random_text(rng, 80).split()

    def measure_spans_per_text(num_texts):
        edit_positions = (rng.randrange(len(words)) for _ in range(num_texts))
        texts = (
            " ".join([*words[:pos], random_text(rng, 1), *words[pos + 1 :]])
            for pos in edit_positions
        )
        content_df = documents(spark, enumerate(texts)).selectExpr(
            "doc_id AS owner", "binary(text) AS content"
        )
        return search.spans(content_df).count() / num_texts

    assert measure_spans_per_text(2400) < 1.2 * measure_spans_per_text(300) < 50


def test_handles_edge_case_rows_and_column_name_collisions(spark):
    docs_df = with_extra_columns(
        documents(spark, edge_case_rows(20_000)), "repeats", "kept", "anchor"
    )
    assert_equals_brute_force(docs_df, RepeatSearch())
    empty_df = remove_repeats(docs_df.limit(0))
    assert empty_df.count() == 0 and empty_df.columns == docs_df.columns


def test_report_matches_brute_force_on_sample(spark):
    ids, texts = zip(
        *sorted(read_sample_rows("documents", "doc_id", "text", scale="sf0.001")),
        strict=True,
    )
    expected = [
        (
            doc_id,
            len(text.encode()),
            len(text.encode()) - len(kept),
            len(spans),
            hashlib.sha256(kept).hexdigest(),
        )
        for doc_id, text, (spans, kept) in zip(
            ids, texts, brute_force(texts, 200), strict=True
        )
    ]
    assert collect_rows(repeated_bytes(spark, sample_dir("sf0.001"))) == expected
