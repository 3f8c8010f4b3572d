"""Tests for sequence alignment and benchmark leak detection."""

import random

import numpy as np
import pytest

from keyloom.llm.alignment import align
from keyloom.llm.decontamination import (
    Benchmark,
    LeakRules,
    drop_contaminated,
    find_leaks,
)
from keyloom.llm.reports import benchmark_leaks
from keyloom.llm.words import Words
from keyloom.sources.lookups import create_small_table
from tests.helpers import collect_rows
from tests.llm.helpers import (
    documents,
    edge_case_rows,
    get_physical_plan,
    random_text,
    sample_dir,
    read_sample_rows,
    with_extra_columns,
)

ITEMS = [random_text(random.Random(100 + i), 20 + 5 * i) for i in range(8)]


def benchmark(spark, rows=tuple(enumerate(ITEMS)), **options) -> Benchmark:
    return Benchmark(
        create_small_table(spark, rows, "item_id bigint, text string"), **options
    )


def full_matrix_score(item, passage) -> int:
    dp = np.zeros((len(item) + 1, len(passage) + 1), int)
    for i, a in enumerate(item):
        for j, b in enumerate(passage):
            dp[i + 1, j + 1] = max(
                0, dp[i, j] + (2 if a == b else -1), dp[i, j + 1] - 1, dp[i + 1, j] - 1
            )
    return dp.max()


def test_alignment_score_matches_full_matrix_reference():
    rng = np.random.default_rng(1)
    for _ in range(200):
        item, passage = (
            rng.integers(0, 4, rng.integers(0, 20)).astype(np.uint64) for _ in range(2)
        )
        score, start, end = align(item, passage)
        assert (
            score
            == full_matrix_score(item, passage)
            == full_matrix_score(item, passage[start:end])
        )


@pytest.mark.parametrize("block_bytes", [1 << 20, 900])
def test_detects_exact_and_edited_copies_without_false_positives(spark, block_bytes):
    rng = random.Random(2)
    edits = [
        lambda words: words,
        lambda words: [word.replace("a", "A") + "," for word in words],
        lambda words: [
            random_text(rng, 1) if i % 5 == 2 else word for i, word in enumerate(words)
        ],
        lambda words: [word for i, word in enumerate(words) if i % 5 != 2],
        lambda words: [
            f"{word} {random_text(rng, 2)}" if i % 5 == 2 else word
            for i, word in enumerate(words)
        ],
        lambda words: words[3:17],
    ]
    copies = [
        (item_id, " ".join(edit(text.split())))
        for item_id, text in enumerate(ITEMS)
        for edit in edits
    ]
    texts = [
        f"{random_text(rng, 100)} {copy} {random_text(rng, 100)}" for _, copy in copies
    ]
    texts += [f"{random_text(rng, 300)} {' '.join(text.split()[:5])}" for text in ITEMS]
    texts += [" ".join(rng.sample(text.split(), 20)) for text in ITEMS]
    actual = collect_rows(
        find_leaks(
            documents(spark, enumerate(texts)),
            benchmark(spark, block_bytes=block_bytes),
        ),
        "doc_id",
        "leaks",
    )
    assert [[leak.item_id for leak in leaks] for _, leaks in actual] == [
        [item_id] for item_id, _ in copies
    ] + [[]] * 16
    exact_leak = actual[0][1][0]
    assert (
        texts[0][exact_leak.start : exact_leak.end],
        exact_leak.score,
        exact_leak.similarity,
    ) == (ITEMS[0], 40, 1.0)


@pytest.mark.parametrize("pattern", ["random", "regular"])
def test_recall_is_high_against_all_pairs_alignment(spark, pattern):
    rng = random.Random(5)
    items = [random_text(rng, rng.randint(15, 70)) for _ in range(12)]

    def perturb(item, templates, period):
        for i, word in enumerate(item.split()):
            should_edit = (
                i % period == 1 if pattern == "regular" else rng.random() < 1 / period
            )
            yield from (
                rng.choice(templates).format(old=word, new=random_text(rng, 1)).split()
                if should_edit
                else [word]
            )

    edits = [
        (templates, period)
        for templates in (["{new}"], [""], ["{old} {new}"], ["{new}", ""])
        for period in (2, 3, 4)
    ]
    texts = [
        " ".join([random_text(rng, 40), *perturb(item, *edit), random_text(rng, 40)])
        for item in items
        for edit in edits
    ]
    hashed_texts, hashed_items = (
        [Words([text]).hashes for text in corpus] for corpus in (texts, items)
    )
    expected = {
        (doc_id, item_id)
        for doc_id, text in enumerate(hashed_texts)
        for item_id, item in enumerate(hashed_items)
        if align(item, text)[0] >= LeakRules().needed_score(len(item))
    }
    leaks_df = find_leaks(
        documents(spark, enumerate(texts)), benchmark(spark, enumerate(items))
    )
    actual = {
        (doc_id, leak.item_id)
        for doc_id, leaks in collect_rows(leaks_df, "doc_id", "leaks")
        for leak in leaks
    }
    assert (
        actual <= expected and len(actual) >= 0.98 * len(expected) > 70
    ), f"{len(actual)} of {len(expected)}"


def test_detects_nearby_copies_and_short_items_but_ignores_common_phrases(spark):
    filler = random_text(random.Random(6), 30)
    texts = [
        f"{ITEMS[0]} {filler} " * 2,
        f"{ITEMS[0]} " * 700,
        f"{filler} Quux zorble, of the {filler}",
    ]
    items = benchmark(spark, enumerate([ITEMS[0], "quux zorble", "of the"]))
    actual = collect_rows(
        find_leaks(documents(spark, enumerate(texts + ["of the " * 1000])), items),
        "doc_id",
        "leaks",
    )
    assert [
        [(leak.item_id, leak.similarity) for leak in leaks] for _, leaks in actual
    ] == [
        [(0, 1.0)] * 2,
        [(0, 1.0)] * 700,
        [(1, 1.0)],
        [],
    ]


def test_report_picks_first_leak_on_similarity_tie(spark, tmp_path):
    documents(spark, [(1, f"{ITEMS[0]} {ITEMS[1]}")]).write.parquet(
        str(tmp_path / "documents.parquet")
    )
    items = benchmark(spark, [(3, ITEMS[0]), (5, ITEMS[0]), (9, ITEMS[1])]).items
    items.write.parquet(str(tmp_path / "benchmark.parquet"))
    assert collect_rows(benchmark_leaks(spark, str(tmp_path))) == [
        (1, True, 3, 1.0, 5, 0, len(ITEMS[0]))
    ]


def test_frequent_and_stop_word_only_items_keep_their_seeds(spark):
    rng = random.Random(3)
    stop_word_item = "to the of and in to in the and of the to"
    texts = [f"{random_text(rng, 30)} {ITEMS[0]}" for _ in range(300)] + [
        f"{random_text(rng, 30)} {stop_word_item}"
    ]
    docs = documents(spark, enumerate(texts))
    assert (
        drop_contaminated(
            docs, benchmark(spark, [(0, ITEMS[0]), (1, stop_word_item)])
        ).count()
        == 0
    )


def test_handles_edge_case_documents_and_items(spark):
    sentence = "春眠不觉晓处处闻啼鸟夜来风雨声"
    items = benchmark(
        spark,
        [
            (None, ITEMS[0]),
            (1, ITEMS[1]),
            (1, ITEMS[1]),
            (2, None),
            (3, ""),
            (4, "x"),
            (5, sentence),
        ],
    )
    contaminated_rows = [
        (1, f"{random_text(random.Random(4), 200_000)} {ITEMS[0]}"),
        (None, f"\N{ROCKET} {ITEMS[1]}"),
        (2, f"诗{sentence}完"),
    ]
    docs = with_extra_columns(
        documents(spark, edge_case_rows() + contaminated_rows), "leaks"
    )
    leaks_df = find_leaks(docs, items)
    actual = {
        doc_id: leaks
        for doc_id, leaks in leaks_df.select("doc_id", "leaks").collect()
        if leaks
    }
    assert {
        doc_id: [leak.item_id for leak in leaks] for doc_id, leaks in actual.items()
    } == {1: [None], None: [1], 2: [5]}
    assert (
        actual[None][0].start == 2
        and leaks_df.columns == docs.columns
        and "Exchange" not in get_physical_plan(leaks_df)
    )
    assert collect_rows(drop_contaminated(docs, items)) == collect_rows(
        with_extra_columns(documents(spark, edge_case_rows()), "leaks")
    )


def test_empty_tables(spark):
    assert find_leaks(documents(spark, []), benchmark(spark)).count() == 0
    assert drop_contaminated(
        documents(spark, enumerate(ITEMS)), benchmark(spark, [])
    ).count() == len(ITEMS)


def test_report_flags_sample_documents_containing_benchmark_items(spark):
    items = [
        " ".join(text.split()) for (text,) in read_sample_rows("benchmark", "text")
    ]
    expected_ids = {
        doc_id
        for doc_id, text in read_sample_rows("documents", "doc_id", "text")
        if any(map(" ".join(text.split()).__contains__, items))
    }
    flagged_ids = {
        doc_id
        for (doc_id,) in collect_rows(
            benchmark_leaks(spark, sample_dir()).filter("contaminated"), "doc_id"
        )
    }
    assert expected_ids and flagged_ids == expected_ids
