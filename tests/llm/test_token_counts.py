"""Tests for token counting, checked against full-text tokenization."""

import json
import random

import numpy as np
import pyarrow as pa
import pytest
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from keyloom.llm import pre_tokens, token_counts
from keyloom.llm.corpus import TOKENIZER_FILE
from keyloom.llm.length_table import ABSENT, LengthTable, encode_keys
from keyloom.llm.reports import document_sizes
from keyloom.llm.token_counts import TokenCounter, count_tokens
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

FRAGMENTS = [
    *"abSsJΣİßÉ×9²_'.,!?)\"<|>  \n\r\t\v\f\x00\x1c\x85\xa0 　̸́̌你😀",
    "the",
    "'ll",
    "'S",
]
FRAGMENTS += [
    "<|endoftext|>",
    "<|ENDOFTEXT|>",
    "<|startoftext|>",
    "Internationalisierungen" * 2,
    "ᄒ",
    "ᅡ",
]


def reference_token_counts(definition, texts):
    if isinstance(definition, bytes):
        return list(
            map(
                len,
                SentencePieceProcessor(model_proto=definition).encode(
                    [text or "" for text in texts]
                ),
            )
        )
    tokenizer = Tokenizer.from_str(definition)
    return [
        len(tokenizer.encode(text or "", add_special_tokens=False)) for text in texts
    ]


def texts_to_keys(*texts):
    return encode_keys(pa.array(texts, pa.string()))


@pytest.fixture(scope="module")
def counter():
    return TokenCounter.load(TOKENIZER_FILE)


@pytest.mark.parametrize(
    ("file_name", "changes", "cutter"),
    [
        (TOKENIZER_FILE, {}, pre_tokens.cut_words),
        ("byte_bpe_50k.json", {}, pre_tokens.cut_before_spaces),
        (
            "byte_bpe_50k.json",
            {"normalizer": {"type": "Prepend", "prepend": "a"}},
            pre_tokens.keep_whole,
        ),
        ("piece_bpe_32k.model", {}, pre_tokens.cut_at_lone_spaces),
    ],
)
def test_pre_tokenization_preserves_token_counts(file_name, changes, cutter):
    definition = TokenCounter.load(file_name).definition
    rng = random.Random(5)
    if changes:
        definition = json.dumps(json.loads(definition) | changes)
    assert pre_tokens.select_pre_tokenizer(definition) is cutter
    cache = token_counts._TokenCountCache(definition, LengthTable(0), cached=300)
    batches = [
        ["".join(rng.choices(FRAGMENTS, k=rng.randrange(12))) for _ in range(200)]
        for _ in range(30)
    ]
    for texts in [
        *batches,
        [""],
        [f"a{chr(code_point)}B. {chr(code_point)}" for code_point in range(0x250)],
    ]:
        splits = cutter(pa.array(texts))
        assert splits.totals(
            cache.lengths(splits.pre_tokens)
        ).tolist() == reference_token_counts(definition, texts)


def test_pre_tokenizer_drops_only_single_interior_spaces():
    splits = pre_tokens.cut_at_lone_spaces(
        pa.array(["skipped", "a b ", "c", " d  e f", "", " ", "é g"])[1:]
    )
    assert splits.pre_tokens.take(splits.words).to_pylist() == [
        "a",
        "b ",
        "c",
        " d  e",
        "f",
        " ",
        "é g",
    ]
    assert splits.bounds.tolist() == [0, 2, 3, 5, 5, 6, 7]


def test_length_table_matches_exact_keys_and_evicts_when_full():
    words = ["", "a", "a\0", "x" * 24, "x" * 23, *map(str, range(995))]
    table = LengthTable(1024)
    lengths = np.arange(len(words)) % 200
    for batch in (slice(0, 300), slice(300, None)):
        table.put(texts_to_keys(*words[batch]), lengths[batch])
    assert (
        table.get(texts_to_keys(*words, "b", "995")).tolist()
        == [*lengths, ABSENT, ABSENT]
        and table.nbytes == 1024 * 50
    )
    table.put(texts_to_keys(*"bcdefghijklmnopqrstuvwxyz"), np.ones(25))
    assert table.get(texts_to_keys("a", "b")).tolist() == [ABSENT, 1]


def test_encodes_only_when_both_cache_tiers_miss(counter, monkeypatch):
    frequent_lengths = LengthTable(1)
    encoded_texts = []
    frequent_lengths.put(texts_to_keys("the"), np.array([1]))
    cache = token_counts._TokenCountCache(
        counter.definition, frequent_lengths, cached=10
    )
    encode = cache.encoded_lengths
    monkeypatch.setattr(
        cache,
        "encoded_lengths",
        lambda texts: encoded_texts.extend(texts.to_pylist()) or encode(texts),
    )
    for texts in (["the", "kalomi"], ["kalomi", "ne", "the"]):
        assert cache.lengths(pa.array(texts)).tolist() == reference_token_counts(
            counter.definition, texts
        )
    assert encoded_texts == ["kalomi", "ne"]


def test_first_cache_tier_contains_frequent_pre_tokens_from_all_partitions(
    spark, counter, monkeypatch
):
    monkeypatch.setattr(token_counts, "_SUMMARIES_PER_MERGE", 3)
    rng = random.Random(2)
    texts = [*(random_text(rng, 100) for _ in range(60)), "Lonely, " * 500]
    docs_df = documents(spark, enumerate(texts)).repartition(7)
    small_counter = TokenCounter(counter.definition, 40, 16)
    frequent_lengths = small_counter.frequent_lengths(docs_df)
    assert (
        frequent_lengths.size <= 40
        and frequent_lengths.get(texts_to_keys("the", "of", "lonely", ",")).tolist()
        == [1] * 4
    )
    counts = collect_rows(
        count_tokens(docs_df, small_counter, frequent_lengths), "doc_id", "n_tokens"
    )
    assert counts == list(enumerate(reference_token_counts(counter.definition, texts)))


@pytest.mark.parametrize("file_name", [TOKENIZER_FILE, "piece_bpe_32k.model"])
def test_handles_edge_case_rows_and_column_name_collisions(spark, file_name):
    counter = TokenCounter.load(file_name)
    docs_df = with_extra_columns(
        documents(spark, [*edge_case_rows(), (1, "ab" * 100_000)]),
        "n_tokens",
        "pre_token",
        "weight",
    )
    result_df = count_tokens(docs_df, counter)
    texts, counts = zip(*collect_rows(result_df, "text", "n_tokens"), strict=True)
    assert (
        list(counts) == reference_token_counts(counter.definition, texts)
        and len(texts) == docs_df.count()
    )
    assert (
        result_df.columns == docs_df.columns
        and count_tokens(docs_df.limit(0), counter).count() == 0
    )


def test_report_matches_tokenizer_on_sample_without_shuffle(spark, counter):
    ids, texts = zip(
        *sorted(read_sample_rows("documents", "doc_id", "text")), strict=True
    )
    sizes = zip(
        ids, texts, reference_token_counts(counter.definition, texts), strict=True
    )
    report_df = document_sizes(spark, sample_dir())
    assert collect_rows(report_df) == [
        (doc_id, len(text.encode()), count, count > 2048)
        for doc_id, text, count in sizes
    ]
    assert "Exchange" not in get_physical_plan(report_df)


def test_stored_lengths_are_reused_per_tokenizer_without_rescanning(
    spark, tmp_path, counter
):
    rows = list(enumerate(text for _, text in edge_case_rows(500)))
    docs_df = documents(spark, rows)
    unreadable_df = spark.range(1).selectExpr("string(raise_error('read')) AS text")
    assert counter.stored_lengths(docs_df.limit(0), str(tmp_path)).size == 0
    for token_counter in (counter, TokenCounter.load("byte_bpe_50k.json")):
        keys, lengths = token_counter.stored_lengths(docs_df, str(tmp_path)).entries()
        stored = token_counter.stored_lengths(unreadable_df, str(tmp_path))
        assert stored.size == len(keys) > 0 and (stored.get(keys) == lengths).all()
        expected = reference_token_counts(
            token_counter.definition, [text for _, text in rows]
        )
        assert collect_rows(
            count_tokens(docs_df, token_counter, stored), "doc_id", "n_tokens"
        ) == list(enumerate(expected))
    assert len(list(tmp_path.iterdir())) == 2
