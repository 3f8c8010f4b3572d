"""Tests for ranked search, checked against brute-force BM25 scoring of every query-document pair."""

import math
import random
import re
from collections import Counter

import duckdb
import numpy as np
import pytest

from keyloom.errors import SchemaError
from keyloom.llm import reports, reports_sql, top_scores
from keyloom.llm.search import LexicalSearch, search
from keyloom.llm.search_index import SearchIndex
from keyloom.llm.top_scores import ScoreList, select_top_documents
from keyloom.sources.lookups import create_small_table
from tests.helpers import (
    assert_same_rows,
    get_data_file_mtimes,
    collect_rows,
    crash_before_each_write,
)
from tests.llm.helpers import (
    documents,
    edge_case_rows,
    random_text,
    sample_dir,
    with_extra_columns,
)


def reference_term_counts(text):
    lowered = re.sub("[A-Z]", lambda match: match[0].lower(), text or "")
    return Counter(re.findall(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+", lowered))


def brute_force(docs, queries, method):
    doc_terms = [
        (doc_id, terms)
        for doc_id, text in docs
        if (terms := reference_term_counts(text))
    ]
    doc_freqs = Counter(term for _, terms in doc_terms for term in terms)
    num_docs = len(doc_terms)
    total_terms = sum(terms.total() for _, terms in doc_terms)
    idf = {
        term: math.floor(1000 * math.log((2 * num_docs + 2) / (2 * count + 1)))
        for term, count in doc_freqs.items()
    }

    def compute_bm25(terms, query_terms):
        norm = method.k1_tenths * (
            100
            - method.b_hundredths
            + method.b_hundredths * terms.total() * num_docs // total_terms
        )
        return sum(
            idf[term] * (10**9 * terms[term] // (1000 * terms[term] + norm))
            for term in query_terms & terms
        )

    for item_id, text in queries:
        hits = [
            (doc_id, score)
            for doc_id, terms in doc_terms
            if (score := compute_bm25(terms, reference_term_counts(text)))
        ]
        hits.sort(key=lambda hit: (-hit[1], hit[0] is None, hit[0] or 0))
        yield from (
            (item_id, rank, *hit) for rank, hit in enumerate(hits[: method.top], 1)
        )


def items(spark, rows):
    return create_small_table(spark, rows, "item_id bigint, text string")


def random_score_lists(rng, num_docs, max_score):
    sizes = [
        rng.choice([1, 3, num_docs // 8, num_docs // 2, num_docs])
        for _ in range(rng.randint(0, 9))
    ]
    posting_lists = (
        np.array(sorted(rng.sample(range(num_docs), size))) for size in sizes
    )
    return [
        ScoreList(doc_ids, np.array([rng.randint(0, max_score) for _ in doc_ids]))
        for doc_ids in posting_lists
    ]


@pytest.mark.parametrize("short", [0, 8, 64])
def test_top_documents_are_independent_of_short_list_cutoff(short):
    rng = random.Random(short)
    for _ in range(400):
        score_lists, total_scores = (
            random_score_lists(rng, 64, rng.choice([1, 3, 1000])),
            Counter(),
        )
        top_k, threshold = rng.choice([1, 5, 99]), rng.choice([0, 2, 900])
        for score_list in score_lists:
            total_scores.update(
                dict(
                    zip(
                        score_list.documents.tolist(),
                        score_list.scores.tolist(),
                        strict=True,
                    )
                )
            )
        ranked = sorted(
            (-score, doc_id)
            for doc_id, score in total_scores.items()
            if score > threshold
        )
        assert select_top_documents(score_lists, top_k, short, threshold) == [
            (-neg_score, doc_id) for neg_score, doc_id in ranked[:top_k]
        ]


def test_high_accumulator_threshold_skips_postings_in_long_lists(monkeypatch):
    seek_targets = []
    monkeypatch.setattr(
        top_scores,
        "bisect_left",
        lambda _, doc_id, start: seek_targets.append(doc_id) or doc_id,
    )
    common = ScoreList(np.arange(100_000), np.arange(100_000) % 7)
    rare = [
        ScoreList(np.array([500, doc_id]), np.array([100, 100]))
        for doc_id in (20, 90_005)
    ]
    assert select_top_documents([common, *rare], 2, short=10) == [(203, 500), (106, 20)]
    assert seek_targets == [20, 500]


@pytest.mark.parametrize(
    "method",
    [
        LexicalSearch(),
        LexicalSearch(
            top=3, k1_tenths=12, b_hundredths=75, segment_size=150, block_bytes=1500
        ),
    ],
)
def test_rankings_match_brute_force_with_many_tied_scores(spark, method):
    rng = random.Random(1)
    duplicate_text = random_text(rng, 30)
    texts = [
        duplicate_text if i % 3 == 0 else random_text(rng, rng.randint(1, 60)).title()
        for i in range(900)
    ]
    docs = list(zip(rng.sample(range(5000), len(texts)), texts, strict=True))
    queries = list(
        enumerate(
            [duplicate_text, "The the THE", *(random_text(rng, 12) for _ in range(15))]
        )
    )
    result_df = search(
        documents(spark, docs).repartition(5), items(spark, queries), method
    )
    assert collect_rows(result_df) == list(brute_force(docs, queries, method))


def test_handles_edge_case_rows_and_column_name_collisions(spark):
    docs = edge_case_rows(20_000)
    queries = [
        *docs[:6],
        *docs[-2:],
        (None, "the"),
        (7, "İSTANBUL İstanbul σας 你好世界 x_x"),
        (8, "absent"),
        (8, "of"),
    ]
    extra_cols = "rank", "score", "query"
    docs_df = with_extra_columns(documents(spark, docs), "item_id", *extra_cols)
    queries_df = with_extra_columns(items(spark, queries), *extra_cols)
    assert Counter(collect_rows(search(docs_df, queries_df))) == Counter(
        brute_force(docs, queries, LexicalSearch())
    )
    for empty_df in (
        search(docs_df.limit(0), queries_df),
        search(docs_df, queries_df.limit(0)),
    ):
        assert empty_df.count() == 0 and empty_df.columns == [
            "item_id",
            "rank",
            "doc_id",
            "score",
        ]


def test_persisted_index_ranks_batches_as_one_corpus(spark, tmp_path):
    rng = random.Random(2)
    method = LexicalSearch(top=5)
    duplicate_text = random_text(rng, 30)
    regular_docs = [
        (doc_id, random_text(rng, rng.randint(1, 60)) if doc_id % 3 else duplicate_text)
        for doc_id in range(300)
    ]
    edge_case_docs = edge_case_rows(5000)
    queries = [
        (0, duplicate_text),
        (1, "The absent"),
        (2, random_text(rng, 12)),
        *edge_case_docs[:5],
    ]
    index = SearchIndex(spark, str(tmp_path), segment_size=400)
    index.add(documents(spark, regular_docs).repartition(3), "plain")
    initial_mtimes = get_data_file_mtimes(tmp_path)
    for _ in crash_before_each_write(
        lambda: index.add(
            with_extra_columns(documents(spark, edge_case_docs), "term", "batch"), "odd"
        )
    ):
        assert index.batches() == ["plain"]
    index.add(documents(spark, regular_docs), "odd")
    assert initial_mtimes.items() < get_data_file_mtimes(tmp_path).items()

    result_df = SearchIndex(spark, str(tmp_path)).search(items(spark, queries), method)
    assert Counter(collect_rows(result_df)) == Counter(
        brute_force(regular_docs + edge_case_docs, queries, method)
    )
    index.drop("odd")
    assert collect_rows(index.search(items(spark, queries[:3]), method)) == list(
        brute_force(regular_docs, queries[:3], method)
    )


def test_index_without_terms_returns_no_hits_and_enforces_id_type(spark, tmp_path):
    index = SearchIndex(spark, str(tmp_path))
    index.add(documents(spark, []), "empty")
    index.add(documents(spark, [(1, None), (2, " ?")]), "blank")
    empty_df = index.search(items(spark, [(1, "the")]))
    assert empty_df.count() == 0 and empty_df.columns == [
        "item_id",
        "rank",
        "doc_id",
        "score",
    ]
    with pytest.raises(SchemaError):
        index.add(documents(spark, [(1, "the")]), "texts as ids", id_column="text")


def test_report_matches_reference_sql_on_sample(spark):
    connection = duckdb.connect()
    for name in ("documents", "benchmark"):
        connection.read_parquet(f"{sample_dir()}/{name}.parquet").create_view(name)
    expected = connection.sql(reports_sql.BEST_DOCUMENTS).to_arrow_table()
    assert_same_rows(reports.best_documents(spark, sample_dir()).toArrow(), expected)
