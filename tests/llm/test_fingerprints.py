"""Tests for multiset fingerprint arithmetic and similarity estimation."""

import hashlib
import random

import pytest
from pyspark.sql.functions import lit
from xxhash import xxh64_intdigest

from keyloom.llm.fingerprints import (
    LANES,
    add,
    fingerprint_documents,
    compute_fingerprint,
    subtract_fingerprint,
)
from keyloom.sources.lookups import create_small_table
from tests.helpers import collect_rows
from tests.llm.helpers import (
    assert_no_python_udfs,
    documents,
    edge_case_rows,
    get_physical_plan,
    random_text,
    with_extra_columns,
)


def test_fingerprints_match_iff_paragraph_multisets_match(spark):
    rng = random.Random(1)
    texts = [
        "\n".join(rng.choices(["a", "A", "a ", "b", "ab", ""], k=rng.randint(0, 5)))
        for _ in range(400)
    ]
    actual = collect_rows(
        fingerprint_documents(documents(spark, enumerate(texts))), "text", "fingerprint"
    )
    pairs = {
        (tuple(sorted(filter(None, text.split("\n")))), fingerprint)
        for text, fingerprint in actual
    }
    assert (
        len(pairs)
        == len(dict(pairs))
        == len({fingerprint for _, fingerprint in pairs})
        < len(set(texts))
    )


def test_each_lane_matches_reference_sum_of_paragraph_hashes(spark):
    def hash_paragraph(lane, paragraph):
        seed = xxh64_intdigest(lane.to_bytes(4, "little"), 42)
        high_bits = (
            xxh64_intdigest(hashlib.sha256(paragraph.encode()).digest(), seed) >> 52
        )
        return (high_bits - 4096 * (high_bits >= 2048)) | 1

    def reference_fingerprint(text):
        sums = (
            sum(hash_paragraph(lane, line) for line in (text or "").split("\n") if line)
            for lane in range(LANES)
        )
        return "".join(f"{total % 2**32:08x}" for total in sums)

    rows = [
        *edge_case_rows(100),
        (1, random_text(random.Random(2), 300).replace(" the ", "\n")),
    ]
    actual = collect_rows(
        fingerprint_documents(documents(spark, rows)), "text", "fingerprint"
    )
    assert len(actual) == len(rows) and all(
        fingerprint == reference_fingerprint(text) for text, fingerprint in actual
    )


def test_incremental_update_matches_full_recompute(spark):
    before, removed, inserted, after = (
        compute_fingerprint(lit(text))
        for text in ("a\nb\nb\nc", "b\nc", "d", "d\nb\na")
    )
    negated = subtract_fingerprint(compute_fingerprint(lit("")), removed)
    result_df = spark.range(1).select(
        add(subtract_fingerprint(before, removed), inserted),
        add(add(negated, inserted), before),
        after,
    )
    assert len(set(result_df.first())) == 1


def test_repeated_paragraphs_do_not_cancel_out(spark):
    actual = collect_rows(
        fingerprint_documents(documents(spark, [(1, "a\n" * 65536), (2, "")]), lanes=4),
        "doc_id",
        "fingerprint",
    )
    assert actual[0][1] != actual[1][1] == "0" * 32


def test_similarity_estimates_paragraph_overlap(spark):
    rng = random.Random(2)
    lines = [random_text(rng, 6) for _ in range(40)]
    rows = [
        (
            shared / 20,
            "\n".join(lines[:20]),
            "\n".join(lines[20 - shared : 40 - shared]),
        )
        for shared in range(21)
    ]
    rows += [(1.0, None, ""), (0.0, "", "a"), (0.0, "a", None)]
    df = create_small_table(spark, rows, "share double, text string, draft string")
    for overlap, similarity in collect_rows(
        fingerprint_documents(df, versions={"old": "draft"}, lanes=1024),
        "share",
        "near_old",
    ):
        assert (
            0 <= similarity <= 1
            and similarity == pytest.approx(overlap, abs=0.1)
            and (similarity == 1) == (overlap == 1)
        )


def test_fingerprints_edge_case_rows_without_python_udfs_or_shuffle(spark):
    docs = with_extra_columns(
        documents(spark, edge_case_rows()), "fingerprint", "near_same"
    )
    result_df = fingerprint_documents(docs, versions={"same": "text"})
    actual = collect_rows(result_df, "doc_id", "fingerprint", "near_same")
    assert len(actual) == 14 and all(
        len(fingerprint) == 8 * LANES and similarity == 1
        for _, fingerprint, similarity in actual
    )
    assert {
        fingerprint for doc_id, fingerprint, _ in actual if doc_id in (900, 901)
    } == {"0" * 8 * LANES}
    assert result_df.columns == [
        *docs.columns,
        "same_fingerprint",
    ] and "Exchange" not in get_physical_plan(result_df)
    assert_no_python_udfs(result_df)
    assert fingerprint_documents(documents(spark, [])).count() == 0
