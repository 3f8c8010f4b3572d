"""Tests for secret scanning: regex patterns, Markov models and redaction. All credentials here are fake."""

import hashlib
import random
import re
import string
from itertools import pairwise

import pytest
from pyspark.sql.functions import col

from keyloom.llm.reports import secret_summary
from keyloom.llm.secret_scan import (
    PATTERN_KINDS,
    find_secrets,
    redact_secrets,
    generate_training_samples,
    train_secret_model,
)
from keyloom.sources.lookups import create_small_table
from tests.helpers import collect_rows
from tests.llm.helpers import (
    assert_no_python_udfs,
    documents,
    edge_case_rows,
    get_physical_plan,
    sample_dir,
    read_sample_rows,
    with_extra_columns,
)

IDENTIFIERS = """
    AbstractSingletonProxyFactoryBean getElementsByTagNameNS max_retry_backoff_seconds DEFAULT_CONNECTION_TIMEOUT
    /usr/local/share/applications content-security-policy-report internationalization Donaudampfschifffahrtsgesellschaft
    report_2024_final_version 4111111111111111 2024-01-15/2024-02-15 --------------------------------
    parseHttpResponseHeader
""".split()


def reference_spans(text: str) -> list[tuple[str, int, int]]:
    rules = [
        (
            "assign",
            r"""(?ai)(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""",
            2,
            6,
        ),
        ("access", "AKIA[A-Z0-9]+", 0, 20),
        ("hex", "[0-9a-f]+", 0, 24),
    ]
    spans = [
        (kind, *match.span())
        for kind, pattern, group, min_length in rules
        for match in re.finditer(pattern, text)
        if len(match[group]) >= min_length
    ]
    return sorted(spans, key=lambda span: span[1])


@pytest.fixture(scope="module")
def model(spark):
    return train_secret_model(
        generate_training_samples(
            spark.read.parquet(f"{sample_dir()}/documents.parquet")
        )
    )


def get_flagged_tokens(spark, model, tokens) -> list[str]:
    tokens_df = create_small_table(
        spark, [(token,) for token in tokens], "token string"
    )
    return [
        token
        for (token,) in tokens_df.filter(
            model.bits(col("token")) >= model.min_bits
        ).collect()
    ]


def test_log_likelihood_ratio_matches_single_markov_chain_at_any_length(spark, model):
    alphabet = string.ascii_letters + string.digits + "+/_-"
    rng = random.Random(3)
    tokens = [
        "",
        "a.é b",
        *("".join(rng.choices(alphabet, k=size)) for size in (20, 4096, 4097, 13_000)),
    ]
    tokens_df = create_small_table(
        spark, [(token,) for token in tokens], "token string"
    )
    for token, bits in tokens_df.select("token", model.bits(col("token"))).collect():
        transitions = pairwise(
            [
                -1,
                *(
                    alphabet.index(character)
                    for character in token
                    if character in alphabet
                ),
            ]
        )
        expected = sum(
            model.log_ratios[(prev + 1) * len(alphabet) + curr]
            for prev, curr in transitions
        )
        assert bits == pytest.approx(expected, abs=1e-6)


def test_patterns_match_reference_regexes(spark, model):
    rng = random.Random(1)
    fragments = [
        *"\"' :==\n.\N{ROCKET}é",
        "ToKen",
        "to\N{KELVIN SIGN}en",
        "api_key",
        "secret=",
        "AKIA",
        "ABCD1234",
        "0123456789ab",
        "abc",
    ]
    texts = ["".join(rng.choices(fragments, k=rng.randint(0, 40))) for _ in range(3000)]
    actual = collect_rows(
        find_secrets(documents(spark, enumerate(texts)), model), "doc_id", "secrets"
    )
    pattern_spans = [
        [tuple(span) for span in spans if span.kind != "random"] for _, spans in actual
    ]
    assert pattern_spans == [reference_spans(text) for text in texts]
    assert {span[0] for spans in pattern_spans for span in spans} == set(PATTERN_KINDS)


def test_distinguishes_unseen_random_strings_from_identifiers(spark, model):
    rng = random.Random(2)
    alphabets = [
        string.ascii_letters + string.digits + "+/",
        string.ascii_uppercase + string.digits,
        "0123456789abcdef",
    ]
    keys = [
        "".join(rng.choices(alphabet, k=32))
        for alphabet in alphabets
        for _ in range(200)
    ]
    assert len(get_flagged_tokens(spark, model, keys)) >= 0.95 * len(keys)
    assert get_flagged_tokens(spark, model, IDENTIFIERS) == []


def test_model_learns_from_labelled_samples(spark):
    rows = [("abab" * 5, True), ("cdcd" * 5, False)] * 50 + [
        (None, True),
        ("abab", None),
        ("", False),
        ("é", True),
    ]
    custom_model = train_secret_model(
        create_small_table(spark, rows, "token string, is_random boolean")
    )
    assert get_flagged_tokens(spark, custom_model, ["ab" * 10, "cd" * 10]) == [
        "ab" * 10
    ]


def test_handles_edge_case_rows_and_column_name_collisions(spark, model):
    repeated_secrets = "é token=abcdef\n" * 20_000
    secret_rows = [
        (1, "\N{BOM}\N{ROCKET} Password: 'hunter22' and q7Zp0Xk3Vw9LbT2mRy8HcJ5n."),
        (2, repeated_secrets),
        (None, f"secret={'1f' * 20}"),
    ]
    redacted_rows = [
        (1, "\N{BOM}\N{ROCKET} #' and #."),
        (2, "é #\n" * 20_000),
        (None, "#"),
    ]
    clean_rows = [row for row in edge_case_rows() if row[0] != 2**63 - 1]
    docs_df = with_extra_columns(documents(spark, clean_rows + secret_rows), "secrets")
    assert collect_rows(redact_secrets(docs_df, model, marker="#")) == collect_rows(
        with_extra_columns(documents(spark, clean_rows + redacted_rows), "secrets")
    )
    scanned_df = find_secrets(docs_df, model)
    assert scanned_df.columns == docs_df.columns
    assert scanned_df.filter("doc_id = 1").first().secrets == [
        ("assign", 3, 22),
        ("random", 28, 52),
    ]


def test_model_trained_on_empty_corpus_flags_nothing(spark):
    empty_df = documents(spark, [])
    empty_model = train_secret_model(generate_training_samples(empty_df))
    assert (
        set(empty_model.log_ratios) == {0.0}
        and find_secrets(empty_df, empty_model).count() == 0
    )


def test_report_matches_reference_regexes_without_flagging_clean_documents(spark):
    report_df = secret_summary(spark, sample_dir())
    assert_no_python_udfs(report_df)
    assert "Exchange" not in get_physical_plan(report_df)
    expected = []
    for doc_id, text in sorted(read_sample_rows("documents", "doc_id", "text")):
        spans = reference_spans(text)
        digest = hashlib.sha256(
            ",".join(":".join(map(str, span)) for span in spans).encode()
        ).hexdigest()
        expected.append(
            (
                doc_id,
                *(sum(span[0] == kind for span in spans) for kind in PATTERN_KINDS),
                digest,
                bool(spans),
            )
        )
    assert [(*row[:-1], bool(row[-1])) for row in collect_rows(report_df)] == expected
