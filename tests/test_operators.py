"""Tests for operators against hand-computed or brute-force expected results."""

import statistics
import uuid
from fractions import Fraction
from pathlib import Path

import pytest
from hypothesis import example, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F
from pyspark.sql.functions import count, desc

from keyloom import KEY, KeyedView, UPSTREAM_KEY, FileDataset, KeyMapping, Rule, route
from keyloom.errors import (
    CheckFailedError,
    DeclarationError,
    PartitionFailureError,
    UnmappedKeyError,
)
from keyloom.operators import checks, per_key
from keyloom.operators.graphs import find_roots, shortest_hops
from keyloom.operators.joins import skew_aware_join
from keyloom.operators.medians import with_median_and_mad
from keyloom.operators.sequences import BucketedWindow
from keyloom.operators.sinks import deliver
from keyloom.operators.versions import keep_latest
from keyloom.sources.lookups import create_small_table
from tests.helpers import create_keyed_df, collect_rows

MAPPING = KeyMapping.between(
    ["p1", "p2", "p3", "p4"],
    ["a", "b"],
    {"p1": ["gone", "b", None, "a", "b"], "p2": "b", "p3": [], "stray": ["a"]},
)
RULES = [Rule("positive", "value > 0"), Rule("small", "value < 5 OR value IS NULL")]


def test_mapping_keeps_distinct_declared_targets_in_list_order():
    assert MAPPING.targets == {"p1": ("b", "a"), "p2": ("b",), "p3": (), "p4": ()}
    assert (MAPPING.unmapped, MAPPING.into(["a"]).mapped) == (["p3", "p4"], ["p1"])
    assert MAPPING.first_only().pairs == [("p1", "b"), ("p2", "b")]
    assert KeyMapping.between(["p1", "p2"], ["p2", "p3"]).pairs == [("p2", "p2")]


def test_route_supports_fan_out_and_fan_in(spark):
    df = create_keyed_df(spark, ("p1", 1), ("p2", 2), ("p2", 2))
    assert collect_rows(route(df, MAPPING)) == [
        ("a", 1, "p1"),
        ("b", 1, "p1"),
        ("b", 2, "p2"),
        ("b", 2, "p2"),
    ]
    assert route(df, MAPPING.first_only()).count() == df.count()


@pytest.mark.parametrize(
    ("mapping", "target"),
    [(MAPPING, "b"), (KeyMapping.between(["p2", "p3"], ["p2"]), "p2")],
)
def test_route_applies_on_unmapped_policy(spark, mapping, target):
    df = create_keyed_df(spark, ("p2", 2), ("p3", 3), (None, 4))
    with pytest.raises(UnmappedKeyError):
        route(df, mapping)
    with pytest.raises(DeclarationError):
        route(df, mapping, on_unmapped="ignore")
    assert collect_rows(route(df, mapping, on_unmapped="drop")) == [(target, 2, "p2")]
    with_unmapped_df = route(df, mapping, on_unmapped="keep")
    assert collect_rows(with_unmapped_df, UPSTREAM_KEY, KEY) == [
        ("p2", target),
        ("p3", None),
        (None, None),
    ]


def test_keep_latest_does_not_fill_nulls_from_older_rows(spark):
    df = create_small_table(
        spark,
        [(1, 1, "old"), (1, 2, None), (1, 2, None), (2, -5, "x")],
        "id int, v int, text string",
    )
    assert collect_rows(keep_latest(df, ["id"], "v")) == [(1, 2, None), (2, -5, "x")]


def test_skew_aware_join_is_null_safe(spark):
    lookup_df = create_small_table(
        spark, [("a", "A"), (None, "none")], f"{KEY} string, label string"
    )
    joined_df = skew_aware_join(
        create_keyed_df(spark, ("a", 1), ("b", 2), (None, 3)), lookup_df, [KEY], "left"
    )
    assert collect_rows(joined_df) == [("a", 1, "A"), ("b", 2, None), (None, 3, "none")]


def test_top_n_per_key_matches_per_partition_transform(spark):
    df = create_keyed_df(
        spark, ("a", 1), ("a", 3), ("a", 2), ("01", 7), ("1", 9), ("1", 8)
    )
    expected = [("01", 7), ("1", 9), ("a", 3)]
    top_n_df = per_key.top_n_per_key(df, [desc("value")], 1)
    view = KeyedView(lambda: df, ["a", "01", "1", "none"])
    transformed_df = per_key.transform_each_partition(
        view, lambda partition: partition.sort(-partition.value).limit(1)
    )
    assert [
        collect_rows(result, KEY, "value") for result in (top_n_df, transformed_df)
    ] == [expected] * 2
    assert (
        per_key.transform_each_partition(
            KeyedView(lambda: df, []), lambda partition: partition.agg(count("*"))
        ).count()
        == 0
    )


def test_many_keys_are_transformed_in_batches(spark, monkeypatch):
    monkeypatch.setattr(per_key, "KEYS_PER_PLAN", 2)
    df = create_keyed_df(spark, *zip("aabcde", range(6), strict=True))
    sums = per_key.transform_each_partition(
        KeyedView(lambda: df, list("abcdef")),
        lambda partition: partition.agg(F.sum("value")),
    )
    assert collect_rows(sums) == [(1, "a"), (2, "b"), (3, "c"), (4, "d"), (5, "e")]


VALUES = (
    st.none()
    | st.integers(-(2**31), 2**31 - 1)
    | st.integers(65_534, 65_538)
    | st.integers(-2, 2)
)


@settings(max_examples=3)
@given(st.lists(st.lists(VALUES, min_size=1, max_size=9), min_size=40, max_size=40))
@example(
    [
        [None],
        [5],
        [1, 2],
        [65_535, 65_536],
        [-(2**31), 2**31 - 1],
        [1, 1, 1, 9],
        [-1, 0, None],
    ]
)
def test_median_and_mad_are_exact(spark, partitions):
    df = create_keyed_df(
        spark,
        *(
            (str(key), value)
            for key, values in enumerate(partitions)
            for value in values
        ),
    )
    stats_by_key = {
        key: stats for key, _, *stats in with_median_and_mad(df, "value").collect()
    }
    for key, values in enumerate(partitions):
        non_null = [value for value in values if value is not None]
        median = statistics.median(non_null) if non_null else None
        mad = (
            statistics.median(abs(value - median) for value in non_null)
            if non_null
            else None
        )
        assert stats_by_key[str(key)] == [median, mad]


@given(
    st.sets(
        st.tuples(st.sampled_from(["a", "b", None]), st.integers(0, 60)), min_size=20
    )
)
def test_previous_row_is_found_across_bucket_boundaries(spark, configure, rows):
    configure({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
    window = BucketedWindow([KEY], ["value"])
    bucketed_df = window.banded(create_keyed_df(spark, *rows))
    assert bucketed_df.select(KEY, "band").distinct().count() > 3
    lagged_df = window.with_previous(bucketed_df, ["value"])
    expected = {
        (key, value, max((v for k, v in rows if k == key and v < value), default=None))
        for key, value in rows
    }
    assert set(collect_rows(lagged_df, KEY, "value", "previous.value")) == expected


def test_shortest_hops_are_minimal_and_terminate_on_cycles(spark):
    edges = create_small_table(
        spark,
        [(1, 2), (2, 3), (3, 1), (1, 3), (3, 4), (4, 4), (9, 1)],
        "node int, next_node int",
    )
    start_nodes = create_small_table(spark, [(1,), (1,), (7,)], "node int")
    assert collect_rows(shortest_hops(start_nodes, edges)) == [
        (1, 0),
        (2, 1),
        (3, 1),
        (4, 2),
        (7, 0),
    ]


def test_find_roots_resolves_long_chains_and_excludes_cycles(spark):
    chain = [(node, node - 1) for node in range(1, 71)]
    other_edges = [
        (100, None),
        (101, 100),
        (102, 100),
        (200, 200),
        (201, 202),
        (202, 201),
        (203, 202),
    ]
    roots = find_roots(
        create_small_table(spark, chain + other_edges, "node int, parent int")
    )
    assert collect_rows(roots) == [
        *((node, 1, node - 1) for node, _ in chain),
        (100, 100, 0),
        (101, 100, 1),
        (102, 100, 1),
    ]


def test_violations_are_counted_for_every_key_and_rule(spark):
    counts = checks.count_violations(
        create_keyed_df(spark, ("a", 1), ("a", None), ("a", -1)), ["a", "b"], RULES
    )
    assert collect_rows(counts) == [
        ("a", "positive", 3, 2, False),
        ("a", "small", 3, 0, True),
        ("b", "positive", 0, 0, True),
        ("b", "small", 0, 0, True),
    ]


def test_split_by_rules_separates_valid_and_invalid_rows(spark):
    valid_df, invalid_df = checks.split_by_rules(
        create_keyed_df(spark, ("a", 1), ("a", None), ("b", 9)), RULES
    )
    assert collect_rows(valid_df) == [("a", 1)]
    assert collect_rows(invalid_df) == [("a", None, ["positive"]), ("b", 9, ["small"])]


def test_key_fails_only_when_violation_rate_exceeds_threshold(spark):
    df = create_keyed_df(
        spark, ("at", 0), *[("at", 1)] * 9, ("above", 0), *[("above", 1)] * 8
    )
    with pytest.raises(PartitionFailureError) as exc_info:
        checks.enforce_rules_per_key(df, RULES, Fraction(1, 10))
    assert exc_info.value.failures == {"above": "1 of 9 rows are bad"}
    with pytest.raises(CheckFailedError, match="2 rows violate positive"):
        checks.enforce_rules(df, RULES)
    checks.enforce_rules(df, RULES[1:])


def test_deliver_sends_every_row_and_stores_receipts(spark, tmp_path):
    outbox = str(tmp_path)

    def send(batch):
        Path(outbox, f"{uuid.uuid4()}.sent").write_text(
            " ".join(map(str, batch["id"].to_pylist()))
        )

    receipts = FileDataset(spark, str(tmp_path / "receipts"))
    assert (
        deliver(spark.range(0, 50, 1, 2), receipts, send)
        == receipts.load().count()
        == 50
    )
    assert sorted(
        int(text)
        for path in tmp_path.glob("*.sent")
        for text in path.read_text().split()
    ) == list(range(50))
