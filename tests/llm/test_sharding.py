"""Tests for consistent hashing with bounded loads, checked against sequential key assignment."""

import math
from bisect import bisect_left
from collections import Counter

import pytest
from pyspark.sql.functions import explode, expr, lit, sequence, spark_partition_id

from keyloom.llm.reports import shard_slots
from keyloom.llm.sharding import HashRing, assign_shards
from tests.helpers import collect_rows
from tests.llm.helpers import (
    assert_no_python_udfs,
    documents,
    edge_case_rows,
    sample_dir,
    read_sample_rows,
    with_extra_columns,
)


def reference_placements(
    spark, ring: HashRing, num_keys: int
) -> list[tuple[int, int, int]]:
    virtual_nodes_df = spark.range(ring.shards).select(
        "id", explode(sequence(lit(0).cast("bigint"), lit(ring.virtual_nodes - 1)))
    )
    nodes = collect_rows(virtual_nodes_df.select(ring.position("id", "col"), "id"))
    even_split = [
        num_keys // ring.shards + (shard < num_keys % ring.shards)
        for shard in range(ring.shards)
    ]
    capacities = (
        [math.ceil((1 + ring.slack) * num_keys / ring.shards)] * ring.shards
        if ring.slack
        else even_split
    )
    loads, placements = Counter(), []
    for position, key in collect_rows(
        spark.range(num_keys).select(ring.position("id"), "id")
    ):
        node = bisect_left(nodes, (position, 0))
        while loads[shard := nodes[node % len(nodes)][1]] == capacities[shard]:
            node += 1
        placements.append((key, shard, loads[shard]))
        loads[shard] += 1
    return sorted(placements)


def assert_balanced_and_gapless(placements, num_shards):
    counts = Counter(shard for shard, _ in placements)
    assert max(counts.values()) - min(counts[shard] for shard in range(num_shards)) <= 1
    assert sorted(placements) == [
        (shard, slot) for shard in range(num_shards) for slot in range(counts[shard])
    ]


@pytest.mark.parametrize(
    ("ring", "count"),
    [
        (HashRing(24), 5000),
        (HashRing(7, virtual_nodes=2, bits=4), 1000),
        (HashRing(5, slack=0.1, virtual_nodes=3), 999),
        (HashRing(24), 5),
        (HashRing(1), 9),
    ],
)
def test_keys_overflow_clockwise(spark, ring, count):
    actual = collect_rows(
        assign_shards(spark.range(count).repartition(5), ring, key=["id"])
    )
    assert actual == reference_placements(spark, ring, count)


@pytest.mark.parametrize(("slack", "most_moved"), [(0.0, 0.12), (0.25, 0.05)])
def test_adding_a_shard_reassigns_few_rows(spark, slack, most_moved):
    before, after = (
        collect_rows(
            assign_shards(spark.range(20_000), HashRing(num_shards, slack), key=["id"])
        )
        for num_shards in (24, 25)
    )
    assert (
        sum(old[1] != new[1] for old, new in zip(before, after, strict=True))
        < most_moved * 20_000
    )


def test_shards_stay_balanced_with_edge_case_rows_and_skewed_key(spark):
    docs_df = with_extra_columns(
        documents(spark, edge_case_rows(10) + [(1, "same")] * 50),
        "shard",
        "slot",
        "first",
        "keys",
    )
    result_df = assign_shards(docs_df, HashRing(5), ties=["text"])
    assert_balanced_and_gapless(
        placements := collect_rows(result_df, "shard", "slot"), 5
    )
    assert len(placements) == 64 and result_df.columns == docs_df.columns
    assert assign_shards(docs_df.limit(0), HashRing(5)).count() == 0
    with pytest.raises(ValueError):
        HashRing(0)


def test_distributes_skewed_key_across_partitions(spark, configure):
    configure(
        {
            "spark.sql.adaptive.coalescePartitions.enabled": "false",
            "spark.sql.autoBroadcastJoinThreshold": "-1",
        }
    )
    skewed_df = spark.range(30_000).withColumn(
        "source", expr("if(id % 3 = 0, NULL, id)")
    )
    result_df = assign_shards(skewed_df, HashRing(7), key=["source"], ties=["id"])
    actual = result_df.select("shard", "slot", spark_partition_id()).collect()
    assert_balanced_and_gapless([row[:2] for row in actual], 7)
    assert (
        len(actual) == 30_000 and max(Counter(row[2] for row in actual).values()) < 6000
    )


def test_report_covers_sample_without_python_udfs(spark):
    report_df = shard_slots(spark, sample_dir())
    assert_no_python_udfs(report_df)
    actual = collect_rows(report_df)
    assert [row[:2] for row in actual] == sorted(
        (doc_id, len(text.encode()) + 8)
        for doc_id, text in read_sample_rows("documents", "doc_id", "text")
    )
    assert_balanced_and_gapless([row[4:6] for row in actual], 24)
