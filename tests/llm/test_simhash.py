"""Tests for SimHash near-duplicate grouping, checked against an all-pairs comparison."""

import random
import re
import string

import pytest
import xxhash

from keyloom.llm.components import connected_components
from keyloom.llm.reports import near_duplicate_groups
from keyloom.llm.simhash import SimHash, drop_near_duplicates, group_near_duplicates
from keyloom.sources.lookups import create_small_table
from tests.helpers import collect_rows
from tests.llm.helpers import (
    documents,
    edge_case_rows,
    random_text,
    sample_dir,
    read_sample_rows,
    with_extra_columns,
)


def reference_fingerprint(text: str | None) -> int:
    words = re.findall(
        r"[^\x20\x09-\x0D]+",
        (text or "").translate(
            str.maketrans(string.ascii_uppercase, string.ascii_lowercase)
        ),
    )
    shingles = (
        [" ".join(words[start : start + 3]) for start in range(max(len(words) - 2, 1))]
        if words
        else []
    )
    bit_columns = zip(
        *(
            f"{xxhash.xxh64(shingle.encode(), seed=42).intdigest():064b}"
            for shingle in shingles
        ),
        strict=True,
    )
    return int(
        "0" + "".join("01"[2 * bits.count("1") > len(bits)] for bits in bit_columns), 2
    )


def reference_connected_components(nodes, edges) -> dict:
    neighbours = {node: [] for node in nodes}
    component_ids = {}
    for a, b in edges:
        neighbours[a].append(b)
        neighbours[b].append(a)
    for root in sorted(nodes):
        stack = [root]
        while stack:
            if (node := stack.pop()) not in component_ids:
                component_ids[node] = root
                stack += neighbours[node]
    return component_ids


def near_pairs(fingerprints: dict, radius: int):
    return [
        (a, b)
        for a, x in fingerprints.items()
        for b, y in fingerprints.items()
        if ((x ^ y) % 2**64).bit_count() <= radius
    ]


def test_fingerprints_match_reference():
    for text in [
        *(text for _, text in edge_case_rows(70_000)),
        "One",
        "One Two",
        "a b c d",
        "a a a a a b",
        "É é\x1cx",
    ]:
        assert SimHash().fingerprint(
            (text or "").encode()
        ) % 2**64 == reference_fingerprint(text)


@pytest.mark.parametrize(
    "settings",
    [SimHash(), SimHash(radius=3, bin_size=50, tile_size=8), SimHash(radius=0)],
)
def test_tiled_comparison_yields_same_components_as_all_pairs(spark, settings):
    rng, values = random.Random(1), {0, 1, -1, -2, -(2**63), 2**63 - 1}
    for size in [300, *[6] * 80]:
        cluster = [rng.getrandbits(64)]
        for _ in range(size):
            cluster.append(
                rng.choice(cluster)
                ^ sum(1 << bit for bit in rng.sample(range(64), rng.randint(1, 4)))
            )
        values |= {value - 2**63 for value in cluster}
    edges_df = settings.links(
        create_small_table(
            spark, [(value,) for value in [*values, 0, 0]], "fingerprint bigint"
        ),
        len(values),
    )
    expected = reference_connected_components(
        values, near_pairs({value: value for value in values}, settings.radius)
    )
    assert reference_connected_components(values, edges_df.collect()) == expected


def test_connected_components_handles_long_chain_star_and_self_loop(spark):
    chain = random.Random(2).sample(range(300), 300)
    edges = [
        *zip(chain, chain[1:], strict=False),
        *((1500, leaf) for leaf in range(1000, 2000)),
        (5000, 5000),
        (-1, -2),
        (-2, -1),
    ]
    expected = reference_connected_components(
        {node for edge in edges for node in edge}, edges
    )
    actual = collect_rows(
        connected_components(create_small_table(spark, edges, "a bigint, b bigint"))
    )
    assert actual == sorted(
        (node, root) for node, root in expected.items() if node != root
    )


def test_handles_edge_case_rows_and_column_name_collisions(spark):
    text = random_text(random.Random(3), 3000)
    rows = [
        *edge_case_rows(),
        (5, text),
        (4, f"{text} more"),
        (None, text.replace("the", "THE").replace(" ", "\n")),
    ]
    docs_df = with_extra_columns(documents(spark, rows), "fingerprint", "component_id")
    groups = collect_rows(group_near_duplicates(docs_df), "doc_id", "component_id")
    assert len(groups) == len(rows)
    assert [pair for pair in groups if pair[0] != pair[1]] == [
        (5, 4),
        (901, 900),
        (902, 900),
        (None, 4),
        (None, 900),
    ]
    deduplicated_df = drop_near_duplicates(docs_df)
    assert deduplicated_df.columns == docs_df.columns
    expected_ids = [-(2**63), 4, 900, 903, 904, 905, 906, 906, 2**63 - 1, None, None]
    assert collect_rows(deduplicated_df, "doc_id", "fingerprint") == [
        (doc_id, "fingerprint") for doc_id in expected_ids
    ]


def test_empty_input_returns_no_groups(spark):
    assert (
        group_near_duplicates(documents(spark, [])).count()
        == drop_near_duplicates(documents(spark, [])).count()
        == 0
    )


def test_report_matches_all_pairs_comparison_on_sample(spark):
    fingerprints = {
        doc_id: reference_fingerprint(text)
        for doc_id, text in read_sample_rows("documents", "doc_id", "text")
    }
    component_ids = reference_connected_components(
        fingerprints, near_pairs(fingerprints, 2)
    )
    expected = sorted(
        (doc_id, f"{value:016x}", component_ids[doc_id])
        for doc_id, value in fingerprints.items()
    )
    assert collect_rows(near_duplicate_groups(spark, sample_dir())) == expected
