"""Conversation repair against trying every sequence of edits. All conversations are made up for the tests."""

import hashlib
import heapq
import random
import re
from collections import defaultdict
from itertools import pairwise, product

import pytest
from pyspark.sql.functions import lit, spark_partition_id

from keyloom.llm import trails
from keyloom.llm.conversations import (
    ConversationRepair,
    audit_conversations,
    repair_conversations,
    explode_repaired_turns,
)
from keyloom.llm.trails import Trail
from keyloom.llm.turn_edits import START, EditCosts
from keyloom.sources.lookups import create_small_table
from tests.helpers import collect_rows

ROLES = ["user", "assistant", "system", "tool"]


def brute_force(shapes, costs=EditCosts()):
    """Return the minimum cost, its audit string and the resulting roles, searching in (cost, audit) order."""
    queue, visited = [(0, "", 0, ())], set()
    while True:
        cost, audit, position, roles = heapq.heappop(queue)
        initials = "".join(role[:1] or "?" for role in roles)
        if position == len(shapes) and re.fullmatch("(s?(ua)+)?", initials):
            return cost, audit, roles
        if not re.fullmatch("s?(ua)*u?", initials) or (
            len(shapes) > 4 and (position, initials[-1:]) in visited
        ):
            continue
        visited.add((position, initials[-1:]))
        edits = [(costs.insert, "I", [role]) for role in ROLES[:2]]
        if position < len(shapes):
            input_role, defect = shapes[position]
            edits.append((costs.delete, "D", []))
            if defect in (None, "truncated"):
                penalty = costs.truncated * bool(defect)
                edits += [
                    (penalty, "K", [input_role]),
                    *((penalty + costs.rerole, "R", [role]) for role in ROLES[:2]),
                ]
        for edit_cost, edit, added_roles in edits:
            heapq.heappush(
                queue,
                (
                    cost + edit_cost,
                    audit + edit,
                    position + (edit != "I"),
                    (*roles, *added_roles),
                ),
            )


def reference_audits(rows):
    rows_by_conv = defaultdict(list)
    for conv_id, turn, role, text in rows:
        rows_by_conv[conv_id].append(
            (turn is not None, turn or 0, role or "", text or "")
        )
    for conv_id, conv_rows in rows_by_conv.items():
        messages, turns, defects = (
            [row[2:] for row in sorted(conv_rows)],
            {row[1] for row in conv_rows if row[0]},
            [],
        )
        for i, (_, text) in enumerate(messages):
            last_char = re.sub(r"[\x20\x09-\x0D]", "", text)[-1:]
            checks = {
                "blank": not last_char,
                "duplicate": messages[i] in messages[:i],
                "truncated": last_char not in ".!?",
            }
            defects.append(
                next((defect for defect, detected in checks.items() if detected), None)
            )
        cost, audit, roles = brute_force(
            [
                (role, defect)
                for (role, _), defect in zip(messages, defects, strict=True)
            ]
        )
        input_texts = (text for _, text in messages)
        texts = [
            text
            for edit in audit
            for text in ["" if edit == "I" else next(input_texts)]
            if edit != "D"
        ]
        digest = hashlib.sha256(
            "\n".join(map(":".join, zip(roles, texts, strict=True))).encode()
        ).hexdigest()
        gaps = min(max(turns) - min(turns) + 1 - len(turns), 2**63 - 1) if turns else 0
        illegal_transitions = sum(
            a[:1] + b[:1] not in ("su", "ua", "au")
            for (a, _), (b, _) in pairwise(messages)
        )
        yield conv_id, gaps, *map(
            defects.count, ("blank", "duplicate", "truncated")
        ), illegal_transitions, cost, audit, digest


def conversations(spark, rows):
    return create_small_table(
        spark, rows, "conv_id bigint, turn bigint, role string, text string"
    )


def random_rows(rng, conv_id, num_rows):
    texts = [None, "", " \t\n", "Hi.", "Hi. \n", "\N{NO-BREAK SPACE}"]
    texts += [f"é {i}{punctuation}" for i in range(num_rows) for punctuation in "?!,"]
    roles = [*ROLES[:2] * 4, *ROLES, None, "User", "agent"]
    turns = [None, *range(2 * num_rows)]
    return [
        (conv_id, rng.choice(turns), rng.choice(roles), rng.choice(texts))
        for _ in range(num_rows)
    ]


@pytest.mark.parametrize("modulus", [trails.MODULUS, 3, 1])
def test_trails_compare_lexicographically_despite_hash_collisions(monkeypatch, modulus):
    monkeypatch.setattr(trails, "MODULUS", modulus)
    rng = random.Random(modulus)
    cases = [(Trail(), [])]
    for _ in range(150):
        trail, symbols = rng.choice(cases[-6:])
        cases.append((Trail(trail, symbol := rng.randrange(3)), [*symbols, symbol]))
    assert all(trail.symbols() == symbols for trail, symbols in cases)
    assert all(
        (a < b) == (a_symbols < b_symbols)
        for (a, a_symbols), (b, b_symbols) in product(cases, repeat=2)
    )


def test_tie_breaking_in_long_conversation_does_not_materialize_trails(monkeypatch):
    calls, original_symbols = [], Trail.symbols
    monkeypatch.setattr(
        Trail, "symbols", lambda trail: calls.append(trail) or original_symbols(trail)
    )
    assert EditCosts().cheapest([("user", None)] * 5001) == (5002, b"KI" + b"KR" * 2500)
    assert len(calls) == 1


@pytest.mark.parametrize(
    "costs", [EditCosts(), EditCosts(rerole=1, delete=1, insert=1, truncated=0)]
)
def test_short_conversations_get_lexicographically_first_min_cost_audit(costs):
    shape_options = [*product(ROLES, [None, "truncated"]), ("user", "blank")]
    for shapes in (
        shapes
        for length in range(4)
        for shapes in product(shape_options, repeat=length)
    ):
        cost, audit = costs.cheapest(shapes)
        assert (cost, audit.decode()) == brute_force(shapes, costs)[:2]


def test_concatenated_chunk_audits_match_full_audit():
    rng, costs = random.Random(4), EditCosts()
    shape_options = [*product(ROLES, [None, "truncated"]), ("user", "blank")]
    for _ in range(500):
        chunks = [
            rng.choices(shape_options, k=rng.randint(1, 3))
            for _ in range(rng.randint(1, 5))
        ]
        boundary_states = costs.route(map(costs.crossings, chunks))[:-1]
        chunk_costs, audits = zip(
            *map(
                costs.cheapest,
                chunks,
                [START, *boundary_states],
                [*boundary_states, None],
            ),
            strict=True,
        )
        assert (sum(chunk_costs), b"".join(audits)) == costs.cheapest(
            shape for chunk in chunks for shape in chunk
        )


def test_repair_matches_hand_computed_example(spark):
    messages = [
        (0, "system", "Be brief."),
        (1, "user", "Hi!"),
        (1, "user", "Hi!"),
        (2, "user", "Hello"),
    ]
    messages += [(5, "user", "So?"), (6, "assistant", " ")]
    repaired_df = repair_conversations(
        conversations(spark, [(7, *row) for row in messages])
    )
    # "KKDRKDI" has the same cost but loses the lexicographic tie-break.
    expected_turns = [messages[0], messages[1], (5, "assistant", "So?")]
    assert collect_rows(repaired_df) == [
        (7, 0, 2, 1, 1, 1, 3, 11, "KKDDRD", expected_turns, True)
    ]


@pytest.mark.parametrize("stretch_bytes", [4 << 20, 2000])
def test_audits_match_brute_force_regardless_of_chunk_size(
    spark, configure, stretch_bytes
):
    configure({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
    rng = random.Random(6)
    rows = [
        row
        for conv_id in range(80)
        for row in random_rows(rng, conv_id, rng.randint(1, 10))
    ]
    rows += [
        *random_rows(rng, -1, 400),
        *random_rows(rng, None, 30),
        *[(-2, 1, "user", "Again.")] * 200,
    ]
    repaired_df = repair_conversations(
        conversations(spark, rows), ConversationRepair(stretch_bytes=stretch_bytes)
    )
    assert sorted(collect_rows(audit_conversations(repaired_df)), key=str) == sorted(
        reference_audits(rows), key=str
    )
    num_partitions = (
        repaired_df.select("conv_id", spark_partition_id())
        .filter("conv_id = -1")
        .distinct()
        .count()
    )
    assert num_partitions == (8 if stretch_bytes == 2000 else 1)


def test_handles_edge_case_rows_and_column_name_collisions(spark):
    rows = [
        (1, None, None, None),
        (2, -(2**63), "user", "long " * 1_000_000),
        (2, 2**63 - 1, "assistant", "\0😀."),
    ]
    rows += [(None, 0, "system", "Alone."), (3, 0, "", "No role.")]
    extra_columns = ("id", "stretch", "cost", "audit", "weight", "place", "a.b")
    df = conversations(spark, rows).withColumns(
        {name: lit(name) for name in extra_columns}
    )
    audits_df = audit_conversations(repair_conversations(df))
    assert sorted(collect_rows(audits_df), key=str) == sorted(
        reference_audits(rows), key=str
    )
    empty_df = audit_conversations(repair_conversations(df.limit(0)))
    assert empty_df.count() == 0 and empty_df.columns == audits_df.columns


def test_repaired_turns_are_numbered_consecutively_across_chunks(spark):
    # These turns are synthetic test data.
    rows = [
        (1, 3, "assistant", "Hello."),
        (1, 7, "user", "Hi."),
        (1, 8, "user", "Bye."),
        (2, 0, "user", " "),
    ]
    df = conversations(spark, rows + random_rows(random.Random(8), None, 200))
    actual = collect_rows(
        explode_repaired_turns(
            repair_conversations(df, ConversationRepair(stretch_bytes=2000))
        )
    )
    assert actual[:4] == [
        (1, 0, "user", "", None, True),
        (1, 1, "assistant", "Hello.", 3, False),
        (1, 2, "user", "Hi.", 7, False),
        (1, 3, "assistant", "Bye.", 8, False),
    ]
    [unchunked] = repair_conversations(df).filter("conv_id IS NULL").collect()
    indexed_turns = enumerate(unchunked.turns)
    assert actual[4:] == [
        (None, i, role, text, turn, not text) for i, (turn, role, text) in indexed_turns
    ]
    assert explode_repaired_turns(repair_conversations(df.limit(0))).count() == 0
