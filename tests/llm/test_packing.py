"""Tests for sequence packing: greedy placement and the round trip between documents and sequences."""

import os
import random
import struct
import zlib
from collections import Counter, defaultdict
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from keyloom.llm.corpus import load_training_vocabulary
from keyloom.llm.packing import SequencePacker, assemble_sequences, pack_documents
from keyloom.llm.reports import packed_pieces
from keyloom.llm.token_ids import Vocabulary
from tests.helpers import collect_rows
from tests.llm.helpers import (
    documents,
    edge_case_rows,
    get_physical_plan,
    sample_dir,
    read_sample_rows,
    with_extra_columns,
)


@pytest.fixture(scope="module")
def plain_ids():
    tokenizer = Tokenizer.from_file(
        str(Path(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
    )

    def encode(text: str | None) -> bytes:
        ids = [*tokenizer.encode(text or "", add_special_tokens=False).ids, 2]
        return struct.pack(f"<{len(ids)}I", *ids)

    return encode


def assert_gapless(keyed_ranges) -> dict:
    """Assert that each key's (start, length) ranges are contiguous from 0 and return the end offset per key."""
    ends = {}
    for key, start, length in sorted(keyed_ranges):
        assert start == ends.get(key, 0) and length > 0
        ends[key] = start + length
    return ends


def test_assigns_each_piece_to_lowest_cost_sequence_with_capacity():
    rng = random.Random(1)
    packer = SequencePacker(capacity=64, attention_weight=0.25)
    for _ in range(100):
        lengths = [
            rng.choice((rng.randint(1, 20), rng.randint(1, 150), 32))
            for _ in range(rng.randint(1, 60))
        ]
        placements, num_sequences = packer.place(lengths), -(-sum(lengths) // 64)
        costs, filled, expected = [0.0] * num_sequences, [0] * num_sequences, []
        pieces = [
            (doc, start, min(64, size - start))
            for doc, size in enumerate(lengths)
            for start in range(0, size, 64)
        ]
        for doc, start, size in sorted(pieces, key=lambda piece: -piece[2]):
            if candidates := [
                sequence
                for sequence in range(num_sequences)
                if filled[sequence] + size <= 64
            ]:
                sequence = min(candidates, key=costs.__getitem__)
                expected.append((doc, start, size, sequence, filled[sequence]))
                costs[sequence] += size + size * size / 4
                filled[sequence] += size
        assert placements[: len(expected)] == expected
        assert assert_gapless(
            (piece.document, piece.start, piece.length) for piece in placements
        ) == dict(enumerate(lengths))
        sizes = assert_gapless(
            (piece.sequence, piece.offset, piece.length) for piece in placements
        )
        assert len(sizes) == num_sequences and max(sizes.values()) <= 64


def test_balances_costs_better_than_sequential_packing():
    packer = SequencePacker(attention_weight=1 / 1024)
    lengths = np.random.default_rng(2).lognormal(6, 0.6, 3000).astype(int) + 1
    placements = packer.place(lengths.tolist())
    balanced_costs = np.bincount(
        [piece.sequence for piece in placements],
        [packer.cost(piece.length) for piece in placements],
    )
    boundaries = np.union1d(np.cumsum(lengths), np.arange(0, lengths.sum(), 4096))
    sequential_costs = np.bincount(
        boundaries[:-1] // 4096, packer.cost(np.diff(boundaries))
    )[:-1]
    assert balanced_costs.std() < sequential_costs.std()


def test_per_word_encoding_matches_full_text_encoding(plain_ids):
    rng = random.Random(3)
    vocabulary = load_training_vocabulary()
    fragments = [
        *"aZİΣß'1٣.,-<|> \t\n\x0b\x1c\x85\xa0\u2003\u0301\u030c\u0344\u0958\u1100\u1161好\N{ROCKET}\0"
    ]
    fragments += ["'s", "'LL", "<|endoftext|>", "the"]
    texts = [
        "".join(rng.choices(fragments, k=rng.randint(0, 30))) for _ in range(10_000)
    ]
    assert [ids.tobytes() for ids in vocabulary.ids(pa.array(texts))] == [
        plain_ids(text) for text in texts
    ]
    assert [ids.tolist() for ids in vocabulary.ids(pa.array(["x", "", " "])[1:])] == [
        [2],
        [2],
    ]
    with pytest.raises(ValueError, match="white space"):
        Vocabulary.load("byte_bpe_50k.json", 50256, by_word=True)


def test_edge_case_rows_round_trip_through_sequences(spark, plain_ids):
    docs_df = with_extra_columns(
        documents(spark, edge_case_rows(20_000)), "ids", "offset", "length"
    )
    pieces_df = pack_documents(
        docs_df,
        load_training_vocabulary(),
        SequencePacker(capacity=128, pool_tokens=200),
    )
    assert "Exchange" not in get_physical_plan(pieces_df)
    sequences = {
        row.sequence_id: row for row in assemble_sequences(pieces_df).collect()
    }
    actual = Counter()
    for (
        doc_id,
        start,
        length,
        doc_tokens,
        sequence_id,
        offset,
        _,
    ) in pieces_df.collect():
        ids = np.frombuffer(sequences[sequence_id].ids, "<u4")
        assert len(ids) <= 128 and offset in sequences[sequence_id].offsets
        actual.update(
            (doc_id, doc_tokens, *token)
            for token in enumerate(ids[offset : offset + length], start)
        )
    encoded_docs = [
        (doc_id, np.frombuffer(plain_ids(text), "<u4"))
        for doc_id, text in edge_case_rows(20_000)
    ]
    assert actual == Counter(
        (doc_id, len(ids), *token)
        for doc_id, ids in encoded_docs
        for token in enumerate(ids)
    )
    assert pack_documents(docs_df.limit(0), load_training_vocabulary()).count() == 0


def test_packing_is_independent_of_row_order_within_partition(spark):
    forward_df, reversed_df = (
        documents(spark, edge_case_rows(10)[::step]).coalesce(1) for step in (1, -1)
    )
    vocabulary = load_training_vocabulary()
    packer = SequencePacker(capacity=64, pool_tokens=200)
    assert collect_rows(pack_documents(forward_df, vocabulary, packer)) == collect_rows(
        pack_documents(reversed_df, vocabulary, packer)
    )


def test_report_covers_all_sample_tokens_with_little_padding(spark, plain_ids):
    ids = {
        doc_id: plain_ids(text)
        for doc_id, text in read_sample_rows("documents", "doc_id", "text")
    }
    pieces = packed_pieces(spark, sample_dir()).collect()
    lengths = defaultdict(int)
    for piece in pieces:
        assert piece.ids_crc32 == zlib.crc32(
            ids[piece.doc_id][4 * piece.start : 4 * (piece.start + piece.length)]
        )
        lengths[piece.doc_id] = piece.doc_tokens
    assert (
        assert_gapless(piece[:3] for piece in pieces)
        == lengths
        == {doc_id: len(id_bytes) // 4 for doc_id, id_bytes in ids.items()}
    )
    sizes = assert_gapless(
        (piece.sequence_id, piece.offset, piece.length) for piece in pieces
    )
    assert max(sizes.values()) == 4096 and sum(sizes.values()) > 0.99 * 4096 * len(
        sizes
    )
