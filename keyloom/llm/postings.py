"""An inverted index that is partitioned by document, so building it requires no shuffle.

Each task indexes its documents into segments of bounded size. A segment is one row, with the posting lists of the
vocabulary terms for its own documents. Postings are distributed like the documents, so frequent terms cause no skew.
"""

from collections.abc import Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from keyloom.llm.batches import concat_text_bytes, iter_batch_slices

# ``ids`` and ``lengths`` describe the documents, in ascending id order. ``terms`` are vocabulary indices, and ``sizes``
# gives each term's number of entries in ``documents`` and ``occurrences``, which are packed 32-bit integers.
SEGMENT_SCHEMA = """
    ids array<{id_type}>, lengths array<int>, terms array<int>, sizes array<int>,
    documents binary, occurrences binary"""
PACKED_DTYPE = np.dtype("<i4")

_TEXT_BATCH_BYTES = 1 << 19
# Translation table that maps non-alphanumeric ASCII bytes to spaces and lowercases A to Z.
_TERM_BYTES = bytes(
    byte if byte > 127 or chr(byte).isalnum() else ord(" ") for byte in range(256)
).lower()


def extract_terms(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Return all terms in order, and the index of each term's text. ``texts`` must not contain nulls."""
    content, offsets = concat_text_bytes(texts)
    buffers = [
        None,
        pa.py_buffer(offsets),
        pa.py_buffer(content.tobytes().translate(_TERM_BYTES)),
    ]
    words = pc.ascii_split_whitespace(
        pa.Array.from_buffers(pa.large_string(), len(texts), buffers)
    )
    is_term = pc.greater(pc.binary_length(words.values), 0)
    return (
        words.values.filter(is_term),
        pc.list_parent_indices(words).filter(is_term).to_numpy(),
    )


class _Postings(NamedTuple):
    ids: pa.Array
    lengths: np.ndarray
    terms: np.ndarray
    documents: np.ndarray
    occurrences: np.ndarray


def _build_postings(
    docs: pa.RecordBatch, vocabulary: pa.Array, doc_offset: int
) -> _Postings:
    """Build postings for the documents that have at least one term, numbering them from ``doc_offset``."""
    terms, text_indices = extract_terms(docs["text"])
    lengths = np.bincount(text_indices, minlength=len(docs))
    term_ids = pc.index_in(terms, vocabulary).fill_null(-1).to_numpy()
    in_vocab, has_terms = term_ids >= 0, lengths > 0
    pairs, term_freqs = np.unique(
        term_ids[in_vocab] * np.int64(len(docs)) + text_indices[in_vocab],
        return_counts=True,
    )
    doc_indices = (doc_offset + np.cumsum(has_terms) - 1)[pairs % len(docs)]
    columns = (
        column.astype(PACKED_DTYPE)
        for column in (lengths[has_terms], pairs // len(docs), doc_indices, term_freqs)
    )
    return _Postings(docs["id"].filter(has_terms), *columns)


def _build_segment(postings: Sequence[_Postings]) -> list:
    ids, *columns = zip(*postings, strict=True)
    ids, (lengths, terms, doc_indices, term_freqs) = pa.concat_arrays(ids), map(
        np.concatenate, columns
    )
    by_id = pc.array_sort_indices(ids, null_placement="at_end").to_numpy()
    doc_indices = np.argsort(by_id).astype(PACKED_DTYPE)[doc_indices]
    order = np.argsort(terms * np.int64(len(ids)) + doc_indices)
    lists = [
        ids.take(by_id),
        lengths[by_id],
        *(part.astype(PACKED_DTYPE) for part in np.unique(terms, return_counts=True)),
    ]
    packed = [[doc_indices[order].tobytes()], [term_freqs[order].tobytes()]]
    return [
        pa.ListArray.from_arrays([0, len(values)], values) for values in lists
    ] + packed


def build_segments(
    batches: Iterator[pa.RecordBatch], vocabulary: pa.Array, size: int
) -> Iterator[list]:
    """Index ``id`` and ``text`` batches, yielding a segment's columns about every ``size`` postings and documents."""
    buffer, doc_count, posting_count = [], 0, 0
    for docs in (
        batch[part]
        for batch in batches
        for part in iter_batch_slices(batch["text"], min(_TEXT_BATCH_BYTES, size * 8))
    ):
        buffer.append(_build_postings(docs, vocabulary, doc_count))
        doc_count = doc_count + len(buffer[-1].ids)
        posting_count = posting_count + len(buffer[-1].terms)
        if doc_count + posting_count >= size:
            yield _build_segment(buffer)
            buffer, doc_count, posting_count = [], 0, 0
    if doc_count:
        yield _build_segment(buffer)
    pa.default_memory_pool().release_unused()
