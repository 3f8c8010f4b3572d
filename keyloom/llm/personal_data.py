"""Detect personal data with regex patterns and a conditional random field (CRF) over word shapes.

Each line is a sequence of tokens: alphanumeric runs and single symbols. A token has three attributes: its shape, the
combined shape of it and its neighbours, and its spelling if it is a cue word (one that often occurs in or near personal
data in the training set, such as a title). Its label depends on these attributes for two tokens on either side, and on
the adjacent labels. The CRF can only detect the entity kinds present in the training set.
"""

from collections import Counter
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, coalesce, col, struct, transform

from keyloom.llm.batches import map_text_batches
from keyloom.llm.columns import redact, text_of, unused_name
from keyloom.llm.crf import SequenceBatch, Crf
from keyloom.llm.personal_patterns import PATTERN_KINDS, find_pattern_spans
from keyloom.llm.sampling import sample_by_hash
from keyloom.llm.words import DIGIT, SYMBOL, HashIndex, Words, mix64

_CONTEXT_RADIUS = 2
_MIN_SHAPE_COUNT = 3
_MIN_CUE_COUNT = 8
_ROWS_PER_STEP = 64
_PASSAGE_CHARS = 8192
_PASSAGES_PER_BATCH = 200
# Features extend one extra token through a neighbour's context shape, and the token after that may be truncated.
_GAP = _CONTEXT_RADIUS + 1
_MARGIN = _CONTEXT_RADIUS + 2


class _TokenBatch:
    """Token sequences and attributes for a batch of texts. Padding keeps features from crossing line boundaries."""

    def __init__(self, texts: Sequence[str]):
        self.words = words = Words(texts, symbols=True)
        per_line = np.diff(
            np.searchsorted(words.starts, np.flatnonzero(words.points == ord("\n"))),
            prepend=0,
        )
        lengths = per_line[per_line > 0]
        self.chains = SequenceBatch(lengths)
        self.places = np.arange(len(words.starts)) + _GAP * np.repeat(
            np.arange(1, len(lengths) + 1), lengths
        )
        shapes, spellings = np.zeros(
            (2, len(self.places) + _GAP * (len(lengths) + 1)), np.uint64
        )
        shapes[self.places], spellings[self.places] = self._shapes(), words.hashes
        self.attributes = (
            shapes,
            shapes + 3 * np.roll(shapes, 1) + 5 * np.roll(shapes, -1),
            spellings,
        )

    def _shapes(self) -> np.ndarray:
        """Hash each token's shape: first and remaining character classes, length, symbol and leading whitespace."""
        words = self.words
        first = words.kinds[words.starts]
        rest = np.uint8(1) << words.kinds
        rest[words.starts] = 0
        rest = np.bitwise_or.reduceat(rest, words.starts) >> DIGIT
        # Length is informative for numbers. For words, it only serves to identify initials.
        length = np.minimum(
            words.ends - words.starts, np.where((first == DIGIT) & (rest <= 1), 20, 2)
        )
        symbol = np.where(first == SYMBOL, words.points[words.starts], 0)
        follows_space = words.starts != np.roll(words.ends, 1)
        shape_codes = np.ravel_multi_index(
            (symbol, first, rest, length, follows_space), (0x110000, 8, 8, 32, 2)
        )
        return mix64(shape_codes.astype(np.uint64))

    def features(self, vocabularies: Sequence[HashIndex]) -> np.ndarray:
        """Return the feature id of each attribute at each context offset. Out-of-vocabulary values share an id."""
        rows, base_id = [], 0
        for values, index in zip(self.attributes, vocabularies, strict=True):
            value_ids = np.full(len(values), len(index), np.int32)
            value_ids.put(*index.find(values))
            for offset in range(-_CONTEXT_RADIUS, _CONTEXT_RADIUS + 1):
                rows.append(value_ids[self.places + offset] + base_id)
                base_id += len(index) + 1
        return np.array(rows)

    def labels(self, spans: Sequence[Sequence], kinds: Sequence[str]) -> np.ndarray:
        """Encode spans as BIO labels: 0 outside, ``2k + 1`` at the start of a span of kind k, ``2k + 2`` inside it."""
        words = self.words
        labels = np.zeros(len(self.places), np.int64)
        for i, text_spans in enumerate(spans):
            for kind, start, end in text_spans:
                start, end = np.clip(
                    words.text_starts[i] + [start, end], *words.text_starts[i : i + 2]
                )
                covered = labels[
                    np.searchsorted(words.ends, start, "right") : np.searchsorted(
                        words.starts, end
                    )
                ]
                covered[:] = 2 * kinds.index(kind) + 2
                covered[:1] -= 1
        return labels


def _passages(text: str) -> Iterator[tuple[int, int]]:
    """Yield the start and end of line-aligned passages. Only a single-line passage can exceed ``_PASSAGE_CHARS``."""
    start = 0
    while start < len(text):
        if (end := min(start + _PASSAGE_CHARS, len(text))) < len(text):
            end = (
                text.rfind("\n", start, end) + 1
                or text.find("\n", end) + 1
                or len(text)
            )
        yield start, end
        start = end


def _labels_to_spans(labels: np.ndarray, is_line_start: np.ndarray) -> np.ndarray:
    """Return each span's first token, last token and kind. Drop spans that start a line with an inside label."""
    tagged = np.flatnonzero(labels)
    kinds, is_inside = np.divmod(labels[tagged] - 1, 2)
    is_start = (is_inside == 0) | is_line_start[tagged]
    return np.array(
        [tagged[is_start], tagged[np.roll(is_start, -1)], kinds[is_start]]
    ).T[is_inside[is_start] == 0]


@dataclass(frozen=True)
class PersonalDataModel:
    """A trained CRF, the entity ``kinds`` that its labels encode, and the vocabulary of each attribute (``known``)."""

    crf: Crf
    kinds: Sequence[str]
    known: Sequence[HashIndex]

    def learnt_spans(self, texts: Sequence[str]) -> list[list[tuple[str, int, int]]]:
        """Return the kind, start and end of the spans that the CRF alone predicts for each text.

        Every line is decoded as one sequence. Short lines are batched, and long lines are streamed in chunks.
        """
        results, short_passages = [[] for _ in texts], []

        def add_spans(
            text_index: int, offset: int, spans: list[tuple[str, int, int]]
        ) -> None:
            results[text_index] += [
                (kind, offset + start, offset + end) for kind, start, end in spans
            ]

        for text_index, text in enumerate(texts):
            for start, end in _passages(text):
                if end - start > _PASSAGE_CHARS:
                    add_spans(text_index, start, self._decode_line(text[start:end]))
                else:
                    short_passages.append((text_index, start, text[start:end]))
        for first in range(0, len(short_passages), _PASSAGES_PER_BATCH):
            text_indices, offsets, passages = zip(
                *short_passages[first : first + _PASSAGES_PER_BATCH], strict=True
            )
            for decoded in zip(
                text_indices, offsets, self._decode(passages), strict=True
            ):
                add_spans(*decoded)
        return [sorted(spans, key=lambda span: span[1]) for spans in results]

    def _decode_line(self, line: str) -> list[tuple[str, int, int]]:
        token_bounds = []

        def iter_feature_chunks() -> Iterator[np.ndarray]:
            """Yield each token's features once, in chunks computed with a margin of context tokens on either side."""
            offset, skip, size = 0, 0, _PASSAGE_CHARS
            while True:
                tokens = _TokenBatch([line[offset : offset + size]])
                is_last = offset + size >= len(line)
                if not is_last and len(tokens.places) <= 2 * _MARGIN:
                    size *= 2
                    continue
                words = tokens.words
                interior = slice(skip, None if is_last else -_MARGIN)
                token_bounds.append(
                    offset
                    + np.array([words.starts[interior], words.ends[interior]], np.int32)
                )
                yield tokens.features(self.known)[:, interior]
                if is_last:
                    return
                offset = offset + int(words.starts[-2 * _MARGIN])
                skip = _MARGIN
                size = _PASSAGE_CHARS

        labels = self.crf.decode_long(iter_feature_chunks())
        starts, ends = np.concatenate(token_bounds, axis=1)
        token_spans = _labels_to_spans(labels, starts == starts[:1])
        return [
            (self.kinds[kind], int(starts[first]), int(ends[last]))
            for first, last, kind in token_spans
        ]

    def _decode(self, texts: Sequence[str]) -> list[list[tuple[str, int, int]]]:
        tokens = _TokenBatch(texts)
        results = [[] for _ in texts]
        labels = self.crf.decode(tokens.features(self.known), tokens.chains)
        words = tokens.words
        for first, last, kind in _labels_to_spans(
            labels, np.diff(tokens.places, prepend=0) > 1
        ):
            offset = words.text_starts[i := words.text_of[first]]
            results[i].append(
                (
                    self.kinds[kind],
                    int(words.starts[first] - offset),
                    int(words.ends[last] - offset),
                )
            )
        return results

    def spans(self, texts: Sequence[str]) -> list[list[tuple[str, int, int, bool]]]:
        """Return each text's pattern matches, plus the CRF spans that they do not fully cover, sorted by start."""
        results = []
        kind_order = [*PATTERN_KINDS, *self.kinds]
        for text, predicted in zip(texts, self.learnt_spans(texts), strict=True):
            spans, covered = [
                (*span, False) for span in find_pattern_spans(text)
            ], np.zeros(len(text), bool)
            for _, start, end, _ in spans:
                covered[start:end] = True
            spans += [
                (kind, start, end, True)
                for kind, start, end in predicted
                if not covered[start:end].all()
            ]
            results.append(
                sorted(spans, key=lambda span: (span[1], kind_order.index(span[0])))
            )
        return results


def _build_attribute_vocabularies(
    batches: Sequence[tuple[_TokenBatch, np.ndarray]],
) -> list[HashIndex]:
    """Index the frequent shapes and context shapes, and the cue words: spellings that mostly occur near a span."""
    shapes = Counter()
    contexts = Counter()
    spellings = Counter()
    near_span_counts = Counter()
    for tokens, labels in batches:
        for counter, values in zip(
            (shapes, contexts, spellings), tokens.attributes, strict=True
        ):
            counter.update(values.tolist())
        nearby = np.unique(
            tokens.places[labels > 0][:, None]
            + np.arange(-_CONTEXT_RADIUS, _CONTEXT_RADIUS + 1)
        )
        near_span_counts.update(tokens.attributes[-1][nearby].tolist())
    frequent = [
        [value for value, freq in counter.items() if freq >= _MIN_SHAPE_COUNT]
        for counter in (shapes, contexts)
    ]
    cues = [
        value
        for value, freq in near_span_counts.items()
        if freq >= max(_MIN_CUE_COUNT, spellings[value] / 2)
    ]
    return [HashIndex(np.array(values, np.uint64)) for values in (*frequent, cues)]


def _allowed_transitions(kind_count: int) -> np.ndarray:
    """Build the BIO transition mask: an inside label may only follow a label of the same kind."""
    previous, current = np.indices((2 * kind_count + 1,) * 2)
    return (
        (current == 0)
        | (current % 2 == 1)
        | (previous == current)
        | (previous == current - 1)
    )


def train_personal_data_model(
    labelled: DataFrame, *, max_rows: int = 5000, max_chars: int = 2000
) -> PersonalDataModel:
    """Train a CRF on a DataFrame of ``text`` and ``spans``, an array of ``kind``, ``start`` and ``end`` structs.

    Training samples up to ``max_rows`` of the passages no longer than ``max_chars``. A null array is treated as empty,
    and a span with a null field is ignored. If there are no spans, the model only returns pattern matches.
    """
    spans = transform(
        "spans",
        lambda span: struct(
            *(span[name].alias(name) for name in ("kind", "start", "end"))
        ),
    )
    valid_spans = F.filter(
        spans, lambda span: span.kind.isNotNull() & (span.start < span.end)
    )
    passages = labelled.select(
        text_of("text").alias("text"), coalesce(valid_spans, array()).alias("spans")
    )
    rows = sample_by_hash(
        passages.filter(F.length("text") <= max_chars), max_rows
    ).collect()
    kinds = sorted({span.kind for row in rows for span in row.spans})
    batches = []
    for start in range(0, len(rows), _ROWS_PER_STEP):
        texts, batch_spans = zip(*rows[start : start + _ROWS_PER_STEP], strict=True)
        batches.append(
            (tokens := _TokenBatch(texts), tokens.labels(batch_spans, kinds))
        )
    vocabularies = _build_attribute_vocabularies(batches)
    feature_count = (2 * _CONTEXT_RADIUS + 1) * sum(
        len(index) + 1 for index in vocabularies
    )
    examples = [
        (tokens.features(vocabularies), labels, tokens.chains)
        for tokens, labels in batches
    ]
    return PersonalDataModel(
        Crf.train(examples, feature_count, _allowed_transitions(len(kinds))),
        kinds,
        vocabularies,
    )


def _spans(spark: SparkSession, model: PersonalDataModel, text_column: str) -> Column:
    broadcast_model = spark.sparkContext.broadcast(model)
    return_type = "array<struct<kind: string, start: int, end: int, learnt: boolean>>"
    return map_text_batches(
        spark,
        text_of(text_column),
        lambda texts: broadcast_model.value.spans(texts),
        return_type,
    )


def find_personal_data(
    docs: DataFrame, model: PersonalDataModel, *, text_column: str = "text"
) -> DataFrame:
    """Add ``personal_data``: each span's ``kind``, ``start``, ``end`` and ``learnt`` flag (true for CRF predictions).

    Spans are sorted by start and then by kind, with pattern kinds first. Null and empty texts have no spans. No shuffle
    is required.
    """
    return docs.withColumn(
        "personal_data", _spans(docs.sparkSession, model, text_column)
    )


def redact_personal_data(
    docs: DataFrame,
    model: PersonalDataModel,
    *,
    marker: str = "[REDACTED]",
    text_column: str = "text",
) -> DataFrame:
    """Replace personal data with ``marker``. Texts without any, including null and empty ones, are unchanged."""
    spans_column = unused_name("personal_data")
    annotated = docs.withColumn(
        spans_column, _spans(docs.sparkSession, model, text_column)
    )
    return annotated.withColumn(
        text_column, redact(text_column, col(spans_column), marker)
    ).drop(spans_column)
