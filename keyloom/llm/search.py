"""Rank the documents of a corpus for each query using BM25 with exact integer arithmetic.

1. A single pass over the texts builds segments of posting lists for the query terms. Corpus statistics are aggregated
   from their sizes, so neither texts nor postings are shuffled.
2. Each segment computes its local top-k documents for every query using the hybrid evaluation in ``top_scores``.
3. A 1/16 sample of the segments is searched first. Its results give a lower bound on each query's final top-k scores,
   which lets the remaining segments prune most of their documents.

A term is a maximal run of characters other than ASCII whitespace, control and punctuation, with A-Z lowercased.
"""

import math
from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass
from functools import cache, partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Row, Window
from pyspark.sql.functions import (
    arrays_zip,
    asc_nulls_last,
    col,
    count,
    desc,
    explode,
    inline,
    lit,
    monotonically_increasing_id,
    octet_length,
    pmod,
    row_number,
    spark_partition_id,
    xxhash64,
)

from keyloom.functions.measures import total
from keyloom.llm.batches import map_partition_batches
from keyloom.llm.columns import text_of
from keyloom.llm.postings import (
    PACKED_DTYPE,
    SEGMENT_SCHEMA,
    build_segments,
    extract_terms,
)
from keyloom.llm.top_scores import ScoreList, select_top_documents
from keyloom.operators.per_key import union_all
from keyloom.sources.lookups import create_lookup_table
from keyloom.sources.scratch import ScratchFolder

_SEGMENT_SAMPLE_INTERVAL = 16
_BYTES_PER_QUERY = 64

# Takes a vocabulary and returns all segments of the corpus, with posting lists for those terms.
SegmentSource = Callable[[pa.Array], DataFrame]


class _QueryBlock(NamedTuple):
    """A block of queries encoded as term ids, with IDF weights and corpus-wide document and term counts."""

    queries: Sequence[list[int]]
    weights: np.ndarray
    documents: int
    terms: int


@dataclass(frozen=True)
class LexicalSearch:
    """BM25 search for the ``top`` documents, with ``k1`` given in tenths and ``b`` in hundredths.

    Given N documents with at least one term and L terms in total, a term with document frequency df has the weight
    ``w = floor(1000 ln((2N + 2) / (2df + 1)))``. A document of n terms has the length norm ``m = 100 - b + bnN div L``.
    A query term that occurs tf times in the document adds ``w (10^9 tf div (1000 tf + k1 m))`` to its score.

    The remaining settings only affect performance. A posting list is short if it covers at most ``short_share`` of its
    segment's documents. A segment holds about ``segment_size`` postings. Queries are sent to the executors in blocks of
    about ``block_bytes``, and each block requires one pass over the texts.
    """

    top: int = 50
    k1_tenths: int = 20
    b_hundredths: int = 50
    short_share: float = 0.125
    segment_size: int = 1 << 20
    block_bytes: int = 4 << 20

    def __post_init__(self) -> None:
        if self.top < 1 or self.k1_tenths < 0 or not 0 <= self.b_hundredths <= 100:
            raise ValueError(
                "top must be positive, k1 not negative, and b from 0 to 100 hundredths"
            )

    def answer(
        self, get_segments: SegmentSource, queries: DataFrame, id_column: str
    ) -> DataFrame:
        """Return rankings in the format of ``search`` for a two-column DataFrame of query id and query text."""
        output_columns = [queries.columns[0], "rank", id_column, "score"]
        if len(set(output_columns)) < len(output_columns):
            raise ValueError(
                "the two id columns need different names, other than rank and score"
            )
        lookup_schema = (
            f"query int, query_id {queries.schema[0].dataType.simpleString()}"
        )
        rankings = []
        for block in _iter_query_blocks(queries.toDF("id", "text"), self.block_bytes):
            query_ids = create_lookup_table(
                queries.sparkSession,
                enumerate(query.id for query in block),
                lookup_schema,
            )
            rankings.append(
                self._rank(get_segments, [query.text for query in block]).join(
                    query_ids, "query"
                )
            )
        return (
            union_all(rankings)
            .select("query_id", "rank", "id", "score")
            .toDF(*output_columns)
        )

    def _rank(self, get_segments: SegmentSource, queries: Sequence[str]) -> DataFrame:
        """Return the ``query`` index, ``rank``, ``id`` and ``score`` of each query's top-k documents."""
        terms, query_indices = extract_terms(pa.array(queries, pa.large_string()))
        terms = terms.dictionary_encode()
        query_term_ids = np.split(
            terms.indices.to_numpy(),
            np.searchsorted(query_indices, range(1, len(queries))),
        )

        raw_segments = get_segments(terms.dictionary)
        scratch = ScratchFolder(raw_segments.sparkSession, "search")
        id_type = raw_segments.schema["ids"].dataType.elementType.simpleString()
        # Include the partition id in the hash so the sample stays spread out even if many segments are identical.
        is_sampled = (
            pmod(xxhash64("ids", spark_partition_id()), lit(_SEGMENT_SAMPLE_INTERVAL))
            == 0
        )
        segments, _ = scratch.keep(raw_segments.withColumn("is_scout", is_sampled))
        block = _QueryBlock(
            [np.unique(ids).tolist() for ids in query_term_ids],
            *_compute_corpus_stats(segments, len(terms.dictionary)),
        )

        def search_segments(subset: DataFrame, thresholds: dict[int, int]) -> DataFrame:
            return map_partition_batches(
                subset,
                partial(self._search, block, thresholds),
                f"query int, id {id_type}, score bigint",
            )

        sample_hits, _ = scratch.keep(
            self._best(search_segments(segments.filter("is_scout"), {}))
        )
        thresholds = dict(
            sample_hits.filter(col("rank") == self.top)
            .select("query", "score")
            .collect()
        )
        return self._best(
            search_segments(segments.filter("NOT is_scout"), thresholds).union(
                sample_hits.drop("rank")
            )
        )

    def _best(self, hits: DataFrame) -> DataFrame:
        """Keep the top-k hits per query. Spark applies the limit within each task before the shuffle."""
        rank_window = Window.partitionBy("query").orderBy(
            desc("score"), asc_nulls_last("id")
        )
        return hits.withColumn("rank", row_number().over(rank_window)).filter(
            col("rank") <= self.top
        )

    def _search(
        self,
        block: _QueryBlock,
        thresholds: dict[int, int],
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[list]:
        thresholds = dict(thresholds)
        for segment in (row for batch in batches for row in batch.to_struct_array()):
            ids = segment["ids"].values
            get_score_list = self._score_lists(segment, block)
            hits = []
            short_list_limit = int(self.short_share * len(ids))
            for query, terms in enumerate(block.queries):
                score_lists = list(filter(None, map(get_score_list, terms)))
                # A document that scores exactly the threshold can still win the tie-break on id.
                top_hits = select_top_documents(
                    score_lists,
                    self.top,
                    short_list_limit,
                    above=thresholds.get(query, 1) - 1,
                )
                hits += [(query, *hit) for hit in top_hits]
                if len(top_hits) == self.top:
                    thresholds[query] = top_hits[-1][0]
            query_indices, scores, doc_indices = (
                np.array(hits, np.int64).reshape(-1, 3).T
            )
            yield [query_indices, ids.take(doc_indices), scores]

    def _score_lists(
        self, segment: pa.StructScalar, block: _QueryBlock
    ) -> Callable[[int], ScoreList | None]:
        """Return a cached lookup from a term to its scored postings in a segment, or to None if all scores are 0."""
        terms, sizes, lengths = (
            segment[name].values.to_numpy() for name in ("terms", "sizes", "lengths")
        )
        documents = np.frombuffer(segment["documents"].as_buffer(), PACKED_DTYPE)
        occurrences = np.frombuffer(segment["occurrences"].as_buffer(), PACKED_DTYPE)
        ends = np.cumsum(sizes)
        term_slices = dict(
            zip(
                terms.tolist(),
                map(slice, (ends - sizes).tolist(), ends.tolist()),
                strict=True,
            )
        )
        unique_lengths, inverse = np.unique(lengths, return_inverse=True)
        b = self.b_hundredths
        # Use Python integers, because the product overflows 64 bits on a large corpus.
        norms = np.array(
            [
                100 - b + b * n * block.documents // block.terms
                for n in unique_lengths.tolist()
            ]
        )[inverse]

        @cache
        def get_score_list(term: int) -> ScoreList | None:
            if term not in term_slices or not block.weights[term]:
                return None
            doc_indices = documents[term_slices[term]]
            term_freqs = occurrences[term_slices[term]].astype(np.int64)
            saturated_tf = (
                10**9
                * term_freqs
                // (1000 * term_freqs + self.k1_tenths * norms[doc_indices])
            )
            return ScoreList(doc_indices, block.weights[term] * saturated_tf)

        return get_score_list


def _compute_corpus_stats(
    segments: DataFrame, vocabulary_size: int
) -> tuple[np.ndarray, int, int]:
    """Return the IDF weight of each vocabulary term and the corpus-wide document and term counts."""
    num_docs, num_terms = (
        segments.select(explode("lengths")).agg(count("*"), total("col")).first()
    )
    weights = np.zeros(vocabulary_size, np.int64)
    posting_counts = segments.select(inline(arrays_zip("terms", "sizes")))
    for term, doc_freq in posting_counts.groupBy("terms").sum("sizes").collect():
        weights[term] = math.floor(
            1000 * math.log((2 * num_docs + 2) / (2 * doc_freq + 1))
        )
    return weights, num_docs, num_terms


def _iter_query_blocks(queries: DataFrame, size: int) -> Iterator[list[Row]]:
    """Yield at least one block of ``id`` and ``text`` rows, hash-bucketed so only one block is collected at a time."""
    query_bytes = octet_length("text") + _BYTES_PER_QUERY
    if (
        num_blocks := math.ceil(queries.agg(total(query_bytes)).first()[0] / size)
    ) <= 1:
        yield queries.collect()
        return
    bucketed = queries.withColumn(
        "block", pmod(xxhash64(monotonically_increasing_id()), lit(num_blocks))
    )
    with ScratchFolder(queries.sparkSession, "queries") as scratch:
        bucketed, _ = scratch.keep(bucketed)
        for block_id in range(num_blocks):
            yield bucketed.filter(col("block") == block_id).collect()


def search(
    docs: DataFrame,
    queries: DataFrame,
    method: LexicalSearch = LexicalSearch(),
    *,
    id_column: str = "doc_id",
    text_column: str = "text",
    query_id_column: str = "item_id",
    query_column: str = "text",
) -> DataFrame:
    """Return the query id, 1-based ``rank``, document id and ``score`` of each query's top documents scoring above 0.

    Ties are broken by ascending document id, nulls last. A term repeated in a query counts once. A null or empty text
    has no terms: such a query has no results, and such a document is excluded from results and statistics. Each row is
    a separate document or query, even if it is a duplicate or has a null id. Texts are never truncated. If either input
    is empty, so is the result. Other columns are ignored.
    """
    texts = docs.select(col(id_column).alias("id"), text_of(text_column).alias("text"))
    segment_schema = SEGMENT_SCHEMA.format(
        id_type=texts.schema["id"].dataType.simpleString()
    )

    def get_segments(vocabulary: pa.Array) -> DataFrame:
        return map_partition_batches(
            texts,
            partial(build_segments, vocabulary=vocabulary, size=method.segment_size),
            segment_schema,
        )

    return method.answer(
        get_segments, queries.select(query_id_column, text_of(query_column)), id_column
    )
