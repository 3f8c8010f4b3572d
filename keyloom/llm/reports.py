"""Run each operator over a whole corpus and summarize its output as counts and digests that are cheap to compare."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    array_max,
    coalesce,
    col,
    concat_ws,
    crc32,
    length,
    lit,
    lower,
    lpad,
    sha2,
    struct,
    transform,
)

from keyloom.llm import personal_patterns, secret_scan
from keyloom.llm.columns import utf8_bytes
from keyloom.llm.corpus import (
    TOKENIZER_FILE,
    Corpus,
    is_held_out,
    load_training_vocabulary,
)
from keyloom.llm.decontamination import find_leaks
from keyloom.llm.html_text import extract_text
from keyloom.llm.packing import pack_documents
from keyloom.llm.personal_data import find_personal_data, train_personal_data_model
from keyloom.llm.repeats import remove_repeats
from keyloom.llm.search import search
from keyloom.llm.sharding import HashRing, assign_shards
from keyloom.llm.simhash import group_near_duplicates
from keyloom.llm.token_counts import TokenCounter, count_tokens
from keyloom.llm.toxicity import score_toxicity

SHARDS = 24
TOKEN_LIMIT = 2048


def _span_summary(spans: Column, matches: Column, kinds: Sequence[str]) -> list[Column]:
    """Build columns with the count of pattern ``matches`` per kind, their digest, and all ``spans`` as a string."""

    def serialize(span_array: Column) -> Column:
        return array_join(
            transform(
                span_array, lambda span: concat_ws(":", span.kind, span.start, span.end)
            ),
            ",",
        )

    def count(kind: str) -> Column:
        return (
            F.size(F.filter(matches, lambda span: span.kind == kind))
            .cast("bigint")
            .alias(f"n_{kind}")
        )

    return [
        *map(count, kinds),
        sha2(serialize(matches), 256).alias("base_sha256"),
        serialize(spans).alias("spans"),
    ]


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's toxicity ``score``, ``predicted`` label, and whether it was ``held_out`` of training."""
    corpus = Corpus(spark, data_dir)
    score = col("toxicity")
    return score_toxicity(corpus.table("documents"), corpus.toxicity_model()).select(
        "doc_id",
        is_held_out().alias("held_out"),
        score.alias("score"),
        (score >= 0.5).cast("int").alias("predicted"),
    )


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return whether each document is ``contaminated``, and the item, span and ``similarity`` of its closest leak.

    Similarity ties are broken by earliest start, then longest span, then highest item id.
    """
    corpus = Corpus(spark, data_dir)
    by_similarity = transform(
        "leaks", lambda leak: struct(leak.similarity, -leak.start, leak.alias("leak"))
    )
    best_match = array_max(by_similarity)["leak"]
    return find_leaks(corpus.table("documents"), corpus.benchmark()).select(
        "doc_id",
        (F.size("leaks") > 0).alias("contaminated"),
        F.size("leaks").cast("bigint").alias("n_leaks"),
        coalesce(best_match["similarity"], lit(0.0)).alias("similarity"),
        *(best_match[name].alias(name) for name in ("item_id", "start", "end")),
    )


def repeated_bytes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove repeats of at least 200 bytes, and return each document's removed byte count and a digest of the rest."""
    size = length(utf8_bytes("text")).cast("bigint")
    return remove_repeats(Corpus(spark, data_dir).table("documents")).select(
        "doc_id",
        size.alias("n_bytes"),
        (size - length("kept")).alias("n_removed"),
        F.size("repeats").cast("bigint").alias("n_spans"),
        sha2("kept", 256).alias("kept_sha256"),
    )


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the title and visible text of every web page."""
    extracted = extract_text(Corpus(spark, data_dir).table("pages"))
    return extracted.select(
        "page_id",
        "url",
        "title",
        "text",
        length("text").cast("bigint").alias("n_chars"),
    )


def shard_slots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's shard and slot, its stored ``size`` including an 8-byte id, and a checksum of its text.

    The sharding strategy (``law``) is ``rows``: shard row counts differ by at most one. A shard therefore cannot be
    derived from an id alone, and ``grown_shard``, the id's assignment after adding one shard, is null.
    """
    doc_stats = (
        Corpus(spark, data_dir)
        .table("documents")
        .select(
            "doc_id",
            (length(utf8_bytes("text")).cast("bigint") + 8).alias("size"),
            crc32(utf8_bytes("text")).alias("text_crc32"),
        )
    )
    return assign_shards(
        doc_stats, HashRing(SHARDS), ties=["size", "text_crc32"]
    ).select(
        *doc_stats.columns,
        lit("rows").alias("law"),
        "shard",
        "slot",
        lit(None).cast("int").alias("grown_shard"),
    )


def personal_data_summary(docs: DataFrame, labelled: DataFrame) -> DataFrame:
    """Return per-document counts and a digest of personal data pattern matches, and all spans including the CRF's."""
    spans = col("personal_data")
    summary = _span_summary(
        spans,
        F.filter(spans, lambda span: ~span.learnt),
        personal_patterns.PATTERN_KINDS,
    )
    return find_personal_data(docs, train_personal_data_model(labelled)).select(
        "doc_id", *summary
    )


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document chunk's position in the packed 4096-token sequences, with a checksum of its token ids."""
    return pack_documents(
        Corpus(spark, data_dir).table("documents"), load_training_vocabulary()
    ).select(
        "doc_id",
        "start",
        "length",
        crc32("ids").alias("ids_crc32"),
        "doc_tokens",
        "sequence_id",
        "offset",
    )


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash ``fingerprint`` in hex, and the minimum id in its group as ``component_id``."""
    groups = group_near_duplicates(Corpus(spark, data_dir).table("documents"))
    return groups.withColumn("fingerprint", lower(lpad(F.hex("fingerprint"), 16, "0")))


def secret_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return per-document counts and a digest of pattern-matched secrets, and all spans including random tokens."""
    docs = Corpus(spark, data_dir).table("documents")
    spans = col("secrets")
    model = secret_scan.train_secret_model(secret_scan.generate_training_samples(docs))
    matches = F.filter(spans, lambda span: span.kind.isin(*secret_scan.PATTERN_KINDS))
    summary = _span_summary(spans, matches, secret_scan.PATTERN_KINDS)
    return secret_scan.find_secrets(docs, model).select("doc_id", *summary)


def best_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 50 documents for each benchmark item, with their ``rank`` and BM25 ``score``."""
    corpus = Corpus(spark, data_dir)
    return search(corpus.table("documents"), corpus.table("benchmark"))


def document_sizes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's byte and token counts, and whether it is ``over_limit`` for a 2048-token context."""
    return count_tokens(
        Corpus(spark, data_dir).table("documents"), TokenCounter.load(TOKENIZER_FILE)
    ).select(
        "doc_id",
        length(utf8_bytes("text")).cast("bigint").alias("n_bytes"),
        "n_tokens",
        (col("n_tokens") > TOKEN_LIMIT).alias("over_limit"),
    )
