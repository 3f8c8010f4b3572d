"""Five-stage pipeline that turns a raw corpus into packed training sequences.

Each stage takes the previous stage's output and the corpus directory, which holds its training and reference tables.
All stages except the last preserve the input columns, including any extra ones. Null text is treated as empty, null
ids and duplicate rows get no special handling, and empty input produces empty output. Text is never truncated for
filtering or redaction, and packing splits it into as many chunks as needed.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, crc32, when

from keyloom.llm.columns import unused_name
from keyloom.llm.corpus import Corpus, load_training_vocabulary
from keyloom.llm.decontamination import drop_contaminated
from keyloom.llm.packing import pack_documents
from keyloom.llm.secret_scan import (
    redact_secrets,
    generate_training_samples,
    train_secret_model,
)
from keyloom.llm.simhash import SimHash, drop_near_duplicates
from keyloom.llm.toxicity import drop_toxic
from keyloom.sources.scratch import materialize


def remove_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents with a toxicity probability above 0.5, using a model trained on the corpus labels."""
    return drop_toxic(docs, Corpus(spark, sf_dir).toxicity_model())


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the lowest id per near-duplicate cluster. Identical rows form one cluster, as do all texts with no words."""
    return drop_near_duplicates(docs, SimHash(shingle_words=3, radius=2))


def remove_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that contain an exact or edited copy of a benchmark item."""
    return drop_contaminated(docs, Corpus(spark, sf_dir).benchmark())


def remove_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace each secret with a placeholder and update ``n_chars`` where the text changed. No rows are dropped."""
    original_text_col = unused_name("text")
    redacted = redact_secrets(
        docs.withColumn(original_text_col, col("text")),
        train_secret_model(generate_training_samples(docs)),
    )
    if "n_chars" in docs.columns:
        length = when(
            col("text") != col(original_text_col), F.length("text")
        ).otherwise(col("n_chars"))
        redacted = redacted.withColumn("n_chars", length)
    return redacted.drop(original_text_col)


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack documents into 4096-token sequences: one row per chunk, with its ``ids`` as bytes and their checksum."""
    return pack_documents(docs, load_training_vocabulary()).select(
        "doc_id",
        "start",
        "length",
        crc32("ids").alias("ids_crc32"),
        "doc_tokens",
        "sequence_id",
        "offset",
        "ids",
    )


STAGES = [
    ("toxicity", remove_toxic),
    ("near_duplicates", remove_near_duplicates),
    ("decontamination", remove_benchmark_leaks),
    ("secrets", remove_secrets),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents``, materializing each result as Parquet in the shared directory."""
    docs = Corpus(spark, sf_dir).table("documents")
    for _, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir))
    return docs
