"""End-to-end tests for the five-stage corpus pipeline."""

import random

import pytest
from pyspark.sql.functions import length

import corpus_pipeline
from keyloom.sources.lookups import create_small_table
from keyloom.sources.scratch import materialize
from tests.helpers import collect_rows
from tests.llm.helpers import documents, edge_case_rows, random_text, with_extra_columns


@pytest.fixture(scope="module")
def corpus_dir(spark, tmp_path_factory):
    data_dir = tmp_path_factory.mktemp("corpus")
    rng = random.Random(1)
    item = random_text(rng, 30)
    # "zorg" is a placeholder toxic word, and the token is a fake credential.
    rows = [
        (doc_id, random_text(rng, 60) + " zorg" * (doc_id % 4 == 0))
        for doc_id in range(200)
    ]
    rows += [
        (200, rows[1][1]),
        (201, f"{random_text(rng, 40)} {item}"),
        (202, "see token=abcdef123 there"),
        *edge_case_rows(5000),
    ]
    documents(spark, rows).withColumn(
        "n_chars", length("text").cast("bigint")
    ).write.parquet(f"{data_dir}/documents.parquet")
    labels = [(doc_id, int(doc_id % 4 == 0)) for doc_id in range(150)]
    create_small_table(spark, labels, "doc_id bigint, toxic int").write.parquet(
        f"{data_dir}/labels.parquet"
    )
    create_small_table(spark, [(0, item)], "item_id bigint, text string").write.parquet(
        f"{data_dir}/benchmark.parquet"
    )
    return str(data_dir)


def test_each_stage_drops_expected_rows_and_preserves_schema(spark, corpus_dir):
    docs = with_extra_columns(
        spark.read.parquet(f"{corpus_dir}/documents.parquet"),
        "toxicity",
        "fingerprint",
        "leaks",
        "secrets",
    )
    dropped_ids, input_dtypes = {}, docs.dtypes
    for name, stage in corpus_pipeline.STAGES[:-1]:
        input_ids, docs = set(collect_rows(docs, "doc_id")), materialize(
            stage(spark, docs, corpus_dir)
        )
        dropped_ids[name] = sorted(
            doc_id for (doc_id,) in input_ids - set(collect_rows(docs, "doc_id"))
        )
        assert docs.dtypes == input_dtypes
    assert dropped_ids == {
        "toxicity": [*range(0, 200, 4)],
        "near_duplicates": [200, 901, 902],
        "decontamination": [201],
        "secrets": [],
    }
    redacted_rows = collect_rows(
        docs.filter("doc_id IN (202, 900)"), "text", "n_chars", "secrets"
    )
    assert redacted_rows == [
        ("see [REDACTED] there", 20, "secrets"),
        (None, None, "secrets"),
    ]
    packed_df = corpus_pipeline.run(spark, corpus_dir)
    assert collect_rows(packed_df.filter("start = 0"), "doc_id") == collect_rows(
        docs, "doc_id"
    )
    collision_df = corpus_pipeline.pack(
        spark, with_extra_columns(docs, *packed_df.columns[1:]), corpus_dir
    )
    first_chunks = (
        collect_rows(df.filter("start = 0"), "doc_id", "doc_tokens")
        for df in (packed_df, collision_df)
    )
    assert (
        next(first_chunks) == next(first_chunks)
        and collision_df.columns == packed_df.columns
    )


@pytest.mark.parametrize("stage", dict(corpus_pipeline.STAGES).values())
def test_empty_input_returns_no_rows(spark, corpus_dir, stage):
    assert stage(spark, documents(spark, []), corpus_dir).count() == 0
