"""Tests for the toxicity model: FTRL training, feature hashing and held-out accuracy."""

import math
import random
import zlib

import numpy as np
import pytest
from pyspark.errors import PythonException

from keyloom.llm.ftrl import Ftrl
from keyloom.llm.reports import toxicity_scores
from keyloom.llm.sampling import sample_by_hash
from keyloom.llm.toxicity import (
    FeatureConfig,
    drop_toxic,
    score_toxicity,
    train_toxicity_model,
)
from keyloom.sources.lookups import create_small_table
from tests.helpers import collect_rows
from tests.llm.helpers import (
    documents,
    edge_case_rows,
    get_physical_plan,
    random_text,
    sample_dir,
    read_sample_rows,
    with_extra_columns,
)


def create_labels_df(spark, rows):
    return create_small_table(spark, rows, "doc_id bigint, toxic int")


def remark(rng: random.Random, toxic: bool) -> str:
    # Synthetic insults. "grub" and "snarl" are toxic only in that order, with any one word between them.
    filler = random_text(rng, 1)
    phrase = (
        rng.choice(("zorg", f"grub {filler} snarl"))
        if toxic
        else f"snarl {filler} grub"
    )
    return f"{random_text(rng, 15)} {phrase} {random_text(rng, 15)}"


@pytest.fixture(scope="module")
def model(spark):
    rng = random.Random(1)
    docs = documents(
        spark, [(doc_id, remark(rng, doc_id % 3 == 0)) for doc_id in range(600)]
    )
    labels = [(doc_id, int(doc_id % 3 == 0)) for doc_id in range(600)]
    return train_toxicity_model(
        docs,
        create_labels_df(
            spark, [*labels, *labels[:9], (None, 1), (1, None), (9999, 1)]
        ),
    )


def test_features_and_scores_match_reference_implementation(model):
    rng, hash_by_feature = random.Random(8), {}
    texts = ["", "One", *(remark(rng, i % 2).replace("k", "K") for i in range(60))]
    weights = dict(zip(model.hashes.hashes.tolist(), model.weights, strict=True))
    for text, score in zip(texts, model.score(texts), strict=True):
        words = text.lower().split()
        features = [
            (gap, *pair)
            for gap in range(4)
            for pair in zip(words, words[gap:], strict=False)
        ]
        features += [word[:4] for word in words]
        hashes = np.concatenate(
            [hashes for _, hashes in FeatureConfig().of([text])]
        ).tolist()
        assert [
            hash_by_feature.setdefault(*pair)
            for pair in zip(features, hashes, strict=True)
        ] == hashes
        logit = model.intercept + sum(
            weights.get(hash_by_feature[feature], 0) for feature in set(features)
        )
        assert score == pytest.approx(1 / (1 + math.exp(-logit)))
    assert len(set(hash_by_feature.values())) == len(hash_by_feature)


def test_exceeding_max_weights_raises_instead_of_truncating(spark):
    docs = documents(
        spark, [(doc_id, "zorg" if doc_id % 2 else "fine") for doc_id in range(200)]
    )
    with pytest.raises(PythonException, match="too many to broadcast"):
        train_toxicity_model(
            docs,
            create_labels_df(spark, [(doc_id, doc_id % 2) for doc_id in range(200)]),
            max_weights=1,
        )


def test_ftrl_matches_published_update_rule():
    rng = random.Random(2)
    learner = Ftrl(alpha=0.5, beta=1, l1=1, l2=0.1, epochs=3)
    rows = [rng.sample(range(12), 4) for _ in range(40)]
    labels = [int(0 in row) for row in rows]
    z, n = [0.0] * 13, [0.0] * 13

    def compute_weight(i):
        penalty = 0 if i == 12 else learner.l1
        return (
            0
            if abs(z[i]) <= penalty
            else -(z[i] - math.copysign(penalty, z[i]))
            / ((1 + n[i] ** 0.5) / 0.5 + 0.1)
        )

    shuffle_rng = np.random.default_rng(0)
    for row in (row for _ in range(3) for row in shuffle_rng.permutation(40)):
        weights = {i: compute_weight(i) for i in [*rows[row], 12]}
        gradient = 1 / (1 + math.exp(-sum(weights.values()))) - labels[row]
        for i, old_weight in weights.items():
            z[i] += (
                gradient
                - ((n[i] + gradient**2) ** 0.5 - n[i] ** 0.5) / 0.5 * old_weight
            )
            n[i] += gradient**2
    weights, intercept = learner.fit(
        np.ravel(rows), np.arange(0, 161, 4), np.array(labels), 12
    )
    assert [*weights, intercept] == pytest.approx(
        [compute_weight(i) for i in range(13)]
    )


def test_learns_sparse_weights_for_unigrams_and_skip_grams(model):
    rng = random.Random(3)
    assert model.score([remark(rng, True) for _ in range(100)]).min() > 0.5
    assert model.score([remark(rng, False) for _ in range(100)]).max() < 0.5
    assert 2 <= len(model.weights) < 50


def test_long_text_is_not_truncated_and_ngrams_do_not_span_documents(model):
    long_text = (
        remark(random.Random(4), False) + " " + random_text(random.Random(4), 200_000)
    )
    toxic_score, clean_score = model.score(
        [f"{long_text} ZORG! grub, you snarl", long_text]
    )
    assert toxic_score > 0.5 > clean_score
    assert model.score(["grub", "x", "snarl"]).tolist() == [
        model.score([text])[0] for text in ("grub", "x", "snarl")
    ]


def test_scoring_edge_cases_preserves_columns_without_shuffle(spark, model):
    docs = with_extra_columns(
        documents(spark, [*edge_case_rows(), (1, "zorg")]), "toxicity"
    )
    scored_df = score_toxicity(docs, model)
    scores = collect_rows(scored_df, "doc_id", "toxicity")
    assert len(scores) == 15 and all(0 <= score <= 1 for _, score in scores)
    assert (
        dict(scores)[900]
        == dict(scores)[901]
        == pytest.approx(1 / (1 + math.exp(-model.intercept)))
    )
    assert scored_df.columns == docs.columns and "Exchange" not in get_physical_plan(
        scored_df
    )
    assert collect_rows(drop_toxic(docs, model, threshold=dict(scores)[1])) == [
        row for row in collect_rows(docs) if row[0] != 1
    ]


def test_empty_training_data_predicts_non_toxic(spark):
    empty_df = documents(spark, [])
    empty_model = train_toxicity_model(empty_df, create_labels_df(spark, [(1, 1)]))
    assert collect_rows(
        score_toxicity(documents(spark, [(1, "zorg")]), empty_model), "toxicity"
    ) == [(0.0,)]
    assert (
        train_toxicity_model(
            documents(spark, edge_case_rows(9)), create_labels_df(spark, [])
        )
        .score(["zorg", ""])
        .max()
        == 0
    )
    assert (
        train_toxicity_model(
            documents(spark, [(1, None)]), create_labels_df(spark, [(1, 0)])
        ).score([""])[0]
        < 0.5
    )
    assert score_toxicity(empty_df, empty_model).count() == 0


def test_hash_sample_is_bounded_and_independent_of_partitioning(spark):
    sample = collect_rows(sample_by_hash(spark.range(5000), 50))
    assert len(sample) == 50 and sample == collect_rows(
        sample_by_hash(spark.range(5000).repartition(7), 50)
    )


def test_predicts_held_out_labels_without_leakage(spark, tmp_path):
    labels = dict(read_sample_rows("labels", "doc_id", "toxic"))
    scores = collect_rows(toxicity_scores(spark, sample_dir()))
    assert all(
        held_out == (zlib.crc32(b"%d" % doc_id) % 5 == 0)
        for doc_id, held_out, *_ in scores
    )
    eval_rows = [
        (labels[doc_id], score, predicted)
        for doc_id, held_out, score, predicted in scores
        if held_out and doc_id in labels
    ]
    toxic_scores, clean_scores = (
        np.array([score for label, score, _ in eval_rows if label == target])
        for target in (1, 0)
    )
    assert (toxic_scores[:, None] > clean_scores).mean() > 0.9
    assert np.mean([label == predicted for label, _, predicted in eval_rows]) > 0.93

    held_out_ids = {row[0] for row in scores if row[1]}
    flipped_labels = [
        (doc_id, label ^ (doc_id in held_out_ids)) for doc_id, label in labels.items()
    ]
    create_labels_df(spark, flipped_labels).write.parquet(
        str(tmp_path / "labels.parquet")
    )
    (tmp_path / "documents.parquet").symlink_to(f"{sample_dir()}/documents.parquet")
    assert collect_rows(toxicity_scores(spark, str(tmp_path))) == scores
