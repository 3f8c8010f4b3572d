"""Score texts for toxicity with a sparse logistic regression over hashed word n-grams and skip-grams.

Features are binary (presence, not frequency), so toxic terms are not diluted in long texts. Hashes keep all 64 bits:
in a smaller hash space, the many features of a long, benign text would collide with toxic features by chance.
"""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col

from keyloom.llm.batches import (
    map_partition_batches,
    map_text_batches,
    iter_batch_slices,
)
from keyloom.llm.columns import text_of
from keyloom.llm.ftrl import Ftrl, sigmoid
from keyloom.llm.sampling import sample_by_hash
from keyloom.llm.spill import SpillWriter, iter_blocks
from keyloom.llm.words import HashIndex, Words, distinct

_HASHES_IN_MEMORY = 1 << 22


@dataclass(frozen=True)
class FeatureConfig:
    """Feature extraction settings: ``grams`` holds each n-gram's word offsets and ``stems`` the word prefix lengths.

    The defaults are unigrams, bigrams, 1- and 2-skip bigrams, and four-character stems to match inflected forms.
    """

    grams: Sequence[Sequence[int]] = ((0,), (0, 1), (0, 2), (0, 3))
    stems: Sequence[int] = (4,)

    def of(self, texts: Sequence[str]) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield the text indices and hashes of all occurrences of each feature type, in text order."""
        words = Words(texts)
        for offsets in self.grams:
            start_indices, hashes = words.grams(offsets)
            yield words.text_of[start_indices], hashes
        for length, hashes in zip(self.stems, words.stems(self.stems), strict=True):
            yield words.text_of, hashes * np.uint64(2 * length + 1)


@dataclass(frozen=True)
class ToxicityModel:
    """A sparse logistic regression model whose nonzero ``weights`` are aligned with the feature ``hashes``."""

    features: FeatureConfig
    hashes: HashIndex
    weights: np.ndarray
    intercept: float

    def score(self, texts: Sequence[str]) -> np.ndarray:
        """Return the probability that each text is toxic."""
        matches = []
        for text_ids, hashes in self.features.of(texts):
            positions, feature_ids = self.hashes.find(hashes)
            matches.append(text_ids[positions] * len(self.weights) + feature_ids)
        text_ids, feature_ids = np.divmod(
            distinct(np.concatenate(matches)), len(self.weights)
        )
        return sigmoid(
            self.intercept
            + np.bincount(text_ids, self.weights[feature_ids], len(texts))
        )


def _extract_feature_sets(
    texts: list[str], features: FeatureConfig
) -> Iterator[np.ndarray]:
    by_type = [
        np.split(hashes, np.searchsorted(ids, range(1, len(texts))))
        for ids, hashes in features.of(texts)
    ]
    return (distinct(np.concatenate(parts)) for parts in zip(*by_type, strict=True))


def _find_frequent_hashes(hashes: np.ndarray, min_count: int) -> HashIndex:
    """Index the hashes that occur at least ``min_count`` times, counting one bucket at a time to limit memory use."""
    n_buckets = 1 << (len(hashes) // _HASHES_IN_MEMORY).bit_length()
    frequent = []
    for bucket in range(n_buckets):
        parts = [
            block[block & np.uint64(n_buckets - 1) == bucket]
            for block in iter_blocks(hashes, _HASHES_IN_MEMORY)
        ]
        values, counts = np.unique(
            np.concatenate([hashes[:0], *parts]), return_counts=True
        )
        frequent.append(values[counts >= min_count])
    return HashIndex(np.concatenate(frequent))


def _fit(
    batches: Iterator[pa.RecordBatch],
    features: FeatureConfig,
    learner: Ftrl,
    max_weights: int,
) -> Iterator[list]:
    spill_writer = SpillWriter(np.uint64)
    offsets = [0]
    labels = []
    for batch in batches:
        labels += batch["label"].to_pylist()
        for batch_slice in iter_batch_slices(batch["text"]):
            for hashes in _extract_feature_sets(
                batch["text"][batch_slice].to_pylist(), features
            ):
                spill_writer.append(hashes)
                offsets.append(offsets[-1] + len(hashes))
    hashes = spill_writer.finish()
    # Reuse the spill file for feature ids: they are narrower than hashes, so they never overwrite an unread hash.
    vocabulary = _find_frequent_hashes(hashes, learner.fewest_rows)
    indices = hashes.view(np.int32)
    indptr = [0]
    for start, end in pairwise(offsets):
        feature_ids = vocabulary.find(hashes[start:end])[1]
        indptr.append(indptr[-1] + len(feature_ids))
        indices[indptr[-2] : indptr[-1]] = feature_ids
    weights, intercept = learner.fit(
        indices, np.array(indptr), np.array(labels), len(vocabulary)
    )
    if len(nonzero := np.flatnonzero(weights)) > max_weights:
        raise ValueError(
            f"{len(nonzero)} weights are too many to broadcast: raise the L1 penalty, or max_weights"
        )
    yield [
        [vocabulary.hashes[nonzero].tobytes()],
        [weights[nonzero].tobytes()],
        [intercept],
        [len(labels)],
    ]


def train_toxicity_model(
    docs: DataFrame,
    labels: DataFrame,
    *,
    label_column: str = "toxic",
    max_rows: int = 20_000,
    max_weights: int = 1_000_000,
    features: FeatureConfig = FeatureConfig(),
    learner: Ftrl = Ftrl(),
    id_column: str = "doc_id",
    text_column: str = "text",
) -> ToxicityModel:
    """Train a classifier on a hash sample of at most ``max_rows`` labelled ids, treating labels above 0 as toxic.

    FTRL is sequential, so training runs in a single task that spills its features to disk. The L1 penalty usually
    leaves a few hundred weights of 16 bytes each. Exceeding ``max_weights`` raises an error instead of pruning them.

    Labels with a null id, a null value or no matching document are ignored. Duplicate ids resolve to the maximum label
    and the maximum text. With no labelled text, the model scores every text as 0.
    """
    label_df = labels.select(
        col(id_column).alias("id"),
        (col(label_column).cast("double") > 0).alias("label"),
    )
    sampled = sample_by_hash(
        label_df.dropna().groupBy("id").agg(F.max("label").cast("int").alias("label")),
        max_rows,
    )
    text_df = docs.select(
        col(id_column).alias("id"), text_of(text_column).alias("text")
    )
    train_df = (
        text_df.join(broadcast(sampled), "id")
        .groupBy("id", "label")
        .agg(F.max("text").alias("text"))
    )
    fit = partial(_fit, features=features, learner=learner, max_weights=max_weights)
    sorted_df = train_df.repartition(1).sortWithinPartitions("id")
    fitted = map_partition_batches(
        sorted_df, fit, "hashes binary, weights binary, intercept double, rows bigint"
    ).first()
    if not fitted or not fitted["rows"]:
        return ToxicityModel(
            features, HashIndex(np.empty(0, np.uint64)), np.empty(0), -np.inf
        )
    hashes = HashIndex(np.frombuffer(fitted["hashes"], np.uint64))
    return ToxicityModel(
        features, hashes, np.frombuffer(fitted["weights"]), fitted["intercept"]
    )


def _build_score_column(
    spark: SparkSession, model: ToxicityModel, text_column: str
) -> Column:
    broadcast_model = spark.sparkContext.broadcast(model)
    return map_text_batches(
        spark,
        text_of(text_column),
        lambda texts: broadcast_model.value.score(texts),
        "double",
    )


def score_toxicity(
    docs: DataFrame, model: ToxicityModel, *, text_column: str = "text"
) -> DataFrame:
    """Add a ``toxicity`` score from 0 to 1, computed solely from each row's full text. Requires no shuffle.

    Null and empty texts get the intercept-only score.
    """
    return docs.withColumn(
        "toxicity", _build_score_column(docs.sparkSession, model, text_column)
    )


def drop_toxic(
    docs: DataFrame,
    model: ToxicityModel,
    *,
    threshold: float = 0.5,
    text_column: str = "text",
) -> DataFrame:
    """Return the rows whose text scores below ``threshold``, with all columns unchanged."""
    return docs.filter(
        _build_score_column(docs.sparkSession, model, text_column) < threshold
    )
