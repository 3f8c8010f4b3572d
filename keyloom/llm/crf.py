"""A linear-chain conditional random field with batched training and decoding."""

from collections.abc import Iterable, Sequence
from dataclasses import dataclass
from itertools import pairwise
from typing import Self

import numpy as np

from keyloom.llm.words import concat_aranges


class SequenceBatch:
    """Packs sequences of the given ``lengths`` in time-major order, longest first, to vectorize each time step.

    ``order`` holds the token indices in packed order. ``steps`` holds its (previous, current) slices per time step.
    """

    def __init__(self, lengths: np.ndarray):
        ranks = np.empty(len(lengths), np.int64)
        ranks[np.argsort(-lengths, kind="stable")] = np.arange(len(lengths))
        positions = concat_aranges(lengths)
        offsets = np.append(0, np.cumsum(np.bincount(positions)))
        self.order = np.empty(len(positions), np.int64)
        self.order[offsets[positions] + np.repeat(ranks, lengths)] = np.arange(
            len(positions)
        )
        self.steps = [
            (slice(prev_start, prev_start + end - start), slice(start, end))
            for (prev_start, _), (start, end) in pairwise(pairwise(offsets.tolist()))
        ]


@dataclass(frozen=True)
class Crf:
    """A CRF with ``weights`` indexed by (feature, label) and ``transitions`` indexed by (label, next label).

    Tokens are passed as ``features``: an array of feature ids with one column per token, in sequence order.
    """

    weights: np.ndarray
    transitions: np.ndarray

    @classmethod
    def train(
        cls,
        batches: Sequence[tuple[np.ndarray, np.ndarray, SequenceBatch]],
        feature_count: int,
        transition_mask: np.ndarray,
        *,
        epochs: int = 12,
        learning_rate: float = 0.4,
        weight_decay: float = 0.01,
    ) -> Self:
        """Maximise the likelihood of (features, labels, sequences) batches using AdaGrad with weight decay.

        ``transition_mask[i, j]`` is true if label ``j`` may follow label ``i``.
        """
        transitions = np.where(transition_mask, 0, -np.inf).astype(np.float32)
        model = cls(
            np.zeros((feature_count, len(transition_mask)), np.float32), transitions
        )
        parameters = model.weights, model.transitions
        accumulators = [np.ones(param.shape) for param in parameters]
        for batch in list(batches) * epochs:
            weight_grad, transition_grad = model.gradients(*batch)
            gradients = weight_grad + weight_decay * model.weights, transition_grad
            for param, accumulator, gradient in zip(
                parameters, accumulators, gradients, strict=True
            ):
                accumulator += gradient**2
                param -= learning_rate * gradient / np.sqrt(accumulator)
        return model

    def decode(self, features: np.ndarray, sequences: SequenceBatch) -> np.ndarray:
        """Return the most likely labels for each sequence using Viterbi decoding."""
        best_scores = np.ascontiguousarray(
            self._emissions(features).take(sequences.order, axis=0).T
        )
        for prev, step in sequences.steps:
            best_scores[:, step] += (
                best_scores[:, None, prev] + self.transitions[:, :, None]
            ).max(axis=0)
        path = best_scores.argmax(axis=0)
        for prev, step in reversed(sequences.steps):
            path[prev] = (
                best_scores[:, prev] + self.transitions[:, path[step]]
            ).argmax(axis=0)
        labels = np.empty_like(path)
        labels[sequences.order] = path
        return labels

    def decode_long(self, chunks: Iterable[np.ndarray]) -> np.ndarray:
        """Viterbi-decode one sequence from feature chunks, retaining only a one-byte backpointer per token and label."""
        best_scores = None
        incoming_transitions = self.transitions.T.astype(np.float64)
        backpointers = []
        for features in chunks:
            emissions = self._emissions(features)
            backpointers.append(
                np.zeros(emissions.shape, np.min_scalar_type(len(incoming_transitions)))
            )
            for token, scores in enumerate(emissions):
                if best_scores is None:
                    best_scores = scores
                else:
                    path_scores = incoming_transitions + best_scores
                    backpointers[-1][token], best_scores = (
                        path_scores.argmax(axis=1),
                        path_scores.max(axis=1) + scores,
                    )
        labels = np.zeros(sum(map(len, backpointers)), np.int32)
        label = 0 if best_scores is None else best_scores.argmax()
        for token, prev_labels in enumerate(
            row for chunk in reversed(backpointers) for row in chunk[::-1]
        ):
            labels[~token], label = label, prev_labels[label]
        return labels

    def gradients(
        self, features: np.ndarray, labels: np.ndarray, sequences: SequenceBatch
    ) -> tuple[np.ndarray, np.ndarray]:
        """Compute weight and transition gradients of the negative log-likelihood of ``labels`` by forward-backward."""
        features, labels = features[:, sequences.order], labels[sequences.order]
        scores = self._emissions(features).astype(np.float64)
        exp_transitions = np.exp(self.transitions, dtype=np.float64)
        exp_emissions = np.exp(scores - scores.max(axis=1, keepdims=True))
        forward = _normalise_rows(exp_emissions)
        backward = np.ones_like(exp_emissions)
        for prev, step in sequences.steps:
            forward[step] = _normalise_rows(
                forward[prev] @ exp_transitions * exp_emissions[step]
            )
        transition_grad = np.zeros_like(exp_transitions)
        for prev, step in reversed(sequences.steps):
            weighted_backward = exp_emissions[step] * backward[step]
            backward_message = weighted_backward @ exp_transitions.T
            backward[prev] = _normalise_rows(backward_message)
            normaliser = (forward[prev] * backward_message).sum(axis=1, keepdims=True)
            transition_grad += exp_transitions * (
                forward[prev].T @ (weighted_backward / normaliser)
            )
            np.subtract.at(transition_grad, (labels[prev], labels[step]), 1)
        errors = _normalise_rows(forward * backward)
        errors[np.arange(len(labels)), labels] -= 1
        grads_by_label = [
            np.bincount(
                features.ravel(), np.tile(error, len(features)), len(self.weights)
            )
            for error in errors.T
        ]
        return np.array(grads_by_label, np.float64).T, transition_grad

    def _emissions(self, features: np.ndarray) -> np.ndarray:
        scores = np.zeros((features.shape[1], len(self.transitions)), np.float32)
        # Process tokens in small blocks so the sums stay in the CPU cache.
        for start in range(0, len(scores), 1024):
            for feature_ids in features[:, start : start + 1024]:
                scores[start : start + 1024] += self.weights.take(feature_ids, axis=0)
        return scores


def _normalise_rows(rows: np.ndarray) -> np.ndarray:
    return rows / rows.sum(axis=1, keepdims=True)
