"""A semi-Markov conditional random field (Sarawagi and Cohen, 2004) over batches of token sequences.

A segmentation assigns labels to whole spans. Its score is the sum of its span feature weights and label transition
weights. Label 0 marks single tokens outside any entity. Span arrays are indexed by (sequence, start token,
length - 1); the size of the length axis is the maximum entity length.
"""

from collections.abc import Iterable, Sequence
from dataclasses import dataclass

import numpy as np

OUTSIDE = 0
FEATURE_BITS = 17

_LOG_ZERO = -1e4
# Spans whose marginals are within this tolerance of the gold labels are skipped in the weight update.
_EPSILON = 1e-3


@dataclass(frozen=True)
class SpanFeatures:
    """Hashed span `features`, one array per template, and an `allowed` mask of the spans that may be entities."""

    features: Sequence[np.ndarray]
    allowed: np.ndarray


# (start token, length in tokens, label)
Entity = tuple[int, int, int]


class SemiMarkovCrf:
    """A semi-Markov CRF with hashed features. `labels` is the number of labels, including `OUTSIDE`."""

    def __init__(self, labels: int):
        self.weights = np.zeros((1 << FEATURE_BITS, labels), np.float32)
        self.transitions = np.zeros((labels, labels), np.float32)

    def scores(self, spans: SpanFeatures) -> np.ndarray:
        """Return the score of every span for every label."""
        scores = self.weights.take(spans.features[0], axis=0)
        for feature in spans.features[1:]:
            scores += self.weights.take(feature, axis=0)
        scores[:, :, 1:, OUTSIDE] = _LOG_ZERO
        scores[~spans.allowed, OUTSIDE + 1 :] = _LOG_ZERO
        return scores

    def decode(self, spans: SpanFeatures) -> list[list[Entity]]:
        """Return each sequence's entities, using Viterbi decoding to choose boundaries and labels jointly."""
        scores = self.scores(spans)
        alpha_start, alpha_end = self._forward(scores, np.max)
        predictions = []
        for seq in range(len(scores)):
            entities = []
            end = scores.shape[1]
            label = int(alpha_end[seq, -1].argmax())
            while end:
                start = end - 1
                if label != OUTSIDE:
                    starts = np.arange(max(0, end - scores.shape[2]), end)
                    path_scores = (
                        alpha_start[seq, starts, label]
                        + scores[seq, starts, end - 1 - starts, label]
                    )
                    start = int(starts[path_scores.argmax()])
                    entities.append((start, end - start, label))
                end = start
                label = int(
                    (alpha_end[seq, start] + self.transitions[:, label]).argmax()
                )
            predictions.append(entities[::-1])
        return predictions

    def fit(
        self,
        batches: Iterable[tuple[SpanFeatures, Sequence[Sequence[Entity]]]],
        lr: float = 0.5,
    ) -> None:
        """Maximize the conditional likelihood of the gold entities, taking one AdaGrad step per batch."""
        weight_sq_grads = np.ones_like(self.weights)
        transition_sq_grads = np.ones_like(self.transitions)
        for spans, entities in batches:
            span_grads, transition_grads = self.marginals(spans)
            _subtract_observed_counts(span_grads, transition_grads, entities)
            is_active = np.abs(span_grads).max(axis=3) > _EPSILON
            active_features = np.stack(
                [feature[is_active] for feature in spans.features]
            )
            feature_ids, inverse_indices = np.unique(
                active_features, return_inverse=True
            )
            weight_grads = np.zeros(
                (len(feature_ids), self.weights.shape[1]), np.float32
            )
            np.add.at(weight_grads, inverse_indices, span_grads[is_active])
            weight_sq_grads[feature_ids] += weight_grads**2
            self.weights[feature_ids] -= (
                lr * weight_grads / np.sqrt(weight_sq_grads[feature_ids])
            )
            transition_sq_grads += transition_grads**2
            self.transitions -= lr * transition_grads / np.sqrt(transition_sq_grads)

    def marginals(self, spans: SpanFeatures) -> tuple[np.ndarray, np.ndarray]:
        """Compute labelled span marginals and the batch's expected transition counts using forward-backward."""
        scores = self.scores(spans)
        batch_size, n_tokens, max_length, n_labels = scores.shape
        alpha_start, alpha_end = self._forward(scores, _logsumexp)
        log_z = _logsumexp(alpha_end[:, -1], 1)[:, None, None]
        beta = np.full(
            (batch_size, n_tokens + max_length, n_labels), _LOG_ZERO, np.float32
        )
        beta[:, n_tokens] = 0
        transition_counts = np.zeros_like(self.transitions)
        for start in reversed(range(n_tokens)):
            suffix_scores = (
                scores[:, start] + beta[:, start + 1 : start + 1 + max_length]
            )
            outgoing_scores = self.transitions + _logsumexp(suffix_scores, 1)[:, None]
            beta[:, start] = _logsumexp(outgoing_scores, 2)
            scores[:, start] = np.exp(
                alpha_start[:, start, None] + suffix_scores - log_z
            )
            transition_counts += np.exp(
                alpha_end[:, start, :, None] + outgoing_scores - log_z
            ).sum(axis=0)
        return scores, transition_counts

    def _forward(self, scores: np.ndarray, reduce_fn) -> tuple[np.ndarray, np.ndarray]:
        """Compute forward scores per position and label, for spans starting at and ending just before the position."""
        batch_size, n_tokens, max_length, n_labels = scores.shape
        alpha_start = np.empty((batch_size, n_tokens, n_labels), np.float32)
        alpha_end = np.full((batch_size, n_tokens + 1, n_labels), _LOG_ZERO, np.float32)
        alpha_end[:, 0, OUTSIDE] = 0
        for position in range(n_tokens):
            alpha_start[:, position] = reduce_fn(
                alpha_end[:, position, :, None] + self.transitions, 1
            )
            starts = np.arange(max(0, position + 1 - max_length), position + 1)
            alpha_end[:, position + 1] = reduce_fn(
                alpha_start[:, starts] + scores[:, starts, position - starts], 1
            )
        return alpha_start, alpha_end


def _logsumexp(logs: np.ndarray, axis: int) -> np.ndarray:
    max_log = logs.max(axis=axis, keepdims=True)
    return np.log(np.exp(logs - max_log).sum(axis=axis)) + max_log.squeeze(axis)


def _subtract_observed_counts(
    spans: np.ndarray, transitions: np.ndarray, entities: Sequence[Sequence[Entity]]
) -> None:
    for seq, gold_entities in enumerate(entities):
        entities_by_start = {
            start: (length, label) for start, length, label in gold_entities
        }
        position, prev_label = 0, OUTSIDE
        while position < spans.shape[1]:
            length, label = entities_by_start.get(position, (1, OUTSIDE))
            spans[seq, position, length - 1, label] -= 1
            transitions[prev_label, label] -= 1
            position, prev_label = position + length, label
