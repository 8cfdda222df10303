"""A linear-chain conditional random field (CRF) for BIO (begin, inside, outside) span tagging."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

from tripstrata.llm.arrays import change_mask

OUTSIDE, BEGIN, INSIDE = TAGS = range(3)

# Score of the invalid OUTSIDE -> INSIDE transition, low enough that no emission score can outweigh it.
FORBIDDEN_SCORE = -1e4

EPOCHS = 8
BATCH_SEQUENCES = 128
LEARNING_RATE = 0.3
DECAY = 1e-2


@dataclass(frozen=True)
class ChainCrf:
    """A CRF with per-tag weights for hashed features and tag transition scores. Texts are padded with ``OUTSIDE``."""

    weights: np.ndarray
    transitions: np.ndarray

    @classmethod
    def fit(cls, features: np.ndarray, tags: np.ndarray, num_features: int) -> ChainCrf:
        """Train on equal-length sequences by maximising the L2-regularised conditional likelihood with AdaGrad.

        ``features`` has shape (sequences, tokens, templates) and ``tags`` has shape (sequences, tokens).
        """
        model = cls(
            np.zeros((num_features, len(TAGS))), np.zeros((len(TAGS), len(TAGS)))
        )
        model.transitions[OUTSIDE, INSIDE] = FORBIDDEN_SCORE
        weight_sq_sum = np.ones_like(model.weights)
        transition_sq_sum = np.ones_like(model.transitions)
        rng = np.random.default_rng(0)
        for _ in range(EPOCHS):
            shuffled = rng.permutation(len(tags))
            for batch in (
                shuffled[start : start + BATCH_SEQUENCES]
                for start in range(0, len(tags), BATCH_SEQUENCES)
            ):
                token_grad, transition_grad = model.gradients(
                    model.weights[features[batch]].sum(axis=2), tags[batch]
                )
                feature_ids, inverse = np.unique(features[batch], return_inverse=True)
                feature_grad = np.repeat(
                    token_grad.reshape(-1, len(TAGS)), features.shape[2], axis=0
                )
                weight_grad = np.column_stack(
                    [np.bincount(inverse.ravel(), column) for column in feature_grad.T]
                )
                weight_grad += DECAY * model.weights[feature_ids]
                weight_sq_sum[feature_ids] += weight_grad**2
                transition_sq_sum += transition_grad**2
                model.weights[feature_ids] -= (
                    LEARNING_RATE * weight_grad / np.sqrt(weight_sq_sum[feature_ids])
                )
                model.transitions[:] -= (
                    LEARNING_RATE * transition_grad / np.sqrt(transition_sq_sum)
                )
        return cls(model.weights.astype(np.float32), model.transitions)

    def gradients(
        self, scores: np.ndarray, tags: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Compute negative log-likelihood gradients for the emission and transition scores using forward-backward."""
        exp_trans = np.exp(self.transitions)
        potentials = np.exp(scores - scores.max(axis=2, keepdims=True))
        one_hot = np.eye(len(TAGS))[
            np.pad(tags, [(0, 0), (1, 1)], constant_values=OUTSIDE)
        ]
        potentials = np.concatenate(
            [one_hot[:, :1], potentials, one_hot[:, -1:]], axis=1
        )
        forward = potentials.copy()
        backward = potentials.copy()
        for t in range(1, potentials.shape[1]):
            forward[:, t] = _normalise(
                forward[:, t] * (forward[:, t - 1] @ exp_trans), 1
            )
            backward[:, -1 - t] = _normalise(
                backward[:, -1 - t] * (backward[:, -t] @ exp_trans.T), 1
            )
        marginals = _normalise(
            forward[:, :-1, :, None] * exp_trans * backward[:, 1:, None, :], (2, 3)
        )
        residuals = marginals - one_hot[:, :-1, :, None] * one_hot[:, 1:, None, :]
        return residuals[:, :-1].sum(axis=2), residuals.sum(axis=(0, 1))

    def decode(self, scores: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Return the most probable tags for concatenated texts, given each token's emission scores.

        A token whose ``OUTSIDE`` margin exceeds the maximum transition gain is ``OUTSIDE`` on every optimal path.
        These tokens split the sequence, so Viterbi only needs to run on the short segments between them.
        """
        margin = scores[:, OUTSIDE] - np.maximum(scores[:, BEGIN], scores[:, INSIDE])
        # Tagging a token OUTSIDE forces a following INSIDE tag to become BEGIN.
        margin[:-1] -= np.maximum(scores[1:, INSIDE] - scores[1:, BEGIN], 0)
        candidates = np.flatnonzero(margin <= self._most_transitions_can_gain())
        text_ids = np.searchsorted(offsets, candidates, "right")
        starts = np.flatnonzero(
            change_mask(candidates - np.arange(len(candidates)), text_ids)
        )
        lengths = np.diff(starts, append=len(candidates))
        tags = np.full(len(scores), OUTSIDE, np.int8)
        for length in np.unique(lengths):
            segments = candidates[starts[lengths == length], None] + np.arange(length)
            tags[segments] = self._viterbi(scores[segments])
        return tags

    def _most_transitions_can_gain(self) -> float:
        """Return an upper bound on the transition score lost by retagging a token as ``OUTSIDE``."""
        trans = self.transitions
        repaired_tags = [OUTSIDE, BEGIN, BEGIN]
        span_scores = (trans[:, BEGIN:, None] + trans[None, BEGIN:]).max(axis=1)[
            :, :, None
        ] + trans
        outside_scores = (trans[:, OUTSIDE, None] + trans[OUTSIDE, repaired_tags])[
            :, :, None
        ] + trans[repaired_tags]
        return (span_scores - outside_scores).max()

    def _viterbi(self, scores: np.ndarray) -> np.ndarray:
        best_scores = scores[:, 0] + self.transitions[OUTSIDE]
        backpointers = []
        for t in range(1, scores.shape[1]):
            path_scores = best_scores[:, :, None] + self.transitions
            backpointers.append(path_scores.argmax(axis=1))
            best_scores = path_scores.max(axis=1) + scores[:, t]
        path = [(best_scores + self.transitions[:, OUTSIDE]).argmax(axis=1)]
        for backpointer in reversed(backpointers):
            path.append(backpointer[np.arange(len(backpointer)), path[-1]])
        return np.column_stack(path[::-1])


def _normalise(values: np.ndarray, axis: int | tuple[int, ...]) -> np.ndarray:
    return values / values.sum(axis=axis, keepdims=True)
