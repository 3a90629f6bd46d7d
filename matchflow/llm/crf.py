"""A linear-chain conditional random field (CRF) for BIO (begin, inside, outside) span tagging.

Each token is a row of small integers, one per feature. Sequences are implicitly padded with ``OUTSIDE`` at both ends.
"""

from collections.abc import Iterable
from dataclasses import dataclass
from functools import reduce
from operator import iadd

import numpy as np

OUTSIDE, BEGIN, INSIDE = range(3)
_TAG_COUNT = 3


@dataclass(frozen=True)
class ChainCrf:
    """A CRF with emission scores ``weights[feature, value, tag]`` and tag-pair scores ``transitions[tag, next]``."""

    weights: np.ndarray
    transitions: np.ndarray

    @classmethod
    def fit(
        cls,
        features: np.ndarray,
        tags: np.ndarray,
        offsets: np.ndarray,
        num_values: int,
        epochs: int = 10,
        batch_size: int = 128,
        lr: float = 0.2,
    ) -> "ChainCrf":
        """Maximise the likelihood of the sequences delimited by ``offsets`` using AdaGrad, batching by length."""
        model = cls(
            np.zeros((features.shape[1], num_values, _TAG_COUNT)),
            np.zeros((_TAG_COUNT, _TAG_COUNT)),
        )
        accumulators = [np.ones_like(model.weights), np.ones_like(model.transitions)]
        lengths = np.diff(offsets)
        by_length = np.argsort(lengths, kind="stable")[np.count_nonzero(lengths == 0) :]
        batches = np.array_split(by_length, len(by_length) // batch_size + 1)
        rng = np.random.default_rng(0)
        for batch in (
            batches[batch_idx]
            for _ in range(epochs)
            for batch_idx in rng.permutation(len(batches))
        ):
            steps = np.arange(lengths[batch].max())[:, None]
            mask = steps < lengths[batch]
            token_indices = (offsets[batch] + steps)[mask]
            gradients = model._gradients(
                features[token_indices], tags[token_indices], mask
            )
            for parameters, gradient, accumulator in zip(
                (model.weights, model.transitions), gradients, accumulators
            ):
                accumulator += gradient**2
                parameters += lr * gradient / np.sqrt(accumulator)
        return model

    def scores(self, columns: Iterable[np.ndarray]) -> np.ndarray:
        """Return the emission score for each token and tag, given one column of token values per feature."""
        return reduce(
            iadd,
            (
                weights.take(values, axis=0)
                for weights, values in zip(self.weights, columns)
            ),
        )

    def decode(self, scores: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Return the most likely tags for the sequences delimited by ``offsets``, using Viterbi decoding.

        If ``OUTSIDE`` outscores the other tags by more than transitions can offset, every optimal path uses it. Such
        tokens split the chain into independent segments, so Viterbi runs only on the ambiguous tokens between them.
        """
        gain_in = (self.transitions - self.transitions[:, [OUTSIDE]]).max(axis=0)
        gain_out = (self.transitions - self.transitions[[OUTSIDE]]).max(axis=1)
        upper_bounds = scores + (gain_in + gain_out)
        is_ambiguous = (
            np.maximum(upper_bounds[:, BEGIN], upper_bounds[:, INSIDE])
            >= scores[:, OUTSIDE]
        )
        ambiguous_indices = np.flatnonzero(is_ambiguous)
        is_segment_start = (np.diff(ambiguous_indices, prepend=-2) > 1) | np.isin(
            ambiguous_indices, offsets
        )
        tags = np.full(len(scores), OUTSIDE, np.int8)
        tags[ambiguous_indices] = self._viterbi(
            scores[ambiguous_indices], np.flatnonzero(is_segment_start)
        )
        return tags

    def _viterbi(self, scores: np.ndarray, starts: np.ndarray) -> np.ndarray:
        """Return the best path through each concatenated segment, vectorized over segments sorted longest first."""
        lengths = np.diff(starts, append=len(scores))
        starts = starts[np.argsort(-lengths)]
        active_counts = list(
            enumerate(len(starts) - np.cumsum(np.bincount(lengths))[:-1])
        )
        best_scores = np.tile(self.transitions[OUTSIDE], (len(starts), 1))
        backptrs = np.empty(scores.shape, np.int8)
        for step, count in active_counts:
            path_scores = (best_scores[:count] + scores[starts[:count] + step])[
                :, :, None
            ] + self.transitions
            best_scores[:count], backptrs[starts[:count] + step] = path_scores.max(
                axis=1
            ), path_scores.argmax(axis=1)
        tags = np.empty(len(scores), np.int8)
        next_tags = np.full(len(starts), OUTSIDE)
        for step, count in reversed(active_counts):
            token_indices = starts[:count] + step
            tags[token_indices] = next_tags[:count] = backptrs[
                token_indices, next_tags[:count]
            ]
        return tags

    def _gradients(
        self, features: np.ndarray, tags: np.ndarray, mask: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return observed minus expected counts via forward-backward. ``mask[step, sequence]`` is false on padding."""
        mask = np.pad(mask, ((1, 1), (0, 0)))
        observed = np.tile(np.eye(_TAG_COUNT)[OUTSIDE], (*mask.shape, 1))
        emissions = observed.copy()
        exp_transitions = np.exp(self.transitions)
        scores = self.scores(features.T)
        observed[mask] = np.eye(_TAG_COUNT)[tags]
        emissions[mask] = np.exp(scores - scores.max(axis=1, keepdims=True))

        forward = emissions.copy()
        backward = emissions.copy()
        for step in range(1, len(emissions)):
            forward[step] *= forward[step - 1] @ exp_transitions
            backward[-step - 1] *= backward[-step] @ exp_transitions.T
            forward[step] /= forward[step].sum(axis=1, keepdims=True)
            backward[-step - 1] /= backward[-step - 1].sum(axis=1, keepdims=True)
        pair_marginals = (
            forward[:-1, :, :, None] * exp_transitions * backward[1:, :, None, :]
        )
        pair_marginals /= pair_marginals.sum(axis=(2, 3), keepdims=True)

        errors = (observed[1:] - pair_marginals.sum(axis=2))[mask[1:]].T.copy()
        num_values = self.weights.shape[1]
        weight_grads = [
            [np.bincount(values, error, num_values) for error in errors]
            for values in features.T.copy()
        ]
        transition_grads = np.einsum(
            "tsi,tsj->ij", observed[:-1], observed[1:]
        ) - pair_marginals.sum(axis=(0, 1))
        return np.swapaxes(weight_grads, 1, 2), transition_grads
