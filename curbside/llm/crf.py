"""A linear-chain conditional random field with batched decoding and training."""

from dataclasses import dataclass

import numpy as np

from curbside.llm.training import minimize


@dataclass(frozen=True, eq=False)
class ChainCRF:
    """Scores a labelling as the sum of `emission[feature, label]` and `transition[from, to]`."""

    emission: np.ndarray
    transition: np.ndarray

    def viterbi(self, features: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Return the best-path label for each row of `features`, split into sequences by `offsets`.

        All sequences are decoded as one batch. Ties are broken in favour of the lower label.
        """
        scores = features @ self.emission
        backpointers = np.zeros(scores.shape, np.int8)
        lengths = np.diff(offsets)
        starts = offsets[np.argsort(-lengths)]
        n_active = len(lengths) - np.cumsum(np.bincount(lengths))
        steps = range(1, lengths.max(initial=0))
        for step in steps:
            rows = starts[: n_active[step]] + step
            candidate_scores = scores[rows - 1, :, None] + self.transition
            backpointers[rows] = candidate_scores.argmax(axis=1)
            scores[rows] += candidate_scores.max(axis=1)
        labels = scores.argmax(axis=1)
        for step in reversed(steps):
            rows = starts[: n_active[step]] + step
            labels[rows - 1] = backpointers[rows, labels[rows]]
        return labels

    def fitted(
        self, features: np.ndarray, labels: np.ndarray, penalty: float = 1.0
    ) -> "ChainCRF":
        """Fit a new model by MAP estimation, with a Gaussian prior centred on the current weights.

        Sequences must have equal length. `features` has the axes (sequence, position, feature),
        and `labels` has the first two.
        """
        prior = np.concatenate([self.emission, self.transition])
        n_features = len(self.emission)
        observed = np.eye(len(self.transition))[labels]
        observed_pairs = np.einsum("cpi,cpj->ij", observed[:, :-1], observed[:, 1:])

        def compute_gradient(weights: np.ndarray) -> np.ndarray:
            label_probs, pair_probs = ChainCRF(
                *np.split(weights, [n_features])
            ).marginals(features)
            emission_grad = np.tensordot(
                features, label_probs - observed, axes=([0, 1], [0, 1])
            )
            loss_grad = np.concatenate(
                [emission_grad, pair_probs.sum(axis=(0, 1)) - observed_pairs]
            )
            return loss_grad + penalty * (weights - prior)

        return ChainCRF(
            *np.split(
                minimize(compute_gradient, prior, steps=80, rate=0.2), [n_features]
            )
        )

    def marginals(self, features: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Compute the marginals of labels and of adjacent label pairs using forward-backward."""
        scores = features @ self.emission
        emission_potentials = np.exp(scores - scores.max(axis=2, keepdims=True))
        transition_potentials = np.exp(self.transition)
        forward = emission_potentials.copy()
        backward = emission_potentials.copy()
        for position in range(1, features.shape[1]):
            forward[:, position] *= (
                _normalize(forward[:, position - 1], 1) @ transition_potentials
            )
            backward[:, -position - 1] *= (
                _normalize(backward[:, -position], 1) @ transition_potentials.T
            )
        pair_probs = _normalize(
            forward[:, :-1, :, None] * transition_potentials * backward[:, 1:, None, :],
            (2, 3),
        )
        return (
            np.concatenate(
                [pair_probs[:, :1].sum(axis=3), pair_probs.sum(axis=2)], axis=1
            ),
            pair_probs,
        )


def _normalize(weights: np.ndarray, axis: int | tuple[int, ...]) -> np.ndarray:
    return weights / weights.sum(axis=axis, keepdims=True)
