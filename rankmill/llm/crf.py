"""A linear-chain conditional random field with binary tags (Lafferty, McCallum and Pereira, 2001).

A tag sequence's score sums a bias and the word's feature weights for each tagged token, plus ``coupling`` for each
adjacent pair of tagged tokens. Sequences are concatenated and processed in batches.
"""

from dataclasses import dataclass

import numpy as np

from rankmill.llm.batches import lengths_to_offsets, slice_by_size

_FEATURE_HASH_BITS = 22
_MAX_LOG_ODDS = 30.0
_TOKENS_PER_BATCH = 2**16

_TRAINING_STEPS = 40
_WEIGHT_DECAY = 0.1


@dataclass(frozen=True)
class TokenSequences:
    """Concatenated sequences, where sequence ``i`` has ``lengths[i]`` tokens. The features of token ``t`` are the
    64-bit hashes in ``features[word[t]]``, where 0 marks an absent feature.
    """

    lengths: np.ndarray
    word: np.ndarray
    features: np.ndarray

    def follows(self) -> np.ndarray:
        """Return a mask of the tokens that are not the first in their sequence."""
        has_previous = np.ones(len(self.word) + 1, bool)
        has_previous[lengths_to_offsets(self.lengths)] = False
        return has_previous[:-1]

    def slots(self) -> np.ndarray:
        """Return each feature's index in the weight table, with one row per feature type."""
        return np.array(
            [
                (hashes >> (64 - _FEATURE_HASH_BITS)).astype(np.int32)
                for hashes in self.features.T
            ]
        )

    def marginals(
        self, scores: np.ndarray, coupling: float
    ) -> tuple[np.ndarray, float]:
        """Return each token's tag probability and the expected number of adjacent tagged pairs, given word scores."""
        odds = _scores_to_odds(scores)
        has_previous = self.follows()
        offsets = lengths_to_offsets(self.lengths)
        token_probs = np.empty(len(self.word))
        expected_pairs = 0.0
        for batch in slice_by_size(
            range(len(self.lengths)), self.lengths, _TOKENS_PER_BATCH
        ):
            tokens = slice(offsets[batch.start], offsets[batch.stop])
            token_probs[tokens], pair_probs = forward_backward(
                odds[self.word[tokens]], has_previous[tokens], coupling
            )
            expected_pairs += pair_probs.sum()
        return token_probs, expected_pairs


@dataclass(frozen=True)
class LinearChainCrf:
    """A fixed-size table of hashed feature weights, plus the bias and coupling weights shared by all tokens."""

    weights: np.ndarray
    bias: float
    coupling: float

    def marginals(self, sequences: TokenSequences) -> np.ndarray:
        """Return the marginal probability that each token is tagged."""
        scores = self.weights[sequences.slots()].sum(axis=0, dtype=float) + self.bias
        return sequences.marginals(scores, self.coupling)[0]


def fit(sequences: TokenSequences, tags: np.ndarray) -> LinearChainCrf:
    """Maximise the regularised likelihood with resilient propagation (Rprop), which needs no learning rate."""
    is_used = np.zeros(2**_FEATURE_HASH_BITS, bool)
    is_used[sequences.slots()] = True
    used_slots = np.flatnonzero(is_used)
    feature_indices = np.cumsum(is_used, dtype=np.int32)[sequences.slots()] - 1
    observed_pairs = np.count_nonzero(tags[1:] & tags[:-1] & sequences.follows()[1:])
    # Parameter layout: feature weights, then bias, then coupling.
    prior = np.append(
        np.zeros(len(used_slots)), [np.log((tags.sum() + 0.5) / (len(tags) + 50)), 0]
    )
    params, step_sizes, last_direction = (
        prior.copy(),
        np.full(len(prior), 0.3),
        np.zeros(len(prior)),
    )
    # Decay the maximum step size towards zero, or weights that offset each other would still oscillate at the end.
    for max_step_size in np.linspace(0.6, 0, _TRAINING_STEPS, endpoint=False):
        token_probs, expected_pairs = sequences.marginals(
            sum(params[indices] for indices in feature_indices) + params[-2], params[-1]
        )
        residuals = np.bincount(
            sequences.word, tags - token_probs, len(sequences.features)
        )
        feature_gradient = sum(
            np.bincount(indices, residuals, len(used_slots))
            for indices in feature_indices
        ) * (used_slots != 0)
        gradient = np.append(
            feature_gradient, [residuals.sum(), observed_pairs - expected_pairs]
        )
        direction = np.sign(gradient - _WEIGHT_DECAY * (params - prior))
        sign_agreement = direction * last_direction
        step_sizes = np.minimum(
            step_sizes
            * np.select([sign_agreement > 0, sign_agreement < 0], [1.2, 0.5], 1.0),
            max_step_size,
        )
        last_direction = np.where(sign_agreement < 0, 0, direction)
        params += last_direction * step_sizes
    weights = np.zeros(2**_FEATURE_HASH_BITS, np.float32)
    weights[used_slots] = params[:-2]
    return LinearChainCrf(weights, float(params[-2]), float(params[-1]))


def forward_backward(
    odds: np.ndarray, has_previous: np.ndarray, coupling: float
) -> tuple[np.ndarray, np.ndarray]:
    """Return the probability that each token is tagged, and that both it and the previous token are tagged.

    With binary tags each message is a single number, the odds of the tag, so long sequences do not underflow.
    """
    coupling_factor = np.exp(coupling)
    forward = _compute_messages(odds, has_previous, coupling_factor)
    backward = _compute_messages(
        odds[::-1], np.roll(has_previous, -1)[::-1], coupling_factor
    )[::-1]
    marginal_odds = forward * backward / odds
    token_probs = marginal_odds / (1 + marginal_odds)
    previous_odds = coupling_factor * np.roll(forward, 1) * has_previous
    return token_probs, token_probs * previous_odds / (1 + previous_odds)


def _scores_to_odds(scores: np.ndarray) -> np.ndarray:
    return np.exp(np.clip(scores, -_MAX_LOG_ODDS, _MAX_LOG_ODDS))


def _compute_messages(
    odds: np.ndarray, has_previous: np.ndarray, coupling_factor: float
) -> np.ndarray:
    return _solve_recurrence(
        odds * has_previous * coupling_factor, odds, has_previous.astype(float)
    )


def _solve_recurrence(a: np.ndarray, b: np.ndarray, c: np.ndarray) -> np.ndarray:
    """Solve ``x[t] = (a[t] * x[t - 1] + b[t]) / (c[t] * x[t - 1] + 1)`` with ``x[-1] = 0``, vectorised over ``t``.

    Two steps compose into one of the same form, so every second value comes from a recurrence of half the length.
    """
    x = b.copy()
    if n_pairs := len(b) // 2:
        (a0, a1), (b0, b1), (c0, c1) = (
            (coeffs[: 2 * n_pairs : 2], coeffs[1::2]) for coeffs in (a, b, c)
        )
        scale = 1 / (c1 * b0 + 1)
        x[1::2] = _solve_recurrence(
            (a1 * a0 + b1 * c0) * scale, (a1 * b0 + b1) * scale, (c1 * a0 + c0) * scale
        )
        x[2::2] = (a[2::2] * x[1:-1:2] + b[2::2]) / (c[2::2] * x[1:-1:2] + 1)
    return x
