"""Vectorized forward-backward algorithm for batches of two-state linear-chain CRFs.

With two states, each message is a scalar (the odds of state 1) and each step is a linear fractional transformation.
These transformations compose, so a log-depth prefix scan computes all messages without looping over tokens.
"""

from typing import NamedTuple

import numpy as np

_SCORE_LIMIT = 30.0


class Marginals(NamedTuple):
    """Per-token marginals: `single` is P(y[t] = 1) and `with_previous` is P(y[t-1] = 1, y[t] = 1)."""

    single: np.ndarray
    with_previous: np.ndarray


def marginals(
    scores: np.ndarray, coupling: float, is_sequence_start: np.ndarray
) -> Marginals:
    """Compute marginals from the unary `scores` for state 1 and the 1-to-1 transition score `coupling`.

    Any two-state chain can be written in this form. Sequences are concatenated and delimited by `is_sequence_start`.
    """
    potentials = np.exp(np.clip(scores, -_SCORE_LIMIT, _SCORE_LIMIT))
    transitions = np.where(is_sequence_start, 1.0, np.exp(coupling))
    forward = _scan(potentials, potentials * transitions, np.ones(len(scores)))
    backward = _scan(
        potentials[::-1],
        (potentials * np.roll(transitions, -1))[::-1],
        np.ones(len(scores)),
    )[::-1]
    odds = forward * backward / potentials
    token_probs = odds / (1 + odds)
    previous_odds = np.where(is_sequence_start, 0.0, np.roll(forward, 1) * transitions)
    return Marginals(token_probs, token_probs * previous_odds / (1 + previous_odds))


def _scan(a: np.ndarray, b: np.ndarray, c: np.ndarray) -> np.ndarray:
    """Solve x[t] = (a[t] + b[t] x[t-1]) / (1 + c[t] x[t-1]) with x[-1] = 0 by recursively composing pairs of steps."""
    if len(a) < 2:
        return a
    a1, b1, c1 = (values[:-1:2] for values in (a, b, c))
    a2, b2, c2 = (values[1::2] for values in (a, b, c))
    scale = 1 / (1 + c2 * a1)
    x = np.empty(len(a))
    x[1::2] = _scan(
        (a2 + b2 * a1) * scale, (a2 * c1 + b2 * b1) * scale, (c1 + c2 * b1) * scale
    )
    x[0], x_prev = a[0], x[1:-1:2]
    x[2::2] = (a[2::2] + b[2::2] * x_prev) / (1 + c[2::2] * x_prev)
    return x
