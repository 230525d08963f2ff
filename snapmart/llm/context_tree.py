"""Context-tree weighting over bytes, from counts of byte sequences.

A byte is eight binary decisions, each with its own estimate in every context.
A context is the last 0 to ``DEPTH`` bytes. In each context and decision, the
Krichevsky-Trofimov estimate of the counts competes with the product of the
estimates of the contexts one byte longer; the weights that the training data
give to either are worked out once from the deepest contexts upwards. A byte's
probability then mixes the estimates of all depths and depends on the context
only, so texts are scored by table lookups.

Contexts that end in the same ``NEAR`` bytes are weighed without any others, so
the tree is worked out in parts. Only the shorter contexts, whose number the
alphabet bounds, need sums over all parts.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np

DEPTH = 5
NEAR = 3


def packed(text: np.ndarray) -> np.ndarray:
    """For texts with ``DEPTH`` zero bytes before each: every byte with the ones
    before it, in one number whose lowest byte is the byte itself."""
    grams = np.zeros(len(text) - DEPTH, np.uint64)
    for back in range(DEPTH + 1):
        grams |= text[DEPTH - back : len(text) - back].astype(np.uint64) << np.uint64(8 * back)
    return grams


def _log_gamma(x: np.ndarray) -> np.ndarray:
    """Logarithm of the gamma function for x > 0, by Stirling's series from x + 4 on."""
    y = x + 4
    series = (y - 0.5) * np.log(y) - y + 0.5 * np.log(2 * np.pi) + 1 / (12 * y) - 1 / (360 * y**3)
    return series - np.log(x * (x + 1) * (x + 2) * (x + 3))


def _estimate(zeros: np.ndarray, ones: np.ndarray) -> np.ndarray:
    """Log of the Krichevsky-Trofimov probability of a sequence with these counts."""
    return _log_gamma(zeros + 0.5) + _log_gamma(ones + 0.5) - _log_gamma(zeros + ones + 1) - np.log(np.pi)


class Sums(NamedTuple):
    """For binary decisions in contexts of one depth: how often each way was taken,
    and the log probability that the longer contexts give to that.

    A key holds the context, whose lowest byte is the latest one, and below it
    the decision's place in a heap of 255.
    """

    keys: np.ndarray
    zeros: np.ndarray
    ones: np.ndarray
    below: np.ndarray


class Level(NamedTuple):
    """The decisions met in contexts of one depth, sorted by key: the estimate that the
    bit is one, and the weight of that estimate against those of the longer contexts."""

    keys: np.ndarray
    one: np.ndarray
    share: np.ndarray


def _decisions(sequences: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Keys and bits of the eight decisions behind the last byte of each sequence, with all bytes before it."""
    byte = sequences[:, None] & 255
    down = np.arange(8)
    return sequences[:, None] >> 8 << 8 | (byte | 256) >> (8 - down), (byte >> (7 - down) & 1).astype(bool)


def _summed(keys: np.ndarray, *values: np.ndarray) -> Sums:
    distinct, place = np.unique(keys, return_inverse=True)
    return Sums(distinct, *(np.bincount(place, v, len(distinct)) for v in values))


def counted(sequences: np.ndarray, counts: np.ndarray) -> Sums:
    """The decisions in the deepest contexts, from distinct sequences of ``packed`` and their counts."""
    keys, bits = _decisions(sequences)
    n = np.broadcast_to(counts[:, None], bits.shape)
    return _summed(keys.ravel(), np.where(bits, 0, n).ravel(), np.where(bits, n, 0).ravel(), np.zeros(bits.size))


def weighed(sums: Sums, deepest: int, shallowest: int) -> tuple[list[Level], Sums]:
    """Levels from ``shallowest`` to ``deepest``, whose decisions are ``sums``, and the sums for the depth above."""
    levels = []
    for depth in range(deepest, shallowest - 1, -1):
        keys, zeros, ones, below = sums
        both = direct = _estimate(zeros, ones)
        if depth < DEPTH:
            both = np.logaddexp(direct, below) - np.log(2)
        share = np.exp(direct - np.log(2) - both) if depth < DEPTH else np.ones(len(keys))
        levels.insert(0, Level(keys, (ones + 0.5) / (zeros + ones + 1), share))
        sums = _summed(keys & ((1 << 8 * depth) - 1), zeros, ones, both) if depth else sums
    return levels, sums


def log_probabilities(sequences: np.ndarray, levels: list[Level]) -> np.ndarray:
    """log10 probability of the last byte of each sequence after the others, by the levels of all depths.

    The longest known context ends the mixture; a decision not met in a known context is even."""
    asked, bits = _decisions(sequences)
    mixed, left, one = np.zeros(asked.shape), np.ones(asked.shape), np.full(asked.shape, 0.5)
    for depth, level in enumerate(levels):
        if not len(level.keys):
            break
        keys = asked & ((1 << 8 * (depth + 1)) - 1)
        at = np.minimum(np.searchsorted(level.keys, keys), len(level.keys) - 1)
        met = level.keys[at] == keys
        here, share = np.where(met, level.one[at], 0.5), np.where(met, level.share[at], 0.5)
        # Every known context has met its first decision.
        one = np.where(met[:, :1], mixed + left * here, one)
        mixed += left * share * here
        left *= 1 - share
    return np.log10(np.clip(np.where(bits, one, 1 - one), 1e-12, 1)).sum(1)
