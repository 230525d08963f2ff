"""Suffix arrays by two-stage sorting, and the windows that occur more than once."""

from __future__ import annotations

import numpy as np


def suffix_array(text: np.ndarray, depth: int) -> np.ndarray:
    """Starts of all suffixes of ``text`` (bytes) in the order of their first ``depth`` bytes.

    Only suffixes smaller than the one a byte later are sorted directly. Each
    other suffix follows from it: scanning the buckets of first bytes in order
    meets the later suffix first, and so finds the place of the one before.
    """
    n = len(text)
    if not n:
        return np.zeros(0, np.int64)
    change = np.append(np.flatnonzero(text[1:] != text[:-1]), n - 1)
    at = change[np.searchsorted(change, np.arange(n))]  # where the run of equal bytes ends
    rising = text[at] < np.append(text[1:], 0)[at]
    rising[at == n - 1] = False

    padded = np.concatenate((text, np.zeros(depth, np.uint8)))
    strings = np.ndarray(n, f"S{depth}", padded, strides=(1,))
    direct = np.flatnonzero(rising)
    direct = direct[np.argsort(strings[direct], kind="stable")]
    limits = np.searchsorted(text[direct], np.arange(257))

    induced: list[list[np.ndarray]] = [[] for _ in range(256)]
    induced[text[-1]].append(np.array([n - 1]))
    order = []
    for byte in range(256):
        wave, scanned = np.concatenate(induced[byte]) if induced[byte] else np.zeros(0, np.int64), []
        while len(wave):
            scanned.append(wave)
            before = wave[wave > 0] - 1
            wave = before[(text[before] == byte) & ~rising[before]]
        scanned.append(direct[limits[byte] : limits[byte + 1]])
        bucket = np.concatenate(scanned)
        order.append(bucket)
        before = bucket[bucket > 0] - 1
        before = before[(text[before] > byte) & ~rising[before]]
        before = before[np.argsort(text[before], kind="stable")]
        heads, starts = np.unique(text[before], return_index=True)
        for head, some in zip(heads.tolist(), np.split(before, starts[1:])):
            induced[head].append(some)
    return np.concatenate(order)


def repeated_windows(texts: list[bytes], length: int) -> list[np.ndarray]:
    """For each text, the starts of its ``length``-byte strings that start anywhere else in the texts."""
    sizes = np.array([len(t) for t in texts])
    ends = np.cumsum(sizes)
    text = np.frombuffer(b"".join(texts), np.uint8)
    order = suffix_array(text, length)
    owner = np.searchsorted(ends, order, "right")
    order = order[order + length <= ends[owner]]
    # Neighbours whose common prefix reaches the length, eight bytes at a time.
    words = np.ndarray(len(text), np.uint64, np.concatenate((text, np.zeros(8, np.uint8))), strides=(1,))
    equal = np.arange(max(0, len(order) - 1))
    for step in [*range(0, length - 7, 8), length - 8]:
        equal = equal[words[order[equal] + step] == words[order[equal + 1] + step]]
    found = np.unique(np.concatenate((order[equal], order[equal + 1])))
    return [x - start for x, start in zip(np.split(found, np.searchsorted(found, ends[:-1])), ends - sizes)]
