"""Suffix arrays by two-stage sorting, for byte strings that fit in a task."""

from __future__ import annotations

import numpy as np


def _words(data: np.ndarray, depth: int) -> list[np.ndarray]:
    """The ``depth`` bytes from every place on, as big-endian 64-bit words; zeros follow the end."""
    padded = np.r_[data, np.zeros(depth + 8, np.uint8)]
    words = np.ndarray((len(data) + depth, 1), ">u8", padded.tobytes(), strides=(1, 8))[:, 0].astype(np.uint64)
    return [words[k : k + len(data)] for k in range(0, depth, 8)]


def _sort_directly(places: np.ndarray, words: list[np.ndarray]) -> np.ndarray:
    """Places in the order of their words; later words are only looked at where earlier ones tie."""
    order = places[np.argsort(words[0][places], kind="stable")]
    same = np.r_[False, words[0][order[1:]] == words[0][order[:-1]]]
    for column in words[1:]:
        tied = np.flatnonzero(same | np.r_[same[1:], False])
        if not len(tied):
            break
        group = np.cumsum(~same)[tied]
        word = column[order[tied]]
        # Groups that this word does not tell apart stay as they are.
        mixed = np.zeros(group[-1] + 1, bool)
        mixed[group[1:][(word[1:] != word[:-1]) & (group[1:] == group[:-1])]] = True
        moved = np.flatnonzero(mixed[group])
        by_word = moved[np.lexsort((word[moved], group[moved]))]
        order[tied[moved]], word[moved] = order[tied[by_word]], word[by_word]
        same[tied[1:]] &= word[1:] == word[:-1]
    return order


def suffix_array(data: np.ndarray, depth: int = 64) -> np.ndarray:
    """Order of all suffixes by their first ``depth`` bytes at least (a multiple of 8).

    Only suffixes smaller than their successors are compared.  The others follow by
    scanning the buckets of first bytes in order: each suffix in its final place puts
    the one before it, if that is larger, next in that one's bucket.
    """
    n = len(data)
    if not n:
        return np.zeros(0, np.int64)
    # Sign of the next byte that differs, looking through runs of equal bytes; the end counts as smaller.
    step = np.r_[data[1:].astype(np.int16) - data[:-1], -1]
    following = np.minimum.accumulate(np.where(step != 0, np.arange(n), n)[::-1])[::-1]
    rising = step[following] > 0
    direct = _sort_directly(np.flatnonzero(rising), _words(data, depth))
    limits = np.searchsorted(data[direct], np.arange(257))
    waiting: list[list[np.ndarray]] = [[] for _ in range(256)]
    waiting[data[-1]].append(np.array([n - 1]))
    out = []

    def place(suffixes: np.ndarray, byte: int) -> np.ndarray:
        """Emit suffixes in order; return the predecessors that belong to the same bucket."""
        out.append(suffixes)
        before = suffixes[suffixes > 0] - 1
        before = before[~rising[before]]
        first = data[before]
        later = before[first != byte]
        order = later[np.argsort(data[later], kind="stable")]
        for part in np.split(order, np.flatnonzero(np.diff(data[order])) + 1):
            if len(part):
                waiting[data[part[0]]].append(part)
        return before[first == byte]

    for byte in range(256):
        wave = np.concatenate(waiting[byte]) if waiting[byte] else np.zeros(0, np.int64)
        while len(wave):
            wave = place(wave, byte)
        if limits[byte] < limits[byte + 1]:
            place(direct[limits[byte] : limits[byte + 1]], byte)
    return np.concatenate(out)
