"""Rolling polynomial hashes of words and word sequences, as whole-array operations.

A prefix polynomial over a sequence gives the hash of any of its spans from two
prefix sums.  Applied to bytes it hashes words, applied to word hashes it hashes
sequences of words, so white space between words never counts.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd

BASE = 0x9E3779B97F4A7C15
INVERSE = pow(BASE, -1, 1 << 64)
FACTOR = np.uint64(0xD6E8FEB86659FD93)
SPACE = 32


class _Powers:
    """Powers of the base and of its inverse, extended when a longer sequence comes."""

    def __init__(self) -> None:
        self.up = self.down = np.ones(1, np.uint64)

    def upto(self, n: int) -> tuple[np.ndarray, np.ndarray]:
        if len(self.up) < n:
            self.up, self.down = (
                np.cumprod(np.r_[np.uint64(1), np.full(n - 1, b, np.uint64)], dtype=np.uint64) for b in (BASE, INVERSE))
        return self.up[:n], self.down[:n]


_powers = _Powers()


def span_hashes(values: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """64-bit hash of ``values[s:e]`` for each start and end; values are not zero."""
    up, down = _powers.upto(len(values) + 1)
    sums = np.zeros(len(values) + 1, np.uint64)
    np.cumsum(values.astype(np.uint64) * up[:-1], out=sums[1:])
    out = (sums[ends] - sums[starts]) * down[starts]
    out = (out ^ (out >> np.uint64(32))) * FACTOR
    return out ^ (out >> np.uint64(29))


def word_bounds(inside: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Starts and ends of the runs where ``inside`` is true."""
    edges = np.flatnonzero(np.diff(np.r_[False, inside, False]))
    return edges[::2], edges[1::2]


def sorted_groups(batches: Iterator[pd.DataFrame], keys: list[str]) -> Iterator[pd.DataFrame]:
    """Rows of each key, from batches sorted by ``keys``; a group may span batches."""
    held: list[pd.DataFrame] = []
    for batch in batches:
        if not len(batch):
            continue
        changed = np.zeros(len(batch), bool)
        for k in keys:
            values = batch[k].to_numpy()
            changed[1:] |= values[1:] != values[:-1]
            changed[0] |= bool(held) and held[0][k].iloc[0] != values[0]
        starts = np.flatnonzero(changed)
        if not len(starts):
            held.append(batch)
            continue
        if starts[0] > 0:
            held.append(batch.iloc[: starts[0]])
        if held:
            yield pd.concat(held)
        for a, b in zip(starts[:-1], starts[1:]):
            yield batch.iloc[a:b]
        held = [batch.iloc[starts[-1] :]]
    if held:
        yield pd.concat(held)
