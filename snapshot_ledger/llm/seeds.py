"""Winnowed seeds: which stretches of text can repeat elsewhere.

Every window of a given length elects the smallest hash among the short seeds it holds.
Equal windows elect equal seeds, so two texts that share a window meet at its seed, while
only about one seed in half a window's length is ever elected. Neighbouring windows that
elect the same seed form a run; a run's content hash covers all its windows.
"""

from __future__ import annotations

import numpy as np

from snapshot_ledger.llm.text_arrays import Stretches, window_starts


def sliding_minimum(x: np.ndarray, width: int) -> np.ndarray:
    """Minimum of every ``width`` neighbouring values, in logarithmically many passes."""
    span = 1
    while span * 2 <= width:
        x = np.minimum(x[:-span], x[span:])
        span *= 2
    rest = width - span
    return np.minimum(x[: len(x) - rest], x[rest:]) if rest else x


def elected_seeds(stretches: Stretches, window: int, seed: int) -> np.ndarray:
    """The seed that the window at each start elects (also windows across two texts)."""
    hashes = stretches.hash_all(seed)
    width = window - seed + 1
    return sliding_minimum(hashes, width) if len(hashes) >= width else hashes[:0]


def runs_at(elected: np.ndarray, starts: np.ndarray, owner: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Runs of neighbouring windows of one text with one seed: (start, text, windows)."""
    if not len(starts):
        return starts, owner, np.zeros(0, np.int64)
    mine = elected[starts]
    new = np.ones(len(starts), bool)
    new[1:] = (mine[1:] != mine[:-1]) | (owner[1:] != owner[:-1]) | (starts[1:] != starts[:-1] + 1)
    first = np.flatnonzero(new)
    return starts[first], owner[first], np.diff(np.append(first, len(starts)))


def seed_runs(stretches: Stretches, offsets: np.ndarray, window: int, seed: int):
    """Runs of windows with one seed: (seed, content, text, first window, windows)."""
    elected = elected_seeds(stretches, window, seed)
    begin, owner, count = runs_at(elected, *window_starts(offsets, window))
    return elected[begin], stretches.hash(begin, begin + count + window - 1), owner, begin - offsets[owner], count
