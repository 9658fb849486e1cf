"""Finding where a series of values changed its level for good."""

from __future__ import annotations

import numpy as np

#: Sums that differ by no more than this count as equal.
EQUAL = 1e-6


def _spreads(values: np.ndarray, length: int) -> np.ndarray:
    """For each stretch of ``length`` values, by its start: how far they lie from their median, added up."""
    half = length // 2
    ranked = np.sort(np.lib.stride_tricks.sliding_window_view(values, length), axis=1)
    return ranked[:, length - half :].sum(axis=1) - ranked[:, :half].sum(axis=1)


def level_changes(values: np.ndarray, shortest: int, price: float) -> list[int]:
    """Places at which ``values`` are best cut into stretches of ``shortest`` values or more.

    Best is the least sum of all distances from the median of the own stretch, plus
    ``price`` for each cut: one odd value is cheaper to bear than two cuts. Of equal
    sums the one with fewer cuts counts, then the one that cuts earlier.
    """
    size = len(values)
    if size < 2 * shortest:
        return []
    spread = np.full((size, size + 1), np.inf)
    for length in range(shortest, size + 1):
        starts = np.arange(size - length + 1)
        spread[starts, starts + length] = _spreads(values, length)

    # From the end backwards: the best division of what begins at each place.
    total, cuts, end = np.full(size + 1, np.inf), np.zeros(size + 1, int), np.full(size + 1, size)
    total[size] = -price
    for start in range(size - shortest, -1, -1):
        sums = spread[start] + total + price
        equal = np.flatnonzero(sums <= sums.min() + EQUAL)
        counts = cuts[equal] + (equal < size)
        best = equal[np.argmin(counts)]
        total[start], cuts[start], end[start] = sums[best], counts.min(), best
    found, place = [], end[0]
    while place < size:
        found.append(int(place))
        place = end[place]
    return found
