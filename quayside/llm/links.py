"""Links found inside a task, reduced to as few edges as keep the same sets together."""

from __future__ import annotations

import numpy as np


def least_linked(i: np.ndarray, j: np.ndarray, size: int) -> np.ndarray:
    """For each of ``size`` places, the smallest place that the pairs (i, j) link it to, over any number of steps."""
    least = np.arange(size)
    while len(i):
        before = least.copy()
        np.minimum.at(least, i, least[j])
        np.minimum.at(least, j, least[i])
        least = least[least]
        if (before == least).all():
            break
    return least
