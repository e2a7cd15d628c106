"""Connected components of links held as a small matrix."""

from __future__ import annotations

import numpy as np


def smallest_reached(linked: np.ndarray, ids: np.ndarray) -> np.ndarray:
    """The smallest id that each row of a symmetric link matrix reaches, itself included."""
    root, held = ids.copy(), np.flatnonzero(linked.any(axis=1))
    linked = linked[np.ix_(held, held)]
    while len(held):
        near = np.where(linked, root[held][None, :], np.iinfo(np.int64).max).min(axis=1)
        if (near >= root[held]).all():
            break
        root[held] = np.minimum(root[held], near)
    return root
