"""The best candidates of many queries at once: bounded heaps kept as numpy arrays."""

from __future__ import annotations

import numpy as np

_LEAST, _LAST = -(2**63 - 1), 2**63 - 1  # score and id of an empty place


class Best:
    """The ``size`` best candidates of each of ``count`` queries: higher scores first, then smaller ids.

    Like a heap for each query, but filled with many candidates at once. Scores and ids are 64-bit
    integers.
    """

    def __init__(self, count: int, size: int):
        self.score = np.full((count, size), _LEAST, np.int64)
        self.id = np.full((count, size), _LAST, np.int64)

    @property
    def least(self) -> np.ndarray:
        """For each query the score that a candidate must reach to get in."""
        return self.score[:, -1]

    def offer(self, query: np.ndarray, score: np.ndarray, ids: np.ndarray) -> None:
        """Take in candidates; one query may have any number of them."""
        good = (score > self.score[query, -1]) | ((score == self.score[query, -1]) & (ids < self.id[query, -1]))
        query, score, ids = query[good], score[good], ids[good]
        if not len(query):
            return
        size = self.score.shape[1]
        touched = np.unique(query)
        query = np.concatenate([np.repeat(touched, size), query])
        score = np.concatenate([self.score[touched].ravel(), score])
        ids = np.concatenate([self.id[touched].ravel(), ids])
        order = np.lexsort((ids, -score, query))
        query, score, ids = query[order], score[order], ids[order]
        place = np.arange(len(query)) - np.searchsorted(query, query)
        top = place < size
        self.score[query[top], place[top]] = score[top]
        self.id[query[top], place[top]] = ids[top]

    def rows(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Query number, score and id of everything kept."""
        query, place = np.nonzero(self.score > _LEAST)
        return query, self.score[query, place], self.id[query, place]
