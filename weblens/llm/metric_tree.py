"""A paged metric tree (M-tree) over vectors, searched best first for the greatest inner products.

Vectors lie in pages.  Each page has a routing object (one of its vectors), a
covering radius, and the distance of every vector from the routing object; the
root page has the same about the pages below.  For a query ``q`` and a vector
``x`` near an object ``p``, the triangle inequality gives
``q.x <= q.p + |q| |x - p|``.  So stored distances show which pages and vectors
cannot be among the best, without computing their products.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np

# Vectors in a page at most.
PAGE = 512
# Queries searched at a time.
QUERIES = 1024


def leading(group: np.ndarray, score: np.ndarray, tie: np.ndarray, wanted: int) -> np.ndarray:
    """Places of the ``wanted`` greatest scores of each group, ties to the smaller ``tie``; groups in order."""
    order = np.lexsort((tie, -score, group))
    ranked = group[order]
    return order[np.arange(len(order)) - np.searchsorted(ranked, ranked) < wanted]


def middle(x: np.ndarray) -> np.ndarray:
    """The vector nearest to the mean."""
    return x[((x - x.mean(0)) ** 2).sum(1).argmin()]


def paged(x: np.ndarray, rows: np.ndarray) -> Iterator[np.ndarray]:
    """Halve ``rows`` between two distant vectors until each part fits a page."""
    while len(rows) > PAGE:
        one = x[rows[0]]
        other = x[rows[((x[rows] - one) ** 2).sum(1).argmax()]]
        half = len(rows) // 2
        rows = rows[np.argpartition(x[rows] @ (other - one), half)]
        yield from paged(x, rows[:half])
        rows = rows[half:]
    yield rows


class MetricTree:
    """``x``: a vector per row, at least one; ``tie``: of equal products the smaller one of these comes first.

    Products are exact for whole numbers while they stay below 2 ** 53.
    """

    def __init__(self, x: np.ndarray, tie: np.ndarray):
        self.tie, self.pages = tie, []
        for rows in paged(x, np.arange(len(x))):
            apart = np.linalg.norm(x[rows] - middle(x[rows]), axis=1)
            order = np.argsort(-apart)  # the farthest first
            self.pages.append((rows[order], x[rows[order]], -apart[order]))
        self.objects = np.array([page[-1] for _, page, _ in self.pages])
        self.radius = np.array([-apart[0] for _, _, apart in self.pages])
        self.root = middle(self.objects)
        self.from_root = np.linalg.norm(self.objects - self.root, axis=1)

    def search(self, queries: np.ndarray, least: np.ndarray, wanted: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """``(query, row, product)`` of each query's ``wanted`` greatest products that are not below its ``least``."""
        parts = [self.search_some(queries[at:at + QUERIES], least[at:at + QUERIES] - 0.5, wanted)
                 for at in range(0, len(queries), QUERIES)]
        query = np.concatenate([part[0] + i * QUERIES for i, part in enumerate(parts)])
        return query, *(np.concatenate(column) for column in list(zip(*parts))[1:])

    def search_some(self, q: np.ndarray, least: np.ndarray, wanted: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """``least`` lies half below a whole number, which leaves room for rounding in the bounds."""
        size = np.linalg.norm(q, axis=1)[:, None]
        # What the root's distances say, then for the pages left their own radius.
        bound = (q @ self.root)[:, None] + size * (self.from_root + self.radius)
        open_pages = np.flatnonzero((bound >= least[:, None]).any(0))
        product = np.full(bound.shape, -np.inf)
        product[:, open_pages] = q @ self.objects[open_pages].T
        bound = np.minimum(bound, product + size * self.radius)
        order = np.argsort(-bound, axis=1)
        place = np.argsort(order, axis=1)  # when each query visits each page
        query, row, score = np.zeros(0, int), np.zeros(0, int), np.zeros(0)
        begin, stride = 0, 1
        while begin < len(self.pages):
            # The most promising pages first, a few more each time.
            visits = (place >= begin) & (place < begin + stride) & (bound >= least[:, None])
            if not (bound[np.arange(len(q)), order[:, begin]] >= least).any():
                break
            found = [(query, row, score)]
            for page in np.flatnonzero(visits.any(0)):
                who = np.flatnonzero(visits[:, page])
                rows, x, nearness = self.pages[page]
                # Vectors too near to the routing object to reach any of these queries are not looked at.
                reach = (least[who] - product[who, page]) / np.maximum(size[who, 0], 1e-300)
                x = x[:np.searchsorted(nearness, -reach.min(), "right")]
                products = q[who] @ x.T
                a, b = np.nonzero(products >= least[who, None])
                found.append((who[a], rows[b], products[a, b]))
            query, row, score = (np.concatenate(column) for column in zip(*found))
            best = leading(query, score, self.tie[row], wanted)
            query, row, score = query[best], row[best], score[best]
            full = np.flatnonzero(np.bincount(query, minlength=len(q)) == wanted)
            least[full] = score[np.searchsorted(query, full, "right") - 1] - 0.5
            begin, stride = begin + stride, 2 * stride
        return query, row, score
