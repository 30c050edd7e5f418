"""A ball tree over sparse vectors for exact inner-product search, in numpy.

Every node knows the centroid of its vectors and a radius around it that
holds them all.  By the Cauchy-Schwarz inequality no vector in the node can
score more than the centroid plus the radius times the query's length.
"""

from __future__ import annotations

import heapq
from typing import NamedTuple

import numpy as np

LEAF_ROWS = 64
SKETCH = 16
EPSILON = np.finfo(np.float64).eps


class Rows(NamedTuple):
    """Sparse vectors of whole numbers from 0 up, one after another."""

    ends: np.ndarray
    terms: np.ndarray
    values: np.ndarray

    def take(self, rows: np.ndarray) -> Rows:
        begin = np.append(0, self.ends)[rows]
        size = self.ends[rows] - begin
        ends = np.cumsum(size)
        at = np.arange(ends[-1]) + np.repeat(begin - ends + size, size)
        return Rows(ends, self.terms[at], self.values[at])

    def sums(self, numbers: np.ndarray) -> np.ndarray:
        """The sum of each row's part of ``numbers``, which has one number per stored value."""
        return np.add.reduceat(numbers, np.append(0, self.ends[:-1]), axis=0)


class Node(NamedTuple):
    rows: np.ndarray
    terms: np.ndarray      # where the centroid is not zero
    centroid: np.ndarray
    radius: float
    children: tuple


class BallTree:
    """``rows`` hold no empty vector; ``queries`` has a row per term and a column of 0 and 1 per query."""

    def __init__(self, rows: Rows, queries: np.ndarray):
        self.rows, self.queries = rows, queries
        self.length = np.sqrt(queries.sum(0, dtype=np.float64))
        # Splits follow random projections; they decide how tight the balls are, never what is found.
        signs = np.random.default_rng(0).choice([-1.0, 1.0], (len(queries), SKETCH))
        sketch = rows.sums(signs[rows.terms] * rows.values[:, None])
        self.root = self._node(np.arange(len(rows.ends)), sketch)

    def _node(self, members: np.ndarray, sketch: np.ndarray) -> Node:
        own = self.rows.take(members)
        total = np.bincount(own.terms, own.values, len(self.queries))
        centroid = total / len(members)
        squares = own.sums(own.values.astype(np.float64) ** 2)
        middle = float(centroid @ centroid)
        distance = squares - 2 * own.sums(own.values * centroid[own.terms]) + middle
        # More than all roundings in the sums above can take away.
        slack = 8 * (len(own.terms) + len(centroid)) * EPSILON * (float(squares.sum()) + middle)
        terms = np.flatnonzero(total)
        children = ()
        if len(members) > LEAF_ROWS:
            widest = sketch[members, np.argmax(np.ptp(sketch[members], axis=0))]
            order = np.argpartition(widest, len(members) // 2)
            children = tuple(self._node(members[half], sketch)
                             for half in (order[:len(members) // 2], order[len(members) // 2:]))
        return Node(members, terms, centroid[terms], float(np.sqrt(distance.max().clip(0) + slack)), children)

    def _bounds(self, node: Node, asked: np.ndarray) -> np.ndarray:
        """What no vector of the node can exceed, per query in ``asked``."""
        near = node.centroid @ self.queries[np.ix_(node.terms, asked)]
        return (near + node.radius * self.length[asked]) * (1 + 1e-9) + 1

    def _scores(self, members: np.ndarray, asked: np.ndarray) -> np.ndarray:
        """Exact scores of the members (rows) for the queries (columns)."""
        own = self.rows.take(members)
        terms, place = np.unique(own.terms, return_inverse=True)
        # Sums of whole numbers below 2 ** 53 are exact in doubles, in any order, and much faster.
        exact = np.float64 if int(own.values.max()) * len(terms) < 1 << 53 else np.int64
        table = np.zeros((len(members), len(terms)), exact)
        table[np.repeat(np.arange(len(members)), np.diff(own.ends, prepend=0)), place] = own.values
        return (table @ self.queries[np.ix_(terms, asked)].astype(exact)).astype(np.int64)

    def search(self, top: int, floors: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """(query, row, score) of all rows that can be among a query's ``top`` best with a score of its floor or more.

        Nodes are opened best-first, by the highest bound that any query still has.
        """
        best = np.repeat(floors[:, None], top, 1)  # the highest scores so far
        found = []
        asked = np.arange(self.queries.shape[1])
        bounds = self._bounds(self.root, asked)
        waiting = [(-bounds.max(initial=0), 0, self.root, asked, bounds)]
        opened = 0
        while waiting:
            _, _, node, asked, bounds = heapq.heappop(waiting)
            asked = asked[bounds >= best[asked].min(1)]
            if not len(asked):
                continue
            if node.children:
                for child in node.children:
                    bounds, opened = self._bounds(child, asked), opened + 1
                    heapq.heappush(waiting, (-bounds.max(), opened, child, asked, bounds))
                continue
            scores = self._scores(node.rows, asked)
            row, query = np.nonzero(scores >= best[asked].min(1))
            found.append((asked[query], node.rows[row], scores[row, query]))
            both = np.concatenate([best[asked], scores.T], axis=1)
            best[asked] = np.partition(both, both.shape[1] - top, axis=1)[:, -top:]
        query, row, score = (np.concatenate(x) for x in zip(*found)) if found else (np.zeros(0, np.int64),) * 3
        keep = score >= best[query].min(1)
        return query[keep], row[keep], score[keep]
