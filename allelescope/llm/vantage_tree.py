"""Vantage-point trees over unit vectors, searched for many queries at once.

A node holds one vector, the vantage point, and parts the others into those within a
radius of it and those beyond. By the triangle inequality a query at distance d from the
vantage point has nothing nearer than |d - radius| on the far side, which is skipped when
its nearest vectors so far are closer than that.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np

LEAF = 256
#: Slack for rounding in distances, so that ties are never pruned: cosines that differ by
#: 1e-12 can lie 1.5e-6 apart in distance.
SLACK = 3e-6


class Node(NamedTuple):
    point: np.ndarray
    radius: float
    inside: Node | np.ndarray
    outside: Node | np.ndarray


def build(units: np.ndarray, rows: np.ndarray, leaf: int = LEAF) -> Node | np.ndarray:
    """Tree over `units[rows]`. The radius is the median distance, so it halves each time;
    rows that cannot be parted stay together as a leaf."""
    if len(rows) <= leaf:
        return rows
    point = units[rows[len(rows) // 2]]
    away = distances(units[rows], point[None])[:, 0]
    radius = float(np.median(away))
    near = away <= radius
    if near.all():
        return rows
    return Node(point, radius, build(units, rows[near], leaf), build(units, rows[~near], leaf))


def distances(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    return np.sqrt(np.maximum(2.0 - 2.0 * (a @ b.T), 0.0))


class Search:
    """Finds the `k` nearest rows for each query. Which of several that tie for the last
    places is left open; `within` finds them all. `factor` multiplies the least possible
    distance of a skipped side: 1 is exact, more skips sooner and may miss some."""

    def __init__(self, units: np.ndarray, queries: np.ndarray, k: int, factor: float = 1.0):
        self.units, self.queries, self.factor = units, queries, factor
        self.row = np.full((len(queries), k), -1)
        self.away = np.full((len(queries), k), np.inf)

    def visit(self, node: Node | np.ndarray, active: np.ndarray) -> None:
        """Search `node` for the queries `active`, the likelier side first."""
        if not len(active):
            return
        if not isinstance(node, Node):
            for i in range(0, len(node), 4 * LEAF):
                self._leaf(node[i : i + 4 * LEAF], active)
            return
        away = distances(self.queries[active], node.point[None])[:, 0]
        within = away <= node.radius
        self.visit(node.inside, active[within])
        self.visit(node.outside, active[~within])
        open_ = np.abs(away - node.radius) * self.factor <= self.away[active, -1] + SLACK
        self.visit(node.outside, active[within & open_])
        self.visit(node.inside, active[~within & open_])

    def _leaf(self, rows: np.ndarray, active: np.ndarray) -> None:
        k = self.away.shape[1]
        away = np.concatenate([self.away[active], distances(self.queries[active], self.units[rows])], axis=1)
        row = np.concatenate([self.row[active], np.broadcast_to(rows, (len(active), len(rows)))], axis=1)
        best = np.argpartition(away, k - 1, axis=1)[:, :k] if away.shape[1] > k else np.argsort(away, axis=1)
        best = np.take_along_axis(best, np.argsort(np.take_along_axis(away, best, 1), axis=1), 1)
        self.away[active], self.row[active] = np.take_along_axis(away, best, 1), np.take_along_axis(row, best, 1)


def within(node: Node | np.ndarray, units: np.ndarray, queries: np.ndarray, limits: np.ndarray, factor: float = 1.0) -> tuple[np.ndarray, np.ndarray]:
    """Query and row of every pair no farther apart than the query's limit, but for rounding."""
    found = [(np.zeros(0, int), np.zeros(0, int))]

    def visit(node: Node | np.ndarray, active: np.ndarray) -> None:
        if not len(active):
            return
        if not isinstance(node, Node):
            query, row = np.nonzero(distances(queries[active], units[node]) <= limits[active, None] + SLACK)
            found.append((active[query], node[row]))
            return
        beyond = distances(queries[active], node.point[None])[:, 0] - node.radius
        open_ = np.abs(beyond) * factor <= limits[active] + SLACK
        visit(node.inside, active[(beyond <= 0) | open_])
        visit(node.outside, active[(beyond > 0) | open_])

    visit(node, np.arange(len(queries)))
    query, row = zip(*found)
    return np.concatenate(query), np.concatenate(row)
