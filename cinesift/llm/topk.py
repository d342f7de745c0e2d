"""Exact top-k search by inner product with M-trees.

The rows are dealt to trees of bounded size.  A tree's nodes are pages of
entries around a pivot; each entry stores its distance to the pivot of its page
and, for a child node, the radius that covers all rows below.  For a query q
and a pivot p, no row within distance r of p scores above ``q.p + |q| r``, so a
search leaves out every node that can't beat the k-th best score.  The stored
distances give a looser bound from the page's own pivot, which rules out entries
before their inner product is computed.

Queries meet the trees in blocks: each task holds one tree and one block.  A block
goes down its tree together, so each page is compared at once with all queries that
it may answer.  Where bounds rule out little, as among many unlike dimensions, this
costs no more than a product of two matrices.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

TREE_ROWS, QUERY_ROWS = 8192, 4096
PAGE_ROWS, FAN_OUT = 128, 16
#: Relative room for rounding in the bounds; the scores themselves are exact.
_ROOM = 1e-9


@dataclass
class Node:
    """A page: entries' vectors, their distances to the page's pivot, and ids or child nodes."""

    vectors: np.ndarray
    away: np.ndarray
    ids: np.ndarray | None = None
    radii: np.ndarray | float = 0.0
    children: list[Node] | None = None


def build(ids: np.ndarray, vectors: np.ndarray, pivot: np.ndarray) -> Node:
    """A tree over all rows, by dealing them to the nearest of a few pivots, level by level."""
    away = np.linalg.norm(vectors - pivot, axis=1)
    if len(ids) <= PAGE_ROWS:
        return Node(vectors, away, ids)
    chosen = np.unique(vectors[np.linspace(0, len(ids) - 1, FAN_OUT).astype(int)], axis=0)
    gaps = (chosen**2).sum(axis=1) - 2 * vectors @ chosen.T
    nearest = gaps.argmin(axis=1)
    groups = [np.flatnonzero(nearest == k) for k in range(len(chosen))]
    if max(map(len, groups)) == len(ids):  # rows too alike to part: cut them evenly
        groups = np.array_split(np.arange(len(ids)), FAN_OUT)
        chosen = np.array([vectors[g[0]] for g in groups])
    pairs = [(c, g) for c, g in zip(chosen, groups) if len(g)]
    pivots = np.array([c for c, _ in pairs])
    return Node(
        pivots,
        np.linalg.norm(pivots - pivot, axis=1),
        radii=np.array([np.linalg.norm(vectors[g] - c, axis=1).max() for c, g in pairs]),
        children=[build(ids[g], vectors[g], c) for c, g in pairs],
    )


class Search:
    """The k best rows of a tree for each query of a block, without the query's own id; ties go to smaller ids."""

    def __init__(self, query_ids: np.ndarray, queries: np.ndarray, k: int):
        self.query_ids, self.queries, self.k = query_ids, queries, k
        self.norms = np.linalg.norm(queries, axis=1)
        #: The score that a row must reach to be among a query's k best.
        self.worst = np.full(len(queries), -np.inf)
        #: The best rows so far as (place of the query, score, id), sorted by these.
        self.best = np.zeros(0, np.int64), np.zeros(0), np.zeros(0, np.int64)
        #: Rows found since then, not yet sorted.
        self.found: list[tuple[np.ndarray, np.ndarray, np.ndarray]] = []
        self.waiting = 0

    def run(self, root: Node, pivot: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Query ids, row ids and scores; ``pivot`` is the root's."""
        everyone = np.arange(len(self.queries))
        self._look_ahead(root, everyone)
        self._visit(root, everyone, self.queries @ pivot)
        self._sort()
        place, score, row_id = self.best
        return self.query_ids[place], row_id, score.astype(np.int64)

    def _look_ahead(self, node: Node, asking: np.ndarray) -> None:
        """Set ``worst`` from the page that each query is likely to find its best rows in."""
        scores = self.queries[asking] @ node.vectors.T
        if node.children is not None:
            likely = scores.argmax(axis=1)
            for child in np.unique(likely):
                self._look_ahead(node.children[child], asking[likely == child])
        elif len(node.ids) > self.k:
            scores[self.query_ids[asking, None] == node.ids] = -np.inf
            self.worst[asking] = np.partition(scores, -self.k, axis=1)[:, -self.k]

    def _visit(self, node: Node, asking: np.ndarray, at_pivot: np.ndarray) -> None:
        """Search a node for the ``asking`` queries, whose inner products with its pivot are ``at_pivot``."""
        norms = self.norms[asking, None]
        room = _ROOM * (1 + np.abs(at_pivot[:, None]) + norms)
        worst = self.worst[asking, None] - room
        able = np.flatnonzero((at_pivot[:, None] + norms * (node.away + node.radii) >= worst).any(axis=0))
        scores = self.queries[asking] @ node.vectors[able].T
        if node.children is None:
            self._add(asking, scores, node.ids[able])
            return
        reach = scores + norms * node.radii[able] + room
        for at in np.argsort(-reach.max(axis=0, initial=-np.inf)):
            still = reach[:, at] >= self.worst[asking]
            if still.any():
                self._visit(node.children[able[at]], asking[still], scores[still, at])

    def _add(self, asking: np.ndarray, scores: np.ndarray, ids: np.ndarray) -> None:
        """Take up the rows of a page that may be among the best."""
        row, column = np.nonzero(scores >= self.worst[asking, None])
        others = self.query_ids[asking[row]] != ids[column]
        row, column = row[others], column[others]
        self.found.append((asking[row], scores[row, column], ids[column]))
        self.waiting += len(row)
        if self.waiting > len(self.best[0]):
            self._sort()

    def _sort(self) -> None:
        """Cut the rows found to the k best of each query, and raise ``worst`` to the last of these."""
        place, score, row_id = (np.concatenate(parts) for parts in zip(self.best, *self.found))
        order = np.lexsort((row_id, -score, place))
        place, score, row_id = place[order], score[order], row_id[order]
        rank = np.arange(len(place)) - np.searchsorted(place, place)
        last = rank == self.k - 1
        self.worst[place[last]] = score[last]
        keep = rank < self.k
        self.best = place[keep], score[keep], row_id[keep]
        self.found, self.waiting = [], 0


def _matrix(vectors: pd.Series, width: int) -> np.ndarray:
    out = np.zeros((len(vectors), width))
    for row, vector in zip(out, vectors):
        row[: len(vector)] = vector
    return out


def top_k(rows: DataFrame, queries: DataFrame, k: int) -> DataFrame:
    """The k highest-scoring ``rows`` for each query: query_id, rank, vec_id, score.

    Both tables hold ``vec_id`` and an integer array ``vector``.  Rows with the
    query's own id are left out.  Vectors that are null or hold nulls take no
    part; shorter vectors count as padded with zeros.  Scores are exact up to
    2**53.  A repeated query id is answered once, for the smallest of its vectors;
    a row repeated in ``rows`` takes a rank for each copy.
    """
    whole = F.col("vector").isNotNull() & F.forall("vector", lambda x: x.isNotNull())
    rows, queries = (t.where(whole).select("vec_id", "vector") for t in (rows, queries))
    queries = queries.groupBy("vec_id").agg(F.min("vector").alias("vector"))
    trees = rows.count() // TREE_ROWS + 1
    blocks = queries.count() // QUERY_ROWS + 1

    def dealt(table: DataFrame, own: str, parts: int, other: str, copies: int) -> DataFrame:
        share = F.pmod(F.xxhash64("vec_id"), F.lit(parts)).cast("int").alias(own)
        copied = F.explode(F.sequence(F.lit(0), F.lit(copies - 1))).alias(other)
        return table.select("vec_id", "vector", share, copied).groupBy("tree", "block")

    def meet(page: pd.DataFrame, asked: pd.DataFrame) -> pd.DataFrame:
        found = [()] * 3
        if len(page) and len(asked):
            width = max(map(len, [*page["vector"], *asked["vector"]]))
            vectors = _matrix(page["vector"], width)
            pivot = vectors.mean(axis=0)
            root = build(page["vec_id"].to_numpy(), vectors, pivot)
            search = Search(asked["vec_id"].to_numpy(), _matrix(asked["vector"], width), k)
            found = search.run(root, pivot)
        return pd.DataFrame(dict(zip(["query_id", "vec_id", "score"], found)))

    candidates = (
        dealt(rows, "tree", trees, "block", blocks)
        .cogroup(dealt(queries, "block", blocks, "tree", trees))
        .applyInPandas(meet, "query_id long, vec_id long, score long")
    )
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    ranked = candidates.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
    return ranked.select("query_id", "rank", "vec_id", "score")
