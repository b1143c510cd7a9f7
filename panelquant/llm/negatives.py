"""Hard negatives: for each anchor and positive, the most alike rows of other labels within a window of scores.

The table is searched in trees of bounded size.  A tree's node picks split
points, gives every row to the nearest one, and keeps the range of distances
from each split point to the rows of each subtree.  A window of scores is a
ring of distances around the anchor; a subtree whose ranges that ring can't
meet, seen from any split point, is skipped.  Leaves are compared exactly, in
integers.  A window narrows as soon as enough rows are found, and a task
carries it from tree to tree.

Distances are angles between vectors that an extra component lifts to a common
length, so that a score stands for exactly one distance.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from panelquant.llm.common import in_arrow, materialised

# Components are multiplied by this and rounded down, so scores are exact integers.
SCALE = 256
POSITIVES, NEGATIVES = 5, 10
# A negative's score lies between these percentages of the positive's.
LOWEST, HIGHEST = 30, 90
# Split points of a node, rows of a leaf, rows of a tree.
SPLITS, LEAF, TREE_ROWS = 8, 512, 1 << 16
# Anchors searched for in one pass over the table, which bounds what is broadcast: 32,768 of 64 components are 16 MB.
ANCHOR_NUMBERS = 1 << 21
# Windows compared with a leaf at once.
WINDOWS_AT_ONCE = 1 << 12
# Allowance for rounding in angles.
SLACK = 1e-6

FOUND = "window long, id long, score long"
FOUND_COLUMNS = ["window", "id", "score"]
RESULT = "anchor_id long, positive_id long, rank int, negative_id long, positive_score long, negative_score long"


def whole_vectors(batch: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(id, label, vector) of the rows of (id, label, vector) that take part, their components scaled and rounded down."""
    lists = batch.column("vector")
    flat = pc.list_flatten(lists).to_numpy(zero_copy_only=False).astype(np.float64)
    size = pc.fill_null(pc.list_value_length(lists), 0).to_numpy(zero_copy_only=False).astype(np.int64)
    bad = np.add.reduceat(np.append(~np.isfinite(flat), False), np.minimum(np.cumsum(size) - size, len(flat))) > 0
    whole = ~bad & (size > 0) if len(size) else np.zeros(0, bool)
    for name in ("id", "label", "vector"):
        whole &= batch.column(name).is_valid().to_numpy(zero_copy_only=False)
    # Shorter vectors end in zeros.
    vectors = np.zeros((int(whole.sum()), int(size[whole].max(initial=0))))
    place = np.arange(vectors.shape[1]) < size[whole][:, None]
    vectors[place] = flat[np.repeat(whole, size)]
    return (batch.column("id").filter(pa.array(whole)).to_numpy(), batch.column("label").filter(pa.array(whole)).to_numpy(),
            np.floor(vectors * SCALE))


def inner(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Inner products of all rows of ``a`` with all of ``b``; the longer ones' last components meet zeros."""
    n = min(a.shape[1], b.shape[1])
    return a[:, :n] @ b[:, :n].T


def angle(cosine: np.ndarray) -> np.ndarray:
    return np.arccos(np.clip(cosine, -1, 1))


@dataclass
class Node:
    """``rows`` of a leaf, or split points with their subtrees and the least and greatest angles to those.

    ``own`` holds each subtree's own split point.
    """
    rows: np.ndarray
    points: np.ndarray | None = None
    own: np.ndarray | None = None
    children: list["Node"] | None = None
    least: np.ndarray | None = None
    greatest: np.ndarray | None = None


class DistanceTree:
    """A multiway tree over integer vectors, searched by windows of scores."""

    def __init__(self, vectors: np.ndarray):
        self.vectors = vectors
        square = (vectors ** 2).sum(axis=1)
        self.norm = float(np.sqrt(square.max(initial=0))) or 1.0
        lift = np.sqrt(np.maximum(self.norm ** 2 - square, 0))
        self.lifted = np.column_stack([vectors, lift]) / self.norm
        self.root = self._node(np.arange(len(vectors)))

    def _node(self, rows: np.ndarray) -> Node:
        if len(rows) <= LEAF:
            return Node(rows)
        # Split points far apart: each is the candidate farthest from those before it.
        candidates = rows[np.linspace(0, len(rows) - 1, 4 * SPLITS).astype(int)]
        among = inner(self.lifted[candidates], self.lifted[candidates])
        chosen, nearest = [0], among[0]
        while len(chosen) < SPLITS:
            chosen.append(int(nearest.argmin()))
            nearest = np.maximum(nearest, among[chosen[-1]])
        points = self.lifted[candidates[chosen]]
        close = inner(self.lifted[rows], points)
        owner = close.argmax(axis=1)
        own = np.unique(owner)
        parts = [np.flatnonzero(owner == i) for i in own]
        if max(map(len, parts)) > 0.95 * len(rows):  # mostly copies of one vector
            return Node(rows)
        distance = angle(close)
        return Node(rows, points, own, [self._node(rows[p]) for p in parts],
                    np.array([distance[p].min(axis=0) for p in parts]), np.array([distance[p].max(axis=0) for p in parts]))


@dataclass
class Anchors:
    """Rows to search for: ids in ascending order, labels and vectors."""
    ids: np.ndarray
    labels: np.ndarray
    vectors: np.ndarray


@dataclass
class Windows:
    """Per search, the anchor's place, the least and the greatest score."""
    anchor: np.ndarray
    low: np.ndarray
    high: np.ndarray


class Search:
    """The best ``keep`` rows found so far in each window, of the anchor's own label or of all others."""

    def __init__(self, anchors: Anchors, windows: Windows, same_label: bool, keep: int):
        self.anchors, self.windows, self.same_label, self.keep = anchors, windows, same_label, keep
        self.norms = np.maximum(np.sqrt((anchors.vectors ** 2).sum(axis=1)), 1e-9)
        self.low = windows.low.copy()
        self.scores = np.full((len(self.low), keep), -np.inf)
        self.ids = np.zeros((len(self.low), keep), np.int64)

    def visit(self, tree: DistanceTree, ids: np.ndarray, labels: np.ndarray) -> None:
        self._visit(tree, tree.root, np.flatnonzero(self.low <= self.windows.high), ids, labels)

    def _visit(self, tree: DistanceTree, node: Node, windows: np.ndarray, ids: np.ndarray, labels: np.ndarray) -> None:
        if node.children is None:
            for start in range(0, len(node.rows), LEAF):
                rows = node.rows[start:start + LEAF]
                for at in range(0, len(windows), WINDOWS_AT_ONCE):
                    self._compare(windows[at:at + WINDOWS_AT_ONCE], tree.vectors[rows], ids[rows], labels[rows])
            return
        used, back = np.unique(self.windows.anchor[windows], return_inverse=True)
        length = self.norms[used]
        to_point = angle(inner(self.anchors.vectors[used], node.points) / length[:, None])[back]
        scale = length[back] * tree.norm
        near = angle(self.windows.high[windows] / scale)
        # The subtrees nearest to most anchors first: they fill the windows with high scores.
        for child in np.argsort(to_point.mean(axis=0)[node.own]).tolist():
            far = angle(self.low[windows] / scale)
            meets = ((node.greatest[child] >= np.maximum(to_point - far[:, None], near[:, None] - to_point) - SLACK)
                     & (node.least[child] <= to_point + far[:, None] + SLACK)).all(axis=1)
            if meets.any():
                self._visit(tree, node.children[child], windows[meets], ids, labels)

    def _compare(self, windows: np.ndarray, vectors: np.ndarray, ids: np.ndarray, labels: np.ndarray) -> None:
        used, back = np.unique(self.windows.anchor[windows], return_inverse=True)
        fits = (self.anchors.labels[used][:, None] == labels) == self.same_label
        fits &= self.anchors.ids[used][:, None] != ids
        score = np.where(fits, inner(self.anchors.vectors[used], vectors), np.nan)[back]
        at, row = np.nonzero((score >= self.low[windows][:, None]) & (score <= self.windows.high[windows][:, None]))
        if len(at):
            self._keep(windows[at], score[at, row], ids[row])

    def _keep(self, window: np.ndarray, score: np.ndarray, ids: np.ndarray) -> None:
        """Merges new rows into the best of their windows and raises the least score of full ones."""
        touched = np.unique(window)
        window = np.concatenate([window, np.repeat(touched, self.keep)])
        score = np.concatenate([score, self.scores[touched].ravel()])
        ids = np.concatenate([ids, self.ids[touched].ravel()])
        for unique in (True, False):  # an id once per window, then the best ids
            order = np.lexsort((-score, ids, window) if unique else (ids, -score, window))
            window, score, ids = window[order], score[order], ids[order]
            if unique:
                new = np.append(True, (window[1:] != window[:-1]) | (ids[1:] != ids[:-1])) & np.isfinite(score)
                window, score, ids = window[new], score[new], ids[new]
        start = np.flatnonzero(np.append(True, window[1:] != window[:-1]))
        rank = np.arange(len(window)) - np.repeat(start, np.diff(np.append(start, len(window))))
        best = rank < self.keep
        self.scores[touched] = -np.inf
        self.scores[window[best], rank[best]], self.ids[window[best], rank[best]] = score[best], ids[best]
        self.low[touched] = np.maximum(self.low[touched], self.scores[touched, -1])


def _searched(rows: DataFrame, anchors: Anchors, windows: Windows, same_label: bool, keep: int) -> DataFrame:
    """FOUND rows: the ``keep`` best of ``rows`` in each window, per task."""
    shared = rows.sparkSession.sparkContext.broadcast((anchors, windows))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        search = Search(*shared.value, same_label, keep)
        held: list[tuple[np.ndarray, np.ndarray, np.ndarray]] = []

        def index() -> None:
            width = max((v.shape[1] for *_, v in held), default=0)
            if any(len(v) for *_, v in held):
                vectors = np.concatenate([np.pad(v, ((0, 0), (0, width - v.shape[1]))) for *_, v in held])
                search.visit(DistanceTree(vectors), *(np.concatenate([h[i] for h in held]) for i in (0, 1)))
            held.clear()

        for batch in batches:
            held.append(whole_vectors(batch))
            if sum(len(h[0]) for h in held) >= TREE_ROWS:
                index()
        index()
        window, place = np.nonzero(np.isfinite(search.scores))
        yield pa.RecordBatch.from_arrays(
            [pa.array(window), pa.array(search.ids[window, place]), pa.array(search.scores[window, place].astype(np.int64))],
            FOUND_COLUMNS)

    return in_arrow(rows, run, FOUND)


def _best(found: DataFrame, keep: int) -> DataFrame:
    """The ``keep`` best rows of all tasks per window, each id once, with their ``rank``."""
    once = found.groupBy("window", "id").agg(F.max("score").alias("score"))
    order = Window.partitionBy("window").orderBy(F.desc("score"), "id")
    return once.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= keep)


def hard_negatives(rows: DataFrame, is_anchor: Column, id_col: str = "vec_id", label_col: str = "label",
                   vector_col: str = "embedding", positives: int = POSITIVES, negatives: int = NEGATIVES,
                   lowest: int = LOWEST, highest: int = HIGHEST, block_numbers: int = ANCHOR_NUMBERS) -> DataFrame:
    """(anchor_id, positive_id, rank, negative_id, positive_score, negative_score) for the rows where ``is_anchor`` holds.

    A score is the inner product of two vectors, their components scaled by
    SCALE and rounded down; higher comes first, then the smaller id.  An
    anchor's positives are its ``positives`` best other rows of its label.
    For each, the ``negatives`` best rows of other labels are returned whose
    score is ``lowest`` to ``highest`` percent of the positive's.

    Rows with a null id, label or vector, an empty vector, or a component that
    is null or not finite take no part.  A shorter vector counts as ending in
    zeros.  An id that occurs several times is one row, with its best score.
    """
    columns = [F.col(id_col).cast("long").alias("id"), F.col(label_col).cast("long").alias("label"),
               F.col(vector_col).cast("array<double>").alias("vector")]
    used = rows.select(columns)
    chosen = materialised(rows.where(is_anchor).select(columns).where("id is not null").groupBy("id")
                          .agg(F.max(F.struct("label", "vector")).alias("a")).select("id", "a.label", "a.vector"))
    blocks = -(-(chosen.agg(F.sum(F.size("vector"))).first()[0] or 0) // block_numbers)
    spark, results = rows.sparkSession, []
    for i in range(blocks):
        block = chosen.where(F.pmod(F.xxhash64("id"), F.lit(blocks)) == i).orderBy("id").toArrow().combine_chunks()
        anchors = Anchors(*whole_vectors(pa.RecordBatch.from_struct_array(block.to_struct_array().combine_chunks())))
        everything = np.full(len(anchors.ids), 2.0 ** 62)
        found = _searched(used, anchors, Windows(np.arange(len(anchors.ids)), -everything, everything), True, positives)
        best = _best(found, positives).orderBy("window", "rank").toArrow()
        at, other, score = (best.column(c).to_numpy() for c in FOUND_COLUMNS)
        windows = Windows(at, np.ceil(score * lowest / 100), np.floor(score * highest / 100))
        pairs = spark.createDataFrame(pa.table({"window": np.arange(len(at)), "anchor_id": anchors.ids[at], "positive_id": other,
                                                "positive_score": score}))
        negative = _best(_searched(used, anchors, windows, False, negatives), negatives)
        results.append(materialised(negative.join(F.broadcast(pairs), "window").select(
            "anchor_id", "positive_id", "rank", F.col("id").alias("negative_id"), "positive_score",
            F.col("score").alias("negative_score"))))
    return reduce(DataFrame.unionAll, results, spark.createDataFrame([], RESULT))
