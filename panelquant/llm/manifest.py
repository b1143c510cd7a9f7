"""Dataset manifest: a Merkle tree over all documents, kept as a log of nodes in the order in which they are completed.

Every group of documents (a source) has a tree with FANOUT children per node,
and the groups' roots have one of their own.  A node is written as soon as its
last child is, so the log of a tree is its postorder.  A subtree over FANOUT^n
leaves takes up an unbroken, known stretch of the log: builders, each given
aligned stretches of leaves, write them on their own, and the roots of these
stretches are the leaves of the next, much smaller round.  Where a node lies
follows from the sizes of the subtrees before and below it, so a proof reads
its siblings by position, without links or searches.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import reduce
from hashlib import sha256

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from panelquant.config import ship_library
from panelquant.llm.common import in_arrow, join_side, materialised

FANOUT = 3
# Levels that one builder completes at once: stretches of 3^8 = 6,561 leaves.
LEVELS = 8
DIGEST = 32

STRETCH = "tree long, stretch long, size long, log binary, root string"


def digest(parts: Sequence[str]) -> str:
    return sha256("".join(parts).encode()).hexdigest()


def height(leaves: int) -> int:
    """Levels above the leaves until one node is left."""
    levels = 0
    while leaves > 1:
        leaves, levels = -(-leaves // FANOUT), levels + 1
    return levels


def position(level: int, number: int, leaves: int) -> int:
    """Place in the log of node ``number`` of ``level`` (leaves: 0) of a tree with ``leaves`` leaves.

    All nodes before its first leaf come first, then its own subtree, itself last.
    """
    first = number * FANOUT ** level
    below = min(FANOUT ** level, leaves - first)
    before = place = first
    while before:
        before //= FANOUT
        place += before
    for up in range(level + 1):
        place += -(-below // FANOUT ** up)
    return place - 1


def run_of(number: int, nodes: int) -> range:
    """The nodes with the same parent as node ``number`` of a level of ``nodes``, itself included."""
    start = number - number % FANOUT
    return range(start, min(start + FANOUT, nodes))


def build_log(leaves: list[str], levels: int) -> list[str]:
    """All nodes over ``leaves`` up to ``levels``, as they are completed."""
    log: list[str] = []
    open_runs: list[list[str]] = [[] for _ in range(levels + 1)]

    def add(node: str, level: int) -> None:
        log.append(node)
        open_runs[level].append(node)
        if level < levels and len(open_runs[level]) == FANOUT:
            close(level)

    def close(level: int) -> None:
        run, open_runs[level] = open_runs[level], []
        add(digest(run), level + 1)

    for leaf in leaves:
        add(leaf, 0)
    for level in range(levels):
        if open_runs[level]:
            close(level)
    return log


def sibling_paths(log: list[str], leaves: int, levels: int, above: str) -> list[str]:
    """Per leaf, the digests of its siblings, then its parent's, and so on, with ``above`` behind them."""
    paths = [above]
    for level in range(levels - 1, -1, -1):
        nodes = -(-leaves // FANOUT ** level)
        own = [log[position(level, i, leaves)] for i in range(nodes)]
        paths = ["".join(own[j] for j in run_of(i, nodes) if j != i) + paths[i // FANOUT] for i in range(nodes)]
    return paths


def fold(leaf: str, path: str, places: Sequence[tuple[int, int]]) -> str:
    """The root that ``leaf`` and its siblings give; ``places`` holds (number, leaves) in each tree passed."""
    node, used = leaf, 0
    for at, nodes in places:
        while nodes > 1:
            run = run_of(at, nodes)
            siblings = [path[used + k:used + k + 2 * DIGEST] for k in range(0, 2 * DIGEST * (len(run) - 1), 2 * DIGEST)]
            used += 2 * DIGEST * len(siblings)
            siblings.insert(at - run.start, node)
            node, at, nodes = digest(siblings), at // FANOUT, -(-nodes // FANOUT)
    return node


def leaf_digest(columns: Sequence[str]) -> Column:
    """Digest of the values of ``columns``: each as its UTF-8 length, a colon and its text; ``-`` for null."""
    def part(name: str) -> Column:
        text = F.col(name).cast("string")
        return F.coalesce(F.concat(F.octet_length(text).cast("string"), F.lit(":"), text), F.lit("-"))

    return F.sha2(F.concat(*map(part, columns)).cast("binary"), 256)


def numbered(rows: DataFrame, tree: str, order: Sequence[str]) -> DataFrame:
    """``rows`` with ``at``, the row's number within its ``tree`` by ``order``, and ``size``, the tree's rows.

    Rows are dealt by ranges of both, so one large tree is numbered by many
    tasks; only one row per tree and task is shuffled for the offsets.
    """
    part, place = F.shiftrightunsigned("_row", 33), F.col("_row").bitwiseAND(F.lit((1 << 33) - 1))
    dealt = materialised(rows.repartitionByRange(tree, *order).sortWithinPartitions(tree, *order)
                         .withColumn("_row", F.monotonically_increasing_id())).withColumn("_part", part)
    counts = dealt.groupBy(tree, "_part").agg(F.count("*").alias("_n"), F.min(place).alias("_first"))
    whole = Window.partitionBy(tree)
    offsets = counts.select(F.col(tree).alias("_tree"), F.col("_part").alias("_of"), F.sum("_n").over(whole).alias("size"), (
        F.sum("_n").over(whole.orderBy("_part")) - F.col("_n") - F.col("_first")).alias("_shift"))
    joined = dealt.join(offsets, F.col(tree).eqNullSafe(F.col("_tree")) & (F.col("_part") == F.col("_of")))
    return joined.select(*rows.columns, (place + F.col("_shift")).alias("at"), "size")


def _build(leaves: pa.Table, levels: int) -> pa.Table:
    """The log of one stretch of leaves (tree, stretch, at, size, digest)."""
    log = build_log(leaves.sort_by("at").column("digest").to_pylist(), min(levels, height(leaves.column("size")[0].as_py())))
    return pa.table({**{c: leaves.column(c)[:1] for c in ("tree", "stretch", "size")},
                     "log": [bytes.fromhex("".join(log))], "root": [log[-1]]})


@dataclass
class Forest:
    """Trees over numbered leaves: each round's stretches of their logs (STRETCH), and (tree, root).

    A stretch has FANOUT^``levels`` leaves, the last one of a tree fewer.
    """
    levels: int
    rounds: list[DataFrame]
    roots: DataFrame


def build_trees(leaves: DataFrame, levels: int) -> Forest:
    """The trees over ``leaves`` (tree, at, size, digest); a round has up to FANOUT^levels times fewer leaves than the last."""
    ship_library(leaves.sparkSession)
    most, rounds, roots, more = FANOUT ** levels, [], [], True
    while more:
        parts = leaves.select("tree", F.floor(F.col("at") / most).alias("stretch"), "at", "size", "digest")
        stretches = materialised(parts.groupBy("tree", "stretch").applyInArrow(lambda part: _build(part, levels), STRETCH))
        rounds.append(stretches)
        roots.append(stretches.where(F.col("size") <= most).select("tree", "root"))
        leaves = stretches.where(F.col("size") > most).select(
            "tree", F.col("stretch").alias("at"), F.ceil(F.col("size") / most).alias("size"), F.col("root").alias("digest"))
        more = not leaves.isEmpty()
    return Forest(levels, rounds, reduce(DataFrame.unionAll, roots))


def stretch_paths(stretch: dict, levels: int) -> tuple[int, list[str]]:
    """The number of a stretch's first leaf, and the paths of its leaves (STRETCH with ``above``)."""
    first = stretch["stretch"] * FANOUT ** levels
    text = stretch["log"].hex()
    log = [text[i:i + 2 * DIGEST] for i in range(0, len(text), 2 * DIGEST)]
    leaves = min(FANOUT ** levels, stretch["size"] - first)
    return first, sibling_paths(log, leaves, min(levels, height(stretch["size"])), stretch["above"])


def leaf_paths(stretches: DataFrame, levels: int) -> DataFrame:
    """(tree, at, above) for every leaf of the stretches."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(batch.num_rows):
                stretch = batch.slice(i, 1).to_pylist()[0]
                first, paths = stretch_paths(stretch, levels)
                yield pa.RecordBatch.from_pydict({"tree": pa.array([stretch["tree"]] * len(paths), pa.int64()),
                                                  "at": pa.array(range(first, first + len(paths)), pa.int64()), "above": paths})

    return in_arrow(stretches, run, "tree long, at long, above string")


def with_paths_above(forest: Forest, above: DataFrame) -> DataFrame:
    """The first round's stretches with ``above``, the path onwards from their root.

    ``above`` (tree, above) has that of each tree's root.  It is handed down from the last round to the first.
    """
    found = None
    in_parts = F.col("size") > FANOUT ** forest.levels
    for stretches in reversed(forest.rounds):
        ends = stretches.where(~in_parts).join(above, "tree")
        if found is not None:
            inner = leaf_paths(found, forest.levels).withColumnRenamed("at", "stretch")
            ends = ends.unionByName(stretches.where(in_parts).join(inner, ["tree", "stretch"]))
        found = ends
    return found


@dataclass
class Manifest:
    """``leaves`` (id, nth, tree, at, size, digest), the trees of all groups, and the tree over their roots.

    ``nth`` numbers documents with the same id; ``tree`` is the group's place among the sorted groups.
    """
    leaves: DataFrame
    groups: Forest
    top: Forest


def _identified(docs: DataFrame, columns: Sequence[str], id_col: str, group_col: str) -> DataFrame:
    """(id, nth, group, digest) of every document."""
    rows = docs.select(F.col(id_col).cast("long").alias("id"), F.col(group_col).cast("string").alias("group"),
                       leaf_digest(columns).alias("digest"))
    return rows.withColumn("nth", F.row_number().over(Window.partitionBy("id").orderBy("group", "digest")))


def build_manifest(docs: DataFrame, columns: Sequence[str], id_col: str = "doc_id", group_col: str = "source",
                   levels: int = LEVELS) -> Manifest:
    """The manifest of ``docs``: a leaf per row, the digest of ``columns``.

    Leaves are ordered by id within their group, groups by name, nulls first;
    documents with the same id by their digest.  ``levels`` steers how many
    leaves a builder gets, not the result.
    """
    rows = materialised(_identified(docs, columns, id_col, group_col))
    names = numbered(rows.select("group").distinct().withColumn("all", F.lit(0)), "all", ["group"])
    names = materialised(names.select(F.col("group").alias("name"), F.col("at").alias("tree"), F.col("size").alias("trees")))
    placed = rows.join(join_side(names), F.col("group").eqNullSafe(F.col("name"))).select("id", "nth", "tree", "digest")
    leaves = materialised(numbered(materialised(placed), "tree", ["id", "digest"]))
    groups = build_trees(leaves, levels)
    roots = groups.roots.join(names, "tree").select(F.lit(0).cast("long").alias("tree"), F.col("tree").alias("at"),
                                                    F.col("trees").alias("size"), F.col("root").alias("digest"))
    return Manifest(leaves, groups, build_trees(roots, levels))


CHECKED = "doc_id long, leaf string, subroot string, root string, siblings string, folded_root string, verified boolean"


def verify_documents(manifest: Manifest, received: DataFrame, columns: Sequence[str], id_col: str = "doc_id",
                     group_col: str = "source") -> DataFrame:
    """Checks a copy of the documents: CHECKED rows, one for each document of the manifest.

    ``leaf``, ``subroot`` (of its group), ``root`` and ``siblings`` (the proof:
    digests from the leaf's level up, left to right) are the manifest's.
    ``folded_root`` is what the received document gives with these siblings,
    and ``verified`` whether that is the root; null and false for a document
    that wasn't received.  Received documents with the same id are taken in the
    order of group and digest; those that the manifest lacks give no row.
    An empty manifest gives no rows.
    """
    if manifest.top.roots.isEmpty():
        return received.sparkSession.createDataFrame([], CHECKED)
    root = manifest.top.roots.first()["root"]
    top = with_paths_above(manifest.top, manifest.top.roots.select("tree", F.lit("").alias("above")))
    levels = manifest.groups.levels
    trees = materialised(leaf_paths(top, levels)).select(F.col("at").alias("tree"), "above")
    count = trees.count()
    stretches = with_paths_above(manifest.groups, trees).join(manifest.groups.roots.withColumnRenamed("root", "subroot"), "tree")

    def check(leaves: pa.Table, stretch: pa.Table) -> pa.Table:
        stretch = stretch.to_pylist()[0]
        first, paths = stretch_paths(stretch, levels)
        siblings = [paths[at - first] for at in leaves.column("at").to_pylist()]
        folded = [new and fold(new, path, [(at, stretch["size"]), (stretch["tree"], count)])
                  for new, path, at in zip(leaves.column("received").to_pylist(), siblings, leaves.column("at").to_pylist())]
        same = lambda value: pa.array([value] * len(siblings), pa.string())
        return pa.table({"doc_id": leaves.column("id"), "leaf": leaves.column("digest"), "subroot": same(stretch["subroot"]),
                         "root": same(root), "siblings": siblings, "folded_root": pa.array(folded, pa.string()),
                         "verified": [x == root for x in folded]})

    new = _identified(received, columns, id_col, group_col).select(F.col("id").alias("new_id"), F.col("nth").alias("new_nth"),
                                                                   F.col("digest").alias("received"))
    both = manifest.leaves.join(new, F.col("id").eqNullSafe(F.col("new_id")) & (F.col("nth") == F.col("new_nth")), "left")
    leaves = both.select("id", "tree", F.floor(F.col("at") / FANOUT ** levels).alias("stretch"), "at", "digest", "received")
    return leaves.groupBy("tree", "stretch").cogroup(stretches.groupBy("tree", "stretch")).applyInArrow(check, CHECKED)
