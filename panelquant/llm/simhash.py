"""Near-duplicate documents: SimHash fingerprints linked by searches in BK-trees.

Documents with equal fingerprints are one item.  Two fingerprints that differ
in at most four bits agree on at least two of six bit blocks, so every pair of
blocks deals the fingerprints out into small shards, and each linked pair meets
in one of them.  A shard is a BK-tree (children keyed by their distance to the
parent); a search follows only the edges within the radius.  Trees travel with
their shard through the shuffle, as their total size grows with the corpus.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from panelquant.llm.common import (in_arrow, join_side, materialised, read_text_table, shared_block_masks, text_batches,
                                   text_bytes, whole_groups)
from panelquant.llm.components import connected_components, merge_links

SEED = 42
SHINGLE_WORDS = 4
MAX_BITS = 4
# Search states handled at once.
FRONTIER = 1 << 21


def fingerprint(text: bytes, words: int = SHINGLE_WORDS) -> int:
    """The 64-bit SimHash of a UTF-8 text; 0 for a text without words."""
    tokens = text.lower().split()
    if not tokens:
        return 0
    joined = b" ".join(tokens)
    lengths = np.fromiter(map(len, tokens), np.int64, len(tokens))
    ends = np.cumsum(lengths + 1) - 1
    width = min(words, len(tokens))
    spans = list(zip((ends - lengths)[:len(tokens) - width + 1].tolist(), ends[width - 1:].tolist()))
    ones = np.zeros(64, np.int64)
    for i in range(0, len(spans), 1 << 16):
        hashes = b"".join([xxhash.xxh64_digest(joined[lo:hi], SEED) for lo, hi in spans[i:i + (1 << 16)]])
        ones += np.unpackbits(np.frombuffer(hashes, np.uint8)).reshape(-1, 64).sum(axis=0, dtype=np.int64)
    return int.from_bytes(np.packbits(ones * 2 > len(spans)).tobytes(), "big")


def simhash_fingerprints(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                         words: int = SHINGLE_WORDS) -> DataFrame:
    """(doc_id, fingerprint as a signed 64-bit number) per row; a null text counts as empty."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_batches(batches):
            prints = np.array([fingerprint(x, words) for x in text_bytes(batch)], np.uint64).view(np.int64)
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(prints)], ["doc_id", "fingerprint"])

    rows = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).cast("string").alias("text"))
    return in_arrow(rows, run, "doc_id long, fingerprint long")


class BKForest:
    """One BK-tree per group of equal ``shard`` values, stored as arrays.

    Items are the indexes of ``prints``; ``shard`` must be sorted.
    """

    def __init__(self, shard: np.ndarray, prints: np.ndarray):
        self.prints = prints
        first = np.flatnonzero(np.concatenate([[True], shard[1:] != shard[:-1]]))
        self.root = np.repeat(first, np.diff([*first, len(shard)]))
        item = np.flatnonzero(self.root != np.arange(len(shard)))
        at = self.root[item]
        edges, children = [], []
        while len(item):
            # Items at one node with one distance to it: the first becomes the child, the others go on below it.
            edge = at * 65 + np.bitwise_count(prints[item] ^ prints[at])
            keys, where, which = np.unique(edge, return_index=True, return_inverse=True)
            edges.append(keys)
            children.append(item[where])
            below = np.ones(len(item), bool)
            below[where] = False
            item, at = item[below], item[where][which[below]]
        edges, children = (np.concatenate(x) if x else np.zeros(0, np.int64) for x in (edges, children))
        order = np.argsort(edges)
        self.edges, self.children = edges[order], children[order]

    def within(self, queries: np.ndarray, radius: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Blocks of (query item, found item) in one shard at up to ``radius`` bits."""
        stack = [(queries, self.root[queries])]
        while stack:
            query, node = stack.pop()
            if len(query) > FRONTIER:
                half = len(query) // 2
                stack += [(query[:half], node[:half]), (query[half:], node[half:])]
                continue
            distance = np.bitwise_count(self.prints[query] ^ self.prints[node]).astype(np.int64)
            near = distance <= radius
            yield query[near], node[near]
            lo = np.searchsorted(self.edges, node * 65 + np.maximum(distance - radius, 0))
            hi = np.searchsorted(self.edges, node * 65 + np.minimum(distance + radius, 64), side="right")
            count = hi - lo
            total = int(count.sum())
            if total:
                step = np.arange(total) - np.repeat(np.cumsum(count) - count, count)
                stack.append((np.repeat(query, count), self.children[np.repeat(lo, count) + step]))


def fingerprint_links(prints: DataFrame, max_bits: int = MAX_BITS) -> DataFrame:
    """Links (a, b) that connect all distinct ``fingerprint`` values within ``max_bits`` of each other.

    Each shard hands on a star per connected group instead of all its pairs.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in whole_groups(batches, "shard"):
            shard = table.column("shard").to_numpy()
            prints = table.column("fingerprint").to_numpy()
            same = shard[1:] == shard[:-1]
            shared = np.concatenate([[False], same]) | np.concatenate([same, [False]])
            if not shared.any():
                continue
            shard, prints = shard[shared], prints[shared].view(np.uint64)
            label = np.arange(len(shard))
            for query, found in BKForest(shard, prints).within(np.arange(len(shard)), max_bits):
                label = merge_links(label, query, found)
            linked = np.flatnonzero(label != np.arange(len(label)))
            pairs = [pa.array(prints[i].view(np.int64)) for i in (linked, label[linked])]
            yield pa.RecordBatch.from_arrays(pairs, ["a", "b"])

    masks = shared_block_masks(max_bits)
    shards = F.explode(F.array(*[F.xxhash64(F.lit(i), F.col("fingerprint").bitwiseAND(F.lit(m)))
                                 for i, m in enumerate(masks)]))
    dealt = (prints.select("fingerprint").distinct().select(shards.alias("shard"), "fingerprint")
             .repartition("shard").sortWithinPartitions("shard"))
    return in_arrow(dealt, run, "a long, b long")


def near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", words: int = SHINGLE_WORDS,
                    max_bits: int = MAX_BITS) -> DataFrame:
    """(doc_id, fingerprint, component_id) per row of ``docs``.

    ``component_id`` is the smallest id reachable over links of fingerprints
    that differ in ``max_bits`` bits or fewer.  Rows without words share
    fingerprint zero.  Repeated rows stay repeated; a null id never becomes a
    component's id unless all its ids are null.
    """
    rows = materialised(simhash_fingerprints(docs, id_col, text_col, words))
    smallest = rows.groupBy("fingerprint").agg(F.min("doc_id").alias("first_id"))
    groups = connected_components(fingerprint_links(rows, max_bits)).withColumnRenamed("node", "fingerprint")
    joined = smallest.join(groups, "fingerprint", "left")
    linked = joined.where("component is not null")
    component = linked.groupBy("component").agg(F.min("first_id").alias("component_id"))
    ids = (linked.join(component, "component").select("fingerprint", "component_id")
           .unionByName(joined.where("component is null").select("fingerprint", F.col("first_id").alias("component_id"))))
    return rows.join(ids, "fingerprint").select("doc_id", "fingerprint", "component_id")


def drop_near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", words: int = SHINGLE_WORDS,
                         max_bits: int = MAX_BITS) -> DataFrame:
    """The rows of ``docs`` with the smallest id of each near-duplicate group, columns unchanged.

    Rows that repeat an id and its text stay once.  Rows without an id can't
    be told apart and all stay.
    """
    found = materialised(near_duplicates(docs, id_col, text_col, words, max_bits))
    ids = materialised(found.where("doc_id is not null").groupBy(F.col("doc_id").alias("_id"))
                       .agg(F.bool_or(F.col("doc_id") != F.col("component_id")).alias("goes"), (F.count("*") > 1).alias("repeated"))
                       .where("goes or repeated"))
    match = lambda which: docs[id_col].cast("long") == which["_id"]
    listed = join_side(ids)
    once = docs.join(listed, match(listed), "left_anti")
    repeated = ids.where("repeated and not goes")
    if repeated.isEmpty():
        return once
    return once.unionByName(docs.join(repeated, match(repeated), "left_semi").dropDuplicates([id_col, text_col]))


def document_components(spark: SparkSession, root: str) -> DataFrame:
    """Fingerprint (16 hex digits) and near-duplicate component of every document."""
    found = near_duplicates(read_text_table(spark, root, "documents"))
    return found.withColumn("fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")))
