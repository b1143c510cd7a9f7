"""Benchmark decontamination: every benchmark phrase searched in an FM-index of each shard of the corpus.

A shard is a slice of documents held by one task.  Words that no phrase
contains can't be part of a match, so the index covers the runs of phrase words
that are long enough for a phrase.  Phrases are searched backwards, all at
once, with ranks from a wavelet matrix; their positions come from a sample of
the suffix positions; overlapping matches merge into removal spans.
"""

from __future__ import annotations

import re
from collections.abc import Iterable, Iterator
from itertools import repeat

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from panelquant.llm.common import in_arrow, materialised, read_text_table, text_batches

PHRASE_WORDS = 10
# A word is a run of ASCII letters and digits and of any characters beyond ASCII.
WORD = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")
LOWER_WORDS = bytes(c + 32 if 0x41 <= c <= 0x5A else c if c >= 0x80 or chr(c).isalnum() else 0x20 for c in range(256))
# Every so many text positions the index keeps the position of its row.
SAMPLED_EVERY = 8
# Text indexed at once; a longer document is a shard of its own.
SHARD_BYTES = 16 << 20
# Benchmark text searched in one pass; a larger benchmark takes more passes.
PHRASE_BYTES = 32 << 20


def split_words(text: str) -> list[bytes]:
    return text.encode().translate(LOWER_WORDS).split()


class Phrases:
    """The word windows of benchmark items, grouped by length, as rows of word codes."""

    def __init__(self, items: Iterable[tuple[str | None, str | None]], words: int = PHRASE_WORDS):
        self.codes: dict[bytes, int] = {}
        self.items: list[str | None] = []
        owners: dict[tuple[int, ...], set[int]] = {}
        for item, text in items:
            found = [self.codes.setdefault(w, len(self.codes) + 1) for w in split_words(text or "")]
            width = min(words, len(found))
            for i in range(len(found) - width + 1 if found else 0):
                owners.setdefault(tuple(found[i:i + width]), set()).add(len(self.items))
            self.items.append(item)
        self.by_length = {n: [w for w in owners if len(w) == n] for n in sorted({len(w) for w in owners})}
        self.owners = {n: [sorted(owners[w]) for w in group] for n, group in self.by_length.items()}
        self.by_length = {n: np.array(group, np.int64) for n, group in self.by_length.items()}
        self.shortest = min(self.by_length, default=0)


class WaveletMatrix:
    """Ranks of symbols in a sequence, one bit of the symbol per level."""

    def __init__(self, symbols: np.ndarray, size: int):
        self.shifts = range(max(1, (size - 1).bit_length()) - 1, -1, -1)
        self.ones = []
        for shift in self.shifts:
            bit = symbols >> shift & 1
            self.ones.append(np.concatenate([[0], np.cumsum(bit)]).astype(np.int32))
            symbols = np.concatenate([symbols[bit == 0], symbols[bit == 1]])
        self.zeros = [len(x) - 1 - int(x[-1]) for x in self.ones]
        self.first = np.zeros(size, np.int64)
        self.first = self.rank(np.arange(size), np.zeros(size, np.int64))

    def rank(self, symbol: np.ndarray, at: np.ndarray) -> np.ndarray:
        """How often ``symbol`` occurs before position ``at``."""
        start = self.first[symbol]
        for shift, ones, zeros in zip(self.shifts, self.ones, self.zeros):
            before = ones[at]
            at = np.where(symbol >> shift & 1, zeros + before, at - before)
        return at - start

    def symbol_and_rank(self, at: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        symbol = np.zeros(len(at), np.int64)
        for ones, zeros in zip(self.ones, self.zeros):
            before = ones[at]
            bit = ones[at + 1] - before
            at = np.where(bit, zeros + before, at - before)
            symbol = symbol << 1 | bit
        return symbol, at - self.first[symbol]


class FMIndex:
    """Counts and finds phrases in ``text``: runs of codes from 1, each ended by a 0."""

    def __init__(self, text: np.ndarray):
        order = self._suffix_order(text)
        before = text[order - 1]
        size = int(text.max()) + 1
        self.rows = len(text)
        self.start = np.concatenate([[0], np.cumsum(np.bincount(text, minlength=size))])
        self.tree = WaveletMatrix(before, size)
        # Run starts are sampled too, so a walk never leaves its run.
        sampled = (order % SAMPLED_EVERY == 0) | (before == 0)
        self.sampled = np.concatenate([[0], np.cumsum(sampled)])
        self.positions = order[sampled]

    @staticmethod
    def _suffix_order(text: np.ndarray) -> np.ndarray:
        """Suffixes in order, by doubling the length compared; each 0 is a symbol of its own, smaller than all codes."""
        ends = text == 0
        rank = np.where(ends, np.cumsum(ends) - 1, text + int(ends.sum()))
        step = 1
        while True:
            ahead = np.zeros_like(rank)
            ahead[:-step] = rank[step:]
            key = rank * (int(rank.max()) + 1) + ahead
            order = np.argsort(key, kind="stable")
            in_order = key[order]
            rank = np.empty_like(rank)
            rank[order] = np.concatenate([[0], np.cumsum(in_order[1:] != in_order[:-1])])
            if rank[order[-1]] == len(text) - 1:
                return order
            step *= 2

    def search(self, phrases: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """(phrase, first row, end row) of each phrase that occurs; ``phrases`` has one per row."""
        known = np.flatnonzero((phrases < len(self.start) - 1).all(axis=1))
        lo, hi = np.zeros(len(known), np.int64), np.full(len(known), self.rows)
        for column in range(phrases.shape[1] - 1, -1, -1):
            symbol = phrases[known, column]
            lo = self.start[symbol] + self.tree.rank(symbol, lo)
            hi = self.start[symbol] + self.tree.rank(symbol, hi)
            left = lo < hi
            known, lo, hi = known[left], lo[left], hi[left]
        return known, lo, hi

    def locate(self, rows: np.ndarray) -> np.ndarray:
        """Text positions of ``rows``, each by walking back to a sampled one."""
        found, waiting, steps = np.zeros(len(rows), np.int64), np.arange(len(rows)), 0
        while len(waiting):
            index = self.sampled[rows]
            done = self.sampled[rows + 1] > index
            found[waiting[done]] = self.positions[index[done]] + steps
            waiting, rows = waiting[~done], rows[~done]
            symbol, rank = self.tree.symbol_and_rank(rows)
            rows, steps = self.start[symbol] + rank, steps + 1
        return found


def find_phrases(texts: list[str], phrases: Phrases) -> tuple[list[int], dict[int, tuple[np.ndarray, set[int]]]]:
    """Word counts of ``texts``; for those with a match, which words are hit and the items matched."""
    counts, codes = [], []
    for text in texts:
        words = split_words(text)
        counts.append(len(words))
        codes.append(np.fromiter(map(phrases.codes.get, words, repeat(0)), np.int32, len(words)))
        codes.append(np.zeros(1, np.int32))
    if not phrases.shortest:
        return counts, {}
    codes = np.concatenate([np.zeros(1, np.int32), *codes]).astype(np.int64)
    edges = np.flatnonzero(codes == 0)
    long = np.flatnonzero(np.diff(edges) > phrases.shortest)
    if not len(long):
        return counts, {}
    # Each kept run with the 0 behind it; ``source`` holds where its words come from.
    lengths = edges[long + 1] - edges[long]
    source = np.repeat(edges[long] + 1 - np.cumsum(lengths) + lengths, lengths) + np.arange(lengths.sum())
    index = FMIndex(codes[source])
    starts = np.cumsum([1, *(n + 1 for n in counts)])
    found: dict[int, tuple[np.ndarray, set[int]]] = {}
    for length, group in phrases.by_length.items():
        phrase, lo, hi = index.search(group)
        rows = np.repeat(lo - np.cumsum(hi - lo) + (hi - lo), hi - lo) + np.arange((hi - lo).sum())
        words = source[index.locate(rows)]
        docs = np.searchsorted(starts, words, side="right") - 1
        for doc, at, which in zip(docs.tolist(), (words - starts[docs]).tolist(), np.repeat(phrase, hi - lo).tolist()):
            hit, items = found.setdefault(doc, (np.zeros(counts[doc], bool), set()))
            hit[at:at + length] = True
            items.update(phrases.owners[length][which])
    return counts, found


def _spans(text: str, hit: np.ndarray) -> list[tuple[int, int]]:
    """Code point ranges of the runs of hit words."""
    words = [m.span() for m in WORD.finditer(text)]
    edge = np.flatnonzero(np.diff(hit.astype(np.int8), prepend=0, append=0)).tolist()
    return [(words[a][0], words[b - 1][1]) for a, b in zip(edge[::2], edge[1::2])]


def _phrase_blocks(benchmark: DataFrame, item_col: str, text_col: str, words: int) -> Iterator[Broadcast]:
    """The benchmark's phrases, broadcast in blocks of about PHRASE_BYTES of text."""
    rows = benchmark.select(F.col(item_col).cast("string").alias("item"), F.col(text_col).cast("string").alias("text"))
    total = rows.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    blocks = -(-total // PHRASE_BYTES) or 1
    for i in range(blocks):
        block = rows.where(F.pmod(F.xxhash64("item", "text"), F.lit(blocks)) == i).collect()
        yield benchmark.sparkSession.sparkContext.broadcast(Phrases(map(tuple, block), words))


def benchmark_matches(docs: DataFrame, benchmark: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                      item_col: str = "item_id", item_text_col: str = "text", words: int = PHRASE_WORDS) -> DataFrame:
    """(doc_id, n_words, n_hit, items, spans) per row of ``docs``.

    ``n_hit`` counts the words inside an occurrence of ``words`` consecutive
    words of a benchmark item (of the whole item if it has fewer), ``items``
    are the ids of the items matched and ``spans`` the ranges to remove, in
    code points.  Null texts have no words; an item without an id counts for
    ``n_hit`` only.
    """
    rows = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).cast("string").alias("text"))
    blocks = list(_phrase_blocks(benchmark, item_col, item_text_col, words))
    rows = rows.select("*", F.array().cast("array<int>").alias("hit_words"), F.array().cast("array<string>").alias("items"))
    for block in blocks[:-1]:
        rows = materialised(in_arrow(rows, _search(block, last=False), "doc_id long, text string, hit_words array<int>, "
                                                                       "items array<string>"))
    return in_arrow(rows, _search(blocks[-1], last=True), "doc_id long, n_words long, n_hit long, items array<string>, "
                                                          "spans array<struct<start:int,end:int>>")


def _search(block: Broadcast, last: bool):
    """Adds a block's matches to those of the earlier blocks; the last block's pass gives the result columns."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_batches(batches, limit=SHARD_BYTES):
            texts = [x or "" for x in batch.column("text").to_pylist()]
            counts, found = find_phrases(texts, block.value)
            n_hit, hits, items, spans = [0] * len(texts), [], batch.column("items").to_pylist(), [[] for _ in texts]
            for i, earlier in enumerate(batch.column("hit_words").to_pylist()):
                if i not in found and not earlier:
                    hits.append([])
                    continue
                hit, own = found.get(i, (np.zeros(counts[i], bool), ()))
                hit[earlier] = True
                ids = {block.value.items[k] for k in own} - {None}
                items[i] = sorted(ids.union(items[i]))
                hits.append(np.flatnonzero(hit).tolist())
                if last:
                    n_hit[i], spans[i] = len(hits[i]), [{"start": a, "end": b} for a, b in _spans(texts[i], hit)]
            columns = {"doc_id": batch.column("doc_id")}
            columns |= ({"n_words": pa.array(counts, pa.int64()), "n_hit": pa.array(n_hit, pa.int64())} if last
                        else {"text": batch.column("text"), "hit_words": pa.array(hits, pa.list_(pa.int32()))})
            columns["items"] = pa.array(items, pa.list_(pa.string()))
            if last:
                columns["spans"] = pa.array(spans, pa.list_(pa.struct([("start", pa.int32()), ("end", pa.int32())])))
            yield pa.RecordBatch.from_pydict(columns)

    return run


def remove_benchmark_text(docs: DataFrame, benchmark: DataFrame, text_col: str = "text", item_col: str = "item_id",
                          item_text_col: str = "text", words: int = PHRASE_WORDS) -> DataFrame:
    """``docs`` with every benchmark passage cut out of ``text_col``; all other text and columns stay.

    Documents of which no word is left go.
    """
    def cut(block: Broadcast):
        def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in text_batches(batches, text_col, SHARD_BYTES):
                at = batch.schema.get_field_index(text_col)
                texts = batch.column(at).to_pylist()
                waiting, cut_out = list(range(len(texts))), set()
                while waiting:  # what stands on both sides of a cut may be a passage again
                    _, found = find_phrases([texts[i] or "" for i in waiting], block.value)
                    for k, (hit, _) in found.items():
                        text, kept, end = texts[waiting[k]], [], 0
                        for a, b in _spans(text, hit):
                            kept.append(text[end:a])
                            end = b
                        texts[waiting[k]] = "".join([*kept, text[end:]])
                    waiting = [waiting[k] for k in sorted(found)]
                    cut_out.update(waiting)
                left = pa.array([i not in cut_out or WORD.search(x) is not None for i, x in enumerate(texts)], pa.bool_())
                yield batch.set_column(at, batch.schema.field(at), pa.array(texts, batch.schema.field(at).type)).filter(left)

        return run

    for block in _phrase_blocks(benchmark, item_col, item_text_col, words):
        docs = in_arrow(docs, cut(block), docs.schema)
    return docs


def document_contamination(spark: SparkSession, root: str) -> DataFrame:
    """Words of every document that repeat benchmark passages, and the items they come from."""
    found = benchmark_matches(read_text_table(spark, root, "documents"), read_text_table(spark, root, "benchmark"))
    return found.select(
        "doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"),
        F.sha2(F.array_join("items", ",").cast("binary"), 256).alias("items_sha256"), (F.col("n_hit") > 0).alias("contaminated"),
        "spans")
