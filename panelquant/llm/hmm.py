"""Language-model scores from a hidden Markov model over word classes.

Each word that is frequent enough to learn its emissions is a class of its own; all
others fall into classes by their ending, within which a word has its smoothed
share of the corpus counts.
Baum-Welch trains the latent states on the class sequences of all training
documents, with counts summed across partitions.  The scaled forward recursion
then gives the exact likelihood of each text.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from panelquant.llm.common import in_arrow, materialised, read_text_table, text_batches, text_bytes

STATES = 6
ROUNDS = 5
# Classes: one for each word ending, then the end of a text, then one for each frequent word.
ENDINGS = 64
END = ENDINGS
CLASS = np.dtype(np.int32)
SMOOTHING = 0.1
# Each state's emissions start from so many tokens that are spread like the whole corpus.
PRIOR_TOKENS = 100
# Frequent words whose counts every task gets; counts of others are joined.
SHARED_WORDS = 200_000
# A shared word is a class of its own from so many occurrences on; fewer say little about six states.
OWN_CLASS_COUNT = 50
# Words a task remembers, and counts before it hands them on.
KEPT_WORDS = 500_000
# Training looks at stretches of so many tokens, and at so many tokens at once.
STRETCH, TOKENS_AT_ONCE = 256, 500_000
# Class sequences that one training task counts, in bytes, so that few tasks hand on a row for each frequent word.
TRAINED_BYTES = 256 << 20
# Class sequences scored at once.
SCORED_AT_ONCE = 4_000_000


def word_id(word: bytes) -> int:
    """A signed 64-bit id: a hash whose low six bits are replaced by the class of the word's last two bytes."""
    ending = (word[-1] * 31 + (word[-2] if len(word) > 1 else 0)) % ENDINGS
    return (xxhash.xxh3_64_intdigest(word) & ~(ENDINGS - 1) | ending) - (1 << 63)


def _word_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """(word, n) of a task's words, handed on whenever KEPT_WORDS have come together."""
    counts: Counter[bytes] = Counter()

    def part() -> pa.RecordBatch:
        ids = np.array([word_id(w) for w in counts], np.int64)
        return pa.RecordBatch.from_arrays([pa.array(ids), pa.array(list(counts.values()), pa.int64())], ["word", "n"])

    for batch in text_batches(batches):
        for text in text_bytes(batch):
            counts.update(text.lower().split())
        if len(counts) >= KEPT_WORDS:
            yield part()
            counts.clear()
    yield part()


@dataclass
class Vocabulary:
    """Corpus counts that every task needs: of frequent words, of classes, of all tokens."""

    words: np.ndarray
    counts: np.ndarray
    ends: int
    tokens: int
    distinct: int
    class_counts: np.ndarray
    class_words: np.ndarray

    def __post_init__(self):
        self.places = {w: i for i, w in enumerate(self.words.tolist())}
        # Words come by falling count, so the first ``alone`` are classes of their own.
        self.alone = int((self.counts >= OWN_CLASS_COUNT).sum())
        self.total = self.tokens + SMOOTHING * (self.distinct + 1)
        self.class_totals = self.class_counts + SMOOTHING * (self.class_words + 1)


def build_vocabulary(texts: DataFrame) -> tuple[DataFrame, Vocabulary]:
    """Counts (word, n) of all words of ``texts`` (text), and what of them is shared."""
    counts = materialised(in_arrow(texts.select("text"), _word_counts, "word long, n long").groupBy("word").agg(F.sum("n").alias("n")))
    ends = texts.count()
    # Words by size of their count, so that the frequent ones are found without sorting all words in one task.
    # Words of one size are shared all or not at all.
    size = F.floor(F.log2("n") * 64).cast("int")
    sizes = sorted(counts.groupBy(size.alias("size")).count().collect(), reverse=True)
    upto = np.cumsum([row["count"] for row in sizes])
    chosen = [row["size"] for row, n in zip(sizes, upto) if n <= SHARED_WORDS]
    shared = counts.where(size >= chosen[-1] if chosen else F.lit(False)).toArrow().sort_by([("n", "descending"), ("word", "ascending")])
    words, n = (shared.column(c).to_numpy().astype(np.int64) for c in ("word", "n"))
    by_ending = counts.groupBy(F.col("word").bitwiseAND(F.lit(ENDINGS - 1)).alias("c")).agg(F.sum("n"), F.count("*")).collect()
    class_counts, class_words = np.zeros(ENDINGS), np.zeros(ENDINGS)
    for c, total, distinct in by_ending:
        class_counts[c], class_words[c] = total, distinct
    alone = n >= OWN_CLASS_COUNT
    np.subtract.at(class_counts, words[alone] & ENDINGS - 1, n[alone])
    np.subtract.at(class_words, words[alone] & ENDINGS - 1, 1)
    tokens, distinct = ends + sum(r[1] for r in by_ending), (ends > 0) + sum(r[2] for r in by_ending)
    return counts, Vocabulary(words, n, ends, tokens, distinct, class_counts, class_words)


class _Encoder(dict):
    """Word to its place among the shared words, or to -1, -2, ... for the ids in ``rare``; keeps the words met so far."""

    def __init__(self, vocabulary: Vocabulary):
        super().__init__()
        self.places = vocabulary.places
        self.rare: list[int] = []

    def __missing__(self, word: bytes) -> int:
        own = word_id(word)
        code = self.places.get(own, -1)
        if code < 0:
            self.rare.append(own)
            code = -len(self.rare)
        self[word] = code
        return code


def _sequences(shared, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Class sequence, known part of the scores and rare words of each text."""
    v: Vocabulary = shared.value
    log_counts, log_totals = np.log10(v.counts + SMOOTHING), np.log10(v.class_totals)
    places = np.arange(len(v.words))
    classes = np.where(places < v.alone, places + END + 1, v.words & ENDINGS - 1)
    encoder = _Encoder(v)
    for batch in text_batches(batches):
        if len(encoder) > KEPT_WORDS:
            encoder = _Encoder(v)
        rows = []
        for text in text_bytes(batch):
            words = text.lower().split()
            rows.append(np.fromiter(map(encoder.__getitem__, words), np.int64, len(words)))
        rare = np.array(encoder.rare, np.int64)
        found = []
        for codes in rows:
            common = codes >= 0
            ids = rare[-codes[~common] - 1]
            sequence = np.full(len(codes) + 1, END, CLASS)
            sequence[:-1][common] = classes[codes[common]]
            sequence[:-1][~common] = ids & ENDINGS - 1
            logs = log_counts[codes[common]]
            found.append((sequence.tobytes(), int(common.sum()), float(logs.sum()),
                          float(logs[codes[common] >= v.alone].sum() - log_totals[sequence[sequence < ENDINGS]].sum()), ids))
        sequences, known, base, within, ids = zip(*found)
        offsets = np.cumsum([0, *map(len, ids)], dtype=np.int32)
        yield pa.RecordBatch.from_arrays(
            [batch.column("doc_id"), batch.column("training"), pa.array(sequences, pa.binary()), pa.array(known, pa.int64()),
             pa.array(base, pa.float64()), pa.array(within, pa.float64()),
             pa.ListArray.from_arrays(pa.array(offsets), pa.array(np.concatenate(ids)))],
            ["doc_id", "training", "classes", "known", "base", "within", "rare"])


@dataclass
class HiddenMarkovModel:
    start: np.ndarray
    move: np.ndarray
    emit: np.ndarray
    prior: np.ndarray | float = 0.01

    @staticmethod
    def initial(shares: np.ndarray, states: int = STATES) -> HiddenMarkovModel:
        """States that start out as slightly different copies of the class shares."""
        rng = np.random.default_rng(7)
        emit = shares * rng.uniform(0.5, 1.5, (states, len(shares)))
        move = rng.uniform(0.5, 1.5, (states, states)) + 4 * np.eye(states)
        return HiddenMarkovModel(np.full(states, 1 / states), *(x / x.sum(axis=1, keepdims=True) for x in (move, emit)),
                                 PRIOR_TOKENS * shares)

    def log10_likelihoods(self, sequences: list[np.ndarray]) -> np.ndarray:
        """Scaled forward recursion over all sequences in step; none may be empty."""
        lengths = np.fromiter(map(len, sequences), np.int64, len(sequences))
        order = np.argsort(-lengths, kind="stable")
        flat, first = np.concatenate(sequences), (np.cumsum(lengths) - lengths)[order]
        alive = len(order) - np.searchsorted(np.sort(lengths), np.arange(int(lengths.max())), side="right")
        emit, total = np.ascontiguousarray(self.emit.T), np.zeros(len(order))
        state = np.broadcast_to(self.start, (len(order), len(self.start)))
        for step, n in enumerate(alive.tolist()):
            state = (state[:n] @ self.move if step else state[:n]) * emit[flat[first[:n] + step]]
            scale = state.sum(axis=1)
            state /= scale[:, None]
            total[:n] += np.log10(scale)
        found = np.empty_like(total)
        found[order] = total
        return found

    def expected_counts(self, stretches: np.ndarray, lengths: np.ndarray, opening: np.ndarray) -> np.ndarray:
        """Baum-Welch counts of starts, moves and emissions, flattened; stretches are rows sorted by falling length.

        A stretch that doesn't open a text starts in any state.
        """
        k, n, width = len(self.start), *stretches.shape
        emit = np.ascontiguousarray(self.emit.T)
        alive = np.searchsorted(-lengths, -np.arange(width), side="left").tolist()
        forward, scales = np.zeros((width, n, k)), np.ones((width, n))
        state = np.where(opening[:, None], self.start, 1 / k)
        for t, m in enumerate(alive):
            state = (state[:m] @ self.move if t else state) * emit[stretches[:m, t]]
            scales[t, :m] = state.sum(axis=1)
            state /= scales[t, :m, None]
            forward[t, :m] = state
        moves, backward = np.zeros((k, k)), np.ones((n, k))
        for t in range(width - 1, 0, -1):
            m = alive[t]
            ahead = backward[:m] * emit[stretches[:m, t]] / scales[t, :m, None]
            moves += forward[t - 1, :m].T @ ahead
            forward[t, :m] *= backward[:m]
            backward[:m] = ahead @ self.move.T
        forward[0] *= backward
        emissions = np.stack([np.bincount(stretches.T.ravel(), forward[:, :, s].ravel(), self.emit.shape[1]) for s in range(k)])
        return np.concatenate([forward[0][opening].sum(axis=0), (moves * self.move).ravel(), emissions.ravel()])

    def updated(self, counts: np.ndarray) -> HiddenMarkovModel:
        k = len(self.start)
        start, move, emit = counts[:k] + 0.01, counts[k:k + k * k].reshape(k, k) + 0.01, counts[k + k * k:].reshape(k, -1) + self.prior
        return HiddenMarkovModel(start / start.sum(), *(x / x.sum(axis=1, keepdims=True) for x in (move, emit)), self.prior)


def _stretches(sequences: list[bytes]) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """The sequences cut into rows of up to STRETCH classes, by falling length, in blocks of about TOKENS_AT_ONCE."""
    step = STRETCH * CLASS.itemsize
    parts = sorted(((s[i:i + step], i == 0) for s in sequences for i in range(0, len(s), step)), key=lambda p: -len(p[0]))
    at = 0
    while at < len(parts):
        width = len(parts[at][0])
        block = parts[at:at + TOKENS_AT_ONCE * CLASS.itemsize // width]
        rows = np.frombuffer(b"".join(p.ljust(width, b"\0") for p, _ in block), CLASS).reshape(len(block), -1)
        yield rows, np.array([len(p) // CLASS.itemsize for p, _ in block]), np.array([first for _, first in block])
        at += len(block)


def _in_blocks(batches: Iterator[pa.RecordBatch], tokens: int) -> Iterator[pa.Table]:
    """Tables of about ``tokens`` classes; small batches are put together."""
    held, size, limit = [], 0, tokens * CLASS.itemsize
    for batch in text_batches(batches, "classes", limit):
        held.append(batch)
        size += batch.column("classes").nbytes
        if size >= limit:
            yield pa.Table.from_batches(held)
            held, size = [], 0
    if held:
        yield pa.Table.from_batches(held)


def _by_place(counts: np.ndarray, states: int) -> np.ndarray:
    """Flattened counts as rows of a number per state: the starts, each state's moves, each class's emissions."""
    head = states * (1 + states)
    return np.concatenate([counts[:head].reshape(-1, states), counts[head:].reshape(states, -1).T])


def train_hmm(sequences: DataFrame, shares: np.ndarray, states: int = STATES, rounds: int = ROUNDS) -> HiddenMarkovModel:
    """Baum-Welch over all ``sequences`` (classes); each round's counts are summed in Spark.

    Every task hands on a row for each class it meets, so there are only as many
    tasks as keep the cores busy, or more for a large corpus.
    """
    model = HiddenMarkovModel.initial(shares, states)
    columns = [f"state{i}" for i in range(states)]
    size = sequences.agg(F.sum(F.octet_length("classes"))).first()[0] or 0
    tasks = max(sequences.sparkSession.sparkContext.defaultParallelism, -(-size // TRAINED_BYTES))
    together = sequences.select("classes").coalesce(tasks)
    for _ in range(rounds):
        current = sequences.sparkSession.sparkContext.broadcast(model)

        def count(batches: Iterator[pa.RecordBatch], current=current) -> Iterator[pa.RecordBatch]:
            total = 0
            for table in _in_blocks(batches, TOKENS_AT_ONCE):
                for block in _stretches(table.column("classes").to_pylist()):
                    total = total + current.value.expected_counts(*block)
            if not isinstance(total, int):
                table = _by_place(total, states)
                used = np.flatnonzero(table.any(axis=1))
                yield pa.RecordBatch.from_arrays([pa.array(used), *map(pa.array, table[used].T.astype(np.float32))], ["place", *columns])

        found = (in_arrow(together, count, "place long, " + ", ".join(f"{c} float" for c in columns))
                 .groupBy("place").agg(*[F.sum(c) for c in columns]).toArrow())
        if not found.num_rows:
            break
        table = np.zeros((1 + states + len(shares), states))
        table[found.column(0).to_numpy()] = np.column_stack([c.to_numpy() for c in found.columns[1:]])
        model = model.updated(np.concatenate([table[:1 + states].ravel(), table[1 + states:].T.ravel()]))
    return model


def score_texts(docs: DataFrame, training: Column, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """(doc_id, training, n_tokens, n_known, train_tokens, base_score, score) per row of ``docs``.

    Learns from the rows for which ``training`` holds.  ``base_score`` is the
    log10 probability under smoothed word counts, ``score`` under the model.  A
    null text is empty: it has only the token that ends every text.
    """
    rows = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.coalesce(training, F.lit(False)).alias("training"),
                       F.col(text_col).cast("string").alias("text"))
    counts, vocabulary = build_vocabulary(rows.where("training"))
    shared = docs.sparkSession.sparkContext.broadcast(vocabulary)
    sequences = materialised(in_arrow(
        rows, lambda batches: _sequences(shared, batches), "doc_id long, training boolean, classes binary, known long, base double, "
        "within double, rare array<long>").withColumn("row", F.monotonically_increasing_id()))
    shares = np.concatenate([vocabulary.class_totals, [vocabulary.ends], vocabulary.counts[:vocabulary.alone]]) + SMOOTHING
    model = docs.sparkSession.sparkContext.broadcast(train_hmm(sequences.where("training"), shares / shares.sum()))

    def likelihoods(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in _in_blocks(batches, SCORED_AT_ONCE):
            sequences = [np.frombuffer(s, CLASS) for s in table.column("classes").to_pylist()]
            scored = table.drop_columns(["classes"]).append_column("n_tokens", pa.array(list(map(len, sequences)), pa.int64()))
            yield from (scored.append_column("likelihood", pa.array(model.value.log10_likelihoods(sequences)))
                        .combine_chunks().to_batches())

    scored = in_arrow(sequences.drop("rare"), likelihoods, "doc_id long, training boolean, known long, base double, within double, "
                                                          "row long, n_tokens long, likelihood double")
    rare = (sequences.select("row", F.explode("rare").alias("word")).join(counts, "word", "left").groupBy("row")
            .agg(F.count("n").alias("rare_known"), F.sum(F.log10(F.coalesce("n", F.lit(0)) + SMOOTHING)).alias("rare_log")))
    v = vocabulary
    rare_log, end_log = F.coalesce("rare_log", F.lit(0.0)), float(np.log10(v.ends + SMOOTHING))
    return scored.join(rare, "row", "left").select(
        "doc_id", "training", "n_tokens",
        (F.col("known") + F.coalesce("rare_known", F.lit(0)) + int(v.ends > 0)).alias("n_known"),
        F.lit(v.tokens).cast("long").alias("train_tokens"),
        (F.col("base") + rare_log + end_log - F.col("n_tokens") * float(np.log10(v.total))).alias("base_score"),
        (F.col("likelihood") + F.col("within") + rare_log).alias("score"))


def document_scores(spark: SparkSession, root: str) -> DataFrame:
    """Log10 probability of every document, learned from nine tenths of them.

    Held out are the documents whose id, as text, has a CRC-32 of 0 modulo 10.
    """
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 10 == 0
    found = score_texts(read_text_table(spark, root, "documents"), ~held_out)
    return found.select("doc_id", (~F.col("training")).alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score")
