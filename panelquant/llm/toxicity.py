"""Toxicity by multiple-instance learning: documents are labelled, sentences are scored.

A sentence's score is a logistic function of its words and their beginnings,
which inflected forms share; a document is toxic if any of its sentences is, so its score combines theirs by noisy-or.  Training
pushes the document scores towards the labels, which teaches the model the
sentences that cause them.
"""

from __future__ import annotations

from array import array
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from panelquant.llm.common import in_arrow, read_text_table, text_batches, text_bytes

# Labelled documents the model is trained on, picked by a hash of their id.
SAMPLE_ROWS = 12_000
TOXIC_SCORE = 0.3
# Sentences of this score or more are reported.
SENTENCE_SCORE = 0.5
# Words in fewer training documents are not used.
MIN_DOCUMENTS = 4
# Characters in the word beginnings that are features of their own.
BEGINNINGS = (4, 5)
# Word sums a task keeps.
KEPT_WORDS = 500_000
ROUNDS, STEP, DECAY = 300, 0.1, 1e-4

# Lower case; sentence ends become line feeds, other characters outside ASCII words spaces.
SENTENCE_BYTES = bytes(0x0A if c in b".!?\n" else c + 32 if 0x41 <= c <= 0x5A else
                       c if c >= 0x80 or chr(c).isalnum() else 0x20 for c in range(256))


def word_features(word: bytes) -> list[bytes]:
    """The word itself and its beginnings, marked by a space."""
    return [word, *(word[:n] + b" " for n in BEGINNINGS if len(word) >= n)]


class ToxicityModel(dict):
    """Feature weights and a bias; as a dict, the summed weights of the words met so far."""

    def __init__(self, bias: float, weights: dict[bytes, float]):
        super().__init__()
        self.bias, self.weights = bias, weights

    def __reduce__(self):
        return ToxicityModel, (self.bias, self.weights)

    def __missing__(self, word: bytes) -> float:
        if len(self) >= KEPT_WORDS:
            self.clear()
        total = self[word] = sum(self.weights.get(f, 0.0) for f in word_features(word))
        return total

    def sentence_scores(self, text: bytes) -> np.ndarray:
        """Scores of the stretches between sentence ends, in order."""
        weight = self.__getitem__
        sums = [sum(map(weight, set(x.split()))) for x in text.translate(SENTENCE_BYTES).split(b"\n")]
        return 1 / (1 + np.exp(-self.bias - np.array(sums)))


def noisy_or(scores: np.ndarray) -> float:
    """The chance that at least one sentence is toxic."""
    return float(-np.expm1(np.log1p(-np.minimum(scores, 1 - 1e-12)).sum()))


def train_toxicity(texts: list[bytes], toxic: np.ndarray) -> ToxicityModel:
    """Fit word weights to document labels by gradient ascent on the noisy-or likelihood.

    Without both labels the model is their smoothed share.
    """
    if not len(toxic) or toxic.all() or not toxic.any():
        share = (toxic.sum() + 0.5) / (len(toxic) + 1)
        return ToxicityModel(float(np.log(share / (1 - share))), {})
    codes: dict[bytes, int] = {}
    words, sizes, lengths = array("i"), array("i"), array("i")  # words by sentence, sentences by document
    for text in texts:
        sentences = text.translate(SENTENCE_BYTES).split(b"\n")
        lengths.append(len(sentences))
        for sentence in sentences:
            found = set(sentence.split())
            sizes.append(len(found))
            words.extend([codes.setdefault(w, len(codes)) for w in found])
    names: dict[bytes, int] = {b"": 0}
    features = np.zeros((len(codes), 1 + len(BEGINNINGS)), np.int32)
    for code, w in enumerate(codes):
        for column, name in enumerate(word_features(w)):
            features[code, column] = names.setdefault(name, len(names))
    words, sizes, lengths = (np.frombuffer(x, np.int32) for x in (words, sizes, lengths))
    document = np.repeat(np.arange(len(lengths)), lengths)

    counts = np.zeros((2, len(names)))
    ends = np.cumsum(np.bincount(document, sizes)).astype(np.int64).tolist()
    for label, lo, hi in zip(toxic.tolist(), [0, *ends], ends):
        counts[int(label), np.unique(features[words[lo:hi]])] += 1
    totals = np.array([[(~toxic).sum()], [toxic.sum()]], float)
    # Features whose share among toxic documents stands out from that among clean ones by four deviations.
    pooled = counts.sum(axis=0) / totals.sum()
    gap = np.abs(counts[1] / totals[1] - counts[0] / totals[0])
    telling = gap > 4 * np.sqrt(pooled * (1 - pooled) * (1 / totals).sum()) + 1e-12
    telling &= counts.sum(axis=0) >= MIN_DOCUMENTS
    telling[0] = False
    index = np.where(telling, np.cumsum(telling) - 1, -1)

    sentence = np.repeat(np.arange(len(sizes), dtype=np.int32), sizes)
    used = [(sentence[k >= 0], k[k >= 0]) for k in (index[features[words, c]] for c in range(features.shape[1]))]
    sentence, word = (np.concatenate(x) for x in zip(*used))
    index = [name for name, use in zip(names, telling.tolist()) if use]
    parameters = np.zeros(len(index) + 1)
    parameters[-1] = np.log(toxic.mean() / lengths.mean())
    speed, size = np.zeros_like(parameters), np.zeros_like(parameters)
    for step in range(1, ROUNDS + 1):
        total = parameters[-1] + np.bincount(sentence, parameters[word], len(document))
        score = 1 / (1 + np.exp(-total))
        clean = np.bincount(document, np.log1p(-np.minimum(score, 1 - 1e-12)), len(lengths))
        pull = np.where(toxic, np.exp(clean) / np.maximum(-np.expm1(clean), 1e-12), -1.0)[document] * score
        slope = np.append(np.bincount(word, pull[sentence], len(index)), pull.sum()) / len(lengths)
        slope[:-1] -= DECAY * parameters[:-1]
        speed, size = 0.9 * speed + 0.1 * slope, 0.99 * size + 0.01 * slope * slope
        parameters += STEP * speed / (1 - 0.9 ** step) / (np.sqrt(size / (1 - 0.99 ** step)) + 1e-9)
    return ToxicityModel(float(parameters[-1]), dict(zip(index, parameters[:-1].tolist())))


def fit_toxicity(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                 label_col: str = "toxic", sample_rows: int = SAMPLE_ROWS) -> ToxicityModel:
    """A model trained on up to ``sample_rows`` documents labelled 1 or 0; other labels are ignored."""
    ids = (labels.where(F.col(label_col).isin(0, 1) & F.col(id_col).isNotNull())
           .select(F.col(id_col).alias("id"), (F.col(label_col) == 1).alias("toxic"))
           .orderBy(F.xxhash64("id"), "toxic").limit(sample_rows))
    rows = (docs.select(F.col(id_col).alias("id"), F.col(text_col).cast("string").alias("text"))
            .join(F.broadcast(ids), "id").toArrow().sort_by([("id", "ascending"), ("toxic", "ascending")]))
    texts = [x or b"" for x in rows.column("text").cast(pa.binary()).to_pylist()]
    return train_toxicity(texts, np.array(rows.column("toxic").to_pylist(), bool))


def score_toxicity(docs: DataFrame, model: ToxicityModel, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """(doc_id, score, sentences) per row of ``docs``.

    ``sentences`` holds (start, end, score) of the offending sentences, in code
    points.  A null text is one empty sentence.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def offending(text: bytes, scores: np.ndarray) -> list[dict]:
        found, ends = [], np.cumsum([len(x) + 1 for x in text.translate(SENTENCE_BYTES).split(b"\n")]) - 1
        for i in np.flatnonzero(scores >= SENTENCE_SCORE).tolist():
            lo = int(ends[i - 1]) + 1 if i else 0
            start = len(text[:lo].decode())
            found.append({"start": start, "end": start + len(text[lo:int(ends[i])].decode()), "score": float(scores[i])})
        return found

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        kind = pa.list_(pa.struct([("start", pa.int32()), ("end", pa.int32()), ("score", pa.float64())]))
        for batch in text_batches(batches):
            total, sentences = [], []
            for text in text_bytes(batch):
                scores = shared.value.sentence_scores(text)
                total.append(noisy_or(scores))
                sentences.append(offending(text, scores) if scores.max() >= SENTENCE_SCORE else [])
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(total, pa.float64()), pa.array(sentences, kind)],
                                             ["doc_id", "score", "sentences"])

    rows = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).cast("string").alias("text"))
    return in_arrow(rows, run, "doc_id long, score double, sentences array<struct<start:int,end:int,score:double>>")


def document_toxicity(spark: SparkSession, root: str) -> DataFrame:
    """Toxicity of every document, from a model that never sees the labels of a quarter of them.

    Held out are the documents whose id, as text, has a CRC-32 of 2 modulo 4.
    """
    docs = read_text_table(spark, root, "documents")
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 4 == 2
    model = fit_toxicity(docs, read_text_table(spark, root, "labels").where(~held_out))
    return score_toxicity(docs, model).select(
        "doc_id", held_out.alias("held_out"), "score", (F.col("score") >= TOXIC_SCORE).cast("int").alias("predicted"), "sentences")
