"""Hidden Markov scores: plain versions of the counts, the recursion and its training."""

from __future__ import annotations

import itertools
import math
import random
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from panelquant.llm import hmm
from panelquant.llm.common import read_text_table
from panelquant.llm.hmm import HiddenMarkovModel, document_scores, score_texts


def test_likelihood_is_the_sum_over_all_state_paths():
    rng = np.random.default_rng(1)
    share = lambda *size: (x := rng.random(size)) / x.sum(axis=-1, keepdims=True)
    model = HiddenMarkovModel(share(3), share(3, 3), share(3, 5))
    sequences = [rng.integers(0, 5, n) for n in (1, 6, 3, 6)]
    for sequence, got in zip(sequences, model.log10_likelihoods(sequences)):
        total = 0
        for path in itertools.product(range(3), repeat=len(sequence)):
            p = model.start[path[0]] * model.emit[path[0], sequence[0]]
            for t in range(1, len(sequence)):
                p *= model.move[path[t - 1], path[t]] * model.emit[path[t], sequence[t]]
            total += p
        assert got == pytest.approx(math.log10(total))


def test_training_raises_the_likelihood():
    rng = np.random.default_rng(2)
    sequences = []
    for _ in range(300):  # made up: two kinds of classes that follow their own kind
        kind, row = rng.integers(2), []
        for _ in range(rng.integers(1, 400)):
            kind = kind ^ (rng.random() < 0.05)
            row.append(kind * 3 + rng.integers(3))
        sequences.append(np.array(row, hmm.CLASS))
    model = HiddenMarkovModel.initial(np.full(256, 1 / 256), 2)
    scores = [model.log10_likelihoods(sequences).sum()]
    for _ in range(8):
        counts = sum(model.expected_counts(*b) for b in hmm._stretches([s.tobytes() for s in sequences]))
        assert counts[:2].sum() == pytest.approx(300)
        assert counts[6:].sum() == pytest.approx(sum(map(len, sequences)))
        model = model.updated(counts)
        scores.append(model.log10_likelihoods(sequences).sum())
    assert all(b > a for a, b in zip(scores, scores[1:]))


@pytest.mark.parametrize("shared_words", [hmm.SHARED_WORDS, 250])
def test_counts_and_base_score_match_plain_version(spark, monkeypatch, shared_words):
    monkeypatch.setattr(hmm, "SHARED_WORDS", shared_words)
    rng = random.Random(3)
    rows = [(i, " ".join(rng.choice("aábcDe") * rng.randrange(1, 4) + str(int(rng.expovariate(0.02))) for _ in range(rng.randrange(60))))
            for i in range(200)]
    rows += [(200, None), (201, ""), (202, "W " * 50000), (203, " \n"), (203, " \n"), (None, "x y")]
    docs = spark.createDataFrame([(*r, 1) for r in rows], "doc_id long, text string, row int")
    got = score_texts(docs, F.col("doc_id") % 3 != 0).collect()
    assert len(got) == len(rows)
    lower = lambda t: ["".join(c.lower() if c.isascii() else c for c in w) for w in (t or "").split()] + [None]
    counts = Counter(w for i, t in rows if i is not None and i % 3 for w in lower(t))
    total = sum(counts.values())
    texts = dict(rows)
    for row in got:
        tokens = lower(texts[row["doc_id"]])
        assert (row["n_tokens"], row["n_known"], row["train_tokens"]) == (len(tokens), sum(t in counts for t in tokens), total)
        base = sum(math.log10((counts[t] + 0.1) / (total + 0.1 * (len(counts) + 1))) for t in tokens)
        assert row["base_score"] == pytest.approx(base) and row["score"] < 0


def test_model_beats_word_counts_on_held_out_texts(spark, data_dir):
    found = document_scores(spark, data_dir + "/sf0.1")
    row = found.where("held_out").agg(F.sum("score"), F.sum("base_score"), F.count("*")).first()
    assert row[2] > 500 and row[0] > 0.99 * row[1], row


def test_every_document_once_and_no_documents(spark, small):
    assert document_scores(spark, small).count() == read_text_table(spark, small, "documents").count()
    docs = spark.createDataFrame([], "doc_id long, text string")
    assert score_texts(docs, F.lit(True)).count() == 0


def test_equally_frequent_words_beyond_the_limit_stay_distributed(spark, monkeypatch):
    monkeypatch.setattr(hmm, "SHARED_WORDS", 100)
    texts = spark.createDataFrame([(" ".join(f"w{i}" for i in range(500)) + " often" * n,) for n in (3, 4)], "text string")
    _, vocabulary = hmm.build_vocabulary(texts)
    assert vocabulary.words.tolist() == [hmm.word_id(b"often")] and vocabulary.distinct == 502
    _, vocabulary = hmm.build_vocabulary(texts.selectExpr("replace(text, ' often') as text"))
    assert len(vocabulary.words) == 0 and vocabulary.distinct == 501


def test_every_frequent_word_is_a_class_of_its_own(spark):
    """However many they are; words seen less often share the class of their ending."""
    often, seldom = " ".join(f"w{i}" for i in range(700)), " ".join(f"v{i}" for i in range(90))
    texts = spark.createDataFrame([(often,)] * 50 + [(seldom,)] * 49, "text string")
    _, vocabulary = hmm.build_vocabulary(texts)
    assert (vocabulary.alone, len(vocabulary.words)) == (700, 790)
    assert vocabulary.class_counts.sum() == 90 * 49 and vocabulary.class_words.sum() == 90


def test_training_has_no_more_tasks_than_cores(spark, monkeypatch):
    """Each task hands on a row for every class it meets."""
    dealt, in_arrow = [], hmm.in_arrow
    monkeypatch.setattr(hmm, "in_arrow", lambda df, *rest: dealt.append(df.rdd.getNumPartitions()) or in_arrow(df, *rest))
    rows = [(bytearray(np.arange(5, dtype=hmm.CLASS).tobytes()),)] * 200
    sequences = spark.createDataFrame(rows, "classes binary").repartition(4 * spark.sparkContext.defaultParallelism)
    model = hmm.train_hmm(sequences, np.full(5, 0.2), rounds=2)
    assert len(dealt) == 2 and max(dealt) <= spark.sparkContext.defaultParallelism
    assert model.emit.sum() == pytest.approx(hmm.STATES)
