"""Multiple-instance toxicity scores: held-out accuracy, located sentences, odd rows."""

from __future__ import annotations

import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from panelquant.llm.common import read_text_table
from panelquant.llm.toxicity import document_toxicity, noisy_or, score_toxicity, train_toxicity


@pytest.fixture(scope="module")
def model():
    """Trained on made-up documents in which one sentence holds an insult."""
    rng = random.Random(1)
    words = [f"word{i}" for i in range(300)]
    texts, toxic = [], []
    for i in range(1500):
        sentences = [" ".join(rng.choice(words) for _ in range(9)) for _ in range(rng.randrange(1, 30))]
        toxic.append(i % 5 == 0)
        if toxic[-1]:
            sentences[rng.randrange(len(sentences))] += rng.choice([" Grumbler", " grumbling", " oaf"])
        texts.append(". ".join(sentences).encode())
    return train_toxicity(texts, np.array(toxic))


def test_sentences_are_located(spark, model):
    rows = [(1, "Été fine word1 here. You grumbled éé!\nword2 word3", "z"), (2, "word4 word5.", "z"), (3, None, "z"), (4, "", "z"),
            (4, "", "z"), (None, "oaf", "z"), (5, "word1 word2. " * 20000, "z")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, score string")
    got = score_toxicity(docs, model).collect()
    assert len(got) == len(rows)
    by_id = {r["doc_id"]: r for r in got}
    first = by_id[1]
    assert first["score"] > 0.5 and [rows[0][1][s["start"]:s["end"]] for s in first["sentences"]] == [" You grumbled éé"]
    assert by_id[None]["score"] > 0.5 and by_id[2]["score"] < 0.3 and by_id[3]["score"] == by_id[4]["score"] < 0.3


def test_noisy_or():
    assert noisy_or(np.array([0.5, 0.5])) == pytest.approx(0.75)
    assert noisy_or(np.array([0.0])) == 0 and noisy_or(np.array([1.0, 0.2])) == pytest.approx(1)


def test_one_label_or_none():
    for labels in ([], [True], [False, False]):
        scores = train_toxicity([b"x"] * len(labels), np.array(labels, bool)).sentence_scores(b"")
        assert 0 < scores[0] < 1


def test_held_out_accuracy(spark, data_dir):
    root = data_dir + "/sf0.1"
    found = document_toxicity(spark, root)
    assert found.count() == read_text_table(spark, root, "documents").count()
    rows = (found.where("held_out").join(read_text_table(spark, root, "labels").where("toxic in (0, 1)"), "doc_id")
            .groupBy("toxic").agg(F.avg("predicted")).collect())
    share = dict(map(tuple, rows))
    assert share[1] > 0.8 and share[0] < 0.02, share
