"""Hard negatives against a brute-force search over made-up vectors."""

from __future__ import annotations

import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from panelquant.llm import negatives
from panelquant.llm.negatives import Anchors, DistanceTree, Search, Windows, hard_negatives

SCHEMA = "vec_id long, label int, embedding array<float>, id string, vector int"


def plain_negatives(rows):
    used = {}
    for i, label, vector in rows:
        if i is None or label is None or not vector or any(x is None or not math.isfinite(x) for x in vector):
            continue
        used[i] = (label, [math.floor(256 * float(np.float32(x))) for x in vector])
    score = lambda a, b: sum(x * y for x, y in zip(used[a][1], used[b][1]))
    out = []
    for a in (i for i in used if i % 10 == 0):
        others = sorted((i for i in used if i != a), key=lambda i: (-score(a, i), i))
        for p in [i for i in others if used[i][0] == used[a][0]][:5]:
            top = score(a, p)
            fits = [i for i in others if used[i][0] != used[a][0] and 30 * top <= 100 * score(a, i) <= 90 * top][:10]
            out += [(a, p, k, i, top, score(a, i)) for k, i in enumerate(fits, 1)]
    return sorted(out)


def made_up():
    rng = np.random.default_rng(11)
    centres = rng.normal(size=(9, 6))
    rows = [(i, int(rng.integers(4)), (centres[rng.integers(9)] + rng.normal(size=6) * rng.choice([0, .1, .8])).tolist())
            for i in range(700)]
    odd = [(None, 1, [1.0] * 6), (1000, None, [1.0] * 6), (1001, 2, None), (1010, 2, []), (1020, 2, [1.0, None]),
           (1030, 1, [math.nan] * 6), (1040, 1, [math.inf] + [0.0] * 5), (1050, 1, [0.0] * 6), (1060, 1, [.5, .5])]
    return rows + odd


@pytest.mark.parametrize("leaf, tree, numbers", [(negatives.LEAF, negatives.TREE_ROWS, negatives.ANCHOR_NUMBERS), (16, 128, 100)])
def test_matches_brute_force(spark, monkeypatch, leaf, tree, numbers):
    for name, value in (("LEAF", leaf), ("TREE_ROWS", tree)):
        monkeypatch.setattr(negatives, name, value)
    rows = made_up()
    frame = spark.createDataFrame([(*r, "x", 1) for r in rows + rows[:30]], SCHEMA).repartition(3)
    got = hard_negatives(frame, F.col("vec_id") % 10 == 0, block_numbers=numbers).collect()
    assert sorted(map(tuple, got)) == plain_negatives(rows)


def test_tree_skips_subtrees_and_loses_nothing(monkeypatch):
    monkeypatch.setattr(negatives, "LEAF", 32)
    rng = np.random.default_rng(12)
    vectors = np.floor((rng.normal(size=(40, 8))[rng.integers(40, size=6000)] + rng.normal(size=(6000, 8)) * .05) * 256)
    ids, labels = np.arange(6000), np.zeros(6000, int)
    anchors = Anchors(ids[:50] + 10_000, labels[:50] + 1, vectors[:50])
    top = (vectors[:50] ** 2).sum(axis=1)
    search = Search(anchors, Windows(np.arange(50), np.ceil(top * .5), np.floor(top * .9)), False, 10)
    compared = []
    real = search._compare
    monkeypatch.setattr(search, "_compare", lambda w, v, i, l: (compared.append(len(w) * len(v)), real(w, v, i, l)))
    search.visit(DistanceTree(vectors), ids, labels)
    for k in range(50):
        scores = vectors @ vectors[k]
        want = sorted((-s, i) for i, s in enumerate(scores) if np.ceil(top[k] * .5) <= s <= np.floor(top[k] * .9))[:10]
        assert [(-s, i) for s, i in zip(search.scores[k], search.ids[k]) if np.isfinite(s)] == want
    assert sum(compared) < .5 * 50 * 6000


def test_empty_table_and_no_anchor(spark):
    frame = spark.createDataFrame([(1, 1, [1.0], "x", 1)], SCHEMA)
    assert hard_negatives(frame.limit(0), F.col("vec_id") % 10 == 0).count() == 0
    assert hard_negatives(frame, F.col("vec_id") % 10 == 0).count() == 0
