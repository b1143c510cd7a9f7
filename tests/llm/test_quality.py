"""Text statistics against a plain version; the decision list on held-out labels."""

from __future__ import annotations

import random
import re
from collections import Counter

import numpy as np
from pyspark.sql import functions as F

from panelquant.llm.common import read_text_table
from panelquant.llm.quality import (FEATURES, document_quality, fit_quality_rules, keep_good_documents,
                                    learn_decision_list, text_statistics)

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def plain_statistics(text):
    text = text or ""
    words = WORD.findall(text)
    windows = [tuple(words[i:i + 3]) for i in range(len(words) - 2)]
    count = Counter(windows)
    covered = {i + k for i, w in enumerate(windows) if count[w] > 1 for k in range(3)}
    lines = [x for x in text.split("\n") if WORD.search(x)]
    return (len(words), sum(map(len, words)), sum(c in "#*$%&|<>" for c in text), len(lines) - len(set(lines)), len(covered))


def test_statistics_match_plain_version(spark):
    rng = random.Random(2)
    texts = ["".join(rng.choice(["a", "b", "é", "#", "漢", " ", "\n", "\t", "\x0b", "\xa0"]) + rng.choice(["", " "])
                     for _ in range(rng.choice([0, 3, 30, 400]))) for _ in range(300)]
    texts += [None, "", " \n ", "a a a a a", "x\n\nx\n \nx\r", "a b c " * 20000, "one two", "😀 😀 😀 😀"]
    docs = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "doc_id long, text string")
    s = F.col("s")
    got = (docs.select("doc_id", text_statistics(F.col("text")).alias("s"))
           .select("doc_id", s.n_words, s.word_chars, s.n_symbols, s.n_dup_lines, s.n_repeat_words).collect())
    for row in got:
        assert tuple(row)[1:] == plain_statistics(texts[row[0]]), texts[row[0]]


def test_covering_finds_both_bad_kinds_and_spares_good_rows():
    rng = np.random.default_rng(0)
    x, y = rng.random(3000), rng.random(3000)
    bad = (x > 0.8) | ((y < 0.2) & (x < 0.3))
    rules = learn_decision_list({"x": x, "y": y}, bad)
    hit = np.zeros(3000, bool)
    for rule in rules:
        hit |= rule.covers({"x": x, "y": y})
    assert (hit & bad).sum() > 0.9 * bad.sum() and (hit & ~bad).sum() < 0.01 * (~bad).sum()


def test_noise_labels_teach_nothing():
    rng = np.random.default_rng(1)
    assert learn_decision_list({"x": rng.random(2000)}, rng.random(2000) < 0.2) == []


def test_verdicts_agree_with_labels_not_learned_from(spark, data_dir):
    root = data_dir + "/sf0.1"
    docs, labels = read_text_table(spark, root, "documents"), read_text_table(spark, root, "labels")
    known = labels.where("quality is not null")
    rules = fit_quality_rules(docs, known.where("doc_id % 2 = 0"))
    assert rules and all(name in FEATURES for r in rules for name, _, _ in r.conditions)
    kept = keep_good_documents(docs, known.where("doc_id % 2 = 0")).select("doc_id", F.lit(True).alias("kept"))
    rows = (known.where("doc_id % 2 = 1").join(docs.where("size(split(text, ' ')) > 60"), "doc_id")
            .join(kept, "doc_id", "left").groupBy("quality").agg(F.avg(F.col("kept").isNotNull().cast("int"))).collect())
    share = dict(map(tuple, rows))
    assert share[1] > 0.98 and share[0] < 0.3, share


def test_query_and_empty_tables(spark, small):
    got = document_quality(spark, small)
    assert got.count() == read_text_table(spark, small, "documents").count()
    docs = spark.createDataFrame([], "doc_id long, text string, extra string")
    labels = spark.createDataFrame([], "doc_id long, quality int, text string")
    assert keep_good_documents(docs, labels).columns == ["doc_id", "text", "extra"]
    assert keep_good_documents(docs, labels).count() == 0
