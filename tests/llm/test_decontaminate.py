"""Benchmark matches against a brute-force search over made-up texts."""

from __future__ import annotations

import random
import re

import numpy as np
import pytest

from panelquant.llm import decontaminate
from panelquant.llm.decontaminate import FMIndex, benchmark_matches, document_contamination, remove_benchmark_text

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
lower = lambda t: "".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in t or "")


def plain_matches(text, items):
    words = WORD.findall(lower(text))
    hit, found = set(), set()
    for item, body in items:
        phrase = WORD.findall(lower(body))
        width = min(10, len(phrase))
        for i in range(len(phrase) - width + 1 if phrase else 0):
            for at in range(len(words) - width + 1):
                if words[at:at + width] == phrase[i:i + width]:
                    hit.update(range(at, at + width))
                    found.add(item)
    return len(words), len(hit), sorted(str(x) for x in found if x is not None)


def made_up():
    rng = random.Random(8)
    word = lambda: rng.choice(["a", "B", "cé", "d9", "漢", "e"] if rng.random() < 0.7 else ["x%d" % rng.randrange(99)])
    text = lambda n: "".join(word() + rng.choice([" ", ", ", "\n", "-", "\x7f"]) for _ in range(n))
    items = [(i, text(rng.choice([4, 12, 30]))) for i in range(25)] + [(90, None), (91, " .!"), (None, text(14)), (3, text(12))]
    docs = []
    for i in range(80):
        body = text(rng.choice([0, 5, 60, 300]))
        if i % 3 == 0:
            body += " " + (rng.choice(items)[1] or "").upper() + " " + text(20)
        docs.append((i, body))
    return docs + [(80, None), (81, items[5][1] * 400), (81, items[5][1] * 400), (None, items[1][1])], items


@pytest.mark.parametrize("block_bytes", [decontaminate.PHRASE_BYTES, 600])
def test_matches_brute_force(spark, monkeypatch, block_bytes):
    monkeypatch.setattr(decontaminate, "PHRASE_BYTES", block_bytes)
    docs, items = made_up()
    got = benchmark_matches(spark.createDataFrame([(*d, 1) for d in docs], "doc_id long, text string, items int"),
                            spark.createDataFrame(items, "item_id long, text string")).collect()
    want = {(i, plain_matches(t, items)[0]): plain_matches(t, items) for i, t in docs[:81] + docs[-1:]}
    for row in got:
        if row["doc_id"] != 81:
            assert (row["n_words"], row["n_hit"], row["items"]) == want[row["doc_id"], row["n_words"]]
            assert (row["n_hit"] > 0) == bool(row["spans"])
    assert len(got) == len(docs)


def test_removed_passages_are_gone_and_clean_text_stays(spark):
    docs, items = made_up()
    frame = spark.createDataFrame([(d[0], "k", d[1]) for d in docs], "doc_id long, items string, text string")
    rows = remove_benchmark_text(frame, spark.createDataFrame(items, "item_id long, text string")).collect()
    old = dict(docs)
    left = {i for i, _, _ in rows}
    assert all(plain_matches(t, items)[1] == plain_matches(t, items)[0] > 0 for i, t in docs[:80] if i not in left)
    for i, _, text in rows:
        assert plain_matches((text or "")[:4000], items)[1] == 0
        if i is not None and i < 81 and not plain_matches(old[i], items)[1]:
            assert text == old[i]


def test_index_counts_and_positions():
    rng = np.random.default_rng(3)
    runs = [rng.integers(1, 4, n) for n in rng.integers(1, 60, 40)]
    text = np.concatenate([np.append(r, 0) for r in runs])
    index = FMIndex(text)
    phrases = rng.integers(1, 5, (60, 4))
    got = {int(p): sorted(index.locate(np.arange(a, b)).tolist()) for p, a, b in zip(*index.search(phrases))}
    for i, phrase in enumerate(phrases):
        want = [at for at in range(len(text) - 3) if (text[at:at + 4] == phrase).all()]
        assert got.get(i, []) == want


def test_no_benchmark_and_no_documents(spark, small):
    docs, none = spark.createDataFrame([(1, "a b")], "doc_id long, text string"), "item_id long, text string"
    assert benchmark_matches(docs, spark.createDataFrame([], none)).first()["n_hit"] == 0
    assert benchmark_matches(docs.limit(0), spark.createDataFrame([(1, "a b")], none)).count() == 0
    assert document_contamination(spark, small).where("contaminated").count() > 0
