"""License scans against plain searches over made-up texts."""

from __future__ import annotations

import random
import re

import numpy as np

from panelquant.llm.licenses import (COVERED, PHRASES, LicenseMatcher, SuffixAutomaton, document_licenses, read_templates,
                                     scan_licenses, split_words)

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
lower = lambda t: "".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in t or "")


def test_statistics_match_brute_force():
    rng = random.Random(4)
    for _ in range(300):
        texts = [[rng.randrange(3) for _ in range(rng.randrange(14))] for _ in range(rng.randrange(1, 5))]
        automaton = SuffixAutomaton(texts)
        words = [rng.randrange(4) for _ in range(30)]
        within = lambda run: {(t, i + len(run)) for t, text in enumerate(texts) for i in range(len(text) - len(run) + 1)
                              if text[i:i + len(run)] == run}
        for at, (state, length) in enumerate(automaton.statistics(words), 1):
            assert length == max(n for n in range(at + 1) if not n or within(words[at - n:at]))
            if length:
                assert sorted(automaton.ends[state]) == sorted(within(words[at - length:at]))


def plain_phrases(text):
    words = WORD.findall(lower(text))
    places = [(label, i) for label, phrase in PHRASES for i in range(len(words))
              if words[i:i + len(phrase.split())] == phrase.split()]
    return len(words), sorted(places, key=lambda p: (p[1], p[0]))


def test_phrases_match_brute_force(spark):
    rng = random.Random(5)
    pool = "cc by all rights reserved general public license gnu BY CC Reserved é漢 4 x".split()
    docs = [(i, rng.choice([" ", "-", "\n"]).join(rng.choice(pool) for _ in range(rng.choice([0, 3, 50, 400])))) for i in range(150)]
    docs += [(200, None), (201, ""), (202, "all rights reserved " * 30_000), (5, docs[5][1]), (None, "CC\x7fBY\x00by")]
    frame = spark.createDataFrame([(i, t, "x", 1) for i, t in docs], "doc_id long, text string, phrases string, label int")
    got = sorted((str(r.doc_id), r.n_words, sorted(((s.label, s.first_word) for s in r.phrases), key=lambda p: (p[1], p[0])))
                 for r in scan_licenses(frame).collect())
    assert got == sorted((str(i), *plain_phrases(t)) for i, t in docs)


def test_phrases_within_longer_runs_of_licence_texts_count():
    """Words before a phrase that a template also has there don't hide it."""
    texts = [text for _, text in read_templates()] + ["the gnu general public license", "x copyright all rights reserved", "license cc by"]
    matcher = LicenseMatcher([*read_templates(), ("a", texts[-3]), ("b", texts[-2]), ("c", texts[-1])], PHRASES)
    for text in texts:
        words = split_words(text.encode())
        found, _ = matcher.find(np.array([matcher.codes.get(w, 0) for w in words], np.int32))
        assert (len(words), sorted(((s[0], s[1]) for s in found), key=lambda p: (p[1], p[0]))) == plain_phrases(text)


def test_changed_license_texts_are_found_and_other_texts_are_not(spark):
    rng = random.Random(6)
    templates = read_templates()
    filler = "the software of any kind is provided to use and copy without charge under this notice for a purpose".split()
    docs, want = [], {}
    for i, (label, text) in enumerate(templates):
        words = text.split()
        for k in range(0 if len(words) < 40 else 2):  # a changed word here and there
            words[rng.randrange(20, len(words))] = "Example"
        docs.append((i, " ".join(rng.choices(filler, k=40)) + "\n" + " ".join(words) + "\n" + " ".join(rng.choices(filler, k=40))))
        want[i] = label
    docs += [(100 + i, " ".join(rng.choices(filler, k=500))) for i in range(20)]
    docs.append((90, f"{templates[0][1]}\n{' '.join(filler)}\n{templates[0][1]}"))
    found = {r.doc_id: r.licenses for r in scan_licenses(spark.createDataFrame(docs, "doc_id long, text string")).collect()}
    for i, label in want.items():
        spans = [s for s in found[i] if s.label == label]
        assert spans and all(COVERED <= s.covered <= 1 and 38 <= s.first_word for s in spans), (i, label, found[i])
    assert not any(found[100 + i] for i in range(20))
    assert [s.label for s in found[90]] == ["mit", "mit"]


def test_no_templates_no_rows_and_the_whole_table(spark, small):
    docs = spark.createDataFrame([(1, "all rights reserved")], "doc_id long, text string")
    row = scan_licenses(docs, templates=[], phrases=[]).first()
    assert (row.n_words, row.phrases, row.licenses) == (3, [], [])
    assert scan_licenses(docs.limit(0)).count() == 0
    rows = document_licenses(spark, small).collect()
    assert all((r.n_base == 0) == (r.first_word is None) and 0 <= r.score <= 1 for r in rows)
    assert all(set(filter(None, r.base_labels.split(","))) <= set(r.labels.split(",")) for r in rows)
    assert any(r.n_base for r in rows)
