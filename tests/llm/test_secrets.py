"""Secret spans on made-up credentials; none of them is real."""

from __future__ import annotations

import random
import re

from panelquant.llm.common import read_text_table
from panelquant.llm.secrets import KINDS, document_secrets, find_spans, scan_secrets

LIVE, MANUAL = "Qz7RtY2pLm9XcV4bN8sK", "Ab3dEf6hIj9lMn2pQr5t"


def plain_base(text):
    assign = r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
    found = [(m.start(), 0, m.end()) for m in re.finditer(assign, text, re.I | re.A) if len(m[2]) >= 8]
    found += [(m.start(), 1, m.end()) for m in re.finditer("AKIA[A-Z0-9]+", text) if len(m[0]) >= 16]
    return sorted(found + [(m.start(), 2, m.end()) for m in re.finditer("[0-9a-f]+", text) if len(m[0]) >= 32])


def test_base_spans_match_plain_patterns():
    rng = random.Random(6)
    parts = ["password", "TOKEN", "api_key", "apikey", "secret", "=", ": ", "'", '"', " ", "é", "AKIA", "ABCD1234", "0a1b2c3d",
             "deadbeef" * 4, "x-y.z", "ſecret", "long value", "AKIAAKIA"]
    for _ in range(5000):
        text = "".join(rng.choice(parts) for _ in range(rng.randrange(1, 14)))
        assert [s[:3] for s in find_spans(text) if s[1] < 3] == plain_base(text), text


def test_owner_frequency_separates_manual_examples_from_live_keys(spark):
    rows = [(i, f"see {MANUAL} in the manual", f"owner{i % 5}") for i in range(40)]
    rows += [(100, f"é {LIVE} used here", "owner1"), (101, f"again {LIVE}", "owner1"), (101, f"again {LIVE}", "owner1"),
             (102, None, None), (103, "", "owner2"), (None, "token=abcdefgh12", None), (104, "password: " + "x" * 100000, "o")]
    docs = spark.createDataFrame([(*r, "clash") for r in rows], "doc_id long, text string, source string, spans string")
    got = [(r["doc_id"], [(KINDS[s["kind"]], s["start"], s["end"]) for s in r["spans"]]) for r in scan_secrets(docs).collect()]
    assert len(got) == len(rows)
    assert sorted((x for x in got if x[1]), key=str) == sorted([
        (100, [("owned", 2, 22)]), (101, [("owned", 6, 26)]), (101, [("owned", 6, 26)]), (None, [("assign", 0, 16)]),
        (104, [("assign", 0, 100010)])], key=str)


def test_every_document_once(spark, small):
    assert document_secrets(spark, small).count() == read_text_table(spark, small, "documents").count()
    none = spark.createDataFrame([], "doc_id long, text string, source string")
    assert scan_secrets(none).count() == 0
