"""The corpus pipeline on the smallest tables and its stages on odd, made-up rows."""

from __future__ import annotations

import pytest
from panelquant.llm.simhash import drop_near_duplicates

LONG = "one line that is long enough to be compared with all others"


def test_one_document_of_each_group_stays(spark):
    text = lambda k: " ".join(f"w{k * 1000 + i}" for i in range(200))
    rows = [(5, text(1)), (3, text(1)), (3, text(1)), (8, text(2)), (None, text(1)), (None, text(3)), (9, None), (10, "")]
    docs = spark.createDataFrame([(*r, 0) for r in rows], "doc_id long, text string, component_id int")
    got = sorted((tuple(r)[:2] for r in drop_near_duplicates(docs).collect()), key=str)
    assert got == sorted([(3, text(1)), (8, text(2)), (None, text(1)), (None, text(3)), (9, None)], key=str)
