"""Order rules on small hand-built inputs, odd values included.

The accounts, positions and signals are made up for the test.
"""

from __future__ import annotations

import datetime as dt
from panelquant.operators import ranking as rk

S = dt.date(2024, 12, 31)


def signals(spark, rows):
    return spark.createDataFrame(
        [(S, t, rsi, close, lo, hi) for t, rsi, close, lo, hi in rows],
        "session date, ticker string, rsi double, close double, bollinger_lower double, bollinger_upper double")


def test_slots_overlap_with_few_rows(spark):
    s = signals(spark, [("A", 10.0, 1.0, 0.9, 1.1), ("B", None, 2.0, 1.9, 2.1), ("C", 90.0, 3.0, 2.9, 3.1)])
    slots = {r["ticker"]: (r["rank"], r["buy_slot"], r["sell_slot"]) for r in rk.rsi_extremes(rk.rank_by_rsi(s)).collect()}
    assert slots == {"A": (1, True, True), "C": (2, True, True), "B": (3, True, True)}
