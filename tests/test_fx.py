"""FX lookback: the latest valid close within six days, direct before inverse, USD as itself."""

from __future__ import annotations

import datetime as dt

from panelquant.operators.fx import resolve_fx_rate

D = dt.date


def test_resolve_fx_rate_edges(spark):
    fx = spark.createDataFrame([
        ("EUR", "USD", D(2024, 3, 4), 1.10),            # six days before 3-10: still inside the window
        ("EUR", "USD", D(2024, 3, 8), float("nan")),    # NaN is skipped, the older close counts
        ("GBP", "USD", D(2024, 3, 3), 1.30),            # seven days before 3-10: outside
        ("USD", "JPY", D(2024, 3, 10), 150.0),          # only the inverse pair exists
        ("USD", "CHF", D(2024, 3, 9), 0.0),             # a zero inverse is not usable
        ("USD", "CAD", D(2024, 3, 9), 1.25),
        ("CAD", "USD", D(2024, 3, 9), 0.0),             # a zero direct close is accepted
        ("EUR", "USD", D(2024, 3, 4), 1.10),            # repeated row
    ], "base string, quote string, date date, close double")
    pairs = spark.createDataFrame([
        ("EUR", D(2024, 3, 10)), ("EUR", D(2024, 3, 10)), ("GBP", D(2024, 3, 10)), ("JPY", D(2024, 3, 10)),
        ("CHF", D(2024, 3, 10)), ("CAD", D(2024, 3, 10)), ("USD", D(2024, 3, 10)), ("EUR", D(2024, 3, 3)),
        ("EUR", None),
    ], "currency string, date date")
    got = {(r["currency"], r["date"]): (r["rate"], r["fx_source"]) for r in resolve_fx_rate(pairs, fx).collect()}
    assert got == {
        ("EUR", D(2024, 3, 10)): (1.10, "direct"),
        ("GBP", D(2024, 3, 10)): (1.0, "default"),
        ("JPY", D(2024, 3, 10)): (1.0 / 150.0, "inverse"),
        ("CHF", D(2024, 3, 10)): (1.0, "default"),
        ("CAD", D(2024, 3, 10)): (0.0, "direct"),
        ("USD", D(2024, 3, 10)): (1.0, "same"),
        ("EUR", D(2024, 3, 3)): (1.0, "default"),
        ("EUR", None): (1.0, "default"),
    }
