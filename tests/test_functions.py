"""Column helpers: decimal parsing, trimming, month ends, rounding and currency choice."""

from __future__ import annotations

import datetime as dt

import numpy as np
from pyspark.sql import functions as F

from panelquant.functions import (
    clean_symbol,
    fx_pair,
    fx_symbol,
    month_end,
    parse_decimal,
    period_label,
    reporting_currency,
    round2,
    url_ticker,
)
from panelquant.sources.watchlists import parse_watchlist


def one(spark, expr, value, type_="string"):
    return spark.createDataFrame([(value,)], f"v {type_}").select(expr(F.col("v")).alias("o")).first()["o"]


def test_parse_decimal(spark):
    cases = {"12": 12.0, " -3.5\t": -3.5, "+0.25": 0.25, "1,234.5": None, "N/A": None, "-": None, "": None,
             "NaN": None, "5d": None, "0x1p3": None, "1_0": None, "inf": None, " 7.5　": 7.5, None: None}
    for text, exp in cases.items():
        assert one(spark, parse_decimal, text) == exp, text


def test_clean_symbol_and_watchlist(spark):
    assert one(spark, clean_symbol, " \tabc.b \n") == "ABC.B"
    wl = spark.createDataFrame([("w1", " aa, BB ,,aa,\tcc ,", dt.datetime(2024, 1, 1)),
                                ("w2", None, dt.datetime(2024, 1, 1))], "name string, tickers string, updated_at timestamp")
    got = [(r["name"], r["ticker"], r["position"]) for r in parse_watchlist(wl).orderBy("position").collect()]
    assert got == [("w1", "AA", 0), ("w1", "BB", 1), ("w1", "CC", 2)]


def test_month_end(spark):
    assert one(spark, month_end, "2024-02") == dt.date(2024, 2, 29)
    assert one(spark, month_end, "2023-12") == dt.date(2023, 12, 31)
    for bad in ["2024-Q3", "2024-13", "2024-00", "24", "0-05", "2024-1-1"]:
        assert one(spark, month_end, bad) is None, bad


def test_round2_matches_numpy(spark):
    rng = np.random.default_rng(3)
    vals = np.concatenate([rng.integers(-100000, 100000, 2000) / 1000.0, [2.675, 0.125, -0.125, 1.005]])
    df = spark.createDataFrame([(float(v),) for v in vals], "v double").select("v", round2("v").alias("r"))
    for r in df.collect():
        assert r["r"] == float(np.round(r["v"] * 100) / 100), r["v"]


def test_reporting_currency(spark):
    df = spark.createDataFrame([("EUR", "USD"), ("", "GBP"), (None, None), ("", "")], "f string, c string")
    got = [r[0] for r in df.select(reporting_currency("f", "c")).collect()]
    assert got == ["EUR", "GBP", "USD", "USD"]


def test_source_keys(spark):
    df = spark.createDataFrame([("EUR", "USD", "https://ratios.example.test/term/forward-pe/abc.b", "+1q")],
                               "b string, q string, u string, p string")
    r = df.select(fx_symbol("b", "q").alias("s"), url_ticker("u").alias("t"), period_label("p").alias("l")).first()
    assert (r["s"], r["t"], r["l"]) == ("EURUSD=X", "ABC.B", "p1q")
    back = df.select(fx_pair(fx_symbol("b", "q")).alias("p"), fx_pair(F.lit("EUR")).alias("bad")).first()
    assert tuple(back["p"]) == ("EUR", "USD") and tuple(back["bad"]) == (None, None)
