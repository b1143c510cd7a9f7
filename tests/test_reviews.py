"""Reviews of stored results on small hand-worked inputs."""

from __future__ import annotations

import datetime as dt
import math

import pytest

from panelquant import jobs
from panelquant.functions.cleaning import month_end
from panelquant.plans import reviews
from panelquant.plans import signals as sig
from panelquant.schemas import INPUT_SCHEMAS, SNAPSHOT_SCHEMA, VALUATION_COLUMNS

D = [dt.date(2024, 1, d) for d in (2, 3, 4, 5, 8)]


def sessions(spark, n=5):
    return spark.createDataFrame([(d,) for d in D[:n]], "date date")


def bars(spark, closes):
    """One bar per (ticker, date, close), received that evening."""
    made = [(i, t, d, c, c, c, c, 100, dt.datetime.combine(d, dt.time(22))) for i, (t, d, c) in enumerate(closes)]
    return spark.createDataFrame(made, INPUT_SCHEMAS["daily_bars"])


def test_snapshot_changes(spark):
    row = lambda t, d, **v: tuple({"ticker": t, "date": d, **v}.get(c) for c in SNAPSHOT_SCHEMA.names)
    snaps = spark.createDataFrame([
        row("A", D[0], forward_eps=1.0, peg_ratio=2.0), row("A", D[2], forward_eps=1.0 + 1e-12, trailing_pe=0.0),
        row("A", D[3], forward_eps=1.1, trailing_pe=0.0), row("B", D[0], forward_eps=9.0)], SNAPSHOT_SCHEMA)
    assert sorted(map(tuple, reviews.snapshot_changes(snaps).collect())) == [
        ("A", D[2], "peg_ratio", D[0], 2.0, None), ("A", D[2], "trailing_pe", D[0], None, 0.0),
        ("A", D[3], "forward_eps", D[2], 1.0 + 1e-12, 1.1)]


def test_price_band_alerts(spark):
    places = [("A", D[0], "Below"), ("A", D[1], None), ("A", D[2], "Above"), ("A", D[3], "Above"), ("B", D[0], "Within")]
    positions = spark.createDataFrame([(t, d, 5.0, 1.0, 2.0, p) for t, d, p in places],
                                      "ticker string, date date, price double, band_low double, band_high double, position string")
    follows = spark.createDataFrame([(1, "x"), (1, "x"), (2, "gone"), (3, "y")], "account_id long, name string")
    lists = spark.createDataFrame([("x", "A", 0), ("y", "B", 0)], "name string, ticker string, position int")
    assert [tuple(r) for r in reviews.price_band_alerts(positions, follows, lists).collect()] == [
        (1, "x", "A", D[2], "Above", D[0], "Below", 5.0, 1.0, 2.0)]


def test_forward_returns_follow_splits_and_missing_closes(spark):
    feed = bars(spark, [("A", D[0], 10.0), ("A", D[1], 6.0), ("A", D[2], 7.0), ("B", D[1], 3.0), ("A", D[4], 8.0)])
    split = spark.createDataFrame([("A", D[1], "split", 0.5)] * 2 + [("A", dt.date(2024, 1, 6), "split", 0.1), ("A", D[2], "dividend", None)],
                                  INPUT_SCHEMAS["adjustments"])
    rows = spark.createDataFrame([("A", d) for d in D] + [("B", D[1])], "ticker string, session date")
    got = {(r["ticker"], r["session"]): r["forward_return"]
           for r in reviews.with_forward_returns(rows, feed, sessions(spark), split).collect()}
    assert got == {("A", D[0]): None, ("A", D[1]): pytest.approx(0.2), ("A", D[2]): pytest.approx(1 / 6), ("A", D[3]): None,
                   ("A", D[4]): None, ("B", D[1]): None}


def test_signal_slots_of_a_small_session_overlap(spark):
    signals = spark.createDataFrame([(D[1], f"T{i}", i, float(i * 14)) for i in range(1, 7)],
                                    "session date, ticker string, rank int, rsi double")
    none = spark.createDataFrame([], INPUT_SCHEMAS["adjustments"])
    got = {(r["side"], r["rank"], r["triggered"]) for r in reviews.signal_backtest(signals, bars(spark, []), sessions(spark), none).collect()}
    assert got == {("buy", i, i == 1) for i in range(1, 6)} | {("sell", i, i == 6) for i in range(2, 7)}


def test_factor_evaluation_shares_ranks_of_ties(spark):
    rows = [(D[0], 1.0, 5.0, 0.1), (D[0], 2.0, 5.0, 0.2), (D[0], 2.0 + 1e-12, 5.0, 0.3), (D[0], None, 5.0, 0.4), (D[1], 1.0, 1.0, None)]
    values = spark.createDataFrame(rows, "session date, a double, b double, forward_return double")
    got = {tuple(r)[:2]: tuple(r)[2:] for r in reviews.factor_evaluation(values, ["a", "b"]).collect()}
    # Ranks 1, 2.5, 2.5 against 1, 2, 3.
    assert got == {(D[0], "a"): (3, pytest.approx(1.5 / math.sqrt(1.5 * 2))), (D[0], "b"): (4, None), (D[1], "a"): (0, None), (D[1], "b"): (0, None)}


def test_valuation_gaps(spark):
    lists = spark.createDataFrame([("x", "A", 0), ("x", "B", 1), ("y", "C", 0)], "name string, ticker string, position int")
    full = dict.fromkeys(VALUATION_COLUMNS, 1.0)
    latest = spark.createDataFrame([("A", *full.values()), ("B", *(full | {"trailing_eps": -1.0, "forward_pe": None}).values())],
                                   "ticker string, " + ", ".join(f"{c} double" for c in VALUATION_COLUMNS))
    dates = spark.createDataFrame([("A", D[0]), ("A", D[0]), ("A", D[1])], "ticker string, date date")
    got = {r["ticker"]: tuple(r)[2:] for r in reviews.valuation_gaps(lists, latest, dates, dates).collect()}
    assert got == {"A": (True, 2, 2, [], False), "B": (False, 0, 0, ["forward_pe"], True), "C": (False, 0, 0, VALUATION_COLUMNS, None)}


def test_fetch_plan_covers_every_listed_ticker_once(spark, small):
    got = jobs.fetch_plan(spark, small).collect()
    assert len({(r["kind"], r["source_key"]) for r in got}) == len(got)
    assert {r["source_key"].rsplit("/", 1)[1] for r in got if r["kind"] == "page"} == {
        r[0] for r in jobs.parse_watchlist(spark, small).select("ticker").distinct().collect()}
    assert {r["reason"] for r in got if r["kind"] == "fx"} <= {"refresh", "fallback"}


def test_factor_prices_are_continuous_over_a_split(spark):
    feed = bars(spark, [("A", D[0], 10.0), ("A", D[1], 11.0), ("A", D[2], 5.5), ("A", D[3], 6.0)])
    split = spark.createDataFrame([("A", D[2], "split", 0.5)], INPUT_SCHEMAS["adjustments"])
    grid = sig.adjusted_grid(feed, sessions(spark), split, str(D[1]), str(D[2]))
    assert [tuple(r) for r in grid.where("in_range").select("session", "close").orderBy("session").collect()] == [(D[1], 5.5), (D[2], 5.5)]
    assert sig.adjusted_grid(feed, sessions(spark), split, "2030-01-01").count() == 0


def test_month_labels_of_any_year(spark):
    row = spark.createDataFrame([("10000-02", "0-01", "2024-13", "2000000000-01")], "a string, b string, c string, d string").select(
        *[month_end(c).cast("string").alias(c) for c in "abcd"]).first()
    assert row["a"].lstrip("+") == "10000-02-29" and row["b"] is None and row["c"] is None and row["d"] is None
