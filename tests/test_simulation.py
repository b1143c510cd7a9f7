"""The order simulation against a plain account-by-account version, on a made-up market."""

from __future__ import annotations

import datetime as dt
import math
import random

import numpy as np
import pytest

from panelquant import jobs
from panelquant.plans.simulation import Market, build_market, session_prices, simulate
from panelquant.schemas import INPUT_SCHEMAS


def plain(cash, market):
    held, out = {}, []
    for at in range(len(market.sessions)):
        for t, ratio in market.splits[at]:
            if t in held:
                n, c = held[t]
                held[t] = (n / ratio, c * ratio)
        before, fills = cash, 0
        for t, close, limit in market.sells[at]:
            if t in held and (close - held[t][1]) / held[t][1] >= 0.05:
                cash, fills = cash + held.pop(t)[0] * limit, fills + 1
        for t, close, limit in market.buys[at]:
            n = math.trunc(before / 10 / close)
            if n > 0:
                old, c = held.get(t, (0, 0))
                held[t], cash, fills = (old + n, (old * c + n * limit) / (old + n)), cash - n * limit, fills + 1
        cash = round(cash, 2)
        out.append((fills, cash, cash + sum(n * market.prices[at, t] for t, (n, _) in held.items())))
    return out


def test_matches_plain_version():
    rng = random.Random(4)
    orders = lambda: [[(t, rng.uniform(5, 50), rng.uniform(5, 50)) for t in range(4) if rng.random() < 0.3] for _ in range(60)]
    market = Market(list(range(60)), orders(), orders(), [[(1, 0.5)] if i % 20 == 9 else [] for i in range(60)],
                    np.random.default_rng(1).uniform(5, 50, (60, 4)))
    cash = np.array([0.0, -5.0, 99.5, 10_000.0, 1e6])
    fills, money, equity = simulate(cash, market)
    for i, start in enumerate(cash.tolist()):
        want = plain(start, market)
        assert fills[:, i].tolist() == [w[0] for w in want]
        assert money[:, i].tolist() == pytest.approx([w[1] for w in want], abs=0.011)
        assert equity[:, i].tolist() == pytest.approx([w[2] for w in want], abs=0.02)


def test_market_of_one_oversold_ticker(spark):
    """A buy at the lower band fills on the second day; a split on the fourth keeps the price's meaning."""
    days = [dt.date(2024, 1, d) for d in (2, 3, 4, 5)]
    rows = [(i, "A", d, 10.0, 10.0, low, close, 5, dt.datetime.combine(d, dt.time(22)))
            for i, (d, low, close) in enumerate([(days[0], 9.0, 9.5), (days[1], 7.0, 8.0), (days[2], 8.0, None), (days[3], 4.0, 4.5)])]
    signals = spark.createDataFrame([(d, "A", 10.0, 9.5, (8.5, 9.0, 12.0)) for d in days],
                                    "session date, ticker string, rsi double, close double, bollinger struct<lower:double,middle:double,upper:double>")
    split = spark.createDataFrame([("A", days[3], "split", 0.5)], INPUT_SCHEMAS["adjustments"])
    market = build_market(signals, spark.createDataFrame(rows, INPUT_SCHEMAS["daily_bars"]), split)
    assert market.buys == [[], [(0, 9.5, 8.5)], [(0, 9.5, 8.5)], [(0, 9.5, 8.5)]] and market.sells == [[]] * 4
    assert market.prices[:, 0].tolist() == [9.5, 8.0, 8.0, 4.5] and market.splits[3] == [(0, 0.5)]


def test_prices_leave_the_executors_as_one_row_per_ticker(spark):
    days = np.arange("2024-01-02", "2024-01-06", dtype="datetime64[D]")
    closes = spark.createDataFrame([("A", dt.date(2024, 1, 3), 8.0), ("A", dt.date(2024, 1, 5), 5.0), ("B", dt.date(2024, 1, 1), 3.0)],
                                   "ticker string, date date, close double")
    got = session_prices(closes, days, {"A": (days[2:3], np.array([0.5]))}).collect()
    assert {r.ticker: np.frombuffer(r.prices).tolist() for r in got} == {"A": [0.0, 8.0, 4.0, 5.0], "B": [3.0] * 4}


def test_one_row_per_usable_account_and_session(spark, small):
    got = jobs.strategy_backtest(spark, small)
    assert got.select("account_id", "session").distinct().count() == got.count() > 0
    assert got.where("cash is null or equity is null").count() == 0
