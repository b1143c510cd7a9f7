"""Forecasts, revisions, band backtests and portfolio risk against plain pandas versions."""

from __future__ import annotations

import datetime as dt
import math

import numpy as np
import pandas as pd
import pytest

from panelquant.plans import bands, forecast, revisions, risk
from panelquant.plans import signals as sig
from panelquant.schemas import INPUT_SCHEMAS
from panelquant.sources.tables import read_table
from tests.conftest import norm, same_rows

DAYS = [d.date() for d in pd.bdate_range("2024-01-01", periods=40)]


@pytest.fixture(scope="module")
def market(spark):
    """Made-up bars of five tickers with gaps, late corrections and a split; sessions and adjustments."""
    rng = np.random.default_rng(3)
    feed = []
    for ticker in "ABCDE":
        price = 20.0
        for at, day in enumerate(DAYS):
            price *= 1 + rng.normal(0, 0.03)
            if ticker == "C" and at == 20:
                price /= 2
            if rng.random() < 0.05:
                continue
            evening = dt.datetime.combine(day, dt.time(21))
            feed.append((len(feed), ticker, day, price, price, price, price, 100, evening))
            if rng.random() < 0.1:
                later = evening + dt.timedelta(days=int(rng.integers(1, 9)))
                feed.append((len(feed), ticker, day, price, price, price, None if rng.random() < 0.2 else price * 1.07, 100, later))
    split = [("C", DAYS[20], "split", 0.5)] * 2 + [("A", DAYS[35], "dividend", 0.98), ("A", DAYS[10], "dividend", None)]
    return (spark.createDataFrame(feed, INPUT_SCHEMAS["daily_bars"]).cache(), spark.createDataFrame([(d,) for d in DAYS], "date date"),
            spark.createDataFrame(split, INPUT_SCHEMAS["adjustments"]))


def closes_at(market, last: int, known_before: dt.date | None = None) -> pd.DataFrame:
    """Closes by session and ticker up to session ``last``, in the units of the session after it or of ``last`` itself."""
    bars, _, adjustments = (df.toPandas() for df in market)
    if known_before is not None:
        bars = bars[bars["received_at"] < pd.Timestamp(known_before)]
    current = bars.sort_values(["received_at", "bar_id"]).groupby(["date", "ticker"]).tail(1)
    table = current.pivot(index="date", columns="ticker", values="close").reindex(DAYS[:last + 1]).astype(float)
    as_of = known_before or DAYS[last]
    for row in adjustments.fillna({"ratio": 1.0}).drop_duplicates().itertuples():
        if row.effective_date <= as_of:
            table.loc[table.index < row.effective_date, row.ticker] *= row.ratio
    return table


def test_portfolio_risk(spark, market):
    portfolio = spark.createDataFrame(
        [(1, "A", 10), (1, "C", -5), (1, "Z", 3), (1, "B", None), (2, "D", 7), (3, "Z", 1), (4, "A", 20), (4, "C", -10)],
        "account_id long, ticker string, qty long")
    got = {r["account_id"]: tuple(r)[1:] for r in risk.portfolio_risk(portfolio, *market, str(DAYS[30]), length=20, worst=3).collect()}
    closes = closes_at(market, 30)
    returns = (closes / closes.shift(1) - 1).iloc[-20:].fillna(0.0)
    price = closes.ffill().iloc[-1]
    for account, held, skipped in ((1, {"A": 10, "C": -5}, 2), (2, {"D": 7}, 0), (4, {"A": 20, "C": -10}, 0)):
        losses = sorted((-sum(q * price[t] * returns[t] for t, q in held.items())).tolist(), reverse=True)[:3]
        assert got.pop(account) == (len(held), skipped, pytest.approx(sum(q * price[t] for t, q in held.items())),
                                    pytest.approx(losses[2]), pytest.approx(sum(losses) / 3))
    assert not got


def test_no_risk_before_the_first_session(spark, market):
    portfolio = spark.createDataFrame([(1, "A", 10)], "account_id long, ticker string, qty long")
    assert risk.portfolio_risk(portfolio, *market, "1999-01-01").count() == 0


def plain_correlation(a, b, common):
    both = ~np.isnan(a) & ~np.isnan(b)
    if both.sum() < common or any(len(set(np.round(v[both], 9))) < 2 for v in (a, b)):
        return math.nan
    return np.corrcoef(a[both], b[both])[0, 1]


@pytest.mark.parametrize("at_once", [4, 1000])
def test_most_alike_in_blocks_of_any_size(spark, at_once):
    rng = np.random.default_rng(5)
    shared = rng.normal(0, 0.02, (3, 60))
    rows = {f"T{i:02}": shared[i % 3] + rng.normal(0, 0.01, 60) for i in range(20)}
    rows["FLAT"], rows["ONCE"] = np.full(60, 0.01), np.r_[0.5, np.zeros(59)]
    rows["COPY"] = rows["T03"].copy()
    for i, v in enumerate(rows.values()):
        v[rng.random(60) < (0.9 if i == 4 else 0.1)] = math.nan
    vectors = spark.createDataFrame([(t, [None if math.isnan(x) else float(x) for x in v]) for t, v in rows.items()],
                                    "ticker string, returns array<double>")
    got = sorted(map(tuple, risk.most_alike(vectors, peers=4, common=30, at_once=at_once).collect()))
    want = []
    for t, v in rows.items():
        alike = [(-round(r, 9), o) for o, w in rows.items() if o != t and not math.isnan(r := plain_correlation(v, w, 30))]
        want += [(t, place, o) for place, (_, o) in enumerate(sorted(alike)[:4], 1)]
    assert got == sorted(want)
    assert not {"FLAT", "T04"} & {t for t, _, _ in got}


def test_premium_over_the_median_of_the_peers(spark, market):
    pe = dict(zip("ABCD", (10.0, 20.0, None, 40.0)))
    quotes = spark.createDataFrame([(t, DAYS[39], v) for t, v in pe.items()] + [("E", DAYS[38], 7.0)],
                                   "ticker string, date date, forward_pe double")
    rows = risk.peer_valuation(quotes, *market, str(DAYS[39]), peers=3, common=10).collect()
    assert {r["ticker"] for r in rows} == set("ABCDE")
    for r in rows:
        assert len(r["peers"]) == 3 and r["ticker"] not in r["peers"]
        median = float(np.median([pe[p] for p in r["peers"] if pe.get(p)]))
        own = pe.get(r["ticker"])
        assert (r["forward_pe"], r["peer_forward_pe"], r["premium"]) == (own, median, own and pytest.approx(own / median - 1))
    assert risk.peer_valuation(quotes, *market, str(DAYS[39])).count() == 0  # 40 sessions are too few for a likeness


def test_return_forecast(spark):
    rng = np.random.default_rng(8)
    rows = [(d, f"T{i}", float(rng.integers(0, 4)), None if rng.random() < 0.2 else float(rng.normal()),
             None if rng.random() < 0.1 else float(rng.normal(0, 0.02))) for d in DAYS[:12] for i in range(8)]
    frame = pd.DataFrame(rows, columns=["session", "ticker", "a", "b", "gain"]).astype({"b": float, "gain": float})
    values = spark.createDataFrame(rows, "session date, ticker string, a double, b double, forward_return double")
    got = {(r["session"], r["ticker"]): (r["forecast"], r["n_train"])
           for r in forecast.return_forecast(values, spark.createDataFrame([(d,) for d in DAYS], "date date"), ["a", "b"], length=5).collect()}
    by = frame.groupby("session")
    x = np.column_stack([np.ones(len(frame)), *[(by[f].rank() / (by[f].transform("count") + 1) - 0.5).fillna(0.0) for f in "ab"]])
    for at, day in enumerate(DAYS[:12]):
        train = frame["session"].isin(DAYS[max(at - 5, 0):at]) & frame["gain"].notna()
        # The penalty as extra rows of a plain least squares problem.
        design, target = np.vstack([x[train], [[0, 1, 0], [0, 0, 1]]]), np.r_[frame["gain"][train], 0, 0]
        model = np.linalg.lstsq(design, target, rcond=None)[0]
        for i in np.flatnonzero(frame["session"] == day):
            want = pytest.approx(x[i] @ model, abs=1e-10) if train.any() else None
            assert got.pop((day, frame["ticker"][i])) == (want, train.sum())
    assert not got


def plain_rsi(closes):
    change = np.diff(closes[-14:])
    up, down = np.nansum(np.maximum(change, 0)), np.nansum(np.maximum(-change, 0))
    return 100 * up / (up + down) if up + down > 0 else math.nan


def test_signal_revisions(spark, market):
    got = {(r["session"], r["ticker"]): r for r in revisions.signal_revisions(*market, slots=2, rsi_below=45.0, rsi_above=55.0).collect()}
    lives = market[0].groupBy("ticker").agg({"date": "min"}).toPandas().set_index("ticker")["min(date)"]
    ends = market[0].groupBy("ticker").agg({"date": "max"}).toPandas().set_index("ticker")["max(date)"]
    n_sides = 0
    for at in range(len(DAYS) - 1):
        label, known = DAYS[at + 1], {}
        tickers = [t for t in "ABCDE" if lives[t] <= DAYS[at] <= ends[t]]
        for version in ("reported", "final"):
            if version == "reported":
                closes = closes_at(market, at, known_before=label)
            else:
                closes = closes_at(market, at + 1).iloc[:-1]
            closes = closes.reindex(columns=list("ABCDE"))
            rsi = {t: plain_rsi(closes[t].to_numpy()) for t in tickers}
            order = sorted(tickers, key=lambda t: (math.isnan(rsi[t]), round(rsi[t], 2), t))
            side = lambda t, r: "buy" if r <= 2 and rsi[t] < 45 else "sell" if r > len(order) - 2 and rsi[t] > 55 else None
            known[version] = {t: (rsi[t], closes[t].iloc[-1], r, side(t, r)) for r, t in enumerate(order, 1)}
        for t in tickers:
            old, new = known["reported"][t], known["final"][t]
            if old[3] != new[3] or not np.allclose(old[:2], new[:2], rtol=0, atol=1e-6, equal_nan=True):
                row = got.pop((label, t))
                n_sides += old[3] != new[3]
                number = lambda v: None if math.isnan(v) else pytest.approx(v)
                assert tuple(row)[2:] == (number(old[0]), number(new[0]), number(old[1]), number(new[1]), old[2], new[2], old[3], new[3])
    assert not got and n_sides > 0


def test_band_backtest_knows_no_later_scrape(spark, market):
    quarters = [dt.date(2023, m, 28) for m in (2, 5, 8, 11)]
    run = lambda at, time: int(DAYS[at].strftime("%Y%m%d")) * 10000 + time
    log = [("C", q, float(10 + i), run(2, 900)) for i, q in enumerate(quarters)] + [("C", quarters[0], 50.0, run(10, 2359))]
    pages = [("C", quarters[3], 99.0, run(10, 2359), dt.datetime(2024, 2, 1), 1, 0), ("C", quarters[3], 1.0, run(30, 0), dt.datetime(2024, 3, 1), 2, 0)]
    quotes = spark.createDataFrame([("C", DAYS[i], e) for i, e in ((1, 2.0), (2, 2.0), (9, 1.5), (10, 2.0), (30, None), (31, 1.0))],
                                   "ticker string, date date, forward_eps double")
    got = bands.band_backtest(quotes, spark.createDataFrame(log, INPUT_SCHEMAS["forward_pe_log"]), spark.createDataFrame(
        pages, "ticker string, date date, forward_pe double, batch_id long, fetched_at timestamp, page_id long, position int"), *market, horizon=15)
    raw, later = closes_at(market, 39), {}
    for at, values in ((2, [10, 11, 12, 13]), (9, [10, 11, 12, 13]), (10, [50, 11, 12, 99]), (31, [50, 11, 12, 1])):
        later[DAYS[at]] = np.percentile(values, [25, 75]), raw["C"].iloc[at + 15] / raw["C"].iloc[at] - 1 if at + 15 < 40 else math.nan
    eps = {DAYS[2]: 2.0, DAYS[9]: 1.5, DAYS[10]: 2.0, DAYS[31]: 1.0}
    rows = {r["date"]: r for r in got.collect()}
    assert set(rows) == set(later)
    for day, ((low, high), gain) in later.items():
        r = rows[day]
        assert (r["band_low"], r["band_high"]) == (pytest.approx(low * eps[day]), pytest.approx(high * eps[day]))
        assert r["forward_return"] == (None if math.isnan(gain) else pytest.approx(gain))
        if r["price"] is not None:
            assert r["position"] == ("Below" if r["price"] < r["band_low"] else "Above" if r["price"] > r["band_high"] else "Within")


def test_final_side_of_revisions_is_the_signal_report(spark, odd):
    bars, sessions, adjustments = (read_table(spark, odd, t) for t in ("daily_bars", "sessions", "adjustments"))
    rng = sig.resolve_range(sessions, None, None)
    report = sig.signal_values(bars, sessions, adjustments, rng).select("session", "ticker", "rsi", "close")
    mine = revisions.report_versions(bars, sessions, adjustments).select("session", "ticker", "rsi", "close")
    rows = lambda df: [tuple(norm(x) for x in r) for r in df.collect()]
    ok, why = same_rows(rows(mine), rows(report))
    assert ok, why


def test_tickers_are_compared_one_pair_of_blocks_at_a_time(spark, monkeypatch):
    """A block of tickers is megabytes, so a batch of many pairs would fill a Python worker."""
    setting, at_once = "spark.sql.execution.arrow.maxRecordsPerBatch", []
    rows = [(f"T{i:02d}", [float((i * k) % 7) for k in range(1, 9)]) for i in range(20)]
    vectors = spark.createDataFrame(rows, "ticker string, returns array<double>")
    before, checkpoint = spark.conf.get(setting), type(vectors).checkpoint
    monkeypatch.setattr(type(vectors), "checkpoint", lambda df, *a: at_once.append(spark.conf.get(setting)) or checkpoint(df, *a))
    found = risk.most_alike(vectors, peers=3, common=4, at_once=5)
    assert at_once[-1] == "1" and spark.conf.get(setting) == before
    whole = risk.most_alike(vectors, peers=3, common=4)
    assert sorted(found.collect()) == sorted(whole.collect()) and found.count()
