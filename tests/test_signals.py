"""The daily signal report against a session-by-session pandas version."""

from __future__ import annotations

import math
import re
from fractions import Fraction

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from panelquant import jobs
from panelquant.operators import indicators as ind
from panelquant.operators.factors import custom_factor
from tests import bruteforce as bf


@pytest.mark.parametrize("folder,as_of", [("small", "2024-12-30"), ("small", "2023-06-14"), ("odd", "2024-12-30")])
def test_daily_signals_match_bruteforce(spark, request, folder, as_of):
    root = request.getfixturevalue(folder)
    got = {r["ticker"]: r for r in jobs.daily_signals(spark, root, as_of).collect()}
    exp = bf.daily_report(root, as_of)
    assert set(got) == set(exp["ticker"])
    for e in exp.to_dict("records"):
        g = got[e["ticker"]]
        assert g["session"] == e["session"]
        for col in ["dollar_volume_bn", "daily_return_pct", "rsi", "macd_signal", "macd_seeded_signal", "close"]:
            assert bf.rounds_to(g[col], e[col]), (e["ticker"], col, g[col], e[col])
        for col in ["lower", "middle", "upper"]:
            assert bf.rounds_to(g["bollinger"][col], e[col]), (e["ticker"], col)
    # Rank: rounded RSI ascending, NULL last, then ticker.
    order = sorted(got.values(), key=lambda r: (r["rsi"] is None, r["rsi"] if r["rsi"] is not None else 0, r["ticker"]))
    assert [r["ticker"] for r in order] == [r["ticker"] for r in sorted(got.values(), key=lambda r: r["rank"])]
    assert sorted(r["rank"] for r in got.values()) == list(range(1, len(got) + 1))
    # Shorts: the two highest unrounded z-scores, ties by ticker.
    zs = sorted([(-round(e["z"], 9), e["ticker"]) for e in exp.to_dict("records") if not pd.isna(e["z"])])
    top = {t for _, t in zs[:2]}
    assert {t for t, r in got.items() if r["shorts"]} == top


def test_signal_history_rows_equal_daily_report(spark, small):
    hist = jobs.signal_history(spark, small, "2024-06-03", "2024-06-05").collect()
    for label, as_of in [("2024-06-03", "2024-05-31"), ("2024-06-05", "2024-06-04")]:
        day = sorted((tuple(r) for r in hist if str(r["session"]) == label), key=lambda r: r[1])
        one = sorted((tuple(r) for r in jobs.daily_signals(spark, small, as_of).collect()), key=lambda r: r[1])
        assert day == one


def test_macd_signal_weights_match_recursion():
    rng = np.random.default_rng(7)
    x = list(100 + rng.normal(size=60).cumsum())
    w = ind.macd_signal_weights()
    assert len(w) == 34
    dot = sum(wt * x[-1 - age] for age, wt in enumerate(w))
    assert math.isclose(dot, bf.macd_signal_at(x), rel_tol=1e-10, abs_tol=1e-10)
    assert math.isclose(sum(w), 0.0, abs_tol=1e-12)  # constant closes give 0


@pytest.mark.parametrize("lead_gap", [0, 5, 60])
def test_seeded_macd_matches_recursion(lead_gap):
    rng = np.random.default_rng(lead_gap)
    x = list(50 + rng.normal(size=200).cumsum())
    x[:lead_gap] = [float("nan")] * lead_gap
    windows = np.array([([float("nan")] * 119 + x)[i:i + 120] for i in range(len(x))])
    got = ind.seeded_macd_numpy(windows)
    for i in range(len(x)):
        e = bf.seeded_macd_at(x[: i + 1])
        if e is None:
            assert np.isnan(got[i]).all()
        else:
            assert np.allclose(got[i], e, rtol=1e-10, atol=1e-10)


def test_seeded_macd_gap_inside_window_is_null():
    x = list(np.linspace(10, 20, 150))
    x[140] = float("nan")
    windows = np.array([([float("nan")] * 119 + x)[i:i + 120] for i in range(len(x))])
    got = ind.seeded_macd_numpy(windows)
    assert np.isnan(got[140:]).all()
    assert not np.isnan(got[139]).any()


def test_mean_reversion_merges_the_two_runs_of_a_window_once(spark, capsys):
    grid = spark.range(10).selectExpr("'A' ticker", "int(id) idx", "double(id) r")
    ind.with_mean_reversion(grid, "r", "z").explain()
    # Count, mean and squared deviation each ask once whether the window began in an earlier block.
    assert len(re.findall(r"_block < _block", re.sub(r"#\d+L?", "", capsys.readouterr().out))) == 3


def test_custom_factor_leaves_other_columns_as_they_are(spark):
    big, at = 2 ** 60 + 1, "timestamp '2024-03-01 10:00:00Z'"
    grid = spark.sql(f"""select 'A' ticker, idx, if(idx = 2, null, {big}L + idx) id, {at} at, array(idx) a, if(idx = 1, double('nan'), idx) x
                         from values (3), (1), (0), (2) t(idx)""")
    zone = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        out = custom_factor(grid, lambda w: np.nansum(w, axis=1), ["x"], 2, ["total"])
        got = sorted(map(tuple, out.select("idx", "id", F.col("at").eqNullSafe(F.expr(at)), "a", "x", "total").collect()))
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)
    assert got == [(0, big, True, [0], 0.0, 0.0), (1, big + 1, True, [1], None, 0.0), (2, None, True, [2], 2.0, 2.0),
                   (3, big + 3, True, [3], 3.0, 5.0)]


def test_report_lives_looks_back_only_when_needed(spark):
    import datetime as dt

    from panelquant.operators.calendar import session_index
    from panelquant.plans.signals import report_lives, resolve_range

    days = [dt.date(2020, 1, 1) + dt.timedelta(days=i) for i in range(300)]
    sessions = spark.createDataFrame([(d,) for d in days], "date date")
    rows = []
    # X trades at sessions 0 and 200 only: alive at 150 through its older bar.
    # Y first trades at 160: not alive at 150.  Z trades at 100 and 180.
    for t, idxs in {"X": [0, 200], "Y": [160, 200], "Z": [100, 180]}.items():
        for i in idxs:
            rows.append((len(rows), t, days[i], 1.0, 1.0, 1.0, 1.0, 10, dt.datetime(2021, 1, 1)))
    bars = spark.createDataFrame(rows, "bar_id long, ticker string, date date, open double, high double, low double, "
                                       "close double, volume long, received_at timestamp")
    rng = resolve_range(sessions, str(days[151]), str(days[151]))
    lives = {r["ticker"]: (r["first_idx"], r["last_idx"]) for r in
             report_lives(bars, session_index(sessions), rng, rng.lo_idx - 128).collect()}
    assert lives["X"] == (150 - 128, 200)
    assert lives["Z"] == (100, 180)
    assert lives["Y"] == (160, 200)


def test_mean_reversion_of_constant_and_nearly_constant_returns(spark):
    """Scores against exact arithmetic, also after jumps that dwarf the later returns."""
    rng = np.random.default_rng(5)
    noise = lambda size: rng.choice([-1.0, 1.0], 420) * size
    series = {
        "constant": np.full(420, 0.01),
        "jump": np.r_[np.full(150, 10.0), np.full(270, 0.1)],
        "faint": 0.01 + noise(1e-9),
        "fainter": 0.01 + noise(1e-13),
        "gaps": np.where(rng.random(420) < 0.3, np.nan, rng.normal(size=420)),
        "late": np.r_[np.full(130, 1e6), rng.normal(size=290) * 1e-3],
    }
    first = {"constant": 0, "jump": 7, "faint": 130, "fainter": 3, "gaps": 200, "late": 119}
    rows = [(t, first[t] + i, None if np.isnan(x) else float(x)) for t, xs in series.items() for i, x in enumerate(xs)]
    grid = spark.createDataFrame(rows, "ticker string, idx long, r double")
    got = {(r["ticker"], r["idx"]): r["z"] for r in ind.with_mean_reversion(grid, "r", "z").collect()}
    for t, xs in series.items():
        for i, x in enumerate(xs):
            w = [Fraction(float(v)) for v in xs[max(0, i - 119):i + 1] if not np.isnan(v)]
            z = got[t, first[t] + i]
            if np.isnan(x) or len(w) < 2:
                assert z is None
                continue
            mean = sum(w) / len(w)
            sd = math.sqrt(sum((v - mean) ** 2 for v in w) / (len(w) - 1))
            if sd <= 1e-12 * (1 + math.sqrt(sum(v * v for v in w) / len(w))):
                assert z is None, (t, i, z)
            else:
                assert z == pytest.approx(float(Fraction(float(x)) - mean) / sd, rel=1e-5, abs=1e-6), (t, i)


def test_rsi_never_exceeds_its_bounds(spark):
    rng = np.random.default_rng(6)
    rows = [(t, i, float(x)) for t in range(40) for i, x in enumerate(np.cumsum(rng.random(60)) * rng.random())]
    out = spark.createDataFrame(rows, "ticker long, idx long, x double").select(ind.rsi(F.col("x")).alias("rsi"))
    assert out.where("rsi < 0 or rsi > 100").count() == 0
