"""Plain pandas/NumPy versions of the signal indicators, written from their definitions.

They loop over sessions and recurse the averages directly, so they share no
code or weight vectors with the Spark jobs.
"""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
import pyarrow.parquet as pq


def load(root: str, name: str) -> pd.DataFrame:
    return pq.read_table(f"{root}/{name}.parquet").to_pandas()


def current_bars(bars: pd.DataFrame) -> pd.DataFrame:
    b = bars.sort_values(["ticker", "date", "received_at", "bar_id"])
    cur = b.groupby(["ticker", "date"], as_index=False).tail(1).copy()
    cur["close"] = cur["close"].astype(float)
    return cur


def ew_mean(values: list[float], n: int) -> float:
    """Weighted mean of the last n values, weight (1 - 2/(n+1))^age."""
    a = 2.0 / (n + 1)
    last = values[-n:]
    w = [(1 - a) ** age for age in range(len(last))][::-1]
    return sum(x * wi for x, wi in zip(last, w)) / sum(w)


def macd_signal_at(closes: list[float]) -> float | None:
    """Truncated MACD signal from the last 34 closes (None if any is missing)."""
    if len(closes) < 34 or any(c is None or math.isnan(c) for c in closes[-34:]):
        return None
    lines = []
    for k in range(9):
        end = len(closes) - 8 + k
        window = closes[:end]
        lines.append(ew_mean(window, 12) - ew_mean(window, 26))
    return ew_mean(lines, 9)


def seeded_macd_at(closes: list[float]) -> tuple[float, float, float] | None:
    """Recursive, mean-seeded 12/26/9 MACD over the last 120 closes, leading gaps dropped."""
    w = closes[-120:]
    i0 = 0
    while i0 < len(w) and (w[i0] is None or math.isnan(w[i0])):
        i0 += 1
    x = w[i0:]
    if len(x) < 34 or any(v is None or math.isnan(v) for v in x):
        return None
    slow = sum(x[0:26]) / 26
    fast = sum(x[14:26]) / 12
    lines = [fast - slow]
    for v in x[26:]:
        slow += 2 / 27 * (v - slow)
        fast += 2 / 13 * (v - fast)
        lines.append(fast - slow)
    sig = sum(lines[0:9]) / 9
    for ln in lines[9:]:
        sig += 2 / 10 * (ln - sig)
    return lines[-1], sig, lines[-1] - sig


def rsi_at(closes: list[float]) -> float | None:
    w = closes[-14:]
    up = down = 0.0
    n = 0
    for a, b in zip(w[:-1], w[1:]):
        if a is None or b is None or math.isnan(a) or math.isnan(b):
            continue
        n += 1
        d = b - a
        up += max(d, 0.0)
        down += max(-d, 0.0)
    if n == 0 or up + down == 0:
        return None
    return 100 * up / (up + down)


def ret(closes: list[float], i: int, lag: int) -> float | None:
    if i - lag < 0:
        return None
    a, b = closes[i - lag], closes[i]
    if a is None or b is None or math.isnan(a) or math.isnan(b) or a == 0:
        return None
    return (b - a) / a


def zscore_at(closes: list[float]) -> float | None:
    i = len(closes) - 1
    rs = [ret(closes, j, 9) for j in range(max(0, i - 119), i + 1)]
    r_t = rs[-1]
    vals = [r for r in rs if r is not None]
    if r_t is None or len(vals) < 2:
        return None
    m = sum(vals) / len(vals)
    s = math.sqrt(sum((v - m) ** 2 for v in vals) / (len(vals) - 1))
    if s == 0:
        return None
    return (r_t - m) / s


def daily_report(root: str, as_of: str) -> pd.DataFrame:
    """The unrounded daily signal report, one row per ticker alive at D, labelled S."""
    sessions = sorted(set(load(root, "sessions")["date"]))
    as_of_d = pd.Timestamp(as_of).date()
    d_idx = max(i for i, s in enumerate(sessions) if s <= as_of_d)
    if d_idx + 1 >= len(sessions):
        return pd.DataFrame()
    D, S = sessions[d_idx], sessions[d_idx + 1]
    cur = current_bars(load(root, "daily_bars"))
    cur = cur[cur["date"].isin(set(sessions))]
    adj = load(root, "adjustments").drop_duplicates(["ticker", "effective_date", "kind"])
    adj["ratio"] = adj["ratio"].fillna(1.0)
    pos = {s: i for i, s in enumerate(sessions)}
    rows = []
    for t, g in cur.groupby("ticker"):
        first, last = pos[g["date"].min()], pos[g["date"].max()]
        if not (first <= d_idx <= last):
            continue
        a = adj[adj["ticker"] == t]
        by = {r.date: r for r in g.itertuples()}
        closes, dvol = [], []
        for i in range(first, d_idx + 1):
            day = sessions[i]
            r = by.get(day)
            later = a[(a["effective_date"] > day) & (a["effective_date"] <= S)]
            pf = float(np.prod(later["ratio"])) if len(later) else 1.0
            sp = later[later["kind"] == "split"]
            sf = float(np.prod(sp["ratio"])) if len(sp) else 1.0
            c = None if r is None or pd.isna(r.close) else float(r.close) * pf
            v = None if r is None or pd.isna(r.volume) else float(r.volume) / sf
            closes.append(c)
            dvol.append(0.0 if c is None or v is None else c * v)
        cl = [float("nan") if c is None else c for c in closes]
        w14 = [c for c in closes[-14:] if c is not None]
        mid = sum(w14) / len(w14) if w14 else None
        sd = math.sqrt(sum((c - mid) ** 2 for c in w14) / len(w14)) if w14 else None
        seeded = seeded_macd_at(cl)
        rows.append({
            "session": S, "ticker": t,
            "dollar_volume_bn": sum(dvol[-5:]) / 5 / 1e9,
            "daily_return_pct": None if ret(closes, len(closes) - 1, 1) is None else 100 * ret(closes, len(closes) - 1, 1),
            "rsi": rsi_at(cl),
            "macd_signal": macd_signal_at(cl),
            "macd_seeded_signal": None if seeded is None else seeded[1],
            "close": closes[-1],
            "lower": None if mid is None else mid - 1.8 * sd,
            "middle": mid,
            "upper": None if mid is None else mid + 1.8 * sd,
            "z": zscore_at(closes),
        })
    return pd.DataFrame(rows)


def rounds_to(actual: float | None, exact: float | None, tol: float = 1e-9) -> bool:
    """True when ``actual`` is ``exact`` rounded to two decimals, halves to even (either way near a half)."""
    if exact is None or (isinstance(exact, float) and math.isnan(exact)):
        return actual is None
    if actual is None:
        return False
    scaled = exact * 100
    if abs(scaled - math.floor(scaled) - 0.5) < 1e-6 * max(1.0, abs(scaled)):
        return abs(actual - exact) <= 0.005 + tol * max(1.0, abs(exact))
    return abs(actual - round(scaled) / 100) <= tol * max(1.0, abs(exact))
