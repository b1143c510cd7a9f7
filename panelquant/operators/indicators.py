"""Technical indicators over the per-ticker session grid.

All windows trail, count rows and share ``partitionBy("ticker")
.orderBy("idx")``, so Spark evaluates them after one shuffle and one sort.
On the grid a frame of n rows is n sessions; a missing close is NULL and the
aggregates skip it.  A ticker's series is bounded by the number of sessions
in its life, so no window partition grows with the size of the feed.
"""

from __future__ import annotations

from functools import lru_cache

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

def by_ticker() -> Window:
    """Each ticker's grid rows in session order."""
    return Window.partitionBy("ticker").orderBy("idx")


def frame(n: int) -> Window:
    """The n rows ending at the current one."""
    return by_ticker().rowsBetween(-(n - 1), 0)


def _ratio_change(c: Column, lag: int) -> Column:
    prev = F.lag(c, lag).over(by_ticker())
    return F.when(prev != 0, (c - prev) / prev)


def returns(close: Column, window_length: int) -> Column:
    """(last - first) / first over ``window_length`` closes, so a lag of window_length - 1."""
    return _ratio_change(close, window_length - 1)


def average_dollar_volume(dollar_volume: Column, window_length: int = 5) -> Column:
    """Sum of close x volume over the window divided by its length; missing days count as zero."""
    return F.coalesce(F.sum(F.coalesce(dollar_volume, F.lit(0.0))).over(frame(window_length)), F.lit(0.0)) / window_length


def rsi(close: Column, window_length: int = 14) -> Column:
    """100 U / (U + D) over the window_length - 1 changes, plain sums, no smoothing."""
    ch = close - F.lag(close, 1).over(by_ticker())
    w = frame(window_length - 1)
    up = F.sum(F.greatest(ch, F.lit(0.0))).over(w)
    down = F.sum(F.greatest(-ch, F.lit(0.0))).over(w)
    n = F.count(ch).over(w)
    return F.when((n > 0) & ((up + down) > 0), 100 * (up / (up + down)))


def bollinger(close: Column, window_length: int = 14, k: float = 1.8) -> tuple[Column, Column, Column]:
    """(lower, middle, upper): mean -/+ k population standard deviations of the present closes."""
    w = frame(window_length)
    mid = F.avg(close).over(w)
    sd = F.stddev_pop(close).over(w)
    return mid - k * sd, mid, mid + k * sd


def _ew_weights(n: int) -> np.ndarray:
    """Normalised weights of the last n values, newest first: (1 - a)^age / sum, a = 2 / (n + 1)."""
    a = 2.0 / (n + 1)
    w = (1 - a) ** np.arange(n)
    return w / w.sum()


@lru_cache(maxsize=None)
def macd_signal_weights(fast: int = 12, slow: int = 26, signal: int = 9) -> tuple[float, ...]:
    """Weights of the closes, newest first, whose dot product is the truncated MACD signal.

    line_t = ew_fast(close) - ew_slow(close); signal = ew_signal(line).  Both
    steps are linear, so the signal is one fixed combination of the last
    slow + signal - 1 closes (34 for 12/26/9).
    """
    span = slow + signal - 1
    line = np.zeros(slow)
    line[:fast] += _ew_weights(fast)
    line -= _ew_weights(slow)
    out = np.zeros(span)
    for j, v in enumerate(_ew_weights(signal)):
        out[j:j + slow] += v * line
    return tuple(float(x) for x in out)


def macd_signal(close: Column, fast: int = 12, slow: int = 26, signal: int = 9) -> Column:
    """Truncated-weight MACD signal; NULL unless all of its closes are present.

    Written as a sum of lagged closes, which stays in generated code; a
    missing close (or the start of the series) makes the sum NULL.
    """
    weights = macd_signal_weights(fast, slow, signal)
    total = None
    for age, wt in enumerate(weights):
        term = F.lit(wt) * (close if age == 0 else F.lag(close, age).over(by_ticker()))
        total = term if total is None else total + term
    return total


def with_mean_reversion(df: DataFrame, ret: str, out: str, window_length: int = 120) -> DataFrame:
    """Add ``out``: z-score of ``ret`` among its last window_length values (sample deviation).

    The series is cut into blocks of window_length sessions.  A window is the
    end of one block and the start of the next, so its count, mean and squared
    deviation come from merging two running ones: backwards through the first
    block and forwards through the second.  Each row costs O(1), and values
    outside the window leave no rounding errors in it.  A deviation of up to
    1e-12 of (1 + the window's root mean square) is zero: the window is constant.
    """
    r = F.col(ret)

    def moments(*order: Column) -> Column:
        run = Window.partitionBy("ticker", "_block").orderBy(*order).rowsBetween(Window.unboundedPreceding, 0)
        n = F.count(r).over(run)
        return F.struct("_block", n.alias("n"), F.coalesce(F.avg(r).over(run), F.lit(0.0)).alias("mean"),
                        F.coalesce(F.var_pop(r).over(run) * n, F.lit(0.0)).alias("squares"))

    blocks = df.withColumn("_block", F.floor(F.col("idx") / window_length))
    runs = blocks.withColumn("_back", moments(F.desc("idx"))).withColumn("_on", moments(F.asc("idx")))
    # The window's first row, or the ticker's first one if that is later.
    start = F.coalesce(F.lag("_back", window_length - 1).over(by_ticker()),
                       F.first("_back").over(by_ticker().rowsBetween(Window.unboundedPreceding, 0)))
    earlier = F.col("_back._block") < F.col("_block")
    part = lambda name: F.when(earlier, F.col(f"_back.{name}")).otherwise(F.lit(0))
    # Columns of their own, as Spark would compute each value again wherever a single expression repeats it.
    merged = (runs.withColumn("_back", start)
              .withColumns({"_n1": part("n"), "_apart": part("mean") - F.col("_on.mean"), "_squares": part("squares") + F.col("_on.squares")})
              .withColumn("_n", F.col("_n1") + F.col("_on.n")))
    n1, n2, n, apart = F.col("_n1"), F.col("_on.n"), F.col("_n"), F.col("_apart")
    merged = merged.withColumns({"_mean": F.col("_on.mean") + F.try_divide(apart * n1, n), "_squares": F.col("_squares") + F.try_divide(apart * apart * n1 * n2, n)})
    mean, squares = F.col("_mean"), F.col("_squares")
    merged = merged.withColumns({"_sd": F.sqrt(F.try_divide(squares, n - 1)), "_rms": F.sqrt(F.try_divide(squares, n) + mean * mean)})
    sd, rms = F.col("_sd"), F.col("_rms")
    z = F.when(r.isNotNull() & (n >= 2), F.when(sd > 1e-12 * (1 + rms), (r - mean) / sd))
    return merged.withColumn(out, z).drop("_block", "_back", "_on", "_n1", "_n", "_apart", "_mean", "_squares", "_sd", "_rms")


def seeded_macd_numpy(windows: np.ndarray, fast: int = 12, slow: int = 26, signal: int = 9) -> np.ndarray:
    """MACD with mean-seeded recursive averages over each window (rows are windows, NaN missing).

    Per row, leading missing values are dropped; the rest x_0.. must be
    complete and at least slow + signal - 1 long, else the row is NaN.  The
    slow average starts at index slow - 1 as the mean of x_0..x_{slow-1},
    the fast one as the mean of the last ``fast`` of those, then both
    recurse with e += a (x - e), a = 2 / (n + 1).  The signal starts at index
    slow + signal - 2 as the mean of the first ``signal`` line values and
    recurses the same way.  Returns an (n_rows, 3) array: line, signal,
    histogram at the last value.
    """
    n_rows, width = windows.shape
    present = ~np.isnan(windows)
    out = np.full((n_rows, 3), np.nan)
    if n_rows == 0:
        return out
    any_present = present.any(axis=1)
    start = np.where(any_present, present.argmax(axis=1), width)
    length = width - start
    complete = present.sum(axis=1) == length
    ok = any_present & complete & (length >= slow + signal - 1)
    if not ok.any():
        return out
    # Each row's values from its first one on, longest rows first: step i is then the same for all rows that reach it.
    rows = np.flatnonzero(ok)
    rows = rows[np.argsort(-length[rows], kind="stable")]
    size = length[rows]
    steps = np.minimum(start[rows] + np.arange(width)[:, None], width - 1)
    x = windows[rows, steps]
    reach = np.searchsorted(-size, -np.arange(width), side="left")
    a_s, a_f, a_g = 2.0 / (slow + 1), 2.0 / (fast + 1), 2.0 / (signal + 1)
    slow_e, fast_e, sig = np.zeros(len(rows)), np.zeros(len(rows)), np.zeros(len(rows))
    for i in range(slow):
        slow_e += x[i]
        if i >= slow - fast:
            fast_e += x[i]
    slow_e /= slow
    fast_e /= fast
    line = fast_e - slow_e
    sig += line
    for i in range(slow, int(size[0])):
        n = reach[i]
        slow_e[:n] += a_s * (x[i, :n] - slow_e[:n])
        fast_e[:n] += a_f * (x[i, :n] - fast_e[:n])
        line[:n] = fast_e[:n] - slow_e[:n]
        if i < slow + signal - 1:
            sig += line
            if i == slow + signal - 2:
                sig /= signal
        else:
            sig[:n] += a_g * (line[:n] - sig[:n])
    out[rows, 0] = line
    out[rows, 1] = sig
    out[rows, 2] = line - sig
    return out
