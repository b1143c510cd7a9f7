"""The signal report: indicators per ticker, labelled with the next session.

The report row labelled S shows what was known at the close of D, the
session before S: every indicator is computed on bars through D, with
prices adjusted as of S.  Adjusting once to today's units and then dividing
price-valued outputs by the factor still to come after S gives the same
numbers as re-adjusting each window (returns, RSI and the z-score do not
depend on scale), so the whole range of sessions is one pass.

Plan shape: the current bars and the ticker lifetimes are aggregates (with
map-side combining); the grid, its adjustment factors and every trailing
window share one hash partitioning by ticker; the seeded MACD runs as a
per-ticker NumPy factor on that same partitioning; ranks and short flags
need one more shuffle, by session.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from panelquant.functions import round2
from panelquant.operators import indicators as ind
from panelquant.operators.adjust import adjustment_factors
from panelquant.operators.calendar import grid_partitions, session_grid, session_index, ticker_lives
from panelquant.operators.factors import custom_factor
from panelquant.operators.ranking import score_order

# Closes the longest indicator needs: 120 ten-session returns reach back 129
# sessions (the seeded MACD needs 120).
WARMUP_SESSIONS = 129

ROUNDED = ["dollar_volume_bn", "daily_return_pct", "rsi", "macd_signal", "macd_seeded_signal", "close"]


@dataclass(frozen=True)
class SessionRange:
    """Bar sessions D (by calendar index) whose report rows are labelled with the next session."""
    lo_idx: int
    hi_idx: int
    lo_date: str      # first session the scan must read (warm-up included)
    hi_date: str      # last bar session D
    lo_label: str     # label of the first report session
    hi_label: str     # label of the last report session


def resolve_range(sessions: DataFrame, first_label: str | None, last_label: str | None) -> SessionRange | None:
    """Bar-session range for labels first_label..last_label (inclusive); None when empty.

    One small aggregate over the calendar returns the few boundary dates the
    scan filter needs, so the filter reaches the Parquet reader as literals.
    """
    idx = session_index(sessions)
    lab = idx.where(F.col("next_session").isNotNull())
    if first_label is not None:
        lab = lab.where(F.col("next_session") >= F.lit(first_label).cast("date"))
    if last_label is not None:
        lab = lab.where(F.col("next_session") <= F.lit(last_label).cast("date"))
    b = lab.agg(F.min("idx").alias("lo"), F.max("idx").alias("hi")).first()
    if b is None or b["lo"] is None:
        return None
    lo, hi = int(b["lo"]), int(b["hi"])
    warm = max(lo - (WARMUP_SESSIONS - 1), 0)
    rows = {r["idx"]: r for r in idx.where(F.col("idx").isin(warm, lo, hi)).collect()}
    return SessionRange(lo, hi, str(rows[warm]["session"]), str(rows[hi]["session"]),
                        str(rows[lo]["next_session"]), str(rows[hi]["next_session"]))


def range_for_as_of(sessions: DataFrame, as_of: str) -> SessionRange | None:
    """D = latest session on or before as_of, labelled with the session after it."""
    idx = session_index(sessions)
    d = idx.where(F.col("session") <= F.lit(as_of).cast("date")).agg(F.max("idx").alias("d")).first()
    if d is None or d["d"] is None:
        return None
    row = idx.where(F.col("idx") == int(d["d"])).first()
    if row["next_session"] is None:
        return None
    s = str(row["next_session"])
    return resolve_range(sessions, s, s)


def indicator_panel(grid: DataFrame, adjustments: DataFrame, lo_idx: int, hi_idx: int, partitions: int | None = None) -> DataFrame:
    """Unrounded indicators of the report rows of bar sessions lo_idx..hi_idx, on fully adjusted closes.

    ``grid`` carries one padding row after each ticker's last report row, so
    the factor still to come after the label session is the next row's
    factor: a ``lead`` in the same window as the indicators.
    """
    g = adjustment_factors(grid, adjustments, date_col="session", partitions=partitions)
    x = F.col("close") * F.col("price_factor")
    dv = F.col("close") * F.col("volume") * F.col("dividend_factor")
    lower, middle, upper = ind.bollinger(F.col("x"))
    nxt = ind.by_ticker()
    p = g.select(
        "ticker", "idx", "session", "next_session", "in_life",
        F.lead("price_factor").over(nxt).alias("label_price_factor"),
        F.lead("dividend_factor").over(nxt).alias("label_dividend_factor"),
        x.alias("x"), dv.alias("dv"),
    ).select(
        "*",
        ind.average_dollar_volume(F.col("dv")).alias("adv_5"),
        ind.returns(F.col("x"), 2).alias("return_w2"),
        ind.returns(F.col("x"), 10).alias("return_w10"),
        ind.rsi(F.col("x")).alias("rsi"),
        ind.macd_signal(F.col("x")).alias("macd_signal"),
        lower.alias("lower"), middle.alias("middle"), upper.alias("upper"),
    )
    p = ind.with_mean_reversion(p, "return_w10", "z")
    report = F.col("idx").between(lo_idx, hi_idx) & F.col("in_life") & F.col("next_session").isNotNull()
    return custom_factor(p.withColumn("reported", report).drop("dv"), lambda w: ind.seeded_macd_numpy(w)[:, 1], ["x"], 120,
                         ["macd_seeded_signal"], only="reported")


def label_values(panel: DataFrame) -> DataFrame:
    """The panel's values before rounding, labelled and rescaled as of the label."""
    pf, df = F.col("label_price_factor"), F.col("label_dividend_factor")
    return panel.select(
        F.col("next_session").alias("session"), "ticker", "z",
        (F.col("adv_5") / df / 1e9).alias("dollar_volume_bn"), (F.col("return_w2") * 100).alias("daily_return_pct"), "rsi",
        (F.col("macd_signal") / pf).alias("macd_signal"), (F.col("macd_seeded_signal") / pf).alias("macd_seeded_signal"),
        (F.col("x") / pf).alias("close"), *[(F.col(c) / pf).alias(c) for c in ("lower", "middle", "upper")])


def label_rows(values: DataFrame, keep_score: bool = False) -> DataFrame:
    """Report rows from ``label_values``: rounded and ranked, with the score ``z`` behind ``shorts`` if asked."""
    rows = values.select("session", "ticker", "z", *[round2(c).alias(c) for c in ROUNDED],
                         F.struct(*[round2(c).alias(c) for c in ("lower", "middle", "upper")]).alias("bollinger"))
    by_session = Window.partitionBy("session")
    rank = F.row_number().over(by_session.orderBy(F.col("rsi").asc_nulls_last(), F.col("ticker")))
    short_rank = F.row_number().over(by_session.orderBy(score_order("z"), F.col("ticker")))
    return rows.select(
        "session", "ticker", rank.cast("int").alias("rank"), *ROUNDED[:5], "close", "bollinger",
        (F.col("z").isNotNull() & (short_rank <= 2)).alias("shorts"), *(["z"] if keep_score else []),
    )


def report_lives(bars: DataFrame, index: DataFrame, rng: SessionRange, warm_idx: int) -> DataFrame:
    """First and last session index of the tickers alive during the report range, reading little history.

    Lifetimes come from the scan of the report window itself.  Only a ticker
    whose first bar in the window falls after the first report session
    might have started earlier; for those (normally none) one ticker-only
    lookup into the older bars decides, and such a ticker's grid starts at
    the window's first session, where its earlier closes would be missing
    anyway.
    """
    recent = bars.where(F.col("date") >= F.lit(rng.lo_date).cast("date"))
    lives = ticker_lives(recent, index).where(F.col("last_idx") >= rng.lo_idx)
    unsure = lives.where(F.col("first_idx") > rng.lo_idx).select("ticker")
    if unsure.isEmpty():
        return lives
    sessions_only = index.select(F.col("session").alias("date"))
    older = (bars.where(F.col("date") < F.lit(rng.lo_date).cast("date")).select("ticker", "date")
             .join(sessions_only, "date", "left_semi").select("ticker")
             .join(unsure, "ticker", "left_semi").distinct().withColumn("_older", F.lit(True)))
    return (lives.join(older, "ticker", "left")
            .select("ticker", F.when(F.col("_older"), F.lit(warm_idx)).otherwise(F.col("first_idx")).alias("first_idx"),
                    "last_idx"))


def signal_rows(bars: DataFrame, sessions: DataFrame, adjustments: DataFrame, rng: SessionRange | None) -> DataFrame:
    """Report rows for the bar sessions of ``rng`` (an empty frame for None)."""
    return label_rows(signal_values(bars, sessions, adjustments, rng, by_session=True))


def signal_values(bars: DataFrame, sessions: DataFrame, adjustments: DataFrame, rng: SessionRange | None,
                  by_session: bool = False) -> DataFrame:
    """The values behind ``signal_rows``, before rounding and ranking.

    With ``by_session``, a large grid's sessions are dealt into partitions that one task can rank.
    """
    if rng is None:
        rng = SessionRange(0, -1, "1970-01-01", "1970-01-01", "1970-01-01", "1970-01-01")
    index = session_index(sessions)
    warm = max(rng.lo_idx - (WARMUP_SESSIONS - 1), 0)
    lives = report_lives(bars, index, rng, warm)
    scan = bars.where(F.col("date").between(F.lit(rng.lo_date).cast("date"), F.lit(rng.hi_date).cast("date")))
    partitions = grid_partitions(lives, warm, rng.hi_idx)
    grid = session_grid(scan, sessions, warm, rng.hi_idx, lives=lives, index=index, pad_after=1, partitions=partitions)
    values = label_values(indicator_panel(grid, adjustments, rng.lo_idx, rng.hi_idx, partitions))
    return values.repartition(partitions, "session") if by_session and partitions is not None else values


def adjusted_grid(bars: DataFrame, sessions: DataFrame, adjustments: DataFrame, start: str | None = None,
                  end: str | None = None) -> DataFrame:
    """Grid with the ``close`` and ``dollar_volume`` in today's units; ``in_range`` marks sessions in [start, end].

    The sessions before ``start`` that the longest window needs are included;
    no others are read.
    """
    index = session_index(sessions)
    inside = F.lit(True)
    if start is not None:
        inside = inside & (F.col("session") >= F.lit(start).cast("date"))
    if end is not None:
        inside = inside & (F.col("session") <= F.lit(end).cast("date"))
    bounds = index.where(inside).agg(F.min("idx").alias("lo"), F.max("idx").alias("hi")).first()
    lo, hi = (bounds["lo"], bounds["hi"]) if bounds["lo"] is not None else (0, -1)
    warm = max(lo - (WARMUP_SESSIONS - 1), 0)
    days = {r["idx"]: str(r["session"]) for r in index.where(F.col("idx").isin(warm, lo, hi)).collect()}
    never = "0001-01-01"
    rng = SessionRange(lo, hi, days.get(warm, never), days.get(hi, never), days.get(lo, never), days.get(hi, never))
    scan = bars.where(F.col("date").between(F.lit(rng.lo_date).cast("date"), F.lit(rng.hi_date).cast("date")))
    lives = report_lives(bars, index, rng, warm)
    partitions = grid_partitions(lives, warm, hi)
    grid = session_grid(scan, sessions, warm, hi, lives=lives, index=index, partitions=partitions)
    g = adjustment_factors(grid, adjustments, date_col="session", partitions=partitions)
    return g.select("ticker", "idx", "session", (F.col("close") * F.col("price_factor")).alias("close"),
                    (F.col("close") * F.col("volume") * F.col("dividend_factor")).alias("dollar_volume"), inside.alias("in_range"))


def flatten_bollinger(df: DataFrame) -> DataFrame:
    """The signals table layout: the band struct as three columns."""
    cols = [c for c in df.columns if c != "bollinger"]
    i = cols.index("close") + 1
    flat = [F.col("bollinger.lower").alias("bollinger_lower"), F.col("bollinger.middle").alias("bollinger_middle"),
            F.col("bollinger.upper").alias("bollinger_upper")]
    return df.select(*cols[:i], *flat, *cols[i:])
