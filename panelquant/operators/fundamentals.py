"""Earnings per share, trailing-twelve-month EPS, daily P/E and its five-year range."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def quarterly_eps(items: DataFrame) -> DataFrame:
    """Net income over shares issued for the periods that have both items.

    ``items`` comes from ``scan_statement_items``.  eps is NULL when either
    value is NULL or no shares are reported.
    """
    return items.where("has_both").select(
        "ticker", "period_end", "net_income", "shares_issued",
        F.when(F.col("shares_issued") != 0, F.col("net_income") / F.col("shares_issued")).alias("eps"))


def ttm_eps(eps: DataFrame) -> DataFrame:
    """Sum of a row's EPS and the three rows before it, all four present.

    Rows count, not calendar quarters, so a missing quarter widens the span
    and a NULL EPS voids the four sums it takes part in.
    """
    w = Window.partitionBy("ticker").orderBy("period_end").rowsBetween(-3, 0)
    return eps.select("ticker", "period_end", "eps",
                      F.when(F.count("eps").over(w) == 4, F.sum("eps").over(w)).alias("ttm_eps"))


def daily_pe(closes: DataFrame, ttm: DataFrame) -> DataFrame:
    """Each close over the latest TTM EPS whose period ended on or before the day.

    A backward as-of join without tolerance, written as one union ordered by
    date per ticker and a forward fill: one shuffle by ticker and no
    inequality join.  TTM rows sort before closes of the same day, so a
    period end applies to its own date.  Days whose latest TTM is not
    positive drop out; an older positive TTM never stands in.

    ``closes``: ticker, date, close (NULL closes are dropped).
    ``ttm``: ticker, period_end, ttm_eps (NULL TTM rows are dropped).
    """
    c = closes.where(F.col("close").isNotNull()).select(
        "ticker", "date", F.lit(1).alias("_k"), "close", F.lit(None).cast("struct<period_end:date,ttm_eps:double>").alias("_t"))
    t = ttm.where(F.col("ttm_eps").isNotNull()).select(
        "ticker", F.col("period_end").alias("date"), F.lit(0).alias("_k"), F.lit(None).cast("double").alias("close"),
        F.struct("period_end", "ttm_eps").alias("_t"))
    w = Window.partitionBy("ticker").orderBy("date", "_k").rowsBetween(Window.unboundedPreceding, 0)
    filled = c.unionByName(t).withColumn("_cur", F.last("_t", ignorenulls=True).over(w))
    return (filled.where((F.col("_k") == 1) & (F.col("_cur.ttm_eps") > 0))
            .select("ticker", "date", "close", F.col("_cur.period_end").alias("ttm_period_end"),
                    F.col("_cur.ttm_eps").alias("ttm_eps"),
                    (F.col("close") / F.col("_cur.ttm_eps")).alias("pe")))


def historical_pe_range(pe: DataFrame, bars: DataFrame, as_of: str = "2024-12-31", months: int = 60) -> DataFrame:
    """Low and high daily P/E over (as_of - months, as_of] per ticker with a bar in that window."""
    end = F.lit(as_of).cast("date")
    start = F.add_months(end, -months)
    in_window = (F.col("date") > start) & (F.col("date") <= end)
    alive = bars.where(in_window).select("ticker").distinct()
    rng = pe.where(in_window).groupBy("ticker").agg(F.min("pe").alias("pe_range_low_5y"),
                                                     F.max("pe").alias("pe_range_high_5y"))
    return alive.join(rng, "ticker", "left")


def _month_index(d: F.Column) -> F.Column:
    return F.year(d) * 12 + F.month(d) - 1


def pe_range_by_date(pe: DataFrame, keys: DataFrame, months: int = 60) -> DataFrame:
    """Low and high daily P/E over (date - months, date] for every (ticker, date) of ``keys``.

    A sliding frame of five years per row would rescan about 1,260 rows for
    every output.  Instead the P/E rows become one row per (ticker, month): its
    daily (date, pe) values, at most 31, and the range of the whole months that
    a window ending in it contains.  Each key then joins just the two months at
    the edges of its window.
    """
    k = (keys.select("ticker", "date").distinct().withColumn("lo", F.add_months("date", -months))
         .withColumn("first_month", _month_index(F.col("lo"))).withColumn("last_month", _month_index(F.col("date"))))
    ends = k.select("ticker", F.col("last_month").alias("ym")).distinct()
    monthly = (pe.select("ticker", "date", "pe", _month_index(F.col("date")).alias("ym")).groupBy("ticker", "ym")
               .agg(F.min("pe").alias("mn"), F.max("pe").alias("mx"), F.collect_list(F.struct("date", "pe")).alias("days")))
    inside = Window.partitionBy("ticker").orderBy("ym").rangeBetween(1 - months, -1)
    by_month = monthly.join(ends, ["ticker", "ym"], "full").select(
        "ticker", "ym", "days", F.min("mn").over(inside).alias("mn"), F.max("mx").over(inside).alias("mx"))
    last = by_month.select("ticker", F.col("ym").alias("last_month"), F.col("days").alias("last_days"), "mn", "mx")
    first = by_month.select("ticker", F.col("ym").alias("first_month"), F.col("days").alias("first_days"))
    j = k.join(last, ["ticker", "last_month"]).join(first, ["ticker", "first_month"], "left")
    values = lambda days, kept: F.transform(F.filter(days, kept), lambda d: d["pe"])
    late, early = values("last_days", lambda d: d["date"] <= F.col("date")), values("first_days", lambda d: d["date"] > F.col("lo"))
    return j.select("ticker", "date", F.least("mn", F.array_min(late), F.array_min(early)).alias("pe_range_low_5y"),
                    F.greatest("mx", F.array_max(late), F.array_max(early)).alias("pe_range_high_5y"))
