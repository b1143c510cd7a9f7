"""Per-session rankings: liquidity screen, short flags, RSI order and order slots.

Ranks partition by session.  Where only the top k rows matter, the rank is
filtered right away, which lets Spark cut each task's rows to k per session
before the shuffle; the few winners (k per session, bounded by the calendar)
are then broadcast back to the rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def liquidity_universe(adv: DataFrame, k: int = 10) -> DataFrame:
    """The k tickers per session with the highest adv_5, ties by ticker."""
    rn = F.row_number().over(Window.partitionBy("session").orderBy(F.col("adv_5").desc(), F.col("ticker")))
    return (adv.withColumn("rank", rn).where(F.col("rank") <= k)
            .select("session", F.col("rank").cast("int").alias("rank"), "ticker", "adv_5"))


# Scores equal to this many decimals count as tied, so that ties in exact
# arithmetic (two returns always give z = +/-1/sqrt(2)) go to the ticker
# order instead of to floating-point noise.
TIE_DECIMALS = 9


def score_order(score: str) -> F.Column:
    """Descending score, NULL last, with noise-level differences treated as ties."""
    return F.round(F.col(score), TIE_DECIMALS).desc_nulls_last()


def short_flags(scores: DataFrame, k: int = 2, score: str = "z") -> DataFrame:
    """All rows, with ``shorts`` true for the k highest non-NULL scores of each session (ties by ticker)."""
    rn = F.row_number().over(Window.partitionBy("session").orderBy(score_order(score), F.col("ticker")))
    top = (scores.where(F.col(score).isNotNull()).withColumn("_rn", rn).where(F.col("_rn") <= k)
           .select("session", "ticker", F.lit(True).alias("_top")))
    return (scores.join(F.broadcast(top), ["session", "ticker"], "left")
            .select(*scores.columns, F.coalesce("_top", F.lit(False)).alias("shorts")))


def rank_by_rsi(signals: DataFrame) -> DataFrame:
    """Rank of each signal row in its session by rounded RSI (NULL last), then ticker; n rows per session."""
    by = Window.partitionBy("session")
    rank = F.row_number().over(by.orderBy(F.col("rsi").asc_nulls_last(), F.col("ticker")))
    return signals.select("session", "ticker", "rsi", rank.cast("int").alias("rank"),
                          F.count(F.lit(1)).over(by).cast("int").alias("n"))


def rsi_extremes(ranked: DataFrame, slots: int = 5) -> DataFrame:
    """Buy slots (the first ``slots`` ranks) and sell slots (the last ``slots``), before any threshold."""
    buy = F.col("rank") <= slots
    sell = F.col("rank") > F.col("n") - slots
    return (ranked.where(buy | sell)
            .select("session", "ticker", "rsi", "rank", buy.alias("buy_slot"), sell.alias("sell_slot")))
