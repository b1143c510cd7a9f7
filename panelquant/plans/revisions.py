"""Signals and orders that late corrections of the bar feed changed.

The report of a session first stood on the messages received before that day.
A bar therefore has one close per later report that still looks back to it:
``known[k]`` is the close as it stood for the report k sessions after the next
one.  Shifting each by k rows lines up the window that a report saw, so all
reports are rebuilt in one pass over the ticker's rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from panelquant.functions import nan_to_null, round2
from panelquant.operators import indicators as ind
from panelquant.operators.adjust import adjustment_factors
from panelquant.operators.calendar import grid_partitions, session_grid, session_index, ticker_lives

RSI_CLOSES = 14


def closes_as_known(bars: DataFrame, sessions: DataFrame, reports: int = RSI_CLOSES) -> DataFrame:
    """(ticker, session, known): each bar's close as it stood, at 00:00 UTC, for each of the next ``reports`` sessions.

    NULL where no message had arrived, or the close was missing.
    """
    by_day = Window.orderBy("idx")
    cutoff = lambda day: F.unix_date(day).cast("long") * 86400
    days = session_index(sessions).select(F.col("session").alias("date"), *[
        cutoff(F.lead("session", k + 1).over(by_day)).alias(f"_s{k}") for k in range(reports)])
    message = F.struct("received_at", "bar_id", "close")
    seen = [F.max(F.when(F.unix_seconds("received_at") < F.col(f"_s{k}"), message)).alias(f"_m{k}") for k in range(reports)]
    return (bars.join(F.broadcast(days), "date").groupBy("ticker", "date").agg(*seen)
            .select("ticker", F.col("date").alias("session"), F.array(*[nan_to_null(f"_m{k}.close") for k in range(reports)]).alias("known")))


def _rsi_of(closes: list[Column]) -> Column:
    """RSI of one row's closes, latest first; changes that touch a missing close are skipped."""
    changes = [a - b for a, b in zip(closes, closes[1:])]
    # greatest() skips NULLs, so a skipped change adds 0.
    up, down = (sum((F.greatest(c * sign, F.lit(0.0)) for c in changes), F.lit(0.0)) for sign in (1, -1))
    return F.when(up + down > 0, 100 * (up / (up + down)))


def report_versions(bars: DataFrame, sessions: DataFrame, adjustments: DataFrame) -> DataFrame:
    """(session, ticker, rsi, close, reported_rsi, reported_close) of every signal report row."""
    index = session_index(sessions)
    lives = ticker_lives(bars, index)
    grid = session_grid(bars, sessions, lives=lives, index=index, pad_after=1).join(closes_as_known(bars, sessions), ["ticker", "session"], "left")
    g = adjustment_factors(grid, adjustments, date_col="session", partitions=grid_partitions(lives))
    rows = ind.by_ticker()
    at = lambda column, k: F.lag(column, k).over(rows) if k else column
    close, factor = F.col("close"), F.col("price_factor")
    seen = [F.get("known", F.lit(k)) for k in range(RSI_CLOSES)]
    lined_up = g.select(
        "ticker", "next_session", "in_life", F.lead("price_factor").over(rows).alias("label_factor"), (close * factor).alias("x"),
        ind.rsi(close * factor).alias("rsi"), *[at(s * factor, k).alias(f"x{k}") for k, s in enumerate(seen)],
        F.array(*[at(~s.eqNullSafe(close), k) for k, s in enumerate(seen)]).alias("revised"))
    # An unrevised window keeps the final value, so that rounding can't tell the two apart.
    reported = F.when(F.array_contains("revised", True), _rsi_of([F.col(f"x{k}") for k in range(RSI_CLOSES)])).otherwise(F.col("rsi"))
    return lined_up.where("in_life and next_session is not null").select(
        F.col("next_session").alias("session"), "ticker", "rsi", (F.col("x") / F.col("label_factor")).alias("close"),
        reported.alias("reported_rsi"), (F.col("x0") / F.col("label_factor")).alias("reported_close"))


def signal_revisions(bars: DataFrame, sessions: DataFrame, adjustments: DataFrame, slots: int = 5, rsi_below: float = 20.0,
                     rsi_above: float = 80.0, tolerance: float = 1e-6) -> DataFrame:
    """Report rows whose RSI, close or order side differ between the report as it first stood and the final one."""
    session = Window.partitionBy("session")
    versions = report_versions(bars, sessions, adjustments).withColumn("_n", F.count("*").over(session))
    for prefix in ("reported_", ""):
        rounded, rank = round2(f"{prefix}rsi"), F.col(f"{prefix}rank")
        side = (F.when((rank <= slots) & (rounded < rsi_below), F.lit("buy"))
                .when((rank > F.col("_n") - slots) & (rounded > rsi_above), F.lit("sell")))
        versions = versions.withColumn(f"{prefix}rank", F.row_number().over(session.orderBy(rounded.asc_nulls_last(), "ticker"))
                                       ).withColumn(f"{prefix}side", side)

    def differs(name: str) -> Column:
        a, b = F.col(f"reported_{name}"), F.col(name)
        return F.coalesce(F.abs(a - b) > tolerance, a.isNotNull() | b.isNotNull())

    changed = differs("rsi") | differs("close") | ~F.col("reported_side").eqNullSafe(F.col("side"))
    return versions.where(changed).select(
        "session", "ticker", "reported_rsi", "rsi", "reported_close", "close", "reported_rank", "rank", "reported_side", "side")
