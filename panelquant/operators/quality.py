"""Validation report of the bar feed per ticker."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from panelquant.operators.calendar import session_index


def sessions_on_or_before(sessions: DataFrame) -> DataFrame:
    """Calendar days from the first to the last session with the count of sessions on or before each.

    Columns: day, n_le, is_session.  Bounded by the calendar.
    """
    idx = session_index(sessions)
    upto = F.coalesce(F.date_sub("next_session", 1), F.col("session"))
    days = idx.select((F.col("idx") + 1).alias("n_le"), "session",
                      F.explode(F.sequence("session", upto)).alias("day"))
    return days.select("day", F.col("n_le").cast("long").alias("n_le"), (F.col("day") == F.col("session")).alias("is_session"))


def bar_quality(bars: DataFrame, sessions: DataFrame) -> DataFrame:
    """Message counts, repeats, calendar gaps, missing closes and off-calendar dates per ticker.

    One aggregate per (ticker, date) (combined map-side, so a flooded
    ticker is cheap), then one per ticker.  Calendar gaps come from session
    counts: sessions in [first_date, last_date] minus sessions with a row,
    so no per-ticker grid is built.
    """
    per_key = bars.groupBy("ticker", "date").agg(
        F.count(F.lit(1)).alias("n"),
        F.count_distinct("bar_id").alias("nb"),
        F.max(F.struct("received_at", "bar_id", "close")).alias("m"),
    )
    on_cal = sessions.select("date").distinct().withColumn("on_cal", F.lit(True))
    keyed = per_key.join(on_cal, "date", "left")
    close = F.col("m.close")
    t = keyed.groupBy("ticker").agg(
        F.sum("n").alias("messages"),
        F.sum("nb").alias("distinct_messages"),
        F.count(F.lit(1)).alias("keys"),
        F.min("date").alias("first_date"),
        F.max("date").alias("last_date"),
        F.count(F.when(F.col("nb") > 1, 1)).alias("multi_message_keys"),
        F.count(F.when(close.isNull() | F.isnan(close), 1)).alias("missing_close"),
        F.count(F.when(F.col("on_cal").isNull(), 1)).alias("off_calendar"),
        F.count(F.col("on_cal")).alias("on_calendar"),
    )
    bounds = sessions.agg(F.min("date").alias("s0"), F.max("date").alias("s1"),
                          F.count_distinct("date").alias("n")).first()
    cal = sessions_on_or_before(sessions)
    last = cal.select(F.col("day").alias("last_date"), F.col("n_le").alias("hi"))
    first = cal.select(F.col("day").alias("first_date"), (F.col("n_le") - F.col("is_session").cast("long")).alias("lo"))
    out = t.join(last, "last_date", "left").join(first, "first_date", "left")
    if bounds is None or bounds["s0"] is None:
        hi, lo = F.lit(0), F.lit(0)
    else:
        s0, s1, n = F.lit(bounds["s0"]), F.lit(bounds["s1"]), F.lit(int(bounds["n"]))
        hi = F.when(F.col("last_date") < s0, 0).when(F.col("last_date") > s1, n).otherwise(F.col("hi"))
        lo = F.when(F.col("first_date") <= s0, 0).when(F.col("first_date") > s1, n).otherwise(F.col("lo"))
    missing = F.greatest(hi - lo - F.col("on_calendar"), F.lit(0))
    return out.select("ticker", "messages", "distinct_messages", "keys", "first_date", "last_date",
                      missing.cast("long").alias("missing_sessions"), "multi_message_keys", "missing_close",
                      "off_calendar")
