"""Trading calendar lookups and the per-ticker session grid.

The calendar holds one row per trading session, so it is bounded by the
number of calendar days however large the bar feed grows; a single ordered
pass over it is cheap.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from panelquant.sources.bars import current_bars

# Rows of the session grid that a task holds: some 160 tickers with six years each.
GRID_ROWS = 250_000


def session_index(sessions: DataFrame) -> DataFrame:
    """Sessions numbered 0, 1, 2, ... in date order: columns idx, session, next_session."""
    s = sessions.select(F.col("date").alias("session")).distinct()
    w = Window.orderBy("session")
    return s.select((F.row_number().over(w) - 1).alias("idx"), "session",
                    F.lead("session").over(w).alias("next_session"))


def previous_session(sessions: DataFrame) -> DataFrame:
    """Every calendar day from the first to the last session: its session on or before, and the next one after."""
    s = sessions.select(F.col("date").alias("session")).distinct()
    days = s.agg(F.explode(F.sequence(F.min("session"), F.max("session"))).alias("day"))
    u = (days.select(F.col("day").alias("d"), F.lit(None).cast("date").alias("s"))
         .unionByName(s.select(F.col("session").alias("d"), F.col("session").alias("s"))))
    back = Window.orderBy("d").rowsBetween(Window.unboundedPreceding, 0)
    fwd = Window.orderBy(F.col("d").desc())
    marked = (u.groupBy("d").agg(F.max("s").alias("s"))
              .withColumn("session", F.last("s", ignorenulls=True).over(back)))
    # The next session strictly after the day: the nearest session row later in time.
    nxt = marked.withColumn("next_session", F.last("s", ignorenulls=True).over(
        fwd.rowsBetween(Window.unboundedPreceding, -1)))
    return nxt.select(F.col("d").alias("day"), "session", "next_session",
                      F.col("s").isNotNull().alias("is_session"))


def ticker_lives(bars: DataFrame, index: DataFrame) -> DataFrame:
    """First and last session index on which each ticker has a bar (off-calendar dates ignored)."""
    on = bars.select("ticker", F.col("date").alias("session")).join(index.select("idx", "session"), "session")
    return on.groupBy("ticker").agg(F.min("idx").alias("first_idx"), F.max("idx").alias("last_idx"))


def grid_partitions(lives: DataFrame, lo_idx: int | None = None, hi_idx: int | None = None) -> int | None:
    """Partitions that hold about GRID_ROWS rows each of the grid of ``lives``; None if that is no more than run at once.

    Each window over the grid sorts a partition in memory, so its size must not grow with the feed.
    """
    first = F.col("first_idx") if lo_idx is None else F.greatest("first_idx", F.lit(lo_idx))
    last = F.col("last_idx") if hi_idx is None else F.least("last_idx", F.lit(hi_idx))
    return _partitions(lives.sparkSession, lives.agg(F.sum(F.greatest(last - first + 1, F.lit(0)))).first()[0] or 0)


def row_partitions(rows: DataFrame) -> int | None:
    """The same for ``rows`` themselves; cheap for a landed table, whose files know their number of rows."""
    return _partitions(rows.sparkSession, rows.count())


def _partitions(spark: SparkSession, rows: int) -> int | None:
    partitions = -(-rows // GRID_ROWS)
    return partitions if partitions > spark.sparkContext.defaultParallelism else None


def session_grid(bars: DataFrame, sessions: DataFrame, lo_idx: int | None = None, hi_idx: int | None = None,
                 lives: DataFrame | None = None, index: DataFrame | None = None, pad_after: int = 0,
                 partitions: int | None = None) -> DataFrame:
    """One row per ticker and session of its life, with the current close and volume.

    ``lo_idx``/``hi_idx`` restrict the grid to a range of session indexes;
    pass ``bars`` already filtered to that range so the scan reads only it,
    and ``lives`` computed on the whole feed.  ``pad_after`` adds that many
    rows after each ticker's last row (``in_life`` false, no bar), for
    look-ahead lookups such as the next session's adjustment factor.
    With ``partitions``, the feed is dealt into so many before its current
    bars are found and joined.
    Columns: ticker, idx, session, next_session, close, volume, has_bar,
    in_life.
    """
    index = index if index is not None else session_index(sessions)
    lives = lives if lives is not None else ticker_lives(bars, index)
    lo = F.col("first_idx") if lo_idx is None else F.greatest(F.col("first_idx"), F.lit(lo_idx))
    end = F.col("last_idx") if hi_idx is None else F.least(F.col("last_idx"), F.lit(hi_idx))
    grid = (lives.where(lo <= end)
            .select("ticker", "last_idx", F.explode(F.sequence(lo, end + pad_after)).alias("idx"))
            .join(index, "idx")
            .withColumn("in_life", F.col("idx") <= F.col("last_idx")))
    cur = (current_bars(bars, columns=("close", "volume"), partitions=partitions)
           .select("ticker", F.col("date").alias("session"), "close", "volume", F.lit(True).alias("has_bar")))
    live = F.col("in_life")
    return (grid.join(cur, ["ticker", "session"], "left")
            .select("ticker", "idx", "session", "next_session",
                    F.when(live, F.col("close")).alias("close"), F.when(live, F.col("volume")).alias("volume"),
                    (live & F.coalesce("has_bar", F.lit(False))).alias("has_bar"), "in_life"))
