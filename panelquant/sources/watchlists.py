"""Watchlists typed by users, as clean ticker rows."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from panelquant.functions.cleaning import EDGE_SPACE


def parse_watchlist(watchlists: DataFrame, bars: DataFrame | None = None) -> DataFrame:
    """One row per (name, ticker) of each comma-separated list.

    Entries are trimmed of Unicode white space and upper-cased; empty ones are
    dropped and repeats keep their first position.  All of it is array
    functions on the row, so no shuffle is needed.  With ``bars`` given,
    ``known`` says whether the ticker appears in the bar feed.
    """
    entries = F.transform(F.split(F.col("tickers"), ","), lambda x: F.upper(F.regexp_replace(x, EDGE_SPACE, "")))
    kept = F.array_distinct(F.filter(entries, lambda x: x != F.lit("")))
    rows = (watchlists.where(F.col("tickers").isNotNull())
            .select("name", F.posexplode(kept).alias("position", "ticker"))
            .select("name", "ticker", F.col("position").cast("int").alias("position")))
    if bars is None:
        return rows
    listed = rows.select("ticker").distinct()
    known = (bars.select("ticker").join(listed, "ticker", "left_semi").distinct()
             .withColumn("known", F.lit(True)))
    return (rows.join(known, "ticker", "left")
            .select("name", "ticker", "position", F.coalesce("known", F.lit(False)).alias("known")))
