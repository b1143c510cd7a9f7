"""The bar feed: current bar per (ticker, date) and the pricing scan.

The feed carries several messages per key (intraday prints, the final bar,
later corrections) and repeats whole messages.  The *current* bar of a key is
the message with the latest ``received_at``, ties going to the larger
``bar_id``.  Taking ``max(struct(received_at, bar_id, ...))`` expresses that
rule as one ordinary aggregate, so Spark combines map-side before the shuffle:
a ticker that floods the feed with prints costs one partial row per key and
task, not one shuffled row per message.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from panelquant.functions import nan_to_null

PRICING_COLUMNS = ("close", "volume")


def current_bars(bars: DataFrame, columns: Sequence[str] = ("open", "high", "low", "close", "volume"),
                 with_message_count: bool = False, partitions: int | None = None) -> DataFrame:
    """One row per (ticker, date): the current message's values, NaN prices as NULL.

    Output columns: ticker, date, the requested value columns, bar_id,
    received_at and, if asked, n_messages (distinct bar_id values of the key).
    With ``partitions``, the keys are dealt into so many, each sorted by one task.
    """
    latest = F.max(F.struct("received_at", "bar_id", *columns)).alias("m")
    aggs = [latest]
    if with_message_count:
        aggs.append(F.count_distinct("bar_id").alias("n_messages"))
    dealt = bars if partitions is None else bars.repartition(partitions, "ticker", "date")
    out = dealt.groupBy("ticker", "date").agg(*aggs)
    values = []
    for c in columns:
        v = F.col(f"m.{c}")
        values.append((nan_to_null(v) if c in ("open", "high", "low", "close") else v).alias(c))
    cols = ["ticker", "date", *values, F.col("m.bar_id").alias("bar_id"),
            F.col("m.received_at").alias("received_at")]
    if with_message_count:
        cols.append("n_messages")
    return out.select(*cols)


def scan_bars(bars: DataFrame, start: str = "2019-01-02", end: str = "2024-12-31",
              columns: Sequence[str] = PRICING_COLUMNS) -> DataFrame:
    """Close and volume of the current bars with start <= date <= end.

    Only pricing columns may be requested; anything else is an error, raised
    before any data is read.  The date filter sits below the aggregation, so
    it reaches the Parquet scan.
    """
    bad = [c for c in columns if c not in PRICING_COLUMNS]
    if bad:
        raise ValueError(f"not a pricing column: {', '.join(bad)}; allowed: {', '.join(PRICING_COLUMNS)}")
    ranged = bars.where(F.col("date").between(F.lit(start).cast("date"), F.lit(end).cast("date")))
    return current_bars(ranged, columns=tuple(columns)).select("ticker", "date", *columns)
