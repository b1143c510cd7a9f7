"""Split and dividend adjustment factors.

For a price dated d the back-adjustment factor is the product of the ratios
of the ticker's adjustments effective after d.  Both factors come from one
running product over the ticker's rows and adjustments in descending date
order, so no inequality join is needed and the work is linear in the rows.
Adjustments dated on d itself sort after the rows of d, so they do not apply
to them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def distinct_adjustments(adjustments: DataFrame) -> DataFrame:
    """One row per (ticker, effective_date, kind); a NULL ratio counts as 1."""
    return (adjustments.groupBy("ticker", "effective_date", "kind")
            .agg(F.max(F.coalesce("ratio", F.lit(1.0))).alias("ratio")))


def adjustment_factors(rows: DataFrame, adjustments: DataFrame, date_col: str = "date",
                       prefix: str = "", partitions: int | None = None) -> DataFrame:
    """Add ``price_factor``, ``split_factor`` and ``dividend_factor`` for the date in ``date_col``.

    price_factor multiplies all ratios effective after the date,
    split_factor only the splits, dividend_factor the others.  All three
    are 1 when no adjustment follows.  With ``partitions``, the tickers are
    dealt into so many, and stay there for later windows by ticker.
    """
    adj = distinct_adjustments(adjustments)
    split = F.col("kind") == "split"
    a = adj.select(
        "ticker", F.col("effective_date").alias("_d"), F.lit(0).alias("_k"),
        F.col("ratio").alias("_r"),
        F.when(split, F.col("ratio")).otherwise(F.lit(1.0)).alias("_rs"),
        F.when(split, F.lit(1.0)).otherwise(F.col("ratio")).alias("_rd"),
    )
    extra = [c for c in rows.columns if c != "ticker"]
    r = rows.select("ticker", F.col(date_col).alias("_d"), F.lit(1).alias("_k"),
                    F.lit(1.0).alias("_r"), F.lit(1.0).alias("_rs"), F.lit(1.0).alias("_rd"),
                    F.struct(*extra).alias("_row"))
    a = a.withColumn("_row", F.lit(None).cast(r.schema["_row"].dataType))
    w = (Window.partitionBy("ticker").orderBy(F.col("_d").desc(), F.col("_k").desc())
         .rowsBetween(Window.unboundedPreceding, 0))
    both = r.unionByName(a)
    u = ((both if partitions is None else both.repartition(partitions, "ticker"))
         .withColumn(prefix + "price_factor", F.product("_r").over(w))
         .withColumn(prefix + "split_factor", F.product("_rs").over(w))
         .withColumn(prefix + "dividend_factor", F.product("_rd").over(w))
         .where(F.col("_k") == 1))
    return u.select("ticker", *[F.col(f"_row.{c}").alias(c) for c in extra],
                    prefix + "price_factor", prefix + "split_factor", prefix + "dividend_factor")


def adjust_bars(current: DataFrame, adjustments: DataFrame) -> DataFrame:
    """Current closes and volumes back-adjusted into today's units."""
    f = adjustment_factors(current.select("ticker", "date", "close", "volume"), adjustments)
    return f.select("ticker", "date", "close", "volume", "price_factor", "split_factor",
                    (F.col("close") * F.col("price_factor")).alias("adj_close"),
                    (F.col("volume") / F.col("split_factor")).alias("adj_volume"))
