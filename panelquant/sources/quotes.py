"""Quote summaries and analyst estimates, one current fetch per key."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from panelquant.functions import nan_to_null, reporting_currency
from panelquant.schemas import ESTIMATE_PERIODS

QUOTE_VALUES = ["trailing_eps", "forward_eps", "trailing_pe", "forward_pe", "trailing_peg_ratio"]


def scan_quotes(quotes: DataFrame) -> DataFrame:
    """One row per (ticker, date): the latest fetch, NaN cleaned, reporting currency added.

    Rows tied on fetched_at are copies, so ``max(struct(fetched_at, ...))``
    picks the current fetch with map-side combining.
    """
    m = F.max(F.struct("fetched_at", *QUOTE_VALUES, "financial_currency", "currency")).alias("m")
    cur = quotes.groupBy("ticker", "date").agg(m)
    return cur.select(
        "ticker", "date", F.col("m.fetched_at").alias("fetched_at"),
        *[nan_to_null(F.col(f"m.{c}")).alias(c) for c in QUOTE_VALUES],
        F.col("m.financial_currency").alias("financial_currency"),
        F.col("m.currency").alias("currency"),
        reporting_currency("m.financial_currency", "m.currency").alias("reporting_currency"),
    )


def scan_estimates(estimates: DataFrame) -> DataFrame:
    """Estimates of the latest fetch of each (ticker, date), for the four reported periods.

    A period missing from the latest fetch is absent even if an earlier fetch
    had it.  The window and the de-duplication share one hash partitioning on
    (ticker, date).
    """
    latest = F.max("fetched_at").over(Window.partitionBy("ticker", "date"))
    rows = (estimates.withColumn("_latest", latest)
            .where((F.col("fetched_at") == F.col("_latest")) & F.col("period").isin(ESTIMATE_PERIODS)))
    dedup = rows.groupBy("ticker", "date", "period").agg(
        F.max(F.struct("fetched_at", "low", "high", "avg")).alias("m"))
    return dedup.select(
        "ticker", "date", "period", F.col("m.fetched_at").alias("fetched_at"),
        *[nan_to_null(F.col(f"m.{c}")).alias(c) for c in ("low", "high", "avg")],
    )
