"""Quarterly statement items from the long statement table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from panelquant.functions import nan_to_null

NET_INCOME = "Net Income"
SHARES_ISSUED = "Share Issued"


def scan_statement_items(statements: DataFrame) -> DataFrame:
    """Current Net Income and Share Issued per (ticker, period_end).

    The current value of an item is its row with the latest fetched_at, so a
    restatement wins over the original.  ``max`` over a struct led by
    fetched_at picks it and ignores the other item's NULL structs.
    has_both is true when both items have a row, whatever their values.
    """
    items = statements.where(F.col("item").isin(NET_INCOME, SHARES_ISSUED))
    val = F.struct("fetched_at", nan_to_null("value").alias("v"))
    cur = items.groupBy("ticker", "period_end").agg(
        F.max(F.when(F.col("item") == NET_INCOME, val)).alias("ni"),
        F.max(F.when(F.col("item") == SHARES_ISSUED, val)).alias("si"),
    )
    return cur.select(
        "ticker", "period_end",
        F.col("ni.v").alias("net_income"),
        F.col("si.v").alias("shares_issued"),
        (F.col("ni").isNotNull() & F.col("si").isNotNull()).alias("has_both"),
    )
