"""The forward price report: latest complete valuations against the market price."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from panelquant.functions import round2
from panelquant.operators import valuation as val


def forward_price_report_from(complete: DataFrame, closes: DataFrame) -> DataFrame:
    """The nine-column report from complete valuations and latest closes, rounded, by ticker."""
    growth = val.eps_growth(F.col("forward_eps"), F.col("trailing_eps"))
    e = F.col("analyst_eps_range_avg_p1y")
    low, high = F.col("estimated_forward_price_low"), F.col("estimated_forward_price_high")
    j = complete.join(closes.select("ticker", F.col("close").alias("current_price")), "ticker", "left")
    return j.select(
        "ticker",
        round2("current_price").alias("current_price"),
        val.position_in_band(F.col("current_price"), low, high).alias("position"),
        round2(low).alias("estimated_forward_price_low"),
        round2(high).alias("estimated_forward_price_high"),
        round2(F.col("forward_pe_perc_25") * e).alias("estimated_1yr_forward_price_low"),
        round2(F.col("forward_pe_perc_50") * e).alias("estimated_1yr_forward_price_high"),
        round2(val.peg_from_growth(F.col("forward_pe"), growth)).alias("peg_ratio"),
        "latest_date",
    ).orderBy("ticker")
