"""Currency conversion of analyst estimates into US dollars."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from panelquant.functions import nan_to_null
from panelquant.schemas import ESTIMATE_PERIODS

TARGET = "USD"


def _pair_close(pairs: DataFrame, fx: DataFrame, base_is_currency: bool, lookback_days: int) -> DataFrame:
    """Close of (currency, USD) or (USD, currency) on the latest valid day in [d - lookback, d].

    Each (currency, d) is expanded to its lookback + 1 calendar days and
    joined on (currency, day) by equality, so no currency's rows are ever
    compared with all of that currency's FX history.
    """
    valid = fx.where(nan_to_null("close").isNotNull())
    if base_is_currency:
        side = valid.where(F.col("quote") == TARGET).select(F.col("base").alias("currency"), F.col("date").alias("fx_date"), "close")
    else:
        side = valid.where(F.col("base") == TARGET).select(F.col("quote").alias("currency"), F.col("date").alias("fx_date"), "close")
    days = pairs.select("currency", "date", F.explode(
        F.sequence(F.date_sub(F.col("date"), lookback_days), F.col("date"))).alias("fx_date"))
    return (days.join(side, ["currency", "fx_date"]).groupBy("currency", "date")
            .agg(F.max(F.struct("fx_date", "close")).getField("close").alias("close")))


def resolve_fx_rate(pairs: DataFrame, fx: DataFrame, lookback_days: int = 6) -> DataFrame:
    """Rate into USD for each distinct (currency, date) of ``pairs``.

    USD itself is 1 ('same'); else the direct (currency, USD) close, a zero
    accepted ('direct'); else 1 over a non-zero (USD, currency) close
    ('inverse'); else 1 ('default').  A close counts on the latest day in the
    lookback window whose close is neither NULL nor NaN.  The joins are
    equi-joins on the currency code and calendar day, and the FX table is
    one row per pair and weekday.
    """
    p = pairs.select("currency", "date").distinct()
    direct = _pair_close(p, fx, True, lookback_days).withColumnRenamed("close", "direct")
    inverse = _pair_close(p, fx, False, lookback_days).withColumnRenamed("close", "inverse")
    j = p.join(direct, ["currency", "date"], "left").join(inverse, ["currency", "date"], "left")
    usable_inverse = F.col("inverse").isNotNull() & (F.col("inverse") != 0)
    rate = (F.when(F.col("currency") == TARGET, F.lit(1.0))
            .when(F.col("direct").isNotNull(), F.col("direct"))
            .when(usable_inverse, 1.0 / F.col("inverse"))
            .otherwise(F.lit(1.0)))
    source = (F.when(F.col("currency") == TARGET, F.lit("same"))
              .when(F.col("direct").isNotNull(), F.lit("direct"))
              .when(usable_inverse, F.lit("inverse"))
              .otherwise(F.lit("default")))
    return j.select("currency", "date", rate.alias("rate"), source.alias("fx_source"))


def normalize_estimates(estimates: DataFrame, quotes: DataFrame, fx: DataFrame) -> DataFrame:
    """Estimates in US dollars at the reporting currency's rate on the estimate date.

    ``estimates`` from ``scan_estimates``; ``quotes`` from ``scan_quotes``
    (its reporting_currency).  Without a quote the currency is USD.
    """
    cur = quotes.select("ticker", "date", F.col("reporting_currency").alias("_rc"))
    e = (estimates.join(cur, ["ticker", "date"], "left")
         .withColumn("currency", F.coalesce("_rc", F.lit(TARGET))).drop("_rc"))
    rates = resolve_fx_rate(e.select("currency", "date"), fx)
    j = e.join(rates, ["currency", "date"], "left")
    return j.select("ticker", "date", "period", "currency", "rate", "fx_source",
                    (F.col("low") * F.col("rate")).alias("low_usd"),
                    (F.col("high") * F.col("rate")).alias("high_usd"),
                    (F.col("avg") * F.col("rate")).alias("avg_usd"))


def pivot_estimates(normalized: DataFrame) -> DataFrame:
    """Four periods times low, high and avg as twelve analyst_eps_range_* columns."""
    aggs = []
    for p in ESTIMATE_PERIODS:
        label = p.replace("+", "p")
        for stat in ("low", "high", "avg"):
            aggs.append(F.max(F.when(F.col("period") == p, F.col(f"{stat}_usd")))
                        .alias(f"analyst_eps_range_{stat}_{label}"))
    return normalized.groupBy("ticker", "date").agg(*aggs)

