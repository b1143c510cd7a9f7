"""Whether the forward price band foretells returns, judged only by what was known on each day."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from panelquant.operators.adjust import distinct_adjustments
from panelquant.operators.calendar import previous_session, session_index
from panelquant.operators.valuation import forward_pe_quartiles, position_in_band
from panelquant.plans.runs import candidate_rows
from panelquant.sources.bars import current_bars


def known_quartiles(days: DataFrame, log: DataFrame, page_rows: DataFrame) -> DataFrame:
    """Forward P/E quartiles per (ticker, date) of ``days``, from the scrape runs up to the end of that date.

    A ticker's history changes only with a scrape run, so the quartiles are
    computed once per run that was the latest on some date.
    """
    best = candidate_rows(log, page_rows).groupBy("ticker", "date", F.col("c.batch_id").alias("batch_id")).agg(F.max("c").alias("c"))
    until = F.lead("batch_id").over(Window.partitionBy("ticker", "date").orderBy("batch_id"))
    versions = best.where("batch_id is not null").select("ticker", "batch_id", F.col("c.forward_pe").alias("forward_pe"), until.alias("until"))
    end_of_day = (F.date_format("date", "yyyyMMdd").cast("long") * 10000 + 2359).alias("at")
    marks = days.select("ticker", "date", end_of_day, F.lit(None).cast("long").alias("run")).unionByName(
        versions.select("ticker", F.lit(None).cast("date").alias("date"), F.col("batch_id").alias("at"), F.col("batch_id").alias("run")).distinct())
    latest = F.last("run", ignorenulls=True).over(Window.partitionBy("ticker").orderBy("at"))
    dated = marks.withColumn("run", latest).where("date is not null and run is not null").select("ticker", "date", "run")
    history = (dated.select("ticker", "run").distinct().join(versions, "ticker")
               .where("batch_id <= run and (until is null or run < until)"))
    return dated.join(forward_pe_quartiles(history, by=("ticker", "run")), ["ticker", "run"]).drop("run")


def band_backtest(quotes: DataFrame, log: DataFrame, page_rows: DataFrame, bars: DataFrame, sessions: DataFrame,
                  adjustments: DataFrame, horizon: int = 20) -> DataFrame:
    """Where each quote's day closed in the band known then, and the return over the next ``horizon`` sessions.

    ``quotes`` from ``scan_quotes``, ``page_rows`` from ``extract_ratio_table``.  The
    day's close is brought to later units by the adjustments effective in between.
    """
    eps = quotes.select("ticker", "date", "forward_eps").where("forward_eps is not null")
    low, high = (F.col("forward_eps") * F.col(f"forward_pe_perc_{p}") for p in (25, 75))
    banded = (eps.join(known_quartiles(eps.select("ticker", "date"), log, page_rows), ["ticker", "date"])
              .select("ticker", "date", low.alias("band_low"), high.alias("band_high")).where("band_low is not null and band_high is not null"))
    ahead = session_index(sessions).select("session", F.lead("session", horizon).over(Window.orderBy("idx")).alias("later"))
    later = previous_session(sessions).join(ahead, "session").select(F.col("day").alias("date"), "later")
    closes = current_bars(bars, columns=("close",)).select("ticker", "date", F.col("close").alias("price"))
    rows = (banded.join(F.broadcast(later), "date", "left").join(closes, ["ticker", "date"], "left")
            .join(closes.select("ticker", F.col("date").alias("later"), F.col("price").alias("later_price")), ["ticker", "later"], "left"))
    ratio = (rows.select("ticker", "date", "later").join(distinct_adjustments(adjustments), "ticker")
             .where("effective_date > date and effective_date <= later").groupBy("ticker", "date").agg(F.product("ratio").alias("ratio")))
    start = F.col("price") * F.coalesce("ratio", F.lit(1.0))
    return rows.join(ratio, ["ticker", "date"], "left").select(
        "ticker", "date", "band_low", "band_high", "price", position_in_band(F.col("price"), F.col("band_low"), F.col("band_high")).alias("position"),
        F.try_divide(F.col("later_price") - start, start).alias("forward_return"))
