"""Forward P/E history, quartiles, price bands and the latest valuation.

Everything here groups by ticker (or ticker and date); each aggregate is an
ordinary Spark aggregate with a map-side partial step.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from panelquant.functions import nan_to_null
from panelquant.schemas import VALUATION_COLUMNS


def compact_forward_pe(log: DataFrame) -> DataFrame:
    """Latest scrape batch wins for every (ticker, date) of the forward P/E log.

    Rows equal in (ticker, date, batch_id) are copies, so the greatest
    (batch_id, forward_pe) struct is the winner; compacting the output again
    changes nothing.
    """
    best = log.groupBy("ticker", "date").agg(F.max(F.struct("batch_id", "forward_pe")).alias("m"))
    return best.select("ticker", "date", F.col("m.forward_pe").alias("forward_pe"),
                       F.col("m.batch_id").alias("batch_id"))


def forward_pe_quartiles(history: DataFrame, min_values: int = 4, by: Sequence[str] = ("ticker",)) -> DataFrame:
    """Exact linearly interpolated quartiles of each ticker's forward P/E values (or of each group in ``by``).

    ``history`` is the compacted history.  NaN values are ignored; all three
    outputs are NULL with fewer than ``min_values`` values.  ``percentile``
    buffers a ticker's values, which number one per quarter end.
    """
    v = nan_to_null("forward_pe")
    q = history.groupBy(*by).agg(
        F.count(v).alias("n_values"),
        F.percentile(v, [0.25, 0.5, 0.75]).alias("q"),
    )
    enough = F.col("n_values") >= min_values
    return q.select(
        *by, "n_values",
        *[F.when(enough, F.col("q")[i]).alias(name) for i, name in
          enumerate(["forward_pe_perc_25", "forward_pe_perc_50", "forward_pe_perc_75"])],
    )


def approx_forward_pe_quartiles(history: DataFrame, accuracy: int = 1000, min_values: int = 4) -> DataFrame:
    """Quartiles within a rank error of about n / accuracy, from a bounded-size sketch.

    For histories too large to buffer per ticker; every output is one of the
    ticker's values.
    """
    v = nan_to_null("forward_pe")
    q = history.groupBy("ticker").agg(
        F.count(v).alias("n_values"),
        F.percentile_approx(v, [0.25, 0.5, 0.75], accuracy).alias("q"),
    )
    enough = F.col("n_values") >= min_values
    return q.select(
        "ticker", "n_values",
        *[F.when(enough, F.col("q")[i]).alias(name) for i, name in
          enumerate(["forward_pe_perc_25", "forward_pe_perc_50", "forward_pe_perc_75"])],
    )


def latest_close(bars: DataFrame, as_of: str = "2024-12-31") -> DataFrame:
    """Per ticker, the latest bar date on or before as_of and that date's current close.

    The date filter reaches the scan; one ``max(struct(date, received_at,
    bar_id, close))`` per ticker then gives the current message of the
    latest date, combined map-side so that a heavily printed ticker does not
    skew the shuffle.  A missing latest close stays NULL.
    """
    rows = bars.where(F.col("date") <= F.lit(as_of).cast("date"))
    m = rows.groupBy("ticker").agg(F.max(F.struct("date", "received_at", "bar_id", "close")).alias("m"))
    return m.select("ticker", F.col("m.date").alias("close_date"), nan_to_null("m.close").alias("close"))


def forward_price_band(quotes: DataFrame, quartiles: DataFrame) -> DataFrame:
    """Forward EPS times the 25th and 75th forward P/E percentiles, per quote."""
    q = quartiles.select("ticker", "forward_pe_perc_25", "forward_pe_perc_75")
    return (quotes.select("ticker", "date", "forward_eps").join(q, "ticker", "left")
            .select("ticker", "date", "forward_eps", "forward_pe_perc_25", "forward_pe_perc_75",
                    (F.col("forward_eps") * F.col("forward_pe_perc_25")).alias("band_low"),
                    (F.col("forward_eps") * F.col("forward_pe_perc_75")).alias("band_high")))


def latest_valuation(snapshots: DataFrame) -> DataFrame:
    """Per ticker, each valuation column's latest non-NULL value and the latest date.

    ``max_by(x, date)`` would return NULL when the newest x is NULL, so the
    ordering key is nulled out together with x.
    """
    aggs = [F.max_by(F.col(c), F.when(F.col(c).isNotNull(), F.col("date"))).alias(c) for c in VALUATION_COLUMNS]
    return snapshots.groupBy("ticker").agg(*aggs, F.max("date").alias("latest_date"))


def complete_valuations(latest: DataFrame) -> DataFrame:
    """Tickers whose eight latest values are all present and trailing EPS is positive, by ticker."""
    cond = F.col("trailing_eps") > 0
    for c in VALUATION_COLUMNS:
        cond = cond & F.col(c).isNotNull()
    return latest.where(cond).orderBy("ticker")


def eps_growth(forward_eps: F.Column, trailing_eps: F.Column) -> F.Column:
    """(forward - trailing) / trailing for positive trailing EPS, else NULL."""
    return F.when(trailing_eps > 0, (forward_eps - trailing_eps) / trailing_eps)


def peg_from_growth(forward_pe: F.Column, growth: F.Column) -> F.Column:
    """forward P/E over growth in percent, for positive growth, else NULL."""
    return F.when(growth > 0, forward_pe / (growth * 100))


def eps_growth_peg(complete: DataFrame) -> DataFrame:
    g = eps_growth(F.col("forward_eps"), F.col("trailing_eps"))
    return complete.select("ticker", g.alias("eps_growth"), peg_from_growth(F.col("forward_pe"), g).alias("peg_ratio"))


def one_year_price_band(complete: DataFrame) -> DataFrame:
    """Next year's average EPS estimate times the 25th and the 50th percentile (the median, by design)."""
    e = F.col("analyst_eps_range_avg_p1y")
    return complete.select("ticker",
                           (F.col("forward_pe_perc_25") * e).alias("estimated_1yr_forward_price_low"),
                           (F.col("forward_pe_perc_50") * e).alias("estimated_1yr_forward_price_high"))


def position_in_band(price: F.Column, low: F.Column, high: F.Column) -> F.Column:
    """'Below', 'Above' or 'Within' (bounds inclusive); NULL price gives NULL; Below is tested first."""
    return (F.when(price.isNull(), F.lit(None).cast("string"))
            .when(price < low, F.lit("Below"))
            .when(price > high, F.lit("Above"))
            .otherwise(F.lit("Within")))


def band_position(latest: DataFrame, closes: DataFrame) -> DataFrame:
    """Position of the latest close in each ticker's latest forward price band."""
    banded = latest.where(F.col("estimated_forward_price_low").isNotNull()
                          & F.col("estimated_forward_price_high").isNotNull())
    j = banded.join(closes.select("ticker", F.col("close").alias("price")), "ticker", "left")
    low, high = F.col("estimated_forward_price_low"), F.col("estimated_forward_price_high")
    return j.select("ticker", "price", low.alias("band_low"), high.alias("band_high"),
                    position_in_band(F.col("price"), low, high).alias("position"))


def band_position_history(snapshots: DataFrame, day_closes: DataFrame) -> DataFrame:
    """For every snapshot row with a band, where that day's current close sits in it.

    ``day_closes`` holds (ticker, date, close) of the current bars.
    """
    banded = snapshots.where(F.col("estimated_forward_price_low").isNotNull()
                             & F.col("estimated_forward_price_high").isNotNull())
    j = banded.join(day_closes.select("ticker", "date", F.col("close").alias("price")), ["ticker", "date"], "left")
    low, high = F.col("estimated_forward_price_low"), F.col("estimated_forward_price_high")
    return j.select("ticker", "date", "price", low.alias("band_low"), high.alias("band_high"),
                    position_in_band(F.col("price"), low, high).alias("position"))
