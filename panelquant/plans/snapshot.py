"""The 26-column valuation snapshot per ticker and quote date.

One plan joins the current quote of every (ticker, date) with its five-year
P/E range, its US-dollar analyst ranges, the ticker's forward P/E quartiles
and the forward price band.  The quote, range and estimate sides are all
keyed (ticker, date), so Spark joins them on one hash partitioning.
"""

from __future__ import annotations

from dataclasses import dataclass, replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from panelquant.operators.fundamentals import daily_pe, pe_range_by_date, quarterly_eps, ttm_eps
from panelquant.operators.fx import normalize_estimates, pivot_estimates
from panelquant.operators.valuation import compact_forward_pe, forward_pe_quartiles
from panelquant.schemas import SNAPSHOT_COLUMNS
from panelquant.sources.bars import current_bars
from panelquant.sources.quotes import scan_estimates, scan_quotes
from panelquant.sources.statements import scan_statement_items
from panelquant.sources.tables import read_table


@dataclass
class ValuationInputs:
    quotes: DataFrame
    estimates: DataFrame
    fx: DataFrame
    statements: DataFrame
    bars: DataFrame
    forward_pe_history: DataFrame  # compacted: one row per (ticker, date)

    @classmethod
    def from_tables(cls, spark: SparkSession, root: str, history: DataFrame | None = None) -> "ValuationInputs":
        log = read_table(spark, root, "forward_pe_log")
        return cls(
            quotes=read_table(spark, root, "quotes"),
            estimates=read_table(spark, root, "analyst_estimates"),
            fx=read_table(spark, root, "fx_rates"),
            statements=read_table(spark, root, "statements"),
            bars=read_table(spark, root, "daily_bars"),
            forward_pe_history=history if history is not None else compact_forward_pe(log),
        )

    def for_tickers(self, tickers: DataFrame) -> "ValuationInputs":
        """The inputs of the given tickers only, so nothing is computed for others."""
        own = lambda df: df.join(tickers, "ticker", "left_semi")
        return replace(self, quotes=own(self.quotes), estimates=own(self.estimates), statements=own(self.statements),
                       bars=own(self.bars), forward_pe_history=own(self.forward_pe_history))


def daily_pe_from_tables(bars: DataFrame, statements: DataFrame) -> DataFrame:
    closes = current_bars(bars, columns=("close",)).select("ticker", "date", "close")
    ttm = ttm_eps(quarterly_eps(scan_statement_items(statements)))
    return daily_pe(closes, ttm)


def _bars_for_range(quotes: DataFrame, bars: DataFrame, quotes_filter: F.Column | None,
                    months: int = 60) -> DataFrame:
    """Bars from the start of the earliest quote's P/E window on; the bound reaches the scan as a literal.

    Statements are never date-filtered: a TTM from before the window still
    applies to its first days.
    """
    q = quotes if quotes_filter is None else quotes.where(quotes_filter)
    first = q.agg(F.min("date")).first()[0]
    if first is None:
        return bars
    return bars.where(F.col("date") > F.add_months(F.lit(first), -months))


def valuation_snapshot(inp: ValuationInputs, quotes_filter: F.Column | None = None) -> DataFrame:
    """Snapshot rows for every current quote (optionally only quote dates matching ``quotes_filter``).

    ``quotes_filter`` may reference only the ``date`` column.
    """
    q = scan_quotes(inp.quotes)
    if quotes_filter is not None:
        q = q.where(quotes_filter)
    pe = daily_pe_from_tables(_bars_for_range(inp.quotes, inp.bars, quotes_filter), inp.statements)
    rng = pe_range_by_date(pe, q.select("ticker", "date"))
    # The filter names only ``date``, a key of the estimates too, so it prunes them as well.
    est_in = inp.estimates if quotes_filter is None else inp.estimates.where(quotes_filter)
    est = pivot_estimates(normalize_estimates(scan_estimates(est_in), q, inp.fx))
    quart = forward_pe_quartiles(inp.forward_pe_history).drop("n_values")
    snap = (q.join(rng, ["ticker", "date"], "left")
            .join(est, ["ticker", "date"], "left")
            .join(quart, "ticker", "left")
            .withColumn("estimated_forward_price_low", F.col("forward_eps") * F.col("forward_pe_perc_25"))
            .withColumn("estimated_forward_price_high", F.col("forward_eps") * F.col("forward_pe_perc_75"))
            .withColumn("peg_ratio", F.col("trailing_peg_ratio")))
    return snap.select(*SNAPSHOT_COLUMNS)
