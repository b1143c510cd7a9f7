"""Reviews of stored results: what changed, what is missing, and how well signals did.

All of them compare a ticker's rows in date order or a session's tickers with
each other, so they shuffle by ticker or by session and never pair rows freely.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from panelquant.functions import nan_to_null
from panelquant.functions.cleaning import fx_symbol
from panelquant.operators.adjust import distinct_adjustments
from panelquant.operators.calendar import previous_session, row_partitions, session_index
from panelquant.operators.fx import TARGET, resolve_fx_rate
from panelquant.operators.ranking import TIE_DECIMALS
from panelquant.schemas import SNAPSHOT_COLUMNS, VALUATION_COLUMNS
from panelquant.sources import pages as pg
from panelquant.sources.bars import current_bars

PAGE_BASE_URL = "https://ratios.example.net/term/forward-pe/"
SLOTS = 5


def snapshot_changes(snapshots: DataFrame, tolerance: float = 1e-9) -> DataFrame:
    """One row per snapshot value that differs from the ticker's previous snapshot date.

    Values differ when one of them is NULL, or by more than ``tolerance`` of
    the larger one.
    """
    values = SNAPSHOT_COLUMNS[2:]
    before = F.lag(F.struct("date", *values)).over(Window.partitionBy("ticker").orderBy("date"))
    rows = snapshots.select("ticker", "date", *values, before.alias("_old")).where("_old is not null")
    pairs = F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(f"_old.{c}").alias("previous_value"), F.col(c).alias("value"))
                      for c in values])

    def changed(p: Column) -> Column:
        old, new = p["previous_value"], p["value"]
        return F.coalesce(F.abs(old - new) > tolerance * F.greatest(F.abs(old), F.abs(new)), old.isNotNull() | new.isNotNull())

    return (rows.select("ticker", "date", F.col("_old.date").alias("previous_date"), F.explode(F.filter(pairs, changed)).alias("p"))
            .select("ticker", "date", "p.column_name", "previous_date", "p.previous_value", "p.value"))


def price_band_alerts(positions: DataFrame, follows: DataFrame, lists: DataFrame) -> DataFrame:
    """A row per account, followed list and listed ticker for each change of the ticker's place in its price band.

    ``positions`` from ``band_position_history``, ``lists`` from ``parse_watchlist``.
    """
    before = F.lag(F.struct("date", "position")).over(Window.partitionBy("ticker").orderBy("date"))
    crossings = (positions.where("position is not null").withColumn("_old", before)
                 .where(F.col("_old.position") != F.col("position")))
    listed = lists.select("name", "ticker").distinct()
    return (crossings.join(listed, "ticker").join(follows.select("account_id", "name").distinct(), "name")
            .select("account_id", "name", "ticker", "date", "position", F.col("_old.date").alias("previous_date"),
                    F.col("_old.position").alias("previous_position"), "price", "band_low", "band_high"))


def fetch_plan(lists: DataFrame, stored_pages: DataFrame, quotes: DataFrame, fx: DataFrame,
               base_url: str = PAGE_BASE_URL) -> DataFrame:
    """Page addresses of all listed tickers and FX symbols of the latest quotes, each with the reason to fetch it.

    Only each ticker's latest stored page is parsed.  ``quotes`` from ``scan_quotes``.
    """
    last = stored_pages.groupBy("ticker").agg(F.max(F.struct("batch_id", "fetched_at", "page_id")).alias("m"))
    latest = stored_pages.join(last.select(F.col("m.page_id").alias("page_id")), "page_id", "left_semi")
    failed = pg.page_rejects(pg.parsed_pages(latest)).select("ticker", F.lit(True).alias("_failed")).distinct()
    reason = (F.when(F.col("m").isNull(), F.lit("new")).when(F.col("_failed"), F.lit("retry")).otherwise(F.lit("refresh")))
    pages = (lists.select("ticker").distinct().join(last, "ticker", "left").join(failed, "ticker", "left")
             .select(F.lit("page").alias("kind"), F.concat(F.lit(base_url), F.col("ticker")).alias("source_key"), reason.alias("reason")))
    newest = quotes.select(F.max("date").alias("date"))
    pairs = quotes.join(newest, "date", "left_semi").select(F.col("reporting_currency").alias("currency"), "date")
    rates = resolve_fx_rate(pairs, fx).where(F.col("currency") != TARGET)
    row = lambda key, why: F.struct(key.alias("source_key"), F.lit(why).alias("reason"))
    direct = row(fx_symbol("currency", F.lit(TARGET)), "refresh")
    # Without a direct rate the pair is needed the other way round as well.
    fallback = row(fx_symbol(F.lit(TARGET), "currency"), "fallback")
    needed = F.when(F.col("fx_source") == "direct", F.array(direct)).otherwise(F.array(direct, fallback))
    return pages.unionByName(rates.select(F.explode(needed).alias("k")).select(F.lit("fx").alias("kind"), "k.source_key", "k.reason"))


def valuation_gaps(lists: DataFrame, latest: DataFrame, quotes: DataFrame, log: DataFrame) -> DataFrame:
    """Per watchlist and ticker: whether the price report covers it, and which inputs are missing.

    ``latest`` from ``latest_valuation``; ``quotes`` and ``log`` are the landed tables.
    """
    dates = lambda df, name: df.groupBy("ticker").agg(F.countDistinct("date").alias(name))
    missing = F.filter(F.array(*[F.when(F.col(c).isNull(), F.lit(c)) for c in VALUATION_COLUMNS]), lambda c: c.isNotNull())
    facts = (lists.select("ticker").distinct().join(latest, "ticker", "left").join(dates(quotes, "n_quote_dates"), "ticker", "left")
             .join(dates(log, "n_history"), "ticker", "left")
             .select("ticker", missing.alias("missing"), (F.col("trailing_eps") <= 0).alias("no_profit"),
                     *[F.coalesce(c, F.lit(0)).cast("long").alias(c) for c in ("n_quote_dates", "n_history")]))
    reported = (F.size("missing") == 0) & ~F.coalesce("no_profit", F.lit(True))
    return (lists.select("name", "ticker").distinct().join(facts, "ticker")
            .select("name", "ticker", reported.alias("reported"), "n_quote_dates", "n_history", "missing", "no_profit"))


def with_forward_returns(rows: DataFrame, bars: DataFrame, sessions: DataFrame, adjustments: DataFrame) -> DataFrame:
    """``rows`` (session, ticker, ...) with ``forward_return``, the return over that session.

    The earlier close is brought to the session's units by the adjustments that
    became effective since; each is assigned to the first session on or after its date.
    """
    closes = (current_bars(bars, columns=("close",), partitions=row_partitions(bars))
              .select("ticker", F.col("date").alias("session"), nan_to_null("close").alias("close")))
    day = session_index(sessions).select(F.col("next_session").alias("session"), F.col("session").alias("_before")).where("session is not null")
    first_on = previous_session(sessions).select(F.col("day").alias("effective_date"),
                                                 F.when(F.col("is_session"), F.col("session")).otherwise(F.col("next_session")).alias("session"))
    ratio = (distinct_adjustments(adjustments).join(first_on, "effective_date").groupBy("ticker", "session")
             .agg(F.product("ratio").alias("_ratio")))
    before = closes.select("ticker", F.col("session").alias("_before"), F.col("close").alias("_c0"))
    current = closes.withColumnRenamed("close", "_c1").join(ratio, ["ticker", "session"], "left")
    joined = (rows.join(F.broadcast(day), "session", "left").join(current, ["ticker", "session"], "left")
              .join(before, ["ticker", "_before"], "left"))
    c0 = F.col("_c0") * F.coalesce("_ratio", F.lit(1.0))
    return joined.withColumn("forward_return", F.try_divide(F.col("_c1") - c0, c0)).select(*rows.columns, "forward_return")


def signal_backtest(signals: DataFrame, bars: DataFrame, sessions: DataFrame, adjustments: DataFrame, rsi_below: float = 20.0,
                    rsi_above: float = 80.0) -> DataFrame:
    """The return over each session of the tickers in its buy and sell slots."""
    size = signals.groupBy("session").agg(F.count("*").alias("_n"))
    sides = F.filter(F.array(F.when(F.col("rank") <= SLOTS, F.lit("buy")), F.when(F.col("rank") > F.col("_n") - SLOTS, F.lit("sell"))),
                     lambda s: s.isNotNull())
    slots = (signals.select("session", "ticker", "rank", "rsi").join(F.broadcast(size), "session")
             .withColumn("side", F.explode(sides)).drop("_n"))
    triggered = F.when(F.col("side") == "buy", F.col("rsi") < rsi_below).otherwise(F.col("rsi") > rsi_above)
    return with_forward_returns(slots, bars, sessions, adjustments).select(
        "session", "side", "ticker", "rank", "rsi", F.coalesce(triggered, F.lit(False)).alias("triggered"), "forward_return")


def factor_evaluation(values: DataFrame, factors: list[str]) -> DataFrame:
    """Rank correlation of each factor with ``forward_return`` among a session's tickers.

    Tied values share their mean rank; values equal to TIE_DECIMALS decimals are tied.
    """
    stacked = values.select("session", "forward_return", F.explode(F.array(*[
        F.struct(F.lit(f).alias("factor"), F.col(f).cast("double").alias("value")) for f in factors])).alias("f")).select(
        "session", "f.factor", F.round("f.value", TIE_DECIMALS).alias("value"), F.round("forward_return", TIE_DECIMALS).alias("gain"))
    # Rows that lack a value stay, so that a session without any pair has a row too; they are ranked apart.
    both = F.col("value").isNotNull() & F.col("gain").isNotNull()
    group = Window.partitionBy("session", "factor", "both")

    def mean_rank(c: str) -> Column:
        ordered = group.orderBy(c)
        # The running count includes all rows tied with the current one, so it is the last rank of a tie.
        return F.when(F.col("both"), (F.rank().over(ordered) + F.count("*").over(ordered)) / 2)

    ranked = stacked.withColumn("both", both).select("session", "factor", mean_rank("value").alias("x"), mean_rank("gain").alias("y"))
    return ranked.groupBy("session", "factor").agg(
        F.count("x").alias("n"), F.try_divide(F.covar_pop("x", "y"), F.stddev_pop("x") * F.stddev_pop("y")).alias("ic"))
