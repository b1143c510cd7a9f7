"""One entry point per named query: ``job(spark, root, **params) -> DataFrame``.

``root`` is the folder holding the landed tables as ``<name>.parquet``.  Each
job reads whole tables (Catalyst prunes columns and pushes filters into the
scan) and returns a lazy DataFrame; jobs that maintain tables write them
under the session's checkpoint folder first and return what they read back.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from panelquant.operators import adjust as adjop
from panelquant.operators import calendar as cal
from panelquant.operators import indicators as ind
from panelquant.operators import orders as ordop
from panelquant.operators import quality
from panelquant.operators import ranking as rk
from panelquant.operators.factors import TableFactor, TopFlag, WindowFactor
from panelquant.operators.factors import custom_factor as _custom_factor
from panelquant.operators.factors import factor_table as _factor_table
from panelquant.operators import fundamentals as fund
from panelquant.operators import fx as fxop
from panelquant.operators import valuation as val
from panelquant.config import checkpoint_root, warehouse
from panelquant.plans import loads, reviews, runs
from panelquant.plans import risk
from panelquant.plans import signals as sig
from panelquant.plans import storage as st
from panelquant.plans.bands import band_backtest as _band_backtest
from panelquant.plans.cleanup import stale_versions as _stale_versions
from panelquant.plans.forecast import return_forecast as _return_forecast
from panelquant.plans.revisions import signal_revisions as _signal_revisions
from panelquant.plans.store import Store
from panelquant.plans.simulation import build_market
from panelquant.plans.simulation import strategy_backtest as _strategy_backtest
from panelquant.plans.report import forward_price_report_from
from panelquant.plans.snapshot import ValuationInputs, daily_pe_from_tables
from panelquant.plans.snapshot import valuation_snapshot as build_snapshot
from panelquant.sources import bars as barsrc
from panelquant.sources import quotes as quotesrc
from panelquant.sources import pages
from panelquant.sources.portfolio import load_portfolio as _load_portfolio
from panelquant.sources.portfolio import portfolio_rejects as _portfolio_rejects
from panelquant.sources.portfolio import typed_accounts, typed_positions
from panelquant.sources.statements import scan_statement_items as _scan_items
from panelquant.sources.tables import read_table
from panelquant.sources.watchlists import parse_watchlist as _parse_watchlist

DEFAULT_PRICE_DATE = "2024-12-31"


def _t(spark: SparkSession, root: str, name: str) -> DataFrame:
    return read_table(spark, root, name)


# ---------------------------------------------------------------- bar scans

def scan_bars(spark: SparkSession, root: str, start: str = "2019-01-02", end: str = "2024-12-31",
              columns: tuple[str, ...] = ("close", "volume")) -> DataFrame:
    return barsrc.scan_bars(_t(spark, root, "daily_bars"), start, end, columns)


def latest_close(spark: SparkSession, root: str, as_of: str = DEFAULT_PRICE_DATE) -> DataFrame:
    return val.latest_close(_t(spark, root, "daily_bars"), as_of)


# ---------------------------------------------------------------- statements and P/E

def scan_statement_items(spark: SparkSession, root: str) -> DataFrame:
    return _scan_items(_t(spark, root, "statements"))


def quarterly_eps(spark: SparkSession, root: str) -> DataFrame:
    return fund.quarterly_eps(_scan_items(_t(spark, root, "statements")))


def ttm_eps(spark: SparkSession, root: str) -> DataFrame:
    return fund.ttm_eps(fund.quarterly_eps(_scan_items(_t(spark, root, "statements"))))


def daily_pe(spark: SparkSession, root: str) -> DataFrame:
    return daily_pe_from_tables(_t(spark, root, "daily_bars"), _t(spark, root, "statements"))


def historical_pe_range(spark: SparkSession, root: str, as_of: str = DEFAULT_PRICE_DATE) -> DataFrame:
    end = F.lit(as_of).cast("date")
    bars = _t(spark, root, "daily_bars").where((F.col("date") > F.add_months(end, -60)) & (F.col("date") <= end))
    pe = daily_pe_from_tables(bars, _t(spark, root, "statements"))
    return fund.historical_pe_range(pe, bars, as_of)


# ---------------------------------------------------------------- quotes, estimates, FX

def scan_quotes(spark: SparkSession, root: str) -> DataFrame:
    return quotesrc.scan_quotes(_t(spark, root, "quotes"))


def scan_estimates(spark: SparkSession, root: str) -> DataFrame:
    return quotesrc.scan_estimates(_t(spark, root, "analyst_estimates"))


def resolve_fx_rate(spark: SparkSession, root: str) -> DataFrame:
    q = quotesrc.scan_quotes(_t(spark, root, "quotes"))
    pairs = q.select(F.col("reporting_currency").alias("currency"), "date")
    return fxop.resolve_fx_rate(pairs, _t(spark, root, "fx_rates"))


def normalize_estimates(spark: SparkSession, root: str) -> DataFrame:
    return fxop.normalize_estimates(quotesrc.scan_estimates(_t(spark, root, "analyst_estimates")),
                                    quotesrc.scan_quotes(_t(spark, root, "quotes")), _t(spark, root, "fx_rates"))


def pivot_estimates(spark: SparkSession, root: str) -> DataFrame:
    return fxop.pivot_estimates(normalize_estimates(spark, root))


# ---------------------------------------------------------------- forward P/E history

def compact_forward_pe_view(spark: SparkSession, root: str) -> DataFrame:
    """The compacted forward P/E history, computed on read."""
    return val.compact_forward_pe(_t(spark, root, "forward_pe_log"))


def forward_pe_quartiles(spark: SparkSession, root: str) -> DataFrame:
    return val.forward_pe_quartiles(compact_forward_pe_view(spark, root))


def approx_forward_pe_quartiles(spark: SparkSession, root: str) -> DataFrame:
    return val.approx_forward_pe_quartiles(compact_forward_pe_view(spark, root))


def forward_price_band(spark: SparkSession, root: str) -> DataFrame:
    q = quotesrc.scan_quotes(_t(spark, root, "quotes"))
    return val.forward_price_band(q, forward_pe_quartiles(spark, root))


# ---------------------------------------------------------------- snapshots and reports

def valuation_snapshot_view(spark: SparkSession, root: str) -> DataFrame:
    """Snapshot rows of every quote date, computed from the landed tables."""
    return build_snapshot(ValuationInputs.from_tables(spark, root))


def valuation_snapshot(spark: SparkSession, root: str) -> DataFrame:
    """Snapshot rows of every quote date, written to the snapshot table (each date replaced whole)."""
    wh = warehouse(spark, root, "valuation_snapshot")
    runs.write_snapshot_dates(valuation_snapshot_view(spark, root), wh)
    return runs.read_snapshots(spark, wh)


def watchlist_snapshot(spark: SparkSession, root: str, list_name: str | None = None) -> DataFrame:
    wl = _t(spark, root, "watchlists")
    if list_name is None:
        chosen = wl.agg(F.min("name").alias("name"))
        wl = wl.join(chosen, "name", "left_semi")
    else:
        wl = wl.where(F.col("name") == list_name)
    members = _parse_watchlist(wl).select("ticker").distinct()
    return build_snapshot(ValuationInputs.from_tables(spark, root).for_tickers(members))


def latest_valuation(spark: SparkSession, root: str) -> DataFrame:
    return val.latest_valuation(valuation_snapshot_view(spark, root))


def complete_valuations(spark: SparkSession, root: str) -> DataFrame:
    return val.complete_valuations(latest_valuation(spark, root))


def eps_growth_peg(spark: SparkSession, root: str) -> DataFrame:
    return val.eps_growth_peg(complete_valuations(spark, root))


def one_year_price_band(spark: SparkSession, root: str) -> DataFrame:
    return val.one_year_price_band(complete_valuations(spark, root))


def band_position(spark: SparkSession, root: str, as_of: str = DEFAULT_PRICE_DATE) -> DataFrame:
    return val.band_position(latest_valuation(spark, root), latest_close(spark, root, as_of))


def band_position_history(spark: SparkSession, root: str) -> DataFrame:
    closes = barsrc.current_bars(_t(spark, root, "daily_bars"), columns=("close",))
    return val.band_position_history(valuation_snapshot_view(spark, root), closes)


def forward_price_report(spark: SparkSession, root: str, as_of: str = DEFAULT_PRICE_DATE) -> DataFrame:
    return forward_price_report_from(complete_valuations(spark, root), latest_close(spark, root, as_of))


# ---------------------------------------------------------------- portfolio and watchlists

def load_portfolio(spark: SparkSession, root: str) -> DataFrame:
    """Typed positions; values that can't be used are written to the job's rejects table."""
    st.replace_table(portfolio_rejects(spark, root), f"{warehouse(spark, root, 'load_portfolio')}/rejects")
    return _load_portfolio(_t(spark, root, "accounts"), _t(spark, root, "positions"))


def portfolio_rejects(spark: SparkSession, root: str) -> DataFrame:
    return _portfolio_rejects(_t(spark, root, "accounts"), _t(spark, root, "positions"))


def parse_watchlist(spark: SparkSession, root: str) -> DataFrame:
    return _parse_watchlist(_t(spark, root, "watchlists"), _t(spark, root, "daily_bars"))


# ---------------------------------------------------------------- calendar and grid

DEFAULT_SIGNAL_DATE = "2024-12-30"


def previous_session(spark: SparkSession, root: str) -> DataFrame:
    return cal.previous_session(_t(spark, root, "sessions"))


def session_grid(spark: SparkSession, root: str) -> DataFrame:
    g = cal.session_grid(_t(spark, root, "daily_bars"), _t(spark, root, "sessions"))
    return g.select("ticker", "session", "close", "volume", "has_bar")


def adjust_bars(spark: SparkSession, root: str) -> DataFrame:
    cur = barsrc.current_bars(_t(spark, root, "daily_bars"), columns=("close", "volume"))
    return adjop.adjust_bars(cur, _t(spark, root, "adjustments"))


def _grid(spark: SparkSession, root: str) -> DataFrame:
    """The session grid, its tickers dealt into partitions that one task's windows can hold."""
    bars, sessions = _t(spark, root, "daily_bars"), _t(spark, root, "sessions")
    index = cal.session_index(sessions)
    lives = cal.ticker_lives(bars, index)
    partitions = cal.grid_partitions(lives)
    grid = cal.session_grid(bars, sessions, lives=lives, index=index, partitions=partitions)
    return grid if partitions is None else grid.repartition(partitions, "ticker")


def returns(spark: SparkSession, root: str) -> DataFrame:
    c = F.col("close")
    return _grid(spark, root).select("ticker", "session", ind.returns(c, 2).alias("return_w2"),
                                     ind.returns(c, 10).alias("return_w10"))


def average_dollar_volume(spark: SparkSession, root: str) -> DataFrame:
    return _grid(spark, root).select(
        "ticker", "session", ind.average_dollar_volume(F.col("close") * F.col("volume")).alias("adv_5"))


def rsi_history(spark: SparkSession, root: str) -> DataFrame:
    return _grid(spark, root).select("ticker", "session", ind.rsi(F.col("close")).alias("rsi"))


def bollinger_bands(spark: SparkSession, root: str) -> DataFrame:
    lower, middle, upper = ind.bollinger(F.col("close"))
    return _grid(spark, root).select("ticker", "session", lower.alias("lower"), middle.alias("middle"),
                                     upper.alias("upper"))


def macd_signal(spark: SparkSession, root: str) -> DataFrame:
    return _grid(spark, root).select("ticker", "session", ind.macd_signal(F.col("close")).alias("macd_signal"))


def macd_seeded(spark: SparkSession, root: str) -> DataFrame:
    g = _grid(spark, root).select("ticker", "idx", "session", "close")
    out = _custom_factor(g, ind.seeded_macd_numpy, ["close"], 120, ["macd_line", "macd_seeded_signal", "macd_hist"])
    return out.select("ticker", "session", "macd_line", "macd_seeded_signal", "macd_hist")


def _z_grid(spark: SparkSession, root: str) -> DataFrame:
    r = ind.returns(F.col("close"), 10)
    g = _grid(spark, root).select("ticker", "idx", "session", r.alias("return_w10"))
    return ind.with_mean_reversion(g, "return_w10", "z")


def mean_reversion(spark: SparkSession, root: str) -> DataFrame:
    return _z_grid(spark, root).select("ticker", "session", "return_w10", "z")


def short_candidates(spark: SparkSession, root: str) -> DataFrame:
    return rk.short_flags(_z_grid(spark, root).select("ticker", "session", "z"))


def liquidity_universe(spark: SparkSession, root: str) -> DataFrame:
    adv = _grid(spark, root).select(
        "ticker", "session", ind.average_dollar_volume(F.col("close") * F.col("volume")).alias("adv_5"))
    return rk.liquidity_universe(adv)


def custom_factor(spark: SparkSession, root: str) -> DataFrame:
    """The seeded MACD histogram, evaluated through the user-factor extension point."""
    g = _grid(spark, root).select("ticker", "idx", "session", "close")
    out = _custom_factor(g, lambda w: ind.seeded_macd_numpy(w)[:, 2], ["close"], 120, ["value"])
    return out.select("ticker", "session", "value")


def factor_table(spark: SparkSession, root: str, start: str | None = None, end: str | None = None) -> DataFrame:
    """A factor set like the daily report's: returns, RSI, dollar volume, z-score and two top-k flags.

    Prices and volumes are adjusted for splits and dividends.  A date range
    reads only its sessions and those that the longest window looks back to.
    """
    g = sig.adjusted_grid(*_signal_inputs(spark, root), start, end)
    factors = {
        "return_w2": WindowFactor(lambda c: ind.returns(c["close"], 2), ("close",)),
        "return_w10": WindowFactor(lambda c: ind.returns(c["close"], 10), ("close",)),
        "rsi": WindowFactor(lambda c: ind.rsi(c["close"]), ("close",)),
        "adv_5": WindowFactor(lambda c: ind.average_dollar_volume(c["dollar_volume"]), ("dollar_volume",)),
        "z": TableFactor(lambda df, name: ind.with_mean_reversion(df, "return_w10", name), ("return_w10",)),
        "shorts": TopFlag("z", 2),
        "liquid": TopFlag("adv_5", 10),
    }
    return _factor_table(g, factors).where("in_range").drop("idx", "close", "dollar_volume", "in_range")


# ---------------------------------------------------------------- signal report

def _signal_inputs(spark: SparkSession, root: str) -> tuple[DataFrame, DataFrame, DataFrame]:
    return _t(spark, root, "daily_bars"), _t(spark, root, "sessions"), _t(spark, root, "adjustments")


def daily_signals(spark: SparkSession, root: str, as_of: str = DEFAULT_SIGNAL_DATE) -> DataFrame:
    bars, sessions, adjustments = _signal_inputs(spark, root)
    return sig.signal_rows(bars, sessions, adjustments, sig.range_for_as_of(sessions, as_of))


def signal_history_view(spark: SparkSession, root: str, start: str | None = None, end: str | None = None) -> DataFrame:
    """Report rows for every label session in [start, end] (default: all sessions but the first)."""
    bars, sessions, adjustments = _signal_inputs(spark, root)
    return sig.signal_rows(bars, sessions, adjustments, sig.resolve_range(sessions, start, end))


def rank_by_rsi(spark: SparkSession, root: str, as_of: str = DEFAULT_SIGNAL_DATE) -> DataFrame:
    return rk.rank_by_rsi(daily_signals(spark, root, as_of))


def rsi_extremes(spark: SparkSession, root: str, as_of: str = DEFAULT_SIGNAL_DATE) -> DataFrame:
    return rk.rsi_extremes(rk.rank_by_rsi(daily_signals(spark, root, as_of)))


# ---------------------------------------------------------------- bar feed quality and pages

def bar_quality(spark: SparkSession, root: str) -> DataFrame:
    return quality.bar_quality(_t(spark, root, "daily_bars"), _t(spark, root, "sessions"))


def _parsed_pages(spark: SparkSession, root: str) -> DataFrame:
    return pages.parsed_pages(_t(spark, root, "ratio_pages"))


def page_status(spark: SparkSession, root: str) -> DataFrame:
    return pages.page_status(_parsed_pages(spark, root))


def extract_ratio_table(spark: SparkSession, root: str) -> DataFrame:
    return pages.extract_ratio_table(_parsed_pages(spark, root)).drop("fetched_at")


def page_rejects(spark: SparkSession, root: str) -> DataFrame:
    return pages.page_rejects(_parsed_pages(spark, root))


# ---------------------------------------------------------------- portfolio against signals

def _flat_signals(spark: SparkSession, root: str, as_of: str) -> DataFrame:
    return sig.flatten_bollinger(daily_signals(spark, root, as_of))


def held_signals(spark: SparkSession, root: str, as_of: str = DEFAULT_SIGNAL_DATE) -> DataFrame:
    portfolio = _load_portfolio(_t(spark, root, "accounts"), _t(spark, root, "positions"))
    return ordop.held_signals(portfolio, _flat_signals(spark, root, as_of))


def _slots_and_signals(spark: SparkSession, root: str, as_of: str) -> tuple[DataFrame, DataFrame]:
    s = _flat_signals(spark, root, as_of).checkpoint()
    return rk.rsi_extremes(rk.rank_by_rsi(s)), s


def sell_orders(spark: SparkSession, root: str, as_of: str = DEFAULT_SIGNAL_DATE) -> DataFrame:
    wh = warehouse(spark, root, "sell_orders")
    slots, s = _slots_and_signals(spark, root, as_of)
    pos = typed_positions(_t(spark, root, "positions"))
    orders, rejects = ordop.sell_orders(slots, pos, s)
    st.replace_table(rejects, f"{wh}/rejects")
    return orders


def buy_orders(spark: SparkSession, root: str, as_of: str = DEFAULT_SIGNAL_DATE) -> DataFrame:
    wh = warehouse(spark, root, "buy_orders")
    slots, s = _slots_and_signals(spark, root, as_of)
    acc = typed_accounts(_t(spark, root, "accounts"))
    orders, rejects = ordop.buy_orders(slots, acc, s)
    st.replace_table(rejects, f"{wh}/rejects")
    return orders


# ---------------------------------------------------------------- jobs that keep tables

def shared_store(spark: SparkSession, root: str) -> Store:
    """The tables that jobs over ``root`` hand to each other."""
    return Store(spark, warehouse(spark, root, "store"))


def ingest_bars(spark: SparkSession, root: str) -> DataFrame:
    return runs.ingest_bars(spark, root, warehouse(spark, root, "ingest_bars"))


def append_history(spark: SparkSession, root: str) -> DataFrame:
    return runs.append_history(spark, root, warehouse(spark, root, "append_history"))


def compact_forward_pe(spark: SparkSession, root: str) -> DataFrame:
    return runs.compact_forward_pe(spark, root, warehouse(spark, root, "compact_forward_pe"))


def ingest_forward_pe(spark: SparkSession, root: str) -> DataFrame:
    return runs.ingest_forward_pe(spark, root, warehouse(spark, root, "ingest_forward_pe"))


def replace_snapshot_date(spark: SparkSession, root: str, as_of: str | None = None) -> DataFrame:
    return runs.replace_snapshot_date(spark, root, warehouse(spark, root, "replace_snapshot_date"), as_of)


def backfill_snapshots(spark: SparkSession, root: str) -> DataFrame:
    return runs.backfill_snapshots(spark, root, warehouse(spark, root, "backfill_snapshots"))


def valuation_run(spark: SparkSession, root: str, as_of: str = DEFAULT_PRICE_DATE) -> DataFrame:
    return runs.valuation_run(spark, root, warehouse(spark, root, "valuation_run"), as_of)


def store_signals(spark: SparkSession, root: str, as_of: str = DEFAULT_SIGNAL_DATE) -> DataFrame:
    return runs.store_signals(shared_store(spark, root), root, as_of)


def order_plan(spark: SparkSession, root: str, as_of: str = DEFAULT_SIGNAL_DATE) -> DataFrame:
    return runs.order_plan(spark, root, warehouse(spark, root, "orders"), as_of, shared_store(spark, root))


def replace_orders(spark: SparkSession, root: str, as_of: str = DEFAULT_SIGNAL_DATE) -> DataFrame:
    return runs.replace_orders(spark, root, warehouse(spark, root, "orders"), as_of, shared_store(spark, root))


def trading_run(spark: SparkSession, root: str, as_of: str = DEFAULT_SIGNAL_DATE) -> DataFrame:
    return runs.trading_run(spark, root, warehouse(spark, root, "orders"), as_of, shared_store(spark, root))


def signal_history(spark: SparkSession, root: str, start: str | None = None, end: str | None = None) -> DataFrame:
    return runs.signal_history(spark, root, warehouse(spark, root, "signal_history"), start, end)


def build_store(spark: SparkSession, root: str) -> DataFrame:
    return loads.build_store(shared_store(spark, root), root)


def daily_load(spark: SparkSession, root: str, cuts: tuple[str, ...] = loads.CUTS) -> DataFrame:
    """The whole history in several loads, in a store of its own."""
    return loads.daily_load(Store(spark, warehouse(spark, root, "daily_load")), root, cuts)


def stale_versions(spark: SparkSession, root: str) -> DataFrame:
    return _stale_versions(_t(spark, root, "table_files"), _t(spark, root, "table_readers"))


# ---------------------------------------------------------------- reviews

def snapshot_changes(spark: SparkSession, root: str) -> DataFrame:
    return reviews.snapshot_changes(valuation_snapshot_view(spark, root))


def price_band_alerts(spark: SparkSession, root: str) -> DataFrame:
    return reviews.price_band_alerts(band_position_history(spark, root), _t(spark, root, "account_watchlists"),
                                     _parse_watchlist(_t(spark, root, "watchlists")))


def fetch_plan(spark: SparkSession, root: str, base_url: str = reviews.PAGE_BASE_URL) -> DataFrame:
    return reviews.fetch_plan(_parse_watchlist(_t(spark, root, "watchlists")), _t(spark, root, "ratio_pages"),
                              scan_quotes(spark, root), _t(spark, root, "fx_rates"), base_url)


def valuation_gaps(spark: SparkSession, root: str) -> DataFrame:
    return reviews.valuation_gaps(_parse_watchlist(_t(spark, root, "watchlists")), latest_valuation(spark, root),
                                  _t(spark, root, "quotes"), _t(spark, root, "forward_pe_log"))


def signal_backtest(spark: SparkSession, root: str) -> DataFrame:
    checkpoint_root(spark)
    return reviews.signal_backtest(signal_history_view(spark, root).checkpoint(), *_signal_inputs(spark, root))


REPORT_FACTORS = ["dollar_volume_bn", "daily_return_pct", "rsi", "macd_signal", "macd_seeded_signal", "mean_reversion"]


def _factor_values(spark: SparkSession, root: str) -> DataFrame:
    """The report's factors before rounding and the next return, for all sessions.

    Sessions are dealt into partitions that one task can rank.
    """
    inputs = _signal_inputs(spark, root)
    values = sig.signal_values(*inputs, sig.resolve_range(inputs[1], None, None)).withColumnRenamed("z", "mean_reversion")
    rows = reviews.with_forward_returns(values.select("session", "ticker", *REPORT_FACTORS), *inputs)
    partitions = cal.row_partitions(inputs[0])
    return rows if partitions is None else rows.repartition(partitions, "session")


def factor_evaluation(spark: SparkSession, root: str) -> DataFrame:
    """Rank correlation of the report's six factors with the next return, per session."""
    return reviews.factor_evaluation(_factor_values(spark, root), REPORT_FACTORS)


def return_forecast(spark: SparkSession, root: str) -> DataFrame:
    """Each ticker's next return, forecast from the report's factors by a model of earlier sessions."""
    checkpoint_root(spark)
    return _return_forecast(_factor_values(spark, root), _t(spark, root, "sessions"), REPORT_FACTORS)


def signal_revisions(spark: SparkSession, root: str) -> DataFrame:
    """Signals and order sides that bar corrections changed after the report."""
    return _signal_revisions(*_signal_inputs(spark, root))


def band_backtest(spark: SparkSession, root: str, horizon: int = 20) -> DataFrame:
    """Position in the forward price band known that day, and the return that followed."""
    page_rows = pages.extract_ratio_table(_parsed_pages(spark, root))
    return _band_backtest(scan_quotes(spark, root), _t(spark, root, "forward_pe_log"), page_rows, *_signal_inputs(spark, root), horizon)


def portfolio_risk(spark: SparkSession, root: str, as_of: str = DEFAULT_SIGNAL_DATE) -> DataFrame:
    """Value and one-session risk of every account's holdings."""
    portfolio = _load_portfolio(_t(spark, root, "accounts"), _t(spark, root, "positions"))
    return risk.portfolio_risk(portfolio, *_signal_inputs(spark, root), as_of)


def peer_valuation(spark: SparkSession, root: str, as_of: str = DEFAULT_SIGNAL_DATE) -> DataFrame:
    """Every ticker's forward P/E against that of the tickers that move most like it."""
    checkpoint_root(spark)
    return risk.peer_valuation(scan_quotes(spark, root), *_signal_inputs(spark, root), as_of)


def strategy_backtest(spark: SparkSession, root: str) -> DataFrame:
    """The order rules applied session by session to every account's cash and holdings."""
    checkpoint_root(spark)
    market = build_market(signal_history_view(spark, root).checkpoint(), _t(spark, root, "daily_bars"), _t(spark, root, "adjustments"))
    return _strategy_backtest(_t(spark, root, "accounts"), market)
