"""Simulation of the order rules over all sessions, for every account.

Which orders the rules give and whether the market fills them does not depend
on the account, so that is settled once: at most ten orders a session, and the
daily prices of the tickers ever bought.  Both are bounded by the calendar and
are broadcast.  Accounts then run through the sessions side by side, a block of
them at a time, as arrays.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from panelquant.config import ship_library
from panelquant.functions import nan_to_null
from panelquant.operators.adjust import distinct_adjustments
from panelquant.operators.ranking import rank_by_rsi, rsi_extremes
from panelquant.sources.bars import current_bars
from panelquant.sources.portfolio import typed_accounts

ACCOUNTS_AT_ONCE = 500


@dataclass
class Market:
    """What every account meets: sessions, filled orders, splits and prices, tickers by number."""

    sessions: list
    sells: list[list[tuple[int, float, float]]]  # per session: ticker, signal close, limit
    buys: list[list[tuple[int, float, float]]]
    splits: list[list[tuple[int, float]]]  # per session: ticker, ratio
    prices: np.ndarray  # session by ticker: latest close, in the session's units


def filled_orders(signals: DataFrame, bars: DataFrame, rsi_below: float, rsi_above: float) -> DataFrame:
    """(session, ticker, sell, close, limit) of the slots past their threshold whose limit the session's bar reaches."""
    slots = rsi_extremes(rank_by_rsi(signals.select("session", "ticker", "rsi")))
    sell, buy = F.col("sell_slot") & (F.col("rsi") > rsi_above), F.col("buy_slot") & (F.col("rsi") < rsi_below)
    picked = slots.where(sell | buy).select("session", "ticker", sell.alias("sell")).join(
        signals.select("session", "ticker", "close", "bollinger.lower", "bollinger.upper"), ["session", "ticker"])
    day = current_bars(bars, columns=("high", "low")).select(
        "ticker", F.col("date").alias("session"), nan_to_null("high").alias("high"), nan_to_null("low").alias("low"))
    limit = F.when(F.col("sell"), F.col("upper")).otherwise(F.col("lower"))
    return (picked.withColumn("limit", limit).join(day, ["ticker", "session"])
            .where((F.col("close") > 0) & F.when(F.col("sell"), F.col("high") >= F.col("limit")).otherwise(F.col("low") <= F.col("limit")))
            .select("session", "ticker", "sell", "close", "limit"))


def session_prices(closes: DataFrame, days: np.ndarray, splits: dict[str, tuple[np.ndarray, np.ndarray]]) -> DataFrame:
    """(ticker, prices): the latest close by each of ``days`` in that day's units, as packed doubles; 0 before the first one.

    ``splits`` holds the effective dates and ratios of a ticker's splits, by date.
    """
    ship_library(closes.sparkSession)
    shared = closes.sparkSession.sparkContext.broadcast((days, splits))

    def run(group: pd.DataFrame) -> pd.DataFrame:
        days, splits = shared.value
        ticker, group = group["ticker"].iloc[0], group.sort_values("date")
        dates, values = group["date"].to_numpy("datetime64[D]"), group["close"].to_numpy()
        effective, ratio = splits.get(ticker, (days[:0], np.ones(0)))
        product = np.concatenate([[1.0], np.cumprod(ratio)])
        factor_at = lambda when: product[np.searchsorted(effective, when, side="right")]
        last = np.searchsorted(dates, days, side="right") - 1
        prices = np.where(last >= 0, values[last] * factor_at(days) / factor_at(dates)[last], 0.0)
        return pd.DataFrame({"ticker": [ticker], "prices": [prices.tobytes()]})

    return closes.groupBy("ticker").applyInPandas(run, "ticker string, prices binary")


def build_market(signals: DataFrame, bars: DataFrame, adjustments: DataFrame, rsi_below: float = 20.0,
                 rsi_above: float = 80.0) -> Market:
    """The market side of the simulation, for the sessions and signals of ``signals`` (report rows)."""
    sessions = sorted(r[0] for r in signals.select("session").distinct().collect())
    orders = sorted(map(tuple, filled_orders(signals, bars, rsi_below, rsi_above).collect()))
    number = {t: i for i, t in enumerate(sorted({o[1] for o in orders if not o[2]}))}
    place = {s: i for i, s in enumerate(sessions)}
    per_session = lambda: [[] for _ in sessions]
    sells, buys, splits = per_session(), per_session(), per_session()
    for session, ticker, sell, close, limit in orders:
        if ticker in number:
            (sells if sell else buys)[place[session]].append((number[ticker], close, limit))
    held = bars.sparkSession.createDataFrame([(t,) for t in number], "ticker string")
    closes = (current_bars(bars, columns=("close",)).join(F.broadcast(held), "ticker")
              .select("ticker", "date", nan_to_null("close").alias("close")).where("close is not null"))
    ratios = distinct_adjustments(adjustments).where("kind = 'split'").join(F.broadcast(held), "ticker").toPandas()
    days = np.array(sessions, "datetime64[D]")
    prices = np.zeros((len(sessions), len(number)))
    own_ratios = {t: g.sort_values("effective_date") for t, g in ratios.groupby("ticker")}
    effective = {t: (g["effective_date"].to_numpy("datetime64[D]"), g["ratio"].to_numpy(float)) for t, g in own_ratios.items()}
    for ticker, packed in session_prices(closes, days, effective).toLocalIterator():
        prices[:, number[ticker]] = np.frombuffer(packed)
        if ticker in effective:
            when, ratio = effective[ticker]
            for at, r in zip(np.searchsorted(days, when).tolist(), ratio.tolist()):
                if at < len(sessions):
                    splits[at].append((number[ticker], r))
    return Market(sessions, sells, buys, splits, prices)


def simulate(cash: np.ndarray, market: Market, cash_parts: int = 10, min_profit: float = 0.05) -> tuple[np.ndarray, ...]:
    """(fills, cash, equity), each session by account, for accounts that start with ``cash`` and no shares."""
    cash = cash.astype(float).copy()
    shares, cost = (np.zeros((market.prices.shape[1], len(cash))) for _ in range(2))
    fills = np.zeros((len(market.sessions), len(cash)), np.int32)
    money, equity = np.zeros(fills.shape), np.zeros(fills.shape)
    for at in range(len(market.sessions)):
        for ticker, ratio in market.splits[at]:
            shares[ticker] /= ratio
            cost[ticker] *= ratio
        before = cash.copy()
        for ticker, close, limit in market.sells[at]:
            held = shares[ticker] > 0
            sold = held & ((close - cost[ticker]) / np.where(held, cost[ticker], 1.0) >= min_profit)
            cash += np.where(sold, shares[ticker] * limit, 0.0)
            shares[ticker, sold] = 0.0
            fills[at] += sold
        for ticker, close, limit in market.buys[at]:
            quantity = np.maximum(np.trunc(before / cash_parts / close), 0.0)
            total = shares[ticker] + quantity
            bought = quantity > 0
            cost[ticker, bought] = ((shares[ticker] * cost[ticker] + quantity * limit)[bought] / total[bought])
            shares[ticker] = total
            cash -= quantity * limit
            fills[at] += bought
        cash = np.round(cash, 2)
        money[at], equity[at] = cash, cash + market.prices[at] @ shares
    return fills, money, equity


def strategy_backtest(accounts: DataFrame, market: Market) -> DataFrame:
    """Fills, cash and equity of every account after each session; accounts without usable cash have no rows."""
    ship_library(accounts.sparkSession)
    shared = accounts.sparkSession.sparkContext.broadcast(market)

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        sessions = shared.value.sessions
        for batch in batches:
            for i in range(0, len(batch) if sessions else 0, ACCOUNTS_AT_ONCE):
                part = batch.iloc[i:i + ACCOUNTS_AT_ONCE]
                fills, cash, equity = simulate(part["cash"].to_numpy(), shared.value)
                yield pd.DataFrame({"account_id": np.tile(part["account_id"].to_numpy(), len(sessions)),
                                    "session": np.repeat(np.array(sessions, object), len(part)), "fills": fills.ravel(),
                                    "cash": cash.ravel(), "equity": equity.ravel()})

    usable = typed_accounts(accounts).where("cash is not null").select("account_id", "cash")
    return usable.mapInPandas(run, "account_id long, session date, fills int, cash double, equity double")
