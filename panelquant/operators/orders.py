"""Rule-based limit orders from a session's signals and the accounts' portfolios.

A session has at most five buy slots and five sell slots, so the candidate
side of every join is bounded by construction and is broadcast; the
accounts and positions sides are never shuffled for it.  Orders that cannot
be placed go to a rejects frame with a reason instead of stopping the plan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

ORDER_REJECT_COLUMNS = ["session", "account_id", "ticker", "side", "reason"]


def held_signals(portfolio: DataFrame, signals: DataFrame) -> DataFrame:
    """Each held position joined with the signals row of its ticker (exact match).

    The join is on ticker, and one ticker may be held by a large share of the
    accounts; adaptive execution splits such a skewed key, and a small
    signals side is broadcast at run time.
    """
    s = signals.select("session", "ticker", "rsi", "close", "bollinger_lower", "bollinger_upper")
    return portfolio.join(s, "ticker").select(
        "session", "account_id", "ticker", "qty", "unrealized_plpc", "rsi", "close", "bollinger_lower",
        "bollinger_upper")


def sell_orders(slots: DataFrame, positions: DataFrame, signals: DataFrame, rsi_above: float = 80.0,
                min_profit: float = 0.05) -> tuple[DataFrame, DataFrame]:
    """Sell the whole position at the upper band when RSI is high and the position is up enough.

    ``slots`` from ``rsi_extremes``; ``positions`` typed (qty whole or NULL,
    unrealized_plpc or NULL); ``signals`` (flat band columns, as stored)
    gives the rounded upper band.
    Returns (orders, rejects): positions that qualify on RSI and profit but
    have no positive whole quantity are rejected.
    """
    cand = (slots.where(F.col("sell_slot") & (F.col("rsi") > rsi_above))
            .join(signals.select("session", "ticker", F.col("bollinger_upper").alias("limit_price")),
                  ["session", "ticker"]))
    held = positions.join(F.broadcast(cand), "ticker").where(
        F.col("unrealized_plpc").isNotNull() & (F.col("unrealized_plpc") >= min_profit))
    ok = F.col("qty").isNotNull() & (F.col("qty") > 0)
    orders = held.where(ok).select("session", "account_id", "ticker", F.lit("sell").alias("side"),
                                   F.col("qty").cast("long").alias("qty"), "limit_price")
    rejects = held.where(~ok).select("session", "account_id", "ticker", F.lit("sell").alias("side"),
                                     F.when(F.col("qty").isNull(), F.lit("unparsable_qty"))
                                     .otherwise(F.lit("non_positive_qty")).alias("reason"))
    return orders, rejects


def buy_orders(slots: DataFrame, accounts: DataFrame, signals: DataFrame, rsi_below: float = 20.0,
               cash_parts: int = 10) -> tuple[DataFrame, DataFrame]:
    """Buy at the lower band when RSI is low: a tenth of the account's cash over the close, truncated.

    Cash is not reduced between orders and holdings are ignored.  Every
    account with parsed cash meets every candidate; the candidates are at
    most ``slots`` rows, broadcast on a constant key, so the output grows
    linearly with the accounts.  Returns (orders, rejects):
    quantities of zero or less are rejected per order, accounts without
    parsable cash once each, whether or not there is a candidate.
    """
    cand = (slots.where(F.col("buy_slot") & (F.col("rsi") < rsi_below))
            .join(signals.select("session", "ticker", "close", F.col("bollinger_lower").alias("limit_price")),
                  ["session", "ticker"])
            .where(F.col("close").isNotNull() & (F.col("close") > 0)))
    accs = accounts.select("account_id", "cash")
    keyed = accs.withColumn("_k", F.lit(1))
    cand_k = cand.withColumn("_k", F.lit(1))
    pairs = keyed.where(F.col("cash").isNotNull()).join(F.broadcast(cand_k), "_k").drop("_k")
    qty = F.try_divide(F.col("cash") / cash_parts, F.col("close")).cast("long")
    sized = pairs.withColumn("qty", qty)
    orders = sized.where(F.col("qty") > 0).select("session", "account_id", "ticker", F.lit("buy").alias("side"),
                                                  "qty", "limit_price")
    bad_qty = sized.where(~(F.col("qty") > 0) | F.col("qty").isNull()).select(
        "session", "account_id", "ticker", F.lit("buy").alias("side"), F.lit("non_positive_qty").alias("reason"))
    no_cash = accs.where(F.col("cash").isNull()).select(
        F.lit(None).cast("date").alias("session"), "account_id", F.lit(None).cast("string").alias("ticker"),
        F.lit("buy").alias("side"), F.lit("unparsable_cash").alias("reason"))
    return orders, bad_qty.unionByName(no_cash)


def limit_orders(orders: DataFrame) -> DataFrame:
    """Shape orders as limit day orders with extended hours."""
    return orders.select("session", "account_id", "ticker", "side", "qty", "limit_price",
                         F.lit("limit").alias("type"), F.lit("day").alias("time_in_force"),
                         F.lit(True).alias("extended_hours"))


def order_plan(sells: DataFrame, buys: DataFrame) -> DataFrame:
    """Sells, then buys, as one table of limit orders."""
    return limit_orders(sells.unionByName(buys))
