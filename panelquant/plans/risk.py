"""What the returns of recent sessions say about holdings and about like-moving tickers.

Both jobs start from one row per ticker that holds its returns as an array with
a place for every session of the window, so later steps join tickers, not days.
"""

from __future__ import annotations

from collections.abc import Iterator
from datetime import date

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from panelquant.config import ship_library
from panelquant.operators import indicators as ind
from panelquant.operators.adjust import adjustment_factors
from panelquant.operators.calendar import session_grid, session_index, ticker_lives
from panelquant.operators.ranking import TIE_DECIMALS
from panelquant.sources.bars import current_bars

WINDOW_SESSIONS = 250
# Tickers whose likeness is computed in one go: 1,000 vectors of 250 returns are 2 MB.
TICKERS_AT_ONCE = 1000
# Of these, tickers compared with the other block at once, which bounds the matrices held.
ROWS_AT_ONCE = 200
BATCH_ROWS = "spark.sql.execution.arrow.maxRecordsPerBatch"


def latest_session(sessions: DataFrame, as_of: str) -> tuple[int, date] | None:
    """Calendar index and date of the latest session on or before ``as_of``."""
    past = session_index(sessions).where(F.col("session") <= F.lit(as_of).cast("date"))
    found = past.agg(F.max(F.struct("idx", "session")).alias("m")).first()["m"]
    return None if found is None else (found["idx"], found["session"])


def return_vectors(bars: DataFrame, sessions: DataFrame, adjustments: DataFrame, last_idx: int,
                   length: int = WINDOW_SESSIONS) -> DataFrame:
    """(ticker, returns): a ticker's adjusted one-session returns over the ``length`` sessions ending at ``last_idx``.

    Every array has a place for each session, NULL where there is no return.
    Only the sessions of the window and the one before it are read.  Tickers
    without a bar there have no row.
    """
    index = session_index(sessions)
    first = max(last_idx - length + 1, 0)
    before = max(first - 1, 0)
    days = {r["idx"]: r["session"] for r in index.where(F.col("idx").isin(before, last_idx)).collect()}
    scan = bars.where(F.col("date").between(F.lit(days[before]), F.lit(days[last_idx])))
    grid = session_grid(scan, sessions, before, last_idx, lives=ticker_lives(scan, index), index=index)
    known = adjustments.where(F.col("effective_date") <= F.lit(days[last_idx]))
    adjusted = adjustment_factors(grid, known, date_col="session")
    rows = adjusted.select("ticker", "idx", ind.returns(F.col("close") * F.col("price_factor"), 2).alias("r")).where(F.col("idx") >= first)
    own = rows.groupBy("ticker").agg(F.array_sort(F.collect_list(F.struct("idx", "r"))).alias("own"),
                                     F.min("idx").alias("lo"), F.max("idx").alias("hi"))
    gap = lambda n: F.array_repeat(F.lit(None).cast("double"), n.cast("int"))
    return own.select("ticker", F.concat(gap(F.col("lo") - first), F.transform("own", lambda x: x["r"]),
                                         gap(F.lit(last_idx) - F.col("hi"))).alias("returns"))


def latest_prices(bars: DataFrame, sessions: DataFrame, adjustments: DataFrame, day: date) -> DataFrame:
    """(ticker, price): the latest present close of a session up to ``day``, in that day's units."""
    closes = (current_bars(bars.where(F.col("date") <= F.lit(day)), columns=("close",)).where("close is not null")
              .join(sessions.select("date").distinct(), "date", "left_semi"))
    last = closes.groupBy("ticker").agg(F.max(F.struct("date", "close")).alias("m")).select("ticker", "m.*")
    adjusted = adjustment_factors(last, adjustments.where(F.col("effective_date") <= F.lit(day)))
    return adjusted.select("ticker", (F.col("close") * F.col("price_factor")).alias("price"))


def portfolio_risk(portfolio: DataFrame, bars: DataFrame, sessions: DataFrame, adjustments: DataFrame, as_of: str,
                   length: int = WINDOW_SESSIONS, worst: int = 13) -> DataFrame:
    """Value of each account's holdings and what they would have lost in the worst sessions of the window.

    ``portfolio`` from ``load_portfolio``; rows without a quantity or a price
    count as skipped.  ``value_at_risk`` is the ``worst``-th largest loss,
    ``expected_shortfall`` the mean of those losses; a shorter window uses all it
    has.  Holdings are brought together by account once; both sums, per session
    and per account, use that partitioning.
    """
    found = latest_session(sessions, as_of)
    last_idx, day = found or (0, date.min)
    n = min(length, last_idx + 1)
    if found is None:
        prices = bars.select("ticker", F.lit(0.0).alias("price"), F.array().cast("array<double>").alias("returns")).limit(0)
    else:
        prices = latest_prices(bars, sessions, adjustments, day).join(
            return_vectors(bars, sessions, adjustments, last_idx, length), "ticker", "left")
    value = F.col("qty") * F.col("price")
    returns = F.coalesce("returns", F.array_repeat(F.lit(0.0), n))
    held = (portfolio.select("account_id", "ticker", "qty").join(prices, "ticker", "left")
            .select("account_id", value.alias("value"), returns.alias("returns")).repartition("account_id"))
    daily = held.select("account_id", "value", F.posexplode("returns").alias("place", "r")).groupBy("account_id", "place").agg(
        F.count("value").alias("n_holdings"), F.count(F.when(F.col("value").isNull(), 1)).alias("n_skipped"),
        F.sum("value").alias("net_value"), F.sum(-F.col("value") * F.coalesce("r", F.lit(0.0))).alias("loss"))
    # The counts and the value are the same in every session.
    ranked = daily.where("n_holdings > 0").groupBy("account_id").agg(
        *[F.max(c).alias(c) for c in ("n_holdings", "n_skipped", "net_value")],
        F.slice(F.sort_array(F.collect_list("loss"), asc=False), 1, worst).alias("worst"))
    at_risk = F.element_at("worst", -1)
    mean = F.aggregate("worst", F.lit(0.0), lambda total, x: total + x) / F.size("worst")
    return ranked.select("account_id", "n_holdings", "n_skipped", "net_value", at_risk.alias("value_at_risk"),
                         F.greatest(mean, at_risk).alias("expected_shortfall"))


def correlations(x: np.ndarray, y: np.ndarray, common: int) -> np.ndarray:
    """Pearson correlation of each row of ``x`` with each row of ``y`` over the columns where both have a value.

    NaN where fewer than ``common`` columns are shared, or where one side's
    values there are all equal when rounded to TIE_DECIMALS decimals.
    """
    in_x, in_y = ~np.isnan(x), ~np.isnan(y)
    # Centred on each row's own mean, so that little is lost in the differences of sums below.
    centred = lambda v, present: np.where(present, v - (np.where(present, v, 0).sum(1) / np.maximum(present.sum(1), 1))[:, None], 0.0)
    cx, cy, px, py = centred(x, in_x), centred(y, in_y), in_x.astype(float), in_y.astype(float)
    n = px @ py.T
    enough = n >= max(common, 2)
    n = np.where(enough, n, 1.0)
    sum_x, sum_y, square_x, square_y = cx @ py.T, px @ cy.T, (cx * cx) @ py.T, px @ (cy * cy).T
    spread_x, spread_y = square_x - sum_x * sum_x / n, square_y - sum_y * sum_y / n
    for rows, own, other, spread, square in ((x, in_x, in_y, spread_x, square_x), (y, in_y, in_x, spread_y.T, square_y.T)):
        usable = enough if rows is x else enough.T
        near = usable & (spread <= 1e-12 * (1 + square))
        for i in np.flatnonzero(near.any(axis=1)):
            at = np.flatnonzero(near[i])
            shared, values = own[i] & other[at], np.round(rows[i], TIE_DECIMALS)
            flat = np.where(shared, values, -np.inf).max(axis=1) == np.where(shared, values, np.inf).min(axis=1)
            usable[i, at[flat]] = False
    with np.errstate(divide="ignore", invalid="ignore"):
        found = (cx @ cy.T - sum_x * sum_y / n) / np.sqrt(spread_x * spread_y)
    return np.where(enough, found, np.nan)


def most_alike(vectors: DataFrame, peers: int = 10, common: int = 120, at_once: int = TICKERS_AT_ONCE) -> DataFrame:
    """(ticker, place, peer): the ``peers`` tickers whose ``returns`` correlate most with a ticker's own.

    All tickers are compared, in blocks: each pair of blocks is one matrix
    product, of which only the best of every ticker go on.  Correlations equal to
    TIE_DECIMALS decimals are tied and go to the smaller ticker.
    """
    spark = vectors.sparkSession
    ship_library(spark)
    vectors = vectors.checkpoint()
    blocks = -(-vectors.count() // at_once) or 1
    packed = (vectors.groupBy(F.pmod(F.xxhash64("ticker"), F.lit(blocks)).alias("block"))
              .agg(F.collect_list("ticker").alias("tickers"), F.flatten(F.collect_list("returns")).alias("returns")))
    pairs = (packed.select(F.explode(F.sequence(F.lit(0).cast("long"), F.lit(blocks - 1).cast("long"))).alias("block"),
                           F.col("tickers").alias("own"), F.col("returns").alias("own_returns"))
             .repartition(min(blocks * blocks, 1000), "block", F.element_at("own", 1)).join(packed, "block"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(len(batch)):
                own, own_returns, others, returns = (batch.column(c)[i].values for c in ("own", "own_returns", "tickers", "returns"))
                own, others = own.to_numpy(zero_copy_only=False), others.to_numpy(zero_copy_only=False)
                order = np.argsort(others)
                matrix = lambda flat, names: flat.to_numpy(zero_copy_only=False).reshape(len(names), -1)
                x, y, others = matrix(own_returns, own), matrix(returns, others)[order], others[order]
                for start in range(0, len(own), ROWS_AT_ONCE):
                    mine = own[start:start + ROWS_AT_ONCE]
                    alike = np.round(correlations(x[start:start + ROWS_AT_ONCE], y, common), TIE_DECIMALS)
                    alike[mine[:, None] == others[None, :]] = np.nan
                    best = np.argsort(-alike, axis=1, kind="stable")[:, :peers]
                    likeness = np.take_along_axis(alike, best, axis=1).ravel()
                    found = ~np.isnan(likeness)
                    yield pa.RecordBatch.from_arrays([
                        pa.array(np.repeat(mine, best.shape[1])[found], pa.string()), pa.array(others[best.ravel()][found], pa.string()),
                        pa.array(likeness[found])], ["ticker", "peer", "likeness"])

    best = pairs.mapInArrow(run, "ticker string, peer string, likeness double")
    place = F.row_number().over(Window.partitionBy("ticker").orderBy(F.col("likeness").desc(), "peer"))
    found = best.withColumn("place", place).where(F.col("place") <= peers).select("ticker", "place", "peer")
    # A pair of blocks is megabytes, so Python gets one at a time; by default a batch could hold 64 MB of them.
    before = spark.conf.get(BATCH_ROWS)
    spark.conf.set(BATCH_ROWS, "1")
    try:
        return found.checkpoint()
    finally:
        spark.conf.set(BATCH_ROWS, before)


def peer_valuation(quotes: DataFrame, bars: DataFrame, sessions: DataFrame, adjustments: DataFrame, as_of: str,
                   peers: int = 10, common: int = 120) -> DataFrame:
    """Each ticker's forward P/E against the median of the ``peers`` tickers that moved most like it.

    ``quotes`` from ``scan_quotes``; those of the latest session on or before ``as_of`` count.
    A likeness needs ``common`` sessions in which both tickers have a return.
    """
    found = latest_session(sessions, as_of)
    last_idx, day = found or (0, date.min)
    vectors = (return_vectors(bars, sessions, adjustments, last_idx) if found else
               bars.select("ticker", F.array().cast("array<double>").alias("returns")).limit(0))
    current = quotes.where(F.col("date") == F.lit(day)).select("ticker", "forward_pe")
    of_peers = current.select(F.col("ticker").alias("peer"), F.col("forward_pe").alias("_pe"))
    grouped = most_alike(vectors, peers, common).join(of_peers, "peer", "left").groupBy("ticker").agg(
        F.transform(F.array_sort(F.collect_list(F.struct("place", "peer"))), lambda p: p["peer"]).alias("peers"),
        F.median("_pe").alias("peer_forward_pe"))
    return grouped.join(current, "ticker", "left").select(
        "ticker", "peers", "forward_pe", "peer_forward_pe", (F.try_divide("forward_pe", "peer_forward_pe") - 1).alias("premium"))
