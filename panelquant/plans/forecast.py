"""Forecasts of the next return from the signal report's factors, trained anew for each session.

A session's rows enter later models only through sums of products, one row per
session.  The sums of a training window, and the models solved from them, are
therefore bounded by the calendar, however many tickers there are.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations_with_replacement

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from panelquant.config import ship_library
from panelquant.operators.calendar import session_index
from panelquant.operators.ranking import TIE_DECIMALS


def rank_score(factor: str) -> Column:
    """Mean rank among the session's present values over their number + 1, less a half; 0 for a NULL."""
    value = F.round(factor, TIE_DECIMALS)
    session = Window.partitionBy("session")
    ordered = session.orderBy(value.asc_nulls_last())
    # The running count includes all rows tied with the current one, so it is the last rank of a tie.
    mean_rank = (F.rank().over(ordered) + F.count(value).over(ordered)) / 2
    return F.when(value.isNotNull(), mean_rank / (F.count(value).over(session) + 1) - 0.5).otherwise(0.0)


def solve_ridge(sums: np.ndarray, size: int) -> np.ndarray:
    """Intercept and weights from the upper triangle of X'X, then X'y; every weight but the intercept is penalised by 1."""
    square = np.zeros((size, size))
    square[np.triu_indices(size)] = sums[:-size]
    square += np.triu(square, 1).T
    return np.linalg.solve(square + np.diag([0.0] + [1.0] * (size - 1)), sums[-size:])


def return_forecast(values: DataFrame, sessions: DataFrame, factors: list[str], length: int = 250) -> DataFrame:
    """(session, ticker, forecast, n_train, forward_return) per row of ``values`` (session, ticker, factors, forward_return).

    A session's model is a ridge regression over the rows of the ``length``
    sessions before it that have a ``forward_return``.
    """
    ship_library(values.sparkSession)
    scores = [f"score_{f}" for f in factors]
    scored = values.select("session", "ticker", "forward_return", *[rank_score(f).alias(s) for f, s in zip(factors, scores)]).checkpoint()
    terms = [F.lit(1.0), *map(F.col, scores)]
    products = [a * b for a, b in combinations_with_replacement(terms, 2)] + [t * F.col("forward_return") for t in terms]
    names = [f"p{i}" for i in range(len(products))]
    daily = scored.where("forward_return is not null").groupBy("session").agg(
        F.count("*").alias("n"), *[F.sum(p).alias(name) for p, name in zip(products, names)])
    before = Window.orderBy("idx").rowsBetween(-length, -1)
    summed = session_index(sessions).join(daily, "session", "left").select(
        "session", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("n_train"),
        F.array(*[F.sum(name).over(before) for name in names]).alias("sums"))

    size = len(terms)

    def fit(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            batch["model"] = [solve_ridge(np.asarray(s, float), size) for s in batch["sums"]]
            yield batch[["session", "n_train", "model"]]

    models = summed.where("n_train > 0").mapInPandas(fit, "session date, n_train long, model array<double>")
    forecast = sum((F.get("model", F.lit(i + 1)) * F.col(s) for i, s in enumerate(scores)), F.get("model", F.lit(0)))
    return scored.join(F.broadcast(models), "session", "left").select(
        "session", "ticker", forecast.alias("forecast"), F.coalesce("n_train", F.lit(0)).cast("long").alias("n_train"), "forward_return")
