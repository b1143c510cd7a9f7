"""Work on the session grid is dealt out by its size."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from panelquant import jobs
from panelquant.operators import calendar
from panelquant.plans import reviews
from tests.conftest import norm, same_rows


def test_partitions_follow_the_rows_of_the_grid(spark, monkeypatch):
    cores = spark.sparkContext.defaultParallelism
    lives = spark.range(cores * 10).select(F.lit(5).alias("first_idx"), F.lit(14).alias("last_idx"))
    monkeypatch.setattr(calendar, "GRID_ROWS", 25)
    assert calendar.grid_partitions(lives) == cores * 4
    assert calendar.grid_partitions(lives, 10, 12) == -(-cores * 10 * 3 // 25)
    assert calendar.grid_partitions(lives, 20) is None and calendar.grid_partitions(lives.limit(0)) is None
    assert calendar.row_partitions(spark.range(cores * 50)) == cores * 2 and calendar.row_partitions(lives) is None


def test_many_partitions_give_the_same_signals(spark, small, monkeypatch):
    rows = lambda: [tuple(norm(x) for x in r) for job in (jobs.signal_history_view, jobs.signal_revisions) for r in job(spark, small).collect()]
    before = rows()
    monkeypatch.setattr(calendar, "GRID_ROWS", 1000)
    ok, why = same_rows(rows(), before)
    assert ok, why


@pytest.mark.parametrize("job", [jobs.signal_history_view, jobs.short_candidates, jobs.signal_backtest, jobs.factor_evaluation, jobs.return_forecast])
def test_large_tables_are_dealt_out_before_they_are_sorted(spark, small, monkeypatch, job):
    monkeypatch.setattr(calendar, "GRID_ROWS", 100)
    bars = calendar.row_partitions(jobs._t(spark, small, "daily_bars"))
    assert bars > spark.sparkContext.defaultParallelism
    dealt = []
    repartition = type(spark.range(1)).repartition
    monkeypatch.setattr(type(spark.range(1)), "repartition", lambda df, *by: dealt.append(by[1:]) or repartition(df, *by))
    job(spark, small)
    assert ("ticker", "date") in dealt
    assert ("session",) in dealt or job is jobs.short_candidates


def test_factors_are_evaluated_in_one_pass(spark):
    values = spark.createDataFrame([("a", 1.0, 0.1), ("a", 1.0, 0.2), ("a", 3.0, 0.3), ("b", None, 0.1)], "session string, rsi double, forward_return double")
    found = reviews.factor_evaluation(values, ["rsi"])
    assert "Join" not in found._jdf.queryExecution().toString()
    rows = {r["session"]: (r["n"], r["ic"]) for r in found.collect()}
    assert rows["b"] == (0, None) and rows["a"] == (3, pytest.approx(0.75 ** 0.5))
