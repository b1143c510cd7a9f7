"""Table-keeping jobs: reruns, restarts, whole-partition replacement and empty inputs."""

from __future__ import annotations

import datetime
import os
import subprocess
import sys
import tempfile

import pytest
from pyspark.sql import functions as F

from panelquant import jobs
from panelquant.plans import runs
from panelquant.schemas import INPUT_SCHEMAS, SNAPSHOT_COLUMNS
from panelquant.sources.tables import read_table
from tests.conftest import norm, same_rows


def rows(df):
    return [tuple(norm(x) for x in r) for r in df.collect()]


@pytest.fixture()
def wh():
    return tempfile.mkdtemp(prefix="run-")


def test_history_follows_rows_that_land_later(spark, small, wh):
    """New rows of the landed log, and new pages, show after a rerun."""
    before = {(r["ticker"], r["date"]) for r in runs.ingest_forward_pe(spark, small, wh).collect()}
    log, pages = read_table(spark, small, "forward_pe_log"), read_table(spark, small, "ratio_pages")
    day = datetime.date(2024, 9, 30)
    row = spark.createDataFrame([("NEWCO", day, 7.5, 202412310000)], log.schema)
    changed = copied(spark, small, {"forward_pe_log": log.unionByName(row)})
    assert ("NEWCO", day, 7.5, 202412310000) in rows(runs.append_history(spark, changed, wh))
    after = {(r["ticker"], r["date"]) for r in runs.ingest_forward_pe(spark, changed, wh).collect()}
    assert after == before | {("NEWCO", day)}


def test_replace_snapshot_date_replaces_whole_date(spark, small, wh):
    day = str(read_table(spark, small, "quotes").agg(F.max("date")).first()[0])
    first = rows(runs.replace_snapshot_date(spark, small, wh, day))
    exp = rows(jobs.valuation_snapshot_view(spark, small).where(F.col("date") == F.lit(day).cast("date")))
    assert same_rows(first, exp)[0]
    assert same_rows(rows(runs.replace_snapshot_date(spark, small, wh, day)), exp)[0]
    # An empty batch leaves the table as it was.
    before = rows(runs.read_snapshots(spark, wh))
    assert runs.replace_snapshot_date(spark, small, wh, "1999-01-04").count() == 0
    assert sorted(rows(runs.read_snapshots(spark, wh)), key=repr) == sorted(before, key=repr)


def test_backfill_resumes_without_redoing(spark, small, wh):
    dates = sorted(r[0] for r in read_table(spark, small, "quotes").select("date").distinct().collect())
    mid = str(dates[len(dates) // 2])
    runs.backfill_snapshots(spark, small, wh, chunk_dates=7, until=mid)  # a run stopped half way
    done_before = spark.read.parquet(f"{wh}/snapshot_dates_done").count()
    out = rows(runs.backfill_snapshots(spark, small, wh, chunk_dates=7))
    done = spark.read.parquet(f"{wh}/snapshot_dates_done")
    assert done.count() == len(dates) and done.distinct().count() == len(dates)
    assert done_before == sum(1 for d in dates if str(d) <= mid)
    assert same_rows(out, rows(jobs.valuation_snapshot_view(spark, small)))[0]


def test_ingest_bars_rerun_and_quarantine(spark, odd, wh):
    first = rows(runs.ingest_bars(spark, odd, wh))
    second = rows(runs.ingest_bars(spark, odd, wh))
    assert sorted(first, key=repr) == sorted(second, key=repr)
    q = runs.read_bar_table(spark, wh, "quarantine")
    reasons = {r[0] for r in q.select("reason").distinct().collect()}
    assert reasons <= {"off_calendar", "missing_close", "non_positive_close"}
    keys = read_table(spark, odd, "daily_bars").select("ticker", "date").distinct().count()
    assert len(first) + q.count() == keys
    assert all(r[5] is not None and r[5] > 0 for r in first)


def copied(spark, root, changes, without=None):
    """A folder with the tables of ``root``, those in ``changes`` replaced."""
    out = tempfile.mkdtemp(prefix="run-")
    for name in set(INPUT_SCHEMAS) - {without}:
        changes.get(name, read_table(spark, root, name)).write.parquet(f"{out}/{name}.parquet")
    return out


def test_corrected_bars_move_between_bar_table_and_quarantine(spark, small, wh):
    runs.ingest_bars(spark, small, wh)
    bars = read_table(spark, small, "daily_bars")
    moved = runs.read_bar_table(spark, wh, "bars").orderBy("date", "ticker").first()
    mended = runs.read_bar_table(spark, wh, "quarantine").where("reason = 'missing_close'").orderBy("date", "ticker").first()
    later = lambda row, close: spark.createDataFrame(
        [(10**15 + row["bar_id"], row["ticker"], row["date"], 1.0, 1.0, 1.0, close, 1, datetime.datetime(2030, 1, 1))], bars.schema)
    changed = copied(spark, small, {"daily_bars": bars.unionByName(later(moved, None)).unionByName(later(mended, 5.0))})
    got = {(r["ticker"], r["date"]): r["close"] for r in runs.ingest_bars(spark, changed, wh).collect()}
    held = {(r["ticker"], r["date"]) for r in runs.read_bar_table(spark, wh, "quarantine").collect()}
    assert (moved["ticker"], moved["date"]) in held and (moved["ticker"], moved["date"]) not in got
    assert (mended["ticker"], mended["date"]) not in held and got[mended["ticker"], mended["date"]] == 5.0


def test_backfill_redoes_only_dates_with_new_input(spark, small, wh):
    runs.backfill_snapshots(spark, small, wh)
    quotes = read_table(spark, small, "quotes")
    day = quotes.agg(F.min("date")).first()[0]
    newer = quotes.where(F.col("date") == day).limit(1).withColumn("fetched_at", F.expr("timestamp'2030-01-01 00:00:00'")).withColumn(
        "forward_eps", F.lit(123.5))
    changed = copied(spark, small, {"quotes": quotes.unionByName(newer)})
    out = runs.backfill_snapshots(spark, changed, wh, chunk_dates=500)
    assert same_rows(rows(out), rows(jobs.valuation_snapshot_view(spark, changed)))[0]
    assert out.where("forward_eps = 123.5").count() == 1
    redone = spark.read.parquet(f"{wh}/snapshot_dates_done").groupBy("date").count().where("count > 1").collect()
    assert [r["date"] for r in redone] == [day]


def test_first_batch_may_be_empty(spark, small, wh):
    assert runs.replace_snapshot_date(spark, small, wh, "1999-01-04").columns == SNAPSHOT_COLUMNS


def test_state_lies_in_the_configured_folder():
    """Two sessions with one ``spark.checkpoint.dir`` find the same tables."""
    code = ("from panelquant.config import local_session, warehouse\n"
            "s = local_session(cores='1')\n"
            "print('PLACE', warehouse(s, 's3a://lake/landed/', 'job'))")
    shared = tempfile.mkdtemp(prefix="run-")
    env = os.environ | {"PYSPARK_SUBMIT_ARGS": f"--conf spark.checkpoint.dir={shared} pyspark-shell"}
    place = lambda cwd: subprocess.run(
        [sys.executable, "-c", code], env=env | {"PYTHONPATH": os.getcwd()}, cwd=cwd, capture_output=True, text=True,
        check=True).stdout.split("PLACE ")[1].strip()
    first = place(shared)
    assert first.startswith(shared) and first == place(os.getcwd())
