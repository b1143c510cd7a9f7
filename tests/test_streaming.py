"""Streaming jobs give the batch answer whatever the split, order, repeats or restarts."""

from __future__ import annotations

import datetime
import os
import shutil
import tempfile

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from panelquant import jobs
from panelquant.config import warehouse
from panelquant.schemas import BAR_TABLE_COLUMNS
from panelquant.sources.bars import current_bars
from panelquant.sources.tables import read_table
from panelquant.streaming import jobs as streaming
from panelquant.streaming.upserts import upsert_messages
from tests.conftest import norm, same_rows


def land(folder: str, table: str, t: pa.Table, parts: int, seed: int, repeat: bool = True) -> None:
    """Write ``t`` shuffled into ``parts`` files named like the landed table, with some rows repeated."""
    import numpy as np

    rng = np.random.default_rng(seed)
    order = rng.permutation(t.num_rows)
    t = t.take(pa.array(order))
    bounds = np.linspace(0, t.num_rows, parts + 1).astype(int)
    for i in range(parts):
        chunk = t.slice(bounds[i], bounds[i + 1] - bounds[i])
        if repeat and i > 0:
            chunk = pa.concat_tables([chunk, t.slice(0, min(50, t.num_rows))])
        pq.write_table(chunk, os.path.join(folder, f"{table}.parquet.{i:03d}"))


def copy_all(src: str, dst: str, skip: set[str]) -> None:
    for f in os.listdir(src):
        if f.endswith(".parquet") and f[: -len(".parquet")] not in skip:
            pq.write_table(pq.read_table(os.path.join(src, f)), os.path.join(dst, f))


def rows(df):
    return [tuple(norm(x) for x in r) for r in df.collect()]


@pytest.fixture(scope="module")
def landing(small):
    folder = tempfile.mkdtemp(prefix="run-")
    copy_all(small, folder, {"daily_bars", "ratio_pages"})
    bars = pq.read_table(os.path.join(small, "daily_bars.parquet"))
    # The newest tenth of the messages arrives last, after a restart.
    cut = int(bars.num_rows * 0.9)
    sorted_bars = bars.sort_by("received_at")
    land(folder, "daily_bars", sorted_bars.slice(0, cut), 3, seed=1)
    pages = pq.read_table(os.path.join(small, "ratio_pages.parquet"))
    land(folder, "ratio_pages", pages, 3, seed=2)
    return folder, sorted_bars.slice(cut)


def test_stream_bars_with_restart_and_late_messages(spark, small, landing):
    folder, late = landing
    first = rows(streaming.stream_bars(spark, folder, files_per_batch=1))
    again = rows(streaming.stream_bars(spark, folder, files_per_batch=1))
    assert sorted(first, key=repr) == sorted(again, key=repr)
    pq.write_table(late, os.path.join(folder, "daily_bars.parquet.900"))
    final = streaming.stream_bars(spark, folder, files_per_batch=1)
    exp = current_bars(read_table(spark, small, "daily_bars"), with_message_count=True).select(*final.columns)
    ok, why = same_rows(rows(final), rows(exp))
    assert ok, why
    latest = streaming.stream_latest_close(spark, folder, files_per_batch=1)
    got = {r["ticker"]: (r["close_date"], r["bar_id"]) for r in latest.collect()}
    lc = jobs.latest_close(spark, small, "2100-01-01").collect()
    assert {r["ticker"]: r["close_date"] for r in lc} == {t: v[0] for t, v in got.items()}


def test_a_stop_while_a_month_is_replaced_loses_no_message(spark, small):
    """The replay of the batch restores a month that was deleted and not yet written again."""
    wh = tempfile.mkdtemp(prefix="run-")
    bars = read_table(spark, small, "daily_bars").where("date >= date'2024-11-01'")
    early, late = bars.where("bar_id % 3 <> 0"), bars.where("bar_id % 3 = 0")
    upsert_messages(spark, early, 0, wh)
    upsert_messages(spark, late, 1, wh)
    shutil.rmtree(f"{wh}/bars/month=202412")
    upsert_messages(spark, late, 1, wh)
    exp = current_bars(bars, with_message_count=True).select(*BAR_TABLE_COLUMNS)
    ok, why = same_rows(rows(spark.read.parquet(f"{wh}/bars").select(*BAR_TABLE_COLUMNS)), rows(exp))
    assert ok, why


def test_stream_forward_pe_equals_batch_ingest(spark, small, landing):
    folder, _ = landing
    got = rows(streaming.stream_forward_pe(spark, folder, files_per_batch=1))
    exp = rows(jobs.ingest_forward_pe(spark, small))
    ok, why = same_rows(got, exp)
    assert ok, why


@pytest.fixture(scope="module")
def landing_bars(small):
    folder = tempfile.mkdtemp(prefix="run-")
    copy_all(small, folder, {"daily_bars"})
    land(folder, "daily_bars", pq.read_table(os.path.join(small, "daily_bars.parquet")), 2, seed=3)
    return folder


@pytest.fixture(scope="module")
def landing_fetches(small):
    folder = tempfile.mkdtemp(prefix="run-")
    copy_all(small, folder, {"quotes", "analyst_estimates"})
    # Estimates land before their quotes.
    land(folder, "analyst_estimates", pq.read_table(os.path.join(small, "analyst_estimates.parquet")), 2, seed=4)
    land(folder, "quotes", pq.read_table(os.path.join(small, "quotes.parquet")), 2, seed=5)
    return folder


def test_stream_signals_equals_signal_history(spark, small, landing_bars):
    got = rows(streaming.stream_signals(spark, landing_bars, files_per_batch=1))
    exp = rows(jobs.signal_history(spark, small))
    ok, why = same_rows(got, exp)
    assert ok, why


def test_stream_snapshots_equals_batch(spark, small, landing_fetches):
    got = rows(streaming.stream_snapshots(spark, landing_fetches, files_per_batch=1))
    exp = rows(jobs.valuation_snapshot_view(spark, small))
    ok, why = same_rows(got, exp)
    assert ok, why


def test_signals_of_bars_that_land_in_date_order_with_gaps(spark, small):
    """A ticker that is silent for some sessions gets their rows when its next bar lands."""
    bars = pq.read_table(os.path.join(small, "daily_bars.parquet")).to_pandas()
    ticker = bars["ticker"].value_counts().index[0]
    days = sorted(d for d in set(bars["date"]) if d >= datetime.date(2024, 10, 1))
    kept = bars[(bars["date"] >= days[0]) & ~((bars["ticker"] == ticker) & bars["date"].isin(days[20:24]))]
    folder = tempfile.mkdtemp(prefix="run-")
    copy_all(small, folder, {"daily_bars"})
    os.mkdir(os.path.join(folder, "daily_bars.parquet"))
    for i, (lo, hi) in enumerate([(0, 22), (22, 30), (30, len(days))]):
        part = kept[kept["date"].isin(days[lo:hi])]
        path = os.path.join(folder, "daily_bars.parquet", f"part-{i}.parquet")
        pq.write_table(pa.Table.from_pandas(part, schema=pq.read_schema(os.path.join(small, "daily_bars.parquet")), preserve_index=False), path)
        os.utime(path, (1_700_000_000 + i, 1_700_000_000 + i))
    ok, why = same_rows(rows(streaming.stream_signals(spark, folder, files_per_batch=1)), rows(jobs.signal_history_view(spark, folder)))
    assert ok, why


def test_a_backlog_of_files_is_written_once(spark, small, tmp_path):
    """However many files wait, a run keeps them as one batch and gives the same bars."""
    copy_all(small, str(tmp_path), {"daily_bars"})
    land(str(tmp_path), "daily_bars", pq.read_table(os.path.join(small, "daily_bars.parquet")), 5, seed=6)
    got = streaming.stream_bars(spark, str(tmp_path))
    exp = current_bars(read_table(spark, small, "daily_bars"), with_message_count=True).select(*got.columns)
    ok, why = same_rows(rows(got), rows(exp))
    assert ok, why
    kept = f"{warehouse(spark, str(tmp_path), 'stream_bars')}/messages"
    assert [f for f in os.listdir(kept.removeprefix("file:")) if f.startswith("batch=")] == ["batch=0"]


def test_streams_without_any_file(spark, small):
    folder = tempfile.mkdtemp(prefix="run-")
    copy_all(small, folder, {"daily_bars"})
    os.mkdir(os.path.join(folder, "daily_bars.parquet"))
    for job in (streaming.stream_bars, streaming.stream_latest_close):
        assert job(spark, folder).count() == 0
