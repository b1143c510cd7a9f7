"""Jobs that maintain tables: ingestion, history, snapshots, signals and orders.

Each job takes the folder of landed tables and a warehouse folder for the
tables it keeps, does its writes, and returns what the tables hold
afterwards, read back.  Reruns are safe: partitions are replaced whole,
appends skip batches already present and backfills skip recorded dates.
"""

from __future__ import annotations

import time
from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from panelquant.operators import orders as ordop
from panelquant.operators import ranking as rk
from panelquant.operators.valuation import compact_forward_pe as compact_log
from panelquant.operators.valuation import complete_valuations, latest_close, latest_valuation
from panelquant.plans import signals as sig
from panelquant.plans import storage as st
from panelquant.plans.loads import stored_session
from panelquant.plans.report import forward_price_report_from
from panelquant.plans.snapshot import ValuationInputs, valuation_snapshot
from panelquant.plans.store import Store
from panelquant.schemas import (
    BAR_TABLE_COLUMNS,
    BAR_TABLE_SCHEMA,
    HISTORY_SCHEMA,
    ORDER_COLUMNS,
    QUARANTINE_SCHEMA,
    SNAPSHOT_COLUMNS,
    SNAPSHOT_SCHEMA,
)
from panelquant.sources import pages as pg
from panelquant.sources.bars import current_bars
from panelquant.sources.portfolio import typed_accounts, typed_positions
from panelquant.sources.tables import read_table

# ---------------------------------------------------------------- bar ingestion


def ingest_bars(spark: SparkSession, root: str, wh: str) -> DataFrame:
    """Land the feed as the bar table: one current bar per key, bad keys quarantined.

    The feed is read with its declared schema.  A key is quarantined when its
    date is not a session or its current close is missing or not above 0.
    The feed is aggregated once; both tables are written as one new version,
    so a key that a correction moves from one to the other is never in both,
    and readers keep the old version until the new one is complete.
    """
    feed = read_table(spark, root, "daily_bars")
    sessions = read_table(spark, root, "sessions").select("date").distinct().withColumn("_on", F.lit(True))
    cur = current_bars(feed, with_message_count=True).join(sessions, "date", "left")
    reason = (F.when(F.col("_on").isNull(), F.lit("off_calendar"))
              .when(F.col("close").isNull(), F.lit("missing_close"))
              .when(F.col("close") <= 0, F.lit("non_positive_close")))
    keyed = cur.select(*BAR_TABLE_COLUMNS, reason.alias("reason")).checkpoint()
    st.write_version({"bars": keyed.where("reason is null").drop("reason"),
                      "quarantine": keyed.where("reason is not null")}, f"{wh}/bar_tables",
                     {"bars": "date", "quarantine": "date"})
    return read_bar_table(spark, wh, "bars")


def read_bar_table(spark: SparkSession, wh: str, name: str) -> DataFrame:
    """The current version of ``bars`` or ``quarantine``, as ``ingest_bars`` left it."""
    schema = BAR_TABLE_SCHEMA if name == "bars" else QUARANTINE_SCHEMA
    return st.read_version(spark, f"{wh}/bar_tables", name, schema).select(*schema.names)


# ---------------------------------------------------------------- forward P/E history

LOG_COLUMNS = ["ticker", "date", "forward_pe", "batch_id"]


def append_history(spark: SparkSession, root: str, wh: str, parsed: DataFrame | None = None) -> DataFrame:
    """Append the rows of pages that the log lacks; return the whole log read back.

    The log is the landed one, read anew each time, and the rows appended here,
    partitioned by month.  Batches that the landed log has are not appended,
    and a batch that lands there later is taken from there.
    """
    path = f"{wh}/appended_forward_pe"
    landed = read_table(spark, root, "forward_pe_log").select(*LOG_COLUMNS)
    if parsed is None:
        parsed = pg.parsed_pages(read_table(spark, root, "ratio_pages"))
    batches = landed.select("batch_id").distinct()
    new = pg.extract_ratio_table(parsed).select(*LOG_COLUMNS, "page_id").join(batches, "batch_id", "left_anti")
    schema = T.StructType([*HISTORY_SCHEMA.fields, T.StructField("page_id", T.LongType())])
    old = st.read_if_exists(spark, path, schema)
    if old is not None:
        new = new.join(old.select("page_id").distinct(), "page_id", "left_anti")
    # Materialise the new rows before writing into the table they were checked against.
    st.append_rows(st.with_month(new.select(*schema.names).checkpoint()), path, "month")
    appended = st.read_if_exists(spark, path, schema)
    return landed if appended is None else landed.unionByName(appended.join(batches, "batch_id", "left_anti").select(*LOG_COLUMNS))


def compact_history(spark: SparkSession, history: DataFrame, wh: str) -> DataFrame:
    """Write the compacted history as a new version, switch readers to it, return it read back."""
    base = f"{wh}/forward_pe_history"
    st.write_version({"history": history}, base)
    return st.read_version(spark, base, "history", HISTORY_SCHEMA).select(*LOG_COLUMNS)


def compact_forward_pe(spark: SparkSession, root: str, wh: str) -> DataFrame:
    """Latest batch wins per (ticker, date) of the landed log; written as a new version."""
    return compact_history(spark, compact_log(read_table(spark, root, "forward_pe_log")), wh)


def candidate_rows(log: DataFrame, page_rows: DataFrame) -> DataFrame:
    """(ticker, date, c) of all log rows and parsed page rows; of a key's rows the one with the greatest ``c`` counts.

    That is the greatest batch_id; within a batch page rows beat log rows;
    among page rows the latest fetched_at, then the larger page_id, then the
    larger position.
    """
    far = F.lit("0001-01-01 00:00:00").cast("timestamp")
    lg = log.select("ticker", "date", F.struct(
        "batch_id", F.lit(0).alias("is_page"), far.alias("fetched_at"), F.lit(-1).cast("long").alias("page_id"),
        F.lit(-1).alias("position"), "forward_pe").alias("c"))
    pr = page_rows.select("ticker", "date", F.struct(
        "batch_id", F.lit(1).alias("is_page"), "fetched_at", "page_id", "position", "forward_pe").alias("c"))
    return lg.unionByName(pr)


def history_candidates(log: DataFrame, page_rows: DataFrame) -> DataFrame:
    """Winner per (ticker, date) of ``candidate_rows``: one struct maximum, combined map-side."""
    best = candidate_rows(log, page_rows).groupBy("ticker", "date").agg(F.max("c").alias("c"))
    return best.select("ticker", "date", F.col("c.forward_pe").alias("forward_pe"),
                       F.col("c.batch_id").alias("batch_id"))


def ingest_forward_pe(spark: SparkSession, root: str, wh: str, pages: DataFrame | None = None) -> DataFrame:
    """Parse pages, record rejects, append new batches to the log, compact; return the history."""
    pages = pages if pages is not None else read_table(spark, root, "ratio_pages")
    parsed = pg.parsed_pages(pages).checkpoint()
    st.replace_partitions(pg.page_rejects(parsed), f"{wh}/page_rejects", "batch_id")
    log = append_history(spark, root, wh, parsed)
    winners = history_candidates(log, pg.extract_ratio_table(parsed))
    return compact_history(spark, winners, wh)


# ---------------------------------------------------------------- snapshots


def _snapshot_path(wh: str) -> str:
    return f"{wh}/snapshots"


def read_snapshots(spark: SparkSession, wh: str) -> DataFrame:
    """The snapshot table; empty before its first row."""
    df = st.read_if_exists(spark, _snapshot_path(wh), SNAPSHOT_SCHEMA)
    return spark.createDataFrame([], SNAPSHOT_SCHEMA) if df is None else df.select(*SNAPSHOT_COLUMNS)


def write_snapshot_dates(batch: DataFrame, wh: str) -> None:
    """Replace every date present in ``batch`` as a whole; dates absent from it stay untouched."""
    st.replace_partitions(batch.select(*SNAPSHOT_COLUMNS), _snapshot_path(wh), "date", ["ticker"])


def replace_snapshot_date(spark: SparkSession, root: str, wh: str, as_of: str | None = None) -> DataFrame:
    """Store the snapshot batch of one date (default: the latest quote date); return that date read back."""
    if as_of is None:
        as_of = str(read_table(spark, root, "quotes").agg(F.max("date")).first()[0] or "0001-01-01")
    day = F.lit(as_of).cast("date")
    batch = valuation_snapshot(ValuationInputs.from_tables(spark, root), quotes_filter=F.col("date") == day)
    write_snapshot_dates(batch, wh)
    return read_snapshots(spark, wh).where(F.col("date") == day)


def backfill_snapshots(spark: SparkSession, root: str, wh: str, chunk_dates: int = 64,
                       inputs: ValuationInputs | None = None, until: str | None = None) -> DataFrame:
    """Snapshot history for every quote date, oldest first, resumable.

    Dates are written in chunks, each date partition replaced whole; a date
    is recorded as done, with a digest of its inputs, only after its chunk
    has been written.  A rerun skips the dates whose inputs are unchanged and
    redoes at most the chunk that was cut off.
    """
    inputs = inputs or ValuationInputs.from_tables(spark, root)
    done_path = f"{wh}/snapshot_dates_done"
    dates = input_digests(inputs)
    if until is not None:
        dates = dates.where(F.col("date") <= F.lit(until).cast("date"))
    done = st.read_if_exists(spark, done_path, "date date, digest string, at long")
    if done is not None:
        last = done.groupBy("date").agg(F.max_by("digest", "at").alias("digest"))
        dates = dates.join(last, ["date", "digest"], "left_anti")
    pending = [tuple(r) for r in dates.select("date", "digest").orderBy("date").collect()]
    for i in range(0, len(pending), chunk_dates):
        chunk = pending[i:i + chunk_dates]
        in_chunk = F.col("date").isin([d for d, _ in chunk])
        write_snapshot_dates(valuation_snapshot(inputs, quotes_filter=in_chunk), wh)
        done = spark.createDataFrame([(*c, time.time_ns()) for c in chunk], "date date, digest string, at long")
        st.append_rows(done.coalesce(1), done_path)
    snaps = read_snapshots(spark, wh)
    return snaps if until is None else snaps.where(F.col("date") <= F.lit(until).cast("date"))


def input_digests(inputs: ValuationInputs) -> DataFrame:
    """(date, digest) per quote date: equal digests mean equal inputs of that date's snapshot.

    A snapshot depends on the quotes and estimates of its date, on bars,
    statements and FX rates up to it, and on the whole forward P/E history.
    All of it is aggregated per date, so the running step sees one row per day.
    """
    def hashed(df: DataFrame, date_col: str, past: bool) -> DataFrame:
        value = F.xxhash64(*sorted(df.columns))
        now, before = (F.lit(None).cast("long"), value) if past else (value, F.lit(None).cast("long"))
        return df.select(F.col(date_col).alias("date"), now.alias("now"), before.alias("past"))

    parts = [hashed(inputs.quotes, "date", False), hashed(inputs.estimates, "date", False),
             hashed(inputs.bars, "date", True), hashed(inputs.statements, "period_end", True), hashed(inputs.fx, "date", True)]
    daily = reduce(DataFrame.unionByName, parts).groupBy("date").agg(
        F.bit_xor("now").alias("now"), F.count("now").alias("n_now"), F.bit_xor("past").alias("past"), F.count("past").alias("n_past"))
    so_far = Window.orderBy("date").rowsBetween(Window.unboundedPreceding, 0)
    history = inputs.forward_pe_history
    shared = "/".join(map(str, history.agg(F.bit_xor(F.xxhash64(*sorted(history.columns))), F.count("*")).first()))
    digest = F.concat_ws("/", F.lit(shared), "now", "n_now", F.bit_xor("past").over(so_far), F.sum("n_past").over(so_far))
    return daily.withColumn("digest", digest).join(inputs.quotes.select("date").distinct(), "date").select("date", "digest")


def valuation_run(spark: SparkSession, root: str, wh: str, as_of: str = "2024-12-31") -> DataFrame:
    """Ingest pages into the history, store snapshots up to as_of, write and return the report."""
    history = ingest_forward_pe(spark, root, wh)
    inputs = ValuationInputs.from_tables(spark, root, history=history)
    snaps = backfill_snapshots(spark, root, wh, inputs=inputs, until=as_of)
    report = forward_price_report_from(complete_valuations(latest_valuation(snaps)),
                                       latest_close(read_table(spark, root, "daily_bars"), as_of))
    st.replace_table(report, f"{wh}/price_report")
    return spark.read.parquet(f"{wh}/price_report").orderBy("ticker")


# ---------------------------------------------------------------- signals and orders

def store_signals(store: Store, root: str, as_of: str) -> DataFrame:
    """Write the day's signals under their session (replacing only it); return that session read back."""
    return sig.flatten_bollinger(stored_session(store, root, as_of, again=True).drop("z"))


def _plan_from_signals(spark: SparkSession, root: str, stored: DataFrame) -> tuple[DataFrame, DataFrame]:
    slots = rk.rsi_extremes(rk.rank_by_rsi(stored.select("session", "ticker", "rsi")))
    sells, sell_rej = ordop.sell_orders(slots, typed_positions(read_table(spark, root, "positions")), stored)
    buys, buy_rej = ordop.buy_orders(slots, typed_accounts(read_table(spark, root, "accounts")), stored)
    plan = ordop.order_plan(sells, buys).select(*ORDER_COLUMNS)
    return plan, sell_rej.unionByName(buy_rej)


def order_plan(spark: SparkSession, root: str, wh: str, as_of: str, store: Store) -> DataFrame:
    """The session's plan from the signals in the store; rejects written with a reason."""
    stored = sig.flatten_bollinger(stored_session(store, root, as_of).drop("z"))
    plan, rejects = _plan_from_signals(spark, root, stored)
    st.replace_table(rejects, f"{wh}/order_rejects")
    return plan


def replace_orders(spark: SparkSession, root: str, wh: str, as_of: str, store: Store) -> DataFrame:
    """Supersede the whole current-orders table with the plan (empty included); return it read back."""
    plan = order_plan(spark, root, wh, as_of, store)
    path = f"{wh}/current_orders"
    st.replace_table(plan, path)
    return spark.read.schema(_orders_schema()).parquet(path).select(*ORDER_COLUMNS)


def trading_run(spark: SparkSession, root: str, wh: str, as_of: str, store: Store) -> DataFrame:
    """Store the session's signals, then replace open orders with the new plan."""
    stored_session(store, root, as_of, again=True)
    return replace_orders(spark, root, wh, as_of, store)


def _orders_schema() -> T.StructType:
    return T.StructType([
        T.StructField("session", T.DateType()), T.StructField("account_id", T.LongType()),
        T.StructField("ticker", T.StringType()), T.StructField("side", T.StringType()),
        T.StructField("qty", T.LongType()), T.StructField("limit_price", T.DoubleType()),
        T.StructField("type", T.StringType()), T.StructField("time_in_force", T.StringType()),
        T.StructField("extended_hours", T.BooleanType()),
    ])


def signal_history(spark: SparkSession, root: str, wh: str, start: str | None = None,
                   end: str | None = None) -> DataFrame:
    """Write the report rows of every label session in [start, end] partitioned by session; read back."""
    bars, sessions = read_table(spark, root, "daily_bars"), read_table(spark, root, "sessions")
    rows = sig.signal_rows(bars, sessions, read_table(spark, root, "adjustments"),
                           sig.resolve_range(sessions, start, end))
    path = f"{wh}/signal_history"
    st.replace_partitions(rows, path, "session", ["rank"])
    out = spark.read.parquet(path)
    if start is not None:
        out = out.where(F.col("session") >= F.lit(start).cast("date"))
    if end is not None:
        out = out.where(F.col("session") <= F.lit(end).cast("date"))
    return out.select("session", "ticker", "rank", "dollar_volume_bn", "daily_return_pct", "rsi", "macd_signal",
                      "macd_seeded_signal", "close", "bollinger", "shorts")
