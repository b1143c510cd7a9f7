"""Streaming jobs: ``job(spark, root) -> DataFrame`` over file streams of landed tables.

Each job consumes what has landed under ``root`` since its last run
(``availableNow``), keeps its tables under the session's checkpoint folder,
and returns the final table read back.  Running a job again resumes from its
stream checkpoint: files already consumed are not read twice.

What has landed is taken in as one batch, as every batch renews all parts of a
table that it touches: were each file a batch of its own, a long backlog would
write the same months or dates once per file.  ``files_per_batch`` cuts it into
smaller batches; the tables come out the same.
"""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from panelquant.config import warehouse
from panelquant.functions import nan_to_null
from panelquant.operators.calendar import session_index
from panelquant.operators.valuation import compact_forward_pe
from panelquant.plans import runs
from panelquant.plans import signals as sig
from panelquant.plans import storage as st
from panelquant.plans.loads import segment_range, touched_segments
from panelquant.plans.snapshot import ValuationInputs, valuation_snapshot
from panelquant.schemas import BAR_TABLE_COLUMNS, BAR_TABLE_SCHEMA, CANDIDATE_SCHEMA, INPUT_SCHEMAS
from panelquant.sources import pages as pg
from panelquant.sources.tables import read_table
from panelquant.streaming.upserts import (
    keep_batch,
    run_available,
    stream_source,
    touched_values,
    upsert_messages,
)


def landed(root: str, table: str) -> str:
    """Stream path of a landed table: its file or folder, and anything landing beside it."""
    return f"{root.rstrip('/')}/{table}.parquet*"


# ---------------------------------------------------------------- bars


def stream_bars(spark: SparkSession, root: str, files_per_batch: int | None = None) -> DataFrame:
    """Current bar per (ticker, date), upserted as feed messages stream in."""
    wh = warehouse(spark, root, "stream_bars")
    src = stream_source(spark, landed(root, "daily_bars"), "daily_bars", files_per_batch)
    run_available(src, lambda df, number: upsert_messages(spark, df, number, wh), f"{wh}/_stream")
    out = st.read_if_exists(spark, f"{wh}/bars")
    if out is None:
        return spark.createDataFrame([], BAR_TABLE_SCHEMA)
    return out.select(*BAR_TABLE_COLUMNS)


def stream_latest_close(spark: SparkSession, root: str, files_per_batch: int | None = None) -> DataFrame:
    """Latest bar per ticker, kept current by a stateful streaming aggregation.

    The state store holds one struct per ticker (the greatest (date,
    received_at, bar_id) message so far); each micro-batch emits the tickers
    it changed, which replace their rows in a new version of the table.
    """
    wh = warehouse(spark, root, "stream_latest_close")
    base = f"{wh}/latest_close"
    schema = "ticker string, close_date date, close double, bar_id long, received_at timestamp"
    src = stream_source(spark, landed(root, "daily_bars"), "daily_bars", files_per_batch)
    latest = src.groupBy("ticker").agg(F.max(F.struct("date", "received_at", "bar_id", "close")).alias("m"))

    def upsert(batch: DataFrame, _: int) -> None:
        new = batch.select("ticker", F.col("m.date").alias("close_date"), nan_to_null("m.close").alias("close"),
                           F.col("m.bar_id").alias("bar_id"), F.col("m.received_at").alias("received_at"))
        new = new.checkpoint()
        old = st.read_version(spark, base, "closes", schema)
        if old is not None:
            new = new.unionByName(old.join(new.select("ticker"), "ticker", "left_anti"))
        st.write_version({"closes": new}, base)

    q = (latest.writeStream.outputMode("update").foreachBatch(upsert)
         .option("checkpointLocation", f"{wh}/_stream").trigger(availableNow=True).start())
    q.awaitTermination()
    out = st.read_version(spark, base, "closes", schema)
    return spark.createDataFrame([], schema) if out is None else out


# ---------------------------------------------------------------- forward P/E pages

PAGE_ROWS = T.StructType([f for f in CANDIDATE_SCHEMA if f.name != "is_page"])


def stream_forward_pe(spark: SparkSession, root: str, files_per_batch: int | None = None) -> DataFrame:
    """Deduplicated forward P/E history, kept current as scraped pages land.

    The rows of each batch of pages are kept as they are, and the winner of
    every (ticker, date) is picked when the history is read, so page order and
    batching do not matter and a page of an older batch never overrides a newer one.  The
    landed log is merged in when the history is read, so it is always current.
    """
    wh = warehouse(spark, root, "stream_forward_pe")

    def keep(batch: DataFrame, number: int) -> None:
        parsed = pg.parsed_pages(batch).checkpoint()
        page_rows = pg.extract_ratio_table(parsed).select(*PAGE_ROWS.names)
        for name, rows in (("page_rejects", pg.page_rejects(parsed)), ("page_rows", page_rows)):
            keep_batch(spark, rows, f"{wh}/{name}", number, "batch_id", rows.schema)

    src = stream_source(spark, landed(root, "ratio_pages"), "ratio_pages", files_per_batch)
    run_available(src, keep, f"{wh}/_stream")
    log, rows = read_table(spark, root, "forward_pe_log"), st.read_if_exists(spark, f"{wh}/page_rows", PAGE_ROWS)
    return compact_forward_pe(log) if rows is None else runs.history_candidates(log, rows)


# ---------------------------------------------------------------- signals


def stream_signals(spark: SparkSession, root: str, files_per_batch: int | None = None) -> DataFrame:
    """The signal panel, recomputed for the sessions whose windows each batch of messages touches."""
    wh = warehouse(spark, root, "stream_signals")
    sessions, adjustments = read_table(spark, root, "sessions"), read_table(spark, root, "adjustments")
    index = session_index(sessions)
    days = [r[0] for r in index.select("session").orderBy("session").collect()]
    panel_path = f"{wh}/signal_history"

    def upsert(batch: DataFrame, number: int) -> None:
        if not upsert_messages(spark, batch, number, wh):
            return
        # Lives so far come from the panel, not the bars, so a batch that is replayed after a stop touches the same sessions.
        panel = st.read_if_exists(spark, panel_path)
        labels = index.select(F.col("next_session").alias("session"), F.col("session").alias("date"))
        known = batch.limit(0) if panel is None else panel.select("ticker", "session").join(F.broadcast(labels), "session")
        bars = spark.read.parquet(f"{wh}/bars").select(
            "bar_id", "ticker", "date", "open", "high", "low", "close", "volume", "received_at")
        for s in touched_segments(batch, known, index):
            rows = sig.signal_rows(bars, sessions, adjustments, segment_range(days, s.lo, s.hi))
            st.replace_partitions(rows, panel_path, "session", ["rank"])

    src = stream_source(spark, landed(root, "daily_bars"), "daily_bars", files_per_batch)
    run_available(src, upsert, f"{wh}/_stream")
    out = st.read_if_exists(spark, panel_path)
    if out is None:
        out = sig.signal_rows(read_table(spark, root, "daily_bars").limit(0), sessions, adjustments, None)
    return out.select(
        "session", "ticker", "rank", "dollar_volume_bn", "daily_return_pct", "rsi", "macd_signal",
        "macd_seeded_signal", "close", "bollinger", "shorts")


# ---------------------------------------------------------------- snapshots

def stream_snapshots(spark: SparkSession, root: str, files_per_batch: int | None = None) -> DataFrame:
    """Snapshot rows upserted by (ticker, date) as quote and estimate fetches stream in.

    Both streams are one query (a tagged union), so a single writer owns the
    tables.  Fetches are landed per date; every date a batch touches is then
    rebuilt from the landed fetches, its latest fetch winning, and replaced
    whole.  Estimates that arrive before their quote wait in the landed
    table and join the snapshot once the quote's date is rebuilt.
    """
    wh = warehouse(spark, root, "stream_snapshots")
    q = stream_source(spark, landed(root, "quotes"), "quotes", files_per_batch).withColumn("_kind", F.lit("q"))
    e = stream_source(spark, landed(root, "analyst_estimates"), "analyst_estimates",
                      files_per_batch).withColumn("_kind", F.lit("e"))
    fetches = q.unionByName(e, allowMissingColumns=True)
    # Quotes and estimates come only from the streams; the other inputs are read whole.
    no_quotes = spark.createDataFrame([], INPUT_SCHEMAS["quotes"])
    no_estimates = spark.createDataFrame([], INPUT_SCHEMAS["analyst_estimates"])
    base = ValuationInputs(quotes=no_quotes, estimates=no_estimates, fx=read_table(spark, root, "fx_rates"),
                           statements=read_table(spark, root, "statements"), bars=read_table(spark, root, "daily_bars"),
                           forward_pe_history=compact_forward_pe(read_table(spark, root, "forward_pe_log")))

    def upsert(batch: DataFrame, number: int) -> None:
        batch = batch.checkpoint()
        dates = touched_values(batch, "date")
        if not dates:
            return
        kept = {t: keep_batch(spark, batch.where(F.col("_kind") == kind), f"{wh}/{t}", number, "date", INPUT_SCHEMAS[t])
                for t, kind in (("quotes", "q"), ("analyst_estimates", "e"))}
        inputs = replace(base, quotes=kept["quotes"], estimates=kept["analyst_estimates"])
        runs.write_snapshot_dates(valuation_snapshot(inputs, quotes_filter=F.col("date").isin(dates)), wh)

    run_available(fetches, upsert, f"{wh}/_stream")
    return runs.read_snapshots(spark, wh)
