"""Structured Streaming upserts into partitioned tables.

What arrives is kept batch by batch, in folders that no later batch writes to.
The tables made from it are renewed with ``foreachBatch``: the partitions that
a batch touches are computed anew by an idempotent rule (the current
message of a key) and replaced as a whole.  Because
the merge is idempotent and order-free, a replayed batch after a failure,
another split of the stream into batches, or messages arriving days late all
give the same tables.  The stream's own checkpoint records which files were
consumed, so a restart neither loses nor repeats input.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from panelquant.plans import storage as st
from panelquant.schemas import BAR_TABLE_COLUMNS, INPUT_SCHEMAS
from panelquant.sources.bars import current_bars

MESSAGE_COLUMNS = [f.name for f in INPUT_SCHEMAS["daily_bars"].fields]


def stream_source(spark: SparkSession, path: str, table: str, files_per_batch: int | None = None) -> DataFrame:
    """A file stream of landed ``table`` files under ``path`` (a folder or a glob), declared schema."""
    r = spark.readStream.schema(INPUT_SCHEMAS[table])
    if files_per_batch:
        r = r.option("maxFilesPerTrigger", files_per_batch)
    return r.parquet(path)


def run_available(stream: DataFrame, handler: Callable[[DataFrame, int], None], checkpoint: str) -> None:
    """Process everything available now in micro-batches, then stop."""
    q = (stream.writeStream.foreachBatch(handler).option("checkpointLocation", checkpoint)
         .trigger(availableNow=True).start())
    q.awaitTermination()


def touched_values(batch: DataFrame, col: str) -> list:
    """Distinct partition values a batch touches (a small list: dates of one batch)."""
    return [r[0] for r in batch.select(col).distinct().collect()]


def keep_batch(spark: SparkSession, rows: DataFrame, path: str, batch: int, by: str, schema: T.StructType) -> DataFrame:
    """Keep the ``rows`` of a batch beside those of earlier ones; return all rows kept at ``path``.

    Each batch has a folder of its own, cut by column ``by``.  A batch that is
    replayed after a stop writes its own folder again, and no write ever
    touches another one, so nothing that arrived earlier can be lost.
    """
    rows.select(*schema.names).write.mode("overwrite").partitionBy(by).parquet(f"{path}/batch={batch}")
    return spark.read.schema(schema).parquet(path).select(*schema.names)


def upsert_messages(spark: SparkSession, batch: DataFrame, number: int, wh: str) -> list:
    """Keep batch ``number`` of bar messages and renew the bar table; return the touched dates.

    The bar table holds the current bar of each key with its message count,
    partitioned by month.  The months that the batch touches are made anew from
    all their messages, so one that was cut off while it was replaced is
    complete again after the replay.
    """
    msgs = st.with_month(batch.select(*MESSAGE_COLUMNS))
    months = touched_values(msgs, "month")
    if not months:
        return []
    dates = touched_values(msgs, "date")
    schema = T.StructType([*INPUT_SCHEMAS["daily_bars"].fields, T.StructField("month", T.IntegerType())])
    kept = keep_batch(spark, msgs, f"{wh}/messages", number, "month", schema).where(F.col("month").isin(months))
    bars = st.with_month(current_bars(kept.drop("month"), with_message_count=True).select(*BAR_TABLE_COLUMNS))
    st.replace_partitions(bars, f"{wh}/bars", "month", ["ticker", "date"])
    return dates
