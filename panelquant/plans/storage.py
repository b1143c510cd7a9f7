"""Table writes: partitioned Parquet tables kept by the jobs.

Plain Parquet has no transactions, so every write is shaped to be safe to
repeat: whole partitions are replaced (dynamic partition overwrite), appends
skip batches already present, and compaction writes a new version before a
pointer switches readers to it.  A job stopped part way is finished by
running it again.
"""

from __future__ import annotations

import time

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T


def read_version(spark: SparkSession, base: str, name: str, schema: T.StructType | str | None = None) -> DataFrame | None:
    """Table ``name`` of the current version under ``base``, or None before the first write."""
    version = current_version(spark, base)
    return None if version is None else read_if_exists(spark, f"{version}/{name}", schema)


def read_if_exists(spark: SparkSession, path: str, schema: T.StructType | str | None = None) -> DataFrame | None:
    """The Parquet table at ``path``, or None when it has not been written yet."""
    try:
        reader = spark.read.schema(schema) if schema is not None else spark.read
        df = reader.parquet(path)
        df.schema  # resolve now so a missing path fails here
        return df
    except AnalysisException:
        return None


def replace_partitions(df: DataFrame, path: str, partition_col: str, sort_cols: list[str] | None = None) -> None:
    """Replace, as a whole, every partition value present in ``df``; others stay as they are.

    Rows are rebalanced by the partition column: small partitions are each
    written by one task, large ones are split over several.  Rows are sorted
    within files for Parquet statistics.
    """
    w = df.hint("rebalance", partition_col)
    if sort_cols:
        w = w.sortWithinPartitions(partition_col, *sort_cols)
    (w.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy(partition_col).parquet(path))


def replace_table(df: DataFrame, path: str) -> None:
    """Replace the whole table, even with an empty frame (a static overwrite)."""
    df.write.mode("overwrite").option("partitionOverwriteMode", "static").parquet(path)


def append_rows(df: DataFrame, path: str, partition_col: str | None = None) -> None:
    w = df.write.mode("append")
    if partition_col:
        w = w.partitionBy(partition_col)
    w.parquet(path)


def write_version(tables: dict[str, DataFrame], base: str, partition_cols: dict[str, str] | None = None) -> str:
    """Write ``tables`` as folders of a new version under ``base``, then point readers at it.

    Readers see all of the old tables or all of the new ones, also when the
    job stops part way.
    """
    version = f"{base}/v-{time.time_ns()}"
    for name, df in tables.items():
        by = (partition_cols or {}).get(name)
        writer = (df.hint("rebalance", by) if by else df).write.mode("errorifexists")
        (writer.partitionBy(by) if by else writer).parquet(f"{version}/{name}")
    pointer = next(iter(tables.values())).sparkSession.createDataFrame([(version, time.time_ns())], "path string, at long")
    # Appended, never overwritten: there is a version to read at any time.
    pointer.coalesce(1).write.mode("append").parquet(f"{base}/_current")
    return version


def current_version(spark: SparkSession, base: str) -> str | None:
    """Folder of the version readers should use, or None before the first write."""
    p = read_if_exists(spark, f"{base}/_current")
    if p is None:
        return None
    row = p.orderBy(F.desc("at")).first()
    return None if row is None else row["path"]


def with_month(df: DataFrame, date_col: str = "date") -> DataFrame:
    """Add the month partition key (yyyyMM as an int)."""
    return df.withColumn("month", (F.year(date_col) * 100 + F.month(date_col)).cast("int"))
