"""Clean-up of the warehouse: table versions that no reader needs any more."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def stale_versions(files: DataFrame, readers: DataFrame) -> DataFrame:
    """One row per stale version: its files, their size, and the bytes that removing it frees.

    A version is stale if no reader is on it and readers of its table have
    come as far or further; newer ones may still be in the making.  A file is
    freed with the last stale version it is in, unless a version that stays
    has it too, so ``freed_bytes`` adds up to what removing all of them frees.
    Files are grouped by table and path, so a table with very many versions is
    spread over tasks.
    """
    moves = readers.groupBy("reader", "table_name").agg(F.max(F.struct("moved_at", "version")).alias("last"),
                                                        F.max("version").alias("top"))
    used = moves.select("table_name", F.col("last.version").alias("version")).where("version is not null").distinct()
    top = moves.groupBy("table_name").agg(F.max("top").alias("top"))
    held = files.groupBy("table_name", "version", "path").agg(F.max("bytes").alias("bytes"))
    versions = held.groupBy("table_name", "version").agg(F.count("*").alias("n_files"), F.sum("bytes").alias("bytes"))
    stale = versions.join(top, "table_name").where("version <= top").drop("top").join(used, ["table_name", "version"], "left_anti")
    marked = held.join(stale.select("table_name", "version", F.lit(True).alias("stale")), ["table_name", "version"], "left")
    freed = (marked.groupBy("table_name", "path").agg(F.every(F.coalesce("stale", F.lit(False))).alias("all_stale"),
                                                      F.max(F.struct("version", "bytes")).alias("last"))
             .where("all_stale").groupBy("table_name", F.col("last.version").alias("version"))
             .agg(F.sum("last.bytes").alias("freed_bytes")))
    return (stale.join(freed, ["table_name", "version"], "left")
            .select("table_name", "version", "n_files", "bytes", F.coalesce("freed_bytes", F.lit(0)).alias("freed_bytes")))
