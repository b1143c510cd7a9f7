"""Typed reads of the landed tables.

Every read declares its schema, so a file with an unexpected layout fails at
the scan instead of deep inside a job, and Catalyst can push filters and
column pruning into the Parquet reader.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from panelquant.schemas import INPUT_SCHEMAS


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read landed table ``name`` from folder ``root`` with its declared schema."""
    return spark.read.schema(INPUT_SCHEMAS[name]).parquet(table_path(root, name))
