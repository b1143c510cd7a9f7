"""Session and storage settings.

Jobs that write tables keep them under ``panelquant.warehouse`` or, if that is
unset, in the cluster's shared checkpoint folder (``spark.checkpoint.dir``).
Only a local session with neither gets a temporary folder.
"""

from __future__ import annotations

import hashlib
import os
import re
import tempfile
import zipfile
from pathlib import Path

from pyspark.sql import SparkSession

# Bumped whenever the on-disk layout of the job tables changes, so that a new
# layout never resumes from tables written by an older one.
LAYOUT_VERSION = "v4"

# Smallest shuffle partition adaptive execution may merge into.  The per-ticker
# pandas stages (seeded MACD, user factors) cost CPU per row, not per byte, so
# the 1 MB default would fold a few thousand tickers into one Python task.
PYTHON_STAGE_MIN_PARTITION = "64k"


def local_session(app: str = "panelquant", cores: str = "*", partitions: int = 8) -> SparkSession:
    """A local session with the settings the jobs expect (UTC, AQE, no UI)."""
    return (
        SparkSession.builder.master(f"local[{cores}]")
        .appName(app)
        .config("spark.sql.shuffle.partitions", str(partitions))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.minPartitionSize", PYTHON_STAGE_MIN_PARTITION)
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.execution.arrow.pyspark.enabled", "true")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.driver.memory", "8g")
        .getOrCreate()
    )


def shared_folder(spark: SparkSession) -> str:
    """The folder that the driver and all executors share: ``spark.checkpoint.dir``.

    A local session without one uses its checkpoint folder, or a new temporary
    folder; on a cluster that would lose or split the data, so it is an error.
    """
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if configured:
        return configured.rstrip("/")
    sc = spark.sparkContext
    if not re.fullmatch(r"local(\[.*\])?", sc.master):
        raise ValueError("set spark.checkpoint.dir to a folder that all executors share")
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="panelquant-"))
    return sc.getCheckpointDir().rstrip("/")


def checkpoint_root(spark: SparkSession) -> str:
    """The session's own checkpoint folder, set from ``spark.checkpoint.dir`` if need be."""
    sc = spark.sparkContext
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(shared_folder(spark))
    return sc.getCheckpointDir().rstrip("/")


def warehouse(spark: SparkSession, root: str, job: str) -> str:
    """Folder for the tables a job keeps for the input tables under ``root``.

    It is the same in every session, so a job goes on where an earlier session
    stopped.  Keyed by the input location so that jobs over different data sets
    never share state, and by job so that each job's tables are its own.
    """
    checkpoint_root(spark)
    place = root.rstrip("/") if "://" in root else os.path.abspath(root)
    key = hashlib.sha1(place.encode()).hexdigest()[:12]
    base = spark.conf.get("panelquant.warehouse", None) or shared_folder(spark) + "/panelquant"
    return f"{base}/{LAYOUT_VERSION}/{key}/{job}"


_SHIPPED: set[int] = set()


def ship_library(spark: SparkSession) -> None:
    """Make this package importable in Python workers (once per SparkContext).

    Jobs with pandas UDFs run package code inside executors; zipping the
    package and adding it with ``addPyFile`` distributes it the way any
    ``--py-files`` dependency is distributed.
    """
    sc = spark.sparkContext
    if id(sc) in _SHIPPED:
        return
    pkg = Path(__file__).parent
    out = Path(tempfile.mkdtemp(prefix="panelquant-lib-")) / "panelquant.zip"
    with zipfile.ZipFile(out, "w", zipfile.ZIP_DEFLATED) as z:
        for f in sorted(pkg.rglob("*.py")):
            z.write(f, f.relative_to(pkg.parent).as_posix())
    sc.addPyFile(str(out))
    _SHIPPED.add(id(sc))
