"""User factors: trailing-window functions per ticker and session.

``custom_factor`` is the extension point for factors that built-in window
aggregates cannot express (such as a recursive average restarted on every
window).  Spark groups the session grid by ticker, which is bounded by the
sessions of one ticker's life, and hands each group to NumPy as a stack of
trailing windows: one row per session, ``window_length`` columns, NaN for a
missing value or a session before the ticker's first.

``factor_table`` evaluates a set of named factors that may feed each other
or top-k flags, in dependency order, over one partitioning of the grid.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass, field

import numpy as np
import pandas as pd
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from panelquant.config import ship_library
from panelquant.operators.ranking import TIE_DECIMALS


def trailing_windows(values: np.ndarray, window_length: int) -> np.ndarray:
    """(n, window_length) view of the windows ending at each of the n values, NaN-padded at the start."""
    padded = np.concatenate([np.full(window_length - 1, np.nan), values.astype(float)])
    return sliding_window_view(padded, window_length)


def custom_factor(grid: DataFrame, compute: Callable[..., np.ndarray], inputs: Sequence[str], window_length: int,
                  outputs: Sequence[str], order_col: str = "idx", only: str | None = None) -> DataFrame:
    """Add the columns ``outputs`` computed by ``compute`` over trailing windows of ``inputs``.

    ``compute(*windows)`` receives one (n, window_length) float array per
    input and returns an (n,) or (n, len(outputs)) array.  NaN results
    become NULL.  The grid must have one row per ticker and session
    (contiguous ``order_col``); every other column passes through.  With
    ``only``, a boolean column, just the rows where it is true are computed
    and returned; the others serve as their history.
    """
    schema = T.StructType(list(grid.schema.fields) + [T.StructField(o, T.DoubleType(), True) for o in outputs])
    names = list(outputs)

    def run(table: pa.Table) -> pa.Table:
        table = table.sort_by(order_col)
        wins = [trailing_windows(pd.to_numeric(table.column(c).to_pandas(), errors="coerce").to_numpy(dtype=float, na_value=np.nan),
                                 window_length) for c in inputs]
        if only is not None:
            kept = table.column(only).to_pandas().to_numpy(dtype=bool)
            table, wins = table.filter(pa.array(kept)), [w[kept] for w in wins]
        res = np.asarray(compute(*wins), dtype=float)
        if res.ndim == 1:
            res = res[:, None]
        for j, name in enumerate(names):
            table = table.append_column(name, pa.array(res[:, j], pa.float64(), from_pandas=True))
        # Timestamps come in the session's time zone, but go back in UTC.
        return table.cast(pa.schema([f.with_type(pa.timestamp("us", "UTC")) if pa.types.is_timestamp(f.type) and f.type.tz else f
                                     for f in table.schema]))

    ship_library(grid.sparkSession)
    # Only the inputs become NumPy arrays; the other columns stay as Arrow has them.
    out = grid.groupBy("ticker").applyInArrow(run, schema)
    return out.select(*[F.nanvl(f.name, F.lit(None).cast(f.dataType)).alias(f.name) if isinstance(f.dataType, (T.DoubleType, T.FloatType))
                        else F.col(f.name) for f in schema])


@dataclass
class WindowFactor:
    """A factor built from Spark columns: ``build({name: Column}) -> Column`` over the ticker window."""
    build: Callable[[dict[str, Column]], Column]
    deps: Sequence[str] = field(default_factory=tuple)


@dataclass
class TableFactor:
    """A factor that needs more than one window pass: ``apply(frame, name) -> frame`` adds column ``name``."""
    apply: Callable[[DataFrame, str], DataFrame]
    deps: Sequence[str] = field(default_factory=tuple)


@dataclass
class TopFlag:
    """True for the ``k`` rows of a session with the highest (or lowest) non-NULL ``source``, ties by ticker."""
    source: str
    k: int
    largest: bool = True

    @property
    def deps(self) -> Sequence[str]:
        return (self.source,)


def _order(names: dict[str, object], base: set[str]) -> list[str]:
    done: list[str] = []
    seen: set[str] = set()

    def visit(n: str, stack: tuple[str, ...]) -> None:
        if n in seen or n in base:
            return
        if n in stack:
            raise ValueError(f"factor cycle through {n}")
        if n not in names:
            raise ValueError(f"unknown factor input {n}")
        for d in names[n].deps:
            visit(d, stack + (n,))
        seen.add(n)
        done.append(n)

    for n in names:
        visit(n, ())
    return done


def factor_table(grid: DataFrame, factors: dict[str, WindowFactor | TableFactor | TopFlag]) -> DataFrame:
    """Evaluate named factors over the grid in dependency order; top-k flags rank within a session."""
    base = set(grid.columns)
    out = grid
    for name in _order(factors, base):
        f = factors[name]
        if isinstance(f, TopFlag):
            src = F.col(f.source)
            tied = F.round(src, TIE_DECIMALS)
            key = tied.desc_nulls_last() if f.largest else tied.asc_nulls_last()
            rn = F.row_number().over(Window.partitionBy("session").orderBy(key, F.col("ticker")))
            out = out.withColumn(name, src.isNotNull() & (rn <= f.k))
        elif isinstance(f, TableFactor):
            out = f.apply(out, name)
        else:
            out = out.withColumn(name, f.build({c: F.col(c) for c in out.columns}))
    return out
