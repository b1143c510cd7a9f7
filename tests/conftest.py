"""Shared fixtures: one local Spark session and the test data folders.

TEST_DATA_DIR names the folder that holds sf0.001, sf0.01, sf0.1 and odd.
"""

from __future__ import annotations

import math
import os
import tempfile

import pytest

from panelquant.config import local_session


@pytest.fixture(scope="session")
def spark():
    s = local_session(app="panelquant-tests", partitions=8)
    s.sparkContext.setLogLevel("ERROR")
    if not s.sparkContext.getCheckpointDir():
        s.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="run-"))
    yield s


@pytest.fixture(scope="session")
def data_dir() -> str:
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def small(data_dir) -> str:
    return os.path.join(data_dir, "sf0.001")


@pytest.fixture(scope="session")
def odd(data_dir) -> str:
    return os.path.join(data_dir, "odd")


def norm(v):
    """A comparable, hashable form of a result value."""
    if isinstance(v, float):
        return "nan" if math.isnan(v) else v
    if hasattr(v, "tzinfo") and getattr(v, "tzinfo", None) is not None:
        return v.replace(tzinfo=None)
    if hasattr(v, "asDict"):
        return tuple(norm(x) for x in v)
    if isinstance(v, dict):
        return tuple(norm(x) for x in v.values())
    return v


def same_value(a, b, rel=1e-9, abs_tol=1e-9) -> bool:
    if isinstance(a, float) and isinstance(b, float):
        return math.isclose(a, b, rel_tol=rel, abs_tol=abs_tol)
    if isinstance(a, tuple) and isinstance(b, tuple):
        return len(a) == len(b) and all(same_value(x, y, rel, abs_tol) for x, y in zip(a, b))
    return a == b


def same_rows(got: list[tuple], exp: list[tuple], rel=1e-9, abs_tol=1e-9) -> tuple[bool, str]:
    """Order-free comparison of two row lists with a float tolerance."""
    if len(got) != len(exp):
        return False, f"row counts differ: {len(got)} vs {len(exp)}"
    key = lambda r: tuple(("" if x is None else str(round(x, 4)) if isinstance(x, float) else str(x)) for x in r)
    g, e = sorted(got, key=key), sorted(exp, key=key)
    for a, b in zip(g, e):
        if not same_value(a, b, rel, abs_tol):
            return False, f"first difference: {a} vs {b}"
    return True, ""
