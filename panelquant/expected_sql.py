"""DuckDB SQL stating what a query returns, kept beside the code of each query.

Each ``<name>.sql`` file in the package is one query over the landed tables
(registered as views under their own names).  A file may name upstream
queries in a ``-- uses: a, b`` line, which are inlined as common table
expressions, and splice another file's text with ``-- include: name``.
The tests run these with DuckDB and compare them with the Spark jobs.
"""

from __future__ import annotations

from functools import lru_cache
from pathlib import Path

PACKAGE = Path(__file__).parent

# Building blocks shared by several statements, not queries of their own.
HELPERS = {"current_bars", "grid", "fx_rates_for"}


@lru_cache(maxsize=None)
def _files() -> dict[str, Path]:
    return {p.stem: p for p in sorted(PACKAGE.rglob("*.sql"))}


def _parse(name: str) -> tuple[list[str], str]:
    uses: list[str] = []
    body: list[str] = []
    for line in _files()[name].read_text().splitlines():
        s = line.strip()
        if s.startswith("-- uses:"):
            uses += [u.strip() for u in s[len("-- uses:"):].split(",") if u.strip()]
        elif s.startswith("-- include:"):
            body.append(_parse(s[len("-- include:"):].strip())[1])
        else:
            body.append(line)
    return uses, "\n".join(body).strip().rstrip(";")


def _order(name: str, seen: list[str], stack: tuple[str, ...] = ()) -> None:
    if name in stack:
        raise ValueError(f"SQL dependency cycle through {name}")
    for dep in _parse(name)[0]:
        if dep not in seen:
            _order(dep, seen, stack + (name,))
    if name not in seen:
        seen.append(name)


def statement(name: str) -> str:
    """The self-contained DuckDB statement of query ``name``."""
    order: list[str] = []
    _order(name, order)
    ctes = [f"{d} AS (\n{_parse(d)[1]}\n)" for d in order[:-1]]
    body = _parse(name)[1]
    if not ctes:
        return body
    return "WITH " + ",\n".join(ctes) + f"\nSELECT * FROM (\n{body}\n)"


def expected_queries() -> dict[str, str]:
    """Statement per query name, for every query that has one."""
    return {n: statement(n) for n in _files() if n not in HELPERS}
