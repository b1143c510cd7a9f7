"""Every query with a DuckDB statement returns the same rows as that statement."""

from __future__ import annotations

import pytest

from panelquant import jobs
from panelquant.expected_sql import expected_queries
from tests.conftest import norm, same_rows
from tests.duck import connect

QUERIES = sorted(expected_queries())


@pytest.mark.parametrize("folder", ["small", "odd"])
@pytest.mark.parametrize("name", QUERIES)
def test_query_matches_sql(spark, request, folder, name):
    root = request.getfixturevalue(folder)
    df = getattr(jobs, name)(spark, root)
    got = [tuple(norm(x) for x in r) for r in df.collect()]
    rel = connect(root).execute(expected_queries()[name])
    cols = [d[0] for d in rel.description]
    exp = [tuple(norm(x) for x in r) for r in rel.fetchall()]
    assert df.columns == cols
    ok, why = same_rows(got, exp)
    assert ok, why
