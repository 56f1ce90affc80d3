"""Every exactly defined batch query equals its DuckDB reference SQL, on the
sf0.01 tables and on the small tables full of odd rows."""

from __future__ import annotations

import pytest

from growthlens import jobs
from growthlens.reference_sql import query_names, reference_query
from tests.compare import assert_same_rows, duck_over

BATCH = [n for n in query_names() if not n.startswith("stream_")]


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def folder(request, data_dir):
    return str(data_dir / request.param)


@pytest.fixture(scope="module")
def con(folder):
    return duck_over(folder)


@pytest.mark.parametrize("name", BATCH)
def test_query_matches_reference(spark, folder, con, name):
    assert_same_rows(getattr(jobs, name)(spark, folder), con, reference_query(name))
