"""Every query with reference SQL agrees with DuckDB on the test tables."""

from __future__ import annotations

import pytest

from polylabel.oracles import compare
from polylabel.plans import archive_jobs, documents, jobs, model_jobs, reference_sql
from tests.conftest import data_dir

MODULES = (jobs, model_jobs, archive_jobs, documents)


def _job(name):
    for m in MODULES:
        if hasattr(m, name):
            return getattr(m, name)
    raise KeyError(name)


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", sorted(reference_sql.by_query()))
def test_query_matches_reference_sql(spark, name, scale):
    directory = data_dir(scale)
    ok, msg = compare(_job(name)(spark, directory), directory, reference_sql.by_query()[name])
    assert ok, msg
