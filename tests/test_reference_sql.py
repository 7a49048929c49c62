"""Each job with reference SQL returns the same rows as DuckDB over the same tables."""

import os

import pytest

from talentlake.plans import collect_jobs, jobs, market_jobs, stream_jobs
from talentlake.plans.reference_sql import reference_sql
from tests.compare import assert_same_rows, duckdb_rows
from tests.conftest import data_dir


def job(name):
    for module in (jobs, stream_jobs, collect_jobs, market_jobs):
        if hasattr(module, name):
            return getattr(module, name)
    return None


@pytest.mark.parametrize("scale", os.environ.get("REFERENCE_SCALES", "sf0.01,odd").split(","))
@pytest.mark.parametrize("name", sorted(reference_sql()))
def test_job_matches_reference_sql(spark, name, scale):
    folder = data_dir(scale)
    if job(name) is None:
        pytest.skip("the job's input is staged outside the library")
    got = job(name)(spark, folder).collect()
    want = duckdb_rows(folder, reference_sql()[name])
    assert_same_rows(got, want)
