"""Every job with a stated result equals its DuckDB statement, on the sample
full of nulls, repeated rows and repeated keys."""

import pytest

from compare import diff, duck, rows_of_duck, rows_of_spark
from strata import jobs
from strata.plans import expected

JOBS = sorted(expected.by_job())


@pytest.fixture(scope="module", params=["odd"])
def folder(request, data_root):
    return f"{data_root}/{request.param}"


@pytest.fixture(scope="module")
def con(folder):
    return duck(folder)


@pytest.mark.parametrize("name", JOBS)
def test_job_matches_statement(spark, folder, con, name):
    want, columns = rows_of_duck(con, expected.by_job()[name])
    df = getattr(jobs, name)(spark, folder)
    assert df.columns == columns
    assert diff(rows_of_spark(df), want) == []
