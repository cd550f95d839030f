"""Every job with a reference SQL statement returns the same rows as DuckDB does."""

import os

import pytest

from skyledger.plans import reference_sql, reference_sql_names
from tests.compare import compare, duck_connection
from tests.conftest import data_root
from tests.jobs import JOBS

NAMES = reference_sql_names()
FOLDERS = ["sf0.001", "odd"]


def test_every_reference_sql_has_a_job():
    assert set(NAMES) <= set(JOBS)


@pytest.fixture(scope="module", params=FOLDERS)
def folder(request):
    path = os.path.join(data_root(), request.param)
    if not os.path.isdir(path):
        pytest.skip(f"{request.param} is not available")
    return path


@pytest.fixture(scope="module")
def duck(folder):
    con = duck_connection(folder)
    yield con
    con.close()


@pytest.mark.parametrize("name", NAMES)
def test_job_matches_reference_sql(spark, folder, duck, name):
    df = JOBS[name](spark, folder)
    problem = compare(df, duck, reference_sql(name))
    assert not problem, f"{name}: {problem}"
