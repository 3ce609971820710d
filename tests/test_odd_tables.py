"""Every job that has a DuckDB statement, on the small tables with nulls, repeated rows and keys."""

import os

import pytest

from adtide.plans import activity, geo, identity, ingest, profiles, reports, tagging
from tests.conftest import assert_matches_sql, data_root

MODULES = [reports, ingest, tagging, geo, identity, profiles, activity]
CASES = sorted(
    ((m.__name__.rsplit(".", 1)[1], name.lower()[:-4]) for m in MODULES for name in dir(m)
     if name.endswith("_SQL") and hasattr(m, name.lower()[:-4])))


@pytest.fixture(scope="module")
def odd():
    return os.path.join(data_root(), "odd")


@pytest.mark.parametrize("module,job", CASES, ids=[c[1] for c in CASES])
def test_job_on_odd_tables(spark, odd, module, job):
    m = {x.__name__.rsplit(".", 1)[1]: x for x in MODULES}[module]
    assert_matches_sql(getattr(m, job)(spark, odd), odd, getattr(m, job.upper() + "_SQL"))
