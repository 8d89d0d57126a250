"""Every job with a reference query returns the same rows as DuckDB does.

Runs over the small copy with nulls, repeated rows and repeated keys
(``odd``) and over ``sf0.001``.
"""

from __future__ import annotations

import pytest

from order_support import assert_same_rows, duck_views, tables_dir
from ordersmith import jobs
from ordersmith.sql import available, reference_sql

SCALES = ("odd", "sf0.001")


@pytest.fixture(scope="module", params=SCALES)
def scale_views(request):
    con = duck_views(request.param)
    yield request.param, con
    con.close()


@pytest.mark.parametrize("name", available())
def test_job_matches_reference(spark, scale_views, name):
    scale, con = scale_views
    df = getattr(jobs, name)(spark, tables_dir(scale))
    assert_same_rows(df, con, reference_sql(name))


def test_every_reference_has_a_job():
    for name in available():
        assert callable(getattr(jobs, name, None)), name
