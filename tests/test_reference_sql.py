"""Every job that has reference SQL returns what DuckDB returns for that SQL.

Run on the small copy of the tables that is rich in NULLs, repeated rows
and repeated keys.
"""

from __future__ import annotations

import os

import pytest

from contrail import jobs
from contrail.plans import reference_sql, reference_sql_names
from tests.oracle import differences

ORDERED = {"total_flights_per_month", "top_passengers", "top_routes", "top_pairs"}

@pytest.mark.parametrize("name", reference_sql_names())
def test_job_matches_reference_sql(spark, data_dir, name):
    folder = os.path.join(data_dir, "odd")
    result = getattr(jobs, name)(spark, folder)
    assert differences(result, folder, reference_sql(name), ordered=name in ORDERED) is None
