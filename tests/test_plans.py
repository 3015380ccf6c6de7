"""Physical plans: no Cartesian or nested-loop joins, no row-at-a-time Python,
scans that read only the columns they need and push the date filters."""

from __future__ import annotations

import os

import pytest

from contrail import jobs
from contrail.operators import cotravel
from contrail.plans import reports
from contrail.sources import tables


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


# The core reports are written as CSV when run as jobs, so their own plans are checked here.
REPORTS = {
    "total_flights_per_month": lambda legs, pax: reports.total_flights_per_month(legs),
    "most_frequent_fliers": lambda legs, pax: reports.most_frequent_fliers(legs, pax),
    "longest_run_outside_uk": lambda legs, pax: reports.longest_run_outside_uk(legs),
    "total_shared_flights": lambda legs, pax: reports.total_shared_flights(legs),
    "total_shared_flights_in_range": lambda legs, pax: reports.total_shared_flights_in_range(
        legs, "2017-01-01", "2017-02-01"
    ),
}


def _result(spark, data_dir, name):
    folder = os.path.join(data_dir, "sf0.001")
    if name in REPORTS:
        return REPORTS[name](tables.legs(spark, folder), tables.passengers(spark, folder))
    return getattr(jobs, name)(spark, folder)


JOBS = [
    *REPORTS, "co_traveller_rows", "flights_per_year_month",
    "passengers_per_flight", "frequent_fliers_per_month", "shared_flights_with_names",
    "top_companion", "legs_without_passenger_details", "duplicate_legs", "country_code_spellings",
    "read_flight_files", "approx_companion_counts", "itineraries",
]


@pytest.mark.parametrize("name", JOBS)
def test_no_cartesian_or_row_python(spark, data_dir, name):
    plan = _plan(_result(spark, data_dir, name))
    for bad in ("CartesianProduct", "BroadcastNestedLoopJoin", "BatchEvalPython", "ArrowEvalPython"):
        assert bad not in plan, bad


def test_scans_read_only_needed_columns(spark, data_dir):
    plan = _plan(_result(spark, data_dir, "total_flights_per_month"))
    assert "ReadSchema: struct<flightId:bigint,date:date>" in plan
    plan = _plan(_result(spark, data_dir, "total_shared_flights"))
    assert "ReadSchema: struct<passengerId:bigint,flightId:bigint>" in plan


def test_date_bounds_reach_the_scan(spark, data_dir):
    plan = _plan(jobs.legs_in_range(spark, os.path.join(data_dir, "sf0.001")))
    assert "GreaterThan(date,2017-01-01)" in plan and "LessThan(date,2017-02-01)" in plan


def test_top_k_is_a_bounded_merge(spark, data_dir):
    plan = _plan(jobs.top_passengers(spark, os.path.join(data_dir, "sf0.001")))
    assert "TakeOrderedAndProject" in plan


def test_longest_run_orders_legs_in_slices_only(spark, data_dir):
    # Windows over a whole passenger see one total per slice; the legs are ordered within slices.
    plan = _plan(_result(spark, data_dir, "longest_run_outside_uk"))
    windows = [line for line in plan.splitlines() if "- Window [" in line]
    by_passenger = [line for line in windows if "_total" in line]
    assert len(windows) == 2 and len(by_passenger) == 1


def test_in_range_pairs_push_the_bounds_to_one_scan(spark, data_dir):
    plan = _plan(_result(spark, data_dir, "total_shared_flights_in_range"))
    assert plan.count("GreaterThan(date,2017-01-01)") >= 1
    assert "Exchange SinglePartition" not in plan


def test_pair_join_reads_and_shuffles_the_members_once(spark, data_dir):
    legs = spark.read.parquet(os.path.join(data_dir, "sf0.001", "legs.parquet"))
    pairs = cotravel.pair_counts(legs)
    pairs.collect()
    final = _plan(pairs).split("== Initial Plan ==")[0]
    lines = [line for line in final.splitlines() if "ReusedExchange" not in line]
    assert sum("FileScan parquet" in line for line in lines) == 1
    assert sum("Exchange hashpartitioning(flightId" in line and "passengerId" in line.split("),")[0] for line in lines) == 1


def test_hops_form_no_passenger_pairs(spark, data_dir):
    plan = _plan(jobs.separation_hops(spark, os.path.join(data_dir, "sf0.001")))
    assert "secondPassengerId" not in plan
