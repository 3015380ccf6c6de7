"""Ordered per-passenger operators on ids beyond 2**53, NULL ids and a hot passenger."""

from __future__ import annotations
from contrail.plans import activity, reports
from tests.conftest import legs_df

BIG = 9_007_199_254_740_993  # no float holds this integer


def test_ids_stay_exact_next_to_null_ids(spark):
    legs = legs_df(spark, f"{BIG},{BIG},fr,de,2017-01-01 | ,,fr,uk,2017-01-02 | {BIG},,fr,uk,2017-01-01 | ,{BIG},fr,de,")
    rows = {(r.passengerId, r.seq, r.flightId) for r in activity.itineraries(legs).collect()}
    assert rows == {(BIG, 1, None), (BIG, 2, BIG), (None, 1, BIG), (None, 2, None)}


def test_hot_passenger_is_cut_into_slices(spark):
    # Made-up legs: passenger 1 is on every flight, half of them undated.
    rows = [(1, i, "fr", "uk" if i % 3 == 0 else "de", None if i < 4000 else f"2017-01-{1 + i // 400 - 9:02d}") for i in range(8000)]
    rows += [(p, 10_000 + p * 10 + i, "fr", "de", None) for p in range(2, 502) for i in range(4)]
    legs = spark.createDataFrame(rows, "passengerId long, flightId long, `from` string, `to` string, date string")
    legs = legs.withColumn("date", legs["date"].cast("date"))
    numbered = activity.itineraries(legs).where("passengerId = 1").orderBy("seq")
    assert [(r.seq, r.flightId) for r in numbered.collect()] == [(i + 1, i) for i in range(8000)]
    runs = {r.passengerId: r.longestRun for r in reports.longest_run_outside_uk(legs).collect()}
    assert runs[1] == 2 and runs[2] == 4 and len(runs) == 501
