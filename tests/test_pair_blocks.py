"""The pair join cut into flight blocks gives the same pairs as one plain join.

Tiny block sizes cut every flight of the odd tables into many blocks, as the
default cuts only very large flights.
"""

from __future__ import annotations

import os
from collections import Counter

import pyarrow as pa
import pytest

from contrail.functions import strictly_between
from contrail.operators import cotravel
from contrail.plans import reports
from contrail.sources import tables

CASES = {
    "total_shared_flights": lambda legs, b: reports.total_shared_flights(legs, 3, block_size=b),
    "total_shared_flights_in_range": lambda legs, b: reports.total_shared_flights_in_range(
        legs, "2017-01-01", "2017-02-01", 3, block_size=b
    ),
    "pair_flight_counts": lambda legs, b: cotravel.pair_counts(legs, b),
    "in_range_co_traveller_rows": lambda legs, b: cotravel.pair_rows(
        legs, strictly_between("date", "2017-01-01", "2017-02-01"), b
    ),
}


def test_blocks_bound_the_work_per_join_key(spark):
    # One made-up flight of 10 passengers, blocks of 3: 4 blocks, 16 block pairs.
    legs = spark.createDataFrame([(p, 1) for p in range(10)], "passengerId long, flightId long")
    m = cotravel.members(legs)
    left, right = cotravel.with_blocks(m, m, 3)
    assert {r.blocks for r in left.collect()} == {4}
    pairs = cotravel.pair_join(m, m, block_size=3)
    assert pairs.count() == 45
    assert pairs.select("firstPassengerId", "secondPassengerId").distinct().count() == 45


@pytest.mark.parametrize("block_size", [3, 2048])
def test_pairs_of_busy_passengers_are_counted_with_their_companions(spark, monkeypatch, block_size):
    # Made-up legs: passenger 0 is on all flights, twice on flight 3, with three others on each.
    monkeypatch.setattr(cotravel, "BUSY_FLIGHTS", 5)
    flights = {f: [0, 1 + f % 2, 3, 10 + f] for f in range(8)}
    legs = [(p, f) for f, on in flights.items() for p in on] + [(0, 3)]
    table = spark.createDataFrame(legs, "passengerId long, flightId long")
    expected = Counter((a, b) for f, on in flights.items() for a in on for b in on for _ in range(2 if f == 3 and a == 0 else 1) if a < b)
    pairs = cotravel.pair_counts(table, block_size)
    assert {(a, b): n for a, b, n in pairs.collect()} == expected


def test_pairs_are_not_shuffled_one_by_one(spark):
    legs = spark.createDataFrame([(p, 1) for p in range(10)], "passengerId long, flightId long")
    plan = cotravel.pair_counts(legs)._jdf.queryExecution().executedPlan().toString()
    above_pairs = plan[: plan.index("Generate posexplode(others")]
    assert "Exchange" not in above_pairs


def test_pairs_are_counted_where_their_lists_meet(spark):
    # Made-up legs: 1 and 2 share three flights, 3 only one with them.
    legs = spark.createDataFrame([(p, f) for f in range(3) for p in (1, 2)] + [(3, 0)], "passengerId long, flightId long")
    pairs = cotravel.pair_counts(legs, least=3)
    assert [tuple(r) for r in pairs.collect()] == [(1, 2, 3)]
    plan = pairs._jdf.queryExecution().executedPlan().toString()
    assert "Aggregate" not in plan[: plan.index("Exchange")]  # no table of single pairs is kept


@pytest.mark.parametrize("at_once", [1, 4, 1000])
@pytest.mark.parametrize("apart", [1, 2**61])
def test_lists_of_one_passenger_may_go_on_in_the_next_batch(monkeypatch, at_once, apart):
    monkeypatch.setattr(cotravel, "PAIRS_AT_ONCE", at_once)
    rows = [(1, 1, [2, 3], None), (1, 2, [3], [3]), (1, 1, [2], None), (2, 1, [3], None), (3, 1, [-1, 2, 2], None)]
    expected: Counter = Counter()
    batches = []
    for one, one_rows, others, other_rows in rows:
        others = [o * apart for o in others]
        for k, other in enumerate(others):
            expected[one, other] += one_rows * (other_rows[k] if other_rows else 1)
        columns = [pa.array([one]), pa.array([one_rows]), pa.array([others]), pa.array([other_rows], pa.list_(pa.int64()))]
        batches.append(pa.RecordBatch.from_arrays(columns, ["one", "one_rows", "others", "other_rows"]))
    found = [row for batch in cotravel._count_lists(1, 0)(iter(batches)) for row in batch.to_pylist()]
    assert {(r["one"], other): n for r in found for other, n in zip(r["others"], r["totals"])} == expected
    assert sum(len(r["others"]) for r in found) == len(expected)


def test_pairs_are_looked_up_on_the_flights_of_one_of_them(spark):
    # Made-up legs: 1 is on all flights, 2 and 3 meet only 1, and 5 has none.
    legs = spark.createDataFrame([(1, f) for f in range(4)] + [(2, 0), (3, 1), (3, 1), (4, None)], "passengerId long, flightId long")
    sought = spark.createDataFrame([(1, 2), (1, 2), (1, 3), (2, 3), (1, 4), (1, 5)], "a long, b long")
    assert sorted(map(tuple, cotravel.flown_together(sought, legs).collect())) == [(1, 2), (1, 3)]
