"""Estimates checked against exact answers within their stated error bounds."""

from __future__ import annotations

import collections
import math
import os

import pandas as pd
import pytest

from contrail import jobs
from contrail.plans import estimates, reference_sql
from tests.oracle import duckdb_rows


@pytest.fixture(scope="module")
def folder(data_dir):
    return os.path.join(data_dir, "odd")


def test_approx_flights_per_month(spark, folder):
    _, exact = duckdb_rows(folder, reference_sql("total_flights_per_month"))
    got = {r.month: r.totalFlights for r in jobs.approx_flights_per_month(spark, folder).collect()}
    assert set(got) == {m for m, _ in exact}
    for month, n in exact:
        assert abs(got[month] - n) <= 0.05 * n


def test_approx_heavy_fliers(spark, folder):
    _, counts = duckdb_rows(folder, "SELECT passengerId, count(*) FROM legs GROUP BY 1")
    total = sum(n for _, n in counts)
    exact = {p: n for p, n in counts if p is not None}
    got = {r.passengerId: r.estimate for r in jobs.approx_heavy_fliers(spark, folder).collect()}
    assert {p for p, n in exact.items() if n >= 0.001 * total} <= set(got)
    for p, estimate in got.items():
        assert exact[p] >= 0.0009 * total
        assert abs(estimate - exact[p]) <= 0.0001 * total


def test_approx_legs_quantiles(spark, folder):
    _, counts = duckdb_rows(folder, "SELECT count(*) FROM legs WHERE passengerId IS NOT NULL GROUP BY passengerId")
    values = sorted(n for (n,) in counts)
    got = {r.q: r.legs for r in jobs.approx_legs_quantiles(spark, folder).collect()}
    assert sorted(got) == [0.5, 0.9, 0.99, 0.999]
    n = len(values)
    for q, v in got.items():
        lowest = sum(1 for x in values if x < v) + 1
        highest = sum(1 for x in values if x <= v)
        assert lowest - 0.005 * n <= q * n <= highest + 0.005 * n


def test_approx_companion_counts(spark, folder):
    _, pairs = duckdb_rows(folder, reference_sql("pair_flight_counts"))
    others = collections.defaultdict(set)
    for a, b, _ in pairs:
        others[a].add(b)
        others[b].add(a)
    got = {r.passengerId: r.companions for r in jobs.approx_companion_counts(spark, folder).collect()}
    assert set(got) == set(others)
    for p, s in others.items():
        assert abs(got[p] - len(s)) <= 0.05 * len(s)


def test_sample_legs(spark, folder):
    legs = spark.read.parquet(os.path.join(folder, "legs.parquet"))
    total = legs.count()
    first = [tuple(r) for r in jobs.sample_legs(spark, folder).collect()]
    spark.conf.set("spark.sql.files.maxPartitionBytes", "64k")
    again = [tuple(r) for r in jobs.sample_legs(spark, folder).collect()]
    spark.conf.unset("spark.sql.files.maxPartitionBytes")
    assert sorted(first, key=repr) == sorted(again, key=repr)
    assert abs(len(first) - 0.01 * total) <= 5 * math.sqrt(0.0099 * total)
    everything = collections.Counter(tuple(r) for r in legs.collect())
    assert not collections.Counter(first) - everything


def test_heavy_fliers_are_counted_block_by_block(monkeypatch):
    monkeypatch.setattr(estimates, "COUNTED_ROWS", 100)
    batches = [pd.DataFrame({"passengerId": [7] * 20 + list(range(100 * k, 100 * k + 30))}) for k in range(1, 7)]
    blocks = list(estimates._frequent_in_blocks(iter(batches), 0.1))
    assert [block.to_numpy().tolist() for block in blocks] == [[[7, 40]]] * 3
