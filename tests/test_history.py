"""Clean legs, journeys and contact tracing against plain Python on made-up records."""

from __future__ import annotations

import collections
import datetime as dt
import os
import random

from contrail import jobs, schemas
from contrail.operators import graph

D = dt.date.fromisoformat


def _reached(legs, source, start):
    """Day by day: everyone who meets a carrier becomes one the day after."""
    since, reached = {source: start}, {source: start}
    for day in sorted({d for _, _, d in legs if d and d >= start}):
        flights = collections.defaultdict(set)
        for passenger, flight, date in legs:
            if date == day and passenger is not None and flight is not None:
                flights[flight].add(passenger)
        for group in flights.values():
            if any(since.get(p, dt.date.max) <= day for p in group):
                for p in group:
                    reached.setdefault(p, day)
        since |= {p: d + dt.timedelta(1) for p, d in reached.items() if p != source}
    return reached


def test_leg_history_accounts_for_every_record(spark, data_dir, scratch):
    folder = os.path.join(data_dir, "odd")
    legs = jobs.leg_history(spark, folder, f"{scratch}/history")
    aside = spark.read.parquet(f"{scratch}/history/set_aside").count()
    records = sum(r.records for r in legs.collect())
    sources = [
        spark.read.schema(schemas.LEGS).parquet(f"{folder}/legs.parquet"),
        jobs.load_flight_files(spark, folder),
        jobs.feed_ingest(spark, folder),
    ]
    assert aside and records + aside == sum(s.count() for s in sources)
    assert legs.select("passengerId", "flightId").distinct().count() == legs.count()


def test_hops_through_a_chain_of_groups(spark):
    members = [(n, g) for g in range(25) for n in (g, g + 1)] + [(100, 90), (101, 90)]
    got = {
        r.node: r.hops
        for r in graph.hops_through_groups(
            spark.createDataFrame(members, "node long, group long"), spark.createDataFrame([(0,)], "node long")
        ).collect()
    }
    assert got == {n: n for n in range(26)}
