"""Passenger directory, erasure and route forecasts against plain Python; all people are made up."""

from __future__ import annotations

import datetime as dt
import random
from collections import Counter, defaultdict

from pyspark.sql import functions as F

from contrail import jobs, schemas
from contrail.plans import demand, directory, erasure
from contrail.sources import lines, tables
from tests.conftest import legs_df

D = dt.date.fromisoformat


def test_directory_matches_plain_python(spark, scratch):
    rng = random.Random(8)
    names = [None, "", " ", "Ada", " Ada", "ada", "Zoë", "Łucja"]
    table = [(rng.choice([None, *range(30)]), rng.choice(names), rng.choice(names)) for _ in range(300)]
    files = [(f"f{rng.randint(0, 3)}", n, rng.choice([None, *range(40)]), rng.choice(names), rng.choice(names)) for n in range(60)]

    def clean(name):
        return (name or "").strip(" ") or None

    records = defaultdict(list)
    for key, *pair in table:
        records[key].append((tuple(map(clean, pair)), None))
    for file, line, key, *pair in files:
        records[key].append((tuple(map(clean, pair)), (file, line)))
    expected = set()
    for key, found in records.items():
        most = max(sum(n is not None for n in pair) for pair, _ in found)
        best = [(pair, place) for pair, place in found if sum(n is not None for n in pair) == most]
        placed = [(place, pair) for pair, place in best if place]
        votes = Counter(pair for pair, _ in best)
        chosen = max(placed)[1] if placed else min(votes, key=lambda p: (-votes[p], *((n is None, n or "") for n in p)))
        expected.add((key, *chosen, len(found), len({pair for pair, _ in found})))
    got = directory.write_directory(
        spark.createDataFrame(table, schemas.PASSENGERS),
        spark.createDataFrame(files, "file string, line_no long, passengerId long, firstName string, lastName string"),
        f"{scratch}/directory",
    )
    assert {tuple(r) for r in got.collect()} == {e for e in expected if e[0] is not None}
    assert spark.read.parquet(f"{scratch}/directory/set_aside").count() == len(records[None])


def test_erasure_leaves_no_trace(spark, data_dir, scratch):
    folder, since = f"{data_dir}/odd", D("2017-07-01")
    erased = {r.passengerId: r.asDict() for r in jobs.erase_lapsed_passengers(spark, folder, since, f"{scratch}/kept").collect()}
    last = defaultdict(list)
    flights = lines.legs_from_lines(tables.leg_lines(spark, folder))
    for rows in (tables.legs(spark, folder), tables.read_table(spark, folder, "leg_feed"), flights):
        for r in rows.select("passengerId", "date").where("date is not null and passengerId is not null").collect():
            last[r.passengerId].append(r.date)
    assert {i: r["lastDate"] for i, r in erased.items()} == {i: max(d) for i, d in last.items() if max(d) < since}
    for name, column in erasure.COUNTS.items():
        before, after = tables.read_table(spark, folder, name), tables.read_table(spark, f"{scratch}/kept", name)
        gone = before.exceptAll(after)
        assert after.exceptAll(before).isEmpty() and gone.count() == sum(r[column] for r in erased.values())
        if "passengerId" in before.columns:
            assert after.where(F.col("passengerId").isin(list(erased)[:500])).isEmpty()
            assert Counter(r.passengerId for r in gone.collect()) == Counter({i: r[column] for i, r in erased.items() if r[column]})


def test_forecast_beats_the_last_weeks_and_ignores_the_future(spark, data_dir):
    cutoff = D("2017-08-01")
    legs = tables.legs(spark, f"{data_dir}/sf0.01")
    forecast, daily = demand.route_demand_forecast(legs, cutoff)
    rows = {(r["from"], r["to"], r.date): r.passengers for r in forecast.collect()}
    true = {(r["from"], r["to"], r.date): r.passengers for r in daily.collect()}
    routes = {k[:2] for k in true if k[2] < cutoff}
    days = [cutoff + dt.timedelta(k) for k in range(28)]
    assert rows.keys() == {(*route, day) for route in routes for day in days} and min(rows.values()) >= 0
    naive = {k: sum(true.get((*k[:2], k[2] - dt.timedelta(7 * w)), 0) for w in range((k[2] - cutoff).days // 7 + 1, (k[2] - cutoff).days // 7 + 5)) / 4 for k in rows}
    errors = [sum((true.get(k, 0) - f[k]) ** 2 for k in rows) for f in (rows, naive)]
    assert errors[0] <= 0.9 * errors[1]
    assert abs(demand.squared_error(forecast, daily) - errors[0]) < 1e-6 * errors[0]


def test_forecast_of_few_legs(spark):
    legs = legs_df(spark, "1,1,fr,de,2017-07-30 | 2,1,fr,de,2017-07-30 | 1,2,fr,uk,2015-01-01 | 1,3,it,uk,2017-08-02 | 1,4,,uk,2017-07-01")
    rows = demand.route_demand_forecast(legs, "2017-08-01", 2)[0].collect()
    assert {(r["from"], r["to"], str(r.date)) for r in rows} == {("fr", to, f"2017-08-0{d}") for to in ("de", "uk") for d in (1, 2)}
    assert all((r.passengers > 0) == (r["to"] == "de") for r in rows)
    assert demand.route_demand_forecast(legs.where("false"), "2017-08-01")[0].count() == 0
