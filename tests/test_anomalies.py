"""Unusual days per route, against a plain computation and with planted days."""

import datetime as dt
import math
import random

import pytest

from contrail import schemas
from contrail.plans import anomalies

FIRST = dt.date(2017, 3, 1)
DAYS = [FIRST + dt.timedelta(d) for d in range(70)]


def _legs(spark, counts):
    """Legs, made up for the test, with the given number of passengers for each (from, to, date)."""
    rows, flight = [], 0
    for (origin, target, day), number in counts.items():
        flight += 1
        rows += [(passenger, flight, origin, target, day) for passenger in range(number)]
    return spark.createDataFrame(rows, schemas.LEGS)


def _plain(counts, reach, least_score, least_expected):
    routes = sorted({key[:2] for key in counts})
    number = {(r, d): counts.get((*r, d), 0) for r in routes for d in DAYS}
    season = {}
    for weekday in range(7):
        found = [n for (_, d), n in number.items() if d.weekday() == weekday]
        season[weekday] = sum(found) / len(found)
    result = {}
    for route in routes:
        expected = {}
        for at, day in enumerate(DAYS):
            others = [d for d in DAYS[max(0, at - reach) : at + reach + 1] if d != day]
            expected[day] = season[day.weekday()] * sum(number[route, d] for d in others) / sum(season[d.weekday()] for d in others)
        for day in DAYS:
            others = [d for d in DAYS if d != day]
            spread = sum((number[route, d] - expected[d]) ** 2 for d in others) / sum(expected[d] for d in others)
            score = (number[route, day] - expected[day]) / math.sqrt(max(1, spread) * expected[day])
            if expected[day] >= least_expected and abs(score) >= least_score:
                result[*route, day] = (number[route, day], pytest.approx(expected[day]), pytest.approx(score))
    return result


def _found(report):
    return {(r["from"], r["to"], r["date"]): (r["passengers"], r["expected"], r["score"]) for r in report.collect()}


def test_equals_a_plain_computation(spark):
    draw = random.Random(5)
    counts = {
        (a, b, day): draw.choice([0, 3, 8, 9, 10, 11, 12, 14, 40]) + 5 * (day.weekday() == 4)
        for a, b in (("fr", "uk"), ("uk", "fr"), ("de", "se")) for day in DAYS
    }
    got = _found(anomalies.unusual_route_days(_legs(spark, counts), DAYS[0], DAYS[-1], 10, 1.5, 1.0))
    assert got == _plain(counts, 10, 1.5, 1.0)
    assert len(got) > 10


def test_finds_a_crowded_day_and_an_empty_one_only(spark):
    draw = random.Random(7)
    counts = {("fr", "uk", day): draw.randint(25, 35) for day in DAYS}
    counts["fr", "uk", DAYS[20]] = 90
    counts["fr", "uk", DAYS[50]] = 0
    legs = _legs(spark, counts)
    odd = spark.createDataFrame(
        [(1, 9001, "fr", None, DAYS[3]), (None, 9002, "fr", "uk", DAYS[3]), (1, 9003, "fr", "uk", None), (1, 9004, "fr", "uk", dt.date(1900, 1, 1))],
        schemas.LEGS,
    )
    # Repeated rows are one passenger, and other spellings of a code are the same route.
    got = _found(anomalies.unusual_route_days(legs.union(legs).union(odd), DAYS[0], DAYS[-1], least_score=3.5))
    assert {key[2]: value[2] > 0 for key, value in got.items()} == {DAYS[20]: True, DAYS[50]: False}


def test_no_legs_and_a_single_day(spark):
    assert _found(anomalies.unusual_route_days(_legs(spark, {("fr", "uk", DAYS[0]): 0}), DAYS[0], DAYS[-1])) == {}
    assert _found(anomalies.unusual_route_days(_legs(spark, {("fr", "uk", DAYS[0]): 9}), DAYS[0], DAYS[0])) == {}
