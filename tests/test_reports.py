"""The five core reports on small hand-built inputs."""

from __future__ import annotations

import datetime as dt

import pytest

from contrail.plans import reports
from tests.conftest import legs_df, passengers_df

D = dt.date.fromisoformat


def collect(df):
    return [tuple(r) for r in df.collect()]


@pytest.mark.parametrize(
    "legs, expected",
    [
        ("11,40,,,2018-06-03 | 12,40,,,2018-06-03 | 11,41,,,2018-06-20 | 13,42,,,2018-09-30 | 12,42,,,2018-09-30",
         [(6, 2), (9, 1)]),
        ("11,50,,,2018-11-02 | 11,51,,,2019-11-02 | 12,52,,,2031-11-30", [(11, 3)]),
        ("1,7,,,2000-01-05 | 1,7,,,2001-01-05 | 1,7,,,2000-02-05", [(1, 1), (2, 1)]),
        ("1,,,,2000-01-05 | 2,,,,2000-01-06 | 1,7,,,2000-01-07 | 1,8,,,", [(None, 1), (1, 2)]),
    ],
)
def test_total_flights_per_month(spark, legs, expected):
    out = reports.total_flights_per_month(legs_df(spark, legs))
    assert collect(out) == expected
    assert [f.dataType.simpleString() for f in out.schema.fields] == ["int", "bigint"]


@pytest.mark.parametrize(
    "legs, pax, limit, expected",
    [
        ("21,60,,, | 22,60,,, | 22,61,,, | 23,61,,,", "21,Ada,Moss | 22,Ivo,Lund | 23,Una,Reed", 1,
         [(22, 2, "Ivo", "Lund")]),
        ("1,7,,, | 1,7,,, | 2,7,,,", "1,A,B | 1,C,D | 2,E,F", 1, [(1, 2, "A", "B"), (1, 2, "C", "D")]),
        (",1,,, | ,2,,, | 9,1,,, | 9,2,,, | 1,1,,,", "1,A,B | ,C,D", 2, []),
        ("3,1,,, | 3,2,,, | ,1,,, | 2,1,,, | 1,1,,,", "1,A,B | 2,C,D | 3,E,F", 2,
         [(3, 2, "E", "F"), (1, 1, "A", "B")]),
    ],
)
def test_most_frequent_fliers(spark, legs, pax, limit, expected):
    out = reports.most_frequent_fliers(legs_df(spark, legs), passengers_df(spark, pax), limit)
    assert sorted(collect(out)) == sorted(expected)
    assert [r[:2] for r in collect(out)] == [r[:2] for r in expected]


@pytest.mark.parametrize(
    "legs, expected",
    [
        ("31,70,uk,no,2018-03-01 | 31,71,no,uk,2018-03-04 | 31,72,uk,se,2018-04-01 | 31,73,se,fi,2018-04-02"
         " | 31,74,fi,ee,2018-04-05 | 31,75,ee,lv,2018-04-09 | 31,76,lv,uk,2018-04-11 | 31,77,uk,no,2018-05-01",
         [(31, 4)]),
        ("31,70,no,se,2018-03-01", [(31, 1)]),
        ("31,70,no,uk,2018-03-01", [(31, 1)]),
        ("31,70,uk,no,2018-03-01 | 32,70,uk,no,2018-03-01 | 32,78,no,se,2018-03-02 | 33,71,no,uk,2018-03-04",
         [(31, 1), (32, 2), (33, 1)]),
        ("1,1,uk,fr,2000-01-01 | 1,2,fr,fr,2000-01-02 | 1,3,fr,de,2000-01-03 | 1,4,de,fr,2000-01-04", [(1, 4)]),
        ("1,1,,ukr,2000-01-01 | 1,2,,,2000-01-02 | 1,3,,gb,2000-01-03 | 1,4,,Uk,2000-01-04 | 1,5,,fr,2000-01-05",
         [(1, 3)]),
        (",1,,fr,2000-01-01 | ,2,,uk,2000-01-02 | ,3,,de,", [(None, 2)]),
        ("1,1,,fr,2000-01-01 | 1,3,,de,2000-01-01 | 1,4,,pt,2000-01-01 | 1,2,,uk,2000-01-01", [(1, 2)]),
    ],
)
def test_longest_run_outside_uk(spark, legs, expected):
    out = reports.longest_run_outside_uk(legs_df(spark, legs))
    assert sorted(collect(out), key=str) == sorted(expected, key=str)


@pytest.mark.parametrize(
    "legs, minimum, expected",
    [
        ("43,80,,, | 41,80,,, | 42,80,,, | 41,81,,, | 43,81,,,", 1, [(41, 42, 1), (41, 43, 2), (42, 43, 1)]),
        ("1,,,, | 2,,,, | ,1,,, | 3,1,,, | 3,1,,,", 1, []),
        ("1,1,,, | 2,1,,, | 3,1,,, | 1,2,,, | 2,2,,, | 3,2,,, | 1,3,,, | 2,3,,,", 3, [(1, 2, 3)]),
        ("1,1,,,2000-01-01 | 1,1,,,2000-01-01 | 2,1,,,2000-01-01 | 2,1,,,2005-01-01", 3, [(1, 2, 4)]),
    ],
)
def test_total_shared_flights(spark, legs, minimum, expected):
    for block in (1, 2048):
        out = reports.total_shared_flights(legs_df(spark, legs), minimum, block_size=block)
        assert sorted(collect(out)) == expected


@pytest.mark.parametrize(
    "legs, lo, hi, minimum, expected",
    [
        ("51,90,,,2018-05-10 | 52,90,,,2018-05-10 | 51,91,,,2018-05-20 | 52,91,,,2018-05-20 | 51,92,,,2018-07-01"
         " | 52,92,,,2018-07-01", "2018-05-01", "2018-06-01", 1, [(51, 52, 2, D("2018-05-10"), D("2018-05-20"))]),
        ("1,1,,,2000-01-01 | 2,1,,,2000-01-01 | 1,2,,,2000-01-03 | 2,2,,,2000-01-03"
         " | 1,3,,,2000-01-05 | 2,3,,,2000-01-05 | 1,4,,,2000-01-09 | 2,4,,,2000-01-09",
         "2000-01-01", "2000-01-09", 2, [(1, 2, 2, D("2000-01-03"), D("2000-01-05"))]),
        ("1,1,,,1999-01-01 | 2,1,,,2000-01-05 | 3,1,,,2020-01-01 | 4,1,,,", "2000-01-01", "2000-01-09", 1,
         [(2, 3, 1, D("2000-01-05"), D("2000-01-05")), (2, 4, 1, D("2000-01-05"), D("2000-01-05"))]),
        ("1,1,,,2000-01-01 | 2,1,,,2000-01-01", "2000-01-01", "2000-01-01", 1, []),
    ],
)
def test_total_shared_flights_in_range(spark, legs, lo, hi, minimum, expected):
    for block in (1, 2048):
        out = reports.total_shared_flights_in_range(legs_df(spark, legs), lo, hi, minimum, block_size=block)
        assert sorted(collect(out)) == expected
