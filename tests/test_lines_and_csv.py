"""Parsing delivered CSV lines, and reading and writing CSV files.

Line parsing is checked against an independent row-by-row parser built on
Python's csv module, over the delivered-line tables and over odd lines made
up for this test.
"""

from __future__ import annotations

import csv
import datetime as dt
import os
import re

import pytest
from pyspark.sql import functions as F

from contrail import jobs, schemas
from contrail.sources import tables, lines, tables

_INT = re.compile(r"[+-]?[0-9]+")
_DATE = re.compile(r"[0-9]{4}-[0-9]{2}-[0-9]{2}")


def _long(text):
    if text is None or not _INT.fullmatch(text):
        return None
    value = int(text)
    return value if -(2**63) <= value < 2**63 else None


def _date(text):
    if text is None or not _DATE.fullmatch(text):
        return None
    try:
        return dt.date.fromisoformat(text)
    except ValueError:
        return None


def _fields(line):
    return next(csv.reader([line]))


def _typed(line, types):
    raw = _fields(line)
    raw = raw + [None] * (len(types) - len(raw))
    out = []
    for text, kind in zip(raw, types):
        text = None if text == "" else text
        out.append(_long(text) if kind == "long" else _date(text) if kind == "date" else text)
    return tuple(out), len(_fields(line))


def brute_force(rows, types):
    """(accepted rows with file/line_no, rejected (file, line_no, line)) of data lines."""
    accepted, rejected = [], []
    for file, line_no, line in rows:
        if line_no == 1 or line == "":
            continue
        values, n = _typed(line, types)
        raw = _fields(line) + [None] * len(types)
        bad = n != len(types) or any(
            kind != "str" and raw[i] not in (None, "") and values[i] is None for i, kind in enumerate(types)
        )
        (rejected if bad else accepted).append((file, line_no, line) if bad else (file, line_no, *values))
    return accepted, rejected


LEG_TYPES = ["long", "long", "str", "str", "date"]
PAX_TYPES = ["long", "str", "str"]

# Lines made up for this test: quoting, short and long lines, bad values.
ODD_LINES = [
    ("f1", 1, "passengerId,flightId,from,to,date"),
    ("f1", 2, '1,2,uk,"fr, via de",2017-01-02'),
    ("f1", 3, '"1","2","a,b","x""y",2017-02-30'),
    ("f1", 4, "12a4,1.5e3, uk ,UK ,20170506"),
    ("f1", 5, "1,2"),
    ("f1", 6, "1,2,3,4,5,6"),
    ("f1", 7, ""),
    ("f1", 8, "passengerId,flightId,from,to,date"),
    ("f1", 9, "99999999999999999999,0x1F,a,b,31/01/2017"),
    ("f1", 10, '"",,,,'),
    ("f2", 1, "passengerId,flightId,from,to,date"),
    ("f2", 2, "+5,-7,a,b,2017-12-31"),
]


def _check(spark, lines_df, schema, types):
    rows = [(r.file, r.line_no, r.line) for r in lines_df.collect()]
    accepted, rejected = brute_force(rows, types)
    parsed = lines.parse(lines_df, schema)
    names = schema.fieldNames()
    got_rows = sorted(
        (tuple(r) for r in parsed.select(*[F.col(f"`{n}`") for n in names]).collect()), key=repr
    )
    expect_rows = sorted(
        [a[2:] for a in accepted] + [_typed(r[2], types)[0] for r in rejected], key=repr
    )
    assert got_rows == expect_rows
    got_rejected = sorted(tuple(r) for r in lines.rejected_lines(lines_df, schema).collect())
    assert got_rejected == sorted(rejected)
    got_accepted = sorted((tuple(r) for r in lines.accepted_rows(lines_df, schema).collect()), key=repr)
    assert got_accepted == sorted(accepted, key=repr)


def test_odd_flight_lines(spark):
    df = spark.createDataFrame(ODD_LINES, schemas.LINES)
    _check(spark, df, schemas.LEGS, LEG_TYPES)
    got = {(r.file, r.line_no): tuple(r)[3:] for r in lines.parse(df, schemas.LEGS).collect()}
    assert got[("f1", 2)] == (False, 1, 2, "uk", "fr, via de", dt.date(2017, 1, 2))
    assert got[("f1", 3)][1:] == (1, 2, "a,b", 'x"y', None)
    assert got[("f1", 8)][0] is True  # a later header is an ordinary, rejected row


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_delivered_flight_lines(spark, data_dir, folder):
    _check(spark, tables.leg_lines(spark, os.path.join(data_dir, folder)), schemas.LEGS, LEG_TYPES)


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_delivered_passenger_lines(spark, data_dir, folder):
    _check(spark, tables.passenger_lines(spark, os.path.join(data_dir, folder)), schemas.PASSENGERS, PAX_TYPES)


def test_read_flight_files_job(spark, data_dir):
    folder = os.path.join(data_dir, "sf0.001")
    out = jobs.read_flight_files(spark, folder)
    assert out.columns == schemas.LEGS.fieldNames()
    assert out.count() == lines.data_lines(tables.leg_lines(spark, folder)).count()


def test_report_csv_round_trip_job(spark, data_dir, scratch):
    folder = os.path.join(data_dir, "odd")
    back = jobs.report_csv_round_trip(spark, folder, os.path.join(scratch, "pairs"))
    direct = jobs.total_shared_flights_in_range(spark, folder)
    assert back.schema == direct.schema
    assert sorted(tuple(r) for r in back.collect()) == sorted(tuple(r) for r in direct.collect())
