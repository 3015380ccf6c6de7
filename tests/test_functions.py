"""Column expressions."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from contrail.functions import country_code, is_home, month_of, strictly_between


def test_is_home_is_exact_and_null_safe(spark):
    df = spark.createDataFrame([("uk",), ("UK",), ("Uk",), (" uk",), ("uk ",), ("ukr",), ("gb",), (None,)], "to string")
    got = [r.h for r in df.select(is_home("to").alias("h")).collect()]
    assert got == [True, True, True, False, False, False, False, False]
    got = [r.h for r in df.select(is_home("to", "UKR").alias("h")).collect()]
    assert got == [False, False, False, False, False, True, False, False]


def test_country_code_trims_and_lowers(spark):
    df = spark.createDataFrame([(" UK ",), ("Gb",), (None,), ("",)], "c string")
    assert [r.c for r in df.select(country_code("c").alias("c")).collect()] == ["uk", "gb", None, ""]


def test_strictly_between_excludes_bounds_and_nulls(spark):
    days = [dt.date(2017, 1, d) for d in (1, 2, 30, 31)] + [dt.date(2017, 2, 1), None]
    df = spark.createDataFrame([(d,) for d in days], "date date")
    inside = df.where(strictly_between("date", "2017-01-01", "2017-02-01")).collect()
    assert [r.date.day for r in inside] == [2, 30, 31]
    assert df.where(strictly_between("date", "2017-01-05", "2017-01-05")).count() == 0
    assert df.where(strictly_between("date", "2017-02-01", "2017-01-01")).count() == 0


def test_month_of_ignores_the_year(spark):
    df = spark.createDataFrame([(dt.date(2017, 3, 1),), (dt.date(2107, 3, 9),), (None,)], "date date")
    assert [r.m for r in df.select(month_of("date").alias("m")).collect()] == [3, 3, None]
    assert df.select(month_of(F.col("date"))).schema.fields[0].dataType.simpleString() == "int"
