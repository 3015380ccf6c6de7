"""What the core reports return and write, and single reports from delivered files; all names and files are made up."""

from __future__ import annotations

import os

import pytest

from contrail import jobs, schemas
from contrail.plans import reports
from contrail.sources import lines
from tests.conftest import legs_df

FLIGHTS = "passengerId,flightId,from,to,date\n1,7,fr,de,2017-01-05\n2,7,fr,de,2017-01-05\n1,8,fr,de,2017-01-06\n2,8,fr,de,2017-01-06\n"


@pytest.fixture()
def files(scratch):
    with open(f"{scratch}/flights.csv", "w") as out:
        out.write(FLIGHTS)
    with open(f"{scratch}/passengers.csv", "w") as out:
        out.write("passengerId,firstName,lastName\n1,Ada, Moss \n2,,Lund\n")
    return scratch


def test_names_come_back_as_stored(spark, scratch):
    names = [(1, "Ada\nMay", ""), (2, ' "Ivo" ', None), (3, "", "a,b\r\n")]
    legs_df(spark, "1,1,,, | 1,2,,, | 2,1,,, | 2,2,,, | 3,1,,,").write.parquet(f"{scratch}/legs.parquet")
    spark.createDataFrame(names, schemas.PASSENGERS).write.parquet(f"{scratch}/passengers.parquet")
    got = [tuple(r) for r in jobs.most_frequent_fliers(spark, scratch, output=f"{scratch}/out").collect()]
    assert got == [(i, 3 - (i == 3) - 1, a, b) for i, a, b in names]
    assert spark.read.option("header", True).option("multiLine", True).option("escape", '"').csv(f"{scratch}/out").count() == 3


@pytest.mark.parametrize("bad", [{"min_flights": "many"}, {"from_date": "2017-02-30"}, {"to_date": "20170201"}, {"min_flights": 2.5}])
def test_invalid_arguments_stop_before_anything_is_written(spark, files, bad):
    flights, passengers, out = f"{files}/flights.csv", f"{files}/passengers.csv", f"{files}/out"
    with pytest.raises(ValueError):
        jobs.run_report(spark, flights, "TotalSharedFlightsInRange", passengers, out, **bad)
    with pytest.raises(ValueError):
        jobs.reports_from_files(spark, flights, passengers, out, **bad)
    with pytest.raises(ValueError):
        jobs.run_report(spark, flights, "NoSuchReport", passengers, out)
    with pytest.raises(ValueError):
        jobs.reports_from_files(spark, flights, passengers, out, min_flights=-4)
    assert not os.path.exists(out)


def test_field_counts_of_long_and_odd_lines(spark):
    cases = {"a,b": 2, "": 1, '"a,b",c': 2, '"a""b,",c,': 3, 'a"b,c': 2, ',"': 1, '"x",y"': 1, 'a,"b"': 2, '","",","': 3}
    cases |= {"," * 200_000: 200_001, '"",' * 100_000: 100_001}
    got = spark.createDataFrame([(line,) for line in cases], "line string").select("line", lines.field_count().alias("n"))
    assert {r.line: r.n for r in got.collect()} == cases
