"""The five core reports and the job that runs them together.

* flights per month of the year
* the most frequent fliers, with names
* each passenger's longest run of legs that do not land in the UK
* pairs of passengers sharing at least ``min_flights`` flights
* the same pairs restricted to a date range on the lower-id passenger's legs
"""

from __future__ import annotations

import datetime as dt
import re
from collections.abc import Sequence
from concurrent.futures import ThreadPoolExecutor
from functools import reduce

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from contrail import schemas
from contrail.functions import is_home, month_of, strictly_between
from contrail.operators import cotravel, sequences
from contrail.session import scratch_path
from contrail.sources import csv_io


def distinct_monthly_flights(legs: DataFrame) -> DataFrame:
    """Distinct (month of the year, flightId); NULL month and NULL flight are values."""
    return legs.select(month_of("date").alias("month"), F.col("flightId")).distinct()


def total_flights_per_month(legs: DataFrame) -> DataFrame:
    """Distinct flights per month of the year, years merged, sorted by month (NULL first).

    A NULL flight id counts as one flight of its month, which ``countDistinct``
    would miss, hence distinct-then-count.  Both steps aggregate partially
    before their shuffle; the sort only sees at most 13 rows.
    """
    return (
        distinct_monthly_flights(legs)
        .groupBy("month")
        .agg(F.count(F.lit(1)).alias("totalFlights"))
        .orderBy(F.col("month").asc_nulls_first())
    )


def flights_per_passenger(legs: DataFrame) -> DataFrame:
    """Leg rows per passengerId (NULL is one group); repeats and NULL flights count."""
    return legs.groupBy("passengerId").agg(F.count(F.lit(1)).alias("totalFlights"))


def _by_rank():
    return (F.col("totalFlights").desc(), F.col("passengerId").asc_nulls_last())


def top_passengers(legs: DataFrame, limit: int = 100) -> DataFrame:
    """The ``limit`` passenger ids with most leg rows; ties to the lower id, NULL last.

    Planned as a per-partition top-k and one merge (TakeOrderedAndProject).
    """
    return flights_per_passenger(legs).orderBy(*_by_rank()).limit(limit)


def most_frequent_fliers(legs: DataFrame, passengers: DataFrame, limit: int = 100) -> DataFrame:
    """Top ``limit`` passengers by leg rows, then joined to their detail rows.

    The limit comes first: a top id without a detail row (or the NULL id)
    takes a slot and yields nothing, and an id with k detail rows yields k.
    """
    return (
        top_passengers(legs, limit).join(passengers, "passengerId", "inner")
        .select("passengerId", "totalFlights", "firstName", "lastName")
        .orderBy(*_by_rank())
    )


def longest_run_outside(legs: DataFrame, home: str = "uk") -> DataFrame:
    """Per passenger, the most consecutive legs not landing in ``home``, at least 1.

    Legs are in travel order (date, flightId, to, from; NULL first).  A leg
    lands home when ``lower(to) == lower(home)`` exactly; the origin is not
    looked at, repeated rows and countries count again.
    """
    return sequences.longest_runs(legs, is_home("to", home))


def longest_run_outside_uk(legs: DataFrame) -> DataFrame:
    """:func:`longest_run_outside` with home ``uk``."""
    return longest_run_outside(legs, "uk")


def total_shared_flights(
    legs: DataFrame, min_flights: int = 3, block_size: int = cotravel.DEFAULT_BLOCK_SIZE
) -> DataFrame:
    """Passenger pairs (smaller id first) with at least ``min_flights`` row pairings.

    Only the flight id is matched; ``m`` and ``n`` rows on one flight add ``m * n``.
    """
    return cotravel.pair_counts(legs, block_size, min_flights)


def total_shared_flights_in_range(
    legs: DataFrame,
    from_date: dt.date | str,
    to_date: dt.date | str,
    min_flights: int = 3,
    block_size: int = cotravel.DEFAULT_BLOCK_SIZE,
) -> DataFrame:
    """Pairs whose lower-id row lies strictly between the dates, paired with any row of the other.

    ``fromDate`` and ``toDate`` are the first and last in-range dates seen on
    the lower-id side.  Equal or reversed bounds give no rows.
    """
    inside = strictly_between("date", from_date, to_date)
    return cotravel.pair_counts_in_range(legs, inside, block_size).where(
        F.col("totalFlightsTogether") >= min_flights
    )


# Reports by name, with the folder each is written to.
REPORTS = {
    "TotalFlightsPerMonth": "totalFlightsPerMonth",
    "MostFrequentFliers": "mostFrequentFliers",
    "LongestRunOutsideUK": "longestRunOutsideUKSize",
    "TotalSharedFlights": "totalSharedFlights",
    "TotalSharedFlightsInRange": "totalSharedFlightsInRange",
}
REPORT_FOLDERS = tuple(REPORTS.values())

# The columns that hold a report's count.
TOTALS = ("totalFlights", "longestRun", "totalFlightsTogether")

def _order(report: str) -> list[Column]:
    """The order of a report's rows, if it has one."""
    if report == "TotalFlightsPerMonth":
        return [F.col("month").asc_nulls_first()]
    return list(_by_rank()) if report == "MostFrequentFliers" else []


def deliver(report: DataFrame, name: str, path: str) -> DataFrame:
    """Write the report ``name`` as a CSV folder, replacing earlier output, and return its rows.

    The rows are kept as Parquet under ``spark.checkpoint.dir`` and not read
    back from the CSV files, which cannot hold an empty name.
    """
    spark = report.sparkSession
    kept = scratch_path(spark, name)
    report.write.parquet(kept)
    rows = spark.read.schema(report.schema).parquet(kept)
    rows = rows.orderBy(*_order(name)) if _order(name) else rows
    csv_io.write_report(rows, path)
    return rows


def _plans(
    legs: DataFrame, passengers: DataFrame, from_date: dt.date | str, to_date: dt.date | str, min_flights: int, range_min_flights: int, limit: int
) -> dict[str, DataFrame]:
    """The five reports by name."""
    return {
        "TotalFlightsPerMonth": total_flights_per_month(legs),
        "MostFrequentFliers": most_frequent_fliers(legs, passengers, limit),
        "LongestRunOutsideUK": longest_run_outside_uk(legs),
        "TotalSharedFlights": total_shared_flights(legs, min_flights),
        "TotalSharedFlightsInRange": total_shared_flights_in_range(legs, from_date, to_date, range_min_flights),
    }


def _read_once(spark: SparkSession, legs: DataFrame, passengers: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Copies of the needed columns as Parquet under ``spark.checkpoint.dir``."""
    copies = scratch_path(spark, "report_inputs")
    legs.select("passengerId", "flightId", "from", "to", "date").write.parquet(f"{copies}/legs")
    passengers.write.parquet(f"{copies}/passengers")
    return spark.read.parquet(f"{copies}/legs"), spark.read.parquet(f"{copies}/passengers")


def all_reports(
    spark: SparkSession,
    legs: DataFrame,
    passengers: DataFrame,
    output_root: str,
    from_date: dt.date | str = "2017-01-01",
    to_date: dt.date | str = "2017-02-01",
    min_flights: int = 3,
    limit: int = 100,
) -> DataFrame:
    """Run the five reports over one read of the inputs; write each to its folder.

    The columns the reports need are first copied to Parquet under
    ``spark.checkpoint.dir``, so the source is read once and a lost executor
    costs no second read of it.  The
    five writes are independent Spark jobs submitted together, so the
    scheduler overlaps their stages.  Rows are counted while they are
    written (``observe``), not by a second pass.  Returns one row per
    report: report (folder name), rows.
    """
    results = _plans(*_read_once(spark, legs, passengers), from_date, to_date, min_flights, min_flights, limit)

    def write(name: str) -> tuple[str, int]:
        seen = Observation(name)
        observed = results[name].observe(seen, F.count(F.lit(1)).alias("rows"))
        csv_io.write_report(observed, f"{output_root.rstrip('/')}/{REPORTS[name]}")
        return REPORTS[name], int(seen.get["rows"])

    with ThreadPoolExecutor(max_workers=len(REPORTS)) as pool:
        counts = list(pool.map(write, REPORTS))
    return spark.createDataFrame(counts, "report string, rows bigint")


def _checked(from_date: dt.date | str, to_date: dt.date | str, min_flights: int | str) -> tuple[dt.date, dt.date, int]:
    """The arguments of the in-range report; raises ValueError unless they are dates written yyyy-mm-dd and a whole number."""
    dates = []
    for value in (from_date, to_date):
        if not isinstance(value, dt.date):
            if not re.fullmatch(r"[0-9]{4}-[0-9]{2}-[0-9]{2}", value):
                raise ValueError(f"not a date written yyyy-mm-dd: {value!r}")
            value = dt.date.fromisoformat(value)
        dates.append(value)
    if not re.fullmatch(r"[+-]?[0-9]+", str(min_flights)):
        raise ValueError(f"not a whole number: {min_flights!r}")
    return dates[0], dates[1], int(min_flights)


def run_report(
    spark: SparkSession,
    report: str,
    flight_files: str | Sequence[str],
    passenger_files: str | Sequence[str] | None,
    output_root: str,
    from_date: dt.date | str = "2017-01-01",
    to_date: dt.date | str = "2017-02-01",
    min_flights: int | str = 3,
) -> DataFrame:
    """One report straight from delivered CSV files, written as CSV below ``output_root``; returns its rows.

    ``report`` is a name of ``REPORTS``.  Passenger files are only
    needed for, and read by, the most frequent fliers; the dates and
    ``min_flights`` serve the in-range report.  Arguments are checked before
    anything is read or written.
    """
    if report not in REPORTS:
        raise ValueError(f"no report {report!r}; there are {', '.join(REPORTS)}")
    if report == "MostFrequentFliers" and not passenger_files:
        raise ValueError("the most frequent fliers need passenger files")
    from_date, to_date, min_flights = _checked(from_date, to_date, min_flights)
    legs = csv_io.read_flights(spark, flight_files)
    passengers = csv_io.read_passengers(spark, passenger_files) if passenger_files else spark.createDataFrame([], schemas.PASSENGERS)
    chosen = _plans(legs, passengers, from_date, to_date, 3, min_flights, 100)[report]
    return deliver(chosen, report, f"{output_root.rstrip('/')}/{REPORTS[report]}")


def reports_from_files(
    spark: SparkSession,
    flight_files: str | Sequence[str],
    passenger_files: str | Sequence[str],
    output_root: str,
    from_date: dt.date | str = "2017-01-01",
    to_date: dt.date | str = "2017-02-01",
    min_flights: int | str = 3,
) -> DataFrame:
    """The five reports of delivered CSV files, each written as CSV below ``output_root``.

    The dates and ``min_flights``, which may not be negative, serve the
    in-range report and are checked before anything is written.  Returns the
    rows of all reports: ``report`` names the folder and ``total`` holds its
    count; columns a report lacks are NULL.
    """
    from_date, to_date, min_flights = _checked(from_date, to_date, min_flights)
    if min_flights < 0:
        raise ValueError(f"negative number of flights: {min_flights}")
    inputs = _read_once(spark, csv_io.read_flights(spark, flight_files), csv_io.read_passengers(spark, passenger_files))
    results = _plans(*inputs, from_date, to_date, 3, min_flights, 100)

    def write(name: str) -> DataFrame:
        folder = REPORTS[name]
        return (
            deliver(results[name], name, f"{output_root.rstrip('/')}/{folder}")
            .withColumnsRenamed({"firstPassengerId": "passengerId", **dict.fromkeys(TOTALS, "total")})
            .withColumn("report", F.lit(folder))
        )

    with ThreadPoolExecutor(max_workers=len(REPORTS)) as pool:
        written = list(pool.map(write, REPORTS))
    every = reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), written)
    return every.select(
        "report", "month", "passengerId", "secondPassengerId", F.col("total").cast("long").alias("total"),
        "firstName", "lastName", "fromDate", "toDate",
    )
