"""Traffic reports: counts per month, flight, route, country and passenger.

All are grouped aggregates with partial (map-side) aggregation.  Distinct
counts are planned by Spark in two phases keyed on (group, value), so a
group that holds a large share of the rows is still spread over many tasks.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from contrail.functions import country_code, is_home, month_of, strictly_between
from contrail.operators import sequences
from contrail.plans import reports

LEG_COLUMNS = ("passengerId", "flightId", "from", "to", "date")

# Groups a top-k is first cut into, so no single task ranks a whole group.
TOP_K_SALT = 64


def _legs_columns(df: DataFrame) -> DataFrame:
    return df.select(*[F.col(f"`{c}`") for c in LEG_COLUMNS])


def top_k_per_group(
    df: DataFrame, group: str, k: int, order: list[Column], salt_of: Column, rank: str = "rank"
) -> DataFrame:
    """The first ``k`` rows of every ``group`` in ``order``, numbered 1..k in ``rank``.

    Two levels: the top ``k`` within each (group, salt) first, then the top
    ``k`` among those candidates.  The global top ``k`` of a group is always
    among the candidates, so the result is exact while no task ever ranks
    more than one salt slice of a group.
    """
    salted = df.withColumn("_salt", F.pmod(salt_of, F.lit(TOP_K_SALT)))
    first = salted.withColumn("_r", F.row_number().over(Window.partitionBy(group, "_salt").orderBy(*order)))
    candidates = first.where(F.col("_r") <= k).drop("_r", "_salt")
    ranked = candidates.withColumn(rank, F.row_number().over(Window.partitionBy(group).orderBy(*order)))
    return ranked.where(F.col(rank) <= k)


def flights_per_year_month(legs: DataFrame) -> DataFrame:
    """Distinct flights per calendar month (year kept); NULL flight id counts as one flight."""
    return (
        legs.select(F.year("date").alias("year"), F.month("date").alias("month"), "flightId")
        .distinct()
        .groupBy("year", "month")
        .agg(F.count(F.lit(1)).alias("totalFlights"))
    )


def legs_per_month(legs: DataFrame) -> DataFrame:
    """Leg rows and distinct passengers per month of the year (NULL date: NULL month)."""
    return legs.groupBy(month_of("date").alias("month")).agg(
        F.count(F.lit(1)).alias("legs"), F.countDistinct("passengerId").alias("passengers")
    )


def passengers_per_flight(legs: DataFrame) -> DataFrame:
    """Per non-null flight: leg rows, distinct passengers, first and last date."""
    return (
        legs.where(F.col("flightId").isNotNull())
        .groupBy("flightId")
        .agg(
            F.count(F.lit(1)).alias("legs"),
            F.countDistinct("passengerId").alias("passengers"),
            F.min("date").alias("firstDate"),
            F.max("date").alias("lastDate"),
        )
    )


def route_flight_counts(legs: DataFrame) -> DataFrame:
    """Distinct flights and leg rows per (origin, destination), codes trimmed and lower-cased."""
    return legs.groupBy(
        country_code("from").alias("origin"), country_code("to").alias("destination")
    ).agg(F.countDistinct("flightId").alias("flights"), F.count(F.lit(1)).alias("legs"))


def top_routes(legs: DataFrame, limit: int = 10) -> DataFrame:
    """The ``limit`` routes (both codes known) with the most distinct flights, ranked."""
    order = [F.col("flights").desc(), F.col("legs").desc(), F.col("origin").asc(), F.col("destination").asc()]
    top = (
        route_flight_counts(legs)
        .where(F.col("origin").isNotNull() & F.col("destination").isNotNull())
        .orderBy(*order)
        .limit(limit)
    )
    # ``limit`` rows at most: one partition is fine for the final numbering.
    return top.select(
        F.row_number().over(Window.orderBy(*order)).alias("rank"), "origin", "destination", "flights", "legs"
    )


def arrivals_per_country(legs: DataFrame) -> DataFrame:
    """Leg rows and distinct passengers per destination code (trimmed, lower-cased)."""
    return legs.groupBy(country_code("to").alias("destination")).agg(
        F.count(F.lit(1)).alias("legs"), F.countDistinct("passengerId").alias("passengers")
    )


def frequent_fliers_per_month(legs: DataFrame, limit: int = 10) -> DataFrame:
    """Per month of the year, the ``limit`` passengers with most leg rows (ties: lower id)."""
    counts = (
        legs.where(F.col("passengerId").isNotNull() & F.col("date").isNotNull())
        .groupBy(month_of("date").alias("month"), "passengerId")
        .agg(F.count(F.lit(1)).alias("totalFlights"))
    )
    ranked = top_k_per_group(
        counts, "month", limit, [F.col("totalFlights").desc(), F.col("passengerId").asc()],
        F.xxhash64("passengerId"),
    )
    return ranked.select("month", F.col("rank").cast("int").alias("rank"), "passengerId", "totalFlights")


def passenger_activity_span(legs: DataFrame) -> DataFrame:
    """Per passenger: leg rows, distinct flights, first and last date."""
    return legs.groupBy("passengerId").agg(
        F.count(F.lit(1)).alias("legs"),
        F.countDistinct("flightId").alias("flights"),
        F.min("date").alias("firstDate"),
        F.max("date").alias("lastDate"),
    )


def monthly_active_passengers(legs: DataFrame) -> DataFrame:
    """Distinct passengers per calendar month with a known date."""
    return (
        legs.where(F.col("date").isNotNull())
        .groupBy(F.year("date").alias("year"), F.month("date").alias("month"))
        .agg(F.countDistinct("passengerId").alias("passengers"))
    )


def countries_visited(legs: DataFrame) -> DataFrame:
    """Distinct destination codes (trimmed, lower-cased) per passenger; 0 if all are NULL."""
    return legs.groupBy("passengerId").agg(F.countDistinct(country_code("to")).alias("countries"))


def legs_in_range(legs: DataFrame, from_date: dt.date | str, to_date: dt.date | str) -> DataFrame:
    """Leg rows strictly between the two dates (pushed into the scan)."""
    return _legs_columns(legs.where(strictly_between("date", from_date, to_date)))


def home_arrivals(legs: DataFrame, home: str = "uk") -> DataFrame:
    """Leg rows whose destination lower-cased equals ``home`` exactly."""
    return _legs_columns(legs.where(is_home("to", home)))


def itineraries(legs: DataFrame) -> DataFrame:
    """Every leg with ``seq``, its position (1, 2, ...) in its passenger's travel order."""
    numbered = sequences.numbered(_legs_columns(legs))
    return numbered.select(
        "passengerId", "seq", "flightId", "from", "to", "date"
    )


def runs_away(legs: DataFrame, home: str = "uk") -> DataFrame:
    """Each passenger's legs cut at every arrival home: (passengerId, island, run)."""
    return sequences.islands(legs, is_home("to", home)).select("passengerId", "island", "run")


def trips_outside(legs: DataFrame, home: str = "uk") -> DataFrame:
    """Every run of consecutive non-home arrivals, with its length and first and last date."""
    return (
        sequences.islands(legs, is_home("to", home))
        .where(F.col("run") >= 1)
        .select("passengerId", "island", "run", "firstDate", "lastDate")
    )


def longest_run_with_names(legs: DataFrame, passengers: DataFrame) -> DataFrame:
    """Longest run outside the UK per passenger, joined to every detail row of the id.

    A left join: a passenger without detail rows keeps one row with NULL names.
    """
    runs = reports.longest_run_outside_uk(legs)
    return runs.join(passengers, "passengerId", "left").select(
        "passengerId", "longestRun", "firstName", "lastName"
    )


def passenger_retention(legs: DataFrame) -> DataFrame:
    """How many passengers fly again in later months, by the month of their first flight.

    One row per ``cohort`` (first day of the month of a passenger's earliest
    leg) and ``monthsLater`` with the number of the cohort's passengers who
    have a leg in that month.  Legs without a passenger or date are ignored.
    The active months are reduced to one row per passenger and month first,
    so an account with very many legs adds few rows to the window.
    """
    active = legs.where(F.col("passengerId").isNotNull() & F.col("date").isNotNull()).select(
        "passengerId", F.trunc("date", "month").alias("month")
    ).distinct()
    cohort = F.min("month").over(Window.partitionBy("passengerId"))
    later = 12 * (F.year("month") - F.year("cohort")) + F.month("month") - F.month("cohort")
    return (
        active.withColumn("cohort", cohort)
        .groupBy("cohort", later.cast("int").alias("monthsLater"))
        .agg(F.count(F.lit(1)).alias("passengers"))
    )
