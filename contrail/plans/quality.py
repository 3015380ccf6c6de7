"""Data-quality reports over legs, passenger details and delivered lines."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from contrail import schemas
from contrail.functions import country_code
from contrail.sources import lines as line_parsing

LEG_COLUMNS = ("passengerId", "flightId", "from", "to", "date")


def flights_on_several_dates(legs: DataFrame) -> DataFrame:
    """Non-null flight ids whose rows carry two or more distinct dates."""
    return (
        legs.where(F.col("flightId").isNotNull())
        .groupBy("flightId")
        .agg(
            F.countDistinct("date").alias("dates"),
            F.min("date").alias("firstDate"),
            F.max("date").alias("lastDate"),
            F.count(F.lit(1)).alias("legs"),
        )
        .where(F.col("dates") >= 2)
    )


def duplicate_legs(legs: DataFrame) -> DataFrame:
    """Leg rows present more than once (all five columns equal, NULL equal to NULL)."""
    cols = [F.col(f"`{c}`") for c in LEG_COLUMNS]
    return legs.groupBy(*cols).agg(F.count(F.lit(1)).alias("copies")).where(F.col("copies") >= 2)


def legs_without_passenger_details(legs: DataFrame, passengers: DataFrame) -> DataFrame:
    """Flying passenger ids with no detail row, and their leg rows.

    Legs are counted per id before the anti-join, so the join sees one row
    per passenger however many legs a passenger has.
    """
    flying = legs.where(F.col("passengerId").isNotNull()).groupBy("passengerId").agg(
        F.count(F.lit(1)).alias("legs")
    )
    known = passengers.where(F.col("passengerId").isNotNull()).select("passengerId").distinct()
    return flying.join(known, "passengerId", "left_anti")


def conflicting_passenger_details(passengers: DataFrame) -> DataFrame:
    """Ids with at least two distinct (firstName, lastName), compared exactly, NULL equal."""
    return (
        passengers.where(F.col("passengerId").isNotNull())
        .groupBy("passengerId")
        .agg(
            F.countDistinct(F.struct("firstName", "lastName")).alias("variants"),
            F.count(F.lit(1)).alias("rows"),
        )
        .where(F.col("variants") >= 2)
    )


def leg_null_counts(legs: DataFrame) -> DataFrame:
    """NULLs per leg column and the total row count, one row per column, in one scan."""
    totals = legs.agg(
        F.count(F.lit(1)).alias("_rows"),
        *[F.count(F.when(F.col(f"`{c}`").isNull(), 1)).alias(f"_n{i}") for i, c in enumerate(LEG_COLUMNS)],
    )
    pairs = ", ".join(f"'{c}', _n{i}" for i, c in enumerate(LEG_COLUMNS))
    return totals.selectExpr(f"stack({len(LEG_COLUMNS)}, {pairs}) as (`column`, nulls)", "_rows as rows")


def domestic_legs(legs: DataFrame) -> DataFrame:
    """Legs whose origin and destination are the same code after trimming and lower-casing."""
    return legs.where(country_code("from") == country_code("to")).select(*[F.col(f"`{c}`") for c in LEG_COLUMNS])


def country_code_spellings(legs: DataFrame) -> DataFrame:
    """Raw from/to values that change when trimmed and lower-cased, with their uses."""
    codes = legs.select(F.explode(F.array(F.col("`from`"), F.col("`to`"))).alias("spelling"))
    return (
        codes.where(F.col("spelling").isNotNull() & (country_code("spelling") != F.col("spelling")))
        .groupBy("spelling")
        .agg(F.count(F.lit(1)).alias("uses"))
        .select("spelling", country_code("spelling").alias("normalized"), "uses")
    )


def rejected_flight_lines(lines: DataFrame) -> DataFrame:
    """Data lines of delivered flight files that do not fit the leg schema."""
    return line_parsing.rejected_lines(lines, schemas.LEGS)


def rejected_passenger_lines(lines: DataFrame) -> DataFrame:
    """Data lines of delivered passenger files that do not fit the passenger schema."""
    return line_parsing.rejected_lines(lines, schemas.PASSENGERS)


def _plain_name(c: str) -> F.Column:
    """A name lower-cased, trimmed and with inner runs of spaces made single."""
    return F.lower(F.trim(F.regexp_replace(F.col(c), r"\s+", " ")))


def passenger_name_spellings(passengers: DataFrame) -> DataFrame:
    """Ids whose detail rows spell one name in several ways (case or spacing only).

    One row per non-null passengerId and plain name (lower-cased, trimmed,
    single-spaced first and last name) written in at least two distinct raw
    forms: spellings is the number of raw forms, rows the number of detail
    rows.  These are spelling variants, not different people, and are the
    part of :func:`conflicting_passenger_details` that cleaning can merge.
    """
    return (
        passengers.where(F.col("passengerId").isNotNull())
        .groupBy("passengerId", _plain_name("firstName").alias("firstName"), _plain_name("lastName").alias("lastName"))
        .agg(
            F.countDistinct(F.struct(F.col("firstName"), F.col("lastName"))).alias("spellings"),
            F.count(F.lit(1)).alias("rows"),
        )
        .where(F.col("spellings") >= 2)
    )
