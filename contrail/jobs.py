"""Runnable jobs: each reads the tables of a data folder and returns its report.

A job takes ``(spark, folder)``, where ``folder`` holds the tables as
``<name>.parquet`` (legs, passengers, leg_lines, passenger_lines, leg_feed).
Parameters are keyword arguments with the defaults the reports are run with.
Jobs that write (CSV reports, loaded tables, streams) take an output folder;
without one they use a new folder under ``spark.checkpoint.dir``.
"""

from __future__ import annotations

import datetime as dt
import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from contrail.operators import graph
from contrail.plans import activity, anomalies, companions, contacts, demand, directory, erasure, estimates, history, identities, links, network, patterns, quality, reports, segments
from contrail.session import fit_shuffles, scratch_path
from contrail.streaming import feed
from contrail import schemas
from contrail.sources import csv_io, loading, tables
from contrail.sources import lines as line_parsing

RANGE_FROM = dt.date(2017, 1, 1)
RANGE_TO = dt.date(2017, 2, 1)


def _legs(spark: SparkSession, folder: str) -> DataFrame:
    return tables.legs(spark, folder)


# --- the five core reports -------------------------------------------------

def total_flights_per_month(spark: SparkSession, folder: str, output: str | None = None) -> DataFrame:
    """Distinct flights per month of the year, written as CSV and sorted by month."""
    return _delivered(spark, reports.total_flights_per_month(_legs(spark, folder)), "TotalFlightsPerMonth", output)


def most_frequent_fliers(
    spark: SparkSession, folder: str, limit: int = 100, output: str | None = None
) -> DataFrame:
    """Top ``limit`` passengers by leg rows, joined to their names and written as CSV."""
    report = reports.most_frequent_fliers(_legs(spark, folder), tables.passengers(spark, folder), limit)
    return _delivered(spark, report, "MostFrequentFliers", output)


def longest_run_outside_uk(spark: SparkSession, folder: str, output: str | None = None) -> DataFrame:
    """Longest run of legs not landing in the UK per passenger, written as CSV."""
    return _delivered(spark, reports.longest_run_outside_uk(_legs(spark, folder)), "LongestRunOutsideUK", output)


def total_shared_flights(
    spark: SparkSession, folder: str, min_flights: int = 3, output: str | None = None
) -> DataFrame:
    """Pairs sharing at least ``min_flights`` flights, written as CSV."""
    return _delivered(spark, reports.total_shared_flights(_legs(spark, folder), min_flights), "TotalSharedFlights", output)


def total_shared_flights_in_range(
    spark: SparkSession,
    folder: str,
    from_date: dt.date = RANGE_FROM,
    to_date: dt.date = RANGE_TO,
    min_flights: int = 3,
    output: str | None = None,
) -> DataFrame:
    """Pairs sharing at least ``min_flights`` flights with the lower id's leg in the range, written as CSV."""
    report = reports.total_shared_flights_in_range(_legs(spark, folder), from_date, to_date, min_flights)
    return _delivered(spark, report, "TotalSharedFlightsInRange", output)


def _delivered(spark: SparkSession, report: DataFrame, name: str, output: str | None) -> DataFrame:
    return reports.deliver(report, name, output or scratch_path(spark, reports.REPORTS[name]))


def all_reports(spark: SparkSession, folder: str, output_root: str | None = None) -> DataFrame:
    """All five reports from one read, each written as CSV under ``output_root``."""
    root = output_root or scratch_path(spark, "reports")
    return reports.all_reports(spark, _legs(spark, folder), tables.passengers(spark, folder), root)


def reports_from_files(
    spark: SparkSession,
    flight_files: str | list[str],
    passenger_files: str | list[str],
    output_root: str | None = None,
    from_date: dt.date | str = RANGE_FROM,
    to_date: dt.date | str = RANGE_TO,
    min_flights: int = 3,
) -> DataFrame:
    """The five reports of delivered CSV files, written as CSV under ``output_root``; returns all their rows."""
    root = output_root or scratch_path(spark, "reports")
    return reports.reports_from_files(spark, flight_files, passenger_files, root, from_date, to_date, min_flights)


def run_report(
    spark: SparkSession,
    flight_files: str | list[str],
    report: str,
    passenger_files: str | list[str] | None = None,
    output_root: str | None = None,
    from_date: dt.date | str = RANGE_FROM,
    to_date: dt.date | str = RANGE_TO,
    min_flights: int | str = 3,
) -> DataFrame:
    """One report, chosen by name, of delivered CSV files: written as CSV under ``output_root`` and returned."""
    root = output_root or scratch_path(spark, "reports")
    return reports.run_report(spark, report, flight_files, passenger_files, root, from_date, to_date, min_flights)


def report_csv_round_trip(spark: SparkSession, folder: str, output: str | None = None) -> DataFrame:
    """The in-range pairs report written twice to one CSV folder, then read back."""
    path = output or scratch_path(spark, "totalSharedFlightsInRange")
    report = reports.total_shared_flights_in_range(_legs(spark, folder), RANGE_FROM, RANGE_TO)
    csv_io.write_report(report, path)
    csv_io.write_report(report, path)
    return csv_io.read_report(spark, path, "totalSharedFlightsInRange")


# --- building blocks of the core reports -----------------------------------

def distinct_monthly_flights(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct (month of the year, flightId) pairs of the legs."""
    return reports.distinct_monthly_flights(_legs(spark, folder))


def flights_per_passenger(spark: SparkSession, folder: str) -> DataFrame:
    """Leg rows per passenger id (NULL id one group)."""
    return reports.flights_per_passenger(_legs(spark, folder))


def top_passengers(spark: SparkSession, folder: str, limit: int = 100) -> DataFrame:
    """The ``limit`` passenger ids with most leg rows, before any join to names."""
    return reports.top_passengers(_legs(spark, folder), limit)


def legs_in_range(
    spark: SparkSession, folder: str, from_date: dt.date = RANGE_FROM, to_date: dt.date = RANGE_TO
) -> DataFrame:
    """Legs dated strictly between the two dates."""
    return activity.legs_in_range(_legs(spark, folder), from_date, to_date)


def home_arrivals(spark: SparkSession, folder: str) -> DataFrame:
    """Legs whose destination is exactly 'uk', any case."""
    return activity.home_arrivals(_legs(spark, folder))


def co_traveller_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Every pairing of two leg rows on one flight, lower passenger id first."""
    return companions.co_traveller_rows(_legs(spark, folder))


def in_range_co_traveller_rows(
    spark: SparkSession, folder: str, from_date: dt.date = RANGE_FROM, to_date: dt.date = RANGE_TO
) -> DataFrame:
    """Pairings where only the lower-id row must lie strictly inside the date range."""
    return companions.in_range_co_traveller_rows(_legs(spark, folder), from_date, to_date)


def runs_away(spark: SparkSession, folder: str) -> DataFrame:
    """Each passenger's legs cut at every UK arrival, with the non-UK legs of each run."""
    return activity.runs_away(_legs(spark, folder))


def pair_flight_counts(spark: SparkSession, folder: str) -> DataFrame:
    """The weighted co-travel edge list: every pair with its row pairings."""
    return companions.pair_flight_counts(_legs(spark, folder))


def longest_run_outside_country(spark: SparkSession, folder: str, home: str = "FR") -> DataFrame:
    """Longest run of legs not landing in ``home`` (here France), per passenger."""
    return reports.longest_run_outside(_legs(spark, folder), home)


def itineraries(spark: SparkSession, folder: str) -> DataFrame:
    """Every leg numbered 1, 2, 3... in its passenger's travel order."""
    return activity.itineraries(_legs(spark, folder))


# --- delivered files --------------------------------------------------------

def read_flight_files(spark: SparkSession, folder: str) -> DataFrame:
    """Typed leg rows of every delivered flight file."""
    return line_parsing.legs_from_lines(tables.leg_lines(spark, folder))


def read_passenger_files(spark: SparkSession, folder: str) -> DataFrame:
    """Typed passenger rows of every delivered passenger file."""
    return line_parsing.passengers_from_lines(tables.passenger_lines(spark, folder))


def rejected_flight_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Data lines of delivered flight files that do not fit the leg schema."""
    return quality.rejected_flight_lines(tables.leg_lines(spark, folder))


# --- traffic ----------------------------------------------------------------

def flights_per_year_month(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct flights per calendar month, year kept."""
    return activity.flights_per_year_month(_legs(spark, folder))


def legs_per_month(spark: SparkSession, folder: str) -> DataFrame:
    """Leg rows and distinct passengers per month of the year."""
    return activity.legs_per_month(_legs(spark, folder))


def passengers_per_flight(spark: SparkSession, folder: str) -> DataFrame:
    """Leg rows, distinct passengers and first and last date of every flight."""
    return activity.passengers_per_flight(_legs(spark, folder))


def route_flight_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct flights and leg rows per (origin, destination), codes normalised."""
    return activity.route_flight_counts(_legs(spark, folder))


def top_routes(spark: SparkSession, folder: str) -> DataFrame:
    """The ten routes with the most distinct flights."""
    return activity.top_routes(_legs(spark, folder))


def arrivals_per_country(spark: SparkSession, folder: str) -> DataFrame:
    """Leg rows and distinct passengers per destination code."""
    return activity.arrivals_per_country(_legs(spark, folder))


def frequent_fliers_per_month(spark: SparkSession, folder: str) -> DataFrame:
    """The ten passengers with most legs in each month of the year."""
    return activity.frequent_fliers_per_month(_legs(spark, folder))


def longest_run_with_names(spark: SparkSession, folder: str) -> DataFrame:
    """Longest run outside the UK per passenger, with every detail row of the id."""
    return activity.longest_run_with_names(_legs(spark, folder), tables.passengers(spark, folder))


def passenger_activity_span(spark: SparkSession, folder: str) -> DataFrame:
    """Per passenger: leg rows, distinct flights, first and last date."""
    return activity.passenger_activity_span(_legs(spark, folder))


def monthly_active_passengers(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct passengers per calendar month."""
    return activity.monthly_active_passengers(_legs(spark, folder))


def countries_visited(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct destination codes per passenger."""
    return activity.countries_visited(_legs(spark, folder))


def trips_outside_uk(spark: SparkSession, folder: str) -> DataFrame:
    """Every run of consecutive non-UK arrivals, with its length and dates."""
    return activity.trips_outside(_legs(spark, folder))


# --- co-travel ----------------------------------------------------------------

def shared_flights_with_names(spark: SparkSession, folder: str) -> DataFrame:
    """Pairs with at least three shared flights and both passengers' names."""
    return companions.shared_flights_with_names(_legs(spark, folder), tables.passengers(spark, folder))


def top_companion(spark: SparkSession, folder: str) -> DataFrame:
    """Each passenger's most frequent fellow passenger."""
    return companions.top_companion(_legs(spark, folder))


def companion_counts(spark: SparkSession, folder: str) -> DataFrame:
    """How many pairs with at least three shared flights each passenger is in."""
    return companions.companion_counts(_legs(spark, folder))


def top_pairs(spark: SparkSession, folder: str) -> DataFrame:
    """The 100 pairs with most shared row pairings, ranked."""
    return companions.top_pairs(_legs(spark, folder))


# --- data quality -------------------------------------------------------------

def flights_on_several_dates(spark: SparkSession, folder: str) -> DataFrame:
    """Flight ids whose legs carry two or more dates."""
    return quality.flights_on_several_dates(_legs(spark, folder))


def duplicate_legs(spark: SparkSession, folder: str) -> DataFrame:
    """Leg rows present more than once, with their copies."""
    return quality.duplicate_legs(_legs(spark, folder))


def legs_without_passenger_details(spark: SparkSession, folder: str) -> DataFrame:
    """Flying passenger ids without any detail row."""
    return quality.legs_without_passenger_details(_legs(spark, folder), tables.passengers(spark, folder))


def conflicting_passenger_details(spark: SparkSession, folder: str) -> DataFrame:
    """Passenger ids with two or more different detail rows."""
    return quality.conflicting_passenger_details(tables.passengers(spark, folder))


def leg_null_counts(spark: SparkSession, folder: str) -> DataFrame:
    """NULLs per leg column, with the row count."""
    return quality.leg_null_counts(_legs(spark, folder))


def domestic_legs(spark: SparkSession, folder: str) -> DataFrame:
    """Legs whose origin and destination codes are the same."""
    return quality.domestic_legs(_legs(spark, folder))


def country_code_spellings(spark: SparkSession, folder: str) -> DataFrame:
    """Raw country-code spellings that change when normalised, with their uses."""
    return quality.country_code_spellings(_legs(spark, folder))


# --- co-travel network ----------------------------------------------------------

def travel_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Connected groups of the frequent co-travel network, named by their smallest id."""
    return network.travel_groups(_legs(spark, folder))


def travel_group_sizes(spark: SparkSession, folder: str) -> DataFrame:
    """Members, links and shared flights of each travel group."""
    return network.travel_group_sizes(_legs(spark, folder))


def travel_communities(spark: SparkSession, folder: str) -> DataFrame:
    """Communities of the frequent co-travel network that mostly travel among themselves."""
    return network.travel_communities(_legs(spark, folder))


def co_travel_triangles(spark: SparkSession, folder: str) -> DataFrame:
    """Co-travel triangles each passenger belongs to."""
    return network.co_travel_triangles(_legs(spark, folder))


def co_traveller_rank(spark: SparkSession, folder: str) -> DataFrame:
    """Weighted PageRank of every passenger in the frequent co-travel network."""
    return network.co_traveller_rank(_legs(spark, folder))


def separation_hops(spark: SparkSession, folder: str) -> DataFrame:
    """Fewest co-travel links from the second-busiest passenger to every reachable one."""
    return network.separation_hops(_legs(spark, folder))


def contact_tracing(
    spark: SparkSession, folder: str, source: int | None = None, start: dt.date | str = RANGE_FROM
) -> DataFrame:
    """Passengers that something carried by ``source`` from ``start`` on could have reached, and when.

    The default source is the second-busiest passenger.
    """
    legs = _legs(spark, folder)
    carrier = network.nth_busiest_passenger(legs, 2) if source is None else spark.range(1).select(F.lit(source).alias("node"))
    return contacts.contact_tracing(legs, carrier, start)


# --- one clean leg table ------------------------------------------------------

def leg_history(spark: SparkSession, folder: str, target: str | None = None) -> DataFrame:
    """The leg table, delivered flight files and the feed merged into one clean leg table.

    Written to ``target``/legs; records without a passenger or flight id go
    to ``target``/set_aside.
    """
    root = target or scratch_path(spark, "leg_history")
    sources = (
        _legs(spark, folder),
        load_flight_files(spark, folder, f"{root}/files"),
        feed_ingest(spark, folder, f"{root}/feed"),
    )
    first, second, third = (records.select(*history.FIELDS) for records in sources)
    return history.write_history(first.unionByName(second).unionByName(third), root)


def journeys(spark: SparkSession, folder: str, max_days: int = 1) -> DataFrame:
    """Connecting legs joined into journeys: where passengers really travel from and to."""
    return history.journeys(_legs(spark, folder), max_days)


def destination_patterns(spark: SparkSession, folder: str, min_share: float = 0.05) -> DataFrame:
    """Sequences of destinations that at least ``min_share`` of all passengers visit one after another."""
    return patterns.destination_patterns(journeys(spark, folder), min_share)


def passenger_directory(spark: SparkSession, folder: str, target: str | None = None) -> DataFrame:
    """The passenger table and delivered passenger files merged into one clean row per passenger.

    Written to ``target``/directory; records without an id go to ``target``/set_aside.
    """
    root = target or scratch_path(spark, "passenger_directory")
    delivered = load_passenger_files(spark, folder, f"{root}/files")
    return directory.write_directory(tables.passengers(spark, folder), delivered, root)


def same_person_ids(spark: SparkSession, folder: str, min_probability: float = 0.8) -> DataFrame:
    """Passenger ids that belong to one person, told by names and travel companions."""
    return identities.same_person_ids(_legs(spark, folder), tables.passengers(spark, folder), min_probability=min_probability)


def erase_lapsed_passengers(
    spark: SparkSession, folder: str, since: dt.date | str = dt.date(2017, 7, 1), target: str | None = None
) -> DataFrame:
    """All tables written anew below ``target`` without passengers whose last flight was before ``since``; one row for each of them."""
    read = {name: fit_shuffles(tables.read_table(spark, folder, name)) for name in erasure.COUNTS}
    return erasure.erase_lapsed_passengers(read, since, target or scratch_path(spark, "remaining"))


# --- forecasts ------------------------------------------------------------------

def route_demand_forecast(spark: SparkSession, folder: str, cutoff: dt.date | str = dt.date(2017, 8, 1), days: int = 28) -> DataFrame:
    """Expected passengers per route and day for the ``days`` from ``cutoff`` on; logs the error where legs tell the true numbers."""
    forecast, daily = demand.route_demand_forecast(_legs(spark, folder), cutoff, days)
    forecast = graph.checkpointed(forecast)
    if not daily.where(F.col("date") >= F.lit(cutoff)).isEmpty():
        logging.getLogger(__name__).info("squared error of the route forecast: %.1f", demand.squared_error(forecast, daily))
    return forecast


def unusual_route_days(
    spark: SparkSession, folder: str, first_day: dt.date | str = dt.date(2017, 1, 1), last_day: dt.date | str = dt.date(2017, 12, 31)
) -> DataFrame:
    """Days on which far more or far fewer passengers than usual flew a route."""
    return anomalies.unusual_route_days(_legs(spark, folder), first_day, last_day)


# --- estimates ----------------------------------------------------------------

def approx_flights_per_month(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct flights per month of the year from HyperLogLog sketches."""
    return estimates.approx_flights_per_month(_legs(spark, folder))


def approx_heavy_fliers(spark: SparkSession, folder: str) -> DataFrame:
    """Passengers with at least 0.1% of all leg rows, with estimated counts."""
    return estimates.approx_heavy_fliers(_legs(spark, folder))


def approx_legs_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    """Approximate quantiles of leg rows per passenger."""
    return estimates.approx_legs_quantiles(_legs(spark, folder))


def approx_companion_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Estimated distinct fellow passengers per passenger, from sketches."""
    return estimates.approx_companion_counts(_legs(spark, folder))


def sample_legs(spark: SparkSession, folder: str) -> DataFrame:
    """A seeded 1% Bernoulli sample of the leg rows."""
    return estimates.sample_legs(_legs(spark, folder))


def passenger_retention(spark: SparkSession, folder: str) -> DataFrame:
    """Passengers who fly again in later months, by the month of their first flight."""
    return activity.passenger_retention(_legs(spark, folder))


# --- loading delivered files -----------------------------------------------------

def _load(spark: SparkSession, lines: DataFrame, schema, target: str | None, name: str) -> DataFrame:
    root = target or scratch_path(spark, name)
    table = f"{root}/table"
    loading.load_files(lines, schema, table, f"{root}/quarantine", f"{root}/manifest")
    return loading.read_loaded(spark, table, schema)


def load_flight_files(spark: SparkSession, folder: str, target: str | None = None) -> DataFrame:
    """Load delivered flight files into ``target``/table (rejects in ``target``/quarantine)."""
    return _load(spark, tables.leg_lines(spark, folder), schemas.LEGS, target, "leg_load")


def load_passenger_files(spark: SparkSession, folder: str, target: str | None = None) -> DataFrame:
    """Load delivered passenger files into ``target``/table (rejects in ``target``/quarantine)."""
    return _load(spark, tables.passenger_lines(spark, folder), schemas.PASSENGERS, target, "passenger_load")


# --- the leg message feed (Structured Streaming) ---------------------------------------

def feed_ingest(spark: SparkSession, folder: str, target: str | None = None) -> DataFrame:
    """Land the feed, one row per message with its earliest arrival."""
    return feed.feed_ingest(spark, folder, target or scratch_path(spark, "feed_ingest"))


def stream_flights_per_month(spark: SparkSession, folder: str, target: str | None = None) -> DataFrame:
    """Distinct flights per month of the year, maintained over the feed."""
    return feed.stream_flights_per_month(spark, folder, target or scratch_path(spark, "stream_flights_per_month"))


def stream_late_legs_per_day(spark: SparkSession, folder: str, target: str | None = None) -> DataFrame:
    """On-time legs and passengers per flight day over the feed; late messages set aside."""
    return feed.stream_late_legs_per_day(spark, folder, target or scratch_path(spark, "stream_late_legs_per_day"))


def late_feed_messages(spark: SparkSession, folder: str, target: str | None = None) -> DataFrame:
    """Feed messages that missed the on-time window, per flight day and weeks of delay."""
    return feed.late_feed_messages(spark, folder, target or scratch_path(spark, "late_feed_messages"))


def stream_most_frequent_fliers(spark: SparkSession, folder: str, target: str | None = None) -> DataFrame:
    """The top 100 fliers with names, maintained over the feed."""
    return feed.stream_most_frequent_fliers(
        spark, folder, tables.passengers(spark, folder), target or scratch_path(spark, "stream_most_frequent_fliers")
    )


def stream_shared_flights(spark: SparkSession, folder: str, target: str | None = None) -> DataFrame:
    """Pairs with at least three shared flights, maintained over the feed."""
    return feed.stream_shared_flights(spark, folder, target or scratch_path(spark, "stream_shared_flights"))


def stream_longest_run_outside_uk(spark: SparkSession, folder: str, target: str | None = None) -> DataFrame:
    """Longest run outside the UK per passenger, maintained over the feed."""
    return feed.stream_longest_run_outside_uk(
        spark, folder, target or scratch_path(spark, "stream_longest_run_outside_uk")
    )


# --- segments ------------------------------------------------------------------------

def passenger_travel_segments(spark: SparkSession, folder: str) -> DataFrame:
    """Passengers clustered (k-means) by frequency, destinations and co-travel."""
    return segments.passenger_travel_segments(_legs(spark, folder))


def rejected_passenger_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Data lines of delivered passenger files that do not fit the passenger schema."""
    return quality.rejected_passenger_lines(tables.passenger_lines(spark, folder))


# --- link prediction --------------------------------------------------------------------

def co_travel_link_prediction(
    spark: SparkSession, folder: str, cutoff: str | None = None, min_flights: int = links.DEFAULT_MIN_FLIGHTS
) -> DataFrame:
    """Pairs predicted to travel together for the first time from ``cutoff`` on, by default after the data."""
    return links.predict_first_meetings(_legs(spark, folder), cutoff, min_flights=min_flights)


def passenger_name_spellings(spark: SparkSession, folder: str) -> DataFrame:
    """Ids whose detail rows spell one name in several ways (case or spacing only)."""
    return quality.passenger_name_spellings(tables.passengers(spark, folder))
