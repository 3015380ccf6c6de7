"""Fixed schemas of the inputs and of every report.

Columns are bound by position when CSV files are read, so the order of the
fields below is part of the file format.
"""

from pyspark.sql import types as T


def _schema(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(name, dtype, True) for name, dtype in fields])


# One row per passenger on a flight (a "leg").
LEGS = _schema(
    ("passengerId", T.LongType()),
    ("flightId", T.LongType()),
    ("from", T.StringType()),
    ("to", T.StringType()),
    ("date", T.DateType()),
)

# Passenger detail rows; an id may have several.
PASSENGERS = _schema(
    ("passengerId", T.LongType()),
    ("firstName", T.StringType()),
    ("lastName", T.StringType()),
)

FLIGHTS_PER_MONTH = _schema(("month", T.IntegerType()), ("totalFlights", T.LongType()))

PASSENGER_TOTAL_FLIGHTS = _schema(("passengerId", T.LongType()), ("totalFlights", T.LongType()))

DETAILED_PASSENGER_TOTAL_FLIGHTS = _schema(
    ("passengerId", T.LongType()),
    ("totalFlights", T.LongType()),
    ("firstName", T.StringType()),
    ("lastName", T.StringType()),
)

LONGEST_RUN = _schema(("passengerId", T.LongType()), ("longestRun", T.LongType()))

SHARED_FLIGHTS = _schema(
    ("firstPassengerId", T.LongType()),
    ("secondPassengerId", T.LongType()),
    ("totalFlightsTogether", T.LongType()),
)

SHARED_FLIGHTS_IN_RANGE = _schema(
    ("firstPassengerId", T.LongType()),
    ("secondPassengerId", T.LongType()),
    ("totalFlightsTogether", T.LongType()),
    ("fromDate", T.DateType()),
    ("toDate", T.DateType()),
)

# Raw lines of delivered CSV files, one row per line.
LINES = _schema(("file", T.StringType()), ("line_no", T.LongType()), ("line", T.StringType()))

# Leg messages of the live feed.
LEG_FEED = _schema(
    ("msg_id", T.LongType()),
    ("sent_at", T.TimestampType()),
    ("passengerId", T.LongType()),
    ("flightId", T.LongType()),
    ("from", T.StringType()),
    ("to", T.StringType()),
    ("date", T.DateType()),
)

# Report schemas by the folder name each report is written to.
REPORTS = {
    "totalFlightsPerMonth": FLIGHTS_PER_MONTH,
    "mostFrequentFliers": DETAILED_PASSENGER_TOTAL_FLIGHTS,
    "longestRunOutsideUKSize": LONGEST_RUN,
    "totalSharedFlights": SHARED_FLIGHTS,
    "totalSharedFlightsInRange": SHARED_FLIGHTS_IN_RANGE,
    "passengerTotalFlights": PASSENGER_TOTAL_FLIGHTS,
}


def ddl(schema: T.StructType) -> str:
    """DDL string of a flat schema, with every name quoted (``from`` and ``to`` are keywords)."""
    return ", ".join(f"`{f.name}` {f.dataType.simpleString().upper()}" for f in schema.fields)
