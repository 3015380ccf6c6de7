"""One clean row per passenger from detail rows that repeat and contradict each other."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

NAMES = ("firstName", "lastName")


def _known(names: Column) -> Column:
    """How many of a pair's two names are known."""
    return names["firstName"].isNotNull().cast("int") + names["lastName"].isNotNull().cast("int")


def passenger_directory(passengers: DataFrame, delivered: DataFrame) -> DataFrame:
    """The best pair of names of every passenger id, from the passenger table and delivered records.

    ``delivered`` has the columns file and line_no besides those of the table.
    Names are stripped of surrounding spaces, and an empty name is unknown.  A
    pair is taken from one record: the one that knows most names, delivered
    records before the table's.  Of delivered records the last one counts, of
    the table's the pair that most of them carry, ties going to the pair that
    sorts first.  ``records`` counts the id's records and ``variants`` its
    different pairs.  Records without an id are left out.
    """
    names = [F.nullif(F.trim(c), F.lit("")).alias(c) for c in NAMES]
    table = passengers.select("passengerId", *names, F.lit(None).cast("string").alias("file"), F.lit(None).cast("long").alias("line_no"))
    records = table.unionByName(delivered.select("passengerId", *names, "file", "line_no")).where("passengerId is not null")
    # One row per id and pair: its rows in the table, and its last place in the files.
    place = F.when(F.col("file").isNotNull(), F.struct("file", "line_no"))
    pairs = records.groupBy("passengerId", *NAMES).agg(
        F.count(F.lit(1)).alias("records"), F.count_if(F.col("file").isNull()).alias("rows"), F.max(place).alias("place")
    )
    pair = F.struct(*NAMES)
    latest = F.max_by(pair, F.when(F.col("place").isNotNull(), F.struct(_known(pair), "place")))
    by_name = [part for name in NAMES for part in (F.col(name).isNull(), F.col(name))]  # unknown names sort last
    commonest = F.min_by(pair, F.when(F.col("rows") > 0, F.struct(-_known(pair), -F.col("rows"), *by_name)))
    best = pairs.groupBy("passengerId").agg(
        latest.alias("latest"), commonest.alias("commonest"), F.sum("records").alias("records"), F.count(F.lit(1)).alias("variants")
    )
    use_latest = F.col("latest").isNotNull() & (F.col("commonest").isNull() | (_known(F.col("latest")) >= _known(F.col("commonest"))))
    chosen = F.when(use_latest, F.col("latest")).otherwise(F.col("commonest"))
    return best.select("passengerId", chosen["firstName"].alias("firstName"), chosen["lastName"].alias("lastName"), "records", "variants")


def write_directory(passengers: DataFrame, delivered: DataFrame, target: str) -> DataFrame:
    """Write the directory to ``target``/directory and return it; records without an id go to ``target``/set_aside.

    Neither folder may exist.
    """
    nameless = [table.where("passengerId is null") for table in (passengers, delivered)]
    nameless[0].unionByName(nameless[1], allowMissingColumns=True).write.parquet(f"{target}/set_aside")
    passenger_directory(passengers, delivered).write.parquet(f"{target}/directory")
    return passengers.sparkSession.read.parquet(f"{target}/directory")
