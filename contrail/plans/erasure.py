"""Erasing passengers who have not flown for a while from every table that knows them."""

from __future__ import annotations

import datetime as dt
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from contrail import schemas
from contrail.operators.graph import checkpointed
from contrail.sources import lines as line_parsing

# Tables by name, with the column that counts their erased rows.
COUNTS = {
    "legs": "legs", "passengers": "details", "leg_lines": "flightLines", "passenger_lines": "passengerLines", "leg_feed": "messages",
}


def _owned(name: str, table: DataFrame) -> DataFrame:
    """``table`` as it is, with ``_owner`` (the passenger a row belongs to) and ``_date`` (when they flew, if it says so)."""
    if not name.endswith("_lines"):
        return table.withColumn("_owner", F.col("passengerId")).withColumn("_date", F.col("date") if "date" in table.columns else F.lit(None))
    schema: T.StructType = schemas.LEGS if name == "leg_lines" else schemas.PASSENGERS
    fields = F.when(line_parsing.is_data(), line_parsing.typed_fields(schema))
    parsed = table.withColumn("_fields", fields)
    date = F.col("_fields.date") if "date" in schema.fieldNames() else F.lit(None)
    return parsed.withColumn("_owner", F.col("_fields.passengerId")).withColumn("_date", date).drop("_fields")


def erase_lapsed_passengers(tables: dict[str, DataFrame], since: dt.date | str, target: str) -> DataFrame:
    """Write all tables anew below ``target``, without the rows of passengers whose last flight was before ``since``.

    ``tables`` holds the five tables named in ``COUNTS``; each is written to
    ``target``/<name>.parquet, which may not exist.  Raw lines belong to the
    passenger whose id can be read in them, even if they are otherwise faulty.
    Rows without a passenger stay, and so do passengers without any flight
    date.  Returns one row per erased passenger: the last date and how many
    rows of each table went.
    """
    since = since if isinstance(since, dt.date) else dt.date.fromisoformat(since)
    owned = {name: _owned(name, tables[name]) for name in COUNTS}
    flown = [owned[name].select("_owner", F.col("_date").cast("date").alias("_date")) for name in ("legs", "leg_lines", "leg_feed")]
    lapsed = checkpointed(
        reduce(DataFrame.unionAll, flown)
        .where("_owner is not null")
        .groupBy("_owner")
        .agg(F.max("_date").alias("lastDate"))
        .where(F.col("lastDate") < F.lit(since))
    )
    for name, table in owned.items():
        table.join(lapsed, "_owner", "left_anti").select(*tables[name].columns).write.parquet(f"{target}/{name}.parquet")
    erased = reduce(DataFrame.unionAll, [table.select("_owner", F.lit(name).alias("table")) for name, table in owned.items()])
    counts = erased.join(lapsed.select("_owner"), "_owner").groupBy("_owner").agg(
        *[F.count_if(F.col("table") == name).alias(column) for name, column in COUNTS.items()]
    )
    return lapsed.join(counts, "_owner").select(F.col("_owner").alias("passengerId"), "lastDate", *COUNTS.values())
