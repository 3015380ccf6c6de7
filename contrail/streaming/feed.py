"""Reports kept current over the leg message feed.

A message (``msg_id``) may be delivered several times.  Copies with the
same ``sent_at`` are identical; copies sent at different times may differ
and may arrive in any order.  A message counts as its *earliest* copy.

Every job is a Structured Streaming query with its own checkpoint folder,
so a stopped job resumes from its saved progress.  Each micro-batch is first
landed (:func:`land_batch`): the earliest copy of every message in the batch
is appended when no earlier batch landed that message with an earlier or
equal ``sent_at``.  The batch's effect is a set of *signed changes*: +1 for
every appended copy and -1 for the copy it supersedes.  The reports apply
those changes:

* flights per month: support counts per (month, flight);
* most frequent fliers: leg counts per passenger, the top list updated from
  the passengers whose counts changed;
* shared flights: member counts per (flight, passenger); a pair's count
  moves from m1*m2 to (m1+d1)*(m2+d2);
* longest run: every touched passenger recomputed from its landed legs;
* on-time days: on-time counts per (flight day, passenger).

Every per-batch output is a partition keyed by the micro-batch id, so a
replayed micro-batch rewrites its own output instead of adding to it.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from contrail import schemas
from contrail.functions import month_of
from contrail.operators import cotravel
from contrail.plans import reports
from contrail.session import has_data_files

BATCH = "batch_id"
FIELDS = ("passengerId", "flightId", "from", "to", "date")


def feed_stream(spark: SparkSession, folder: str, files_per_trigger: int | None = None) -> DataFrame:
    """The feed as a streaming DataFrame: files or table folders named ``leg_feed*.parquet`` in ``folder``.

    ``files_per_trigger`` caps the files read per micro-batch.
    """
    reader = spark.readStream.schema(schemas.LEG_FEED)
    if files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(files_per_trigger))
    return reader.parquet(f"{folder.rstrip('/')}/leg_feed*.parquet")


def _read(spark: SparkSession, path: str) -> DataFrame | None:
    """The table at ``path``, or None while no micro-batch has written a row to it."""
    return spark.read.parquet(path) if has_data_files(spark, path) else None


def _write_batch(df: DataFrame, path: str, batch_id: int, sort_by: tuple[str, ...] = ()) -> None:
    """Write ``df`` as partition ``batch_id`` of ``path``, replacing an earlier attempt."""
    out = df.withColumn(BATCH, F.lit(batch_id).cast("long"))
    if sort_by:
        out = out.sortWithinPartitions(*sort_by)
    out.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy(BATCH).parquet(path)


def _earlier(spark: SparkSession, path: str, batch_id: int) -> DataFrame | None:
    df = _read(spark, path)
    return None if df is None else df.where(F.col(BATCH) < batch_id)


def _latest_snapshot(spark: SparkSession, path: str, before: int | None = None) -> DataFrame | None:
    """Rows of the newest batch partition of ``path`` (older than ``before`` if given)."""
    df = _read(spark, path)
    if df is None:
        return None
    if before is not None:
        df = df.where(F.col(BATCH) < before)
    newest = df.agg(F.max(BATCH)).first()[0]
    return None if newest is None else df.where(F.col(BATCH) == newest).drop(BATCH)


def _run(query_builder, checkpoint: str) -> None:
    query = query_builder.option("checkpointLocation", checkpoint).trigger(availableNow=True).start()
    query.awaitTermination()


# --- landing: the earliest copy of every message ---------------------------------

def earliest_copies(batch: DataFrame) -> DataFrame:
    """One row per msg_id: its earliest ``sent_at`` and the fields of that copy."""
    first = F.min_by(F.struct(*[F.col(f"`{c}`") for c in FIELDS]), F.col("sent_at"))
    return batch.groupBy("msg_id").agg(F.min("sent_at").alias("sent_at"), first.alias("_f")).select(
        "msg_id", "sent_at", *[F.col(f"_f.`{c}`").alias(c) for c in FIELDS]
    )


def land_batch(batch: DataFrame, batch_id: int, landed: str) -> DataFrame:
    """Land a micro-batch and return its signed changes (the feed columns plus ``sign``).

    A copy is appended when no earlier batch landed its message with an
    earlier or equal ``sent_at``; the copy it supersedes, if any, comes back
    with sign -1.  Message ids grow with arrival, so the batch's id range
    (two numbers) is a filter Parquet statistics use to skip older row groups.
    """
    spark = batch.sparkSession
    first = earliest_copies(batch).persist()
    prior = _earlier(spark, landed, batch_id)
    before = None
    keep = first
    if prior is not None:
        low, high = first.agg(F.min("msg_id"), F.max("msg_id")).first()
        same = prior.where(F.col("msg_id").between(low, high)).join(first.select("msg_id"), "msg_id", "left_semi")
        before = earliest_copies(same)
        keep = (
            first.join(before.select("msg_id", F.col("sent_at").alias("_was")), "msg_id", "left")
            .where(F.col("_was").isNull() | (F.col("sent_at") < F.col("_was")))
            .drop("_was")
        )
    _write_batch(keep, landed, batch_id, sort_by=("msg_id",))
    first.unpersist()
    written = _read(spark, landed)
    if written is None:
        added = spark.createDataFrame([], schemas.LEG_FEED)
    else:
        added = written.where(F.col(BATCH) == batch_id).drop(BATCH)
    changes = added.withColumn("sign", F.lit(1))
    if before is not None:
        superseded = before.join(added.select("msg_id"), "msg_id", "left_semi").withColumn("sign", F.lit(-1))
        changes = changes.unionByName(superseded)
    return changes.select(*schemas.LEG_FEED.fieldNames(), "sign")


def _landed_until(spark: SparkSession, path: str, batch_id: int) -> DataFrame | None:
    df = _read(spark, path)
    return None if df is None else df.where(F.col(BATCH) <= batch_id).drop(BATCH)


def read_landed(spark: SparkSession, landed: str) -> DataFrame:
    """The landed messages, one row per msg_id (its earliest copy), in the feed's column order."""
    df = _read(spark, landed)
    if df is None:
        return spark.createDataFrame([], schemas.LEG_FEED)
    return earliest_copies(df.drop(BATCH)).select(*schemas.LEG_FEED.fieldNames())


def _same_id(left: DataFrame, right: DataFrame, column: str = "passengerId") -> Column:
    """Equal ids, NULL matching NULL (the NULL passenger id is one group)."""
    return left[column].eqNullSafe(right[column])


def feed_ingest(
    spark: SparkSession, folder: str, target: str, files_per_trigger: int | None = None
) -> DataFrame:
    """Land the feed into ``target``/legs, one row per message (earliest copy)."""
    landed = f"{target}/legs"
    stream = feed_stream(spark, folder, files_per_trigger).writeStream.foreachBatch(
        lambda df, bid: land_batch(df, bid, landed)
    )
    _run(stream, f"{target}/checkpoint")
    return read_landed(spark, landed)


# --- flights per month ---------------------------------------------------------------

def _update_months(batch: DataFrame, batch_id: int, target: str) -> None:
    spark = batch.sparkSession
    changes = land_batch(batch, batch_id, f"{target}/legs")
    support = (
        changes.groupBy(month_of("date").alias("month"), "flightId")
        .agg(F.sum("sign").alias("delta"))
        .where(F.col("delta") != 0)
    )
    _write_batch(support, f"{target}/support", batch_id)
    history = _landed_until(spark, f"{target}/support", batch_id)
    if history is None:
        return
    months = (
        history.groupBy("month", "flightId")
        .agg(F.sum("delta").alias("support"))
        .where(F.col("support") > 0)
        .groupBy("month")
        .agg(F.count(F.lit(1)).alias("totalFlights"))
    )
    _write_batch(months, f"{target}/result", batch_id)


def stream_flights_per_month(
    spark: SparkSession, folder: str, target: str, files_per_trigger: int | None = None
) -> DataFrame:
    """Distinct flights per month of the year over the feed, kept in ``target``/result.

    A (month, flight) counts while at least one landed message supports it.
    """
    stream = feed_stream(spark, folder, files_per_trigger).writeStream.foreachBatch(
        lambda df, bid: _update_months(df, bid, target)
    )
    _run(stream, f"{target}/checkpoint")
    latest = _latest_snapshot(spark, f"{target}/result")
    if latest is None:
        return spark.createDataFrame([], schemas.FLIGHTS_PER_MONTH)
    return latest.select("month", "totalFlights").orderBy(F.col("month").asc_nulls_first())


# --- most frequent fliers --------------------------------------------------------------

def _by_rank() -> tuple[Column, Column]:
    return F.col("totalFlights").desc(), F.col("passengerId").asc_nulls_last()


def _update_top(batch: DataFrame, batch_id: int, target: str, limit: int) -> None:
    """Record the batch's count changes and update the top list.

    The new totals of the changed passengers are read back; if no passenger
    of the previous top list lost legs, the new top is among the previous
    top and the changed passengers, otherwise it is recomputed from all
    totals.
    """
    spark = batch.sparkSession
    counts_path, top_path = f"{target}/counts", f"{target}/top"
    changes = land_batch(batch, batch_id, f"{target}/legs")
    delta = changes.groupBy("passengerId").agg(F.sum("sign").alias("delta")).where(F.col("delta") != 0).persist()
    _write_batch(delta, counts_path, batch_id)
    history = _landed_until(spark, counts_path, batch_id)
    if history is None:
        delta.unpersist()
        return
    touched = history.join(delta.select("passengerId"), _same_id(history, delta), "left_semi")
    totals = touched.groupBy("passengerId").agg(F.sum("delta").alias("totalFlights"))
    previous = _latest_snapshot(spark, top_path, before=batch_id)
    if previous is None:
        candidates = totals
    else:
        lost = previous.join(
            delta.where(F.col("delta") < 0).select("passengerId"), _same_id(previous, delta), "left_semi"
        )
        if lost.isEmpty():
            kept = previous.join(delta.select("passengerId"), _same_id(previous, delta), "left_anti")
            candidates = kept.unionByName(totals)
        else:
            candidates = history.groupBy("passengerId").agg(F.sum("delta").alias("totalFlights"))
    top = candidates.where(F.col("totalFlights") > 0).orderBy(*_by_rank()).limit(limit)
    _write_batch(top, top_path, batch_id)
    delta.unpersist()


def stream_most_frequent_fliers(
    spark: SparkSession,
    folder: str,
    passengers: DataFrame,
    target: str,
    limit: int = 100,
    files_per_trigger: int | None = None,
) -> DataFrame:
    """Top ``limit`` fliers over the feed (limit first), then joined to ``passengers``."""
    stream = feed_stream(spark, folder, files_per_trigger).writeStream.foreachBatch(
        lambda df, bid: _update_top(df, bid, target, limit)
    )
    _run(stream, f"{target}/checkpoint")
    latest = _latest_snapshot(spark, f"{target}/top")
    if latest is None:
        return spark.createDataFrame([], schemas.DETAILED_PASSENGER_TOTAL_FLIGHTS)
    return (
        F.broadcast(latest)  # at most ``limit`` rows
        .join(passengers, "passengerId")
        .select("passengerId", "totalFlights", "firstName", "lastName")
        .orderBy(*_by_rank())
    )


# --- shared flights -----------------------------------------------------------------

def _update_pairs(batch: DataFrame, batch_id: int, target: str) -> None:
    """Apply a micro-batch's member changes to the pair counts.

    For a pair on one flight with old rows (m1, m2) and changes (d1, d2) the
    count moves from m1*m2 to (m1+d1)*(m2+d2).  Only flights of the batch
    are read back from the members table.
    """
    spark = batch.sparkSession
    members_path, deltas_path = f"{target}/members", f"{target}/deltas"
    changes = land_batch(batch, batch_id, f"{target}/legs")
    change = (
        changes.where(F.col("flightId").isNotNull() & F.col("passengerId").isNotNull())
        .groupBy("flightId", "passengerId")
        .agg(F.sum("sign").alias("change"))
        .where(F.col("change") != 0)
        .persist()
    )
    prior = _earlier(spark, members_path, batch_id)
    if prior is None:
        old = spark.createDataFrame([], "flightId long, passengerId long, old long")
    else:
        old = (
            prior.join(change.select("flightId").distinct(), "flightId", "left_semi")
            .groupBy("flightId", "passengerId")
            .agg(F.sum("rows").alias("old"))
        )
    both = old.join(change, ["flightId", "passengerId"], "full").select(
        "flightId",
        "passengerId",
        F.coalesce("old", F.lit(0)).alias("old"),
        (F.coalesce("old", F.lit(0)) + F.coalesce("change", F.lit(0))).alias("rows"),
    )
    pairs = cotravel.pair_join(both, both, left_cols=("old", "rows"), right_cols=("old", "rows"))
    delta = pairs.select(
        "firstPassengerId",
        "secondPassengerId",
        (F.col("first_rows") * F.col("second_rows") - F.col("first_old") * F.col("second_old")).alias("delta"),
    ).where(F.col("delta") != 0)
    _write_batch(
        delta.groupBy("firstPassengerId", "secondPassengerId").agg(F.sum("delta").alias("delta")),
        deltas_path,
        batch_id,
    )
    _write_batch(change.withColumnRenamed("change", "rows"), members_path, batch_id, sort_by=("flightId",))
    change.unpersist()


def stream_shared_flights(
    spark: SparkSession,
    folder: str,
    target: str,
    min_flights: int = 3,
    files_per_trigger: int | None = None,
) -> DataFrame:
    """Pairs sharing at least ``min_flights`` row pairings over the feed.

    A late message pairs with every earlier member of its flight because the
    members of the flights it touches are read back from ``target``/members.
    """
    stream = feed_stream(spark, folder, files_per_trigger).writeStream.foreachBatch(
        lambda df, bid: _update_pairs(df, bid, target)
    )
    _run(stream, f"{target}/checkpoint")
    deltas = _read(spark, f"{target}/deltas")
    if deltas is None:
        return spark.createDataFrame([], schemas.SHARED_FLIGHTS)
    return (
        deltas.groupBy("firstPassengerId", "secondPassengerId")
        .agg(F.sum("delta").alias("totalFlightsTogether"))
        .where(F.col("totalFlightsTogether") >= min_flights)
    )


# --- longest run outside the UK ------------------------------------------------------

def _update_runs(batch: DataFrame, batch_id: int, target: str) -> None:
    """Recompute the longest run of every passenger the micro-batch touches.

    A passenger's legs are the earliest copies of the messages any copy of
    which names it; those whose earliest copy names another passenger drop
    out.  A passenger left without legs gets an empty result.
    """
    spark = batch.sparkSession
    landed = f"{target}/legs"
    changes = land_batch(batch, batch_id, landed)
    touched = changes.select("passengerId").distinct().persist()
    history = _landed_until(spark, landed, batch_id)
    if history is None:
        touched.unpersist()
        return
    ids = history.join(touched, _same_id(history, touched), "left_semi").select("msg_id").distinct()
    current = earliest_copies(history.join(ids, "msg_id", "left_semi"))
    mine = current.join(touched, _same_id(current, touched), "left_semi")
    runs = reports.longest_run_outside_uk(mine)
    result = touched.join(runs, _same_id(touched, runs), "left").select(
        touched["passengerId"], runs["longestRun"]
    )
    _write_batch(result, f"{target}/runs", batch_id)
    touched.unpersist()


def stream_longest_run_outside_uk(
    spark: SparkSession, folder: str, target: str, files_per_trigger: int | None = None
) -> DataFrame:
    """Longest run outside the UK per passenger over the feed, legs in travel order.

    A late message can split or join runs, so every passenger touched by a
    micro-batch is recomputed from its landed legs; the newest result per
    passenger wins.
    """
    stream = feed_stream(spark, folder, files_per_trigger).writeStream.foreachBatch(
        lambda df, bid: _update_runs(df, bid, target)
    )
    _run(stream, f"{target}/checkpoint")
    runs = _read(spark, f"{target}/runs")
    if runs is None:
        return spark.createDataFrame([], schemas.LONGEST_RUN)
    newest = F.max_by(F.col("longestRun"), F.col(BATCH))
    return (
        runs.groupBy("passengerId")
        .agg(newest.alias("longestRun"))
        .where(F.col("longestRun").isNotNull())
    )


# --- on-time legs per flight day -------------------------------------------------------

ON_TIME_DAYS = 8

_MICROS_PER_DAY = 86_400_000_000


def _on_time(days: int) -> Column:
    """Sent before 00:00 UTC of the flight date plus ``days`` (epoch arithmetic, no time zone)."""
    deadline = (F.unix_date(F.col("date")) + days).cast("long") * _MICROS_PER_DAY
    return F.col("date").isNotNull() & (F.unix_micros(F.col("sent_at")) < deadline)


def _day_totals(on_time: DataFrame) -> DataFrame:
    """Per flight day: on-time legs and distinct passengers, from signed counts."""
    per_passenger = on_time.groupBy("date", "passengerId").agg(F.sum("delta").alias("n")).where(F.col("n") != 0)
    return per_passenger.groupBy("date").agg(
        F.sum("n").alias("legs"),
        F.count(F.when(F.col("passengerId").isNotNull() & (F.col("n") > 0), 1)).alias("passengers"),
    )


def _update_days(batch: DataFrame, batch_id: int, target: str, days: int) -> None:
    spark = batch.sparkSession
    changes = land_batch(batch, batch_id, f"{target}/legs").persist()
    on_time = _on_time(days)
    _write_batch(changes.where(~on_time), f"{target}/late", batch_id)
    counted = (
        changes.where(on_time)
        .groupBy("date", "passengerId")
        .agg(F.sum("sign").alias("delta"))
        .where(F.col("delta") != 0)
    )
    _write_batch(counted, f"{target}/on_time", batch_id, sort_by=("date",))
    # The batch's latest message shows how far the feed has reached.  A day
    # closes once that passes its deadline: no on-time message for it can
    # follow.  A closed day touched again (a superseded copy) is closed anew.
    utc_day = F.floor(F.unix_micros(F.max("sent_at")) / _MICROS_PER_DAY).cast("int")
    last_closed = batch.agg(F.date_from_unix_date(utc_day - days)).first()[0]
    history = _landed_until(spark, f"{target}/on_time", batch_id)
    # A batch of older messages does not open days again that were closed.
    closed_before = _earlier(spark, f"{target}/closed", batch_id)
    closed_until = None if closed_before is None else closed_before.agg(F.max("date")).first()[0]
    last_closed = max((day for day in (last_closed, closed_until) if day is not None), default=None)
    if last_closed is not None and history is not None:
        rows = history.where(F.col("date") <= F.lit(last_closed))
        if closed_before is not None:
            untouched = closed_before.select("date").join(counted.select("date"), "date", "left_anti")
            rows = rows.join(untouched, "date", "left_anti")
        # A day that lost its last leg is written with 0 legs, so its old total no longer counts.
        days_closed = rows.select("date").distinct().join(_day_totals(rows), "date", "left").fillna(0, ["legs", "passengers"])
        _write_batch(days_closed, f"{target}/closed", batch_id)
    changes.unpersist()


def stream_late_legs_per_day(
    spark: SparkSession,
    folder: str,
    target: str,
    days: int = ON_TIME_DAYS,
    files_per_trigger: int | None = None,
) -> DataFrame:
    """Legs and distinct passengers per flight day, counting on-time messages only.

    A message (earliest copy) is on time when sent before 00:00 UTC of its
    flight date plus ``days``.  Late messages go to ``target``/late (signed:
    a superseded copy comes back with sign -1).  Days whose deadline the
    feed has passed are closed and written to ``target``/closed; the result
    is the newest closed total of every closed day plus the days still open.
    """
    stream = feed_stream(spark, folder, files_per_trigger).writeStream.foreachBatch(
        lambda df, bid: _update_days(df, bid, target, days)
    )
    _run(stream, f"{target}/checkpoint")
    empty = spark.createDataFrame([], "date date, legs bigint, passengers bigint")
    on_time = _read(spark, f"{target}/on_time")
    if on_time is None:
        return empty
    closed = _read(spark, f"{target}/closed")
    if closed is None:
        closed = empty
    else:
        newest = closed.groupBy("date").agg(F.max(BATCH).alias(BATCH))
        closed = closed.join(newest, ["date", BATCH]).select("date", "legs", "passengers")
    still_open = _day_totals(on_time.join(closed.select("date"), "date", "left_anti"))
    return closed.unionByName(still_open).where(F.col("legs") > 0)


# --- messages that missed the on-time window ---------------------------------------------

def late_feed_messages(
    spark: SparkSession,
    folder: str,
    target: str,
    days: int = ON_TIME_DAYS,
    files_per_trigger: int | None = None,
) -> DataFrame:
    """Late messages and their distinct passengers per flight day and full weeks of delay.

    A message (earliest copy) is late when sent at or after 00:00 UTC of its
    flight date plus ``days``, or when it has no date.  Each late message is
    written to ``target``/late, signed: a superseded copy comes back with
    sign -1.
    """

    def update(batch: DataFrame, batch_id: int) -> None:
        changes = land_batch(batch, batch_id, f"{target}/legs")
        _write_batch(changes.where(~_on_time(days)), f"{target}/late", batch_id)

    _run(feed_stream(spark, folder, files_per_trigger).writeStream.foreachBatch(update), f"{target}/checkpoint")
    late = _read(spark, f"{target}/late")
    if late is None:
        return spark.createDataFrame([], "date date, weeksLate int, messages bigint, passengers bigint")
    deadline = (F.unix_date("date") + days).cast("long") * _MICROS_PER_DAY
    weeks = F.floor((F.unix_micros("sent_at") - deadline) / (7 * _MICROS_PER_DAY)).cast("int")
    per_passenger = late.groupBy("date", weeks.alias("weeksLate"), "passengerId").agg(F.sum("sign").alias("n")).where("n > 0")
    return per_passenger.groupBy("date", "weeksLate").agg(
        F.sum("n").alias("messages"), F.count("passengerId").alias("passengers")
    )
