"""Which passengers will travel together for the first time next month.

History is the co-travel network of the legs before a cutoff date: an edge
joins two passengers with at least ``min_flights`` shared flights (the ties
of couples, families and regular colleagues).  A pair that has never shared
a flight is predicted when its Resource-Allocation score in that network
reaches ``threshold``:

    score(u, v) = sum over common companions z of 1 / degree(z)

Companions of very high degree would open a quadratic number of wedges (an
account on most flights is a companion of nearly everyone), but each adds
little to a score.  Companions with degree at least

    D = ceil(sqrt(2 * edges / threshold)) + 1

are *hubs*.  There are at most 2 * edges / D hubs (degrees sum to twice the
edge count), so all hubs together add less than ``threshold`` to any pair: a
pair reaches the threshold only if it also has a non-hub companion.  Wedges
are therefore formed through non-hubs only, in hash blocks of a companion's
neighbours so that no join key pairs more than ``block_size ** 2`` rows,
and the exact hub share is added to each pair found that way.  The result is
exactly the set of new pairs scoring at least ``threshold``.
"""

from __future__ import annotations

import datetime as dt
import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from contrail.operators import cotravel, graph

DEFAULT_THRESHOLD = 0.1
DEFAULT_MIN_FLIGHTS = 3


def _before(legs: DataFrame, cutoff: dt.date | str | None) -> DataFrame:
    """The history: legs not dated on or after ``cutoff``; undated legs belong to it."""
    if cutoff is None:
        return legs
    return legs.where(F.col("date").isNull() | (F.col("date") < F.lit(_as_date(cutoff))))


def co_travel_edges_before(legs: DataFrame, cutoff: dt.date | str | None, min_flights: int = 1) -> DataFrame:
    """Pairs (src < dst) with at least ``min_flights`` row pairings on legs before ``cutoff``."""
    return cotravel.pair_counts(_before(legs, cutoff), least=min_flights).select(
        F.col("firstPassengerId").alias("src"), F.col("secondPassengerId").alias("dst")
    )


WEDGE_BLOCK = 2048


def resource_allocation(
    edges: DataFrame, threshold: float = DEFAULT_THRESHOLD, block_size: int = WEDGE_BLOCK
) -> DataFrame:
    """Non-adjacent pairs whose Resource-Allocation score is at least ``threshold``.

    Columns: firstPassengerId, secondPassengerId, score, companions (common
    companions, hubs included).  The edge and degree totals are two numbers
    read by the driver.
    """
    if threshold <= 0:
        raise ValueError("threshold must be positive")
    edges = graph.checkpointed(edges.select("src", "dst"))
    both = graph.directed(edges)
    degree = both.groupBy(F.col("src").alias("z")).agg(F.count(F.lit(1)).alias("deg"))
    total = edges.count()
    hub_degree = math.ceil(math.sqrt(2 * total / threshold)) + 1
    adjacency = both.join(degree, both["src"] == degree["z"]).select(
        "z", F.col("dst").alias("node"), (F.lit(1.0) / F.col("deg")).alias("share"), "deg"
    )
    small = adjacency.where(F.col("deg") < hub_degree).withColumn(
        "_blocks", F.ceil(F.col("deg") / F.lit(block_size)).cast("int")
    ).withColumn("_block", F.pmod(F.xxhash64("node"), F.col("_blocks")).cast("int"))
    # A companion's neighbours are cut into hash blocks and wedges are formed
    # per (companion, block, block), so no join key pairs more than
    # block_size ** 2 rows.
    every_block = F.explode(F.sequence(F.lit(0), F.col("_blocks") - 1))
    a = small.select("z", F.col("node").alias("u"), "share", F.col("_block").alias("_bi"), every_block.alias("_bj"))
    b = small.select(
        F.col("z").alias("z2"), F.col("node").alias("v"), every_block.alias("_bi2"), F.col("_block").alias("_bj2")
    )
    cond = (a["z"] == b["z2"]) & (a["_bi"] == b["_bi2"]) & (a["_bj"] == b["_bj2"]) & (a["u"] < b["v"])
    wedges = a.join(b.hint("merge"), cond).groupBy("u", "v").agg(
        F.sum("share").alias("near"), F.count(F.lit(1)).alias("near_count")
    )
    fresh = wedges.join(
        edges, (wedges["u"] == edges["src"]) & (wedges["v"] == edges["dst"]), "left_anti"
    )
    hubs = adjacency.where(F.col("deg") >= hub_degree)
    hub_u = hubs.select(F.col("z").alias("hub"), F.col("node").alias("u"), "share")
    hub_v = hubs.select(F.col("z").alias("hub2"), F.col("node").alias("v2"))
    via_hubs = (
        fresh.select("u", "v")
        .join(hub_u, "u")
        .join(hub_v, (F.col("v") == F.col("v2")) & (F.col("hub") == F.col("hub2")), "left_semi")
        .groupBy("u", "v")
        .agg(F.sum("share").alias("far"), F.count(F.lit(1)).alias("far_count"))
    )
    return (
        fresh.join(via_hubs, ["u", "v"], "left")
        .select(
            F.col("u").alias("firstPassengerId"),
            F.col("v").alias("secondPassengerId"),
            (F.col("near") + F.coalesce(F.col("far"), F.lit(0.0))).alias("score"),
            (F.col("near_count") + F.coalesce(F.col("far_count"), F.lit(0))).alias("companions"),
        )
        .where(F.col("score") >= threshold)
    )


def predict_first_meetings(
    legs: DataFrame,
    cutoff: dt.date | str | None = None,
    threshold: float = DEFAULT_THRESHOLD,
    min_flights: int = DEFAULT_MIN_FLIGHTS,
) -> DataFrame:
    """Pairs predicted to share a first flight on or after ``cutoff``, by default after all legs.

    Scored in the network of ties with ``min_flights`` shared flights.  Pairs
    that share any flight in the history are left out.
    """
    keys = ["firstPassengerId", "secondPassengerId"]
    found = graph.checkpointed(resource_allocation(co_travel_edges_before(legs, cutoff, min_flights), threshold))
    return found.join(cotravel.flown_together(found.select(keys), _before(legs, cutoff)), keys, "left_anti")


def first_meetings(legs: DataFrame, month_start: dt.date | str) -> DataFrame:
    """Pairs sharing a flight in the month starting ``month_start`` but never before it."""
    start = _as_date(month_start)
    end = (start.replace(day=28) + dt.timedelta(days=4)).replace(day=1)
    during = cotravel.pair_counts(legs.where((F.col("date") >= F.lit(start)) & (F.col("date") < F.lit(end))))
    earlier = co_travel_edges_before(legs, start)
    return during.select("firstPassengerId", "secondPassengerId").join(
        earlier,
        (F.col("firstPassengerId") == F.col("src")) & (F.col("secondPassengerId") == F.col("dst")),
        "left_anti",
    )


def evaluate_first_meetings(
    legs: DataFrame,
    month_start: dt.date | str,
    threshold: float = DEFAULT_THRESHOLD,
    min_flights: int = DEFAULT_MIN_FLIGHTS,
) -> DataFrame:
    """Held-out check: predictions from legs before ``month_start`` against that month's first meetings.

    One row: predicted, actual, hits, precision, recall.
    """
    keys = ["firstPassengerId", "secondPassengerId"]
    predicted = predict_first_meetings(legs, month_start, threshold, min_flights).select(*keys)
    predicted = predicted.withColumn("p", F.lit(1))
    actual = first_meetings(legs, month_start).withColumn("a", F.lit(1))
    both = predicted.join(actual, keys, "full")
    return both.agg(
        F.count("p").alias("predicted"),
        F.count("a").alias("actual"),
        F.count(F.when(F.col("p").isNotNull() & F.col("a").isNotNull(), 1)).alias("hits"),
    ).select(
        "predicted",
        "actual",
        "hits",
        (F.col("hits") / F.col("predicted")).alias("precision"),
        (F.col("hits") / F.col("actual")).alias("recall"),
    )


def _as_date(value: dt.date | str) -> dt.date:
    return value if isinstance(value, dt.date) else dt.date.fromisoformat(value)
