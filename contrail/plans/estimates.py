"""Cheap estimates: sketches, approximate quantiles and sampling.

Each trades a bounded error for less shuffled data than the exact report.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from contrail.functions import month_of
from contrail.operators import cotravel

QUANTILES = (0.5, 0.9, 0.99, 0.999)
COUNTED_ROWS = 2_000_000  # leg rows whose passengers are counted at once


def approx_flights_per_month(legs: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Distinct flights per month of the year from HyperLogLog++ sketches.

    Every task keeps one small sketch per month instead of a set of flight
    ids.  A NULL flight id adds one flight to its month, as in the exact
    report.  ``rsd`` is the sketch's relative standard deviation.
    """
    return legs.groupBy(month_of("date").alias("month")).agg(
        (
            F.approx_count_distinct("flightId", rsd)
            + F.max(F.col("flightId").isNull().cast("int"))
        ).cast("long").alias("totalFlights")
    )


_HEAVY = T.StructType([T.StructField("passengerId", T.LongType()), T.StructField("rows", T.LongType())])


def _frequent_in_blocks(batches: Iterator[pd.DataFrame], share: float) -> Iterator[pd.DataFrame]:
    held: list[np.ndarray] = []

    def frequent() -> pd.DataFrame:
        ids, counts = np.unique(np.concatenate(held), return_counts=True)
        kept = counts > share * counts.sum()
        held.clear()
        return pd.DataFrame({"passengerId": ids[kept], "rows": counts[kept]})

    size = 0
    for batch in batches:
        held.append(batch["passengerId"].to_numpy(np.int64))
        size += len(batch)
        if size >= COUNTED_ROWS:
            yield frequent()
            size = 0
    if size:
        yield frequent()


def approx_heavy_fliers(legs: DataFrame, share: float = 0.001, slack: float = 0.00005) -> DataFrame:
    """Passengers with at least ``share`` of all leg rows, with an estimate of their rows.

    Rows are counted in blocks of about ``COUNTED_ROWS`` within a partition,
    and a block keeps only the ids above ``slack`` of its rows, so at most
    ``1 / slack`` ids per block are shuffled.  Dropping the others loses at most
    ``slack * N`` rows per id over all blocks, so an estimate is low by at most
    ``slack * N``; ids are kept when the estimate reaches
    ``share - slack``.  Every id with ``share * N`` rows is returned and none
    with fewer than ``(share - 2 * slack) * N``.  N, the number of leg rows,
    is one number read by the driver.
    """
    total = legs.count()
    local = (
        legs.where(F.col("passengerId").isNotNull())
        .select("passengerId")
        .mapInPandas(lambda it: _frequent_in_blocks(it, slack), _HEAVY)
    )
    return (
        local.groupBy("passengerId")
        .agg(F.sum("rows").alias("estimate"))
        .where(F.col("estimate") >= F.lit((share - slack) * total))
    )


def approx_legs_quantiles(
    legs: DataFrame, quantiles: Sequence[float] = QUANTILES, accuracy: int = 10_000
) -> DataFrame:
    """Approximate quantiles of leg rows per passenger (rank error about 1/accuracy)."""
    counts = (
        legs.where(F.col("passengerId").isNotNull())
        .groupBy("passengerId")
        .agg(F.count(F.lit(1)).alias("legs"))
    )
    qs = F.array(*[F.lit(float(q)) for q in quantiles])
    values = counts.agg(F.percentile_approx("legs", list(quantiles), accuracy).alias("v"))
    return values.select(F.explode(F.arrays_zip(qs.alias("q"), F.col("v").alias("legs"))).alias("z")).select(
        F.col("z.q").alias("q"), F.col("z.legs").cast("long").alias("legs")
    )


def approx_companion_counts(legs: DataFrame, lg_config_k: int = 14) -> DataFrame:
    """Estimated distinct fellow passengers per passenger, without forming pairs.

    Each flight gets one HyperLogLog sketch of its passengers; a passenger's
    companions are the union of the sketches of its flights, minus itself.
    The work grows with legs, not with the square of flight sizes, and the
    union is a partial aggregate, so a passenger on very many flights is
    merged map-side.  Small sets are counted exactly by the sketch.  Only
    passengers on a flight with another passenger appear.
    """
    members = cotravel.members(legs).select("flightId", "passengerId")
    flights = members.groupBy("flightId").agg(
        F.hll_sketch_agg("passengerId", lg_config_k).alias("sketch"),
        F.count(F.lit(1)).alias("size"),
    )
    per_passenger = (
        members.join(flights.where(F.col("size") >= 2), "flightId")
        .groupBy("passengerId")
        .agg(F.hll_union_agg("sketch").alias("sketch"))
    )
    return per_passenger.select(
        "passengerId",
        F.greatest(F.hll_sketch_estimate("sketch") - 1, F.lit(1)).cast("long").alias("companions"),
    )


def sample_legs(legs: DataFrame, fraction: float = 0.01, seed: int = 2017) -> DataFrame:
    """Each leg row of a file table kept independently with probability ``fraction``.

    A row is kept by a seeded hash of its file and its place in it, so the
    same seed gives the same sample however the scan is split.
    """
    place = F.xxhash64(F.lit(seed), F.col("_metadata.file_name"), F.col("_metadata.row_index"))
    return legs.where(F.pmod(place, F.lit(1 << 32)) < int(fraction * (1 << 32))).select(
        "passengerId", "flightId", "from", "to", "date"
    )
