"""Pairs of passengers on the same flight.

Two leg rows *pair* when they have the same non-null flight id and the first
has the smaller non-null passenger id.  A pair of passengers with ``m`` and
``n`` rows on one flight pairs ``m * n`` times there.

Plan, chosen for skewed data:

1. Rows are first counted per (flight, passenger) with partial aggregation,
   so repeated rows never reach the join and the pairing works on
   ``members`` instead of raw legs.
2. A flight with ``k`` members yields ``k(k-1)/2`` pairs.  Spark's adaptive
   skew handling looks at input bytes, not at output size, so a big flight
   would still land in one task.  Each flight is therefore cut into
   ``ceil(k / block_size)`` blocks by a hash of the passenger id and the
   self-join runs on (flight, block, block): every pair of blocks is its own
   join key, so no task pairs more than ``block_size ** 2`` rows.  Small
   flights have one block and join exactly as a plain equi-join would.
3. Where only counts are needed, pairs are never shuffled one by one
   (:func:`pair_counts`), and are counted as sorted arrays; in-range counts are
   summed with partial aggregation before their shuffle by pair.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from contrail.session import shuffle_parts

DEFAULT_BLOCK_SIZE = 2048
BUSY_FLIGHTS = 10_000  # passengers on more flights are ordered behind all others
PAIR_PARTS = 1  # pairs are counted in so many times the usual number of tasks, each a fixed number of pairs at a time
PAIRS_AT_ONCE = 2_000_000

FLIGHT = "flightId"
PASSENGER = "passengerId"


def members(legs: DataFrame, *aggs: Column, by: Sequence[str] = ()) -> DataFrame:
    """Rows per (flightId, passengerId[, by...]) as ``rows``, plus ``aggs``.

    Rows with a NULL flight or passenger id never pair and are dropped here.
    """
    return (
        legs.where(F.col(FLIGHT).isNotNull() & F.col(PASSENGER).isNotNull())
        .groupBy(FLIGHT, PASSENGER, *by)
        .agg(F.count(F.lit(1)).alias("rows"), *aggs)
    )


def with_blocks(
    left: DataFrame, right: DataFrame, block_size: int = DEFAULT_BLOCK_SIZE
) -> tuple[DataFrame, DataFrame]:
    """Add ``blocks`` (per flight) and ``block`` (per passenger) to both sides.

    The block count of a flight comes from the members of the ``right``
    side, which must hold every passenger of ``left`` that can pair.
    """
    if block_size < 1:
        raise ValueError("block_size must be positive")
    # Counting over ``rows`` keeps the members' aggregate the same here and in
    # the join, so Spark computes and shuffles it once.
    sizes = right.groupBy(FLIGHT).agg(
        F.ceil(F.count_if(F.col("rows") > 0) / F.lit(block_size)).cast("int").alias("blocks")
    )
    block = F.pmod(F.xxhash64(F.col(PASSENGER)), F.col("blocks")).cast("int")
    return (
        left.join(sizes, FLIGHT).withColumn("block", block),
        right.join(sizes, FLIGHT).withColumn("block", block),
    )


def pair_join(
    left: DataFrame,
    right: DataFrame,
    left_cols: Sequence[str] = ("rows",),
    right_cols: Sequence[str] = ("rows",),
    block_size: int = DEFAULT_BLOCK_SIZE,
) -> DataFrame:
    """Every (left member, right member) on one flight with left id < right id.

    Output columns: flightId, firstPassengerId, secondPassengerId, then
    ``left_cols`` prefixed ``first_`` and ``right_cols`` prefixed ``second_``.
    """
    left, right = with_blocks(left, right, block_size)
    every_block = F.explode(F.sequence(F.lit(0), F.col("blocks") - 1))
    a = left.select(
        F.col(FLIGHT),
        F.col(PASSENGER).alias("firstPassengerId"),
        F.col("block").alias("_bi"),
        every_block.alias("_bj"),
        *[F.col(c).alias(f"first_{c}") for c in left_cols],
    )
    b = right.select(
        F.col(FLIGHT).alias("_flight"),
        F.col(PASSENGER).alias("secondPassengerId"),
        every_block.alias("_bi2"),
        F.col("block").alias("_bj2"),
        *[F.col(c).alias(f"second_{c}") for c in right_cols],
    )
    cond = (
        (a[FLIGHT] == b["_flight"])
        & (a["_bi"] == b["_bi2"])
        & (a["_bj"] == b["_bj2"])
        & (a["firstPassengerId"] < b["secondPassengerId"])
    )
    # Both sides grow with the data, so the pairing is always a shuffled
    # sort-merge join: a size estimate taken before aggregation and explode
    # must never turn it into a broadcast.
    return a.join(b.hint("merge"), cond, "inner").select(
        FLIGHT,
        "firstPassengerId",
        "secondPassengerId",
        *[f"first_{c}" for c in left_cols],
        *[f"second_{c}" for c in right_cols],
    )


def _cells(legs: DataFrame, block_size: int, id: Column) -> DataFrame:
    """Flights as lists of members in ascending order, a large flight as one list per pair of its blocks.

    Columns: flightId, low, high (blocks, equal for the pairs inside a block)
    and ``list`` with the fields flights, id, rows and block.  Members on very
    many flights come last; ``flights`` is 0 for all others.
    """
    m = members(legs)
    # Every leg counts for one passenger and one flight, so both tables are small beside the legs.
    busy = m.groupBy(PASSENGER).agg(F.count_if(F.col("rows") > 0).alias("flights")).where(F.col("flights") > BUSY_FLIGHTS)
    large = (
        m.groupBy(FLIGHT).agg(F.ceil(F.count_if(F.col("rows") > 0) / F.lit(block_size)).cast("int").alias("blocks")).where("blocks > 1")
    )
    placed = (
        m.join(F.broadcast(busy), PASSENGER, "left")
        .join(F.broadcast(large), FLIGHT, "left")
        .fillna({"flights": 0, "blocks": 1})
        .withColumn("block", F.pmod(F.xxhash64(F.col(PASSENGER)), F.col("blocks")).cast("int"))
        .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
        .select(FLIGHT, F.least("block", "other").alias("low"), F.greatest("block", "other").alias("high"), F.struct("flights", id.alias("id"), "rows", "block").alias("member"))
    )
    # Dealt by flight first, so that lists are only built where they are complete.
    return placed.repartition(FLIGHT, "low", "high").groupBy(FLIGHT, "low", "high").agg(F.sort_array(F.collect_list("member")).alias("list"))


def _short_ids(legs: DataFrame) -> tuple[Column, int]:
    """The passenger id less the returned number, as an int where all ids lie close enough together."""
    ends = legs.agg(F.min(PASSENGER).alias("low"), F.max(PASSENGER).alias("high")).first()
    if ends["low"] is None or ends["high"] - ends["low"] >= 2**31:
        return F.col(PASSENGER), 0
    return (F.col(PASSENGER) - F.lit(ends["low"])).cast("int"), ends["low"]


def _pairings(batch: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Both passengers of every pair on a flight, and how often their rows pair there."""
    others, other_rows = batch.column("others"), batch.column("other_rows")
    sizes = others.value_lengths().to_numpy()
    times = np.repeat(batch.column("one_rows").to_numpy(), sizes)
    if other_rows.null_count < len(batch):
        times[np.repeat(other_rows.is_valid().to_numpy(zero_copy_only=False), sizes)] *= other_rows.flatten().to_numpy()
    return np.repeat(batch.column("one").to_numpy(), sizes).astype(np.int64), others.flatten().to_numpy().astype(np.int64), times


def _summed(one: np.ndarray, other: np.ndarray, times: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Each pair once with all its pairings; equal values of ``one`` stand together."""
    starts = np.append(True, one[1:] != one[:-1])
    ones, place = one[starts], np.cumsum(starts) - 1
    others, low = None, other.min()
    width = (int(other.max()) - int(low)).bit_length()
    if width + len(ones).bit_length() > 62:  # too far apart for one number per pair
        others, other = np.unique(other, return_inverse=True)
        low, width = 0, len(others).bit_length()
    key = place << width | (other - low)
    if (times == 1).all():
        key.sort()
        first = np.flatnonzero(np.append(True, key[1:] != key[:-1]))
        total = np.diff(np.append(first, len(key)))
    else:
        order = np.argsort(key)
        key = key[order]
        first = np.flatnonzero(np.append(True, key[1:] != key[:-1]))
        total = np.add.reduceat(times[order], first)
    key = key[first]
    other = (key & ((1 << width) - 1)) + low
    return ones[key >> width], other if others is None else others[other], total


def _count_lists(least: int, base: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Companions of every passenger with at least ``least`` pairings, from lists that come sorted by passenger."""

    def counted(one: np.ndarray, other: np.ndarray, times: np.ndarray) -> pa.RecordBatch:
        one, other, total = (column[times >= least] for column in (one, other, times))
        starts = np.flatnonzero(np.append(True, one[1:] != one[:-1])) if len(one) else np.empty(0, np.int64)
        cuts = pa.array(np.append(starts, len(one)).astype(np.int32))
        lists = [pa.ListArray.from_arrays(cuts, pa.array(column)) for column in (other + base, total)]
        return pa.RecordBatch.from_arrays([pa.array(one[starts] + base), *lists], ["one", "others", "totals"])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, size = [], 0
        for batch in batches:
            held.append(_pairings(batch))
            size += len(held[-1][0])
            if size < PAIRS_AT_ONCE:
                continue
            found = _summed(*(np.concatenate(column) for column in zip(*held)))
            cut = int(np.searchsorted(found[0], found[0][-1]))  # the last passenger may go on
            if cut:
                yield counted(*(column[:cut] for column in found))
            held, size = [tuple(column[cut:] for column in found)], 0
        if any(len(one) for one, _, _ in held):
            yield counted(*_summed(*(np.concatenate(column) for column in zip(*held))))

    return run


def pair_counts(legs: DataFrame, block_size: int = DEFAULT_BLOCK_SIZE, least: int = 1) -> DataFrame:
    """Every passenger pair with at least ``least`` leg-row pairings, and their number.

    Columns: firstPassengerId, secondPassengerId, totalFlightsTogether.

    Pairs are not shuffled one by one: each member of a flight is sent once,
    with the list of the members behind it, and pairs are formed and counted
    where all lists of a passenger meet.  Members on very many flights stand
    behind the others, so their pairs are counted with their companions and
    spread over all tasks.
    """
    id, base = _short_ids(legs)
    cells = _cells(legs, block_size, id).select(
        "low", "high", "list", F.col("list.id").alias("ids"), F.col("list.rows").alias("rows"), F.posexplode("list").alias("place", "member")
    )
    within, after = F.col("low") == F.col("high"), F.col("place") + 2
    across = F.filter("list", lambda m: (m > F.col("member")) & (m["block"] != F.col("member.block")))
    lists = cells.select(
        F.col("member.id").alias("one"),
        F.col("member.rows").alias("one_rows"),
        F.when(within, F.slice("ids", after, F.size("ids"))).otherwise(across["id"]).alias("others"),
        # Hardly anyone has several rows on a flight: without them the second list is left out.
        F.when(F.array_max("rows") > 1, F.when(within, F.slice("rows", after, F.size("rows"))).otherwise(across["rows"])).alias("other_rows"),
    )
    parts = PAIR_PARTS * shuffle_parts(legs.sparkSession)
    return (
        lists.where(F.size("others") > 0)
        .repartition(parts, "one")
        .sortWithinPartitions("one")
        .mapInArrow(_count_lists(least, base), "one long, others array<long>, totals array<long>")
        .select("one", "totals", F.posexplode("others").alias("place", "other"))
        .select(
            F.least("one", "other").alias("firstPassengerId"),
            F.greatest("one", "other").alias("secondPassengerId"),
            F.get("totals", F.col("place")).alias("totalFlightsTogether"),
        )
    )


def flown_together(pairs: DataFrame, legs: DataFrame) -> DataFrame:
    """The distinct rows of ``pairs`` (two passenger ids) that were on one flight at least once.

    Looks up the flights of the passenger who has fewer, so no other pair is formed.
    """
    one, two = pairs.columns
    m = members(legs)
    flown = m.groupBy(PASSENGER).agg(F.count_if(F.col("rows") > 0).alias("flights"))
    ends = [flown.select(F.col(PASSENGER).alias(end), F.col("flights").alias(f"{end}_flights")) for end in (one, two)]
    fewer = F.col(f"{one}_flights") <= F.col(f"{two}_flights")
    sought = (
        pairs.distinct().join(ends[0], one).join(ends[1], two)
        .select(one, two, F.when(fewer, F.col(one)).otherwise(F.col(two)).alias(PASSENGER), F.when(fewer, F.col(two)).otherwise(F.col(one)).alias("_other"))
    )
    others = m.select(FLIGHT, F.col(PASSENGER).alias("_other"))
    return sought.join(m.select(FLIGHT, PASSENGER), PASSENGER).join(others, [FLIGHT, "_other"], "left_semi").select(one, two).distinct()


def pair_counts_in_range(
    legs: DataFrame, first_filter: Column, block_size: int = DEFAULT_BLOCK_SIZE
) -> DataFrame:
    """Pairings where only the lower-id row must satisfy ``first_filter``.

    Columns: firstPassengerId, secondPassengerId, totalFlightsTogether,
    fromDate, toDate (earliest and latest date of the filtered rows).
    """
    a = members(legs.where(first_filter), F.min("date").alias("lo"), F.max("date").alias("hi"))
    b = members(legs)
    return (
        pair_join(a, b, left_cols=("rows", "lo", "hi"), block_size=block_size)
        .groupBy("firstPassengerId", "secondPassengerId")
        .agg(
            F.sum(F.col("first_rows") * F.col("second_rows")).alias("totalFlightsTogether"),
            F.min("first_lo").alias("fromDate"),
            F.max("first_hi").alias("toDate"),
        )
    )


def pair_rows(
    legs: DataFrame, first_filter: Column | None = None, block_size: int = DEFAULT_BLOCK_SIZE
) -> DataFrame:
    """One row per pairing of two leg rows, before counting.

    Columns: flightId, firstPassengerId, secondPassengerId, firstDate,
    secondDate.  Identical rows are grouped before the join and expanded to
    ``m * n`` copies after it, one side at a time.
    """
    a_legs = legs if first_filter is None else legs.where(first_filter)
    a = members(a_legs, by=("date",))
    b = members(legs, by=("date",))
    joined = pair_join(a, b, left_cols=("rows", "date"), right_cols=("rows", "date"), block_size=block_size)
    # Repeats are expanded one side at a time: m copies, then n copies of
    # each, so no array is longer than one side's repeat count.
    first = F.explode(F.array_repeat(F.lit(0), F.col("first_rows").cast("int")))
    second = F.explode(F.array_repeat(F.lit(0), F.col("second_rows").cast("int")))
    return (
        joined.select(
            FLIGHT,
            "firstPassengerId",
            "secondPassengerId",
            F.col("first_date").alias("firstDate"),
            F.col("second_date").alias("secondDate"),
            "second_rows",
            first.alias("_m"),
        )
        .select(FLIGHT, "firstPassengerId", "secondPassengerId", "firstDate", "secondDate", second.alias("_n"))
        .drop("_n")
    )
