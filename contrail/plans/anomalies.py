"""Days on which far more or far fewer passengers flew a route than usual."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from contrail.operators.graph import checkpointed
from contrail.plans.demand import ROUTE, daily_passengers


def _with_season(grid: DataFrame) -> DataFrame:
    """``season`` of every day: the mean traffic of its weekday, all routes together."""
    weekday = F.weekday("date").alias("_weekday")
    seasons = grid.groupBy(weekday).agg(F.avg("passengers").alias("season"))  # seven rows at most
    return grid.withColumn("_weekday", weekday).join(F.broadcast(seasons), "_weekday").drop("_weekday")


def unusual_route_days(
    legs: DataFrame,
    first_day: dt.date | str,
    last_day: dt.date | str,
    reach: int = 28,
    least_score: float = 4.0,
    least_expected: float = 5.0,
) -> DataFrame:
    """Days from ``first_day`` to ``last_day`` whose passengers on a route are off by ``least_score`` deviations.

    ``expected`` comes from the route's other days up to ``reach`` days before
    and after, corrected for the traffic of their weekdays.  A deviation is
    that of a count whose variance is a multiple of its expectation; each
    route has its own multiple, at least 1, taken from its other days.  So a
    day never hides itself.  ``score`` is negative for too few passengers, and
    days without any are judged too.  Days with fewer than ``least_expected``
    expected passengers have no usual number and are left out, as are legs
    whose route or date is unknown (see :func:`contrail.plans.history.clean_legs`).

    A route has one row per day, however many passengers it carries, so no
    window grows with the traffic.
    """
    first_day, last_day = (F.lit(d).cast("date") for d in (first_day, last_day))
    daily = checkpointed(daily_passengers(legs).where(F.col("date").between(first_day, last_day)))
    every_day = daily.select(*ROUTE).distinct().withColumn("date", F.explode(F.sequence(first_day, last_day)))
    grid = checkpointed(every_day.join(daily, [*ROUTE, "date"], "left").fillna(0.0, ["passengers"]))

    near = Window.partitionBy(*ROUTE).orderBy("date").rowsBetween(-reach, reach)
    whole = Window.partitionBy(*ROUTE)
    passengers, season, expected = F.col("passengers"), F.col("season"), F.col("expected")
    others = F.try_divide(F.sum(passengers).over(near) - passengers, F.sum(season).over(near) - season)
    judged = _with_season(grid).withColumn("expected", season * others).where("expected is not null")
    squares = (passengers - expected) ** 2
    spread = F.try_divide(F.sum(squares).over(whole) - squares, F.sum(expected).over(whole) - expected)
    deviation = F.sqrt(F.greatest(F.lit(1.0), spread) * expected)
    return (
        judged.withColumn("score", F.try_divide(passengers - expected, deviation))
        .where((expected >= least_expected) & (F.abs("score") >= least_score))
        .select(*ROUTE, "date", passengers.cast("long").alias("passengers"), "expected", "score")
    )
