"""Forecasts of the number of passengers on every route."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from contrail.operators.graph import checkpointed
from contrail.plans.history import clean_legs

ROUTE = ("from", "to")
HISTORY_DAYS = 364
HALF_LIVES = (14, 28, 56, 112, 224, 448)  # days after which a day of the past counts half


def daily_passengers(legs: DataFrame) -> DataFrame:
    """Passengers per route and day, from clean legs whose route and date are known; days without any are absent."""
    known = clean_legs(legs).dropna(subset=[*ROUTE, "date"])
    return known.groupBy(*ROUTE, "date").agg(F.count(F.lit(1)).cast("double").alias("passengers"))


def _forecasts(daily: DataFrame, cutoff: dt.date, days: int) -> DataFrame:
    """For every route and day, one forecast per half-life: ``h14``, ``h28``, ...

    A route's level is the weighted mean of its days, the latest weighing
    most.  All routes share the weekdays' factors, since most routes are too
    quiet to have their own.
    """
    past = daily.where(F.col("date") < F.lit(cutoff))
    recent = past.where(F.col("date") >= F.lit(cutoff - dt.timedelta(HISTORY_DAYS)))
    first = recent.agg(F.min("date")).first()[0] or cutoff - dt.timedelta(1)
    ages = range(1, (cutoff - first).days + 1)
    age = F.date_diff(F.lit(cutoff), "date")
    levels = recent.groupBy(*ROUTE).agg(
        *[(F.sum(F.col("passengers") * F.pow(F.lit(0.5), age / h)) / sum(0.5 ** (a / h) for a in ages)).alias(f"h{h}") for h in HALF_LIVES]
    )
    # At most seven numbers.
    by_weekday = {r["d"]: r["n"] for r in recent.groupBy(F.weekday("date").alias("d")).agg(F.sum("passengers").alias("n")).collect()}
    means = [by_weekday.get(d, 0.0) / max(1, sum((cutoff - dt.timedelta(a)).weekday() == d for a in ages)) for d in range(7)]
    average = sum(means) / 7 or 1.0
    factor = F.element_at(F.array(*[F.lit(m / average if len(ages) >= 28 else 1.0) for m in means]), F.weekday("date") + 1)
    routes = past.select(*ROUTE).distinct().join(levels, [*ROUTE], "left").fillna(0.0)
    every_day = F.explode(F.sequence(F.lit(cutoff), F.lit(cutoff + dt.timedelta(days - 1))))
    grid = routes.withColumn("date", every_day)
    return grid.select(*ROUTE, "date", *[(F.col(f"h{h}") * factor).alias(f"h{h}") for h in HALF_LIVES])


def squared_error(forecast: DataFrame, daily: DataFrame, column: str = "passengers") -> float:
    """Sum of the squared differences between a forecast and what then happened."""
    true = daily.select(*ROUTE, "date", F.col("passengers").alias("_true"))
    difference = F.coalesce("_true", F.lit(0.0)) - F.col(column)
    return forecast.join(true, [*ROUTE, "date"], "left").agg(F.sum(difference * difference)).first()[0] or 0.0


def route_demand_forecast(legs: DataFrame, cutoff: dt.date | str, days: int = 28) -> tuple[DataFrame, DataFrame]:
    """Expected passengers of every route known before ``cutoff``, for each of the ``days`` from then on.

    The half-life of the past is the one that would have forecast the
    ``days`` before the cutoff best.  Only legs dated before the cutoff are
    used.  Also returns the true numbers per route and day, as far as the legs
    hold them, to measure the error with :func:`squared_error`.
    """
    cutoff = cutoff if isinstance(cutoff, dt.date) else dt.date.fromisoformat(cutoff)
    daily = checkpointed(daily_passengers(legs))
    known = daily.where(F.col("date") < F.lit(cutoff))
    earlier = cutoff - dt.timedelta(days)
    trial = _forecasts(known, earlier, days).join(known, [*ROUTE, "date"], "left")
    true = F.coalesce("passengers", F.lit(0.0))
    errors = trial.agg(*[F.sum((true - F.col(f"h{h}")) ** 2).alias(f"h{h}") for h in HALF_LIVES]).first().asDict()
    best = min(errors, key=lambda h: (errors[h] if errors[h] is not None else 0.0, -int(h[1:])))
    return _forecasts(known, cutoff, days).select(*ROUTE, "date", F.col(best).alias("passengers")), daily
