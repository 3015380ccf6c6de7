"""Travel segments."""

from __future__ import annotations

import datetime as dt
import os

from pyspark.sql import functions as F

from contrail import jobs


def test_segments_job_covers_every_passenger(spark, data_dir):
    folder = os.path.join(data_dir, "sf0.001")
    out = jobs.passenger_travel_segments(spark, folder)
    legs = spark.read.parquet(os.path.join(folder, "legs.parquet"))
    expected = legs.where(F.col("passengerId").isNotNull()).select("passengerId").distinct().count()
    assert out.count() == expected == out.select("passengerId").distinct().count()
    assert {r.segment for r in out.select("segment").distinct().collect()} <= set(range(5))
