"""Shuffles are dealt into more parts for larger tables."""

from __future__ import annotations

from pyspark.sql import functions as F

from contrail import schemas, session
from contrail.operators import cotravel
from contrail.sources import tables


def test_shuffle_parts_grow_with_the_table(spark, scratch, monkeypatch):
    legs = spark.range(3000).select(F.col("id").alias("passengerId"), (F.col("id") % 500).alias("flightId"))
    legs.selectExpr("*", "'uk' as `from`", "'fr' as `to`", "date'2017-01-01' as date").select(schemas.LEGS.fieldNames()).write.parquet(f"{scratch}/legs.parquet")
    monkeypatch.setattr(session, "ROWS_PER_PART", 100)
    before = session.shuffle_parts(spark)
    try:
        found = tables.legs(spark, scratch)
        assert before < session.shuffle_parts(spark) == 30
        plan = found.groupBy("passengerId").count()._jdf.queryExecution().executedPlan().toString()
        assert "Exchange hashpartitioning(passengerId" in plan and ", 30)" in plan
        assert cotravel.pair_counts(found).rdd.getNumPartitions() == 30 * cotravel.PAIR_PARTS
        monkeypatch.setattr(session, "ROWS_PER_PART", 1000)
        tables.legs(spark, scratch)
        assert session.shuffle_parts(spark) == 30  # a smaller table leaves it as it is
    finally:
        spark.conf.unset(session._PARTS)
        spark.conf.unset(session._PART_SIZE)
