"""Restart-safe loading of delivered files."""

from __future__ import annotations

import collections
import os

from pyspark.sql import functions as F

from contrail import jobs, schemas
from contrail.sources import lines, loading, tables


def _rows(df):
    return collections.Counter(tuple(r) for r in df.collect())


def test_load_is_exactly_once_across_restarts(spark, data_dir, scratch):
    folder = os.path.join(data_dir, "sf0.001")
    delivered = tables.leg_lines(spark, folder)
    files = sorted(r.file for r in delivered.select("file").distinct().collect())
    root = os.path.join(scratch, "load")
    table, quarantine, manifest = (os.path.join(root, n) for n in ("table", "quarantine", "manifest"))
    # A first run that stopped after some files, then two full runs.
    loading.load_files(delivered.where(F.col("file").isin(files[: len(files) // 2])), schemas.LEGS,
                       table, quarantine, manifest)
    loading.load_files(delivered, schemas.LEGS, table, quarantine, manifest)
    loading.load_files(delivered, schemas.LEGS, table, quarantine, manifest)
    got = loading.read_loaded(spark, table)
    expected = lines.accepted_rows(delivered, schemas.LEGS)
    assert got.columns == expected.columns
    assert _rows(got) == _rows(expected)
    assert _rows(loading.read_loaded(spark, quarantine)) == _rows(lines.rejected_lines(delivered))


def test_rerun_after_partial_output_overwrites_it(spark, data_dir, scratch):
    folder = os.path.join(data_dir, "sf0.001")
    delivered = tables.passenger_lines(spark, folder)
    root = os.path.join(scratch, "load")
    table, quarantine, manifest = (os.path.join(root, n) for n in ("table", "quarantine", "manifest"))
    # Output written but the manifest never updated: the next run must not duplicate it.
    accepted = lines.accepted_rows(delivered, schemas.PASSENGERS)
    loading._write_by_file(accepted, table)
    loading.load_files(delivered, schemas.PASSENGERS, table, quarantine, manifest)
    assert _rows(loading.read_loaded(spark, table)) == _rows(accepted)


def test_load_jobs(spark, data_dir, scratch):
    folder = os.path.join(data_dir, "sf0.001")
    out = jobs.load_flight_files(spark, folder, os.path.join(scratch, "legs"))
    assert out.columns == ["file", "line_no", *schemas.LEGS.fieldNames()]
    assert out.select("file", "line_no").distinct().count() == out.count()
    pax = jobs.load_passenger_files(spark, folder, os.path.join(scratch, "pax"))
    assert pax.columns == ["file", "line_no", *schemas.PASSENGERS.fieldNames()]


def test_load_with_every_line_rejected(spark, scratch):
    # Made-up delivered lines that all fail the passenger schema.
    delivered = spark.createDataFrame(
        [("f", 1, "passengerId,firstName,lastName"), ("f", 2, "x1,Ann,Lee"), ("f", 3, "7,only-two")],
        schemas.LINES,
    )
    root = os.path.join(scratch, "load")
    table, quarantine, manifest = (os.path.join(root, n) for n in ("table", "quarantine", "manifest"))
    loading.load_files(delivered, schemas.PASSENGERS, table, quarantine, manifest)
    out = loading.read_loaded(spark, table, schemas.PASSENGERS)
    assert out.count() == 0
    assert out.columns == ["file", "line_no", *schemas.PASSENGERS.fieldNames()]
    assert loading.read_loaded(spark, quarantine).count() == 2
