"""Parquet tables of a data folder, the core ones read with their fixed schema.

Only a scan is declared here; the reports select the columns they need, so
Catalyst prunes the rest and pushes their filters into the Parquet reader.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from contrail import schemas
from contrail.session import fit_shuffles


def read_table(spark: SparkSession, folder: str, name: str, schema: T.StructType | None = None) -> DataFrame:
    """The table ``name`` stored as ``<folder>/<name>.parquet``, with a fixed schema if one is given."""
    reader = spark.read if schema is None else spark.read.schema(schema)
    return reader.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def legs(spark: SparkSession, folder: str) -> DataFrame:
    """Flight legs: passengerId, flightId, from, to, date."""
    return fit_shuffles(read_table(spark, folder, "legs", schemas.LEGS))


def passengers(spark: SparkSession, folder: str) -> DataFrame:
    """Passenger detail rows: passengerId, firstName, lastName."""
    return fit_shuffles(read_table(spark, folder, "passengers", schemas.PASSENGERS))


def leg_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Raw lines of delivered flight CSV files: file, line_no, line."""
    return read_table(spark, folder, "leg_lines")


def passenger_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Raw lines of delivered passenger CSV files: file, line_no, line."""
    return read_table(spark, folder, "passenger_lines")

