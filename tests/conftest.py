"""Shared Spark session and small-table helpers for the tests."""

from __future__ import annotations

import datetime as dt
import os
import tempfile

import pytest
from pyspark.sql import SparkSession

from contrail import schemas


@pytest.fixture(scope="session")
def spark():
    session = (
        SparkSession.builder.master("local[4]")
        .appName("contrail-tests")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.ui.enabled", "false")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.autoBroadcastJoinThreshold", "-1")
        .config("spark.sql.adaptive.autoBroadcastJoinThreshold", "10m")
        .config("spark.sql.execution.arrow.pyspark.enabled", "true")
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    # Tests run on one machine: use a private checkpoint folder where none is configured.
    if not session.conf.get("spark.checkpoint.dir", None):
        folder = tempfile.mkdtemp(prefix="contrail-ckpt-")
        session.conf.set("spark.checkpoint.dir", folder)
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data_dir():
    """Folder holding sf0.001, sf0.01 and sf0.1 (from TEST_DATA_DIR)."""
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture()
def scratch():
    return tempfile.mkdtemp(prefix="contrail-test-")


def _value(text: str, dtype):
    if text == "":
        return None
    name = dtype.simpleString()
    if name == "bigint":
        return int(text)
    if name == "date":
        return dt.date.fromisoformat(text)
    return text


def rows(spec: str, schema=schemas.LEGS) -> list[tuple]:
    """Rows from ``a,b,c | d,e,f``; an empty field is NULL."""
    if not spec.strip():
        return []
    out = []
    for part in spec.split("|"):
        fields = part.strip().split(",")
        out.append(tuple(_value(v.strip(), f.dataType) for v, f in zip(fields, schema.fields)))
    return out


def legs_df(spark, spec: str):
    return spark.createDataFrame(rows(spec), schemas.LEGS)


def passengers_df(spark, spec: str):
    return spark.createDataFrame(rows(spec, schemas.PASSENGERS), schemas.PASSENGERS)
