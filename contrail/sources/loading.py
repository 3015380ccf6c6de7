"""Restart-safe loading of delivered files into a table and a quarantine.

A load takes the delivered lines of any number of files and

1. skips files already listed in the load manifest;
2. parses the rest (:mod:`contrail.sources.lines`) and writes accepted rows
   to the table and rejected lines to the quarantine, both partitioned by
   a key of the source file, with dynamic partition overwrite;
3. appends the loaded files to the manifest.

If a load stops anywhere, the next run reloads exactly the files missing
from the manifest and overwrites whatever partial output they left, so no
row is lost or repeated, and files already loaded are not read again.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from contrail.session import has_data_files
from contrail.sources import lines as line_parsing

FILE_KEY = "file_key"


def _file_key() -> F.Column:
    return F.xxhash64(F.col("file"))


def _loaded_files(spark: SparkSession, manifest: str) -> DataFrame:
    if has_data_files(spark, manifest):
        return spark.read.schema("file string").parquet(manifest)
    return spark.createDataFrame([], "file string")


def _write_by_file(df: DataFrame, path: str) -> None:
    (
        df.withColumn(FILE_KEY, _file_key())
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy(FILE_KEY)
        .parquet(path)
    )


def load_files(lines: DataFrame, schema: T.StructType, table: str, quarantine: str, manifest: str) -> None:
    """Load the files of ``lines`` (file, line_no, line) not yet in ``manifest``."""
    spark = lines.sparkSession
    pending = lines.join(_loaded_files(spark, manifest), "file", "left_anti")
    parsed = line_parsing.parse(pending, schema)
    fields = [F.col(f"`{n}`") for n in schema.fieldNames()]
    _write_by_file(parsed.where(~F.col("rejected")).select("file", "line_no", *fields), table)
    _write_by_file(parsed.where(F.col("rejected")).select("file", "line_no", "line"), quarantine)
    pending.select("file").distinct().write.mode("append").parquet(manifest)


def read_loaded(spark: SparkSession, table: str, schema: T.StructType | None = None) -> DataFrame:
    """The loaded table without its file-key partition column.

    ``schema`` gives the typed fields of an accepted-rows table, so that a
    table no row has reached yet reads as empty; without it the table must
    hold data.
    """
    if schema is not None and not has_data_files(spark, table):
        empty = T.StructType([T.StructField("file", T.StringType()), T.StructField("line_no", T.LongType())])
        return spark.createDataFrame([], T.StructType(empty.fields + schema.fields))
    return spark.read.parquet(table).drop(FILE_KEY)
