"""Typed rows from the raw lines of delivered CSV files.

A delivered file arrives as rows ``(file, line_no, line)``.  Parsing is a
per-row column expression (``from_csv``), so it runs JVM-side in parallel
over any number of files with no shuffle.  The rules follow Spark's CSV
reader with a header:

* the first line of every file (``line_no`` 1) is the header and is skipped,
  as are empty lines; a later copy of the header is an ordinary row;
* fields split on commas, a field in double quotes may hold commas and a
  doubled quote inside quotes is one quote;
* fields bind by position; a missing trailing field or a value that does not
  parse as its type is NULL, and extra fields are dropped.

A line is *rejected* (it does not fit the fixed schema) when it has the wrong
number of fields or a non-empty field that does not parse as its type.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from contrail import schemas

# Quoted text, in a line read backwards: an opening quote that is never closed then quotes nothing.
_QUOTED = '"[^"]*("|$)'

_PARSE_OPTIONS = {"escape": '"', "dateFormat": "yyyy-MM-dd", "mode": "PERMISSIVE"}


def is_data() -> Column:
    """Whether a line carries data: it is neither a file's first line nor empty."""
    return (F.col("line_no") != 1) & (F.col("line") != "")


def data_lines(lines: DataFrame) -> DataFrame:
    """The lines that carry data."""
    return lines.where(is_data())


def field_count(line: str | Column = "line") -> Column:
    """Number of comma-separated fields of a CSV line, quotes respected."""
    plain = F.regexp_replace(F.reverse(F.col(line) if isinstance(line, str) else line), _QUOTED, "")
    return 1 + F.length(plain) - F.length(F.replace(plain, F.lit(","), F.lit("")))


def typed_fields(schema: T.StructType) -> Column:
    """The fields of a line as a struct; a value that is not of its field's type is NULL."""
    return F.from_csv(F.col("line"), schemas.ddl(schema), _PARSE_OPTIONS)


def _raw(schema: T.StructType) -> Column:
    text = T.StructType([T.StructField(f.name, T.StringType()) for f in schema.fields])
    return F.from_csv(F.col("line"), schemas.ddl(text), {"escape": '"'})


def parse(lines: DataFrame, schema: T.StructType) -> DataFrame:
    """Every data line with its typed fields, its raw text fields and a ``rejected`` flag.

    Columns: file, line_no, line, rejected, then the fields of ``schema``.
    """
    names = schema.fieldNames()
    parsed = data_lines(lines).select(
        "file", "line_no", "line", typed_fields(schema).alias("_t"), _raw(schema).alias("_r")
    )
    bad_value = F.lit(False)
    for f in schema.fields:
        if isinstance(f.dataType, T.StringType):
            continue
        raw = F.col(f"_r.`{f.name}`")
        bad_value = bad_value | (
            raw.isNotNull() & (raw != "") & F.col(f"_t.`{f.name}`").isNull()
        )
    rejected = (field_count() != len(names)) | bad_value
    return parsed.select(
        "file",
        "line_no",
        "line",
        rejected.alias("rejected"),
        *[F.col(f"_t.`{n}`").alias(n) for n in names],
    )


def legs_from_lines(lines: DataFrame) -> DataFrame:
    """Typed leg rows of all data lines, bad values NULL (the CSV reader's rows)."""
    return parse(lines, schemas.LEGS).select(*[F.col(f"`{n}`") for n in schemas.LEGS.fieldNames()])


def passengers_from_lines(lines: DataFrame) -> DataFrame:
    """Typed passenger rows of all data lines, bad ids NULL."""
    return parse(lines, schemas.PASSENGERS).select(*schemas.PASSENGERS.fieldNames())


def rejected_lines(lines: DataFrame, schema: T.StructType = schemas.LEGS) -> DataFrame:
    """Data lines that do not fit ``schema``: file, line_no, line."""
    return parse(lines, schema).where("rejected").select("file", "line_no", "line")


def accepted_rows(lines: DataFrame, schema: T.StructType = schemas.LEGS) -> DataFrame:
    """Typed rows of the lines that fit ``schema``, with file and line_no."""
    return (
        parse(lines, schema)
        .where(~F.col("rejected"))
        .select("file", "line_no", *[F.col(f"`{n}`") for n in schema.fieldNames()])
    )
