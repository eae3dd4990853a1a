"""Parsing and validation of raw CSV export lines.

Each input row is one line of an export file: ``file_id``, ``line_no`` and the
line's bytes in ISO-8859-1. Files carry the six post fields comma-separated,
optionally wrapped in double quotes, with a doubled quote standing for one quote.
The first line of every file is skipped as the header, whether or not it is one.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from polarity.columns import RAW_POST_COLUMNS, RAW_POSTS_DDL

# CSV reading: double quotes wrap fields and escape themselves; bad fields become NULL.
EXPORT_CSV_OPTIONS = {"sep": ",", "quote": '"', "escape": '"', "mode": "PERMISSIVE"}

# The same six fields read as plain strings, to tell empty fields from unparseable ones.
RAW_FIELDS_DDL = ", ".join(f"{name} STRING" for name in RAW_POST_COLUMNS)

# A quoted field at the start of the line or after a comma, ending at a comma or the end.
# Possessive quantifiers: a quote that does not close a field fails at once, without backtracking.
QUOTED_FIELD_PATTERN = r'(^|,)"(?:[^"]++|"")*+"(?=,|$)'

EXPORT_COLUMNS = ["file_id", "line_no", *RAW_POST_COLUMNS]


def decode_line(raw: Column, encoding: str = "ISO-8859-1") -> Column:
    return F.decode(raw, encoding)


def field_count(line: Column) -> Column:
    """Number of comma-separated fields, commas inside quoted fields not counted."""
    unquoted = F.regexp_replace(line, QUOTED_FIELD_PATTERN, "$1")
    return F.size(F.split(unquoted, ","))


def data_lines(lines: DataFrame, file_col: str = "file_id", line_col: str = "line_no") -> DataFrame:
    """All lines but the first (smallest ``line_no``) of each file.

    The first lines are found with a partial aggregation and removed with an
    anti-join on the unique (file, line) key, so a very large file does not land
    in a single task.
    """
    first = lines.groupBy(file_col).agg(F.min(line_col).alias(line_col))
    return lines.join(first, [file_col, line_col], "left_anti")


def parse_export_lines(lines: DataFrame, raw_col: str = "raw", encoding: str = "ISO-8859-1") -> DataFrame:
    """Typed post rows from export lines, as a CSV reader with a header line reads them.

    Skips the first line of every file and empty lines. Every other line gives
    one row: an empty or missing field, or a target or id that is not a valid
    integer, gives NULL; fields after the sixth are dropped; values are not trimmed.
    """
    body = data_lines(lines).withColumn("_line", decode_line(F.col(raw_col), encoding))
    parsed = body.where(F.length("_line") > 0).withColumn(
        "_row", F.from_csv(F.col("_line"), RAW_POSTS_DDL, EXPORT_CSV_OPTIONS)
    )
    return parsed.select("file_id", "line_no", *[F.col("_row." + c).alias(c) for c in RAW_POST_COLUMNS])


def export_line_faults(lines: DataFrame, raw_col: str = "raw", encoding: str = "ISO-8859-1") -> DataFrame:
    """Malformed data lines with the first reason that applies.

    Reasons, in order: ``empty_line``, ``too_few_fields`` (under six),
    ``too_many_fields`` (over six), ``bad_target`` and ``bad_id`` (field not empty
    but not a valid integer). First lines of files are not checked; good lines
    are absent.
    """
    judged = _judged(data_lines(lines), raw_col, encoding)
    return judged.select("file_id", "line_no", "reason").where(F.col("reason").isNotNull())


def _judged(lines: DataFrame, raw_col: str, encoding: str) -> DataFrame:
    """The lines with ``_line``, their decoded text, and ``reason``, the first fault or NULL."""
    fields = lines.withColumn("_line", decode_line(F.col(raw_col), encoding)).withColumns(
        {
            "_fields": field_count(F.col("_line")),
            "_text": F.from_csv(F.col("_line"), RAW_FIELDS_DDL, EXPORT_CSV_OPTIONS),
            "_typed": F.from_csv(F.col("_line"), RAW_POSTS_DDL, EXPORT_CSV_OPTIONS),
        }
    )

    def bad_integer(name: str) -> Column:
        raw = F.col("_text." + name)
        return (F.coalesce(F.length(raw), F.lit(0)) > 0) & F.col("_typed." + name).isNull()

    reason = (
        F.when(F.length("_line") == 0, "empty_line")
        .when(F.col("_fields") < 6, "too_few_fields")
        .when(F.col("_fields") > 6, "too_many_fields")
        .when(bad_integer("target"), "bad_target")
        .when(bad_integer("id"), "bad_id")
    )
    return fields.withColumn("reason", reason).drop("_fields", "_text", "_typed")


# The header line of an export file, compared case-insensitively once quotes are dropped.
EXPORT_HEADER = "target,id,date,flag,user,text"


def export_file_summary(lines: DataFrame, raw_col: str = "raw", encoding: str = "ISO-8859-1") -> DataFrame:
    """Per export file: lines, whether its first line is the header, rows kept and faulty lines.

    One aggregation finds each file's first line number, a second one counts all lines, so
    a very large file is summarised without a window holding all its lines.
    """
    first = lines.groupBy("file_id").agg(F.min("line_no").alias("_first_no"))
    judged = _judged(lines, raw_col, encoding).join(first, "file_id")
    data = F.coalesce(F.col("line_no") != F.col("_first_no"), F.lit(True))
    header = F.lower(F.replace(F.min_by("_line", "line_no"), F.lit('"'), F.lit(""))) == F.lit(EXPORT_HEADER)
    return judged.groupBy("file_id").agg(
        F.count(F.lit(1)).alias("lines"),
        F.coalesce(header, F.lit(False)).alias("has_header"),
        F.count_if(data & (F.length("_line") > 0)).alias("kept_rows"),
        F.count_if(data & F.col("reason").isNotNull()).alias("faulty_lines"),
    )
