"""Reports which values of posts survive being written to CSV exports and read back."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from polarity.columns import RAW_POST_COLUMNS
from polarity.sources.sinks import exported_text

TRAITS = {
    "any": lambda value: F.lit(True),
    "null": lambda value: value.isNull(),
    "empty": lambda value: value == "",
    "quote": lambda value: value.contains('"'),
    "comma": lambda value: value.contains(","),
    "accent": lambda value: value.rlike(r"[\x{80}-\x{FF}]"),
    "foreign": lambda value: value.rlike(r"[^\x{0}-\x{FF}]"),
    "line_break": lambda value: value.rlike(r"[\n\r]"),
}


def _as_read(name: str, kind: str) -> Column:
    """What a value should be once it was written and read: an empty text is read as NULL."""
    return F.nullif(exported_text(F.col(name)), F.lit("")) if kind == "string" else F.col(name)


def _bits(marks: list[Column]) -> Column:
    """One number with a bit for each of ``marks`` that is true."""
    return sum((F.when(mark, F.lit(1 << place)).otherwise(0) for place, mark in enumerate(marks)), F.lit(0)).cast("long")


def _digest(row: list[Column]) -> Column:
    return F.unhex(F.md5(F.to_json(F.struct(*row))))  # NULL fields are left out, empty ones are not


def surviving_values(posts: DataFrame, read_back: DataFrame) -> DataFrame:
    """Per column and trait of its values: how many there are, and how many were read back equal.

    A post counts as read back when there are as many rows of its exported form as posts that
    were written that way; otherwise none of its values survive. Rows are compared as groups
    of copies, since files keep no order. A group is known by a digest of its form, so no text
    is shuffled. Returns column_name, trait, value_count, survived.
    """
    kinds = dict(posts.dtypes)
    form = {name: _as_read(name, kinds[name]) for name in RAW_POST_COLUMNS}
    cells = [(name, trait) for name in RAW_POST_COLUMNS for trait in TRAITS]
    traits = _bits([TRAITS[trait](F.col(name).cast("string")) for name, trait in cells])
    equal = _bits([F.col(name).eqNullSafe(form[name]) for name in RAW_POST_COLUMNS])
    nothing = F.lit(0).cast("long")
    written = posts.select(_digest([value.alias(name) for name, value in form.items()]).alias("form"), traits.alias("traits"), equal.alias("equal"), F.lit(True).alias("sent"))
    found = read_back.select(_digest([F.col(name) for name in RAW_POST_COLUMNS]).alias("form"), nothing.alias("traits"), nothing.alias("equal"), F.lit(False).alias("sent"))
    rows = written.unionByName(found).groupBy("form", "traits", "equal", "sent").agg(F.count(F.lit(1)).alias("copies"))
    balance = F.sum(F.when(F.col("sent"), F.col("copies")).otherwise(-F.col("copies"))).over(Window.partitionBy("form"))
    alike = rows.withColumn("arrived", balance == 0).where("sent").groupBy("traits", "equal", "arrived").agg(F.sum("copies").alias("copies"))
    values = [
        F.struct(
            F.lit(name).alias("column_name"),
            F.lit(trait).alias("trait"),
            (F.getbit("traits", F.lit(place)) == 1).alias("holds"),
            (F.col("arrived") & (F.getbit("equal", F.lit(RAW_POST_COLUMNS.index(name))) == 1)).alias("survives"),
        )
        for place, (name, trait) in enumerate(cells)
    ]
    return (
        alike.select("copies", F.inline(F.array(*values)))
        .where("holds")
        .groupBy("column_name", "trait")
        .agg(F.sum("copies").alias("value_count"), F.sum(F.when(F.col("survives"), F.col("copies")).otherwise(0)).alias("survived"))
    )
