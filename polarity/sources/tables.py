"""Readers for post tables stored as Parquet or as ISO-8859-1 CSV exports."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from polarity.columns import RAW_POSTS_DDL


def table_path(data_dir: str, name: str) -> str:
    """Path of table ``name`` stored as ``<data_dir>/<name>.parquet``."""
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(data_dir, name))


def read_raw_posts(spark: SparkSession, path: str) -> DataFrame:
    """Raw labelled posts from Parquet, cast to the six-column post schema."""
    df = spark.read.parquet(path)
    fields = [f.strip().split(" ") for f in RAW_POSTS_DDL.split(",")]
    return df.select(*[F.col(name).cast(kind) for name, kind in fields])


def read_posts_csv(
    spark: SparkSession,
    path: str,
    header: bool = True,
    encoding: str = "ISO-8859-1",
    **options: str,
) -> DataFrame:
    """Raw posts from CSV with the fixed six-column schema.

    With ``header=True`` the first line of every file is skipped, header or not.
    A field that does not fit its type becomes NULL and the row is kept; missing
    trailing fields are NULL and extra fields are dropped. Pass ``escape='"'`` to
    read doubled quotes inside quoted fields as one quote.
    """
    reader = (
        spark.read.schema(RAW_POSTS_DDL)
        .option("header", str(header).lower())
        .option("encoding", encoding)
        .option("mode", "PERMISSIVE")
    )
    for key, value in options.items():
        reader = reader.option(key, value)
    return reader.csv(path)


def stop_word_list(stop_words: DataFrame, column: str = "word", max_words: int = 100_000) -> list[str]:
    """The stop-word table as a Python list for the stop-word filter.

    The list is a model parameter and is stored with the model, so its size is
    checked: more than ``max_words`` distinct words is refused.
    """
    rows = (
        stop_words.where(F.col(column).isNotNull())
        .select(F.col(column).cast("string").alias("w"))
        .distinct()
        .limit(max_words + 1)
        .collect()
    )
    if len(rows) > max_words:
        raise ValueError(f"stop-word table holds more than {max_words} words")
    return sorted(r.w for r in rows)
