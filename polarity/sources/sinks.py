"""Writers for splits, reports and quarantine tables."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def write_parquet(df: DataFrame, path: str, partition_by: Sequence[str] = ()) -> None:
    """Writes ``df`` as Parquet at ``path``, replacing earlier output."""
    writer = df.write.mode("overwrite")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)


def write_json_record(record: DataFrame, path: str | None) -> DataFrame:
    """Writes a one-row DataFrame as one JSON object at ``path`` and returns its text.

    An empty or missing path is refused before anything is written. The folder
    at ``path`` holds a single part file with one JSON line.
    """
    if not path:
        raise ValueError("a path for the JSON report is required")
    record.coalesce(1).write.mode("overwrite").json(path)
    spark = record.sparkSession
    return spark.read.text(path).withColumnRenamed("value", "report")


def exported_text(value: Column) -> Column:
    """A text as an ISO-8859-1 export line can hold it: no line breaks, '?' for other characters."""
    return F.translate(F.regexp_replace(value, r"[^\x{0}-\x{FF}]", "?"), "\n\r", "  ")


def write_posts_csv(posts: DataFrame, path: str) -> None:
    """Writes posts as ISO-8859-1 CSV files with a header line, one line per post, replacing earlier output.

    A double quote inside a quoted field is doubled; NULL and the empty text are both empty
    fields. ``read_posts_csv`` with ``escape='"'`` reads them.
    """
    texts = {name: exported_text(F.col(name)) for name, kind in posts.dtypes if kind == "string"}
    (
        posts.withColumns(texts)
        .write.mode("overwrite")
        .options(header=True, encoding="ISO-8859-1", escape='"', emptyValue="")
        .options(ignoreLeadingWhiteSpace=False, ignoreTrailingWhiteSpace=False)
        .csv(path)
    )
