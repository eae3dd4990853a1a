"""Daily sentiment figures that are kept current as export files arrive.

The store holds one row per day and author, in one folder per update. An update writes whole
new rows for the days that its posts fall on, and the files it took, then publishes both with
a last, small write; the rows of a day are those of the last published update that has any.
An update that breaks off before that changes nothing, and its files are taken by the next.
One update may run at a time.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.utils import AnalysisException

from polarity.functions.dates import utc_day
from polarity.operators.prepare import with_date_features, with_label
from polarity.sources.exports import export_line_faults, parse_export_lines
from polarity.sources.sinks import write_parquet

PUBLISHED_DDL = "number int, version string"
COUNTS = ["posts", "positives", "export_posts"]


def _published(spark: SparkSession, store: str) -> list[Row]:
    try:
        return spark.read.schema(PUBLISHED_DDL).parquet(f"{store}/published").orderBy("number").collect()
    except AnalysisException:  # nothing was ever stored there
        return []


def _publish(rows: DataFrame, files: DataFrame, store: str, number: int) -> None:
    version = uuid.uuid4().hex
    write_parquet(rows.withColumn("number", F.lit(number)), f"{store}/versions/{version}/author_days")
    write_parquet(files, f"{store}/versions/{version}/files")
    record = rows.sparkSession.createDataFrame([(number, version)], PUBLISHED_DDL)
    record.coalesce(1).write.mode("append").parquet(f"{store}/published")


def _read(spark: SparkSession, store: str, part: str) -> DataFrame:
    return spark.read.parquet(*[f"{store}/versions/{row['version']}/{part}" for row in _published(spark, store)])


def _author_days(posts: DataFrame, exported: bool) -> DataFrame:
    """Posts and positive posts per day and author, from the columns of raw posts."""
    dated = with_label(with_date_features(posts)).withColumn("day", utc_day("posted_at"))
    counts = dated.groupBy("day", "author").agg(F.count("*").alias("posts"), F.sum("label").cast("long").alias("positives"))
    return counts.withColumn("export_posts", F.col("posts") if exported else F.lit(0).cast("long"))


def _current(author_days: DataFrame) -> DataFrame:
    """The rows of the last update of each day."""
    last = author_days.groupBy(F.col("day").alias("of_day")).agg(F.max("number").alias("last"))
    current = F.col("day").eqNullSafe(F.col("of_day")) & (F.col("number") == F.col("last"))
    return author_days.join(last, current, "left_semi").drop("number")


def start_daily_trend(posts: DataFrame, store: str) -> None:
    """Fills the store from raw posts, unless it has been filled before."""
    spark = posts.sparkSession
    if not _published(spark, store):
        _publish(_author_days(posts, exported=False), spark.createDataFrame([], "file_id bigint"), store, 1)


def take_exports(lines: DataFrame, store: str) -> int:
    """Adds the sound lines of the export files that the store has not taken yet; returns their number of files.

    Only days that these lines fall on are read in full and written again. A file is known by
    its ``file_id`` and has to be there as a whole.
    """
    spark = lines.sparkSession
    taken = _read(spark, store, "files")
    files = lines.select(F.col("file_id").cast("long")).distinct().join(taken, "file_id", "left_anti").checkpoint(eager=True)
    count = files.count()
    if count:
        arrived = lines.join(files, "file_id", "left_semi")
        sound = parse_export_lines(arrived).join(export_line_faults(arrived), ["file_id", "line_no"], "left_anti")
        added = _author_days(sound, exported=True).checkpoint(eager=True)
        days = added.select(F.col("day").alias("of_day")).distinct()
        stored = _read(spark, store, "author_days").join(days, F.col("day").eqNullSafe(F.col("of_day")), "left_semi")
        both = _current(stored).unionByName(added).groupBy("day", "author").agg(*[F.sum(name).alias(name) for name in COUNTS])
        _publish(both, files, store, _published(spark, store)[-1]["number"] + 1)
    return count


def daily_trend(spark: SparkSession, store: str) -> DataFrame:
    """Per day (NULL for dates that do not parse): posts, share positive, distinct authors, posts from exports."""
    return (
        _current(_read(spark, store, "author_days"))
        .groupBy("day")
        .agg(
            F.sum("posts").alias("posts"),
            (F.sum("positives") / F.sum("posts")).alias("positive_share"),
            F.count("author").alias("authors"),
            F.sum("export_posts").alias("export_posts"),
        )
    )
