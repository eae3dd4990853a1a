"""Daily figures kept current file by file equal a full computation."""

import os

from pyspark.sql import functions as F

from polarity import jobs
from polarity.functions.dates import utc_day
from polarity.operators.prepare import with_date_features, with_label
from polarity.plans.daily_trend import daily_trend, start_daily_trend, take_exports
from polarity.sources.exports import export_line_faults, parse_export_lines
from polarity.sources.tables import read_table


def full_computation(raw, lines):
    sound = parse_export_lines(lines).join(export_line_faults(lines), ["file_id", "line_no"], "left_anti")
    both = raw.withColumn("exported", F.lit(0)).unionByName(sound.drop("file_id", "line_no").withColumn("exported", F.lit(1)))
    rows = with_label(with_date_features(both)).withColumn("day", utc_day("posted_at")).select("day", "author", "label", "exported").collect()
    days = {}
    for row in rows:
        days.setdefault(row.day, []).append(row)
    return {
        (day, len(of), round(sum(r.label for r in of) / len(of), 9), len({r.author for r in of} - {None}), sum(r.exported for r in of))
        for day, of in days.items()
    }


def rows_of(trend):
    return {(r.day, r.posts, round(r.positive_share, 9), r.authors, r.export_posts) for r in trend.collect()}


def test_files_in_any_order_and_offered_again(spark, small, tmp_path):
    raw, lines = jobs.raw_posts(spark, small), read_table(spark, small, "export_lines")
    files = sorted(r.file_id for r in lines.select("file_id").distinct().collect())
    store = str(tmp_path / "trend")
    start_daily_trend(raw, store)
    assert rows_of(daily_trend(spark, store)) == full_computation(raw, lines.where("false"))
    assert take_exports(lines.where(F.col("file_id") == files[-1]), store) == 1
    # What an update leaves behind when it stops before it publishes its rows.
    os.makedirs(f"{store}/versions/broken/author_days")
    start_daily_trend(raw, store)
    assert take_exports(lines.repartition(3), store) == len(files) - 1
    expected = full_computation(raw, lines)
    assert rows_of(daily_trend(spark, store)) == expected
    assert take_exports(lines, store) == 0 and rows_of(daily_trend(spark, store)) == expected


def test_only_days_with_new_posts_are_written(spark, small, tmp_path):
    raw, lines = jobs.raw_posts(spark, small), read_table(spark, small, "export_lines")
    store = str(tmp_path / "trend")
    start_daily_trend(raw, store)
    file_id = lines.agg(F.min("file_id")).first()[0]
    first_line = lines.where(F.col("file_id") == file_id).agg(F.min("line_no")).first()[0]
    one = lines.where((F.col("file_id") == file_id) & (F.col("line_no") <= first_line + 3))
    take_exports(one, store)
    written = spark.read.parquet(f"{store}/versions/*/author_days")
    new_days = with_date_features(parse_export_lines(one)).select(utc_day("posted_at").alias("day")).distinct()
    days = {r.day for r in written.where("number = 2").select("day").distinct().collect()}
    assert days and days <= {r.day for r in new_days.collect()}


def test_the_job_repeats_its_result(spark, small):
    first = rows_of(jobs.update_daily_trend(spark, small))
    assert first == rows_of(jobs.update_daily_trend(spark, small)) == full_computation(jobs.raw_posts(spark, small), read_table(spark, small, "export_lines"))
