"""Streaming ingestion of CSV export lines into a raw posts table.

Landed Parquet files of export lines are picked up as they appear, each holding
whole export files. Every micro-batch is parsed like the batch reader and
written to its own folder of the output table, replacing that folder on replay,
so a restart after a failure never writes a line twice; the checkpoint makes
each landed file be taken once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from polarity.sources.exports import EXPORT_COLUMNS, parse_export_lines


def ingest_export_stream(
    spark: SparkSession,
    source: str,
    output_dir: str,
    checkpoint_dir: str,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Parses newly landed export lines into typed post rows appended under ``output_dir``.

    Takes all landed files as one micro-batch, so the lines of an export file that
    lie in several of them stay together; with ``max_files_per_trigger`` every
    landed file must hold whole export files. Runs
    until the files present at start are processed, then returns the table.
    """
    schema = spark.read.parquet(source).schema
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    lines = reader.parquet(source)

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        parse_export_lines(batch).write.mode("overwrite").parquet(f"{output_dir}/batch={batch_id}")

    query = (
        lines.writeStream.foreachBatch(write_batch)
        .option("checkpointLocation", checkpoint_dir)
        .queryName("ingest_export_stream")
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()
    return spark.read.parquet(output_dir).select(*EXPORT_COLUMNS)
