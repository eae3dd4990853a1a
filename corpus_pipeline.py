"""Prepares a raw corpus for training: five stages, each stored before the next one reads it.

Documents in no known language go, one of each group of near copies stays, documents that
hold benchmark items go, sources are mixed to their weights, and the rest becomes token ids.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from polarity.llm.decontamination import drop_benchmark_text
from polarity.llm.language_id import keep_identified, train_models
from polarity.llm.ngram_join import keep_one_per_component
from polarity.llm.queries import stored_token_documents
from polarity.llm.source_mix import mix_documents
from polarity.sources.tables import table_path
from polarity.workspace import work_path


#: Documents that Spark hands to a Python worker at once. They are long, and its usual
#: 10,000 would fill tens of megabytes in several places of each task.
BATCH_DOCUMENTS = 1000


def hand_over_few(spark: SparkSession) -> None:
    """Sets the size of the session's Arrow batches for documents."""
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", BATCH_DOCUMENTS)


def identify_language(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drops documents that language models learned from the labelled ones reject."""
    hand_over_few(spark)
    labelled = docs.select(F.col("doc_id").alias("key"), "text", "lang")
    return keep_identified(docs, train_models(labelled, required=not docs.isEmpty()))


def drop_near_copies(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keeps one document of each group whose five-word shingles are at least 0.8 similar."""
    hand_over_few(spark)
    return keep_one_per_component(docs, ngram=5, percent=80)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drops documents that hold the wording of a benchmark item."""
    hand_over_few(spark)
    return drop_benchmark_text(docs, spark.read.parquet(table_path(data_dir, "benchmark")))


def mix_sources(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Repeats and thins documents so that their sources reach their target weights."""
    return mix_documents(docs)


def write_tokens(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Stores the mix as token ids and lists each document's place, length and checksum."""
    hand_over_few(spark)
    return stored_token_documents(docs)


STAGES: list[tuple[str, Callable[[SparkSession, DataFrame, str], DataFrame]]] = [
    ("language_id", identify_language),
    ("near_copies", drop_near_copies),
    ("benchmark_leaks", drop_benchmark_leaks),
    ("source_mix", mix_sources),
    ("token_codes", write_tokens),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Applies the stages to the documents in ``data_dir``; returns what the last one stored."""
    docs = spark.read.parquet(table_path(data_dir, "documents"))
    place = work_path(spark, "corpus-pipeline", uuid.uuid4().hex)
    for name, stage in STAGES:
        stage(spark, docs, data_dir).write.parquet(f"{place}/{name}")
        docs = spark.read.parquet(f"{place}/{name}")
    return docs
