"""Ready-to-run jobs over a folder of corpus tables: ``job(spark, data_dir) -> DataFrame``."""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from polarity.llm import bpe_trees, decontamination, hard_negatives, language_id, license_scan, ngram_join, secret_scan, source_mix, suffix_dedup, token_codes, vector_search
from polarity.llm.license_templates import NOTICES, PHRASES, TEXTS
from polarity.llm.sizes import broadcast_if_small
from polarity.sources.tables import table_path
from polarity.workspace import work_path


def _table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(data_dir, name))


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Documents that hold at least 0.8 of a benchmark item's five-word shingles, with the item."""
    return decontamination.find_benchmark_text(_table(spark, data_dir, "documents"), _table(spark, data_dir, "benchmark"))


def similar_document_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of documents whose four-word shingle sets are at least 0.85 similar."""
    return ngram_join.near_duplicate_components(_table(spark, data_dir, "documents"))


def license_wording(spark: SparkSession, data_dir: str) -> DataFrame:
    """Licence phrases, notices and texts in each document.

    ``n_base``, ``first_word``, ``last_word`` and ``base_labels`` are about the phrases that
    name a licence family; ``labels`` has notices and full texts as well. ``score`` rises
    with the wording that the longest accepted template insists on.
    """
    found = license_scan.find_licenses(_table(spark, data_dir, "documents"), {**PHRASES, **NOTICES, **TEXTS})
    phrases = F.filter("licenses", lambda m: m["label"].isin(*PHRASES))

    def labels(matches: Column) -> Column:
        return F.array_join(F.array_sort(F.array_distinct(F.transform(matches, lambda m: m["label"]))), ",")

    return found.select(
        "doc_id",
        "n_words",
        F.size(phrases).cast("long").alias("n_base"),
        F.array_min(F.transform(phrases, lambda m: m["start"])).alias("first_word"),
        F.array_max(F.transform(phrases, lambda m: m["start"])).alias("last_word"),
        labels(phrases).alias("base_labels"),
        labels(F.col("licenses")).alias("labels"),
        F.coalesce(F.array_max(F.transform("licenses", lambda m: m["mandatory"] / (m["mandatory"] + 1))), F.lit(0.0)).alias("score"),
    )


def source_mix_plan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Words the mix takes from each document when sources weigh 5, 2, 1 and share 1.5 times the corpus."""
    plan = source_mix.mix_plan(_table(spark, data_dir, "documents"))
    return plan.select("doc_id", "size", "source_size", "target", (F.col("size") * F.col("copies")).alias("taken"))


def document_secrets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Credentials in each document: counts of the known forms, their digest, and all spans found."""
    found = secret_scan.find_secrets(_table(spark, data_dir, "documents"))

    def listed(secrets: Column) -> Column:
        return F.array_join(F.transform(secrets, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")

    def of_kinds(*kinds: str) -> Column:
        return F.filter("secrets", lambda s: s["kind"].isin(*kinds))

    counts = [F.size(of_kinds(kind)).cast("long").alias(f"n_{kind}") for kind in secret_scan.KNOWN_KINDS]
    known = of_kinds(*secret_scan.KNOWN_KINDS)
    return found.select(
        "doc_id", *counts, F.sha2(listed(known), 256).alias("base_sha256"), listed(F.col("secrets")).alias("spans")
    )


def stored_token_documents(docs: DataFrame) -> DataFrame:
    """Stores the documents' token ids and reads back each one's place, length and checksum."""
    spark = docs.sparkSession
    path = work_path(spark, "token-codes", uuid.uuid4().hex)
    token_codes.write_token_codes(docs, path)
    read = token_codes.read_documents(spark, path).select(
        "doc_id", "part", "segment", "place", "n_tokens", F.crc32("ids").alias("ids_crc32")
    )
    starts = broadcast_if_small(token_codes.segment_starts(spark, path))
    return read.join(starts, ["part", "segment"]).select(
        "doc_id", (F.col("start") + F.col("place")).alias("start"), "n_tokens", "ids_crc32"
    )


def token_code_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents as stored token ids: ids before each document, its own, and their CRC-32."""
    return stored_token_documents(_table(spark, data_dir, "documents"))


def document_encodings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each document's token count, and digests of its token ids and of the text decoded from them."""
    decoded = bpe_trees.decode_ids(bpe_trees.encode_texts(_table(spark, data_dir, "documents")))
    return decoded.select(
        "doc_id",
        F.floor(F.octet_length("ids") / 4).alias("n_tokens"),
        F.sha2("ids", 256).alias("ids_sha256"),
        F.sha2("text", 256).alias("decoded_sha256"),
    )


def _held_out() -> Column:
    """Documents that language models never learn from: a quarter, by a checksum of the id."""
    return F.crc32(F.col("doc_id").cast("string")) % 4 == 2


def learned_languages(docs: DataFrame) -> language_id.LanguageModels:
    """Language models from the labelled documents that are not held out."""
    known = docs.where(~F.coalesce(_held_out(), F.lit(True)))
    return language_id.train_models(known.select(F.col("doc_id").alias("key"), "text", "lang"), required=False)


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """The language of each document, by models learned from three quarters of the labelled ones."""
    docs = _table(spark, data_dir, "documents")
    found = language_id.identify_languages(docs, learned_languages(docs))
    return found.select(
        "doc_id", _held_out().alias("held_out"), F.col("language").alias("lang_pred"), "score", "bits", "rejected"
    )


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """The five highest integer inner products of every fiftieth embedding with all others.

    Components count in steps of 1/256. Vectors that are null or hold a null, infinite or
    undefined component take no part.
    """
    table = _table(spark, data_dir, "embeddings")
    odd = F.exists("embedding", lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    steps = F.transform("embedding", lambda x: F.floor(x.cast("double") * 256))
    vectors = table.where(F.col("embedding").isNotNull() & ~odd).select(F.col("vec_id").alias("id"), steps.alias("vector"))
    return vector_search.top_products(vectors, vectors.where("id % 50 = 0"), k=5)


def hard_negative_pairs(embeddings: DataFrame) -> DataFrame:
    """Hard negatives of every fiftieth embedding (vec_id, label, embedding), three for each of five positives.

    Components count in steps of 1/256. Rows without a label, and vectors that are null or
    hold a null, infinite or undefined component, take no part.
    """
    odd = F.exists("embedding", lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    steps = F.transform("embedding", lambda x: F.floor(x.cast("double") * 256))
    vectors = embeddings.where(F.col("embedding").isNotNull() & F.col("label").isNotNull() & ~odd).select(
        F.col("vec_id").alias("id"), F.col("label").cast("long").alias("label"), steps.alias("vector")
    )
    return hard_negatives.hard_negatives(vectors, vectors.where("id % 50 = 0"))


def documents_without_repeats(spark: SparkSession, data_dir: str) -> DataFrame:
    """What is left of each document without passages of 50 bytes or more that an earlier one holds."""
    kept = suffix_dedup.remove_repeats(_table(spark, data_dir, "documents"))
    removed = F.aggregate("spans", F.lit(0).cast("long"), lambda total, s: total + s["end"] - s["begin"])
    return kept.select(
        "doc_id",
        "n_bytes",
        removed.alias("n_removed"),
        F.size("spans").cast("long").alias("n_spans"),
        F.sha2("kept", 256).alias("kept_sha256"),
    )
