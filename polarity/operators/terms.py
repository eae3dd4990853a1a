"""Tokens, terms and hashed term counts of cleaned posts.

Tokenising, stop-word removal and hashing use the same MLlib transformers as the
model, so term statistics and model features always agree.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.ml.feature import HashingTF, RegexTokenizer, StopWordsRemover
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from polarity.columns import NUM_BUCKETS
from polarity.operators.topk import top_k_per_group

# Tokens are maximal runs of ASCII letters, digits and '_', at least two characters long.
TOKEN_GAP_PATTERN = r"\W+"
MIN_TOKEN_LENGTH = 2


def tokenizer(input_col: str = "clean_text", output_col: str = "tokens") -> RegexTokenizer:
    return RegexTokenizer(
        inputCol=input_col,
        outputCol=output_col,
        pattern=TOKEN_GAP_PATTERN,
        gaps=True,
        minTokenLength=MIN_TOKEN_LENGTH,
        toLowercase=True,
    )


def stop_word_remover(stop_words: Sequence[str], input_col: str = "tokens", output_col: str = "terms") -> StopWordsRemover:
    return StopWordsRemover(
        inputCol=input_col,
        outputCol=output_col,
        stopWords=list(stop_words),
        caseSensitive=False,
        locale="en_US",
    )


def hashing_tf(input_col: str = "terms", output_col: str = "tf", num_buckets: int = NUM_BUCKETS) -> HashingTF:
    """Raw term counts in ``num_buckets`` MurmurHash3 buckets; colliding terms add up."""
    return HashingTF(inputCol=input_col, outputCol=output_col, numFeatures=num_buckets)


def tokenize(df: DataFrame, text_col: str = "clean_text", out_col: str = "tokens") -> DataFrame:
    """Adds the token list of ``text_col``; an empty text gives an empty list."""
    return tokenizer(text_col, out_col).transform(df)


def remove_stop_words(df: DataFrame, stop_words: Sequence[str], in_col: str = "tokens", out_col: str = "terms") -> DataFrame:
    """Adds ``out_col``: the tokens in order, repeats kept, stop words (any case) left out."""
    return stop_word_remover(stop_words, in_col, out_col).transform(df)


def with_terms(df: DataFrame, stop_words: Sequence[str], text_col: str = "clean_text") -> DataFrame:
    """Adds ``tokens`` and ``terms``."""
    return remove_stop_words(tokenize(df, text_col), stop_words)


def sparse_entries(vector: Column | str) -> Column:
    """The non-zero entries of a vector column as ``array<struct<index, value>>``.

    Reads the vector's stored form, so a sparse vector of 65,536 slots is never
    expanded to a dense array.
    """
    u = F.unwrap_udt(F.col(vector) if isinstance(vector, str) else vector)
    indices = F.when(u["type"] == 0, u["indices"]).otherwise(
        F.sequence(F.lit(0), F.size(u["values"]) - 1)
    )
    pairs = F.arrays_zip(indices.alias("index"), u["values"].alias("value"))
    return F.filter(pairs, lambda e: e["value"] != 0)


def hashed_term_counts(df: DataFrame, keep: Sequence[str] = ("id",), terms_col: str = "terms", num_buckets: int = NUM_BUCKETS) -> DataFrame:
    """One row per input row and non-empty bucket: ``keep`` columns, ``bucket`` and ``tf``."""
    hashed = hashing_tf(terms_col, "_tf", num_buckets).transform(df.select(*keep, terms_col))
    return hashed.select(*keep, F.explode(sparse_entries("_tf")).alias("_e")).select(
        *keep, F.col("_e.index").cast("int").alias("bucket"), F.col("_e.value").alias("tf")
    )


def term_buckets(terms: DataFrame, term_col: str = "term", num_buckets: int = NUM_BUCKETS) -> DataFrame:
    """Adds ``bucket``, the hash bucket the model's hashing puts ``term_col`` in."""
    one = terms.withColumn("_one", F.array(F.col(term_col)))
    hashed = hashing_tf("_one", "_v", num_buckets).transform(one)
    return hashed.withColumn("bucket", F.unwrap_udt("_v")["indices"][0].cast("int")).drop("_one", "_v")


def term_marks(terms_col: str = "terms") -> Column:
    """Per row, one mark per term occurrence and one per distinct term, as ``array<struct<term, occ, doc>>``.

    Summing ``occ`` and ``doc`` per term gives occurrences and documents; the
    marks cost time linear in the row's length, however long the text.
    """
    terms = F.col(terms_col)
    once = F.transform(terms, lambda t: F.struct(t.alias("term"), F.lit(1).alias("occ"), F.lit(0).alias("doc")))
    per_doc = F.transform(
        F.array_distinct(terms), lambda t: F.struct(t.alias("term"), F.lit(0).alias("occ"), F.lit(1).alias("doc"))
    )
    return F.concat(once, per_doc)


def term_statistics(df: DataFrame, group_cols: Sequence[str] = (), terms_col: str = "terms") -> DataFrame:
    """Per group and term: ``occurrences`` (all appearances) and ``docs`` (rows containing it).

    One pass: each row's term marks are exploded and summed per term, with
    partial sums per partition before the shuffle.
    """
    exploded = df.select(*group_cols, F.explode(term_marks(terms_col)).alias("_m"))
    return exploded.groupBy(*group_cols, F.col("_m.term").alias("term")).agg(
        F.sum("_m.occ").cast("long").alias("occurrences"),
        F.sum("_m.doc").cast("long").alias("docs"),
    )


def top_terms_per_class(with_label_terms: DataFrame, k: int = 20, label_col: str = "label") -> DataFrame:
    """The ``k`` most frequent terms of each label, ties by term: label, rank, term, occurrences, docs."""
    stats = term_statistics(with_label_terms, [label_col])
    ranked = top_k_per_group(
        stats,
        [label_col],
        [F.col("occurrences").desc(), F.col("term").asc()],
        k,
        salt_cols=["term"],
    )
    return ranked.select(label_col, "rank", "term", "occurrences", "docs")


def distinct_terms(df: DataFrame, terms_col: str = "terms") -> DataFrame:
    return df.select(F.explode(terms_col).alias("term")).distinct()


def hash_bucket_collisions(df: DataFrame, terms_col: str = "terms", num_buckets: int = NUM_BUCKETS) -> DataFrame:
    """Buckets that two or more distinct corpus terms share, with those terms sorted."""
    buckets = term_buckets(distinct_terms(df, terms_col), "term", num_buckets)
    return (
        buckets.groupBy("bucket")
        .agg(F.count(F.lit(1)).cast("int").alias("term_count"), F.array_sort(F.collect_list("term")).alias("terms"))
        .where(F.col("term_count") >= 2)
    )


# Negation words; those that are also stop words never reach the model.
NEGATIONS = ("no", "nor", "not")


def negation_loss_by_label(
    with_tokens: DataFrame, stop_words: Sequence[str], label_col: str = "label", negations: Sequence[str] = NEGATIONS
) -> DataFrame:
    """Per label: posts, posts whose tokens hold a negation the stop-word filter removes, and those tokens.

    Shows how much negation the model never sees: with the default stop words,
    'not good' reaches the model as 'good'.
    """
    stop = {w.lower() for w in stop_words}
    lost = [n for n in negations if n.lower() in stop]
    lost_arr = F.array(*[F.lit(n) for n in lost]).cast("array<string>")
    tokens = F.transform(F.col("tokens"), lambda t: F.lower(t))
    hits = F.size(F.filter(tokens, lambda t: F.array_contains(lost_arr, t)))
    return with_tokens.groupBy(label_col).agg(
        F.count(F.lit(1)).alias("posts"),
        F.count_if(hits > 0).alias("with_negation"),
        F.coalesce(F.sum(hits), F.lit(0)).cast("long").alias("negation_tokens"),
    )
