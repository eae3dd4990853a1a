"""Mixes the sources of a corpus to target weights by repeating or thinning documents."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from polarity.llm.sizes import broadcast_if_small

#: A word is a run of anything but ASCII white space.
WORD = r"[^\x20\x09-\x0D]+"


def text_size(text: Column) -> Column:
    """Words in a text, 0 for null."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD)).cast("long"), F.lit(0).cast("long"))


def source_targets(sizes: DataFrame, weights: Sequence[float], share: float, max_repeats: float) -> DataFrame:
    """(source, source_size, target) for sizes (source, source_size), one row per source.

    Sources in code-point order, null last, weigh ``weights``, repeating. Together they
    get ``share`` times the size of all, each at most ``max_repeats`` times its own size;
    what a source cannot take is shared among the others by weight until all fit.
    """
    by_name = Window.orderBy(F.col("source").asc_nulls_last())
    cycle = F.array(*[F.lit(float(w)) for w in weights])
    weighed = sizes.withColumn(
        "weight", F.element_at(cycle, (F.pmod(F.row_number().over(by_name) - 1, F.lit(len(weights))) + 1).cast("int"))
    ).withColumn("most", F.col("source_size") * float(max_repeats))
    # Sources fill up in order of most / weight. The level all others share is the first
    # one that the next source in this order can still take.
    filling = Window.orderBy(F.col("most") / F.col("weight"), F.col("source").asc_nulls_last())
    everything = Window.partitionBy()
    filled = F.sum("most").over(filling.rowsBetween(Window.unboundedPreceding, 0)) - F.col("most")
    heavier = F.sum("weight").over(filling.rowsBetween(0, Window.unboundedFollowing))
    level = (F.sum("source_size").over(everything) * float(share) - filled) / heavier
    ranked = weighed.select("source", "source_size", "weight", "most", level.alias("level"))
    fits = F.when(F.col("level") * F.col("weight") < F.col("most"), F.struct(F.col("most") / F.col("weight"), "level"))
    shared = ranked.withColumn("shared", F.min(fits).over(everything)["level"])
    return shared.select(
        "source",
        "source_size",
        F.least("most", F.coalesce(F.col("shared") * F.col("weight"), F.col("most"))).alias("target"),
    )


def _draw(key: Column, seed: Column) -> Column:
    """A number from 0 to 1, exclusive, from a row's key and a seed."""
    return F.shiftrightunsigned(F.xxhash64(key, seed), 11) * F.lit(2.0**-53)


def _copies(key: str) -> Column:
    """The whole part of the rate, and one more with the fraction as probability."""
    whole = F.floor("rate")
    return whole + (_draw(F.col(key), F.col("seed")) < F.col("rate") - whole).cast("long")


def _rates(sized: DataFrame, weights: Sequence[float], share: float, max_repeats: float, seeds: int) -> DataFrame:
    """(source, source_size, target, rate, seed) for rows (source, size, key).

    Of ``seeds`` seeds a source takes the one whose draws come nearest to its target,
    which matters where a few long documents make up a source.
    """
    sizes = sized.groupBy("source").agg(F.sum("size").alias("source_size"))
    rate = F.when(F.col("source_size") > 0, F.col("target") / F.col("source_size")).otherwise(F.lit(0.0))
    targets = source_targets(sizes, weights, share, max_repeats).withColumn("rate", rate).checkpoint()
    named = broadcast_if_small(targets.withColumnRenamed("source", "name"))
    drawn = sized.join(named, F.col("source").eqNullSafe(F.col("name"))).withColumn("fraction", F.col("rate") - F.floor("rate"))
    taken = [
        F.sum(F.when(_draw(F.col("key"), F.lit(seed)) < F.col("fraction"), F.col("size")).otherwise(0)).alias(f"seed_{seed}")
        for seed in range(seeds)
    ]
    wanted = F.col("fraction") * F.col("source_size")
    best = F.array_min(F.array(*[F.struct(F.abs(F.col(f"seed_{seed}") - wanted), F.lit(seed).alias("seed")) for seed in range(seeds)]))
    columns = ["source", "source_size", "target", "rate"]
    return (
        drawn.groupBy(*columns, "fraction")
        .agg(*taken)
        .select(*columns, best["seed"].alias("seed"))
        .withColumnRenamed("source", "name")
        .checkpoint()
    )


def _keyed(docs: DataFrame, doc_id: str, text: str, source: str, *more: Column) -> DataFrame:
    return docs.select(F.col(source).alias("source"), F.xxhash64(F.col(doc_id), F.col(text)).alias("key"), *more)


def mix_plan(
    docs: DataFrame,
    doc_id: str = "doc_id",
    text: str = "text",
    source: str = "source",
    weights: Sequence[float] = (5, 2, 1),
    share: float = 1.5,
    max_repeats: float = 2.0,
    seeds: int = 16,
) -> DataFrame:
    """How often each document enters the mix.

    Returns (doc_id, size, source_size, target, copies), one row per row of ``docs``.
    Sizes are words. A source's repetition rate is its target over its size; each document
    gets the whole part of the rate as copies, and one more with the remaining fraction as
    probability, drawn from a hash of id, text and the source's seed, so reruns agree.
    Null and empty texts have size 0, a null source is a source of its own, and a source
    of size 0 is left out of the mix. An empty table gives an empty result.
    """
    sized = _keyed(docs, doc_id, text, source, F.col(doc_id).alias("doc"), text_size(F.col(text)).alias("size")).checkpoint()
    rates = broadcast_if_small(_rates(sized, weights, share, max_repeats, seeds))
    return sized.join(rates, F.col("source").eqNullSafe(F.col("name"))).select(
        F.col("doc").alias(doc_id), "size", "source_size", "target", _copies("key").alias("copies")
    )


def mix_documents(
    docs: DataFrame,
    doc_id: str = "doc_id",
    text: str = "text",
    source: str = "source",
    weights: Sequence[float] = (5, 2, 1),
    share: float = 1.5,
    max_repeats: float = 2.0,
    seeds: int = 16,
) -> DataFrame:
    """The mixed corpus: the rows of ``docs``, each as often as :func:`mix_plan` says."""
    sized = _keyed(docs, doc_id, text, source, text_size(F.col(text)).alias("size")).checkpoint()
    rates = broadcast_if_small(_rates(sized, weights, share, max_repeats, seeds))
    whole = F.struct(*[F.col(f"`{name}`") for name in docs.columns]).alias("row")
    repeated = F.explode(F.array_repeat(F.lit(True), _copies("key").cast("int")))
    return (
        _keyed(docs, doc_id, text, source, whole)
        .join(rates, F.col("source").eqNullSafe(F.col("name")))
        .select("row", repeated)
        .select("row.*")
    )
