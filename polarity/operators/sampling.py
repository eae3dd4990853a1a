"""Reproducible train/test splits and samples that do not depend on partitioning.

A row's fate is a hash of its content and the seed, so reruns and repartitioned
inputs agree. Identical rows are grouped first and their copies are divided by
count, so even a group of copies holding a third of the table splits in the
requested proportion instead of landing wholly on one side.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# Resolution of the hash-derived uniform number.
_UNIT = 1 << 30

# Copies of one row are regenerated in chunks of this size, so a huge group spreads over tasks.
EXPAND_CHUNK = 100_000

# Words of 64 bits in the table that marks repeated keys: 2 MB, whatever the number of rows.
_WORDS = 1 << 18


def hash_unit(cols: list[str], seed: int, salt: str) -> Column:
    """A number in [0, 1) determined by the values of ``cols``, the seed and a salt."""
    h = F.xxhash64(F.lit(seed), F.lit(salt), *[F.col(c) for c in cols])
    return F.pmod(h, F.lit(_UNIT)) / F.lit(float(_UNIT))


def expand_counts(df: DataFrame, count_col: str) -> DataFrame:
    """Repeats each row ``count_col`` times and drops that column.

    Rows with large counts are cut into chunks that are spread over tasks before
    they are expanded, so the output of one huge group is written by many tasks.
    """
    cols = [c for c in df.columns if c != count_col]
    n = F.col(count_col)
    small = df.where((n > 0) & (n <= EXPAND_CHUNK))
    small_out = small.select(*cols, F.explode(F.sequence(F.lit(1), n)).alias("_copy")).drop("_copy")
    large = df.where(n > EXPAND_CHUNK)
    chunks = large.select(
        *cols,
        n.alias("_n"),
        F.explode(F.sequence(F.lit(0), ((n - 1) / EXPAND_CHUNK).cast("long"))).alias("_chunk"),
    )
    chunk_size = F.least(F.lit(EXPAND_CHUNK), F.col("_n") - F.col("_chunk") * EXPAND_CHUNK)
    large_out = (
        chunks.withColumn("_size", chunk_size)
        .repartition("_chunk", *cols[:1])
        .select(*cols, F.explode(F.sequence(F.lit(1), F.col("_size"))).alias("_copy"))
        .drop("_copy")
    )
    return small_out.unionByName(large_out)


def _distinct_with_counts(df: DataFrame) -> DataFrame:
    return df.groupBy(*df.columns).agg(F.count(F.lit(1)).alias("_copies"))


def _may_repeat(df: DataFrame, key: str) -> Column:
    """False only for rows whose ``key`` no other row has.

    Only keys are shuffled. Those that repeat are marked in a table of bits by their hash, so
    a few other rows are taken for repeated ones.
    """
    place = F.xxhash64(F.col(key))
    word = F.pmod(place, F.lit(_WORDS))
    bit = F.shiftrightunsigned(place, 58).cast("int")
    one = F.lit(1).cast("long")
    repeated = df.groupBy(key).agg(F.count(F.lit(1)).alias("_n")).where(F.col("_n") > 1)
    marks = repeated.select(word.alias("_word"), F.call_function("shiftleft", one, bit).alias("_bits"))
    empty = df.sparkSession.range(_WORDS).select(F.col("id").alias("_word"), F.lit(0).cast("long").alias("_bits"))
    words = marks.unionByName(empty).groupBy("_word").agg(F.bit_or("_bits").alias("_bits"))
    table = words.agg(F.array_sort(F.collect_list(F.struct("_word", "_bits")))["_bits"].alias("_table")).scalar()
    return F.call_function("shiftright", F.get(table, word), bit).bitwiseAND(one) == 1


def _share(grouped: DataFrame, content: list[str], fraction: float) -> Column:
    """How many copies of each row are kept.

    Of n rows with equal ``content``, floor(n * fraction + u) are kept whatever their other
    columns say: rows that differ there share them by running counts.
    """
    others = [c for c in grouped.columns if c not in (*content, "_copies", "_u")]
    last = F.col("_copies")
    if others:
        last = F.sum("_copies").over(Window.partitionBy(*content).orderBy(*others).rowsBetween(Window.unboundedPreceding, 0))

    def kept(rows: Column) -> Column:
        return F.floor(rows * F.lit(float(fraction)) + F.col("_u"))

    return (kept(last) - kept(last - F.col("_copies"))).cast("long")


def _hashed(cols: list[str], blind_to: tuple[str, ...]) -> list[str]:
    kept = [c for c in cols if c not in blind_to]
    return kept or cols


def split_rows(
    df: DataFrame,
    fraction: float = 0.8,
    seed: int = 44,
    split_col: str = "split",
    labels: tuple[str, str] = ("train", "test"),
    blind_to: tuple[str, ...] = ("label",),
    key: str = "id",
) -> DataFrame:
    """Every input row once, with ``split`` set to 'train' (share ``fraction``) or 'test'.

    The assignment is unstratified: it hashes the row's columns except those in
    ``blind_to`` (the label), and is the same for the same input, fraction and
    seed however the input is partitioned. Copies of a row are found among rows with the
    same ``key``: where the table has that column, all others keep their place and are not
    shuffled.
    """
    cols = df.columns
    if key in cols and key not in blind_to:
        repeats = _may_repeat(df, key)
        alone = F.floor(F.lit(float(fraction)) + hash_unit(_hashed(cols, blind_to), seed, "split")) >= 1
        single = df.where(~repeats).withColumn(split_col, F.when(alone, labels[0]).otherwise(labels[1]))
        return single.unionByName(split_rows(df.where(repeats), fraction, seed, split_col, labels, blind_to, key=""))
    grouped = _distinct_with_counts(df).withColumn("_u", hash_unit(_hashed(cols, blind_to), seed, "split"))
    grouped = grouped.withColumn("_train", _share(grouped, _hashed(cols, blind_to), fraction))
    train = F.col("_train")
    sides = F.array(
        F.struct(F.lit(labels[0]).alias("side"), train.alias("n")),
        F.struct(F.lit(labels[1]).alias("side"), (F.col("_copies") - train).alias("n")),
    )
    both = grouped.select(*cols, F.explode(sides).alias("_s")).select(
        *cols, F.col("_s.side").alias(split_col), F.col("_s.n").alias("_n")
    )
    return expand_counts(both, "_n")


def fold_rows(df: DataFrame, folds: int, seed: int = 44, fold_col: str = "fold") -> DataFrame:
    """Every input row once, with a fold from 0 to ``folds`` - 1.

    A row's content and the seed decide, however the input is partitioned. The copies of a
    row are dealt to all folds in turn, so that a large group of them does not fill one.
    """
    cols = df.columns
    grouped = _distinct_with_counts(df).withColumn("_first", F.floor(hash_unit(cols, seed, "fold") * folds))
    each = grouped.withColumn(fold_col, F.explode(F.sequence(F.lit(0), F.lit(folds - 1))))
    turn = F.pmod(F.col(fold_col) - F.col("_first"), F.lit(folds))
    share = F.floor((F.col("_copies") + folds - 1 - turn) / folds).cast("long")
    return expand_counts(each.select(*cols, fold_col, share.alias("_n")), "_n")


def sample_rows(
    df: DataFrame, fraction: float = 0.01, seed: int = 44, blind_to: tuple[str, ...] = ("label",)
) -> DataFrame:
    """A reproducible sample of about ``fraction`` of the rows, without replacement.

    Each input row appears at most as often as in the input. The choice hashes
    the columns except those in ``blind_to`` (the label) with a salt of its own,
    so the sample is not a subset of either side of a split.
    """
    cols = df.columns
    grouped = _distinct_with_counts(df).withColumn("_u", hash_unit(_hashed(cols, blind_to), seed, "sample"))
    kept = grouped.select(*cols, _share(grouped, _hashed(cols, blind_to), fraction).alias("_n"))
    return expand_counts(kept, "_n")
