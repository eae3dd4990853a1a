"""Tables of fixed size that tell which hashes may be in a set, for use inside tasks."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def membership_table(hashes: DataFrame, bits: int) -> np.ndarray:
    """Marks the top ``bits`` bits of every value in the column ``hash``.

    The table takes 2**bits / 8 bytes however many hashes there are; more of them only
    make it let more others pass. It is put together in the cluster, so the driver gets
    at most 2**bits / 64 rows.
    """
    top = F.shiftrightunsigned("hash", 64 - bits)
    bit = F.call_function("shiftleft", F.lit(1).cast("long"), (top % 64).cast("int"))
    words = hashes.select(F.shiftright(top, 6).alias("word"), bit.alias("bit")).groupBy("word").agg(F.bit_or("bit").alias("bits")).toArrow()
    table = np.zeros(1 << (bits - 6), dtype=np.int64)
    table[words["word"].to_numpy()] = words["bits"].to_numpy()
    return table.view(np.uint8)


def marked(table: np.ndarray, hashes: np.ndarray) -> np.ndarray:
    """Which hashes may be in the set: all that are, and some others."""
    bits = len(table).bit_length() + 2
    top = hashes >> np.uint64(64 - bits)
    return (table[(top >> np.uint64(3)).view(np.int64)] >> (top & np.uint64(7)).astype(np.uint8)) & 1 == 1
