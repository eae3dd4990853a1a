"""Column expressions for sentiment labels."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def binarize_label(target: Column | str) -> Column:
    """0 stays 0; every other value, NULL included, becomes 1. Never NULL."""
    t = F.col(target) if isinstance(target, str) else target
    return F.when(t.eqNullSafe(0), F.lit(0)).otherwise(F.lit(1))
