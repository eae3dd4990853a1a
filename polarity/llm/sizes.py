"""Broadcasts a table only after counting its rows."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Rows of a few short columns that executors can hold with ease.
MAX_BROADCAST_ROWS = 200_000


def broadcast_if_small(table: DataFrame, list_column: str | None = None, max_rows: int = MAX_BROADCAST_ROWS) -> DataFrame:
    """The table with a broadcast hint if it has few rows, as it is otherwise.

    The entries of ``list_column`` count as rows too. Pass a checkpointed or stored table:
    it is counted here and read again by the join.
    """
    entries = F.size(list_column) if list_column else F.lit(0)
    size = table.agg(F.coalesce(F.sum(entries + 1), F.lit(0))).first()[0]
    return F.broadcast(table) if size <= max_rows else table
