"""Column names that do not clash with those of a given table."""

from __future__ import annotations

from pyspark.sql import DataFrame


def unused_names(table: DataFrame, *wanted: str) -> list[str]:
    """The wanted names, each with as many underscores behind it as make it new to the table."""
    taken, found = {name.lower() for name in table.columns}, []
    for name in wanted:
        while name.lower() in taken:
            name += "_"
        taken.add(name.lower())
        found.append(name)
    return found
