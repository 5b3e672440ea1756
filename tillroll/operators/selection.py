"""Telling the rows that need a costly step from those that can stay where they are."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Up to so many keys are sent to every task; more are joined by shuffling.
FEW_KEYS = 1 << 22


def split_by_keys(rows: DataFrame, keys: DataFrame, column: str, few: int = FEW_KEYS) -> tuple[DataFrame, DataFrame]:
    """The ``rows`` whose ``column`` is among the distinct ``keys``, and all others.

    The keys are computed at once and kept in the session's checkpoint folder. As long as
    they are few, no row is moved to find its key.
    """
    found = keys.select(column).checkpoint()
    found = F.broadcast(found) if found.count() <= few else found
    return rows.join(found, column, "left_semi"), rows.join(found, column, "left_anti")
