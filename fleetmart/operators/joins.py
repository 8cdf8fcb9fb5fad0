"""Join helpers: size-checked broadcast and left star joins."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Largest row count shipped to every executor by an explicit broadcast.
BROADCAST_ROW_LIMIT = 200_000


def broadcast_if_small(df: DataFrame, max_rows: int = BROADCAST_ROW_LIMIT) -> DataFrame:
    """Mark ``df`` for broadcast only when it provably has at most ``max_rows`` rows.

    The check reads at most ``max_rows + 1`` rows. Above the bound the frame is
    returned unchanged and Spark plans a shuffle join (or adaptive execution
    converts it at run time when the stored size turns out small).
    """
    if df.limit(max_rows + 1).count() <= max_rows:
        return F.broadcast(df)
    return df


def left_join(left: DataFrame, right: DataFrame, on: Column | str | Sequence[str]) -> DataFrame:
    """Left outer join that keeps every left row; duplicate right keys multiply rows."""
    return left.join(right, on, "left")
