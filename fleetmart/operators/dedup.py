"""Keep one row per key.

Both forms pre-reduce on the map side before the shuffle, so a hot key (a
NULL plate, a stock plate, a fleet owner's company number) arrives at its
reducer as at most one candidate per input partition instead of all its rows:

* ``keep_latest`` / ``keep_first`` use a ranked window filtered to rank 1,
  which Spark turns into a partial ``WindowGroupLimit`` before the exchange.
* ``latest_with`` uses ``min_by`` in a grouped aggregate, partial on the map
  side, so other per-key aggregates (first sighting, counts) share one pass.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def _tie_columns(df: DataFrame, time: str | None, exclude: Sequence[str]) -> list[str]:
    return [c for c in df.columns if c != time and c not in exclude]


def keep_latest(df: DataFrame, keys: Sequence[str], time: str = "ingested_at",
                tie_break: Sequence[str] | None = None, derived: Sequence[str] = ()) -> DataFrame:
    """One row per key: the latest ``time`` wins; ties go to the smallest ``tie_break`` values.

    ``tie_break`` defaults to every other column in table order (ascending,
    NULL first) except ``derived`` helper columns, which makes the choice
    deterministic. NULL keys form one group.
    """
    ties = list(tie_break) if tie_break is not None else _tie_columns(df, time, list(keys) + list(derived))
    order = [F.col(time).desc_nulls_last()] + [F.col(c).asc_nulls_first() for c in ties]
    w = Window.partitionBy(*keys).orderBy(*order)
    return df.withColumn("_rank", F.row_number().over(w)).where(F.col("_rank") == 1).drop("_rank")


def keep_first(df: DataFrame, keys: Sequence[str], order: Sequence[str],
               tie_break: Sequence[str] | None = None, derived: Sequence[str] = ()) -> DataFrame:
    """One row per key: the smallest ``order`` values win (ascending, NULL first), then ``tie_break``."""
    ties = list(tie_break) if tie_break is not None else [
        c for c in df.columns if c not in order and c not in keys and c not in derived]
    spec = [F.col(c).asc_nulls_first() for c in list(order) + ties]
    w = Window.partitionBy(*keys).orderBy(*spec)
    return df.withColumn("_rank", F.row_number().over(w)).where(F.col("_rank") == 1).drop("_rank")


def latest_with(df: DataFrame, keys: Sequence[str], time: str = "ingested_at",
                tie_break: Sequence[str] | None = None, derived: Sequence[str] = (),
                **aggregates: Column) -> DataFrame:
    """The latest row per key, as ``keep_latest``, plus named aggregates over all of the key's rows.

    Example: ``latest_with(df, ["imei"], first_seen=F.min("ingested_at"))``.
    """
    ties = list(tie_break) if tie_break is not None else _tie_columns(df, time, list(keys) + list(derived))
    row_cols = [c for c in df.columns if c not in keys]
    ordering = F.struct((-F.unix_micros(F.col(time))).alias("t"), *[F.col(c) for c in ties])
    winner = F.min_by(F.struct(*[F.col(c) for c in row_cols]), ordering).alias("_winner")
    extras = [agg.alias(name) for name, agg in aggregates.items()]
    grouped = df.groupBy(*keys).agg(winner, *extras)
    return grouped.select(*keys, *[F.col("_winner")[c].alias(c) for c in row_cols], *aggregates.keys())
