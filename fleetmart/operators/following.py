"""What comes next in the history of a key, however long that history is."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

_DAY = "floor(unix_seconds({}) / 86400)"
LONG_HISTORY = 100_000


def long_histories(df: DataFrame, key: str, rows: int = LONG_HISTORY) -> DataFrame:
    """The values of ``key`` with more than ``rows`` rows: so few that every task can know them."""
    return df.groupBy(key).count().where(F.col("count") > rows).select(key)


def _in_parts(df: DataFrame, time: str, long: DataFrame) -> DataFrame:
    """Adds ``_part``: the day for the keys in ``long``, the same for all rows of the others."""
    marked = df.join(F.broadcast(long.withColumn("_long", F.lit(True))), long.columns, "left")
    return marked.select(*df.columns, F.when(F.col("_long"), F.expr(_DAY.format(time))).otherwise(0).alias("_part"))


def _later(parts: DataFrame, keys: Sequence[str], time: str, long: DataFrame, **values: Column) -> DataFrame:
    within = Window.partitionBy(*keys, "_part").orderBy(F.desc(time)).rowsBetween(Window.unboundedPreceding, -1)
    days = Window.partitionBy(*keys).orderBy(F.desc("_part")).rowsBetween(Window.unboundedPreceding, -1)
    later = (parts.join(F.broadcast(long), long.columns, "left_semi")
             .groupBy(*keys, "_part").agg(*[F.min(value).alias(name) for name, value in values.items()])
             .select(*keys, "_part", *[F.min(name).over(days).alias(f"_later_{name}") for name in values]))
    found = parts.withColumns({name: F.min(value).over(within) for name, value in values.items()})
    return found.join(later, [*keys, "_part"], "left").select(
        *parts.columns, *[F.coalesce(name, f"_later_{name}").alias(name) for name in values])


def with_later(df: DataFrame, keys: Sequence[str], time: str, long: DataFrame, **values: Column) -> DataFrame:
    """Adds, under each name, the smallest of ``values`` among the later rows of the same key (NULL if there is none).

    ``df`` has one row per key and ``time``. ``long`` (from ``long_histories``) names values of one of the ``keys``.
    Their histories are worked off day by day, and a day learns from one summary row per later day, so a key with very
    many rows is spread over several tasks. All other histories are moved once and worked off whole.
    """
    return _later(_in_parts(df, time, long), keys, time, long, **values).drop("_part")


def with_later_values(df: DataFrame, keys: Sequence[str], time: str, value: str, long: DataFrame,
                      **values: Column) -> DataFrame:
    """As ``with_later``, and adds what ``later_other`` needs to find the next row with another ``value``.

    ``value`` is a struct (only) holding the value that a key has at a time: NULL inside the struct when it has several
    at once, and a NULL struct when the row says nothing about it.
    """
    known = F.when(F.col(value).isNotNull(), F.struct(F.col(time).alias("at"), F.col(f"{value}.only").alias("only")))
    following = _later(_in_parts(df, time, long), keys, time, long, _next=known, **values)
    differs = ~F.coalesce(F.col(f"{value}.only") == F.col("_next.only"), F.lit(False))
    return _later(following, keys, time, long,
                  _break=F.when(F.col(value).isNotNull() & differs, F.col("_next.at"))).drop("_part")


def later_other(value: Column) -> Column:
    """Time of the next row whose value is not (only) ``value``, in a row of ``with_later_values`` that holds it."""
    return F.when(F.coalesce(F.col("_next.only") == value, F.lit(False)), F.col("_break")).otherwise(F.col("_next.at"))
