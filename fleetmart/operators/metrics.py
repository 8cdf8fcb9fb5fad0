"""Aggregate building blocks for KPI tables."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fleetmart.functions.text import col


def count_when(cond: Column) -> Column:
    """Rows where ``cond`` is true; NULL is not counted and no match gives 0."""
    return F.count_if(F.coalesce(cond, F.lit(False)))


def mean_days(start: str | Column, end: str | Column, places: int = 1) -> Column:
    """Mean signed day span over rows with both dates, rounded half away from zero; NULL if none."""
    return F.round(F.avg(F.datediff(col(end), col(start))), places)


def safe_ratio(num: Column, den: Column) -> Column:
    """num / den as a double, NULL when den is 0 or either side is NULL."""
    return F.try_divide(num.cast("double"), den.cast("double"))


def dense_position(df: DataFrame, metric: str, partition: list[str] | None = None,
                   name: str = "posicao") -> DataFrame:
    """1 + the number of rows (in the partition) with a strictly greater metric; NULL metrics last.

    Uses ``rank`` over the metric descending; rows with a NULL metric share
    1 + the number of non-NULL rows. Meant for report-sized tables.
    """
    spec = Window.partitionBy(*(partition or [])).orderBy(F.col(metric).desc_nulls_last())
    return df.withColumn(name, F.rank().over(spec).cast("int"))


def order_report(df: DataFrame, order: list, name: str = "posicao") -> DataFrame:
    """Sort a report and number its rows 1, 2, ... in that order (a report-sized table).

    ``order`` holds Columns with their direction (ascending puts NULL first,
    descending puts it last, unless stated otherwise).
    """
    return df.withColumn(name, F.row_number().over(Window.orderBy(*order)).cast("int")).orderBy(name)
