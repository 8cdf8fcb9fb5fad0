"""Money, date, flag and key expressions built from Spark's built-in functions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from fleetmart.functions.text import col, strip, up

MONEY = "decimal(38,9)"

# After removing 'R$' and thousands dots, a money text must be a plain decimal numeral.
_NUMERAL = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)$"

# Day and month of one or two digits, four-digit year.
DATE_PATTERN = "d/M/yyyy"


def parse_money(c: str | Column) -> Column:
    """Lenient Brazilian money text to decimal(38,9).

    Deletes 'R$' and every '.', turns ',' into '.', strips white space and
    reads a decimal numeral; anything else is NULL. Every dot counts as a
    thousands mark, so '90.00' reads as 9000.
    """
    text = strip(F.replace(F.replace(F.replace(col(c), F.lit("R$"), F.lit("")), F.lit("."), F.lit("")),
                           F.lit(","), F.lit(".")))
    return F.when(text.rlike(_NUMERAL), text.try_cast(MONEY))


def parse_date(c: str | Column, strict: bool = True, what: str = "date") -> Column:
    """Read day/month/year text as a date.

    Strict parsing fails the job on text that is present but unreadable, so a
    bad load is noticed instead of silently dropped; lenient parsing gives NULL.
    """
    text = strip(col(c))
    parsed = F.try_to_date(text, DATE_PATTERN)
    if not strict:
        return parsed
    return F.when(text.isNotNull() & parsed.isNull(),
                  F.raise_error(F.concat(F.lit(f"unreadable {what}: "), text))
                  ).otherwise(parsed)


def month_key(c: str | Column) -> Column:
    """Year and month of a date or timestamp as 'yyyy-MM'."""
    return F.date_format(col(c), "yyyy-MM")


def days_between(start: str | Column, end: str | Column) -> Column:
    """Signed whole days from start to end."""
    return F.datediff(col(end), col(start))


def is_yes(c: str | Column, yes: str = "SIM") -> Column:
    """True when the cleaned text equals ``yes``; everything else, NULL included, is false."""
    return F.coalesce(up(c) == F.lit(yes), F.lit(False))


def label_if_yes(c: str | Column, label: str, yes: str = "SIM") -> Column:
    """``label`` when the cleaned text equals ``yes``, otherwise NULL."""
    return F.when(up(c) == F.lit(yes), F.lit(label))


def recode(c: Column, mapping: dict[str, list[str]]) -> Column:
    """Map groups of values to a target value; values outside every group pass through."""
    out = None
    for target, sources in mapping.items():
        cond = c.isin(*sources)
        out = F.when(cond, F.lit(target)) if out is None else out.when(cond, F.lit(target))
    return c if out is None else out.otherwise(c)


def hex_md5(c: str | Column) -> Column:
    """Lower-case hex MD5 of the UTF-8 text; NULL stays NULL."""
    return F.md5(col(c))


def composite_md5(*cols: str | Column) -> Column:
    """MD5 of the concatenation of the parts, NULL when any part is NULL."""
    return F.md5(F.concat(*[col(x) for x in cols]))


def utc_wall_clock(ts: str | Column) -> Column:
    """A timestamp's UTC wall-clock time, whatever the session time zone."""
    return F.convert_timezone(None, F.lit("UTC"), col(ts))


def utc_month(ts: str | Column) -> Column:
    """'yyyy-MM' of a timestamp in UTC."""
    return F.date_format(utc_wall_clock(ts), "yyyy-MM")


def utc_date(ts: str | Column) -> Column:
    """The UTC calendar date of a timestamp."""
    return F.to_date(utc_wall_clock(ts))
