"""Column expressions for cleansing identifiers, text, money and dates."""

from fleetmart.functions.text import (
    alphanumeric_key,
    blank,
    chassis,
    digits_only,
    low,
    person_name,
    plate,
    separators_to_spaces,
    strip,
    title,
    up,
)
from fleetmart.functions.values import (
    MONEY,
    composite_md5,
    days_between,
    hex_md5,
    is_yes,
    label_if_yes,
    month_key,
    parse_date,
    parse_money,
    recode,
    utc_date,
    utc_month,
    utc_wall_clock,
)

__all__ = [
    "MONEY",
    "alphanumeric_key",
    "blank",
    "chassis",
    "composite_md5",
    "days_between",
    "digits_only",
    "hex_md5",
    "is_yes",
    "label_if_yes",
    "low",
    "month_key",
    "parse_date",
    "parse_money",
    "person_name",
    "plate",
    "recode",
    "separators_to_spaces",
    "strip",
    "title",
    "up",
    "utc_date",
    "utc_month",
    "utc_wall_clock",
]
