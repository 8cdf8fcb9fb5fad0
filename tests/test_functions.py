"""Cleansing expressions on small hand-written values, including awkward ones."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from fleetmart.functions import (
    alphanumeric_key,
    composite_md5,
    digits_only,
    hex_md5,
    is_yes,
    label_if_yes,
    parse_date,
    parse_money,
    person_name,
    plate,
    recode,
    separators_to_spaces,
    strip,
    title,
    up,
)
from fleetmart.plans.silver import VEHICLE_CLASSES


def one(spark, expr, value, kind="string"):
    df = spark.createDataFrame([(value,)], f"x {kind}")
    return df.select(expr(F.col("x")).alias("y")).collect()[0]["y"]


@pytest.mark.parametrize("raw, expected", [
    ("  serra DO mel ", "Serra Do Mel"),
    ("ceará-mirim", "Ceará-Mirim"),
    ("\tsão josé ", "São José"),
    ("", ""),
    (None, None),
])
def test_title(spark, raw, expected):
    assert one(spark, title, raw) == expected


@pytest.mark.parametrize("raw, expected", [
    ("012.345.678-00", "01234567800"), ("n/a", ""), (None, None), (" 3.5E+14 ", "3514"),
])
def test_digits_only(spark, raw, expected):
    assert one(spark, digits_only, raw) == expected


def test_person_name_deletes_before_collapsing(spark):
    assert one(spark, person_name, " ana  d'ávila-luz 2") == "Ana Dávilaluz"
    assert one(spark, person_name, "joão\tsilva") == "Joãosilva"


@pytest.mark.parametrize("raw, expected", [(" qwe-1r23 ", "QWE1R23"), ("qwe 1r23", "QWE 1R23"), (None, None)])
def test_plate(spark, raw, expected):
    assert one(spark, plate, raw) == expected


def test_model_separators_keep_inner_spaces(spark):
    assert one(spark, separators_to_spaces, "xt-9. turbo") == "XT 9  TURBO"


def test_alphanumeric_key_drops_accents(spark):
    assert one(spark, alphanumeric_key, "vw gol-1.0 ção") == "VWGOL10O"


@pytest.mark.parametrize("raw, expected", [
    ("R$ 1.234,56", Decimal("1234.56")), ("12.50", Decimal("1250")), ("grátis", None), ("", None),
    (None, None), ("A COMBINAR", None), (" R$90,00 ", Decimal("90")), ("1.200", Decimal("1200")),
    ("R$ 95,50", Decimal("95.5")),
])
def test_money(spark, raw, expected):
    got = one(spark, parse_money, raw)
    assert (got is None and expected is None) or got == expected


def test_dates(spark):
    assert one(spark, parse_date, "7/3/2024") == dt.date(2024, 3, 7)
    assert one(spark, parse_date, " 07/03/2024 ") == dt.date(2024, 3, 7)
    assert one(spark, parse_date, None) is None
    lenient = one(spark, lambda c: parse_date(c, strict=False), "30/02/2024")
    assert lenient is None


def test_strict_date_fails_the_job(spark):
    with pytest.raises(Exception, match="unreadable"):
        one(spark, parse_date, "30/02/2024")


@pytest.mark.parametrize("raw, flag, label", [(" sim ", True, "AZIMUTE"), ("NÃO", False, None),
                                             (None, False, None), ("AZIMUTE", False, None)])
def test_flags(spark, raw, flag, label):
    assert one(spark, is_yes, raw) is flag
    assert one(spark, lambda c: label_if_yes(c, "AZIMUTE"), raw) == label


@pytest.mark.parametrize("raw, expected", [("caminhão", "PESADOS"), ("caminhao", "CAMINHAO"), (None, None),
                                           (" particular", "LEVES"), ("MOTOS", "MOTOS")])
def test_vehicle_class(spark, raw, expected):
    assert one(spark, lambda c: recode(up(c), VEHICLE_CLASSES), raw) == expected


def test_keys(spark):
    assert one(spark, hex_md5, "") == "d41d8cd98f00b204e9800998ecf8427e"
    df = spark.createDataFrame([("ABC1234", None)], "p string, c string")
    assert df.select(composite_md5("p", hex_md5("c")).alias("k")).collect()[0]["k"] is None


def test_strip_unicode_space(spark):
    assert one(spark, strip, " \t x y  ") == "x y"
    assert one(spark, up, " já possui\t") == "JÁ POSSUI"
