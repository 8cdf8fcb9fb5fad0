"""Mistyped plates against a full comparison, and installers near waiting vehicles worked out by hand."""

from __future__ import annotations

import random
from decimal import Decimal

from test_models_edge import T1, frame, installer, member, report

from fleetmart.plans.matching import one_error_apart, repair_logistics_plates, suggest_installers


def one_error(a: str, b: str) -> bool:
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    short, long = sorted((a, b), key=len)
    return any(long[:i] + long[i + 1:] == short for i in range(len(long)))


def test_pairs_equal_a_full_comparison(spark):
    chance = random.Random(2)
    texts = ["".join(chance.choices("AB1 é", k=chance.randrange(1, 7))) for _ in range(500)] + ["A", "B", "𝄞A", "A𝄞"]
    left, right = sorted(set(texts[::2])), sorted(set(texts[1::2]))
    found = one_error_apart(spark.createDataFrame([(a,) for a in left], "a string"),
                            spark.createDataFrame([(b,) for b in right], "b string")).collect()
    wanted = {(a, b) for a in left for b in right if one_error(a, b)}
    assert len(found) == len(wanted) > 100 and set(map(tuple, found)) == wanted


def test_lost_plates(spark):
    contracts = frame(spark, "associados", [member(placa=p) for p in ("ABC-1234", "abc1235", "XYZ9K88", None, "")])
    reports = [report(placa=p) for p in ("ABC123", "abc-123 ", "ABC1234", "XYZ9K89", "XYZ9K8", "YXZ9K88", "ESTOQUE", "SEM PLACA", None)]
    found = repair_logistics_plates(contracts, frame(spark, "base_frota", reports)).collect()
    assert sorted(map(tuple, found)) == [("ABC123", 2, 2, None), ("XYZ9K8", 1, 1, "XYZ9K88"), ("XYZ9K89", 1, 1, "XYZ9K88")]


def test_cheapest_capable_installer_of_the_city(spark):
    waiting = [member(placa="A1", cidade=" CURITIBA", estado="pr"), member(placa="B1", cidade="curitiba", estado="PR", linha="CAMINHÃO"),
               member(placa="C1", cidade="Curitiba", estado="SC"), member(placa="D1", cidade=None, estado="PR", linha=None),
               member(placa="E1", cidade="Curitiba", estado="PR", situacao="INATIVO", ingested_at=T1), member(placa="E1"),
               member(placa="F1", cidade="Curitiba", estado="PR")]
    shops = [installer(instalador="b", valor_leves="70", atende_pesados="SIM", valor_pesados="300"),
             installer(instalador="a", valor_leves="70", atende_pesados="NÃO", valor_pesados="100"),
             installer(instalador="c", valor_leves="50", atende_leves=" não", atende_pesados="SIM", valor_pesados="0"),
             installer(instalador="d", valor_leves="grátis"), installer(instalador="e", valor_leves="10", uf=None)]
    found = suggest_installers(frame(spark, "associados", waiting), frame(spark, "base_frota", [report(placa="f-1")]),
                               frame(spark, "instaladores", shops)).collect()
    assert sorted(map(tuple, found)) == [
        ("A1", "LEVES", "Curitiba", "PR", 2, "A", Decimal(70)), ("B1", "PESADOS", "Curitiba", "PR", 1, "B", Decimal(300)),
        ("C1", "LEVES", "Curitiba", "SC", 0, None, None), ("D1", None, None, "PR", 0, None, None)]
