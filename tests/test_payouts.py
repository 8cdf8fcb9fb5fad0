"""Payouts against registered prices, worked out by hand on made-up rows."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pytest
from test_models_edge import T0, T1, brands, frame, installer, member, report

from fleetmart.plans import payouts, silver


@pytest.fixture
def tables(spark):
    """One heavy and several light vehicles, and an installer whose price rises twice."""
    contracts = [member(cpf=str(i), placa=f"P{i}", linha="CAMINHÃO" if i == 1 else "LEVES") for i in range(1, 7)]
    shops = [installer(valor_leves="90", valor_pesados="150", ingested_at=dt.datetime(2024, 1, 10, 9)),
             installer(valor_leves="100", valor_pesados=None, ingested_at=dt.datetime(2024, 2, 10, 9)),
             installer(instalador="OFICINA X ", valor_leves="110", valor_pesados="A COMBINAR", ingested_at=dt.datetime(2024, 2, 10, 23)),
             installer(cidade="Londrina", valor_leves="80", valor_pesados="0", ingested_at=T0)]
    return frame(spark, "associados", contracts), frame(spark, "instaladores", shops), brands(spark, [("GOL", "VW")])


def test_amounts_that_match_no_price(spark, tables):
    contracts, shops, dictionary = tables
    logged = [
        report(placa="P1", valor_instalacao="R$ 90,00"),  # a light price for a heavy vehicle
        report(placa="P2", valor_instalacao="95"),  # as near to 90 as to 100
        report(placa="P3", valor_instalacao="110"), report(placa="p-3", valor_instalacao="1", ingested_at=dt.datetime(2023, 1, 1)),
        report(placa="P4", valor_instalacao="a combinar"), report(placa="P5", valor_instalacao="5", status_instalacao="PENDENTE"),
        report(placa="P6", valor_instalacao="5", auto_eletrica_compativel="nobody"),
        report(placa="UNKNOWN1", valor_instalacao="500", auto_eletrica_compativel=" oficina x"),
        report(placa="SEM PLACA", valor_instalacao="5"), report(placa=None, valor_instalacao="5"),
    ]
    vehicles = silver.dim_veiculos_por_placa(contracts, dictionary)
    found = payouts.unexplained_payouts(frame(spark, "base_frota", logged), shops, vehicles)
    assert sorted(map(tuple, found.collect())) == [
        ("P1", "OFICINA X", Decimal(90), Decimal(150), Decimal(-60)), ("P2", "OFICINA X", Decimal(95), Decimal(90), Decimal(5)),
        ("UNKNOWN1", "OFICINA X", Decimal(500), Decimal(110), Decimal(390))]


def test_price_on_the_day_of_installation(spark, tables):
    contracts, shops, dictionary = tables
    days = {"P1": "1/3/2024", "P2": "9/1/2024", "P3": "9/2/2024", "P4": "10/2/2024", "P5": None}
    logged = frame(spark, "base_frota", [report(placa=p, dt_instalacao=day, ingested_at=T1) for p, day in days.items()])
    vehicles, dimension = silver.dim_veiculos_por_placa(contracts, dictionary), silver.dim_instaladores(shops)
    fact = silver.fct_instalacoes(contracts, logged, vehicles, dimension, clean_plates=True)
    plates = {row["id_veiculo"]: row["placa"] for row in vehicles.collect()}
    found = {(plates[row["id_veiculo"]], row["cidade_base"]): (row["preco_lista"], row["preco_vigente"], row["diferenca"])
             for row in payouts.payout_at_valid_price(fact, shops, dimension, vehicles).collect()}
    today = {row["cidade_base"]: row["preco_padrao"] for row in dimension.collect()}["Curitiba"]
    # The two prices of 10 February: the later load counts from that day on.
    valid = {"P2": 90, "P3": 90, "P4": 110}
    wanted = {(p, "Curitiba"): (today, Decimal(price), price - today) for p, price in valid.items()}
    wanted |= {(p, "Londrina"): (Decimal(80), Decimal(80), Decimal(0)) for p in valid}
    heavy = {row["cidade_base"]: row["preco_pesados"] for row in dimension.collect()}["Curitiba"]
    wanted |= {("P1", "Curitiba"): (heavy, Decimal(150), heavy if heavy is None else 150 - heavy),
               ("P1", "Londrina"): (Decimal(0), Decimal(0), Decimal(0))}
    assert found == wanted
