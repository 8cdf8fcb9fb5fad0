"""Silver and gold models on small hand-built tables covering the tricky rules."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pytest

from fleetmart.plans import gold, silver
from fleetmart.sources.bronze import schema

T0 = dt.datetime(2024, 1, 1, 12, 0, 0)
T1 = dt.datetime(2024, 1, 5, 12, 0, 0)


def frame(spark, name, rows):
    cols = [f.name for f in schema(name).fields]
    full = [tuple(r.get(c) for c in cols) for r in rows]
    return spark.createDataFrame(full, schema(name))


def member(**kw):
    base = {"cpf": "111.222.333-44", "associado": "ana", "placa": "ABC-1234", "modelo": "gol", "linha": "LEVES",
            "dt_contrato": "1/2/2024", "situacao": "ATIVO", "ingested_at": T0, "valor_fipe": "R$ 10.000,00"}
    base.update(kw)
    return base


def report(**kw):
    base = {"imei_aparelho": "356938035643809", "placa": "ABC-1234", "auto_eletrica_compativel": "OFICINA X",
            "status_envio": "ENTREGUE", "status_instalacao": "INSTALADO", "dt_envio": "1/2/2024",
            "dt_entrega": "3/2/2024", "dt_instalacao": "5/2/2024", "ingested_at": T0}
    base.update(kw)
    return base


def installer(**kw):
    base = {"instalador": "Oficina X", "cidade": "curitiba", "uf": "pr", "valor_leves": "R$ 90,00",
            "valor_pesados": "R$ 150,00", "parceiro_azimute": "SIM", "ingested_at": T0}
    base.update(kw)
    return base


def brands(spark, pairs):
    return spark.createDataFrame(pairs, "palavra_chave string, marca_normalizada string")


def test_member_two_spellings_keep_the_later(spark):
    rows = [member(cpf="111.222.333-44", associado="old", ingested_at=T0),
            member(cpf="11122233344", associado="new", ingested_at=T1)]
    out = silver.dim_associados(frame(spark, "associados", rows)).collect()
    assert len(out) == 1 and out[0]["nome_associado"] == "New" and out[0]["cpf"] == "11122233344"


def test_null_taxpayer_is_one_member(spark):
    rows = [member(cpf=None, associado="a", placa="A1"), member(cpf=None, associado="b", placa="B1")]
    out = silver.dim_associados(frame(spark, "associados", rows)).collect()
    assert len(out) == 1 and out[0]["nome_associado"] == "A"  # tie broken by raw columns ascending


def test_brand_resolution(spark):
    dictionary = brands(spark, [("OLD", "A"), ("COLD", "B-C"), ("cold", None), ("-", "Z")])
    rows = [member(cpf="1", placa="P1", marca="outros", modelo="cold gear"),
            member(cpf="2", placa="P2", marca=None, modelo="..."),
            member(cpf="3", placa="P3", marca="", modelo="cold"),
            member(cpf="4", placa="P4", marca="IMP/OUTROS", modelo=None)]
    assoc = frame(spark, "associados", rows)
    for how in ("broadcast", "substring"):
        out = {r["placa"]: r["marca"] for r in silver.dim_veiculos(assoc, dictionary, match=how).collect()}
        # longest keyword wins; a brand beats a NULL brand of the same length; '-' cleans to '' and matches all
        assert out == {"P1": "B C", "P2": "Z", "P3": "", "P4": "OUTROS"}, how


def test_vehicle_dimension_keeps_one_vehicle_per_owner(spark):
    rows = [member(placa="AAA1111", linha="CAMINHÃO", ingested_at=T0),
            member(placa="BBB2222", linha="CAMINHÃO", ingested_at=T1)]
    dv = silver.dim_veiculos(frame(spark, "associados", rows), brands(spark, []))
    assert [r["placa"] for r in dv.collect()] == ["BBB2222"]
    per_plate = silver.dim_veiculos_por_placa(frame(spark, "associados", rows), brands(spark, []))
    assert sorted(r["placa"] for r in per_plate.collect()) == ["AAA1111", "BBB2222"]


def test_device_dimension(spark):
    rows = [report(imei_aparelho="356 938", empresa_rastreamento="a", ingested_at=T0),
            report(imei_aparelho="356938", empresa_rastreamento=" b ", ingested_at=T1),
            report(imei_aparelho="", ingested_at=T1), report(imei_aparelho=None, ingested_at=T1),
            report(imei_aparelho="N/A", empresa_rastreamento="c", ingested_at=T1)]
    out = {r["imei"]: r for r in silver.dim_dispositivos(frame(spark, "base_frota", rows)).collect()}
    assert set(out) == {"356938", ""}
    assert out["356938"]["empresa"] == "B" and out["356938"]["data_primeira_aparicao"] == T0
    assert out[""]["id_dispositivo"] == "d41d8cd98f00b204e9800998ecf8427e"


def _fact(spark, members, reports, installers, clean=False):
    assoc = frame(spark, "associados", members)
    fleet = frame(spark, "base_frota", reports)
    dv = (silver.dim_veiculos_por_placa if clean else silver.dim_veiculos)(assoc, brands(spark, []))
    di = silver.dim_instaladores(frame(spark, "instaladores", installers))
    return silver.fct_instalacoes(assoc, fleet, dv, di, clean_plates=clean)


def test_two_spellings_on_both_sides_give_four_rows(spark):
    members = [member(placa="ABC-1234", ingested_at=T0), member(placa="abc1234", ingested_at=T1)]
    reports = [report(placa="ABC-1234"), report(placa="ABC1234 ")]
    out = _fact(spark, members, reports, [installer()]).collect()
    assert len(out) == 4 and len({r["id_instalacao"] for r in out}) == 1
    clean = _fact(spark, members, reports, [installer()], clean=True).collect()
    assert len(clean) == 1


def test_imputations_read_unimputed_dates(spark):
    members = [member(dt_contrato="10/1/2024")]
    reports = [report(status_envio="N/A", status_instalacao="já possui outro", dt_envio=None, dt_entrega=None,
                      dt_instalacao=None)]
    row = _fact(spark, members, reports, [installer()]).collect()[0]
    assert row["data_instalacao"] == dt.date(2024, 1, 10)
    assert row["data_envio"] is None and row["data_entrega"] is None


def test_price_by_class_and_installer_fanout(spark):
    members = [member(linha="CARRETAS")]
    installers = [installer(cidade="curitiba"), installer(cidade="londrina", parceiro_azimute="NÃO")]
    out = _fact(spark, members, [report()], installers).collect()
    assert len(out) == 2 and {r["valor_instalacao"] for r in out} == {Decimal("90")}
    assert {r["cidade_entrega"] for r in out} == {"Curitiba", "Londrina"}


def test_ranking_filters_and_fanout(spark):
    members = [member(cpf=str(i), placa=f"P{i}") for i in range(4)]
    reports = [report(placa="P0", status_instalacao="INSTALADO"),
               report(placa="P1", status_instalacao="JÁ POSSUI"),
               report(placa="P2", status_instalacao="JÁ POSSUI OUTRO"),
               report(placa="P3", status_instalacao=None)]
    installers = [installer(cidade="curitiba"), installer(cidade="londrina")]
    fact = _fact(spark, members, reports, installers)
    di = silver.dim_instaladores(frame(spark, "instaladores", installers))
    rows = gold.agg_ranking_parceiros(fact, di).collect()
    assert len(rows) == 2
    for r in rows:
        # P0 and P2 kept; each appears once per city in the fact and meets both cities in the ranking join
        assert r["total_ordens_servico"] == 2 and r["qtd_instalados"] == 2


def test_live_status_rules(spark):
    members = [member(cpf="1", placa="P1", situacao="ATIVO IRREGULAR")]
    fact = _fact(spark, members, [report(placa="P1")], [installer()])
    assoc = frame(spark, "associados", members)
    portfolio = gold.agg_perfil_carteira(fact, silver.dim_veiculos(assoc, brands(spark, [])),
                                         silver.dim_associados(assoc)).collect()
    assert portfolio[0]["contratos_ativos"] == 1
    assert gold.agg_status_operacao(fact).count() == 0


@pytest.mark.parametrize("spans, expected", [([2, 2, 2, 3, None], 2.3), ([None], None)])
def test_mean_days_rounding(spark, spans, expected):
    from pyspark.sql import functions as F

    from fleetmart.operators.metrics import mean_days

    base = dt.date(2024, 1, 1)
    rows = [(base, None if s is None else base + dt.timedelta(days=s)) for s in spans]
    df = spark.createDataFrame(rows, "a date, b date")
    got = df.agg(mean_days(F.col("a"), F.col("b")).alias("m")).collect()[0]["m"]
    assert got == expected


def test_name_and_city_key(spark, sf_tiny):
    from pyspark.sql import functions as F

    from fleetmart.sources.bronze import Bronze

    installers = Bronze(spark, sf_tiny).instaladores()
    by_name = silver.dim_instaladores(installers).drop("id_instalador", "processed_at")
    by_pair = silver.dim_instaladores_nome_cidade(installers)
    assert by_pair.drop("id_instalador", "processed_at").exceptAll(by_name).count() == 0
    assert by_name.exceptAll(by_pair.drop("id_instalador", "processed_at")).count() == 0
    assert by_pair.where(F.col("id_instalador").isNull()).count() == 0
    pairs = by_pair.select("id_instalador", "nome_instalador", "cidade_base").distinct()
    assert pairs.count() == pairs.select("id_instalador").distinct().count() == by_pair.count()
