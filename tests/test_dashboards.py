"""Dashboard tables worked out by hand, with empty divisors, missing values and ties."""

from __future__ import annotations

from decimal import Decimal

from test_models_edge import brands, frame, member

from fleetmart.plans import audits, silver

RANKING = ("nome_instalador string, cidade_base string, uf string, empresa_credenciada string, total_ordens_servico long, "
           "qtd_instalados long, qtd_pendentes long, valor_total_repassado decimal(38,9)")
PARTNERS = [("A", "X", "PR", None, 10, 6, 2, Decimal(900)), ("B", "X", "PR", None, 4, 3, 1, Decimal(300)),
            ("C", "X", "PR", None, 2, 2, 0, None), ("D", "Y", "PR", None, 5, 0, 0, Decimal(50)),
            ("E", "Y", "SC", None, 5, 3, 9, Decimal(0)), ("F", None, None, None, 1, 0, 0, None)]
STATUS = "uf_entrega string, qtd_em_transito long, qtd_estoque_parado long, qtd_instalados long, total_veiculos long"


def test_where_brands_come_from(spark):
    vehicles = [member(cpf="1", marca="fiat"), member(cpf="2", marca="Ford"), member(cpf="3", marca="OUTROS", modelo="GOL 1.6"),
                member(cpf="4", marca=None, modelo="unheard of"), member(cpf="5", marca="imp/outros", modelo=None, linha="CAMINHÃO"),
                member(cpf="6", marca="ford", linha=None), member(cpf="7", marca="ford", placa=None)]
    resolved = silver.dim_veiculos(frame(spark, "associados", vehicles), brands(spark, [("GOL", "VW")]), with_origin=True)
    found = {tuple(row[:2]): tuple(row[2:]) for row in audits.brand_resolution_coverage(resolved).collect()}
    assert found == {("LEVES", "DECLARADA"): (2, 2), ("LEVES", "DICIONARIO"): (1, 1), ("LEVES", "PADRAO"): (1, 1),
                     ("PESADOS", "PADRAO"): (1, 1), (None, "DECLARADA"): (1, 1)}
