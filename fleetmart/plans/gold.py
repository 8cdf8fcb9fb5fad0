"""Gold models: KPI tables over the silver star schema.

"Live" contracts are those with status 'ATIVO' or 'ATIVO IRREGULAR'. Every
comparison is exact on the fact's cleaned values; conditional counts are 0,
never NULL, when nothing matches.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetmart.functions import month_key
from fleetmart.operators.joins import broadcast_if_small
from fleetmart.operators.metrics import count_when, mean_days

LIVE = ["ATIVO", "ATIVO IRREGULAR"]
CANCELLED = "INATIVO"
UNLINKED_PARTNER = "PARCEIRO NÃO VINCULADO"
ALREADY_HAS = "JÁ POSSUI"


def agg_perfil_carteira(fact: DataFrame, dim_veiculos: DataFrame, dim_associados: DataFrame) -> DataFrame:
    """Portfolio by contract month, member state and vehicle class.

    Book value sums every row, cancelled contracts included. The vehicle and
    member dimensions grow with the fact, so they are left to Spark's join
    planning (shuffle, or broadcast when adaptive execution sees they are small).
    """
    vehicles = dim_veiculos.select(F.col("id_veiculo").alias("_v"), "linha_veiculo", "valor_fipe")
    members = dim_associados.select(F.col("id_associado").alias("_a"), F.col("UF").alias("uf"))
    rows = (fact.select("id_instalacao", "id_veiculo", "id_associado", "data_contrato", "status_contrato")
            .join(vehicles, F.col("id_veiculo") == F.col("_v"), "left")
            .join(members, F.col("id_associado") == F.col("_a"), "left"))
    status = F.col("status_contrato")
    return (rows.groupBy(month_key("data_contrato").alias("mes_referencia"), "uf", "linha_veiculo")
            .agg(F.count_distinct("id_instalacao").alias("total_contratos"),
                 count_when(status.isin(*LIVE)).alias("contratos_ativos"),
                 count_when(status == F.lit(CANCELLED)).alias("contratos_cancelados"),
                 F.sum("valor_fipe").alias("valor_total_fipe_protegido"))
            .orderBy(F.col("mes_referencia").desc(), F.col("uf").asc(), F.col("contratos_ativos").desc(),
                     F.col("linha_veiculo").asc()))


def agg_status_operacao(fact: DataFrame) -> DataFrame:
    """Logistics status of contracts exactly 'ATIVO' per delivery state, most installs first."""
    envio, inst = F.col("status_envio"), F.col("status_instalacao")
    return (fact.where((F.col("status_contrato") == F.lit("ATIVO")) & F.col("uf_entrega").isNotNull())
            .groupBy("uf_entrega")
            .agg(count_when((envio == "ENVIADO") & (inst == "PENDENTE")).alias("qtd_em_transito"),
                 count_when((envio == "ENTREGUE") & (inst == "PENDENTE")).alias("qtd_estoque_parado"),
                 count_when(inst == "INSTALADO").alias("qtd_instalados"),
                 count_when((inst == "INSTALADO") & (F.col("termo_assinado") == "NÃO")).alias("qtd_risco_termo"),
                 F.count(F.lit(1)).alias("total_veiculos"))
            .orderBy(F.col("qtd_instalados").desc(), F.col("uf_entrega").asc()))


RANKING_KEYS = ["nome_instalador", "cidade_base", "uf", "empresa_credenciada"]


def agg_ranking_parceiros(fact: DataFrame, dim_instaladores: DataFrame) -> DataFrame:
    """Partner scorecard: orders, installs, backlog, removals, payout and lead times per installer.

    The filter runs before the join (and is pushed into the fact scan); the
    installer register is small and broadcast after a size check. '!=' also
    drops NULL statuses, and only the exact 'JÁ POSSUI' is excluded.
    """
    envio, inst, contrato = F.col("status_envio"), F.col("status_instalacao"), F.col("status_contrato")
    kept = fact.where(F.col("id_instalador").isNotNull() & (envio != "PENDENTE") & (inst != ALREADY_HAS))
    partners = broadcast_if_small(dim_instaladores.select(
        F.col("id_instalador").alias("_i"), "nome_instalador", "cidade_base", "uf", "empresa_credenciada"))
    rows = kept.join(partners, F.col("id_instalador") == F.col("_i"), "left")
    return (rows.groupBy(F.coalesce(F.col("nome_instalador"), F.lit(UNLINKED_PARTNER)).alias("nome_instalador"),
                         "cidade_base", "uf", "empresa_credenciada")
            .agg(F.count_distinct("id_instalacao").alias("total_ordens_servico"),
                 count_when(inst == "INSTALADO").alias("qtd_instalados"),
                 count_when((inst == "PENDENTE") & (envio == "ENTREGUE") & contrato.isin(*LIVE)).alias("qtd_pendentes"),
                 count_when(inst == "REMOVIDO").alias("qtd_removidos"),
                 F.sum("valor_instalacao").alias("valor_total_repassado"),
                 count_when((envio == "ENVIADO") & (inst == "PENDENTE")).alias("qtd_em_transito"),
                 count_when(envio.isin("N/A", "ENTREGUE")).alias("qtd_entregues"),
                 mean_days("data_envio", "data_entrega").alias("media_dias_transporte"),
                 mean_days("data_entrega", "data_instalacao").alias("media_dias_instalacao"))
            .orderBy(F.col("qtd_instalados").desc(), *[F.col(c).asc() for c in RANKING_KEYS]))
