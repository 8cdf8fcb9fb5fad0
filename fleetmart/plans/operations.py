"""Operational follow-ups built on the warehouse: installer service levels, trackers to recover,
and members whose contact data keeps changing."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetmart.functions import days_between, digits_only, low, month_key
from fleetmart.operators.metrics import count_when
from fleetmart.plans.gold import CANCELLED

DEFAULT_SLA_DAYS = 15
DEFAULT_REFERENCE = dt.date(2026, 12, 31)


def installer_sla_breaches(fact: DataFrame, sla_days: int = DEFAULT_SLA_DAYS,
                           reference: dt.date = DEFAULT_REFERENCE) -> DataFrame:
    """Per installer and delivery month: trackers delivered, installed within the service level,
    installed late, and still waiting beyond it on the reference date."""
    rows = fact.where(F.col("id_instalador").isNotNull() & F.col("data_entrega").isNotNull()
                      & F.col("status_envio").isin("ENTREGUE", "N/A"))
    wait = days_between("data_entrega", "data_instalacao")
    installed = (F.col("status_instalacao") == "INSTALADO") & F.col("data_instalacao").isNotNull()
    overdue = (F.col("status_instalacao") == "PENDENTE") & (F.datediff(F.lit(reference), F.col("data_entrega")) > sla_days)
    return rows.groupBy("id_instalador", month_key("data_entrega").alias("mes_entrega")).agg(
        F.count(F.lit(1)).alias("entregues"),
        count_when(installed & (wait <= sla_days)).alias("no_prazo"),
        count_when(installed & (wait > sla_days)).alias("fora_prazo"),
        count_when(overdue).alias("pendentes_vencidos"))


def trackers_to_recover(fact: DataFrame) -> DataFrame:
    """Cancelled contracts whose tracker is still reported as installed: devices to collect.

    Repeated fact rows (join fan-out) are reported once.
    """
    return (fact.where((F.col("status_contrato") == CANCELLED) & (F.col("status_instalacao") == "INSTALADO"))
            .select("id_instalacao", "id_veiculo", "id_dispositivo", "id_instalador", "data_contrato",
                    "data_instalacao", "uf_entrega")
            .distinct())


def member_contact_changes(associados: DataFrame) -> DataFrame:
    """Taxpayer numbers (digits) whose phone or e-mail differs across loads.

    Distinct values are counted in two grouping steps (member and value, then
    member), so a member with many loads is pre-aggregated on the map side.
    """
    rows = (associados.select(digits_only("cpf").alias("cpf"), digits_only("telefone").alias("f"),
                              low("email").alias("e"), "ingested_at")
            .where(F.col("cpf").isNotNull() & (F.col("cpf") != "")))
    phones = (rows.where(F.col("f").isNotNull() & (F.col("f") != "")).groupBy("cpf", "f").agg(F.lit(1).alias("_x"))
              .groupBy("cpf").agg(F.count(F.lit(1)).alias("telefones")))
    emails = (rows.where(F.col("e").isNotNull() & (F.col("e") != "")).groupBy("cpf", "e").agg(F.lit(1).alias("_x"))
              .groupBy("cpf").agg(F.count(F.lit(1)).alias("emails")))
    loads = rows.groupBy("cpf").agg(F.count(F.lit(1)).alias("cargas"), F.min("ingested_at").alias("primeira_carga"),
                                    F.max("ingested_at").alias("ultima_carga"))
    joined = loads.join(phones, "cpf", "left").join(emails, "cpf", "left").fillna(0, subset=["telefones", "emails"])
    return joined.where((F.col("telefones") > 1) | (F.col("emails") > 1)).select(
        "cpf", "cargas", "telefones", "emails", "primeira_carga", "ultima_carga")
