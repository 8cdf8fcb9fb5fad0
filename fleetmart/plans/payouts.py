"""What installers are paid against the prices they registered."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fleetmart.functions import parse_money, plate, title, up, utc_date
from fleetmart.functions.values import MONEY
from fleetmart.operators.dedup import keep_latest
from fleetmart.operators.joins import broadcast_if_small
from fleetmart.plans.silver import HEAVY_CLASS

NO_VEHICLE = ["", "ESTOQUE", "SEM PLACA"]


def _prices(instaladores: DataFrame, *columns: Column) -> DataFrame:
    """Every price ever registered: ``columns``, ``_heavy`` (for heavy vehicles) and ``_price``."""
    both = F.explode(F.array(*[F.struct(F.lit(heavy).alias("heavy"), parse_money(name).alias("price"))
                               for name, heavy in (("valor_leves", False), ("valor_pesados", True))])).alias("_entry")
    return instaladores.select(*columns, both).select("*", F.col("_entry.heavy").alias("_heavy"),
                                                      F.col("_entry.price").alias("_price")).drop("_entry").where(
        "_price IS NOT NULL")


def _is_heavy(vehicle_class: str) -> Column:
    return F.coalesce(F.col(vehicle_class) == HEAVY_CLASS, F.lit(False))


def unexplained_payouts(base_frota: DataFrame, instaladores: DataFrame, dim_veiculos_por_placa: DataFrame) -> DataFrame:
    """Installations whose logged amount is none of the installer's prices for the vehicle class, with the nearest one.

    The prices of an installer are made distinct and gathered in one short list per class, which the installations look
    through in place; of two equally near prices the smaller one counts.
    """
    reports = base_frota.withColumn("_p", plate("placa")).where(F.col("_p").isNotNull() & ~F.col("_p").isin(NO_VEHICLE))
    paid = (keep_latest(reports, ["_p"], derived=["_p"])
            .select(F.col("_p").alias("placa"), up("auto_eletrica_compativel").alias("nome_instalador"),
                    up("status_instalacao").alias("_status"), parse_money("valor_instalacao").alias("valor_registrado"))
            .where("_status = 'INSTALADO' AND valor_registrado IS NOT NULL"))
    classes = dim_veiculos_por_placa.select("placa", "linha_veiculo")
    lists = broadcast_if_small(_prices(instaladores, up("instalador").alias("_name"))
                               .groupBy("_name", "_heavy").agg(F.collect_set("_price").alias("_list")))
    rows = (paid.join(classes, "placa", "left").withColumn("_class", _is_heavy("linha_veiculo"))
            .join(lists, (F.col("nome_instalador") == F.col("_name")) & (F.col("_class") == F.col("_heavy")))
            .where("NOT array_contains(_list, valor_registrado)"))
    amount = F.col("valor_registrado")
    nearest = F.array_min(F.transform("_list", lambda price: F.struct(F.abs(amount - price).alias("gap"),
                                                                      price.alias("price"))))
    return rows.withColumn("preco_proximo", nearest["price"]).select(
        "placa", "nome_instalador", "valor_registrado", "preco_proximo",
        (amount - F.col("preco_proximo")).cast(MONEY).alias("diferenca"))


def price_periods(instaladores: DataFrame) -> DataFrame:
    """From which date (``_since``) until before which (``_until``) each price was the valid one.

    Keyed by the installer's cleaned name and city and by ``_heavy``. The first price also holds for all days before it,
    the last one for all days after. Of registrations at one time the row that the installer dimension prefers counts.
    """
    keys = ["_name", "_city", "_heavy"]
    ties = [F.col(name).asc_nulls_first() for name in ["instalador", *instaladores.columns] if name != "ingested_at"]
    rows = _prices(instaladores, up("instalador").alias("_name"), title("cidade").alias("_city"), "*")
    last_of_day = Window.partitionBy(*keys, "_day").orderBy(F.col("ingested_at").desc(), *ties)
    first = Window.partitionBy(*keys).orderBy("ingested_at", *ties)
    ranked = rows.withColumn("_day", utc_date("ingested_at")).withColumns(
        {"_last": F.row_number().over(last_of_day) == 1, "_first": F.row_number().over(first) == 1})
    days = ranked.where("_last").select(*keys, F.col("_day").alias("_since"), "_price")
    before = ranked.where("_first").select(*keys, F.lit(None).cast("date").alias("_since"), "_price")
    in_order = Window.partitionBy(*keys).orderBy(F.col("_since").asc_nulls_first())
    return days.unionByName(before).withColumn("_until", F.lead("_since").over(in_order))


def payout_at_valid_price(fact: DataFrame, instaladores: DataFrame, dim_instaladores: DataFrame,
                          dim_veiculos_por_placa: DataFrame) -> DataFrame:
    """Completed installations at the price registered when they were done, beside today's list price.

    ``fact`` has one installation per vehicle, repeated for each city of the installer. Price periods are few, so they
    go to the installations; an installer with most of these needs no exchange of its rows.
    """
    done = fact.where("id_instalador IS NOT NULL AND status_instalacao = 'INSTALADO' AND data_instalacao IS NOT NULL")
    done = done.select("id_veiculo", "id_instalador", "data_instalacao").distinct()
    classes = dim_veiculos_por_placa.select("id_veiculo", _is_heavy("linha_veiculo").alias("_class"))
    shops = broadcast_if_small(dim_instaladores.select("id_instalador", "nome_instalador", "cidade_base", "preco_padrao",
                                                       "preco_pesados"))
    rows = (done.join(classes, "id_veiculo", "left").withColumn("_class", F.coalesce("_class", F.lit(False)))
            .join(shops, "id_instalador")
            .withColumn("preco_lista", F.when(F.col("_class"), F.col("preco_pesados")).otherwise(F.col("preco_padrao"))))
    day = F.col("data_instalacao")
    valid = ((F.col("nome_instalador") == F.col("_name")) & F.col("cidade_base").eqNullSafe(F.col("_city"))
             & (F.col("_class") == F.col("_heavy")) & (F.col("_since").isNull() | (F.col("_since") <= day))
             & (F.col("_until").isNull() | (day < F.col("_until"))))
    return rows.join(broadcast_if_small(price_periods(instaladores)), valid, "left").select(
        "id_veiculo", "nome_instalador", "cidade_base", "data_instalacao", "preco_lista",
        F.col("_price").alias("preco_vigente"), (F.col("_price") - F.col("preco_lista")).cast(MONEY).alias("diferenca"))
