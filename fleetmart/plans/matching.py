"""Bringing together what belongs together: mistyped plates and their contracts, waiting vehicles and installers."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fleetmart.functions import parse_money, plate, recode, title, up
from fleetmart.operators.dedup import keep_latest
from fleetmart.operators.joins import broadcast_if_small
from fleetmart.plans.gold import LIVE
from fleetmart.plans.silver import HEAVY_CLASS, VEHICLE_CLASSES, installer_rows


def _with_plate(rows: DataFrame) -> DataFrame:
    return rows.withColumn("_p", plate("placa")).where("_p IS NOT NULL AND _p != ''")


# ---------------------------------------------------------------- plates with one wrong character

def _shortened(text: str) -> Column:
    """Every way to delete one character: place and rest."""
    places = F.sequence(F.lit(1), F.length(text))
    return F.transform(places, lambda i: F.struct(i.alias("at"), F.concat(
        F.substring(F.col(text), F.lit(1), i - 1), F.substring(F.col(text), i + 1, F.length(text))).alias("rest")))


def one_error_apart(left: DataFrame, right: DataFrame) -> DataFrame:
    """Pairs (a, b) of texts that become equal by replacing, inserting or deleting exactly one character.

    ``left`` has a column a and ``right`` a column b, both distinct and not empty. Two texts that differ by a replaced
    character are equal without it; one that lacks a character equals the other without that. So each text is written
    once per character, and the pairs come from an ordinary join on what is left.
    """
    whole = F.array(F.struct(F.lit(0).alias("at"), F.col("text").alias("rest")))

    def keys(texts: DataFrame, name: str) -> DataFrame:
        return texts.select(F.col(name).alias("text")).select(
            F.col("text").alias(name), F.explode(F.concat(whole, _shortened("text"))).alias("_key"))

    # Place 0 is the whole text: it meets the other side's shortened texts, whatever their place.
    a = keys(left, "a").select("a", F.col("_key.at").alias("_i"), F.col("_key.rest").alias("_rest"))
    b = keys(right, "b").select("b", F.col("_key.at").alias("_j"), F.col("_key.rest").alias("_other"))
    replaced = (F.col("_i") == F.col("_j")) & (F.col("_i") > 0)
    one_longer = (F.col("_i") == 0) != (F.col("_j") == 0)
    return a.join(b, F.col("_rest") == F.col("_other")).where((replaced | one_longer) & (F.col("a") != F.col("b"))).select(
        "a", "b").distinct()


def repair_logistics_plates(associados: DataFrame, base_frota: DataFrame) -> DataFrame:
    """Logistics plates without a contract that are one typing error away from a contracted plate."""
    contracted = _with_plate(associados).select(F.col("_p").alias("b")).distinct()
    lost = (_with_plate(base_frota).where(F.col("_p").rlike("[0-9]")).groupBy("_p").agg(F.count("*").alias("linhas"))
            .join(contracted, F.col("_p") == F.col("b"), "left_anti"))
    found = one_error_apart(lost.select(F.col("_p").alias("a")), contracted).groupBy("a").agg(
        F.count("*").alias("candidatas"), F.min("b").alias("_only"))
    return lost.join(found, F.col("_p") == F.col("a")).select(
        F.col("_p").alias("placa"), "linhas", "candidatas",
        F.when(F.col("candidatas") == 1, F.col("_only")).alias("placa_contrato"))


# ---------------------------------------------------------------- an installer for each waiting vehicle

def suggest_installers(associados: DataFrame, base_frota: DataFrame, instaladores: DataFrame) -> DataFrame:
    """The cheapest capable installer in the member's city for live contracts whose tracker was never shipped.

    The best installer is found once per city and kind of vehicle, so vehicles meet one row each, not every installer.
    """
    pending = _with_plate(associados).join(_with_plate(base_frota).select("_p").distinct(), "_p", "left_anti")
    vehicles = keep_latest(pending, ["_p"], tie_break=[name for name in associados.columns if name != "ingested_at"]).where(
        up("situacao").isin(LIVE)).select(
        F.col("_p").alias("placa"), recode(up("linha"), VEHICLE_CLASSES).alias("linha_veiculo"),
        title("cidade").alias("cidade"), up("estado").alias("uf"))

    light = F.when(~F.coalesce(up("atende_leves") == "NÃO", F.lit(False)), parse_money("valor_leves"))
    heavy = F.when(up("atende_pesados") == "SIM", parse_money("valor_pesados"))
    offers = installer_rows(instaladores).select(
        F.col("_nome").alias("name"), F.col("_cidade").alias("_city"), up("uf").alias("_state"),
        F.explode(F.array(F.struct(F.lit(False).alias("heavy"), light.alias("price")),
                          F.struct(F.lit(True).alias("heavy"), heavy.alias("price")))).alias("_offer"))
    best = (offers.where("_offer.price > 0").groupBy("_city", "_state", F.col("_offer.heavy").alias("_heavy"))
            .agg(F.count("*").alias("_n"), F.min(F.struct("_offer.price", "name")).alias("_best")))
    is_heavy = F.coalesce(F.col("linha_veiculo") == HEAVY_CLASS, F.lit(False))
    same = (F.col("cidade") == F.col("_city")) & (F.col("uf") == F.col("_state")) & (is_heavy == F.col("_heavy"))
    return vehicles.join(broadcast_if_small(best), same, "left").select(
        "placa", "linha_veiculo", "cidade", "uf", F.coalesce("_n", F.lit(0)).alias("candidatos"),
        F.col("_best.name").alias("nome_instalador"), F.col("_best.price").alias("preco"))
