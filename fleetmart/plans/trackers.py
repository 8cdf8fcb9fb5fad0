"""Where each tracker was: the periods it spent in vehicles, and what ended them."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fleetmart.functions import digits_only, plate, up
from fleetmart.operators.following import later_other, long_histories, with_later, with_later_values
from fleetmart.session import shared_dir

STOCK, NO_PLATE = "ESTOQUE", "SEM PLACA"


def _only(column: str, where: str) -> Column:
    """The one value that ``column`` has in the rows of a group, as a struct; NULL inside it for several values."""
    found = F.when(F.expr(where), F.col(column))
    one = F.when(F.min(found) == F.max(found), F.min(found))
    return F.when(F.min(found).isNotNull(), F.struct(one.alias("only")))


def tracker_vehicle_periods(base_frota: DataFrame) -> DataFrame:
    """One row per tracker, vehicle and period: inicio, fim and motivo (both NULL while the tracker is still there).

    A period starts with a report of the installation. It ends with the first of: a removal from the vehicle that names
    this tracker or none, another tracker installed in the vehicle, the tracker back in stock, the tracker reported on
    another vehicle. Reports that share a period are one row. Reports without a plate say nothing about a vehicle.
    """
    imei = digits_only("imei_aparelho")
    reports = (base_frota.select(plate("placa").alias("placa"), F.when(imei.rlike("[1-9]"), imei).alias("imei"),
                                 up("status_instalacao").alias("status"), F.col("ingested_at").alias("at"))
               .where((F.col("placa") != "") & (F.col("placa") != NO_PLATE) & F.col("at").isNotNull())
               .select("placa", "imei", "at", (F.col("placa") == STOCK).alias("stock"),
                       F.coalesce(F.col("status") == "INSTALADO", F.lit(False)).alias("installed"),
                       F.coalesce(F.col("status") == "REMOVIDO", F.lit(False)).alias("removed")).distinct())
    shared_dir(base_frota.sparkSession)
    reports = reports.checkpoint()  # read once per kind of ending
    vehicles = reports.where("NOT stock")
    long_placa, long_imei = (long_histories(reports.where(f"{key} IS NOT NULL"), key) for key in ("placa", "imei"))

    # Removals that name the tracker.
    pairs = vehicles.where("imei IS NOT NULL AND (installed OR removed)").groupBy("placa", "imei", "at").agg(
        F.max("installed").alias("installed"), F.max("removed").alias("removed"))
    pairs = with_later(pairs, ["placa", "imei"], "at", long_imei, _removal=F.when(F.col("removed"), F.col("at")))
    installations = pairs.where("installed").select(
        "placa", "imei", "at", F.when(F.col("removed"), F.col("at")).otherwise(F.col("_removal")).alias("_named"))

    # Removals that name no tracker, and other trackers in the same vehicle.
    by_vehicle = vehicles.where("installed AND imei IS NOT NULL OR removed AND imei IS NULL").groupBy("placa", "at").agg(
        F.max(F.expr("removed AND imei IS NULL")).alias("_gone"),
        _only("imei", "installed").alias("_tracker"))
    by_vehicle = with_later_values(by_vehicle, ["placa"], "at", "_tracker", long_placa,
                                   _unnamed=F.when(F.col("_gone"), F.col("at")))
    in_vehicle = installations.join(by_vehicle, ["placa", "at"]).select(
        "placa", "imei", "at",
        F.least("_named", F.when(F.col("_gone"), F.col("at")).otherwise(F.col("_unnamed"))).alias("_removed"),
        later_other(F.col("imei")).alias("_swapped"))

    # The tracker in stock or in another vehicle.
    by_tracker = reports.where("imei IS NOT NULL").groupBy("imei", "at").agg(
        F.max("stock").alias("_stocked"), _only("placa", "NOT stock").alias("_vehicle"))
    by_tracker = with_later_values(by_tracker, ["imei"], "at", "_vehicle", long_imei,
                                   _stock=F.when(F.col("_stocked"), F.col("at")))
    ends = in_vehicle.join(by_tracker, ["imei", "at"]).withColumn("_moved", later_other(F.col("placa")))

    end = F.least("_removed", "_swapped", "_stock", "_moved")
    reason = (F.when(F.col("_removed") == end, "REMOVIDO").when(F.col("_swapped") == end, "TROCA")
              .when(F.col("_stock") == end, "ESTOQUE").when(F.col("_moved") == end, "OUTRO VEICULO"))
    return (ends.select("imei", "placa", "at", end.alias("fim"), reason.alias("motivo"))
            .groupBy("imei", "placa", "fim", "motivo").agg(F.min("at").alias("inicio"))
            .select("imei", "placa", "inicio", "fim", "motivo"))
