"""How many installations to expect from each installer in the coming weeks."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fleetmart.functions import days_between
from fleetmart.plans.gold import LIVE
from fleetmart.plans.operations import DEFAULT_REFERENCE

WEEKS = 8
RECENT_DAYS = 182


def installer_capacity_forecast(fact: DataFrame, reference: dt.date = DEFAULT_REFERENCE) -> DataFrame:
    """Expected installations per installer for each of the next eight weeks, beside its recent pace per week.

    An open tracker is installed after one of the waits that the installer's recent installations had, those that would
    already be over left out. Trackers still on their way arrive after the median transport time. Waits and arrival
    days are counted per installer first; how many waits end by a certain day is then a running total over both, so
    trackers never meet single installations, and an installer with many of either is as quick as one with few.
    """
    day = F.lit(reference)
    trackers = fact.where("id_instalador IS NOT NULL").select(
        "id_instalador", "id_veiculo", "status_contrato", "status_envio", "status_instalacao", "data_envio",
        "data_entrega", "data_instalacao").distinct()
    age = F.datediff(day, F.col("data_instalacao"))
    recent = trackers.where((F.col("status_instalacao") == "INSTALADO") & (age >= 0) & (age < RECENT_DAYS)).select(
        "id_instalador", "id_veiculo", days_between("data_envio", "data_entrega").alias("transport"),
        days_between("data_entrega", "data_instalacao").alias("wait"))
    transport = recent.agg(F.expr("percentile_disc(0.5) WITHIN GROUP (ORDER BY transport)")).first()[0]

    open_trackers = trackers.where((F.col("status_instalacao") == "PENDENTE") & F.col("status_contrato").isin(*LIVE)
                                   & F.col("status_envio").isin("ENTREGUE", "ENVIADO"))
    arrival = (F.when(F.col("status_envio") == "ENTREGUE", F.col("data_entrega"))
               .otherwise(F.date_add("data_envio", F.lit(transport).cast("int"))))
    waiting = (open_trackers.groupBy("id_instalador", F.datediff(day, arrival).alias("waited"))
               .agg(F.count("*").alias("trackers")))

    # For each arrival day, the waits that end by the reference day and by the end of each week.
    marks = waiting.where("waited IS NOT NULL").select(
        "id_instalador", "waited", "trackers", F.explode(F.sequence(F.lit(0), F.lit(WEEKS))).alias("week"),
        F.lit(0).alias("installs"))
    waits = recent.where("wait IS NOT NULL").groupBy("id_instalador", "wait").agg(F.count("*").alias("installs"))
    both = marks.withColumn("wait", F.col("waited") + 7 * F.col("week")).unionByName(waits, allowMissingColumns=True)
    by_wait = Window.partitionBy("id_instalador").orderBy("wait")  # includes all rows with the same wait
    ended = both.withColumns({"ended": F.sum("installs").over(by_wait),
                              "all": F.sum("installs").over(Window.partitionBy("id_instalador"))}).where("week IS NOT NULL")
    by_week = Window.partitionBy("id_instalador", "waited").orderBy("week")
    shares = ended.withColumns({"before": F.lag("ended").over(by_week), "over": F.first("ended").over(by_week)})
    expected = (shares.where("week > 0").groupBy("id_instalador", "week")
                .agg(F.sum(F.col("trackers") * F.coalesce(F.try_divide(F.col("ended") - F.col("before"),
                                                                       F.col("all") - F.col("over")), F.lit(0.0)))
                     .alias("expected")))

    pace = (recent.groupBy("id_instalador").agg(F.count("*").alias("installs"))
            .unionByName(waiting.select("id_instalador", F.lit(0).cast("long").alias("installs")))
            .groupBy("id_instalador").agg((F.sum("installs") / (RECENT_DAYS / 7)).alias("ritmo")))
    weeks = pace.withColumn("week", F.explode(F.sequence(F.lit(1), F.lit(WEEKS))))
    return weeks.join(expected, ["id_instalador", "week"], "left").select(
        "id_instalador", F.date_add(day, 7 * F.col("week") - 6).alias("semana"), "ritmo",
        F.coalesce("expected", F.lit(0.0)).alias("instalacoes_previstas"))
