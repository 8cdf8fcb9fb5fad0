"""Linked-record groups: members sharing contact data, vehicles sharing tracker devices."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetmart.functions import digits_only, low, plate
from fleetmart.operators.graph import connected_components

STOCK_PLATES = ["ESTOQUE", "SEM PLACA"]
MIN_PHONE_DIGITS = 10


def _star_edges(pairs: DataFrame, node: str, value: str) -> DataFrame:
    """Link every node holding a value to the smallest node holding it (a star, never all pairs)."""
    hubs = pairs.groupBy(value).agg(F.min(node).alias("_hub"))
    return pairs.join(hubs, value).select(F.col(node).alias("src"), F.col("_hub").alias("dst"))


def member_entity_resolution(associados: DataFrame) -> DataFrame:
    """Taxpayer numbers grouped transitively through shared phones (10+ digits) or e-mail addresses."""
    rows = (associados.select(digits_only("cpf").alias("c"), digits_only("telefone").alias("f"),
                              low("email").alias("e"))
            .where(F.col("c").isNotNull() & (F.col("c") != "")))
    phones = rows.select("c", F.col("f").alias("k")).where(F.length("k") >= MIN_PHONE_DIGITS).distinct()
    emails = rows.select("c", F.col("e").alias("k")).where(F.col("e").isNotNull() & (F.col("e") != "")).distinct()
    # Phones and e-mails live in separate key spaces.
    phones = phones.withColumn("k", F.concat(F.lit("f:"), "k"))
    emails = emails.withColumn("k", F.concat(F.lit("e:"), "k"))
    nodes = rows.select(F.col("c").alias("src"), F.col("c").alias("dst")).distinct()
    edges = _star_edges(phones.unionByName(emails), "c", "k").unionByName(nodes)
    labels = connected_components(edges)
    sizes = labels.groupBy("component").agg(F.count(F.lit(1)).alias("tamanho"))
    return labels.join(sizes, "component").select(F.col("node").alias("cpf"), F.col("component").alias("grupo"),
                                                  "tamanho")


def device_plate_components(base_frota: DataFrame) -> DataFrame:
    """Plates and devices connected through shared devices; one row per linked plate."""
    links = (base_frota.select(digits_only("imei_aparelho").alias("imei"), plate("placa").alias("p"))
             .where(F.col("imei").rlike("[1-9]") & F.col("p").isNotNull() & (F.col("p") != "")
                    & ~F.col("p").isin(*STOCK_PLATES))
             .distinct())
    edges = links.select(F.concat(F.lit("P:"), "p").alias("src"), F.concat(F.lit("I:"), "imei").alias("dst"))
    labels = (connected_components(edges)
              .withColumn("kind", F.substring("node", 1, 1))
              .withColumn("id", F.expr("substring(node, 3)")))
    per_component = labels.groupBy("component").agg(
        F.min(F.when(F.col("kind") == "P", F.col("id"))).alias("grupo"),
        F.count_if(F.col("kind") == "P").alias("placas"),
        F.count_if(F.col("kind") == "I").alias("imeis"))
    return (labels.where(F.col("kind") == "P").join(per_component, "component")
            .select(F.col("id").alias("placa"), "grupo", "placas", "imeis"))
