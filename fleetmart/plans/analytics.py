"""Operational analytics: histories, life cycles, lead times, backlogs, payouts, churn
and approximate summaries for large histories.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fleetmart.functions import days_between, digits_only, month_key, parse_date, plate, up, utc_date, utc_month, utc_wall_clock
from fleetmart.operators.metrics import count_when, safe_ratio
from fleetmart.plans.gold import CANCELLED, LIVE
from fleetmart.session import shared_dir
from fleetmart.sources.bronze import BASE_FROTA

STOCK_PLATE = "ESTOQUE"


def _valid(c):
    return c.isNotNull() & (c != "")


# ---------------------------------------------------------------- histories from bronze

def contract_status_history(associados: DataFrame) -> DataFrame:
    """Status changes per cleaned plate across loads: the first status and every change.

    The distinct loads are cut into ranges of plate and time, so a plate with
    very many of them is spread over several tasks. Changes are found within
    each range; the status and the number of changes that a range starts with
    come from one summary row per plate and range.
    """
    loads = (associados.select(plate("placa").alias("placa"), "ingested_at", up("situacao").alias("s"))
             .where(_valid(F.col("placa"))).distinct()
             .repartitionByRange("placa", "ingested_at", "s").withColumn("_range", F.spark_partition_id()))
    shared_dir(associados.sparkSession)
    # Range borders are drawn from a sample; stored once, so that both uses below see the same ones.
    loads = loads.checkpoint()
    in_range = Window.partitionBy("placa", "_range").orderBy("ingested_at", F.col("s").asc_nulls_first())
    steps = loads.withColumns({"_before": F.lag("s").over(in_range), "_first": F.row_number().over(in_range) == 1})
    changes = steps.where(F.col("_first") | ~F.col("s").eqNullSafe(F.col("_before")))

    moment = F.struct("ingested_at", "s")
    ranges = loads.groupBy("placa", "_range").agg(F.min(moment)["s"].alias("_opens"), F.max(moment)["s"].alias("_closes"))
    ranges = ranges.join(changes.groupBy("placa", "_range").agg(F.count("*").alias("_n")), ["placa", "_range"])
    by_plate = Window.partitionBy("placa").orderBy("_range")
    ranges = ranges.withColumns({"_carried": F.lag("_closes").over(by_plate),
                                 "_start": F.row_number().over(by_plate) == 1})
    repeats = (~F.col("_start") & F.col("_opens").eqNullSafe(F.col("_carried"))).cast("int")
    earlier = by_plate.rowsBetween(Window.unboundedPreceding, -1)
    ranges = ranges.withColumn("_repeats", repeats).withColumn(
        "_number", F.coalesce(F.sum(F.col("_n") - F.col("_repeats")).over(earlier), F.lit(0)) - F.col("_repeats"))

    numbered = changes.withColumn("_place", F.row_number().over(in_range)).join(
        ranges.select("placa", "_range", "_carried", "_repeats", "_number"), ["placa", "_range"])
    return numbered.where(~F.col("_first") | (F.col("_repeats") == 0)).select(
        "placa", "ingested_at", F.col("s").alias("status_contrato"),
        F.when(F.col("_first"), F.col("_carried")).otherwise(F.col("_before")).alias("status_anterior"),
        (F.col("_number") + F.col("_place")).cast("int").alias("mudanca"))


def plate_lifecycle(base_frota: DataFrame) -> DataFrame:
    """Per cleaned plate (stock shipments left out): reports, first ship, delivery and install
    dates, latest install status and days from first delivery to first install."""
    rows = base_frota.withColumn("_p", plate("placa")).where(_valid(F.col("_p")) & (F.col("_p") != STOCK_PLATE))
    latest_order = F.struct((-F.unix_micros("ingested_at")).alias("t"),
                            *[F.col(c) for c in BASE_FROTA if c != "ingested_at"])
    per_plate = rows.groupBy("_p").agg(
        F.count(F.lit(1)).alias("relatos"),
        F.min(parse_date("dt_envio", what="ship date")).alias("primeiro_envio"),
        F.min(parse_date("dt_entrega", what="delivery date")).alias("primeira_entrega"),
        F.min(parse_date("dt_instalacao", what="install date")).alias("primeira_instalacao"),
        F.min_by(up("status_instalacao"), latest_order).alias("ultimo_status_instalacao"),
    )
    return per_plate.select(
        F.col("_p").alias("placa"), "relatos", "primeiro_envio", "primeira_entrega", "primeira_instalacao",
        "ultimo_status_instalacao",
        days_between("primeira_entrega", "primeira_instalacao").cast("int").alias("dias_ate_instalacao"))


def _contract_spans(associados: DataFrame) -> DataFrame:
    """First load and first cancelled load (if any) of every cleaned plate."""
    return (associados.withColumn("_p", plate("placa")).where(_valid(F.col("_p")))
            .groupBy("_p").agg(F.min("ingested_at").alias("start"),
                               F.min(F.when(up("situacao") == CANCELLED, F.col("ingested_at"))).alias("cancel")))


def monthly_churn(associados: DataFrame) -> DataFrame:
    """New plates (first load month) and cancelled plates (first 'INATIVO' load month) per month."""
    events = _contract_spans(associados).select(F.explode(F.array(
        F.struct(utc_month("start").alias("mes"), F.lit(1).alias("novo"), F.lit(0).alias("cancelado")),
        F.struct(utc_month("cancel").alias("mes"), F.lit(0).alias("novo"), F.lit(1).alias("cancelado")),
    )).alias("e")).select("e.*").where(F.col("mes").isNotNull())
    return events.groupBy("mes").agg(F.sum("novo").cast("bigint").alias("novos"),
                                     F.sum("cancelado").cast("bigint").alias("cancelados"))


def contract_survival(associados: DataFrame, dim_veiculos_por_placa: DataFrame) -> DataFrame:
    """Share of contracts alive after each month since their start, per vehicle class (Kaplan-Meier estimate).

    A running contract counts as at risk until the last load month and never as cancelled. Contracts are first counted
    by class and length; everything after that works on a few rows per class.
    """
    def month(ts: str) -> Column:
        at = utc_wall_clock(ts)
        return F.year(at) * 12 + F.month(at)

    last = associados.agg(F.max(month("ingested_at"))).first()[0]
    length = F.coalesce(month("cancel"), F.lit(last)) - month("start")
    classes = dim_veiculos_por_placa.select(F.col("placa").alias("_p"), "linha_veiculo")
    counted = (_contract_spans(associados).where("start IS NOT NULL").join(classes, "_p", "left")
               .groupBy("linha_veiculo", length.alias("_length"))
               .agg(F.count("*").alias("_ended"), F.count("cancel").alias("_cancelled")))
    longest_first = Window.partitionBy("linha_veiculo").orderBy(F.desc("_length"))
    by_length = Window.partitionBy("linha_veiculo").orderBy("_length")
    # Months in which no contract ended have the same contracts at risk as the next month in which one did.
    months = F.sequence(F.coalesce(F.lag("_length").over(by_length) + 1, F.lit(0)), F.col("_length"))
    table = (counted.withColumns({"em_risco": F.sum("_ended").over(longest_first), "_months": months})
             .select("linha_veiculo", F.explode("_months").alias("mes"), "em_risco",
                     F.when(F.col("mes") == F.col("_length"), F.col("_cancelled")).otherwise(0).alias("cancelados")))
    alive = F.product(1 - F.col("cancelados") / F.col("em_risco"))
    return table.withColumn("sobrevivencia",
                            alive.over(Window.partitionBy("linha_veiculo").orderBy("mes")))


def late_logistics_rows(base_frota: DataFrame) -> DataFrame:
    """Per load month: reports, reports loaded more than 30 days after their latest event, and the worst delay."""
    latest_event = F.greatest(parse_date("dt_envio", what="ship date"), parse_date("dt_entrega", what="delivery date"),
                              parse_date("dt_instalacao", what="install date"))
    delay = F.datediff(utc_date("ingested_at"), latest_event)
    late = latest_event.isNotNull() & (delay > 30)
    return (base_frota.groupBy(utc_month("ingested_at").alias("mes"))
            .agg(F.count(F.lit(1)).alias("linhas"), count_when(late).alias("atrasadas"),
                 F.max(F.when(late, delay)).cast("int").alias("atraso_max")))


# ---------------------------------------------------------------- fact analytics

def _installer_rows(fact: DataFrame) -> DataFrame:
    return fact.where(F.col("id_instalador").isNotNull())


def lead_time_percentiles(fact: DataFrame) -> DataFrame:
    """Exact lower median and 90th percentile of transport and installation days per installer.

    ``percentile_disc`` keeps a count per distinct value (day spans have a
    small domain) and aggregates partially on the map side.
    """
    rows = _installer_rows(fact).select(
        "id_instalador",
        days_between("data_envio", "data_entrega").alias("t"),
        days_between("data_entrega", "data_instalacao").alias("u"))
    disc = "percentile_disc({q}) WITHIN GROUP (ORDER BY {c})"
    return rows.groupBy("id_instalador").agg(
        F.count("t").alias("n_transporte"),
        F.expr(disc.format(q=0.5, c="t")).cast("int").alias("mediana_transporte"),
        F.expr(disc.format(q=0.9, c="t")).cast("int").alias("p90_transporte"),
        F.count("u").alias("n_instalacao"),
        F.expr(disc.format(q=0.5, c="u")).cast("int").alias("mediana_instalacao"),
        F.expr(disc.format(q=0.9, c="u")).cast("int").alias("p90_instalacao"),
    )


def approx_lead_time_quantiles(fact: DataFrame, accuracy: int = 1000) -> DataFrame:
    """Approximate median and 90th percentile of transport days per installer (rank error about 1/accuracy)."""
    rows = _installer_rows(fact).select("id_instalador", days_between("data_envio", "data_entrega").alias("t"))
    return rows.groupBy("id_instalador").agg(
        F.count("t").alias("n"),
        F.percentile_approx("t", 0.5, accuracy).cast("double").alias("mediana"),
        F.percentile_approx("t", 0.9, accuracy).cast("double").alias("p90"),
    )


DEFAULT_AGING_DATE = dt.date(2026, 12, 31)


def installer_backlog_aging(fact: DataFrame, reference: dt.date = DEFAULT_AGING_DATE) -> DataFrame:
    """Trackers delivered but not installed, per installer and age band on the reference date."""
    rows = _installer_rows(fact).where((F.col("status_envio") == "ENTREGUE") & (F.col("status_instalacao") == "PENDENTE"))
    age = F.datediff(F.lit(reference), F.col("data_entrega"))
    bands = rows.groupBy("id_instalador").agg(
        count_when(age <= 7).alias("ate_7"),
        count_when((age >= 8) & (age <= 30)).alias("ate_30"),
        count_when((age >= 31) & (age <= 90)).alias("ate_90"),
        count_when(age > 90).alias("acima_90"),
        count_when(F.col("data_entrega").isNull()).alias("sem_data"),
    )
    return bands.withColumn("total", F.col("ate_7") + F.col("ate_30") + F.col("ate_90") + F.col("acima_90")
                            + F.col("sem_data"))


def payout_by_month(fact: DataFrame) -> DataFrame:
    """Completed installs, amount owed at list price and installs without a price, per installer and month."""
    rows = _installer_rows(fact).where((F.col("status_instalacao") == "INSTALADO") & F.col("data_instalacao").isNotNull())
    return rows.groupBy("id_instalador", month_key("data_instalacao").alias("mes")).agg(
        F.count(F.lit(1)).alias("instalacoes"), F.sum("valor_instalacao").alias("valor"),
        count_when(F.col("valor_instalacao").isNull()).alias("sem_preco"))


def consent_risk_by_installer(fact: DataFrame) -> DataFrame:
    """Completed installations whose consent form is recorded as not signed, or missing, per installer."""
    rows = _installer_rows(fact).where(F.col("status_instalacao") == "INSTALADO")
    out = rows.groupBy("id_instalador").agg(
        F.count(F.lit(1)).alias("instalados"), count_when(F.col("termo_assinado") == "NÃO").alias("sem_termo"),
        count_when(F.col("termo_assinado").isNull()).alias("termo_nulo"))
    return out.withColumn("taxa_risco", safe_ratio(F.col("sem_termo"), F.col("instalados")))


def transit_days_by_state_month(fact: DataFrame) -> DataFrame:
    """Monthly transport-time trend per delivery state, with the count of negative spans."""
    rows = fact.where(F.col("data_envio").isNotNull() & F.col("data_entrega").isNotNull()
                      & F.col("uf_entrega").isNotNull())
    span = days_between("data_envio", "data_entrega")
    return rows.groupBy("uf_entrega", month_key("data_envio").alias("mes")).agg(
        F.count(F.lit(1)).alias("envios"), F.avg(span).alias("media_dias"), count_when(span < 0).alias("negativos"))


def cancellation_by_brand(fact: DataFrame, dim_veiculos: DataFrame) -> DataFrame:
    """Cancellation rate of contracts per resolved vehicle brand (fan-out from the vehicle join kept)."""
    vehicles = dim_veiculos.select(F.col("id_veiculo").alias("_v"), "marca")
    rows = fact.select("id_veiculo", "status_contrato").join(vehicles, F.col("id_veiculo") == F.col("_v"), "left")
    status = F.col("status_contrato")
    out = rows.groupBy("marca").agg(count_when(status.isin(*LIVE, CANCELLED)).alias("contratos"),
                                    count_when(status == CANCELLED).alias("cancelados"))
    return out.withColumn("taxa_cancelamento", safe_ratio(F.col("cancelados"), F.col("contratos")))


def member_360(fact: DataFrame, dim_associados: DataFrame) -> DataFrame:
    """One row per member in the fact: name, state, vehicles, live and cancelled contracts, first and last dates."""
    status = F.col("status_contrato")
    per_member = (fact.where(F.col("id_associado").isNotNull())
                  .groupBy("id_associado").agg(
                      F.count_distinct("id_veiculo").alias("veiculos"),
                      F.count_distinct(F.when(status.isin(*LIVE), F.col("id_instalacao"))).alias("contratos_vivos"),
                      F.count_distinct(F.when(status == CANCELLED, F.col("id_instalacao"))).alias("cancelados"),
                      F.min("data_contrato").alias("primeiro_contrato"),
                      F.max("data_contrato").alias("ultimo_contrato")))
    members = dim_associados.select(F.col("id_associado").alias("_a"), "nome_associado", "UF")
    joined = per_member.join(members, F.col("id_associado") == F.col("_a"), "left")
    return joined.select("id_associado", "nome_associado", "UF", "veiculos", "contratos_vivos", "cancelados",
                         "primeiro_contrato", "ultimo_contrato")


def installer_coverage_by_state(dim_instaladores: DataFrame) -> DataFrame:
    """Partners, heavy-vehicle partners, accredited partners and standard-price range per state."""
    return dim_instaladores.groupBy("uf").agg(
        F.count(F.lit(1)).alias("instaladores"), count_when(F.col("atende_pesados")).alias("pesados"),
        F.count("empresa_credenciada").alias("credenciados"), F.min("preco_padrao").alias("preco_min"),
        F.max("preco_padrao").alias("preco_max"), count_when(F.col("preco_padrao").isNull()).alias("sem_preco"))


def audit_sample_by_state(fact: DataFrame, fraction: float = 0.01, seed: int = 17) -> DataFrame:
    """Random sample of installations with a delivery state: each row kept independently.

    The draw is a hash of the row, the seed and a number that tells equal rows
    apart, so the same seed gives the same rows however they are partitioned.
    """
    columns = ["uf_entrega", "id_instalacao", "id_instalador", "status_instalacao", "data_instalacao"]
    rows = (fact.where(F.col("uf_entrega").isNotNull()).groupBy(*columns).agg(F.count(F.lit(1)).alias("_copies"))
            .select(*columns, F.explode(F.sequence(F.lit(1).cast("long"), "_copies")).alias("_copy")))
    draw = F.pmod(F.xxhash64(F.lit(seed), "_copy", *columns), F.lit(1_000_000))
    return rows.where(draw < round(fraction * 1_000_000)).select(*columns)


# ---------------------------------------------------------------- approximate summaries of bronze

def approx_devices_by_state_month(base_frota: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Estimated distinct devices per operation state and load month (HyperLogLog++)."""
    rows = base_frota.select(digits_only("imei_aparelho").alias("imei"), up("uf").alias("uf"),
                             utc_month("ingested_at").alias("mes")).where(_valid(F.col("imei")))
    return rows.groupBy("uf", "mes").agg(F.approx_count_distinct("imei", rsd).cast("double").alias("dispositivos"))


def approx_top_models(associados: DataFrame, top: int = 20) -> DataFrame:
    """The ``top`` most frequent cleaned model texts with their counts.

    Counting is a grouped aggregate with map-side combining, and the top rows
    come from a per-partition top-k merged at the end, so no group or list of
    groups is gathered in one place. The counts are exact, which meets any
    approximation bound.
    """
    counts = (associados.select(up("modelo").alias("modelo")).where(F.col("modelo").isNotNull())
              .groupBy("modelo").agg(F.count(F.lit(1)).alias("n")))
    top_rows = counts.orderBy(F.col("n").desc(), F.col("modelo").asc()).limit(top)
    position = F.row_number().over(Window.orderBy(F.col("n").desc(), F.col("modelo").asc()))
    return top_rows.select("modelo", F.col("n").cast("double").alias("ocorrencias"),
                           position.cast("int").alias("posicao"))
