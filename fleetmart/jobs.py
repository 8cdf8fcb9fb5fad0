"""Runnable jobs: each takes a Spark session and the folder holding the bronze tables.

Every job reads the bronze Parquet tables (``<root>/<name>.parquet``), builds
what it needs in a fresh warehouse folder under the session's shared folder
(``spark.checkpoint.dir``), and returns its result as a DataFrame. Jobs that
publish a table or file write it there as part of the run. With the session
setting ``fleetmart.home`` they keep it in that folder instead, where the next
run replaces it or carries on from it, and dashboards, audits and analyses
read the warehouse as its last refresh left it.
"""

from __future__ import annotations

import secrets
from datetime import datetime, timezone
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetmart.plans import (
    analytics,
    audits,
    capacity,
    dashboards,
    graphs,
    history,
    incremental,
    learning,
    matching,
    operations,
    payouts,
    sharing,
    silver,
    trackers,
)
from fleetmart.plans.daily import daily_load, is_loaded, withdraw
from fleetmart.plans.refresh import SILVER_TABLES, WarehouseBuild
from fleetmart.plans.refresh import refresh_warehouse as _refresh
from fleetmart.session import HOME_SETTING, job_folder
from fleetmart.sources import csv_ingest
from fleetmart.sources.bronze import COLUMNS, Bronze
from fleetmart.sources.export import csv_lines, csv_records, write_csv, write_lines
from fleetmart.sources.warehouse import Warehouse
from fleetmart.streaming import jobs as streaming


def _warehouse(spark: SparkSession, root: str) -> Warehouse:
    return Warehouse(spark, job_folder(spark, "warehouse", root))


def _build(spark: SparkSession, root: str) -> WarehouseBuild:
    """What a job reads: the refreshed warehouse in ``fleetmart.home``, or tables built for this run."""
    return WarehouseBuild(spark, root, standing=_warehouse(spark, root) if spark.conf.get(HOME_SETTING, None) else None)


def _replaced(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Builds a warehouse table and what it reads from bronze, and makes them the current ones."""
    warehouse = _warehouse(spark, root)
    table = getattr(WarehouseBuild(spark, root, warehouse), name)()
    warehouse.publish()
    return table


# ---------------------------------------------------------------- warehouse models

def dim_instaladores(spark: SparkSession, root: str) -> DataFrame:
    """Installer dimension, written to silver."""
    return _replaced(spark, root, "dim_instaladores")


def dim_instaladores_nome_cidade(spark: SparkSession, root: str) -> DataFrame:
    """Installer dimension keyed by name and city together, written to silver."""
    return _replaced(spark, root, "dim_instaladores_nome_cidade")


def dim_associados(spark: SparkSession, root: str) -> DataFrame:
    """Member dimension, written to silver."""
    return _replaced(spark, root, "dim_associados")


def dim_veiculos(spark: SparkSession, root: str) -> DataFrame:
    """Vehicle dimension (one row per raw taxpayer text), written to silver."""
    return _replaced(spark, root, "dim_veiculos")


def dim_veiculos_por_placa(spark: SparkSession, root: str) -> DataFrame:
    """Vehicle dimension with one row per cleaned plate, written to silver."""
    return _replaced(spark, root, "dim_veiculos_por_placa")


def dim_dispositivos(spark: SparkSession, root: str) -> DataFrame:
    """Device dimension, written to silver."""
    return _replaced(spark, root, "dim_dispositivos")


def fct_instalacoes(spark: SparkSession, root: str) -> DataFrame:
    """Installation fact, built after the dimensions it reads, written to silver."""
    return _replaced(spark, root, "fct_instalacoes")


def fct_instalacoes_placa_limpa(spark: SparkSession, root: str) -> DataFrame:
    """Installation fact deduplicated and joined on the cleaned plate, written beside the original."""
    return _replaced(spark, root, "fct_instalacoes_placa_limpa")


def agg_perfil_carteira(spark: SparkSession, root: str) -> DataFrame:
    """Portfolio gold table."""
    return _replaced(spark, root, "agg_perfil_carteira")


def agg_status_operacao(spark: SparkSession, root: str) -> DataFrame:
    """Operations-status gold table."""
    return _replaced(spark, root, "agg_status_operacao")


def agg_ranking_parceiros(spark: SparkSession, root: str) -> DataFrame:
    """Partner scorecard gold table."""
    return _replaced(spark, root, "agg_ranking_parceiros")


def refresh_warehouse(spark: SparkSession, root: str) -> DataFrame:
    """Full refresh of the warehouse; one row per table with its row count."""
    return _refresh(spark, root, _warehouse(spark, root))


def dim_associados_historico(spark: SparkSession, root: str) -> DataFrame:
    """Member dimension with every earlier version of a member's data, written to silver."""
    return _warehouse(spark, root).replace(history.dim_associados_historico(Bronze(spark, root).associados()), "silver",
                                           "dim_associados_historico")


def daily_warehouse_load(spark: SparkSession, root: str) -> DataFrame:
    """Delivered CSV files loaded into the standing warehouse; what that changed in every table."""
    return daily_load(spark, root, Bronze(spark, root).arquivos_csv(), Warehouse(spark, job_folder(spark, "daily", root)))


def withdraw_delivery(spark: SparkSession, root: str, files: list[str] | None = None) -> DataFrame:
    """Delivered files taken back out of the standing warehouse; what that changed in every table.

    By default the last logistics file by name.
    """
    lines = Bronze(spark, root).arquivos_csv()
    warehouse = Warehouse(spark, job_folder(spark, "daily", root))
    if not is_loaded(warehouse):
        daily_load(spark, root, lines, warehouse)
    if files is None:
        last = lines.where(F.col("arquivo").startswith("base_frota_")).agg(F.max("arquivo")).first()[0]
        files = [last] if last else []
    return withdraw(spark, root, files, warehouse)


# ---------------------------------------------------------------- dashboards

def partner_efficiency(spark: SparkSession, root: str) -> DataFrame:
    """Installers ranked by installed / (installed + pending), ties sharing a position."""
    return dashboards.partner_efficiency(_build(spark, root).agg_ranking_parceiros())


def state_bottlenecks(spark: SparkSession, root: str) -> DataFrame:
    """Per delivery state, the share of live vehicles in transit and waiting at the installer."""
    return dashboards.state_bottlenecks(_build(spark, root).agg_status_operacao())


def operations_funnel(spark: SparkSession, root: str) -> DataFrame:
    """Shipped, delivered and installed totals with conversion from the previous stage."""
    return dashboards.operations_funnel(_build(spark, root).agg_status_operacao())


def cost_audit(spark: SparkSession, root: str) -> DataFrame:
    """Average payout per service order and per completed installation, per partner."""
    return dashboards.cost_audit(_build(spark, root).agg_ranking_parceiros())


def operations_status_by_month(spark: SparkSession, root: str) -> DataFrame:
    """The operations table as it was at the end of every month."""
    bronze = Bronze(spark, root)
    return history.operations_status_by_month(bronze.associados(), bronze.base_frota(), _build(spark, root).dim_instaladores())


def top_installers_by_state(spark: SparkSession, root: str) -> DataFrame:
    """The three installers with most installations per state, ties kept."""
    return dashboards.top_installers_by_state(_build(spark, root).agg_ranking_parceiros())


def portfolio_rollup(spark: SparkSession, root: str) -> DataFrame:
    """Portfolio table with month-and-state, month and grand-total subtotals."""
    return dashboards.portfolio_rollup(_build(spark, root).agg_perfil_carteira())


# ---------------------------------------------------------------- exports

def export_ranking_csv(spark: SparkSession, root: str) -> DataFrame:
    """Partner scorecard as CSV lines, most installs first; the file is written too."""
    ranking = _build(spark, root).agg_ranking_parceiros()
    order = [F.col("qtd_instalados").desc()] + [F.col(c).asc_nulls_first() for c in dashboards.PARTNER_KEYS]
    lines = csv_lines(ranking, order)
    write_lines(lines, f"{job_folder(spark, 'export', root)}/agg_ranking_parceiros.csv")
    return lines


def export_gold_csv(spark: SparkSession, root: str) -> DataFrame:
    """Portfolio and operations tables as CSV lines in report order; both files are written."""
    build = _build(spark, root)
    build.ensure(["agg_perfil_carteira", "agg_status_operacao"])
    folder = job_folder(spark, "export", root)
    portfolio = csv_lines(build.agg_perfil_carteira(), [
        F.col("mes_referencia").desc_nulls_last(), F.col("uf").asc_nulls_first(),
        F.col("contratos_ativos").desc_nulls_last(), F.col("linha_veiculo").asc_nulls_first()])
    status = csv_lines(build.agg_status_operacao(), [
        F.col("qtd_instalados").desc_nulls_last(), F.col("uf_entrega").asc_nulls_first()])
    out = []
    for name, lines in (("agg_perfil_carteira.csv", portfolio), ("agg_status_operacao.csv", status)):
        write_lines(lines, f"{folder}/{name}")
        out.append(lines.select(F.lit(name).alias("arquivo"), "linha", "texto"))
    return out[0].unionByName(out[1])


EXPORT_STAMP = datetime(2027, 1, 1, tzinfo=timezone.utc)


def export_silver_csv(spark: SparkSession, root: str, at: datetime = EXPORT_STAMP) -> DataFrame:
    """The four dimensions and the installation fact as CSV records, in no order; the files are written too.

    ``at`` is the processing time that the dimensions carry.
    """
    build = WarehouseBuild(spark, root, at=at)
    build.ensure(SILVER_TABLES)
    folder = job_folder(spark, "export", root)
    records = []
    for name in SILVER_TABLES:
        table = getattr(build, name)()
        write_csv(table, f"{folder}/{name}.csv")
        records.append(csv_records(table).select(F.lit(f"{name}.csv").alias("arquivo"), "texto"))
    return reduce(DataFrame.unionByName, records)


# ---------------------------------------------------------------- audits

def _bronze_tables(spark: SparkSession, root: str, names) -> dict[str, DataFrame]:
    bronze = Bronze(spark, root)
    return {name: bronze.read(name) for name in names}


def duplicate_row_report(spark: SparkSession, root: str) -> DataFrame:
    """Rows, distinct rows and repeated rows of each raw table."""
    return audits.duplicate_row_report(_bronze_tables(
        spark, root, ["instaladores", "ref_marcas", "associados", "base_frota", "arquivos_csv"]))


def bronze_null_report(spark: SparkSession, root: str) -> DataFrame:
    """Rows, NULLs and blank values of every bronze column."""
    return audits.bronze_null_report(_bronze_tables(
        spark, root, ["instaladores", "ref_marcas", "associados", "base_frota"]))


def money_parse_audit(spark: SparkSession, root: str) -> DataFrame:
    """Money texts that read as NULL or whose decimal point reads as a thousands mark."""
    return audits.money_parse_audit(_bronze_tables(spark, root, ["instaladores", "associados", "base_frota"]))


def plate_spelling_variants(spark: SparkSession, root: str) -> DataFrame:
    """Cleaned plates written in more than one raw spelling across both sources."""
    bronze = Bronze(spark, root)
    return audits.plate_spelling_variants(bronze.associados(), bronze.base_frota())


def device_supplier_changes(spark: SparkSession, root: str) -> DataFrame:
    """Devices reported under more than one supplier, with the first and latest supplier."""
    return audits.device_supplier_changes(Bronze(spark, root).base_frota())


def device_reuse(spark: SparkSession, root: str) -> DataFrame:
    """Devices reported on more than one vehicle, with rows and load period."""
    return audits.device_reuse(Bronze(spark, root).base_frota())


def fanout_audit(spark: SparkSession, root: str) -> DataFrame:
    """Installation keys held by several fact rows, with installers, devices and vehicles behind them."""
    return audits.fanout_audit(_build(spark, root).fct_instalacoes())


def fact_key_integrity(spark: SparkSession, root: str) -> DataFrame:
    """NULL and orphan foreign keys of the fact against the four dimensions."""
    build = _build(spark, root)
    build.ensure(["fct_instalacoes", "dim_associados", "dim_veiculos", "dim_dispositivos", "dim_instaladores"])
    return audits.fact_key_integrity(build.fct_instalacoes(), {
        "id_associado": build.dim_associados(), "id_veiculo": build.dim_veiculos(),
        "id_dispositivo": build.dim_dispositivos(), "id_instalador": build.dim_instaladores()})


def logistics_without_contract(spark: SparkSession, root: str) -> DataFrame:
    """Logistics plates that match no contract plate, with rows and load period."""
    bronze = Bronze(spark, root)
    return audits.logistics_without_contract(bronze.associados(), bronze.base_frota())


def contracts_without_shipment(spark: SparkSession, root: str) -> DataFrame:
    """Contracted plates with no logistics record, with latest status and contract date."""
    bronze = Bronze(spark, root)
    return audits.contracts_without_shipment(bronze.associados(), bronze.base_frota())


def unknown_installer_names(spark: SparkSession, root: str) -> DataFrame:
    """Installer names in the logistics log that match no registered installer."""
    bronze = Bronze(spark, root)
    return audits.unknown_installer_names(bronze.base_frota(), bronze.instaladores())


def installer_price_conflicts(spark: SparkSession, root: str) -> DataFrame:
    """Installer name and city groups registered with different prices, and the kept price."""
    build = _build(spark, root)
    return audits.installer_price_conflicts(build.bronze.instaladores(), build.dim_instaladores())


def brand_keyword_matches(spark: SparkSession, root: str) -> DataFrame:
    """Every dictionary entry each distinct model text matches."""
    bronze = Bronze(spark, root)
    return audits.brand_keyword_matches(bronze.associados(), bronze.ref_marcas())


def brand_dictionary_overlaps(spark: SparkSession, root: str) -> DataFrame:
    """Keywords contained in a keyword of a different brand."""
    return audits.brand_dictionary_overlaps(Bronze(spark, root).ref_marcas())


def brand_resolution_coverage(spark: SparkSession, root: str) -> DataFrame:
    """Vehicles and brands per class by brand source (declared, dictionary, fallback)."""
    bronze = Bronze(spark, root)
    vehicles = silver.dim_veiculos(bronze.associados(), bronze.ref_marcas(), with_origin=True)
    return audits.brand_resolution_coverage(vehicles)


# ---------------------------------------------------------------- analytics

def contract_status_history(spark: SparkSession, root: str) -> DataFrame:
    """Contract status changes per plate across loads."""
    return analytics.contract_status_history(Bronze(spark, root).associados())


def plate_lifecycle(spark: SparkSession, root: str) -> DataFrame:
    """First ship, delivery and install dates and the latest install status per plate."""
    return analytics.plate_lifecycle(Bronze(spark, root).base_frota())


def monthly_churn(spark: SparkSession, root: str) -> DataFrame:
    """New and cancelled plates per load month."""
    return analytics.monthly_churn(Bronze(spark, root).associados())


def contract_survival(spark: SparkSession, root: str) -> DataFrame:
    """Share of contracts alive after each month since their start, per vehicle class."""
    return analytics.contract_survival(Bronze(spark, root).associados(), _build(spark, root).dim_veiculos_por_placa())


def late_logistics_rows(spark: SparkSession, root: str) -> DataFrame:
    """Logistics reports loaded more than 30 days after their latest event, per load month."""
    return analytics.late_logistics_rows(Bronze(spark, root).base_frota())


def lead_time_percentiles(spark: SparkSession, root: str) -> DataFrame:
    """Exact median and 90th percentile of transport and installation days per installer."""
    return analytics.lead_time_percentiles(_build(spark, root).fct_instalacoes())


def approx_lead_time_quantiles(spark: SparkSession, root: str) -> DataFrame:
    """Approximate median and 90th percentile of transport days per installer."""
    return analytics.approx_lead_time_quantiles(_build(spark, root).fct_instalacoes())


def installer_backlog_aging(spark: SparkSession, root: str) -> DataFrame:
    """Delivered but not installed trackers per installer and age band."""
    return analytics.installer_backlog_aging(_build(spark, root).fct_instalacoes())


def payout_by_month(spark: SparkSession, root: str) -> DataFrame:
    """Completed installs, payout and installs without a price per installer and month."""
    return analytics.payout_by_month(_build(spark, root).fct_instalacoes())


def consent_risk_by_installer(spark: SparkSession, root: str) -> DataFrame:
    """Completed installs with an unsigned or missing consent form, per installer."""
    return analytics.consent_risk_by_installer(_build(spark, root).fct_instalacoes())


def transit_days_by_state_month(spark: SparkSession, root: str) -> DataFrame:
    """Mean transport days and negative spans per delivery state and month."""
    return analytics.transit_days_by_state_month(_build(spark, root).fct_instalacoes())


def cancellation_by_brand(spark: SparkSession, root: str) -> DataFrame:
    """Cancellation rate per resolved vehicle brand."""
    build = _build(spark, root)
    build.ensure(["fct_instalacoes", "dim_veiculos"])
    return analytics.cancellation_by_brand(build.fct_instalacoes(), build.dim_veiculos())


def member_360(spark: SparkSession, root: str) -> DataFrame:
    """One row per member: name, state, vehicles, live and cancelled contracts, first and last dates."""
    build = _build(spark, root)
    build.ensure(["fct_instalacoes", "dim_associados"])
    return analytics.member_360(build.fct_instalacoes(), build.dim_associados())


def installer_coverage_by_state(spark: SparkSession, root: str) -> DataFrame:
    """Partners, heavy-vehicle partners, accredited partners and price range per state."""
    return analytics.installer_coverage_by_state(_build(spark, root).dim_instaladores())


def audit_sample_by_state(spark: SparkSession, root: str) -> DataFrame:
    """A seeded one-percent sample of installations with a delivery state, for field audits."""
    return analytics.audit_sample_by_state(_build(spark, root).fct_instalacoes())


def approx_devices_by_state_month(spark: SparkSession, root: str) -> DataFrame:
    """Estimated distinct devices per operation state and load month."""
    return analytics.approx_devices_by_state_month(Bronze(spark, root).base_frota())


def approx_top_models(spark: SparkSession, root: str) -> DataFrame:
    """The twenty most frequent cleaned model texts with their counts."""
    return analytics.approx_top_models(Bronze(spark, root).associados())


# ---------------------------------------------------------------- CSV ingest

def _ingest(spark: SparkSession, root: str, table: str) -> DataFrame:
    lines = Bronze(spark, root).arquivos_csv()
    warehouse = Warehouse(spark, job_folder(spark, "ingest", root))
    loaded = csv_ingest.ingest_csv(lines, table, warehouse)
    stored = warehouse.read_if_present("bronze", table)  # with the files of earlier runs
    return loaded if stored is None else stored


def ingest_associados_csv(spark: SparkSession, root: str) -> DataFrame:
    """Valid rows of the delivered associados files, line number as text.

    The file's own ``linha`` column (vehicle class) is kept in the bronze
    table; in this listing ``linha`` is the line number.
    """
    rows = _ingest(spark, root, "associados")
    return rows.select("arquivo", F.col("linha_arquivo").cast("string").alias("linha"),
                       *[c for c in COLUMNS["associados"] if c != "linha"])


def ingest_base_frota_csv(spark: SparkSession, root: str) -> DataFrame:
    """Valid rows of the delivered base_frota files."""
    rows = _ingest(spark, root, "base_frota")
    return rows.select("arquivo", F.col("linha_arquivo").alias("linha"), *COLUMNS["base_frota"])


def ingest_instaladores_csv(spark: SparkSession, root: str) -> DataFrame:
    """Valid rows of the delivered instaladores files."""
    rows = _ingest(spark, root, "instaladores")
    return rows.select("arquivo", F.col("linha_arquivo").alias("linha"), *COLUMNS["instaladores"])


# ---------------------------------------------------------------- linked groups

def member_entity_resolution(spark: SparkSession, root: str) -> DataFrame:
    """Taxpayer numbers grouped through shared phones or e-mail addresses."""
    return graphs.member_entity_resolution(Bronze(spark, root).associados())


def device_plate_components(spark: SparkSession, root: str) -> DataFrame:
    """Plates and devices connected through shared devices, one row per plate."""
    return graphs.device_plate_components(Bronze(spark, root).base_frota())


def tracker_vehicle_periods(spark: SparkSession, root: str) -> DataFrame:
    """Which tracker was in which vehicle and when, and what ended it."""
    return trackers.tracker_vehicle_periods(Bronze(spark, root).base_frota())


# ---------------------------------------------------------------- streaming

def _stream_files(root: str, table: str) -> str:
    # A glob that matches exactly the table's Parquet file or folder.
    return f"{root}/{table}[.]parquet"


def _stream_paths(spark: SparkSession, root: str, purpose: str) -> streaming.StreamPaths:
    return streaming.StreamPaths(job_folder(spark, purpose, root))


def stream_latest_fleet_status(spark: SparkSession, root: str) -> DataFrame:
    """Current-status table: each raw plate's latest logistics report, maintained from the stream."""
    paths = _stream_paths(spark, root, "fleet-status")
    streaming.latest_fleet_status(spark, _stream_files(root, "base_frota"), paths)
    return streaming.fleet_status_table(spark, paths)


def stream_status_by_state(spark: SparkSession, root: str) -> DataFrame:
    """Current tracker status counts per state, moved as plates' latest reports change."""
    paths = _stream_paths(spark, root, "fleet-status")
    streaming.latest_fleet_status(spark, _stream_files(root, "base_frota"), paths)
    return streaming.status_counts_table(spark, paths)


def stream_daily_loads(spark: SparkSession, root: str) -> DataFrame:
    """Reports and distinct plates per load day and state, from the logistics stream."""
    paths = _stream_paths(spark, root, "daily-loads")
    streaming.daily_loads(spark, _stream_files(root, "base_frota"), paths)
    return streaming.daily_loads_table(spark, paths)


def stream_dim_dispositivos(spark: SparkSession, root: str) -> DataFrame:
    """Device dimension maintained from the logistics stream."""
    paths = _stream_paths(spark, root, "devices")
    streaming.device_dimension(spark, _stream_files(root, "base_frota"), paths)
    return streaming.keyed_table(spark, paths, "dim_dispositivos")


def stream_upsert_dim_associados(spark: SparkSession, root: str) -> DataFrame:
    """Member dimension kept current from the contract-load stream."""
    paths = _stream_paths(spark, root, "members")
    streaming.member_dimension(spark, _stream_files(root, "associados"), paths)
    return streaming.keyed_table(spark, paths, "dim_associados")


# ---------------------------------------------------------------- learned estimates

def predict_cancellation(spark: SparkSession, root: str) -> DataFrame:
    """Probability of cancellation for every live or cancelled installation."""
    build = _build(spark, root)
    build.ensure(["fct_instalacoes", "dim_veiculos", "dim_associados"])
    return learning.predict_cancellation(build.fct_instalacoes(), build.dim_veiculos(), build.dim_associados())


def predict_install_days(spark: SparkSession, root: str) -> DataFrame:
    """Days from delivery to installation, learned from finished installs."""
    build = _build(spark, root)
    build.ensure(["fct_instalacoes", "dim_veiculos"])
    return learning.predict_install_days(build.fct_instalacoes(), build.dim_veiculos())


def infer_brand_from_model(spark: SparkSession, root: str) -> DataFrame:
    """Brand predicted from the model text where the declared brand is missing."""
    bronze = Bronze(spark, root)
    return learning.infer_brand_from_model(bronze.associados(), bronze.ref_marcas())


# ---------------------------------------------------------------- incremental fact

def incremental_fct_instalacoes(spark: SparkSession, root: str) -> DataFrame:
    """Installation fact built from rows loaded up to 60% of the load history, then brought
    up to date in two increments (to 80%, then to the latest load)."""
    bronze = Bronze(spark, root)
    state = incremental.IncrementalFact(spark, job_folder(spark, "incremental", root))
    for upper in incremental.load_time_cuts(bronze, [0.6, 0.8]):
        state.apply(bronze, upper)
    return state.fact()


# ---------------------------------------------------------------- operational follow-ups

def unexplained_payouts(spark: SparkSession, root: str) -> DataFrame:
    """Installations paid at none of the installer's registered prices."""
    bronze = Bronze(spark, root)
    return payouts.unexplained_payouts(bronze.base_frota(), bronze.instaladores(),
                                       _build(spark, root).dim_veiculos_por_placa())


def payout_at_valid_price(spark: SparkSession, root: str) -> DataFrame:
    """Installations at the price that was registered when they were done."""
    build = _build(spark, root)
    build.ensure(["fct_instalacoes_placa_limpa"])
    return payouts.payout_at_valid_price(build.fct_instalacoes_placa_limpa(), Bronze(spark, root).instaladores(),
                                         build.dim_instaladores(), build.dim_veiculos_por_placa())


def repair_logistics_plates(spark: SparkSession, root: str) -> DataFrame:
    """Mistyped plates of the logistics log with the contracted plate they probably mean."""
    bronze = Bronze(spark, root)
    return matching.repair_logistics_plates(bronze.associados(), bronze.base_frota())


def suggest_installers(spark: SparkSession, root: str) -> DataFrame:
    """The cheapest capable installer nearby for each live contract without a tracker."""
    bronze = Bronze(spark, root)
    return matching.suggest_installers(bronze.associados(), bronze.base_frota(), bronze.instaladores())


def fictitious_data_copy(spark: SparkSession, root: str, secret: str | None = None) -> DataFrame:
    """Copies of the contract and logistics tables with fictitious personal values; returns what replaces what.

    The same ``secret`` gives the same values again. Without one, a new one is drawn, and nobody can repeat the copies.
    The table of originals is kept in another folder than the copies.
    """
    secret = secret or secrets.token_hex(16)
    bronze = Bronze(spark, root)
    tables = {name: bronze.read(name) for name in sharing.PERSONAL}
    originals = Warehouse(spark, job_folder(spark, "fictitious-originals", root))
    values = originals.replace(sharing.replaced_values(tables, secret), "bronze", "originais")
    copies = Warehouse(spark, job_folder(spark, "fictitious", root))
    for name, rows in tables.items():
        copies.write(sharing.fictitious_copy(rows, name, secret), "bronze", name)
    copies.publish()
    return values


def installer_capacity_forecast(spark: SparkSession, root: str) -> DataFrame:
    """Expected installations per installer and week, for planning stock shipments."""
    return capacity.installer_capacity_forecast(_build(spark, root).fct_instalacoes_placa_limpa())


def installer_sla_breaches(spark: SparkSession, root: str) -> DataFrame:
    """Installs within and beyond 15 days of delivery, and overdue waiting trackers."""
    return operations.installer_sla_breaches(_build(spark, root).fct_instalacoes())


def trackers_to_recover(spark: SparkSession, root: str) -> DataFrame:
    """Cancelled contracts whose tracker is still installed."""
    return operations.trackers_to_recover(_build(spark, root).fct_instalacoes())


def member_contact_changes(spark: SparkSession, root: str) -> DataFrame:
    """Members whose phone or e-mail differs across loads."""
    return operations.member_contact_changes(Bronze(spark, root).associados())
