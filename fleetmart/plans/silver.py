"""Silver models: the four dimensions and the installation fact, built from bronze.

Each model is a pure function from input DataFrames to a DataFrame; writing
is left to the caller (see ``fleetmart.plans.refresh``). Text rules:

* ``up`` strips Unicode white space and upper-cases (accents kept);
* ``title`` capitalises words after white space or '-';
* money texts are read leniently (every '.' is a thousands mark);
* surrogate keys are lower-case hex MD5 of the cleaned natural key.

Deduplication always happens before anything expensive (keyword matching,
date parsing, joins), so those steps see one row per key.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fleetmart.functions import (
    alphanumeric_key,
    chassis,
    composite_md5,
    digits_only,
    hex_md5,
    is_yes,
    label_if_yes,
    low,
    parse_date,
    parse_money,
    person_name,
    plate,
    recode,
    separators_to_spaces,
    title,
    up,
)
from fleetmart.operators.dedup import keep_first, keep_latest
from fleetmart.operators.joins import broadcast_if_small
from fleetmart.operators.keywords import match_keywords

# Declared brands that say nothing about the vehicle.
PLACEHOLDER_BRANDS = ["OUTROS", "IMP/OUTROS"]
FALLBACK_BRAND = "OUTROS"

# Vehicle class recoding: raw classes (cleaned) grouped into the standard class.
VEHICLE_CLASSES = {
    "PESADOS": ["CAMINHÃO", "TERCEIROS", "MAQUINAS"],
    "LEVES": ["PARTICULAR"],
    "CARRETAS": ["GUINDASTE HID VEIC MD 45007"],
}

NETWORK_LABEL = "AZIMUTE"
HEAVY_CLASS = "PESADOS"


def run_time(at: datetime | None = None) -> Column:
    """One processing time for all rows: the query's clock, or a fixed time for repeatable runs."""
    return F.current_timestamp() if at is None else F.lit(at).cast("timestamp")


def _up_to(rows: DataFrame, last: str) -> DataFrame:
    """Raw rows without the columns after ``last``, the last one that is used, but with their load time.

    Ties go to the smallest values in table order, so what comes after the last used column cannot matter.
    """
    return rows.select(*rows.columns[:rows.columns.index(last) + 1], "ingested_at")


# ---------------------------------------------------------------- installers

def installer_rows(instaladores: DataFrame) -> DataFrame:
    """The raw register row that stands for each cleaned name (``_nome``) and city (``_cidade``)."""
    raw = instaladores.columns
    keyed = (instaladores.where(F.col("instalador").isNotNull())
             .withColumn("_nome", up("instalador"))
             .withColumn("_cidade", title("cidade")))
    # Smallest raw name wins within a cleaned name and city; then the other raw columns.
    return keep_first(keyed, ["_nome", "_cidade"], order=["instalador"],
                      tie_break=[c for c in raw if c != "instalador"])


def _installer_columns(rows: DataFrame, key: Column, at: datetime | None) -> DataFrame:
    return rows.select(
        key.alias("id_instalador"),
        F.col("_nome").alias("nome_instalador"),
        F.col("_cidade").alias("cidade_base"),
        up("uf").alias("uf"),
        digits_only("telefone").alias("contato"),
        is_yes("atende_pesados").alias("atende_pesados"),
        parse_money("valor_leves").alias("preco_padrao"),
        parse_money("valor_pesados").alias("preco_pesados"),
        label_if_yes("parceiro_azimute", NETWORK_LABEL).alias("empresa_credenciada"),
        run_time(at).alias("processed_at"),
    )


def dim_instaladores(instaladores: DataFrame, at: datetime | None = None) -> DataFrame:
    """Installer register: one row per cleaned name and base city.

    The key hashes the cleaned name only, so a name registered in two cities
    repeats its key (and multiplies rows of whatever joins on it).
    """
    rows = installer_rows(instaladores)
    return _installer_columns(rows, hex_md5(F.col("_nome")), at)


def dim_instaladores_nome_cidade(instaladores: DataFrame, at: datetime | None = None) -> DataFrame:
    """Installer register keyed by name and city together, so keys are unique per row.

    The key is the MD5 of a JSON object holding both parts, which keeps
    different pairs apart even when a part contains a separator or is NULL.
    """
    rows = installer_rows(instaladores)
    key = hex_md5(F.to_json(F.struct(F.col("_nome").alias("n"), F.col("_cidade").alias("c"))))
    return _installer_columns(rows, key, at)


# ---------------------------------------------------------------- members

def member_columns(latest: DataFrame, processed_at: Column, *more: str) -> DataFrame:
    """The member dimension's columns from raw rows with a cleaned taxpayer number (``_cpf``), and ``more`` of theirs."""
    return latest.select(
        hex_md5("_cpf").alias("id_associado"),
        person_name("associado").alias("nome_associado"),
        F.col("_cpf").alias("cpf"),
        parse_date("dt_nascimento", what="birth date").alias("dt_nascimento"),
        digits_only("telefone").alias("telefone"),
        low("email").alias("email"),
        up("estado").alias("UF"),
        title("cidade").alias("cidade"),
        processed_at.alias("processed_at"),
        *more,
    )


def dim_associados(associados: DataFrame, at: datetime | None = None) -> DataFrame:
    """Latest cleaned record per taxpayer number (digits only; NULL is one member)."""
    keyed = _up_to(associados, "cidade").withColumn("_cpf", digits_only("cpf"))
    latest = keep_latest(keyed, ["_cpf"], derived=["_cpf"])
    return member_columns(latest, run_time(at))


# ---------------------------------------------------------------- vehicles

def brand_entries(ref_marcas: DataFrame) -> DataFrame:
    """Dictionary entries with a cleaned keyword key and the brand written with spaces for hyphens."""
    return ref_marcas.select(
        alphanumeric_key("palavra_chave").alias("_kw"),
        F.replace(F.col("marca_normalizada"), F.lit("-"), F.lit(" ")).alias("_brand"),
    ).where(F.col("_kw").isNotNull())


def resolve_brands(vehicles: DataFrame, key: str, ref_marcas: DataFrame, how: str = "auto") -> DataFrame:
    """Add ``_dict_brand``: the brand of the best dictionary keyword found in the model text.

    ``vehicles`` must have one row per ``key``. The longest matching keyword
    wins, then the smallest brand, NULL brands last. A model without any match
    gets NULL. The matched pairs stay partitioned by ``key`` (the broadcast
    match keeps the vehicles' partitioning), so the pick is a local sort.
    """
    texts = vehicles.withColumn("_km", alphanumeric_key("modelo"))
    matched = match_keywords(texts, "_km", brand_entries(ref_marcas), "_kw", how=how)
    best = Window.partitionBy(key).orderBy(F.length("_kw").desc_nulls_last(), F.col("_brand").asc_nulls_last())
    return (matched.withColumn("_pick", F.row_number().over(best)).where(F.col("_pick") == 1)
            .select(*vehicles.columns, F.col("_brand").alias("_dict_brand")))


def _vehicle_columns(rows: DataFrame, at: datetime | None, with_origin: bool = False) -> DataFrame:
    declared = up("marca")
    trusted = F.when(~declared.isin(*PLACEHOLDER_BRANDS), declared)
    cols = [
        hex_md5(plate("placa")).alias("id_veiculo"),
        plate("placa").alias("placa"),
        chassis("chassi").alias("chassi"),
        F.coalesce(trusted, F.col("_dict_brand"), F.lit(FALLBACK_BRAND)).alias("marca"),
        separators_to_spaces("modelo").alias("modelo"),
        F.col("ano_de_fabricacao").alias("ano_fabricacao"),
        parse_money("valor_fipe").alias("valor_fipe"),
        recode(up("linha"), VEHICLE_CLASSES).alias("linha_veiculo"),
        run_time(at).alias("processed_at"),
    ]
    if with_origin:
        origin = (F.when(trusted.isNotNull(), F.lit("DECLARADA"))
                  .when(F.col("_dict_brand").isNotNull(), F.lit("DICIONARIO"))
                  .otherwise(F.lit("PADRAO")))
        cols.append(origin.alias("origem"))
    return rows.select(*cols)


def dim_veiculos(associados: DataFrame, ref_marcas: DataFrame, at: datetime | None = None,
                 with_origin: bool = False, match: str = "auto") -> DataFrame:
    """Vehicles with a plate, one per raw taxpayer text, brand resolved and class standardised.

    Deduplication is by the raw ``cpf`` text after dropping rows without a
    plate, so an owner of several vehicles keeps only the latest one here
    (``dim_veiculos_por_placa`` keeps them all).
    """
    latest = keep_latest(_up_to(associados.where(F.col("placa").isNotNull()), "linha"), ["cpf"])
    return _vehicle_columns(resolve_brands(latest, "cpf", ref_marcas, how=match), at, with_origin)


def dim_veiculos_por_placa(associados: DataFrame, ref_marcas: DataFrame, at: datetime | None = None,
                           match: str = "auto") -> DataFrame:
    """Vehicles keyed by cleaned plate: the latest contract row of each plate, every vehicle kept."""
    keyed = _up_to(associados, "linha").withColumn("_plate", plate("placa")).where(
        F.col("_plate").isNotNull() & (F.col("_plate") != ""))
    latest = keep_latest(keyed, ["_plate"], derived=["_plate"])
    return _vehicle_columns(resolve_brands(latest, "_plate", ref_marcas, how=match), at)


# ---------------------------------------------------------------- devices

def dim_dispositivos(base_frota: DataFrame, at: datetime | None = None) -> DataFrame:
    """One row per cleaned device number: latest supplier and first load time.

    Rows whose raw number is NULL or exactly '' are dropped; ' ', 'N/A' and '0'
    stay, and numbers without digits share the key ''. The latest row and the
    first sighting come from one grouped aggregate, partial on the map side.
    """
    kept = (_up_to(base_frota, "empresa_rastreamento")
            .where(F.col("imei_aparelho").isNotNull() & (F.col("imei_aparelho") != ""))
            .withColumn("_imei", digits_only("imei_aparelho")))
    latest_first = F.struct((-F.unix_micros("ingested_at")).alias("t"), "imei_aparelho", "empresa_rastreamento")
    per_device = kept.groupBy("_imei").agg(
        F.min_by("empresa_rastreamento", latest_first).alias("_empresa"),
        F.min("ingested_at").alias("_first_seen"))
    return per_device.select(
        hex_md5("_imei").alias("id_dispositivo"),
        F.col("_imei").alias("imei"),
        up("_empresa").alias("empresa"),
        F.col("_first_seen").alias("data_primeira_aparicao"),
        run_time(at).alias("processed_at"),
    )


# ---------------------------------------------------------------- fact

FACT_COLUMNS = ["id_instalacao", "id_associado", "id_veiculo", "id_dispositivo", "id_instalador",
                "data_contrato", "status_contrato", "valor_instalacao", "data_envio", "data_entrega",
                "data_instalacao", "status_envio", "status_instalacao", "termo_assinado", "cidade_entrega",
                "uf_entrega", "ingested_at"]


def contract_stage(associados: DataFrame, clean_plates: bool = False) -> DataFrame:
    """Latest contract row per plate (raw text, or cleaned plate), with the fact's contract columns.

    Cleaned plates and taxpayer numbers (``_placa``, ``_cpf``) stand for the keys made of them, which are much longer.
    """
    if clean_plates:
        latest = keep_latest(associados.withColumn("_p", plate("placa")), ["_p"], derived=["_p"])
    else:
        latest = keep_latest(associados, ["placa"])
    return latest.select(
        plate("placa").alias("_placa"),
        digits_only("cpf").alias("_cpf"),
        parse_date("dt_contrato", what="contract date").alias("data_contrato"),
        up("situacao").alias("status_contrato"),
        F.col("ingested_at"),
    )


def logistics_stage(base_frota: DataFrame, clean_plates: bool = False) -> DataFrame:
    """Latest logistics report per plate (raw text, or cleaned plate), cleaned for the fact."""
    if clean_plates:
        latest = keep_latest(base_frota.withColumn("_p", plate("placa")), ["_p"], derived=["_p"])
    else:
        latest = keep_latest(base_frota, ["placa"])
    return latest.select(
        digits_only("imei_aparelho").alias("_imei"),
        plate("placa").alias("_placa_frota"),
        up("auto_eletrica_compativel").alias("_nome_instalador"),
        parse_date("dt_envio", what="ship date").alias("_envio"),
        parse_date("dt_entrega", what="delivery date").alias("_entrega"),
        parse_date("dt_instalacao", what="install date").alias("_instalacao"),
        up("status_envio").alias("status_envio"),
        up("status_instalacao").alias("status_instalacao"),
        up("termo_assinado").alias("termo_assinado"),
        title("cidade").alias("_cidade_operacao"),
        up("uf").alias("_uf_operacao"),
    )


def fct_instalacoes(associados: DataFrame, base_frota: DataFrame, dim_veiculos_df: DataFrame,
                    dim_instaladores_df: DataFrame, clean_plates: bool = False) -> DataFrame:
    """Tracker life cycle per plate: latest contract, latest logistics report, class and installer.

    Contracts join logistics on the cleaned plate (shuffle join; the result
    stays hash-partitioned on it, so the vehicle-class join reuses it),
    then the small installer register is broadcast after a size check. Every
    join is a left join and duplicates on the right multiply rows, by design.
    All three date imputations read the unimputed dates. Keys are made after
    the joins, so that the shorter texts they are made of travel.
    """
    contracts = contract_stage(associados, clean_plates)
    logistics = logistics_stage(base_frota, clean_plates)
    classes = dim_veiculos_df.select(F.col("placa").alias("_placa_dim"), "linha_veiculo")
    installers = broadcast_if_small(dim_instaladores_df.select(
        "id_instalador", F.col("nome_instalador").alias("_nome_dim"), "cidade_base",
        F.col("uf").alias("_uf_dim"), "preco_padrao", "preco_pesados"))

    joined = (contracts
              .join(logistics, contracts["_placa"] == logistics["_placa_frota"], "left")
              .join(classes, F.col("_placa") == F.col("_placa_dim"), "left")
              .join(installers, F.col("_nome_instalador") == F.col("_nome_dim"), "left"))

    not_shipped = F.col("status_envio") == F.lit("N/A")
    already_has = F.col("status_instalacao").contains("JÁ POSSUI")
    member = hex_md5("_cpf")
    return joined.select(
        composite_md5("_placa", member).alias("id_instalacao"), member.alias("id_associado"),
        hex_md5("_placa").alias("id_veiculo"), hex_md5("_imei").alias("id_dispositivo"), "id_instalador",
        "data_contrato", "status_contrato",
        F.when(F.col("linha_veiculo") == F.lit(HEAVY_CLASS), F.col("preco_pesados"))
        .otherwise(F.col("preco_padrao")).alias("valor_instalacao"),
        F.when(F.col("_envio").isNull() & not_shipped, F.col("_instalacao"))
        .otherwise(F.col("_envio")).alias("data_envio"),
        F.when(F.col("_entrega").isNull() & not_shipped, F.col("_instalacao"))
        .otherwise(F.col("_entrega")).alias("data_entrega"),
        F.when(F.col("_instalacao").isNull() & already_has, F.col("data_contrato"))
        .otherwise(F.col("_instalacao")).alias("data_instalacao"),
        "status_envio", "status_instalacao", "termo_assinado",
        F.coalesce(F.col("cidade_base"), F.col("_cidade_operacao")).alias("cidade_entrega"),
        F.coalesce(F.col("_uf_dim"), F.col("_uf_operacao")).alias("uf_entrega"),
        "ingested_at",
    )
