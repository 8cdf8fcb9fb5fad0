"""Data-quality audits over bronze and silver: duplicates, completeness, parse failures,
orphan keys, spelling variants and dictionary conflicts.

Every audit aggregates on the cluster; wide distinct counts are computed in two
grouping steps (first per key and value, then per key) so each step gets map-side
partial aggregation and a hot key never lands whole on one task.
"""

from __future__ import annotations

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from fleetmart.functions import (
    alphanumeric_key,
    blank,
    digits_only,
    parse_date,
    parse_money,
    plate,
    strip,
    title,
    up,
)
from fleetmart.operators.dedup import latest_with
from fleetmart.operators.joins import broadcast_if_small
from fleetmart.operators.keywords import match_keywords
from fleetmart.operators.metrics import count_when

STOCK_PLATES = ["ESTOQUE", "SEM PLACA"]


def _valid_plate(p):
    return p.isNotNull() & (p != "")


# ---------------------------------------------------------------- raw tables

def duplicate_row_report(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Per table: rows, distinct rows (all columns, NULL equal to NULL) and repeated rows."""
    parts = []
    for name, df in tables.items():
        per_row = df.groupBy(*df.columns).count()
        parts.append(per_row.agg(F.lit(name).alias("tabela"),
                                 F.coalesce(F.sum("count"), F.lit(0)).cast("bigint").alias("linhas"),
                                 F.count(F.lit(1)).alias("distintas")))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out.withColumn("repetidas", F.col("linhas") - F.col("distintas"))


def bronze_null_report(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Per table and column: rows, NULLs and blank (white-space only) values; one scan per table."""
    parts = []
    for name, df in tables.items():
        aggs = [F.count(F.lit(1)).alias("_rows")]
        for f in df.schema.fields:
            aggs.append(count_when(F.col(f.name).isNull()).alias(f"n_{f.name}"))
            empty = blank(f.name) if isinstance(f.dataType, T.StringType) else F.lit(False)
            aggs.append(count_when(empty).alias(f"v_{f.name}"))
        wide = df.agg(*aggs)
        entries = F.array(*[F.struct(F.lit(f.name).alias("coluna"), F.col(f"n_{f.name}").alias("nulos"),
                                     F.col(f"v_{f.name}").alias("vazios")) for f in df.schema.fields])
        parts.append(wide.select(F.lit(name).alias("tabela"), F.col("_rows").alias("linhas"),
                                 F.explode(entries).alias("e"))
                     .select("tabela", "e.coluna", "linhas", "e.nulos", "e.vazios"))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


MONEY_COLUMNS = [("instaladores", "valor_leves"), ("instaladores", "valor_pesados"),
                 ("associados", "valor_fipe"), ("base_frota", "valor_instalacao")]


def money_parse_audit(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Money texts the lenient parser reads as NULL ('ILEGIVEL') or where a decimal point
    becomes a thousands mark ('PONTO_DECIMAL', e.g. '90.00' read as 9000)."""
    parts = []
    for table, column in MONEY_COLUMNS:
        df = tables[table]
        parts.append(df.where(F.col(column).isNotNull())
                     .groupBy(F.col(column).alias("texto")).count()
                     .select(F.lit(table).alias("tabela"), F.lit(column).alias("coluna"), "texto",
                             F.col("count").alias("linhas")))
    texts = parts[0]
    for p in parts[1:]:
        texts = texts.unionByName(p)
    bare = F.regexp_replace(strip("texto"), r"^R\$[\t\n\x0B\f\r\x{85}\p{Z}]*", "")
    motivo = (F.when(parse_money("texto").isNull(), F.lit("ILEGIVEL"))
              .when(bare.rlike(r"^[0-9]+\.[0-9]{2}$"), F.lit("PONTO_DECIMAL")))
    return (texts.withColumn("motivo", motivo).where(F.col("motivo").isNotNull())
            .select("tabela", "coluna", "texto", "motivo", "linhas"))


def plate_spelling_variants(associados: DataFrame, base_frota: DataFrame) -> DataFrame:
    """Cleaned plates written in more than one raw spelling across contracts and logistics."""
    spellings = (associados.select(F.col("placa").alias("raw"), F.lit(True).alias("a"), F.lit(False).alias("f"))
                 .unionByName(base_frota.select(F.col("placa").alias("raw"), F.lit(False).alias("a"),
                                                F.lit(True).alias("f")))
                 .withColumn("p", plate("raw")).where(_valid_plate(F.col("p"))))
    per_spelling = spellings.groupBy("p", "raw").agg(F.max("a").alias("a"), F.max("f").alias("f"))
    return (per_spelling.groupBy("p")
            .agg(F.count(F.lit(1)).alias("grafias"), count_when(F.col("a")).alias("grafias_associados"),
                 count_when(F.col("f")).alias("grafias_frota"))
            .where(F.col("grafias") > 1)
            .select(F.col("p").alias("placa"), "grafias", "grafias_associados", "grafias_frota"))


# ---------------------------------------------------------------- devices

def device_supplier_changes(base_frota: DataFrame) -> DataFrame:
    """Devices reported under more than one supplier, with the first and the latest supplier."""
    rows = (base_frota.select(digits_only("imei_aparelho").alias("imei"), up("empresa_rastreamento").alias("e"),
                              "ingested_at")
            .where((F.col("imei") != "") & F.col("e").isNotNull()))
    per_supplier = rows.groupBy("imei", "e").agg(F.min("ingested_at").alias("first"),
                                                 F.max("ingested_at").alias("last"))
    return (per_supplier.groupBy("imei")
            .agg(F.count(F.lit(1)).alias("fornecedores"),
                 F.min_by("e", F.struct("first", "e")).alias("primeiro"),
                 F.min_by("e", F.struct((-F.unix_micros("last")).alias("t"), "e")).alias("ultimo"))
            .where(F.col("fornecedores") > 1))


def _linked_rows(base_frota: DataFrame) -> DataFrame:
    return (base_frota.select(digits_only("imei_aparelho").alias("imei"), plate("placa").alias("p"), "ingested_at")
            .where(F.col("imei").isNotNull() & (F.col("imei") != "") & _valid_plate(F.col("p"))
                   & ~F.col("p").isin(*STOCK_PLATES)))


def device_reuse(base_frota: DataFrame) -> DataFrame:
    """Devices reported on more than one vehicle, with row count and load period."""
    per_pair = _linked_rows(base_frota).groupBy("imei", "p").agg(
        F.count(F.lit(1)).alias("n"), F.min("ingested_at").alias("lo"), F.max("ingested_at").alias("hi"))
    return (per_pair.groupBy("imei")
            .agg(F.count(F.lit(1)).alias("placas"), F.sum("n").alias("linhas"),
                 F.min("lo").alias("primeira_carga"), F.max("hi").alias("ultima_carga"))
            .where(F.col("placas") > 1))


# ---------------------------------------------------------------- fact integrity

def fanout_audit(fact: DataFrame) -> DataFrame:
    """Installation keys (NULL included) held by several fact rows, with the installers,
    devices and vehicles behind the duplication. Only duplicated keys reach the distinct counts."""
    repeated = (fact.groupBy(F.col("id_instalacao").alias("_id")).agg(F.count(F.lit(1)).alias("linhas"))
                .where(F.col("linhas") > 1))
    rows = (fact.join(repeated, fact["id_instalacao"].eqNullSafe(repeated["_id"]), "inner")
            .select("id_instalacao", "linhas", "id_instalador", "id_dispositivo", "id_veiculo"))
    return (rows.groupBy("id_instalacao")
            .agg(F.max("linhas").alias("linhas"),
                 F.count_distinct("id_instalador").alias("instaladores"),
                 F.count_distinct("id_dispositivo").alias("dispositivos"),
                 F.count_distinct("id_veiculo").alias("veiculos")))


def fact_key_integrity(fact: DataFrame, dimensions: Mapping[str, DataFrame]) -> DataFrame:
    """For each foreign key: NULL rows, rows whose key is missing from its dimension, distinct missing keys.

    The fact is read once: its keys are unpivoted into (key name, value) rows
    and counted by value together with the dimensions' keys, so that repeated
    values are added up before they move.
    """
    def keys(df: DataFrame, names: list[str], in_fact: int) -> DataFrame:
        return df.select(F.explode(F.array(*[F.struct(F.lit(k).alias("chave"), F.col(k).alias("v")) for k in names]))
                         .alias("p")).select("p.*", F.lit(in_fact).alias("n"))

    names = list(dimensions)
    both = reduce(DataFrame.unionByName, [keys(dim, [k], 0) for k, dim in dimensions.items()], keys(fact, names, 1))
    values = both.groupBy("chave", "v").agg(F.sum("n").alias("n"), F.min("n").alias("_least"))
    orphan = F.col("v").isNotNull() & (F.col("_least") == 1)
    found = values.groupBy("chave").agg(F.sum(F.when(F.col("v").isNull(), F.col("n"))).alias("linhas_nulas"),
                                        F.sum(F.when(orphan, F.col("n"))).alias("linhas_orfas"),
                                        count_when(orphan).alias("chaves_orfas"))
    all_keys = fact.sparkSession.createDataFrame([(k,) for k in names], "chave string")
    return (all_keys.join(found, "chave", "left")
            .select("chave", *[F.coalesce(F.col(c), F.lit(0)).cast("bigint").alias(c)
                               for c in ("linhas_nulas", "linhas_orfas", "chaves_orfas")]))


def logistics_without_contract(associados: DataFrame, base_frota: DataFrame) -> DataFrame:
    """Cleaned logistics plates (stock plates included) that match no contract plate."""
    per_plate = (base_frota.withColumn("placa", plate("placa")).where(_valid_plate(F.col("placa")))
                 .groupBy("placa").agg(F.count(F.lit(1)).alias("linhas"),
                                       F.min("ingested_at").alias("primeira_carga"),
                                       F.max("ingested_at").alias("ultima_carga")))
    contracted = associados.select(plate("placa").alias("placa")).where(_valid_plate(F.col("placa"))).distinct()
    return per_plate.join(contracted, "placa", "left_anti")


def contracts_without_shipment(associados: DataFrame, base_frota: DataFrame) -> DataFrame:
    """Contracted plates with no logistics record, with the latest status and contract date."""
    contracts = associados.withColumn("_p", plate("placa")).where(_valid_plate(F.col("_p")))
    shipped = base_frota.select(plate("placa").alias("_p")).where(_valid_plate(F.col("_p"))).distinct()
    pending = contracts.join(shipped, "_p", "left_anti")
    latest = latest_with(pending, ["_p"], derived=["_p"], _loads=F.count(F.lit(1)))
    return latest.select(F.col("_p").alias("placa"), up("situacao").alias("status_contrato"),
                         parse_date("dt_contrato", what="contract date").alias("data_contrato"),
                         F.col("_loads").alias("cargas"))


def unknown_installer_names(base_frota: DataFrame, instaladores: DataFrame) -> DataFrame:
    """Installer names in the logistics log that match no registered name (exact, accents count)."""
    per_pair = (base_frota.select(up("auto_eletrica_compativel").alias("nome"), plate("placa").alias("p"))
                .where(F.col("nome").isNotNull())
                .groupBy("nome", "p").agg(F.count(F.lit(1)).alias("n")))
    per_name = per_pair.groupBy("nome").agg(F.sum("n").alias("linhas"),
                                            count_when(_valid_plate(F.col("p"))).alias("placas"))
    registered = broadcast_if_small(
        instaladores.select(up("instalador").alias("nome")).where(F.col("nome").isNotNull()).distinct())
    return per_name.join(registered, "nome", "left_anti")


def installer_price_conflicts(instaladores: DataFrame, dim_instaladores: DataFrame) -> DataFrame:
    """Installer name and city groups registered with more than one standard or heavy price
    (NULL counts as a price), with the price the dimension kept."""
    rows = (instaladores.where(F.col("instalador").isNotNull())
            .select(up("instalador").alias("nome_instalador"), F.col("cidade"),
                    parse_money("valor_leves").alias("leve"), parse_money("valor_pesados").alias("pesado")))
    rows = rows.withColumn("cidade_base", title("cidade"))

    def distinct_with_null(c):
        return F.count_distinct(c) + F.max(F.col(c).isNull().cast("int"))

    groups = (rows.groupBy("nome_instalador", "cidade_base")
              .agg(F.count(F.lit(1)).alias("registros"), distinct_with_null("leve").alias("precos_padrao"),
                   distinct_with_null("pesado").alias("precos_pesados"))
              .where((F.col("precos_padrao") > 1) | (F.col("precos_pesados") > 1)))
    kept = dim_instaladores.select(F.col("nome_instalador").alias("_n"), F.col("cidade_base").alias("_c"),
                                   F.col("preco_padrao").alias("preco_escolhido"))
    joined = groups.join(kept, groups["nome_instalador"].eqNullSafe(kept["_n"])
                         & groups["cidade_base"].eqNullSafe(kept["_c"]), "left")
    return joined.select("nome_instalador", "cidade_base", "registros", "precos_padrao", "precos_pesados",
                         "preco_escolhido")


# ---------------------------------------------------------------- brand dictionary

def brand_keyword_matches(associados: DataFrame, ref_marcas: DataFrame) -> DataFrame:
    """Every dictionary entry matched by each distinct model text, before any best-match choice."""
    models = (associados.select("modelo").where(F.col("modelo").isNotNull()).distinct()
              .withColumn("_km", alphanumeric_key("modelo")))
    entries = (ref_marcas.select("palavra_chave", "marca_normalizada").where(F.col("palavra_chave").isNotNull())
               .distinct().withColumn("_kw", alphanumeric_key("palavra_chave")))
    matched = match_keywords(models, "_km", entries, "_kw")
    return matched.select("modelo", "palavra_chave", "marca_normalizada",
                          F.length("_kw").cast("int").alias("comprimento"))


def brand_dictionary_overlaps(ref_marcas: DataFrame) -> DataFrame:
    """Pairs of entries where one keyword is inside (or equal to) a keyword of a different brand."""
    entries = (ref_marcas.where(F.col("palavra_chave").isNotNull() & F.col("marca_normalizada").isNotNull())
               .select("palavra_chave", F.replace(F.col("marca_normalizada"), F.lit("-"), F.lit(" ")).alias("b"),
                       alphanumeric_key("palavra_chave").alias("k"))
               .distinct())
    inner = entries.where(F.col("k") != "").select(
        F.col("palavra_chave").alias("chave_contida"), F.col("b").alias("marca_contida"), F.col("k").alias("_ka"))
    outer = entries.select(F.col("palavra_chave").alias("chave_maior"), F.col("b").alias("marca_maior"),
                           F.col("k").alias("_kb"))
    pairs = match_keywords(outer, "_kb", inner, "_ka").where(F.col("_ka").isNotNull())
    keep = (F.col("marca_contida") != F.col("marca_maior")) & (
        (F.col("_ka") != F.col("_kb")) | (F.col("marca_contida") < F.col("marca_maior")))
    return pairs.where(keep).select("chave_contida", "marca_contida", "chave_maior", "marca_maior").distinct()


def brand_resolution_coverage(vehicles_with_origin: DataFrame) -> DataFrame:
    """Vehicles and distinct brands per class and brand source (declared, dictionary, fallback)."""
    return (vehicles_with_origin.groupBy("linha_veiculo", "origem")
            .agg(F.count(F.lit(1)).alias("veiculos"), F.count_distinct("marca").alias("marcas")))
