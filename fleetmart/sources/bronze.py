"""Bronze tables: raw operational records as delivered, all text plus a load time.

Identifiers and dates stay text at this layer; reading them as numbers would
strip leading zeros from taxpayer numbers and device numbers.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Column names of each bronze table, in table order.
INSTALADORES = ["instalador", "cidade", "uf", "telefone", "atende_leves", "atende_pesados",
                "valor_leves", "valor_pesados", "parceiro_azimute", "ingested_at"]
REF_MARCAS = ["palavra_chave", "marca_normalizada"]
ASSOCIADOS = ["cpf", "telefone", "associado", "dt_nascimento", "email", "estado", "cidade", "placa",
              "chassi", "marca", "modelo", "ano_de_fabricacao", "valor_fipe", "linha", "dt_contrato",
              "situacao", "ingested_at"]
BASE_FROTA = ["imei_aparelho", "empresa_rastreamento", "placa", "auto_eletrica_compativel",
              "valor_instalacao", "dt_envio", "dt_entrega", "dt_instalacao", "status_envio",
              "status_instalacao", "termo_assinado", "cidade", "uf", "ingested_at"]
ARQUIVOS_CSV = ["arquivo", "linha", "texto"]

COLUMNS = {
    "instaladores": INSTALADORES,
    "ref_marcas": REF_MARCAS,
    "associados": ASSOCIADOS,
    "base_frota": BASE_FROTA,
    "arquivos_csv": ARQUIVOS_CSV,
}


def schema(name: str) -> T.StructType:
    """Declared schema of a bronze table: text columns and a UTC load time."""
    if name == "arquivos_csv":
        return T.StructType([T.StructField("arquivo", T.StringType()), T.StructField("linha", T.LongType()),
                             T.StructField("texto", T.StringType())])
    fields = [T.StructField(c, T.TimestampType() if c == "ingested_at" else T.StringType())
              for c in COLUMNS[name]]
    return T.StructType(fields)


class Bronze:
    """Reads the bronze tables stored as Parquet under one folder (``<root>/<name>.parquet``)."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    def path(self, name: str) -> str:
        return f"{self.root}/{name}.parquet"

    def read(self, name: str) -> DataFrame:
        df = self.spark.read.parquet(self.path(name))
        return df.select(*[df[f.name].cast(f.dataType).alias(f.name) for f in schema(name).fields])

    def instaladores(self) -> DataFrame:
        return self.read("instaladores")

    def ref_marcas(self) -> DataFrame:
        return self.read("ref_marcas")

    def associados(self) -> DataFrame:
        return self.read("associados")

    def base_frota(self) -> DataFrame:
        return self.read("base_frota")

    def arquivos_csv(self) -> DataFrame:
        return self.read("arquivos_csv")


def read_csv(spark: SparkSession, path: str, table: str) -> DataFrame:
    """Delivered CSV files of a bronze table, read with its declared columns as text.

    Files have a header; fields may be quoted with doubled inner quotes; an
    empty field, quoted or not, is NULL; nothing is trimmed. The load time
    ``ingested_at`` ('yyyy-MM-dd HH:mm:ss.SSSSSS UTC') is read from the file
    when present and stamped with the read time when it is empty or the files
    do not have the column. An unreadable load time fails the read: stamped as
    new, its row would replace all others of its key.
    """
    stamped = "ingested_at" in COLUMNS[table] and "ingested_at" not in spark.read.csv(path, header=True).columns
    text = T.StructType([T.StructField(c, T.StringType()) for c in COLUMNS[table] if not stamped or c != "ingested_at"])
    raw = spark.read.csv(path, schema=text, header=True, quote='"', escape='"', encoding="UTF-8",
                         ignoreLeadingWhiteSpace=False, ignoreTrailingWhiteSpace=False,
                         enforceSchema=False, multiLine=False)
    if stamped:
        raw = raw.withColumn("ingested_at", F.lit(None).cast("string"))
    cols = []
    for c in COLUMNS[table]:
        value = F.when(F.col(c) != "", F.col(c))
        if c == "ingested_at":
            instant = F.concat(F.regexp_replace(value, r" UTC$", ""), F.lit("+00:00"))
            read = F.try_to_timestamp(instant, F.lit("yyyy-MM-dd HH:mm:ss.SSSSSSXXX"))
            unreadable = F.raise_error(F.concat(F.lit("unreadable load time: "), value)).cast("timestamp")
            value = F.when(value.isNull(), F.current_timestamp()).otherwise(F.coalesce(read, unreadable))
        cols.append(value.alias(c))
    return raw.select(*cols)
