"""Copies of the raw tables with fictitious personal values, to share for study and demonstration."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fleetmart.functions.disguise import disguise

# Personal columns of each table, with the characters that tell their values apart.
PERSONAL = {
    "associados": {"cpf": "0-9", "telefone": "0-9", "associado": "0-9A-Za-z", "email": "0-9A-Za-z",
                   "placa": "0-9A-Za-z", "chassi": "0-9A-Za-z"},
    "base_frota": {"placa": "0-9A-Za-z"},
}


def _replaced(value: Column, field: Column, counted: Column, secret: str) -> Column:
    """Columns of the same name share their replacements, so that tables can still be joined."""
    changed = disguise(value, F.concat(F.lit(f"{secret}/"), field), counted)
    # Texts such as 'ESTOQUE' are no plates.
    return F.when((field != "placa") | value.rlike("[0-9]"), changed).otherwise(value)


def replaced_values(tables: dict[str, DataFrame], secret: str) -> DataFrame:
    """Every personal value and what stands for it in copies made with ``secret``: campo, original, ficticio."""
    found = [rows.select(F.explode(F.array(*[F.struct(F.lit(field).alias("campo"), F.lit(counted).alias("_counted"),
                                                      F.col(field).alias("original"))
                                             for field, counted in PERSONAL[table].items()])).alias("_value"))
             .select("_value.*") for table, rows in tables.items()]
    values = reduce(DataFrame.unionByName, found).where("original IS NOT NULL").distinct()
    # Much work for few bytes: dealt out by number, as adaptive execution would put small partitions together.
    tasks = int(values.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    values = values.repartition(tasks, "campo", "original")
    replaced = _replaced(F.col("original"), F.col("campo"), F.col("_counted"), secret)
    return values.select("campo", "original", replaced.alias("ficticio"))


def fictitious_copy(rows: DataFrame, table: str, values: DataFrame | str) -> DataFrame:
    """``rows`` of a raw table with other personal values, and all other columns unchanged.

    ``values`` is the secret, or the table that ``replaced_values`` made with it. Both give the same copy. With the
    secret no row is moved; to look values up, all rows are moved once for each personal column.
    """
    if isinstance(values, str):
        return rows.withColumns({field: _replaced(F.col(field), F.lit(field), F.lit(counted), values)
                                 for field, counted in PERSONAL[table].items()})
    columns = rows.columns
    for field in PERSONAL[table]:
        known = values.where(F.col("campo") == field).select(F.col("original").alias("_old"), F.col("ficticio").alias("_new"))
        rows = rows.join(known, F.col(field) == F.col("_old"), "left").withColumn(field, F.col("_new")).drop("_old", "_new")
    return rows.select(columns)
