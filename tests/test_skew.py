"""Jobs stay correct when one key holds a third of all rows.

The skewed tables are derived from the test tables: every third logistics
row (by a hash of the row) is moved to one plate, and every third contract
row to one taxpayer number.
"""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from conftest import assert_same_rows
from fleetmart import jobs
from fleetmart.plans import analytics_sql, audits_sql
from fleetmart.session import run_folder

HOT_PLATE = "HOT-0001"
HOT_CPF = "111.111.111-11"


@pytest.fixture(scope="module")
def skewed(spark, sf_small):
    folder = run_folder(spark, "skewed-tables")
    for name in ("instaladores", "ref_marcas", "associados", "base_frota", "arquivos_csv"):
        df = spark.read.parquet(os.path.join(sf_small, f"{name}.parquet"))
        third = F.pmod(F.xxhash64(*df.columns), F.lit(3)) == 0
        if name == "base_frota":
            df = df.withColumn("placa", F.when(third, F.lit(HOT_PLATE)).otherwise(F.col("placa")))
        if name == "associados":
            df = df.withColumn("cpf", F.when(third, F.lit(HOT_CPF)).otherwise(F.col("cpf")))
        df.select(*df.columns).write.parquet(f"{folder}/{name}.parquet")
    return folder


@pytest.mark.parametrize("name, sql", [
    ("plate_lifecycle", analytics_sql.PLATE_LIFECYCLE_SQL),
    ("device_reuse", audits_sql.DEVICE_REUSE_SQL),
    ("logistics_without_contract", audits_sql.LOGISTICS_WITHOUT_CONTRACT_SQL),
])
def test_hot_keys(spark, skewed, name, sql):
    assert_same_rows(getattr(jobs, name)(spark, skewed), sql, skewed)
