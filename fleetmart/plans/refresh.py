"""Full refresh: bronze to silver to gold, each table replaced in full.

Order: the four dimensions, then the fact (which reads the vehicle and
installer dimensions just written), then the three aggregates (which read the
silver tables just written). Writing each layer and reading it back cuts the
lineage between layers, so a lost executor recomputes at most one layer.
Readers see the new tables once all of them are complete.
"""

from __future__ import annotations

import threading
from concurrent.futures import ThreadPoolExecutor
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from fleetmart.plans import gold, silver
from fleetmart.sources.bronze import Bronze
from fleetmart.sources.warehouse import Warehouse

SILVER_TABLES = ["dim_instaladores", "dim_associados", "dim_veiculos", "dim_dispositivos", "fct_instalacoes"]
GOLD_TABLES = ["agg_perfil_carteira", "agg_status_operacao", "agg_ranking_parceiros"]


# Tables each warehouse table reads; the others read bronze only.
DEPENDENCIES = {
    "fct_instalacoes": ["dim_veiculos", "dim_instaladores"],
    "fct_instalacoes_placa_limpa": ["dim_veiculos_por_placa", "dim_instaladores"],
    "agg_perfil_carteira": ["fct_instalacoes", "dim_veiculos", "dim_associados"],
    "agg_status_operacao": ["fct_instalacoes"],
    "agg_ranking_parceiros": ["fct_instalacoes", "dim_instaladores"],
}


class WarehouseBuild:
    """Builds warehouse tables on demand, each written once per build and then read back.

    Asking for a table first builds what it reads, level by level; tables of
    one level do not depend on each other and are written by concurrent Spark
    jobs (the four dimensions, for instance), which keeps the executors busy
    while small jobs finish.
    """

    def __init__(self, spark: SparkSession, bronze_root: str, warehouse: Warehouse | None = None,
                 at: datetime | None = None, parallelism: int = 4, standing: Warehouse | None = None,
                 bronze: Bronze | None = None):
        """``standing`` is a refreshed warehouse: its tables are read as they are when this object is made,
        and only what it does not have is built, in ``warehouse``."""
        self.spark = spark
        self.bronze = bronze or Bronze(spark, bronze_root)
        self.warehouse = warehouse or Warehouse.for_run(spark)
        refreshed = {*SILVER_TABLES, *GOLD_TABLES}
        self._standing = {name: folder for (_, name), folder in standing.current().items()
                          if name in refreshed} if standing else {}
        self.at = at
        self.parallelism = parallelism
        self._built: dict[str, DataFrame] = {}
        self._lock = threading.Lock()

    def _table(self, layer: str, name: str, make) -> DataFrame:
        with self._lock:
            if name in self._built:
                return self._built[name]
        if name in self._standing:
            with self._lock:
                return self._built.setdefault(name, self.spark.read.parquet(self._standing[name]))
        self.ensure([d for d in DEPENDENCIES.get(name, [])])
        table = self.warehouse.write(make(), layer, name)
        with self._lock:
            self._built.setdefault(name, table)
            return self._built[name]

    def ensure(self, names: list[str]) -> None:
        """Build ``names`` and everything they read, running independent tables concurrently."""
        needed: set[str] = set()
        stack = list(names)
        while stack:
            n = stack.pop()
            if n not in needed:
                needed.add(n)
                if n not in self._standing:
                    stack.extend(DEPENDENCIES.get(n, []))
        while True:
            with self._lock:
                missing = [n for n in needed if n not in self._built]
            if not missing:
                return
            ready = [n for n in missing
                     if n in self._standing or all(d in self._built for d in DEPENDENCIES.get(n, []))]
            if len(ready) == 1:
                getattr(self, ready[0])()
                continue
            with ThreadPoolExecutor(max_workers=min(self.parallelism, len(ready))) as pool:
                list(pool.map(lambda n: getattr(self, n)(), sorted(ready)))

    # silver
    def dim_instaladores(self) -> DataFrame:
        return self._table("silver", "dim_instaladores",
                           lambda: silver.dim_instaladores(self.bronze.instaladores(), self.at))

    def dim_instaladores_nome_cidade(self) -> DataFrame:
        return self._table("silver", "dim_instaladores_nome_cidade",
                           lambda: silver.dim_instaladores_nome_cidade(self.bronze.instaladores(), self.at))

    def dim_associados(self) -> DataFrame:
        return self._table("silver", "dim_associados",
                           lambda: silver.dim_associados(self.bronze.associados(), self.at))

    def dim_veiculos(self) -> DataFrame:
        return self._table("silver", "dim_veiculos",
                           lambda: silver.dim_veiculos(self.bronze.associados(), self.bronze.ref_marcas(), self.at))

    def dim_veiculos_por_placa(self) -> DataFrame:
        return self._table("silver", "dim_veiculos_por_placa",
                           lambda: silver.dim_veiculos_por_placa(self.bronze.associados(),
                                                                 self.bronze.ref_marcas(), self.at))

    def dim_dispositivos(self) -> DataFrame:
        return self._table("silver", "dim_dispositivos",
                           lambda: silver.dim_dispositivos(self.bronze.base_frota(), self.at))

    def fct_instalacoes(self) -> DataFrame:
        return self._table("silver", "fct_instalacoes", lambda: silver.fct_instalacoes(
            self.bronze.associados(), self.bronze.base_frota(), self.dim_veiculos(), self.dim_instaladores()))

    def fct_instalacoes_placa_limpa(self) -> DataFrame:
        return self._table("silver", "fct_instalacoes_placa_limpa", lambda: silver.fct_instalacoes(
            self.bronze.associados(), self.bronze.base_frota(), self.dim_veiculos_por_placa(),
            self.dim_instaladores(), clean_plates=True))

    # gold
    def agg_perfil_carteira(self) -> DataFrame:
        return self._table("gold", "agg_perfil_carteira", lambda: gold.agg_perfil_carteira(
            self.fct_instalacoes(), self.dim_veiculos(), self.dim_associados()))

    def agg_status_operacao(self) -> DataFrame:
        return self._table("gold", "agg_status_operacao",
                           lambda: gold.agg_status_operacao(self.fct_instalacoes()))

    def agg_ranking_parceiros(self) -> DataFrame:
        return self._table("gold", "agg_ranking_parceiros",
                           lambda: gold.agg_ranking_parceiros(self.fct_instalacoes(), self.dim_instaladores()))


def refresh_warehouse(spark: SparkSession, bronze_root: str, warehouse: Warehouse,
                      at: datetime | None = None) -> DataFrame:
    """Rebuild the eight tables in order and return one row per table with its row count.

    Every table is replaced, never appended, so a rerun after a stop or a
    failure writes the same rows again (only ``processed_at`` moves).
    """
    build = WarehouseBuild(spark, bronze_root, warehouse, at)
    build.ensure(SILVER_TABLES)
    build.ensure(GOLD_TABLES)
    warehouse.publish()
    counts = [(name, getattr(build, name)().count()) for name in SILVER_TABLES + GOLD_TABLES]
    return spark.createDataFrame(counts, "tabela string, linhas bigint")
