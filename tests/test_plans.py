"""Physical plans have the intended shape: JVM-only expressions, no Cartesian products,
map-side reduction for latest-row-per-key, filters pushed into scans."""

from __future__ import annotations

import pytest

from fleetmart.operators.dedup import keep_latest
from fleetmart.plans import audits, gold, silver
from fleetmart.plans.refresh import WarehouseBuild
from fleetmart.sources.bronze import Bronze


def plan_of(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.fixture(scope="module")
def build(spark, sf_tiny):
    return WarehouseBuild(spark, sf_tiny)


def test_no_python_and_no_cartesian(build):
    bronze = build.bronze
    frames = [
        silver.dim_veiculos(bronze.associados(), bronze.ref_marcas()),
        silver.fct_instalacoes(bronze.associados(), bronze.base_frota(), build.dim_veiculos(), build.dim_instaladores()),
        gold.agg_perfil_carteira(build.fct_instalacoes(), build.dim_veiculos(), build.dim_associados()),
        gold.agg_ranking_parceiros(build.fct_instalacoes(), build.dim_instaladores()),
    ]
    for df in frames:
        plan = plan_of(df)
        for node in ("BatchEvalPython", "ArrowEvalPython", "PythonUDF", "CartesianProduct"):
            assert node not in plan


def test_latest_row_is_reduced_before_the_shuffle(spark, sf_tiny):
    df = keep_latest(Bronze(spark, sf_tiny).base_frota(), ["placa"])
    df.count()
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert "WindowGroupLimit" in plan
    assert "Partial" in plan or "partial" in plan


def test_scorecard_filter_reaches_the_scan(build):
    plan = plan_of(gold.agg_ranking_parceiros(build.fct_instalacoes(), build.dim_instaladores()))
    assert "PushedFilters: [IsNotNull(status_envio), IsNotNull(status_instalacao), IsNotNull(id_instalador)" in plan


def test_small_installer_register_is_broadcast(build):
    plan = plan_of(gold.agg_ranking_parceiros(build.fct_instalacoes(), build.dim_instaladores()))
    assert "BroadcastHashJoin" in plan


def test_columns_that_decide_nothing_stay_behind(build):
    bronze = build.bronze
    assert "chassi" not in plan_of(silver.dim_associados(bronze.associados()))
    assert "situacao" not in plan_of(silver.dim_veiculos(bronze.associados(), bronze.ref_marcas()))
    assert "dt_envio" not in plan_of(silver.dim_dispositivos(bronze.base_frota()))


def test_keys_are_made_after_the_joins(build):
    bronze = build.bronze
    fact = silver.fct_instalacoes(bronze.associados(), bronze.base_frota(), build.dim_veiculos(), build.dim_instaladores())
    final, *below = plan_of(fact).split("Join")
    assert "md5" in final and not any("md5" in part for part in below)


def test_fact_keys_are_counted_before_they_move(build):
    dimensions = {"id_associado": build.dim_associados(), "id_veiculo": build.dim_veiculos()}
    assert plan_of(audits.fact_key_integrity(build.fct_instalacoes(), dimensions)).count("Join") == 1
