"""Bronze readers and the layered warehouse."""

from __future__ import annotations

import datetime as dt
import os
import subprocess
import sys

import pytest
from pyspark.sql import functions as F

from fleetmart.operators.metrics import order_report
from fleetmart.session import run_folder
from fleetmart.sources.bronze import COLUMNS, read_csv
from fleetmart.sources.warehouse import Warehouse


def test_read_csv_files(spark, tmp_path):
    # Made-up installer register file for the test.
    header = ",".join(COLUMNS["instaladores"])
    body = [
        '"OFICINA ""X"", LTDA", Curitiba ,PR,,SIM,SIM,"R$ 90,00",,SIM,2024-03-05 10:00:00.000001 UTC',
        'OFICINA Y,Londrina,PR,"",SIM,NÃO,95,,,2024-03-06 11:00:00.000000 UTC',
    ]
    path = tmp_path / "instaladores_20240305.csv"
    path.write_text("\n".join([header, *body]) + "\n", encoding="utf-8")
    rows = read_csv(spark, str(path), "instaladores").orderBy("instalador").collect()
    assert rows[0]["instalador"] == 'OFICINA "X", LTDA' and rows[0]["cidade"] == " Curitiba "
    assert rows[0]["valor_leves"] == "R$ 90,00" and rows[0]["telefone"] is None
    assert rows[1]["telefone"] is None and rows[1]["atende_pesados"] == "NÃO"
    assert rows[0]["ingested_at"] == dt.datetime(2024, 3, 5, 10, 0, 0, 1)


def test_read_csv_load_times(spark, tmp_path):
    # Made-up register files: an empty load time, an unreadable one, and no such column.
    names = COLUMNS["instaladores"]
    row = "OFICINA X" + "," * (len(names) - 2)
    for name, lines in {"empty": [",".join(names), row + ","], "bad": [",".join(names), row + ",yesterday"],
                        "none": [",".join(names[:-1]), row]}.items():
        (tmp_path / f"{name}.csv").write_text("\n".join(lines) + "\n", encoding="utf-8")
    for name in ("empty", "none"):
        found = read_csv(spark, str(tmp_path / f"{name}.csv"), "instaladores").collect()
        assert len(found) == 1 and found[0]["instalador"] == "OFICINA X"
        assert abs(found[0]["ingested_at"] - dt.datetime.now()) < dt.timedelta(hours=1)
    with pytest.raises(Exception, match="unreadable load time: yesterday"):
        read_csv(spark, str(tmp_path / "bad.csv"), "instaladores").collect()


def test_warehouse_replace_is_idempotent(spark):
    wh = Warehouse(spark, run_folder(spark, "warehouse-test"))
    df = spark.range(5).withColumn("x", F.col("id") * 2)
    first = wh.replace(df, "silver", "t").count()
    second = wh.replace(df, "silver", "t").count()
    assert first == second == 5


def test_order_report_positions(spark):
    df = spark.createDataFrame([("a", 3), ("b", None), ("c", 7), ("d", 3)], "k string, v long")
    out = order_report(df, [F.col("v").desc(), F.col("k").asc()]).collect()
    assert [(r["k"], r["posicao"]) for r in out] == [("c", 1), ("a", 2), ("d", 3), ("b", 4)]


def test_readers_see_whole_versions_only(spark, monkeypatch):
    folder = run_folder(spark, "warehouse-test")

    def seen() -> set[tuple]:
        """What another session reads."""
        reader = Warehouse(spark, folder)
        return {(name, row["v"]) for name in ("a", "b") for row in reader.read("gold", name).collect()}

    def version(v: int):
        return spark.range(3).select(F.lit(v).alias("v"))

    first = Warehouse(spark, folder)
    first.write(version(1), "gold", "a")
    assert first.read_if_present("gold", "b") is None
    first.write(version(1), "gold", "b")
    first.publish()
    assert seen() == {("a", 1), ("b", 1)}
    open_table = first.read("gold", "a")

    stopped = Warehouse(spark, folder)
    stopped.write(version(2), "gold", "a")
    with pytest.raises(Exception):  # stops half-way through the second table
        stopped.write(version(2).select(F.raise_error(F.lit("stop")).alias("v")), "gold", "b")
    assert seen() == {("a", 1), ("b", 1)}

    again = Warehouse(spark, folder)
    for name in ("a", "b"):
        again.write(version(2), "gold", name)
        assert seen() == {("a", 1), ("b", 1)}
    again.publish()
    assert seen() == {("a", 2), ("b", 2)}
    assert open_table.distinct().collect() == [(1,)]  # a reader that began before goes on undisturbed


def test_dashboard_jobs_read_the_standing_warehouse(spark, sf_tiny, monkeypatch):
    from fleetmart import jobs

    built = []
    write = Warehouse.write
    monkeypatch.setattr(Warehouse, "write", lambda self, df, layer, name: built.append(name) or write(self, df, layer, name))
    spark.conf.set("fleetmart.home", run_folder(spark, "home-test"))
    try:
        jobs.refresh_warehouse(spark, sf_tiny)
        assert len(built) == 8
        built.clear()
        assert jobs.partner_efficiency(spark, sf_tiny).count() > 0
        assert jobs.fact_key_integrity(spark, sf_tiny).count() > 0
        assert built == []
        jobs.dim_instaladores(spark, sf_tiny)
        assert built == ["dim_instaladores"]
    finally:
        spark.conf.unset("fleetmart.home")


def test_a_plain_local_session_runs_jobs(sf_tiny, tmp_path):
    """A new process whose session has no checkpoint folder."""
    script = ("import sys\n"
              "from fleetmart import jobs\n"
              "from fleetmart.session import local_session\n"
              "spark = local_session(cores=2)\n"
              "assert spark.conf.get('spark.checkpoint.dir', None) is None\n"
              "assert jobs.dim_instaladores(spark, sys.argv[1]).count() > 0\n"
              "assert jobs.device_plate_components(spark, sys.argv[1]).count() > 0\n")
    repo = os.path.dirname(os.path.dirname(os.path.abspath(__file__)))
    env = {name: value for name, value in os.environ.items() if not name.startswith("PYSPARK_GATEWAY")}
    env["SPARK_CONF_DIR"] = str(tmp_path)  # without the machine's own settings
    found = subprocess.run([sys.executable, "-c", script, sf_tiny], cwd=repo, env=env, capture_output=True, text=True)
    assert found.returncode == 0, found.stderr[-2000:]
