"""CSV export lines against the same report formatted independently in Python."""

from __future__ import annotations

import datetime as dt
import decimal
import os
from collections import Counter
from decimal import Decimal

import pytest

from fleetmart import jobs
from fleetmart.session import job_folder, run_folder

RANKING = ["nome_instalador", "cidade_base", "uf", "empresa_credenciada", "total_ordens_servico", "qtd_instalados",
           "qtd_pendentes", "qtd_removidos", "valor_total_repassado", "qtd_em_transito", "qtd_entregues",
           "media_dias_transporte", "media_dias_instalacao"]


def field(value) -> str:
    if value is None:
        return ""
    if isinstance(value, decimal.Decimal):
        text = format(value.normalize(), "f")
        text = "0" if text in ("-0", "0E-9") else text
    elif isinstance(value, float):
        text = "0.0" if round(value, 1) == 0 else f"{value:.1f}"
    else:
        text = str(value)
    if any(c in text for c in ',"\n\r') or text != text.strip():
        text = '"' + text.replace('"', '""') + '"'
    return text


def test_ranking_export_lines(spark, sf_small):
    rows = [row.asDict() for row in jobs.agg_ranking_parceiros(spark, sf_small).collect()]

    def key(r):
        names = [(r[c] is not None, r[c] or "") for c in ("nome_instalador", "cidade_base", "uf",
                                                             "empresa_credenciada")]
        return (-r["qtd_instalados"], names)

    expected = [",".join(RANKING)] + [",".join(field(r[c]) for c in RANKING) for r in sorted(rows, key=key)]
    got = {r["linha"]: r["texto"] for r in jobs.export_ranking_csv(spark, sf_small).collect()}
    assert [got[i] for i in range(1, len(got) + 1)] == expected


def test_published_files_keep_their_place(spark, sf_tiny):
    """With a home folder a second run replaces the files, carries streams on and lists earlier loads again."""
    home = run_folder(spark, "home-test")
    spark.conf.set("fleetmart.home", home)
    try:
        for job in (jobs.export_silver_csv, jobs.stream_daily_loads, jobs.ingest_instaladores_csv):
            first, second = (Counter(map(str, job(spark, sf_tiny).collect())) for _ in range(2))
            assert first and first == second
        folder = job_folder(spark, "export", sf_tiny)
        written = spark.read.text(f"{folder}/dim_instaladores.csv").distinct().count()
    finally:
        spark.conf.unset("fleetmart.home")
    assert folder.startswith(home) and written > 1
