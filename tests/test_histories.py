"""Contract history of a plate that spans many ranges, and samples that do not depend on partitions."""

from __future__ import annotations

import datetime as dt

from fleetmart.plans import analytics

START = dt.datetime(2024, 1, 1)


def history_by_hand(rows):
    found = []
    for plate in sorted({r[0] for r in rows}):
        before, number = (), 0
        for _, at, status in sorted({r for r in rows if r[0] == plate}, key=lambda r: (r[1], r[2] or "")):
            if (status,) != before:
                number += 1
                found.append((plate, at, status, before[0] if before else None, number))
            before = (status,)
    return found


def test_a_plate_with_most_loads_is_cut_into_ranges(spark):
    statuses = ["ATIVO", "ATIVO", "ATIVO", None, "INATIVO", "INATIVO"]
    rows = [("HOT1", START + dt.timedelta(hours=i), statuses[(i * i // 7) % 6]) for i in range(600)]
    rows += [(f"P{i % 150}", START + dt.timedelta(hours=i), statuses[i % 5]) for i in range(600)]
    rows += rows[:100] + [("HOT1", START, None), ("QUIET", START, "ATIVO"), ("QUIET", START + dt.timedelta(1), "ATIVO")]
    table = spark.createDataFrame(rows, "placa string, ingested_at timestamp, situacao string")
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        found = analytics.contract_status_history(table).collect()
    finally:
        spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "true")
    assert sorted(map(tuple, found), key=lambda r: (r[0], r[4])) == history_by_hand(rows)


def test_a_sample_does_not_depend_on_partitions(spark):
    fact = spark.range(3000).selectExpr(
        "IF(id % 10 = 0, NULL, 'PR') uf_entrega", "CAST(id % 1500 AS string) id_instalacao", "'x' id_instalador",
        "'PENDENTE' status_instalacao", "CAST(NULL AS date) data_instalacao")
    drawn = [sorted(map(str, analytics.audit_sample_by_state(fact.repartition(n), 0.1).collect())) for n in (4, 7, 13)]
    assert drawn[0] == drawn[1] == drawn[2] and 200 < len(drawn[0]) < 340
    assert len(set(drawn[0])) > len(drawn[0]) * 0.8  # equal rows are drawn one by one
    assert sorted(map(str, analytics.audit_sample_by_state(fact, 0.1, seed=5).collect())) != drawn[0]
