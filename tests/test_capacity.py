"""Expected installations against a calculation that looks at every pair of an open tracker and an earlier wait."""

from __future__ import annotations

import datetime as dt
import random
from collections import defaultdict

import pytest

from fleetmart.plans.capacity import installer_capacity_forecast

REFERENCE = dt.date(2024, 6, 30)
KINDS = ("id_instalador string, id_veiculo string, status_contrato string, status_envio string, status_instalacao string, "
         "data_envio date, data_entrega date, data_instalacao date")


def by_pairs(rows) -> dict[tuple, tuple]:
    trackers = {row for row in rows if row[0] is not None}
    recent = [row for row in trackers if row[4] == "INSTALADO" and row[7] and 0 <= (REFERENCE - row[7]).days < 182]
    transport = sorted((row[6] - row[5]).days for row in recent if row[5] and row[6])
    median = transport[(len(transport) - 1) // 2] if transport else None
    waits, pace, expected = defaultdict(list), defaultdict(int), defaultdict(float)
    for row in recent:
        pace[row[0]] += 1
        if row[6]:
            waits[row[0]].append((row[7] - row[6]).days)
    for row in trackers:
        if row[4] != "PENDENTE" or row[2] not in ("ATIVO", "ATIVO IRREGULAR") or row[3] not in ("ENTREGUE", "ENVIADO"):
            continue
        pace[row[0]] += 0
        arrival = row[6] if row[3] == "ENTREGUE" else row[5] and median is not None and row[5] + dt.timedelta(median)
        ends = [(arrival + dt.timedelta(wait) - REFERENCE).days for wait in waits[row[0]]] if arrival else []
        ends = [end for end in ends if end > 0]
        for end in ends:
            expected[row[0], (end - 1) // 7] += 1 / len(ends)
    return {(name, REFERENCE + dt.timedelta(7 * week + 1)): (count / 26, expected[name, week])
            for name, count in pace.items() for week in range(8)}


@pytest.mark.parametrize("installed", [0.6, 0.0])
def test_forecast_equals_the_pairwise_calculation(spark, installed):
    """Made-up trackers; one installer has most of them, some rows repeat and some dates are missing or out of order."""
    chance = random.Random(8)

    def day(before: int) -> dt.date | None:
        return None if chance.random() < 0.1 else REFERENCE - dt.timedelta(chance.randrange(-5, before))

    rows = [(chance.choice(["big"] * 8 + ["small", "other", None]), str(i), chance.choice(["ATIVO", "ATIVO IRREGULAR", "INATIVO"]),
             chance.choice(["ENTREGUE", "ENTREGUE", "ENVIADO", "PENDENTE", None]),
             "INSTALADO" if chance.random() < installed else "PENDENTE", day(260), day(240), day(220)) for i in range(900)]
    rows += [("waits only", "w", "ATIVO", "ENTREGUE", "PENDENTE", None, None, None)]
    fact = spark.createDataFrame(rows + rows[::3], KINDS)
    found = {tuple(row[:2]): tuple(row[2:]) for row in installer_capacity_forecast(fact, REFERENCE).collect()}
    wanted = by_pairs(rows)
    assert found.keys() == wanted.keys()
    for key, values in wanted.items():
        assert found[key] == pytest.approx(values)
    assert any(values[1] > 0 for values in wanted.values()) == bool(installed)


def test_nothing_known_gives_no_rows(spark):
    assert installer_capacity_forecast(spark.createDataFrame([], KINDS), REFERENCE).collect() == []
