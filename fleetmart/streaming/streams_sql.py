"""Check queries in DuckDB SQL for the final tables of the streaming jobs (the whole input read once)."""

from __future__ import annotations

from fleetmart.plans.sqlparts import order_rest, plate, up
from fleetmart.sources.bronze import BASE_FROTA

_COLUMNS = ", ".join(BASE_FROTA)

STREAM_LATEST_FLEET_STATUS_SQL = f"""
SELECT {_COLUMNS} FROM base_frota
QUALIFY row_number() OVER (PARTITION BY placa ORDER BY ingested_at DESC, {order_rest(BASE_FROTA)}) = 1
"""

STREAM_STATUS_BY_STATE_SQL = f"""
WITH s AS ({STREAM_LATEST_FLEET_STATUS_SQL})
SELECT {up('uf')} AS uf, {up('status_envio')} AS status_envio, {up('status_instalacao')} AS status_instalacao,
       count(*) AS veiculos
FROM s GROUP BY 1, 2, 3
"""

STREAM_DAILY_LOADS_SQL = f"""
WITH r AS (
  SELECT date_trunc('day', ingested_at AT TIME ZONE 'UTC') AS d, {up('uf')} AS uf, {plate('placa')} AS p
  FROM base_frota
)
SELECT d AT TIME ZONE 'UTC' AS janela_inicio, (d + INTERVAL 1 DAY) AT TIME ZONE 'UTC' AS janela_fim, uf,
       count(*) AS linhas, count(DISTINCT p) AS placas
FROM r GROUP BY d, uf
"""

