"""Check queries in DuckDB SQL for the operational analytics with exact results."""

from __future__ import annotations

from fleetmart.plans.sqlparts import day, plate, up

CONTRACT_STATUS_HISTORY_SQL = f"""
WITH t AS (
  SELECT DISTINCT {plate('placa')} AS placa, ingested_at, {up('situacao')} AS s FROM associados
  WHERE {plate('placa')} <> ''
),
l AS (
  SELECT *, lag(s) OVER (PARTITION BY placa ORDER BY ingested_at, s ASC NULLS FIRST) AS status_anterior,
         row_number() OVER (PARTITION BY placa ORDER BY ingested_at, s ASC NULLS FIRST) AS n
  FROM t
),
c AS (SELECT * FROM l WHERE n = 1 OR s IS DISTINCT FROM status_anterior)
SELECT placa, ingested_at, s AS status_contrato, status_anterior,
       CAST(row_number() OVER (PARTITION BY placa ORDER BY ingested_at, s ASC NULLS FIRST) AS INTEGER) AS mudanca
FROM c
"""

PLATE_LIFECYCLE_SQL = f"""
WITH r AS (SELECT *, {plate('placa')} AS _p FROM base_frota WHERE {plate('placa')} <> '' AND {plate('placa')} <> 'ESTOQUE'),
g AS (
  SELECT _p, count(*) AS relatos, min({day('dt_envio')}) AS primeiro_envio, min({day('dt_entrega')}) AS primeira_entrega,
         min({day('dt_instalacao')}) AS primeira_instalacao
  FROM r GROUP BY _p
),
l AS (
  SELECT _p, {up('status_instalacao')} AS ultimo_status_instalacao FROM r
  QUALIFY row_number() OVER (PARTITION BY _p ORDER BY ingested_at DESC, imei_aparelho ASC NULLS FIRST,
    empresa_rastreamento ASC NULLS FIRST, placa ASC NULLS FIRST, auto_eletrica_compativel ASC NULLS FIRST,
    valor_instalacao ASC NULLS FIRST, dt_envio ASC NULLS FIRST, dt_entrega ASC NULLS FIRST,
    dt_instalacao ASC NULLS FIRST, status_envio ASC NULLS FIRST, status_instalacao ASC NULLS FIRST,
    termo_assinado ASC NULLS FIRST, cidade ASC NULLS FIRST, uf ASC NULLS FIRST) = 1
)
SELECT g._p AS placa, relatos, primeiro_envio, primeira_entrega, primeira_instalacao, ultimo_status_instalacao,
       CAST(primeira_instalacao - primeira_entrega AS INTEGER) AS dias_ate_instalacao
FROM g JOIN l USING (_p)
"""

MONTHLY_CHURN_SQL = f"""
WITH p AS (
  SELECT {plate('placa')} AS _p, min(ingested_at) AS start,
         min(ingested_at) FILTER (WHERE {up('situacao')} = 'INATIVO') AS cancel
  FROM associados WHERE {plate('placa')} <> '' GROUP BY 1
),
e AS (
  SELECT strftime(start AT TIME ZONE 'UTC', '%Y-%m') AS mes, 1 AS novo, 0 AS cancelado FROM p
  UNION ALL SELECT strftime(cancel AT TIME ZONE 'UTC', '%Y-%m'), 0, 1 FROM p WHERE cancel IS NOT NULL
)
SELECT mes, CAST(sum(novo) AS BIGINT) AS novos, CAST(sum(cancelado) AS BIGINT) AS cancelados FROM e GROUP BY mes
"""

LATE_LOGISTICS_ROWS_SQL = f"""
WITH r AS (
  SELECT strftime(ingested_at AT TIME ZONE 'UTC', '%Y-%m') AS mes,
         CAST(ingested_at AT TIME ZONE 'UTC' AS DATE) AS d,
         greatest({day('dt_envio')}, {day('dt_entrega')}, {day('dt_instalacao')}) AS e
  FROM base_frota
)
SELECT mes, count(*) AS linhas, count(*) FILTER (WHERE e IS NOT NULL AND d - e > 30) AS atrasadas,
       CAST(max(d - e) FILTER (WHERE e IS NOT NULL AND d - e > 30) AS INTEGER) AS atraso_max
FROM r GROUP BY mes
"""


def _percentiles(series: str) -> str:
    return f"""
  SELECT id_instalador, v,
         count(*) OVER (PARTITION BY id_instalador ORDER BY v RANGE BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS le,
         count(*) OVER (PARTITION BY id_instalador) AS n
  FROM (SELECT id_instalador, {series} AS v FROM f WHERE id_instalador IS NOT NULL) s WHERE v IS NOT NULL"""


