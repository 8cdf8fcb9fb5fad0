"""Check queries in DuckDB SQL for the operational follow-ups."""

from __future__ import annotations

from fleetmart.plans.sqlparts import digits, strip


MEMBER_CONTACT_CHANGES_SQL = f"""
WITH r AS (
  SELECT {digits('cpf')} AS cpf, {digits('telefone')} AS f, lower({strip('email')}) AS e, ingested_at
  FROM associados WHERE {digits('cpf')} <> ''
),
g AS (
  SELECT cpf, count(*) AS cargas, count(DISTINCT f) FILTER (WHERE f <> '') AS telefones,
         count(DISTINCT e) FILTER (WHERE e <> '') AS emails, min(ingested_at) AS primeira_carga,
         max(ingested_at) AS ultima_carga
  FROM r GROUP BY cpf
)
SELECT cpf, cargas, telefones, emails, primeira_carga, ultima_carga FROM g WHERE telefones > 1 OR emails > 1
"""
