"""Check queries in DuckDB SQL for the data-quality audits."""

from __future__ import annotations

from fleetmart.plans.sqlparts import akey, digits, money, order_rest, plate, strip, title, up
from fleetmart.sources.bronze import ASSOCIADOS, BASE_FROTA, INSTALADORES, REF_MARCAS

DUPLICATE_ROW_REPORT_SQL = "\nUNION ALL\n".join(
    f"SELECT '{t}' AS tabela, (SELECT count(*) FROM {t}) AS linhas, "
    f"(SELECT count(*) FROM (SELECT DISTINCT * FROM {t})) AS distintas, "
    f"(SELECT count(*) FROM {t}) - (SELECT count(*) FROM (SELECT DISTINCT * FROM {t})) AS repetidas"
    for t in ["instaladores", "ref_marcas", "associados", "base_frota", "arquivos_csv"]
)

BRONZE_NULL_REPORT_SQL = "\nUNION ALL\n".join(
    f"SELECT '{t}' AS tabela, '{c}' AS coluna, count(*) AS linhas, count(*) FILTER (WHERE {c} IS NULL) AS nulos, "
    + ("0" if c == "ingested_at" else f"count(*) FILTER (WHERE {c} IS NOT NULL AND {strip(c)} = '')")
    + f" AS vazios FROM {t}"
    for t, cols in [("instaladores", INSTALADORES), ("ref_marcas", REF_MARCAS), ("associados", ASSOCIADOS),
                    ("base_frota", BASE_FROTA)]
    for c in cols
)

_MONEY_TEXTS = "\nUNION ALL\n".join(
    f"SELECT '{t}' AS tabela, '{c}' AS coluna, {c} AS texto, count(*) AS linhas FROM {t} "
    f"WHERE {c} IS NOT NULL GROUP BY {c}"
    for t, c in [("instaladores", "valor_leves"), ("instaladores", "valor_pesados"),
                 ("associados", "valor_fipe"), ("base_frota", "valor_instalacao")]
)

MONEY_PARSE_AUDIT_SQL = f"""
WITH t AS ({_MONEY_TEXTS}),
m AS (
  SELECT *, CASE WHEN {money('texto')} IS NULL THEN 'ILEGIVEL'
                 WHEN regexp_full_match(regexp_replace({strip('texto')}, '^R\\$[\\t\\n\\x0B\\f\\r\\x{{85}}\\p{{Z}}]*', ''),
                                        '[0-9]+\\.[0-9]{{2}}') THEN 'PONTO_DECIMAL' END AS motivo
  FROM t
)
SELECT tabela, coluna, texto, motivo, linhas FROM m WHERE motivo IS NOT NULL
"""

PLATE_SPELLING_VARIANTS_SQL = f"""
WITH s AS (
  SELECT placa AS raw, 'a' AS src FROM associados UNION ALL SELECT placa, 'f' FROM base_frota
),
k AS (SELECT {plate('raw')} AS p, raw, src FROM s WHERE {plate('raw')} <> '')
SELECT p AS placa, count(DISTINCT raw) AS grafias,
       count(DISTINCT raw) FILTER (WHERE src = 'a') AS grafias_associados,
       count(DISTINCT raw) FILTER (WHERE src = 'f') AS grafias_frota
FROM k GROUP BY p HAVING count(DISTINCT raw) > 1
"""

DEVICE_SUPPLIER_CHANGES_SQL = f"""
WITH r AS (
  SELECT {digits('imei_aparelho')} AS imei, {up('empresa_rastreamento')} AS e, ingested_at FROM base_frota
),
k AS (SELECT * FROM r WHERE imei <> '' AND e IS NOT NULL),
f AS (SELECT imei, e FROM k QUALIFY row_number() OVER (PARTITION BY imei ORDER BY ingested_at ASC, e ASC) = 1),
l AS (SELECT imei, e FROM k QUALIFY row_number() OVER (PARTITION BY imei ORDER BY ingested_at DESC, e ASC) = 1),
c AS (SELECT imei, count(DISTINCT e) AS fornecedores FROM k GROUP BY imei HAVING count(DISTINCT e) > 1)
SELECT c.imei, c.fornecedores, f.e AS primeiro, l.e AS ultimo
FROM c JOIN f USING (imei) JOIN l USING (imei)
"""

_LINKED = f"""
  SELECT {digits('imei_aparelho')} AS imei, {plate('placa')} AS p, ingested_at FROM base_frota
"""

DEVICE_REUSE_SQL = f"""
WITH r AS ({_LINKED}),
k AS (SELECT * FROM r WHERE imei <> '' AND p <> '' AND p NOT IN ('ESTOQUE', 'SEM PLACA'))
SELECT imei, count(DISTINCT p) AS placas, count(*) AS linhas, min(ingested_at) AS primeira_carga,
       max(ingested_at) AS ultima_carga
FROM k GROUP BY imei HAVING count(DISTINCT p) > 1
"""


LOGISTICS_WITHOUT_CONTRACT_SQL = f"""
WITH f AS (SELECT {plate('placa')} AS placa, ingested_at FROM base_frota),
a AS (SELECT DISTINCT {plate('placa')} AS placa FROM associados)
SELECT placa, count(*) AS linhas, min(ingested_at) AS primeira_carga, max(ingested_at) AS ultima_carga
FROM f WHERE placa <> '' AND placa NOT IN (SELECT placa FROM a WHERE placa IS NOT NULL)
GROUP BY placa
"""

CONTRACTS_WITHOUT_SHIPMENT_SQL = f"""
WITH a AS (SELECT *, {plate('placa')} AS _p FROM associados WHERE {plate('placa')} <> ''),
s AS (SELECT DISTINCT {plate('placa')} AS _p FROM base_frota WHERE {plate('placa')} IS NOT NULL),
k AS (SELECT * FROM a WHERE _p NOT IN (SELECT _p FROM s)),
w AS (
  SELECT *, count(*) OVER (PARTITION BY _p) AS cargas FROM k
  QUALIFY row_number() OVER (PARTITION BY _p ORDER BY ingested_at DESC, {order_rest(ASSOCIADOS)}) = 1
)
SELECT _p AS placa, {up('situacao')} AS status_contrato, CAST(strptime({strip('dt_contrato')}, '%d/%m/%Y') AS DATE)
       AS data_contrato, cargas
FROM w
"""

UNKNOWN_INSTALLER_NAMES_SQL = f"""
WITH r AS (SELECT {up('auto_eletrica_compativel')} AS nome, {plate('placa')} AS p FROM base_frota),
known AS (SELECT DISTINCT {up('instalador')} AS nome FROM instaladores WHERE instalador IS NOT NULL)
SELECT nome, count(*) AS linhas, count(DISTINCT p) FILTER (WHERE p <> '') AS placas
FROM r WHERE nome IS NOT NULL AND nome NOT IN (SELECT nome FROM known)
GROUP BY nome
"""


BRAND_KEYWORD_MATCHES_SQL = f"""
WITH m AS (SELECT DISTINCT modelo FROM associados WHERE modelo IS NOT NULL),
d AS (SELECT DISTINCT palavra_chave, marca_normalizada FROM ref_marcas WHERE palavra_chave IS NOT NULL)
SELECT m.modelo, d.palavra_chave, d.marca_normalizada,
       CAST(length({akey('d.palavra_chave')}) AS INTEGER) AS comprimento
FROM m LEFT JOIN d ON contains({akey('m.modelo')}, {akey('d.palavra_chave')})
"""

BRAND_DICTIONARY_OVERLAPS_SQL = f"""
WITH e AS (
  SELECT DISTINCT palavra_chave, replace(marca_normalizada, '-', ' ') AS b, {akey('palavra_chave')} AS k
  FROM ref_marcas WHERE palavra_chave IS NOT NULL AND marca_normalizada IS NOT NULL
)
SELECT DISTINCT a.palavra_chave AS chave_contida, a.b AS marca_contida, o.palavra_chave AS chave_maior,
       o.b AS marca_maior
FROM e a JOIN e o ON a.k <> '' AND contains(o.k, a.k) AND a.b <> o.b AND (a.k <> o.k OR a.b < o.b)
"""
