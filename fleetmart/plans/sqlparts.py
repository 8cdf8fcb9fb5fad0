"""DuckDB SQL snippets that restate the cleansing rules, for the check queries in ``*_sql`` modules.

Each function returns SQL text for one expression over the SQL expression
``x``. They mirror ``fleetmart.functions`` but are written independently in
SQL, so a check query agrees with a Spark job only when both read the rules
the same way.
"""

from __future__ import annotations

WS = r"[\t\n\x0B\f\r\x{85}\p{Z}]"
TITLE_RUNS = r"[\t\n\x0B\f\r\x{85}\p{Z}\-]+|[^\t\n\x0B\f\r\x{85}\p{Z}\-]+"


def strip(x: str) -> str:
    return f"regexp_replace({x}, '^{WS}+|{WS}+$', '', 'g')"


def up(x: str) -> str:
    return f"upper({strip(x)})"


def title(x: str) -> str:
    runs = f"regexp_extract_all(lower({strip(x)}), '{TITLE_RUNS}')"
    return f"CASE WHEN {x} IS NOT NULL THEN array_to_string(list_transform({runs}, lambda t: upper(t[1]) || t[2:]), '') END"


def digits(x: str) -> str:
    return f"regexp_replace(CAST({x} AS VARCHAR), '[^0-9]', '', 'g')"


def plate(x: str) -> str:
    return f"replace({up(x)}, '-', '')"


def akey(x: str) -> str:
    return f"regexp_replace(upper({x}), '[^A-Z0-9]', '', 'g')"


def money(x: str) -> str:
    t = strip(f"replace(replace(replace({x}, 'R$', ''), '.', ''), ',', '.')")
    return (f"CASE WHEN regexp_full_match({t}, '[+-]?([0-9]+(\\.[0-9]*)?|\\.[0-9]+)') "
            f"THEN TRY_CAST({t} AS DECIMAL(38,9)) END")


def day(x: str) -> str:
    return f"CAST(strptime({strip(x)}, '%d/%m/%Y') AS DATE)"


def person(x: str) -> str:
    kept = f"regexp_replace({x}, '[^a-zA-Z\\x{{C0}}-\\x{{FF}} ]', '', 'g')"
    return title(f"regexp_replace({kept}, ' +', ' ', 'g')")


def order_rest(columns: list[str], exclude: tuple[str, ...] = ("ingested_at",), prefix: str = "") -> str:
    """Ascending, NULL-first tie-break over the listed columns."""
    return ", ".join(f"{prefix}{c} ASC NULLS FIRST" for c in columns if c not in exclude)
