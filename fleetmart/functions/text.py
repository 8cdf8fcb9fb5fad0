"""Text cleansing expressions.

Every function maps a Column (or column name) to a Column built only from
Spark's built-in expressions, so it runs inside whole-stage code generation
and never crosses into Python. NULL in gives NULL out.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Unicode White_Space: ASCII controls \t \n \v \f \r, NEL (U+0085) and every
# separator (category Z: spaces such as U+00A0, line and paragraph separators).
# The same class is valid in Java regex and in RE2.
WHITESPACE_CLASS = r"[\t\n\x0B\f\r\x{85}\p{Z}]"
STRIP_PATTERN = "^" + WHITESPACE_CLASS + "+|" + WHITESPACE_CLASS + "+$"

# Title case cuts text into runs of word separators (white space or '-') and
# runs of other characters.
_TITLE_TOKENS = r"[\t\n\x0B\f\r\x{85}\p{Z}\-]+|[^\t\n\x0B\f\r\x{85}\p{Z}\-]+"


def col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strip(c: str | Column) -> Column:
    """Remove Unicode white space (tabs, no-break spaces, ...) at both ends."""
    return F.regexp_replace(col(c), STRIP_PATTERN, "")


def up(c: str | Column) -> Column:
    """Strip, then upper-case; accents are kept."""
    return F.upper(strip(c))


def low(c: str | Column) -> Column:
    """Strip, then lower-case (e-mail addresses)."""
    return F.lower(strip(c))


def title(c: str | Column) -> Column:
    """Strip, then upper-case the first letter of each word and lower-case the rest.

    A word starts at the beginning or after white space or a hyphen, so
    ``ceará-mirim`` becomes ``Ceará-Mirim``. The text is cut into alternating
    runs of separators and non-separators; capitalising the first character
    of each run leaves separator runs unchanged.
    """
    tokens = F.regexp_extract_all(F.lower(strip(c)), F.lit(_TITLE_TOKENS), 0)
    capitalised = F.transform(
        tokens, lambda t: F.concat(F.upper(F.substring(t, 1, 1)), F.substring(t, 2, 1 << 30))
    )
    return F.array_join(capitalised, "")


def digits_only(c: str | Column) -> Column:
    """Keep the digits 0-9 only; text without digits becomes ''."""
    return F.regexp_replace(col(c).cast("string"), r"[^0-9]", "")


def plate(c: str | Column) -> Column:
    """Licence plate key: stripped, upper-cased, hyphens deleted, inner spaces kept."""
    return F.replace(up(c), F.lit("-"), F.lit(""))


def alphanumeric_key(c: str | Column) -> Column:
    """Upper-case and keep only ASCII letters and digits (accented letters go)."""
    return F.regexp_replace(F.upper(col(c)), r"[^A-Z0-9]", "")


def chassis(c: str | Column) -> Column:
    """Chassis number: stripped and upper-cased, ASCII letters and digits only."""
    return F.regexp_replace(up(c), r"[^A-Z0-9]", "")


def person_name(c: str | Column) -> Column:
    """Member name: keep ASCII letters, U+00C0-U+00FF and plain spaces, collapse runs, title-case.

    Deleting happens before collapsing, so tabs, hyphens and apostrophes glue
    the neighbouring words together.
    """
    kept = F.regexp_replace(col(c), r"[^a-zA-Z\x{C0}-\x{FF} ]", "")
    collapsed = F.regexp_replace(kept, r" +", " ")
    return title(collapsed)


def separators_to_spaces(c: str | Column, chars: str = "-.") -> Column:
    """Turn each of ``chars`` into a space, then strip and upper-case (vehicle model)."""
    return up(F.translate(col(c), chars, " " * len(chars)))


def blank(c: str | Column) -> Column:
    """True when the text is not NULL but empty after stripping white space."""
    return col(c).isNotNull() & (strip(c) == F.lit(""))
