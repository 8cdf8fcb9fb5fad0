"""Substring matching of free text against a keyword dictionary.

A text matches a keyword when the text's key contains the keyword's key. Two
physical forms give the same pairs:

* broadcast: the dictionary (size-checked) goes to every task and each text is
  tested against each keyword in a nested loop inside the task; no shuffle.
* substring equi-join: for a dictionary too large to broadcast, each text is
  expanded into its substrings of the keyword lengths present in the
  dictionary, and the pairs are found by an ordinary shuffled equi-join on
  the substring. Whole texts are expanded, however long.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetmart.operators.joins import BROADCAST_ROW_LIMIT, broadcast_if_small


def match_keywords(texts: DataFrame, text_key: str, dictionary: DataFrame, keyword_key: str,
                   how: str = "auto", max_broadcast_rows: int = BROADCAST_ROW_LIMIT) -> DataFrame:
    """Left-join each text row to every dictionary row whose key it contains.

    ``texts[text_key]`` and ``dictionary[keyword_key]`` must already be
    cleaned keys. A NULL text or keyword never matches; an empty keyword
    matches every non-NULL text. Rows without a match keep NULL dictionary
    columns. ``how`` is 'broadcast', 'substring' or 'auto' (broadcast when the
    dictionary has at most ``max_broadcast_rows`` rows).
    """
    entries = dictionary.where(F.col(keyword_key).isNotNull())
    if how in ("auto", "broadcast"):
        small = entries.limit(max_broadcast_rows + 1).count() <= max_broadcast_rows
        if how == "broadcast" and not small:
            raise ValueError(f"dictionary has more than {max_broadcast_rows} rows; use the substring form")
        how = "broadcast" if small else "substring"
    if how == "broadcast":
        cond = F.col(text_key).contains(F.col(keyword_key))
        return texts.join(F.broadcast(entries), cond, "left")
    if how != "substring":
        raise ValueError(f"unknown match form {how!r}")
    return _substring_join(texts, text_key, entries, keyword_key)


def _substring_join(texts: DataFrame, text_key: str, entries: DataFrame, keyword_key: str) -> DataFrame:
    lengths = entries.select(F.length(keyword_key).alias("_len")).distinct()
    # Every substring of each distinct text with a length that some keyword
    # has; there are at most as many lengths as characters in the longest
    # keyword, so that side is broadcast once its size is checked.
    probes = (
        texts.select(text_key).where(F.col(text_key).isNotNull()).distinct()
        .join(broadcast_if_small(lengths), F.col("_len") <= F.length(text_key))
        .withColumn("_start", F.explode(F.sequence(F.lit(1), F.length(text_key) - F.col("_len") + 1)))
        .select(text_key, F.substring(F.col(text_key), F.col("_start"), F.col("_len")).alias("_piece"))
        .distinct()
    )
    hits = probes.join(entries, probes["_piece"] == entries[keyword_key]).drop("_piece")
    return texts.join(hits, text_key, "left")
