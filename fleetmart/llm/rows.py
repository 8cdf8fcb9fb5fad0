"""Keeping some rows of a documents table by the decisions of an operator."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fleetmart.session import shared_dir


def stored(df: DataFrame) -> DataFrame:
    """The rows of ``df``, written to the session's shared checkpoint folder and read from there from now on."""
    shared_dir(df.sparkSession)
    return df.checkpoint()


def text_key() -> F.Column:
    """Hash of the text; with doc_id it names a row, however often an id or a text repeats."""
    return F.xxhash64(F.coalesce(F.col("text").cast("string"), F.lit("")))


def named_rows(docs: DataFrame) -> DataFrame:
    """The rows of ``docs`` as a struct ``row``, whatever its columns are called, with ``_id`` and ``_key`` beside it."""
    return docs.select(F.struct("*").alias("row"), F.col("doc_id").alias("_id"), text_key().alias("_key"))


def keep_rows(docs: DataFrame, kept: DataFrame) -> DataFrame:
    """One row of ``docs`` for every (doc_id, text_key) in ``kept``, with the columns of ``docs`` unchanged."""
    kept = kept.select(F.col("doc_id").alias("_kept_id"), F.col("text_key").alias("_kept_text")).distinct()
    found = named_rows(docs).join(kept, F.col("_id").eqNullSafe(F.col("_kept_id"))
                                  & (F.col("_key") == F.col("_kept_text")), "left_semi")
    same = Window.partitionBy("_id", "_key").orderBy(F.lit(0))
    return found.withColumn("_copy", F.row_number().over(same)).where("_copy = 1").select("row.*")
