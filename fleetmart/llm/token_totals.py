"""Token totals by source, language and tokenizer version, kept up to date by signed changes.

A change of the corpus is a batch of additive rows: new documents count plus one, removed ones minus one, and a
document with new text or another tokenizer version counts once each way. Totals are the sum over all committed
batches, so nothing is ever recounted.

A batch is written first and named in the list of commits last. Readers see only committed batches and only one
attempt of each, so a batch may be stopped half-way, sent again, or sent twice at once without being lost or counted
twice.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetmart.llm.tokens import WordTokenizer
from fleetmart.llm.words import text_bytes

KEYS = ["source", "lang", "tokenizer"]
_CHANGES = "source string, lang string, tokenizer string, documents long, tokens long, batch string, attempt string"
_COMMITS = "batch string, attempt string"
# Bits that tell changed documents from others: enough for some ten million changes, and 8 MB in all.
FILTER_BITS = 1 << 26


def count_tokens(docs: DataFrame, tokenizer: str, version: str) -> DataFrame:
    """One row per row of ``docs`` (text, source, lang): source, lang, tokenizer (``version``) and tokens.

    ``tokenizer`` is the path of the tokenizer's file. NULL and empty texts have no tokens.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words = WordTokenizer.load(tokenizer)
        for batch in batches:
            tokens = [len(words.ids(text)) // 4 for text in text_bytes(batch.column(2))]
            yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(1), pa.array(tokens, pa.int64())],
                                             names=["source", "lang", "tokens"])

    counted = docs.select(*(F.col(name).cast("string").alias(name) for name in ("source", "lang", "text"))) \
        .mapInArrow(run, "source string, lang string, tokens long")
    return counted.select("source", "lang", F.lit(version).alias("tokenizer"), "tokens")


def signed_changes(added: DataFrame | None, removed: DataFrame | None = None) -> DataFrame:
    """Additive change of the totals when counted rows (see ``count_tokens``) are added and others removed.

    A revised document is in both, with its old count in ``removed``.
    """
    parts = [part.select(*KEYS, F.lit(sign).alias("documents"), (F.col("tokens") * sign).alias("tokens"))
             for part, sign in ((added, 1), (removed, -1)) if part is not None]
    rows = parts[0] if len(parts) == 1 else parts[0].unionByName(parts[1])
    return (rows.groupBy(*KEYS).agg(F.sum("documents").alias("documents"), F.sum("tokens").alias("tokens"))
            .where("documents != 0 OR tokens != 0"))


def _bit_of(key: str) -> tuple[Column, Column]:
    """Which bitmap, and which bit of it, a hash has."""
    number = F.pmod(F.col(key), F.lit(FILTER_BITS)) + 1
    return F.bitmap_bucket_number(number), F.bitmap_bit_position(number)


def possible_matches(rows: DataFrame, wanted: DataFrame, key: str) -> DataFrame:
    """``rows`` without most of those whose ``key``, a 64-bit hash, is not in ``wanted``.

    A set bit stands for each wanted hash. The bitmaps go to all rows, so that no row moves; they take 8 MB at most.
    """
    bucket, position = _bit_of(key)
    marks = wanted.groupBy(bucket.alias("_bucket")).agg(F.bitmap_construct_agg(position).alias("_bits"))
    byte = F.substring("_bits", (F.floor(position / 8) + 1).cast("int"), F.lit(1))
    is_set = F.getbit(F.conv(F.hex(byte), 16, 10).cast("int"), (position % 8).cast("int")) == 1
    return rows.join(F.broadcast(marks), (bucket == F.col("_bucket")) & is_set, "left_semi")


def changed_documents(before: DataFrame, after: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Rows to add and rows to remove to get from one version of a documents table to the next.

    Only rows whose id, text, source or language changed have to be counted again. A repeated row counts by its copies.
    Texts that did not change stay where they are, but for a few.
    """
    def keyed(docs: DataFrame) -> DataFrame:
        key = F.xxhash64(F.struct("source", "lang", "text"), F.col("text").isNull(), F.col("source").isNull())
        return docs.select("text", "source", "lang", F.coalesce(F.col("doc_id").cast("string"), F.lit("")).alias("_id"),
                           key.alias("_key"))

    before, after = keyed(before), keyed(after)
    changed = (after.select("_id", "_key", F.lit(1).alias("_sign"))
               .unionByName(before.select("_id", "_key", F.lit(-1).alias("_sign")))
               .groupBy("_id", "_key").agg(F.sum("_sign").alias("_more")).where("_more != 0"))
    added, removed = (possible_matches(docs, changed, "_key").join(changed, ["_id", "_key"], "left_semi")
                      .drop("_id", "_key") for docs in (after, before))
    return added, removed


class TokenTotals:
    """The totals kept in a folder that all executors share."""

    def __init__(self, spark: SparkSession, folder: str):
        self._spark, self._folder = spark, folder
        for name, schema in (("changes", _CHANGES), ("commits", _COMMITS)):
            spark.createDataFrame([], schema).write.mode("ignore").parquet(f"{folder}/{name}")

    def _commits(self) -> DataFrame:
        commits = self._spark.read.schema(_COMMITS).parquet(f"{self._folder}/commits")
        return commits.groupBy("batch").agg(F.min("attempt").alias("attempt"))

    def commit(self, batch: str, changes: DataFrame) -> bool:
        """Add a batch of signed changes; a batch that is already in the totals changes nothing and gives False."""
        if not self._commits().where(F.col("batch") == batch).isEmpty():
            return False
        attempt = uuid.uuid4().hex
        named = changes.withColumns({"batch": F.lit(batch), "attempt": F.lit(attempt)})
        named.write.mode("append").parquet(f"{self._folder}/changes")
        done = self._spark.createDataFrame([(batch, attempt)], _COMMITS)
        done.write.mode("append").parquet(f"{self._folder}/commits")
        return True

    def read(self) -> DataFrame:
        """Totals of all committed batches: source, lang, tokenizer, documents and tokens, without empty groups."""
        changes = self._spark.read.schema(_CHANGES).parquet(f"{self._folder}/changes")
        return (changes.join(self._commits(), ["batch", "attempt"], "left_semi").groupBy(*KEYS)
                .agg(F.sum("documents").alias("documents"), F.sum("tokens").alias("tokens"))
                .where("documents != 0 OR tokens != 0"))
