"""Exact deduplication by sorting contents.

Texts are equal when they are identical after every run of ``[\\x20\\x09-\\x0D]`` became one space. Sampled
splitters deal the normalised texts out by range, Spark's external sort puts equal texts next to each other, and
each text is compared in full with its neighbour. The range key is the start of the text, its hash and the document
id, so the splitters are small however long the texts are, and a text with very many copies spreads over several
partitions. Only the first and last run of each partition can go on in a neighbour; these few runs are joined up by
their SHA-256.

NULL counts as empty. Of equal texts the smallest doc_id stays, NULL ids come last, and of rows that repeat an id and
a text exactly one stays. An empty table gives an empty result.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetmart.llm.rows import keep_rows, stored
from fleetmart.llm.words import text_bytes

RANGE_CHARS = 32
_RUNS = pa.schema([("doc_id", pa.int64()), ("text_key", pa.int64()), ("first", pa.bool_()), ("head", pa.int64()),
                   ("size", pa.int64()), ("text_sha256", pa.string()), ("border", pa.bool_())])


def _compare_neighbours(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Columns doc_id, text_key, text, sorted so that equal texts are adjacent: one row each, with its run."""
    members: list[tuple] = []
    text: bytes | None = None
    seen = False

    def run(border: bool) -> Iterator[pa.RecordBatch]:
        digest = hashlib.sha256(text or b"").hexdigest()
        for low in range(0, len(members), 10_000):
            part = members[low:low + 10_000]
            n = len(part)
            columns = [[m[0] for m in part], [m[1] for m in part], [low + i == 0 for i in range(n)],
                       [members[0][0]] * n, [len(members)] * n, [digest] * n, [border] * n]
            yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(columns, _RUNS)], schema=_RUNS)

    closed: list[pa.RecordBatch] = []
    for batch in batches:
        ids, keys = batch.column(0).to_pylist(), batch.column(1).to_pylist()
        for doc_id, key, current in zip(ids, keys, text_bytes(batch.column(2))):
            if members and current != text:
                closed.extend(run(border=not seen))
                seen = True
                members = []
            text = current
            members.append((doc_id, key))
        if closed:
            yield pa.Table.from_batches(closed).combine_chunks().to_batches()[0]
            closed = []
    if members:
        yield from run(border=True)


def duplicate_groups(docs: DataFrame) -> DataFrame:
    """One row per row of ``docs`` (doc_id, text): doc_id, text_key, keep_id, group_size, kept, text_sha256."""
    text = F.coalesce(F.col("text").cast("string"), F.lit(""))
    normal = docs.select(F.col("doc_id").cast("long"), F.xxhash64(text).alias("text_key"),
                         F.regexp_replace(text, r"[\x20\x09-\x0D]+", " ").alias("text"))
    keyed = normal.withColumns({"_start": F.substring("text", 1, RANGE_CHARS), "_hash": F.xxhash64("text")})
    in_order = F.col("doc_id").asc_nulls_last()
    runs = stored(keyed.repartitionByRange("_start", "_hash", in_order)
                  .sortWithinPartitions("_start", "_hash", "text", in_order, "text_key")
                  .select("doc_id", "text_key", "text")
                  .mapInArrow(_compare_neighbours, "doc_id long, text_key long, first boolean, head long, size long, "
                                                   "text_sha256 string, border boolean"))
    # At most two runs per partition, so the table of joined-up runs is small whatever the input.
    joined = F.broadcast(runs.where("border").groupBy("text_sha256")
                         .agg(F.min("head").alias("_head"), F.count("*").alias("_size")))
    whole = runs.join(joined, "text_sha256", "left")
    keep_id = F.when(F.col("_size").isNull(), F.col("head")).otherwise(F.col("_head"))
    return whole.select("doc_id", "text_key", keep_id.alias("keep_id"),
                        F.coalesce("_size", "size").alias("group_size"),
                        (F.col("first") & F.col("head").eqNullSafe(keep_id)).alias("kept"), "text_sha256")


def drop_exact_duplicates(docs: DataFrame) -> DataFrame:
    """The rows of ``docs`` without exact copies, all columns unchanged."""
    return keep_rows(docs, duplicate_groups(docs).where("kept"))
