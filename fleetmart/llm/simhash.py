"""Near-duplicate groups by SimHash fingerprints.

A text's fingerprint has a bit set where over half of its word shingles' XXH64 hashes have it. Texts link when their
fingerprints differ in at most three bits, and linked texts form groups.

Links are found with the pigeonring principle. Cut two fingerprints at a distance of at most 3 into a ring of four
segments: some segment starts a chain whose first 1, 2, 3 and 4 segments differ in at most 0, 1, 2 and 3 bits. So
fingerprints are brought together by an equal segment plus an equal half of the next one (which holds at most one
difference), and a pair must pass every step of the chain before its full distance is looked at. That key has 24 bits
plus its place, which keeps the groups short.

Equal fingerprints are merged first. Within a key only links that join two parts are kept, so a large group of near
copies gives about as many links as it has fingerprints, not one per pair. A key shared by more than ``TILE``
fingerprints is compared tile by tile in separate groups.

NULL and texts without words have fingerprint zero and link like any other. Repeated rows get the same group.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetmart.llm.rows import keep_rows, stored, text_key
from fleetmart.llm.words import text_bytes
from fleetmart.operators.graph import connected_components

SHINGLE_WORDS = 3
MAX_BITS = 3
SEED = 42
TILE = 20_000
_BITS = np.unpackbits(np.arange(256, dtype=np.uint8)[:, None], axis=1, bitorder="little").astype(np.int64)
_PLACES = (np.arange(8) * 256).astype(np.uint16)


def fingerprint(text: bytes, shingle_words: int = SHINGLE_WORDS) -> int:
    """The 64-bit SimHash of a UTF-8 text, upper-case ASCII letters lowered."""
    words = text.lower().split()
    if not words:
        return 0
    counts = np.zeros(2048, dtype=np.int64)
    total = max(1, len(words) - shingle_words + 1)
    for low in range(0, total, 100_000):
        part = words[low:low + 100_000 + shingle_words - 1]
        shingles = map(b" ".join, zip(*(part[i:] for i in range(shingle_words)))) \
            if len(words) >= shingle_words else [b" ".join(words)]
        hashes = np.fromiter(map(xxhash.xxh64_intdigest, shingles, repeat(SEED)), dtype="<u8")
        counts += np.bincount((hashes.view(np.uint8).reshape(-1, 8) + _PLACES).ravel(), minlength=2048)
    ones = (counts.reshape(8, 256) @ _BITS).ravel()
    return int(np.packbits(ones * 2 > total, bitorder="little").view("<u8")[0])


def _fingerprints(shingle_words: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            values = np.array([fingerprint(text, shingle_words) for text in text_bytes(batch.column(2))], dtype="<u8")
            yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(1), pa.array(values.view("<i8"))],
                                             names=["doc_id", "text_key", "fingerprint"])
    return run


def joining_links(group: np.ndarray, values: np.ndarray, place: np.ndarray) -> list[tuple[int, int]]:
    """Pairs of row numbers that connect all linked rows of each group.

    Rows of a group are adjacent. ``place`` is the segment where the chain of a row's key starts.
    """
    label = np.arange(len(values))
    links = []

    def root(i: int) -> int:
        while label[i] != i:
            i = label[i]
        return i

    rows, step = np.arange(len(values)), 0
    while len(rows):
        step += 1
        rows = rows[rows + step < len(values)]
        rows = rows[group[rows] == group[rows + step]]
        shift = (place[rows] * 16).astype(np.uint64)
        differ = values[rows] ^ values[rows + step]
        chain = (differ >> shift) | (differ << ((np.uint64(64) - shift) % np.uint64(64)))
        near = label[rows] != label[rows + step]
        for bits in range(1, MAX_BITS + 1):
            within = np.uint64(2 ** (16 * (bits + 1)) - 1)
            near &= np.bitwise_count(chain & within) <= bits
        found = rows[near]
        for i in found.tolist():
            a, b = root(i), root(i + step)
            if a != b:
                label[max(a, b)] = min(a, b)
                links.append((i, i + step))
        if len(found):
            while not np.array_equal(label, label[label]):
                label = label[label]
    return links


def _find_links(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Columns place, key, low, high, fingerprint, sorted by all but the last: links of complete groups."""
    kept: np.ndarray | None = None

    def links(table: np.ndarray) -> pa.RecordBatch:
        changed = np.any(table[1:, :4] != table[:-1, :4], axis=1)
        group = np.concatenate(([0], np.cumsum(changed)))
        values = table[:, 4].copy().view("<u8")
        pairs = np.array(joining_links(group, values, table[:, 0]), dtype=np.int64).reshape(-1, 2)
        return pa.RecordBatch.from_arrays([pa.array(table[pairs[:, 0], 4]), pa.array(table[pairs[:, 1], 4])],
                                          names=["src", "dst"])

    for batch in batches:
        rows = np.stack([column.to_numpy(zero_copy_only=False).astype(np.int64) for column in batch.columns], axis=1)
        rows = rows if kept is None else np.concatenate([kept, rows])
        if not len(rows):
            continue
        last = np.flatnonzero(np.any(rows[:, :4] != rows[-1, :4], axis=1))
        border = int(last[-1]) + 1 if len(last) else 0
        if border:
            yield links(rows[:border])
        kept = rows[border:]
    if kept is not None and len(kept):
        yield links(kept)


def fingerprint_links(fingerprints: DataFrame) -> DataFrame:
    """Links (src, dst) that connect all fingerprints (distinct longs) within ``MAX_BITS`` bits of each other."""
    segment = [F.shiftrightunsigned("fingerprint", 16 * i).bitwiseAND(0xFFFF) for i in range(4)]
    keys = [F.struct(F.lit(i).alias("place"),
                     (F.lit(half << 24) + F.shiftleft(segment[i], 8)
                      + F.shiftright(segment[(i + 1) % 4], 8 * half).bitwiseAND(0xFF)).alias("key"))
            for i in range(4) for half in range(2)]
    keyed = fingerprints.select("fingerprint", F.explode(F.array(*keys)).alias("k")).select("k.*", "fingerprint")
    crowded = keyed.groupBy("place", "key").count().where(F.col("count") > TILE)
    tiles = F.ceil(F.coalesce("count", F.lit(1)) / TILE).cast("int")
    own = F.pmod(F.xxhash64("fingerprint"), F.col("tiles")).cast("int")
    tiled = (keyed.join(crowded, ["place", "key"], "left").withColumn("tiles", tiles).withColumn("own", own)
             .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("tiles") - 1)))
             .select("place", "key", F.least("own", "other").alias("low"), F.greatest("own", "other").alias("high"),
                     "fingerprint"))
    return (tiled.repartition("place", "key", "low", "high").sortWithinPartitions("place", "key", "low", "high")
            .mapInArrow(_find_links, "src long, dst long"))


def near_duplicate_groups(docs: DataFrame, shingle_words: int = SHINGLE_WORDS) -> DataFrame:
    """One row per row of ``docs`` (doc_id, text): doc_id, text_key, fingerprint (long), component, component_id.

    component names the row's group by a fingerprint; component_id is the smallest doc_id in the group.
    """
    rows = stored(docs.select(F.col("doc_id").cast("long"), text_key().alias("text_key"),
                              F.col("text").cast("string").alias("text"))
                  .mapInArrow(_fingerprints(shingle_words), "doc_id long, text_key long, fingerprint long"))
    distinct = rows.groupBy("fingerprint").agg(F.min("doc_id").alias("smallest"))
    linked = connected_components(fingerprint_links(distinct.select("fingerprint")))
    placed = (distinct.join(linked, F.col("fingerprint") == F.col("node"), "left")
              .select("fingerprint", "smallest", F.coalesce("component", "fingerprint").alias("component")))
    heads = placed.groupBy("component").agg(F.min("smallest").alias("component_id"))
    groups = placed.join(heads, "component").select("fingerprint", "component", "component_id")
    return rows.join(groups, "fingerprint").select("doc_id", "text_key", "fingerprint", "component", "component_id")


def drop_near_duplicates(docs: DataFrame, shingle_words: int = SHINGLE_WORDS) -> DataFrame:
    """One row of each near-duplicate group of ``docs``, that with the smallest doc_id, all columns unchanged."""
    groups = near_duplicate_groups(docs, shingle_words)
    first = F.struct(F.col("doc_id").isNull().alias("a"), F.col("doc_id").alias("b"), F.col("text_key").alias("c"))
    kept = groups.groupBy("component").agg(F.min(first).alias("f"))
    return keep_rows(docs, kept.select(F.col("f.b").alias("doc_id"), F.col("f.c").alias("text_key")))
