"""Comparing the words of all documents with each other through two kinds of groups.

Documents are dealt into chunks of a few megabytes of text. Within a chunk, word or window hashes are made unique and
sorted; the top bits of a hash name its bucket, so a bucket's share of a chunk is one slice of the sorted array. A
bucket gathers one slice per chunk, compares them and answers each chunk with one value per hash, in the order of the
slice, so neither positions nor ids have to travel. A word or passage that occurs in every document reaches its bucket
once per chunk, not once per occurrence.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

CHUNK_BYTES = 6 << 20


def in_chunks(docs: DataFrame, text: str = "text") -> tuple[DataFrame, int, int]:
    """``docs`` with a column ``chunk``, the number of chunks, and the number of bits that name a bucket."""
    size = docs.agg(F.sum(F.octet_length(text))).first()[0] or 0
    chunks = max(1, math.ceil(size / CHUNK_BYTES))
    return (docs.withColumn("chunk", F.pmod(F.xxhash64("doc_id", text), F.lit(chunks)).cast("int")),
            chunks, max(0, (chunks // 2).bit_length()))


def slices(hashes: np.ndarray, bits: int) -> Iterator[tuple[int, slice]]:
    """The buckets that sorted ``hashes`` fall into, each with its slice."""
    if not bits:
        yield 0, slice(0, len(hashes))
        return
    tops = (np.arange(1, 1 << bits, dtype=np.uint64) << np.uint64(64 - bits))
    borders = [0, *np.searchsorted(hashes, tops).tolist(), len(hashes)]
    for bucket, (low, high) in enumerate(zip(borders, borders[1:])):
        if low < high:
            yield bucket, slice(low, high)


def pack_flags(flags: np.ndarray) -> bytes:
    return np.packbits(flags).tobytes() if flags.any() else b""


def unpack_flags(packed: bytes, count: int) -> np.ndarray:
    if not packed:
        return np.zeros(count, dtype=bool)
    return np.unpackbits(np.frombuffer(packed, dtype=np.uint8), count=count).astype(bool)
