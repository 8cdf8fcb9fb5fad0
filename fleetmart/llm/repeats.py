"""Removing passages that an earlier document already has.

A passage counts as repeated when ``WINDOW`` or more consecutive words also occur, in the same order, in a document
with a smaller doc_id. The search uses fixed-block anchors. Every document is cut into blocks of ``BLOCK`` words that
do not overlap; these are the index. Any window of ``WINDOW`` words holds at least one whole block of each document it
occurs in, so every document probes the index with its rolling windows of ``BLOCK`` words, and only the surroundings
of hits are looked at again. There, hits are extended: the full windows are compared by their hashes with the smallest
document that has them, and overlapping repeated windows merge into maximal exact repeats, whose words are removed.

No pair of documents is ever formed, so passages shared by very many documents cost no more than others. Words and
windows are compared by 64-bit hashes of their exact bytes.

NULL texts have no words. Rows without a doc_id come after all others and never make a passage repeated; rows that
share a doc_id do not count as repeats of each other. All columns of a row are kept.
"""

from __future__ import annotations

from itertools import compress

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from fleetmart.llm.chunks import in_chunks, pack_flags, slices, unpack_flags
from fleetmart.llm.words import text_bytes, window_hashes, word_hashes

WINDOW = 13
BLOCK = 7
_LAST = np.iinfo(np.int64).max
_HITS = "chunk int, step int, bucket int, flags binary"


def _distinct(hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The distinct hashes in order, and how often each occurs.

    Sorting them takes a small part of the time that ``np.unique`` needs for as many values that hardly repeat.
    """
    ordered = np.sort(hashes)
    first = np.flatnonzero(np.concatenate(([True], ordered[1:] != ordered[:-1]))[:len(ordered)])
    return ordered[first], np.diff(first, append=len(ordered))


class _Chunk:
    """The words of a chunk's documents, in the order of their ids."""

    def __init__(self, table: pa.Table):
        ids = table["doc_id"].fill_null(_LAST).to_numpy()
        self.order = np.argsort(ids, kind="stable")
        self.texts = text_bytes(table["text"].combine_chunks().take(pa.array(self.order)))
        self.words, self.counts = word_hashes(self.texts)
        self.ends = np.cumsum(self.counts)
        last = np.repeat(self.ends, self.counts)
        at = np.arange(len(self.words))
        self.room = last - at
        self.place = at - np.repeat(self.ends - self.counts, self.counts)
        self.doc = np.repeat(ids[self.order], self.counts)

    def blocks(self) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        """Starts and hashes of all rolling windows of a block's length, the distinct hashes in order and their counts."""
        hashes = window_hashes(self.words, BLOCK)
        starts = np.flatnonzero(self.room[:len(hashes)] >= BLOCK)
        hashes = hashes[starts]
        return starts, hashes, *_distinct(hashes)

    def windows(self, hits: pa.Table, bits: int) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        """Full windows around anchor hits: starts, distinct hashes in order, place of each start's hash among them,
        and the smallest document of each distinct hash."""
        starts, hashes, distinct, _ = self.blocks()
        found = distinct[_flags(hits, 0, distinct, bits)]
        hit = np.zeros(len(self.words) + 1, dtype=np.int64)
        if len(found):
            at = np.minimum(np.searchsorted(found, hashes), len(found) - 1)
            hit[1:][starts[found[at] == hashes]] = 1
        hit = np.cumsum(hit)
        starts = np.flatnonzero(self.room >= WINDOW)
        starts = starts[hit[starts + WINDOW - BLOCK + 1] > hit[starts]]
        hashes = window_hashes(self.words, WINDOW)[starts]
        distinct, first, place = np.unique(hashes, return_index=True, return_inverse=True)
        return starts, distinct, place, self.doc[starts[first]]


def _flags(hits: pa.Table, step: int, distinct: np.ndarray, bits: int) -> np.ndarray:
    """One flag per distinct hash, put together from the buckets' answers."""
    flags = np.zeros(len(distinct), dtype=bool)
    answers = {bucket: packed for s, bucket, packed in
               zip(*(hits[name].to_pylist() for name in ("step", "bucket", "flags"))) if s == step}
    for bucket, part in slices(distinct, bits):
        flags[part] = unpack_flags(answers[bucket], part.stop - part.start)
    return flags


def _table(rows: list[tuple], names: list[str], types: list[pa.DataType]) -> pa.Table:
    columns = zip(*rows) if rows else [[] for _ in names]
    return pa.table([pa.array(column, kind) for column, kind in zip(columns, types)], names=names)


_INT, _BYTES = pa.int32(), pa.binary()


def _blocks(bits: int):
    """A chunk's distinct block hashes by bucket: 32 further bits of each, whether it is an anchor, and repeated."""
    def run(table: pa.Table) -> pa.Table:
        chunk = _Chunk(table)
        starts, hashes, distinct, counts = chunk.blocks()
        anchor = np.zeros(len(distinct), dtype=bool)
        anchor[np.searchsorted(distinct, hashes[chunk.place[starts] % BLOCK == 0])] = True
        again = counts > 1
        prints = ((distinct << np.uint64(bits)) >> np.uint64(32)).astype("<u4")
        name = table["chunk"][0].as_py()
        rows = [(bucket, name, prints[part].tobytes(), pack_flags(anchor[part]), pack_flags(again[part]))
                for bucket, part in slices(distinct, bits)]
        return _table(rows, ["bucket", "chunk", "prints", "anchor", "again"], [_INT, _INT, _BYTES, _BYTES, _BYTES])
    return run


def _probe(table: pa.Table) -> pa.Table:
    """Which block hashes of a bucket occur more than once and are an anchor somewhere."""
    parts = [np.frombuffer(p, dtype="<u4") for p in table["prints"].to_pylist()]
    borders = np.cumsum([len(p) for p in parts])[:-1]
    anchor, again = (np.concatenate([unpack_flags(f, len(p)) for f, p in zip(table[name].to_pylist(), parts)])
                     for name in ("anchor", "again"))
    _, place, count = np.unique(np.concatenate(parts), return_inverse=True, return_counts=True)
    shared = count > 1
    shared[place[again]] = True
    indexed = np.zeros(len(count), dtype=bool)
    indexed[place[anchor]] = True
    hit = (shared & indexed)[place]
    return _answers(table, 0, np.split(hit, borders))


def _answers(table: pa.Table, step: int, flags: list[np.ndarray]) -> pa.Table:
    rows = [(chunk, step, bucket, pack_flags(part)) for chunk, bucket, part in
            zip(table["chunk"].to_pylist(), table["bucket"].to_pylist(), flags)]
    return _table(rows, ["chunk", "step", "bucket", "flags"], [_INT, _INT, _INT, _BYTES])


def _extend(bits: int):
    """The full windows around a chunk's hits by bucket: their hashes and the smallest document that has them."""
    def run(table: pa.Table, hits: pa.Table) -> pa.Table:
        rows = []
        if table.num_rows:
            _, distinct, _, smallest = _Chunk(table).windows(hits, bits)
            name = table["chunk"][0].as_py()
            rows = [(bucket, name, distinct[part].tobytes(), smallest[part].tobytes())
                    for bucket, part in slices(distinct, bits)]
        return _table(rows, ["bucket", "chunk", "hashes", "docs"], [_INT, _INT, _BYTES, _BYTES])
    return run


def _earliest(table: pa.Table) -> pa.Table:
    """Which windows of a bucket's chunks occur in a smaller document of another chunk."""
    parts = [np.frombuffer(p, dtype=np.uint64) for p in table["hashes"].to_pylist()]
    hashes = np.concatenate(parts)
    docs = np.concatenate([np.frombuffer(p, dtype=np.int64) for p in table["docs"].to_pylist()])
    order = np.lexsort((docs, hashes))
    first = np.ones(len(hashes), dtype=bool)
    first[1:] = hashes[order][1:] != hashes[order][:-1]
    smallest = docs[order][np.flatnonzero(first)][np.cumsum(first) - 1]
    earlier = np.zeros(len(hashes), dtype=bool)
    earlier[order] = smallest < docs[order]
    return _answers(table, 1, np.split(earlier, np.cumsum([len(p) for p in parts])[:-1]))


def _remove(bits: int, keep_layout: bool):
    def run(table: pa.Table, hits: pa.Table) -> pa.Table:
        chunk = _Chunk(table)
        starts, distinct, place, smallest = chunk.windows(hits, bits)
        repeated = _flags(hits, 1, distinct, bits)[place] | (smallest[place] < chunk.doc[starts])
        change = np.zeros(len(chunk.words) + 1, dtype=np.int64)
        np.add.at(change, starts[repeated], 1)
        np.add.at(change, starts[repeated] + WINDOW, -1)
        kept = np.cumsum(change)[:-1] == 0
        n_kept = np.diff(np.concatenate(([0], np.cumsum(kept)))[np.concatenate(([0], chunk.ends))])
        texts = []
        for text, count, left, end in zip(chunk.texts, chunk.counts.tolist(), n_kept.tolist(), chunk.ends.tolist()):
            if left < count:
                text = b" ".join(compress(text.split(), kept[end - count:end].tolist()))
            elif not keep_layout:
                text = b" ".join(text.split())
            texts.append(text)
        rows = table["rest"].combine_chunks().take(pa.array(chunk.order))
        return pa.table([rows, pa.array(chunk.counts), pa.array(chunk.counts - n_kept),
                         pa.array(texts, pa.binary()).cast(pa.string())],
                        names=["rest", "n_words", "n_removed", "kept_text"])
    return run


def remove_repeated_passages(docs: DataFrame, keep_layout: bool = False) -> DataFrame:
    """One row per row of ``docs`` (doc_id, text, ...): rest, n_words, n_removed and kept_text.

    ``rest`` is a struct of all columns but the text. ``kept_text`` has the words that stay, joined by one space; with
    ``keep_layout`` a text that loses nothing stays as it is.
    """
    rest = F.struct(*[F.col(f"`{name}`") for name in docs.columns if name != "text"])
    rows = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"), rest.alias("rest"))
    chunked, _, bits = in_chunks(rows)
    texts = chunked.groupBy("chunk")
    hits = (texts.applyInArrow(_blocks(bits), "bucket int, chunk int, prints binary, anchor binary, again binary")
            .groupBy("bucket").applyInArrow(_probe, _HITS))
    earlier = (texts.cogroup(hits.groupBy("chunk"))
               .applyInArrow(_extend(bits), "bucket int, chunk int, hashes binary, docs binary")
               .groupBy("bucket").applyInArrow(_earliest, _HITS))
    result = (StructType().add(rows.schema["rest"]).add("n_words", "long").add("n_removed", "long")
              .add("kept_text", "string"))
    return texts.cogroup(hits.unionByName(earlier).groupBy("chunk")).applyInArrow(_remove(bits, keep_layout), result)
