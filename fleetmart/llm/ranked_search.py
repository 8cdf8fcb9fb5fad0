"""Ranked search of texts by their words, with Block-Max MaxScore.

A document's score for a query is the sum, over the query's terms that it holds, of the term's weight (rare terms weigh
more) times a value that grows with the term's occurrences and falls with the document's length. All of it is integer
arithmetic, so scores do not depend on the order of addition.

Documents are counted once: only the occurrences of query terms are kept of each text. Then shards of some ten thousand
documents are searched independently. A shard holds a compressed list of documents for each term, in blocks of 128,
with the highest score of each block and of the whole list. For a query, terms are sorted by the highest score they can
give. As long as the smallest of them together cannot reach the tenth best score found so far, their lists need not be
read for new documents; only the other, essential lists do. What these find is checked against the block maxima of the
remaining lists before any of their blocks is unpacked. A task carries its best scores from one shard to the next, and
the best of all tasks are merged.

Queries are looked at in groups of a fixed number, so that what is sent to each task stays small. NULL texts have no
terms, in documents and queries, and documents without an id are left out. Queries without a match have no rows; those
that repeat an id are searched as one.
"""

from __future__ import annotations

import math
import zlib
from collections import Counter
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fleetmart.llm.words import text_bytes
from fleetmart.session import run_folder

BLOCK = 128
SHARD_DOCS = 20_000
QUERIES_AT_ONCE = 2_000
_SCALE = 1_000_000_000
# ASCII characters other than letters and digits part terms; upper-case ASCII letters are lowered.
_TERMS = bytes(b if b >= 0x80 or chr(b).isalnum() else 0x20 for b in range(256)).lower()
_COUNTED = pa.schema([("doc_id", pa.int64()), ("n", pa.int64()), ("terms", pa.list_(pa.int32())),
                      ("times", pa.list_(pa.int64()))])
_FOUND = pa.schema([("query", pa.int32()), ("doc_id", pa.int64()), ("score", pa.int64())])


class Statistics(NamedTuple):
    """What a score needs to know of all documents: those with a term, their terms, and each term's weight."""

    documents: int
    terms: int
    weights: np.ndarray


def terms_of(text: bytes) -> list[bytes]:
    return text.translate(_TERMS).split()


def _count(numbers: dict[bytes, int]):
    """Length of each document, and how often it holds each query term."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes, terms, times = [], [], []
            for text in text_bytes(batch.column(1)):
                words = terms_of(text)
                found = Counter(map(numbers.get, words))
                found.pop(None, None)
                sizes.append(len(words))
                terms.append(list(found))
                times.append(list(found.values()))
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), *(pa.array(c, f.type) for c, f in zip((sizes, terms, times), list(_COUNTED)[1:]))],
                schema=_COUNTED)
    return run


class TermList:
    """One term's documents within a shard, in order, packed in blocks; scores are packed beside them."""

    __slots__ = ("firsts", "highest", "packed", "best")

    def __init__(self, places: np.ndarray, scores: np.ndarray):
        borders = np.arange(0, len(places), BLOCK)
        self.firsts = places[borders]
        self.highest = np.maximum.reduceat(scores, borders)
        self.packed = [zlib.compress(np.concatenate((np.diff(places[i:i + BLOCK], prepend=places[i]),
                                                     scores[i:i + BLOCK])).astype("<i8").tobytes(), 1) for i in borders]
        self.best = int(scores.max())

    def block(self, number: int) -> tuple[np.ndarray, np.ndarray]:
        """Places and scores of a block."""
        values = np.frombuffer(zlib.decompress(self.packed[number]), dtype="<i8").reshape(2, -1)
        return values[0].cumsum() + self.firsts[number], values[1]

    def whole(self) -> tuple[np.ndarray, np.ndarray]:
        places, scores = zip(*map(self.block, range(len(self.packed))))
        return np.concatenate(places), np.concatenate(scores)


class Shard:
    """A searchable part of the documents."""

    def __init__(self, rows: pa.Table, known: Statistics):
        rows = rows.sort_by("doc_id")
        self.doc_ids = rows["doc_id"].to_numpy()
        held = rows["terms"].combine_chunks()
        owners = np.repeat(np.arange(len(rows)), np.diff(held.offsets.to_numpy()))
        terms = held.flatten().to_numpy()
        times = rows["times"].combine_chunks().flatten().to_numpy()
        sizes = np.array([10 + 90 * n * known.documents // known.terms for n in rows["n"].to_pylist()], dtype=np.int64)
        scores = known.weights[terms] * (_SCALE * times // (1000 * times + 8 * sizes[owners]))
        order = np.argsort(terms, kind="stable")
        terms, owners, scores = terms[order], owners[order], scores[order]
        borders = np.flatnonzero(np.diff(terms, prepend=-1)).tolist()
        self.lists = {int(terms[low]): TermList(owners[low:high], scores[low:high])
                      for low, high in zip(borders, [*borders[1:], len(terms)])}

    def search(self, query: list[int], best: list[tuple[int, int]], count: int) -> list[tuple[int, int]]:
        """The ``count`` best of ``best`` and this shard, as (-score, doc_id)."""
        lists = sorted((self.lists[term] for term in query if term in self.lists), key=lambda found: found.best)
        reach = np.cumsum([found.best for found in lists]).tolist()
        seen = np.zeros(len(self.doc_ids), dtype=bool)
        for essential in range(len(lists) - 1, -1, -1):
            # The lists up to this one cannot lift a document among the best.
            least = -best[count - 1][0] if len(best) >= count else 1
            if reach[essential] < least:
                break
            places, scores = lists[essential].whole()
            new = ~seen[places]
            seen[places] = True
            places, scores = places[new], scores[new]
            for other in range(essential - 1, -1, -1):
                enough = scores + reach[other] >= least
                places, scores = places[enough], scores[enough]
                if not len(places):
                    break
                found = lists[other]
                blocks = np.searchsorted(found.firsts, places, side="right") - 1
                limit = np.where(blocks < 0, 0, found.highest[blocks]) + (reach[other - 1] if other else 0)
                enough = scores + limit >= least
                places, scores, blocks = places[enough], scores[enough], blocks[enough]
                for number in np.unique(blocks[blocks >= 0]).tolist():
                    inside = slice(*np.searchsorted(blocks, [number, number + 1]))
                    held, values = found.block(number)
                    at = np.minimum(np.searchsorted(held, places[inside]), len(held) - 1)
                    scores[inside] += np.where(held[at] == places[inside], values[at], 0)
            enough = scores >= least
            places, scores = places[enough], scores[enough]
            if len(places) > count:
                top = np.lexsort((places, -scores))[:count]
                places, scores = places[top], scores[top]
            best = sorted(best + list(zip((-scores).tolist(), self.doc_ids[places].tolist())))[:count]
        return best


def _search(queries: list[list[int]], known: Statistics, count: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        best: list[list[tuple[int, int]]] = [[] for _ in queries]

        def search(rows: list[pa.RecordBatch]) -> None:
            shard = Shard(pa.Table.from_batches(rows), known)
            for number, query in enumerate(queries):
                best[number] = shard.search(query, best[number], count)

        waiting: list[pa.RecordBatch] = []
        for batch in batches:
            waiting.append(batch)
            if sum(part.num_rows for part in waiting) >= SHARD_DOCS:
                search(waiting)
                waiting = []
        if waiting:
            search(waiting)
        rows = [(number, doc_id, -score) for number, found in enumerate(best) for score, doc_id in found]
        columns = list(zip(*rows)) or [()] * 3
        yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(columns, _FOUND)], schema=_FOUND)
    return run


def _search_group(docs: DataFrame, queries: list[tuple[int, list[bytes]]], count: int) -> DataFrame:
    """The ``count`` best documents of each query: item_id, rank, doc_id, score."""
    spark = docs.sparkSession
    words = sorted({term for _, terms in queries for term in terms})
    numbers = {term: i for i, term in enumerate(words)}
    path = run_folder(spark, "terms")
    kinds = "doc_id long, n long, terms array<int>, times array<long>"
    docs.mapInArrow(_count(numbers), kinds).write.parquet(path)
    counted = spark.read.schema(kinds).parquet(path).where("n > 0")
    documents, terms = counted.agg(F.count("*"), F.sum("n")).first()
    held = np.zeros(len(words), dtype=np.int64)
    for term, number in counted.select(F.explode("terms").alias("term")).groupBy("term").count().collect():
        held[term] = number
    weights = np.array([math.floor(1000 * math.log((2 * documents + 2) / (2 * n + 1))) for n in held.tolist()],
                       dtype=np.int64)
    known = Statistics(documents, terms or 1, weights)
    found = counted.where(F.size("terms") > 0).mapInArrow(
        _search([sorted(map(numbers.get, terms)) for _, terms in queries], known, count),
        "query int, doc_id long, score long")
    first = Window.partitionBy("query").orderBy(F.col("score").desc(), "doc_id")
    names = spark.createDataFrame([(i, item) for i, (item, _) in enumerate(queries)], "query int, item_id long")
    return (found.withColumn("rank", F.row_number().over(first)).where(F.col("rank") <= count)
            .join(F.broadcast(names), "query").select("item_id", "rank", "doc_id", "score"))


def search_texts(docs: DataFrame, queries: DataFrame, count: int = 10) -> DataFrame:
    """The ``count`` documents of ``docs`` (doc_id, text) that score highest for each of ``queries`` (item_id, text).

    Returns item_id, rank (from 1), doc_id and score. Equal scores are ranked by doc_id; scores of 0 are left out.
    """
    texts = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).where("doc_id IS NOT NULL")
    asked: dict[int, set[bytes]] = {}
    results = []

    def search() -> None:
        results.append(_search_group(texts, [(item, sorted(terms)) for item, terms in asked.items()], count))
        asked.clear()

    items = queries.select(F.col("item_id").cast("long"), F.col("text").cast("string")).orderBy("item_id")
    for item, text in items.toLocalIterator():
        if item not in asked and len(asked) == QUERIES_AT_ONCE:
            search()
        asked.setdefault(item, set()).update(terms_of((text or "").encode()))
    if asked or not results:
        search()
    found = results[0]
    for more in results[1:]:
        found = found.unionByName(more)
    return found
