"""Packing tokenized documents into training sequences of a fixed length.

Documents are tokenized whole and cut into pieces of at most one sequence. The pieces are dealt at random over the
shuffle partitions and, within a partition, taken in groups of a few thousand in random order. Each group is packed
on its own with first-fit decreasing: pieces go, longest first, into the first open sequence with room for them,
which a tournament tree over the free room of the sequences finds in logarithmic time. A group's sparsely filled
last sequences then fill gaps elsewhere, and what is left over is cut into sequences whose lengths are powers of
two, which need no padding.

A group holds a bounded number of bounded pieces, so a hot source or a very long document changes nothing for the
memory of a task. The random order is a hash of the piece, so a task that is run again packs in the same way.

Empty and NULL texts are documents of one token, the end id. Repeated rows are packed as often as they occur.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetmart.llm.tokens import WordTokenizer
from fleetmart.llm.words import text_bytes

SEQUENCE_LENGTH = 4096
END_ID = 2
GROUP_PIECES = 8192
# Gaps shorter than this stay padded rather than being filled with a snippet of a document.
SHORTEST_FILL = 16

_PIECES = "doc_id long, start long, length long, doc_tokens long, ids binary"
_PACKED = _PIECES + ", sequence_id long, offset long"


class FreeRoom:
    """Tournament tree over the free room of sequences; finds the first one with enough room."""

    def __init__(self, bins: int, room: int):
        self._leaves = 1 << max(0, bins - 1).bit_length()
        self._tree = [room] * (2 * self._leaves)

    def place(self, size: int) -> int:
        """Take ``size`` from the first bin that has it and return the bin's number."""
        tree, node = self._tree, 1
        while node < self._leaves:
            node *= 2
            if tree[node] < size:
                node += 1
        tree[node] -= size
        found = node - self._leaves
        while node > 1:
            node //= 2
            best = max(tree[2 * node], tree[2 * node + 1])
            if tree[node] == best:
                break
            tree[node] = best
        return found


def pack_group(lengths: list[int], room: int = SEQUENCE_LENGTH) -> list[list[tuple[int, int, int]]]:
    """Sequences as lists of (piece number, start within the piece, length), for pieces of 1 to ``room`` tokens."""
    tree = FreeRoom(len(lengths), room)
    bins: list[list[tuple[int, int, int]]] = []
    for piece in sorted(range(len(lengths)), key=lambda i: -lengths[i]):
        found = tree.place(lengths[piece])
        if found == len(bins):
            bins.append([])
        bins[found].append((piece, 0, lengths[piece]))
    used = [sum(part[2] for part in parts) for parts in bins]
    order = sorted(range(len(bins)), key=lambda i: -used[i])
    full, spare = [], []
    low, high = 0, len(order) - 1
    while low <= high:  # the emptiest sequence gives its pieces to the gaps of the fullest ones
        parts, gap = bins[order[low]], room - used[order[low]]
        if gap >= SHORTEST_FILL:
            while gap and (spare or low < high):
                if not spare:
                    spare = bins[order[high]]
                    high -= 1
                piece, start, length = spare.pop()
                taken = min(gap, length)
                parts.append((piece, start, taken))
                gap -= taken
                if taken < length:
                    spare.append((piece, start + taken, length - taken))
        full.append((parts, gap))
        low += 1
    packed = [parts for parts, gap in full if gap < SHORTEST_FILL]
    rest = [part for parts, gap in full if gap >= SHORTEST_FILL for part in parts] + spare
    left = sum(part[2] for part in rest)
    while left:
        size = min(room, 1 << (left.bit_length() - 1))
        left -= size
        parts = []
        while size:
            piece, start, length = rest.pop()
            taken = min(size, length)
            parts.append((piece, start, taken))
            size -= taken
            if taken < length:
                rest.append((piece, start + taken, length - taken))
        packed.append(parts)
    return packed


def _planes(ids: np.ndarray) -> bytes:
    """All low halves of the ids, then all high halves: the high ones are mostly zero and compress away."""
    return ids.view("<u2").reshape(-1, 2).T.tobytes()


def _ids(planes: bytes) -> np.ndarray:
    return np.frombuffer(planes, dtype="<u2").reshape(2, -1).T.copy().view("<u4").ravel()


def _tokenize(path: str, end_id: int, room: int):
    end = np.array([end_id], dtype="<u4").tobytes()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer = WordTokenizer.load(path)
        schema = pa.schema([("doc_id", pa.int64()), ("start", pa.int64()), ("length", pa.int64()),
                            ("doc_tokens", pa.int64()), ("ids", pa.binary())])
        for batch in batches:
            for low in range(0, batch.num_rows, 256):
                part = batch.slice(low, 256)
                rows = []
                for doc_id, text in zip(part.column(0).to_pylist(), text_bytes(part.column(1))):
                    ids = np.frombuffer(tokenizer.ids(text) + end, dtype="<u4")
                    for start in range(0, len(ids), room):
                        piece = ids[start:start + room]
                        rows.append((doc_id, start, len(piece), len(ids), _planes(piece)))
                yield pa.RecordBatch.from_arrays(
                    [pa.array(column, type=field.type) for column, field in zip(zip(*rows), schema)], schema=schema)
    return run


def _pack(room: int, group_pieces: int):
    schema = pa.schema([("doc_id", pa.int64()), ("start", pa.int64()), ("length", pa.int64()),
                        ("doc_tokens", pa.int64()), ("ids", pa.binary()),
                        ("sequence_id", pa.int64()), ("offset", pa.int64())])

    def emit(pieces: list[tuple], first: int) -> Iterator[pa.RecordBatch]:
        rows = []
        for number, parts in enumerate(pack_group([piece[2] for piece in pieces], room)):
            offset = 0
            for piece, cut, length in parts:
                doc_id, start, _, doc_tokens, planes = pieces[piece]
                ids = _ids(planes)[cut:cut + length].tobytes()
                rows.append((doc_id, start + cut, length, doc_tokens, ids, first + number, offset))
                offset += length
            if len(rows) >= 512:
                yield batch_of(rows)
                rows = []
        if rows:
            yield batch_of(rows)

    def batch_of(rows: list[tuple]) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays(
            [pa.array(column, type=field.type) for column, field in zip(zip(*rows), schema)], schema=schema)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from pyspark import TaskContext

        next_id = TaskContext.get().partitionId() << 40
        pieces: list[tuple] = []
        for batch in batches:
            pieces.extend(zip(*(column.to_pylist() for column in batch.columns)))
            while len(pieces) >= group_pieces:
                yield from emit(pieces[:group_pieces], next_id)
                next_id += 2 * group_pieces
                pieces = pieces[group_pieces:]
        if pieces:
            yield from emit(pieces, next_id)
    return run


def pack_documents(docs: DataFrame, tokenizer: str, *, sequence_length: int = SEQUENCE_LENGTH, end_id: int = END_ID,
                   group_pieces: int = GROUP_PIECES) -> DataFrame:
    """Pack every document of ``docs`` (doc_id, text) into sequences of at most ``sequence_length`` tokens.

    ``tokenizer`` is the path of the tokenizer's file. Returns one row per piece: doc_id, start (ids of the document
    before the piece), length, doc_tokens (ids of the document with the end id), ids (little-endian unsigned 32-bit
    ids), sequence_id and offset (the piece's place in its sequence, gapless from 0).
    """
    pieces = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(
        _tokenize(tokenizer, end_id, sequence_length), _PIECES)
    dealt = (pieces.withColumn("_deal", F.xxhash64("doc_id", "start", "ids")).repartition("_deal")
             .sortWithinPartitions("_deal", "doc_id", "start").drop("_deal"))
    return dealt.mapInArrow(_pack(sequence_length, group_pieces), _PACKED)
