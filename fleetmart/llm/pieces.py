"""Sampled segmentations of texts into SentencePiece pieces, and their lossless decoding.

All ways to write a text with the pieces of a vocabulary form a lattice. Forward filtering adds up, for every place in
the text, the weights of all paths that lead there; backward sampling then walks from the end to the start and picks
each piece in proportion to the paths through it. That draws a segmentation with exactly its share of the total
weight. The draws depend only on the row's key, the seed and the place in the text, so they can be repeated anywhere.

Pieces never reach across the border before a space or around a line feed, so the lattice falls apart into one small
lattice per word. Each distinct word of a batch is filtered once, and filtering and sampling run over all words of a batch together. A text
longer than a batch is worked off in slices of whole words, and a very long word, such as a line of a language without
spaces, character by character; neither changes what is drawn from a word.

Characters outside the vocabulary, and the character that pieces use for a space, are written as bytes, so decoding
gives back the exact text. NULL stays NULL; an empty text has the same pieces as the library gives it.
"""

from __future__ import annotations

import re
from bisect import bisect_right
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType
from sentencepiece import SentencePieceProcessor

from fleetmart.llm.words import mix, powers

SPACE = "▁"
SHARPNESS = 1.0
BATCH_CHARS = 1 << 20
LONG_WORD = 2_000  # characters from which a word is worked off on its own
_ONE = 1 << 40
_FACTOR = 0xD6E8FEB86659FD95
_WORD = re.compile(r"\n| *[^ \n]+| +(?=\n|\Z)")
_known: dict[tuple[str, float], PieceLattice] = {}


def _draws(seeds: np.ndarray, left: np.ndarray) -> np.ndarray:
    """Random numbers below ``_ONE`` for words of which ``left`` characters are still to be written."""
    return (mix(seeds + left.astype(np.uint64)) >> np.uint64(24)).astype(np.int64)


class PieceLattice:
    """The vocabulary of a model file, ready to find all pieces that end at a place."""

    def __init__(self, path: str, sharpness: float):
        model = SentencePieceProcessor(model_file=path)
        size = model.get_piece_size()
        normal = [i for i in range(size) if not (model.is_control(i) or model.is_unknown(i) or model.is_byte(i))]
        scores = np.array([model.get_score(i) for i in normal])
        if (scores == np.round(scores)).all():  # merges by rank; their frequencies fall about as one over the rank
            scores = -np.log(10 - scores)
        self._weights = {model.id_to_piece(i): (i, w) for i, w in zip(normal, np.exp(sharpness * scores).tolist())}
        if any(SPACE in piece.lstrip(SPACE) or "\n" in piece for piece in self._weights):
            raise ValueError("pieces reach across words")
        self._longest = max(map(len, self._weights))
        endings = list({piece[i:] for piece in self._weights for i in range(len(piece))})
        hashes = np.array([self._hash(ending) for ending in endings], dtype=np.uint64)
        order = np.argsort(hashes)
        found = [self._weights.get(endings[i], (-1, 0.0)) for i in order]
        self._endings = hashes[order]
        self._ending_piece = np.array([f[0] for f in found], dtype=np.int32)
        self._ending_weight = np.array([f[1] for f in found])
        self._byte = [model.piece_to_id(f"<0x{byte:02X}>") for byte in range(256)]
        self._bytes = [b""] * size
        for i in normal:
            self._bytes[i] = model.id_to_piece(i).replace(SPACE, " ").encode()
        for byte, i in enumerate(self._byte):
            self._bytes[i] = bytes([byte])

        self._lengths = np.array([len(piece) for piece in self._bytes])
        self._starts = np.cumsum(self._lengths) - self._lengths
        self._joined = np.frombuffer(b"".join(self._bytes), dtype=np.uint8)

    @classmethod
    def load(cls, path: str, sharpness: float = SHARPNESS) -> PieceLattice:
        """The lattice of this model; one per worker process."""
        if (path, sharpness) not in _known:
            _known[path, sharpness] = cls(path, sharpness)
        return _known[path, sharpness]

    @staticmethod
    def _hash(text: str) -> int:
        codes = mix(np.frombuffer(text[::-1].encode("utf-32-le"), dtype="<u4").astype(np.uint64) + np.uint64(1))
        return int((codes * powers(_FACTOR, len(codes))).sum())

    def _edges(self, codes: np.ndarray, depth: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        """Every piece that ends at every place: place, length, id, weight; by place, then length.

        A character without a piece gets its byte, or its code, less than zero, to be written as bytes later.
        """
        mixed = mix(codes.astype(np.uint64) + np.uint64(1))
        factors = powers(_FACTOR, self._longest)
        places, hashes = np.arange(len(codes)), np.zeros(len(codes), dtype=np.uint64)
        found = []
        for length in range(1, self._longest + 1):
            enough = depth[places] >= length - 1
            places, hashes = places[enough], hashes[enough]
            hashes = hashes + mixed[places - length + 1] * factors[length - 1]
            at = np.minimum(np.searchsorted(self._endings, hashes), len(self._endings) - 1)
            known = self._endings[at] == hashes
            ids = np.where(known, self._ending_piece[at], -1)
            if length == 1:
                code = codes[ids < 0].astype(np.int64)
                code = np.where(code == ord(" "), ord(SPACE), code)
                single = np.where(code < 0x80, np.array(self._byte)[np.minimum(code, 0x7F)], -code)
                found.append((places[ids < 0], np.ones(len(single), np.int64), single, np.full(len(single), 1e-9)))
            piece = ids >= 0
            found.append((places[piece], np.full(piece.sum(), length), ids[piece], self._ending_weight[at[piece]]))
            places, hashes = places[known], hashes[known]
            if not len(places):
                break
        place, length, ids, weight = (np.concatenate(part) for part in zip(*found))
        order = np.argsort(place * 64 + length if self._longest < 64 else place, kind="stable")
        return place[order], length[order], ids[order], weight[order]

    def _shares(self, place: np.ndarray, length: np.ndarray, weight: np.ndarray, sizes: np.ndarray,
                depth: np.ndarray) -> np.ndarray:
        """The share of each edge in the weight of all paths to its end, for all words at once."""
        node = np.arange(len(depth)) + np.repeat(np.arange(len(sizes)), sizes) + 1  # one more node before each word
        sums = np.zeros(len(depth) + len(sizes))
        sums[np.cumsum(sizes + 1) - sizes - 1] = 1.0
        share = np.empty(len(place))
        by_depth = np.argsort(depth[place], kind="stable")
        borders = np.searchsorted(depth[place][by_depth], np.arange(sizes.max() + 1))
        for low, high in zip(borders, borders[1:]):
            edges = by_depth[low:high]
            paths = weight[edges] * sums[node[place[edges]] - length[edges]]
            first = np.flatnonzero(np.concatenate(([True], place[edges][1:] != place[edges][:-1])))
            total = np.add.reduceat(paths, first)
            ends = place[edges][first]
            sums[node[ends]] = total
            share[edges] = paths / np.repeat(total, np.diff(np.append(first, len(edges))))
            for end in ends[total < 1e-200].tolist():
                sums[max(node[end] - depth[end] - 1, node[end] - self._longest):node[end] + 1] *= 1e200
        return share

    def _long_shares(self, place: np.ndarray, length: np.ndarray, weight: np.ndarray, sizes: np.ndarray,
                     depth: np.ndarray) -> np.ndarray:
        """``_shares`` of a single long word, from its start to its end."""
        sums, shares = [1.0], []
        borders = np.searchsorted(place, np.arange(sizes[0] + 1)).tolist()
        lengths, weights = length.tolist(), weight.tolist()
        for low, high in zip(borders, borders[1:]):
            paths = [weights[edge] * sums[-lengths[edge]] for edge in range(low, high)]
            total = sum(paths)
            shares.extend([path / total for path in paths])
            sums.append(total)
            if total < 1e-200:
                sums[-self._longest - 1:] = [value * 1e200 for value in sums[-self._longest - 1:]]
        return np.array(shares)

    def _filter(self, words: list[str]) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        """For each edge of all words' lattices, by end: end, cumulative probability up to ``_ONE``, id and length."""
        sizes = np.array([len(word) for word in words], dtype=np.int64)
        codes = np.frombuffer("".join(words).encode("utf-32-le"), dtype="<u4")
        spaces, marks = codes == ord(" "), codes == ord(SPACE)
        codes = np.where(spaces, np.uint32(ord(SPACE)), np.where(marks, np.uint32(ord(" ")), codes))
        depth = np.arange(len(codes)) - np.repeat(np.cumsum(sizes) - sizes, sizes)
        place, length, ids, weight = self._edges(codes, depth)
        share = (self._long_shares if sizes.max() > LONG_WORD else self._shares)(place, length, weight, sizes, depth)
        first = np.flatnonzero(np.concatenate(([True], place[1:] != place[:-1])))
        rank = np.arange(len(place)) - np.repeat(first, np.diff(np.append(first, len(place))))
        for i in range(1, rank.max() + 1):
            later = np.flatnonzero(rank == i)
            share[later] += share[later - 1]
        marks = (share * _ONE).astype(np.int64)
        marks[np.append(first[1:], len(place)) - 1] = _ONE
        return place, np.minimum(marks, _ONE), ids, length

    def _sample_words(self, words: list[str], seeds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Pieces of all words in order, and the number of the word that each belongs to."""
        numbers: dict[str, int] = {}
        word = np.array([numbers.setdefault(word, len(numbers)) for word in words], dtype=np.int64)
        sizes = np.array([len(word) for word in numbers], dtype=np.int64)
        bases = np.cumsum(sizes) - sizes
        place, marks, pieces, lengths = self._filter(list(numbers))
        ends = place * _ONE + marks
        left = sizes[word]
        active = np.arange(len(word))
        steps = []
        while len(active):
            draw = _draws(seeds[active], left[active])
            edge = np.searchsorted(ends, (bases[word[active]] + left[active] - 1) * _ONE + draw, side="right")
            steps.append((active, pieces[edge]))
            left[active] -= lengths[edge]
            active = active[left[active] > 0]
        owner = np.concatenate([step[0] for step in steps][::-1])
        order = np.argsort(owner, kind="stable")
        return owner[order], np.concatenate([step[1] for step in steps][::-1])[order]

    def _sample_long(self, word: str, seed: np.uint64) -> tuple[np.ndarray, np.ndarray]:
        """``_sample_words`` for one long word."""
        place, marks, pieces, lengths = self._filter([word])
        borders = np.searchsorted(place, np.arange(len(word) + 1)).tolist()
        draws = _draws(seed, np.arange(len(word) + 1)).tolist()
        marks, lengths = marks.tolist(), lengths.tolist()
        left, edges = len(word), []
        while left:
            edges.append(bisect_right(marks, draws[left], borders[left - 1], borders[left]))
            left -= lengths[edges[-1]]
        return np.zeros(len(edges), dtype=np.int64), pieces[edges[::-1]]

    def sample(self, texts: list[str], keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all texts one after another, and the number of ids of each text. ``keys``: a 64-bit seed per text."""
        if not texts:
            return np.zeros(0, dtype=np.int32), np.zeros(0, dtype=np.int64)
        found = [_WORD.findall(" " + text) for text in texts]
        counts = np.array([len(words) for words in found])
        words = [word for part in found for word in part]
        place = np.arange(len(words)) - np.repeat(np.cumsum(counts) - counts, counts)
        seeds = mix(np.repeat(keys, counts) + place.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15))
        sizes = np.array([len(word) for word in words], dtype=np.int64)
        # Slices of whole words; each long word is one of its own.
        long = sizes > LONG_WORD
        slices = np.cumsum(sizes) // BATCH_CHARS + np.cumsum(long) + np.cumsum(np.append(False, long[:-1]))
        borders = [0, *(np.flatnonzero(np.diff(slices)) + 1).tolist(), len(words)]
        parts = [(self._sample_long(words[low], seeds[low]) if long[low] else
                  self._sample_words(words[low:high], seeds[low:high])) for low, high in zip(borders, borders[1:])]
        owner = np.concatenate([owners + low for low, (owners, _) in zip(borders, parts)])
        ids = np.concatenate([part[1] for part in parts])
        if (ids < 0).any():
            written = {code: [self._byte[b] for b in chr(-code).encode()] for code in np.unique(ids[ids < 0]).tolist()}
            parts = np.ones(len(ids), dtype=np.int64)
            parts[ids < 0] = [len(written[code]) for code in ids[ids < 0].tolist()]
            several = np.repeat(ids < 0, parts)
            filled = [i for code in ids[ids < 0].tolist() for i in written[code]]
            owner, ids = np.repeat(owner, parts), np.repeat(ids, parts)
            ids[several] = filled
        text = np.repeat(np.arange(len(texts)), counts)
        return ids, np.bincount(text[owner], minlength=len(texts))

    def decode_all(self, ids: np.ndarray, counts: np.ndarray) -> list[bytes]:
        """The UTF-8 bytes of several texts, whose ids follow each other."""
        lengths = self._lengths[ids]
        ends = np.concatenate(([0], np.cumsum(lengths)))
        data = self._joined[np.arange(ends[-1]) + np.repeat(self._starts[ids] - ends[:-1], lengths)].tobytes()
        borders = ends[np.concatenate(([0], np.cumsum(counts)))].tolist()
        return [data[low + 1:high] for low, high in zip(borders, borders[1:])]

    def decode(self, ids: list[int]) -> str:
        """The text of a list of ids, whichever segmentation it is."""
        return b"".join([self._bytes[i] for i in ids])[1:].decode()


def _encode(path: str, sharpness: float):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        lattice = PieceLattice.load(path, sharpness)

        def encoded(rows: list[tuple]) -> pa.RecordBatch:
            present = np.array([row[2] is not None for row in rows])
            keys = np.array([row[1] for row in rows], dtype=np.int64).view(np.uint64)
            ids, found = lattice.sample([row[2] for row in rows if row[2] is not None], keys[present])
            texts = iter(lattice.decode_all(ids, found))
            lossless = [row[2] is None or next(texts) == row[2].encode() for row in rows]
            counts = np.zeros(len(rows), dtype=np.int64)
            counts[present] = found
            offsets = pa.array(np.concatenate(([0], np.cumsum(counts))), pa.int32(), mask=np.append(~present, False))
            return pa.RecordBatch.from_arrays(
                [pa.array([row[0] for row in rows], pa.int64()),
                 pa.ListArray.from_arrays(offsets, pa.array(ids, pa.int32())), pa.array(lossless)],
                names=["doc_id", "ids", "lossless"])

        for batch in batches:
            rows, size = [], 0
            for row in (tuple(row.values()) for low in range(0, batch.num_rows, 64)
                        for row in batch.slice(low, 64).to_pylist()):
                rows.append(row)
                size += len(row[2] or "")
                if size > BATCH_CHARS:
                    yield encoded(rows)
                    rows, size = [], 0
            if rows:
                yield encoded(rows)
    return run


def encode_pieces(docs: DataFrame, model: str, seed: int = 0, sharpness: float = SHARPNESS) -> DataFrame:
    """One row per row of ``docs`` (doc_id, text): doc_id, ids and lossless.

    ids is a segmentation drawn with the row's key; it is decoded at once, and lossless tells that the exact text came
    back. ``model`` is the path of the model file. A larger ``sharpness`` favours likely segmentations more.
    """
    return docs.select(F.col("doc_id").cast("long"), F.xxhash64(F.lit(seed), "doc_id").alias("key"),
                       F.col("text").cast("string")).mapInArrow(
        _encode(model, sharpness), "doc_id long, ids array<int>, lossless boolean")


def decode_pieces(rows: DataFrame, model: str, ids: str = "ids", text: str = "decoded") -> DataFrame:
    """``rows`` with a column ``text`` that holds the decoded ``ids``."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        lattice = PieceLattice.load(model)
        for batch in batches:
            texts = [None if i is None else lattice.decode(i) for i in batch.column(ids).to_pylist()]
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(texts, pa.string())],
                                             names=[*batch.schema.names, text])

    return rows.mapInArrow(run, StructType([*rows.schema, StructField(text, StringType())]))
