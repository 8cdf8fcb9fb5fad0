"""Whole texts as arrays of word hashes, for operators that compare or count words in bulk.

A word is a run of bytes outside ``[\\x20\\x09-\\x0D]``. Each word gets a 64-bit hash of its exact bytes, computed
for a megabyte of text at a time with array operations, so neither the text nor its words pass through per-word
Python code. Very long texts are cut at white space while hashing; the result is the same as for the whole text.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

WHITE = b" \t\n\v\f\r"
_SLICE = 1 << 20
_IS_SPACE = np.zeros(256, dtype=bool)
_IS_SPACE[list(WHITE)] = True
_BYTE = np.random.default_rng(20240229).integers(0, 2**64, 256, dtype=np.uint64)
_BASE = 0x9E3779B97F4A7C15
_FACTORS = np.random.default_rng(20240301).integers(0, 2**63, 64, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_tables: dict[int, np.ndarray] = {}


def text_bytes(column: pa.Array | pa.ChunkedArray) -> list[bytes]:
    """The UTF-8 bytes of a string column; NULL counts as empty."""
    return [value or b"" for value in column.cast(pa.binary()).to_pylist()]


def mix(values: np.ndarray) -> np.ndarray:
    """Spread the entropy of 64-bit values over all their bits."""
    values = (values ^ (values >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))


def powers(base: int, size: int) -> np.ndarray:
    """``base`` to the powers 0 to ``size`` - 1, modulo 2 to the power 64."""
    table = _tables.get(base)
    if table is None or len(table) < size:
        table = np.full(max(size, _SLICE + (1 << 18)), base, dtype=np.uint64)
        table[0] = 1
        np.cumprod(table, out=table)
        if len(table) <= 4 * _SLICE:
            _tables[base] = table
    return table[:size]


def _pieces(text: bytes) -> Iterator[bytes]:
    """The text in pieces of about a slice, cut only at white space."""
    start = 0
    while len(text) - start > _SLICE:
        stop = start + _SLICE
        while stop < len(text) and text[stop] not in WHITE:
            stop += 1
        yield text[start:stop]
        start = stop
    yield text[start:]


def _slices(texts: list[bytes]) -> Iterator[tuple[list[int], list[bytes]]]:
    owners: list[int] = []
    pieces: list[bytes] = []
    size = 0
    for owner, text in enumerate(texts):
        for piece in _pieces(text):
            owners.append(owner)
            pieces.append(piece)
            size += len(piece) + 1
            if size >= _SLICE:
                yield owners, pieces
                owners, pieces, size = [], [], 0
    if pieces:
        yield owners, pieces


def word_hashes(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all words, text after text, and the number of words of each text."""
    counts = np.zeros(len(texts), dtype=np.int64)
    hashes = []
    for owners, pieces in _slices(texts):
        data = np.frombuffer(b" ".join(pieces) + b" ", dtype=np.uint8)
        space = np.concatenate(([True], _IS_SPACE[data]))
        edges = np.flatnonzero(space[1:] != space[:-1])
        starts, ends = edges[::2], edges[1::2]
        sums = np.zeros(len(data) + 1, dtype=np.uint64)
        np.cumsum(_BYTE[data] * powers(_BASE, len(data)), out=sums[1:])
        inverse = powers(pow(_BASE, -1, 2**64), len(data))
        lengths = (ends - starts).astype(np.uint64)
        hashes.append(mix((sums[ends] - sums[starts]) * inverse[starts] + lengths))
        borders = np.cumsum([0] + [len(piece) + 1 for piece in pieces])
        np.add.at(counts, owners, np.diff(np.searchsorted(starts, borders)))
    return np.concatenate(hashes) if hashes else np.zeros(0, dtype=np.uint64), counts


def window_hashes(hashes: np.ndarray, size: int) -> np.ndarray:
    """Hash of every run of ``size`` consecutive words; one entry per start, shorter than ``hashes`` by size - 1."""
    count = max(0, len(hashes) - size + 1)
    total = np.zeros(count, dtype=np.uint64)
    for i in range(size):
        total += hashes[i:i + count] * _FACTORS[i]
    return mix(total)
