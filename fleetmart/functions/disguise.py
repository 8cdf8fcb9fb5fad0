"""Replacing personal values by fictitious ones of the same form.

The letters and digits of a value are permuted among all values of the same form, under a secret. The permutation is
made of a mixing step M, a step S that moves the first character on by one, and M undone: no value is left as it was,
because S leaves none, and no two values meet, because every step can be undone. M is a Feistel network: in each of its
rounds the characters of one half are moved by amounts drawn from a digest of the secret and the other half, so each
character depends on all others.

The characters of a whole batch of values are moved at once. That is fast enough to work a replacement out again
wherever the value occurs, so that no table has to be moved to look it up.
"""

from __future__ import annotations

from hashlib import sha256

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import StringType
from xxhash import xxh64_intdigest

from fleetmart.functions.text import col

ROUNDS = 3
SEED = 42
DIGITS, ALL = "0-9", "0-9A-Za-z"

# For each byte how many characters there are of its kind (0: stays as it is), and the first of them.
_KINDS, _FIRST = np.zeros(256, dtype=np.int64), np.zeros(256, dtype=np.int64)
for _first, _kinds in ((b"0", 10), (b"A", 26), (b"a", 26)):
    _KINDS[_first[0]:_first[0] + _kinds] = _kinds
    _FIRST[_first[0]:_first[0] + _kinds] = _first[0]


def _drawn(numbers: np.ndarray, seeds: np.ndarray) -> np.ndarray:
    """A hash (XXH64) of each 32-bit number under its seed."""
    one, two, three, five = (np.uint64(prime) for prime in (
        0x9E3779B185EBCA87, 0xC2B2AE3D27D4EB4F, 0x165667B19E3779F9, 0x27D4EB2F165667C5))
    found = (seeds + five + np.uint64(4)) ^ (numbers.astype(np.uint64) * one)
    found = ((found << np.uint64(23)) | (found >> np.uint64(41))) * two + three
    found = (found ^ (found >> np.uint64(33))) * two
    found = (found ^ (found >> np.uint64(29))) * three
    return found ^ (found >> np.uint64(32))


def _permute(state: np.ndarray, kinds: np.ndarray, borders: np.ndarray, secrets: list[str]) -> None:
    """Change the characters in ``state``, those of one value after the other, with ``borders`` around each value."""
    starts, ends = borders[:-1], borders[1:]
    middles = starts + (ends - starts) // 2
    for number in (*range(1, ROUNDS + 1), 0, *range(-ROUNDS, 0)):  # a negative number undoes the round
        if number == 0:
            first = starts[starts < ends]
            state[first] = (state[first] + 1) % kinds[first]
            continue
        left, right = (starts, middles), (middles, ends)
        (low, high), fixed = (left, right) if number % 2 == 0 else (right, left)
        values = state.tolist()
        seeds = np.fromiter((xxh64_intdigest(sha256(f"{secret}/{abs(number)}/{values[a:b]}".encode()).hexdigest(), SEED)
                             for secret, a, b in zip(secrets, *(side.tolist() for side in fixed))),
                            dtype=np.uint64, count=len(secrets))
        sizes = high - low
        place = np.arange(sizes.sum()) - np.repeat(np.cumsum(sizes) - sizes, sizes)
        at = np.repeat(low, sizes) + place
        amount = (_drawn(place, np.repeat(seeds, sizes)) >> np.uint64(2)).astype(np.int64) % kinds[at]
        state[at] = (state[at] + (amount if number > 0 else -amount)) % kinds[at]


@F.arrow_udf(StringType())
def _disguise(value: pa.Array, secret: pa.Array, counted: pa.Array) -> pa.Array:
    texts = value.cast(pa.binary()).to_pylist()
    sizes = np.array([len(text or b"") for text in texts], dtype=np.int64)
    borders = np.concatenate(([0], np.cumsum(sizes)))
    data = np.frombuffer(b"".join(text or b"" for text in texts), dtype=np.uint8).copy()
    kinds = _KINDS[data]
    letters = np.array([which == ALL for which in counted.to_pylist()], dtype=bool)
    kinds[(kinds == 26) & ~np.repeat(letters, sizes)] = 0
    at = np.flatnonzero(kinds)
    first = _FIRST[data[at]]
    state = data[at] - first
    _permute(state, kinds[at], np.searchsorted(at, borders), secret.to_pylist())
    data[at] = state + first
    whole, ends = data.tobytes(), borders.tolist()
    return pa.array([None if text is None else whole[a:b] for text, a, b in zip(texts, ends, ends[1:])],
                    pa.binary()).cast(pa.string())


def disguise(value: str | Column, secret: str | Column, counted: str | Column = ALL) -> Column:
    """``value`` with each character in ``counted`` replaced by one of its kind; all others stay in their place.

    ``secret`` and ``counted`` are texts, or columns of them. ``counted`` is '0-9A-Za-z' or '0-9'. Values equal in the
    counted characters, whatever their case, stay equal, and different ones stay different. A value without such
    characters stays as it is.
    """
    return _disguise(col(value), F.lit(secret), F.lit(counted))
