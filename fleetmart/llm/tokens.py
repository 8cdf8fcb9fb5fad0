"""Token ids of whole texts with a tokenizer that treats white space only as a border.

``word_bpe_49k.json`` drops white space before it looks at the text, so the ids of a text are the ids of its words
one after another. Each worker remembers the ids of words and of their runs of letters or marks, which is an order of
magnitude faster than encoding running text. The memory is emptied when it is full.
"""

from __future__ import annotations

import json
import struct
import unicodedata

import regex
from tokenizers import Tokenizer

REMEMBERED_WORDS = 500_000
REMEMBERED_RUNS = 800_000
# Byte-level vocabularies show each byte as a printable character: itself where it is one, else the next from 256 on.
_PLAIN = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
_SHOWN = {byte: 256 + i for i, byte in enumerate(sorted(set(range(256)) - set(_PLAIN)))}
_known: dict[str, WordTokenizer] = {}


class WordTokenizer:
    """Encodes texts word by word; ``ids`` returns little-endian unsigned 32-bit ids as bytes."""

    def __init__(self, path: str):
        self._tokenizer = Tokenizer.from_file(path)
        with open(path, encoding="utf-8") as file:
            self._split = regex.compile(json.load(file)["pre_tokenizer"]["pretokenizers"][0]["pattern"]["Regex"])
        self._words: dict[bytes, bytes] = {}
        self._runs: dict[str, bytes] = {}

    @classmethod
    def load(cls, path: str) -> WordTokenizer:
        """The tokenizer of this path; one per worker process."""
        if path not in _known:
            _known[path] = cls(path)
        return _known[path]

    def ids(self, text: bytes) -> bytes:
        words = text.split()
        known = self._words
        found = list(map(known.get, words))
        if None in found:
            if len(known) > REMEMBERED_WORDS:
                known.clear()
            if len(self._runs) > REMEMBERED_RUNS:
                self._runs.clear()
            for i, ids in enumerate(found):
                if ids is None:
                    word = words[i]
                    found[i] = known[word] = known.get(word) or self._word(word.decode())
        return b"".join(found)

    def _word(self, word: str) -> bytes:
        if "<|" in word or "Σ" in word or not word.isprintable():  # special tokens, final sigma, odd white space
            return self._whole(word)
        word = unicodedata.normalize("NFC", word).lower()
        if word.isalpha():
            return self._run(word)
        return b"".join([self._run(run) for run in self._split.findall(word)])

    def _run(self, run: str) -> bytes:
        ids = self._runs.get(run)
        if ids is None:
            shown = run if run.isascii() else run.encode().decode("latin-1").translate(_SHOWN)
            ids = self._runs[run] = _packed([token.id for token in self._tokenizer.model.tokenize(shown)])
        return ids

    def _whole(self, word: str) -> bytes:
        return _packed(self._tokenizer.encode(word, add_special_tokens=False).ids)


def _packed(ids: list[int]) -> bytes:
    return struct.pack(f"<{len(ids)}I", *ids)
