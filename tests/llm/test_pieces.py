from __future__ import annotations

import os
from collections import Counter
from itertools import product

import numpy as np
import pytest
from sentencepiece import SentencePieceProcessor

from fleetmart.llm import pieces
from fleetmart.llm.pieces import PieceLattice, decode_pieces, encode_pieces

TEXTS = ["", " ", "Hello  world", "▁ lower ▁▁", "tab\tnew\nline ", "日本 \U0001F600́é", "\x00a",
         "x" * 5000, "a" + " " * 300 + "b", "ordinary words, repeated: ordinary words"]


@pytest.fixture(scope="module")
def model():
    folder = os.environ.get("TOKENIZER_DIR")
    if not folder:
        pytest.skip("TOKENIZER_DIR is not set")
    return os.path.join(folder, "piece_bpe_32k.model")


def test_samples_decode_to_the_exact_text(documents, model):
    rows = [(i, t, "x") for i, t in enumerate(TEXTS)] + [(None, None, "x"), (3, TEXTS[3], "y")]
    docs = documents(rows, ", ids string")
    encoded = encode_pieces(docs, model)
    got = decode_pieces(encoded, model).collect()
    assert sorted((str(r.doc_id), r.decoded) for r in got if r.doc_id is not None) == \
        sorted((str(i), t) for i, t, _ in rows if i is not None)
    assert all(r.lossless and (r.ids is None) == (r.decoded is None) for r in got)
    again = encode_pieces(docs.repartition(5), model).collect()
    assert sorted(map(str, again)) == sorted(map(str, encoded.collect()))
    assert sorted(map(str, encode_pieces(docs, model, seed=1).collect())) != sorted(map(str, again))
    library = SentencePieceProcessor(model_file=model)
    assert all(library.decode(r.ids) == r.decoded for r in got if r.decoded and "▁" not in r.decoded)
    assert encode_pieces(docs.limit(0), model).collect() == []


def test_segmentations_are_drawn_by_their_weight(model):
    lattice = PieceLattice(model, 0.3)
    word, n = "▁then", 40_000
    weights = {}
    for cuts in product((0, 1), repeat=len(word) - 1):
        pieces, start = [], 0
        for end in [i + 1 for i, cut in enumerate(cuts) if cut] + [len(word)]:
            pieces.append(word[start:end])
            start = end
        if all(p in lattice._weights for p in pieces):
            weights[tuple(lattice._weights[p][0] for p in pieces)] = np.prod([lattice._weights[p][1] for p in pieces])
    ids, counts = lattice.sample(["then"] * n, np.arange(n, dtype=np.uint64))
    drawn = Counter(map(lambda part: tuple(part.tolist()), np.split(ids, np.cumsum(counts)[:-1])))
    assert set(drawn) <= set(weights) and len(weights) > 4
    for pieces, weight in weights.items():
        assert drawn[pieces] / n == pytest.approx(weight / sum(weights.values()), abs=0.015)


def test_texts_of_any_length(model):
    lattice = PieceLattice.load(model)
    lines = np.random.default_rng(4).integers(0x4E00, 0x9000, 1_000_000, dtype="<u4").tobytes().decode("utf-32-le")
    texts = [" ".join(map(str, range(10_000_000, 11_150_000))), lines]
    assert len(texts[0]) > 10_000_000
    keys = np.array([5, 6], dtype=np.uint64)
    ids, counts = lattice.sample(texts, keys)
    assert lattice.decode_all(ids, counts) == [text.encode() for text in texts]
    again, _ = lattice.sample(texts[1:], keys[1:])
    assert (ids[counts[0]:] == again).all()


def test_slices_do_not_change_what_is_drawn(model, monkeypatch):
    lattice = PieceLattice.load(model)
    text, keys = "some words, " * 40 + "without" * 30 + " end\n" * 9, np.array([3], dtype=np.uint64)
    whole = lattice.sample([text], keys)[0].tolist()
    monkeypatch.setattr(pieces, "BATCH_CHARS", 50)
    assert lattice.sample([text], keys)[0].tolist() == whole
    monkeypatch.setattr(pieces, "LONG_WORD", 5)
    assert lattice.sample([text], keys)[0].tolist() == whole
