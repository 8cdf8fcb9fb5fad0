from __future__ import annotations

import random
import re
import time

import pyarrow as pa

from fleetmart.llm import chunks
from fleetmart.llm.repeats import _Chunk, remove_repeated_passages


def plain(rows):
    """Kept words of each row, by looking up every window in all smaller documents."""
    words = [(i, re.findall("[^ \t-\r]+", text or "")) for i, text in rows]
    last = float("inf")
    smallest = {}
    for i, w in words:
        for p in range(len(w) - 12):
            key = tuple(w[p:p + 13])
            smallest[key] = min(smallest.get(key, last), last if i is None else i)
    out = []
    for i, w in words:
        keep = [True] * len(w)
        for p in range(len(w) - 12):
            if smallest[tuple(w[p:p + 13])] < (last if i is None else i):
                keep[p:p + 13] = [False] * 13
        out.append((i, len(w), keep.count(False), " ".join(x for x, k in zip(w, keep) if k)))
    return sorted(out, key=str)


def test_removed_words_equal_a_window_by_window_search(documents, monkeypatch):
    rng = random.Random(11)
    passages = [[f"w{rng.randrange(60)}é"[:rng.choice([3, 4])] for _ in range(n)] for n in (12, 13, 14, 30, 200)]
    rows = []
    for i in range(150):
        words = []
        for _ in range(rng.randrange(5)):
            words += rng.choice(passages)[rng.randrange(4):] if rng.random() < 0.6 else \
                [f"u{rng.randrange(10**6)}" for _ in range(rng.randrange(40))]
        rows.append((rng.choice([i, i, i, i, 7, None]), rng.choice([" ", "\n", "\x0b \t"]).join(words)))
    rows += [(500, None), (501, ""), (502, rows[3][1]), (502, rows[3][1]), (503, "one two " * 300_000)]
    for size in (chunks.CHUNK_BYTES, 2_000):
        monkeypatch.setattr(chunks, "CHUNK_BYTES", size)
        got = [(r.rest.doc_id, r.n_words, r.n_removed, r.kept_text)
               for r in remove_repeated_passages(documents(rows[:-1] if size == 2_000 else rows)).collect()]
        assert sorted(got, key=str) == plain(rows[:-1] if size == 2_000 else rows)


def test_layout_and_other_columns_stay(documents):
    text = " ".join(map(str, range(20)))
    docs = documents([(1, "a\n b", "x"), (2, text, "y"), (3, "new " + text, None)], ", `n_words` string")
    got = {r.rest.doc_id: (r.rest.n_words, r.kept_text) for r in remove_repeated_passages(docs, True).collect()}
    assert got == {1: ("x", "a\n b"), 2: ("y", text), 3: (None, "new")}
    assert remove_repeated_passages(docs.limit(0)).collect() == []


def test_tables_without_a_repeat(documents):
    for rows in ([(1, "a short text"), (2, "another one")], [(1, ""), (2, None)]):
        got = [(r.rest.doc_id, r.n_words, r.n_removed, r.kept_text)
               for r in remove_repeated_passages(documents(rows)).collect()]
        assert sorted(got) == plain(rows)


def test_comparing_blocks_takes_no_longer_than_twice_reading_the_words():
    rng = random.Random(5)
    texts = [" ".join(f"w{rng.randrange(10**5)}" for _ in range(1_000)) for _ in range(1_000)]
    table = pa.table({"doc_id": range(len(texts)), "text": texts})
    times = []
    for _ in range(3):
        start = time.process_time()
        chunk = _Chunk(table)
        read = time.process_time()
        chunk.blocks()
        times.append((time.process_time() - read) / (read - start))
    assert min(times) < 2
