from __future__ import annotations

import random

from fleetmart.llm import periodic
from fleetmart.llm.periodic import collapse_repeats


def plain_runs(words: list[str]) -> list[tuple[int, int, int]]:
    """Start, length and period of every run, by comparing words at every distance."""
    found: dict[tuple[int, int], int] = {}
    for period in range(1, len(words) // 4 + 1):
        start = 0
        for place in range(len(words) - period + 1):
            if place == len(words) - period or words[place] != words[place + period]:
                length = place + period - start
                if length >= max(6, 4 * period):
                    found.setdefault((start, length), period)
                start = place + 1
    return sorted((start, length, period) for (start, length), period in found.items())


def collapsed(words: list[str], runs: list[tuple[int, int, int]]) -> str:
    gone = {i for start, length, period in runs for i in range(start + period, start + length)}
    return " ".join(word for i, word in enumerate(words) if i not in gone)


def made_up_texts() -> list[str]:
    """Made-up texts: few words, nested repeats, whole and cut off periods, and one passage repeated very often."""
    chance = random.Random(5)
    texts = [" ".join(chance.choices("ab", k=chance.randrange(60))) for _ in range(150)]
    for _ in range(150):
        passage = [str(chance.randrange(6)) for _ in range(chance.randrange(1, 40))]
        if chance.random() < 0.4:
            passage = passage * chance.randrange(2, 6) + ["x"]
        words = [str(chance.randrange(9)) for _ in range(chance.randrange(20))] + passage * chance.randrange(1, 9)
        words += passage[:chance.randrange(len(passage) + 1)] + [str(chance.randrange(9)) for _ in range(9)]
        texts.append("\t".join(words))
    return texts + ["", " \n ", "one", "a " * 5, "a " * 6, "a " * 3000, ("é\xa0 b c " * 4).strip(),
                    " ".join(f"w{i % 701}" for i in range(3300)), " ".join(map(str, range(900)))]


def test_runs_equal_a_comparison_at_every_distance(documents, monkeypatch):
    monkeypatch.setattr(periodic, "TILE_WORDS", 64)
    texts = made_up_texts()
    rows = [(i, text) for i, text in enumerate(texts)] + [(None, None), (None, "b " * 9), (7, "c " * 9), (7, "c " * 9)]
    got = collapse_repeats(documents(rows).repartition(5)).collect()
    assert len(got) == len(rows)
    found = sorted((-1 if r.doc_id is None else r.doc_id, r.n_words, [tuple(run) for run in r.runs], r.text) for r in got)
    wanted = []
    for doc_id, text in rows:
        words = [word for word in (text or "").replace("\t", " ").replace("\n", " ").split(" ") if word]
        runs = plain_runs(words)
        wanted.append((-1 if doc_id is None else doc_id, len(words), runs, collapsed(words, runs)))
    assert found == sorted(wanted)
    assert sum(bool(w[2]) for w in wanted) > 100


def test_an_empty_table_gives_an_empty_result(documents):
    assert collapse_repeats(documents([])).collect() == []


def test_the_run_repeated_most_often_comes_first(documents):
    text = "a b " * 4 + "x " + "c " * 8 + "y " + "d " * 8
    row = periodic.run_digests(collapse_repeats(documents([(1, text), (2, "no run")]))).orderBy("doc_id").collect()
    assert row[0][1:6] == (3, 9, 8, 1, 8000)
    assert row[1][1:6] == (0, None, None, None, None)
