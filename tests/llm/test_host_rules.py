from __future__ import annotations

import random
import re
from collections import Counter

import pytest

from fleetmart.llm import host_rules
from fleetmart.llm.host_rules import MEASURES, apply_host_rules


def plain_measures(text: str | None) -> tuple[int, ...]:
    text = text or ""
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    windows = [tuple(words[i:i + 3]) for i in range(len(words) - 2)]
    times = Counter(windows)
    covered = {i + j for i, window in enumerate(windows) if times[window] > 1 for j in range(3)}
    lines = [line for line in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", line)]
    return (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)),
            len(covered))


def made_up_rows() -> list[tuple]:
    """Made-up texts with repeated windows, lines and symbols, of three hosts and one without a name."""
    chance = random.Random(3)
    rows = []
    for i in range(300):
        words = chance.choices(["é", "b", "cat", "#", "a|b", "𝄞x", "\xa0"] + [f"w{j}" for j in range(60)],
                               k=chance.randrange(150))
        text = "".join(word + chance.choice([" ", " ", " ", "\n", "\n\n", "\t", "\r\n"]) for word in words)
        rows.append((i, text * chance.choice([1, 1, 1, 2]), chance.choice(["a", "b", "c", None])))
    return rows + [(400, None, "a"), (401, "", "b"), (402, " \n \n", None), (402, " \n \n", None), (None, "x " * 80, "c"),
                   (403, " ".join(map(str, range(60_000))) + " 7 8 9", "a")]


def test_measures_equal_plain_counts(documents):
    rows = made_up_rows()
    got = apply_host_rules(documents(rows, ", source string").repartition(4)).collect()
    assert len(got) == len(rows)
    found = Counter((row.doc_id, *[row[name] for name in MEASURES], row.base_failed) for row in got)
    wanted = Counter()
    for doc_id, text, _ in rows:
        counts = plain_measures(text)
        wanted[(doc_id, *counts, counts[0] < 50 or 100 * counts[4] > 50 * counts[0])] += 1
    assert found == wanted


@pytest.mark.parametrize("broadcast_rows", [host_rules.BROADCAST_ROW_LIMIT, 0])
def test_a_bad_host_loses_its_documents(documents, monkeypatch, broadcast_rows):
    monkeypatch.setattr(host_rules, "BROADCAST_ROW_LIMIT", broadcast_rows)
    good, bad = " ".join(f"word{i}" for i in range(60)), "too short"
    rows = [(i, good if i % 20 == 0 else bad, "bad.example") for i in range(200)]
    rows += [(1000 + i, bad if i % 20 == 0 else good, f"site{i % 10}.example") for i in range(2000)]
    rows += [(5000, bad, "new.example"), (5001, good, None)]  # one document says little about its host
    got = {row.doc_id: row for row in apply_host_rules(documents(rows, ", source string")).collect()}
    assert len(got) == len(rows)
    for doc_id, text, host in rows:
        assert got[doc_id].host_kept == (host != "bad.example")
        assert got[doc_id].kept == (host != "bad.example" and text == good)
    assert not got[0].base_failed and not got[0].kept


def test_an_empty_table_gives_an_empty_result(documents):
    assert apply_host_rules(documents([], ", source string")).collect() == []
