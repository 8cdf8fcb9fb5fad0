from __future__ import annotations

import math
import random
import re
from collections import Counter

import pytest

from fleetmart.llm import ranked_search
from fleetmart.llm.ranked_search import search_texts

TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")


def terms(text: str | None) -> list[str]:
    return [re.sub("[A-Z]", lambda m: m[0].lower(), term) for term in TERM.findall(text or "")]


def plain_search(docs, queries, count=10):
    """Scores every document for every query."""
    counted = [(doc_id, Counter(terms(text))) for doc_id, text in docs if doc_id is not None]
    counted = [(doc_id, found) for doc_id, found in counted if found]
    total, words = len(counted), sum(found.total() for _, found in counted)
    asked = {}
    for item, text in queries:
        asked.setdefault(item, set()).update(terms(text))
    rows = []
    for item, query in asked.items():
        weights = {}
        for term in query:
            held = sum(term in found for _, found in counted)
            weights[term] = math.floor(1000 * math.log((2 * total + 2) / (2 * held + 1)))
        scores = []
        for doc_id, found in counted:
            size = 10 + 90 * found.total() * total // words
            score = sum(weight * (10**9 * found[term] // (1000 * found[term] + 8 * size))
                        for term, weight in weights.items() if found[term])
            if score > 0:
                scores.append((-score, doc_id))
        rows += [(item, rank, doc_id, -score) for rank, (score, doc_id) in enumerate(sorted(scores)[:count], 1)]
    return rows


@pytest.mark.parametrize("at_once", [2000, 7])
def test_ranking_equals_scoring_every_document(spark, documents, monkeypatch, at_once):
    monkeypatch.setattr(ranked_search, "QUERIES_AT_ONCE", at_once)
    chance = random.Random(11)
    words = [f"{chance.choice(['w', 'W', 'É', '字'])}{i}" for i in range(400)]
    likely = [1 / (i + 1) for i in range(400)]
    rows = [(i, chance.choice([" ", "-", "\x00", "\n"]).join(chance.choices(words, likely, k=chance.randrange(1, 120))))
            for i in range(3000)]
    rows += [(5000 + i, "w7 copied w99 text") for i in range(300)]  # many equal scores
    rows += [(9000, None), (9001, ""), (9002, "..."), (None, "w7"), (9003, "w7 " * 70_000)]
    queries = [(i, " ".join(chance.choices(words, k=chance.randrange(1, 12)))) for i in range(15)]
    queries += [(20, "copied"), (21, None), (22, "absent"), (23, "w1 w1, W1"), (23, "w2"), (24, " ".join(words))]
    asked = spark.createDataFrame(queries, "item_id long, text string")
    got = search_texts(documents(rows).repartition(3), asked).collect()
    assert sorted(map(tuple, got)) == sorted(plain_search(rows, queries))


def test_shards_share_their_best_scores(documents, spark, monkeypatch):
    monkeypatch.setattr(ranked_search, "SHARD_DOCS", 1)
    rows = [(i, "a " * (i % 7) + "b " * (i % 5) + "c") for i in range(400)]
    queries = [(1, "a b c"), (2, "b")]
    asked = spark.createDataFrame(queries, "item_id long, text string")
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", "50")
    try:
        got = search_texts(documents(rows).coalesce(2), asked, count=4).collect()
    finally:
        spark.conf.unset("spark.sql.execution.arrow.maxRecordsPerBatch")
    assert sorted(map(tuple, got)) == sorted(plain_search(rows, queries, 4))


def test_empty_tables(spark, documents):
    none = spark.createDataFrame([], "item_id long, text string")
    some = spark.createDataFrame([(1, "a")], "item_id long, text string")
    assert search_texts(documents([(1, "a")]), none).collect() == []
    assert search_texts(documents([]), some).collect() == []
