from __future__ import annotations

import hashlib
import re
from collections import defaultdict

from fleetmart.llm.exact_dedup import drop_exact_duplicates, duplicate_groups


def test_groups_equal_a_plain_comparison(spark, documents):
    base = ["a b", "a  b", "a\t\nb", " a b", "a b ", None, "", " ", "A b", "a\xa0b", "long " * 50_000, "long " * 50_001]
    rows = [(i, base[i % len(base)]) for i in range(90)] + [(1000 + i, "copied text") for i in range(400)]
    rows += [(3, " a b"), (None, "a b"), (None, "alone"), (None, "alone")]
    partitions = spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        got = duplicate_groups(documents(rows).repartition(5)).collect()
    finally:
        spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "true")
    assert partitions == spark.conf.get("spark.sql.shuffle.partitions")
    groups = defaultdict(list)
    for doc_id, text in rows:
        groups[hashlib.sha256(re.sub("[ \t-\r]+", " ", text or "").encode()).hexdigest()].append(doc_id)
    assert len(got) == len(rows)
    kept = defaultdict(list)
    for row in got:
        members = groups[row.text_sha256]
        ids = [i for i in members if i is not None]
        assert row.keep_id == (min(ids) if ids else None)
        assert row.group_size == len(members)
        if row.kept:
            kept[row.text_sha256].append(row.doc_id)
    assert {k: len(v) for k, v in kept.items()} == dict.fromkeys(groups, 1)


def test_kept_rows_keep_their_columns(documents):
    docs = documents([(2, "x  y", "b"), (1, "x y", "a"), (1, "x y", "a"), (5, None, None)], ", size string")
    assert sorted(drop_exact_duplicates(docs).collect()) == [(1, "x y", "a"), (5, None, None)]
    assert drop_exact_duplicates(docs.limit(0)).collect() == []
