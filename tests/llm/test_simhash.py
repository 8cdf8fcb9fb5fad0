from __future__ import annotations

import random
import re

import xxhash

from fleetmart.llm import simhash
from fleetmart.llm.simhash import drop_near_duplicates, fingerprint, fingerprint_links, near_duplicate_groups
from fleetmart.operators.graph import connected_components


def plain_fingerprint(text):
    words = re.findall("[^ \t-\r]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    if not words:
        return 0
    shingles = [" ".join(words[i:i + 3]) for i in range(max(1, len(words) - 2))]
    hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def plain_components(values):
    label = {v: v for v in values}
    changed = True
    while changed:
        changed = False
        for a in values:
            for b in values:
                if (a ^ b).bit_count() <= 3 and label[a] != label[b]:
                    label[a] = label[b] = min(label[a], label[b])
                    changed = True
    return label


def test_fingerprint_follows_its_definition():
    for text in (None, "", " \n", "One", "one TWO", "Éa B c\td\x0be", "w " * 3000, "a b c a b c a b c d"):
        assert fingerprint((text or "").encode()) == plain_fingerprint(text)


def test_links_join_exactly_what_pairwise_comparison_joins(spark, monkeypatch):
    rng = random.Random(3)
    values = {0}
    for _ in range(40):
        value = rng.getrandbits(64)
        for _ in range(rng.choice([1, 2, 12])):
            values.add(value)
            for _ in range(rng.choice([1, 2, 3, 3, 4])):
                value ^= 1 << rng.randrange(64)
    wanted = plain_components(sorted(values))
    signed = [(v - 2**64 if v >= 2**63 else v,) for v in values]
    for tile in (20_000, 3):
        monkeypatch.setattr(simhash, "TILE", tile)
        links = connected_components(fingerprint_links(spark.createDataFrame(signed, "fingerprint long"))).collect()
        found = {row.node % 2**64: row.component for row in links}
        groups, expected = {}, {}
        for v in values:
            groups.setdefault(found.get(v, v - 2**64 if v >= 2**63 else v), set()).add(v)
            expected.setdefault(wanted[v], set()).add(v)
        assert sorted(map(sorted, groups.values())) == sorted(map(sorted, expected.values()))


def test_near_copies_share_a_group(documents):
    rng = random.Random(5)
    text = " ".join(f"w{rng.randrange(10**6)}" for _ in range(3000))
    other = " ".join(f"v{rng.randrange(10**6)}" for _ in range(3000))
    docs = documents([(7, text, 1), (3, text.upper(), 2), (9, text + " tail", 3), (4, other, 4), (4, other, 4),
                      (None, None, 5), (8, "", 6), (None, "only one", 7)], ", component int")
    got = {(r.doc_id, r.fingerprint): r.component_id for r in near_duplicate_groups(docs).collect()}
    assert {k[0]: v for k, v in got.items() if k[0]} == {7: 3, 3: 3, 9: 3, 4: 4, 8: 8}
    assert got[(None, 0)] == 8
    kept = drop_near_duplicates(docs).collect()
    assert sorted(r.component for r in kept) == [2, 4, 6, 7]
    assert drop_near_duplicates(docs.limit(0)).collect() == []
