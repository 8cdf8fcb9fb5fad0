from __future__ import annotations

import math
import random

import pytest
from pyspark.sql import functions as F

from fleetmart.llm import nearest
from fleetmart.llm.nearest import nearest_vectors


def order(match):
    score, no_id, vec_id = match
    return score, no_id, vec_id or 0


@pytest.mark.parametrize("sizes", [(16_384, 1_024, 128), (90, 7, 8)])
def test_best_matches_equal_a_full_comparison(spark, monkeypatch, sizes):
    for name, size in zip(("SHARD_VECTORS", "BLOCK_QUERIES", "LEAF_VECTORS"), sizes):
        monkeypatch.setattr(nearest, name, size)
    rng = random.Random(4)
    rows = [(i, [rng.choice([rng.gauss(0, 0.3), 0.5, -0.25]) for _ in range(5)]) for i in range(400)]
    rows += [(i, [0.1] * 5) for i in range(400, 480)] + [(20, rows[20][1]), (None, [9.0] * 5), (500, [1.0, 2.0])]
    odd = [(540, None), (560, []), (580, [1.0, None, 1.0, 1.0, 1.0]), (600, [math.nan] * 5), (620, [math.inf] * 5)]
    table = spark.createDataFrame([(*r, 0) for r in rows + odd], "vec_id long, embedding array<float>, score int")
    whole = [(i, [math.floor(64 * x) for x in v]) for i, v in
             ((r.vec_id, r.embedding) for r in table.limit(len(rows)).collect())]
    want = []
    for n, (i, q) in enumerate(whole):
        if i is not None and i % 20 == 0:
            scores = [(-sum(a * b for a, b in zip(q, v)), j is None, j) for m, (j, v) in enumerate(whole)
                      if m != n and len(v) == len(q)]
            want += [(i, r + 1, j, -s) for r, (s, _, j) in enumerate(sorted(scores, key=order)[:20])]
    got = [tuple(r) for r in nearest_vectors(table, F.col("vec_id") % 20 == 0).collect()]
    assert sorted(got, key=str) == sorted(want, key=str)


def test_no_vectors(spark):
    table = spark.createDataFrame([], "vec_id long, embedding array<float>")
    assert nearest_vectors(table, F.lit(True)).collect() == []
