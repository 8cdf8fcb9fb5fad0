"""Connected components against a plain union-find over the same links."""

from __future__ import annotations

import os
import random
import re

import pyarrow.parquet as pq

from fleetmart.operators.graph import connected_components
from fleetmart.plans.graphs import device_plate_components, member_entity_resolution


class UnionFind:
    def __init__(self):
        self.parent = {}

    def find(self, x):
        self.parent.setdefault(x, x)
        while self.parent[x] != x:
            self.parent[x] = self.parent[self.parent[x]]
            x = self.parent[x]
        return x

    def union(self, a, b):
        ra, rb = self.find(a), self.find(b)
        if ra != rb:
            self.parent[max(ra, rb)] = min(ra, rb)

    def groups(self):
        out = {}
        for x in list(self.parent):
            out.setdefault(self.find(x), set()).add(x)
        return out


def test_random_graphs(spark):
    rng = random.Random(7)
    for size in (1, 5, 60):
        nodes = [f"n{i:03d}" for i in range(size)]
        # a long chain plus random extra links and isolated nodes given as self-edges
        edges = [(nodes[i], nodes[i + 1]) for i in range(0, size - 1, 2)]
        edges += [(rng.choice(nodes), rng.choice(nodes)) for _ in range(size // 3)]
        edges += [(n, n) for n in nodes]
        uf = UnionFind()
        for a, b in edges:
            uf.union(a, b)
        expected = {n: min(g) for g in uf.groups().values() for n in g}
        df = spark.createDataFrame(edges, "src string, dst string")
        got = {r["node"]: r["component"] for r in connected_components(df).collect()}
        assert got == expected


def test_long_path_converges(spark):
    nodes = [f"{i:04d}" for i in range(300)]
    rng = random.Random(3)
    rng.shuffle(nodes)
    edges = list(zip(nodes, nodes[1:]))
    df = spark.createDataFrame(edges, "src string, dst string")
    got = {r["component"] for r in connected_components(df).collect()}
    assert got == {"0000"}


def _digits(x):
    return None if x is None else re.sub(r"[^0-9]", "", x)


def test_member_entity_resolution(spark, sf_tiny):
    rows = pq.read_table(os.path.join(sf_tiny, "associados.parquet")).to_pylist()
    uf = UnionFind()
    by_key = {}
    for r in rows:
        c = _digits(r["cpf"])
        if not c:
            continue
        uf.find(c)
        f = _digits(r["telefone"])
        e = None if r["email"] is None else r["email"].strip().lower()
        if f and len(f) >= 10:
            by_key.setdefault(("f", f), []).append(c)
        if e:
            by_key.setdefault(("e", e), []).append(c)
    for members in by_key.values():
        for m in members[1:]:
            uf.union(members[0], m)
    groups = uf.groups()
    expected = {n: (min(g), len(g)) for g in groups.values() for n in g}
    df = spark.read.parquet(os.path.join(sf_tiny, "associados.parquet"))
    got = {r["cpf"]: (r["grupo"], r["tamanho"]) for r in member_entity_resolution(df).collect()}
    assert got == expected


def test_device_plate_components(spark, sf_tiny):
    rows = pq.read_table(os.path.join(sf_tiny, "base_frota.parquet")).to_pylist()
    uf = UnionFind()
    for r in rows:
        imei = _digits(r["imei_aparelho"])
        p = None if r["placa"] is None else r["placa"].strip().upper().replace("-", "")
        if imei and re.search("[1-9]", imei) and p and p not in ("ESTOQUE", "SEM PLACA"):
            uf.union("P:" + p, "I:" + imei)
    expected = {}
    for g in uf.groups().values():
        plates = sorted(x[2:] for x in g if x.startswith("P:"))
        imeis = sum(1 for x in g if x.startswith("I:"))
        for p in plates:
            expected[p] = (plates[0], len(plates), imeis)
    df = spark.read.parquet(os.path.join(sf_tiny, "base_frota.parquet"))
    got = {r["placa"]: (r["grupo"], r["placas"], r["imeis"]) for r in device_plate_components(df).collect()}
    assert got == expected
