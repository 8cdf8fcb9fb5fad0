"""Fictitious copies: the form stays, equality stays, and the secret decides."""

from __future__ import annotations

import re
from collections import defaultdict

from pyspark.sql import functions as F

from fleetmart.functions.disguise import disguise
from fleetmart.plans.sharing import PERSONAL, fictitious_copy, replaced_values
from fleetmart.sources.bronze import Bronze


def test_all_values_of_a_form_are_permuted(spark):
    numbers = spark.range(1000).select(F.lpad(F.col("id").cast("string"), 3, "0").alias("v"))
    found = numbers.select("v", disguise("v", "key").alias("a"), disguise("v", "other").alias("b")).collect()
    assert {row["a"] for row in found} == {row["v"] for row in found} == {row["b"] for row in found}
    assert not any(row["v"] in (row["a"], row["b"]) for row in found)
    assert sum(row["a"] == row["b"] for row in found) < 20


def test_form_case_and_other_characters_stay(spark):
    rows = spark.createDataFrame([("ABC-1d23",), ("abc 1D23",), ("é",), ("",), (None,), ("7",), ("z" * 3000 + "1",)], "v string")
    one, two, accent, empty, null, digit, long = [row[0] for row in rows.select(disguise("v", "key")).collect()]
    assert re.fullmatch("[A-Z]{3}-[0-9][a-z][0-9]{2}", one) and re.fullmatch("[a-z]{3} [0-9][A-Z][0-9]{2}", two)
    assert re.sub("[- ]", "", one).lower() == re.sub("[- ]", "", two).lower() != "abc1d23"
    assert (accent, empty, null) == ("é", "", None) and digit in "012345689"
    assert re.fullmatch("[a-z]{3000}[0-9]", long) and len(set(long)) > 20


def test_copies_join_like_the_originals(spark, sf_tiny):
    tables = {name: Bronze(spark, sf_tiny).read(name) for name in PERSONAL}
    replaced = replaced_values(tables, "key").cache()
    values = defaultdict(dict)
    for row in replaced.collect():
        assert row["original"] not in values[row["campo"]]
        values[row["campo"]][row["original"]] = row["ficticio"]
    assert set(values) == set(PERSONAL["associados"]) and values["placa"]["ESTOQUE"] == "ESTOQUE"
    for field, found in values.items():
        kept = "[^0-9]" if field in ("cpf", "telefone") else "[^0-9A-Za-z]"
        keys = {(re.sub(kept, "", a).lower(), re.sub(kept, "", b).lower()) for a, b in found.items()}
        assert len(keys) == len({a for a, _ in keys}) == len({b for _, b in keys})
        assert all(a != b or not re.search("[0-9]" if field == "placa" else ".", a) for a, b in keys)
    for name, rows in tables.items():
        wanted = sorted(str([values[c].get(v, v) if c in PERSONAL[name] else v for c, v in row.asDict().items()])
                        for row in rows.collect())
        assert wanted == sorted(str(list(row)) for row in fictitious_copy(rows, name, replaced).collect())


def test_copies_made_with_the_secret_move_no_rows(spark, sf_tiny):
    tables = {name: Bronze(spark, sf_tiny).read(name) for name in PERSONAL}
    replaced = replaced_values(tables, "key").cache()
    for name, rows in tables.items():
        copy = fictitious_copy(rows, name, "key")
        assert "Exchange" not in copy._jdf.queryExecution().executedPlan().toString()
        looked_up = fictitious_copy(rows, name, replaced)
        assert copy.columns == rows.columns
        assert sorted(map(str, copy.collect())) == sorted(map(str, looked_up.collect()))


def test_replacements_stay_the_same_under_a_secret(spark):
    # Numbers and names made up for the test.
    rows = spark.createDataFrame([("123.456.789-01", "0-9"), ("Ana Exemplo 7", "0-9A-Za-z")], "v string, counted string")
    found = [row[0] for row in rows.select(disguise("v", "key/field", F.col("counted"))).collect()]
    assert found == ["462.061.393-69", "Fhc Rsfrzxi 8"]
