"""The stages from documents to sequences, on a small table with copies, repeats and unusual columns."""

from __future__ import annotations

import random

import corpus_pipeline


def test_each_stage_takes_out_what_it_is_for(spark, word_tokenizer, tmp_path):
    draw = random.Random(3)
    words = ["river", "stone", "market", "winter", "garden", "letter", "window", "summer", "paper", "music", "silver"]

    def text(count):
        return " ".join(draw.choice(words) + draw.choice(["", "s", "ed", "ing"]) for _ in range(count))

    passage, long = text(60), text(300)
    texts = [text(80), long, long.replace(" ", "  "), long + " end", passage + " " + text(90), text(90) + " " + passage,
             None, "", "2024 !!", text(70)]
    rows = [(i, value, "en", "web", 5, "c", i) for i, value in enumerate(texts)]
    columns = "doc_id long, text string, lang string, source string, _copy int, _text_key string, `a.b` long"
    docs = spark.createDataFrame(rows, columns)
    left = []
    for name, stage in corpus_pipeline.STAGES[:-1]:
        stage(spark, docs, "").write.parquet(str(tmp_path / name))
        docs = spark.read.parquet(str(tmp_path / name))
        assert docs.columns == ["doc_id", "text", "lang", "source", "_copy", "_text_key", "a.b"]
        left.append(sorted(row["doc_id"] for row in docs.collect()))
    assert left == [[0, 1, 2, 3, 4, 5, 9], [0, 1, 3, 4, 5, 9], [0, 1, 4, 5, 9], [0, 1, 4, 5, 9]]
    kept = {row["doc_id"]: row for row in docs.collect()}
    assert passage in kept[4]["text"] and passage not in kept[5]["text"]
    assert all(row["_copy"] == 5 and row["a.b"] == row["doc_id"] for row in kept.values())

    spark.createDataFrame(rows, columns).write.parquet(str(tmp_path / "documents.parquet"))
    packed = corpus_pipeline.run(spark, str(tmp_path))
    assert sorted({row["doc_id"] for row in packed.collect()}) == left[-1]
