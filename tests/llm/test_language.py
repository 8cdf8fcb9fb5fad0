"""Language of texts that were not learned from, rejection of unknown languages, and unusual tables."""

from __future__ import annotations

import os

import numpy as np
from pyspark.sql import functions as F

from fleetmart.llm import language

# Made up for the test.
KNOWN = {"en": "Yesterday the weather was very nice and we went to the beach with the children to swim and eat ice cream.",
         "de": "Gestern war das Wetter sehr schön und wir sind mit den Kindern an den Strand gefahren, um zu schwimmen.",
         "es": "Ayer hizo muy buen tiempo y fuimos a la playa con los niños para nadar y comer helado."}
UNKNOWN = ["Wczoraj pogoda była bardzo ładna i pojechaliśmy z dziećmi na plażę, żeby popływać i zjeść lody.",
           "Dün hava çok güzeldi ve çocuklarla birlikte yüzmek ve dondurma yemek için sahile gittik.",
           "Вчера погода была очень хорошая, и мы поехали с детьми на пляж купаться."]


def test_held_out_accuracy_and_rejection(spark, sf_small):
    docs = spark.read.parquet(os.path.join(sf_small, "documents.parquet")).where("lang IS NOT NULL")
    held_out = F.col("doc_id") % 4 == 1
    model = language.fit(docs.where(~held_out))
    found = language.identify_languages(docs.where(held_out), model).join(docs, "doc_id").where(F.col("text").rlike("[a-z]"))
    right, kept, total = found.agg(F.count_if(F.col("lang") == F.col("lang_pred")), F.count_if(~F.col("rejected")),
                                   F.count("*")).first()
    assert right > 0.97 * total and kept > 0.995 * total

    texts = [(i, text) for i, text in enumerate([*KNOWN.values(), *UNKNOWN, "", None, "123 !?"])]
    rows = sorted(language.identify_languages(spark.createDataFrame(texts, "doc_id long, text string"), model).collect())
    assert [row["lang_pred"] for row in rows[:3]] == list(KNOWN)
    assert [row["rejected"] for row in rows] == [False] * 3 + [True] * 6
    assert {(row["lang_pred"], row["score"]) for row in rows[6:]} == {("und", 0.0)}


def test_the_limit_ignores_copies_and_single_odd_texts():
    draw = np.random.default_rng(1)
    near = draw.normal(1, 0.3, (300, 50))
    near /= np.linalg.norm(near, axis=1, keepdims=True)
    limit = language.rejection_limit(near)
    assert 0.1 < limit < language.REJECT_SHARE
    assert language.rejection_limit(np.vstack([near] * 3)) == limit
    odd = -near[:1]
    assert language.rejection_limit(np.vstack([near, odd])) > 0.1
    assert language.rejection_limit(near[:1]) == 0


def test_kept_rows_keep_columns_of_any_name(spark):
    from fleetmart.llm.exact_dedup import drop_exact_duplicates

    names = "doc_id long, text string, lang string, _copy int, _text_key string, `a.b` int, row string"
    rows = [(1, KNOWN["en"], "en", 7, "k", 8, "r"), (2, KNOWN["en"], None, None, None, 9, None),
            (3, None, None, 1, "x", 1, "s"), (4, KNOWN["de"], "de", 1, "y", 2, "t")]
    docs = spark.createDataFrame(rows, names)
    assert sorted(map(tuple, drop_exact_duplicates(docs).collect())) == [rows[0], rows[2], rows[3]]
    kept = language.drop_unidentified(docs)
    assert kept.columns == docs.columns and sorted(map(tuple, kept.collect())) == [rows[0], rows[1], rows[3]]
    assert language.drop_unidentified(docs.limit(0)).count() == 0
