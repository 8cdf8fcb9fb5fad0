"""Language identification by the nearest centroid.

A text becomes a vector of its hashed byte trigrams, weighted by TF-IDF and normalised to length one. Each language
has several centroids, found by clustering vectors of labelled texts, and a text gets the language of the centroid
with the largest cosine. A text that is much further from its centroid than labelled texts of that language are, which
took no part in the clustering, is rejected, as are texts without a letter.

The model is fitted on at most ``TEXTS_PER_LANGUAGE`` labelled texts of each language, chosen by a hash of their id;
prediction reads every whole text. Vectors have a fixed size, so a very long text costs no more memory than a short
one.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fleetmart.llm.rows import named_rows, stored, text_key
from fleetmart.llm.words import text_bytes

TEXTS_PER_LANGUAGE = 300
CENTROIDS_PER_LANGUAGE = 4
FEATURES = 4096
# A text is rejected below this share of the cosine that all but one in twenty labelled texts of the language reach.
REJECT_SHARE = 1 / 6
REJECT_QUANTILE = 0.05
UNDETERMINED = "und"
_SLICE = 1 << 20
# Bytes other than ASCII letters and parts of longer characters count as a space.
_LETTERS = bytes(b if b >= 0x80 or chr(b).isalpha() else 0x20 for b in range(256))


class LanguageModel(NamedTuple):
    """Centroids (one row each, length one), their languages, the weights of features and the rejection limits."""

    centroids: np.ndarray
    languages: list[str]
    weights: np.ndarray
    limits: np.ndarray


def trigram_counts(text: bytes) -> np.ndarray:
    """Damped counts of the hashed trigrams of a lower-case UTF-8 text."""
    counts = np.zeros(FEATURES, dtype=np.int64)
    for low in range(0, max(1, len(text)), _SLICE):
        data = np.frombuffer(b" " + text[max(0, low - 1):low + _SLICE + 1].translate(_LETTERS) + b" ", dtype=np.uint8)
        codes = data.astype(np.uint32)
        codes = (codes[:-2] * np.uint32(0x9E3779B1) + codes[1:-1] * np.uint32(0x85EBCA77)
                 + codes[2:] * np.uint32(0xC2B2AE3D))
        counts += np.bincount(codes >> np.uint32(20), minlength=FEATURES)
    return np.log1p(counts).astype(np.float32)


def _unit(vectors: np.ndarray) -> np.ndarray:
    return vectors / np.maximum(np.linalg.norm(vectors, axis=-1, keepdims=True), 1e-9)


def cluster(vectors: np.ndarray, count: int = CENTROIDS_PER_LANGUAGE, rounds: int = 12) -> np.ndarray:
    """Centroids of unit vectors by spherical k-means, started from vectors far from each other."""
    centroids = _unit(vectors.mean(axis=0))[None]
    while len(centroids) < min(count, len(vectors)):
        centroids = np.vstack([centroids, vectors[(vectors @ centroids.T).max(axis=1).argmin()]])
    for _ in range(rounds):
        nearest = (vectors @ centroids.T).argmax(axis=1)
        centroids = _unit(np.stack([vectors[nearest == i].mean(axis=0) if (nearest == i).any() else centroids[i]
                                    for i in range(len(centroids))]))
    return centroids


def rejection_limit(vectors: np.ndarray) -> float:
    """Cosine below which a text is rejected, from every fifth of the language's unit vectors against the others.

    Copies count once. A language with a single text has no limit.
    """
    vectors = np.unique(vectors, axis=0)
    left_out = np.arange(len(vectors)) % 5 == 0
    if left_out.all():
        return 0.0
    cosines = (vectors[left_out] @ cluster(vectors[~left_out]).T).max(axis=1)
    return float(np.quantile(cosines, REJECT_QUANTILE)) * REJECT_SHARE


def _vectors(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        vectors = [trigram_counts(text).tobytes() for text in text_bytes(batch.column(1))]
        yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(vectors, pa.binary())], names=["lang", "vector"])


def _has_letter() -> Column:
    return F.coalesce(F.col("text").rlike(r"\p{L}"), F.lit(False))


def fit(labelled: DataFrame) -> LanguageModel:
    """Fit centroids on a bounded number of the rows of ``labelled`` (doc_id, text, lang)."""
    labelled = labelled.where(F.col("lang").isNotNull())
    choice = F.xxhash64(F.lit("language"), "doc_id")
    rank = F.row_number().over(Window.partitionBy("lang").orderBy(choice, "doc_id"))
    chosen = labelled.select("doc_id", "lang").withColumn("rank", rank).where(F.col("rank") <= TEXTS_PER_LANGUAGE)
    # A few hundred ids per language; languages are a short list of codes.
    chosen = F.broadcast(chosen.select("doc_id", "lang").distinct())
    texts = labelled.join(chosen, ["doc_id", "lang"]).where(_has_letter())
    vectors = stored(texts.select(F.col("lang").cast("string"), F.lower("text").alias("text"))
                     .mapInArrow(_vectors, "lang string, vector binary"))

    def presence(group: pa.Table) -> pa.Table:
        found = np.stack([np.frombuffer(v, dtype=np.float32) for v in group["vector"].to_pylist()]) > 0
        return pa.table({"texts": [len(found)], "present": [found.sum(axis=0).astype(np.int64).tobytes()]})

    counted = vectors.groupBy("lang").applyInArrow(presence, "texts long, present binary").collect()
    if not counted:
        return LanguageModel(np.zeros((0, FEATURES), np.float32), [], np.ones(FEATURES, np.float32), np.zeros(0))
    texts_seen = sum(row.texts for row in counted)
    present = sum(np.frombuffer(row.present, dtype=np.int64) for row in counted)
    weights = np.log((1 + texts_seen) / (1 + present)).astype(np.float32) + np.float32(0.1)

    def centroids(group: pa.Table) -> pa.Table:
        units = _unit(np.stack([np.frombuffer(v, dtype=np.float32) for v in group["vector"].to_pylist()]) * weights)
        centres = cluster(units[np.lexsort(units.T[:8])]).astype(np.float32)
        limit = rejection_limit(units)
        return pa.table({"lang": [group["lang"][0].as_py()] * len(centres), "limit": [limit] * len(centres),
                         "centroid": [c.tobytes() for c in centres]})

    fitted = vectors.groupBy("lang").applyInArrow(centroids, "lang string, limit double, centroid binary").collect()
    fitted.sort(key=lambda row: (row.lang, row.centroid))
    return LanguageModel(np.stack([np.frombuffer(row.centroid, dtype=np.float32) for row in fitted]),
                         [row.lang for row in fitted], weights, np.array([row.limit for row in fitted]))


def _predict(model: LanguageModel):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            languages, scores, rejected = [], [], []
            letters = batch.column(3).to_pylist()
            for text, letter in zip(text_bytes(batch.column(2)), letters):
                if not letter or not model.languages:
                    languages.append(UNDETERMINED)
                    scores.append(0.0)
                    rejected.append(True)
                    continue
                cosines = model.centroids @ _unit(trigram_counts(text) * model.weights)
                best = int(cosines.argmax())
                languages.append(model.languages[best])
                scores.append(min(1.0, max(0.0, float(cosines[best]))))
                rejected.append(bool(cosines[best] < model.limits[best]))
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), batch.column(1), pa.array(languages, pa.string()), pa.array(scores, pa.float64()),
                 pa.array(rejected, pa.bool_())], names=["doc_id", "text_key", "lang_pred", "score", "rejected"])
    return run


def identify_languages(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """One row per row of ``docs`` (doc_id, text): doc_id, text_key, lang_pred, score (cosine) and rejected.

    NULL, empty and letterless texts get ``und``, score 0 and are rejected. Other texts always get a language, also
    when the distance rejects them.
    """
    return docs.select(F.col("doc_id").cast("long"), text_key().alias("text_key"), F.lower("text").alias("text"),
                       _has_letter().alias("letter")).mapInArrow(
        _predict(model), "doc_id long, text_key long, lang_pred string, score double, rejected boolean")


def drop_unidentified(docs: DataFrame) -> DataFrame:
    """The rows of ``docs`` whose language could be told, all columns unchanged; learns from the table's own labels."""
    found = identify_languages(docs, fit(docs))
    out = found.where("rejected").select("doc_id", "text_key").distinct()
    return named_rows(docs).join(out, F.col("_id").eqNullSafe(F.col("doc_id")) & (F.col("_key") == F.col("text_key")),
                                 "left_anti").select("row.*")
