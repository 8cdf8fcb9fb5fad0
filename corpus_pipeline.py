"""From raw documents to packed training sequences.

``run(spark, folder)`` reads the ``documents`` table and applies ``STAGES`` in order. Each stage is written as Parquet
in the session's shared folder and read again by the next one, so a lost executor costs one stage at most. All stages
but the last return the columns of ``documents``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetmart.llm import exact_dedup, language, simhash
from fleetmart.llm.packing import pack_documents
from fleetmart.llm.queries import tokenizer_file
from fleetmart.llm.repeats import remove_repeated_passages
from fleetmart.session import run_folder


def known_languages(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents whose language can be told."""
    return language.drop_unidentified(docs)


def distinct_texts(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document of each exact text."""
    return exact_dedup.drop_exact_duplicates(docs)


def distinct_contents(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document of each group of near copies."""
    return simhash.drop_near_duplicates(docs)


def without_repeats(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents without the passages that an earlier one has; a document that has nothing else goes."""
    found = remove_repeated_passages(docs, keep_layout=True).where("n_removed < n_words OR n_words = 0")
    columns = {name: F.col(f"rest.`{name}`") for name in docs.columns if name != "text"}
    columns["text"] = F.col("kept_text")
    if "n_chars" in columns:
        columns["n_chars"] = F.length("kept_text").cast(docs.schema["n_chars"].dataType)
    return found.select([columns[name].alias(name) for name in docs.columns])


def training_sequences(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Token ids of all documents, packed into sequences."""
    return pack_documents(docs, tokenizer_file("word_bpe_49k.json"))


STAGES = [
    ("language", known_languages),
    ("exact copies", distinct_texts),
    ("near copies", distinct_contents),
    ("repeated passages", without_repeats),
    ("packing", training_sequences),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """The packed training sequences of all documents in ``folder``."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    root = run_folder(spark, "corpus")
    for number, (_, stage) in enumerate(STAGES):
        stage(spark, docs, folder).write.parquet(f"{root}/{number}")
        docs = spark.read.parquet(f"{root}/{number}")
    return docs
