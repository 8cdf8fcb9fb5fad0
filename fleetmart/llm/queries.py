"""Runnable corpus jobs: each takes a Spark session and the folder of the corpus tables.

The tables are ``documents`` (doc_id, text, lang, source), ``embeddings`` (vec_id, embedding), ``pages``
(page_id, url, html) and ``benchmark`` (item_id, text), one Parquet table each. Jobs that tokenize read the tokenizer files from the folder named by
the environment variable TOKENIZER_DIR.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetmart.llm import language
from fleetmart.llm.class_lm import score_texts
from fleetmart.llm.exact_dedup import duplicate_groups
from fleetmart.llm.host_rules import MEASURES, apply_host_rules
from fleetmart.llm.nearest import nearest_vectors
from fleetmart.llm.packing import pack_documents
from fleetmart.llm.pages import extract_main_text
from fleetmart.llm.pieces import encode_pieces
from fleetmart.llm.ranked_search import search_texts
from fleetmart.llm.repeats import remove_repeated_passages
from fleetmart.llm.simhash import near_duplicate_groups
from fleetmart.llm.token_totals import TokenTotals, changed_documents, count_tokens, signed_changes
from fleetmart.session import run_folder


def _table(spark: SparkSession, root: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{root}/{name}.parquet")


def tokenizer_file(name: str) -> str:
    """Path of a tokenizer file in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def packed_documents(spark: SparkSession, root: str) -> DataFrame:
    """Where each piece of each document lies in the packed training sequences, with a checksum of its ids."""
    packed = pack_documents(_table(spark, root, "documents"), tokenizer_file("word_bpe_49k.json"))
    return packed.select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens",
                         "sequence_id", "offset")


def exact_duplicates(spark: SparkSession, root: str) -> DataFrame:
    """For every document the equal document that stays, and how many are equal."""
    groups = duplicate_groups(_table(spark, root, "documents"))
    return groups.select("doc_id", "keep_id", "group_size", "kept", "text_sha256")


def near_duplicates(spark: SparkSession, root: str) -> DataFrame:
    """SimHash fingerprint and near-duplicate group of every document."""
    groups = near_duplicate_groups(_table(spark, root, "documents"))
    return groups.select("doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"),
                         "component_id")


def _fold(parts: int) -> F.Column:
    """Fold of a document by its id, for training and held-out parts."""
    return F.pmod(F.crc32(F.coalesce(F.col("doc_id").cast("string"), F.lit("")).cast("binary")), F.lit(parts))


def document_languages(spark: SparkSession, root: str) -> DataFrame:
    """Language of every document, learned from the labels of three quarters of them."""
    docs = _table(spark, root, "documents")
    model = language.fit(docs.where(_fold(4) != 2))
    found = language.identify_languages(docs, model)
    return found.select("doc_id", (_fold(4) == 2).alias("held_out"), "lang_pred", "score", "rejected")


def repeated_passages(spark: SparkSession, root: str) -> DataFrame:
    """How many words of each document an earlier document already has in a row of 13, and a digest of the others."""
    found = remove_repeated_passages(_table(spark, root, "documents").select("doc_id", "text"))
    return found.select("rest.doc_id", "n_words", "n_removed", F.sha2("kept_text", 256).alias("kept_sha256"))


def page_texts(spark: SparkSession, root: str) -> DataFrame:
    """Main text of every web page."""
    return extract_main_text(_table(spark, root, "pages")).withColumn("n_chars", F.length("text").cast("long"))


def text_scores(spark: SparkSession, root: str) -> DataFrame:
    """log10 probability of every document by the class model and by word counts, learned from six folds of seven."""
    return score_texts(_table(spark, root, "documents"), _fold(7) != 2)


def nearest_embeddings(spark: SparkSession, root: str) -> DataFrame:
    """The 20 best matches among all embeddings for every twentieth one."""
    return nearest_vectors(_table(spark, root, "embeddings"), F.col("vec_id") % 20 == 0)


def sampled_pieces(spark: SparkSession, root: str) -> DataFrame:
    """A sampled segmentation of every document, and whether decoding gives back its text."""
    return encode_pieces(_table(spark, root, "documents"), tokenizer_file("piece_bpe_32k.model"))


def token_totals(spark: SparkSession, before: DataFrame, after: DataFrame) -> DataFrame:
    """Documents and tokens by source, language and tokenizer version, after a corpus went from one version to the next.

    The first version is counted in full, the next one only where it differs. Its batch is sent twice, as after a lost
    reply, and counts once.
    """
    version = "word_bpe_49k"
    file = tokenizer_file(f"{version}.json")
    totals = TokenTotals(spark, run_folder(spark, "token-totals"))
    totals.commit("first version", signed_changes(count_tokens(before, file, version)))
    changes = signed_changes(*(count_tokens(rows, file, version) for rows in changed_documents(before, after)))
    for _ in range(2):
        totals.commit("next version", changes)
    return totals.read()


def benchmark_matches(spark: SparkSession, root: str) -> DataFrame:
    """The ten documents closest to each benchmark item by their words."""
    return search_texts(_table(spark, root, "documents"), _table(spark, root, "benchmark"))


def quality_verdicts(spark: SparkSession, root: str) -> DataFrame:
    """Quality measures of every document, and whether it and its source are good enough to keep."""
    return apply_host_rules(_table(spark, root, "documents")).select(
        "doc_id", *MEASURES, "base_failed", "kept", F.col("host_kept").alias("source_kept"))
