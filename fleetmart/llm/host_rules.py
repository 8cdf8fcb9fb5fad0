"""Quality rules judged per document and per host, in built-in expressions only.

Each document is measured once. The base rule drops texts that are too short or consist mostly of repeated windows of
three words. Further rules (repeated lines, symbols, odd word lengths, and the base rule itself) are too weak to drop a
single document, but a host that breaks one of them almost everywhere is a bad source. Failures are added up by host.
A host with few documents says little, so each rate is shrunk towards the rate over all hosts with a beta prior, whose
weight is fitted to the spread of the hosts' rates. A host whose shrunk rate exceeds a rule's limit loses all its
documents.

A host with a third of all rows is summed up before rows are shuffled, and only the few numbers of the verdict go back to
the documents: broadcast after a size check, or dealt over many tasks by a salt beyond it.

NULL texts have no words and fail the base rule. NULL hosts count as one host. An empty table gives an empty result.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fleetmart.operators.joins import BROADCAST_ROW_LIMIT
from fleetmart.session import run_folder

LEAST_WORDS = 50
MOST_REPEATED = 50  # percent of words in repeated windows
WINDOW = 3
# Largest shrunk share of a host's documents that may fail a rule.
HOST_LIMITS = {"base": 0.8, "lines": 0.8, "symbols": 0.8, "lengths": 0.8}
# Bounds of the prior's weight, in documents.
LEAST_WEIGHT, MOST_WEIGHT = 2.0, 1000.0
SALTS = 64
_WHITE = r"[\x20\x09-\x0D]+"
MEASURES = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]


def measure(docs: DataFrame, host: str) -> DataFrame:
    """doc_id, host and the measures of every text."""
    text = F.coalesce(F.col("text").cast("string"), F.lit(""))
    rows = docs.select("doc_id", F.col(host).cast("string").alias("host"), text.alias("_text"))
    lines = F.filter(F.split("_text", "\n"), lambda line: line.rlike(r"[^\x20\x09-\x0D]"))
    rows = rows.select(
        "doc_id", "host", F.array_remove(F.split("_text", _WHITE), "").alias("_words"), lines.alias("_lines"),
        F.length(F.regexp_replace("_text", "[^#*$%&|<>]+", "")).cast("long").alias("n_symbols"))
    rows = rows.select(
        "doc_id", "host", "n_symbols", F.size("_words").cast("long").alias("n_words"),
        F.length(F.array_join("_words", "")).cast("long").alias("word_chars"),
        (F.size("_lines") - F.size(F.array_distinct("_lines"))).cast("long").alias("n_dup_lines"),
        _windows(F.col("_words")).alias("_windows"))
    # Windows in the order of their hashes: equal ones are neighbours.
    rows = rows.withColumn("_sorted", F.when(F.size(F.array_distinct("_windows.hash")) < F.size("_windows"),
                                             F.sort_array("_windows")))
    repeated = F.transform("_sorted", lambda window, i: F.when(
        (window.hash == F.get("_sorted", i - 1).hash) | (window.hash == F.get("_sorted", i + 1).hash), window.at))
    rows = rows.withColumn("_starts", F.sort_array(F.array_compact(repeated)))
    # A word counts once, however many repeated windows hold it.
    added = F.transform("_starts", lambda at, i: F.coalesce(F.least(F.get("_starts", i + 1) - at, F.lit(WINDOW)),
                                                            F.lit(WINDOW)))
    covered = F.aggregate(added, F.lit(0), lambda total, words: total + words)
    return rows.select("doc_id", "host", *MEASURES[:-1], F.coalesce(covered, F.lit(0)).cast("long").alias(MEASURES[-1]))


def _windows(words: Column) -> Column:
    """Hash and place of every window of three words."""
    return F.transform(F.slice(words, F.lit(1), F.greatest(F.size(words) - WINDOW + 1, F.lit(0))), lambda word, i:
                       F.struct(F.xxhash64(word, F.get(words, i + 1), F.get(words, i + 2)).alias("hash"),
                                i.alias("at")))


def _failures() -> dict[str, Column]:
    """For each rule, whether a document fails it."""
    words = F.col("n_words")
    return {
        "base": (words < LEAST_WORDS) | (100 * F.col("n_repeat_words") > MOST_REPEATED * words),
        "lines": 20 * F.col("n_dup_lines") > words,
        "symbols": 10 * F.col("n_symbols") > words,
        "lengths": (F.col("word_chars") < 3 * words) | (F.col("word_chars") > 10 * words),
    }


def host_verdicts(measured: DataFrame) -> DataFrame:
    """One row per host: host, n_docs, the shrunk failure rate of each rule and whether the host is kept."""
    rules = _failures()
    hosts = measured.groupBy("host").agg(F.count("*").alias("n_docs"),
                                         *[F.count_if(failed).alias(f"_{name}") for name, failed in rules.items()])
    # Over all hosts: their number, the mean rate, and how far the hosts' rates spread beyond chance.
    n = F.col("n_docs").cast("double")
    sums = [F.sum(n).alias("docs"), F.count("*").alias("hosts"), F.sum(n * n).alias("squares")]
    for name in rules:
        sums += [F.sum(f"_{name}").alias(f"{name}_all"), F.sum(F.col(f"_{name}") ** 2 / n).alias(f"{name}_spread")]
    totals = hosts.agg(*sums)
    docs, count = F.col("docs"), F.col("hosts")
    weights = []
    for name in rules:
        mean = F.col(f"{name}_all") / docs
        between = F.col(f"{name}_spread") - docs * mean * mean
        chance = mean * (1 - mean)
        # Method of moments: the variance of the hosts' true rates, with each host weighted by its documents.
        variance = F.try_divide(between - (count - 1) * chance, docs - F.col("squares") / docs - (count - 1))
        weight = F.when(variance > 0, chance / variance - 1).otherwise(MOST_WEIGHT)
        weights += [mean.alias(f"{name}_mean"),
                    F.greatest(F.lit(LEAST_WEIGHT), F.least(F.lit(MOST_WEIGHT), weight)).alias(f"{name}_weight")]
    prior = totals.select(*weights).first()
    rates = [((F.col(f"_{name}") + F.lit(prior[f"{name}_mean"]) * F.lit(prior[f"{name}_weight"]))
              / (n + F.lit(prior[f"{name}_weight"]))).alias(f"{name}_rate") for name in rules]
    judged = hosts.select("host", "n_docs", *rates)
    good = F.lit(True)
    for name in rules:
        good &= F.col(f"{name}_rate") <= HOST_LIMITS[name]
    return judged.withColumn("host_kept", good)


def apply_host_rules(docs: DataFrame, host: str = "source") -> DataFrame:
    """One row per row of ``docs`` (doc_id, text and the column named by ``host``).

    Returns doc_id, the measures, base_failed, host_kept and kept, which is true where neither the document nor its
    host failed.
    """
    spark = docs.sparkSession
    path = run_folder(spark, "measures")
    measure(docs, host).write.parquet(path)
    measured = spark.read.parquet(path)
    bad = host_verdicts(measured).where("NOT host_kept").select(F.col("host").alias("_host"),
                                                                F.lit(False).alias("host_kept"))
    same = F.col("host").eqNullSafe(F.col("_host"))
    if bad.limit(BROADCAST_ROW_LIMIT + 1).count() <= BROADCAST_ROW_LIMIT:
        judged = measured.join(F.broadcast(bad), same, "left")
    else:
        salted = bad.withColumn("_salt", F.explode(F.sequence(F.lit(0), F.lit(SALTS - 1))))
        judged = (measured.withColumn("_deal", F.pmod(F.xxhash64("doc_id"), F.lit(SALTS)).cast("int"))
                  .join(salted, same & (F.col("_deal") == F.col("_salt")), "left"))
    host_kept = F.coalesce("host_kept", F.lit(True))
    base = _failures()["base"]
    return judged.select("doc_id", *MEASURES, base.alias("base_failed"), host_kept.alias("host_kept"),
                         (~base & host_kept).alias("kept"))
