"""Scoring texts with a class-based bigram language model.

Every word belongs to one class, as in Brown clustering: the probability of a word after another is that of its class
after the other's class, times that of the word within its class. Classes are found by exchange clustering over all
training texts. Words start in classes dealt by their hash. In each round the classes before and after every word are
counted in all texts and summed by word, every word moves to the class where its neighbours are most likely, and the
table of class neighbours is counted anew. Words that move at once can get in each other's way, so after the first
rounds only every other word may move. It ends when the words that move have few of the tokens, or when the classes no
longer tell more about their neighbours than before.

A word that training texts do not have stands for all unseen words together. Its probability after each class is that
of words seen only once (Good-Turing), so the probabilities of all words and the unseen one add up to one.

The vocabulary is never in one place: chunks of documents send their distinct words with their neighbours' classes
to buckets of words, which answer each chunk with the total count and the class of each of its words.

NULL counts as empty; such a text has one token, the end of the text. Repeated rows count and are scored each.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import count

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetmart.llm import chunks
from fleetmart.llm.chunks import slices
from fleetmart.llm.words import text_bytes, word_hashes
from fleetmart.session import run_folder

CLASSES = 32
CHUNKS_PER_PARTITION = 1024
# A task writes and reads a row group in one piece, so that few chunks are in its memory however many it has.
FEW_ROWS = {"parquet.block.row.count.limit": 4}
FREE_ROUNDS = 3  # rounds in which all words may move
SETTLED = 0.03  # share of tokens whose words still move when the classes count as found
LEAST_GAIN = 1e-4  # share by which the information in class neighbours has to rise, for each half of the words
# Weight, in tokens, of the overall class frequencies in the transitions from one class.
PRIOR_TOKENS = 20.0
END, RARE = CLASSES, CLASSES + 1  # the class of the end of a text; that of words without a known class
STATES = CLASSES + 2
_END_WORD = np.uint64(1)
_ENCODED = ("chunk int, doc_ids array<bigint>, train binary, sizes binary, words binary, tokens binary, "
            "model array<double>")
_COUNTED = "bucket int, chunk int, words binary, classes binary, kinds binary, near binary, times binary"
_ANSWER = "chunk int, bucket int, counts binary, classes binary, model array<double>"


def _tokens(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """All words, upper-case ASCII letters lowered, with an end after each text; the number of tokens of each text."""
    words, counts = word_hashes([text.lower() for text in texts])
    return np.insert(words, np.cumsum(counts), _END_WORD), counts + 1


def _first_classes(words: np.ndarray) -> np.ndarray:
    return np.where(words == _END_WORD, END, words % np.uint64(CLASSES)).astype(np.uint8)


def _neighbours(states: np.ndarray, train: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The class before and, plus ``STATES``, the class after each training token."""
    previous = np.concatenate(([END], states[:-1]))
    following = np.concatenate((states[1:], [END]))
    return previous[train], following[train] + STATES


def _encode(table: pa.Table) -> pa.Table:
    """A chunk's distinct words and its tokens as places among them, with the class neighbours of the first classes."""
    tokens, sizes = _tokens(text_bytes(table["text"]))
    words, place = np.unique(tokens, return_inverse=True)
    train = table["train"].to_numpy()
    states = _first_classes(words)[place].astype(np.int64)
    inside = np.repeat(train, sizes)
    own = states[inside] * (2 * STATES)
    model = sum(np.bincount(own + near, minlength=2 * STATES**2) for near in _neighbours(states, inside))
    doc_ids = pa.array([table["doc_id"].to_pylist()], pa.list_(pa.int64()))
    return pa.table({"chunk": table["chunk"][:1], "doc_ids": doc_ids,
                     "train": [train.tobytes()], "sizes": [sizes.astype("<i8").tobytes()], "words": [words.tobytes()],
                     "tokens": [place.astype("<u4").tobytes()], "model": [model.astype(float).tolist()]})


def _encode_partition(chunk_bytes: int):
    """Cuts a partition into chunks as its rows come, so that no text has to move; numbers tell the chunks apart."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        waiting: list[pa.RecordBatch] = []
        size = number = 0

        def encoded() -> Iterator[pa.RecordBatch]:
            table = pa.Table.from_batches(waiting)
            if number >= CHUNKS_PER_PARTITION:
                raise ValueError("a partition holds too much text; repartition the documents")
            chunk = table["part"][0].as_py() * CHUNKS_PER_PARTITION + number
            table = table.append_column("chunk", pa.array([chunk] * len(table), pa.int32()))
            yield from _encode(table).combine_chunks().to_batches()

        for batch in batches:
            start = 0
            for row, length in enumerate(pc.binary_length(batch.column("text")).to_pylist(), 1):
                size += length
                if size >= chunk_bytes:
                    waiting.append(batch.slice(start, row - start))
                    yield from encoded()
                    waiting, start, size, number = [], row, 0, number + 1
            if start < batch.num_rows:
                waiting.append(batch.slice(start))
        if waiting:
            yield from encoded()
    return run


class _Chunk:
    """The tokens of an encoded chunk."""

    def __init__(self, table: pa.Table):
        def array(name: str, kind: str) -> np.ndarray:
            return np.frombuffer(table[name][0].as_py(), dtype=kind)

        self.number = table["chunk"][0].as_py()
        self.train, self.sizes = array("train", "?"), array("sizes", "<i8")
        self.words, self.tokens = array("words", "<u8"), array("tokens", "<u4")
        self.inside = np.repeat(self.train, self.sizes)


def _answered(answers: pa.Table, name: str, kind: str) -> np.ndarray:
    """One value per distinct word of a chunk, put together from the buckets' answers."""
    rows = sorted((b, v) for b, v in zip(answers["bucket"].to_pylist(), answers[name].to_pylist()) if v is not None)
    return np.frombuffer(b"".join(value for _, value in rows), dtype=kind)


def _count(bits: int):
    """A chunk's distinct words by bucket, with their classes and those of their neighbours in training texts."""
    def run(table: pa.Table, answers: pa.Table) -> pa.Table:
        chunk = _Chunk(table)
        words = chunk.words
        classes = _answered(answers, "classes", "u1") if answers.num_rows else _first_classes(words)
        word = chunk.tokens[chunk.inside].astype(np.int64) * (2 * STATES)
        near, times = np.unique(np.concatenate([word + side for side in _neighbours(
            classes[chunk.tokens].astype(np.int64), chunk.inside)]), return_counts=True)
        kinds = np.bincount(near // (2 * STATES), minlength=len(words)).astype(np.uint8)
        first = np.concatenate(([0], np.cumsum(kinds, dtype=np.int64)))
        near, times = (near % (2 * STATES)).astype(np.uint8), times.astype("<u4")
        rows = []
        for bucket, part in slices(words, bits):
            inside = slice(first[part.start], first[part.stop])
            rows.append((bucket, chunk.number, words[part].tobytes(), classes[part].tobytes(),
                         kinds[part].tobytes(), near[inside].tobytes(), times[inside].tobytes()))
        columns = list(zip(*rows))
        return pa.table([pa.array(c, pa.int32() if i < 2 else pa.binary()) for i, c in enumerate(columns)],
                        names=["bucket", "chunk", "words", "classes", "kinds", "near", "times"])
    return run


def _joined(column: pa.ChunkedArray, kind: str) -> np.ndarray:
    return np.frombuffer(b"".join(column.to_pylist()), dtype=kind)


def _exchange(likelihood: np.ndarray, number: int):
    """Moves each word of a bucket to its best class, and sends the classes to every chunk that has it.

    Total counts never change, so only the first round sends them.
    One more row has the class neighbours after the moves, the tokens of moved words, all tokens and all words.
    """
    def run(table: pa.Table) -> pa.Table:
        distinct, at, place = np.unique(_joined(table["words"], "<u8"), return_index=True, return_inverse=True)
        classes = _joined(table["classes"], "u1")[at]
        owner = np.repeat(place, _joined(table["kinds"], "u1"))
        near, times = _joined(table["near"], "u1"), _joined(table["times"], "<u4")
        order = np.argsort(owner, kind="stable")
        owner, near, times = owner[order], near[order], times[order]
        counts = np.zeros(len(distinct), dtype="<u8")
        model = np.zeros((STATES, 2 * STATES))
        moved = 0
        for low in range(0, len(distinct), 20_000):
            high = min(low + 20_000, len(distinct))
            part = slice(*np.searchsorted(owner, [low, high]))
            seen = np.bincount((owner[part] - low) * (2 * STATES) + near[part], times[part],
                               (high - low) * 2 * STATES).reshape(-1, 2 * STATES)
            words, old, total = distinct[low:high], classes[low:high], seen[:, :STATES].sum(axis=1)
            best = (seen @ likelihood).argmax(axis=1)
            stays = words == _END_WORD
            if number >= FREE_ROUNDS:
                stays |= (words >> np.uint64(8)) % np.uint64(2) == number % 2
            new = np.where(stays, old, best)
            moved += total[new != old].sum()
            model += (np.arange(STATES)[:, None] == new).astype(float) @ seen
            classes[low:high], counts[low:high] = new, total
        borders = np.cumsum([len(words) // 8 for words in table["words"].to_pylist()])[:-1]
        bucket = table["bucket"][0].as_py()
        rows = [(chunk, bucket, None if number else a.tobytes(), b.tobytes(), None) for chunk, a, b in
                zip(table["chunk"].to_pylist(), np.split(counts[place], borders), np.split(classes[place], borders))]
        rows.append((-1, bucket, None, None, [*model.ravel().tolist(), moved, counts.sum(), (counts > 0).sum()]))
        kinds = (pa.int32(), pa.int32(), pa.binary(), pa.binary(), pa.list_(pa.float64()))
        return pa.table([pa.array(column, kind) for column, kind in zip(zip(*rows), kinds)],
                        names=["chunk", "bucket", "counts", "classes", "model"])
    return run


def _likelihood(model: np.ndarray) -> np.ndarray:
    """For each neighbour class, first before then after, how much it speaks for each class."""
    sides = model.reshape(STATES, 2, STATES) + 0.1
    return np.log(sides / sides.sum(axis=2, keepdims=True)).reshape(STATES, -1)[:CLASSES].T


def _looked_up(chunk: _Chunk, answers: pa.Table) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """For every token of a chunk its training count, its class and the class before it."""
    counts = _answered(answers, "counts", "<u8")[chunk.tokens]
    classes = np.where(counts > 0, _answered(answers, "classes", "u1")[chunk.tokens], RARE).astype(np.int64)
    # A word seen once stands for the unseen ones, also as the word before.
    before = np.concatenate(([END], np.where(counts == 1, RARE, classes)[:-1]))
    before[np.cumsum(chunk.sizes)[:-1]] = END
    return counts, classes, before


def _transitions(table: pa.Table, answers: pa.Table) -> pa.Table:
    """Class bigrams of a chunk's training texts; the column of rare words counts words seen only once."""
    chunk = _Chunk(table)
    counts, classes, before = _looked_up(chunk, answers)
    pairs = before[chunk.inside] * STATES + classes[chunk.inside]
    once = before[chunk.inside & (counts == 1)] * STATES + RARE
    found = np.bincount(np.concatenate((pairs, once)), minlength=STATES * STATES).astype(float)
    return pa.table({"model": pa.array([found.tolist()], pa.list_(pa.float64()))})


def _log_probabilities(model: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """log10 of each class after each class, the last column for the unseen word; and tokens per class."""
    seen = model[:-2].reshape(STATES, STATES)
    known, once = seen[:, :RARE], seen[:, RARE]
    total = known.sum()
    per_class = known.sum(axis=0)
    after = known.sum(axis=1)
    unseen = (once + PRIOR_TOKENS * (once.sum() + 1) / (total + 2)) / (after + PRIOR_TOKENS * (total + 3) / (total + 2))
    prior = per_class / max(total, 1)
    known = (known + PRIOR_TOKENS * prior) / (after + PRIOR_TOKENS)[:, None] * (1 - unseen)[:, None]
    return np.log10(np.maximum(np.column_stack((known, unseen)), 1e-300)), np.maximum(per_class, 1)


def _score(model: np.ndarray):
    """Scores of a chunk's texts; ``model`` has the class bigrams, all training tokens and all their words."""
    def run(table: pa.Table, answers: pa.Table) -> pa.Table:
        chunk = _Chunk(table)
        counts, classes, before = _looked_up(chunk, answers)
        starts = np.cumsum(chunk.sizes) - chunk.sizes
        total, vocabulary = model[-2:]
        base = np.log10((counts + 1) / (total + vocabulary + 1))
        after, per_class = _log_probabilities(model)
        score = after[before, classes]
        known = counts > 0
        score[known] += np.log10(counts[known] / per_class[classes[known]])
        doc_ids = pa.array(table["doc_ids"][0].as_py(), pa.int64())
        return pa.table({"doc_id": doc_ids, "held_out": pa.array(~chunk.train),
                         "n_tokens": chunk.sizes, "n_known": np.add.reduceat(known.astype(np.int64), starts),
                         "train_tokens": np.full(len(starts), int(total)),
                         "base_score": np.add.reduceat(base, starts), "score": np.add.reduceat(score, starts)})
    return run


def _summed(rows: DataFrame) -> np.ndarray:
    """The sum of the arrays in column ``model``, which have a fixed size."""
    cells = rows.select(F.posexplode("model").alias("at", "value")).groupBy("at").agg(F.sum("value").alias("value"))
    return np.array([row.value for row in sorted(cells.collect())])


def _round_session(spark: SparkSession) -> SparkSession:
    """A session with the same settings that drops what was shuffled for a table once it is written.

    Each round shuffles all tokens. The setting is kept from other queries of the caller's session.
    """
    session = spark.newSession()
    for name, value in spark.conf.getAll.items():
        if session.conf.isModifiable(name):
            session.conf.set(name, value)
    session.conf.set("spark.sql.classic.shuffleDependency.fileCleanup.enabled", "true")
    return session


def _written(df: DataFrame, path: str, **options: int) -> DataFrame:
    df.write.options(compression="zstd", **options).parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def information(model: np.ndarray) -> float:
    """How much the classes tell about the classes next to them, per neighbour, in nats."""
    seen = model.reshape(STATES, 2, STATES)
    total = max(seen.sum(), 1)
    chance = seen.sum(axis=2, keepdims=True) * seen.sum(axis=0, keepdims=True) / np.maximum(
        seen.sum(axis=(0, 2), keepdims=True), 1)
    known = seen > 0
    return float((seen[known] * np.log(seen[known] / chance[known])).sum() / total)


def find_classes(encoded: DataFrame, bits: int, folder: str) -> tuple[DataFrame, np.ndarray]:
    """Counts and classes of each chunk's words, by bucket; and the number of training tokens and of their words."""
    model = _summed(encoded)
    texts = encoded.select("chunk", "train", "sizes", "words", "tokens").groupBy("chunk")
    answers = encoded.sparkSession.createDataFrame([], _ANSWER)
    gained: list[float] = []
    for number in count():
        counted = texts.cogroup(answers.select("chunk", "bucket", "classes").groupBy("chunk"))
        found = _written(counted.applyInArrow(_count(bits), _COUNTED).groupBy("bucket").applyInArrow(
            _exchange(_likelihood(model), number), _ANSWER), f"{folder}/{number}")
        answers = found.where("chunk >= 0").select("chunk", "bucket", "counts", "classes")
        if number == 0:
            totals = answers.withColumn("classes", F.lit(None).cast("binary"))
        *model, moved, total, words = _summed(found.where("chunk < 0"))
        model = np.array(model)
        gained.append(information(model))
        if number >= FREE_ROUNDS and (moved <= SETTLED * total or number >= FREE_ROUNDS + 2
                                      and gained[-1] <= gained[-3] * (1 + 2 * LEAST_GAIN)):
            break
    return totals.unionByName(answers.withColumn("counts", F.lit(None).cast("binary"))), np.array([total, words])


def score_texts(docs: DataFrame, train: Column) -> DataFrame:
    """Score every text of ``docs`` (doc_id, text), learning from the rows where ``train`` is true.

    Returns doc_id, held_out, n_tokens, n_known (tokens that occur in training texts), train_tokens, base_score (log10
    probability by smoothed word counts alone) and score (log10 probability by the class model).
    """
    rows = docs.select(F.col("doc_id").cast("long"), F.coalesce(F.col("text").cast("string"), F.lit("")).alias("text"),
                       F.coalesce(train, F.lit(False)).alias("train"))
    spark = docs.sparkSession
    folder = run_folder(spark, "classes")
    _, _, bits = chunks.in_chunks(rows)
    _written(rows.withColumn("part", F.spark_partition_id()).mapInArrow(_encode_partition(chunks.CHUNK_BYTES), _ENCODED),
             f"{folder}/texts", **FEW_ROWS)
    encoded = _round_session(spark).read.schema(_ENCODED).parquet(f"{folder}/texts")
    result = ("doc_id long, held_out boolean, n_tokens long, n_known long, train_tokens long, base_score double, "
              "score double")
    if encoded.isEmpty():
        return spark.createDataFrame([], result)
    found, sizes = find_classes(encoded, bits, folder)
    answers = _written(found, f"{folder}/classes")

    def by_chunk(session: SparkSession):
        stored = [session.read.schema(df.schema).parquet(f"{folder}/{name}").drop("model").groupBy("chunk")
                  for df, name in ((encoded, "texts"), (answers, "classes"))]
        return stored[0].cogroup(stored[1])

    bigrams = by_chunk(encoded.sparkSession).applyInArrow(_transitions, "model array<double>")
    return by_chunk(spark).applyInArrow(_score(np.concatenate((_summed(bigrams), sizes))), result)
