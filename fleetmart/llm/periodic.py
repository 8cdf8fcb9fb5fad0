"""Runs of repeated words in texts: stretches that repeat one passage at least four times in a row.

A run is a stretch of words with smallest period q, so that words q apart are identical, which is at least 4 * q and at
least 6 words long and cannot be extended on either side. Loops of a crawler or of a language model look like that.

The work is tiled by scale. Periods are dealt into octaves (1, 2 to 3, 4 to 7, ...). For each octave a text is cut into
overlapping tiles whose size is a multiple of the octave's periods. A tile is solved on its own: at boundaries three
times the octave's smallest period apart, Z-functions of the words after and before the boundary tell how far every
period of the octave reaches. What reaches the end of its view is a fragment. Fragments are brought together by
document and period and stitched where they overlap by a period. So a long text is spread over many tasks, and no task
holds more than a few periods of it at a time.

Only stretches in which every group of three words occurred shortly before can hold a run; other parts get no tiles.

NULL texts have no words. Rows that repeat a doc_id and a text all get their runs. An empty table gives an empty result.
"""

from __future__ import annotations

from array import array
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fleetmart.llm.rows import text_key
from fleetmart.llm.words import mix, text_bytes
from fleetmart.session import run_folder

REPEATS = 4
LEAST_WORDS = 6
TILE_WORDS = 8192
BATCH_BYTES = 8 << 20
_SCANNED = pa.schema([("doc_id", pa.int64()), ("text_key", pa.int64()), ("words", pa.string()), ("n_words", pa.int64()),
                      ("tiled", pa.bool_()), ("scale", pa.int64()), ("first", pa.int64()), ("boundaries", pa.int64()),
                      ("tile", pa.binary())])
_ROW = "doc_id long, text_key long, words string, n_words long, tiled boolean, scale long, first long, " \
       "boundaries long, tile binary"
_FRAGMENT = "doc_id long, text_key long, period long, start long, stop long"
_RUNS = "array<struct<start: bigint, length: bigint, period: bigint>>"


def _since_last(words: np.ndarray) -> np.ndarray:
    """For each place, how many words ago the same three words began before; the number of words if they did not."""
    parts = words.astype(np.uint64)
    threes = mix(mix(mix(parts[:-2]) + parts[1:-1]) + parts[2:])
    order = np.argsort(threes, kind="stable")
    same = np.flatnonzero(threes[order[1:]] == threes[order[:-1]])
    since = np.full(len(threes), len(words))
    since[order[same + 1]] = order[same + 1] - order[same]
    return since


def _stretches(near: np.ndarray, least: int) -> list[tuple[int, int]]:
    """Where ``near`` holds at least ``least`` times in a row."""
    edges = np.flatnonzero(np.diff(near, prepend=False, append=False))
    starts, stops = edges[::2], edges[1::2]
    long = stops - starts >= least
    return list(zip(starts[long].tolist(), stops[long].tolist()))


def tiles(words: np.ndarray) -> Iterator[tuple[int, int, int, np.ndarray]]:
    """Tiles of a text that can hold runs: smallest period, first boundary, number of boundaries and words."""
    count = len(words)
    if count < LEAST_WORDS:
        return
    since = _since_last(words)
    longest = max((stop - start for start, stop in _stretches(since < count, 3)), default=0)
    scale = 1
    while longest >= max(3, 3 * scale - 2) and REPEATS * scale <= count:
        step = 3 * scale
        for start, stop in _stretches(since < 2 * scale, max(3, step - 2)):
            start, stop = max(0, start - 2 * scale + 1), stop + 2
            per_tile = max(1, TILE_WORDS // step)
            for first in range(start, stop, step * per_tile):
                boundaries = min(per_tile, -((first - stop) // step))
                last = first + step * (boundaries - 1)
                yield scale, first, boundaries, words[max(0, first - step):last + 5 * scale]
        scale *= 2


def z_function(words: array, count: int) -> np.ndarray:
    """How many words the whole of ``words`` has in common with its rest from each of the first ``count`` places on."""
    size = len(words)
    common = [0] * count
    left = right = 0
    for place in range(1, count):
        length = 0
        if place < right:
            length = common[place - left]
            if length < right - place:
                common[place] = length
                continue
            length = right - place
        while place + length < size and words[length] == words[place + length]:
            length += 1
        left, right = place, place + length
        common[place] = length
    return np.array(common)


def fragments(scale: int, first: int, boundaries: int, tile: np.ndarray, count: int) -> list[tuple[int, int, int]]:
    """Period, start and stop of what repeats in a tile: whole runs, and stretches that go on beyond the view.

    ``count`` is the number of words of the text. Periods that are a multiple of a smaller one are left out.
    """
    step, origin = 3 * scale, max(0, first - 3 * scale)
    found = []
    for boundary in range(first, first + step * boundaries, step):
        low, high = max(0, boundary - step), min(count, boundary + 5 * scale)
        view = array("I", tile[low - origin:high - origin].tobytes())
        before = boundary - low
        most = min(2 * scale - 1, len(view) - before)
        if most < scale:
            continue
        after = z_function(view[before:], most + 1)[1:] if most < len(view) - before else np.append(
            z_function(view[before:], most)[1:], 0)
        mirrored = view[:before + most][::-1]
        shared = z_function(view[:before][::-1] + array("I", [0xFFFFFFFF]) + mirrored, before + 1 + most)
        back = shared[before + 1:][::-1]
        periods = np.arange(1, most + 1)
        starts, stops = boundary - back, boundary + periods + after
        cut = ((starts == low) & (low > 0)) | ((stops == high) & (high < count))
        kept = (periods >= scale) & (cut | (stops - starts >= np.maximum(LEAST_WORDS, REPEATS * periods)))
        if not kept.any():
            continue
        roots = stops - starts >= (stops - starts)[kept].min()
        for root in range(1, most // 2 + 1):
            if roots[root - 1]:
                multiples = slice(2 * root - 1, None, root)
                inside = (starts[multiples] >= starts[root - 1]) & (stops[multiples] <= stops[root - 1])
                kept[multiples] &= ~inside
                roots[multiples] &= ~inside
        found.extend(zip(periods[kept].tolist(), starts[kept].tolist(), stops[kept].tolist()))
    return found


def _scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One row per text with its words, and one per tile."""
    for batch in batches:
        rows, size = [], 0
        for doc_id, key, text in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist(),
                                     text_bytes(batch.column(2))):
            words = text.split()
            numbers = {word: i for i, word in enumerate(dict.fromkeys(words))}
            places = np.fromiter(map(numbers.__getitem__, words), dtype=np.uint32, count=len(words))
            tiled = False
            for scale, first, boundaries, tile in tiles(places):
                tiled = True
                rows.append((doc_id, key, None, len(words), None, scale, first, boundaries, tile.tobytes()))
                size += tile.nbytes
                if size > BATCH_BYTES:
                    yield _batch(rows, _SCANNED)
                    rows, size = [], 0
            rows.append((doc_id, key, b" ".join(words).decode(), len(words), tiled, None, None, None, None))
            size += len(text)
            if size > BATCH_BYTES:
                yield _batch(rows, _SCANNED)
                rows, size = [], 0
        if rows:
            yield _batch(rows, _SCANNED)


def _batch(rows: list[tuple], schema: pa.Schema) -> pa.RecordBatch:
    columns = list(zip(*rows)) or [()] * len(schema)
    return pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(columns, schema)], schema=schema)


def _solve(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    kinds = pa.schema([(name, pa.int64()) for name in ("doc_id", "text_key", "period", "start", "stop")])
    for batch in batches:
        rows: list[tuple] = []
        for doc_id, key, count, scale, first, boundaries, tile in zip(*(c.to_pylist() for c in batch.columns)):
            words = np.frombuffer(tile, dtype=np.uint32)
            rows.extend((doc_id, key, *f) for f in fragments(scale, first, boundaries, words, count))
        yield _batch(rows, kinds)


def _stitched(found: DataFrame) -> DataFrame:
    """Whole runs from the fragments of all tiles: doc_id, text_key, start, length, period."""
    in_text = Window.partitionBy("doc_id", "text_key", "period").orderBy("start", "stop")
    reached = F.max("stop").over(in_text.rowsBetween(Window.unboundedPreceding, -1))
    joined = (found.distinct()
              .withColumn("_new", (F.coalesce(reached, F.lit(0)) < F.col("start") + F.col("period")).cast("int"))
              .withColumn("_run", F.sum("_new").over(in_text))
              .groupBy("doc_id", "text_key", "period", "_run").agg(F.min("start").alias("start"),
                                                                   F.max("stop").alias("stop")))
    length = F.col("stop") - F.col("start")
    return (joined.where(length >= F.greatest(F.lit(LEAST_WORDS), REPEATS * F.col("period")))
            .groupBy("doc_id", "text_key", "start", length.alias("length")).agg(F.min("period").alias("period")))


def _collapse(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Drop the words of every run after its first period."""
    for batch in batches:
        texts = []
        for text, runs in zip(text_bytes(batch.column("text")), batch.column("runs").to_pylist()):
            words = text.split()
            kept = np.ones(len(words), dtype=bool)
            for run in runs:
                kept[run["start"] + run["period"]:run["start"] + run["length"]] = False
            texts.append(b" ".join([words[i] for i in np.flatnonzero(kept).tolist()]).decode())
        at = batch.schema.get_field_index("text")
        yield batch.set_column(at, "text", pa.array(texts, pa.string()))


def collapse_repeats(docs: DataFrame) -> DataFrame:
    """One row per row of ``docs`` (doc_id, text): doc_id, n_words, runs and text.

    runs has start, length and period of every run, by start and period, in words numbered from 0. text holds the words
    without those that any run contains after its first period, joined by one space.
    """
    path = run_folder(docs.sparkSession, "runs")
    (docs.select(F.col("doc_id").cast("long"), text_key().alias("text_key"), F.col("text").cast("string"))
     .mapInArrow(_scan, _ROW).write.option("compression", "zstd").parquet(path))
    scanned = docs.sparkSession.read.schema(_ROW).parquet(path)
    found = (scanned.where("scale IS NOT NULL")
             .select("doc_id", "text_key", "n_words", "scale", "first", "boundaries", "tile")
             .repartition("doc_id", "text_key", "scale", "first").mapInArrow(_solve, _FRAGMENT))
    runs = _stitched(found).groupBy(F.col("doc_id").alias("_id"), F.col("text_key").alias("_key")).agg(
        F.sort_array(F.collect_list(F.struct("start", "period", "length"))).alias("runs"))
    texts = scanned.where("scale IS NULL").withColumnRenamed("words", "text")
    none = F.array().cast(_RUNS)
    columns = ["doc_id", "n_words", "runs", "text"]
    tiled = (texts.where("tiled").join(runs, F.col("doc_id").eqNullSafe(F.col("_id"))
                                       & (F.col("text_key") == F.col("_key")), "left")
             .withColumn("runs", F.coalesce(F.transform("runs", lambda r: F.struct(r.start, r.length, r.period)), none))
             .select(columns))
    collapsed = tiled.mapInArrow(_collapse, f"doc_id long, n_words long, runs {_RUNS}, text string")
    return texts.where("NOT tiled").withColumn("runs", none).select(columns).unionByName(collapsed)


def run_digests(collapsed: DataFrame) -> DataFrame:
    """For each text of ``collapse_repeats`` its most often repeated run, and digests of all runs and of the text."""
    best = F.array_max(F.transform("runs", lambda r: F.struct(
        (r.length / r.period).alias("exponent"), (-r.start).alias("start"), (-r.period).alias("period"),
        r.length.alias("length"))))
    lines = F.transform("runs", lambda r: F.concat(F.concat_ws(",", r.start, r.length, r.period), F.lit("\n")))
    period = -F.col("_best.period")
    return collapsed.withColumn("_best", best).select(
        "doc_id", F.size("runs").cast("long").alias("n_runs"), (-F.col("_best.start")).alias("start"),
        F.col("_best.length").alias("length"), period.alias("period"),
        F.floor(F.lit(1000) * F.col("_best.length") / period).cast("long").alias("exponent_milli"),
        F.sha2(F.array_join(lines, ""), 256).alias("runs_sha256"), F.sha2("text", 256).alias("collapsed_sha256"))
