"""Removing long passages that occur more than once, across and within documents.

Equal strings of `length` bytes have the same smallest hash among their shorter windows.
Neighbouring starts mostly share that smallest window, so a document falls into segments,
about one per hundred bytes or more, each with a key.  Only strings under one key can be equal.

1. Segments whose key occurs once are done: nothing in them repeats.  (A segment of periodic
   text holds its key's window several times, and stays.)
2. Segments whose whole content occurs again repeat throughout.  They are counted, not compared.
3. Of the rest, one copy of each content goes to its key's task.  A two-stage suffix sort of
   the contents there puts equal strings side by side.
4. Keys with more than `most` different contents are spread by the hash of every string, and
   those are counted.  So no task receives a hot key whole.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tasktrail.llm.bpe import packed
from tasktrail.llm.bytetext import SpanHashes, gather, text_chunks
from tasktrail.llm.suffixes import repeated_starts
from tasktrail.session import new_run_dir

_GRAM = 64


def _window_minima(values: np.ndarray, width: int) -> np.ndarray:
    """The smallest of each `width` neighbouring values, by the first one's place."""
    span = 1
    while 2 * span <= width:
        values = np.minimum(values[:-span], values[span:])
        span *= 2
    rest = width - span
    return np.minimum(values[:len(values) - rest], values[rest:]) if rest else values


def _segments(length: int):
    gram = min(_GRAM, length)

    def run(batches):
        for batch in batches:
            for first, end, data, offsets in text_chunks(batch, limit=1 << 20):
                if len(data) < length:
                    continue
                hashes = SpanHashes(data)
                grams = hashes.windows(gram)
                # The low bits hold the place, so a minimum also tells where it stands.
                low = np.uint64((1 << len(grams).bit_length()) - 1)
                smallest = _window_minima(grams & ~low | np.arange(len(grams), dtype=np.uint64),
                                          length - gram + 1)
                starts = gather(offsets[:-1], np.maximum(np.diff(offsets) - length + 1, 0))
                if not len(starts):
                    continue
                anchors = (smallest[starts] & low).astype(np.int64)
                keys = grams[anchors]
                fresh = np.ones(len(starts), bool)
                fresh[1:] = (keys[1:] != keys[:-1]) | (starts[1:] != starts[:-1] + 1)
                run_first = np.flatnonzero(fresh)
                place = np.arange(len(starts)) - np.repeat(run_first, np.diff(np.append(run_first, len(starts))))
                at = np.flatnonzero(place % length == 0)
                count = np.diff(np.append(at, len(starts)))
                begin = starts[at]
                row = np.searchsorted(offsets, begin, "right") - 1
                several = anchors[at] != anchors[at + count - 1]
                content = hashes.of(begin, begin + count + length - 1)
                yield pa.RecordBatch.from_arrays(
                    [batch.column("doc").take(pa.array(first + row)), pa.array(keys[at].view(np.int64)),
                     pa.array(content.view(np.int64)), pa.array((begin - offsets[row]).astype(np.int32)),
                     pa.array(count.astype(np.int32)), pa.array(several)],
                    ["doc", "key", "content", "start", "count", "several"])
    return run


def _cut(length: int):
    """One row per asked-for segment of each document: its text, or if hot its strings' hashes."""
    def run(batches):
        for batch in batches:
            texts = batch.column("text").cast(pa.binary())
            for row, asked in enumerate(batch.column("asked").to_pylist()):
                if not asked:
                    continue
                text = texts[row].as_py() or b""
                doc = batch.column("doc")[row].as_py()
                cuts = [text[x["start"]:x["start"] + x["count"] + length - 1] for x in asked]
                hashes = [SpanHashes(np.frombuffer(c, np.uint8)).windows(length).view(np.int64)
                          if x["hot"] else None for c, x in zip(cuts, asked)]
                yield pa.RecordBatch.from_arrays(
                    [pa.array([doc] * len(cuts), pa.int64()), pa.array([x["key"] for x in asked], pa.int64()),
                     pa.array([x["start"] for x in asked], pa.int32()),
                     pa.array([x["copies"] for x in asked], pa.int64()),
                     pa.array([None if x["hot"] else c for c, x in zip(cuts, asked)], pa.binary()),
                     pa.array(hashes, pa.list_(pa.int64()))],
                    ["doc", "key", "start", "copies", "body", "hashes"])
    return run


def _compare(length: int, limit: int = 1 << 20):
    """Ranges of repeated starts among the segments of each key; rows come in order of the key."""
    def ranges(rows):
        for row, repeated in zip(rows, repeated_starts([r["body"] for r in rows], length)):
            if row["copies"] == 1:  # the others repeat as a whole
                edges = np.flatnonzero(np.diff(np.concatenate([[0], repeated, [0]])))
                for a, b in edges.reshape(-1, 2).tolist():
                    yield {"doc": row["doc"], "start": row["start"] + a, "count": b - a}

    schema = pa.schema([("doc", pa.int64()), ("start", pa.int32()), ("count", pa.int32())])

    def run(batches):
        held, size = [], 0
        for batch in batches:
            for row in batch.to_pylist():
                if size > limit and row["key"] != held[-1]["key"]:
                    yield pa.RecordBatch.from_pylist(list(ranges(held)), schema)
                    held, size = [], 0
                held.append(row)
                size += len(row["body"])
        if held:
            yield pa.RecordBatch.from_pylist(list(ranges(held)), schema)
    return run


def _drop(length: int):
    """Texts without the bytes that the given ranges of starts cover."""
    def run(batches):
        for batch in batches:
            for first, end, data, offsets in text_chunks(batch):
                marks = np.zeros(len(data) + 1, np.int64)
                for row, found in enumerate(batch.column("ranges").slice(first, end - first)):
                    if found.is_valid and len(found.values):
                        start = found.values.field("start").to_numpy() + offsets[row]
                        np.add.at(marks, start, 1)
                        np.add.at(marks, start + found.values.field("count").to_numpy() + length - 1, -1)
                gone = np.cumsum(marks[:-1]) > 0
                opens = gone.copy()
                opens[1:] &= ~gone[:-1]
                opens[offsets[:-1][offsets[:-1] < len(data)]] |= gone[offsets[:-1][offsets[:-1] < len(data)]]
                total = lambda flags: np.append(0, np.cumsum(flags))[offsets]
                yield pa.RecordBatch.from_arrays(
                    [batch.column("doc").slice(first, end - first), pa.array(np.diff(offsets)),
                     pa.array(np.diff(total(gone))), pa.array(np.diff(total(opens))),
                     packed(data[~gone], total(~gone))], ["doc", "n_bytes", "n_removed", "n_spans", "kept"])
    return run


def drop_repeated_passages(docs: DataFrame, key: str = "doc_id", text: str = "text",
                           length: int = 400, most: int = 2000) -> DataFrame:
    """Per document: key, n_bytes, n_removed, n_spans and `kept`, its UTF-8 bytes without repeats.

    A byte goes if a string of `length` bytes that also starts elsewhere covers it, in the
    texts as given; every copy goes, the first included.  n_spans counts the removed runs.
    Null and empty texts have no bytes.  Rows with a null key are returned whole and are not
    compared.  Repeated rows count as copies of each other; rows that share a key must share
    their text.  `key` must be an integer; other columns are ignored.
    """
    spark = docs.sparkSession
    folder = new_run_dir(spark, "repeated-passages")
    texts = docs.select(F.col(key).cast("bigint").alias("doc"), F.col(text).alias("text"))
    (texts.where("doc is not null")
     .mapInArrow(_segments(length), "doc bigint, key bigint, content bigint, start int, count int, several boolean")
     .write.parquet(f"{folder}/segments"))
    segments = spark.read.parquet(f"{folder}/segments")
    again = segments.groupBy("key").agg(F.count("*").alias("n"), F.max("several").alias("several")).where(
        "n > 1 or several").select("key")
    segments.join(again, "key", "left_semi").write.parquet(f"{folder}/candidates")
    candidates = spark.read.parquet(f"{folder}/candidates")

    contents = candidates.groupBy("key", "content").agg(
        F.count("*").alias("copies"), F.min(F.struct("doc", "start", "count")).alias("at"),
        F.max("several").alias("several"))
    mixed = (contents.groupBy("key").agg(F.count("*").alias("kinds"), F.min("copies").alias("fewest"),
                                           F.max("several").alias("several"))
             .where("(kinds > 1 or several) and fewest = 1").select("key", (F.col("kinds") > most).alias("hot")))
    asked = (contents.join(mixed, "key").select("at.*", "key", "copies", "hot")
             .groupBy("doc").agg(F.collect_list(F.struct("key", "start", "count", "copies", "hot")).alias("asked")))
    (texts.join(asked, "doc", "left")
     .mapInArrow(_cut(length), "doc bigint, key bigint, start int, copies bigint, body binary, hashes array<bigint>")
     .write.parquet(f"{folder}/bodies"))
    bodies = spark.read.parquet(f"{folder}/bodies")

    compared = (bodies.where("body is not null").select("doc", "key", "start", "copies", "body")
                .repartition("key").sortWithinPartitions("key")
                .mapInArrow(_compare(length), "doc bigint, start int, count int"))
    strings = bodies.where("hashes is not null").select(
        "doc", "start", "copies", "key", F.posexplode("hashes").alias("shift", "string"))
    counted = (strings.groupBy("key", "string")
               .agg(F.sum(F.col("copies")).alias("n")).where("n > 1").select("key", "string"))
    spread = (strings.where("copies = 1").join(counted, ["key", "string"], "left_semi")
              .select("doc", (F.col("start") + F.col("shift")).alias("start"), F.lit(1).alias("count")))
    whole = candidates.join(contents.where("copies > 1").select("key", "content"), ["key", "content"],
                            "left_semi").select("doc", "start", "count")
    ranges = (compared.union(spread).union(whole)
              .groupBy("doc").agg(F.collect_list(F.struct("start", "count")).alias("ranges")))
    return (texts.join(ranges, "doc", "left")
            .mapInArrow(_drop(length), "doc bigint, n_bytes bigint, n_removed bigint, n_spans bigint, kept binary")
            .withColumnRenamed("doc", key))
