"""Removing phrases that stand earlier in the corpus, with Aho-Corasick automata.

Equal windows of `length` words have the same smallest hash among their shorter runs of
words.  Neighbouring windows mostly share that run, so a document falls into passages of a
few windows, each with a key.  Only windows under one key can be equal.

1. Keys that occur once are done: nothing in their passages recurs.
2. One copy of each different passage, the first, goes to its key's shard.  There, windows
   that stand in several places are confirmed word by word and compiled into an automaton.
3. All passages of the shard stream through its automaton, which names every place of every
   confirmed window.  Those that stand earlier elsewhere mark their words.
4. Later copies of a passage share their first one's words, so all their windows recur.

Keys with more than `most` different passages are spread by the hash of every window.  So no
shard receives a hot key whole.
"""

from __future__ import annotations

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tasktrail.llm.bpe import packed
from tasktrail.llm.bytetext import SpanHashes, gather, text_chunks
from tasktrail.llm.words import RunHashes, word_spans
from tasktrail.session import new_run_dir

_PLACE = np.uint64((1 << 31) - 1)
_SURROGATES = 0xD800


def _smallest(values: np.ndarray, width: int) -> np.ndarray:
    """The smallest of each `width` neighbouring values."""
    return np.lib.stride_tricks.sliding_window_view(values, width).min(1) if len(values) >= width else values[:0]


def _words_of(data: np.ndarray, offsets: np.ndarray):
    """Starts, ends and hashes of all words, and each text's first word."""
    starts, ends = word_spans(data, offsets)
    return starts, ends, RunHashes(SpanHashes(data).of(starts, ends)), np.searchsorted(starts, offsets)


def _passages(length: int):
    run_length = max(length // 5, 1)

    def run(batches):
        for batch in batches:
            for first, _, data, offsets in text_chunks(batch):
                starts, _, hashes, bounds = _words_of(data, offsets)
                windows = gather(bounds[:-1], np.maximum(np.diff(bounds) - length + 1, 0))
                if not len(windows):
                    continue
                # The low bits hold the place, so a minimum also tells where it stands.
                runs = hashes.windows(run_length)
                least = _smallest(runs & ~_PLACE | np.arange(len(runs), dtype=np.uint64), length - run_length + 1)
                anchors = (least[windows] & _PLACE).astype(np.int64)
                keys = runs[anchors]
                fresh = np.append(True, (keys[1:] != keys[:-1]) | (windows[1:] != windows[:-1] + 1))
                opened = np.flatnonzero(fresh)
                since = np.arange(len(windows)) - opened[np.cumsum(fresh) - 1]
                at = np.flatnonzero(since % length == 0)
                count = np.diff(np.append(at, len(windows)))
                begin = windows[at]
                row = np.searchsorted(bounds, begin, "right") - 1
                yield pa.RecordBatch.from_arrays(
                    [batch.column("doc").take(pa.array(first + row)), pa.array(keys[at].view(np.int64)),
                     pa.array(hashes.of(begin, begin + count + length - 1).view(np.int64)),
                     pa.array((begin - bounds[row]).astype(np.int32)), pa.array(count.astype(np.int16)),
                     pa.array(anchors[at] != anchors[at + count - 1])],
                    ["doc", "key", "content", "start", "count", "several"])
    return run


def _cut(length: int):
    """The asked-for passages of each document, as words, or if hot as their windows' hashes."""
    def run(batches):
        for batch in batches:
            asked_of = batch.column("asked")
            for first, end, data, offsets in text_chunks(batch):
                if asked_of.slice(first, end - first).null_count == end - first:
                    continue
                starts, ends, hashes, bounds = _words_of(data, offsets)
                docs, keys, begins, words, windows = [], [], [], [], []
                for row in range(end - first):
                    doc = batch.column("doc")[first + row].as_py()
                    for x in asked_of[first + row].as_py() or ():
                        a = int(bounds[row]) + x["start"]
                        b = a + x["count"] + length - 1
                        docs.append(doc)
                        keys.append(x["key"])
                        begins.append(x["start"])
                        if x["hot"]:
                            words.append(None)
                            own = np.arange(a, a + x["count"])
                            windows.append(hashes.of(own, own + length).view(np.int64))
                        else:
                            words.append(b" ".join(data[s:e].tobytes() for s, e in zip(starts[a:b].tolist(), ends[a:b].tolist())))
                            windows.append(None)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(docs, pa.int64()), pa.array(keys, pa.int64()), pa.array(begins, pa.int32()),
                     pa.array(words, pa.binary()), pa.array(windows, pa.list_(pa.int64()))],
                    ["doc", "key", "start", "words", "windows"])
    return run


def _located(rows: list[dict], length: int):
    """Windows of these passages that also stand earlier among them: doc, start of each run, count."""
    rows.sort(key=lambda r: (r["doc"], r["start"]))
    symbols: dict[bytes, str] = {}
    texts = []
    for row in rows:  # each word is one character, so a window is a short string
        words = row["words"].split(b" ")
        for word in words:
            if word not in symbols:
                code = len(symbols)
                symbols[word] = chr(code if code < _SURROGATES else code + 0x800)
        texts.append("".join(map(symbols.__getitem__, words)))
    firsts: dict[str, tuple[int, int]] = {}
    automaton = ahocorasick.Automaton()
    for row, text in zip(rows, texts):
        for at in range(len(text) - length + 1):
            window, place = text[at:at + length], (row["doc"], row["start"] + at)
            if firsts.setdefault(window, place) != place:
                automaton.add_word(window, firsts[window])
    if not len(automaton):
        return
    automaton.make_automaton()
    for row, text in zip(rows, texts):
        opened = before = None
        for end, first in automaton.iter(text):
            at = row["start"] + end - length + 1
            if first == (row["doc"], at):
                continue
            if before is None or at != before + 1:
                if before is not None:
                    yield row["doc"], opened, before - opened + 1
                opened = at
            before = at
        if before is not None:
            yield row["doc"], opened, before - opened + 1


def _shard(length: int, limit: int = 1 << 20):
    """Repeated windows among the passages of each key; rows come in order of the key."""
    def run(batches):
        def found(rows):
            ranges = list(_located(rows, length))
            return pa.RecordBatch.from_arrays(
                [pa.array([r[k] for r in ranges], kind) for k, kind in enumerate((pa.int64(), pa.int32(), pa.int32()))],
                ["doc", "start", "count"])

        held, size = [], 0
        for batch in batches:
            for row in batch.to_pylist():
                if size > limit and row["key"] != held[-1]["key"]:
                    yield found(held)
                    held, size = [], 0
                held.append(row)
                size += len(row["words"])
        if held:
            yield found(held)
    return run


def _drop(length: int):
    """Texts without the words that the given ranges of windows cover."""
    def run(batches):
        for batch in batches:
            ranges = batch.column("ranges")
            for first, end, data, offsets in text_chunks(batch):
                starts, ends = word_spans(data, offsets)
                bounds = np.searchsorted(starts, offsets)
                marks = np.zeros(len(starts) + 1, np.int64)
                own = ranges.slice(first, end - first)
                if own.null_count < len(own):
                    values = own.flatten()
                    lengths = own.value_lengths().fill_null(0).to_numpy()
                    begin = values.field("start").to_numpy() + np.repeat(bounds[:-1], lengths)
                    np.add.at(marks, begin, 1)
                    np.add.at(marks, begin + values.field("count").to_numpy() + length - 1, -1)
                kept = np.cumsum(marks[:-1]) == 0
                # A kept word takes the byte after it along, which becomes the blank between words.
                sizes = (ends - starts + 1)[kept]
                out = np.append(data, np.uint8(0x20))[gather(starts[kept], sizes)]
                stops = np.cumsum(sizes)
                out[stops - 1] = 0x20
                words = np.append(0, np.cumsum(kept))[bounds]
                filled = np.diff(words) > 0
                stays = np.ones(len(out), bool)
                stays[stops[words[1:][filled] - 1] - 1] = False
                bytes_to = np.append(0, stops)[words] - np.append(0, np.cumsum(filled))
                yield pa.RecordBatch.from_arrays(
                    [batch.column("doc").slice(first, end - first), pa.array(np.diff(bounds)),
                     pa.array(np.diff(bounds) - np.diff(words)), packed(out[stays], bytes_to, pa.string())],
                    ["doc", "n_words", "n_removed", "kept"])
    return run


def drop_repeated_phrases(docs: DataFrame, key: str = "doc_id", text: str = "text",
                          length: int = 20, most: int = 2000) -> DataFrame:
    """Per document: key, n_words, n_removed and `kept`, its other words joined by single blanks.

    A word goes if a window of `length` words covers it that also starts earlier: in a document
    of a smaller key, or further up in the same one.  So the first copy always stays.  Windows
    are judged on the texts as given; words are parted by ASCII white space and compare exactly.
    Null, empty and blank texts have no words.  Rows with a null key are returned whole and are
    not compared.  Rows that share a key must share their text; they count as one document and
    each gets its result.  `key` must be an integer; other columns are ignored.
    """
    spark = docs.sparkSession
    folder = new_run_dir(spark, "repeated-phrases")
    texts = docs.select(F.col(key).cast("bigint").alias("doc"), F.col(text).alias("text"))
    (texts.where("doc is not null")
     .mapInArrow(_passages(length), "doc bigint, key bigint, content bigint, start int, count smallint, several boolean")
     .write.parquet(f"{folder}/passages"))
    passages = spark.read.parquet(f"{folder}/passages")

    again = passages.groupBy("key").agg(F.count("*").alias("n"), F.max("several").alias("several")).where(
        "n > 1 or several").select("key")
    passages.join(again, "key", "left_semi").write.parquet(f"{folder}/candidates")
    candidates = spark.read.parquet(f"{folder}/candidates")

    place = F.struct("doc", "start", "count")
    contents = candidates.groupBy("key", "content").agg(
        F.min(place).alias("first"), (F.min(place) < F.max(place)).alias("copied"), F.max("several").alias("several"))
    contents.where("copied or several").write.parquet(f"{folder}/copied")
    recurring = (contents.groupBy("key").agg(F.count("*").alias("kinds"), F.max("several").alias("several"))
                 .where("kinds > 1 or several").select("key", (F.col("kinds") > most).alias("hot")))
    asked = (contents.join(recurring, "key").groupBy("first.doc")
             .agg(F.collect_list(F.struct("key", "first.start", "first.count", "hot")).alias("asked")))
    (texts.join(asked, "doc")
     .mapInArrow(_cut(length), "doc bigint, key bigint, start int, words binary, windows array<bigint>")
     .write.parquet(f"{folder}/cut"))
    cut = spark.read.parquet(f"{folder}/cut")

    located = (cut.where("words is not null").select("doc", "key", "start", "words")
               .repartition("key").sortWithinPartitions("key")
               .mapInArrow(_shard(length), "doc bigint, start int, count int"))
    windows = cut.where("windows is not null").select(
        "doc", "start", F.posexplode("windows").alias("shift", "window")).select(
        "window", F.struct("doc", (F.col("start") + F.col("shift")).alias("start")).alias("at"))
    firsts = windows.groupBy("window").agg(F.min("at").alias("first"), F.max("at").alias("last")).where("first < last")
    spread = windows.join(firsts, "window").where("at > first").select("at.doc", "at.start", F.lit(1).alias("count"))
    copies = spark.read.parquet(f"{folder}/copied").where("copied").select("key", "content", "first")
    later = candidates.join(copies, ["key", "content"]).where(place > F.col("first")).select("doc", "start", F.col("count").cast("int"))
    ranges = (located.union(spread).union(later)
              .groupBy("doc").agg(F.collect_list(F.struct("start", "count")).alias("ranges")))
    return (texts.join(ranges, "doc", "left")
            .mapInArrow(_drop(length), "doc bigint, n_words bigint, n_removed bigint, kept string")
            .withColumnRenamed("doc", key))
