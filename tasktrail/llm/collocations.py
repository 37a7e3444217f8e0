"""Phrase collocations by dynamic itemset counting.

The texts are dealt to shards, which are scanned in a cycle, one after the other.  Words are
counted from the start.  A longer phrase is counted from the scan after both the phrase
without its last word and the one without its first word have reached the threshold, for one
full cycle.  So counts of all lengths grow side by side, and most phrases are never counted.

Which phrases have reached the threshold, and when, stands in a table of fixed size, three
slots a phrase.  Phrases that share slots can only start too early, never too late, and each
is still counted for exactly one cycle.  Every count carries one text that holds the phrase,
and in the end only that text is looked up to write out the phrase's words.
"""

from __future__ import annotations

import zlib
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tasktrail.llm.bytetext import SpanHashes, mix, text_chunks
from tasktrail.llm.words import word_spans
from tasktrail.session import new_run_dir

_PIECE_END = np.isin(np.arange(256), [*b".,;:!?", *range(0x0A, 0x0E)])
_BREAKS = _PIECE_END | np.isin(np.arange(256), [0x20, 0x09])
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32
_NEVER = 255
_SHIFTS = (0, 16, 32)
_PART = 1 << 16
_HELD = 1 << 21


def _phrases(batch: pa.RecordBatch, longest: int):
    """For each chunk of texts: lower-case bytes, word starts and ends, row of each word,
    words left in its piece, and for each length the hashes of the phrases at each word."""
    salt = batch.column("salt").to_numpy().view(np.uint64)
    for first, _, data, offsets in text_chunks(batch):
        starts, ends = word_spans(data, offsets, _BREAKS)
        if not len(starts):
            continue
        data = _LOWER[data]
        row = np.searchsorted(offsets, starts, "right") - 1
        ended = np.append(0, np.cumsum(_PIECE_END[data]))[starts]
        last = np.append(np.flatnonzero((ended[1:] != ended[:-1]) | (row[1:] != row[:-1])), len(starts) - 1)
        places = np.arange(len(starts))
        left = last[np.searchsorted(last, places)] - places + 1
        words = mix(SpanHashes(data).of(starts, ends) ^ salt[first + row])
        hashes = [words]
        for size in range(2, longest + 1):
            shorter = hashes[-1][:-1]
            hashes.append(mix(shorter * np.uint64(31) + words[size - 1:]) if len(shorter) else words[:0])
        yield data, starts, ends, first + row, left, hashes


def _reached_at(table: np.ndarray, hashes: np.ndarray) -> np.ndarray:
    """The scan by whose end each phrase had reached the threshold, at the latest."""
    slots = [table[(hashes >> np.uint64(shift) & np.uint64(len(table) - 1)).astype(np.int64)] for shift in _SHIFTS]
    return np.maximum.reduce(slots)


def _count(reached, step: int, cycle: int, longest: int):
    """Counts of the phrases whose cycle covers this scan: the scan that each began at, and a row that holds it.

    A label's word occurrences count as a phrase of their own, at row -1.
    """
    def run(batches):
        table = np.frombuffer(zlib.decompress(reached.value), np.uint8)
        held: list[tuple[np.ndarray, np.ndarray, np.ndarray]] = []
        totals: dict[int, int] = {}

        def flush():
            hashes, began, rows = (np.concatenate(part) for part in zip(*held))
            held.clear()
            unique, first, counts = np.unique(hashes, return_index=True, return_counts=True)
            return pa.RecordBatch.from_arrays(
                [pa.array(unique.view(np.int64)), pa.array(began[first]), pa.array(rows[first]), pa.array(counts)], names)

        names = ["phrase", "began", "row", "n"]
        for batch in batches:
            ids, salt = batch.column("row").to_numpy(), batch.column("salt").to_numpy()
            for _, _, _, row, left, hashes in _phrases(batch, longest):
                if step < cycle:
                    held.append((hashes[0], np.zeros(len(row), np.int16), ids[row]))
                    for key, n in zip(*map(np.ndarray.tolist, np.unique(salt[row], return_counts=True))):
                        totals[key] = totals.get(key, 0) + n
                for size in range(2, longest + 1):
                    part = _reached_at(table, hashes[size - 2]).astype(np.int16)
                    began = np.maximum(part[:-1], part[1:]) + 1
                    due = (left[:len(began)] >= size) & (began <= step) & (step < began + cycle)
                    if due.any():
                        held.append((hashes[size - 1][due], began[due], ids[row[:len(due)][due]]))
                if sum(len(part[0]) for part in held) >= _HELD:
                    yield flush()
        if held:
            yield flush()
        if totals:
            yield pa.RecordBatch.from_arrays(
                [pa.array(list(totals), pa.int64()), pa.array([0] * len(totals), pa.int16()),
                 pa.array([-1] * len(totals), pa.int64()), pa.array(list(totals.values()), pa.int64())], names)
    return run


def _slot_bits(table: pa.Table) -> pa.Table:
    """The given slots as one row of bits; all lie in one part of the table."""
    slots = table.column("slot").to_numpy()
    bits = np.zeros(_PART, bool)
    bits[slots % _PART] = True
    return pa.table({"part": pa.array([int(slots[0]) // _PART], pa.int32()),
                     "bits": pa.array([np.packbits(bits).tobytes()], pa.binary())})


def _name(longest: int):
    """The words of the phrases that each text is asked for."""
    def run(batches):
        for batch in batches:
            wanted = batch.column("wanted")
            asked = np.sort(wanted.flatten().to_numpy().view(np.uint64))
            found: dict[int, tuple[str, str, int]] = {}
            for data, starts, ends, row, left, hashes in _phrases(batch, longest):
                for size, own in enumerate(hashes, 1):
                    near = np.minimum(np.searchsorted(asked, own), len(asked) - 1)
                    places = np.flatnonzero((asked[near] == own) & (left[:len(own)] >= size))
                    unique, first = np.unique(own[places], return_index=True)
                    for phrase, place in zip(unique.view(np.int64).tolist(), places[first].tolist()):
                        text = b" ".join(data[a:b].tobytes() for a, b in zip(
                            starts[place:place + size].tolist(), ends[place:place + size].tolist()))
                        found[phrase] = batch.column("label")[int(row[place])].as_py(), text.decode(), size
            yield pa.RecordBatch.from_arrays(
                [pa.array(list(found), pa.int64()), pa.array([x[0] for x in found.values()], pa.string()),
                 pa.array([x[1] for x in found.values()], pa.string()), pa.array([x[2] for x in found.values()], pa.int32())],
                ["phrase", "label", "text", "words"])
    return run


def frequent_phrases(docs: DataFrame, text: str = "text", label: str = "lang", least: int = 100,
                     longest: int = 5, cycle: int = 4, slots: int = 1 << 24) -> DataFrame:
    """label, phrase, words, n: every phrase of up to `longest` words with `least` occurrences or more.

    Counts are kept apart by `label`, whose null reads as `und`.  A phrase's words stand in one
    piece; pieces end at `.,;:!?` and line ends, words at blanks and tabs.  A-Z count as lower
    case.  Overlapping occurrences count, and so do repeated rows.  Null and empty texts hold nothing.
    A row with a null phrase and 0 words gives all word occurrences of the label.
    Phrases are told apart by 64-bit hashes.  Work: about `longest` cycles over the texts at most.  `slots` must be a power of two of
    65,536 or more; it bounds what each task holds, and only decides how well phrases are sifted.
    Ten slots for each phrase in the result sift out nearly all others.
    """
    spark = docs.sparkSession
    folder = new_run_dir(spark, "collocations")
    (docs.select(F.coalesce(F.col(label).cast("string"), F.lit("und")).alias("label"), F.col(text).alias("text"))
     .where("text is not null").withColumn("row", F.monotonically_increasing_id())
     .withColumn("shard", (F.col("row") % cycle).cast("int"))
     .write.partitionBy("shard").parquet(f"{folder}/texts"))
    texts = spark.read.schema("label string, text string, row bigint, shard int").parquet(f"{folder}/texts")
    texts = texts.withColumn("salt", F.xxhash64("label"))

    reached = np.full(slots, _NEVER, np.uint8)
    step, last = 0, 0
    running = None
    while step < cycle or step <= last + cycle:
        shared = spark.sparkContext.broadcast(zlib.compress(reached, 1))
        counts = (texts.where(F.col("shard") == step % cycle).select("row", "salt", "text")
                  .mapInArrow(_count(shared, step, cycle, longest), "phrase bigint, began smallint, row bigint, n bigint"))
        if running is not None:
            counts = counts.union(running.where(F.col("began") + cycle > step))
        counts.groupBy("phrase", "began").agg(F.min("row").alias("row"), F.sum("n").alias("n")).write.parquet(f"{folder}/counts-{step}")
        running = spark.read.parquet(f"{folder}/counts-{step}")
        shared.destroy()
        own_slots = F.array(*(F.shiftrightunsigned("phrase", shift).bitwiseAND(slots - 1) for shift in _SHIFTS))
        marks = (running.where(F.col("n") >= least).select(F.explode(own_slots).alias("slot")).distinct()
                 .groupBy(F.shiftright("slot", 16)).applyInArrow(_slot_bits, "part int, bits binary").collect())
        fresh = 0
        for row in marks:  # at most slots / 8 bytes in all
            bits = np.unpackbits(np.frombuffer(row.bits, np.uint8)).astype(bool)
            own = reached[row.part << 16:(row.part + 1) << 16]
            new = bits & (own == _NEVER)
            own[new] = step
            fresh += int(new.sum())
        if fresh:
            last = step
        step += 1

    # A phrase's count is whole in the last scan of its cycle.
    whole = [spark.read.parquet(f"{folder}/counts-{k}").where(F.col("began") + cycle - 1 == k) for k in range(step)]
    reduce(DataFrame.union, whole).where((F.col("n") >= least) | (F.col("row") < 0)).write.parquet(f"{folder}/frequent")
    frequent = spark.read.parquet(f"{folder}/frequent")
    totals = (texts.select("label", "salt").distinct().join(frequent.where("row < 0"), F.col("salt") == F.col("phrase"))
              .select("label", F.lit(None).cast("string").alias("phrase"), F.lit(0).alias("words"), "n"))
    wanted = frequent.where("row >= 0").groupBy("row").agg(F.collect_list("phrase").alias("wanted"))
    named = (texts.join(wanted, "row").select("label", "salt", "text", "wanted")
             .mapInArrow(_name(longest), "phrase bigint, label string, text string, words int")
             .groupBy("phrase").agg(F.min(F.struct("label", "text", "words")).alias("x")))
    (named.join(frequent.where("row >= 0"), "phrase").select("x.label", F.col("x.text").alias("phrase"), "x.words", "n")
     .union(totals).write.parquet(f"{folder}/phrases"))
    return spark.read.parquet(f"{folder}/phrases")


def collocations(phrases: DataFrame, top: int = 2000) -> DataFrame:
    """label, rank, phrase, a, l, r, n, score: each label's phrases whose words keep together most.

    `phrases` is a table as `frequent_phrases` gives it.  Cutting a phrase in two gives the
    score floor(1000 * a * n / (l * r)), from the counts of the phrase, of all words and of
    both parts; the lowest-scoring cut counts, ties to the earliest.  A phrase goes if a
    longer one that contains it occurs as often.  Order: score, then a, both falling, then phrase.
    """
    total = phrases.where("phrase is null").select("label", F.col("n").alias("all_words"))
    known = phrases.where("phrase is not null")
    longer = known.where("words >= 2").withColumn("w", F.split("phrase", " "))
    cuts = longer.select("label", "phrase", F.col("n").alias("a"), "w", F.explode(F.sequence(F.lit(1), F.col("words") - 1)).alias("cut"))
    cuts = cuts.select("label", "phrase", "a", "cut", F.array_join(F.slice("w", F.lit(1), F.col("cut")), " ").alias("first"),
                       F.array_join(F.slice("w", F.col("cut") + 1, F.size("w")), " ").alias("rest"))
    part = lambda name, count: known.select("label", F.col("phrase").alias(name), F.col("n").alias(count))
    exact = lambda name: F.col(name).cast("decimal(20,0)")
    scored = (cuts.join(part("first", "l"), ["label", "first"]).join(part("rest", "r"), ["label", "rest"])
              .join(total, "label")
              .withColumn("above", (exact("a") * F.lit(1000)).cast("decimal(23,0)") * exact("all_words").cast("decimal(15,0)"))
              .withColumn("below", (exact("l").cast("decimal(19,0)") * exact("r").cast("decimal(19,0)")).cast("decimal(38,0)"))
              .withColumn("score", F.expr("cast(above as decimal(38,0)) div below"))
              .groupBy("label", "phrase").agg(F.min(F.struct("score", "cut", "a", "l", "r", F.col("all_words").alias("n"))).alias("x"))
              .select("label", "phrase", "x.*"))

    inner = (longer.where("words > 2").select("label", "n", "w", F.explode(F.sequence(F.lit(2), F.col("words") - 1)).alias("size"))
             .select("label", "n", "w", "size", F.explode(F.sequence(F.lit(1), F.size("w") - F.col("size") + 1)).alias("at"))
             .select("label", F.array_join(F.slice("w", F.col("at"), F.col("size")), " ").alias("phrase"), "n")
             .groupBy("label", "phrase").agg(F.max("n").alias("within")))
    best = Window.partitionBy("label").orderBy(F.desc("score"), F.desc("a"), "phrase")
    return (scored.join(inner, ["label", "phrase"], "left").where("within is null or within < a")
            .withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= top)
            .select("label", "rank", "phrase", "a", "l", "r", "n", "score"))
