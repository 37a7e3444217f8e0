"""Near-duplicate documents: MinHash banding, exact confirmation, connected components.

1. One pass over the texts gives each document's distinct word shingles, as hashes, and many
   universal hash minima of them.  Documents with equal sets collapse to one from here on.
2. Documents that agree in a whole band of minima share a bucket.  Buckets that overlap form
   a cluster; links exist only within clusters.
3. The shingle sets of a cluster are compared in blocks.  Minima rule out most pairs, and
   full sets decide the rest.  A block reports only links that join two groups it did not
   yet know to be one, so its output is no larger than its input.
4. Components of these links are the groups.

A document at the similarity limit shares no band with its partner with a chance of
(1 - limit ** rows) ** bands, which is 7 in a million for the defaults at 0.8.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tasktrail.llm.bpe import packed
from tasktrail.llm.bytetext import SpanHashes, add_columns, mix
from tasktrail.llm.components import connected_components
from tasktrail.session import new_run_dir

_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32
_BLANK = np.isin(np.arange(256), [0x20, *range(0x09, 0x0E)])


def shingle_sets(data: np.ndarray, offsets: np.ndarray, words: int) -> list[np.ndarray]:
    """Ascending hashes of each text's distinct runs of `words` words.

    Words are parted by ASCII white space and compared with A-Z in lower case.  A text with
    fewer words has its whole sequence as the only shingle; one without words has none.
    """
    n = len(data)
    edge = np.zeros(n + 1, bool)
    edge[offsets] = True
    word = np.zeros(n + 1, bool)
    word[:n] = ~_BLANK[data]
    starts = np.flatnonzero(word[:n] & (edge[:n] | ~np.append(False, word[:n])[:n]))
    ends = np.flatnonzero(word[:n] & (edge[1:] | ~word[1:])) + 1
    hashes = SpanHashes(_LOWER[data]).of(starts, ends)
    at = np.searchsorted(starts, offsets)

    def joined(parts) -> np.ndarray:
        total = np.uint64(0)
        for part in parts:
            total = mix(total * np.uint64(31) + part)
        return total

    runs = joined(hashes[k:max(len(hashes) - words + 1 + k, 0)] for k in range(words)) \
        if len(hashes) >= words else hashes[:0]
    sets = []
    for first, end in zip(at[:-1].tolist(), at[1:].tolist()):
        if end - first >= words:
            sets.append(np.unique(runs[first:end - words + 1]))
        elif end > first:
            sets.append(np.atleast_1d(joined(hashes[k:k + 1] for k in range(first, end))))
        else:
            sets.append(hashes[:0])
    return sets


def sketches(docs: DataFrame, key: str, text: str, words: int, bands: int, rows: int) -> DataFrame:
    """key, n_shingles, digest of the shingle set, its bands' hashes and short minima."""
    def compute():
        rng = np.random.default_rng(7)
        factor = rng.integers(0, 2**32, bands * rows, dtype=np.uint32) | np.uint32(1)
        shift = rng.integers(0, 2**32, bands * rows, dtype=np.uint32)

        def work(data, offsets):
            sets = shingle_sets(data, offsets, words)
            minima = np.zeros((len(sets), bands * rows), np.uint32)
            for k, own in enumerate(sets):
                own = (own >> np.uint64(32)).astype(np.uint32)
                for first in range(0, len(own), 1024):
                    part = (own[first:first + 1024, None] * factor + shift).min(0)
                    minima[k] = np.minimum(minima[k], part) if first else part
            digest = np.array([[mix(own ^ np.uint64(s)).sum(dtype=np.uint64) for s in (1, 2)]
                               for own in sets], np.uint64).view(np.int64)
            band = np.zeros((len(sets), bands), np.uint64)
            for r in range(rows):
                band = mix(band * np.uint64(31) + minima[:, r::rows])
            band = band.view(np.int64)
            short = minima.astype(np.uint8)  # the lowest byte tells most unequal minima apart
            bounds = np.arange(len(sets) + 1)
            return (pa.array([len(own) for own in sets], pa.int64()),
                    pa.array(digest[:, 0]), pa.array(digest[:, 1]),
                    pa.ListArray.from_arrays((bounds * bands).astype(np.int32), band.ravel()),
                    packed(short.ravel(), bounds * short.shape[1]))
        return work

    return add_columns(docs.select(F.col(key).alias("doc"), F.col(text).alias("text")),
                       "n_shingles bigint, d1 bigint, d2 bigint, bands array<bigint>, minima binary",
                       compute)


def _links_in_block(limit: float, slack: float = 0.15):
    """Pairs within one block of a cluster's documents, or between two, that join its groups."""
    def run(table: pa.Table) -> pa.Table:
        docs = table.column("doc").to_pylist()
        side = table.column("side").to_numpy()
        sets = [np.frombuffer(x, np.uint64) for x in table.column("shingles").to_pylist()]
        minima = np.stack([np.frombuffer(x, np.uint8) for x in table.column("minima").to_pylist()])
        sizes = np.array([len(x) for x in sets])
        group = np.arange(len(docs))
        within = len(set(side.tolist())) == 1
        found = []
        for i in np.argsort(sizes, kind="stable").tolist():
            # Each pair is looked at once, from its smaller set.
            other = (sizes > sizes[i]) | (sizes == sizes[i]) & (np.arange(len(docs)) > i)
            other &= (sizes * limit <= sizes[i] + 1e-6) & (group != group[i])
            if not within:
                other &= side != side[i]
            at = np.flatnonzero(other)
            alike = (minima[at] == minima[i]).mean(1) if len(at) else np.empty(0)
            at, alike = at[alike >= limit - slack], alike[alike >= limit - slack]
            for j in at[np.argsort(-alike, kind="stable")].tolist():
                if group[i] == group[j]:
                    continue
                place = np.minimum(np.searchsorted(sets[j], sets[i]), len(sets[j]) - 1)
                both = int((sets[j][place] == sets[i]).sum())
                if both >= limit * (sizes[i] + sizes[j] - both) - 1e-9:
                    group[group == group[j]] = group[i]
                    found.append((docs[i], docs[j]))
        return pa.table({"a": pa.array([a for a, _ in found], pa.int64()),
                         "b": pa.array([b for _, b in found], pa.int64())})
    return run


def near_duplicates(docs: DataFrame, key: str = "doc_id", text: str = "text", words: int = 5,
                    limit: float = 0.8, bands: int = 30, rows: int = 5, block: int = 256) -> DataFrame:
    """Per document: key, n_shingles, component_id and kept (it is its component's smallest key).

    Two documents are linked if their sets of `words`-word shingles have a Jaccard similarity
    of `limit` or more; components follow links.  Null, empty and blank texts have no
    shingles and are linked with nothing.  Repeated rows stay, each with its text's group.
    Rows with a null key stay with a null component and are kept.  Other columns are ignored.
    Within a cluster the comparisons grow with the square of its size, spread over tasks of
    two blocks each.
    """
    spark = docs.sparkSession
    folder = new_run_dir(spark, "near-duplicates")
    sketches(docs, key, text, words, bands, rows).write.parquet(f"{folder}/sketches")
    all_docs = spark.read.parquet(f"{folder}/sketches")

    same_set = ["n_shingles", "d1", "d2"]
    sets = (all_docs.where("n_shingles > 0 and doc is not null").groupBy(same_set)
            .agg(F.min("doc").alias("first")))
    first = all_docs.join(sets.select(F.col("first").alias("doc")), "doc", "left_semi")
    buckets = first.select("doc", F.posexplode("bands").alias("band", "value"))
    hubs = buckets.groupBy("band", "value").agg(F.min("doc").alias("hub"), F.max("doc").alias("last")).where("hub < last")
    stars = (buckets.join(hubs, ["band", "value"]).where("doc <> hub")
             .select(F.col("doc").alias("a"), F.col("hub").alias("b")).distinct())
    connected_components(stars).write.parquet(f"{folder}/clusters")
    clusters = spark.read.parquet(f"{folder}/clusters")

    # Blocks of a cluster: every two of them meet in one group, and each block meets itself.
    sizes = clusters.groupBy("component").agg(F.ceil(F.count("*") / block).cast("int").alias("blocks"))
    dealt = (clusters.join(sizes, "component")
             .withColumn("own", F.pmod(F.xxhash64("node"), F.col("blocks")).cast("int")))

    def compute():
        def work(data, offsets):
            found = shingle_sets(data, offsets, words)
            bounds = np.cumsum([0, *map(len, found)])
            return (packed(np.concatenate(found) if found else np.empty(0, np.uint64), bounds),)
        return work

    texts = docs.select(F.col(key).alias("node"), F.col(text).alias("text")).join(
        dealt.select("node"), "node", "left_semi")
    full = add_columns(texts, "shingles binary", compute).select("node", "shingles").dropDuplicates(["node"])
    members = (dealt.join(full, "node").join(first.select(F.col("doc").alias("node"), "minima"), "node")
               .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
               .select("component", F.least("own", "other").alias("low"), F.greatest("own", "other").alias("high"),
                       F.col("own").alias("side"), F.col("node").alias("doc"), "shingles", "minima"))
    links = members.groupBy("component", "low", "high").applyInArrow(_links_in_block(limit), "a bigint, b bigint")
    groups = connected_components(links)

    ids = (sets.join(groups, sets["first"] == groups.node, "left")
           .select(*same_set, F.coalesce("component", "first").alias("component_id")))
    # Equal digests carry a document to its group; those without shingles stand alone.
    return (all_docs.join(ids, same_set, "left")
            .select(F.col("doc").alias(key), "n_shingles",
                    F.when(F.col("n_shingles") > 0, F.col("component_id")).otherwise(F.col("doc")).alias("component_id"))
            .withColumn("component_id", F.when(F.col(key).isNotNull(), F.col("component_id")))
            .withColumn("kept", F.coalesce(F.col(key) == F.col("component_id"), F.lit(True))))
