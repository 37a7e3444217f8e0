"""Exact and near-duplicate documents.

Exact copies group on a digest of the content.  Near copies use MinHash
signatures over 3-token shingles with locality-sensitive banding: documents
become candidates when a band of their signatures agrees, and each candidate
pair's Jaccard index is then computed exactly from the shingle sets.
Documents with identical shingle sets are collapsed first, so a text copied
many times is signed and banded once.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tasktrail.functions.columns import shuffled
from tasktrail.functions.text import tokens

SHINGLE = 3
BANDS = 20
ROWS_PER_BAND = 5
NUM_HASHES = BANDS * ROWS_PER_BAND

_rng = np.random.default_rng(20240607)
# Odd multipliers and offsets of the multiply-shift hash family, fixed so
# signatures are comparable across runs.
_MULT = (_rng.integers(1, 2**63 - 1, NUM_HASHES, dtype=np.int64).astype(np.uint64)
         * np.uint64(2) + np.uint64(1))
_ADD = _rng.integers(0, 2**63 - 1, NUM_HASHES, dtype=np.int64).astype(np.uint64)


def exact_duplicates(docs: DataFrame) -> DataFrame:
    """Documents whose non-empty content equals another's, character for character.

    Groups form on a SHA-256 digest of the content, so the shuffle carries
    32 bytes per document rather than the text.  A hot group is reduced
    map-side, and the join back is split by adaptive skew handling.
    """
    keyed = (docs.filter(F.col("content").isNotNull() & (F.col("content") != ""))
             .select("task", "id", F.sha2(F.col("content"), 256).alias("digest")))
    groups = (keyed.groupBy("digest")
              .agg(F.count(F.lit(1)).alias("copies"),
                   F.min(F.struct("task", "id")).alias("first"))
              .filter(F.col("copies") >= 2))
    return keyed.join(groups, "digest").select(
        "task", "id", "copies", F.col("first.task").alias("first_task"),
        F.col("first.id").alias("first_id"))


def shingle_sets(docs: DataFrame) -> DataFrame:
    """``(task, id, shingles)``: distinct 64-bit hashes of every 3-token run.

    Documents with fewer than three tokens have no shingles and are dropped.
    """
    t = docs.select("task", "id", tokens(F.col("content")).alias("_t"))
    t = t.filter(F.size("_t") >= SHINGLE)
    sh = F.transform(
        F.sequence(F.lit(0), F.size("_t") - SHINGLE),
        lambda i: F.xxhash64(F.get(F.col("_t"), i), F.get(F.col("_t"), i + 1),
                             F.get(F.col("_t"), i + 2)))
    return t.select("task", "id", F.array_sort(F.array_distinct(sh)).alias("shingles"))


@F.pandas_udf(T.ArrayType(T.LongType()))
def minhash_signature(shingles: pd.Series) -> pd.Series:
    """MinHash signature of each shingle set: ``NUM_HASHES`` minima."""
    out = []
    for arr in shingles:
        x = np.asarray(arr, dtype=np.int64).view(np.uint64)
        h = (_MULT[:, None] * x[None, :] + _ADD[:, None]) >> np.uint64(32)
        out.append(h.min(axis=1).astype(np.int64))
    return pd.Series(out)


def near_duplicates(docs: DataFrame, min_similarity: float = 0.5) -> DataFrame:
    """Unordered document pairs with Jaccard similarity of 3-token shingle
    sets at least ``min_similarity``, found by MinHash banding.

    With 20 bands of 5 rows, a pair at similarity 0.8 becomes a candidate
    with probability above 0.999 and one at 0.9 practically always;
    every reported similarity is exact.
    """
    sets = shingle_sets(docs).withColumn("set_id", F.xxhash64("shingles"))
    # One representative per distinct shingle set.
    reps = (sets.groupBy("set_id")
            .agg(F.first("shingles").alias("shingles")))
    signed = reps.withColumn("sig", minhash_signature(F.col("shingles")))
    bands = signed.select(
        "set_id",
        F.explode(F.transform(
            F.sequence(F.lit(0), F.lit(BANDS - 1)),
            lambda b: F.struct(b.alias("band"), F.xxhash64(
                b, F.slice(F.col("sig"), b * ROWS_PER_BAND + 1, ROWS_PER_BAND))
                .alias("bucket")))).alias("b"))
    bands = bands.select("set_id", "b.band", "b.bucket")
    a = bands.alias("a")
    b = shuffled(bands).alias("b")
    cand = (a.join(b, (F.col("a.band") == F.col("b.band"))
                   & (F.col("a.bucket") == F.col("b.bucket"))
                   & (F.col("a.set_id") < F.col("b.set_id")))
            .select(F.col("a.set_id").alias("sa"), F.col("b.set_id").alias("sb"))
            .distinct())
    ra = reps.select(F.col("set_id").alias("sa"), F.col("shingles").alias("xa"))
    rb = reps.select(F.col("set_id").alias("sb"), F.col("shingles").alias("xb"))
    inter = F.size(F.array_intersect("xa", "xb"))
    sim = inter / (F.size("xa") + F.size("xb") - inter)
    rep_pairs = (cand.join(shuffled(ra), "sa").join(shuffled(rb), "sb")
                 .select("sa", "sb", sim.cast("double").alias("similarity"))
                 .filter(F.col("similarity") >= min_similarity))
    same = sets.select("set_id", "task", "id")
    # Pairs across two similar sets, then pairs within one set (similarity 1).
    da = same.select(F.col("set_id").alias("sa"), F.col("task").alias("ta"),
                     F.col("id").alias("ia"))
    db = same.select(F.col("set_id").alias("sb"), F.col("task").alias("tb"),
                     F.col("id").alias("ib"))
    across = rep_pairs.join(shuffled(da), "sa").join(shuffled(db), "sb").select("ta", "ia", "tb", "ib",
                                                             "similarity")
    within = (da.join(shuffled(db), (F.col("sa") == F.col("sb")))
              .filter(F.struct("ta", "ia") != F.struct("tb", "ib"))
              .select("ta", "ia", "tb", "ib", F.lit(1.0).alias("similarity")))
    pairs = across.unionByName(within)
    first = F.struct("ta", "ia") < F.struct("tb", "ib")
    return (pairs.select(
        F.when(first, F.col("ta")).otherwise(F.col("tb")).alias("task_a"),
        F.when(first, F.col("ia")).otherwise(F.col("ib")).alias("id_a"),
        F.when(first, F.col("tb")).otherwise(F.col("ta")).alias("task_b"),
        F.when(first, F.col("ib")).otherwise(F.col("ia")).alias("id_b"),
        "similarity").distinct())
