"""The seen set as a Bloom filter stored in rows ``(word BIGINT, bits BIGINT)``.

Building, merging and probing are ordinary aggregates and joins.  The filter
has at most ``m / 64`` rows (149,767 words, 2.4 MB, at the default sizing)
however many keys go in, so a probe may broadcast it: its size is bounded by
the sizing parameters, never by the data.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tasktrail.functions import bloom as B

# Broadcast the filter only while ``m / 64`` words stay under this many rows.
_MAX_BROADCAST_WORDS = 4_000_000


def seen_key(task: Column, key: Column) -> Column:
    """The filter's key text: ``task + '|' + url_key``."""
    return F.concat(task, F.lit("|"), key)


def bloom_build(keys: DataFrame, key_col: str = "key",
                n: int = B.DEFAULT_CAPACITY, p: float = B.DEFAULT_ERROR_RATE) -> DataFrame:
    """OR every key's ``k`` bit positions into 64-bit words; one row per non-zero word."""
    m, k = B.bloom_size(n, p)
    pos = keys.select(F.explode(B.positions(F.col(key_col), m, k)).alias("pos"))
    return (pos.groupBy(B.word_of(F.col("pos")).alias("word"))
            .agg(F.bit_or(B.mask_of(F.col("pos"))).alias("bits")))


def bloom_merge(*filters: DataFrame) -> DataFrame:
    """OR the words of several filters of the same sizing."""
    union = filters[0].select("word", "bits")
    for f in filters[1:]:
        union = union.unionByName(f.select("word", "bits"))
    return union.groupBy("word").agg(F.bit_or("bits").alias("bits"))


def bloom_probe(probes: DataFrame, bloom: DataFrame, key_col: str = "key",
                n: int = B.DEFAULT_CAPACITY, p: float = B.DEFAULT_ERROR_RATE) -> DataFrame:
    """``present`` per probe key: all ``k`` positions set, a missing word counting as 0."""
    m, k = B.bloom_size(n, p)
    words = bloom.select("word", "bits")
    if m // 64 + 1 <= _MAX_BROADCAST_WORDS:
        words = F.broadcast(words)
    exploded = probes.select(F.col(key_col).alias("_key"),
                             F.explode(B.positions(F.col(key_col), m, k)).alias("pos"))
    joined = exploded.join(words, B.word_of(F.col("pos")) == F.col("word"), "left")
    bit_set = F.coalesce((F.col("bits").bitwiseAND(B.mask_of(F.col("pos")))) != 0,
                         F.lit(False))
    return joined.groupBy("_key").agg(F.bool_and(bit_set).alias("present")) \
        .withColumnRenamed("_key", key_col)


def false_skips(keys: DataFrame, key_col: str = "key", order_col: str = "first_seq",
                n: int = B.DEFAULT_CAPACITY, p: float = B.DEFAULT_ERROR_RATE) -> DataFrame:
    """How many keys an insert-as-you-go filter would wrongly report as seen.

    Keys arrive in ``order_col`` order.  A key is falsely skipped when each of
    its positions was already set by some earlier key.  Per position, the
    earliest key setting it is an aggregate; a key is skipped when all of its
    positions have an earlier setter.  No ordered pass over the keys is needed.
    """
    m, k = B.bloom_size(n, p)
    pos = keys.select(F.col(key_col).alias("_key"), F.col(order_col).alias("_ord"),
                      F.explode(B.positions(F.col(key_col), m, k)).alias("pos"))
    first_setter = pos.groupBy("pos").agg(F.min("_ord").alias("_first"))
    per_key = (pos.join(first_setter, "pos")
               .groupBy("_key")
               .agg(F.bool_and(F.col("_first") < F.col("_ord")).alias("skipped")))
    return per_key.agg(
        F.count(F.lit(1)).alias("keys"),
        F.count_if(F.col("skipped")).alias("false_skips"),
    ).withColumn("rate", F.try_divide(F.col("false_skips"), F.col("keys")).cast("double"))
