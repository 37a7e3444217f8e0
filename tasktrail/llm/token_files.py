"""Token ids as Parquet files that readers can open in part.

Each row holds one document: its id, its place in the whole sequence and a list column of
token ids.  Ids are dictionary-encoded and the ascending columns delta-encoded.  Row groups
and pages have set sizes, and the page index lets a reader of some ids or only of the
counts skip the rest.
"""

from __future__ import annotations

import zlib
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from tasktrail.llm.bytetext import add_columns
from tasktrail.llm.pretokens import PieceIds, pretoken_starts


@cache
def _library_ids(tokenizer: str) -> tuple[PieceIds, tuple[bytes, ...]]:
    """The tokenizers library's ids of single pre-tokens, and the file's special strings."""
    library = Tokenizer.from_file(tokenizer)
    library.no_truncation()
    library.no_padding()

    def encode(pieces: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        found = [e.ids for e in library.encode_batch_fast([p.decode() for p in pieces],
                                                          add_special_tokens=False)]
        return np.array([len(x) for x in found], np.int64), np.array([i for x in found for i in x], np.int64)

    return PieceIds(encode), tuple(t.content.encode() for t in library.get_added_tokens_decoder().values())


def write_token_files(docs: DataFrame, path: str, tokenizer: str, end_id: int, key: str = "doc_id",
                      text: str = "text", row_group_bytes: int = 32 << 20,
                      page_bytes: int = 256 << 10) -> None:
    """Write each document's ids, with `end_id` after them, to a new folder in ascending `key` order.

    Columns: the key, `place` (ascending over all files), `n_tokens` and `token_ids`.  File k
    holds the rows whose place divided by 2**33 is k.  A null or empty text has only the end
    id.  Rows with a null key come first; repeated rows are all written.
    """
    def compute():
        pieces, specials = _library_ids(tokenizer)

        def work(data, offsets):
            starts = pretoken_starts(data, offsets, specials)
            counts, ids = pieces.of(data, starts)
            ends = np.cumsum(counts)
            bounds = np.append(0, ends)[np.searchsorted(starts, offsets)]
            ids = np.insert(ids, bounds[1:], end_id).astype(np.int32)
            bounds = bounds + np.arange(len(bounds))
            return (pa.ListArray.from_arrays(bounds.astype(np.int32), ids), pa.array(np.diff(bounds)))
        return work

    ordered = (docs.select(F.col(key), F.col(text).alias("text")).repartitionByRange(F.col(key))
               .sortWithinPartitions(key))
    (add_columns(ordered, "token_ids array<int>, n_tokens bigint", compute)
     .select(key, F.monotonically_increasing_id().alias("place"), "n_tokens", "token_ids")
     .write.option("compression", "zstd").option("parquet.writer.version", "PARQUET_2_0")
     .option("parquet.enable.dictionary#token_ids.list.element", "true")
     .option("parquet.enable.dictionary#place", "false")
     .option("parquet.block.size", row_group_bytes).option("parquet.page.size", page_bytes)
     .parquet(path))


def token_starts(spark: SparkSession, path: str) -> DataFrame:
    """Where each document's ids start in the whole sequence: place, key, start, n_tokens.

    Reads no token ids.  Counts are summed per file, then within each file.
    """
    counts = spark.read.parquet(path).drop("token_ids").withColumn("file", F.shiftright("place", 33))
    files = counts.groupBy("file").agg(F.sum("n_tokens").alias("size"))  # one row per file
    earlier = Window.orderBy("file").rowsBetween(Window.unboundedPreceding, -1)
    files = files.select("file", F.coalesce(F.sum("size").over(earlier), F.lit(0)).alias("base"))
    above = Window.partitionBy("file").orderBy("place").rowsBetween(Window.unboundedPreceding, -1)
    return (counts.join(files, "file")
            .withColumn("start", F.col("base") + F.coalesce(F.sum("n_tokens").over(above), F.lit(0)))
            .drop("file", "base"))


def token_checksums(spark: SparkSession, path: str) -> DataFrame:
    """CRC-32 of each document's ids as little-endian unsigned 32-bit integers: place, ids_crc32."""
    def checksums(batches):
        for batch in batches:
            lists = batch.column("token_ids")
            ids = lists.flatten().to_numpy(zero_copy_only=False).astype("<u4").tobytes()
            ends = np.cumsum(np.append(0, lists.value_lengths().to_numpy(zero_copy_only=False))) * 4
            found = [zlib.crc32(ids[a:b]) for a, b in zip(ends[:-1].tolist(), ends[1:].tolist())]
            yield pa.RecordBatch.from_arrays([batch.column("place"), pa.array(found, pa.int64())],
                                             ["place", "ids_crc32"])

    return spark.read.parquet(path).select("place", "token_ids").mapInArrow(
        checksums, "place bigint, ids_crc32 bigint")
