"""The raw feeds as Parquet tables (batch) or Parquet file streams.

A tables folder holds one ``<name>.parquet`` per feed.  Streams read the same
layout with a declared schema, so a stream never infers types from data.
On a cluster the streamed path would be the landing folder of the feed or a
Kafka topic; the operators downstream only see the declared columns.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

_TS = T.TimestampType()

SCHEMAS: dict[str, T.StructType] = {
    "url_requests": T.StructType([
        T.StructField("seq", T.LongType()),
        T.StructField("arrived_at", _TS),
        T.StructField("line", T.StringType()),
    ]),
    "file_events": T.StructType([
        T.StructField("seq", T.LongType()),
        T.StructField("arrived_at", _TS),
        T.StructField("body", T.StringType()),
    ]),
    "activity_responses": T.StructType([
        T.StructField("response_id", T.LongType()),
        T.StructField("polled_at", _TS),
        T.StructField("body", T.StringType()),
    ]),
    "form_submissions": T.StructType([
        T.StructField("sub_id", T.LongType()),
        T.StructField("received_at", _TS),
        T.StructField("userid", T.StringType()),
        T.StructField("type", T.StringType()),
        T.StructField("uri", T.StringType()),
        T.StructField("summary", T.StringType()),
        T.StructField("task", T.StringType()),
        T.StructField("timestamp", T.StringType()),
    ]),
    "page_snapshots": T.StructType([
        T.StructField("snapshot_id", T.LongType()),
        T.StructField("url", T.StringType()),
        T.StructField("fetched_at", _TS),
        T.StructField("http_status", T.IntegerType()),
        T.StructField("content_type", T.StringType()),
        T.StructField("html", T.StringType()),
    ]),
    "search_requests": T.StructType([
        T.StructField("request_id", T.LongType()),
        T.StructField("requested_at", _TS),
        T.StructField("userid", T.StringType()),
        T.StructField("args", T.StringType()),
    ]),
    "upload_bodies": T.StructType([
        T.StructField("upload_id", T.LongType()),
        T.StructField("received_at", _TS),
        T.StructField("body", T.StringType()),
    ]),
    "suggestion_lists": T.StructType([
        T.StructField("term", T.StringType()),
        T.StructField("pos", T.IntegerType()),
        T.StructField("suggestion", T.StringType()),
    ]),
}


def table_path(tables_dir: str, name: str) -> str:
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Batch read of one feed table."""
    return spark.read.parquet(table_path(tables_dir, name))


def is_folder(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    fs = p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs.exists(p) and fs.getFileStatus(p).isDirectory()


def read_stream(spark: SparkSession, path: str, name: str,
                max_files_per_trigger: int | None = None) -> DataFrame:
    """Stream feed ``name`` from ``path`` with its declared schema.

    ``path`` is a folder of Parquet files (new files are new input) or a
    single file, which is streamed from its folder through a file-name filter.
    """
    reader = spark.readStream.schema(SCHEMAS[name])
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    if is_folder(spark, path):
        return reader.parquet(path)
    folder, _, file_name = path.rstrip("/").rpartition("/")
    return reader.option("pathGlobFilter", file_name).parquet(folder or ".")
