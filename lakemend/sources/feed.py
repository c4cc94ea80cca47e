"""The change feed: landed broker records, read in batch or as a stream, and replay positions.

A landed record has the broker's columns ``topic, partition, offset, timestamp, msg_key,
value``. ``(topic, partition, offset)`` names one record; a record landed twice is two
identical rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

FEED_SCHEMA = "topic string, partition int, offset bigint, timestamp timestamp, msg_key string, value string"
RECORD_ID = ["topic", "partition", "offset"]


def distinct_records(feed: DataFrame) -> DataFrame:
    """One row per ``(topic, partition, offset)``; copies of a landed record collapse."""
    return feed.dropDuplicates(RECORD_ID)


def read_landed_feed_stream(spark: SparkSession, landing_dir: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Stream the Parquet files of a landing folder with the declared record schema.

    New files in the folder are new records; progress is kept per file in the query's
    checkpoint, so a restart continues after the last committed file.
    """
    reader = spark.readStream.schema(FEED_SCHEMA)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.parquet(landing_dir)


def read_table_stream(spark: SparkSession, path: str) -> DataFrame:
    """Stream a stored feed table from where it lies, be it a folder of Parquet files or a single file."""
    location = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    fs = location.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if fs.getFileStatus(location).isDirectory():
        return read_landed_feed_stream(spark, path)
    # A file source takes folders only: name the file's folder and leave out all else in it.
    return spark.readStream.schema(FEED_SCHEMA).option("pathGlobFilter", location.getName()).parquet(str(location.getParent()))


def read_kafka_feed_stream(
    spark: SparkSession,
    bootstrap_servers: str,
    topic: str,
    starting_offsets: str = "earliest",
    partitions: list[int] | None = None,
    extra_options: dict[str, str] | None = None,
) -> DataFrame:
    """Stream a topic (or chosen partitions of it) from the brokers with the feed's columns.

    ``starting_offsets`` takes ``earliest``, ``latest`` or Spark's per-partition JSON. Offsets
    are tracked in the query's checkpoint, not in a consumer group, so a restart on the same
    checkpoint resumes where the last committed batch ended.
    """
    reader = spark.readStream.format("kafka").option("kafka.bootstrap.servers", bootstrap_servers)
    if partitions is not None:
        reader = reader.option("assign", '{"%s": [%s]}' % (topic, ",".join(str(p) for p in partitions)))
    else:
        reader = reader.option("subscribe", topic)
    reader = reader.option("startingOffsets", starting_offsets)
    for k, v in (extra_options or {}).items():
        reader = reader.option(k, v)
    raw = reader.load()
    return raw.select(
        "topic",
        "partition",
        "offset",
        "timestamp",
        F.col("key").cast("string").alias("msg_key"),
        F.col("value").cast("string").alias("value"),
    )


def edge_mode(mode: str) -> str:
    """Normalise a start-mode name; ``earliest`` and ``latest`` in any case, else an error."""
    m = (mode or "").strip().lower()
    if m not in ("earliest", "latest"):
        raise ValueError(f"unknown start mode {mode!r}: expected earliest or latest")
    return m


def replay_from_edge(feed: DataFrame, mode: str) -> DataFrame:
    """Records a reader starting at ``mode`` sees from a stored feed.

    earliest: every distinct record. latest: only records after each partition's last offset
    at start, which a stored feed does not hold, so nothing. The mode is checked before any
    data is read.
    """
    m = edge_mode(mode)
    records = distinct_records(feed)
    if m == "earliest":
        return records
    ends = feed.groupBy("topic", "partition").agg(F.max("offset").alias("_end"))
    # One row per topic partition: small by construction.
    return records.join(F.broadcast(ends), ["topic", "partition"]).filter(F.col("offset") > F.col("_end")).drop("_end")


def replay_from_timestamp(feed: DataFrame, epoch_ms: int) -> DataFrame:
    """In each partition, every distinct record from the first offset whose broker timestamp
    is at or after ``epoch_ms``; partitions with no such record give nothing."""
    t = F.timestamp_millis(F.lit(epoch_ms))
    starts = (
        feed.filter(F.col("timestamp") >= t)
        .groupBy("topic", "partition")
        .agg(F.min("offset").alias("_start"))
    )
    return _from_starts(feed, starts)


def replay_from_offsets(feed: DataFrame, start_offsets: DataFrame) -> DataFrame:
    """Every distinct record at or after its partition's start offset (inclusive).

    ``start_offsets`` has ``partition`` and ``start_offset`` (and optionally ``topic``);
    partitions without a start give nothing.
    """
    starts = start_offsets.withColumnRenamed("start_offset", "_start")
    return _from_starts(feed, starts)


def midpoint_offsets(feed: DataFrame) -> DataFrame:
    """floor((min offset + max offset) / 2) per partition, as start offsets."""
    return feed.groupBy("topic", "partition").agg(
        F.floor((F.min("offset") + F.max("offset")) / 2).cast("bigint").alias("start_offset")
    )


def _from_starts(feed: DataFrame, starts: DataFrame) -> DataFrame:
    keys = [c for c in ("topic", "partition") if c in starts.columns]
    # One row per topic partition: small by construction.
    return (
        distinct_records(feed)
        .join(F.broadcast(starts), keys)
        .filter(F.col("offset") >= F.col("_start"))
        .drop("_start")
    )
