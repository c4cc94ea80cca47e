"""Streaming ingest: keep target tables current from the change feed with Structured Streaming.

Each micro-batch (``foreachBatch``) parses, salvages and judges its records once, writes the
rejects to the dead-letter output, and merges the accepted changes into each target table.

Idempotence and restarts: the source's progress lives in the query checkpoint. A batch writes
the partitions that its changes fall in to ``state/<table>/v=<batch_id>`` and then commits a
list of the folders that make up the table; all other partitions stay in the folders of earlier
batches. It always starts from the newest list committed *before* its own id, and every output
of batch N goes to a folder named for N (overwritten on a replay). A batch that is replayed
after a crash therefore writes exactly what it wrote the first time, and the dead-letter
output holds each rejected record once.

The stored table keeps, per key, the version of the change that produced it and a tombstone
for deleted keys, so a change that arrives in a later batch than a newer change to the same
key does not win: the result equals applying the whole feed in source order.

With a catalog that supports row-level MERGE (Delta, Iceberg) the same touches feed ``MERGE INTO``
instead.
"""

from __future__ import annotations

from collections.abc import Iterable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.bucket import bucket_long
from ..functions.jsontext import with_top_fields
from ..operators import apply as ap
from ..operators.envelope import EMPTY, IMAGE_FIELDS, parse_feed
from ..operators.protect import rekey_image
from ..operators.validate import ACCEPTED, KEY_LACK, MALFORMED_JSON, OTHER_TABLE, judge
from ..sources.feed import distinct_records
from ..spec import Protection, TableSpec

UNKNOWN_TABLE = "unknown_table"


@dataclass
class Target:
    """One target table of a stream: its spec, protection keys and starting table."""

    spec: TableSpec
    source: Protection | None = None
    target: Protection | None = None
    base: DataFrame | None = None


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), p


def committed_versions(spark: SparkSession, out_dir: str, table: str) -> list[int]:
    """Batch ids whose table version of ``table`` is committed."""
    fs, p = _fs(spark, f"{out_dir}/_commits/{table}")
    if not fs.exists(p):
        return []
    return sorted(int(s.getPath().getName()) for s in fs.listStatus(p) if s.getPath().getName().isdigit())


def _partition_folders(spark: SparkSession, path: str, spec: TableSpec) -> list[str]:
    """Names of the partition folders below ``path``; one empty name for a table without partition fields."""
    levels = len(spec.partitions)
    if not levels:
        return [""]
    fs, pattern = _fs(spark, path + "/*" * levels)
    return ["/".join(str(s.getPath()).split("/")[-levels:]) for s in fs.globStatus(pattern) if s.isDirectory()]


def commit_version(spark: SparkSession, out_dir: str, spec: TableSpec, batch_id: int, kept: Iterable[str] = ()) -> None:
    """Make what a batch wrote, together with the ``kept`` folders of earlier batches, the table's newest version."""
    written = _partition_folders(spark, f"{out_dir}/state/{spec.name}/v={batch_id}", spec)
    fs, done = _fs(spark, f"{out_dir}/_commits/{spec.name}/{batch_id}")
    if fs.exists(done):  # the batch runs again and has written the same once more
        return
    _, draft = _fs(spark, f"{out_dir}/_commits/{spec.name}/_{batch_id}")
    out = fs.create(draft, True)
    out.write(bytearray("\n".join([*kept, *(f"v={batch_id}/{name}" for name in written)]).encode()))
    out.close()
    if not fs.rename(draft, done):
        raise RuntimeError(f"could not commit batch {batch_id} of {spec.name} in {out_dir}")


def committed_folders(spark: SparkSession, out_dir: str, table: str, before: int | None = None) -> list[str] | None:
    """The folders below ``state/<table>`` that make up the newest version (optionally the newest before a batch id)."""
    versions = [v for v in committed_versions(spark, out_dir, table) if before is None or v < before]
    if not versions:
        return None
    fs, p = _fs(spark, f"{out_dir}/_commits/{table}/{versions[-1]}")
    listed = fs.open(p)
    try:
        return [name for name in spark.sparkContext._jvm.org.apache.commons.io.IOUtils.toString(listed, "UTF-8").split("\n") if name]
    finally:
        listed.close()


def _read_folders(spark: SparkSession, root: str, spec: TableSpec, folders: Iterable[str]) -> DataFrame:
    schema = f"{spec.ddl()}, _ver {ap.VERSION_TYPE}, _deleted boolean, _plain boolean"
    paths = [f"{root}/{name}" for name in folders]
    return spark.read.schema(schema).parquet(*paths) if paths else spark.createDataFrame([], schema)


def folder_field(spec: TableSpec, name: str) -> str:
    """The folder name of a partition field. It differs from every column's name, so the column itself
    stays in the files and keeps its type, leading zeros and empty strings."""
    return f"{name}_partition" if name in spec.column_names else name


def partition_columns(spec: TableSpec) -> list:
    """Partition-field expressions of a spec (identity and bucket[N] transforms)."""
    cols = []
    for pf in spec.partitions:
        tr = pf.transform.strip().lower()
        if tr == "identity":
            cols.append(F.col(pf.source_column).alias(folder_field(spec, pf.name)))
        elif tr.startswith("bucket[") and tr.endswith("]"):
            cols.append(bucket_long(F.col(pf.source_column), int(tr[7:-1])).alias(folder_field(spec, pf.name)))
    return cols


def write_state(state: DataFrame, spec: TableSpec, path: str, writers: int | None = None) -> None:
    """Write a table version partitioned by its spec's partition fields, one folder per
    partition value, with ``writers`` hash-distributed writer tasks."""
    out = state.select("*", *partition_columns(spec))
    names = [folder_field(spec, pf.name) for pf in spec.partitions]
    if writers:
        out = out.repartition(writers, *[F.col(n) for n in names]) if names else out.repartition(writers, *spec.key)
    w = out.write.mode("overwrite")
    if names:
        w = w.partitionBy(*names)
    w.parquet(path)


def read_state(spark: SparkSession, out_dir: str, spec: TableSpec) -> DataFrame | None:
    """The newest committed state of a table."""
    folders = committed_folders(spark, out_dir, spec.name)
    return None if folders is None else _read_folders(spark, f"{out_dir}/state/{spec.name}", spec, folders)


def write_merged(spark: SparkSession, touches: DataFrame, target: Target, batch_id: int, out_dir: str, writers: int | None = None) -> list[str]:
    """Merge a batch's touches into the table and write the partitions they fall in.

    Returns the folders of all other partitions. A table whose partitions don't follow from its key, or
    that has none, is written whole, and so is the first version.
    """
    spec, own = target.spec, target.target.key if target.target else None
    root = f"{out_dir}/state/{spec.name}"
    touches = touches.filter(F.col(spec.key[0]).isNotNull())
    stored = committed_folders(spark, out_dir, spec.name, before=batch_id)
    kept: list[str] = []
    if stored is None:
        state = ap.state_from_table(target.base, spec) if target.base is not None else None
    elif spec.partitions and all(pf.source_column in spec.key for pf in spec.partitions):
        # Written first: the folders then tell which partitions the batch touches.
        staged = f"{out_dir}/touched/{spec.name}/batch={batch_id}"
        write_state(ap.seal(ap.latest_per_key(touches, list(spec.key)), spec, own), spec, staged, writers)
        touched = set(_partition_folders(spark, staged, spec))
        kept = [f for f in stored if f.partition("/")[2] not in touched]
        state = _read_folders(spark, root, spec, sorted(set(stored) - set(kept)))
        touches = _read_folders(spark, staged, spec, sorted(touched))
    else:
        state = _read_folders(spark, root, spec, stored)
    merged = ap.latest_per_key(touches, list(spec.key)) if state is None else ap.merge(state, touches, spec)
    write_state(ap.seal(merged, spec, own), spec, f"{root}/v={batch_id}", writers)
    return kept


def read_table(spark: SparkSession, out_dir: str, spec: TableSpec) -> DataFrame:
    """The live rows of the newest committed version of a table."""
    state = read_state(spark, out_dir, spec)
    if state is None:
        raise RuntimeError(f"no committed version of {spec.name} in {out_dir}")
    return state.filter(~F.col("_deleted")).select(*spec.column_names)


def letter_payload(target: Target) -> Column:
    """The whole envelope of a rejected change as the repair job reads it, salvaged if it had to be.

    Protected values are under the table's own key, so they compare equal to stored values. Without that
    key they are left out.
    """
    source, own = target.source, target.target
    images = {}
    for column, name in IMAGE_FIELDS.items():
        image = F.col(column)
        if source and own:
            image = rekey_image(image, source.fields, source.key, own.key)
        elif source:
            image = F.map_filter(image, lambda k, v: ~k.isin(*source.fields))
        images[name] = F.to_json(image)
    return with_top_fields(F.col("_json"), images, tuple(images))


def letter_place() -> list[Column]:
    """``_seq``, which orders letters as their records were landed, and ``dead_time``; a replayed batch gives both again."""
    place = F.shiftleft(F.col("partition").cast("bigint"), 44) + F.col("offset")
    return [place.alias("_seq"), F.col("timestamp").alias("dead_time")]


def process_batch(spark: SparkSession, batch: DataFrame, batch_id: int, targets: list[Target], out_dir: str,
                  reject_unknown_tables: bool = False, writers: int | None = None) -> None:
    """One micro-batch: judge records for every target, write dead letters, merge tables."""
    records = distinct_records(batch)
    parsed = parse_feed(records).persist()
    try:
        names = [t.spec.name for t in targets]
        letters, kept = [], {}
        for t in targets:
            judged = judge(parsed, t.spec, t.source.key if t.source else None)
            mine = judged.filter((F.col("table_name") == t.spec.name) & (F.col("_status") != EMPTY))
            bad = mine.filter((F.col("verdict") != ACCEPTED) | F.col("also_key_lack"))
            letters.append(bad.select(
                "topic", "partition", "offset",
                F.when(F.col("verdict") == ACCEPTED, F.lit(KEY_LACK)).otherwise(F.col("verdict")).alias("error_info"),
                F.lit(t.spec.name).alias("target_table"),
                letter_payload(t).alias("payload"),
                *letter_place(),
            ))
            kept[t.spec.name] = write_merged(spark, ap.touches(judged, t.spec), t, batch_id, out_dir, writers)
        unresolved = parsed.filter(F.col("_status") != EMPTY).filter(
            (F.col("_status") == "malformed")
            | (F.lit(reject_unknown_tables) & ~F.coalesce(F.col("table_name").isin(*names), F.lit(False)))
        )
        letters.append(unresolved.select(
            "topic", "partition", "offset",
            F.when(F.col("_status") == "malformed", F.lit(MALFORMED_JSON)).otherwise(F.lit(UNKNOWN_TABLE)).alias("error_info"),
            F.lit(None).cast("string").alias("target_table"),
            # The whole envelope, so that the change can be replayed once its table is known. Its protected
            # values stay under the producer's key, as in malformed lines.
            F.coalesce("_json", "value").alias("payload"),
            *letter_place(),
        ))
        dead = letters[0]
        for d in letters[1:]:
            dead = dead.unionByName(d)
        dead.withColumn("batch_id", F.lit(batch_id)).write.mode("overwrite").parquet(f"{out_dir}/dead_letters/batch={batch_id}")
        for t in targets:
            commit_version(spark, out_dir, t.spec, batch_id, kept[t.spec.name])
    finally:
        parsed.unpersist()


def run_stream_ingest(spark: SparkSession, stream: DataFrame, targets: list[Target], out_dir: str, checkpoint: str,
                      trigger: str | None = None, reject_unknown_tables: bool = False, writers: int | None = None,
                      wait: bool = True):
    """Start (and by default wait for) the ingest stream.

    ``trigger`` is ``None`` for run-until-caught-up (``availableNow``) or a processing-time
    interval such as ``"10 seconds"`` for a continuously running job.
    """
    def handle(batch: DataFrame, batch_id: int) -> None:
        process_batch(spark, batch, batch_id, targets, out_dir, reject_unknown_tables, writers)

    writer = stream.writeStream.foreachBatch(handle).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if trigger is None else writer.trigger(processingTime=trigger)
    query = writer.start()
    if wait:
        query.awaitTermination()
    return query


def read_dead_letters(spark: SparkSession, out_dir: str) -> DataFrame:
    """All dead letters written by the stream so far, in the form that the repair job takes.

    A record that was landed again in a later batch still gives one letter for each target."""
    letters = spark.read.option("basePath", f"{out_dir}/dead_letters").parquet(f"{out_dir}/dead_letters/batch=*")
    return letters.dropDuplicates(["topic", "partition", "offset", "target_table"])


__all__ = ["Target", "run_stream_ingest", "read_table", "read_state", "read_dead_letters", "process_batch", "OTHER_TABLE"]
