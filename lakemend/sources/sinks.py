"""Outputs: broker topics for forwarded envelopes and dead letters, and partitioned tables."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..spec import TableSpec


def write_to_topic(events: DataFrame, bootstrap_servers: str, topic: str, partition: int | None = None,
                   key_col: str | None = None, value_col: str = "value") -> None:
    """Publish text envelopes to a topic, optionally all to one fixed partition.

    Broker writes are at-least-once; consumers de-duplicate on the change id carried in the
    envelope, since a replayed batch can publish a record again.
    """
    cols = [F.col(value_col).cast("string").alias("value"), F.lit(topic).alias("topic")]
    if key_col:
        cols.append(F.col(key_col).cast("string").alias("key"))
    if partition is not None:
        cols.append(F.lit(partition).cast("int").alias("partition"))
    events.select(*cols).write.format("kafka").option("kafka.bootstrap.servers", bootstrap_servers).save()


def write_partitioned_table(table: DataFrame, spec: TableSpec, path: str, writers: int | None = None) -> None:
    """Write a target table with one folder per partition value of its spec (identity and
    ``bucket[N]`` fields), hash-distributed over ``writers`` writer tasks."""
    from ..streaming.ingest import write_state

    write_state(table, spec, path, writers)
