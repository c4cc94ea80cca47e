"""Event-time steps for change streams: watermarks, redelivery de-duplication, windowed
latest change and per-minute verdict counts.

These are opt-in. The apply path never uses a watermark, because a change dropped for being
late would silently corrupt the table; here lateness only bounds the state these steps keep.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.convert import utc_trunc
from ..operators.envelope import EMPTY
from ..operators.validate import ACCEPTED, change_key
from ..spec import TableSpec


def watermark_feed(parsed: DataFrame, delay: str = "1 second") -> DataFrame:
    """Bound lateness on the change time (OP_TIME) so that windowed and de-duplicating steps
    downstream can drop old state. Records whose OP_TIME does not parse carry no event time
    and are left out of event-time steps."""
    return parsed.filter(F.col("op_time").isNotNull()).withWatermark("op_time", delay)


def dedup_within_ttl(parsed: DataFrame, ttl: str = "30 seconds") -> DataFrame:
    """Drop redelivered changes (same TABLE, OP_SCN, SEQ_ID) seen again within ``ttl`` of
    change time; state for a change is kept only for that long."""
    return (
        parsed.filter(F.col("_json").isNotNull() & F.col("op_time").isNotNull())
        .withWatermark("op_time", ttl)
        .dropDuplicatesWithinWatermark(["table_name", "op_scn", "seq_id"])
    )


def window_changes_stream(judged: DataFrame, spec: TableSpec, size: str = "5 seconds", delay: str = "1 second") -> DataFrame:
    """Streaming form of the windowed latest change per key: per tumbling window of OP_TIME
    and key, the accepted change with the largest (OP_SCN, SEQ_ID). Emitted in append mode
    once the watermark passes the window."""
    acc = judged.filter((F.col("verdict") == ACCEPTED) & F.col("op_time").isNotNull()).withWatermark("op_time", delay)
    ver = F.struct(F.col("op_scn"), F.col("seq_id"))
    agg = acc.groupBy(F.window("op_time", size).alias("w"), *change_key(spec)).agg(
        F.max_by(F.struct("op", "op_scn", "seq_id"), ver).alias("_c")
    )
    return agg.select(F.col("w.start").alias("window_start"), *spec.key, "_c.op", "_c.op_scn", "_c.seq_id")


def stream_change_counts(judged: DataFrame) -> DataFrame:
    """Records per minute of broker time, table and verdict, for a dashboard (``update`` or
    ``complete`` output mode, so late records are still counted)."""
    verdict = F.when(F.col("_status") == EMPTY, F.lit("empty")).otherwise(F.col("verdict"))
    return judged.groupBy(
        utc_trunc("minute", F.col("timestamp")).alias("minute"), F.col("table_name"), verdict.alias("verdict")
    ).agg(F.count(F.lit(1)).alias("n"))
