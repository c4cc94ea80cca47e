"""Streaming ingest that also repairs partial changes, each against the table as it stood at that change.

Every micro-batch adds its judged changes to a log and then writes a table version from the stored table
and the whole log, with applied and repaired changes in one commit. A change that arrives late can alter
what a repair should have found, so repairs are worked out anew; the result depends neither on the order
of arrival nor on the cut into batches. To keep the log short, start a new run from a table version once no
older changes can arrive.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators import apply as ap
from ..operators import repair as rp
from ..operators.envelope import EMPTY, MALFORMED, parse_feed
from ..operators.protect import rekey_image
from ..operators.replay import CHANGE, replay_with_repairs
from ..operators.validate import ACCEPTED, KEY_LACK, MALFORMED_JSON, ROW_LACK, judge
from ..plans.ingest import CONTACTS
from ..session import new_run_dir
from ..sources.feed import distinct_records, read_table_stream
from ..sources.tables import TableFolder
from . import ingest as si


def _log(spark: SparkSession, out_dir: str, kind: str, batch_id: int) -> DataFrame:
    """What this and all earlier batches have logged."""
    return spark.read.option("basePath", f"{out_dir}/{kind}").parquet(f"{out_dir}/{kind}/batch=*").where(F.col("batch") <= batch_id).drop("batch")


def process_batch(spark: SparkSession, batch: DataFrame, batch_id: int, target: si.Target, out_dir: str) -> None:
    """Log one batch and commit the table that all changes so far give, with the changes that stay unresolved.

    A batch that runs again overwrites what it wrote before.
    """
    spec, source, own = target.spec, target.source, target.target
    parsed = parse_feed(distinct_records(batch)).where(F.col("_status") != EMPTY)
    # Changes of other tables are left out before their values are typed and decrypted.
    own_changes = parsed.where((F.col("_status") == MALFORMED) | (F.col("table_name") == spec.name))
    judged = judge(own_changes, spec, source.key if source else None).persist()
    try:
        touches = ap.seal(ap.touches(judged, spec), spec, own.key if own else None)
        touches.where(F.col(spec.key[0]).isNotNull()).write.mode("overwrite").parquet(f"{out_dir}/changes/batch={batch_id}")

        def image(name: str):
            return (rekey_image(F.col(name), source.fields, source.key, own.key) if source and own else F.col(name)).alias(name)

        place = ["topic", "partition", "offset"]
        partial = judged.where(F.col("verdict") == ROW_LACK)
        partial.select(*CHANGE, "op", image("before"), image("after"), *place, si.letter_payload(target).alias("payload"), *si.letter_place()).write.mode("overwrite").parquet(f"{out_dir}/partial/batch={batch_id}")
        other = judged.where(~F.col("verdict").isin(ACCEPTED, ROW_LACK) | F.col("also_key_lack"))
        malformed = F.col("verdict") == MALFORMED_JSON
        other.select(
            *place,
            F.when(F.col("verdict") == ACCEPTED, KEY_LACK).otherwise(F.col("verdict")).alias("error_info"),
            F.when(~malformed, F.lit(spec.name)).alias("target_table"),
            F.when(malformed, F.col("value")).otherwise(si.letter_payload(target)).alias("payload"),
            *si.letter_place(),
        ).write.mode("overwrite").parquet(f"{out_dir}/dead_letters/batch={batch_id}")
    finally:
        judged.unpersist()
    letters = _log(spark, out_dir, "partial", batch_id)
    changes = _log(spark, out_dir, "changes", batch_id).dropDuplicates([*spec.key, "_ver"])
    once = letters.select(*CHANGE, "op", "before", "after").dropDuplicates(CHANGE)
    state, verdicts = replay_with_repairs(target.base, changes, once, spec)
    open_ = verdicts.where(F.col("verdict") != rp.UNIQUE).select(*CHANGE, F.col("verdict").alias("reason"))
    unresolved = letters.join(open_, CHANGE).drop("before", "after", "op", *CHANGE).withColumn("error_info", F.lit(ROW_LACK))
    unresolved.withColumn("target_table", F.lit(spec.name)).write.mode("overwrite").parquet(f"{out_dir}/unresolved/v={batch_id}")
    si.write_state(state, spec, f"{out_dir}/state/{spec.name}/v={batch_id}")
    si.commit_version(spark, out_dir, spec, batch_id)


def run_repairing_ingest(spark: SparkSession, stream: DataFrame, target: si.Target, out_dir: str, checkpoint: str, trigger: str | None = None) -> None:
    """Run the stream until it has caught up, or with a ``trigger`` such as ``"10 seconds"`` until it is stopped."""
    writer = stream.writeStream.foreachBatch(lambda batch, batch_id: process_batch(spark, batch, batch_id, target, out_dir)).option("checkpointLocation", checkpoint)
    (writer.trigger(processingTime=trigger) if trigger else writer.trigger(availableNow=True)).start().awaitTermination()


def repaired_contacts(spark: SparkSession, root: str) -> DataFrame:
    """CUST_CONTACT_INFO kept current from the feed as a stream, with partial updates and deletes repaired on the way."""
    t = TableFolder(spark, root)
    run = new_run_dir(spark, "repairing-ingest")
    target = si.Target(t.specs[CONTACTS], *t.keys_for(CONTACTS), t.contact_base)
    run_repairing_ingest(spark, read_table_stream(spark, t.path("change_feed")), target, f"{run}/out", f"{run}/checkpoint")
    return si.read_table(spark, f"{run}/out", target.spec)
