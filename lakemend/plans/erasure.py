"""Removing the protected data of deleted customers from the landed feed."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.convert import convert
from ..operators.envelope import parse_feed
from ..operators.protect import FEED_IMAGES, with_changed_values
from ..operators.validate import ACCEPTED
from ..session import new_run_dir, save_once
from ..sources.feed import RECORD_ID, distinct_records
from ..sources.tables import TableFolder
from .ingest import CONTACTS, judged_feed


def gone_keys(changes: DataFrame) -> DataFrame:
    """The keys (column ``id``) whose row was deleted at the source, also after moving to other keys.

    ``changes`` has the accepted changes: ``op``, ``op_scn``, ``seq_id`` and the keys ``old_id`` and ``new_id``. A key
    whose last change moved its row shares the fate of the key it moved to. Moves only lead to later changes,
    so each round that follows them doubles the distance covered, and a few rounds settle long chains.
    """
    old, new = F.col("old_id"), F.col("new_id")

    def fate(key, moved_to, gone):
        return F.struct(key.alias("id"), F.struct(moved_to.cast("bigint").alias("next"), gone.alias("gone")).alias("fate"))

    none = F.lit(None)
    fates = F.array(
        F.when(F.col("op") == "D", fate(old, none, F.lit(True))).when(~old.eqNullSafe(new), fate(old, new, F.lit(False))),
        F.when(F.col("op") != "D", fate(new, none, F.lit(False))),
    )
    # Changes with equal numbers are told apart by their keys, in the same way for both keys of a move.
    order = F.struct("op_scn", "seq_id", "op", "old_id", "new_id").alias("order")
    each = changes.select(order, F.inline(F.filter(fates, lambda f: f["id"].isNotNull())))
    keys = save_once(each.groupBy("id").agg(F.max_by("fate", "order").alias("fate")).select("id", "fate.*"), "key-fates")
    while not keys.where(F.col("next").isNotNull()).isEmpty():
        ahead = keys.select(F.col("id").alias("next"), F.col("next").alias("then"), F.col("gone").alias("then_gone"))
        moved = keys.where(F.col("next").isNotNull()).join(ahead, "next").select("id", F.col("then").alias("next"), F.col("then_gone").alias("gone"))
        keys = save_once(keys.where(F.col("next").isNull()).unionByName(moved), "key-fates")
    return keys.where("gone").select("id")


def erase_deleted_customers(spark: SparkSession, root: str) -> DataFrame:
    """The feed without the protected values of customers that were deleted at the source.

    A record is erased if its message key or any row image names such a customer. It keeps everything but the
    protected values, which become null; text that can't be mended into an envelope is dropped whole. The
    cleaned feed is written to the run's folder with all columns of the landed records.
    """
    t = TableFolder(spark, root)
    spec = t.specs[CONTACTS]
    source, _ = t.keys_for(CONTACTS)
    fields = source.fields if source else ()
    key = spec.key[0]
    mine = F.coalesce(F.col("table_name") == CONTACTS, F.lit(False))
    in_images = [F.when(mine, convert(F.try_element_at(F.col(c), F.lit(key)), "bigint")) for _, c in FEED_IMAGES]
    number = F.substring(F.col("msg_key"), len(CONTACTS) + 2, 20).try_cast("bigint")
    in_key = F.when(F.col("msg_key") == F.concat(F.lit(CONTACTS + "|"), number.cast("string")), number)
    # Only keys and numbers are stored here, no personal data.
    seen = save_once(judged_feed(t).select(
        *RECORD_ID, F.array_distinct(F.array_compact(F.array(in_key, *in_images))).alias("ids"), (F.col("verdict") == ACCEPTED).alias("accepted"),
        "op", "op_scn", "seq_id", F.col("old")[key].alias("old_id"), F.col("new")[key].alias("new_id"),
    ), "named-keys")
    named = seen.select(*RECORD_ID, F.explode("ids").alias("id"))
    hit = named.join(gone_keys(seen.where("accepted")), "id", "left_semi").select(*RECORD_ID).distinct()
    flagged = distinct_records(t.feed).join(hit.withColumn("erased", F.lit(True)), RECORD_ID, "left").withColumn("erased", F.coalesce("erased", F.lit(False)))
    landed = t.feed.columns
    # Only the text of erased records is parsed again.
    parsed = parse_feed(flagged.withColumnRenamed("value", "landed").withColumn("value", F.when(F.col("erased"), F.col("landed"))))
    images = {name: F.col(column) for name, column in FEED_IMAGES}
    blanked = with_changed_values(F.col("_json"), images, fields, lambda _: F.lit(None).cast("string"))
    n_values = sum((F.try_element_at(i, F.lit(f)).isNotNull().cast("int") for i in images.values() for f in fields), F.lit(0))
    cleaned = parsed.withColumn("n_values", n_values).withColumn("value", F.when(F.col("erased"), blanked).otherwise(F.col("landed")))
    folder = new_run_dir(spark, "cleaned-feed")
    cleaned.select(*landed, "erased", "n_values").write.parquet(folder)
    return spark.read.parquet(folder).select("partition", "offset", "erased", "n_values", "value")
