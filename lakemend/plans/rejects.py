"""What becomes of the contact ingest's dead letters: repaired, made moot by later changes, or still open."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators import repair as rp
from ..operators.ordered import least_after
from ..operators.validate import ACCEPTED, MALFORMED_JSON, ROW_LACK
from ..session import new_run_dir, save_once
from ..sources.feed import RECORD_ID
from ..sources.tables import TableFolder
from .ingest import CONTACTS, dead_letter_rows, ingest_table, judged_feed, store_judged, target_of
from .repair_job import run_repair

REPAIRED = "repaired"
_VERSION = ["op_scn", "seq_id"]
_LETTER = ["_seq", "payload", "error_info", "target_table", "dead_time"]


def repair_ingest_rejects(spark: SparkSession, root: str) -> DataFrame:
    """Every dead letter of the contact ingest with what the repair job made of it.

    The ingested table and its letters are stored, and the repair job runs on them. All letters are judged
    against the table as the ingest left it; those that stay unresolved go to a second-level output.
    """
    t = TableFolder(spark, root)
    judged = store_judged(judged_feed(t))
    letters = save_once(dead_letter_rows(judged, target_of(t)), "ingest-rejects")
    ingested = save_once(ingest_table(t, stored=t.contact_base, judged=judged), "ingested-contacts")
    outputs = run_repair(spark, t, letters=letters.select(*_LETTER), table=ingested)
    verdicts = spark.read.parquet(outputs["verdicts"]).select("_seq", "verdict")
    outcome = (
        F.when(F.col("error_info") == MALFORMED_JSON, F.lit(MALFORMED_JSON))
        .when(F.col("error_info") != ROW_LACK, F.lit(rp.NOT_REPAIRABLE))
        .when(F.col("verdict") == rp.UNIQUE, F.lit(REPAIRED))
        .otherwise(F.col("verdict"))
    )
    return letters.join(verdicts, "_seq", "left").select("partition", "offset", "error_info", outcome.alias("outcome"))


def rejects_with_successor(judged: DataFrame, letters: DataFrame, key: str) -> DataFrame:
    """Add ``status`` and ``next`` to dead letters that carry ``op_scn``, ``seq_id``, ``also_key_lack`` and their row's ``key``.

    ``next`` is the earliest accepted change with a larger version that names the same key in its old or its
    new row, and so decided the whole row after the rejected change.
    """
    named = F.array_distinct(F.array_compact(F.array(F.col("old")[key], F.col("new")[key])))
    setters = judged.where((F.col("verdict") == ACCEPTED) & F.col("op_scn").isNotNull() & F.col("seq_id").isNotNull()).select(
        F.explode(named).alias(key), *_VERSION, F.struct(*_VERSION).alias("change")
    ).dropDuplicates([key, *_VERSION])
    placed = F.col(key).isNotNull() & F.col("op_scn").isNotNull() & F.col("seq_id").isNotNull() & ~F.col("also_key_lack")
    rows = save_once(setters.unionByName(letters.where(placed), allowMissingColumns=True), "rejects-and-changes")
    # At the same version an accepted change sorts first, so it does not count as later.
    order = F.struct(*_VERSION, F.col("change").isNull())
    found = least_after(rows, [key], order, F.col("op_scn"), "change", "next").where(F.col("change").isNull())
    status = F.when(F.col("next").isNotNull(), F.lit("superseded")).otherwise(F.lit("open"))
    rest = letters.where(~placed).withColumn("status", F.when(F.col("also_key_lack"), F.lit("applied")).otherwise(F.lit("unknown")))
    return found.drop("change").withColumn("status", status).unionByName(rest, allowMissingColumns=True)


def rejects_still_open(spark: SparkSession, root: str) -> DataFrame:
    """The contact ingest's dead letters, sorted by whether the table is still wrong without them.

    ``applied`` changes were only reported, ``superseded`` ones were overtaken by a later change to the whole
    row, and ``unknown`` ones name no customer or no place in the order. The ``open`` ones are written as
    input for the repair job, which then never undoes newer data.
    """
    t = TableFolder(spark, root)
    key = t.specs[CONTACTS].key[0]
    judged = store_judged(judged_feed(t))
    letters = save_once(dead_letter_rows(judged, target_of(t), ("msg_key", *_VERSION, "also_key_lack")), "ingest-rejects")
    number = F.when(F.col("msg_key").rlike(rf"\A{CONTACTS}\|-?[0-9]+\z"), F.substring_index("msg_key", "|", -1).try_cast("bigint"))
    about = letters.select(*RECORD_ID, "error_info", number.alias(key), *_VERSION, "also_key_lack")
    sorted_out = save_once(rejects_with_successor(judged, about, key), "sorted-rejects")
    open_letters = letters.join(sorted_out.where(F.col("status") == "open"), RECORD_ID, "left_semi")
    open_letters.select(*_LETTER).write.parquet(new_run_dir(spark, "open-rejects"))
    return sorted_out.select(
        "partition", "offset", "error_info", key, "status", F.col("next.op_scn").alias("next_scn"), F.col("next.seq_id").alias("next_seq")
    )
