"""Changes that do not fit the order they arrived in, or the table as it stood just before them."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.cipher import decrypt_text
from ..functions.convert import utc_trunc
from ..operators import apply as ap
from ..operators.ordered import last_before, least_after, newer_but_earlier
from ..operators.validate import ACCEPTED, change_key
from ..session import save_once
from ..sources.tables import TableFolder
from .ingest import CONTACTS, judged_feed

_VERSION = ["op_scn", "seq_id"]


def _arrivals(t: TableFolder) -> DataFrame:
    """Each accepted contact change once, with its key and ``arrived``, the first broker time in microseconds."""
    accepted = judged_feed(t).where(F.col("verdict") == ACCEPTED)
    rows = accepted.select(*change_key(t.specs[CONTACTS]), *_VERSION, F.unix_micros("timestamp").alias("arrived"))
    first = rows.groupBy(*t.specs[CONTACTS].key, *_VERSION).agg(F.min("arrived").alias("arrived"))
    return save_once(first, "arrivals")


def out_of_order_changes(spark: SparkSession, root: str) -> DataFrame:
    """Accepted contact changes that arrived after a newer change to the same key, with the number of such changes.

    Applying the feed as it arrives would leave the older row in the table for each of them.
    """
    t = TableFolder(spark, root)
    key = list(t.specs[CONTACTS].key)
    counted = newer_but_earlier(_arrivals(t), key, F.struct(*_VERSION), F.col("op_scn"), "arrived", "newer_count")
    return counted.where(F.col("newer_count") > 0).select(*_VERSION, *key, "newer_count")


def out_of_order_changes_by_window(spark: SparkSession, root: str) -> DataFrame:
    """Per hour of arrival: contact changes, those that came after a newer change, their keys, and the longest
    time by which one came too late. A reader that waits that long sees the changes in order."""
    t = TableFolder(spark, root)
    key = list(t.specs[CONTACTS].key)
    rows = least_after(_arrivals(t), key, F.struct(*_VERSION), F.col("op_scn"), "arrived", "newer_arrived")
    late = F.col("newer_arrived") < F.col("arrived")
    return rows.groupBy(utc_trunc("hour", F.timestamp_micros("arrived")).alias("hour")).agg(
        F.count(F.lit(1)).alias("n"),
        F.count_if(late).alias("n_late"),
        F.count_distinct(F.when(late, F.struct(*key))).alias("late_keys"),
        (F.max(F.when(late, F.col("arrived") - F.col("newer_arrived"))) / 1e6).alias("max_wait_s"),
    )


def old_image_audit(spark: SparkSession, root: str) -> DataFrame:
    """Accepted updates and deletes whose old row does not fit the table as the changes before them left it.

    ``no_row``: the table had no row of that key. ``differs``: some columns that the old row names have other
    values, listed in ``diff_columns``. Either points to a change that was lost, rejected or damaged;
    ``prior_scn`` and ``prior_seq`` name the change that wrote the row.
    """
    t = TableFolder(spark, root)
    spec = t.specs[CONTACTS]
    _, target = t.keys_for(CONTACTS)
    key, names = list(spec.key), spec.column_names
    named = F.filter(F.array(*map(F.lit, names)), lambda c: F.map_contains_key(F.col("before"), c)).alias("named")
    accepted = judged_feed(t).where(F.col("verdict") == ACCEPTED).select(*_VERSION, "op", "verdict", "new", "old", named)
    # Stored, because each change is read twice: for what it did and for the row it expected.
    judged = save_once(accepted.dropDuplicates(_VERSION), "accepted-changes")
    state = F.struct(*[F.col(c).alias(c) for c in names], "_ver", "_deleted").alias("state")
    old = F.struct(*[F.col("old")[c].alias(c) for c in names])
    done = ap.touches(judged, spec).select(*key, F.col("_ver.a").alias("op_scn"), F.col("_ver.b").alias("seq_id"), F.lit(1).alias("step"), state)
    asked = judged.where(F.col("op").isin("U", "D")).select(
        *[F.col("old")[k].alias(k) for k in key], *_VERSION, F.lit(0).alias("step"), old.alias("old"), "named"
    ).where(" and ".join(f"{k} is not null" for k in key))
    plain = [decrypt_text(F.col(c), target.key).alias(c) if target and c in spec.protected else F.col(c) for c in names]
    stored = ap.state_from_table(t.contact_base.select(*plain), spec).select(
        *key, F.lit(None).cast("long").alias("op_scn"), F.lit(None).cast("long").alias("seq_id"), F.lit(1).alias("step"), state
    )
    rows = save_once(done.unionByName(stored).unionByName(asked, allowMissingColumns=True), "row-versions")
    # Rows of the stored table have no numbers and sort first; a change asks before it acts.
    found = last_before(rows, key, F.struct(*_VERSION, "step"), F.col("op_scn"), "state", "prior").where(F.col("step") == 0)
    gone = F.col("prior").isNull() | F.col("prior._deleted")
    differing = F.array_compact(F.array(*[F.when(F.array_contains("named", c) & ~F.col("old")[c].eqNullSafe(F.col("prior")[c]), F.lit(c)) for c in names]))
    problem = F.when(gone, F.lit("no_row")).when(F.size(differing) > 0, F.lit("differs"))
    return found.select(
        *_VERSION, *key, problem.alias("problem"),
        F.when(gone, F.array().cast("array<string>")).otherwise(differing).alias("diff_columns"),
        F.when(~gone, F.col("prior._ver.a")).alias("prior_scn"),
        F.when(~gone, F.col("prior._ver.b")).alias("prior_seq"),
    ).where(F.col("problem").isNotNull())
