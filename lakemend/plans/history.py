"""Change history over the contact feed: latest change per key, point-in-time tables, net
changes, row versions, key moves and row-count reconciliation.

All are built from the same *touches* the ingest job applies (see ``operators.apply``), so
they agree with the rebuilt table by construction.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..functions.cipher import encrypt_text
from ..functions.convert import utc_date
from ..operators.envelope import EMPTY
from ..sources.feed import RECORD_ID, distinct_records
from ..operators import apply as ap
from ..operators.validate import ACCEPTED, change_key
from ..session import save_once
from ..sources.tables import TableFolder
from .ingest import CONTACTS, judged_feed, store_judged


def _ctx(spark: SparkSession, root: str):
    t = TableFolder(spark, root)
    spec = t.specs[CONTACTS]
    source, target = t.keys_for(CONTACTS)
    return t, spec, (target.key if target else None)


def latest_change_per_key(spark: SparkSession, root: str) -> DataFrame:
    """The last accepted change of each contact key, by numeric (OP_SCN, SEQ_ID)."""
    t, spec, _ = _ctx(spark, root)
    return ap.latest_change_per_key(judged_feed(t), spec)


def upsert_rows(spark: SparkSession, root: str) -> DataFrame:
    """Stored table with accepted inserts and updates upserted; deletes not applied."""
    t, spec, target = _ctx(spark, root)
    return ap.upsert_rows(t.contact_base, judged_feed(t), spec, target)


def delete_by_key(spark: SparkSession, root: str) -> DataFrame:
    """Stored rows that no accepted delete names."""
    t, spec, _ = _ctx(spark, root)
    return ap.delete_by_key(t.contact_base, judged_feed(t), spec)


def _changes_before(judged: DataFrame, moment: Column) -> DataFrame:
    return judged.filter(F.col("op_time") < moment)


def table_as_of(spark: SparkSession, root: str, moment: str) -> DataFrame:
    """The contact table as the feed's accepted changes with OP_TIME before ``moment``
    (UTC, ``yyyy-MM-dd HH:mm:ss``) leave it; later changes are ignored even if they arrived
    earlier."""
    t, spec, target = _ctx(spark, root)
    judged = _changes_before(judged_feed(t), F.lit(moment + "Z").cast("timestamp"))
    return ap.apply_changes(t.contact_base, judged, spec, target)


def table_as_of_time(spark: SparkSession, root: str) -> DataFrame:
    """The contact table as it stood at 2026-03-08 00:00:00 UTC."""
    return table_as_of(spark, root, "2026-03-08 00:00:00")


def contact_totals_by_day(spark: SparkSession, root: str) -> DataFrame:
    """Customers, VIPs and credit balance per service level at the end of each day (UTC) that has changes.

    Each customer counts with the newest change whose OP_TIME is not after the day, whenever it arrived. Per
    customer only the newest change of a day is kept; what it adds to and takes from the levels is then summed up
    along the days, so no day's table is built.
    """
    t, spec, _ = _ctx(spark, root)
    key = list(spec.key)
    counted = ["CUST_LEVEL", "VIP_FLAG", "CREDIT_BAL"]
    state = F.struct("_ver", "_deleted", *counted)
    judged = judged_feed(t).filter(F.col("op_time").isNotNull()).withColumn("day", utc_date(F.col("op_time")))
    newest = ap.touches(judged, spec, carry=["day"]).groupBy(*key, "day").agg(F.max(state).alias("state"))
    changes = save_once(newest, "daily-changes")
    days = sorted(r["day"] for r in changes.select("day").distinct().collect())  # calendar days, so never many
    all_days = F.array(*[F.lit(d) for d in days]).cast("array<date>")
    # The stored table is there before the first day's changes.
    stored = ap.state_from_table(t.contact_base, spec).select(*key, F.get(all_days, 0).alias("day"), state.alias("state"))
    along = Window.partitionBy(*key).orderBy("day")
    by_day = changes.unionByName(stored).groupBy(*key, "day").agg(F.max("state").alias("state"))
    now = by_day.withColumn("now", F.max("state").over(along.rowsBetween(Window.unboundedPreceding, 0)))
    steps = now.withColumn("before", F.lag("now").over(along)).filter(~F.col("now").eqNullSafe(F.col("before")))

    def step(row: str, sign: int) -> Column:
        live = F.col(row).isNotNull() & ~F.col(row)["_deleted"]
        return F.when(live, F.struct(F.lit(sign).alias("n"), *[F.col(row)[c].alias(c) for c in counted]))

    moves = steps.select("day", F.inline(F.array_compact(F.array(step("now", 1), step("before", -1)))))
    sums = {"n_customers": F.col("n"), "n_vip": F.when(F.col("VIP_FLAG"), F.col("n")), "n_balances": F.when(F.col("CREDIT_BAL").isNotNull(), F.col("n")), "total_balance": F.col("n") * F.col("CREDIT_BAL")}
    per_day = moves.groupBy("CUST_LEVEL", "day").agg(*[F.coalesce(F.sum(v), F.lit(0)).alias(name) for name, v in sums.items()])
    levels = Window.partitionBy("CUST_LEVEL").orderBy("day")
    totals = per_day.select(
        "CUST_LEVEL", "day", F.lead("day").over(levels).alias("until"),
        *[F.sum(name).over(levels.rowsBetween(Window.unboundedPreceding, 0)).alias(name) for name in sums],
    ).filter(F.col("n_customers") > 0)
    # A level's totals hold on all days until its next change.
    held = F.filter(all_days, lambda d: (d >= F.col("day")) & (F.col("until").isNull() | (d < F.col("until"))))
    return totals.withColumn("day", F.explode(held)).select(
        "day", "CUST_LEVEL", "n_customers", "n_vip", F.when(F.col("n_balances") > 0, F.col("total_balance")).cast("decimal(22,2)").alias("total_balance")
    )


def net_changes(spark: SparkSession, root: str, start: str, end: str) -> DataFrame:
    """Keys whose row differs between the table as of ``start`` and as of ``end``:
    insert (absent at start), delete (absent at end) or update. Both states come out of one
    aggregation: per key, the newest touch before each moment."""
    t, spec, target = _ctx(spark, root)
    key = list(spec.key)
    start_ts, end_ts = F.lit(start + "Z").cast("timestamp"), F.lit(end + "Z").cast("timestamp")
    judged = judged_feed(t).filter(F.col("op_time") < end_ts)
    touched = ap.touches(judged.withColumn("_early", F.col("op_time") < start_ts), spec, carry=["_early"])
    stored = ap.state_from_table(t.contact_base, spec).withColumn("_early", F.lit(True))
    rows = stored.unionByName(touched)
    payload = [c for c in rows.columns if c not in key and c != "_early"]
    row = F.struct(*payload)
    per_key = rows.groupBy(*key).agg(
        F.max_by(row, F.when(F.col("_early"), F.col("_ver"))).alias("_a"),
        F.max_by(row, F.col("_ver")).alias("_b"),
    )
    protected = set(spec.protected)

    def side(s: str) -> Column:
        cols = []
        for c in spec.column_names:
            v = F.col(c) if c in key else F.col(s)[c]
            if c in protected and target is not None:
                v = F.when(F.col(s)["_plain"], encrypt_text(v, target)).otherwise(v)
            cols.append(v.alias(c))
        present = F.col(s).isNotNull() & ~F.coalesce(F.col(s)["_deleted"], F.lit(True))
        return F.when(present, F.struct(*cols))

    a, b = side("_a"), side("_b")
    diff = F.lit(False)
    for c in spec.column_names:
        diff = diff | ~a[c].eqNullSafe(b[c])
    change = F.when(a.isNull() & b.isNotNull(), F.lit("insert")).when(a.isNotNull() & b.isNull(), F.lit("delete")).when(
        a.isNotNull() & b.isNotNull() & diff, F.lit("update")
    )
    return per_key.select(*key, change.alias("change")).filter(F.col("change").isNotNull())


def net_changes_between(spark: SparkSession, root: str) -> DataFrame:
    """Net change per customer over 2026-03-05 (UTC)."""
    return net_changes(spark, root, "2026-03-05 00:00:00", "2026-03-06 00:00:00")


def key_change_report(spark: SparkSession, root: str) -> DataFrame:
    """Accepted updates that move a contact to a new key: old and new CUST_ID per change."""
    t, spec, _ = _ctx(spark, root)
    k = spec.key[0]
    moves = judged_feed(t).filter(
        (F.col("verdict") == ACCEPTED) & (F.col("op") == "U") & F.col("old")[k].isNotNull() & F.col("new")[k].isNotNull()
        & (F.col("old")[k] != F.col("new")[k])
    )
    return moves.select(
        "op_scn", "seq_id", F.col("old")[k].alias("old_cust_id"), F.col("new")[k].alias("new_cust_id")
    ).dropDuplicates(["op_scn", "seq_id"])


def _ordered_touches(judged: DataFrame, spec) -> DataFrame:
    # One touch per (key, change): copies of a change collapse.
    return ap.touches(judged, spec).filter(F.col(spec.key[0]).isNotNull()).dropDuplicates([*spec.key, "_ver"])


def change_history_versions(spark: SparkSession, root: str) -> DataFrame:
    """One row per version of a contact: every accepted I or U starts one, the next accepted
    change touching the key ends it. Protected columns in plaintext."""
    t, spec, _ = _ctx(spark, root)
    key = list(spec.key)
    # Stored, because finding the next versions reads the touches several times.
    touched = save_once(_ordered_touches(judged_feed(t), spec), "contact-touches")
    nxt = ap.next_version_per_key(touched, key)
    versions = nxt.filter(~F.col("_deleted"))
    return versions.select(
        *key,
        F.col("_ver.a").alias("valid_from_scn"),
        F.col("_ver.b").alias("valid_from_seq"),
        F.col("_next.a").alias("valid_to_scn"),
        F.col("_next.b").alias("valid_to_seq"),
        F.col("_next").isNull().alias("is_current"),
        *[c for c in spec.column_names if c not in key],
    )


def row_count_reconciliation(spark: SparkSession, root: str) -> DataFrame:
    """stored_rows + created - removed = final_rows for one ingest run, with accepted and
    rejected record counts. A touch creates a key when the key was absent just before it
    and removes one when it was present."""
    t, spec, target = _ctx(spark, root)
    key = list(spec.key)
    judged = store_judged(judged_feed(t))
    stored_keys = t.contact_base.select(*key, F.lit(True).alias("_stored"))
    touched = save_once(_ordered_touches(judged, spec).select(*key, "_ver", "_deleted"), "touched-keys")
    # The state just before a touch is the state its predecessor left; found by joining each
    # touch to the touch whose next version it is, so no key's history sorts in one task.
    preds = ap.next_version_per_key(touched, key).filter(F.col("_next").isNotNull()).select(
        *key, F.col("_next").alias("_ver"), (~F.col("_deleted")).alias("_prev_present")
    )
    touched = touched.join(preds, [*key, "_ver"], "left").join(stored_keys, key, "left")
    before = F.coalesce(F.col("_prev_present"), F.coalesce(F.col("_stored"), F.lit(False)))
    steps = touched.select((~F.col("_deleted") & ~before).alias("_c"), (F.col("_deleted") & before).alias("_r"))
    moves = steps.agg(F.count(F.when(F.col("_c"), 1)).alias("created"), F.count(F.when(F.col("_r"), 1)).alias("removed"))
    stored_rows = t.contact_base.select(F.count(F.lit(1))).scalar()
    final_rows = ap.apply_changes(t.contact_base, judged, spec, target).select(F.count(F.lit(1))).scalar()
    records = judged.filter(F.col("_status") != EMPTY).select(*RECORD_ID, "table_name", "verdict")
    mine = distinct_records(records.filter((F.col("table_name") == CONTACTS) | (F.col("verdict") == "malformed_json")))
    accepted = mine.filter(F.col("verdict") == ACCEPTED).select(F.count(F.lit(1))).scalar()
    rejected = mine.filter(F.col("verdict") != ACCEPTED).select(F.count(F.lit(1))).scalar()
    return moves.select(
        stored_rows.alias("stored_rows"), "created", "removed", final_rows.alias("final_rows"),
        accepted.alias("accepted"), rejected.alias("rejected"),
    )


def window_changes(spark: SparkSession, root: str, size: str = "5 seconds") -> DataFrame:
    """Last accepted change per contact key within each tumbling window of OP_TIME
    (epoch-aligned, UTC), over the whole feed: nothing is dropped for lateness."""
    t, spec, _ = _ctx(spark, root)
    acc = judged_feed(t).filter((F.col("verdict") == ACCEPTED) & F.col("op_time").isNotNull())
    rows = acc.select(
        F.window("op_time", size).start.alias("window_start"), *change_key(spec), "op", "op_scn", "seq_id",
        ap.feed_version().alias("_ver"),
    )
    return ap.latest_per_key(rows, ["window_start", *spec.key]).drop("_ver")
