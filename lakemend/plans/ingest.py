"""Batch ingest of the change feed into the target tables, and the reports built on it.

The same transforms run inside the streaming job's micro-batches (``lakemend.streaming``);
here the whole feed is one batch.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators import apply as ap
from ..operators.envelope import EMPTY, IMAGE_FIELDS, parse_feed
from ..operators.validate import ACCEPTED, KEY_LACK, MALFORMED_JSON, OTHER_TABLE, judge
from ..session import save_once
from ..sources.feed import distinct_records
from ..sources.tables import TableFolder
from ..streaming.ingest import Target, letter_payload, letter_place

CONTACTS = "CUST_CONTACT_INFO"
ACCOUNTS = "SUBS_ACCOUNT"


def judged_feed(tables: TableFolder, table_name: str = CONTACTS, records: DataFrame | None = None) -> DataFrame:
    """Every feed record parsed (with salvage) and judged against one target table."""
    spec = tables.specs[table_name]
    source, _ = tables.keys_for(table_name)
    feed = records if records is not None else tables.feed
    return judge(parse_feed(feed), spec, source.key if source else None)


def store_judged(judged: DataFrame) -> DataFrame:
    """A judged feed written once, for jobs that read it several times.

    All records and columns stay, but an accepted change keeps only its typed rows and not the texts they
    were read from, and a rejected one the reverse: neither applying changes nor dead letters need the rest.
    """
    accepted = F.col("verdict") == ACCEPTED
    reported = ~F.col("verdict").isin(ACCEPTED, OTHER_TABLE) | F.col("also_key_lack")
    texts = ("value", "_json", "_fixed", *IMAGE_FIELDS)
    return save_once(judged.select(*[
        F.when(accepted, F.col(c)).alias(c) if c in ("new", "old") else F.when(reported, F.col(c)).alias(c) if c in texts else F.col(c)
        for c in judged.columns
    ]), "judged-feed")


def ingest_table(tables: TableFolder, table_name: str = CONTACTS, stored: DataFrame | None = None, judged: DataFrame | None = None) -> DataFrame:
    """The target table after applying every accepted change of the feed in source order."""
    spec = tables.specs[table_name]
    _, target = tables.keys_for(table_name)
    judged = judged if judged is not None else judged_feed(tables, table_name)
    return ap.apply_changes(stored, judged, spec, target.key if target else None)


def dead_letter_rows(judged: DataFrame, target: Target, carry: tuple[str, ...] = ()) -> DataFrame:
    """Rejects of one table as dead letters in the form that the repair job takes, one per distinct record.

    Malformed lines carry no table and keep their raw text; accepted updates whose Before lacks the key are
    applied and reported as ``InsertOrUpBeforeRowDataLack`` as well. ``carry`` names further columns to keep.
    """
    bad = judged.filter(
        (F.col("verdict").isin(ACCEPTED, OTHER_TABLE) == F.lit(False)) | F.col("also_key_lack")
    ).filter(F.col("_status") != EMPTY)
    malformed = F.col("verdict") == MALFORMED_JSON
    return distinct_records(bad).select(
        "topic", "partition", "offset",
        F.when(F.col("verdict") == ACCEPTED, F.lit(KEY_LACK)).otherwise(F.col("verdict")).alias("error_info"),
        F.when(malformed, F.lit(None).cast("string")).otherwise(F.lit(target.spec.name)).alias("target_table"),
        F.when(malformed, F.col("value")).otherwise(letter_payload(target)).alias("payload"),
        *letter_place(),
        *carry,
    )


def target_of(tables: TableFolder, table_name: str = CONTACTS) -> Target:
    """A target table with its spec and protection keys."""
    return Target(tables.specs[table_name], *tables.keys_for(table_name))


def stream_ingest_contacts_batch(spark: SparkSession, root: str) -> DataFrame:
    """CUST_CONTACT_INFO rebuilt from the stored table and the whole feed as one batch."""
    t = TableFolder(spark, root)
    return ingest_table(t, CONTACTS, stored=t.contact_base)


def ingest_rejects(spark: SparkSession, root: str) -> DataFrame:
    """Dead letters of the contact ingest: each rejected record with reason and target table."""
    t = TableFolder(spark, root)
    return dead_letter_rows(judged_feed(t, CONTACTS), target_of(t)).select("partition", "offset", "error_info", "target_table")


def accounts_table(spark: SparkSession, root: str) -> DataFrame:
    """SUBS_ACCOUNT built from an empty table with its feed changes, keyed on the key derived
    from its spec (required columns plus qualifying partition fields)."""
    return ingest_table(TableFolder(spark, root), ACCOUNTS, stored=None)


def account_balance_by_region(spark: SparkSession, root: str) -> DataFrame:
    """Accounts and total balance per region and status of the rebuilt account table; NULLs
    form their own groups and an all-NULL balance sums to NULL."""
    accounts = accounts_table(spark, root)
    return accounts.groupBy("REGION", "ACCT_STATUS").agg(
        F.count(F.lit(1)).alias("n_accounts"), F.sum("BALANCE").cast("decimal(24,2)").alias("total_balance")
    )
