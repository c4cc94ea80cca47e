"""Per-record views of the contact change feed, each a job over a folder of tables.

They expose the steps of the ingest job one by one (parse, salvage, decode, expand, check,
judge, serialise) so data teams can inspect a feed without running the whole ingest.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators import changelog as cl
from ..operators import envelope as ev
from ..operators import protect as pr
from ..operators.validate import judge
from ..session import new_run_dir
from ..sources import feed as fd
from ..sources.tables import TableFolder, scan_table
from ..spec import derive_equality_keys as _derive_keys
from .ingest import CONTACTS


def _records(t: TableFolder) -> DataFrame:
    return fd.distinct_records(t.feed)


def parse_envelopes(spark: SparkSession, root: str) -> DataFrame:
    """Envelopes of the records that are standard JSON objects as landed (no salvage)."""
    return ev.parse_envelopes(_records(TableFolder(spark, root)))


def salvage_feed(spark: SparkSession, root: str) -> DataFrame:
    """clean / salvaged / malformed status and usable text of every non-empty record."""
    return ev.salvage_feed(_records(TableFolder(spark, root)))


def filter_valid_json(spark: SparkSession, root: str) -> DataFrame:
    """Records that are JSON objects as landed; the rest form the side output."""
    valid, _side = ev.filter_valid_json(_records(TableFolder(spark, root)))
    return valid


def filter_valid_json_rejects(spark: SparkSession, root: str) -> DataFrame:
    """The side output of :func:`filter_valid_json`, raw text kept."""
    _valid, side = ev.filter_valid_json(_records(TableFolder(spark, root)))
    return side


def select_images(spark: SparkSession, root: str) -> DataFrame:
    """Before and after image each clean envelope uses."""
    return ev.select_images(parse_envelopes(spark, root))


def _clean_parsed(t: TableFolder) -> DataFrame:
    return ev.parse_feed(_records(t), salvage=False)


def decode_rows(spark: SparkSession, root: str) -> DataFrame:
    """Typed contact rows of clean I and U envelopes, protected columns decrypted."""
    t = TableFolder(spark, root)
    source, _ = t.keys_for(CONTACTS)
    return cl.decode_rows(_clean_parsed(t), t.specs[CONTACTS], source.key if source else None)


def expand_changelog(spark: SparkSession, root: str) -> DataFrame:
    """Changelog rows (+I, -U, +U, -D) of clean contact envelopes, with the key."""
    t = TableFolder(spark, root)
    return cl.expand_changelog(_clean_parsed(t), t.specs[CONTACTS]).drop("image")


def check_key_present(spark: SparkSession, root: str) -> DataFrame:
    """Whether +I and -U rows carry their key."""
    t = TableFolder(spark, root)
    spec = t.specs[CONTACTS]
    return cl.check_key_present(cl.expand_changelog(_clean_parsed(t), spec), spec)


def check_image_complete(spark: SparkSession, root: str) -> DataFrame:
    """Whether +U rows name every column and -D rows carry the key."""
    t = TableFolder(spark, root)
    spec = t.specs[CONTACTS]
    return cl.check_image_complete(cl.expand_changelog(_clean_parsed(t), spec), spec)


def check_image_complete_positional(spark: SparkSession, root: str) -> DataFrame:
    """The positional completeness check of +U and -D rows."""
    t = TableFolder(spark, root)
    spec = t.specs[CONTACTS]
    source, _ = t.keys_for(CONTACTS)
    return cl.check_image_complete_positional(cl.expand_changelog(_clean_parsed(t), spec), spec, source.key if source else None)


def judged_records(t: TableFolder) -> DataFrame:
    """Distinct non-empty records, salvaged where needed and judged for the contact table."""
    source, _ = t.keys_for(CONTACTS)
    parsed = ev.parse_feed(_records(t)).filter(F.col("_status") != ev.EMPTY)
    return judge(parsed, t.specs[CONTACTS], source.key if source else None)


def route_rejects(spark: SparkSession, root: str) -> DataFrame:
    """One verdict per distinct non-empty record."""
    return judged_records(TableFolder(spark, root)).select("partition", "offset", "verdict", "also_key_lack")


def serialize_envelopes(spark: SparkSession, root: str) -> DataFrame:
    """JSON text of every record that is (or salvages to) a JSON object."""
    return ev.serialize_envelopes(ev.parse_feed(_records(TableFolder(spark, root))))


def derive_equality_keys(spark: SparkSession, root: str) -> DataFrame:
    """Upsert key of every configured table."""
    t = TableFolder(spark, root)
    return _derive_keys(t.table("table_specs"), t.table("table_partitions"))


def _parsed_salvaged(t: TableFolder) -> DataFrame:
    return ev.parse_feed(_records(t))


def decrypt_columns(spark: SparkSession, root: str) -> DataFrame:
    """Protected feed values decrypted with the producer's key."""
    t = TableFolder(spark, root)
    source, _ = t.keys_for(CONTACTS)
    return pr.decrypt_columns(_parsed_salvaged(t), source.fields, source.key)


def rekey_columns(spark: SparkSession, root: str) -> DataFrame:
    """Protected feed values moved from the producer's key to the consumer's."""
    t = TableFolder(spark, root)
    source, target = t.keys_for(CONTACTS)
    return pr.rekey_columns(_parsed_salvaged(t), source.fields, source.key, target.key)


def undecryptable_values_report(spark: SparkSession, root: str) -> DataFrame:
    """Protected feed values that fail to decrypt, per day and field."""
    t = TableFolder(spark, root)
    source, _ = t.keys_for(CONTACTS)
    retired = t.protection.get(("retired", CONTACTS))
    return pr.undecryptable_values_report(_parsed_salvaged(t), source.fields, source.key, retired.key if retired else None)


def encrypt_columns(spark: SparkSession, root: str, fields: tuple[str, ...] = ("CONTACT_PHONE", "CITY")) -> DataFrame:
    """Chosen stored columns encrypted under the consumer's key."""
    t = TableFolder(spark, root)
    _, target = t.keys_for(CONTACTS)
    return pr.encrypt_table_columns(t.contact_base, ["CUST_ID"], list(fields), target.key)


def decrypt_table_columns(spark: SparkSession, root: str) -> DataFrame:
    """The stored contact table's protected columns in plaintext."""
    t = TableFolder(spark, root)
    _, target = t.keys_for(CONTACTS)
    return pr.decrypt_table_columns(t.contact_base, ["CUST_ID"], list(target.fields), target.key)


def shared_protected_values(spark: SparkSession, root: str) -> DataFrame:
    """Protected ciphertexts held by more than one stored customer."""
    t = TableFolder(spark, root)
    return pr.shared_protected_values(t.contact_base, "CUST_ID", t.specs[CONTACTS].protected)


def replay_from_edge(spark: SparkSession, root: str, mode: str = "Earliest") -> DataFrame:
    """Records a reader starting at the named edge sees."""
    return fd.replay_from_edge(TableFolder(spark, root).feed, mode).select("partition", "offset")


def replay_from_timestamp(spark: SparkSession, root: str, epoch_ms: int = 1772928000000) -> DataFrame:
    """Replay from 2026-03-08 00:00:00 UTC (epoch milliseconds) in every partition."""
    return fd.replay_from_timestamp(TableFolder(spark, root).feed, epoch_ms).select("partition", "offset", "timestamp")


def replay_from_offset(spark: SparkSession, root: str) -> DataFrame:
    """Replay from each partition's midpoint offset, inclusive."""
    feed = TableFolder(spark, root).feed
    return fd.replay_from_offsets(feed, fd.midpoint_offsets(feed)).select("partition", "offset", "value")


def scan_table_where(spark: SparkSession, root: str) -> DataFrame:
    """VIP1/VIP2 contacts with a negative credit balance, all columns."""
    t = TableFolder(spark, root)
    return scan_table(t.contact_base, F.col("CUST_LEVEL").isin("VIP1", "VIP2") & (F.col("CREDIT_BAL") < 0))


def bucket_partition_rows(spark: SparkSession, root: str, writers: int = 16) -> DataFrame:
    """The stored contact table written by its partitions, with each contact's ``CUST_ID_bucket`` read back."""
    folder = write_contacts_by_bucket(spark, root, new_run_dir(spark, "contacts-by-bucket"), writers)
    return spark.read.parquet(folder).select("CUST_ID", F.col("CUST_ID_bucket").cast("int").alias("CUST_ID_bucket"))


def stream_change_counts(spark: SparkSession, root: str) -> DataFrame:
    """Records per minute of broker time, table and verdict over the whole feed (null and
    blank values under verdict ``empty``); the streaming job keeps the same counts."""
    from .reports import stream_change_counts_batch

    t = TableFolder(spark, root)
    source, _ = t.keys_for(CONTACTS)
    judged = judge(ev.parse_feed(_records(t)), t.specs[CONTACTS], source.key if source else None)
    return stream_change_counts_batch(judged)


def write_contacts_by_bucket(spark: SparkSession, root: str, out_path: str, writers: int = 16) -> str:
    """Write the stored contact table with one folder per ``CUST_ID_bucket`` value, using
    ``writers`` writer tasks; returns the path."""
    from ..sources.sinks import write_partitioned_table

    t = TableFolder(spark, root)
    write_partitioned_table(t.contact_base, t.specs[CONTACTS], out_path, writers)
    return out_path
