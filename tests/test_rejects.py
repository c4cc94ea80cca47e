"""Dead letters of the ingest followed up on the given feed, compared with plain loops over its changes."""

import datetime
import decimal
import re

import pytest
from pyspark.sql import functions as F

from lakemend.operators.protect import rekey_image
from lakemend.plans import rejects
from lakemend.plans.ingest import CONTACTS, judged_feed, stream_ingest_contacts_batch
from lakemend.sources.tables import TableFolder


@pytest.fixture(scope="module")
def judged(spark, data_dir):
    t = TableFolder(spark, f"{data_dir}/sf0.001")
    source, target = t.keys_for(CONTACTS)
    before = rekey_image(F.col("before"), source.fields, source.key, target.key).alias("before")
    names = ["partition", "offset", "msg_key", "verdict", "also_key_lack", "_status", "op", "op_scn", "seq_id", "old", "new"]
    rows = judged_feed(t).select(*names, before).collect()
    return t, list({(r.partition, r.offset): r for r in rows if r["_status"] != "empty"}.values())


def rejected(rows):
    reasons = {(r.partition, r.offset): "InsertOrUpBeforeRowDataLack" if r.verdict == "accepted" else r.verdict for r in rows if r.verdict != "other_table" and (r.verdict != "accepted" or r.also_key_lack)}
    return [(r, reasons[r.partition, r.offset]) for r in rows if (r.partition, r.offset) in reasons]


def test_status_of_each_reject(spark, judged):
    t, rows = judged
    done = [((r.op_scn, r.seq_id), {x.CUST_ID for x in (r.old, r.new)}) for r in rows if r.verdict == "accepted"]
    expected = []
    for r, reason in rejected(rows):
        named = re.fullmatch(CONTACTS + r"\|(-?\d+)", r.msg_key or "")
        key, place = int(named[1]) if named else None, (r.op_scn, r.seq_id)
        later = min((c for c, keys in done if None not in place and key in keys and c > place), default=None) if key else None
        if r.verdict == "accepted":
            status, later = "applied", None
        elif key is None or None in place:
            status, later = "unknown", None
        else:
            status = "superseded" if later else "open"
        expected.append((r.partition, r.offset, reason, key, status, *(later or (None, None))))
    got = [tuple(r) for r in rejects.rejects_still_open(spark, t.root).collect()]
    assert sorted(got, key=str) == sorted(expected, key=str)
    assert {"applied", "unknown", "superseded", "open"} >= {r[4] for r in got} >= {"unknown", "superseded"}


def typed(text, like):
    """``text`` as the type of the stored value ``like``."""
    if isinstance(like, bool):
        return text.lower() == "true"
    if isinstance(like, datetime.datetime):
        seconds, _, fraction = text.partition(".")
        return datetime.datetime.fromisoformat(seconds + "." + (fraction + "000000")[:6]).replace(tzinfo=like.tzinfo)
    if isinstance(like, datetime.date):
        return datetime.date.fromisoformat(text)
    return type(like)(text) if isinstance(like, int | decimal.Decimal) else text


def test_outcome_of_each_repair(spark, judged):
    t, rows = judged
    table = [r.asDict() for r in stream_ingest_contacts_batch(spark, t.root).collect()]
    expected = []
    for r, reason in rejected(rows):
        outcome = "malformed_json" if reason == "malformed_json" else "not_repairable"
        if reason == "rowDataLack":
            terms = {k: v for k, v in r.before.items() if v is not None}
            fits = sum(all(row[k] is not None and typed(v, row[k]) == row[k] for k, v in terms.items()) for row in table) if set(terms) <= set(table[0]) else 0
            outcome = "unknown_column" if set(r.before) - set(table[0]) else "empty_predicate" if not terms else {0: "no_match", 1: "repaired"}.get(fits, "ambiguous")
        expected.append((r.partition, r.offset, reason, outcome))
    got = sorted(tuple(r) for r in rejects.repair_ingest_rejects(spark, t.root).collect())
    assert got == sorted(expected)
    assert "repaired" in {r[3] for r in got}
