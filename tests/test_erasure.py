"""Erasing deleted customers: which keys are gone, and what stays of their records."""

import json
import random

from lakemend.operators.envelope import parse_feed
from lakemend.plans import erasure
from lakemend.plans.ingest import CONTACTS, judged_feed
from lakemend.sources.feed import distinct_records
from lakemend.sources.tables import TableFolder


def gone_by_loop(changes):
    last = {}
    for op, scn, seq, old, new in sorted(changes, key=lambda c: c[1:3]):
        for key in {old, new} - {None}:
            last[key] = (op, old, new)

    def gone(key):
        op, old, new = last[key]
        return op == "D" or (old == key and new != key and gone(new))

    return {k for k in last if gone(k)}


def test_keys_that_are_gone(spark):
    """Made-up changes: random moves and deletes, and one key that moves 40 times before it is deleted."""
    rng = random.Random(3)
    changes = []
    for i in range(300):
        op, a, b = rng.choice("IUUUD"), rng.randint(1, 60), rng.randint(1, 60)
        changes.append((op, i, 0, None if op == "I" or rng.random() < 0.1 and op == "U" else a, None if op == "D" else b))
    changes += [("U", 1000 + i, 0, 100 + i, 101 + i) for i in range(40)] + [("D", 2000, 0, 140, None)]
    rows = spark.createDataFrame(changes, "op string, op_scn long, seq_id long, old_id long, new_id long")
    assert {r.id for r in erasure.gone_keys(rows).collect()} == gone_by_loop(changes)
    assert erasure.gone_keys(rows.limit(0)).count() == 0


def test_cleaned_feed(spark, data_dir):
    t = TableFolder(spark, f"{data_dir}/sf0.001")
    fields = set(t.keys_for(CONTACTS)[0].fields)
    accepted = judged_feed(t).where("verdict = 'accepted'").selectExpr("op", "op_scn", "seq_id", "old.CUST_ID", "new.CUST_ID").collect()
    gone = gone_by_loop({tuple(r) for r in accepted})
    assert gone
    expected = {}
    for r in parse_feed(distinct_records(t.feed)).select("partition", "offset", "msg_key", "value", "_json").collect():
        envelope = json.loads(r["_json"]) if r["_json"] else {}
        images = [envelope[n] for n in ("columnInfo", "Before", "After", "Delete") if envelope.get(n)]
        named = {str(i.get("CUST_ID")) for i in images} if envelope.get("TABLE") == CONTACTS else set()
        erased = any(r.msg_key == f"{CONTACTS}|{g}" or str(g) in named for g in gone)
        n = 0
        for image in images if erased else []:
            for f in fields & set(image):
                n += image[f] is not None
                image[f] = None
        expected[r.partition, r.offset] = (erased, n, (envelope or None) if erased else r.value)
    got = {(r.partition, r.offset): (r.erased, r.n_values, json.loads(r.value) if r.erased and r.value else r.value) for r in erasure.erase_deleted_customers(spark, t.root).collect()}
    assert got == expected
