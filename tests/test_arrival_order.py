"""Late changes and old-image checks on the given feed, compared with plain loops over its accepted changes."""

from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from lakemend.functions.cipher import decrypt_text
from lakemend.plans import arrival_order
from lakemend.plans.ingest import CONTACTS, judged_feed
from lakemend.sources.tables import TableFolder


@pytest.fixture(scope="module")
def accepted(spark, data_dir):
    t = TableFolder(spark, f"{data_dir}/sf0.001")
    rows = judged_feed(t).where("verdict = 'accepted'").select("op_scn", "seq_id", "op", "old", "new", "before", "timestamp").collect()
    return t, sorted(rows, key=lambda r: (r.op_scn, r.seq_id, r.timestamp))


def test_late_changes(spark, accepted):
    t, rows = accepted
    arrived = {}
    for r in rows:
        arrived.setdefault((r.op_scn, r.seq_id), ((r.old if r.op == "D" else r.new).CUST_ID, r.timestamp))
    by_key = defaultdict(list)
    for change, (key, time) in arrived.items():
        by_key[key].append((change, time))
    expected = {(*c, k): n for k, changes in by_key.items() for c, time in changes if (n := sum(d > c and other < time for d, other in changes))}
    assert {(r.op_scn, r.seq_id, r.CUST_ID): r.newer_count for r in arrival_order.out_of_order_changes(spark, t.root).collect()} == expected
    hours = arrival_order.out_of_order_changes_by_window(spark, t.root).collect()
    assert (sum(h.n for h in hours), sum(h.n_late for h in hours)) == (len(arrived), len(expected))


def test_old_images(spark, accepted):
    t, rows = accepted
    spec, (_, target) = t.specs[CONTACTS], t.keys_for(CONTACTS)
    plain = t.contact_base.select(*[decrypt_text(F.col(c), target.key).alias(c) if c in spec.protected else c for c in spec.column_names])
    table = {r.CUST_ID: (r.asDict(), (None, None)) for r in plain.collect()}
    expected, done = [], set()
    for r in rows:
        change = (r.op_scn, r.seq_id)
        if change in done:
            continue
        done.add(change)
        if r.op in "UD" and r.old.CUST_ID is not None:
            row, prior = table.get(r.old.CUST_ID, (None, (None, None)))
            differing = [c for c in spec.column_names if row and c in r.before and r.old[c] != row[c]]
            if row is None or differing:
                expected.append((*change, r.old.CUST_ID, "differs" if row else "no_row", differing, *prior))
            table.pop(r.old.CUST_ID, None)
        if r.op in "IU":
            table[r.new.CUST_ID] = (r.new.asDict(), change)
    assert sorted(map(tuple, arrival_order.old_image_audit(spark, t.root).collect())) == sorted(expected)
