"""Applying changes: whole-feed result equals a serial replay, for any batch split."""

import decimal
import random

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from lakemend.operators import apply as ap
from lakemend.operators.envelope import parse_feed
from lakemend.operators.validate import judge

from .helpers import PERSON, feed, person_table


def serial_replay(stored, changes):
    table = {r[0]: r for r in stored}
    for ch in sorted(changes, key=lambda c: c["seq"]):
        if ch["OP"] == "D":
            table.pop(int(ch["Before"]["ID"]), None)
            continue
        img = ch["columnInfo"] if ch["OP"] == "I" else ch["After"]
        if ch["OP"] == "U" and ch["Before"].get("ID") is not None and int(ch["Before"]["ID"]) != int(img["ID"]):
            table.pop(int(ch["Before"]["ID"]), None)
        table[int(img["ID"])] = (int(img["ID"]), img["NAME"], img["CITY"], decimal.Decimal(img["BAL"]).quantize(decimal.Decimal("0.01")))
    return sorted(table.values())


def make_changes(rng, n):
    out = []
    for i in range(n):
        op = rng.choice("IUUD")
        k = rng.randint(1, 4)
        row = {"ID": str(k), "NAME": rng.choice(["a", "b", None]), "CITY": "c%d" % i, "BAL": "%d.5" % i}
        if op == "I":
            out.append({"OP": "I", "columnInfo": row, "seq": i})
        elif op == "U":
            before = {"ID": str(rng.choice([k, k, rng.randint(1, 4)]))}
            out.append({"OP": "U", "Before": before, "After": row, "seq": i})
        else:
            out.append({"OP": "D", "Before": {"ID": str(k)}, "seq": i})
    return out


def as_envelopes(changes):
    return [{**{k: v for k, v in c.items() if k != "seq"}, "OP_SCN": str(1000 + c["seq"])} for c in changes]


def run_batches(spark, stored_rows, changes, splits):
    state = ap.state_from_table(person_table(spark, stored_rows), PERSON)
    order = list(range(len(changes)))
    for part in splits:
        batch = [changes[i] for i in order if i in part]
        if not batch:
            continue
        judged = judge(parse_feed(feed(spark, as_envelopes(batch))), PERSON)
        state = ap.merge(state, ap.touches(judged, PERSON), PERSON)
        state = spark.createDataFrame(state.collect(), state.schema)
    got = ap.finish(state, PERSON, None).orderBy("ID").collect()
    return [tuple(r) for r in got]


@settings(max_examples=4, deadline=None)
@given(st.integers(min_value=0, max_value=10_000), st.integers(min_value=1, max_value=3))
def test_any_batch_split_equals_serial_replay(spark, seed, n_batches):
    rng = random.Random(seed)
    changes = make_changes(rng, 12)
    stored = [(1, "s", "x", decimal.Decimal("1.00")), (3, "t", "y", decimal.Decimal("2.00"))]
    idx = list(range(len(changes)))
    rng.shuffle(idx)  # batches arrive out of source order
    splits = [set(idx[i::n_batches]) for i in range(n_batches)]
    assert run_batches(spark, stored, changes, splits) == serial_replay(stored, changes)


def test_replaying_a_batch_changes_nothing(spark):
    changes = make_changes(random.Random(7), 10)
    judged = judge(parse_feed(feed(spark, as_envelopes(changes))), PERSON)
    t = ap.touches(judged, PERSON)
    base = ap.state_from_table(person_table(spark, [(2, "q", "z", decimal.Decimal("3.00"))]), PERSON)
    once = ap.merge(base, t, PERSON)
    twice = ap.merge(once, t, PERSON)
    assert sorted(map(tuple, ap.finish(once, PERSON, None).collect())) == sorted(map(tuple, ap.finish(twice, PERSON, None).collect()))


def test_hot_key_reduces_before_shuffle(spark):
    judged = judge(parse_feed(feed(spark, [{"OP": "I", "columnInfo": {"ID": "1", "NAME": str(i), "CITY": "c", "BAL": "1"}} for i in range(50)])), PERSON)
    plan = ap.apply_changes(None, judged, PERSON, None)._jdf.queryExecution().executedPlan().toString()
    assert "Partial" in plan or "partial" in plan
    assert "PythonUDF" not in plan and "BatchEvalPython" not in plan
    assert ap.apply_changes(None, judged, PERSON, None).filter(F.col("ID") == 1).first()["NAME"] == "49"
