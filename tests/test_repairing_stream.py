"""Repairs inside the stream equal a serial replay, for any cut into batches; all changes are made up."""

import decimal
import random
import tempfile

import pytest

from lakemend.operators import replay
from lakemend.operators.envelope import parse_feed
from lakemend.streaming import ingest as si
from lakemend.streaming.repairing import process_batch

from .helpers import PERSON, feed, person_table

STORED = [(1, "ana", "Oslo", decimal.Decimal("1.00")), (2, "bo", "Rome", decimal.Decimal("2.00")), (3, "bo", "Oslo", None)]


def made_up_changes(seed, n=14):
    rng = random.Random(seed)

    def some():
        return {"NAME": rng.choice(["ana", "bo", "cy"]), "CITY": rng.choice(["Oslo", "Rome", None])}

    changes = []
    for _ in range(n):
        full = {"ID": str(rng.randint(1, 5)), **some(), "BAL": "%d.00" % rng.randint(0, 3)}
        part = dict(rng.sample(sorted(full.items(), key=str), rng.choice([1, 2, 2])))
        changes.append(rng.choice([
            {"OP": "I", "columnInfo": full},
            {"OP": "D", "Before": {"ID": full["ID"]}},
            {"OP": "D", "Before": {k: v for k, v in part.items() if k != "ID"}},
            {"OP": "U", "Before": part, "After": some()},
            {"OP": "U", "Before": part, "After": {"ID": str(rng.randint(1, 5)), "BAL": "9.00"}},
            {"OP": "U", "Before": {**part, "AGE": "7"}, "After": some()},
        ]))
    return changes


def typed(image):
    return {k: v if v is None else int(v) if k == "ID" else decimal.Decimal(v) if k == "BAL" else v for k, v in image.items()}


def serial_replay(changes):
    table = {r[0]: dict(zip(PERSON.column_names, r, strict=True)) for r in STORED}
    for change in changes:
        old, new = typed(change.get("Before", {})), typed(change.get("columnInfo") or change.get("After") or {})
        if change["OP"] == "I":
            table[new["ID"]] = new
        elif change["OP"] == "D" and old.get("ID"):
            table.pop(old["ID"], None)
        else:  # partial: only a single fitting row is changed
            terms = {k: v for k, v in old.items() if v is not None}
            fits = [r for r in table.values() if all(r.get(k) == v for k, v in terms.items())]
            if terms and "AGE" not in old and len(fits) == 1:
                row = table.pop(fits[0]["ID"])
                if change["OP"] == "U":
                    row = {**row, **{k: v for k, v in new.items() if v is not None}}
                    table[row["ID"]] = row
    return sorted(tuple(r[c] for c in PERSON.column_names) for r in table.values())


@pytest.mark.parametrize(("seed", "n_batches"), [(1, 1), (2, 2)])
def test_equals_serial_replay(spark, seed, n_batches):
    changes = made_up_changes(seed)
    records = feed(spark, changes).collect()
    random.Random(seed).shuffle(records)  # changes arrive out of order
    out = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    target = si.Target(PERSON, base=person_table(spark, STORED))
    for i in range(n_batches):
        # Each batch also brings a change of the batch before again.
        part = records[i::n_batches] + records[max(i - 1, 0) :: n_batches][:1]
        process_batch(spark, spark.createDataFrame(part, feed(spark, []).schema), i, target, out)
    assert sorted(map(tuple, si.read_table(spark, out, PERSON).collect())) == serial_replay(changes)


def test_later_rounds_read_only_what_repairs_changed(spark, monkeypatch):
    """Each made-up change finds its row only after the one before it is repaired."""
    stored = [(1, "ana", "Oslo", None), *((i, f"name {i}", "Rome", None) for i in range(2, 60))]
    steps = ["ana", "bo", "cy", "di"]
    changes = [{"OP": "U", "Before": {"NAME": a}, "After": {"NAME": b}} for a, b in zip(steps, steps[1:], strict=False)]
    sizes = {}

    def counted(rows, name):
        saved = save_once(rows, name)
        sizes.setdefault(name, []).append(saved.count())
        return saved

    save_once = replay.save_once
    monkeypatch.setattr(replay, "save_once", counted)
    out = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    process_batch(spark, feed(spark, changes), 0, si.Target(PERSON, base=person_table(spark, stored)), out)
    assert sorted(map(tuple, si.read_table(spark, out, PERSON).collect())) == [(1, "di", "Oslo", None), *stored[1:]]
    assert sizes["versions"] == [59]
    assert max(sizes["changed-rows"]) < 10


def test_feed_without_partial_changes(spark):
    out = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    process_batch(spark, feed(spark, [{"OP": "D", "Before": {"ID": "2"}}]), 0, si.Target(PERSON, base=person_table(spark, STORED)), out)
    assert sorted(map(tuple, si.read_table(spark, out, PERSON).collect())) == [STORED[0], STORED[2]]


def test_change_of_an_unknown_table_can_be_replayed(spark):
    envelope = {"TABLE": "PETS", "OP": "I", "columnInfo": {"ID": "1", "NAME": None, "AGE": "3"}}
    out = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    records = feed(spark, [envelope])
    si.process_batch(spark, records, 0, [si.Target(PERSON, base=person_table(spark, STORED))], out, reject_unknown_tables=True)
    letters = si.read_dead_letters(spark, out)
    again = letters.select("topic", "partition", "offset", "dead_time", "_seq", "payload").toDF("topic", "partition", "offset", "timestamp", "msg_key", "value")
    names = ["table_name", "op", "op_scn", "seq_id", "column_info"]
    assert [tuple(r) for r in parse_feed(again).select(names).collect()] == [tuple(r) for r in parse_feed(records).select(names).collect()]
