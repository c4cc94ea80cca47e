"""Look-back and look-ahead along a key's rows, compared with plain loops; one key holds most rows."""

import random

import pytest
from pyspark.sql import functions as F

from lakemend.operators.ordered import last_before, least_after, newer_but_earlier, sums_before



@pytest.fixture(scope="module")
def made(spark):
    rng = random.Random(2)
    places = rng.sample([(scn, seq) for scn in [None, *range(60)] for seq in range(8)], 400)
    rows = [(7 if rng.random() < 0.7 else rng.randint(0, 40), scn, seq, rng.randint(0, 90), rng.choice([None, "a", "b", "c"])) for scn, seq in places]
    return rows, spark.createDataFrame(rows, "k int, scn long, seq long, arrived long, v string")


def place(row):
    return (row[1] is not None, row[1] or 0, row[2])


def expected(rows, value):
    """``value`` of the key's earlier rows in order, its later rows and the row itself, for every row."""
    mine = {k: sorted((r for r in rows if r[0] == k), key=place) for k in {r[0] for r in rows}}
    return {r: value([o for o in mine[r[0]] if place(o) < place(r)], [o for o in mine[r[0]] if place(o) > place(r)], r) for r in rows}


def as_found(df):
    return {tuple(r)[:-1]: r[-1] for r in df.collect()}


@pytest.mark.parametrize("parts", [2, 16])
def test_equal_plain_loops(made, parts):
    rows, table = made
    scn, order = F.col("scn"), F.struct("scn", "seq")
    assert as_found(sums_before(table, ["k"], order, scn, {"s": F.col("arrived")}, parts=parts)) == expected(rows, lambda before, after, r: sum(o[3] for o in before))
    assert as_found(last_before(table, ["k"], order, scn, "v", "last", parts)) == expected(rows, lambda before, after, r: next((o[4] for o in reversed(before) if o[4]), None))
    assert as_found(least_after(table, ["k"], order, scn, "arrived", "least", parts)) == expected(rows, lambda before, after, r: min((o[3] for o in after), default=None))
    assert as_found(newer_but_earlier(table, ["k"], order, scn, "arrived", "n", parts)) == expected(rows, lambda before, after, r: sum(o[3] < r[3] for o in after))


def test_hot_key_is_split(made):
    _, table = made
    plan = last_before(table, ["k"], F.struct("scn", "seq"), F.col("scn"), "v", "last", 16)._jdf.queryExecution().optimizedPlan().toString()
    assert all("_part" in line for line in plan.splitlines() if "Window [last(v" in line)
