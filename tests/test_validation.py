"""Verdicts for one change at a time, on a PERSON table."""

import pytest

from lakemend.operators.envelope import parse_feed
from lakemend.operators.validate import judge

from .helpers import FULL, PERSON, feed

NULL_CITY = {**FULL, "CITY": None}


@pytest.mark.parametrize(
    "env,verdict,also",
    [
        ({"OP": "I", "columnInfo": FULL}, "accepted", False),
        ({"OP": "I", "columnInfo": {"ID": "1"}}, "accepted", False),
        ({"OP": "I", "columnInfo": {"NAME": "ana"}}, "InsertOrUpBeforeRowDataLack", False),
        ({"OP": "I", "columnInfo": {**FULL, "ID": "x"}}, "bad_value", False),
        ({"OP": "U", "Before": FULL, "After": FULL}, "accepted", False),
        ({"OP": "U", "Before": {"NAME": "ana"}, "After": {"NAME": "anna"}}, "rowDataLack", False),
        ({"OP": "U", "Before": {"NAME": "ana"}, "After": FULL}, "accepted", True),
        ({"OP": "U", "Before": {"ID": "1"}, "After": {"ID": "1", "BAL": "5"}}, "rowDataLack", False),
        ({"OP": "U", "Before": {"ID": "1"}, "After": {"ID": "1", "NAME": "x"}}, "rowDataLack", False),
        ({"OP": "U", "Before": FULL, "After": NULL_CITY}, "accepted", False),
        ({"OP": "D", "Before": {"ID": "1"}}, "accepted", False),
        ({"OP": "D", "Before": {"NAME": "ana"}}, "rowDataLack", False),
        ({"OP": "X", "Before": {"ID": "1"}}, "unknown_op", False),
        ({"OP": "u", "Before": FULL, "After": FULL}, "unknown_op", False),
        ({"OP": "U", "After": FULL}, "missing_image", False),
        ({"OP": "I", "TABLE": "OTHER", "columnInfo": FULL}, "other_table", False),
    ],
)
def test_verdicts(spark, env, verdict, also):
    row = judge(parse_feed(feed(spark, [env])), PERSON).first()
    assert row["verdict"] == verdict
    assert row["also_key_lack"] is also


def test_malformed_and_empty(spark):
    # Made-up broken lines.
    df = judge(parse_feed(feed(spark, ['{"OP":"I","columnInfo":{"ID":"1"', "   ", None])), PERSON)
    got = sorted((r["_status"], r["verdict"]) for r in df.collect())
    assert got[0] == ("empty", "other_table") or ("malformed", "malformed_json") in got
    assert ("malformed", "malformed_json") in got
