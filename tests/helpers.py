"""Small in-test tables: a PERSON spec and feeds built from envelope dicts (all made up)."""

import json

from lakemend.spec import ColumnSpec, TableSpec

PERSON = TableSpec(
    "PERSON",
    (
        ColumnSpec("ID", "bigint", required=True),
        ColumnSpec("NAME", "string"),
        ColumnSpec("CITY", "string"),
        ColumnSpec("BAL", "decimal(10,2)"),
    ),
    ("ID",),
)
FULL = {"ID": "1", "NAME": "ana", "CITY": "Oslo", "BAL": "10.50"}


def feed(spark, envelopes, start_offset=0):
    """Landed records (one partition) carrying the given envelopes, or raw text for strings."""
    rows = []
    for i, e in enumerate(envelopes):
        value = e if isinstance(e, str) or e is None else json.dumps({"TABLE": "PERSON", "OP_SCN": str(100 + i), "SEQ_ID": "1", **e})
        rows.append(("t", 0, start_offset + i, None, None, value))
    return spark.createDataFrame(rows, "topic string, partition int, offset bigint, timestamp timestamp, msg_key string, value string")


def person_table(spark, rows):
    return spark.createDataFrame(rows, "ID bigint, NAME string, CITY string, BAL decimal(10,2)")
