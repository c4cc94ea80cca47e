"""Jobs over the change feed parse and judge it once, however many outputs they derive from it."""

import json
import re

import pytest
from pyspark.sql.readwriter import DataFrameWriter

from lakemend.plans import arrival_order, history, rejects

FEED = re.compile(r"Relation \[topic#\d+,partition#\d+,offset#\d+L,timestamp#\d+,msg_key#\d+,value#\d+\]")


@pytest.fixture(scope="module")
def root(spark, tmp_path_factory):
    """A stored table of two contacts and four changes, all made up for the test."""
    folder, table = str(tmp_path_factory.mktemp("contacts")), "CUST_CONTACT_INFO"
    changes = [
        {"OP": "I", "columnInfo": {"CUST_ID": "3", "CITY": "Oslo"}},
        {"OP": "U", "Before": {"CUST_ID": "1", "CITY": "Rome"}, "After": {"CUST_ID": "1", "CITY": "Lima"}},
        {"OP": "D", "Before": {"CUST_ID": "2", "CITY": "Bern"}},
        {"OP": "U", "Before": {"CITY": "Oslo"}, "After": {"CITY": "Kyiv"}},
    ]
    feed = [("t", 0, i, None, None, json.dumps({"TABLE": table, "OP_SCN": str(i), "SEQ_ID": "1", **c})) for i, c in enumerate(changes)]
    tables = {
        "change_feed": (feed, "topic string, partition int, offset bigint, timestamp timestamp, msg_key string, value string"),
        "contact_base": ([(1, "Rome"), (2, "Rome")], "CUST_ID bigint, CITY string"),
        "table_specs": ([(table, 1, "CUST_ID", "bigint", True, False), (table, 2, "CITY", "string", False, False)], "table_name string, column_pos int, column_name string, data_type string, required boolean, protected boolean"),
        "table_partitions": ([], "table_name string, field_pos int, field_name string, source_column string, transform string"),
        "protect_keys": ([], "side string, table_name string, passphrase string, key_mode string, fields string"),
    }
    for name, (rows, schema) in tables.items():
        spark.createDataFrame(rows, schema).write.parquet(f"{folder}/{name}.parquet")
    return folder


@pytest.mark.parametrize("query, expected", [
    (history.row_count_reconciliation, {(2, 1, 1, 2, 3, 1)}),
    (rejects.repair_ingest_rejects, {(0, 3, "rowDataLack", "repaired")}),
    (history.change_history_versions, {(3, 0, 1, None, None, True, "Oslo"), (1, 1, 1, None, None, True, "Lima")}),
    (arrival_order.old_image_audit, {(2, 1, 2, "differs", ("CITY",), None, None)}),
])
def test_feed_is_read_once(spark, root, monkeypatch, query, expected):
    plans, write = [], DataFrameWriter.parquet

    def parquet(self, *args, **options):
        plans.append(self._df)
        write(self, *args, **options)

    monkeypatch.setattr(DataFrameWriter, "parquet", parquet)
    result = query(spark, root)
    assert {tuple(tuple(v) if isinstance(v, list) else v for v in r) for r in result.collect()} == expected
    assert sum(len(FEED.findall(df._jdf.queryExecution().optimizedPlan().toString())) for df in [*plans, result]) == 1
