"""Dead letters from the stream into the repair job, and repairs that end at one key. All rows are made up."""

import json

import pytest
from pyspark.sql import functions as F
from lakemend.functions.jsontext import json_object_text, with_top_fields
from lakemend.session import new_run_dir
from lakemend.spec import ColumnSpec, PartitionField, TableSpec
from lakemend.streaming import ingest as si

from .helpers import feed


@pytest.mark.parametrize("text", ['{"a":"1"}] junk }', '{"a":"1"}],[{"b":"2"}', '{"a":"1"},"#end"]}', '{"a":"1"},{"b":"2"}'])
def test_text_beyond_one_object_is_not_json(spark, text):
    df = spark.createDataFrame([(text,)], "v string")
    assert df.select(json_object_text(F.col("v"))).first()[0] is None


@pytest.mark.parametrize("handle", ["name", {"table": {"x": "}"}}, "x\\\"" * 50_000, None])
def test_dropping_a_field_leaves_the_rest(spark, handle):
    rest = {"OP": "U", "note": 'a "quoted" \\ {text}', "Before": {"tableLoader": "kept", "B": None}, "After": None}
    df = spark.createDataFrame([(json.dumps({"OP": "U", "tableLoader": handle} | rest),)], "v string")
    assert json.loads(df.select(with_top_fields(F.col("v"), {"tableLoader": None}, ("Before", "After"))).first()[0]) == rest


def test_partition_values_keep_their_type(spark):
    spec = TableSpec("SITE", (ColumnSpec("ID", "bigint", required=True), ColumnSpec("REGION", "string")), ("ID",), (PartitionField("REGION", "REGION", "identity"),))
    rows = spark.createDataFrame([(1, "01"), (2, ""), (3, None)], "ID bigint, REGION string")
    out = new_run_dir(spark, "test-state")
    si.write_state(si.ap.state_from_table(rows, spec), spec, f"{out}/state/SITE/v=0")
    si.commit_version(spark, out, spec, 0)
    assert {tuple(r) for r in si.read_table(spark, out, spec).collect()} == {(1, "01"), (2, ""), (3, None)}
