"""Text files, forwarded envelopes and the comparison with an export, on small made-up input."""

import json
import os
import tempfile

import pytest
from pyspark.sql import functions as F

from lakemend.functions.cipher import decrypt_text, encrypt_text
from lakemend.operators.envelope import parse_feed
from lakemend.operators.protect import FEED_IMAGES
from lakemend.plans import exchange
from lakemend.spec import Protection

from .helpers import feed

# Made-up keys for the test.
SOURCE, TARGET = Protection(b"0123456789abcdef", ("NAME",)), Protection(b"fedcba9876543210", ("NAME",))


def test_forwarded_envelopes_keep_all_but_protected_values(spark):
    secret, wrong = (spark.range(1).select(encrypt_text(F.lit("Zoë"), k)).first()[0] for k in (SOURCE.key, b"another key 1234"))
    whole = {"OP": "U", "n": 1.5, "list": [1, {"x": None}], "Before": {"NAME": secret, "AGE": 3, "Q": None}, "After": {"NAME": wrong}, "Delete": None}
    repeated = '{"OP":"I","OP":"D","Before":{"NAME":"%s","CITY":"a","CITY":"b"}}' % secret
    parsed = parse_feed(feed(spark, [whole, repeated]))
    images = {name: F.col(column) for name, column in FEED_IMAGES}
    one, two = (json.loads(r[0]) for r in parsed.orderBy("offset").select(exchange.rekeyed_envelope(F.col("_json"), images, SOURCE, TARGET)).collect())
    names = [one["Before"].pop("NAME"), two["Before"].pop("NAME")]
    assert one == {**json.loads(json.dumps(whole)), "TABLE": "PERSON", "OP_SCN": "100", "SEQ_ID": "1", "Before": {"AGE": 3, "Q": None}, "After": {"NAME": None}}
    assert two["Before"] == {"CITY": "b"}
    assert [spark.range(1).select(decrypt_text(F.lit(n), TARGET.key)).first()[0] for n in names] == ["Zoë", "Zoë"]


def test_export_comparison_on_a_changed_table(spark, data_dir):
    """The export compared with a table made from it differs only where the table was then changed."""
    root = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    for name in ("bulk_lines", "bulk_fields", "table_specs", "table_partitions", "protect_keys"):
        os.symlink(f"{data_dir}/sf0.001/{name}.parquet", f"{root}/{name}.parquet")
    t = exchange.TableFolder(spark, root)
    spec = t.specs[exchange.CONTACTS]
    source, target = t.keys_for(exchange.CONTACTS)
    kept = exchange.export_lines(t).where("left_out is null").groupBy("row.CUST_ID").agg(F.max_by("row", F.struct("file_path", "line_no")).alias("row")).select("row.*")
    table = kept.select(*[encrypt_text(F.col(c), target.key).alias(c) if c in source.fields else F.col(c) for c in spec.column_names])
    ids = [r[0] for r in kept.select("CUST_ID").orderBy("CUST_ID").limit(3).collect()]
    changed = table.where(F.col("CUST_ID") != ids[0]).withColumn("CITY", F.when(F.col("CUST_ID") == ids[1], F.lit("Elsewhere")).otherwise(F.concat(F.lit(" "), "CITY")))
    extra = table.where(F.col("CUST_ID") == ids[2]).withColumn("CUST_ID", F.lit(1).cast("long"))
    changed.unionByName(extra).write.parquet(f"{root}/contact_base.parquet")
    got = sorted(map(tuple, exchange.diff_table_with_export(spark, root).collect()))
    assert got == sorted([(1, "missing_in_export", []), (ids[0], "missing_in_table", []), (ids[1], "differs", ["CITY"])])
