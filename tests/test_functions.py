"""Scalar building blocks: cipher vectors, strict JSON, salvage rewrites, conversions, bucket."""

import datetime
import decimal
import struct

import pytest
from pyspark.sql import functions as F

from lakemend.functions.bucket import bucket_long
from lakemend.functions.cipher import decrypt_text, derive_key, encrypt_text
from lakemend.functions.convert import convert, to_text
from lakemend.functions.jsontext import json_object_text, salvage_text
from lakemend.operators.envelope import classify_text

# Test-only passphrase, made up for these vectors.
PASS = "0123456789abcdef"


def one(spark, col, value, ddl="v string"):
    return spark.createDataFrame([(value,)], ddl).select(col.alias("r")).first()["r"]


@pytest.mark.parametrize(
    "mode,plain,cipher",
    [
        ("raw", "hello world", "gWm+1O9JqIdFWcWyANqt5w=="),
        ("raw", "", "N3Ii4GGpJMWRzZwn6hY+1A=="),
        ("raw", "你好", "rRCjYXSYlWp7RZhcN/pCJQ=="),
        ("md5_tail", "hello world", "+R62pT2/f3NzN8oACJ3LiA=="),
        ("sha1prng", "hello world", "HNtLHuoDv7PslnNkZeaBFg=="),
    ],
)
def test_cipher_vectors(spark, mode, plain, cipher):
    key = derive_key(PASS, mode)
    assert one(spark, encrypt_text(F.col("v"), key), plain) == cipher
    assert one(spark, decrypt_text(F.col("v"), key), cipher) == plain


def test_key_derivations():
    assert derive_key(PASS, "md5_tail") == b"906e58e067140cc5"
    assert derive_key(PASS, "sha1prng").hex() == "75291f3a188a427f873fb88fbc37ce5c"
    with pytest.raises(ValueError):
        derive_key("short", "raw")
    with pytest.raises(ValueError):
        derive_key(PASS, "rot13")


def test_cipher_edges(spark):
    key = derive_key(PASS)
    long_text = "x" * 100
    c = one(spark, encrypt_text(F.col("v"), key), long_text)
    assert "\n" not in c and "\r" not in c
    assert one(spark, decrypt_text(F.col("v"), key), c) == long_text
    assert one(spark, encrypt_text(F.col("v"), key), None) is None
    assert one(spark, decrypt_text(F.col("v"), key), None) is None
    assert one(spark, decrypt_text(F.col("v"), key), "not base64!") is None
    assert one(spark, decrypt_text(F.col("v"), key), "gWm+1O9JqIdFWcWyANqt5w") is None  # padding missing
    assert one(spark, decrypt_text(F.col("v"), derive_key("fedcba9876543210")), "gWm+1O9JqIdFWcWyANqt5w==") is None


@pytest.mark.parametrize(
    "text,ok",
    [
        ('{"a":"1"}', True),
        ('  {"a":"1"}\n', True),
        ('{"a":"1","a":"2"}', True),
        ('{"a":null,"b":{"c":"d"}}', True),
        ('{"a":"1"} junk', False),
        ('{"a":"1"}}', False),
        ('{"a":"1"}]', False),
        ('{"a":"1"},{"b":"2"}', False),
        ("{'a':'1'}", False),
        ('{"a":NaN}', False),
        ('{"a":"x\\qy"}', False),
        ('{"a":"tab\tx"}', False),
        ("[1,2]", False),
        ('"x"', False),
        ('{"a":"1"', False),
    ],
)
def test_strict_json_object(spark, text, ok):
    assert (one(spark, json_object_text(F.col("v")), text) is not None) is ok


HEAD = '{"OP":"I","columnInfo":{"N":'


@pytest.mark.parametrize(
    "tail,status,value",
    [
        ('"say \\"hi\\""}}', "clean", 'say "hi"'),
        ('"say "hi" now"}}', "salvaged", "say‘hi‘now"),
        ('"5" disk","M":"x"y"}}', "salvaged", "5‘disk"),
        ('"a",b"}}', "salvaged", "a‘,b"),
        ('"C:\\dir"}}', "salvaged", "C:\\dir"),
        ('"a\\9"}}', "salvaged", "a\\9"),
        ('"a\\\\b\\q"}}', "salvaged", "a\\b\\q"),
        ('"a",b"c"}}', "malformed", None),
        ('"a"', "malformed", None),
    ],
)
def test_salvage_rules(spark, tail, status, value):
    from lakemend.operators.envelope import classify_text

    df = classify_text(spark.createDataFrame([(HEAD + tail,)], "value string"))
    df = df.select("_status", F.from_json("_json", "struct<columnInfo:map<string,string>>")["columnInfo"]["N"].alias("n"))
    row = df.first()
    assert row["_status"] == status
    assert row["n"] == value


def test_salvage_replaces_first_character(spark):
    from lakemend.operators.envelope import classify_text

    df = classify_text(spark.createDataFrame([("x" + HEAD[1:] + '"a"}}',)], "value string"))
    assert df.first()["_status"] == "salvaged"


def test_salvage_keeps_long_values(spark):
    long_value = HEAD + '"' + ("ab" * 30000) + ' "q" end"}}'
    assert len(one(spark, salvage_text(F.col("v")), long_value)) > 60000


def test_conversions(spark):
    def conv(text, t):
        return one(spark, convert(F.col("v"), t), text)

    assert conv("12.345", "decimal(12,2)") == decimal.Decimal("12.35")
    assert conv("-0.005", "decimal(12,2)") == decimal.Decimal("-0.01")
    assert conv("12,50", "decimal(12,2)") is None
    assert conv("2021-02-30", "date") is None
    assert conv("2021-2-3", "date") is None
    assert conv("2021-02-28", "date") == datetime.date(2021, 2, 28)
    assert conv("TRUE", "boolean") is True
    assert conv("yes", "boolean") is False
    assert conv("C310", "bigint") is None
    ts = conv("2026-03-05 04:45:26.733195182", "timestamp")
    assert ts == datetime.datetime(2026, 3, 5, 4, 45, 26, 733195)
    assert conv("2026-03-05T04:45:26", "timestamp") is None
    assert one(spark, to_text(F.col("v").cast("decimal(12,2)"), "decimal(12,2)"), "5") == "5.00"


def _murmur3_long(v: int) -> int:
    """Plain-Python Murmur3 x86_32, seed 0, over the 8-byte little-endian form of ``v``."""
    data = struct.pack("<q", v)
    c1, c2, h = 0xCC9E2D51, 0x1B873593, 0
    for i in (0, 4):
        k = int.from_bytes(data[i : i + 4], "little")
        k = (k * c1) & 0xFFFFFFFF
        k = ((k << 15) | (k >> 17)) & 0xFFFFFFFF
        k = (k * c2) & 0xFFFFFFFF
        h ^= k
        h = ((h << 13) | (h >> 19)) & 0xFFFFFFFF
        h = (h * 5 + 0xE6546B64) & 0xFFFFFFFF
    h ^= 8
    h ^= h >> 16
    h = (h * 0x85EBCA6B) & 0xFFFFFFFF
    h ^= h >> 13
    h = (h * 0xC2B2AE35) & 0xFFFFFFFF
    h ^= h >> 16
    return h


def test_bucket_matches_plain_murmur3(spark):
    values = [0, 1, -1, 34, 310000000000004, 309999999999999, 2**63 - 1, -(2**63), 123456789012345]
    df = spark.createDataFrame([(v,) for v in values], "v bigint").select("v", bucket_long(F.col("v"), 16).alias("b"))
    for row in df.collect():
        assert row["b"] == (_murmur3_long(row["v"]) & 0x7FFFFFFF) % 16
    # The open table format's published example: bucket hash of the long 34 is 2017239379.
    assert _murmur3_long(34) == 2017239379


def test_bucket_folders_written(spark, data_dir, tmp_path):
    import os

    from lakemend.plans.feed_views import bucket_partition_rows, write_contacts_by_bucket

    root = data_dir + "/sf0.001"
    out = write_contacts_by_bucket(spark, root, str(tmp_path / "contacts"), writers=4)
    folders = sorted(d for d in os.listdir(out) if d.startswith("CUST_ID_bucket="))
    assert folders and all(0 <= int(d.split("=")[1]) < 16 for d in folders)
    back = spark.read.parquet(out).select("CUST_ID", "CUST_ID_bucket")
    expect = bucket_partition_rows(spark, root)
    assert back.exceptAll(expect).count() == 0 and expect.exceptAll(back).count() == 0


def test_filter_on_status_does_not_parse_again(spark):
    lines = spark.createDataFrame([('{"a":"1"}',), ('x"a":"1"}',), (" ",), (None,)], "value string")
    kept = classify_text(lines).where("_status != 'empty'")
    # One parse of the line as landed and one of the line as rewritten.
    assert kept._jdf.queryExecution().optimizedPlan().toString().count("from_json(") == 2
    assert [r["_status"] for r in kept.collect()] == ["clean", "salvaged"]
