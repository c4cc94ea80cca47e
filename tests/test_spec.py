"""Upsert-key derivation from required columns and partition fields."""

import pytest

from lakemend.spec import derive_equality_keys, load_specs


def keys(spark, cols, parts):
    specs = spark.createDataFrame(
        [("T", i + 1, n, "bigint", req, False) for i, (n, req) in enumerate(cols)],
        "table_name string, column_pos int, column_name string, data_type string, required boolean, protected boolean",
    )
    partitions = spark.createDataFrame(
        [("T", i + 1, n, n, "identity") for i, n in enumerate(parts)] or [("X", 1, "x", "x", "identity")],
        "table_name string, field_pos int, field_name string, source_column string, transform string",
    )
    rows = derive_equality_keys(specs, partitions).orderBy("key_pos").collect()
    return [r["column_name"] for r in rows if r["table_name"] == "T"]


def test_key_rules(spark):
    assert keys(spark, [("ID", True), ("CITY", False)], []) == ["ID"]
    assert keys(spark, [("ID", True), ("CITY", False)], ["CITY"]) == ["ID", "CITY"]
    assert keys(spark, [("ID", True)], ["ID_bucket", "shard_no"]) == ["ID"]
    assert keys(spark, [("ORG", True), ("ID", True)], ["ORG"]) == ["ORG", "ID"]


def test_empty_key_is_an_error(spark):
    with pytest.raises(Exception):
        keys(spark, [("ID", False), ("CITY", False)], ["CITY_x"])


def test_specs_from_tables(spark, data_dir):
    t = data_dir + "/sf0.001"
    specs = load_specs(spark.read.parquet(t + "/table_specs.parquet"), spark.read.parquet(t + "/table_partitions.parquet"))
    assert specs["CUST_CONTACT_INFO"].key == ("CUST_ID",)
    assert specs["SUBS_ACCOUNT"].key == ("ACCT_ID", "REGION")
    assert specs["CUST_CONTACT_INFO"].protected == ["CUST_NAME", "ID_NO", "ID_ADDRESS"]
