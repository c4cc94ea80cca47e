"""The outputs that whole jobs write, read back from their folders."""

from lakemend.plans import feed_views
from lakemend.session import new_run_dir
from lakemend.sources.tables import TableFolder


def test_contacts_by_bucket(spark, data_dir):
    root = f"{data_dir}/sf0.001"
    folder = feed_views.write_contacts_by_bucket(spark, root, new_run_dir(spark, "test-buckets"), writers=3)
    table, stored = spark.read.parquet(folder), TableFolder(spark, root).contact_base
    assert sorted(map(str, table.select(stored.columns).collect())) == sorted(map(str, stored.collect()))
    assert len(spark.read.format("binaryFile").option("recursiveFileLookup", "true").load(folder).collect()) == table.select("CUST_ID_bucket").distinct().count()
