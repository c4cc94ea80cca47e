"""Batches of the streaming ingest rewrite only the partitions they touch; all changes are made up."""

import decimal

import pytest

from lakemend.session import new_run_dir
from lakemend.sources.feed import read_table_stream
from lakemend.spec import ColumnSpec, PartitionField, TableSpec
from lakemend.streaming import ingest as si

from .helpers import PERSON, feed, person_table

BY_BUCKET = TableSpec("PERSON", PERSON.columns, ("ID",), (PartitionField("ID_bucket", "ID", "bucket[4]"),))
BY_CITY = TableSpec("PERSON", PERSON.columns, ("ID",), (PartitionField("CITY", "CITY", "identity"),))
BY_CITY_AND_ID = TableSpec("PERSON", PERSON.columns, ("ID", "CITY"), (PartitionField("CITY", "CITY", "identity"), PartitionField("ID_bucket", "ID", "bucket[4]")))
STORED = [(i, "ana", city, decimal.Decimal("1.00")) for i, city in enumerate(["Oslo", "Rome", "a/b=%", "", None, "Oslo", "Rome", "01"])]


def touch(i, city, scn, deleted=False):
    """The row that a change leaves behind, with the change's place in source order."""
    return (i, "bo", city, decimal.Decimal("2.00"), (2, scn, 1, None, None), deleted, False)


def files(spark, out, spec):
    """Every file of the newest version, with the time it was written."""
    folders = si.committed_folders(spark, out, spec.name)
    found = spark.read.format("binaryFile").load([f"{out}/state/{spec.name}/{f}" for f in folders]).select("path", "modificationTime")
    return {r.path: r.modificationTime for r in found.collect() if r.path.endswith(".parquet")}


@pytest.mark.parametrize("spec", [BY_BUCKET, BY_CITY_AND_ID, BY_CITY, PERSON], ids=["bucket", "city and bucket", "partition outside the key", "no partitions"])
def test_batches_rewrite_only_what_they_touch(spark, spec):
    out, target = new_run_dir(spark, "test-ingest"), si.Target(spec, base=person_table(spark, STORED))
    batches = [[touch(0, "Oslo", 50)], [touch(1, "Rome", 60), touch(1, "Rome", 55)], [touch(1, "Rome", 58)], [touch(2, "a/b=%", 70, True)], [touch(3, "", 80)]]
    schema = f"{spec.ddl()}, _ver {si.ap.VERSION_TYPE}, _deleted boolean, _plain boolean"
    seen = []
    for i, touches in enumerate(batches):
        for _ in range(1 + (i == 1)):  # the second batch runs twice, as after a lost driver
            kept = si.write_merged(spark, spark.createDataFrame(touches, schema), target, i, out)
            si.commit_version(spark, out, spec, i, kept)
        seen.append(files(spark, out, spec))
    got = {r.ID: r.NAME for r in si.read_table(spark, out, spec).collect()}
    assert got == {i: "bo" if i in (0, 1, 3) else "ana" for i in range(8) if i != 2}
    for before, after in zip(seen, seen[1:], strict=False):
        if spec in (BY_BUCKET, BY_CITY_AND_ID):
            # One partition was written anew, and all other files are as they were.
            assert len({path.rsplit("/", 1)[0] for path in after.keys() - before.keys()}) == 1
            assert len({path.rsplit("/", 1)[0] for path in before.keys() - after.keys()}) == 1
            assert before.items() & after.items()
        else:
            assert not before.keys() & after.keys()


def test_stream_reads_a_table_in_place(spark):
    root = new_run_dir(spark, "test-feed")
    records = feed(spark, ["{}", None, " "])
    records.coalesce(1).write.parquet(f"{root}/folder")
    file = spark.read.format("binaryFile").option("pathGlobFilter", "*.parquet").load(f"{root}/folder").first().path
    for i, path in enumerate([f"{root}/folder", file]):
        query = read_table_stream(spark, path).writeStream.format("parquet").option("path", f"{root}/out{i}").option("checkpointLocation", f"{root}/state{i}").trigger(availableNow=True).start()
        query.awaitTermination()
        assert sorted(map(str, spark.read.parquet(f"{root}/out{i}").collect())) == sorted(map(str, records.collect()))
