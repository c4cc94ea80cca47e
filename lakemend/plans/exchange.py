"""Data exchanged with other systems: the processed feed for other consumers, and checks against their exports."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.cipher import decrypt_text, encrypt_text
from ..functions.jsontext import is_blank, trim_controls
from ..operators.bulk import delimited_to_inserts, field_names
from ..operators.envelope import parse_feed
from ..operators.protect import FEED_IMAGES, with_changed_values
from ..operators.validate import typed_image
from ..session import new_run_dir
from ..sources.feed import distinct_records
from ..sources.tables import TableFolder
from ..spec import Protection
from .ingest import CONTACTS


def insert_images(spark: SparkSession, root: str) -> DataFrame:
    """The load files' lines as insert images, keyed by the names of the load."""
    t = TableFolder(spark, root)
    lines = delimited_to_inserts(t.bulk_lines.dropDuplicates(["file_path", "line_no"]), field_names(t.bulk_fields))
    return lines.select("file_path", "line_no", "status", "op", "image")


def rekeyed_envelope(json_text: Column, parsed_images: dict[str, Column], source: Protection, target: Protection) -> Column:
    """The JSON object ``json_text`` with the protected values of its row images moved to the target key.

    A protected value that does not decrypt becomes null.
    """
    return with_changed_values(json_text, parsed_images, source.fields, lambda v: encrypt_text(decrypt_text(v, source.key), target.key))


def forward_feed(spark: SparkSession, root: str, partition: int = 0) -> DataFrame:
    """The feed for other consumers: every record that is or was mended into a JSON object, with its protected
    values under their key. The records are published, here to a folder of the run, to one fixed partition."""
    t = TableFolder(spark, root)
    source, target = t.keys_for(CONTACTS)
    parsed = parse_feed(distinct_records(t.feed)).where(F.col("_json").isNotNull())
    value = rekeyed_envelope(F.col("_json"), {name: F.col(column) for name, column in FEED_IMAGES}, source, target)
    folder = new_run_dir(spark, "forward-feed")
    parsed.select("partition", "offset", F.lit(partition).cast("int").alias("forward_partition"), value.alias("value")).write.parquet(folder)
    return spark.read.parquet(folder)


def _comparable(columns: dict[str, Column]) -> Column:
    """Values as files can carry them: strings trimmed, and an empty one the same as none."""
    return F.struct(*[F.nullif(trim_controls(c), F.lit("")).alias(n) if t == "string" else c.alias(n) for n, (c, t) in columns.items()])


def export_lines(t: TableFolder) -> DataFrame:
    """Every line of the export with its typed row, and ``left_out``: why it can't be compared, or NULL."""
    spec = t.specs[CONTACTS]
    source, _ = t.keys_for(CONTACTS)
    lines = t.bulk_lines.dropDuplicates(["file_path", "line_no"])
    cut = delimited_to_inserts(lines, field_names(t.bulk_fields))
    cut = cut.withColumn("image", F.transform_values("image", lambda _, v: F.nullif(v, F.lit(""))))
    values, bad = typed_image(F.col("image"), spec, source.key if source else None)
    typed = cut.select("file_path", "line_no", "line", "status", F.struct(*values).alias("row"), bad.alias("bad"))
    reason = F.when(F.col("status") != "ok", F.col("status")).when(F.col("bad"), F.lit("bad_value")).when(F.col("row")[spec.key[0]].isNull(), F.lit("no_key"))
    blank = lines.where(is_blank(F.col("line"))).select("file_path", "line_no", "line", F.lit("blank_line").alias("left_out"))
    return typed.select("file_path", "line_no", "line", "row", reason.alias("left_out")).unionByName(blank, allowMissingColumns=True)


def diff_table_with_export(spark: SparkSession, root: str) -> DataFrame:
    """Customers whose stored row and export line differ, or that only one side has.

    Both sides are first compared by a fingerprint of each row, so columns are only fetched for customers
    that differ. The lines left out of the comparison are written to the run's folder with their reasons.
    """
    t = TableFolder(spark, root)
    spec = t.specs[CONTACTS]
    key = spec.key[0]
    _, target = t.keys_for(CONTACTS)
    given = set(field_names(t.bulk_fields))
    compared = [c for c in spec.columns if c.name in given and c.name != key]
    folder = new_run_dir(spark, "export-diff")
    export_lines(t).write.parquet(f"{folder}/lines")
    lines = spark.read.parquet(f"{folder}/lines")
    lines.where(F.col("left_out").isNotNull()).select("file_path", "line_no", "line", "left_out").write.parquet(f"{folder}/left_out")
    last = lines.where(F.col("left_out").isNull()).groupBy(F.col("row")[key].alias(key)).agg(F.max_by("row", F.struct("file_path", "line_no")).alias("row"))
    exported = last.select(key, _comparable({c.name: (F.col("row")[c.name], c.data_type) for c in compared}).alias("row"))
    plain = {c.name: (decrypt_text(F.col(c.name), target.key) if target and c.protected else F.col(c.name), c.data_type) for c in compared}
    stored = t.contact_base.select(key, _comparable(plain).alias("row"))

    def prints(rows: DataFrame, name: str) -> DataFrame:
        return rows.select(key, F.sha2(F.to_json("row"), 256).alias(name))

    different = prints(exported, "e").join(prints(stored, "s"), key, "full").where(~F.col("e").eqNullSafe(F.col("s")))
    pairs = different.join(exported.withColumnRenamed("row", "a"), key, "left").join(stored.withColumnRenamed("row", "b"), key, "left")
    columns = F.array_compact(F.array(*[F.when(~F.col("a")[c.name].eqNullSafe(F.col("b")[c.name]), F.lit(c.name)) for c in compared]))
    status = F.when(F.col("s").isNull(), "missing_in_table").when(F.col("e").isNull(), "missing_in_export").otherwise("differs")
    both = F.col("e").isNotNull() & F.col("s").isNotNull()
    return pairs.select(key, status.alias("status"), F.when(both, columns).otherwise(F.array().cast("array<string>")).alias("diff_columns"))
