"""Change envelopes: strict parsing, salvage of broken lines, image selection, serialisation.

An envelope is one JSON object per change. Row images stay ``map<string,string>`` until they
are typed, so an absent column and a JSON null remain different things.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..functions.convert import utc_timestamp
from ..functions.jsontext import fence, is_blank, json_object_text, last_key_wins, salvage_text

ENVELOPE_SCHEMA = (
    "OWNER string, TABLE string, objnNo string, OP string, OP_SCN string, TRANSACTION_ID string, "
    "OP_TIME string, LOADERTIME string, ORA_ROWID string, SEQ_ID string, "
    "columnInfo map<string,string>, Before map<string,string>, After map<string,string>, "
    "Delete map<string,string>, PK map<string,string>, errorInfo string, tableLoader string"
)
IMAGE_FIELDS = {"column_info": "columnInfo", "before": "Before", "after": "After", "delete_image": "Delete", "pk": "PK"}

CLEAN, SALVAGED, MALFORMED, EMPTY = "clean", "salvaged", "malformed", "empty"


def classify_text(df: DataFrame, value_col: str = "value", salvage: bool = True) -> DataFrame:
    """Add ``_status`` (clean, salvaged, malformed or empty), ``_json`` (compact JSON text of the
    object, or NULL) and ``_fixed`` (original text when clean, rewritten text when salvaged).

    Salvage runs only on lines that fail the strict parse, once; clean lines are never rewritten. Both
    results are behind a fence, so a filter on the status does not parse and salvage every line again.
    """
    v = F.col(value_col)
    out = df.withColumn("_empty", v.isNull() | is_blank(v)).withColumn(
        "_clean_json", F.when(~F.col("_empty"), json_object_text(v))
    )
    if salvage:
        out = out.withColumn(
            "_rewritten", F.when(~F.col("_empty") & F.col("_clean_json").isNull(), salvage_text(v))
        ).withColumn("_salvaged_json", json_object_text(F.col("_rewritten")))
    else:
        out = out.withColumn("_rewritten", F.lit(None).cast("string")).withColumn("_salvaged_json", F.lit(None).cast("string"))
    return fence(out, "_clean_json", "_rewritten", "_salvaged_json").select(
        *df.columns,
        F.when(F.col("_empty"), F.lit(EMPTY))
        .when(F.col("_clean_json").isNotNull(), F.lit(CLEAN))
        .when(F.col("_salvaged_json").isNotNull(), F.lit(SALVAGED))
        .otherwise(F.lit(MALFORMED))
        .alias("_status"),
        F.coalesce("_clean_json", "_salvaged_json").alias("_json"),
        F.when(F.col("_clean_json").isNotNull(), v).when(F.col("_salvaged_json").isNotNull(), F.col("_rewritten")).alias("_fixed"),
    )


def with_envelope(classified: DataFrame) -> DataFrame:
    """Add the envelope columns of ``_json``.

    The text is parsed once, into a struct behind a fence. Columns above it only take fields of that
    struct, so those that a query does not use are never built.
    """
    parsed = fence(classified.withColumn("_envelope", F.from_json("_json", ENVELOPE_SCHEMA)), "_envelope")
    return parsed.select(*classified.columns, *envelope_columns(F.col("_envelope")))


def envelope_columns(env: Column) -> list[Column]:
    """Typed envelope columns from a parsed envelope."""
    cols = [
        env["TABLE"].alias("table_name"),
        env["OP"].alias("op"),
        env["OP_SCN"].try_cast("bigint").alias("op_scn"),
        env["SEQ_ID"].try_cast("bigint").alias("seq_id"),
        utc_timestamp(env["OP_TIME"], fraction=False).alias("op_time"),
        env["OP_TIME"].alias("op_time_text"),
        env["TRANSACTION_ID"].alias("transaction_id"),
    ]
    cols += [last_key_wins(env[src]).alias(dst) for dst, src in IMAGE_FIELDS.items()]
    return cols


def parse_feed(records: DataFrame, salvage: bool = True) -> DataFrame:
    """Classify every record and parse the envelope of those that are JSON objects.

    Keeps the record columns and adds ``_status``, ``_json``, ``_fixed`` and the envelope
    columns (NULL for empty and malformed records).
    """
    return with_envelope(classify_text(records, salvage=salvage))


def parse_envelopes(records: DataFrame) -> DataFrame:
    """Envelopes of records that parse as standard JSON objects without salvage."""
    parsed = parse_feed(records, salvage=False).filter(F.col("_status") == CLEAN)
    return parsed.select(
        "partition", "offset", "table_name", "op", "op_scn", "seq_id", "op_time",
        "column_info", "before", "after", "delete_image", "pk",
    )


def salvage_feed(records: DataFrame) -> DataFrame:
    """Status (clean, salvaged, malformed) and usable text of every non-empty record."""
    classified = classify_text(records).filter(F.col("_status") != EMPTY)
    return classified.select("partition", "offset", F.col("_status").alias("status"), F.col("_fixed").alias("fixed_value"))


def filter_valid_json(records: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Strict parsing without salvage: (records that are JSON objects, everything else).

    The side output keeps the raw text, including null and blank values and lines that
    salvage could rescue.
    """
    flagged = records.withColumn("_ok", F.coalesce(json_object_text(F.col("value")).isNotNull(), F.lit(False)))
    valid = flagged.filter("_ok").select("partition", "offset", "value")
    side = flagged.filter(~F.col("_ok")).drop("_ok")
    return valid, side


def select_images(envelopes: DataFrame) -> DataFrame:
    """The images each change uses: I → (NULL, columnInfo), U → (Before, After),
    D → (Before, NULL), any other op → (NULL, NULL). OP is compared exactly."""
    op = F.col("op")
    before = F.when(op.isin("U", "D"), F.col("before"))
    after = F.when(op == "I", F.col("column_info")).when(op == "U", F.col("after"))
    return envelopes.select("partition", "offset", "op", before.alias("before"), after.alias("after"))


def serialize_envelopes(parsed: DataFrame) -> DataFrame:
    """JSON text of every record that is a JSON object (after salvage): all fields and image
    entries, nulls kept, non-ASCII text unchanged, no line breaks outside string values."""
    return parsed.filter(F.col("_json").isNotNull()).select("partition", "offset", F.col("_json").alias("json"))


def envelope_text(scalars: dict[str, Column], images: dict[str, Column]) -> Column:
    """Build envelope JSON from scalar fields and ``map<string,string>`` images.

    NULL scalars are left out; NULL images are written as JSON null only when listed.
    """
    scalar_map = F.map_from_entries(
        F.filter(
            F.array(*[F.struct(F.lit(k).alias("key"), v.cast("string").alias("value")) for k, v in scalars.items()]),
            lambda e: e["value"].isNotNull(),
        )
    )
    scalar_json = F.to_json(scalar_map)
    if not images:
        return scalar_json
    image_json = F.to_json(F.create_map(*[x for k, v in images.items() for x in (F.lit(k), v)]))
    # Join the two objects: drop the closing brace of the first and the opening one of the second.
    joined = F.concat(F.regexp_replace(scalar_json, "\\}$", ""), F.lit(","), F.regexp_replace(image_json, "^\\{", ""))
    return F.when(scalar_json == F.lit("{}"), image_json).otherwise(joined)
