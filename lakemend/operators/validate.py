"""Typing row images against a table spec and giving each change one verdict.

Verdicts, first match wins:

    malformed_json               not a JSON object even after salvage
    other_table                  the envelope is for another table
    unknown_op                   OP is not exactly I, U or D
    missing_image                I lacks columnInfo; U lacks Before or After; D lacks Before
    bad_value                    a non-null value of a needed image does not convert or decrypt
    InsertOrUpBeforeRowDataLack  an I without its full key (not repairable)
    rowDataLack                  a U whose After does not name every column or lacks the key,
                                 or a D whose Before lacks the key (repairable)
    accepted

An accepted U whose Before lacks the key is applied and also reported (``also_key_lack``).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..functions.cipher import decrypt_text
from ..functions.convert import convert
from ..functions.jsontext import fence
from ..spec import TableSpec
from .envelope import MALFORMED

ACCEPTED = "accepted"
MALFORMED_JSON = "malformed_json"
OTHER_TABLE = "other_table"
UNKNOWN_OP = "unknown_op"
MISSING_IMAGE = "missing_image"
BAD_VALUE = "bad_value"
KEY_LACK = "InsertOrUpBeforeRowDataLack"
ROW_LACK = "rowDataLack"


def image_value(image: Column, name: str) -> Column:
    return F.try_element_at(image, F.lit(name))


def typed_image(
    image: Column, spec: TableSpec, source_key: bytes | None = None, decrypt: bool = True, empty_is_bad: bool = False
) -> tuple[list[Column], Column]:
    """Typed columns of an image projected on the spec, and a flag for failed values.

    A missing entry gives NULL. Protected columns are decrypted with ``source_key`` when one
    is given and ``decrypt`` is on; otherwise they are kept as text. A non-null entry that
    comes out NULL sets the flag; with ``empty_is_bad`` so does an empty string for a
    non-string column (delimited files have no other way to write NULL).
    """
    values = []
    protected = set(spec.protected)
    for c in spec.columns:
        text = image_value(image, c.name)
        if c.name in protected and decrypt and source_key is not None:
            value = decrypt_text(text, source_key)
        else:
            value = convert(text, c.data_type)
        values.append(value.alias(c.name))
    return values, has_bad_value(image, values, spec, empty_is_bad)


def has_bad_value(image: Column, values: list[Column], spec: TableSpec, empty_is_bad: bool = False) -> Column:
    """True when an entry of ``image`` failed to become one of the typed ``values``; see :func:`typed_image`."""
    bads = []
    for c, value in zip(spec.columns, values):
        text = image_value(image, c.name)
        bad = text.isNotNull() & value.isNull()
        if empty_is_bad and c.data_type.strip().lower() != "string":
            bad = bad | F.coalesce(text == F.lit(""), F.lit(False))
        bads.append(bad)
    return F.coalesce(F.greatest(*bads), F.lit(False)) if len(bads) > 1 else F.coalesce(bads[0], F.lit(False))


def key_present(row: Column, spec: TableSpec) -> Column:
    """True when every key column of a typed row struct is non-null."""
    conds = [row[k].isNotNull() for k in spec.key]
    out = conds[0]
    for c in conds[1:]:
        out = out & c
    return F.coalesce(out, F.lit(False))


def names_all_columns(image: Column, spec: TableSpec) -> Column:
    """True when the image names every table column (a JSON null still counts as named)."""
    out = F.lit(True)
    for c in spec.column_names:
        out = out & F.map_contains_key(image, F.lit(c))
    return F.coalesce(out, F.lit(False))


def judge(
    parsed: DataFrame, spec: TableSpec, source_key: bytes | None = None, check_table: bool = True, empty_is_bad: bool = False
) -> DataFrame:
    """Add ``verdict``, ``also_key_lack``, ``new`` (typed row of the I/U image, protected
    columns in plaintext) and ``old`` (typed row of the Before image) to parsed envelopes."""
    op = F.col("op")
    new_image = F.when(op == "I", F.col("column_info")).when(op == "U", F.col("after"))
    old_image = F.when(op.isin("U", "D"), F.col("before"))

    # Inside lambdas, each image is picked and each value converted or decrypted once, and the generated
    # code stays small enough for the JVM to compile.
    def typed(image: Column) -> Column:
        return F.get(F.transform(F.array(image), lambda i: F.struct(*typed_image(i, spec, source_key)[0])), 0)

    def bad(image: Column, row: str) -> Column:
        values = [F.col(row)[c] for c in spec.column_names]
        return F.get(F.transform(F.array(image), lambda i: has_bad_value(i, values, spec, empty_is_bad)), 0)

    rows = fence(parsed.select("*", typed(new_image).alias("new"), typed(old_image).alias("old")), "new", "old")
    staged = rows.select(
        "*",
        bad(new_image, "new").alias("_new_bad"),
        bad(old_image, "old").alias("_old_bad"),
        names_all_columns(F.col("after"), spec).alias("_after_full"),
    )
    new_key = key_present(F.col("new"), spec)
    old_key = key_present(F.col("old"), spec)
    table_ok = (F.col("table_name") == F.lit(spec.name)) if check_table else F.lit(True)
    verdict = (
        F.when(F.col("_status") == MALFORMED, F.lit(MALFORMED_JSON))
        .when(~F.coalesce(table_ok, F.lit(False)), F.lit(OTHER_TABLE))
        .when(~F.coalesce(op.isin("I", "U", "D"), F.lit(False)), F.lit(UNKNOWN_OP))
        .when(
            ((op == "I") & F.col("column_info").isNull())
            | ((op == "U") & (F.col("before").isNull() | F.col("after").isNull()))
            | ((op == "D") & F.col("before").isNull()),
            F.lit(MISSING_IMAGE),
        )
        .when(F.col("_new_bad") | F.col("_old_bad"), F.lit(BAD_VALUE))
        .when((op == "I") & ~new_key, F.lit(KEY_LACK))
        .when(((op == "U") & ~(F.col("_after_full") & new_key)) | ((op == "D") & ~old_key), F.lit(ROW_LACK))
        .otherwise(F.lit(ACCEPTED))
    )
    judged = staged.withColumn("verdict", verdict)
    return fence(judged.withColumn(
        "also_key_lack", (F.col("verdict") == ACCEPTED) & (op == "U") & ~old_key
    ).drop("_new_bad", "_old_bad", "_after_full"), "verdict", "also_key_lack")


def change_key(spec: TableSpec) -> list[Column]:
    """Key of a judged change: from the new row for I and U, from the old row for D."""
    op = F.col("op")
    return [F.when(op == "D", F.col("old")[k]).otherwise(F.col("new")[k]).alias(k) for k in spec.key]


def key_moved(spec: TableSpec) -> Column:
    """An accepted U whose Before names a full key different from the After key."""
    same = F.lit(True)
    for k in spec.key:
        same = same & F.col("old")[k].eqNullSafe(F.col("new")[k])
    return (F.col("op") == "U") & F.coalesce(key_present(F.col("old"), spec), F.lit(False)) & ~same
