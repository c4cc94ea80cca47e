"""Column protection over feeds and tables: decrypt, encrypt, re-key, and audits of both.

All cipher work is built-in Spark expressions (``aes_encrypt`` / ``try_aes_decrypt``), so it
runs vectorised inside whole-stage code generation on the executors.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..functions.cipher import decrypt_text, encrypt_text
from ..functions.convert import utc_date
from ..functions.jsontext import with_top_fields

# Envelope image names as they appear in the feed, with the parsed column holding each.
FEED_IMAGES = [("columnInfo", "column_info"), ("Before", "before"), ("After", "after"), ("Delete", "delete_image")]
_OBJECT = "map<string,variant>"


def protected_feed_values(parsed: DataFrame, fields: list[str] | tuple[str, ...]) -> DataFrame:
    """One row per (record, image, listed field) present with a non-null value:
    partition, offset, op_time, image, field, value."""
    cands = F.array(
        *[
            F.struct(F.lit(img).alias("image"), F.lit(f).alias("field"), F.try_element_at(F.col(col), F.lit(f)).alias("value"))
            for img, col in FEED_IMAGES
            for f in fields
        ]
    )
    return parsed.filter(F.col("_json").isNotNull()).select(
        "partition", "offset", "op_time", F.inline(F.filter(cands, lambda e: e["value"].isNotNull()))
    )


def decrypt_columns(parsed: DataFrame, fields, source_key: bytes) -> DataFrame:
    """Plaintext of each protected feed value under the producer's key; ``ok`` is false and
    the plaintext NULL when the value is not Base64, the padding is wrong or the text is not
    UTF-8. Values are not trimmed."""
    vals = protected_feed_values(parsed, fields)
    plain = decrypt_text(F.col("value"), source_key)
    return vals.select("partition", "offset", "image", "field", plain.alias("plaintext"), plain.isNotNull().alias("ok"))


def rekey_columns(parsed: DataFrame, fields, source_key: bytes, target_key: bytes) -> DataFrame:
    """Protected feed values moved from the producer's key to the consumer's. A value that
    does not decrypt gives NULL and ``ok`` false; old ciphertext never passes through."""
    vals = protected_feed_values(parsed, fields)
    plain = vals.withColumn("_plain", decrypt_text(F.col("value"), source_key))
    return plain.select(
        "partition", "offset", "image", "field",
        encrypt_text(F.col("_plain"), target_key).alias("value"),
        F.col("_plain").isNotNull().alias("ok"),
    )


def rekey_image(image: Column, fields, source_key: bytes, target_key: bytes) -> Column:
    """Move the protected values of an image from the producer's key to the table's key; a value that
    does not decrypt becomes NULL."""
    return F.transform_values(
        image, lambda k, v: F.when(k.isin(*fields), encrypt_text(decrypt_text(v, source_key), target_key)).otherwise(v)
    )


def with_changed_values(json_text: Column, parsed_images: dict[str, Column], fields, change: Callable[[Column], Column]) -> Column:
    """The JSON object ``json_text`` with ``change`` applied to the text of each listed field in its row images.

    Everything else keeps its value and type, nested objects and unknown fields too. Objects that repeat a
    key are rebuilt from ``parsed_images``, where the last one counts.
    """
    def image(value: Column) -> Column:
        def entry(name: Column, x: Column) -> Column:
            return F.when(name.isin(*fields), change(F.try_variant_get(x, "$", "string")).cast("variant")).otherwise(x)

        return F.to_variant_object(F.transform_values(F.try_variant_get(value, "$", _OBJECT), entry))

    names = list(parsed_images)
    top = F.transform_values(F.try_parse_json(json_text).cast(_OBJECT), lambda k, v: F.when(k.isin(*names), F.coalesce(image(v), v)).otherwise(v))
    rebuilt = {n: F.to_json(F.transform_values(i, lambda k, v: F.when(k.isin(*fields), change(v)).otherwise(v))) for n, i in parsed_images.items()}
    return F.coalesce(F.to_json(top), with_top_fields(json_text, rebuilt, tuple(names)))


def undecryptable_values_report(parsed: DataFrame, fields, source_key: bytes, retired_key: bytes | None) -> DataFrame:
    """Per day of OP_TIME and field: protected values seen, values that fail under the
    producer's key, and how many of those decrypt under the retired key."""
    vals = protected_feed_values(parsed, fields).filter(F.col("op_time").isNotNull())
    ok = decrypt_text(F.col("value"), source_key).isNotNull()
    staged = vals.select(utc_date(F.col("op_time")).alias("day"), "field", "value", ok.alias("_ok"))
    retired = decrypt_text(F.col("value"), retired_key).isNotNull() if retired_key else F.lit(False)
    return staged.groupBy("day", "field").agg(
        F.count(F.lit(1)).alias("n_values"),
        F.count(F.when(~F.col("_ok"), 1)).alias("n_failed"),
        F.count(F.when(~F.col("_ok") & retired, 1)).alias("retired_key"),
    )


def encrypt_table_columns(table: DataFrame, key_cols: list[str], fields: list[str], key: bytes) -> DataFrame:
    """Key columns plus the chosen columns encrypted; NULL stays NULL."""
    return table.select(*key_cols, *[encrypt_text(F.col(f), key).alias(f) for f in fields])


def decrypt_table_columns(table: DataFrame, key_cols: list[str], fields: list[str], key: bytes) -> DataFrame:
    """Key columns plus the protected columns in plaintext; a failure gives NULL."""
    return table.select(*key_cols, *[decrypt_text(F.col(f), key).alias(f) for f in fields])


def shared_protected_values(table: DataFrame, key_col: str, fields: list[str]) -> DataFrame:
    """Protected values held by two or more rows, compared as ciphertext (the cipher is
    deterministic). One row per (field, value): n_rows and the smallest key holding it."""
    cells = F.array(*[F.struct(F.lit(f).alias("field"), F.col(f).alias("value")) for f in fields])
    long = table.select(key_col, F.inline(cells)).filter(F.col("value").isNotNull())
    grouped = long.groupBy("field", "value").agg(F.count(F.lit(1)).alias("n_rows"), F.min(key_col).alias("min_" + key_col.lower()))
    return grouped.filter(F.col("n_rows") >= 2)
