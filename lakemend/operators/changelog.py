"""Row-level views of changes: typed rows, changelog expansion and image checks.

These are the per-record steps of the ingest job exposed on their own, so that each can be
inspected and tested: they run over envelopes that parsed cleanly, for one target table.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..spec import TableSpec
from .envelope import CLEAN
from .validate import key_present, names_all_columns, typed_image


def _for_table(parsed: DataFrame, spec: TableSpec) -> DataFrame:
    return parsed.filter((F.col("_status") == CLEAN) & (F.col("table_name") == F.lit(spec.name)))


def decode_rows(parsed: DataFrame, spec: TableSpec, source_key: bytes | None) -> DataFrame:
    """Typed row of each clean I (columnInfo) or U (After) envelope, protected columns
    decrypted, with ``bad`` set when a non-null value fails conversion or decryption."""
    rows = _for_table(parsed, spec).filter(F.col("op").isin("I", "U"))
    image = F.when(F.col("op") == "I", F.col("column_info")).otherwise(F.col("after"))
    values, bad = typed_image(image, spec, source_key)
    return rows.select("partition", "offset", bad.alias("bad"), *values)


def expand_changelog(parsed: DataFrame, spec: TableSpec) -> DataFrame:
    """I → +I; U → -U (pos 1, Before) then +U (pos 2, After); D → -D (Before).

    Any other OP, and any missing image, gives no row. Columns: partition, offset, pos,
    kind, the image, and the key columns parsed from it.
    """
    op = F.col("op")

    def entry(pos: int, kind: str, image: Column, when: Column) -> Column:
        return F.when(when & image.isNotNull(), F.struct(F.lit(pos).alias("pos"), F.lit(kind).alias("kind"), image.alias("image")))

    entries = F.array(
        entry(1, "+I", F.col("column_info"), op == "I"),
        entry(1, "-U", F.col("before"), op == "U"),
        entry(2, "+U", F.col("after"), op == "U"),
        entry(1, "-D", F.col("before"), op == "D"),
    )
    rows = _for_table(parsed, spec).select("partition", "offset", F.inline(F.filter(entries, lambda e: e.isNotNull())))
    keys = [F.try_element_at(F.col("image"), F.lit(k)).try_cast(spec.type_of(k)).alias(k) for k in spec.key]
    return rows.select("partition", "offset", "pos", "kind", "image", *keys)


def check_key_present(changelog: DataFrame, spec: TableSpec) -> DataFrame:
    """``key_ok`` for +I and -U rows: the image holds every key column, non-null and typed."""
    rows = changelog.filter(F.col("kind").isin("+I", "-U"))
    values, _ = typed_image(F.col("image"), spec, None, decrypt=False)
    return rows.select("partition", "offset", "pos", "kind", key_present(F.struct(*values), spec).alias("key_ok"))


def check_image_complete(changelog: DataFrame, spec: TableSpec) -> DataFrame:
    """``complete`` for +U and -D rows, by column name: a +U image names every column (a
    null counts as named) and holds the key; a -D image holds the key."""
    rows = changelog.filter(F.col("kind").isin("+U", "-D"))
    values, _ = typed_image(F.col("image"), spec, None, decrypt=False)
    has_key = key_present(F.struct(*values), spec)
    complete = F.when(F.col("kind") == "+U", names_all_columns(F.col("image"), spec) & has_key).otherwise(has_key)
    return rows.select("partition", "offset", "pos", "kind", complete.alias("complete"))


def check_image_complete_positional(changelog: DataFrame, spec: TableSpec, source_key: bytes | None) -> DataFrame:
    """``complete`` for +U and -D rows, positionally: with n the number of non-null entries
    in the image, the first n table columns of the typed projection must be non-null
    (values that fail conversion count as null); n = 0 is complete."""
    rows = changelog.filter(F.col("kind").isin("+U", "-D"))
    values, _ = typed_image(F.col("image"), spec, source_key)
    flags = F.array(*[v.isNotNull() for v in values])
    n = F.size(F.filter(F.map_values(F.col("image")), lambda x: x.isNotNull()))
    head = F.slice(flags, F.lit(1), F.greatest(F.least(n, F.lit(len(values))), F.lit(1)))
    complete = (n == 0) | ~F.exists(head, lambda f: ~f)
    return rows.select("partition", "offset", "pos", "kind", complete.alias("complete"))
