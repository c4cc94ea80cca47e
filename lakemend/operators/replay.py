"""Partial changes repaired against the table as it stood just before each of them.

A partial change describes its row by some columns of the old image. Whether exactly one row fits depends
on all changes before it, repairs included, while a repair in turn alters what later partial changes find.
So all of them are judged at once against the row versions valid at their moment, the repairs become new
row versions, and this repeats until no repair changes. The first partial change is judged right in the
first round, and each round settles at least the next one, so the end equals a replay one by one.

Only the first round reads all row versions. A later one works out how the repairs that changed alter the
number of rows that fit, and judges again just the partial changes for which something is different.

What a round works out is written to the shared work folder step by step, since each step reads the one
before it more than once.
"""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..session import save_once
from ..spec import ColumnSpec, TableSpec
from . import apply as ap
from . import repair as rp
from .ordered import last_before, least_after, quantiles, sums_before

CHANGE = ["op_scn", "seq_id"]
_NUMBER = "decimal(20,0)"
_TOTAL = "decimal(38,0)"


def _unmatched(partial: DataFrame, spec: TableSpec) -> DataFrame:
    """Partial changes before any row is looked for. ``_mkey`` is NULL for those that can't fit a row.

    ``n`` will be the number of rows that fit the old image at that moment, and ``ids`` the sum of their keys.
    """
    usable = (F.col("_nterms") > 0) & ~F.col("_unknown") & F.col("op_scn").isNotNull() & F.col("seq_id").isNotNull()
    verdict = F.when(F.col("_unknown"), rp.UNKNOWN_COLUMN).when(F.col("_nterms") == 0, rp.EMPTY_PREDICATE).otherwise(rp.NO_MATCH)
    row = "struct<" + ",".join(f"`{c.name}`:{c.data_type}" for c in spec.columns) + ">"
    return rp.prepare(partial, spec, F.col("before")).select(
        *CHANGE, "op", "_sig", F.when(usable, F.col("_mkey")).alias("_mkey"), rp.typed_after(F.col("after"), spec).alias("_after"),
        verdict.alias("verdict"), F.lit(0).cast("long").alias("n"), F.lit(0).cast(_TOTAL).alias("ids"),
        F.lit(None).cast(row).alias("old"), F.lit(None).cast(row).alias("new"),
    )


def _fit_moves(versions: DataFrame, letters: DataFrame, spec: TableSpec, signatures: list[str], cuts: list[int]) -> DataFrame:
    """Where the rows that fit an old image change: by how many (``one``), and by which sum of keys (``number``).

    A row version counts up where it starts and down where it ends, and the other way round if its ``_sign``
    is -1. What cancels out is left out.
    """
    key = spec.key[0]
    named = {key, *(name for sig in signatures for name in sig.split(","))}
    columns = [c for c in spec.columns if c.name in named]
    dated = replace(spec, columns=(*columns, *(ColumnSpec(n, ap.VERSION_TYPE) for n in ("_ver", "_next")), ColumnSpec("_sign", "int")))
    narrow = versions.select(*[c.name for c in columns], "_ver", "_deleted", "_sign")
    ended = least_after(narrow, [key, "_sign"], F.col("_ver"), F.col("_ver.a"), "_ver", "_next", cuts).where(~F.col("_deleted"))
    fits = rp.table_match_keys(ended, dated, signatures).select("_sig", "_mkey", F.col("_row")[key].cast(_NUMBER).alias("_id"), "_row._ver", "_row._next", "_row._sign")
    fitting = fits.join(letters.select("_sig", "_mkey").distinct(), ["_sig", "_mkey"], "left_semi")

    def move(ver: str, sign):
        return F.struct(F.col(ver).alias("_ver"), sign.alias("one"), F.when(sign > 0, F.col("_id")).otherwise(-F.col("_id")).alias("number"))

    moves = F.array(move("_ver", F.col("_sign")), F.when(F.col("_next").isNotNull(), move("_next", -F.col("_sign"))))
    each = fitting.select("_sig", "_mkey", F.inline(F.array_compact(moves)))
    total = each.groupBy("_sig", "_mkey", "_ver").agg(F.sum("one").alias("one"), F.sum("number").cast(_TOTAL).alias("number"))
    return total.where((F.col("one") != 0) | (F.col("number") != 0))


def _judge_again(letters: DataFrame, moves: DataFrame, keys: DataFrame | None, complete: DataFrame, spec: TableSpec, cuts: list[int]) -> DataFrame:
    """``letters`` with what they find after ``moves``: the ``verdict``, and for a unique one the row before (``old``) and after it (``new``, NULL for a delete).

    ``keys`` are those whose row versions changed, or None for all. ``_touched`` has the keys for which a
    letter now does something else than before.
    """
    key, names = spec.key[0], spec.column_names
    asked = letters.join(moves.select("_sig", "_mkey").distinct(), ["_sig", "_mkey"], "left_semi").select(
        "_sig", "_mkey", ap.feed_version().alias("_ver"), F.lit(0).cast("long").alias("one"), F.lit(0).cast(_TOTAL).alias("number"), F.lit(0).alias("step")
    )
    both = sums_before(moves.withColumn("step", F.lit(1)).unionByName(asked), ["_sig", "_mkey"], F.struct("_ver", "step"), F.col("_ver.a"), {"_n": F.col("one"), "_ids": F.col("number")}, parts=cuts)
    counted = both.where(F.col("step") == 0).select(F.col("_ver.a").alias("op_scn"), F.col("_ver.b").alias("seq_id"), "_n", "_ids")
    n, ids = F.col("n") + F.coalesce("_n", F.lit(0)), F.col("ids") + F.coalesce("_ids", F.lit(0))
    summed = letters.join(counted, CHANGE, "left").select(
        *CHANGE, "op", "_sig", "_mkey", "_after", "verdict", n.alias("n"), ids.cast(_TOTAL).alias("ids"), "old", "new",
        F.when(n == 1, ids.cast(spec.type_of(key))).alias(key), F.col("_n").isNotNull().alias("_again"),
    )
    if keys is not None:
        summed = summed.join(keys.withColumn("_changed", F.lit(True)), key, "left").withColumn("_again", F.col("_again") | F.col("_changed").isNotNull()).drop("_changed")
    staged = save_once(summed, "fitting-rows")

    wanted = staged.where(F.col("_again") & F.col(key).isNotNull()).select(key, ap.feed_version().alias("_ver"), F.lit(0).alias("step"))
    versions = complete.unionByName(repair_touches(letters, spec))
    known = versions.join(wanted.select(key).distinct(), key, "left_semi").select(key, "_ver", F.lit(1).alias("step"), F.struct(*[F.col(c) for c in names]).alias("row"))
    found = last_before(known.unionByName(wanted, allowMissingColumns=True), [key], F.struct("_ver", "step"), F.col("_ver.a"), "row", "_row", cuts)
    rows = found.where(F.col("step") == 0).select(F.col("_ver.a").alias("op_scn"), F.col("_ver.b").alias("seq_id"), "_row")
    patched = F.struct(*[F.coalesce(F.col("_after")[c], F.col("_row")[c]).alias(c) for c in names])
    verdict = F.when(F.col("_mkey").isNull(), F.col("verdict")).when(F.col("n") == 1, rp.UNIQUE).when(F.col("n") == 0, rp.NO_MATCH).otherwise(rp.AMBIGUOUS)
    judged = staged.join(rows, CHANGE, "left").select(
        *CHANGE, "op", "_sig", "_mkey", "_after", verdict.alias("verdict"), "n", "ids", F.col("old").alias("_old"), F.col("new").alias("_new"),
        F.when(F.col("_again"), F.col("_row")).otherwise(F.col("old")).alias("old"),
        F.when(~F.col("_again"), F.col("new")).when(F.col("_row").isNotNull() & (F.col("op") == "U"), patched).alias("new"),
    )
    same = F.col("old").eqNullSafe(F.col("_old")) & F.col("new").eqNullSafe(F.col("_new"))
    touched = F.when(~same, F.array_compact(F.array(*[F.col(row)[key] for row in ("_old", "_new", "old", "new")])))
    return judged.withColumn("_touched", touched).drop("_old", "_new")


def repair_touches(judged: DataFrame, spec: TableSpec) -> DataFrame:
    """What the unique ones among ``judged`` do to the table: the patched row, and the end of a removed or moved key."""
    key, names = spec.key[0], spec.column_names
    rest = [ap.feed_version().alias("_ver"), F.col("_deleted"), F.lit(False).alias("_plain")]
    gone = F.struct(*[(F.col("old")[c] if c == key else F.lit(None).cast(spec.type_of(c))).alias(c) for c in names])
    moved = F.col("new").isNull() | (F.col("new")[key] != F.col("old")[key])
    steps = F.array(
        F.when(F.col("new").isNotNull(), F.struct(F.col("new").alias("row"), F.lit(False).alias("_deleted"))),
        F.when(moved, F.struct(gone.alias("row"), F.lit(True).alias("_deleted"))),
    )
    done = judged.where(F.col("verdict") == rp.UNIQUE).select(*CHANGE, F.inline(F.array_compact(steps)))
    return done.select("row.*", *rest)


def replay_with_repairs(stored: DataFrame, touches: DataFrame, partial: DataFrame, spec: TableSpec) -> tuple[DataFrame, DataFrame]:
    """The state of the table after all changes in order, and every partial change with its verdict.

    ``touches`` are those of the complete changes and ``partial`` has ``op_scn``, ``seq_id``, ``op`` and the images
    ``before`` and ``after``, each change once and protected values everywhere under the table's own key. The
    table needs a key of one whole-number column.
    """
    if len(spec.key) != 1 or spec.type_of(spec.key[0]) not in ("int", "bigint", "smallint", "tinyint"):
        raise ValueError(f"{spec.name} needs a key of one whole-number column")
    complete = save_once(ap.state_from_table(stored, spec).unionByName(touches), "versions")
    letters = save_once(_unmatched(partial, spec), "partial-changes")
    signatures = sorted(r["_sig"] for r in letters.where(F.col("_mkey").isNotNull()).select("_sig").distinct().collect())  # column sets that letters name
    cuts = quantiles(complete, F.col("_ver.a"))
    changed, keys = complete.withColumn("_sign", F.lit(1)), None
    while signatures:
        moves = save_once(_fit_moves(changed, letters, spec, signatures, cuts), "row-events")
        before, letters = letters, save_once(_judge_again(letters, moves, keys, complete, spec, cuts), "repairs")
        keys = save_once(letters.select(F.explode("_touched").alias(spec.key[0])).distinct(), "changed-keys")
        if keys.isEmpty():
            break
        # All versions of these keys, once as they are now and once, to be taken off, as they were.
        now, then = (repair_touches(judged, spec).withColumn("_signs", F.array(F.lit(sign))) for judged, sign in ((letters, 1), (before, -1)))
        versions = complete.withColumn("_signs", F.array(F.lit(1), F.lit(-1))).unionByName(now).unionByName(then)
        changed = save_once(versions.join(keys, spec.key[0], "left_semi").select("*", F.explode("_signs").alias("_sign")).drop("_signs"), "changed-rows")
    return ap.latest_per_key(complete.unionByName(repair_touches(letters, spec)), list(spec.key)), letters.select(*CHANGE, "op", "verdict", "old", "new")
