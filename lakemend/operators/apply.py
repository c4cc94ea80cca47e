"""Applying accepted changes to a keyed table: last writer wins by source order.

Every accepted change becomes one or two *touches* of a key: an upsert of the I/U row at its
new key, and a delete at the old key of a D or of a U that moves the key. A touch carries a
version ``_ver``; for each key the touch with the largest version decides the key's final
state, and keys nobody touched keep their stored row. Because only the largest version
matters, the result does not depend on batch boundaries, arrival order or repeated changes,
which is what makes streaming re-runs and restarts safe.

Version order: ``tier`` first (stored table 0, bulk files 1, change feed 2), then numeric
``(OP_SCN, SEQ_ID)`` for feed changes or ``(file_path, line_no)`` for bulk lines.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..functions.cipher import encrypt_text
from ..spec import TableSpec
from .validate import ACCEPTED, change_key, key_moved

VERSION_TYPE = "struct<tier:int,a:bigint,b:bigint,c:string,d:bigint>"
TIER_STORED, TIER_BULK, TIER_FEED = 0, 1, 2


def version(tier: int, a: Column | None = None, b: Column | None = None, c: Column | None = None, d: Column | None = None) -> Column:
    def _v(x, t):
        return (x if x is not None else F.lit(None)).cast(t)

    return F.struct(
        F.lit(tier).alias("tier"), _v(a, "bigint").alias("a"), _v(b, "bigint").alias("b"),
        _v(c, "string").alias("c"), _v(d, "bigint").alias("d"),
    )


def feed_version() -> Column:
    return version(TIER_FEED, F.col("op_scn"), F.col("seq_id"))


def state_from_table(table: DataFrame, spec: TableSpec, tier: int = TIER_STORED, plain: bool = False) -> DataFrame:
    """A stored table as state rows: its columns, ``_ver``, ``_deleted`` and ``_plain``
    (true when protected columns are plaintext that still needs encrypting)."""
    return table.select(
        *[F.col(c.name).cast(c.data_type).alias(c.name) for c in spec.columns],
        version(tier).alias("_ver"),
        F.lit(False).alias("_deleted"),
        F.lit(plain).alias("_plain"),
    )


def touches(judged: DataFrame, spec: TableSpec, ver: Column | None = None, carry: list[str] | None = None) -> DataFrame:
    """Upsert and delete touches of the accepted changes in ``judged`` (see :func:`judge`),
    optionally carrying some of its columns along."""
    extra = [F.col(c) for c in (carry or [])]
    ver = ver if ver is not None else feed_version()
    accepted = F.col("verdict") == ACCEPTED
    op = F.col("op")
    upsert = F.struct(
        *[F.col("new")[c].alias(c) for c in spec.column_names],
        ver.alias("_ver"), F.lit(False).alias("_deleted"), F.lit(True).alias("_plain"), *extra,
    )
    delete = F.struct(
        *[(F.col("old")[c] if c in spec.key else F.lit(None).cast(spec.type_of(c))).alias(c) for c in spec.column_names],
        ver.alias("_ver"), F.lit(True).alias("_deleted"), F.lit(True).alias("_plain"), *extra,
    )
    # Both touches of a change come from one pass over the judged rows (a generator, not a
    # union of two filtered copies, which would parse and decrypt everything twice).
    pair = F.array(
        F.when(accepted & op.isin("I", "U"), upsert),
        F.when(accepted & ((op == "D") | key_moved(spec)), delete),
    )
    return judged.select(F.inline(F.filter(pair, lambda x: x.isNotNull())))


def latest_per_key(rows: DataFrame, key: list[str]) -> DataFrame:
    """For each key, the row with the largest ``_ver``.

    ``max_by`` aggregates partially on the map side, so a hot key is reduced to one row per
    input partition before the shuffle instead of sending all its rows to one task.
    """
    payload = [c for c in rows.columns if c not in key]
    win = rows.groupBy(*key).agg(F.max_by(F.struct(*payload), F.col("_ver")).alias("_w"))
    return win.select(*key, *[F.col("_w")[c].alias(c) for c in payload])


def merge(state: DataFrame, new_touches: DataFrame, spec: TableSpec) -> DataFrame:
    """New state: per key, the newest of the stored state row and the touches (tombstones kept)."""
    key_cols = list(spec.key)
    both = state.unionByName(new_touches.select(*state.columns))
    return latest_per_key(both.filter(F.col(key_cols[0]).isNotNull()), key_cols)


def finish(state: DataFrame, spec: TableSpec, target_key: bytes | None) -> DataFrame:
    """Live rows of a state in the table's column order, protected columns under the target
    key. Rows that kept their stored bytes are not touched."""
    protected = set(spec.protected)
    live = state.filter(~F.col("_deleted"))
    cols = []
    for c in spec.column_names:
        if c in protected and target_key is not None:
            cols.append(F.when(F.col("_plain"), encrypt_text(F.col(c), target_key)).otherwise(F.col(c)).alias(c))
        else:
            cols.append(F.col(c))
    return live.select(*cols)


def seal(state: DataFrame, spec: TableSpec, target_key: bytes | None) -> DataFrame:
    """Encrypt plaintext rows of a state so it can be stored; tombstones and versions stay."""
    protected = set(spec.protected)
    cols = []
    for c in state.columns:
        if c in protected and target_key is not None:
            cols.append(F.when(F.col("_plain") & ~F.col("_deleted"), encrypt_text(F.col(c), target_key)).otherwise(F.col(c)).alias(c))
        elif c == "_plain":
            cols.append(F.lit(False).alias("_plain"))
        else:
            cols.append(F.col(c))
    return state.select(*cols)


def latest_change_per_key(judged: DataFrame, spec: TableSpec) -> DataFrame:
    """The last accepted change for each key: its op and numeric (OP_SCN, SEQ_ID)."""
    acc = judged.filter(F.col("verdict") == ACCEPTED).select(
        *change_key(spec), "op", "op_scn", "seq_id", feed_version().alias("_ver")
    )
    return latest_per_key(acc, list(spec.key)).drop("_ver")


def upsert_rows(stored: DataFrame, judged: DataFrame, spec: TableSpec, target_key: bytes | None) -> DataFrame:
    """Accepted I and U rows replace the stored row with their key or are added; deletes and
    the old keys of key-moving updates are ignored. Latest change per key wins."""
    t = touches(judged.filter(F.col("op").isin("I", "U")), spec).filter(~F.col("_deleted"))
    return finish(merge(state_from_table(stored, spec), t, spec), spec, target_key)


def delete_by_key(stored: DataFrame, judged: DataFrame, spec: TableSpec) -> DataFrame:
    """Stored rows whose key no accepted D names. Order does not matter."""
    key_cols = list(spec.key)
    gone = judged.filter((F.col("verdict") == ACCEPTED) & (F.col("op") == "D")).select(
        *[F.col("old")[k].alias(k) for k in key_cols]
    ).distinct()
    return stored.join(gone, key_cols, "left_anti")


def apply_changes(stored: DataFrame | None, judged: DataFrame, spec: TableSpec, target_key: bytes | None) -> DataFrame:
    """The table after all accepted changes, starting from ``stored`` (or empty)."""
    t = touches(judged, spec)
    if stored is None:
        return finish(latest_per_key(t.filter(F.col(spec.key[0]).isNotNull()), list(spec.key)), spec, target_key)
    return finish(merge(state_from_table(stored, spec), t, spec), spec, target_key)


def next_version_per_key(rows: DataFrame, key: list[str], buckets: int = 64) -> DataFrame:
    """Add ``_next``: the next larger ``_ver`` of the same key, or NULL for the newest.

    A plain ``lead`` over ``partitionBy(key)`` sorts a hot key's whole history in one task.
    Here the version axis is cut into ``buckets`` ranges of OP_SCN (``_ver.a``), and ``lead``
    runs within (key, range); the last row of a range takes the first version of the key's
    next non-empty range, found from a summary with one row per (key, range). Ordering by
    (range, version) equals ordering by version, so the result is exact.
    """
    from pyspark.sql import Window

    lo = rows.select(F.min("_ver.a")).scalar()
    hi = rows.select(F.max("_ver.a")).scalar()
    width = F.greatest(F.lit(1), F.ceil((hi - lo + 1) / F.lit(buckets)))
    staged = rows.withColumn("_rng", F.coalesce(F.floor((F.col("_ver.a") - lo) / width), F.lit(-1)).cast("bigint"))
    inner = Window.partitionBy(*key, "_rng").orderBy("_ver")
    with_lead = staged.withColumn("_next", F.lead("_ver").over(inner))
    firsts = staged.groupBy(*key, "_rng").agg(F.min("_ver").alias("_first"))
    per_key = Window.partitionBy(*key).orderBy("_rng")
    following = firsts.withColumn("_after", F.lead("_first").over(per_key)).select(*key, "_rng", "_after")
    out = with_lead.join(following, [*key, "_rng"], "left")
    return out.withColumn("_next", F.coalesce(F.col("_next"), F.col("_after"))).drop("_after", "_rng")
