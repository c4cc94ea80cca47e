"""Looking back and ahead along the ordered rows of a key, without putting a hot key into one task.

A window over a key sorts all its rows in one task. Here the axis is first cut at quantiles of the rows
themselves, so a part holds about the same number of rows whether a key's changes come evenly or in a
burst. Windows run inside (key, part). What the other parts add is worked out from one summary row for
each (key, part) and joined back, so results equal those of a single window. The rows are read two or three
times, so pass rows that are stored and not the end of a long computation.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..functions.jsontext import fence

PARTS = 64


def quantiles(rows: DataFrame, place: Column, parts: int = PARTS) -> list[int]:
    """Numbers that cut the rows into ``parts`` of about equal size; fewer if many rows share a place."""
    cuts = rows.select(F.percentile_approx(place, [i / parts for i in range(1, parts)], 100 * parts)).first()[0]
    return sorted(set(cuts or []))


def _with_part(rows: DataFrame, place: Column, parts: int | list[int]) -> DataFrame:
    """Add ``_part``: how many of the cuts lie below each row's ``place``. ``parts`` has the cuts, or says how many to make."""
    cuts = quantiles(rows, place, parts) if isinstance(parts, int) else parts
    bounds = F.array(*[F.lit(c) for c in cuts]) if cuts else F.array().cast("array<bigint>")
    # Behind a fence the optimiser can't carry this expression over to the other side of a join.
    return fence(rows.withColumn("_part", F.size(F.filter(bounds, lambda b: F.coalesce(b < place, F.lit(False))))), "_part")


def sums_before(rows: DataFrame, key: list[str], order: Column, place: Column, values: dict[str, Column], ties: bool = False, parts: int | list[int] = PARTS) -> DataFrame:
    """Add, under each name in ``values``, the sum of that value over the key's earlier rows (0 if none).

    ``order`` sorts a key's rows and ``place`` is a number that never falls along it. With ``ties``, rows
    of equal ``order`` (then a whole number itself) don't count as earlier than one another.
    """
    staged = _with_part(rows.select("*", *[v.alias(f"_v_{n}") for n, v in values.items()]), place, parts)
    inside = Window.partitionBy(*key, "_part").orderBy(order)
    inside = inside.rangeBetween(Window.unboundedPreceding, -1) if ties else inside.rowsBetween(Window.unboundedPreceding, -1)
    across = Window.partitionBy(*key).orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    totals = staged.groupBy(*key, "_part").agg(*[F.sum(f"_v_{n}").alias(f"_t_{n}") for n in values])
    carried = totals.select(*key, "_part", *[F.sum(f"_t_{n}").over(across).alias(f"_c_{n}") for n in values])
    found = staged.select("*", *[F.sum(f"_v_{n}").over(inside).alias(f"_i_{n}") for n in values]).join(carried, [*key, "_part"])
    zero = F.lit(0)
    return found.select(*[c for c in rows.columns if c not in values], *[(F.coalesce(f"_i_{n}", zero) + F.coalesce(f"_c_{n}", zero)).alias(n) for n in values])


def last_before(rows: DataFrame, key: list[str], order: Column, place: Column, value: str, name: str, parts: int | list[int] = PARTS) -> DataFrame:
    """Add ``name``: the last non-null ``value`` among the key's earlier rows, or NULL. See :func:`sums_before`."""
    staged = _with_part(rows, place, parts).withColumn("_order", order)
    inside = Window.partitionBy(*key, "_part").orderBy("_order").rowsBetween(Window.unboundedPreceding, -1)
    across = Window.partitionBy(*key).orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    lasts = staged.where(F.col(value).isNotNull()).groupBy(*key, "_part").agg(F.max_by(value, "_order").alias("_last"))
    # Parts without a value still need what earlier ones hand on.
    marks = staged.select(*key, "_part").distinct().join(lasts, [*key, "_part"], "left")
    carried = marks.select(*key, "_part", F.last("_last", ignorenulls=True).over(across).alias("_carried"))
    found = staged.withColumn("_inside", F.last(value, ignorenulls=True).over(inside)).join(carried, [*key, "_part"])
    return found.select(*rows.columns, F.coalesce("_inside", "_carried").alias(name))


def least_after(rows: DataFrame, key: list[str], order: Column, place: Column, value: str, name: str, parts: int | list[int] = PARTS) -> DataFrame:
    """Add ``name``: the smallest ``value`` among the key's later rows, or NULL. See :func:`sums_before`."""
    staged = _with_part(rows, place, parts)
    inside = Window.partitionBy(*key, "_part").orderBy(order).rowsBetween(1, Window.unboundedFollowing)
    across = Window.partitionBy(*key).orderBy("_part").rowsBetween(1, Window.unboundedFollowing)
    carried = staged.groupBy(*key, "_part").agg(F.min(value).alias("_least")).select(*key, "_part", F.min("_least").over(across).alias("_carried"))
    found = staged.withColumn("_inside", F.min(value).over(inside)).join(carried, [*key, "_part"])
    return found.select(*rows.columns, F.least("_inside", "_carried").alias(name))


def newer_but_earlier(rows: DataFrame, key: list[str], order: Column, place: Column, arrival: str, name: str, parts: int | list[int] = PARTS) -> DataFrame:
    """Add ``name``: how many of the key's later rows have a strictly smaller ``arrival`` (a whole number).

    ``parts`` cuts the order; the arrivals are cut at quantiles of their own.

    Rows of a key are numbered in order. One number is larger than another exactly if, at the first binary
    digit in which they differ, it has the 1. So for each digit, rows that agree in all digits above it
    form a group, in which the rows with a 1 are counted along the arrivals. That takes as many sums as a
    key's count has digits, and never compares rows in pairs.
    """
    numbered = sums_before(rows, key, order, place, {"_number": F.lit(1)}, parts=parts)
    digits = numbered.groupBy(*key).agg(F.length(F.bin(F.max("_number"))).alias("_digits"))
    each = numbered.join(digits, key).withColumn("_digit", F.explode(F.sequence(F.lit(0), F.col("_digits") - 1)))
    shifted = F.expr("shiftright(_number, _digit)")
    each = each.select(*key, "_number", "_digit", F.col(arrival).alias("_arrival"), F.shiftright(shifted, 1).alias("_above"), shifted.bitwiseAND(F.lit(1)).alias("_one"))
    counted = sums_before(each, [*key, "_digit", "_above"], F.col("_arrival"), F.col("_arrival"), {"_newer": F.col("_one")}, ties=True)
    found = counted.where(F.col("_one") == 0).groupBy(*key, "_number").agg(F.sum("_newer").alias(name))
    return numbered.join(found, [*key, "_number"], "left").select(*rows.columns, F.coalesce(name, F.lit(0)).cast("long").alias(name))
