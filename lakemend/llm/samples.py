"""Bounded samples of labelled rows for fitting classifiers."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def sample_per_group(rows: DataFrame, group: str, key: str, size: int) -> DataFrame:
    """About ``size`` rows of each value of ``group``, or all of them if there are fewer.

    Rows are chosen by a hash of ``key``, so the same rows come back at every evaluation. ``group`` must
    have few values, as labels have; rows in which it is null are left out.
    """
    counts = rows.where(F.col(group).isNotNull()).groupBy(group).count().collect()
    place = F.pmod(F.xxhash64(F.col(key), F.lit(group)), F.lit(1 << 30))
    chosen = [(F.col(group) == r[group]) & (place < int(min(1.0, size / r["count"]) * (1 << 30))) for r in counts]
    return rows.where(reduce(lambda a, b: a | b, chosen, F.lit(False)))
