"""Nearest-neighbour search of a query set against all rows, in blocks of bounded size."""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

#: Rows and queries that one task holds at most, give or take the unevenness of hashing. Blocks of equal
#: size copy the fewest vectors for the work that a task can take.
BLOCK_ROWS = 32_768
BLOCK_QUERIES = 32_768
#: A smaller table is dealt into up to this many blocks, so that all cores work, but not into smaller ones than this:
#: the nearest rows of a very small block are far away, and hardly any row could be ruled out.
SPREAD_BLOCKS = 16
LEAST_ROWS = 4_096

#: (row ids, rows, query ids, queries, k) -> (query id, row id, distance) of each query's k nearest rows
Search = Callable[[np.ndarray, np.ndarray, np.ndarray, np.ndarray, int], tuple[np.ndarray, np.ndarray, np.ndarray]]


def search_blocks(rows: DataFrame, search: Search, k: int) -> DataFrame:
    """``query_id``, ``rank`` (from 1), ``vec_id`` and ``distance`` of the ``k`` nearest other rows of each query.

    ``rows`` has ``id``, ``item`` (an array) and ``is_query``; only items of equal length are compared. Of
    several rows with one id, the one with the smallest item counts. Every block of rows meets every block
    of queries in one task, which returns ``k`` rows for each query; Spark keeps the best of these before
    they are shuffled. Ties go to the smaller id.
    """
    rows = rows.groupBy("id").agg(F.min("item").alias("item"), F.bool_or("is_query").alias("query"))
    n, n_queries = rows.agg(F.count("*"), F.count_if("query")).first()
    blocks = max(1, min(SPREAD_BLOCKS, n // LEAST_ROWS), -(-n // BLOCK_ROWS))
    query_blocks = max(1, -(-n_queries // BLOCK_QUERIES))

    def dealt(side: DataFrame, own: str, own_blocks: int, other: str, other_blocks: int) -> DataFrame:
        placed = side.withColumn(own, F.pmod(F.xxhash64("id"), F.lit(own_blocks)))
        copied = placed.withColumn(other, F.explode(F.sequence(F.lit(0).cast("long"), F.lit(other_blocks - 1).cast("long")))).withColumn("width", F.size("item")).drop("query")
        # A number of partitions that is asked for stays; small ones would otherwise be merged into a single task.
        return copied.repartition(2 * blocks * query_blocks, *key)

    key = ["row_block", "query_block", "width"]
    left = dealt(rows, "row_block", blocks, "query_block", query_blocks).groupBy(*key)
    right = dealt(rows.where("query"), "query_block", query_blocks, "row_block", blocks).groupBy(*key)

    def compare(rows: pa.Table, queries: pa.Table) -> pa.Table:
        found = [np.empty(0, np.int64), np.empty(0, np.int64), np.empty(0)]
        if rows.num_rows and queries.num_rows:
            sides = []
            for side in (rows, queries):
                items = pa.concat_arrays(side.column("item").chunks).flatten().to_numpy(zero_copy_only=False)
                sides += [side.column("id").to_numpy(), items.reshape(side.num_rows, -1)]
            found = search(*sides, k)
        return pa.table({name: pa.array(column) for name, column in zip(("query_id", "vec_id", "distance"), found, strict=True)})

    near = left.cogroup(right).applyInArrow(compare, "query_id long, vec_id long, distance double")
    ranked = near.withColumn("rank", F.row_number().over(Window.partitionBy("query_id").orderBy("distance", "vec_id")))
    return ranked.where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "distance")


def nearest(ids: np.ndarray, distances: np.ndarray, k: int) -> np.ndarray:
    """Positions of the ``k`` smallest distances, ties by id."""
    if len(ids) > 4 * k:
        within = np.flatnonzero(distances <= np.partition(distances, k - 1)[k - 1])
    else:
        within = np.arange(len(ids))
    return within[np.lexsort((ids[within], distances[within]))[:k]]
