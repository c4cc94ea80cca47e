"""Exact nearest neighbours of binary codes by incremental multi-index hashing.

Codes are cut into 16-bit segments, each with an index of its own. A search looks up all segment values
within radius 0 of the query's, then within radius 1, and so on, one segment at a time. Codes closer
than a bound must have appeared by then, so the search ends when the k-th verified distance is within it.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from .block_search import nearest, search_blocks
from .vector_search import usable

SEGMENT_BITS = 16
_VALUES = np.arange(1 << SEGMENT_BITS, dtype=np.uint16)
#: Segment values by their number of set bits.
FLIPS = [_VALUES[np.bitwise_count(_VALUES) == r] for r in range(SEGMENT_BITS + 1)]


def multi_index_search(ids: np.ndarray, codes: np.ndarray, query_ids: np.ndarray, queries: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The nearest codes of one block for each query, exactly; a row is not its own neighbour."""
    codes, queries = codes.astype(np.uint16), queries.astype(np.uint16)
    segments = codes.shape[1]
    order = np.argsort(codes, axis=0, kind="stable")
    starts = np.stack([np.concatenate(([0], np.cumsum(np.bincount(codes[:, s], minlength=1 << SEGMENT_BITS)))) for s in range(segments)])
    out = []
    for query_id, query in zip(query_ids, queries, strict=True):
        seen = ids == query_id
        found, distance = np.empty(0, np.int64), np.empty(0)
        for step in range(segments * (SEGMENT_BITS + 1)):
            # Every code at a distance of at most ``step`` is found once this segment is searched.
            radius, s = divmod(step, segments)
            values = (query[s] ^ FLIPS[radius]).astype(np.int64)
            first, size = starts[s, values], starts[s, values + 1] - starts[s, values]
            first, size = first[size > 0], size[size > 0]
            at = order[np.repeat(first - np.cumsum(size) + size, size) + np.arange(size.sum()), s]
            fresh = at[~seen[at]]
            seen[fresh] = True
            found = np.concatenate((found, fresh))
            distance = np.concatenate((distance, np.bitwise_count(codes[fresh] ^ query).sum(axis=1)))
            if seen.all() or (len(found) >= k and np.partition(distance, k - 1)[k - 1] <= step):
                break
        best = nearest(ids[found], distance, k)
        out.append((np.full(len(best), query_id), ids[found[best]], distance[best].astype(float)))
    return tuple(np.concatenate(column) for column in zip(*out, strict=True))


def sign_codes(vector: Column) -> Column:
    """A vector's binary code: one bit per component, set if it is positive, in segments of 16 bits."""
    starts = F.sequence(F.lit(1), F.size(vector), F.lit(SEGMENT_BITS))

    def segment(start: Column) -> Column:
        return F.aggregate(F.slice(vector, start, F.lit(SEGMENT_BITS)), F.lit(0), lambda code, x: code * 2 + (x > 0).cast("int"))

    return F.transform(starts, segment)


def nearest_codes(codes: DataFrame, is_query: Column, id_col: str = "vec_id", code_col: str = "code", k: int = 10) -> DataFrame:
    """The ``k`` nearest other codes of every query row by Hamming distance, exactly, ties by smaller id.

    A code is an array of 16-bit segments. Rows without a code take no part. Of several rows with one id,
    the smallest code counts.
    """
    rows = codes.where(F.size(code_col) > 0).select(F.col(id_col).cast("long").alias("id"), F.col(code_col).alias("item"), is_query.alias("is_query"))
    return search_blocks(rows, multi_index_search, k)


def vector_codes(vectors: DataFrame, id_col: str = "vec_id", vector_col: str = "embedding") -> DataFrame:
    """Ids and sign codes of all usable vectors."""
    return vectors.where(usable(F.col(vector_col))).select(id_col, sign_codes(F.col(vector_col)).alias("code"))
