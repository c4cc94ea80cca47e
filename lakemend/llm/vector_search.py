"""Approximate nearest neighbours by collision counting over single projections.

Every vector is projected on many directions, and each projection is kept as a sorted array. A query
looks at windows centred on its own projections. The windows of the next radius enclose the earlier
ones, so only what they add is read. Vectors that lie in enough windows are verified by their true
distance, until the k-th verified distance is within the radius, or the windows cover everything.
The k-th distance to some of the rows tells about where that will be, so a search starts close to its end.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from .block_search import nearest, search_blocks

#: Projections, and how many of their windows a vector must lie in to be verified.
PROJECTIONS = 128
COLLISIONS = 82
#: Half the width of a window over the search radius. A vector at the radius lies in 68 % of the windows.
REACH = 1.0
#: The first radius is this part of the k-th distance to every ``SAMPLED``-th row. All of the k nearest are closer than that distance.
START = 0.9
SAMPLED = 8
#: Growth of the radius from one round to the next. Windows much wider than needed would let far vectors collide.
GROWTH = 1.05
#: Radii before the windows cover everything. The last one is so much larger than the distance above that searches end by then.
ROUNDS = 8
#: Queries whose windows are looked up together.
LOOKUP_QUERIES = 64
SEED = 5


def projection_directions(width: int) -> np.ndarray:
    """Random orthogonal directions, in as many sets as are needed, as long as normal ones are on average.

    Over a whole set, the squared projections of a difference add up to its squared length. So the number
    of collisions tells near from far with fewer projections than independent directions would take.
    """
    rng = np.random.default_rng(SEED)
    sets = [np.linalg.qr(rng.normal(size=(width, min(width, PROJECTIONS))))[0] for _ in range(-(-PROJECTIONS // width))]
    return np.concatenate(sets, axis=1)[:, :PROJECTIONS] * np.sqrt(width)


def search_radii(vectors: np.ndarray, ids: np.ndarray, queries: np.ndarray, query_ids: np.ndarray, k: int) -> np.ndarray:
    """Growing radii for each query, the last one without limit. With too few rows it is the only one."""
    some = np.argsort(ids, kind="stable")[::SAMPLED]
    if len(some) <= k:
        return np.full((len(queries), 1), np.inf)
    squares = (queries**2).sum(axis=1)[:, None] + (vectors[some] ** 2).sum(axis=1) - 2 * queries @ vectors[some].T
    squares[query_ids[:, None] == ids[some]] = np.inf
    reached = np.sqrt(np.maximum(np.partition(squares, k - 1, axis=1)[:, k - 1], 0))
    # Copies of a query are at no distance, but their projections may differ by a rounding error.
    first = np.maximum(START * reached, 1e-6 * np.abs(queries).max(axis=1))
    return np.append(first[:, None] * GROWTH ** np.arange(ROUNDS), np.full((len(queries), 1), np.inf), axis=1)


def collision_search(ids: np.ndarray, vectors: np.ndarray, query_ids: np.ndarray, queries: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The nearest rows of one block for each query; a row is not its own neighbour."""
    vectors, queries = vectors.astype(float), queries.astype(float)
    directions = projection_directions(vectors.shape[1])
    projected, centres = (vectors @ directions).T, (queries @ directions).T
    order = np.argsort(projected, axis=1, kind="stable")
    lines = np.take_along_axis(projected, order, axis=1)
    out: list[tuple[np.ndarray, np.ndarray, np.ndarray]] = []
    for start in range(0, len(queries), LOOKUP_QUERIES):
        batch = slice(start, start + LOOKUP_QUERIES)
        middle, radii = centres[:, batch, None], search_radii(vectors, ids, queries[batch], query_ids[batch], k)
        # (projection x query x round): where each window begins and ends in the sorted array
        lower = np.stack([np.searchsorted(line, m - radii * REACH, "left") for line, m in zip(lines, middle, strict=True)])
        upper = np.stack([np.searchsorted(line, m + radii * REACH, "right") for line, m in zip(lines, middle, strict=True)])
        for q in range(middle.shape[1]):
            query_id, query = query_ids[start + q], queries[start + q]
            best, distance = _grow_windows(order, lower[:, q].T, upper[:, q].T, radii[q], ids == query_id, vectors, query, ids, k)
            out.append((np.full(len(best), query_id), ids[best], distance))
    return tuple(np.concatenate(column) for column in zip(*out, strict=True))


def _grow_windows(
    order: np.ndarray, lower: np.ndarray, upper: np.ndarray, radii: np.ndarray, checked: np.ndarray, vectors: np.ndarray, query: np.ndarray, ids: np.ndarray, k: int
) -> tuple[np.ndarray, np.ndarray]:
    """Positions and distances of the nearest vectors found for one query; ``checked`` marks rows to leave out."""
    hits = np.zeros(len(ids), np.int64)
    found, distance = np.empty(0, np.int64), np.empty(0)
    low = high = lower[0]
    for radius, begin, end in zip(radii, lower, upper, strict=True):
        added = [line[a:b] for line, *cuts in zip(order, begin, low, high, end, strict=True) for a, b in (cuts[:2], cuts[2:]) if b > a]
        low, high = begin, end
        if added:
            hits += np.bincount(np.concatenate(added), minlength=len(ids))
            fresh = np.flatnonzero((hits >= COLLISIONS) & ~checked)
            checked[fresh] = True
            found = np.concatenate((found, fresh))
            distance = np.concatenate((distance, np.sqrt(((vectors[fresh] - query) ** 2).sum(axis=1))))
        if len(found) >= k and np.partition(distance, k - 1)[k - 1] <= radius:
            break
    best = nearest(ids[found], distance, k)
    return found[best], distance[best]


def usable(vector: Column) -> Column:
    """Whether a vector has only finite components, and one that is not zero."""
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < F.lit(float("inf"))))
    return F.coalesce(finite & F.exists(vector, lambda x: x != 0), F.lit(False))


def nearest_vectors(vectors: DataFrame, is_query: Column, id_col: str = "vec_id", vector_col: str = "embedding", k: int = 10) -> DataFrame:
    """The ``k`` nearest other vectors of every query row by Euclidean distance, as ``query_id``, ``rank``, ``vec_id``, ``distance``.

    All usable rows are indexed. Rows whose vector is null, zero or has null or non-finite components take
    no part, neither as queries nor as neighbours. Of several rows with one id, the smallest vector counts.
    """
    rows = vectors.where(usable(F.col(vector_col))).select(F.col(id_col).cast("long").alias("id"), F.col(vector_col).alias("item"), is_query.alias("is_query"))
    return search_blocks(rows, collision_search, k)
