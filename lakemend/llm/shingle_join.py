"""Similarity join of documents on the Jaccard similarity of their word n-grams.

The join is exact (but see the last option below). Its candidates come from PartEnum signatures. Sets are cut into bands of similar
size. Two sets of one band or neighbouring bands that reach the similarity differ in at most ``k``
elements. The hash domain is dealt into so many partitions that some hold no more than ``SLACK`` of these
differences; each partition has ``PARTS`` parts, and every subset of ``PARTS - SLACK`` parts gives a
signature. Similar sets therefore share one.

The signature of a subset without elements would match unrelated sets. Small sets join it with each signature of
another partition, of which similar sets share one as well.

Large sets have many subsets without elements, and such pairs would be too many. They get some spare partitions
instead. Similar sets can only miss each other if every partition with few differences has an empty subset.
A set with so many of those gets one more signature, which all such sets of its band share.

With a low similarity, signatures of large sets come down to a few elements that any common passage holds, and
groups grow. For that case ``exact=False`` gives large sets larger partitions, with ``LOAD`` differences on average,
and uses ``USED`` of them, from several hashings of the domain where one does not give as many. The hashes deal
the differences at random, so a partition yields a shared signature with a probability above 0.4. That all
``USED`` fail has a chance below 1e-14 for a pair that just reaches the similarity.

Signature buckets are never turned into pairs. A bucket links its members to its smallest one, which
gives groups that no similar pair can leave. The groups are compared exactly, in blocks of bounded
size, and only links that join two classes leave a task.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from .components import connected_components, perhaps_among, written
from .text_blocks import mix, shingle_sets, text_parts, word_blocks

#: Sets and set elements of a block when a large candidate group is compared.
BLOCK_SETS = 512
BLOCK_ELEMENTS = 1_000_000
#: Differences that one partition may hold, and the parts it is cut into.
SLACK, PARTS = 1, 3
#: From so many partitions with ``LOAD`` differences each, a set counts as large. ``USED`` of them are used if the join need not be exact.
LOAD, USED, LARGE = 2.4, 64, 8
#: Width of a size band: its largest size over its smallest.
BAND_RATIO = 1.7


class SignaturePlan:
    """Signature parameters of every size band for one similarity, given in percent."""

    def __init__(self, percent: int, exact: bool = True):
        if not 50 <= percent <= 100:
            raise ValueError("similarity must lie between 50 and 100 percent")
        self.percent, self.exact = percent, exact
        self.subsets = [list(c) for c in combinations(range(PARTS), PARTS - SLACK)]
        ratio = max(BAND_RATIO, 100 / percent)
        lows = [1]
        while lows[-1] < 1 << 40:
            lows.append(int(lows[-1] * ratio) + 1)
        self.lows = np.array(lows)
        self.differences = (100 - percent) * 2 * (self.lows[1:] - 1) // (100 + percent)
        self.spare = self._spare_partitions()

    def _spare_partitions(self) -> np.ndarray:
        """For each band, more partitions than a large set is likely to have with an empty subset. Any number gives right results."""
        most_bad = self.differences // (SLACK + 1)
        smallest = self.lows[:-1] * self.percent / 100
        spare = np.ones(len(most_bad))
        for _ in range(20):
            partitions = most_bad + 1 + spare
            hollow = partitions * len(self.subsets) * np.exp(-smallest * (PARTS - SLACK) / PARTS / partitions)
            spare = np.minimum(np.ceil(hollow + 5 * np.sqrt(hollow) + 1), most_bad + 1)
        return spare.astype(np.int64)

    def signatures(self, owner: np.ndarray, element: np.ndarray, sizes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """(set number, signature) of sets given as elements sorted by (owner, element)."""
        band = np.searchsorted(self.lows, sizes, "right") - 1
        reaches_next = sizes * 100 // self.percent >= self.lows[np.minimum(band + 1, len(self.lows) - 1)]
        found = [self._of_class(owner, element, sizes, band, sizes > 0), self._of_class(owner, element, sizes, band + 1, (sizes > 0) & reaches_next)]
        return np.concatenate([f[0] for f in found]), np.concatenate([f[1] for f in found])

    def _of_class(self, owner, element, sizes, size_class, taking) -> tuple[np.ndarray, np.ndarray]:
        size_class = np.minimum(np.maximum(size_class, 0), len(self.differences) - 1)
        allowed = self.differences[size_class]
        taking = taking & (allowed > 0)  # with no difference allowed, only equal sets match
        dealt = (allowed / LOAD).astype(np.int64)
        large = dealt >= LARGE
        few = large & (not self.exact)
        most_bad = allowed // (SLACK + 1)
        partitions = np.where(taking, np.where(few, USED, most_bad + 1 + np.where(large, self.spare[size_class], 1)), 0)
        dealt = np.where(few, dealt, partitions)
        # With few signatures, each needs nearly as many elements as the smallest set of the class has on average.
        fewest = np.where(few, np.maximum(self.lows[size_class] * (PARTS - SLACK) // (PARTS * np.maximum(dealt, 1)) - 1, 1), 1)
        base = np.concatenate(([0], np.cumsum(partitions * PARTS)))
        sums, count = np.zeros(base[-1], np.uint64), np.zeros(base[-1], np.int64)
        for hashing in range(-(-USED // LARGE)):
            kept = (hashing * dealt < partitions)[owner]
            who, value = owner[kept], element[kept]
            place = mix(value + np.uint64(hashing << 52)) >> np.uint64(12) if hashing else value
            place = ((place * (dealt[who] * PARTS / 2.0**52)).astype(np.int64)) + hashing * dealt[who] * PARTS
            inside = place < partitions[who] * PARTS
            slot = base[who[inside]] + place[inside]
            np.add.at(sums, slot, mix(value[inside]))
            count += np.bincount(slot, minlength=base[-1])
        sums, count = sums.reshape(-1, PARTS), count.reshape(-1, PARTS)
        sets = np.repeat(np.arange(len(sizes)), partitions)
        number = np.arange(len(sets)) - np.repeat(np.cumsum(partitions) - partitions, partitions)
        salt = mix((size_class[sets].astype(np.uint64) << np.uint64(40)) + number.astype(np.uint64) + np.uint64(1))
        signature = np.stack([mix(sums[:, c].sum(axis=1, dtype=np.uint64) + salt * np.uint64(2 * i + 1)) for i, c in enumerate(self.subsets)], axis=1)
        solid = np.stack([count[:, c].sum(axis=1) >= fewest[sets] for c in self.subsets], axis=1)
        out_sets, out = [np.repeat(sets, len(self.subsets)).reshape(solid.shape)[solid]], [signature[solid]]
        if self.exact:
            hollow = np.bincount(sets[~solid.all(axis=1)], minlength=len(sizes))
            rare = np.flatnonzero(taking & large & (hollow >= partitions - most_bad))
            out_sets.append(rare)
            out.append(mix(size_class[rare].astype(np.uint64) + np.uint64(1 << 60)))
        firsts = np.cumsum(partitions) - partitions
        for row, column in zip(*np.nonzero(~solid & ~large[sets][:, None]), strict=True):
            first, n = firsts[sets[row]], partitions[sets[row]]
            others = np.concatenate((signature[first:row], signature[row + 1 : first + n])).ravel()
            out_sets.append(np.full(len(others), sets[row]))
            out.append(mix(others * np.uint64(3) + signature[row, column]))
        return np.concatenate(out_sets), np.concatenate(out)


def _set_codes(element: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """One 64-bit code for each whole set; equal sets have equal codes."""
    ends = np.cumsum(sizes)
    running = np.concatenate((np.zeros(1, np.uint64), np.cumsum(mix(element + np.uint64(1)), dtype=np.uint64)))
    return mix(running[ends] - running[ends - sizes] + sizes.astype(np.uint64))


def _coded_sets(batches: Iterator[pa.RecordBatch], width: int) -> Iterator[tuple]:
    """(ids, set codes, sizes, owners, elements) for each block of texts."""
    for batch in text_parts(batches, 1):
        for block in word_blocks(batch.column(1).to_pylist()):
            owner, element = shingle_sets(block, width)
            sizes = np.bincount(owner, minlength=block.n_docs)
            yield batch.column(0).slice(block.first, block.n_docs), _set_codes(element, sizes).view(np.int64), sizes, owner, element


def _describe(width: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for ids, codes, sizes, _, _ in _coded_sets(batches, width):
            yield pa.RecordBatch.from_arrays([ids, pa.array(sizes.astype(np.int64)), pa.array(codes, mask=sizes == 0)], names=["id", "n_shingles", "node"])

    return run


def _sign(width: int, plan: SignaturePlan):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen: set[int] = set()
        for _, codes, sizes, owner, element in _coded_sets(batches, width):
            # Copies within a task send their signatures once.
            fresh = np.zeros(len(codes), bool)
            for i, code in enumerate(codes.tolist()):
                if sizes[i] and code not in seen:
                    fresh[i] = True
                    seen.add(code)
            if len(seen) > 500_000:
                seen.clear()
            kept = fresh[owner]
            sets, signatures = plan.signatures(owner[kept], element[kept], np.where(fresh, sizes, 0))
            yield pa.RecordBatch.from_arrays([pa.array(codes[sets]), pa.array(signatures.view(np.int64))], names=["node", "signature"])

    return run


def _classes(linked: np.ndarray) -> np.ndarray:
    """For each member the first member of its class, from a symmetric matrix of links."""
    root = np.full(len(linked), -1)
    for i in range(len(linked)):
        if root[i] < 0:
            reached = front = np.arange(len(linked)) == i
            while front.any():
                front = linked[front].any(axis=0) & ~reached
                reached = reached | front
            root[reached] = i
    return root


def _common(owner: np.ndarray, element: np.ndarray, members: int) -> np.ndarray:
    """How many elements each two sets have in common, as a matrix."""
    values, column, count = np.unique(element, return_inverse=True, return_counts=True)
    shared = np.flatnonzero(count > 1)
    rank = np.full(len(values), -1)
    rank[shared] = np.arange(len(shared))
    at, column = owner[rank[column] >= 0], rank[column][rank[column] >= 0]
    order = np.argsort(column, kind="stable")
    at, column = at[order], column[order]
    common = np.diag(np.bincount(owner, minlength=members).astype(float))
    step = max(1, 4_000_000 // members)
    for low in range(0, len(shared), step):
        a, b = np.searchsorted(column, (low, low + step))
        present = np.zeros((members, min(step, len(shared) - low)), np.float32)
        present[at[a:b], column[a:b] - low] = 1
        found = present @ present.T
        np.fill_diagonal(found, 0)
        common += found
    return common


def _links(owner: np.ndarray, element: np.ndarray, members: int, percent: int) -> np.ndarray:
    """Which of the sets reach the similarity with each other, as a matrix."""
    sizes = np.bincount(owner, minlength=members)
    both = sizes[:, None] + sizes[None, :]
    linked = np.eye(members, dtype=bool)
    left = np.arange(members)
    if members > 8:
        # Sets that differ too much within an eighth of the hash domain differ too much in all of it.
        part = (element & np.uint64(7)) == 0
        inside = np.bincount(owner[part], minlength=members)
        differing = inside[:, None] + inside[None, :] - 2 * _common(owner[part], element[part], members)
        near = (100 + percent) * differing <= (100 - percent) * both
        np.fill_diagonal(near, False)
        left = np.flatnonzero(near.any(axis=1))
    if len(left) > 1:
        place = np.full(members, -1)
        place[left] = np.arange(len(left))
        kept = place[owner] >= 0
        common = _common(place[owner[kept]], element[kept], len(left))
        linked[np.ix_(left, left)] |= 100 * common >= percent * (both[np.ix_(left, left)] - common)
    return linked


def _compare(width: int, percent: int):
    def grouped(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[list, list]]:
        """Runs of rows with one group key; a run may span batches, and short runs come together."""
        keys, nodes, texts = [], [], []
        for batch in text_parts(batches, 2):
            keys += batch.column(0).to_pylist()
            nodes += batch.column(1).to_pylist()
            texts += batch.column(2).to_pylist()
            cut = len(keys)
            while cut and keys[cut - 1] == keys[-1]:
                cut -= 1
            if cut:
                yield keys[:cut], nodes[:cut], texts[:cut]
                keys, nodes, texts = keys[cut:], nodes[cut:], texts[cut:]
        if keys:
            yield keys, nodes, texts

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for keys, nodes, texts in grouped(batches):
            owners, elements = [], []
            for block in word_blocks(texts):
                owner, element = shingle_sets(block, width)
                owners.append(owner + block.first)
                elements.append(element)
            owner, element = np.concatenate(owners), np.concatenate(elements)
            a, b, start = [], [], 0
            for end in range(1, len(keys) + 1):
                if end == len(keys) or keys[end] != keys[start]:
                    low, high = np.searchsorted(owner, (start, end))
                    root = _classes(_links(owner[low:high] - start, element[low:high], end - start, percent))
                    a += [nodes[start + i] for i in np.flatnonzero(root != np.arange(end - start))]
                    b += [nodes[start + r] for i, r in enumerate(root) if r != i]
                    start = end
            yield pa.RecordBatch.from_arrays([pa.array(a, pa.int64()), pa.array(b, pa.int64())], names=["a", "b"])

    return run


def similar_documents(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", width: int = 5, percent: int = 80, exact: bool = True) -> DataFrame:
    """Classes of documents joined by links of Jaccard similarity ``percent`` or more.

    Returns one row per row of ``docs``: ``doc_id``, ``n_shingles`` (distinct word ``width``-grams) and
    ``component_id``, the smallest id that links reach from it. A-Z count as a-z. A null or empty text,
    or one without words, has no shingles and links with nothing. Equal texts always link. An id that
    occurs on several rows stands for each of them, also with different texts, and ids must not be null.

    Without ``exact``, a pair of large sets may be missed, with a chance below 1e-14. That takes fewer signatures
    and smaller candidate groups where ``percent`` is low.
    """
    plan = SignaturePlan(percent, exact)
    # Rows of one id may hold different texts, so a text's hash belongs to its name.
    name = F.struct(F.col(id_col).cast("long").alias("id"), F.xxhash64(text_col).alias("hash"))
    texts = docs.select(name.alias("id"), F.col(text_col).alias("text"))
    sets = written(texts.mapInArrow(_describe(width), "id struct<id:long,hash:long>, n_shingles long, node long"), "sets")

    by_signature = Window.partitionBy("signature").orderBy("node")
    buckets = texts.mapInArrow(_sign(width, plan), "node long, signature long").withColumn("least", F.first("node").over(by_signature))
    groups = connected_components(buckets.where("node <> least").select(F.col("node").alias("a"), F.col("least").alias("b")))
    groups = groups.unionByName(groups.select(F.col("root").alias("node"), "root").distinct())

    # One text stands for all equal sets. Similar sets are of one or of neighbouring size classes, and
    # a large group of them is compared block by block.
    nodes = sets.where("node is not null").groupBy("node").agg(F.min("id").alias("id"), F.first("n_shingles").alias("size"))
    members = written(groups.join(nodes, "node"), "members")
    size_class = F.floor(F.log("size") / float(np.log(100 / percent) + 1e-6) + 1e-9)
    members = members.withColumn("class", F.explode(F.array(size_class, size_class + 1))) if percent < 100 else members.withColumn("class", F.lit(0))
    sizes = members.groupBy("root", "class").agg(F.greatest(F.ceil(F.count("*") / BLOCK_SETS), F.ceil(F.sum("size") / BLOCK_ELEMENTS)).alias("blocks"), F.count("*").alias("n"))
    placed = members.join(sizes.where("n > 1"), ["root", "class"]).withColumn("mine", F.pmod(F.xxhash64("node"), F.col("blocks")))
    tasks = placed.withColumn("other", F.explode(F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1)))
    key = F.xxhash64("root", "class", F.least("mine", "other"), F.greatest("mine", "other"))
    wanted = perhaps_among(texts, "id.id", members).where("_perhaps").drop("_perhaps").dropDuplicates(["id"])
    tasks = tasks.select(key.alias("key"), "node", "id").join(wanted, "id").select("key", "node", "text")
    tasks = tasks.repartition("key").sortWithinPartitions("key", "node")
    classes = connected_components(tasks.mapInArrow(_compare(width, percent), "a long, b long"))

    rooted = nodes.join(classes, "node", "left").withColumn("root", F.coalesce("root", "node"))
    smallest = rooted.groupBy("root").agg(F.min("id.id").alias("component_id"))
    named = rooted.join(smallest, "root").select("node", "component_id")
    out = sets.select("id.id", "n_shingles", "node").join(named, "node", "left")
    return out.select(F.col("id").alias("doc_id"), "n_shingles", F.coalesce("component_id", "id").alias("component_id"))
