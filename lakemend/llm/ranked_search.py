"""Exact ranked search over whole texts, in which bit-sliced signatures rule out most documents.

Each task takes its documents in blocks. A block's signature has many rows of bits with one bit for each
document; a term sets its document's bit in a few rows that its hash names. The rows of a query term,
combined by AND, mark every document that holds it, and at times others. Sums of the weights of marked
terms therefore bound each score from above. Documents are scored exactly from their texts in the order
of these bounds, until the next bound is below the lowest of the best scores so far.

Terms that occur at least 2, 3, 5 and 9 times set bits of their own, which keeps the bounds tight.
"""

from __future__ import annotations

import math
from bisect import insort
from collections import Counter
from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructField, StructType

from .decontaminate import words
from .text_blocks import mix, text_parts, word_blocks

#: Items searched in one pass over the documents; more items take more passes.
ITEMS_AT_ONCE = 512
#: Rows that a term sets its bit in.
ROWS_PER_TERM = 3
#: Rows of a signature for each bit that a document sets on average.
ROWS_PER_BIT = 12
#: Occurrences from which a term sets the bits of each level, and the most that each level stands for.
LEVEL_FROM = (1, 2, 3, 5, 9)
LEVEL_TO = (1, 2, 4, 8, None)
#: Weights, term frequencies and document lengths enter scores as integers, in thousandths and hundredths.
SATURATED = 1_000_000
#: A-Z as a-z, and every ASCII character that belongs to no term as a space.
_FOLD = bytes(b + 32 if 65 <= b <= 90 else b if b > 127 or chr(b).isalnum() else 32 for b in range(256))

Statistics = tuple[int, int, dict[str, int]]  # documents with terms, terms in all, documents that hold each term


def frequency_part(tf: int | None, length_norm: int) -> int:
    """What a term that occurs ``tf`` times adds for each unit of its weight; None stands for any number of times."""
    return SATURATED if tf is None else 1_000_000_000 * tf // (1000 * tf + 8 * length_norm)


def length_norm(n_terms: int, documents: int, all_terms: int) -> int:
    """How long a document is beside the average one: 100 at the average, and at least 10."""
    return 10 + 90 * n_terms * documents // all_terms


def corpus_statistics(docs: DataFrame, terms: DataFrame, text_col: str = "text") -> Statistics:
    """Counts over all documents, from one pass. ``terms`` has the distinct terms in question."""
    split = docs.select(words(F.col(text_col)).alias("words"))
    # The empty term, which no text holds, stands for the document itself.
    each = split.select(F.size("words").alias("n"), F.explode(F.concat(F.array(F.lit("")), F.array_distinct("words"))).alias("term"))
    wanted = terms.select("term").union(docs.sparkSession.createDataFrame([("",)], "term string"))
    counts = each.join(F.broadcast(wanted), "term").groupBy("term").agg(F.count_if(F.col("n") > 0).alias("docs"), F.sum("n").alias("terms")).collect()
    found = {r["term"]: r for r in counts}
    whole = found.pop("", None)
    return (whole["docs"], whole["terms"], {t: r["docs"] for t, r in found.items()}) if whole else (0, 0, {})


def _signature_rows(codes: np.ndarray, level: int, n_rows: int) -> np.ndarray:
    """For each of ``ROWS_PER_TERM``, the rows of all ``codes`` at a level."""
    hashed = mix(codes + np.uint64(level))
    return np.stack([(hashed >> np.uint64(20 * j)) & np.uint64(n_rows - 1) for j in range(ROWS_PER_TERM)]).astype(np.int64)


class Searcher:
    """The best documents of a stream of blocks for each item, given as term weights."""

    def __init__(self, items: list[dict[str, int]], documents: int, all_terms: int, k: int):
        self.items, self.documents, self.all_terms, self.k = items, documents, all_terms, k
        terms = sorted({t for item in items for t in item})
        place = {t: i for i, t in enumerate(terms)}
        self.codes = np.concatenate([b.code for b in word_blocks(terms, lower=False)]) if terms else np.empty(0, np.uint64)
        self.weights = np.zeros((len(items), len(terms)), np.float32)
        for row, item in zip(self.weights, items, strict=True):
            row[[place[t] for t in item]] = list(item.values())
        #: Per item up to ``k`` entries (-score, whether the id is null, id), best first.
        self.best: list[list[tuple]] = [[] for _ in items]

    def bounds(self, texts: list[str]) -> np.ndarray:
        """A score that no document exceeds, for each item and text."""
        owners, codes, counts, lengths = [], [], [], np.zeros(len(texts), np.int64)
        for block in word_blocks(texts, lower=False):
            lengths[block.first : block.first + block.n_docs] = block.word_counts()
            order = np.lexsort((block.code, block.doc))
            doc, code = block.doc[order], block.code[order]
            firsts = np.flatnonzero(np.concatenate(([True], (doc[1:] != doc[:-1]) | (code[1:] != code[:-1])))[: len(doc)])
            owners.append(doc[firsts] + block.first)
            codes.append(code[firsts])
            counts.append(np.diff(np.append(firsts, len(doc))))
        owner, code, count = map(np.concatenate, (owners, codes, counts))
        bits = ROWS_PER_TERM * sum(int((count >= least).sum()) for least in LEVEL_FROM)
        n_rows = 1 << max(6, math.ceil(math.log2(ROWS_PER_BIT * bits / len(texts) + 1)))
        marks = np.zeros((n_rows, len(texts)), bool)
        for level, least in enumerate(LEVEL_FROM):
            held = count >= least
            marks[_signature_rows(code[held], level, n_rows), owner[held]] = True
        slices = np.packbits(marks, axis=1)
        norms = [length_norm(int(n), self.documents, self.all_terms) for n in lengths]
        total, below, present = np.zeros((len(self.items), len(texts))), np.zeros(len(texts)), None
        for level, most in enumerate(LEVEL_TO):
            found = np.bitwise_and.reduce(slices[_signature_rows(self.codes, level, n_rows)], axis=0)
            present = found if present is None else present & found
            part = np.array([frequency_part(most, m) for m in norms], float)
            held = np.flatnonzero(present.any(axis=1))
            total += (self.weights[:, held] @ np.unpackbits(present[held], axis=1, count=len(texts)).astype(np.float32)) * (part - below)
            below = part
        return total

    def add(self, ids: list, texts: list[bytes | None]) -> None:
        """Take a block of documents into account."""
        folded = [(t or b"").translate(_FOLD).decode("utf-8", "replace") for t in texts]
        bounds = self.bounds(folded)
        counted: dict[int, tuple[Counter, int]] = {}
        for item, best, bound in zip(self.items, self.best, bounds, strict=True):
            least = -best[-1][0] if len(best) == self.k else 1
            open_ = np.flatnonzero(bound >= least)
            for i in open_[np.argsort(-bound[open_], kind="stable")].tolist():
                if len(best) == self.k and bound[i] < -best[-1][0]:
                    break
                if i not in counted:
                    terms = Counter(folded[i].split(" "))
                    del terms[""]
                    counted[i] = terms, length_norm(terms.total(), self.documents, self.all_terms)
                terms, norm = counted[i]
                score = sum(weight * frequency_part(terms[t], norm) for t, weight in item.items() if t in terms)
                if score > 0:
                    insort(best, (-score, ids[i] is None, ids[i]))
                    del best[self.k :]


def _search(docs: DataFrame, items: list, k: int, stats: Statistics) -> DataFrame:
    """The best documents of every task for each of ``items``, by its place in that list."""
    documents, all_terms, holders = stats
    weighted = [{t: math.floor(1000 * math.log((2 * documents + 2) / (2 * holders[t] + 1))) for t in r["terms"] if t in holders} for r in items]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        searcher, kind = Searcher(weighted, documents, all_terms, k), None
        for part in text_parts(batches, 1):
            kind = part.column(0).type
            searcher.add(part.column(0).to_pylist(), part.column(1).cast(pa.binary()).to_pylist())
        rows = [(i, e[2], -e[0]) for i, best in enumerate(searcher.best) for e in best]
        if rows:
            place, found, score = zip(*rows, strict=True)
            yield pa.RecordBatch.from_arrays([pa.array(place, pa.int32()), pa.array(found, kind), pa.array(score, pa.int64())], names=["item", "id", "score"])

    return docs.mapInArrow(run, StructType([*StructType.fromDDL("item int"), StructField("id", docs.schema[0].dataType), *StructType.fromDDL("score long")]))


def best_documents(docs: DataFrame, items: DataFrame, k: int = 10, id_col: str = "doc_id", text_col: str = "text", item_col: str = "item_id") -> DataFrame:
    """Each item's ``k`` highest-scoring documents: ``item_col``, ``rank`` (from 1), ``id_col`` and ``score``.

    ``items`` has its texts in ``text_col`` too. A document scores for each distinct term of the item that
    it holds: more for terms that few documents hold, for repeated terms (less and less) and in short
    documents. Only scores above 0 count. Equal scores go by ascending id, null last. Null and empty texts
    have no terms. Rows that share an item id are one item; each document row is a document of its own.
    """
    docs = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    terms = items.select(F.col(item_col).alias("item_id"), F.explode(words(F.col(text_col))).alias("term")).distinct()
    grouped = terms.groupBy("item_id").agg(F.sort_array(F.collect_list("term")).alias("terms"))
    passes = max(1, math.ceil(grouped.count() / ITEMS_AT_ONCE))
    found = []
    for i in range(passes):
        part = F.pmod(F.xxhash64("item_id"), F.lit(passes)) == i
        rows = grouped.where(part).collect()
        best = _search(docs, rows, k, corpus_statistics(docs, terms.where(part).select("term").distinct()))
        names = docs.sparkSession.createDataFrame([(n, r["item_id"]) for n, r in enumerate(rows)], StructType([*StructType.fromDDL("item int"), grouped.schema["item_id"]]))
        found.append(best.join(F.broadcast(names), "item"))
    order = Window.partitionBy("item_id").orderBy(F.desc("score"), F.asc_nulls_last("id"))
    ranked = reduce(DataFrame.unionByName, found).withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
    return ranked.select(F.col("item_id").alias(item_col), "rank", F.col("id").alias(id_col), "score")
