"""Text quality by a factorisation machine over hashed words, structure statistics and text length.

Every word occurrence is a feature of its hash slot with weight 1 / sqrt(words); each structure
statistic and the length give the feature of the range they fall in. All pairs of features interact
through low-rank factors, summed in linear time as half of (sum)² less the sum of squares.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from .samples import sample_per_group
from .text_blocks import Block, mix, text_parts, word_blocks

WORD_SLOTS = 1 << 15
FACTORS = 6
#: Labelled documents of each label that the model is fitted on.
SAMPLE_DOCS = 3000
#: Ranges that each statistic is cut into, at quantiles of the sample.
RANGES = 12
STATISTICS = ("capitals", "digits", "symbols", "marks", "line breaks", "word length", "distinct words", "distinct lines", "symbol-ended words", "length")

_KIND = np.zeros((5, 256), np.float32)
_KIND[0, 65:91] = 1
_KIND[1, 48:58] = 1
_KIND[2, [ord(c) for c in "#$%&*+/<=>@[\\]^_`{|}~"]] = 1
_KIND[3, [ord(c) for c in "!\"'(),-.:;?"]] = 1
_KIND[4, 10] = 1


def _distinct_share(owner: np.ndarray, code: np.ndarray, n_docs: int) -> np.ndarray:
    keys = np.unique((owner.astype(np.uint64) << np.uint64(48)) | (code >> np.uint64(16)))
    return np.bincount((keys >> np.uint64(48)).astype(np.int64), minlength=n_docs) / np.maximum(np.bincount(owner, minlength=n_docs), 1)


def statistics(block: Block) -> np.ndarray:
    """(document x statistic), in the order of ``STATISTICS``."""
    sizes = np.diff(block.doc_starts) - 1  # without the separator
    words = block.word_counts()
    owner = np.repeat(np.arange(block.n_docs), sizes + 1)
    shares = [np.bincount(owner, kind[block.data], minlength=block.n_docs) for kind in _KIND]
    shares[4] = shares[4] - 1
    ended = _KIND[2][block.data[block.end - 1]] if len(block.end) else np.empty(0)
    breaks = np.flatnonzero(block.data == 10)
    # The sum of a line's word codes stands for the line.
    running = np.concatenate((np.zeros(1, np.uint64), np.cumsum(block.code, dtype=np.uint64)))
    line_ends = running[np.searchsorted(block.start, breaks)]
    lines = mix(np.diff(line_ends, prepend=np.uint64(0)))
    letters = np.bincount(block.doc, block.end - block.start, minlength=block.n_docs)
    return np.stack(
        [
            *(s / np.maximum(sizes, 1) for s in shares),
            letters / np.maximum(words, 1),
            _distinct_share(block.doc, block.code, block.n_docs),
            _distinct_share(owner[breaks], lines, block.n_docs),
            np.bincount(block.doc, ended, minlength=block.n_docs) / np.maximum(words, 1),
            np.log1p(sizes),
        ],
        axis=1,
    )


@dataclass
class FactorisationMachine:
    """Weights and factors of all features; the last feature has no effect and pads."""

    edges: np.ndarray  # statistic x inner edge
    bias: float
    weight: np.ndarray
    factor: np.ndarray

    def features(self, stats: np.ndarray) -> np.ndarray:
        """(document x statistic) feature numbers of the ranges that statistics fall in."""
        found = np.stack([np.searchsorted(e, s, "right") for e, s in zip(self.edges, stats.T, strict=True)], axis=1)
        return WORD_SLOTS + np.arange(len(STATISTICS)) * RANGES + found

    def sums(self, slot: np.ndarray, doc: np.ndarray, words: np.ndarray, ranges: np.ndarray) -> tuple[np.ndarray, ...]:
        """Raw scores, factor sums and word weights of documents, from their word slots and range features."""
        n = len(words)
        x = 1 / np.sqrt(np.maximum(words, 1))
        linear = np.bincount(doc, self.weight[slot], minlength=n) * x + self.weight[ranges].sum(axis=1)
        total, squares = np.empty((n, FACTORS)), np.zeros(n)
        for f in range(FACTORS):
            v = self.factor[:, f]
            of_words, of_ranges = v[slot], v[ranges]
            total[:, f] = np.bincount(doc, of_words, minlength=n) * x + of_ranges.sum(axis=1)
            squares += np.bincount(doc, of_words**2, minlength=n) * x**2 + (of_ranges**2).sum(axis=1)
        return self.bias + linear + ((total**2).sum(axis=1) - squares) / 2, total, x

    def scores(self, block: Block) -> np.ndarray:
        raw, _, _ = self.sums(word_slots(block), block.doc, block.word_counts(), self.features(statistics(block)))
        return 1 / (1 + np.exp(-np.clip(raw, -30, 30)))


def word_slots(block: Block) -> np.ndarray:
    return (block.code % np.uint64(WORD_SLOTS)).astype(np.int64)


def fit(label: np.ndarray, stats: np.ndarray, slots: list[np.ndarray], epochs: int = 8, batch: int = 128, rate: float = 0.05, decay: float = 1e-4, seed: int = 11) -> FactorisationMachine:
    """Fit by Adagrad on the logistic loss; documents are given by statistics and word slots."""
    rng = np.random.default_rng(seed)
    edges = np.quantile(stats, np.linspace(0, 1, RANGES + 1)[1:-1], axis=0).T
    n_features = WORD_SLOTS + len(STATISTICS) * RANGES
    model = FactorisationMachine(edges, float(np.log((label.sum() + 1) / (len(label) - label.sum() + 1))), np.zeros(n_features), rng.normal(0, 0.02, (n_features, FACTORS)))
    ranges = model.features(stats)
    past_w, past_v = np.full(n_features, 1e-3), np.full((n_features, FACTORS), 1e-3)
    for _ in range(epochs):
        order = rng.permutation(len(label))
        for low in range(0, len(order), batch):
            rows = order[low : low + batch]
            words = np.array([len(slots[i]) for i in rows])
            slot, doc = np.concatenate([slots[i] for i in rows]).astype(np.int64), np.repeat(np.arange(len(rows)), words)
            raw, total, x = model.sums(slot, doc, words, ranges[rows])
            error = (1 / (1 + np.exp(-np.clip(raw, -30, 30))) - label[rows]) / len(rows)
            feature = np.concatenate((slot, ranges[rows].ravel()))
            owner = np.concatenate((doc, np.repeat(np.arange(len(rows)), len(STATISTICS))))
            value = np.concatenate((x[doc], np.ones(ranges[rows].size)))
            touched, at = np.unique(feature, return_inverse=True)
            push = error[owner] * value
            slope = np.bincount(at, push) + decay * model.weight[touched]
            past_w[touched] += slope**2
            model.weight[touched] -= rate * slope / np.sqrt(past_w[touched])
            own = np.bincount(at, push * value)
            for f in range(FACTORS):
                v = model.factor[touched, f]
                slope = np.bincount(at, push * total[owner, f]) - own * v + decay * v
                past_v[touched, f] += slope**2
                model.factor[touched, f] = v - rate * slope / np.sqrt(past_v[touched, f])
            model.bias -= rate * error.sum()
    return model


def learn_quality(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text", label_col: str = "quality", sample_docs: int = SAMPLE_DOCS) -> FactorisationMachine:
    """Fit on about ``sample_docs`` labelled documents of each label (0 or 1); without any, every score is 0.5.

    The sample bounds what is broadcast and what reaches the driver: word slots and statistics, no texts.
    """
    rows = labels.select(F.col(id_col).alias("id"), F.col(label_col).alias("label")).where(F.col("label").isin(0, 1))
    sample = sample_per_group(rows, "label", "id", sample_docs)
    texts = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text")).join(F.broadcast(sample), "id").select("label", "text")

    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_parts(batches, 1):
            for block in word_blocks(batch.column(1).to_pylist(), lower=False):
                slots = word_slots(block).astype("<u2")
                ends = np.searchsorted(block.doc, np.arange(block.n_docs + 1))
                columns = [batch.column(0).slice(block.first, block.n_docs), pa.array(statistics(block).tolist(), pa.list_(pa.float64())), pa.array([slots[a:b].tobytes() for a, b in zip(ends, ends[1:], strict=False)])]
                yield pa.RecordBatch.from_arrays(columns, names=["label", "stats", "slots"])

    kind = dict(texts.dtypes)["label"]
    found = texts.mapInArrow(describe, f"label {kind}, stats array<double>, slots binary").toArrow()
    if not found.num_rows:
        n_features = WORD_SLOTS + len(STATISTICS) * RANGES
        return FactorisationMachine(np.zeros((len(STATISTICS), RANGES - 1)), 0.0, np.zeros(n_features), np.zeros((n_features, FACTORS)))
    # An order that does not depend on which task ended first.
    order = np.argsort([crc32(s) for s in found.column("slots").to_pylist()], kind="stable")
    slots = [np.frombuffer(s, "<u2") for s in found.column("slots").to_pylist()]
    return fit(found.column("label").to_numpy().astype(float)[order], np.array(found.column("stats").to_pylist())[order], [slots[i] for i in order])


def score_quality(docs: DataFrame, model: FactorisationMachine, text_col: str = "text", score_col: str = "quality_score") -> DataFrame:
    """``docs`` with the probability, from 0 to 1, that each whole text is of good quality.

    A null text is scored as an empty one. A column already called ``score_col`` is replaced.
    """
    docs = docs.drop(score_col)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_parts(batches, text_col):
            for block in word_blocks(batch.column(text_col).to_pylist(), lower=False):
                part = batch.slice(block.first, block.n_docs)
                yield pa.RecordBatch.from_arrays([*part.columns, pa.array(model.scores(block))], names=[*part.schema.names, score_col])

    return docs.mapInArrow(run, StructType([*docs.schema, *StructType.fromDDL(f"`{score_col}` double")]))
