"""Hashing the words of many texts at once with numpy.

Tasks that need word or shingle hashes treat the texts of an Arrow batch as one byte array: finding
words, hashing them and assigning them to documents are then a few array operations per block
instead of Python work per word.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

#: Bytes of text hashed together; a longer text forms a block of its own.
BLOCK_BYTES = 1 << 20
#: Bytes of text that a task turns into Python strings at a time; a longer text comes alone.
PART_BYTES = 1 << 23
#: Documents in one block at most, so that a document's number fits the top bits of a set element.
BLOCK_DOCS = 1 << 12

_IS_SPACE = np.zeros(256, bool)
_IS_SPACE[[0x20, *range(0x09, 0x0E)]] = True
_BYTE_CODES = np.random.default_rng(20240229).integers(1, 2**63, 256, np.uint64)
_BASE = np.uint64(0x9E3779B97F4A7C15)
_BASE_INVERSE = np.uint64(pow(int(_BASE), -1, 2**64))
_powers = np.ones((2, 1), np.uint64)


def _power_tables(size: int) -> np.ndarray:
    """Powers of the hash base and of its inverse modulo 2**64, at least ``size`` of each."""
    global _powers
    if _powers.shape[1] < size:
        steps = np.empty((2, size), np.uint64)
        steps[0], steps[1] = _BASE, _BASE_INVERSE
        steps[:, 0] = 1
        _powers = np.cumprod(steps, axis=1, dtype=np.uint64)
    return _powers


def mix(x: np.ndarray) -> np.ndarray:
    """Spread every bit of 64-bit values over all bits."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


@dataclass
class Block:
    """The words of consecutive texts: ``doc`` counts from the block's first text."""

    first: int
    n_docs: int
    data: np.ndarray
    doc_starts: np.ndarray
    doc: np.ndarray
    start: np.ndarray
    end: np.ndarray
    code: np.ndarray

    def word_counts(self) -> np.ndarray:
        return np.bincount(self.doc, minlength=self.n_docs)


def _block(first: int, texts: list[bytes]) -> Block:
    data = np.frombuffer(b"\n".join(texts) + b"\n", np.uint8)
    doc_starts = np.concatenate(([0], np.cumsum([len(t) + 1 for t in texts])))
    inside = np.concatenate(([False], ~_IS_SPACE[data]))
    edges = np.flatnonzero(inside[1:] != inside[:-1])
    start, end = edges[::2], edges[1::2]
    power, inverse = _power_tables(len(data))
    total = np.concatenate((np.zeros(1, np.uint64), np.cumsum(_BYTE_CODES[data] * power[: len(data)], dtype=np.uint64)))
    code = mix((total[end] - total[start]) * inverse[start])
    doc = np.searchsorted(doc_starts, start, "right") - 1
    return Block(first, len(texts), data, doc_starts, doc, start, end, code)


def text_parts(batches: Iterator[pa.RecordBatch], column: int | str) -> Iterator[pa.RecordBatch]:
    """All rows in order, in slices with at most ``PART_BYTES`` of text in ``column``, or of one row.

    Spark bounds a batch by its rows, so long texts would otherwise fill a worker's memory.
    """
    for batch in batches:
        sizes = pc.fill_null(pc.binary_length(batch.column(column)), 0).to_numpy(zero_copy_only=False)
        ends = np.cumsum(sizes, dtype=np.int64)
        low = 0
        while low < batch.num_rows:
            before = ends[low - 1] if low else 0
            high = max(low + 1, int(np.searchsorted(ends, before + PART_BYTES, "right")))
            yield batch.slice(low, high - low)
            low = high
    # The worker process outlives the task; it need not keep the memory of its batches.
    pa.default_memory_pool().release_unused()


def word_blocks(texts: Sequence[str | None], lower: bool = True) -> Iterator[Block]:
    """Blocks of hashed words covering all ``texts`` in order; null counts as empty.

    Words are runs of characters other than space and the control characters 9 to 13. ``lower``
    folds A-Z only. Equal words have equal codes in every process.
    """
    held: list[bytes] = []
    size = first = 0
    for i, text in enumerate(texts):
        raw = (text or "").encode("utf-8", "replace")
        raw = raw.lower() if lower else raw
        if held and (size + len(raw) > BLOCK_BYTES or len(held) == BLOCK_DOCS):
            yield _block(first, held)
            held, size, first = [], 0, i
        held.append(raw)
        size += len(raw) + 1
    if held:
        yield _block(first, held)


def shingle_sets(block: Block, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Distinct word ``width``-grams of each document: (document numbers, 52-bit hashes), sorted by both.

    A document with fewer words has its whole word sequence as its one shingle; one without words has none.
    """
    n, doc = len(block.code), block.doc
    if not n:
        return doc.astype(np.int64), block.code
    counts = block.word_counts()
    full = np.arange(max(0, n - width + 1))
    full = full[doc[full] == doc[full + width - 1]]
    hashed = block.code[full]
    for j in range(1, width):
        hashed = mix(hashed * np.uint64(3) + block.code[full + j])
    short = np.flatnonzero((counts > 0) & (counts < width))
    firsts = np.searchsorted(doc, short)
    tails = np.full(len(short), 0x5851F42D4C957F2D, np.uint64)
    for j in range(width - 1):
        more = counts[short] > j
        tails[more] = mix(tails[more] * np.uint64(3) + block.code[firsts[more] + j])
    owners = np.concatenate((doc[full], short)).astype(np.uint64)
    keys = np.unique((owners << np.uint64(52)) | (np.concatenate((hashed, tails)) >> np.uint64(12)))
    return (keys >> np.uint64(52)).astype(np.int64), keys & np.uint64((1 << 52) - 1)
