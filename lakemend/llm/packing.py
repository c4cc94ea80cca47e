"""Packing tokenised documents into fixed-length training sequences by the sum-of-squares rule.

Documents are cut into full windows and a tail. Each tail goes to the fill level at which placing it
leaves the smallest sum of squared counts of partly filled windows. An array holds the number of open
windows at each level, so a placement is one subtraction of two of its slices. Windows still open at
the end of a task are topped up from the emptiest ones, and what then remains is stored at power-of-two
lengths, which need no padding.
"""

from __future__ import annotations

from array import array
from collections.abc import Iterator
from functools import lru_cache
from itertools import pairwise

import numpy as np
import pyarrow as pa
import regex
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .bpe import PRE_TOKENS, StretchCoder
from .text_blocks import text_parts

PIECE_SCHEMA = "doc_id long, start long, length long, doc_tokens long, sequence_id long, offset long, ids binary"
OUTPUT_ROWS = 2048
#: Characters from which a run of white space is encoded apart.
LONG_SPACE = 100_000
#: The part of such a run that forms one pre-token: all of it, but for its last character if more text follows.
_LONG_SPACE = regex.compile(rf"(?<!\s)\s{{{LONG_SPACE},}}(?!\S)")

Piece = tuple[int, int, int, np.ndarray]  # document, start, tokens of the document, ids


class RankCoder(StretchCoder):
    """The ids of a ``tokenizers`` vocabulary, found by ``tiktoken``, which merges by the same ranks in less time."""

    #: Fewer than usual: working a stretch out anew is cheap here, and packing keeps open windows in memory too.
    remembered = 150_000

    def __init__(self, source: str):
        import tiktoken

        super().__init__(source)
        made = [self.vocab[a + b] for a, b in self.merges]
        if any(a >= b for a, b in pairwise(made)):
            raise ValueError("the vocabulary's ids must follow the order of its merges")
        ranks = {content: self.vocab[token] for token, content in self.raw.items()}
        self.coder = tiktoken.Encoding("documents", pat_str=PRE_TOKENS.pattern, mergeable_ranks=ranks, special_tokens={})
        del self.vocab, self.raw, self.merges  # only needed above

    def _encode_whole(self, text: str) -> bytes:
        if len(text) < LONG_SPACE:
            return array("I", self.coder.encode_ordinary(text)).tobytes()
        # tiktoken's pattern search takes stack for every character of white space and fails near a million.
        ids, at = array("I"), 0
        for run in _LONG_SPACE.finditer(text):
            ids.extend(self.coder.encode_ordinary(text[at : run.start()]))
            ids.extend(self.coder._encode_single_piece(run[0]))
            at = run.end()
        ids.extend(self.coder.encode_ordinary(text[at:]))
        return ids.tobytes()


@lru_cache(maxsize=2)
def rank_coder(source: str) -> RankCoder:
    """The coder of a vocabulary, kept by the Python worker from task to task."""
    return RankCoder(source)


class SequencePacker:
    """Places pieces of documents into windows of ``length`` tokens."""

    def __init__(self, length: int):
        if length < 1 or length & (length - 1):
            raise ValueError("the sequence length must be a power of two")
        self.length = length
        self.levels = np.zeros(length + 1, np.int64)
        self.open: list[list[list[Piece]]] = [[] for _ in range(length)]

    def add(self, doc: int, ids: np.ndarray) -> Iterator[list[Piece]]:
        """Take in a document and yield the windows that it fills."""
        full = len(ids) // self.length * self.length
        for at in range(0, full, self.length):
            yield [(doc, at, len(ids), ids[at : at + self.length])]
        if size := len(ids) - full:
            # Moving a window from level h to h + size changes the sum of squares by
            # 2 * (count[h + size] - count[h]) + 2. Level 0 opens a window, the last level closes one.
            levels = self.levels
            change = levels[size:] - levels[: len(levels) - size]
            change[1:][levels[1 : len(levels) - size] == 0] = np.iinfo(np.int64).max
            if change[-1] < np.iinfo(np.int64).max and len(change) > 1:
                change[-1] -= 1
            level = int(np.argmin(change))
            window = self.open[level].pop() if level else []
            window.append((doc, full, len(ids), ids[full:]))
            if level:
                levels[level] -= 1
            if level + size == self.length:
                yield window
            else:
                self.open[level + size].append(window)
                levels[level + size] += 1

    def close(self) -> Iterator[list[Piece]]:
        """Fill up the open windows from the emptiest ones; the last tokens get power-of-two sequences."""
        fullest = [(level, window) for level in range(self.length - 1, 0, -1) for window in self.open[level]]
        spare: list[Piece] = []
        while fullest:
            level, window = fullest.pop(0)
            while level < self.length and (spare or fullest):
                if not spare:
                    spare = fullest.pop()[1]
                level += self._move(spare, window, self.length - level)
            while level:
                size = 1 << (level.bit_length() - 1)
                part: list[Piece] = []
                taken = 0
                while taken < size:
                    taken += self._move(window, part, size - taken)
                yield part
                level -= size
        while spare:
            left = sum(len(p[3]) for p in spare)
            size, part, taken = 1 << (left.bit_length() - 1), [], 0
            while taken < size:
                taken += self._move(spare, part, size - taken)
            yield part
        self.__init__(self.length)

    @staticmethod
    def _move(source: list[Piece], target: list[Piece], room: int) -> int:
        """Move the first piece of ``source``, or what fits of it, and return its length."""
        doc, start, total, ids = source.pop(0)
        if len(ids) > room:
            source.insert(0, (doc, start + room, total, ids[room:]))
            ids = ids[:room]
        target.append((doc, start, total, ids))
        return len(ids)


def pack_documents(docs: DataFrame, vocabulary: str, id_col: str = "doc_id", text_col: str = "text", length: int = 2048, end_id: int = 1) -> DataFrame:
    """Every document's tokens, each followed by ``end_id``, in sequences of at most ``length`` tokens.

    One row for each piece of a document: its place in the document (``start``, ``length``) and in its
    sequence (``sequence_id``, ``offset``), the document's ``doc_tokens``, and ``ids`` as little-endian
    unsigned 32-bit integers. Each input task packs its own rows in one pass and keeps only open windows
    in memory, so nothing is shuffled; a task that runs again gives the same sequences. A null or empty
    text has the end token alone. Repeated rows are packed as often as they occur.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        coder, packer = rank_coder(vocabulary), SequencePacker(length)
        sequence = TaskContext.get().partitionId() << 36
        rows: list[tuple] = []
        end = np.array([end_id], "<u4")

        def flushed() -> pa.RecordBatch:
            columns = list(zip(*rows, strict=True)) or [[]] * 7
            batch = pa.RecordBatch.from_arrays([*(pa.array(c, pa.int64()) for c in columns[:6]), pa.array(columns[6], pa.binary())], names=["doc_id", "start", "length", "doc_tokens", "sequence_id", "offset", "ids"])
            rows.clear()
            return batch

        def place(windows: Iterator[list[Piece]]) -> None:
            nonlocal sequence
            for window in windows:
                offset = 0
                for doc, start, total, ids in window:
                    rows.append((doc, start, len(ids), total, sequence, offset, ids.tobytes()))
                    offset += len(ids)
                sequence += 1

        for batch in text_parts(batches, 1):
            for doc, text in zip(batch.column(0).to_pylist(), batch.column(1), strict=True):
                place(packer.add(doc, np.concatenate((coder.encode(text.as_py()), end))))
                if len(rows) >= OUTPUT_ROWS:
                    yield flushed()
        place(packer.close())
        yield flushed()

    return docs.select(F.col(id_col).cast("long"), F.col(text_col)).mapInArrow(run, PIECE_SCHEMA)
