"""Which tokens of two tokenizers cover the same text, document by document and over a whole corpus.

A byte-level vocabulary (A) and a piece vocabulary (B) encode the same text. Where a token of each ends at
the same byte, the text can be cut. Cuts are found by divide and conquer: a common end near the middle of
the tokens is located by bisection, then both halves are searched in the same way. A part without a cut is
a group, the smallest stretch of text that whole tokens of both vocabularies cover.

Both vocabularies always end a token before a space that follows another character, so the stretches
between such places are aligned once and remembered.
"""

from __future__ import annotations

import re
from array import array
from bisect import bisect_left
from collections.abc import Iterator
from functools import lru_cache
from itertools import accumulate
from operator import itemgetter
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from ..session import new_run_dir
from .text_blocks import text_parts

#: Stretches that a task remembers, of up to ``LONG_STRETCH`` characters.
REMEMBERED = 500_000
LONG_STRETCH = 64
#: Documents in one output batch.
OUTPUT_ROWS = 256
#: Distinct token pairs up to which their counts are broadcast, at about 40 bytes each.
BROADCAST_PAIRS = 4_000_000
RESULT = "n_a long, n_b long, n_groups long, n_links long, groups string, pairs array<long>, times array<int>"

_BEFORE_SPACE = re.compile(r"(?<=\S)(?= )")


class Stretch(NamedTuple):
    """One aligned stretch: its groups as text, its numbers of tokens and groups, and its links as packed 64-bit pairs."""

    groups: str
    n_a: int
    n_b: int
    n_groups: int
    links: bytes


def common_cuts(a_ends: list[int], b_ends: list[int]) -> list[tuple[int, int]]:
    """All places where tokens of both end, each as the numbers of A and B tokens before it, in order."""
    cuts, open_parts = [], [(0, len(a_ends), 0, len(b_ends))]
    while open_parts:
        low, high, b_low, b_high = open_parts.pop()
        middle = (low + high) // 2
        for away in range(high - middle + 1):
            i = middle - away
            j = bisect_left(b_ends, a_ends[i], b_low, b_high) if low <= i < high else b_high
            if j == b_high or b_ends[j] != a_ends[i]:
                i = middle + away
                j = bisect_left(b_ends, a_ends[i], b_low, b_high) if i < high else b_high
                if j == b_high or b_ends[j] != a_ends[i]:
                    continue
            cuts.append((i + 1, j + 1))
            # What lies nearer to the middle than the cut has been looked at; its mirror image may not.
            left, right = min(i, middle - away + 1), max(i + 1, middle + away)
            if low < left and b_low < j:
                open_parts.append((low, left, b_low, j))
            if right < high and j + 1 < b_high:
                open_parts.append((right, high, j + 1, b_high))
            break
    return sorted(cuts)


def align(a: list[int], b: list[int], a_sizes: list[int], b_sizes: list[int]) -> Stretch:
    """Groups and links of two encodings of the same bytes, given the size of every token in bytes."""
    a_ends, b_ends = list(accumulate(a_sizes)), list(accumulate(b_sizes))
    groups, links, i, j = [], [], 0, 0
    for i_end, j_end in common_cuts(a_ends, b_ends):
        groups.append(f"{','.join(map(str, a[i:i_end]))}|{','.join(map(str, b[j:j_end]))}")
        while i < i_end:
            links.append(a[i] << 32 | b[j])
            # Whichever token ends first gives way to the next one; at a common end both do.
            at = min(a_ends[i], b_ends[j])
            i, j = i + (a_ends[i] == at), j + (b_ends[j] == at)
    return Stretch(";".join(groups), len(a), len(b), len(groups), array("q", links).tobytes())


class Aligner:
    """Aligns whole texts. ``byte_vocabulary`` is the text of a ``tokenizers`` file, ``piece_model`` a ``sentencepiece`` model."""

    def __init__(self, byte_vocabulary: str, piece_model: bytes):
        from sentencepiece import SentencePieceProcessor
        from tokenizers import Tokenizer

        self.a = Tokenizer.from_str(byte_vocabulary)
        self.a.encode_special_tokens = True  # their strings in a text are ordinary text
        self.a.no_truncation()
        self.a.no_padding()
        # Byte-level vocabularies write one letter for each byte.
        self.a_sizes = {i: len(token) for token, i in self.a.get_vocab().items()}
        self.b = SentencePieceProcessor(model_proto=piece_model)
        pieces = [self.b.id_to_piece(i) for i in range(self.b.get_piece_size())]
        self.b_bytes = [bytes([int(p[3:5], 16)]) if self.b.is_byte(i) else p.replace("▁", " ").encode() for i, p in enumerate(pieces)]
        self.space = self.b.piece_to_id("▁")
        self.known: dict[str, Stretch | None] = {}

    def _stretches(self, wanted: list[str]) -> list[Stretch | None]:
        """Align stretches that start with a space; None where the tokens don't spell the text."""
        found = []
        for text, a, b in zip(wanted, self.a.encode_batch_fast(wanted, add_special_tokens=False), self.b.encode([t[1:] for t in wanted], num_threads=1), strict=True):
            a, b, raw = a.ids, b or [self.space], text.encode()
            spelt = [self.b_bytes[i] for i in b]
            sizes = [self.a_sizes[i] for i in a]
            found.append(align(a, b, sizes, list(map(len, spelt))) if b"".join(spelt) == raw and sum(sizes) == len(raw) else None)
        return found

    def align_all(self, texts: list[str | None]) -> list[list[Stretch]]:
        """The aligned stretches of each text; none for a text that is null, empty or not spelt by its tokens."""
        cut = [_BEFORE_SPACE.split(" " + t) if t else [] for t in texts]
        if len(self.known) > REMEMBERED:
            self.known.clear()
        new = sorted({s for stretches in cut for s in stretches} - self.known.keys())
        self.known.update(zip(new, self._stretches(new), strict=True))
        found = [list(map(self.known.__getitem__, stretches)) for stretches in cut]
        for s in new:
            if len(s) > LONG_STRETCH:
                del self.known[s]
        return [[] if None in f else f for f in found]


@lru_cache(maxsize=1)
def aligner(byte_vocabulary: str, piece_model: bytes) -> Aligner:
    """The aligner of two vocabularies, kept by the Python worker from task to task."""
    return Aligner(byte_vocabulary, piece_model)


def _columns(found: list[list[Stretch]]) -> list[pa.Array]:
    totals = [[sum(map(itemgetter(field), stretches)) for stretches in found] for field in (1, 2, 3)]
    links = [np.unique(np.frombuffer(b"".join(map(itemgetter(4), stretches)), np.int64), return_counts=True) for stretches in found]
    ends = pa.array(np.concatenate(([0], np.cumsum([len(pairs) for pairs, _ in links]))), pa.int32())
    return [
        *(pa.array(t, pa.int64()) for t in totals),
        pa.array([int(times.sum()) for _, times in links], pa.int64()),
        pa.array([";".join(map(itemgetter(0), stretches)) for stretches in found], pa.string()),
        pa.ListArray.from_arrays(ends, pa.array(np.concatenate([pairs for pairs, _ in links]), pa.int64())),
        pa.ListArray.from_arrays(ends, pa.array(np.concatenate([times for _, times in links]), pa.int32())),
    ]


def align_tokens(docs: DataFrame, byte_vocabulary: str, piece_model: bytes, text_col: str = "text") -> DataFrame:
    """``docs`` with both encodings of each whole text aligned, in place of ``text_col``.

    Both vocabularies encode the text after one space; strings of special tokens are plain text. New columns:

    * ``n_a``, ``n_b``: tokens of each vocabulary.
    * ``n_groups``, ``groups``: the groups in order, as ``a1,a2|b1;a3|b2,b3`` with token ids.
    * ``n_links``: pairs of an A and a B token that share a byte.
    * ``pairs``, ``times``: the distinct linked ids, as ``a << 32 | b``, and how often each pair is linked.

    A text that is null or empty, or whose tokens don't spell it (the piece vocabulary cannot tell U+2581
    from a space), has zeros and no groups. Columns that already have these names are replaced.
    """
    added = StructType.fromDDL(RESULT)
    others = [c for c in docs.columns if c != text_col and c not in added.names]
    docs = docs.select(text_col, *others)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        both = aligner(byte_vocabulary, piece_model)
        for whole in text_parts(batches, 0):
            for low in range(0, whole.num_rows, OUTPUT_ROWS):
                part = whole.slice(low, OUTPUT_ROWS)
                found = _columns(both.align_all(part.column(0).to_pylist()))
                yield pa.RecordBatch.from_arrays([*part.columns[1:], *found], names=[*others, *added.names])

    return docs.mapInArrow(run, StructType([*(docs.schema[c] for c in others), *added]))


def with_link_counts(aligned: DataFrame) -> DataFrame:
    """``aligned`` with its links rated by the whole corpus, in place of ``pairs`` and ``times``.

    A pair's count is the number of documents that hold it linked. ``count_sum`` adds up the counts of a
    document's links, and ``n_best`` counts the links whose pair has the highest count of all pairs of its
    A token, ties included. The rows are first written to the shared work folder, so that no text is encoded
    twice and a lost executor costs little.
    """
    spark = aligned.sparkSession
    folder = new_run_dir(spark, "token-links")
    numbered = aligned.select(F.struct(*[c for c in aligned.columns if c not in ("pairs", "times")]).alias("doc"), "pairs", "times", F.monotonically_increasing_id().alias("row"))
    numbered.write.parquet(f"{folder}/documents")
    saved = spark.read.parquet(f"{folder}/documents")
    links = saved.select("row", F.inline(F.arrays_zip("pairs", "times")))
    links.groupBy("pairs").agg(F.count("row").alias("docs")).write.parquet(f"{folder}/pairs")
    counts = spark.read.parquet(f"{folder}/pairs").withColumn("a", F.shiftright("pairs", 32))
    highest = counts.groupBy("a").agg(F.max("docs").alias("highest"))
    rated = counts.join(highest, "a").select("pairs", "docs", (F.col("docs") == F.col("highest")).alias("is_best"))
    if counts.count() <= BROADCAST_PAIRS:
        rated = F.broadcast(rated)
    sums = links.join(rated, "pairs").groupBy("row").agg(F.sum(F.when(F.col("is_best"), F.col("times")).otherwise(0)).alias("n_best"), F.sum(F.col("docs") * F.col("times")).alias("count_sum"))
    none = F.lit(0).cast("long")
    return saved.select("row", "doc").join(sums, "row", "left").select("doc.*", F.coalesce("n_best", none).alias("n_best"), F.coalesce("count_sum", none).alias("count_sum"))
