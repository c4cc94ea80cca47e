"""Byte-pair encoding and decoding of whole texts, equal to the vocabulary's own merge procedure.

The encoder backtracks: it takes the longest token at each position, found by an Aho-Corasick
automaton over the vocabulary, and keeps it if the merges would leave it standing beside its left
neighbour. Pairs are looked up in a compatibility table, which fills as pairs occur. A token that
fails gives way to its longest prefix in the vocabulary, and positions from which nothing fits are
remembered, so the work stays linear in the text. Decoding copies bytes by a table of token offsets.
"""

from __future__ import annotations

import json
from array import array
from collections.abc import Iterator
from functools import lru_cache

import ahocorasick
import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: How byte-level vocabularies cut a text before merging.
PRE_TOKENS = regex.compile(r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+""")
#: Entries of each look-up cache of a task.
CACHE_ENTRIES = 400_000
#: Rows of an output batch.
OUTPUT_ROWS = 512


def _byte_letters() -> dict[str, int]:
    """The letter that stands for each byte in vocabulary files: itself if printable, else the next from 256 on."""
    printable = [*range(33, 127), *range(161, 173), *range(174, 256)]
    rest = [b for b in range(256) if b not in set(printable)]
    return {chr(b): b for b in printable} | {chr(256 + i): b for i, b in enumerate(rest)}


def _is_plain(stretch: str) -> bool:
    """Whether a stretch has no white space at its ends, but for a line break that opens it."""
    if not stretch or stretch[-1].isspace():
        return False
    return not stretch[0].isspace() or (stretch[0] == "\n" and not stretch[1].isspace())


class StretchCoder:
    """Encodes whole texts by stretches between single spaces, each worked out once while it is remembered.

    Subclasses give ``_encode_whole``, which encodes any text without special tokens.
    """

    remembered = CACHE_ENTRIES

    def __init__(self, source: str):
        model = json.loads(source)
        if any(t["single_word"] or t["lstrip"] or t["rstrip"] for t in model["added_tokens"]):
            raise ValueError("added tokens that take in white space or stand for whole words only are not supported")
        letters = _byte_letters()
        self.vocab: dict[str, int] = model["model"]["vocab"]
        self.raw = {token: bytes(letters[c] for c in token) for token in self.vocab if all(c in letters for c in token)}
        self.merges = [tuple(m.split(" ")) if isinstance(m, str) else tuple(m) for m in model["model"]["merges"]]
        self.special = {t["content"]: t["id"] for t in model["added_tokens"]}
        self.special_pattern = regex.compile("|".join(map(regex.escape, sorted(self.special, key=len, reverse=True)))) if self.special else None
        self.stretches: dict[str, bytes] = {}

    def _encode_whole(self, text: str) -> bytes:
        raise NotImplementedError

    def _encode_plain(self, text: str) -> bytes:
        # A single space or line break between other characters always starts a pre-token, so the
        # stretches between them encode alike wherever they stand.
        first, *rest = text.replace("\n", " \n").split(" ")
        if not rest:
            return self._encode_whole(text)
        known = self.stretches
        parts = list(map(known.get, rest))
        if not _is_plain(first):
            return self._encode_whole(text)
        if None in parts:
            for i, stretch in enumerate(rest):
                if parts[i] is None:
                    if not _is_plain(stretch):
                        return self._encode_whole(text)
                    parts[i] = self._encode_whole(stretch if stretch[0] == "\n" else " " + stretch)
                    if len(stretch) < 64:
                        if len(known) >= self.remembered:
                            known.clear()
                        known[stretch] = parts[i]
        return self._encode_whole(first) + b"".join(parts)

    def encode(self, text: str | None) -> np.ndarray:
        """The ids of a whole text as unsigned 32-bit integers; null encodes as the empty text."""
        text = text or ""
        if self.special_pattern is None or not self.special_pattern.search(text):
            return np.frombuffer(self._encode_plain(text), "<u4")
        out, at = [], 0
        for m in self.special_pattern.finditer(text):
            out += [self._encode_plain(text[at : m.start()]), np.array([self.special[m[0]]], "<u4").tobytes()]
            at = m.end()
        return np.frombuffer(b"".join([*out, self._encode_plain(text[at:])]), "<u4")


class BytePairs(StretchCoder):
    """A byte-level BPE vocabulary read from the JSON text of a ``tokenizers`` file."""

    def __init__(self, source: str):
        super().__init__(source)
        vocab = self.vocab
        raw = {token: content.decode("latin-1") for token, content in self.raw.items()}
        self.ids = {text: vocab[token] for token, text in raw.items()}
        size = max([*vocab.values(), *self.special.values()]) + 1
        self.length = [0] * size
        self.shorter: list[int | None] = [None] * size
        self.made_at, self.left, self.right = [-1] * size, [0] * size, [0] * size
        self.rank: dict[tuple[int, int], int] = {}
        for rank, (a, b) in enumerate(self.merges):
            made = vocab[a + b]
            self.rank.setdefault((vocab[a], vocab[b]), rank)
            if self.made_at[made] < 0:
                self.made_at[made], self.left[made], self.right[made] = rank, vocab[a], vocab[b]
        self.automaton = ahocorasick.Automaton()
        content = [b""] * size
        for text, i in self.ids.items():
            self.length[i] = len(text)
            self.automaton.add_word(text, (len(text) - 1, i))
            content[i] = text.encode("latin-1")
            self.shorter[i] = next((self.ids[text[:n]] for n in range(len(text) - 1, 0, -1) if text[:n] in self.ids), None)
        self.automaton.make_automaton()
        for text, i in self.special.items():
            content[i] = text.encode()
        self.offsets = np.concatenate(([0], np.cumsum([len(c) for c in content])))
        self.content = np.frombuffer(b"".join(content), np.uint8)
        self.pairs: dict[tuple[int, int], bool] = {}
        self.pieces: dict[str, tuple[int, ...]] = {}

    def _stand_together(self, a: int, b: int) -> bool:
        """Whether merging the bytes of ``a`` and ``b`` in rank order ends with these two tokens.

        Merges are undone from the last to the first. The pair fails if the tokens that then meet at
        the border would have merged before either was taken up; of equal merges, the left one is first.
        """
        bound = len(self.rank)
        while True:
            if self.rank.get((a, b), bound) < bound:
                return False
            last_a, last_b = self.made_at[a], self.made_at[b]
            if last_a < 0 and last_b < 0:
                return True
            if last_a > last_b:
                a, bound = self.right[a], last_a
            else:
                b, bound = self.left[b], last_b + 1

    def encode_piece(self, piece: str) -> tuple[int, ...]:
        """Ids of one pre-token, given as a string with one character for each byte."""
        longest: list[int | None] = [None] * (len(piece) + 1)
        for end, (before, token) in self.automaton.iter(piece):
            longest[end - before] = token
        path: list[int] = []
        dead: set[int] = set()
        at, token, pairs, length = 0, longest[0], self.pairs, self.length
        while at < len(piece):
            while token is not None:
                if at + length[token] not in dead:
                    if not path:
                        break
                    fits = pairs.get((path[-1], token))
                    if fits is None:
                        if len(pairs) >= CACHE_ENTRIES:
                            pairs.clear()
                        fits = pairs[path[-1], token] = self._stand_together(path[-1], token)
                    if fits:
                        break
                token = self.shorter[token]
            if token is None:
                dead.add(at)
                token = path.pop()
                at -= length[token]
                token = self.shorter[token]
            else:
                path.append(token)
                at += length[token]
                token = longest[at]
        return tuple(path)

    def _encode_whole(self, text: str) -> bytes:
        ids: list[int] = []
        for piece in PRE_TOKENS.findall(text):
            found = self.pieces.get(piece)
            if found is None:
                found = self.encode_piece(piece.encode().decode("latin-1"))
                if len(piece) < 64:
                    if len(self.pieces) >= CACHE_ENTRIES // 4:
                        self.pieces.clear()
                    self.pieces[piece] = found
            ids += found
        return array("I", ids).tobytes()

    def decode(self, ids: np.ndarray) -> bytes:
        """The bytes that ``ids`` stand for, special tokens included."""
        start = self.offsets[ids]
        size = self.offsets[ids + 1] - start
        shift = start - (np.cumsum(size) - size)
        return self.content[np.repeat(shift, size) + np.arange(size.sum())].tobytes()


@lru_cache(maxsize=2)
def byte_pairs(source: str) -> BytePairs:
    """The vocabulary of a file's text, kept by the Python worker from task to task."""
    return BytePairs(source)


def read_vocabulary(path: str) -> str:
    """The text of a vocabulary file, read once by the caller and shipped with the job (a few MB)."""
    with open(path, encoding="utf-8") as f:
        return f.read()


def _extended(batches: Iterator[pa.RecordBatch], make, name: str) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for low in range(0, batch.num_rows, OUTPUT_ROWS):
            part = batch.slice(low, OUTPUT_ROWS)
            yield pa.RecordBatch.from_arrays([*part.columns, make(part)], names=[*part.schema.names, name])


def with_ids(docs: DataFrame, vocabulary: str, text_col: str = "text", ids_col: str = "ids") -> DataFrame:
    """``docs`` with the token ids of each whole text in ``ids_col``.

    ``vocabulary`` is the text of a byte-level BPE file of the ``tokenizers`` library. Strings of its
    special tokens become those tokens, as that library has it by default. Null counts as empty and
    gives no ids. A column already called ``ids_col`` is replaced.
    """
    docs = docs.drop(ids_col)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        coder = byte_pairs(vocabulary)

        def ids(part: pa.RecordBatch) -> pa.Array:
            found = [coder.encode(t) for t in part.column(text_col).to_pylist()]
            offsets = np.concatenate(([0], np.cumsum([len(f) for f in found]))).astype(np.int32)
            flat = np.concatenate(found) if found else np.empty(0, "<u4")
            return pa.ListArray.from_arrays(pa.array(offsets), pa.array(flat.view("<i4")))

        return _extended(batches, ids, ids_col)

    return docs.mapInArrow(run, docs.select("*", F.lit(None).cast("array<int>").alias(ids_col)).schema)


def with_text(encoded: DataFrame, vocabulary: str, ids_col: str = "ids", text_col: str = "decoded") -> DataFrame:
    """``encoded`` with the text that each row's ids stand for; null or no ids give the empty text.

    Bytes that are no valid UTF-8 become replacement characters.
    """
    encoded = encoded.drop(text_col)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        coder = byte_pairs(vocabulary)

        def text(part: pa.RecordBatch) -> pa.Array:
            lists = part.column(ids_col)
            empty = np.empty(0, np.int32)
            rows = ((lists[i].values if lists[i].is_valid else None) for i in range(len(lists)))
            return pa.array([coder.decode(np.asarray(r) if r is not None else empty).decode("utf-8", "replace") for r in rows], pa.string())

        return _extended(batches, text, text_col)

    return encoded.mapInArrow(run, encoded.select("*", F.lit(None).cast("string").alias(text_col)).schema)
