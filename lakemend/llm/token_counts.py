"""Token counts under a unigram vocabulary, worked out once for each shared word beginning.

The distinct words of many documents form a trie. Walking it in order, each node extends the forward
scores of its prefix by one character: the best sum of log probabilities of pieces that spell the
prefix, with their number. Where a word ends, its count is stored; documents add up stored counts.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from itertools import chain

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

#: Words whose counts a task remembers.
REMEMBERED_WORDS = 600_000
#: Documents whose words are put into one trie.
TRIE_DOCS = 1024
#: What a character outside the vocabulary costs, in nats; it takes one token for each of its bytes.
UNKNOWN_SCORE = -30.0
WORD_START = "▁"


def read_pieces(model_file: str) -> dict[str, float]:
    """Pieces of a ``sentencepiece`` model with their log probabilities.

    Models built by merging hold ranks in place of probabilities. Their pieces get a probability
    inversely proportional to the rank, as word frequencies roughly have.
    """
    import sentencepiece

    model = sentencepiece.SentencePieceProcessor(model_file=model_file)
    plain = [i for i in range(model.get_piece_size()) if not (model.is_control(i) or model.is_unknown(i) or model.is_byte(i) or model.is_unused(i))]
    scores = {model.id_to_piece(i): model.get_score(i) for i in plain}
    if min(scores.values()) < -1000:
        total = math.log(sum(1 / (rank + 1) for rank in range(len(scores))))
        ranked = sorted(scores, key=lambda p: (-scores[p], p))
        return {piece: -math.log(rank + 1) - total for rank, piece in enumerate(ranked)}
    return scores


class TrieCounter:
    """Counts the tokens of words; of equally good splits, the one with fewer tokens counts."""

    def __init__(self, pieces: dict[str, float]):
        self.pieces = pieces
        self.longest = max(map(len, pieces), default=1)
        self.endings = {p[-1] for p in pieces}
        self.known: dict[str, int] = {}

    def add(self, words: set[str]) -> None:
        """Store the counts of words, which are visited in the order of their trie."""
        pieces, longest, endings = self.pieces, self.longest, self.endings
        before, forward = "", [(0.0, 0)]
        for word in sorted(words):
            text = WORD_START + word
            shared, most = 0, min(len(before), len(text))
            while shared < most and before[shared] == text[shared]:
                shared += 1
            del forward[shared + 1 :]
            for end in range(shared + 1, len(text) + 1):
                last = text[end - 1]
                score, tokens = forward[end - 1]
                best = (score + UNKNOWN_SCORE, tokens - len(last.encode("utf-8", "replace")))
                if last in endings:
                    for start in range(max(0, end - longest), end):
                        value = pieces.get(text[start:end])
                        if value is not None:
                            score, tokens = forward[start]
                            if (score + value, tokens - 1) > best:
                                best = (score + value, tokens - 1)
                forward.append(best)
            before = text
            self.known[word] = -forward[-1][1]

    def count(self, texts: list[str | None]) -> list[int]:
        split = [(t or "").split() for t in texts]
        if len(self.known) > REMEMBERED_WORDS:
            self.known.clear()
        self.add(set(chain.from_iterable(split)) - self.known.keys())
        return [sum(map(self.known.__getitem__, words)) for words in split]


def count_tokens(docs: DataFrame, pieces: dict[str, float], text_col: str = "text", count_col: str = "n_tokens") -> DataFrame:
    """``docs`` without ``text_col``, but with each whole text's number of tokens in ``count_col``.

    White space only separates words. A null text, or one without words, has 0 tokens. A column already
    called ``count_col`` is replaced.
    """
    docs = docs.drop(count_col)
    others = [c for c in docs.columns if c != text_col]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counter = TrieCounter(pieces)
        for batch in batches:
            for low in range(0, batch.num_rows, TRIE_DOCS):
                part = batch.slice(low, TRIE_DOCS)
                yield pa.RecordBatch.from_arrays([*(part.column(c) for c in others), pa.array(counter.count(part.column(text_col).to_pylist()), pa.int64())], names=[*others, count_col])

    return docs.mapInArrow(run, StructType([*(docs.schema[c] for c in others), *StructType.fromDDL(f"`{count_col}` long")]))
