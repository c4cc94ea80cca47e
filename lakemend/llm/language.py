"""Language identification by spans: script ranges, per-word scores and a Viterbi path.

The script of a word narrows the languages it may belong to. Each word is scored for those by the
frequencies of its byte trigrams, and a Viterbi path with a penalty for every switch labels the words,
so a passage in another language gets a span of its own.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from .samples import sample_per_group
from .text_blocks import Block, text_parts, word_blocks

#: First code point of each script range, and the script of the letters in it.
SCRIPT_RANGES = {
    0x0000: None, 0x00C0: "latin", 0x0250: None, 0x0370: "greek", 0x0400: "cyrillic", 0x0530: "armenian", 0x0590: "hebrew",
    0x0600: "arabic", 0x0780: None, 0x0900: "indic", 0x0E00: "thai", 0x0E80: None, 0x1100: "hangul", 0x1200: None, 0x1E00: "latin",
    0x1F00: "greek", 0x2000: None, 0x3040: "kana", 0x3100: None, 0x3400: "han", 0xA000: None, 0xAC00: "hangul", 0xD7B0: None,
}
#: Letters outside these ranges are of the script "other". It comes first, as a word is of the last script that it has letters of.
SCRIPTS = ["other", *sorted({s for s in SCRIPT_RANGES.values() if s})]
_LATIN = SCRIPTS.index("latin") + 1
#: Code points from here on are no letters.
_LETTERS_END = 0x40000


def _point_scripts() -> np.ndarray:
    """The script number of each code point up to ``_LETTERS_END``, 0 for those that are no letters."""
    number = np.fromiter(map(str.isalpha, map(chr, range(_LETTERS_END + 1))), np.int8, _LETTERS_END + 1)
    number[:0x80] = 0  # ASCII letters are told by their bytes
    for low, high in pairwise([*SCRIPT_RANGES, 0x10000]):
        if script := SCRIPT_RANGES[low]:
            number[low:high][number[low:high] > 0] = SCRIPTS.index(script) + 1
    return number


_POINT_SCRIPTS = _point_scripts()

#: Slots that byte trigrams are hashed to.
SLOTS = 1 << 16
#: Documents of each language from which trigram frequencies are learned.
SAMPLE_DOCS = 2000
#: Share of a language's words from which a script counts as one it uses.
SCRIPT_SHARE = 0.01
#: What a change of language between two words costs, in nats.
SWITCH_PENALTY = 8.0
#: Nats by which a text's trigrams may be less likely than usual for a language, on average, and still count as that language.
MISFIT = 2.0
#: Scores of words, one for each language, that are held together; a longer text comes alone.
PATH_SCORES = 4_000_000


def _scripts(block: Block) -> np.ndarray:
    """The script of each word of a block: a number from 1, or 0 if it has no letter."""
    data = block.data
    letter = np.where(((data | 32) >= 97) & ((data | 32) <= 122) & (data < 128), _LATIN, 0).astype(np.int8)
    lead = np.flatnonzero(data >= 0xC2)
    if len(lead):
        b = np.stack([data[np.minimum(lead + i, len(data) - 1)] for i in range(4)]).astype(np.int32) & 0x3F
        three = (b[0] & 0x0F) << 12 | b[1] << 6 | b[2]
        point = np.where(data[lead] < 0xE0, (b[0] & 0x1F) << 6 | b[1], np.where(data[lead] < 0xF0, three, (b[0] & 0x07) << 18 | b[1] << 12 | b[2] << 6 | b[3]))
        letter[lead] = _POINT_SCRIPTS[np.minimum(point, _LETTERS_END)]
    if not len(block.start):
        return np.empty(0, np.int8)
    return np.maximum.reduceat(letter, np.stack([block.start, block.end], axis=1).ravel())[::2]


def _trigram_slots(data: np.ndarray) -> np.ndarray:
    """A slot for each byte with its neighbours; white space of any kind counts as one character."""
    plain = np.where(data <= 32, 32, data).astype(np.uint32)
    around = np.concatenate(([np.uint32(32)], plain, [np.uint32(32)]))
    code = (around[:-2] * np.uint32(0x10001) + around[1:-1] * np.uint32(0x101) + around[2:]) * np.uint32(0x9E3779B1)
    return code >> np.uint32(16)


@dataclass
class LanguageModel:
    languages: list[str]
    log_frequency: np.ndarray  # slot x language
    uses_script: np.ndarray  # script x language; row 0 stands for words without letters
    least_fit: np.ndarray  # average log frequency of trigrams below which a text is in none of the languages, for each

    def word_scores(self, block: Block) -> tuple[np.ndarray, np.ndarray]:
        """(word x language) log scores and the words' scripts."""
        script = _scripts(block)
        slots = _trigram_slots(block.data)
        scores = np.empty((len(script), len(self.languages)), np.float32)
        for i in range(len(self.languages)):
            total = np.concatenate(([0], np.cumsum(self.log_frequency[slots, i], dtype=np.float64)))
            # Trigrams overlap, so their sum counts the same evidence about twice.
            scores[:, i] = (total[block.end] - total[block.start]) / 2
        allowed = self.uses_script[script]
        scores[~allowed & allowed.any(axis=1)[:, None]] -= 50
        scores[script == 0] = 0
        return scores, script

    def fits(self, scores: np.ndarray, script: np.ndarray, size: np.ndarray, path: np.ndarray, counts: np.ndarray, penalty: float) -> np.ndarray:
        """Whether each word belongs to its language on ``path``, and not to one that the model does not know.

        ``size`` has the words' bytes. Unknown passages are found by a path of their own, with the same penalty.
        """
        known = scores[np.arange(len(path)), path]
        known[~self.uses_script.any(axis=1)[script]] -= 50
        unknown = np.where(script > 0, self.least_fit[path] * size / 2, 0)
        firsts = (np.cumsum(counts) - counts)[counts > 0]
        unknown[firsts] -= penalty
        return best_path(np.stack([known, unknown], axis=1).astype(np.float32), counts, penalty) == 0


def learn_languages(docs: DataFrame, text_col: str, lang_col: str, key_col: str, sample_docs: int = SAMPLE_DOCS) -> LanguageModel:
    """Trigram frequencies and scripts of each value of ``lang_col``, from about ``sample_docs`` documents of each.

    Documents without a text or language teach nothing; without others, the model has no languages. Only sums over fixed slots reach the driver.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals: dict[str, np.ndarray] = {}
        for batch in text_parts(batches, 0):
            langs = batch.column(1).to_pylist()
            for block in word_blocks(batch.column(0).to_pylist()):
                slots, script = _trigram_slots(block.data), _scripts(block)
                word_ends = np.searchsorted(block.doc, np.arange(block.n_docs + 1))
                for i in range(block.n_docs):
                    found = totals.setdefault(langs[block.first + i], np.zeros(SLOTS + len(SCRIPTS) + 1, np.int64))
                    found[:SLOTS] += np.bincount(slots[block.doc_starts[i] : block.doc_starts[i + 1]], minlength=SLOTS)
                    found[SLOTS:] += np.bincount(script[word_ends[i] : word_ends[i + 1]], minlength=len(SCRIPTS) + 1)
        for lang, found in totals.items():
            slot = np.flatnonzero(found)
            yield pa.RecordBatch.from_arrays([pa.array([lang] * len(slot)), pa.array(slot), pa.array(found[slot])], names=["lang", "slot", "n"])

    known = docs.where(F.col(text_col).isNotNull()).select(F.col(text_col).alias("text"), F.col(lang_col).alias("lang"), F.col(key_col).alias("key"))
    sample = sample_per_group(known, "lang", "key", sample_docs).select("text", "lang")
    counts = sample.mapInArrow(count, "lang string, slot long, n long").groupBy("lang", "slot").agg(F.sum("n").alias("n")).toArrow()
    names = counts.column("lang").to_pylist()
    languages = sorted(set(names))
    table = np.zeros((SLOTS + len(SCRIPTS) + 1, len(languages)))
    table[counts.column("slot").to_numpy(), [languages.index(n) for n in names]] = counts.column("n").to_numpy()
    grams, scripts = table[:SLOTS], table[SLOTS:]
    frequency = np.log((grams + 0.5) / (grams.sum(axis=0) + 0.5 * SLOTS))
    uses = scripts >= SCRIPT_SHARE * np.maximum(scripts[1:].sum(axis=0), 1)
    uses[0] = True
    usual = (grams * frequency).sum(axis=0) / np.maximum(grams.sum(axis=0), 1)
    return LanguageModel(languages, frequency.astype(np.float32), uses, usual - MISFIT)


def best_path(scores: np.ndarray, counts: np.ndarray, penalty: float) -> np.ndarray:
    """The best label of every word, for sequences of ``counts`` words that lie one after another in ``scores``.

    All sequences advance together, word by word.
    """
    order = np.argsort(-counts, kind="stable")
    first = (np.cumsum(counts) - counts)[order]
    going = len(counts) - np.searchsorted(np.sort(counts), np.arange(counts.max(initial=0)), "right")
    states = np.arange(scores.shape[1])
    value = np.zeros((len(counts), len(states)), np.float32)
    came_from = np.empty(scores.shape, np.int16)
    for t, n in enumerate(going):
        now = value[:n]
        best = now.argmax(axis=1)
        switched = now[np.arange(n), best][:, None] - np.float32(penalty)
        stay = now >= switched
        at = first[:n] + t
        came_from[at] = np.where(stay, states, best[:, None])
        value[:n] = np.where(stay, now, switched) + scores[at]
    label = value.argmax(axis=1).astype(np.int16)
    path = np.empty(len(scores), np.int16)
    for t in range(len(going) - 1, -1, -1):
        n = going[t]
        at = first[:n] + t
        path[at] = label[:n]
        label[:n] = came_from[at, label[:n]]
    return path


def identify_languages(docs: DataFrame, model: LanguageModel, text_col: str = "text", penalty: float = SWITCH_PENALTY) -> DataFrame:
    """``docs`` with the language of each whole text and its spans.

    ``lang_pred`` is the language nearest to most of the text's letters, and ``lang_score`` the share of
    all letters that are in words of that language (0 to 1), so a text in a language that the model does
    not know scores near 0. ``lang_spans`` holds start and length in characters and the nearest language
    of each span. A text that is
    null or has no letter gets ``und``, 0 and no spans, as does every text if the model has no languages.
    Columns of these names are replaced.
    """
    docs = docs.drop("lang_pred", "lang_score", "lang_spans")
    added = "lang_pred string, lang_score double, lang_spans array<struct<start:long,length:long,lang:string>>"
    if not model.languages:
        return docs.select("*", *(F.lit(v).cast(f.dataType).alias(f.name) for v, f in zip(("und", 0.0, []), StructType.fromDDL(added), strict=True)))

    def label(blocks: list[Block]) -> list[pa.Array]:
        scored = [model.word_scores(b) for b in blocks]
        scores, script = (np.concatenate([s[i] for s in scored]) for i in (0, 1))
        counts = np.concatenate([b.word_counts() for b in blocks])
        path = best_path(scores, counts, penalty)
        fits = model.fits(scores, script, np.concatenate([b.end - b.start for b in blocks]), path, counts, penalty)
        doc = np.repeat(np.arange(len(counts)), counts)
        # Positions in characters: continuation bytes do not count.
        start, end = [], []
        for b in blocks:
            chars = np.concatenate(([0], np.cumsum((b.data & 0xC0) != 0x80)))
            start.append(chars[b.start] - chars[b.doc_starts[b.doc]])
            end.append(chars[b.end] - chars[b.doc_starts[b.doc]])
        start, end = np.concatenate(start), np.concatenate(end)
        weight = np.where(script > 0, end - start, 0)
        n = len(model.languages)
        letters = np.bincount(doc * n + path, weight, minlength=len(counts) * n).reshape(-1, n)
        total = letters.sum(axis=1)
        best = letters.argmax(axis=1)
        some = total > 0
        fitting = np.bincount(doc, weight * (fits & (path == best[doc])), minlength=len(counts))
        share = fitting / np.maximum(total, 1)
        opens = np.flatnonzero(np.concatenate(([True], (path[1:] != path[:-1]) | (doc[1:] != doc[:-1])))) if len(path) else np.empty(0, int)
        opens = opens[some[doc[opens]]]
        closes = np.searchsorted(np.cumsum(counts), opens, "right")
        last = np.minimum(np.concatenate((opens[1:], [len(path)])), np.cumsum(counts)[closes]) - 1 if len(opens) else opens
        offsets = np.concatenate(([0], np.cumsum(np.bincount(doc[opens], minlength=len(counts))))).astype(np.int32)
        names = pa.array(model.languages)
        spans = pa.StructArray.from_arrays([pa.array(start[opens]), pa.array(end[last] - start[opens]), names.take(pa.array(path[opens].astype(np.int32)))], names=["start", "length", "lang"])
        chosen = pa.array([model.languages[b] if s else "und" for b, s in zip(best, some, strict=True)])
        return [chosen, pa.array(share), pa.ListArray.from_arrays(pa.array(offsets), spans)]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_parts(batches, text_col):
            texts = batch.column(text_col).to_pylist()
            held: list[Block] = []
            for block in [*word_blocks(texts), None]:
                if held and (block is None or (sum(len(b.code) for b in held) + len(block.code)) * len(model.languages) > PATH_SCORES):
                    first, n = held[0].first, sum(b.n_docs for b in held)
                    part = batch.slice(first, n)
                    yield pa.RecordBatch.from_arrays([*part.columns, *label(held)], names=[*part.schema.names, "lang_pred", "lang_score", "lang_spans"])
                    held = []
                held.append(block)

    return docs.mapInArrow(run, StructType([*docs.schema, *StructType.fromDDL(added)]))


def held_out(key: Column, parts: int, part: int) -> Column:
    """Whether a row belongs to the fold that no model learns from: a CRC-32 of its key, modulo ``parts``."""
    return F.crc32(key.cast("string").cast("binary")) % parts == part
