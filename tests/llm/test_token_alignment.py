"""Aligned tokens, compared with encoding whole texts and looking at every pair of tokens."""

import os
import random
from collections import Counter

import pytest
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from lakemend.llm.bpe import read_vocabulary
from lakemend.llm.token_alignment import align_tokens, common_cuts, with_link_counts

# Made-up fragments on which the two vocabularies cut differently, or which one of them can't spell.
FRAGMENTS = ["a", " ", "  ", "\n", "\t", "\r\n", "é", "日本", "12", "'s", "the", "unbelievable", "ing", "😀", "́", "<s>", "<|endoftext|>", "<0x41>", "\0", "\x1c", "\x85", "\xa0", "{\r", ");", "."]


@pytest.fixture(scope="module")
def piece_model():
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"), "rb") as f:
        return f.read()


@pytest.fixture(scope="module")
def texts():
    rng = random.Random(9)
    made = ["".join(rng.choice(FRAGMENTS) for _ in range(rng.randint(1, 25))) for _ in range(400)]
    return [None, "", " ", "   ", "a ", "a  ", " a", "has ▁ in it", "▁", "x" * 3000, "日" * 2000, " " * 5000 + "b", *made, made[0]]


def spans(sizes):
    ends = [sum(sizes[: i + 1]) for i in range(len(sizes))]
    return list(zip([0, *ends], ends, strict=False))


def brute_force(text, a_coder, b_coder):
    letters = {token: i for i, token in enumerate(a_coder.get_vocab())}
    a, b = a_coder.encode(" " + (text or ""), add_special_tokens=False), b_coder.encode(text or "")
    pieces = [b_coder.id_to_piece(i) for i in b]
    b_bytes = [bytes([int(p[3:5], 16)]) if b_coder.is_byte(i) else p.replace("▁", " ").encode() for i, p in zip(b, pieces, strict=True)]
    if not text or b"".join(b_bytes) != (" " + text).encode():
        return 0, 0, 0, 0, "", Counter()
    assert letters.keys() >= set(a.tokens)
    a_spans, b_spans = spans([len(t) for t in a.tokens]), spans([len(p) for p in b_bytes])
    cuts = sorted({e for _, e in a_spans} & {e for _, e in b_spans})
    groups = [",".join(str(i) for i, (_, e) in zip(a.ids, a_spans, strict=True) if low < e <= high) + "|" + ",".join(str(i) for i, (_, e) in zip(b, b_spans, strict=True) if low < e <= high) for low, high in zip([0, *cuts], cuts, strict=False)]
    links = Counter((i, j) for i, (s, e) in zip(a.ids, a_spans, strict=True) for j, (t, u) in zip(b, b_spans, strict=True) if s < u and t < e)
    return len(a.ids), len(b), len(groups), links.total(), ";".join(groups), links


def test_equals_brute_force(spark, tokenizer_file, piece_model, texts):
    a_coder, b_coder = Tokenizer.from_file(tokenizer_file), SentencePieceProcessor(model_proto=piece_model)
    a_coder.encode_special_tokens = True
    expected = [brute_force(t, a_coder, b_coder) for t in texts]
    docs = spark.createDataFrame([(i, t, "own", "kept") for i, t in enumerate(texts)], "doc_id int, text string, groups string, row string").repartition(3)
    got = {r.doc_id: r for r in with_link_counts(align_tokens(docs, read_vocabulary(tokenizer_file), piece_model)).collect()}
    counts = Counter(pair for *_, links in expected for pair in links)
    highest = {}
    for (a, _), n in counts.items():
        highest[a] = max(n, highest.get(a, 0))
    for i, (n_a, n_b, n_groups, n_links, groups, links) in enumerate(expected):
        best = sum(n for pair, n in links.items() if counts[pair] == highest[pair[0]])
        total = sum(n * counts[pair] for pair, n in links.items())
        r = got[i]
        assert (r.n_a, r.n_b, r.n_groups, r.n_links, r.groups, r.n_best, r.count_sum, r.row) == (n_a, n_b, n_groups, n_links, groups, best, total, "kept"), repr(texts[i])


def test_common_cuts_are_all_shared_ends():
    rng = random.Random(1)
    for _ in range(2000):
        n = rng.randint(1, 40)
        a, b = (sorted({*rng.sample(range(1, n + 1), rng.randint(0, n)), n}) for _ in range(2))
        assert common_cuts(a, b) == [(a.index(e) + 1, b.index(e) + 1) for e in a if e in b]


def test_empty_table(spark, tokenizer_file, piece_model):
    docs = spark.createDataFrame([], "doc_id int, text string")
    assert with_link_counts(align_tokens(docs, read_vocabulary(tokenizer_file), piece_model)).collect() == []
