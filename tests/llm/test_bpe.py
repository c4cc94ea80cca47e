import random

import numpy as np
import pytest
from tokenizers import Tokenizer

from lakemend.llm.bpe import byte_pairs, read_vocabulary, with_ids, with_text

# Made-up fragments that meet in odd ways: white space runs, apostrophes, combining marks, special tokens.
FRAGMENTS = ["a", "aa", " ", "  ", "\n", "\t", "é", "日本", "12", "'s", "'", "\x1c", "\x85", "\xa0", "<|endoftext|>", "!", "...", "the", "ing", "😀", "́", "\r\n", "_", "\0"]


@pytest.fixture(scope="module")
def texts():
    rng = random.Random(3)
    return ["".join(rng.choice(FRAGMENTS) for _ in range(rng.randint(0, 30))) for _ in range(3000)] + ["x" * 50_000, "ab " * 20_000]


def test_equals_the_library(tokenizer_file, texts):
    library, coder = Tokenizer.from_file(tokenizer_file), byte_pairs(read_vocabulary(tokenizer_file))
    for text, expected in zip(texts, library.encode_batch(texts, add_special_tokens=False), strict=True):
        assert coder.encode(text).tolist() == expected.ids
        assert coder.decode(coder.encode(text)).decode() == text


def test_every_token_encodes_as_itself(tokenizer_file):
    coder = byte_pairs(read_vocabulary(tokenizer_file))
    assert all(coder.encode_piece(text) == (i,) for text, i in coder.ids.items())


def test_round_trip_of_a_table(spark, tokenizer_file, texts):
    vocabulary = read_vocabulary(tokenizer_file)
    rows = [(i, t, "kept") for i, t in enumerate([None, "", *texts[:500]])] * 2
    docs = spark.createDataFrame(rows, "doc_id int, text string, ids string")
    got = with_text(with_ids(docs, vocabulary), vocabulary).collect()
    assert len(got) == len(rows)
    assert all(r.decoded == (r.text or "") for r in got)
    assert with_ids(docs.limit(0), vocabulary).collect() == []


def test_broken_bytes_become_replacement_characters(tokenizer_file):
    coder = byte_pairs(read_vocabulary(tokenizer_file))
    ids = coder.encode("😀")[:1].astype(np.int32)
    assert coder.decode(ids).decode("utf-8", "replace") == Tokenizer.from_file(tokenizer_file).decode(ids.tolist())
