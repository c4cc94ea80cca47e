import os
import random

import pytest

from lakemend.llm.token_counts import UNKNOWN_SCORE, WORD_START, count_tokens, read_pieces

PIECES = {WORD_START: -4.0, WORD_START + "a": -2.0, "a": -3.0, "b": -3.5, "ab": -4.0, "ba": -4.5, "aba": -7.0, WORD_START + "ab": -5.0, "é": -6.0}


def brute_force(text, pieces):
    """The best split over all splits of the marked text."""

    def splits(rest):
        if not rest:
            yield 0.0, 0
        for n in range(1, len(rest) + 1):
            options = [(pieces[rest[:n]], 1)] if rest[:n] in pieces else []
            options += [(UNKNOWN_SCORE, len(rest[0].encode()))] if n == 1 else []
            for value, tokens in options:
                for score, more in splits(rest[n:]):
                    yield value + score, tokens + more

    return sum(-max((round(s, 9), -t) for s, t in splits(WORD_START + w))[1] for w in (text or "").split())


def test_equals_brute_force(spark):
    rng = random.Random(6)
    texts = [None, "", " \n ", "ab ab\tab", "日a"] + ["".join(rng.choice("aabb é日") for _ in range(rng.randint(0, 12))) for _ in range(300)]
    df = spark.createDataFrame([(i, t, "x") for i, t in enumerate(texts)], "doc_id int, text string, n_tokens string")
    got = {r.doc_id: r.n_tokens for r in count_tokens(df, PIECES).collect()}
    assert got == {i: brute_force(t, PIECES) for i, t in enumerate(texts)}
    assert count_tokens(df.limit(0), PIECES).collect() == []


def test_public_vocabulary(spark):
    pieces = read_pieces(os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))
    df = spark.createDataFrame([("the house of the people",), ("x" * 100_000,)], "text string")
    short, long = (r.n_tokens for r in count_tokens(df, pieces).collect())
    assert short == pytest.approx(5, abs=1)
    assert 1000 < long <= 100_001
