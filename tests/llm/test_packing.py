import random
from collections import defaultdict

import numpy as np
import pytest
from tokenizers import Tokenizer

from lakemend.llm.bpe import read_vocabulary
from lakemend.llm.packing import SequencePacker, pack_documents, rank_coder


def test_level_minimises_the_sum_of_squares():
    packer, rng = SequencePacker(16), random.Random(5)
    for doc in range(400):
        size = rng.choice((1, 3, 5, 7, 11))
        before = packer.levels.copy()

        def squares(level, size=size, before=before):
            after = before.copy()
            after[level] -= level > 0
            after[level + size] += level + size < 16
            return int((after**2).sum())

        best = min(squares(h) for h in range(17 - size) if h == 0 or before[h])
        list(packer.add(doc, np.zeros(size, "<u4")))
        assert int((packer.levels**2).sum()) == best


@pytest.mark.parametrize("length", [8, 2048])
def test_every_token_lies_in_one_piece(spark, tokenizer_file, length):
    rng = random.Random(1)
    texts = [None, "", " ", "x", "a  b\n\nc ", "<|endoftext|> end", "\0 a \0b", "word " * 9000]
    texts += [" ".join(f"w{rng.randrange(99)}" for _ in range(rng.randint(0, 600))) for _ in range(150)]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").withColumnRenamed("x", "ids").repartition(3)
    pieces = pack_documents(docs, read_vocabulary(tokenizer_file), length=length).collect()
    library = Tokenizer.from_file(tokenizer_file)
    by_doc, by_sequence = defaultdict(list), defaultdict(list)
    for p in pieces:
        assert p.length == len(p.ids) // 4
        by_doc[p.doc_id].append(p)
        by_sequence[p.sequence_id].append(p)
    for i, text in enumerate(texts):
        own = sorted(by_doc[i], key=lambda p: p.start)
        ids = np.frombuffer(b"".join(p.ids for p in own), "<u4").tolist()
        assert ids == [*library.encode(text or "", add_special_tokens=False).ids, 1]
        assert all(p.doc_tokens == len(ids) for p in own)
        assert [p.start for p in own] == [sum(q.length for q in own[:k]) for k in range(len(own))]
    for own in by_sequence.values():
        own.sort(key=lambda p: p.offset)
        total = sum(p.length for p in own)
        assert [p.offset for p in own] == [sum(q.length for q in own[:k]) for k in range(len(own))]
        assert total <= length and total & (total - 1) == 0  # so nothing is padded


@pytest.mark.parametrize("space", [" ", "\n", "\t \n"])
def test_very_long_white_space(tokenizer_file, space):
    library, coder = Tokenizer.from_file(tokenizer_file), rank_coder(read_vocabulary(tokenizer_file))
    run = space * (1_200_000 // len(space))
    for text in (run, f"some text{run}and  more{run[:150_000]}.{run}"):
        assert coder.encode(text).tolist() == library.encode(text, add_special_tokens=False).ids


def test_empty_table(spark, tokenizer_file):
    assert pack_documents(spark.createDataFrame([], "doc_id long, text string"), read_vocabulary(tokenizer_file)).collect() == []
