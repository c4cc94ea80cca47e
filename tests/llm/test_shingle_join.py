import random

import pytest

from lakemend.llm.components import perhaps_among
from lakemend.llm.shingle_join import SignaturePlan, similar_documents


def shingles(text, width):
    # Splits on the six characters the operator names, unlike str.split().
    words = (text or "").encode().lower().split()
    return {tuple(words[i : i + width]) for i in range(len(words) - width + 1)} or ({tuple(words)} if words else set())


def brute_force(rows, width, percent):
    sets = [(i, shingles(t, width)) for i, t in rows]
    root = {i: i for i, _ in rows}

    def find(x):
        while root[x] != x:
            x = root[x]
        return x

    for k, (i, a) in enumerate(sets):
        for j, b in sets[:k]:
            if a and b and 100 * len(a & b) >= percent * len(a | b):
                low, high = sorted((find(i), find(j)))
                root[high] = low
    return {(i, len(s), find(i)) for i, s in sets}


def edited(rng, words, edits):
    words = list(words)
    for _ in range(edits):
        at = rng.randrange(len(words))
        words[at : at + rng.randint(0, 1)] = [f"n{rng.randrange(10**6)}"] * rng.randint(0, 2)
    return " ".join(words)


@pytest.fixture(scope="module")
def rows():
    """Made-up texts: chains and groups of edited copies of many sizes, plus odd ones."""
    rng = random.Random(7)
    texts = [None, "", " \t\n", "one", "One", "one two", "one two", "a a a a a a a a", "A a a a a", "été ÉTÉ été", "word " * 5000]
    passage = [f"p{i}" for i in range(30)]
    for group in range(24):
        words = [f"w{rng.randrange(400)}" for _ in range(rng.choice((4, 9, 14, 20, 40, 90, 300)))] + passage * (group % 2)
        texts += [" ".join(words)] * 2
        for _ in range(12):
            words = edited(rng, words, rng.choice((0, 1, 1, 2, 4))).split() or ["w"]
            texts.append(" ".join(words))
    rng.shuffle(texts)
    return [(3 * i + 1, t) for i, t in enumerate(texts)]


@pytest.mark.parametrize(("width", "percent"), [(3, 90), (5, 80), (2, 60), (1, 100)])
def test_equals_brute_force(spark, rows, width, percent):
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    got = similar_documents(docs.withColumn("node", docs.doc_id).withColumn("root", docs.text), width=width, percent=percent)
    assert {tuple(r) for r in got.collect()} == brute_force(rows, width, percent)


@pytest.mark.parametrize("percent", [90, 80])
def test_large_sets_with_any_spare_partitions(spark, monkeypatch, percent):
    """Made-up long texts just above and below the similarity. Without spare partitions, the signature for sets with many empty subsets is needed."""
    rng = random.Random(percent)
    texts = []
    for _ in range(8):
        words = [f"w{rng.randrange(10**6)}" for _ in range(rng.choice((300, 900, 2500)))]
        same = (100 - percent) / (100 + percent) * len(words) / 3  # words to change for just this similarity
        texts.append(" ".join(words))
        for factor in (0.9, 1.02, 1.2):
            changed = set(rng.sample(range(len(words)), int(same * factor)))
            texts.append(" ".join(f"n{i}" if i in changed else w for i, w in enumerate(words)))
    rows = list(enumerate(texts))
    docs, expected = spark.createDataFrame(rows, "doc_id long, text string"), brute_force(rows, 3, percent)
    assert 8 < len({c for _, _, c in expected}) < len(rows)
    assert {tuple(r) for r in similar_documents(docs, width=3, percent=percent).collect()} == expected
    monkeypatch.setattr(SignaturePlan, "_spare_partitions", lambda self: self.differences * 0)
    assert {tuple(r) for r in similar_documents(docs, width=3, percent=percent).collect()} == expected


def test_repeated_id_with_different_texts(spark):
    one, two = (" ".join(f"{c}{i}" for i in range(60)) for c in "ab")
    docs = spark.createDataFrame([(5, one), (5, two), (5, two), (7, one + " x"), (8, two + " x"), (9, None)], "doc_id long, text string")
    got = similar_documents(docs, width=3, percent=90).collect()
    assert sorted((r.doc_id, r.component_id) for r in got) == [(5, 5), (5, 5), (5, 5), (7, 5), (8, 5), (9, 9)]


def test_large_group_is_compared_in_blocks(spark, rows, monkeypatch):
    monkeypatch.setattr("lakemend.llm.shingle_join.BLOCK_SETS", 3)
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    assert {tuple(r) for r in similar_documents(docs, width=3, percent=90).collect()} == brute_force(rows, 3, 90)


def test_empty_table(spark):
    assert similar_documents(spark.createDataFrame([], "doc_id long, text string")).collect() == []


def test_key_map_has_no_false_negatives(spark):
    keys = spark.range(0, 9000, 3).withColumnRenamed("id", "doc_id")
    marked = perhaps_among(spark.range(9000).withColumnRenamed("id", "doc_id"), "doc_id", keys)
    assert marked.where("doc_id % 3 = 0 and not _perhaps").count() == 0
    assert marked.where("doc_id % 3 <> 0 and _perhaps").count() < 60
