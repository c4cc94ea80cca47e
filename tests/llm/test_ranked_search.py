"""Ranked search, compared with scoring every document for every item."""

import math
import random
import re
from collections import Counter

import numpy as np

from lakemend.llm import ranked_search
from lakemend.llm.ranked_search import Searcher, best_documents

DOC_SCHEMA, ITEM_SCHEMA = "doc_id long, text string, rank string, score int", "item_id long, text string"


def terms_of(text):
    folded = "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "")
    return re.findall(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+", folded)


def brute_force(docs, items, k=10):
    counts = [(i, Counter(terms_of(t))) for i, t in docs]
    n_docs, n_terms = sum(bool(c) for _, c in counts), sum(c.total() for _, c in counts)
    holders = Counter(t for _, c in counts for t in c)
    queries = {}
    for item, text in items:
        queries.setdefault(item, set()).update(terms_of(text))
    out = []
    for item, terms in queries.items():
        scored = []
        for i, c in counts:
            norm = 100 - 90 + 90 * c.total() * n_docs // n_terms
            weights = {t: math.floor(1000 * math.log((2 * n_docs + 2) / (2 * holders[t] + 1))) for t in terms}
            score = sum(w * (1000000000 * c[t] // (1000 * c[t] + 8 * norm)) for t, w in weights.items())
            scored += [(-score, i is None, i)] if score > 0 else []
        out += [(item, rank, i, -score) for rank, (score, _, i) in enumerate(sorted(scored)[:k], 1)]
    return sorted(out, key=repr)


def made_up_rows():
    rng = random.Random(11)
    vocabulary = ["w%d" % int(rng.paretovariate(0.6)) for _ in range(3000)] + ["The", "the", "é1", "É1", "日本"]
    docs = [(i, " ".join(rng.choices(vocabulary, k=rng.choice([1, 5, 40, 400])))) for i in range(400)]
    docs += [(1000 + i, text) for i, text in docs[:150]]  # copies, whose scores tie
    docs += [(2000, None), (2001, ""), (2002, "--"), (None, docs[0][1]), docs[7], (7, "the other text of a repeated id"), (2003, "w1 " * 30_000)]
    items = [(i, ", ".join(rng.choices(vocabulary, k=12))) for i in range(25)] + [(90, None), (91, "??"), (92, "unheardof"), (3, "w2 w2 the")]
    return docs, items


def test_equals_brute_force(spark, monkeypatch):
    docs, items = made_up_rows()
    table = spark.createDataFrame([(*d, "own", 1) for d in docs], DOC_SCHEMA).repartition(3)
    queries = spark.createDataFrame(items, ITEM_SCHEMA)
    expected = brute_force(docs, items)
    assert sorted(map(tuple, best_documents(table, queries).collect()), key=repr) == expected
    monkeypatch.setattr(ranked_search, "ITEMS_AT_ONCE", 10)  # several passes
    assert sorted(map(tuple, best_documents(table, queries).collect()), key=repr) == expected


def test_bounds_hold_and_rule_documents_out():
    docs, items = made_up_rows()
    texts = [" ".join(terms_of(t)) for _, t in docs]
    counts = [Counter(t.split()) for t in texts]
    size, total = sum(map(bool, counts)), sum(c.total() for c in counts)
    weighted = [{t: 1000 + len(t) for t in terms_of(text)} for _, text in items]
    bounds = Searcher(weighted, size, total, 10).bounds(texts)
    exact = np.array([[sum(w * ranked_search.frequency_part(c[t], ranked_search.length_norm(c.total(), size, total)) for t, w in item.items() if t in c) for c in counts] for item in weighted])
    assert (bounds >= exact).all()
    tenth = np.sort(exact, axis=1)[:, -10:-9]
    assert ((bounds >= tenth) & (tenth > 0)).mean() < 0.5


def test_empty_tables(spark):
    docs, items = spark.createDataFrame([(1, "a b", "", 0)], DOC_SCHEMA), spark.createDataFrame([(1, "a")], ITEM_SCHEMA)
    assert best_documents(docs.limit(0), items).collect() == []
    assert best_documents(docs, items.limit(0)).collect() == []
    assert len(best_documents(docs, items).collect()) == 1
