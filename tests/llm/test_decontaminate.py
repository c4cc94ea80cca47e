"""Benchmark passages in documents, compared with a plain search for every window."""

import random
import re

import pytest

from lakemend.llm.decontaminate import contamination, remove_contamination

DOC_SCHEMA = "doc_id long, text string, place string, n_words int"
ITEM_SCHEMA = "item_id long, text string"


def split(text):
    folded = "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "")
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", folded)


def brute_force(text, items, width=10):
    words, hit, found = split(text), set(), set()
    for item, passage in items:
        passage = split(passage)
        n = min(width, len(passage))
        for i in range(len(passage) - n + 1) if n else ():
            for at in range(len(words) - n + 1):
                if words[at : at + n] == passage[i : i + n]:
                    hit |= set(range(at, at + n))
                    found |= {item} - {None}
    return len(words), sorted(hit), sorted(found)


def made_up_rows():
    """Texts over few words, so that windows recur, with passages copied in at every distance from the ends."""
    rng = random.Random(5)
    vocabulary = ["the", "Of", "ÄRA", "ära", "b2", "x", "日本", "Z"]

    def prose(n):
        return "".join(rng.choice(vocabulary) + rng.choice([" ", ", ", "\n", "--"]) for _ in range(n))

    items = [(i, prose(rng.choice([10, 11, 14, 30]))) for i in range(12)]
    items += [(20, "x x"), (21, "B2"), (22, prose(6)), (23, ""), (24, None), (25, "!?"), (None, prose(12)), (0, prose(15))]
    docs = [(0, None), (1, ""), (2, " ;"), (3, "b2")]
    for i in range(4, 80):
        passage = rng.choice(items)[1] or ""
        docs.append((i, prose(rng.randint(0, 25)) + passage + " " + prose(rng.randint(0, 25))))
    return docs + [(5, "another text of a repeated id"), docs[6], docs[6], (None, items[0][1])], items


@pytest.mark.parametrize("short_items", [False, True])
def test_equals_brute_force(spark, short_items):
    docs, items = made_up_rows()
    items = [i for i in items if short_items or len(split(i[1])) >= 10]
    table = spark.createDataFrame([(*d, "own", 7) for d in docs], DOC_SCHEMA)
    got = contamination(table, spark.createDataFrame(items, ITEM_SCHEMA)).collect()
    expected = [(i, *brute_force(text, items)) for i, text in docs]
    assert sorted(((r.doc_id, r.n_words, r.hit_words, r.hit_items) for r in got), key=repr) == sorted(expected, key=repr)
    assert any(r.hit_items for r in got)


def test_removes_passages_or_documents(spark):
    passage = "one two three four five six seven eight nine ten"
    rows = [
        (1, f"Before, it is kept: {passage.upper()}! And this stays, too - all of it.", "a", 1),
        (2, passage, "b", 2),
        (3, "Clean  text.\n", None, 3),
        (4, None, "d", None),
    ]
    docs = spark.createDataFrame(rows, DOC_SCHEMA)
    kept = remove_contamination(docs, spark.createDataFrame([(1, passage)], ITEM_SCHEMA), whole_from=0.9)
    assert kept.columns == docs.columns
    assert sorted(tuple(r) for r in kept.collect()) == [
        (1, "Before, it is kept! And this stays, too - all of it.", "a", 1),
        (3, "Clean  text.\n", None, 3),
        (4, None, "d", None),
    ]


def test_empty_tables_and_long_texts(spark):
    docs, items = spark.createDataFrame([(1, "w " * 200_000, "", 0)], DOC_SCHEMA), spark.createDataFrame([(1, "w " * 12)], ITEM_SCHEMA)
    found = contamination(docs, items).first()
    assert len(found.hit_words) == found.n_words == 200_000
    assert contamination(docs, items.limit(0)).first().hit_words == []
    assert contamination(docs.limit(0), items).collect() == []


def test_uses_no_python_workers(spark):
    docs, items = spark.createDataFrame([(1, "a", "", 0)], DOC_SCHEMA), spark.createDataFrame([(1, "a")], ITEM_SCHEMA)
    plan = remove_contamination(docs, items)._jdf.queryExecution().toString()
    assert "Python" not in plan and "Arrow" not in plan and "BroadcastHashJoin" in plan
