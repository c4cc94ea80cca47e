import itertools
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from lakemend.llm.language import best_path, held_out, identify_languages, learn_languages
from lakemend.llm.quality import FACTORS, STATISTICS, FactorisationMachine, learn_quality, score_quality


@pytest.fixture(scope="module")
def documents(spark, data_dir):
    return spark.read.parquet(f"{data_dir}/sf0.01/documents.parquet")


def test_path_is_the_best_one():
    rng = np.random.default_rng(2)
    counts = np.array([3, 0, 5, 1])
    scores = rng.normal(0, 3, (counts.sum(), 3)).astype(np.float32)
    path, at = best_path(scores, counts, 2.0), 0

    def value(labels, rows):
        return sum(rows[i, k] for i, k in enumerate(labels)) - 2.0 * sum(a != b for a, b in itertools.pairwise(labels))

    for n in counts:
        rows = scores[at : at + n]
        best = max(value(p, rows) for p in itertools.product(range(3), repeat=n))
        assert value(path[at : at + n], rows) == pytest.approx(best, abs=1e-4)
        at += n


def test_path_with_many_labels():
    scores = np.zeros((4, 300), np.float32)
    scores[:2, 299] = scores[2:, 150] = 50
    assert best_path(scores, np.array([4]), 2.0).tolist() == [299, 299, 150, 150]


def test_language_accuracy_and_odd_texts(spark, documents):
    fold = held_out(F.col("doc_id"), 5, 0)
    model = learn_languages(documents.where(~fold), "text", "lang", "doc_id")
    right = identify_languages(documents.where(fold), model).agg(F.avg((F.col("lang") == F.col("lang_pred")).cast("int"))).first()[0]
    assert right > 0.97
    digits = spark.createDataFrame([(1, "٣٤٥"), (2, "१२३ ।"), (3, "× ÷ 3"), (4, "、。")], "doc_id long, text string")
    assert {r.lang_pred for r in identify_languages(digits, model).collect()} == {"und"}
    odd = spark.createDataFrame([(1, None), (2, ""), (3, "12 %% 😀"), (4, "Привет, мир"), (5, "ክክ"), (6, "the " * 30000)], "lang_spans int, text string")
    got = {len(r.text or ""): r for r in identify_languages(odd, model).collect()}
    assert [got[n].lang_pred for n in (0, 7)] == ["und", "und"]
    assert all(got[n].lang_pred in model.languages for n in (2, 11, 120000))
    assert identify_languages(odd.limit(0), model).collect() == []


def test_languages_of_unlisted_scripts(spark):
    words = {
        "lo": "ສະບາຍດີ ຂ້ອຍ ຮຽນ ພາສາ ລາວ", "my": "မင်္ဂလာပါ ကျွန်တော် မြန်မာ စာ ဖတ်တယ်", "ka": "გამარჯობა მე ვსწავლობ ქართულ ენას",
        "am": "ሰላም እኔ አማርኛ ቋንቋ እማራለሁ", "ff": "𞤀𞤣𞤤𞤢𞤥 𞤆𞤵𞤤𞤢𞤪", "en": "hello I am learning the English language",
    }
    docs = spark.createDataFrame([(i, " ".join([text] * 3), lang) for i, (lang, text) in enumerate(words.items())], "doc_id long, text string, lang string")
    found = identify_languages(docs, learn_languages(docs, "text", "lang", "doc_id")).collect()
    assert [(r.lang_pred, r.lang_score) for r in found] == [(r.lang, 1.0) for r in found]


def test_unknown_languages_score_low(spark, documents):
    model = learn_languages(documents.where("lang <> 'es'"), "text", "lang", "doc_id")
    russian = spark.createDataFrame([("Это обычный русский текст о погоде.", "ru")], "text string, lang string")
    found = identify_languages(documents.select("text", "lang").unionByName(russian), model)
    kept = {r.lang: r.kept for r in found.groupBy("lang").agg(F.avg((F.col("lang_score") >= 0.4).cast("int")).alias("kept")).collect()}
    assert kept["ru"] == 0 and kept["es"] < 0.02
    assert min(kept[lang] for lang in ("de", "en", "fr")) > 0.99


def test_spans_cover_mixed_text(spark, documents):
    model = learn_languages(documents, "text", "lang", "doc_id")
    by_lang = {r.lang: r.text for r in documents.where("n_chars between 500 and 900").groupBy("lang").agg(F.min("text").alias("text")).collect()}
    text = by_lang["de"] + "\n" + by_lang["fr"]
    row = identify_languages(spark.createDataFrame([(text,)], "text string"), model).first()
    long_spans = [s for s in row.lang_spans if s.length > 300]
    assert [s.lang for s in long_spans] == ["de", "fr"]
    assert abs(long_spans[1].start - len(by_lang["de"])) < 60


def test_pairwise_sum_equals_all_pairs():
    rng = np.random.default_rng(4)
    from lakemend.llm.quality import RANGES, WORD_SLOTS

    n = WORD_SLOTS + len(STATISTICS) * RANGES
    model = FactorisationMachine(np.zeros((len(STATISTICS), RANGES - 1)), 0.3, rng.normal(size=n), rng.normal(size=(n, FACTORS)))
    slots, ranges = np.array([5, 9, 5, 77]), WORD_SLOTS + np.arange(len(STATISTICS)) * RANGES
    raw, _, _ = model.sums(slots, np.zeros(4, int), np.array([4]), ranges[None, :])
    features, x = np.concatenate((slots, ranges)), np.concatenate((np.full(4, 0.5), np.ones(len(ranges))))
    pairs = sum(model.factor[a] @ model.factor[b] * u * v for (a, u), (b, v) in itertools.combinations(zip(features, x, strict=True), 2))
    assert raw[0] == pytest.approx(0.3 + model.weight[features] @ x + pairs)


def test_quality_accuracy_and_odd_texts(spark, data_dir):
    docs, labels = (spark.read.parquet(f"{data_dir}/sf0.1/{t}.parquet") for t in ("documents", "labels"))
    fold = held_out(F.col("doc_id"), 4, 2)
    model = learn_quality(docs, labels.where(~fold))
    scored = score_quality(docs.where(fold).join(labels, "doc_id"), model)
    assert scored.agg(F.avg(((F.col("quality_score") >= 0.7) == (F.col("quality") == 1)).cast("int"))).first()[0] > 0.97
    rng = random.Random(1)
    odd = spark.createDataFrame([(None, 1), ("", 1), ("\n\n", 1), ("x", 1), (" ".join(str(rng.random()) for _ in range(50000)), 1)], "text string, quality_score int")
    scores = [r.quality_score for r in score_quality(odd, model).collect()]
    assert len(scores) == 5 and all(0 <= s <= 1 for s in scores) and scores[0] == scores[1]
    assert score_quality(odd.limit(0), model).collect() == []
