"""From raw documents to packed training sequences: filter, de-duplicate, pack.

Each stage takes ``(spark, docs, sf_dir)``, works on all documents that the one before it kept, and its
decisions take effect. All stages but the last return the columns of ``docs``. The quality and language
stages learn from the tables themselves; where no document is labelled, they keep all documents.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakemend.llm.components import perhaps_among, written
from lakemend.llm.language import identify_languages, learn_languages
from lakemend.llm.packing import pack_documents
from lakemend.llm.quality import learn_quality, score_quality
from lakemend.llm.queries import vocabulary_text
from lakemend.llm.shingle_join import similar_documents

#: Documents below this probability of good quality go.
LEAST_QUALITY = 0.5
#: Documents go in which no language has this share of the letters.
LEAST_LANGUAGE_SHARE = 0.4


def _apart(docs: DataFrame) -> DataFrame:
    """``docs`` with neutral names for all columns that no stage reads, so that none clashes with what a stage adds."""
    return docs.toDF(*[c if c in ("doc_id", "text", "lang") else f"other_{i}" for i, c in enumerate(docs.columns)])


def keep_good_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that the quality model accepts. It learns from all labels that their documents still have."""
    model = learn_quality(docs, spark.read.parquet(f"{sf_dir}/labels.parquet"))
    apart = _apart(docs)
    scored = score_quality(apart, model, score_col="_quality")
    return scored.where(F.col("_quality") >= LEAST_QUALITY).select(apart.columns).toDF(*docs.columns)


def keep_known_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that are mostly in one of the corpus's languages; those without letters go."""
    model = learn_languages(docs, "text", "lang", "doc_id")
    if not model.languages:
        return docs
    apart = _apart(docs)
    found = identify_languages(apart, model)
    known = found.where((F.col("lang_pred") != "und") & (F.col("lang_score") >= LEAST_LANGUAGE_SHARE))
    return known.select(apart.columns).toDF(*docs.columns)


def keep_one_of_each_group(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The document with the smallest id of each group of near copies (five words, similarity 0.8).

    Rows that share an id stay or go together. At this similarity an exact join of long texts would compare too
    many unrelated ones, so a pair of them may be missed, with a chance below 1e-14.
    """
    apart = _apart(docs)
    classes = similar_documents(apart, width=5, percent=80, exact=False)
    copies = written(classes.where("component_id <> doc_id").select("doc_id").distinct(), "copies")
    marked = perhaps_among(apart, "doc_id", copies)
    checked = marked.where("_perhaps").join(copies, "doc_id", "left_anti")
    return marked.where("not _perhaps").select(apart.columns).unionByName(checked.select(apart.columns)).toDF(*docs.columns)


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """All remaining documents in sequences of at most 2048 tokens."""
    return pack_documents(docs, vocabulary_text())


STAGES = [
    ("quality", keep_good_quality),
    ("language", keep_known_languages),
    ("near_duplicates", keep_one_of_each_group),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to ``documents``; each result is stored in the shared work folder for the next stage."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for name, stage in STAGES[:-1]:
        docs = written(stage(spark, docs, sf_dir), name)
    return STAGES[-1][1](spark, docs, sf_dir)
