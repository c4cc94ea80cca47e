import functools

import pytest
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

import corpus_pipeline
from lakemend.llm import queries

JOBS = ("packed_sequences", "encoded_documents", "linked_documents", "document_languages", "document_quality", "page_texts", "similar_codes", "similar_vectors", "unigram_token_counts")


@pytest.fixture(scope="module")
def empty_tables(spark, data_dir, tmp_path_factory):
    root = tmp_path_factory.mktemp("empty")
    for table in ("documents", "labels", "pages", "embeddings"):
        spark.read.parquet(f"{data_dir}/sf0.01/{table}.parquet").limit(0).write.parquet(f"{root}/{table}.parquet")
    return str(root)


@pytest.mark.parametrize("job", [corpus_pipeline.run, *(getattr(queries, name) for name in JOBS)])
def test_empty_tables(spark, empty_tables, job):
    assert job(spark, empty_tables).collect() == []


def test_documents_without_labels_stay(spark, empty_tables, data_dir):
    docs = spark.read.parquet(f"{data_dir}/sf0.01/documents.parquet").limit(50).selectExpr("* except (lang)", "cast(null as string) as lang")
    for stage in (corpus_pipeline.keep_good_quality, corpus_pipeline.keep_known_languages):
        assert stage(spark, docs, empty_tables).count() == 50


def test_odd_rows_and_clashing_columns(spark, data_dir):
    """Columns named like those that stages add stay as they are; null, empty, long and repeated texts pass."""
    root = f"{data_dir}/sf0.001"
    docs = spark.read.parquet(f"{data_dir}/sf0.01/documents.parquet").limit(200)
    first = docs.orderBy("doc_id").limit(1)
    odd = [first.withColumn("text", F.lit(t).cast("string")).withColumn("doc_id", F.lit(-1 - i).cast("long")) for i, t in enumerate([None, "", "the words " * 200_000])]
    docs = functools.reduce(DataFrame.unionByName, [*odd, first, first.withColumn("doc_id", F.lit(10**12).cast("long"))], docs)
    clashing = ["_quality", "lang_pred", "lang_score", "_perhaps", "_bucket", "_bits", "node", "score"]
    docs = corpus_pipeline.written(docs.select("*", *[F.concat(F.lit(c), "doc_id").alias(c) for c in clashing]), "odd")
    for _, stage in corpus_pipeline.STAGES[:-1]:
        kept = corpus_pipeline.written(stage(spark, docs, root), "stage")
        assert kept.columns == docs.columns
        assert kept.count() > 0
        assert kept.where(" or ".join(f"not {c} <=> concat('{c}', doc_id)" for c in clashing)).count() == 0
        docs = kept
    assert docs.where("doc_id = 1000000000000").count() == 0
    assert corpus_pipeline.pack(spark, docs, root).count() >= docs.count()


def test_each_stage_keeps_the_columns_and_takes_effect(spark, data_dir):
    root = f"{data_dir}/sf0.01"
    docs = spark.read.parquet(f"{root}/documents.parquet")
    counts = [docs.count()]
    for _, stage in corpus_pipeline.STAGES[:-1]:
        kept = corpus_pipeline.written(stage(spark, docs, root), "stage")
        assert kept.columns == docs.columns
        assert kept.exceptAll(docs).count() == 0
        docs = kept
        counts.append(docs.count())
    assert counts[0] > counts[1] >= counts[2] > counts[3] > 0.6 * counts[0]
    packed = corpus_pipeline.run(spark, root)
    assert packed.select("doc_id").distinct().count() == counts[3]
