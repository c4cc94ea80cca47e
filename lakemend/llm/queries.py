"""Whole-table jobs over a folder of Parquet tables: each returns its operator's result in digest form."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from .bpe import read_vocabulary, with_ids, with_text
from .code_search import nearest_codes, vector_codes
from .decontaminate import contamination
from .html_text import extract_main_text
from .language import held_out, identify_languages, learn_languages
from .packing import pack_documents
from .quality import learn_quality, score_quality
from .ranked_search import best_documents
from .shingle_join import similar_documents
from .token_alignment import align_tokens, with_link_counts
from .token_counts import count_tokens, read_pieces
from .vector_search import nearest_vectors


def vocabulary_text(folder: str | None = None) -> str:
    """The 50k byte-level BPE vocabulary in ``folder``, by default the one that TOKENIZER_DIR names."""
    return read_vocabulary(os.path.join(folder or os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))


def packed_sequences(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every piece of every document in its training sequence, with a checksum of its ids."""
    pieces = pack_documents(spark.read.parquet(f"{sf_dir}/documents.parquet"), vocabulary_text())
    return pieces.select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset")


def encoded_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Token counts of all documents, with digests of the ids and of the text decoded from them."""
    vocabulary = vocabulary_text()
    encoded = with_ids(spark.read.parquet(f"{sf_dir}/documents.parquet").select("doc_id", "text"), vocabulary)
    decoded = with_text(encoded.select("doc_id", "ids"), vocabulary)
    return decoded.select(
        "doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join("ids", ","), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def linked_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Documents joined by links of at least 90 percent similarity of their word trigrams."""
    return similar_documents(spark.read.parquet(f"{sf_dir}/documents.parquet"), width=3, percent=90)


def document_languages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The language of every document, learned from all folds but one."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    fold = held_out(F.col("doc_id"), 5, 0)
    model = learn_languages(docs.where(~fold), "text", "lang", "doc_id")
    found = identify_languages(docs.select("doc_id", "text"), model)
    return found.select("doc_id", fold.alias("held_out"), "lang_pred", F.col("lang_score").alias("score"), "lang_spans")


def document_quality(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The quality score of every document, learned from the labels of all folds but one."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet").select("doc_id", "text")
    fold = held_out(F.col("doc_id"), 4, 2)
    model = learn_quality(docs, spark.read.parquet(f"{sf_dir}/labels.parquet").where(~fold))
    scored = score_quality(docs, model, score_col="score")
    return scored.select("doc_id", fold.alias("held_out"), "score", (F.col("score") >= 0.7).cast("int").alias("predicted"))


def page_texts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The main text of every page."""
    texts = extract_main_text(spark.read.parquet(f"{sf_dir}/pages.parquet").select("page_id", "url", "html"))
    return texts.select("page_id", "url", "text", F.length("text").cast("long").alias("n_chars"))


def similar_codes(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The ten nearest sign codes, by Hamming distance, of every vector whose id is divisible by 100."""
    codes = vector_codes(spark.read.parquet(f"{sf_dir}/embeddings.parquet"))
    return nearest_codes(codes, F.col("vec_id") % 100 == 0).select("query_id", "rank", "vec_id", F.col("distance").cast("int").alias("distance"))


def similar_vectors(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The ten nearest vectors found, by Euclidean distance, of every vector whose id is divisible by 100."""
    vectors = spark.read.parquet(f"{sf_dir}/embeddings.parquet").select("vec_id", "embedding")
    return nearest_vectors(vectors, F.col("vec_id") % 100 == 0).withColumnRenamed("distance", "score").select("query_id", "rank", "vec_id", "score")


def unigram_token_counts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every document's number of tokens under the 32k piece vocabulary in the folder that TOKENIZER_DIR names."""
    pieces = read_pieces(os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))
    return count_tokens(spark.read.parquet(f"{sf_dir}/documents.parquet").select("doc_id", "text"), pieces)


def contaminated_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """How much of every document repeats passages of ten words from benchmark items, and from which items."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    found = contamination(docs, spark.read.parquet(f"{sf_dir}/benchmark.parquet"))
    item_ids = F.array_join(F.array_sort(F.transform("hit_items", lambda i: i.cast("string"))), ",")
    return found.select(
        "doc_id", "n_words",
        F.size("hit_words").cast("long").alias("n_hit"),
        F.size("hit_items").cast("long").alias("n_items"),
        F.sha2(item_ids, 256).alias("items_sha256"),
        (F.size("hit_words") > 0).alias("contaminated"),
    )


def documents_like_benchmark(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The ten documents that share most with each benchmark item, by weighted terms."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    return best_documents(docs, spark.read.parquet(f"{sf_dir}/benchmark.parquet"))


def aligned_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """How the tokens of two vocabularies match in every document, with counts of the pairs over all documents."""
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"), "rb") as f:
        piece_model = f.read()
    aligned = align_tokens(spark.read.parquet(f"{sf_dir}/documents.parquet").select("doc_id", "text"), vocabulary_text(), piece_model)
    digest = F.when(F.col("n_a") > 0, F.sha2("groups", 256)).otherwise("").alias("groups_sha256")
    counted = with_link_counts(aligned.select("doc_id", "n_a", "n_b", "n_groups", "n_links", digest, "pairs", "times"))
    return counted.select("doc_id", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups_sha256")
