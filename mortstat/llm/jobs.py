"""The corpus operators applied to a folder of Parquet tables.

Every function takes ``(spark, folder)`` and returns a DataFrame; the folder holds
``documents.parquet``, ``pages.parquet``, ``benchmark.parquet`` ...
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from mortstat.llm import byte_bpe, decontaminate, exact_dedup, language_id, license_scan, line_dedup, ngram_join, page_diff, recurrent_lm, sharding

#: Shards that a training job reads side by side.
SHARDS = [f"shard-{i:03d}" for i in range(256)]


def _table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """The main text of every page, without what surrounds the article."""
    texts = page_diff.main_texts(_table(spark, folder, "pages"))
    return texts.select("page_id", "url", "text", F.length("text").cast("bigint").alias("n_chars"))


def exact_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Each document's group of texts equal but for white space, and whether it is the one that stays."""
    return exact_dedup.exact_groups(_table(spark, folder, "documents"))


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Each document's language, learned from the labels of two thirds of the documents."""
    documents = _table(spark, folder, "documents")
    held_out = language_id.in_fold(F.col("doc_id"), 3)
    model = language_id.train(documents.where(~held_out))
    return language_id.predict_languages(documents, model).select("doc_id", held_out.alias("held_out"), "lang_pred", "score")


def benchmark_contamination(spark: SparkSession, folder: str) -> DataFrame:
    """How much of each document repeats benchmark items, and which."""
    found = decontaminate.contamination(_table(spark, folder, "documents"), _table(spark, folder, "benchmark"))
    return found.select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("item_ids").cast("bigint").alias("n_items"),
        F.sha2(F.array_join("item_ids", ",").cast("binary"), 256).alias("items_sha256"),
        "contaminated",
    )


def document_licenses(spark: SparkSession, folder: str) -> DataFrame:
    """The licence notices that documents contain."""
    return license_scan.scan_licenses(_table(spark, folder, "documents"))


def document_shards(spark: SparkSession, folder: str) -> DataFrame:
    """The shard of every document, by its id."""
    documents = _table(spark, folder, "documents").select("doc_id", "source", "n_chars")
    return sharding.assign_shards(documents, SHARDS, F.col("doc_id"))


def document_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """Sizes and digests of every document's token ids, and of what they decode to."""
    coded = byte_bpe.encode_documents(_table(spark, folder, "documents"), byte_bpe.rank_file())
    return coded.select(
        "doc_id",
        (F.octet_length("ids") / 4).cast("bigint").alias("n_tokens"),
        F.sha2("ids", 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def document_scores(spark: SparkSession, folder: str) -> DataFrame:
    """How likely a recurrent language model finds each text, learned from four fifths of the documents."""
    documents = _table(spark, folder, "documents")
    held_out = language_id.in_fold(F.col("doc_id"), 5)
    scored = recurrent_lm.score_documents(documents, documents.where(~held_out))
    return scored.select("doc_id", held_out.alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score")


def near_duplicate_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of documents that share nine tenths of their three-word shingles, directly or through others."""
    found = ngram_join.near_duplicates(_table(spark, folder, "documents"), n=3, percent=90)
    return found.select("doc_id", "n_shingles", "component_id", "n_copies")


def unrepeated_lines(spark: SparkSession, folder: str) -> DataFrame:
    """How many lines each document repeats from earlier ones, and a digest of the text without them."""
    kept = line_dedup.drop_repeated_lines(_table(spark, folder, "documents"))
    return kept.select("doc_id", "n_lines", "n_dropped", F.sha2(F.col("text").cast("binary"), 256).alias("kept_sha256"))
