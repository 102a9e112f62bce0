"""From raw documents to token ids: the stages that prepare a training corpus.

Every stage takes ``(spark, docs, folder)`` and works on all documents that the one
before it kept. All but the last return the columns of ``documents``, whatever other columns these have.
Documents without a doc_id are dropped, as no stage could tell them apart.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from mortstat.llm import byte_bpe, decontaminate, exact_dedup, language_id, ngram_join
from mortstat.session import fresh_dir


def _only(docs: DataFrame, kept: DataFrame) -> DataFrame:
    """The documents whose doc_id is in ``kept``, with all their columns."""
    return docs.join(kept.select("doc_id"), "doc_id", "left_semi").select(*[F.col(f"`{c}`") for c in docs.columns])


def identify_language(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drops documents in no language: those without a letter. Missing labels are filled with the language found.

    Without a labelled text there is no language to find, and the labels stay missing.
    """
    model = language_id.train(docs)
    if not model.languages:
        return docs.where(F.col("doc_id").isNotNull() & F.col("text").rlike(r"\p{L}"))
    found = language_id.predict_languages(docs, model).where(F.col("lang_pred") != language_id.UNKNOWN).dropDuplicates(["doc_id"])
    both = docs.alias("d").join(found.alias("f"), F.col("d.doc_id") == F.col("f.doc_id"))
    return both.select(*[F.coalesce("d.lang", "f.lang_pred").alias(c) if c == "lang" else F.col(f"d.`{c}`") for c in docs.columns])


def drop_exact_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keeps one of all texts that are equal but for white space, also where a row is repeated with its doc_id."""
    kept = exact_dedup.exact_groups(docs).where("kept").select("doc_id", F.col("text_sha256").alias("content"))
    content = F.sha2(F.translate(F.coalesce("text", F.lit("")), exact_dedup.WHITE_SPACE.decode(), ""), 256)
    rows = docs.select("doc_id", content.alias("content"), F.length("text").alias("chars"), F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("row"))
    copies = Window.partitionBy("doc_id", "content").orderBy(F.desc_nulls_last("chars"))
    first = rows.withColumn("copy", F.row_number().over(copies)).where("copy = 1")
    return first.join(kept, ["doc_id", "content"], "left_semi").select("row.*")


def drop_near_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keeps one document of each group linked by a similarity of 0.8 on five-word shingles."""
    return _only(docs, ngram_join.near_duplicates(docs, n=5, percent=80).where("doc_id = component_id"))


def drop_benchmark_passages(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drops documents that repeat benchmark items in a twentieth of their words or more."""
    benchmark = spark.read.parquet(f"{folder}/benchmark.parquet")
    return _only(docs, decontaminate.contamination(docs, benchmark).where("not contaminated"))


def encode(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Token ids of every document, as little-endian unsigned 32-bit integers: doc_id, ids, n_tokens."""
    coded = byte_bpe.encode_documents(docs, byte_bpe.rank_file())
    return coded.select("doc_id", "ids", (F.octet_length("ids") / 4).cast("bigint").alias("n_tokens"))


STAGES = [
    ("language ID", identify_language),
    ("exact dedup", drop_exact_copies),
    ("n-gram Jaccard join", drop_near_copies),
    ("benchmark decontamination", drop_benchmark_passages),
    ("byte-level BPE", encode),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to ``documents``; each stage's result is kept as a table in the shared folder."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    for number, (_, stage) in enumerate(STAGES):
        path = fresh_dir(spark, f"pipeline-{number}")
        stage(spark, docs, folder).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
