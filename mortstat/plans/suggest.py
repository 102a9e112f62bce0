"""Suggesting the ICD-10 category of badly coded cause lines from their text.

Training rows are cause lines with a well-formed code and a disease text; the
label is the code's category (its first three characters). The model is a
Spark ML pipeline: word tokens and word pairs, counted over a vocabulary
learned from the training rows, weighted by IDF, and a multinomial naive
Bayes classifier. Fitting is distributed (one pass to count, one to sum per
class), so it grows with the register like any aggregation.

A random fifth of the training rows is held out; the agreement of the model's
suggestions with their labels is recorded beside the saved model.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark import StorageLevel
from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import NaiveBayes
from pyspark.ml.feature import CountVectorizer, IDF, IndexToString, NGram, RegexTokenizer, SQLTransformer, StringIndexer
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from mortstat.functions.codes import ICD_PATTERN

HOLDOUT = 0.2
SEED = 20230101
# The term table has no cap; this is the largest number that the vectorizer takes.
ALL_TERMS = 2**31 - 1


def _has_text():
    return F.col("disease").isNotNull() & (F.col("disease") != "")


def training_rows(causes: DataFrame) -> DataFrame:
    valid = F.coalesce(F.col("icd").rlike(ICD_PATTERN), F.lit(False))
    return causes.where(valid & _has_text()).select("disease", F.substring("icd", 1, 3).alias("label_text"))


def rows_to_suggest(causes: DataFrame) -> DataFrame:
    valid = F.coalesce(F.col("icd").rlike(ICD_PATTERN), F.lit(False))
    return causes.where(~valid & _has_text()).select("cert_id", "slot", "disease", "icd")


def pipeline() -> Pipeline:
    """Text features over all terms, and the classifier; fitting needs the columns ``label`` and ``lines`` (a weight)."""
    return Pipeline(
        stages=[
            RegexTokenizer(inputCol="disease", outputCol="words", pattern=r"[^\p{L}\p{N}]+", toLowercase=True, minTokenLength=1),
            NGram(n=2, inputCol="words", outputCol="pairs"),
            SQLTransformer(statement="SELECT *, concat(words, pairs) AS terms FROM __THIS__"),
            CountVectorizer(inputCol="terms", outputCol="tf", vocabSize=ALL_TERMS, minDF=1.0),
            IDF(inputCol="tf", outputCol="features"),
            NaiveBayes(featuresCol="features", labelCol="label", weightCol="lines", modelType="multinomial", smoothing=0.1),
        ]
    )


@dataclass
class Suggester:
    model: PipelineModel
    labels: list[str]
    agreement: float
    holdout_rows: int

    def suggest(self, rows: DataFrame) -> DataFrame:
        to_text = IndexToString(inputCol="prediction", outputCol="suggested_category", labels=self.labels)
        return to_text.transform(self.model.transform(rows))


def _fit(rows: DataFrame) -> Suggester:
    counted = rows.groupBy("disease", "label_text").agg(F.count(F.lit(1)).cast("double").alias("lines")).persist(StorageLevel.MEMORY_AND_DISK)
    indexer = StringIndexer(inputCol="label_text", outputCol="label").fit(counted)
    model = pipeline().fit(indexer.transform(counted))
    counted.unpersist()
    return Suggester(model, list(indexer.labelsArray[0]), 0.0, 0)


def fit_suggester(causes: DataFrame, holdout: float = HOLDOUT, seed: int = SEED) -> Suggester:
    """Fit on all training rows, with the agreement measured on a random ``holdout`` share.

    A first model, fitted without that share, is scored on it; the model returned has
    learned from every row, so a label on a single line can be suggested too. Rows with
    the same text and label are counted once and weighted.
    """
    rows = training_rows(causes).persist(StorageLevel.MEMORY_AND_DISK)
    train, test = rows.randomSplit([1.0 - holdout, holdout], seed)
    scored = _fit(train).suggest(test)
    stats = scored.agg(F.count(F.lit(1)).alias("n"), F.count(F.when(F.col("suggested_category") == F.col("label_text"), 1)).alias("hit")).first()
    s = _fit(rows)
    s.agreement = (stats["hit"] / stats["n"]) if stats["n"] else 0.0
    s.holdout_rows = stats["n"]
    rows.unpersist()
    return s


def suggest_icd_category(causes: DataFrame, suggester: Suggester | None = None) -> DataFrame:
    s = suggester or fit_suggester(causes)
    return s.suggest(rows_to_suggest(causes)).select("cert_id", "slot", "disease", "icd", "suggested_category")


def save_suggester(spark: SparkSession, s: Suggester, path: str) -> None:
    """Save the model, its labels and its held-out agreement below ``path``."""
    s.model.write().save(f"{path}/model")
    spark.createDataFrame([(i, t) for i, t in enumerate(s.labels)], "idx int, label string").write.parquet(f"{path}/labels")
    spark.createDataFrame([(float(s.agreement), int(s.holdout_rows))], "agreement double, holdout_rows bigint").write.parquet(f"{path}/quality")


def load_suggester(spark: SparkSession, path: str) -> Suggester:
    q = spark.read.parquet(f"{path}/quality").first()
    labels = [r["label"] for r in spark.read.parquet(f"{path}/labels").orderBy("idx").collect()]
    return Suggester(PipelineModel.load(f"{path}/model"), labels, q["agreement"], q["holdout_rows"])
