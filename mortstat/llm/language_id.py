"""Language identification with a string kernel.

Two texts are as alike as the character 1-, 2- and 3-grams that both contain: the
blended-spectrum presence kernel, the size of the common set over the geometric
mean of both sizes. A few labelled texts are landmarks (Nyström); a text is
described by its kernel values with them, and one ridge regression per language
on these values tells that language from the rest. Scoring a batch of texts is two
matrix products.
"""

from __future__ import annotations

import dataclasses
from collections.abc import Iterable, Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from mortstat.session import fresh_dir

#: N-grams are told apart by a hash of so many bits.
BITS = 16
UNKNOWN = "und"


@lru_cache(1)
def _letters() -> np.ndarray:
    """For each code point the lower-case letter it stands for, or a space if it is no letter."""
    small = np.full(0x110000, 32, np.uint32)
    for i in range(0x110000):
        if (c := chr(i)).isalpha():
            small[i] = ord(c.lower()[0])
    return small


def ngram_sets(texts: Iterable[str | None]) -> np.ndarray:
    """A row of presence bits for each whole text (uint8, one per hashed n-gram); all zero without a letter."""
    texts = list(texts)
    found = np.zeros((len(texts), 1 << BITS), np.uint8)
    for row, text in zip(found, texts):
        x = _letters()[np.frombuffer((text or "").encode("utf-32-le", "surrogatepass"), np.uint32)]
        x = x[(x != 32) | (np.concatenate(([0], x[:-1])) != 32)] if len(x) else x
        if not (x != 32).any():
            continue
        x = np.concatenate(([32], x, [32])).astype(np.uint32)
        one = x * np.uint32(0x9E3779B1)
        two = (one[:-1] ^ (x[1:] + np.uint32(0x7F4A7C15))) * np.uint32(0x85EBCA6B)
        three = (two[:-1] ^ (x[2:] + np.uint32(0x165667B1))) * np.uint32(0xC2B2AE35)
        for grams in (one, two, three):
            row[grams >> np.uint32(32 - BITS)] = 1
    return found


@dataclasses.dataclass
class LanguageModel:
    """Languages, the n-grams that landmarks have, landmarks by n-gram, their sizes, and the regressions' weights."""

    languages: list[str]
    grams: np.ndarray
    landmarks: np.ndarray
    sizes: np.ndarray
    weights: np.ndarray

    def kernel(self, sets: np.ndarray) -> np.ndarray:
        size = np.maximum(sets.sum(1, dtype=np.float32), 1)
        common = sets[:, self.grams].astype(np.float32) @ self.landmarks
        return common / np.sqrt(size[:, None] * self.sizes)

    def predict(self, texts: Iterable[str | None]) -> tuple[list[str], list[float]]:
        sets = ngram_sets(texts)
        if not self.languages:
            return [UNKNOWN] * len(sets), [0.0] * len(sets)
        values = self.kernel(sets) @ self.weights
        best = values.argmax(1)
        known = sets.any(1)
        score = np.where(known, np.clip((values.max(1) + 1) / 2, 0, 1), 0.0)
        return [self.languages[b] if k else UNKNOWN for b, k in zip(best, known)], score.astype(float).tolist()


def _fit(sets: np.ndarray, labels: list[str], landmarks: int, ridge: float) -> LanguageModel:
    languages = sorted(set(labels))
    if not languages:
        return LanguageModel([], *[np.zeros(0)] * 4)
    label = np.array([languages.index(x) for x in labels])
    turn = np.array([(label[:i] == label[i]).sum() for i in range(len(label))])
    chosen = np.argsort(turn, kind="stable")[:landmarks]  # the first of each language, then the second ...
    grams = np.flatnonzero(sets[chosen].any(0))
    sizes = sets[chosen].sum(1).astype(np.float32)
    model = LanguageModel(languages, grams, np.ascontiguousarray(sets[chosen][:, grams].T, np.float32), sizes, np.zeros(0))
    values = model.kernel(sets).astype(np.float64)
    among = values[chosen]
    target = np.where(label[:, None] == np.arange(len(languages)), 1.0, -1.0)
    # Ridge regression in the landmarks' space: its norm is the kernel among them.
    system = values.T @ values + ridge * (among + 1e-6 * np.eye(len(chosen)))
    model.weights = np.linalg.lstsq(system, values.T @ target, rcond=None)[0].astype(np.float32)
    return model


def train(labelled: DataFrame, rows: int = 2000, landmarks: int = 160, ridge: float = 0.1) -> LanguageModel:
    """Learn languages from ``labelled`` (doc_id, text, lang), ignoring rows without a label, or whose text has no letter.

    The classifier is fitted on at most ``rows`` texts, shared equally by the
    languages and chosen by a hash of their id; a language with fewer gives all it
    has. Texts are read whole, and only their n-gram sets, 8 KB each, leave the executors.
    """
    labelled = labelled.select("doc_id", "text", "lang").where("lang is not null and text is not null")
    # Read back as a table, the counts have a known size, so Spark broadcasts them rather than gathering a language's rows.
    path = fresh_dir(labelled.sparkSession, "language-counts")
    labelled.groupBy("lang").agg(F.count(F.lit(1)).alias("texts")).write.parquet(path)
    counts = labelled.sparkSession.read.schema("lang string, texts bigint").parquet(path)
    quota = max(1, rows // max(1, counts.count()))
    # A language may hold most rows, so only those with the smallest hashes, by far enough of them, are ranked.
    hashed = labelled.select("doc_id", "lang", F.xxhash64("doc_id").alias("hash")).join(counts, "lang")
    few = hashed.where(F.col("hash") / 2.0**64 + 0.5 <= (2 * quota + 100) / F.col("texts"))
    order = Window.partitionBy("lang").orderBy("hash", "doc_id")
    keys = few.withColumn("n", F.row_number().over(order)).where(F.col("n") <= quota)
    sample = labelled.join(F.broadcast(keys.select("doc_id").distinct()), "doc_id", "left_semi")

    def describe(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(0, batch.num_rows, 128):
                part = batch.slice(i, 128)
                packed = [x.tobytes() for x in np.packbits(ngram_sets(part.column(1).to_pylist()), axis=1)]
                yield pa.RecordBatch.from_arrays([part.column(0), part.column(2), pa.array(packed, pa.binary())], ["doc_id", "lang", "grams"])

    kind = sample.schema["doc_id"].dataType.simpleString()
    found = sample.mapInArrow(describe, f"doc_id {kind}, lang string, grams binary").toArrow().to_pylist()
    found = sorted((r for r in found if any(r["grams"])), key=lambda r: (r["doc_id"], r["lang"], r["grams"]))
    sets = np.unpackbits(np.frombuffer(b"".join(r["grams"] for r in found), np.uint8)).reshape(len(found), 1 << BITS)
    return _fit(sets, [r["lang"] for r in found], landmarks, ridge)


def predict_languages(documents: DataFrame, model: LanguageModel) -> DataFrame:
    """One row per document, from its whole text alone: doc_id, lang_pred, score (0 to 1).

    ``und`` with score 0 where the text is null or has no letter, or nothing was learned.
    """
    rows = documents.select("doc_id", F.col("text").cast("string").alias("text"))

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(0, batch.num_rows, 128):
                part = batch.slice(i, 128)
                lang, score = model.predict(part.column(1).to_pylist())
                yield pa.RecordBatch.from_arrays([part.column(0), pa.array(lang, pa.string()), pa.array(score, pa.float64())], ["doc_id", "lang_pred", "score"])

    return rows.mapInArrow(run, f"doc_id {rows.schema['doc_id'].dataType.simpleString()}, lang_pred string, score double")


def in_fold(doc_id: Column, folds: int, fold: int = 1) -> Column:
    """Whether a document belongs to the given fold of ``folds``, by the CRC-32 of its id as text."""
    return F.crc32(doc_id.cast("string").cast("binary")) % folds == fold
