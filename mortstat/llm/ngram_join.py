"""Similarity self-join of documents on their sets of word n-grams, with PartEnum signatures.

Two documents link when the Jaccard similarity of their sets of n consecutive words
reaches a threshold. Similar sets have similar sizes and differ in few elements, so
sets are put in size bands; within neighbouring bands at most ``k`` elements differ.
The domain of elements is partitioned into (k + 1) / 2 parts, one of which holds one
difference at most; each part is cut in three, and leaving out each third in turn
gives three signatures, one of which two similar sets must share. No link is lost.

Some signatures stand for no element at all and are shared by unrelated sets. The
domain therefore has a few parts more than it needs: then two similar sets
share signatures in more parts than one, and a set may leave out its empty ones as
long as they lie in no more parts than were added.

Equal sets are joined as one. All sets with a signature are first compared with one of
them, its lead. That joins most of a group of near copies without listing their pairs.
The signatures of near copies have few different leads, so what is left is compared
lead by lead instead of signature by signature: only sets that were not joined with their lead
meet the others, once, however many leads they have in common. A parity sketch rules out most of these
pairs, exactly, before any text is read again.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from mortstat.llm.word_hash import mix, word_hashes
from mortstat.operators.components import components
from mortstat.session import fresh_dir

#: Columns of a set's small sketch, 64 cells each.
SKETCH = [f"s{i}" for i in range(16)]
CELLS = 64 * len(SKETCH)


def ngram_sets(texts: pa.Array, n: int) -> Iterator[np.ndarray]:
    """For each text the sorted distinct hashes of its n-grams; fewer words than n are one n-gram, none are none."""
    for _, words, bounds in word_hashes(texts):
        grams = words
        for i in range(1, n):
            grams = mix(grams[:-1] + np.uint64(i)) ^ words[i:] if len(grams) > 1 else grams[:0]
        for a, b in zip(bounds[:-1], bounds[1:]):
            if b - a >= n:
                yield np.unique(mix(grams[a : b - n + 1]))
            elif b > a:
                short = np.uint64(b - a)
                for w in words[a:b]:
                    short = mix(np.array([short]) ^ w)[0]
                yield np.array([short], np.uint64)
            else:
                yield np.zeros(0, np.uint64)


@lru_cache(100_000)
def _band(size: int, percent: int) -> int:
    """The size band of a set: a set's possible partners are in its own band or the next to it."""
    last, band = 1, 0
    while last < size:
        last, band = (last + 1) * 100 // percent, band + 1
    return band


@lru_cache(100_000)
def _parts(band: int, percent: int) -> int:
    """How many parts of the domain are needed for pairs whose larger set is in ``band``; 0 if such sets must be equal."""
    last = 1
    for _ in range(band):
        last = (last + 1) * 100 // percent
    most = 2 * last * (100 - percent) // (100 + percent)  # elements in which two linked sets may differ
    return (most + 2) // 2 if most else 0


def signatures(grams: np.ndarray, percent: int) -> np.ndarray:
    """The PartEnum signatures of a set."""
    found = []
    own = _band(len(grams), percent)
    weight = mix(grams + np.uint64(1))
    low, high = (weight & np.uint64(0xFFFFFFFF)).astype(np.float64), (weight >> np.uint64(32)).astype(np.float64)
    for band in (own, own + 1):
        if needed := _parts(band, percent):
            spare = needed // 10 + 1
            parts = needed + spare
            cell = ((grams >> np.uint64(32)) * np.uint64(parts) >> np.uint64(32)) * np.uint64(3)
            cell = (cell + ((grams & np.uint64(0xFFFFFFFF)) * np.uint64(3) >> np.uint64(32))).astype(np.int64)
            sums = np.bincount(cell, low, 3 * parts).astype(np.uint64) + (np.bincount(cell, high, 3 * parts).astype(np.uint64) << np.uint64(32))
            rest = np.repeat(sums.reshape(-1, 3).sum(1, dtype=np.uint64), 3) - sums
            named = mix(rest ^ mix(np.arange(3 * parts, dtype=np.uint64) + np.uint64(band << 40)))
            held = np.bincount(cell, minlength=3 * parts).reshape(-1, 3)
            empty = held.sum(1, keepdims=True) == held
            found.append(named[~empty.ravel()] if np.count_nonzero(empty.any(1)) <= spare else named)
    return np.concatenate(found) if found else np.zeros(0, np.uint64)


def _odd_cells(grams: np.ndarray, cells: int) -> bytes:
    """A parity sketch: a bit for each cell that holds an odd number of elements. ``cells`` is a power of two."""
    return np.packbits(np.bincount((mix(grams) & np.uint64(cells - 1)).astype(np.int64), minlength=cells) & 1).tobytes()


def _odd_differences(a: bytes, b: bytes) -> int:
    """In how many cells two sketches differ; the longer one is folded to the other's length first."""
    a, b = sorted((a, b), key=len)
    x = np.frombuffer(b, np.uint8).reshape(-1, len(a))
    return int(np.bitwise_count(np.bitwise_xor.reduce(x, 0) ^ np.frombuffer(a, np.uint8)).sum())


def _describe(rows: DataFrame, n: int) -> DataFrame:
    """doc_id, size of the set, a 64-bit key that equal sets share, a small sketch, and one of two cells per element."""

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes, keys, sketches, cells = [], [], [], []
            for grams in ngram_sets(batch.column(1), n):
                sizes.append(len(grams))
                keys.append(_key(grams))
                sketches.append(np.frombuffer(_odd_cells(grams, CELLS), np.int64))
                cells.append(_odd_cells(grams, max(CELLS, 1 << (2 * len(grams)).bit_length())))
            sketch = np.array(sketches, np.int64).reshape(-1, len(SKETCH))
            columns = [batch.column(0), pa.array(sizes, pa.int64()), pa.array(keys, pa.int64()), pa.array(cells, pa.binary())]
            columns += [pa.array(sketch[:, i]) for i in range(len(SKETCH))]
            yield pa.RecordBatch.from_arrays(columns, ["doc_id", "size", "key", "cells", *SKETCH])

    return rows.mapInArrow(run, "doc_id bigint, size bigint, key bigint, cells binary, " + ", ".join(f"{s} bigint" for s in SKETCH))


def _key(grams: np.ndarray) -> int:
    return int(mix(np.array([mix(grams + np.uint64(7)).sum(dtype=np.uint64) + np.uint64(len(grams))])).view(np.int64)[0])


def _sign(rows: DataFrame, n: int, percent: int) -> DataFrame:
    """signature, key: the signatures of every distinct set, once for each task that has it."""

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen: set[int] = set()
        for batch in batches:
            found, keys = [np.zeros(0, np.uint64)], []
            for grams in ngram_sets(batch.column(0), n):
                if len(grams) and (key := _key(grams)) not in seen:
                    seen.add(key)
                    found.append(signatures(grams, percent))
                    keys.append((key, len(found[-1])))
            key = np.repeat(np.array([k for k, _ in keys], np.int64), np.array([c for _, c in keys], np.int64))
            signature = np.concatenate(found).view(np.int64)
            for i in range(0, len(key), 500_000):
                yield pa.RecordBatch.from_arrays([pa.array(signature[i : i + 500_000]), pa.array(key[i : i + 500_000])], ["signature", "key"])

    return rows.select("text").mapInArrow(run, "signature bigint, key bigint")


def _may_link(percent: int):
    """Whether sizes and sketches of sets a and b allow a link: odd cells differ no more often than elements do."""
    a, b = F.col("a.size"), F.col("b.size")
    differ = sum((F.bit_count(F.col(f"a.{s}").bitwiseXOR(F.col(f"b.{s}"))) for s in SKETCH), F.lit(0))
    return (100 * F.least(a, b) >= percent * F.greatest(a, b)) & ((100 + percent) * differ <= (100 - percent) * (a + b))


def _alike(pairs: DataFrame, held: DataFrame, percent: int) -> DataFrame:
    """Those of ``pairs`` (a, b: keys) that the larger sketches allow to link."""
    side = held.select("key", "size", "cells", *SKETCH)
    both = (
        pairs.alias("p")
        .join(side.alias("a"), F.col("p.a") == F.col("a.key"))
        .join(side.alias("b"), (F.col("p.b") == F.col("b.key")) & _may_link(percent))
        .select("p.a", "p.b", (F.col("a.size") + F.col("b.size")).alias("size"), F.col("a.cells").alias("x"), F.col("b.cells").alias("y"))
    )

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes, x, y = (batch.column(i).to_pylist() for i in (2, 3, 4))
            keep = [(100 + percent) * _odd_differences(a, b) <= (100 - percent) * n for n, a, b in zip(sizes, x, y)]
            yield batch.select(["a", "b"]).filter(pa.array(keep, pa.bool_()))

    return both.mapInArrow(run, "a bigint, b bigint")


def _linked(pairs: DataFrame, held: DataFrame, rows: DataFrame, n: int, percent: int) -> DataFrame:
    """Those of ``pairs`` (a, b: keys) whose sets are similar enough, by their whole texts."""
    pairs = _alike(pairs, held, percent).checkpoint()
    # Read back as a table, the ids have a known size, by which Spark chooses how to join them with the texts.
    asked = pairs.select(F.explode(F.array("a", "b")).alias("key")).distinct().join(held, "key").select(F.col("first_id").alias("doc_id"), "key")
    path = fresh_dir(rows.sparkSession, "compared-sets")
    asked.write.parquet(path)
    texts = rows.join(rows.sparkSession.read.schema(asked.schema).parquet(path), "doc_id").select("key", "text").checkpoint()
    both = (
        pairs.join(texts.select(F.col("key").alias("a"), F.col("text").alias("text_a")), "a")
        .join(texts.select(F.col("key").alias("b"), F.col("text").alias("text_b")), "b")
        .select("a", "b", "text_a", "text_b")
    )

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keep = []
            for x, y in zip(ngram_sets(batch.column(2), n), ngram_sets(batch.column(3), n)):
                common = len(np.intersect1d(x, y, assume_unique=True))
                keep.append(100 * common >= percent * (len(x) + len(y) - common))
            yield batch.select(["a", "b"]).filter(pa.array(keep, pa.bool_()))

    return both.mapInArrow(run, "a bigint, b bigint")


def _beside_leads(shared: DataFrame, found: DataFrame) -> DataFrame:
    """lead, key, label, joined: every set beside its leads, its component, and whether the lead is in it."""
    groups = shared.select("lead", "key").distinct().join(found.withColumnRenamed("id", "key"), "key", "left")
    groups = groups.select("lead", "key", F.coalesce("label", "key").alias("label"))
    leads = groups.where("key = lead").select("lead", F.col("label").alias("lead_label"))
    return groups.where("key <> lead").join(leads, "lead").select("lead", "key", "label", (F.col("label") == F.col("lead_label")).alias("joined"))


def _across(beside: DataFrame, held: DataFrame, percent: int) -> DataFrame:
    """a, b: sets of different components that have a lead in common and may link, each pair once.

    Sets that may link share a signature, and so its lead. Those in the lead's component need not meet each other.
    """
    beside = beside.checkpoint()
    leads = beside.groupBy("key").agg(F.collect_list("lead").alias("leads"))
    members = beside.join(held.select("key", "size", *SKETCH), "key").join(leads, "key")
    first = F.array_min(F.array_intersect("a.leads", "b.leads")) == F.col("a.lead")  # of all the leads that both have
    return (
        members.where("not joined").alias("a")
        .join(
            members.alias("b"),
            (F.col("a.lead") == F.col("b.lead")) & (F.col("a.label") != F.col("b.label")) & (F.col("b.joined") | (F.col("a.key") < F.col("b.key"))) & _may_link(percent) & first,
        )
        .select(F.least("a.key", "b.key").alias("a"), F.greatest("a.key", "b.key").alias("b"))
    )


def near_duplicates(documents: DataFrame, n: int = 3, percent: int = 90) -> DataFrame:
    """One row per document: doc_id, n_shingles, component_id, n_copies.

    Documents link when ``100 * common n-grams >= percent * all n-grams`` of both.
    ``component_id`` is the smallest doc_id that links lead to; ``n_copies`` counts the
    other documents with the same set of n-grams. A null or empty text has no n-grams and
    links with nothing. Rows without a doc_id are left out, as nothing could name
    them; rows that share one are taken as copies of one document.
    """
    rows = documents.select(F.col("doc_id").cast("bigint").alias("doc_id"), F.col("text").cast("string").alias("text")).where("doc_id is not null")
    described = _describe(rows, n).checkpoint()
    sets = described.where("size > 0").groupBy("key").agg(
        F.min("doc_id").alias("first_id"), F.count(F.lit(1)).alias("copies"), *(F.first(c).alias(c) for c in ["size", "cells", *SKETCH])
    ).checkpoint()

    same = Window.partitionBy("signature")
    shared = (
        _sign(rows, n, percent)
        .select("signature", "key", F.min("key").over(same).alias("lead"), F.max("key").over(same).alias("last"))
        .where("lead < last")
        .select("signature", "key", "lead")
        .distinct()
        .checkpoint()
    )
    held = shared.select("key").distinct().join(sets, "key").checkpoint()

    stars = shared.where("key <> lead").select(F.col("lead").alias("a"), F.col("key").alias("b")).distinct()
    links = _linked(stars, held, rows, n, percent).checkpoint()
    across = _across(_beside_leads(shared, components(links)), held, percent)
    links = links.unionByName(_linked(across, held, rows, n, percent))
    found = components(links)

    keyed = sets.join(found.withColumnRenamed("id", "key"), "key", "left").select("key", "first_id", "copies", F.coalesce("label", "key").alias("label"))
    first = keyed.groupBy("label").agg(F.min("first_id").alias("component_id"))
    named = keyed.join(first, "label").select("key", "copies", "component_id")
    return (
        described.select("doc_id", "size", F.when(F.col("size") > 0, F.col("key")).alias("key"))
        .join(named, "key", "left")
        .select(
            "doc_id",
            F.col("size").alias("n_shingles"),
            F.coalesce("component_id", "doc_id").alias("component_id"),
            (F.coalesce("copies", F.lit(1)) - 1).alias("n_copies"),
        )
    )
