"""Hard negatives for contrastive training, from exact integer inner products.

For each anchor the nearest vectors of its own label are its positives, and for each
positive the nearest vectors of other labels whose score lies within a share of the
positive's are its hard negatives.

Scores come from tables instead of multiplications (the method of four Russians).
An anchor's components are taken in groups of eight, and for each group a table
holds the sums of all 256 subsets of its components. A candidate's components are
split into bit planes, and the eight bits of a group in a plane form a byte, which
picks a sum from the table. The sums of all groups, shifted by their plane and added
up, are the inner product, exactly.

Anchors and candidates are dealt into blocks of a bounded size, every block of
anchors meets every block of candidates once, and only the best few of each meeting
go on, so no task holds more than two blocks however large the tables are. The search
for positives deals by label too, so it scores no pair of different labels.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

#: Rows of one block, on average: candidates, and anchors.
CANDIDATE_BLOCK, ANCHOR_BLOCK = 16384, 8192
#: Anchors, and candidates, scored at once within a task: their sums stay in the processor's cache.
_STRIP, _LOOKED_UP = 256, 512


def quantise(vectors: DataFrame, scale: int = 256) -> DataFrame:
    """vec_id, label, parts: components as whole numbers ``floor(scale * x)``, one row per id.

    Rows without an id, label or vector take no part, nor do those with a missing or
    non-finite component. Of rows that share an id, the one with the smallest label, then vector, counts.
    """
    x = F.col("embedding").cast("array<double>")
    finite = ~F.exists(x, lambda v: F.coalesce(F.isnan(v) | (F.abs(v) == float("inf")), F.lit(True)))
    rows = vectors.select(F.col("vec_id").cast("bigint").alias("vec_id"), "label", x.alias("x"), finite.alias("finite"))
    rows = rows.where("vec_id is not null and label is not null and finite")
    parts = F.transform("x", lambda v: F.floor(v * F.lit(float(scale))).cast("bigint"))
    one = rows.select("vec_id", F.struct("label", parts.alias("parts")).alias("r")).groupBy("vec_id").agg(F.min("r").alias("r"))
    return one.select("vec_id", "r.label", "r.parts")


def _matrix(lists: pa.ListArray) -> np.ndarray:
    """Lists of whole numbers as the rows of a matrix, shorter ones filled up with zeros, in groups of eight columns."""
    sizes = np.diff(lists.offsets.to_numpy())
    matrix = np.zeros((len(lists), -(-int(sizes.max(initial=1)) // 8) * 8), np.int64)
    matrix[np.arange(matrix.shape[1]) < sizes[:, None]] = lists.flatten().to_numpy()
    return matrix


def subset_sums(anchors: np.ndarray) -> np.ndarray:
    """For each group of eight columns and each byte, the sum of the columns that its bits name: groups x 256 x anchors."""
    most = int(np.abs(anchors).sum(1).max(initial=0))
    kind = np.int16 if most < 1 << 15 else np.int32 if most < 1 << 31 else np.int64
    groups = anchors.astype(kind).T.reshape(-1, 8, len(anchors))
    sums = np.zeros((len(groups), 256, len(anchors)), kind)
    for bit in range(8):
        sums[:, 1 << bit : 2 << bit] = sums[:, : 1 << bit] + groups[:, bit, None]
    return sums


def bit_planes(candidates: np.ndarray) -> np.ndarray:
    """The candidates' bits in two's complement: planes x groups x candidates, a byte for each group of eight columns."""
    width = max(int(candidates.max(initial=0)).bit_length(), int(~candidates.min(initial=0)).bit_length()) + 1
    planes = [np.packbits((candidates >> p) & 1 != 0, axis=1, bitorder="little").T for p in range(width)]
    return np.ascontiguousarray(planes)


def scores(sums: np.ndarray, planes: np.ndarray) -> np.ndarray:
    """Inner products of all anchors (rows) with all candidates (columns), looked up and shifted."""
    most = int(np.abs(sums).max((1, 2), initial=0).sum(dtype=np.int64)) << len(planes)
    kind = np.int32 if most < 1 << 31 else np.int64
    found = np.empty((sums.shape[2], planes.shape[2]), kind)
    for first in range(0, planes.shape[2], _LOOKED_UP):
        part = planes[:, :, first : first + _LOOKED_UP]
        product = np.zeros((part.shape[2], sums.shape[2]), kind)
        total, looked_up = np.empty(product.shape, sums.dtype), np.empty(product.shape, sums.dtype)
        for p in range(len(part) - 1, -1, -1):
            np.take(sums[0], part[p, 0], axis=0, out=total, mode="clip")
            for group in range(1, len(sums)):
                total += np.take(sums[group], part[p, group], axis=0, out=looked_up, mode="clip")
            product += product
            if p == len(part) - 1:  # the last plane is the sign's
                product -= total
            else:
                product += total
        found[:, first : first + _LOOKED_UP] = product.T
    return found


def _none(found: np.ndarray) -> int:
    """Marks pairs that do not count; less than any score."""
    return np.iinfo(found.dtype).min


def _best(found: np.ndarray, count: int) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """The ``count`` best columns of each row in turn, the first of equals: rows that have one, the columns, and the scores."""
    rows = np.arange(len(found))
    for _ in range(count if found.shape[1] else 0):
        best = found.argmax(1)
        score = found[rows, best]
        has = score != _none(found)
        yield rows[has], best[has], score[has].astype(np.int64)
        found[rows, best] = _none(found)


def _block(rows: pa.ListArray, fields: list[str]) -> dict[str, pa.Array]:
    return {f: rows.values.field(f).slice(rows.offsets[0].as_py(), rows.offsets[-1].as_py() - rows.offsets[0].as_py()) for f in fields}


def _wide(sums: np.ndarray, groups: int) -> np.ndarray:
    """Tables for at least ``groups`` groups; added ones hold zeros."""
    return np.concatenate([sums, np.zeros((max(0, groups - len(sums)), *sums.shape[1:]), sums.dtype)])


def _meetings(batches: Iterable[pa.RecordBatch], anchor_fields: list[str]) -> Iterator[tuple]:
    """For each strip of anchors that meets a block of candidates: anchors, candidates' ids and labels, scores."""
    for batch in batches:
        for i in range(len(batch)):
            anchors = _block(batch.column("anchors").slice(i, 1), ["vec_id", "label", "parts", *anchor_fields])
            rows = _block(batch.column("candidates").slice(i, 1), ["vec_id", "label", "parts"])
            ids, labels = rows["vec_id"].to_numpy(), rows["label"].to_numpy()
            order = np.argsort(ids)
            planes = bit_planes(_matrix(rows["parts"])[order])
            for first in range(0, len(anchors["vec_id"]), _STRIP):
                strip = {name: column.slice(first, _STRIP) for name, column in anchors.items()}
                sums = _wide(subset_sums(_matrix(strip["parts"])), planes.shape[1])
                wide = planes if planes.shape[1] == len(sums) else np.pad(planes, ((0, 0), (0, len(sums) - planes.shape[1]), (0, 0)))
                yield strip, ids[order], labels[order], scores(sums, wide)


def _blocks(rows: DataFrame, size: int, name: str, by: list[str]) -> tuple[DataFrame, int]:
    """The rows dealt by id into blocks of ``size`` on average, each split by the columns ``by``, and the number of blocks."""
    count = max(1, -(-rows.count() // size))
    dealt = rows.select(*by, F.pmod(F.xxhash64("vec_id"), F.lit(count)).cast("int").alias(f"{name}_block"), F.struct(*rows.columns).alias("row"))
    return dealt.groupBy(*by, f"{name}_block").agg(F.collect_list("row").alias(name)), count


def _top(found: DataFrame, keys: list[str], count: int) -> DataFrame:
    order = Window.partitionBy(*keys).orderBy(F.desc("score"), "found_id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= count)


def mine_hard_negatives(
    vectors: DataFrame, is_anchor: Column, positives: int = 5, negatives: int = 3, low: int = 50, high: int = 95, scale: int = 256
) -> DataFrame:
    """anchor_id, positive_id, rank, negative_id, positive_score, negative_score.

    ``vectors`` has vec_id, label and embedding; ``is_anchor`` is a condition on vec_id and label. An anchor's positives are the
    best ``positives`` other rows of its label, all if fewer. Each is followed by the best ``negatives`` rows of
    other labels that score from ``low`` to ``high`` percent of it, ranked from 1; a positive without any, such as one with a
    negative score, is left out. Ties go to the smaller id. A shorter vector
    counts as filled up with zeros. See ``quantise`` for rows that take no part.
    """
    rows = quantise(vectors, scale).checkpoint()

    def meet(anchors: DataFrame, by: list[str]) -> DataFrame:
        """Every block of anchors with every block of candidates, or with those that are equal in the columns ``by``."""
        candidates, columns = _blocks(rows, CANDIDATE_BLOCK, "candidates", by)
        blocks, count = _blocks(anchors, ANCHOR_BLOCK, "anchors", by)
        dealt = candidates.withColumn("anchors_block", F.explode(F.sequence(F.lit(0), F.lit(count - 1))))
        # Both numbers are keys, so that the meetings of one block are spread over tasks too.
        blocks = blocks.withColumn("candidates_block", F.explode(F.sequence(F.lit(0), F.lit(columns - 1))))
        return dealt.join(blocks, [*by, "anchors_block", "candidates_block"]).select("anchors", "candidates")

    def nearest(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for strip, ids, _, found in _meetings(batches, []):
            own = strip["vec_id"].to_numpy()
            found[own[:, None] == ids] = _none(found)
            for at, best, score in _best(found, positives):
                yield pa.RecordBatch.from_arrays([pa.array(own[at]), pa.array(ids[best]), pa.array(score)], ["anchor_id", "found_id", "score"])

    anchors = rows.where(is_anchor)
    near = _top(meet(anchors, ["label"]).mapInArrow(nearest, "anchor_id bigint, found_id bigint, score bigint"), ["anchor_id"], positives)
    asked = near.select(F.col("anchor_id").alias("vec_id"), F.col("found_id").alias("positive_id"), F.col("score").alias("positive_score"))
    asked = anchors.join(asked.groupBy("vec_id").agg(F.collect_list(F.struct("positive_id", "positive_score")).alias("near")), "vec_id").checkpoint()

    def hard(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for strip, ids, labels, found in _meetings(batches, ["near"]):
            own, near = strip["vec_id"].to_numpy(), strip["near"].to_pylist()
            found[strip["label"].to_numpy()[:, None] == labels] = _none(found)
            for place in range(positives):
                has = np.array([i for i, n in enumerate(near) if len(n) > place], np.int64)
                chosen = [near[i][place] for i in has]
                positive = np.array([c["positive_id"] for c in chosen], np.int64)
                least = np.array([-(-low * c["positive_score"] // 100) for c in chosen], np.int64)
                most = np.array([high * c["positive_score"] // 100 for c in chosen], np.int64)[:, None]
                of_positive = np.array([c["positive_score"] for c in chosen], np.int64)
                within = found[has]
                within[within > most] = _none(found)
                for at, best, score in _best(within, negatives):
                    enough = score >= least[at]
                    at, best, score = at[enough], best[enough], score[enough]
                    made = [own[has[at]], positive[at], of_positive[at], ids[best], score]
                    yield pa.RecordBatch.from_arrays([pa.array(m) for m in made], ["anchor_id", "positive_id", "positive_score", "found_id", "score"])

    found = meet(asked, []).mapInArrow(hard, "anchor_id bigint, positive_id bigint, positive_score bigint, found_id bigint, score bigint")
    return _top(found, ["anchor_id", "positive_id"], negatives).select(
        "anchor_id", "positive_id", "rank", F.col("found_id").alias("negative_id"), "positive_score", F.col("score").alias("negative_score")
    )
