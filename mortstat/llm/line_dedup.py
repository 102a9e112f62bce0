"""Dropping lines that documents repeat from one another, such as menus and notices.

Two Bloom filters find the few lines worth comparing. Every document's lines go, as
hashes, into a filter of lines seen once; those already in it go into a second filter
of lines seen twice. Only lines in the second filter are suspects: they are shuffled as
whole text, which confirms the repeats exactly and names the first document of each.

The filters are built in slices of the hash space, each by one task, and have room
for all lines of the corpus. The second one is sent to every task, so it is folded
in half while it is sparse, and until it fits ``filter_bytes``. A fuller filter lets more
lines be suspected; it never changes the result.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from mortstat.llm.word_hash import mix
from mortstat.session import fresh_dir

WHITE_SPACE = " \t\n\v\f\r"
#: Bits that a line sets in a filter, and the bits that one slice of a filter has.
_PROBES, _SLICE_BITS = 3, 1 << 23
#: A sparse filter is folded until this share of its bits is set.
_FILL = 0.25


@dataclass
class Lines:
    """The lines of some texts, one after another."""

    raw: pa.Array
    text: np.ndarray  # the number of the text that each line is in
    first: np.ndarray  # the number of each text's first line, and of the line after the last


def split_lines(texts: pa.Array) -> Lines:
    """Lines between line breaks; a null or empty text has one empty line."""
    parts = pc.split_pattern(texts.fill_null(""), "\n")
    first = parts.offsets.to_numpy().astype(np.int64)
    return Lines(parts.flatten(), np.repeat(np.arange(len(texts)), np.diff(first)), first - first[0])


def keyed_lines(lines: Lines, min_chars: int) -> tuple[np.ndarray, pa.Array]:
    """The numbers of the lines long enough to compare, and their keys: without outer white space, A-Z as a-z."""
    keys = pc.ascii_lower(pc.ascii_trim(lines.raw, characters=WHITE_SPACE))
    long_enough = pc.greater_equal(pc.utf8_length(keys), min_chars)
    return np.flatnonzero(long_enough.to_numpy(zero_copy_only=False)), keys.filter(long_enough)


def _hashes(keys: pa.Array) -> np.ndarray:
    return pd.util.hash_array(keys.to_numpy(zero_copy_only=False), categorize=False)


def _probes(hashes: np.ndarray) -> Iterator[np.ndarray]:
    """Independent values of each hash, whose last bits choose the bits that it sets."""
    return (mix(hashes + np.uint64(i)) for i in range(_PROBES))


def fold(bits: np.ndarray, most: int) -> np.ndarray:
    """A filter of half the size, again and again, while few bits are set or it has more than ``most``."""
    while len(bits) > 8 and (len(bits) > most or 2 * np.count_nonzero(bits) <= _FILL * len(bits)):
        bits = bits[: len(bits) // 2] | bits[len(bits) // 2 :]
    return bits


def _hashed(documents: DataFrame, min_chars: int) -> DataFrame:
    """hashes: the lines of a batch of documents, and once more those that two of them have; with their number."""

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lines = split_lines(batch.column(0))
            numbers, keys = keyed_lines(lines, min_chars)
            pairs = pd.DataFrame({"hash": _hashes(keys), "text": lines.text[numbers]}).drop_duplicates()
            held = pairs["hash"].value_counts(sort=False)
            parts = [held.index.to_numpy(np.uint64), held.index[held > 1].to_numpy(np.uint64)]
            yield pa.RecordBatch.from_arrays([pa.array([p.tobytes() for p in parts], pa.binary()), pa.array([len(p) for p in parts], pa.int64())], ["hashes", "n"])

    return documents.select("text").mapInArrow(run, "hashes binary, n bigint")


@dataclass
class RepeatedLines:
    """The filter of lines that two documents have, in slices of the hash space."""

    bits: np.ndarray  # packed, slice after slice
    start: np.ndarray  # each slice's first bit
    size: np.ndarray  # each slice's number of bits, a power of two

    def may_hold(self, hashes: np.ndarray) -> np.ndarray:
        found, at = np.ones(len(hashes), bool), _slice_of(hashes, len(self.size))
        for probe in _probes(hashes):
            bit = self.start[at] + (probe & (self.size[at] - np.uint64(1))).astype(np.int64)
            found &= (self.bits[bit >> 3] >> (bit & 7).astype(np.uint8)) & 1 != 0
        return found


def _slice_of(hashes: np.ndarray, slices: int) -> np.ndarray:
    """The leading bits of a hash; ``slices`` is a power of two."""
    return ((hashes >> np.uint64(32)) * np.uint64(slices) >> np.uint64(32)).astype(np.int64)


def repeated_lines(documents: DataFrame, min_chars: int, filter_bytes: int) -> RepeatedLines:
    """Build both filters and return the second one, of ``filter_bytes`` at most."""
    hashed = _hashed(documents, min_chars).checkpoint()
    count = hashed.agg(F.sum("n")).first()[0] or 0
    slices = 1 << (8 * count // _SLICE_BITS).bit_length()
    most = max(8, 8 * filter_bytes // slices)

    def deal(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for blob in batch.column(0):
                hashes = np.sort(np.frombuffer(blob.as_buffer(), np.uint64))
                at = _slice_of(hashes, slices)
                used, first = np.unique(at, return_index=True)
                parts = [part.tobytes() for part in np.split(hashes, first[1:])] if len(used) else []
                yield pa.RecordBatch.from_arrays([pa.array(used, pa.int64()), pa.array(parts, pa.binary())], ["slice", "hashes"])

    def build(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        at, once, twice = None, None, None

        def finished() -> pa.RecordBatch:
            packed = np.packbits(fold(twice, most), bitorder="little").tobytes()
            return pa.RecordBatch.from_arrays([pa.array([at], pa.int64()), pa.array([packed], pa.binary())], ["slice", "bits"])

        for batch in batches:
            for number, blob in zip(batch.column(0).to_pylist(), batch.column(1)):
                if number != at:
                    if at is not None:
                        yield finished()
                    at, once, twice = number, np.zeros(_SLICE_BITS, bool), np.zeros(_SLICE_BITS, bool)
                hashes = np.frombuffer(blob.as_buffer(), np.uint64)
                places = [(probe & np.uint64(_SLICE_BITS - 1)).astype(np.int64) for probe in _probes(hashes)]
                again = np.logical_and.reduce([once[p] for p in places])
                for p in places:
                    twice[p[again]] = True
                    once[p] = True
        if at is not None:
            yield finished()

    dealt = hashed.select("hashes").mapInArrow(deal, "slice bigint, hashes binary").repartition(slices, "slice").sortWithinPartitions("slice")
    built = {r["slice"]: bytes(r["bits"]) for r in dealt.mapInArrow(build, "slice bigint, bits binary").toLocalIterator()}
    parts = [built.get(s, b"\0") for s in range(slices)]
    size = np.array([8 * len(p) for p in parts], np.int64)
    return RepeatedLines(np.frombuffer(b"".join(parts), np.uint8), np.cumsum(size) - size, size.astype(np.uint64))


def _suspects(rows: DataFrame, min_chars: int, filter_bytes: int) -> DataFrame:
    """key, doc_id, content, line: each line that another document may have too."""
    sent = rows.sparkSession.sparkContext.broadcast(repeated_lines(rows, min_chars, filter_bytes))

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lines = split_lines(batch.column("text"))
            numbers, keys = keyed_lines(lines, min_chars)
            kept = sent.value.may_hold(_hashes(keys))
            numbers, text = numbers[kept], lines.text[numbers[kept]]
            columns = [keys.filter(pa.array(kept)), *(batch.column(c).take(pa.array(text)) for c in ("doc_id", "content"))]
            yield pa.RecordBatch.from_arrays([*columns, pa.array(numbers - lines.first[text])], ["key", "doc_id", "content", "line"])

    return rows.where("doc_id is not null").mapInArrow(run, "key string, doc_id bigint, content bigint, line bigint")


def drop_repeated_lines(documents: DataFrame, min_chars: int = 10, filter_bytes: int = 64 << 20) -> DataFrame:
    """doc_id, text, n_lines, n_dropped: every document without the lines that a document of smaller id has.

    Lines are compared without white space at their ends and with A-Z as a-z; those of
    fewer than ``min_chars`` characters stay, as do repeats within one document.
    ``n_lines`` counts a text's lines before any is dropped; a null or empty text has one, which is empty. If all are dropped, the
    text is empty. Rows that share a doc_id are taken as one document; rows without one stay whole.
    """
    rows = documents.select(F.col("doc_id").cast("bigint").alias("doc_id"), F.xxhash64("text").alias("content"), F.col("text").cast("string").alias("text"))
    suspects = _suspects(rows, min_chars, filter_bytes)
    repeated = suspects.groupBy("key").agg(F.min("doc_id").alias("first_id"), F.max("doc_id").alias("last_id")).where("first_id < last_id")
    # A line of a third of all documents is one key of the join below. Read back as a table, the repeated lines
    # are of known size and have no partitioning, so Spark broadcasts them while they are few and splits crowded keys otherwise.
    path = fresh_dir(documents.sparkSession, "repeated-lines")
    repeated.write.parquet(path)
    later = suspects.join(documents.sparkSession.read.schema(repeated.schema).parquet(path), "key").where("doc_id > first_id")
    dropped = later.groupBy("doc_id", "content").agg(F.collect_list("line").alias("dropped"))

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lines = split_lines(batch.column("text"))
            dropped = batch.column("dropped").fill_null([])
            keep = np.ones(len(lines.raw), bool)
            keep[dropped.flatten().to_numpy() + np.repeat(lines.first[:-1], pc.list_value_length(dropped).to_numpy())] = False
            before = np.concatenate([[0], np.cumsum(keep)])[lines.first]
            kept = pa.ListArray.from_arrays(pa.array(before, pa.int32()), lines.raw.filter(pa.array(keep)))
            n_lines, n_kept = np.diff(lines.first), np.diff(before)
            columns = [batch.column("doc_id"), pc.binary_join(kept, "\n"), pa.array(n_lines), pa.array(n_lines - n_kept)]
            yield pa.RecordBatch.from_arrays(columns, ["doc_id", "text", "n_lines", "n_dropped"])

    joined = rows.join(dropped, ["doc_id", "content"], "left").select("doc_id", "text", "dropped")
    return joined.mapInArrow(run, "doc_id bigint, text string, n_lines bigint, n_dropped bigint")
