"""Exact deduplication by Grace hashing of complete contents.

Texts are equal when nothing but ASCII white space tells them apart. Distinct
contents are kept in an open-addressing table whose entries are compared
byte by byte. When a task's contents outgrow the table's memory, they are
partitioned by further bits of their digest to spill files, and each file is
worked off in the same way, so that any number of distinct contents fits.

The table runs twice: first over each input partition, which leaves one record
of every content there, then over the partitions by digest, so that thousands of
copies of one text never meet in one task.
"""

from __future__ import annotations

import hashlib
import pickle
import tempfile
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

WHITE_SPACE = b" \t\n\v\f\r"
#: Bytes of distinct contents that one table holds before it spills.
TABLE_BYTES = 64 << 20
#: Each level of spilling deals records to so many files, by one byte of their digest.
FAN_OUT = 16

#: A content, its digest, and of its copies: the best (code points, -doc_id) and the number.
Record = tuple[bytes, bytes, tuple, int]


class ContentTable:
    """Open addressing with linear probing over complete contents."""

    def __init__(self) -> None:
        self.records: list[list] = []
        self.slots = np.full(1024, -1, np.int64)
        self.bytes = 0

    def _slot(self, content: bytes, digest: bytes) -> int:
        mask = len(self.slots) - 1
        at = int.from_bytes(digest[-8:], "big") & mask
        while (held := self.slots[at]) >= 0 and self.records[held][0] != content:
            at = (at + 1) & mask
        return at

    def add(self, record: Record) -> None:
        content, digest, best, copies = record
        at = self._slot(content, digest)
        if (held := self.slots[at]) >= 0:
            known = self.records[held]
            known[2], known[3] = max(known[2], best), known[3] + copies
            return
        self.slots[at] = len(self.records)
        self.records.append([content, digest, best, copies])
        self.bytes += len(content) + 300
        if 2 * len(self.records) > len(self.slots):
            self.slots = np.full(2 * len(self.slots), -1, np.int64)
            for i, (c, d, *_) in enumerate(self.records):
                self.slots[self._slot(c, d)] = i


def distinct_contents(records: Iterable[Record], table_bytes: int = TABLE_BYTES, level: int = 0) -> Iterator[Record]:
    """One record per distinct content, in bounded memory.

    Spill files lie in the task's temporary folder and are removed with it; a lost
    task writes them anew.
    """
    records, table = iter(records), ContentTable()
    for record in records:
        table.add(record)
        if table.bytes > table_bytes and len(table.records) > 1 and level < 32:
            break
    else:
        yield from map(tuple, table.records)
        return
    with tempfile.TemporaryDirectory() as folder:
        names = [f"{folder}/{i}" for i in range(FAN_OUT)]
        files = [open(n, "wb") for n in names]
        try:
            for source in (table.records, records):
                for record in source:
                    pickle.dump(tuple(record), files[record[1][level] % FAN_OUT], -1)
            del table
        finally:
            for f in files:
                f.close()
        for name in names:
            yield from distinct_contents(_read(name), table_bytes, level + 1)


def _read(name: str) -> Iterator[Record]:
    with open(name, "rb") as f:
        while True:
            try:
                yield pickle.load(f)
            except EOFError:
                return


def _records(batches: Iterable[pa.RecordBatch]) -> Iterator[Record]:
    for batch in batches:
        ids, texts = batch.columns
        points = pc.utf8_length(texts)
        for i, text, n in zip(ids, texts.cast(pa.binary()), points):
            content = (text.as_py() or b"").translate(None, WHITE_SPACE)
            doc_id = i.as_py()
            yield content, hashlib.sha256(content).digest(), (n.as_py() or 0, doc_id is not None, -(doc_id or 0)), 1


_GROUP = "content binary, digest binary, points bigint, doc_id bigint, copies bigint"


def _batches(records: Iterable[Record], contents: bool) -> Iterator[pa.RecordBatch]:
    """Records as batches of some megabytes."""
    kinds = [pa.binary(), pa.binary(), pa.int64(), pa.int64(), pa.int64()]
    names = ["content", "digest", "points", "doc_id", "copies"]
    rows, size = [], 0

    def batch() -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array(x, t) for x, t in zip(zip(*rows), kinds)], names)

    for content, digest, (points, known, negative), copies in records:
        rows.append((content if contents else b"", digest, points, -negative if known else None, copies))
        size += len(content)
        if size > 8 << 20 or len(rows) == 10_000:
            yield batch()
            rows, size = [], 0
    if rows:
        yield batch()


def exact_groups(documents: DataFrame, table_bytes: int = TABLE_BYTES) -> DataFrame:
    """One row per document: doc_id, keep_id, group_size, kept, text_sha256.

    Of equal texts, the row with the most code points in the original stays, then
    the one with the smallest doc_id. A null text equals an empty one. A null doc_id
    stays only where no other row of its group has one; rows that share a doc_id
    count as copies, each with a row of its own. Other columns are ignored.
    """
    rows = documents.select(F.col("doc_id").cast("bigint").alias("doc_id"), F.col("text").cast("string").alias("text"))

    def within_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return _batches(distinct_contents(_records(batches), table_bytes), contents=True)

    def across_partitions(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        parts = (zip(*(c.to_pylist() for c in part.columns)) for b in batches for part in _slices(b))
        records = ((c, d, (p, i is not None, -(i or 0)), n) for part in parts for c, d, p, i, n in part)
        return _batches(distinct_contents(records, table_bytes), contents=False)

    def digests(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [hashlib.sha256((t.as_py() or b"").translate(None, WHITE_SPACE)).digest() for t in batch.column(1).cast(pa.binary())]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(found, pa.binary())], ["doc_id", "digest"])

    groups = (
        rows.mapInArrow(within_partition, _GROUP)
        .repartition("digest")
        .mapInArrow(across_partitions, _GROUP)
        .select("digest", F.col("doc_id").alias("keep_id"), F.col("copies").alias("group_size"))
    )
    return rows.mapInArrow(digests, "doc_id bigint, digest binary").join(groups, "digest").select(
        "doc_id",
        "keep_id",
        "group_size",
        F.col("doc_id").eqNullSafe(F.col("keep_id")).alias("kept"),
        F.lower(F.hex("digest")).alias("text_sha256"),
    )


def _slices(batch: pa.RecordBatch, rows: int = 256) -> Iterator[pa.RecordBatch]:
    return (batch.slice(i, rows) for i in range(0, batch.num_rows, rows))
