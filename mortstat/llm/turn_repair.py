"""Repairing the structure of conversations at the least cost.

A sound conversation is empty, or an optional system turn followed by pairs of a user's
and an assistant's turn. Each turn may be kept, given another role or deleted, and empty
turns may be inserted anywhere. The cheapest such edits are a lightest derivation: an
item says how many turns are done and which role comes last, and each edit deduces one
item from another. Knuth's agenda pops items by (cost, edits so far), so that an item is
final when it is popped, and stops at the first one that completes the conversation.
This works since an edit never makes a derivation lighter, nor changes the order of two.

The edits are found from short descriptions of the turns. The texts are shuffled once,
to meet the edits of their conversation, and pass through a task in order without being
gathered. Long conversations are derived in blocks of turns: the lightest item for each last
role enters the next block.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterable, Iterator
from heapq import heappop, heappush
from itertools import groupby

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

WHITE_SPACE = " \t\n\v\f\r"
KEEP, REROLE, DELETE, INSERT = 0, 2, 3, 2
#: What it costs more to keep a turn that breaks off, in its own role or in another.
BROKEN_OFF = 1
#: Which roles may follow the one that comes last, by their initials; '' is the beginning.
FOLLOWS = {"": "su", "s": "u", "u": "a", "a": "u"}
COMPLETE = ("", "a")
NAMES = {"u": "user", "a": "assistant"}
#: Turns derived at once.
BLOCK = 512

#: A turn: initial of its role, whether it must go, whether it breaks off.
Turn = tuple[str, bool, bool]


def lightest(turns: list[Turn], entry: dict[str, tuple[int, str]], last: bool) -> dict[str, tuple[int, str]]:
    """Cost and edits of the lightest derivation over ``turns`` for each role that may come last.

    ``entry`` has the same for the turns before. If these are the ``last`` turns, only the
    lightest of all complete derivations is returned.
    """
    # Edits so far are compared as a whole, but a block only needs to know their order: one
    # character stands for each, and for those that continue it by insertions.
    before: list[str] = []
    agenda: list[tuple[int, str, int, str]] = []
    for edits, cost, role in sorted((edits, cost, role) for role, (cost, edits) in entry.items()):
        if not before or not edits.startswith(before[-1]):
            before.append(edits)
        heappush(agenda, (cost, chr(len(before)) + edits[len(before[-1]) :], 0, role))
    final: set[tuple[int, str]] = set()
    found: dict[str, tuple[int, str]] = {}
    while agenda:
        cost, edits, done, role = heappop(agenda)
        if (done, role) in final:
            continue
        final.add((done, role))
        if done == len(turns) and (not last or role in COMPLETE):
            found[role] = cost, before[ord(edits[0]) - 1] + edits[1:]
            if last or len(found) == len(FOLLOWS):
                break
        for follower in FOLLOWS[role]:
            if follower in NAMES:
                heappush(agenda, (cost + INSERT, edits + "I", done, follower))
        if done < len(turns):
            initial, must_go, broken_off = turns[done]
            heappush(agenda, (cost + DELETE, edits + "D", done + 1, role))
            if not must_go:
                cost += BROKEN_OFF * broken_off
                for follower in FOLLOWS[role]:
                    if follower == initial:
                        heappush(agenda, (cost + KEEP, edits + "K", done + 1, follower))
                    if follower in NAMES:
                        heappush(agenda, (cost + REROLE, edits + "R", done + 1, follower))
    return found


def _rows(batches: Iterable[pa.RecordBatch]) -> Iterator[tuple]:
    for batch in batches:
        yield from zip(*(column.to_pylist() for column in batch.columns))


def _batches(rows: Iterator[tuple], schema: pa.Schema, size: int = 1 << 22) -> Iterator[pa.RecordBatch]:
    """Record batches of about ``size`` characters, or 10,000 rows."""
    held: list[tuple] = []
    chars = 0
    for row in rows:
        held.append(row)
        chars += sum(len(v) for v in row if isinstance(v, str))
        if chars > size or len(held) == 10_000:
            yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*held), schema)], schema=schema)
            held, chars = [], 0
    if held:
        yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*held), schema)], schema=schema)


def _schema(**columns: str) -> tuple[pa.Schema, str]:
    kinds = {"bigint": pa.int64(), "string": pa.string()}
    return pa.schema([(name, kinds[kind]) for name, kind in columns.items()]), ", ".join(f"{n} {k}" for n, k in columns.items())


def _plain(rows: DataFrame) -> DataFrame:
    """conv_id, turn, role, text and a digest of the text, by which turns of the same number and role are ordered."""
    role, text = (F.coalesce(F.col(c).cast("string"), F.lit("")).alias(c) for c in ("role", "text"))
    plain = rows.select(F.col("conv_id").cast("bigint").alias("conv_id"), F.col("turn").cast("bigint").alias("turn"), role, text)
    return plain.withColumn("content", F.sha2(F.col("text").cast("binary"), 256))


def find_repairs(rows: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """One row per conversation: conv_id, gaps, blank, duplicate, truncated, illegal, cost, audit.

    ``rows`` has conv_id, turn, role and text; a null role or text is empty. Turns are ordered by number, null
    first, then role, then a digest of the text. The first fault of a turn counts: it is blank, says the same in the same role as an earlier
    one, or does not end in a full stop, exclamation or question mark. ``gaps`` are numbers missing between the smallest and the largest, ``illegal``
    counts neighbours whose roles may not follow each other. ``audit`` has the edits in order, by
    their initials (keep, rerole, delete, insert); of equally cheap ones the first in ASCII order. ``conversations`` (conv_id) adds
    those that have no rows: they need no repair. Rows without a conv_id form one conversation.
    """
    end = F.rtrim(F.col("text"), F.lit(WHITE_SPACE))
    turns = _plain(rows).select(
        "conv_id", "turn", "role", "content", (end == "").alias("blank"), (~F.right(end, F.lit(1)).isin(".", "!", "?")).alias("broken_off"), F.lit(True).alias("there")
    )
    if conversations is not None:
        ids = conversations.select(F.col("conv_id").cast("bigint").alias("conv_id")).distinct()
        turns = turns.unionByName(ids.withColumn("there", F.lit(False)), allowMissingColumns=True)
    same = Window.partitionBy("conv_id", "role", "content").orderBy(F.asc_nulls_first("turn"))
    order = ["conv_id", "there", F.asc_nulls_first("turn"), "role", "content", "earlier"]
    dealt = turns.repartition("conv_id").withColumn("earlier", F.row_number().over(same) > 1).sortWithinPartitions(*order)
    schema, declared = _schema(
        conv_id="bigint", gaps="bigint", blank="bigint", duplicate="bigint", truncated="bigint", illegal="bigint", cost="bigint", audit="string"
    )

    def repair(conv_id: int | None, described: Iterator[tuple]) -> tuple:
        blank = duplicate = truncated = illegal = distinct = 0
        smallest = largest = previous = None
        items, block = {"": (0, "")}, []
        for _, turn, role, is_blank, is_broken, is_there, is_earlier in described:
            if not is_there:
                continue
            if len(block) == BLOCK:
                items, block = lightest(block, items, False), []
            if turn is not None:
                smallest = turn if smallest is None else smallest
                distinct += turn != largest
                largest = turn
            illegal += previous is not None and previous + role[:1] not in ("su", "ua", "au")
            previous = role[:1]
            blank += is_blank
            duplicate += is_earlier and not is_blank
            truncated += is_broken and not is_blank and not is_earlier
            block.append((previous, is_blank or is_earlier, is_broken))
        (cost, audit), = lightest(block, items, True).values()
        gaps = largest - smallest + 1 - distinct if distinct else 0
        return conv_id, gaps, blank, duplicate, truncated, illegal, cost, audit

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        yield from _batches((repair(i, rows) for i, rows in groupby(_rows(batches), key=lambda r: r[0])), schema)

    return dealt.select("conv_id", "turn", "role", "blank", "broken_off", "there", "earlier").mapInArrow(run, declared)


def repaired_turns(rows: DataFrame, repairs: DataFrame) -> DataFrame:
    """The turns that the ``audit`` of ``repairs`` leaves: conv_id, turn (numbered from 0), role, text.

    A conversation's turns follow each other within one partition.
    """
    edits = repairs.select("conv_id", F.col("audit").alias("text"), F.lit(0).alias("part"))
    texts = _plain(rows).withColumn("part", F.lit(1))
    both = texts.unionByName(edits, allowMissingColumns=True).repartition("conv_id")
    dealt = both.sortWithinPartitions("conv_id", "part", F.asc_nulls_first("turn"), "role", "content").select("conv_id", "part", "role", "text")
    schema, declared = _schema(conv_id="bigint", turn="bigint", role="string", text="string")

    def edited(conv_id: int | None, turns: Iterator[tuple]) -> Iterator[tuple]:
        last, number = "", 0
        for edit in next(turns)[3]:
            role, text = ("", "") if edit == "I" else next(turns)[2:]
            if edit == "D":
                continue
            if edit != "K":
                role = NAMES[FOLLOWS[last][-1]]
            yield conv_id, number, role, text
            last, number = role[0], number + 1

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        yield from _batches((t for i, turns in groupby(_rows(batches), key=lambda r: r[0]) for t in edited(i, turns)), schema)

    return dealt.mapInArrow(run, declared)


def turn_digests(turns: DataFrame) -> DataFrame:
    """conv_id, sha256: of each conversation's turns as lines ``role:text``, for the turns of ``repaired_turns``."""
    schema, declared = _schema(conv_id="bigint", sha256="string")

    def digest(conv_id: int | None, turns: Iterator[tuple]) -> tuple:
        whole = hashlib.sha256()
        for _, number, role, text in turns:
            whole.update(f"{chr(10) if number else ''}{role}:{text}".encode())
        return conv_id, whole.hexdigest()

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        yield from _batches((digest(i, turns) for i, turns in groupby(_rows(batches), key=lambda r: r[0])), schema)

    return turns.mapInArrow(run, declared)


def repair_conversations(rows: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """The columns of ``find_repairs``, and repaired_sha256: a digest of the repaired turns as lines ``role:text``."""
    repairs = find_repairs(rows, conversations).checkpoint()
    digests = turn_digests(repaired_turns(rows, repairs)).withColumnRenamed("conv_id", "repaired_id")
    joined = repairs.join(digests, repairs["conv_id"].eqNullSafe(digests["repaired_id"]), "left")
    return joined.select(*repairs.columns, F.coalesce("sha256", F.sha2(F.lit(b""), 256)).alias("repaired_sha256"))
