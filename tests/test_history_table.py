"""The history table gives back every extract that it took in."""

from __future__ import annotations

import datetime as dt
import random

import pytest

from mortstat.sinks import history

SCHEMA = "k bigint, v string, w double"


def _day(n):
    return dt.date(2024, 1, 1) + dt.timedelta(days=7 * n)


def _take(spark, root, rows, n):
    return history.take_in(spark, root, spark.createDataFrame(rows, SCHEMA).coalesce(1), "k", _day(n))


def _rows(df):
    return sorted(map(tuple, df.collect()), key=repr)


def test_versions_begin_and_end_with_changes(spark, scratch):
    root = f"{scratch}/versions"
    # Made-up extracts: key 1 never changes, 2 loses its value, 3 goes and comes back, 4 is new at the end.
    extracts = [[(1, None, None), (2, "a", 1.0), (3, "c", 2.0)], [(1, None, None), (2, None, 1.0)], [(1, None, None), (2, None, 1.0), (3, "c", 2.0), (4, "", 0.0)]]
    assert [_take(spark, root, rows, n) for n, rows in enumerate(extracts)] == [True] * 3
    want = [
        (1, None, None, _day(0), None), (2, "a", 1.0, _day(0), _day(1)), (2, None, 1.0, _day(1), None),
        (3, "c", 2.0, _day(0), _day(1)), (3, "c", 2.0, _day(2), None), (4, "", 0.0, _day(2), None),
    ]
    schema = spark.createDataFrame([], SCHEMA).schema
    assert _rows(history.read_history(spark, root, schema)) == sorted(want, key=repr)
    assert not _take(spark, root, extracts[2], 2)
    assert _rows(history.read_history(spark, root, schema)) == sorted(want, key=repr)
    with pytest.raises(ValueError, match="older"):
        history.take_in(spark, root, spark.createDataFrame([], SCHEMA), "k", _day(0) - dt.timedelta(days=1))


def test_every_extract_can_be_read_again(spark, scratch):
    root, rnd = f"{scratch}/states", random.Random(3)
    extracts = [[(k, rnd.choice(["x", "y", None]), None) for k in range(30) if rnd.random() < 0.7] for _ in range(4)]
    extracts.insert(2, [])  # an empty extract ends everything
    for n, rows in enumerate(extracts):
        _take(spark, root, rows, n)
    versions = history.read_history(spark, root, spark.createDataFrame([], SCHEMA).schema)
    for n, rows in enumerate(extracts):
        assert _rows(history.state_on(versions, _day(n))) == sorted(rows, key=repr)
        assert _rows(history.state_on(versions, _day(n) + dt.timedelta(days=3))) == sorted(rows, key=repr)
    assert history.state_on(versions, _day(-1)).isEmpty()


def test_an_unfinished_extract_is_taken_in_anew(spark, scratch):
    root = f"{scratch}/unfinished"
    _take(spark, root, [(1, "a", None)], 0)
    # Made-up remains of an attempt that ended before its marker was written.
    spark.createDataFrame([(9, "lost", None, _day(1), None, True)], f"{SCHEMA}, seen_from date, seen_to date, is_current boolean").write.partitionBy(
        "is_current"
    ).parquet(f"{root}/taken_on={_day(1)}/version=0")
    assert _take(spark, root, [(1, "b", None)], 1)
    found = history.read_history(spark, root, spark.createDataFrame([], SCHEMA).schema)
    assert _rows(found) == [(1, "a", None, _day(0), _day(1)), (1, "b", None, _day(1), None)]
