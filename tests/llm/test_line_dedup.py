import random
from collections import defaultdict

import numpy as np
import pytest
from corpus_rows import LOWER, documents

from mortstat.llm import line_dedup


def _key(line):
    return line.strip(line_dedup.WHITE_SPACE).translate(LOWER)


def _expected(rows):
    held = defaultdict(set)
    for i, text in rows:
        for line in (text or "").split("\n"):
            if i is not None and len(_key(line)) >= 10:
                held[_key(line)].add(i)
    result = []
    for i, text in rows:
        lines = (text or "").split("\n")
        kept = [x for x in lines if i is None or not held[_key(x)] or i == min(held[_key(x)])]
        result.append((i, "\n".join(kept), len(lines), len(lines) - len(kept)))
    return result


@pytest.mark.parametrize("filter_bytes", [1, 64 << 20])
def test_lines_that_an_earlier_document_has_are_dropped(spark, filter_bytes):
    rnd = random.Random(2)
    lines = ["", " ", "short", "Menu | Home | About", "\tmenu | home | ABOUT \r", "ÄÖÜ äöü éèê", "äöü äöü éèê", "ten signs.", "nine sign", "x" * 300_000, " no plain space"]
    texts = [None, "", "\n", *("\n".join(rnd.choices([*lines, f"line of document {i}"], k=rnd.randint(1, 12))) for i in range(80))]
    rows = [*enumerate(texts), (5, "another row of the fifth\nMenu | Home | About"), (5, texts[5]), (None, "Menu | Home | About")]
    table = spark.createDataFrame([(i, t, "x") for i, t in rows], "doc_id bigint, text string, dropped string").repartition(5)
    found = line_dedup.drop_repeated_lines(table, filter_bytes=filter_bytes)
    assert sorted(map(tuple, found.collect()), key=str) == sorted(_expected(rows), key=str)
    assert line_dedup.drop_repeated_lines(table.limit(0)).count() == 0


def test_the_filter_holds_repeated_lines_and_few_others(spark):
    texts = [f"a line of document {i} alone\na line that {i % 500} shares" for i in range(5000)] + ["all alone and never said twice"]
    found = line_dedup.repeated_lines(documents(spark, texts), 10, 1 << 20)
    assert found.may_hold(line_dedup._hashes(line_dedup.pa.array([f"a line that {i} shares" for i in range(500)]))).all()
    assert np.mean(found.may_hold(line_dedup._hashes(line_dedup.pa.array([f"a line of document {i} alone" for i in range(5000)])))) < 0.1
    assert len(found.bits) < 5000
