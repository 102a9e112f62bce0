import math
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from mortstat.llm import hard_negatives


def _plain_search(rows, is_anchor):
    """All pairs, sorted; rows of (vec_id, label, components)."""
    usable = [r for r in rows if None not in r and all(x is not None and math.isfinite(x) for x in r[2])]
    whole = {i: (label, [math.floor(256 * x) for x in v]) for i, label, v in usable}
    found = []
    for a in filter(is_anchor, whole):
        scored = {i: sum(x * y for x, y in zip(whole[a][1], v)) for i, (_, v) in whole.items() if i != a}
        ranked = sorted(scored, key=lambda i: (-scored[i], i))
        for p in [i for i in ranked if whole[i][0] == whole[a][0]][:5]:
            within = [i for i in ranked if whole[i][0] != whole[a][0] and 50 * scored[p] <= 100 * scored[i] <= 95 * scored[p]]
            found += [(a, p, rank, n, scored[p], scored[n]) for rank, n in enumerate(within[:3], 1)]
    return sorted(found)


@pytest.mark.parametrize("blocks", [(16, 4), (4096, 2048)])
def test_mined_negatives_match_a_search_of_all_pairs(spark, monkeypatch, blocks):
    monkeypatch.setattr(hard_negatives, "CANDIDATE_BLOCK", blocks[0])
    monkeypatch.setattr(hard_negatives, "ANCHOR_BLOCK", blocks[1])
    rnd = random.Random(3)
    rows = [(i, i % 3, [rnd.gauss(0.1, 0.3) for _ in range(11)]) for i in range(150)]
    rows += [(200 + i, i % 2, [0.25] * 11) for i in range(40)]  # equal vectors: ties
    rows += [(300, 1, None), (301, None, [0.1] * 11), (None, 1, [0.1] * 11), (302, 1, [None] * 11), (303, 1, [float("nan")] * 11), (304, 2, [math.inf] * 11)]
    rows += [(305, 1, []), (306, 2, [0.5] * 3), (307, 0, [9000.0] * 11), (308, 1, [8000.0] * 11), (310, 5, [0.5] * 11)]
    table = spark.createDataFrame([(*r, "x") for r in rows], "vec_id bigint, label int, embedding array<double>, rank string")
    found = hard_negatives.mine_hard_negatives(table.unionByName(table.where("vec_id = 7")), F.col("vec_id") % 5 == 0).collect()
    expected = _plain_search(rows, lambda i: i % 5 == 0)
    assert len(expected) > 200 and sorted(map(tuple, found)) == expected


def test_tables_give_inner_products():
    rnd = np.random.default_rng(1)
    for most in (1, 200, 1 << 20):
        a, b = rnd.integers(-most, most, (5, 24)), rnd.integers(-most, most, (70, 24))
        assert (hard_negatives.scores(hard_negatives.subset_sums(a), hard_negatives.bit_planes(b)) == a @ b.T).all()


def test_scores_are_no_wider_than_they_need():
    """Most of the time goes into moving scores, so small ones take four bytes, and only large ones eight."""
    for most, size in ((200, 4), (1 << 20, 8)):
        a = np.full((3, 24), most)
        found = hard_negatives.scores(hard_negatives.subset_sums(a), hard_negatives.bit_planes(-a))
        assert found.itemsize == size and (found == -24 * most * most).all()


def test_no_vectors_have_no_negatives(spark):
    nothing = spark.createDataFrame([], "vec_id bigint, label int, embedding array<float>")
    assert hard_negatives.mine_hard_negatives(nothing, F.lit(True)).count() == 0
